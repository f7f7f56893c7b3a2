"""Job parameters and the shared output folder."""

from __future__ import annotations

import hashlib
import os
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Unscheduled maintenance kinds that make an event count for the label.
UNSCHEDULED_KINDS = ("Delay", "AircraftOnGround", "Safety")
# Every kind the maintenance log is expected to use.
KNOWN_KINDS = ("Delay", "AircraftOnGround", "Safety", "Maintenance", "Revision")
# The subsystem whose failures the model predicts.
TARGET_SUBSYSTEM = "3453"
# The utilization figures the model uses, in vector order.
DEFAULT_FEATURES = ("flight_hours", "flight_cycles", "delayed_minutes")
# Every numeric candidate feature of the training matrix.
CANDIDATE_FEATURES = ("flight_hours", "flight_cycles", "delayed_minutes", "sensor_avg")


@dataclass(frozen=True)
class ForecastParams:
    """Everything a run of the pipeline can be tuned by.

    Defaults follow the original maintenance study: subsystem 3453, the three
    unscheduled kinds, a seven-day horizon that counts the day itself, a 70/30
    split and negatives undersampled at 1.7 times the positive share.
    """

    subsystem: str = TARGET_SUBSYSTEM
    kinds: tuple[str, ...] = UNSCHEDULED_KINDS
    horizon_days: int = 7
    features: tuple[str, ...] = DEFAULT_FEATURES
    train_share: float = 0.7
    sampling_factor: float = 1.7
    max_categories: int = 5
    max_depth: int = 5
    max_bins: int = 32
    seed: int = 42
    split_salt: str = "split"
    sample_salt: str = "sample"

    def with_features(self, features) -> "ForecastParams":
        return ForecastParams(**{**self.__dict__, "features": tuple(features)})


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every output the jobs write for themselves (stores, models, streaming
    checkpoints) lives below it, so it must be visible to all executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, a network mount) before running the jobs"
        )
    return root.rstrip("/")


def workspace(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A stable output folder for jobs run over ``source_dir``.

    The folder name combines the source folder's base name with a short hash
    of its full path, so runs over different inputs never share outputs.
    """
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(source_dir.rstrip("/")))
    digest = hashlib.sha1(source_dir.encode()).hexdigest()[:10]
    return "/".join([checkpoint_root(spark), "wingspan", f"{base}-{digest}", *parts])
