"""Shared building blocks of the jobs: input tables, derived frames and table writes."""

from __future__ import annotations

import hashlib
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingspan.operators import maintenance as M
from wingspan.operators import sensor_files as S
from wingspan.operators import utilization as U
from wingspan.settings import ForecastParams, workspace
from wingspan.sources import tables


def write_table(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as a Parquet table (replacing an older one) and return the table.

    Reading the written table back cuts the lineage: later stages and task
    retries start from stored files instead of recomputing the plan.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def code_tag() -> str:
    """A short hash of the library's source, naming state written by this version of the code."""
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1()
    for folder in sorted(os.listdir(here)):
        path = os.path.join(here, folder)
        names = sorted(os.listdir(path)) if os.path.isdir(path) else []
        for name in names:
            if name.endswith(".py"):
                with open(os.path.join(path, name), "rb") as fh:
                    digest.update(fh.read())
    return digest.hexdigest()[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


class Inputs:
    """The raw tables of one source folder and the frames most jobs derive from them.

    ``files``, ``util`` and ``events`` replace a table of the folder by a
    DataFrame, as ``sources.tables.Source`` does for all jobs.
    """

    def __init__(self, spark: SparkSession, source_dir: str,
                 params: ForecastParams = ForecastParams(), *, files: DataFrame | None = None,
                 util: DataFrame | None = None, events: DataFrame | None = None):
        self.spark = spark
        given = {"sensor_files": files, "aircraftutilization": util, "maintenanceevents": events}
        self.source_dir = tables.Source(source_dir, **{name: df for name, df in given.items() if df is not None})
        self.params = params

    def out(self, *parts: str) -> str:
        """An output path below this source folder's workspace."""
        return workspace(self.spark, self.source_dir, *parts)

    def mark(self) -> list[tuple]:
        """What changes when a raw table changes: for the folder's tables their list of files, for given ones their rows."""
        found = []
        for name in ("sensor_files", "aircraftutilization", "maintenanceevents"):
            if name in tables.given_tables(self.source_dir):
                rows = tables.read_table(self.spark, self.source_dir, name)
                found.append(tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()))
                continue
            listed = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                      .load(f"{self.source_dir.rstrip('/')}/{name}.parquet"))
            found.append(tuple(listed.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()))
        return found

    @cached_property
    def files(self) -> DataFrame:
        return tables.sensor_files(self.spark, self.source_dir)

    @cached_property
    def util(self) -> DataFrame:
        return tables.utilization(self.spark, self.source_dir)

    @cached_property
    def events(self) -> DataFrame:
        return tables.maintenance(self.spark, self.source_dir)

    @cached_property
    def archive(self) -> DataFrame:
        return tables.sensor_archive(self.spark, self.source_dir)

    @cached_property
    def qualifying(self) -> DataFrame:
        return M.qualifying(self.events, self.params)

    @cached_property
    def kpis(self) -> DataFrame:
        return U.kpis(self.util)

    @cached_property
    def util_days(self) -> DataFrame:
        return U.days(self.util)

    @cached_property
    def profiles(self) -> DataFrame:
        return S.file_profiles(self.files)

    @cached_property
    def means(self) -> DataFrame:
        return S.daily_means(self.profiles)

    @cached_property
    def readings(self) -> DataFrame:
        return S.readings(self.files)
