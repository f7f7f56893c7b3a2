"""LIBSVM text for the feature matrix: ``label 1:f1 2:f2 3:f3``.

Every number is written as a double in its shortest round-trip form with at
least one decimal; zero features are written too, so the width is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingspan.functions import columns as C
from wingspan.settings import DEFAULT_FEATURES

SCORING_LABEL = 99.0  # placeholder label of unlabelled rows


def lines(matrix: DataFrame, features=DEFAULT_FEATURES, label: str | float = "label") -> DataFrame:
    """One ``line`` per matrix row. ``label`` is a column name or a constant."""
    lab = F.col(label) if isinstance(label, str) else F.lit(float(label))
    parts = [C.double_text(lab.cast("double"))]
    for i, f in enumerate(features, start=1):
        parts.append(F.concat(F.lit(f"{i}:"), C.double_text(F.col(f).cast("double"))))
    return matrix.select(F.concat_ws(" ", *parts).alias("line"))


def write(matrix: DataFrame, path: str, features=DEFAULT_FEATURES,
          label: str | float = "label") -> None:
    """Write the lines as a text folder, replacing an older one."""
    lines(matrix, features, label).write.mode("overwrite").text(path)


def read(spark: SparkSession, path: str, width: int = len(DEFAULT_FEATURES)) -> DataFrame:
    """Read LIBSVM text of a fixed width as ``label double, features vector``."""
    return spark.read.format("libsvm").option("numFeatures", width).load(path)
