"""Repeatable train/test split, negative undersampling and class counts.

Spark's seeded ``randomSplit`` and ``sampleBy`` depend on how rows are
partitioned, so a rerun on a different cluster draws differently. Here each
row's draw is a hash of a salt and the row's identity instead: the same row
gets the same draw anywhere, different salts give independent draws, and no
driver-side state is involved.

A row's identity is its aircraft-day plus its rank among the rows of that
aircraft-day ordered by all columns; repeated identical rows are
interchangeable, so the ranks are well defined. The window that ranks them is
partitioned by the aircraft-day key, which never holds more than a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wingspan import schemas
from wingspan.functions import columns as C
from wingspan.settings import ForecastParams

KEYS = schemas.KEYS


def with_row_rank(matrix: DataFrame) -> DataFrame:
    others = [c for c in matrix.columns if c not in KEYS]
    w = Window.partitionBy(*KEYS).orderBy(*[F.col(c).asc_nulls_first() for c in others])
    return matrix.withColumn("_rank", F.row_number().over(w))


def assign_split(matrix: DataFrame, params: ForecastParams = ForecastParams()) -> DataFrame:
    """Add ``split`` (``train`` or ``test``) and the hidden draws used downstream."""
    ranked = with_row_rank(matrix)
    u = C.unit_draw(params.split_salt, "aircraft_id", "flight_date", "_rank")
    v = C.unit_draw(params.sample_salt, "aircraft_id", "flight_date", "_rank")
    return ranked.select(
        *matrix.columns,
        F.when(u < F.lit(params.train_share), F.lit("train")).otherwise(F.lit("test")).alias("split"),
        v.alias("_sample_draw"),
    )


def assign_split_by_episode(matrix: DataFrame, params: ForecastParams = ForecastParams()) -> DataFrame:
    """``assign_split`` for a matrix with ``episode_start``: all rows of an episode, or of a day outside one, share a side."""
    unit = matrix.withColumn("_unit", F.coalesce("episode_start", "flight_date"))
    u = C.unit_draw(params.split_salt, "aircraft_id", "_unit")
    side = F.when(u < F.lit(params.train_share), F.lit("train")).otherwise(F.lit("test"))
    return assign_split(unit.withColumn("_side", side), params).select(
        *matrix.columns, F.col("_side").alias("split"), "_sample_draw")


def assign_split_by_values(matrix: DataFrame, params: ForecastParams = ForecastParams()) -> DataFrame:
    """``assign_split`` for rows without keys: a row's identity is its values and its number among equal rows.

    Equal rows are counted and written out again in numbered blocks, so a row
    that repeats very often is spread over many tasks.
    """
    columns, block = matrix.columns, 100_000
    counted = matrix.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    first = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"), F.lit(block).cast("long"))).alias("_first")
    blocks = counted.select("*", first).repartition(*columns, "_first")
    ranked = blocks.select(*columns, F.explode(F.sequence(
        F.col("_first"), F.least("_n", F.col("_first") + (block - 1)))).alias("_rank"))
    u = C.unit_draw(params.split_salt, *columns, "_rank")
    v = C.unit_draw(params.sample_salt, *columns, "_rank")
    return ranked.select(
        *columns,
        F.when(u < F.lit(params.train_share), F.lit("train")).otherwise(F.lit("test")).alias("split"),
        v.alias("_sample_draw"))


def class_counts(df: DataFrame) -> DataFrame:
    """One row: rows, positives, negatives and the positive share."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("label") == 1).alias("positives"),
                 F.count_if(F.col("label") == 0).alias("negatives"))
    return agg.withColumn("positive_share", F.when(
        F.col("rows") > 0, F.col("positives") / F.col("rows")))


def negative_keep_fraction(positives: int, negatives: int, factor: float) -> float:
    """``min(1, factor * p)`` with ``p`` the positive share; factor 0 keeps everything."""
    if positives == 0:
        raise ValueError("the training split holds no positive rows; cannot balance or fit")
    if factor == 0:
        return 1.0
    return min(1.0, factor * positives / (positives + negatives))


def balance(train: DataFrame, factor: float | None = None,
            params: ForecastParams = ForecastParams()) -> tuple[DataFrame, float]:
    """Keep every positive and each negative with probability ``min(1, factor * p)``.

    ``train`` must carry ``_sample_draw`` from ``assign_split``. The two class
    counts are the only values brought to the driver. Returns the balanced
    rows and the fraction used.
    """
    factor = params.sampling_factor if factor is None else factor
    counts = train.agg(F.count_if(F.col("label") == 1).alias("p"),
                       F.count_if(F.col("label") == 0).alias("n")).first()
    fraction = negative_keep_fraction(counts["p"], counts["n"], factor)
    kept = train.where((F.col("label") == 1) | (F.col("_sample_draw") < F.lit(fraction)))
    return kept, fraction
