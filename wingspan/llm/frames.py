"""Helpers shared by the operators: stored intermediate tables, running totals and word slices."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wingspan.settings import checkpoint_root

# A word is a longest run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]++"


def scratch(spark: SparkSession, name: str) -> str:
    """A path nobody else uses, in the folder that all executors share."""
    return f"{checkpoint_root(spark)}/wingspan/llm-{uuid.uuid4().hex}/{name}"


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Later steps start from the stored rows, so an executor lost meanwhile
    costs a reread instead of a rerun.
    """
    path = scratch(df.sparkSession, name)
    df.write.parquet(path, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(df: DataFrame, order: list, value: str, total: str, name: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over this row and all rows ordered before it.

    The rows are range-sorted, each range is summed, and a range's rows start
    from the sum of the ranges before it, so no task sees more than one range.
    Only one number per range reaches the driver. ``order`` should end in a
    unique column; rows equal in all of it take an arbitrary order.
    """
    ranged = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), name)
    sums = sorted((r["_range"], r["s"]) for r in
                  ranged.groupBy("_range").agg(F.sum(value).alias("s")).collect())
    starts, before = [], 0
    for part, s in sums:
        starts.append((part, before))
        before += s or 0
    offsets = df.sparkSession.createDataFrame(starts, "_range int, _before long")
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.join(F.broadcast(offsets), "_range")  # one row per range
            .withColumn(total, F.col("_before") + F.sum(value).over(within))
            .drop("_range", "_before"))


def joined_words(words: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words with single spaces between them, and where each word starts and ends there."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    return b" ".join(words), ends - lengths, ends
