"""How far the distribution of features has moved from the rows a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(rows: DataFrame, features, *groups: str) -> DataFrame:
    """How often each ``value`` of each ``feature`` occurs in each group: all that is needed of a distribution."""
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                                  for f in features])).alias("x")
    return rows.select(*groups, stacked).groupBy(*groups, "x.feature", "x.value").agg(F.count(F.lit(1)).alias("rows"))


def drift(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Compare each month's ``value_counts`` of scored rows with those of the training rows.

    ``drift`` is the Kolmogorov-Smirnov distance: the largest difference, over
    all values x, between the shares of rows with a value of at most x. The
    window of a month and feature holds one row for each distinct value.
    """
    none = F.lit(0).cast("long")
    months = scored.select("month", "feature").distinct()
    both = (scored.select("month", "feature", "value", F.col("rows").alias("s"), none.alias("t"))
            .unionByName(months.join(training, "feature").select("month", "feature", "value", none.alias("s"), F.col("rows").alias("t")))
            .groupBy("month", "feature", "value").agg(F.sum("s").alias("s"), F.sum("t").alias("t")))
    group = Window.partitionBy("month", "feature")
    up_to = group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda n: F.sum(n).over(up_to) / F.sum(n).over(group.orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))
    mean = lambda n: F.sum(F.col("value") * F.col(n)) / F.sum(n)
    return (both.withColumn("apart", F.abs(share("s") - share("t"))).groupBy("month", "feature").agg(
        F.sum("s").alias("scored_rows"), F.sum("t").alias("training_rows"), mean("s").alias("scored_mean"),
        mean("t").alias("training_mean"), F.max("apart").alias("drift")))
