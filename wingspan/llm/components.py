"""Connected components of a large graph of document ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingspan.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id it is linked to over any number of ``links`` (a, b).

    Alternates two steps until nothing changes: every node links its larger,
    then its smaller neighbours to the smallest node it knows. The number of
    links never grows, and paths shrink to stars in a logarithmic number of
    passes. Ids without a link, or linked only to themselves, are left out.
    """
    stars = stored(links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        mark = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = mark
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = stored(larger.distinct(), "larger")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = stored(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "stars")
