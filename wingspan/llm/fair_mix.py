"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, and a document's
virtual finish time is the number of its source's words up to and including
it, divided by the source's share of the mix. Serving documents by finish time
keeps the mix at its target weights at every point, not only at its end. A
source whose target exceeds its size queues its documents again, in further
passes.

The queue is sorted over all sources and cut where the word budget is spent.
In each source that leaves some full passes and the start of one more, so the
whole outcome is one small row per source, and document texts never move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingspan.llm.frames import running_total, word_count

MAX_PASSES = 3


def cyclic_weights(sources: list, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)) -> dict:
    """Weights 1, 2, 3, 1, ... for the sources by code point, a missing source last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def targets(sizes: dict, weights: dict, budget: float, max_passes: int = MAX_PASSES) -> dict:
    """Share ``budget`` by weight; what exceeds ``max_passes`` times a source's size goes to the others."""
    out, free, left = {}, {s for s, n in sizes.items() if n and weights[s] > 0}, float(budget)
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * unit > max_passes * sizes[s]}
        for s in full or free:
            out[s] = float(max_passes * sizes[s]) if full else weights[s] * unit
        if not full:
            break
        left -= sum(out[s] for s in full)
        free -= full
    return {s: out.get(s, 0.0) for s in sizes}


def plan(docs: DataFrame, id: str, text: str, source: str, weights=cyclic_weights,
         budget: int | None = None, seed: int = 0, max_passes: int = MAX_PASSES) -> tuple[DataFrame, DataFrame]:
    """The documents with their size and queue key, and one row per source with its part of the mix.

    ``weights`` maps the list of sources to a weight for each. ``budget`` is the
    number of words to take, by default as many as there are.
    """
    spark = docs.sparkSession
    sized = docs.select(F.struct("*").alias("row"), F.struct(
        F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id), F.col(text)).alias("draw")).alias("mix"))
    small = sized.select("mix.*")
    sizes = {r["source"]: r["n"] for r in small.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    budget = sum(sizes.values()) if budget is None else budget
    target = targets(sizes, weights(list(sizes)), budget, max_passes)
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))  # as Spark sorts text, null first
    rows, before = [], 0
    for s in order:
        rows.append((s, sizes[s], target[s], before))
        before += sizes[s]
    sources = spark.createDataFrame(rows, "source string, source_size long, target double, _before long")

    # One sort queues all sources one after another; a source's own total starts where the last one ends.
    queued = running_total(small, ["source", "draw"], "size", "_upto", "queue")
    passes = F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))).alias("turn")
    finish = (F.col("turn") * F.col("source_size") + F.col("_upto") - F.col("_before")) * budget / F.col("target")
    served = (by_source(queued, sources).where((F.col("target") > 0) & (F.col("size") > 0))
              .select("source", "draw", "size", "target", "source_size", "_before", "_upto", passes)
              .select("source", "draw", "size", "turn", finish.alias("finish")))
    taken = (running_total(served, ["finish", "source", "turn", "draw"], "size", "_served", "service")
             .where(F.col("_served") <= budget))
    cuts = taken.groupBy("source").agg(F.max(F.struct("turn", "draw")).alias("last")).collect()
    last = {r["source"]: (r["last"]["turn"], r["last"]["draw"]) for r in cuts}
    mixed = [(s, sizes[s], target[s], *last.get(s, (0, None))) for s in order]
    return sized, spark.createDataFrame(mixed, "source string, source_size long, target double, turns int, last_draw long")


def by_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Join the source table, which has one row per source, null included."""
    right = sources.withColumnRenamed("source", "_source")
    return docs.join(right, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mix(docs: DataFrame, id: str, text: str, source: str, **options) -> DataFrame:
    """One row per document: ``id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes the document, 0 to ``max_passes``
    times. A document without words is taken if its place in the queue is.
    Equal rows share a place and are taken together. The order depends on the
    ids, the texts and ``seed`` alone, so reruns agree.
    """
    sized, sources = plan(docs, id, text, source, **options)
    rows = sized.select(F.col("row")[id].alias("id"), "mix.*")
    return by_source(rows, sources).select("id", "source", "size", "source_size", "target", copies())


def copies():
    started = F.coalesce((F.col("draw") <= F.col("last_draw")).cast("int"), F.lit(0))
    return (F.col("turns") + started).alias("copies")


def mixed(docs: DataFrame, id: str, text: str, source: str, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    sized, sources = plan(docs, id, text, source, **options)
    repeated = by_source(sized.select("row", "mix.*"), sources).withColumn("copies", copies()).where(F.col("copies") > 0)
    return repeated.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
