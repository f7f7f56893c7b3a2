"""Sharding along a Hilbert curve.

Several traits of a document, numbers or texts, are quantised to a grid, and the grid's
cells are numbered along a Hilbert curve, on which neighbours in number are
neighbours in every trait. Cutting the sorted documents into equal runs gives
shards that each span a small range of every trait, so a reader that filters
on any of them can skip most files by their statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wingspan.llm.frames import running_total


def bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_edges(df: DataFrame, value: Column, cells: int) -> list[str]:
    """The texts at which another ``cells``-th of the rows ends, found by sorting the distinct texts with their counts."""
    counts = df.where(value.isNotNull()).groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranked = running_total(counts, ["value"], "n", "up_to", "values")
    total = ranked.agg(F.max("up_to")).first()[0]
    ended = lambda rows: F.floor(rows * cells / F.lit(total))
    return [r["value"] for r in ranked.where(ended(F.col("up_to")) > ended(F.col("up_to") - F.col("n"))).select("value").collect()] if total else []


def quantised(values: list[Column], df: DataFrame, bits: int) -> list[Column]:
    """Each value's cell from 0 to ``2 ** bits - 1``, with about as many rows in each; null counts as lowest.

    Values are numbers or texts, which are compared whole. The cells' edges, at
    most ``2 ** bits`` for each value, are the only data brought to the driver.
    """
    kinds = [df.select(v).schema[0].dataType for v in values]
    texts = [isinstance(k, T.StringType) for k in kinds]
    shares = [i / 2 ** bits for i in range(1, 2 ** bits)]
    numbers = [F.percentile_approx(v, shares, 10_000) for v, text in zip(values, texts) if not text]
    found = iter(df.agg(*[n.alias(f"e{i}") for i, n in enumerate(numbers)]).first() if numbers else ())
    out = []
    for value, kind, text in zip(values, kinds, texts):
        edges = text_edges(df, value, 2 ** bits) if text else next(found)
        steps = F.array(*[F.lit(x) for x in sorted(set(edges or []))]).cast(T.ArrayType(kind))
        out.append(bound(value, lambda v: F.when(v.isNull(), 0).otherwise(
            F.least(F.size(F.filter(steps, lambda e: e < v)), F.lit(2 ** bits - 1)))))
    return out


def curve_tables(n: int) -> tuple[list[int], list[int]]:
    """How the curve runs through the ``2 ** n`` subcells of a cell, for each state that it can enter a cell in.

    A state is the corner where the curve enters and the direction in which it
    leaves. For a state and a subcell, at ``state * 2 ** n + subcell``, the
    tables give the subcell's place on the curve and the state of the curve
    within it.
    """
    size = 2 ** n
    gray = [i ^ (i >> 1) for i in range(size)]
    trailing_ones = lambda i: next(k for k in range(n + 1) if not i >> k & 1)
    entry = [0] + [gray[2 * ((i - 1) // 2)] for i in range(1, size)]
    direction = [0] + [trailing_ones(i if i % 2 else i - 1) % n for i in range(1, size)]
    turned = lambda x, by: (x << by | x >> n - by) & size - 1
    digits, states = [], []
    for corner in range(size):
        for way in range(n):
            for subcell in range(size):
                digit = gray.index(turned(subcell ^ corner, (2 * n - 1 - way) % n))
                digits.append(digit)
                states.append((corner ^ turned(entry[digit], (way + 1) % n)) * n + (way + direction[digit] + 1) % n)
    return digits, states


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """The place on the Hilbert curve of the grid cell with these coordinates, found from the highest bits down."""
    n = len(cells)
    digits, states = (F.array(*[F.lit(x) for x in t]) for t in curve_tables(n))

    def step(state: Column, scale: Column, cell: Column) -> Column:
        subcell = sum(F.floor(cell[i] / scale).cast("int") % 2 * 2 ** i for i in range(n))
        return bound(state["state"] * 2 ** n + subcell, lambda at: F.struct(
            (state["index"] * 2 ** n + F.get(digits, at)).cast("long").alias("index"), F.get(states, at).alias("state")))

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"))
    scales = F.array(*[F.lit(2 ** i) for i in reversed(range(bits))])
    return bound(F.array(*cells), lambda cell: F.aggregate(
        scales, start, lambda state, scale: step(state, scale, cell), lambda s: s["index"]))


def curve_place(docs: DataFrame, traits: list[Column], bits: int) -> Column:
    """Each row's place on the curve through the grid of its traits."""
    return hilbert_index(quantised(traits, docs, bits), bits)


def runs(docs: DataFrame, id: str, curve: Column, n_shards: int, keep: dict[str, Column]) -> DataFrame:
    """Cut the rows of ``docs``, sorted by ``curve`` and id, into ``n_shards`` runs."""
    kept = F.struct(F.lit(0).alias("_"), *[c.alias(k) for k, c in keep.items()])
    places = docs.select(F.col(id).alias("id"), kept.alias("kept"), F.lit(1).cast("long").alias("one"), curve.alias("curve"))
    ranked = running_total(places, ["curve", "id"], "one", "rank", "curve")
    total = max(docs.count(), 1)
    return (ranked.withColumn("shard", F.expr(f"cast((rank - 1) * {n_shards} div {total} as int)"))
            .withColumn("slot", F.expr(f"rank - 1 - (cast(shard as long) * {total} + {n_shards - 1}) div {n_shards}"))
            .select("id", *[F.col(f"kept.{k}").alias(k) for k in keep], "curve", "shard", "slot"))


def shards(docs: DataFrame, id: str, traits: list[Column], n_shards: int, bits: int = 5,
           keep: dict[str, Column] | None = None) -> DataFrame:
    """Deal the rows of ``docs`` into ``n_shards`` runs along the curve, with row counts at most one apart.

    Returns one row per input row: ``id``, the columns of ``keep``, ``curve``
    (the place on the curve), ``shard`` from 0 and ``slot``, the row's place
    in its shard from 0. Null traits count as lowest. Rows with the same
    traits are ordered by id, and rows that repeat an id as they come. Other
    columns of ``docs`` are not read. With fewer rows than shards, some shards
    stay empty.
    """
    return runs(docs, id, curve_place(docs, traits, bits), n_shards, keep or {})


def with_shard(docs: DataFrame, id: str, traits: list[Column], n_shards: int, bits: int = 5) -> DataFrame:
    """The rows of ``docs`` with column ``shard`` (an older column of that name is replaced).

    Only the first place of each shard is brought to the driver, and each row
    finds its shard from its own place, so texts do not move. Rows that repeat
    an id stay in one shard.
    """
    curve = curve_place(docs, traits, bits)  # once, so that the cuts and the rows use the same grid
    firsts = (runs(docs, id, curve, n_shards, {}).where((F.col("slot") == 0) & (F.col("shard") > 0))
              .select("shard", "curve", "id").orderBy("shard").collect())
    place = F.struct(curve.alias("curve"), F.col(id).alias("id"))
    kind = docs.schema[id].dataType
    starts = [F.struct(F.lit(r["curve"]).cast("long").alias("curve"), F.lit(r["id"]).cast(kind).alias("id")) for r in firsts]
    shard = F.lit(0)
    if starts:
        numbers = F.array(*[F.lit(r["shard"]) for r in firsts])
        shard = bound(place, lambda p: F.coalesce(
            F.get(numbers, F.size(F.filter(F.array(*starts), lambda s: s <= p)) - 1), F.lit(0)))
    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "shard"], shard.cast("int").alias("shard"))
