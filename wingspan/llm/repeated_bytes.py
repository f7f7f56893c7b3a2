"""Removal of repeated byte strings from a collection, by hashes of strings of a few fixed lengths.

Every byte that lies in a string of ``length`` bytes which also starts earlier
in the collection is removed. Positions are compared by the hash of a short
string first, those whose hash is unique drop out, and the rest are compared
again by longer strings until ``length`` is reached. The hash of a position's
string is called its rank; it follows from the position's own text.

Neighbouring positions are ranked together, which avoids a row for every byte.
A stretch of positions is ranked by the core that all their strings share: if
the core is unique, so are the strings. It is ranked a second time by its
whole text: if that repeats an earlier stretch, all its strings do. Only
stretches left undecided, at the edges of repeats, are cut into shorter ones
with longer cores:

1. Each string of ``length`` bytes goes to its short substring with the smallest
   hash. Equal strings have equal ones, and neighbours mostly share one, so
   there is a stretch for about every fortieth byte.
2. What is left is ranked in stretches of ``NARROW`` positions,
3. and then position by position, with the whole string as core.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wingspan.llm.frames import stored

LENGTH = 100
SHORT = 20
NARROW = 8
PIECE = 1 << 20  # long texts are hashed in pieces of so many positions
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
DOC = ["id", "twin"]


TABLES: dict[int, np.ndarray] = {}  # made once in each Python worker


def powers(base: int) -> np.ndarray:
    if base not in TABLES:
        TABLES[base] = np.full(2 * PIECE, base, np.uint64)
        TABLES[base][0] = 1
        np.cumprod(TABLES[base], out=TABLES[base])
    return TABLES[base]


def byte_values() -> np.ndarray:
    if 0 not in TABLES:
        TABLES[0] = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
    return TABLES[0]


class Hashes:
    """Rolling hashes of a piece of text: equal strings have equal hashes wherever they stand."""

    def __init__(self, text: np.ndarray):
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(byte_values()[text] * powers(BASE)[:len(text)], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * powers(INVERSE)[start]
        h ^= h >> np.uint64(32)
        return h * np.uint64(0xD6E8FEB86659FD93)

    def all(self, length: int) -> np.ndarray:
        return self.of(slice(0, len(self.sums) - length), slice(length, None))


def representatives(text: np.ndarray, length: int, short: int) -> tuple[np.ndarray, ...]:
    """The stretches of all strings of ``length`` bytes that share their short substring.

    Returns its rank, the rank of the stretch's text, the first position, the
    number of positions, and how far behind the first the substring stands.
    """
    hashes = Hashes(text)
    ranks = hashes.all(short)
    at = np.arange(len(ranks), dtype=np.uint64)
    # Rank and place in one number, so that the smallest is also the leftmost of equals.
    least = ranks >> np.uint64(22) << np.uint64(22) | at
    width, window = 1, length - short + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if window > width:
        least = np.minimum(least[:width - window], least[window - width:])
    chosen = (least & np.uint64((1 << 22) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    count = np.diff(np.append(first, len(chosen)))
    place = chosen[first]
    stretch = hashes.of(first, first + count + length - 1) + (place - first).astype(np.uint64)
    return ranks[place].view(np.int64), stretch.view(np.int64), first, count, place - first


def sampled(docs: DataFrame, length: int, short: int) -> DataFrame:
    """The stretches of every document in ``docs`` (id, twin, text)."""
    names = ["rank", "stretch", "first", "n", "lead"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, size = [], 0
            for id, twin, text in zip(batch["id"], batch["twin"], batch["text"]):
                data = np.frombuffer(text, np.uint8)
                for at in range(0, len(data) - length + 1, PIECE):
                    found = representatives(data[at:at + PIECE + length - 1], length, short)
                    found[2][:] += at
                    out.append((id, twin, *found))
                    size += len(found[0])
                if size > 200_000:
                    yield table(out)
                    out, size = [], 0
            yield table(out)

    def table(parts: list) -> pd.DataFrame:
        if not parts:
            return pd.DataFrame({c: [] for c in [*DOC, *names]}, dtype="int64")
        id, twin, *values = zip(*parts)
        each = [len(v) for v in values[0]]
        return pd.DataFrame({"id": np.repeat(id, each), "twin": np.repeat(twin, each)}
                            | dict(zip(names, map(np.concatenate, values))))

    return docs.where(F.length("text") >= length).mapInPandas(scan, ", ".join(f"{c} long" for c in [*DOC, *names]))


def compared(rows: DataFrame, carried: list[str]) -> DataFrame:
    """Stretches that repeat an earlier one (``whole``) and those still undecided; unique ones drop out.

    The rows are range-sorted, so a core that a third of all documents share is
    spread over many tasks. Whatever continues beyond a range cannot be judged
    there and stays undecided, for a later round to settle.
    """
    keys = ["rank", "stretch", *DOC, "first"]
    columns = [*DOC, *carried, "whole"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, held_opens = None, False  # the first row of the latest stretch; whether its core began with it
        for batch in batches:
            if not len(batch):
                continue
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            rank, stretch = rows["rank"].to_numpy(), rows["stretch"].to_numpy()
            opens = np.concatenate([[held_opens], rank[1:] != rank[:-1]])
            new = np.concatenate([[True], (rank[1:] != rank[:-1]) | (stretch[1:] != stretch[:-1])])
            heads = np.flatnonzero(new)
            alone = opens[heads[:-1]] & opens[heads[1:]]
            head = heads[np.cumsum(new) - 1]
            place = rows[[*DOC, "first"]].to_numpy()
            later = (place != place[head]).any(axis=1)  # a repeated row is no earlier copy of itself
            yield pd.concat([rows[later].assign(whole=True), rows.iloc[heads[:-1][~alone]].assign(whole=False)])[columns]
            held, held_opens = rows.iloc[heads[-1:]], bool(opens[heads[-1]])
        if held is not None:
            yield held.assign(whole=False)[columns]

    return (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
            .mapInPandas(compare, "id long, twin long, " + ", ".join(f"{c} long" for c in carried) + ", whole boolean"))


def excerpts(docs: DataFrame, undecided: DataFrame, length: int) -> DataFrame:
    """The text of every undecided stretch, with its first position as ``home``."""
    parts = undecided.groupBy(*DOC).agg(F.collect_set(F.struct("first", "n", "lead")).alias("parts"))
    text = F.substring("text", (F.col("part.first") + 1).cast("int"), (F.col("part.n") + (length - 1)).cast("int"))
    return (docs.join(parts, DOC).select(*DOC, "text", F.explode("parts").alias("part"))
            .select(*DOC, F.col("part.first").alias("home"), "part.*", text.alias("text")))


def narrowed(stretches: DataFrame, width: int, length: int) -> DataFrame:
    """Cut ``stretches`` (id, twin, home, first, n, lead, text) into stretches of ``width`` positions and rank those.

    The cuts are counted from the short substring, so that equal strings fall into equal stretches.
    """
    names = [*DOC, "home", "first", "n", "rank", "stretch"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for id, twin, home, first, n, lead, text in zip(*(batch[c] for c in [*names[:5], "lead", "text"])):
                hashes, begin = Hashes(np.frombuffer(text, np.uint8)), first - home
                full = begin + lead + np.arange(-lead // width, (n - 1 - lead) // width + 1) * width
                start, end = np.maximum(full, begin), np.minimum(full + width, begin + n)
                same = np.ones(len(full), np.int64)
                stretch = hashes.of(start, end + length - 1) + (start - full).astype(np.uint64)
                out.append((id * same, twin * same, home * same, start + home, end - start,
                            hashes.of(full + width - 1, full + length).view(np.int64), stretch.view(np.int64)))
            if out:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*out)))))

    return stretches.mapInPandas(cut, ", ".join(f"{c} long" for c in names))


def repeated_spans(docs: DataFrame, length: int, short: int) -> DataFrame:
    """For each document with repeats the maximal runs of bytes to remove, in order, as ``spans`` (start, end)."""
    wide = stored(compared(sampled(docs, length, short), ["first", "n", "lead"]), "wide")
    texts = stored(excerpts(docs, wide.where("not whole"), length), "texts")
    narrow = stored(compared(narrowed(texts, NARROW, length), ["home", "first", "n"]), "narrow")
    home = [*DOC, "home"]
    single = stored(narrowed(texts.drop("first", "n").join(narrow.where("not whole"), home), 1, length)
                    .select(*DOC, "first", "rank"), "single")
    place = F.struct(*DOC, "first")
    earliest = (single.groupBy("rank").agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
                .where("earliest < latest").drop("latest"))
    later = single.join(earliest, "rank").where(place > F.col("earliest"))
    strings = (wide.where("whole").select(*DOC, "first", "n").unionByName(narrow.where("whole").select(*DOC, "first", "n"))
               .unionByName(later.select(*DOC, "first", F.lit(1).cast("long").alias("n"))))
    in_order = Window.partitionBy(*DOC).orderBy("start")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    return (strings.select(*DOC, F.col("first").alias("start"), (F.col("first") + F.col("n") + (length - 1)).alias("end"))
            .withColumn("apart", apart).withColumn("run", F.sum("apart").over(in_order))
            .groupBy(*DOC, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy(*DOC).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))


def without_repeats(docs: DataFrame, id: str, text: str, length: int = LENGTH, short: int = SHORT) -> DataFrame:
    """One row per document: ``id``, ``n_bytes``, ``spans`` (the removed runs) and ``kept``, the bytes left.

    ``id`` must be a whole number and gives the order in which documents count
    as earlier. Strings are compared as the input has them and never cross
    documents. A null text has no bytes. Rows that repeat an id and its text are
    one document, not copies of each other; those that repeat an id with
    another text are ordered by a hash of the text. Other columns are not read.
    """
    whole = docs.select(F.col(id).cast("long").alias("id"), F.xxhash64(text).alias("twin"),
                        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    known = whole.where(F.col("id").isNotNull())
    found = repeated_spans(known, length, short)
    # The bytes between the removed runs: each starts where the run before it ends.
    none = F.array().cast("array<struct<start:long,end:long>>")
    runs = F.coalesce("spans", none)
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform("spans", lambda s: s["end"]))
    ends = F.concat(F.transform("spans", lambda s: s["start"]), F.array(F.length("text").cast("long")))
    gaps = F.zip_with(starts, ends, lambda a, b: F.hex(F.substr(F.col("text"), (a + 1).cast("int"), (b - a).cast("int"))))
    left = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.unhex(F.array_join(gaps, "")))
    return whole.join(found, DOC, "left").select("id", F.length("text").cast("long").alias("n_bytes"), runs.alias("spans"), left.alias("kept"))
