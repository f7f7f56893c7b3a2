"""Groups of documents that share most of their word n-grams, by a join of hashed pieces.

A document is the set of its distinct word n-grams. Two documents are linked
if their sets' intersection is at least ``percent`` percent of their union,
which bounds the number of n-grams that only one of them has by
``(100 - percent) / (100 + percent)`` of their sizes' sum.

Sizes are cut into overlapping bands, so that any two documents that can be
linked share a band. In a band every n-gram falls into one piece, and a piece
is known by the hash of all its n-grams, so each n-gram that two documents do
not share changes one piece. With ``d`` such n-grams allowed and ``p`` pieces,
linked documents agree in ``p - d`` pieces or more. Pieces are ranked by how
many n-grams they have, and the ``d + 1`` fullest of each document are its
keys: linked documents have at least one in common. Documents that have no
text in common practically never share one, however many there are.

Documents that share a key are compared by a short parity sketch whose
Hamming distance is a lower bound of the number of n-grams not shared. What
passes is verified on the sets themselves. A group of near copies holds more
links than documents, so at first each document only proposes its nearest one
outside its own group. Once that joins no more groups, all pairs that still lie
in different groups are verified.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wingspan.llm.components import components
from wingspan.llm.frames import stored
from wingspan.llm.perfect_hash import mixed

SHORT_BITS = 1024
WORDS_HELD = 1_000_000
ROWS_AT_ONCE = 200_000
SPARE_PIECES = 1.25
DIGESTS_HELD = 1_000_000


class WordHashes(dict):
    """XXH64 of each word, kept for the next text."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_HELD:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def ngram_set(text: bytes | None, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct ``n``-grams; of the whole text if it has fewer words."""
    words = text.lower().split() if text else []  # lower-cases A-Z only
    if not words:
        return np.empty(0, np.uint64)
    word = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    length = min(n, len(words))
    found = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        found = mixed(found + word[i:len(words) - length + 1 + i])
    return np.unique(found)


@lru_cache
def bands(percent: int) -> tuple[list[int], list[int]]:
    """The smallest and the largest set size of each band.

    A document in ``[start, next start)`` finds every larger one that it can be linked with in the same band.
    """
    starts = [1]
    while starts[-1] < 2 ** 40:
        starts.append(2 * starts[-1])
    return starts[:-1], [100 * (s - 1) // percent for s in starts[1:]]


def keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """The keys of a set in all its bands."""
    size, found = len(grams), []
    starts, ends = bands(percent)
    band = bisect_right(starts, size) - 1
    while band >= 0 and ends[band] >= size:
        unshared = lambda both: (100 - percent) * both // (100 + percent)
        pieces = int(SPARE_PIECES * unshared(2 * ends[band])) + 1
        piece = ((grams >> np.uint64(32)) % np.uint64(pieces)).astype(np.int64)
        held = np.zeros(pieces, np.uint64)
        np.add.at(held, piece, grams)
        key = mixed(held + mixed(np.arange(pieces, dtype=np.uint64) + np.uint64(band << 40)))
        rank = np.lexsort((key, -np.bincount(piece, minlength=pieces)))
        found.append(key[rank[:unshared(size + min(ends[band], 100 * size // percent)) + 1]])
        band -= 1
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def short_sketch(grams: np.ndarray) -> bytes:
    odd = np.bincount((grams >> np.uint64(20) & np.uint64(SHORT_BITS - 1)).astype(np.int64), minlength=SHORT_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def sketched(docs: DataFrame, id: str, text: str, n: int, percent: int) -> DataFrame:
    """``id``, ``n_grams``, ``content`` (a digest of the set), ``keys`` and ``short`` of every document.

    Rows without an id, and those whose set came before in the same task, have no keys.
    """
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, seen, none = WordHashes(), set(), np.empty(0, np.int64)
        for batch in batches:
            rows = []
            for value, named in zip(batch["text"], batch["id"].notna()):
                grams = ngram_set(value, n, hashes)
                content = hashlib.md5(grams.tobytes()).digest()
                new = named and content not in seen
                if new:
                    if len(seen) >= DIGESTS_HELD:
                        seen.clear()
                    seen.add(content)
                rows.append((len(grams), content, keys(grams, percent).view(np.int64) if new else none, short_sketch(grams)))
            yield pd.concat([batch[["id"]], pd.DataFrame(rows, batch.index, ["n_grams", "content", "keys", "short"])], axis=1)

    return docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("binary").alias("text")).mapInPandas(
        sketch, "id long, n_grams long, content binary, keys array<long>, short binary")


def meetings(sketches: DataFrame, chosen: DataFrame, max_rows: int) -> DataFrame:
    """``id`` and ``place`` of all ``chosen`` documents (row, id) that share a key with another.

    Keys with more than ``max_rows`` documents are cut into blocks; each pair
    of blocks is a place of its own, where only documents of different
    ``block`` are compared unless both blocks are the same one. Near copies
    share many keys. Keys that the very same documents share count once. Most
    keys belong to one row only, so the rows are chosen after those are gone.
    """
    same_key, members = Window.partitionBy("key"), [F.bit_xor(F.xxhash64(F.lit(i), "row")) for i in (1, 2)]
    n = F.count(F.lit(1)).over(same_key)
    shared = sketches.select(F.explode("keys").alias("key"), "row").repartition("key")  # without the hashes below
    shared = shared.select("row", n.alias("n"), *[m.over(same_key).alias(f"m{i}") for i, m in enumerate(members)])
    shared = shared.where("n > 1").select("row", F.xxhash64("n", "m0", "m1").alias("key")).distinct()
    counted = shared.join(chosen, "row").select("id", "key", n.alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / max_rows).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    return (counted.select("id", "key", own.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
            .select("id", "block", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("place"),
                    (F.col("block") == F.col("other")).alias("same")))


def near_rows(rows: pd.DataFrame, percent: int, nearest: bool) -> pd.DataFrame:
    """Pairs (a, b) of the rows of each place that lie in different groups and may be linked."""
    rows = rows.sort_values(["place", "id"], ignore_index=True)
    place, id, group, size, block = (rows[c].to_numpy(np.int64) for c in ("place", "id", "group", "n_grams", "block"))
    same = rows["same"].to_numpy(bool)
    sketch = np.frombuffer(b"".join(rows["short"]), np.uint64).reshape(len(rows), -1)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    last = np.repeat(np.append(first[1:], len(rows)), np.diff(np.append(first, len(rows))))
    best, partner = np.full(len(rows), SHORT_BITS + 1), np.full(len(rows), -1)
    i, step, found = np.arange(len(rows)), 0, [np.empty((0, 2), np.int64)]
    while len(i):
        step += 1
        i = i[i + step < last[i]]
        j = i + step
        fit = (group[i] != group[j]) & (same[i] & same[j] | (block[i] != block[j]))
        a, b = i[fit], j[fit]
        fit = 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
        a, b = a[fit], b[fit]
        apart = np.bitwise_count(sketch[a] ^ sketch[b]).sum(1, dtype=np.int64)
        fit = apart * (100 + percent) <= (100 - percent) * (size[a] + size[b])
        a, b, apart = a[fit], b[fit], apart[fit]
        if nearest:
            for x, y in ((a, b), (b, a)):
                closer = apart < best[x]
                best[x[closer]], partner[x[closer]] = apart[closer], y[closer]
        else:
            found.append(np.column_stack([id[a], id[b]]))
    if nearest:
        a = np.flatnonzero(partner >= 0)
        found.append(np.column_stack([id[a], id[partner[a]]]))
    pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def near_pairs(met: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of documents to verify. A task takes its places in order, a bounded number of rows at a time."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= ROWS_AT_ONCE:
                rows = pd.concat(held)
                open_place = (rows["place"] == rows["place"].iloc[-1]).to_numpy()  # may go on in the next batch
                if not open_place.all():
                    yield near_rows(rows[~open_place], percent, nearest)
                held, n = [rows[open_place]], int(open_place.sum())
        if n:
            yield near_rows(pd.concat(held), percent, nearest)

    return met.repartition("place").sortWithinPartitions("place").mapInPandas(compare, "a long, b long").distinct()


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets have the similarity.

    ``sets`` (id, text, n) names each set by its text and the length of its n-grams, which takes half the room of their hashes.
    """
    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            linked = []
            for text_a, text_b, n in zip(batch["text_a"], batch["text_b"], batch["n"]):
                a, b = ngram_set(text_a, n, hashes), ngram_set(text_b, n, hashes)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.loc[np.array(linked, bool), ["a", "b"]]

    first = sets.select(F.col("id").alias("a"), F.col("text").alias("text_a"), "n")
    second = sets.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    partners = second.join(pairs.select("b"), "b", "left_semi")  # later rounds have few pairs and need few sets
    return pairs.join(first, "a").join(partners, "b").mapInPandas(similar, "a long, b long")


def similar_documents(docs: DataFrame, id: str, text: str, n: int = 5, percent: int = 80,
                      max_rows: int = 4096) -> DataFrame:
    """One row per document: ``id``, ``n_grams`` and ``component``, the smallest id it is linked with.

    ``id`` must be a whole number. Words are divided by ASCII white space, and
    A-Z count as a-z. A text with fewer than ``n`` words is one n-gram; a text
    without words, null included, has none and is linked with nothing. Links
    join over any number of documents. Repeated rows stay repeated, and rows
    without an id get the component of their equals, or none. Other columns are
    not read. N-grams are told apart by 64-bit hashes.
    """
    all_docs = stored(sketched(docs, id, text, n, percent).withColumn("row", F.monotonically_increasing_id()), "sketches")
    firsts = stored(all_docs.where("id is not null and n_grams > 0").groupBy("content").agg(
        F.min("id").alias("first"), F.min("row").alias("row")), "firsts")  # the first row of a set has its keys
    chosen = stored(firsts.groupBy(F.col("first").alias("id")).agg(F.min("row").alias("row")), "chosen")
    met = stored(meetings(all_docs.where("n_grams > 0"), chosen, max_rows), "meetings")
    compared = all_docs.select("row", "n_grams", "short").join(chosen.join(met, "id", "left_semi"), "row")
    compared = stored(compared.drop("row"), "compared")
    rows = met.join(compared, "id").withColumn("group", F.col("id"))
    sets, links, roots, verified_before, nearest = None, None, None, None, True
    while True:
        pairs = near_pairs(rows, percent, nearest)
        if verified_before is not None:  # a refuted pair is proposed again and again
            pairs = pairs.join(verified_before, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        verified_before = pairs if verified_before is None else verified_before.unionByName(pairs)
        if sets is None:  # whoever is near anyone is in these pairs, so nothing else is needed from here on
            wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "wanted")
            sets = stored(docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
                          .join(wanted, "id", "left_semi").dropDuplicates(["id"]).withColumn("n", F.lit(n)), "sets")
            met = stored(met.join(wanted, "id", "left_semi"), "meetings")
            compared = stored(compared.join(wanted, "id", "left_semi"), "compared")
        new = stored(verified(pairs, sets, percent), "links")
        joined = not new.isEmpty()
        if joined:
            links = new if links is None else links.unionByName(new)
            roots = stored(components(links), "roots")
        if not nearest:
            break
        nearest = joined
        grouped = compared.withColumn("group", F.col("id")) if roots is None else compared.join(roots, "id", "left").select(
            compared["*"], F.coalesce("root", "id").alias("group"))
        placed = met.join(grouped.select("id", "group"), "id")
        sides = placed.groupBy("place").agg(F.min("group").alias("least"), F.max("group").alias("most"))
        rows = met.join(sides.where("least < most").select("place"), "place", "left_semi").join(grouped, "id")
    named = firsts.select("content", F.col("first").alias("group"))
    if roots is not None:
        named = firsts.join(roots.withColumnRenamed("id", "first"), "first", "left").select(
            "content", F.coalesce("root", "first").alias("group"))
    return all_docs.select("id", "n_grams", "content").join(named, "content", "left").select(
        "id", "n_grams", F.when(F.col("n_grams") > 0, F.col("group")).otherwise(F.col("id")).alias("component"))
