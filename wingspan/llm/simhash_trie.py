"""Near-duplicate documents by SimHash and a self-join of binary tries.

Fingerprints of 64 bits that differ in at most ``max_bits`` bits agree in at
least one of ``max_bits + 1`` equal blocks. So every fingerprint goes into one
binary trie for each block, rotated so that the block comes first, and two
leaves of a trie are compared only below the node of their common block. From
there the trie is joined with itself: pairs of nodes are followed downwards
together, the bits in which they differ are added up, and a pair is given up
as soon as they exceed the budget.

Spark follows the top of tries whose nodes hold many leaves, eight bits at a
time, and deals out the remaining pairs of nodes to tasks that finish them.
Equal fingerprints are one leaf, so large groups of copies cost nothing here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingspan.llm.components import components
from wingspan.llm.frames import joined_words, stored

BITS = 64
WORDS_AT_ONCE = 200_000
PAIRS_AT_ONCE = 1_000_000
LEAVES_AT_ONCE = 500_000


def simhash(text: bytes | None, shingle: int, seed: int) -> int:
    """Bit i is set if it is set in more than half of the shingles' XXH64 hashes; 0 without words."""
    words = text.lower().split() if text else []  # lower-cases A-Z only
    ones, total = np.zeros(BITS, np.int64), max(len(words) - shingle + 1, min(len(words), 1))
    for i in range(0, total, WORDS_AT_ONCE):
        buffer, starts, ends = joined_words(words[i:i + WORDS_AT_ONCE + shingle - 1])
        last = ends[shingle - 1:] if len(ends) >= shingle else ends[-1:]
        hash = xxhash.xxh64_intdigest
        h = np.fromiter((hash(buffer[a:b], seed) for a, b in zip(starts.tolist(), last.tolist())), "<u8", len(last))
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """The text's SimHash as a long with the same 64 bits."""
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle, seed) for t in batch], dtype="int64")

    return of(text.cast("binary"))


def prefix(code: Column, depth: int) -> Column:
    return F.shiftrightunsigned(code, BITS - depth)


def node_pairs(leaves: DataFrame, block: int, max_bits: int, max_leaves: int) -> DataFrame:
    """The leaves of ``leaves`` (turn, code, id) dealt to pairs of trie nodes (``node``, ``side``).

    A node that holds more than ``max_leaves`` is followed further down: its
    children are paired with each other and kept while they differ in few
    enough bits.
    """
    counts = leaves.groupBy("turn", prefix(F.col("code"), block).alias("a")).agg(F.count(F.lit(1)).alias("n"))
    level = counts.select("turn", "a", F.col("a").alias("b"), F.col("n").alias("na"), F.col("n").alias("nb"))
    dealt, depth = [], block
    while True:
        level = stored(level, f"pairs{depth}")
        large = F.col("na") + F.col("nb") > 2 * max_leaves
        deepest = depth + 8 > BITS
        ready = level if deepest else level.where(~large)
        node = F.xxhash64("turn", F.lit(depth), "a", "b").alias("node")
        sides = ready.select("turn", node, F.explode(F.when(F.col("a") == F.col("b"), F.array(
            F.struct(F.col("a").alias("p"), F.lit(2).alias("side")))).otherwise(F.array(
                F.struct(F.col("a").alias("p"), F.lit(0).alias("side")),
                F.struct(F.col("b").alias("p"), F.lit(1).alias("side"))))).alias("s")).select("turn", "node", "s.*")
        keyed = leaves.withColumn("p", prefix(F.col("code"), depth))
        dealt.append(keyed.join(sides, ["turn", "p"]).select("node", "side", "code", "id"))
        if deepest or level.where(large).isEmpty():
            break
        open_pairs = level.where(large).select("turn", "a", "b")
        depth += 8
        nodes = (leaves.groupBy("turn", prefix(F.col("code"), depth).alias("kid")).agg(F.count(F.lit(1)).alias("n"))
                 .withColumn("up", F.shiftrightunsigned("kid", 8)))
        left = nodes.select("turn", F.col("up").alias("a"), F.col("kid").alias("ka"), F.col("n").alias("na"))
        right = nodes.select("turn", F.col("up").alias("b"), F.col("kid").alias("kb"), F.col("n").alias("nb"))
        level = (open_pairs.join(left, ["turn", "a"]).join(right, ["turn", "b"])
                 .where((F.col("ka") <= F.col("kb")) | (F.col("a") != F.col("b")))
                 .where(F.bit_count(F.col("ka").bitwiseXOR(F.col("kb"))) <= max_bits)
                 .select("turn", F.col("ka").alias("a"), F.col("kb").alias("b"), "na", "nb"))
    out = dealt[0]
    for more in dealt[1:]:
        out = out.unionByName(more)
    return out


def merge(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the sets of ``i`` and ``j`` pairwise; every entry of ``roots`` points to its set's root."""
    while True:
        a, b = roots[i], roots[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := roots[roots], roots):
            roots[:] = up


def join_tries(code: np.ndarray, spans: np.ndarray, max_bits: int) -> np.ndarray:
    """For each leaf a representative of the leaves it is linked with.

    ``code`` holds sorted runs, and a row of ``spans`` is a pair of them: where
    each starts and ends. Pairs of nodes are split bit by bit. They are handled
    in blocks, the deepest first, so memory is bounded however many pairs there are.
    """
    roots = np.arange(len(code))
    start = np.column_stack([spans, np.zeros(len(spans), np.int64)])
    work = [(0, start[i:i + PAIRS_AT_ONCE]) for i in range(0, len(start), PAIRS_AT_ONCE)]
    while work:
        depth, f = work.pop()
        single = (f[:, 1] - f[:, 0] == 1) & (f[:, 3] - f[:, 2] == 1)
        i, j = f[single, 0], f[single, 2]
        near = np.bitwise_count(code[i] ^ code[j]) <= max_bits
        merge(roots, i[near], j[near])
        f = f[~single]
        if not len(f):
            continue
        ones = np.concatenate([[0], np.cumsum((code >> np.uint64(BITS - 1 - depth)) & np.uint64(1), dtype=np.int64)])
        a0, a1, b0, b1, gap = f.T
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = a0 == b0
        kids = np.concatenate([
            np.column_stack([a0, am, b0, bm, gap]), np.column_stack([am, a1, bm, b1, gap]),
            np.column_stack([a0, am, bm, b1, gap + 1]),
            np.column_stack([am, a1, b0, bm, gap + 1])[~same]])  # a node paired with itself has this pair already
        kids = kids[(kids[:, 0] < kids[:, 1]) & (kids[:, 2] < kids[:, 3]) & (kids[:, 4] <= max_bits)]
        kids = kids[~((kids[:, 0] == kids[:, 2]) & (kids[:, 1] - kids[:, 0] == 1))]  # a leaf and itself
        work += [(depth + 1, kids[i:i + PAIRS_AT_ONCE]) for i in range(0, len(kids), PAIRS_AT_ONCE)]
    return roots


def linked(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links (a, b) among the leaves of whole nodes."""
    code = rows["code"].to_numpy(np.int64).view(np.uint64)
    node, side, id = (rows[c].to_numpy(np.int64) for c in ("node", "side", "id"))
    order = np.lexsort((code, side, node))
    code, node, side, id = code[order], node[order], side[order], id[order]
    cut = np.flatnonzero(np.concatenate([[True], (node[1:] != node[:-1]) | (side[1:] != side[:-1])]))
    end = np.append(cut[1:], len(node))
    alone, first = side[cut] == 2, side[cut] == 0
    pairs = np.flatnonzero(first)  # the other side of a pair is the next run
    spans = np.concatenate([np.column_stack([cut, end, cut, end])[alone & (end - cut > 1)],
                            np.column_stack([cut[pairs], end[pairs], cut[pairs + 1], end[pairs + 1]])])
    roots = join_tries(code, spans.astype(np.int64), max_bits)
    joined = np.flatnonzero(roots != np.arange(len(roots)))
    return pd.DataFrame({"a": id[joined], "b": id[roots[joined]]})


def links(dealt: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect the same leaves as all pairs within ``max_bits`` would.

    A task takes its nodes in order, a bounded number of leaves at a time.
    """
    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= LEAVES_AT_ONCE:
                rows = pd.concat(held)
                last = (rows["node"] == rows["node"].iloc[-1]).to_numpy()  # may go on in the next batch
                if not last.all():
                    yield linked(rows[~last], max_bits)
                held, n = [rows[last]], int(last.sum())
        if n:
            yield linked(pd.concat(held), max_bits)

    return dealt.repartition("node").sortWithinPartitions("node").mapInPandas(follow, "a long, b long")


def leaf_roots(leaves: DataFrame, max_bits: int, max_leaves: int) -> DataFrame:
    """``leaf`` and ``root``, the smallest leaf it is linked with, for all linked leaves (fingerprint, leaf)."""
    block, code = BITS // (max_bits + 1), F.col("fingerprint")
    turns = leaves.select(F.col("leaf").alias("id"), F.explode(F.array(*[F.struct(
        F.lit(i).alias("turn"), (F.shiftleft(code, i * block).bitwiseOR(F.shiftrightunsigned(code, BITS - i * block))
                                 if i else code).alias("code")) for i in range(max_bits + 1)])).alias("t")).select("id", "t.*")
    found = links(node_pairs(stored(turns, "leaves"), block, max_bits, max_leaves), max_bits)
    return components(found).withColumnRenamed("id", "leaf")


def near_duplicates(docs: DataFrame, id: str, text: str, shingle: int = 3, max_bits: int = 3, seed: int = 42,
                    max_leaves: int = 20_000) -> DataFrame:
    """One row per document: ``id``, ``fingerprint`` and ``component``, the smallest id it is linked with.

    ``id`` must be a whole number. Two documents are linked if their
    fingerprints differ in at most ``max_bits`` bits; texts without words, null
    included, have fingerprint 0 like any other. Links join over any number of
    documents. Repeated rows stay repeated. Other columns are not read.
    """
    prints = stored(docs.select(F.col(id).cast("long").alias("id"), fingerprint(F.col(text), shingle, seed)
                                .alias("fingerprint")), "fingerprints")
    leaves = prints.where(F.col("id").isNotNull()).groupBy("fingerprint").agg(F.min("id").alias("leaf"))
    roots = leaf_roots(leaves, max_bits, max_leaves)
    known = leaves.join(roots, "leaf", "left").select("fingerprint", F.coalesce("root", "leaf").alias("component"))
    return prints.join(known, "fingerprint", "left").select("id", "fingerprint", "component")


def one_of_each(docs: DataFrame, id: str, text: str, shingle: int = 3, max_bits: int = 3, seed: int = 42,
                max_leaves: int = 20_000) -> DataFrame:
    """The rows of ``docs`` with one of each group of near duplicates (see ``near_duplicates``), that with the smallest id.

    A row without an id stays if no row of its group has one. Rows may repeat
    an id: each is judged by its own text, and of rows equal in id and text
    that stay, one does.
    """
    number = F.col(id).cast("long")
    key = F.struct(F.coalesce(number, F.lit(0).cast("long")).alias("number"),
                   F.xxhash64(number.isNull(), F.col(text)).alias("twin")).alias("key")
    prints = stored(docs.select(number.isNull().alias("unnamed"), key, fingerprint(F.col(text), shingle, seed).alias("fingerprint")),
                    "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min(F.struct("unnamed", "key")).alias("first"))
    roots = leaf_roots(firsts.select("fingerprint", F.col("fingerprint").alias("leaf")), max_bits, max_leaves)
    kept = (firsts.join(roots, F.col("fingerprint") == F.col("leaf"), "left").groupBy(F.coalesce("root", "fingerprint"))
            .agg(F.min("first").alias("first")).select("first.key.*"))
    rows = docs.select(F.struct("*").alias("row"), key).select("row", "key.*")
    return rows.join(kept, ["number", "twin"]).dropDuplicates(["number", "twin"]).select("row.*")
