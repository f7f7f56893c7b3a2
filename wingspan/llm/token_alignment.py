"""How the tokens of two tokenizers lie on each other, in every text and over the whole collection.

Both tokenizers cut the same bytes. Between two neighbouring cuts of either one
lies exactly one pair of overlapping tokens, a link. Links are counted over all
texts: the different pairs get slots by a minimal perfect hash, every task adds
up its links in a dense vector indexed by slot, and the vectors are summed in a tree.
A second pass aligns every text again and looks up the counts of its links.

The number of different pairs is limited by the vocabularies, not by the texts.
Pairs beyond ``max_pairs`` are handled in further blocks, one after the other.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wingspan.llm.frames import stored
from wingspan.llm.perfect_hash import PerfectHash

CHARS_AT_ONCE = 1_000_000
TOKENS_AT_ONCE = 200_000
PAIRS_HELD = 1_000_000
SLOTS_A_PIECE = 65_536
VECTORS_AT_ONCE = 16
# How byte-level vocabularies cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The fast encoder's pattern engine runs out of stack on very long runs of white space.
LONG_GAP = 5_000
GAP = re.compile(r"\s{%d}" % LONG_GAP)


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevel:
    """A byte-level BPE vocabulary file (JSON) whose merges are in the order of their ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        letters, special = byte_letters(), {t["content"] for t in data["added_tokens"]}
        vocabulary = data["model"]["vocab"]
        made = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in data["model"]["merges"]]
        if any(a >= b for a, b in pairwise(made)):
            raise ValueError(f"{path}: merges are not in the order of their ids")
        ranks = {bytes(letters[c] for c in token): id for token, id in vocabulary.items() if token not in special}
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, id in ranks.items():
            self.bytes[id] = token
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.path = path

    @cached_property
    def patient(self) -> Tokenizer:
        """A slower encoder that takes any run of white space."""
        found = Tokenizer.from_file(self.path)
        found.encode_special_tokens = True
        return found

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.patient.encode(t, add_special_tokens=False).ids if len(t) > LONG_GAP and GAP.search(t)
                else self.encoding.encode_ordinary(t) for t in texts]


class Pieces:
    """A sentencepiece model with byte fallback."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [self._bytes(i) for i in range(self.model.get_piece_size())]

    def _bytes(self, id: int) -> bytes:
        piece = self.model.id_to_piece(id)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(id) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(1)
def tokenizers(byte_level: str, pieces: str) -> tuple[ByteLevel, Pieces]:
    return ByteLevel(byte_level), Pieces(pieces)


def slices(sizes: list[int], limit: int) -> Iterator[slice]:
    """Consecutive items whose sizes sum up to ``limit`` or little more."""
    start, total = 0, 0
    for i, size in enumerate(sizes, 1):
        total += size
        if total >= limit or i == len(sizes):
            yield slice(start, i)
            start, total = i, 0


def encoded(docs: DataFrame, id: str, text: str, byte_level: str, pieces: str) -> DataFrame:
    """``id`` and the token ids ``a`` and ``b`` as packed 32-bit numbers; none where the tokens' bytes are not the text's."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = tokenizers(byte_level, pieces)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for part in slices([len(t) for t in texts], CHARS_AT_ONCE):
                rows = []
                for t, *tokens in zip(texts[part], both[0].encode([" " + t for t in texts[part]]), both[1].encode(texts[part])):
                    said = b" " + t.encode()
                    same = t and all(b"".join(map(v.bytes.__getitem__, ids)) == said for v, ids in zip(both, tokens))
                    rows.append([np.array(ids if same else [], "<u4").tobytes() for ids in tokens])
                yield pd.DataFrame(rows, columns=["a", "b"]).assign(id=batch["id"].iloc[part].to_numpy())[["id", "a", "b"]]

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInPandas(encode, f"id {kind}, a binary, b binary")


class Links:
    """The links of some texts. ``pair`` is a link's token pair as one number, ``cut`` where each text's links end."""

    def __init__(self, a: list[bytes], b: list[bytes], widths: tuple[np.ndarray, np.ndarray]):
        self.tokens = [np.frombuffer(b"".join(side), "<u4").astype(np.int64) for side in (a, b)]
        self.counts = [np.fromiter(map(len, side), np.int64, len(side)) // 4 for side in (a, b)]
        self.ends = [np.cumsum(w[t]) for w, t in zip(widths, self.tokens)]  # texts have the same bytes on both sides
        total = int(self.ends[0][-1]) if len(self.ends[0]) else 0
        mark = np.zeros(total + 1, np.uint8)
        mark[self.ends[0]] |= 1
        mark[self.ends[1]] |= 2
        cuts = np.flatnonzero(mark)
        by_a, by_b = mark[cuts] & 1, mark[cuts] >> 1
        at = [np.cumsum(by, dtype=np.int64) - by for by in (by_a, by_b)]
        self.pair = self.tokens[0][at[0]] * len(widths[1]) + self.tokens[1][at[1]]
        self.common = cuts[(by_a & by_b).astype(bool)]
        text_end = np.concatenate([[0], self.ends[0]])[np.cumsum(self.counts[0])]
        self.cut = np.searchsorted(cuts, text_end, "right")
        self.group_cut = np.searchsorted(self.common, text_end, "right")

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.cut], prepend=0)

    def groups(self, names: list[str]) -> list[str]:
        """Each text's groups of tokens between common cuts, as ``a1,a2|b1;a3|b2,b3``."""
        group = [np.searchsorted(self.common, ends) for ends in self.ends]
        upto = [np.concatenate([[0], np.searchsorted(ends, self.common, "right")]) for ends in self.ends]
        last = [np.isin(ends, self.common, assume_unique=True) for ends in self.ends]
        said = np.empty(len(self.tokens[0]) + len(self.tokens[1]), np.int64)
        said[np.arange(len(group[0])) + upto[1][group[0]]] = self.tokens[0] * 3 + last[0]
        said[np.arange(len(group[1])) + upto[0][group[1] + 1]] = self.tokens[1] * 3 + 2 * last[1]
        ends = np.cumsum(self.counts[0] + self.counts[1]).tolist()
        said = said.tolist()
        return ["".join(map(names.__getitem__, said[i:j]))[:-1] for i, j in pairwise([0, *ends])]


def linked(batches: Iterator[pd.DataFrame], paths: tuple[str, str]) -> Iterator[tuple[pd.DataFrame, Links]]:
    widths = tuple(np.fromiter(map(len, v.bytes), np.int64, len(v.bytes)) for v in tokenizers(*paths))
    for batch in batches:
        for part in slices(batch["a"].map(len).tolist(), 4 * TOKENS_AT_ONCE):
            rows = batch.iloc[part]
            yield rows, Links(rows["a"].tolist(), rows["b"].tolist(), widths)


def different_pairs(tokens: DataFrame, paths: tuple[str, str]) -> DataFrame:
    def enumerate_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.empty(0, np.int64)
        for _, links in linked(batches, paths):
            seen = np.union1d(seen, links.pair)
            if len(seen) > PAIRS_HELD:
                yield pd.DataFrame({"pair": seen})
                seen = np.empty(0, np.int64)
        yield pd.DataFrame({"pair": seen})

    return tokens.select("a", "b").mapInPandas(enumerate_pairs, "pair long").distinct()


class PairTable:
    """Pairs by slot, and how many links hold each."""

    def __init__(self, pairs: np.ndarray):
        self.hash = PerfectHash(pairs)
        self.pairs = np.empty(len(pairs), np.int64)
        self.pairs[self.hash.slots(pairs)] = pairs
        self.counts = np.zeros(len(pairs), np.int64)

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slots of those ``pairs`` that are in the table, and which ones they are."""
        if not len(self.pairs):
            return np.empty(0, np.int64), np.zeros(len(pairs), bool)
        slot = self.hash.slots(pairs)
        known = (slot >= 0) & (self.pairs[slot] == pairs)
        return slot[known], known


def summed(vectors: DataFrame) -> DataFrame:
    """Add up the vectors of all tasks, a few at a time, until there is one for each piece."""
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(v, np.int64) for v in rows["counts"]], axis=0)
        return rows.iloc[:1].assign(counts=[total.tobytes()])

    vectors = stored(vectors, "vectors")
    while not vectors.where("task > 0").isEmpty():
        vectors = vectors.withColumn("task", F.floor(F.col("task") / VECTORS_AT_ONCE).cast("int"))
        vectors = stored(vectors.groupBy("task", "piece").applyInPandas(add, "task int, piece int, counts binary"), "vectors")
    return vectors


def counted(tokens: DataFrame, table: PairTable, paths: tuple[str, str]) -> DataFrame:
    """How many links of all texts hold each pair of the table, by slot, in pieces."""
    shared = tokens.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = shared.value.counts.copy()
        for _, links in linked(batches, paths):
            counts += np.bincount(shared.value.find(links.pair)[0], minlength=len(counts))
        pieces = range(0, len(counts), SLOTS_A_PIECE)
        yield pd.DataFrame({"task": TaskContext.get().partitionId(), "piece": range(len(pieces)),
                            "counts": [counts[i:i + SLOTS_A_PIECE].tobytes() for i in pieces]})

    return summed(tokens.select("a", "b").mapInPandas(count, "task int, piece int, counts binary"))


def align(docs: DataFrame, id: str, text: str, byte_level: str, pieces: str, max_pairs: int = 4_000_000) -> DataFrame:
    """One row per text: ``id``, numbers of tokens, groups and links, and how common its links are.

    Side a is the byte-level vocabulary file ``byte_level``, reading a space and the text; side b is
    the sentencepiece model ``pieces``, which adds that space itself. Both paths must exist on
    every executor. Special tokens in a text are plain text. ``groups`` lists the token ids between
    common cuts: ``a1,a2|b1;a3|b2,b3``. A link's count is how many links of the whole collection
    join the same two ids. ``count_sum`` adds these up, and ``n_best`` counts the links with the
    highest count of their b id, ties included.

    Texts that are null or empty, and those that a tokenizer changes, have no tokens: zeros and no
    groups. Repeated rows count and stay repeated. Other columns are not read.
    """
    paths, spark = (byte_level, pieces), docs.sparkSession
    tokens = stored(encoded(docs, id, text, *paths), "tokens", compression="zstd")
    pairs = stored(different_pairs(tokens, paths), "pairs")
    blocks, n_b = max(1, -(-pairs.count() // max_pairs)), len(tokenizers(*paths)[1].bytes)

    def block_table(block: int, counts: DataFrame | None = None) -> PairTable:
        """The block's pairs, about ``max_pairs`` numbers, with their counts if these are known."""
        table = PairTable(pairs.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).toPandas()["pair"].to_numpy(np.int64))
        if counts is not None:
            table.counts = np.frombuffer(b"".join(r["counts"] for r in counts.orderBy("piece").collect()), np.int64)
        return table

    best, sums = np.zeros(n_b, np.int64), []
    for block in range(blocks):
        sums.append(counted(tokens, block_table(block), paths))
        table = block_table(block, sums[-1])
        np.maximum.at(best, table.pairs % n_b, table.counts)
    best = spark.sparkContext.broadcast(best)
    kind = docs.schema[id].dataType.simpleString()

    def look_up(table, describe: bool):
        def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            names = [f"{i}{mark}" for i in range(max(len(v.bytes) for v in tokenizers(*paths))) for mark in ",|;"]
            for rows, links in linked(batches, paths):
                slot, known = table.value.find(links.pair)
                counts = np.zeros(len(links.pair), np.int64)
                counts[known] = table.value.counts[slot]
                rows = rows.assign(count_sum=rows["count_sum"] + links.per_text(counts), n_best=rows["n_best"]
                                   + links.per_text(known & (counts == best.value[links.pair % n_b])))
                yield rows if not describe else rows.drop(columns=["a", "b"]).assign(
                    n_a=links.counts[0], n_b=links.counts[1], n_groups=np.diff(links.group_cut, prepend=0),
                    n_links=np.diff(links.cut, prepend=0), groups=links.groups(names))
        return of

    found = tokens.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for block in range(blocks):
        table = spark.sparkContext.broadcast(block_table(block, sums[block]))
        if block < blocks - 1:
            found = stored(found.mapInPandas(look_up(table, False), found.schema), "counts", compression="zstd")
    return found.mapInPandas(look_up(table, True), f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                                   "count_sum long, groups string")
