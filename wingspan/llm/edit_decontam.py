"""Benchmark decontamination by pigeonhole edit matching.

A benchmark item that stands in a document with at most ``e`` edits keeps at
least one of ``e + 1`` pieces unchanged. So each item is cut into that many
pieces, an Aho-Corasick automaton finds all exact pieces in one pass over a
document, and around each hit the whole item is compared with Myers'
bit-parallel edit distance. Short items are a single piece, which has to stand
between word boundaries.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HIT = [T.StructField("item", T.StringType()), T.StructField("distance", T.IntegerType()),
       T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("item_length", T.IntegerType())]
# Thai, Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words. One of their characters says about
# as much as three Latin letters.
SPACELESS = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
# Edits are allowed in items of at least so many characters, and shorter ones must stand exactly.
MIN_CHARS = 40
# Items that say less than so many Latin letters, such as "yes" or "in the end", stand in clean documents too. They
# are reported with their length, but no document is dropped for them.
MIN_LENGTH = 16
LETTERS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def plain(text: str) -> str:
    """Lower-case words with single spaces between them; ASCII signs count as spaces."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS).split()).decode()


def in_word(c: str) -> bool:
    return unicodedata.category(c)[0] in "LMN"


def bare(item: str) -> str:
    """``item`` without the signs around it, such as a full-width question mark."""
    held = [i for i, c in enumerate(item) if in_word(c)]
    return item[held[0]:held[-1] + 1] if held else ""


def item_length(item: str) -> int:
    """The characters of a plain text; those of scripts without spaces count three."""
    return len(item) + 2 * len(SPACELESS.findall(item))


def boundary(text: str, at: int) -> bool:
    """Whether a word can start or end at ``at``."""
    sides = text[max(at - 1, 0):at + 1]
    return at in (0, len(text)) or not all(map(in_word, sides)) or bool(SPACELESS.search(sides))


def budget(item: str, error_rate: float, min_chars: int = MIN_CHARS) -> int:
    return int(len(item) * error_rate) if len(item) >= min_chars else 0


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` near-equal pieces of ``item``, each with its offset."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """The smallest edit distance of ``item`` to a part of ``text``, and where the first such part ends.

    Myers' algorithm: one integer holds a whole column of the distance table as
    steps up and down, one bit per character of the item.
    """
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score = full, 0, len(item)
    best, end = score, 0
    for at, c in enumerate(text, 1):
        match = masks.get(c, 0)
        diagonal = ((match & up) + up ^ up) | match | down
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        score += bool(plus & top) - bool(minus & top)
        plus, minus = plus << 1 & full, minus << 1 & full  # a part may start anywhere, so the top row is 0
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        if score < best:
            best, end = score, at
    return best, end


def automaton(items: list[tuple[str, str]], error_rate: float, min_chars: int = MIN_CHARS):
    found: dict[str, list[tuple[int, int]]] = {}
    for k, (_, item) in enumerate(items):
        for offset, piece in pieces(item, budget(item, error_rate, min_chars)):
            found.setdefault(piece, []).append((k, offset))
    machine = ahocorasick.Automaton()
    for piece, places in found.items():
        machine.add_word(piece, (len(piece), places))
    machine.make_automaton()
    return machine


def matches(text: str, items: list[tuple[str, str]], machine, error_rate: float, min_chars: int = MIN_CHARS
            ) -> Iterator[tuple[str, int, int, int, int]]:
    """For each item found in ``text`` its id, distance, place and length, the best place if there are several."""
    windows: dict[int, list[list[int]]] = {}
    exact: dict[int, int] = {}
    for end, (length, places) in machine.iter(text):
        for k, offset in places:
            item = items[k][1]
            if len(item) < min_chars:
                if k not in exact and boundary(text, end + 1 - length) and boundary(text, end + 1):
                    exact[k] = end + 1
                continue
            errors = budget(item, error_rate, min_chars)
            start = end + 1 - length - offset
            a, b = max(0, start - errors), min(len(text), start + len(item) + errors)
            known = windows.setdefault(k, [])
            if known and a <= known[-1][0] + 2 * errors and b >= known[-1][0]:  # another piece of the same place
                known[-1] = [min(a, known[-1][0]), max(b, known[-1][1])]
            else:
                known.append([a, b])
    for k, end in exact.items():
        yield items[k][0], 0, end - len(items[k][1]), end, item_length(items[k][1])
    for k, places in windows.items():
        id, item = items[k]
        best = None
        for a, b in places:
            distance, end = best_match(item, text[a:b])
            if distance <= budget(item, error_rate, min_chars) and (best is None or distance < best[0]):
                best = distance, a + end
            if distance == 0:
                break
        if best:
            yield id, best[0], max(0, best[1] - len(item)), best[1], item_length(item)


def searched(text: str, min_chars: int = MIN_CHARS) -> str:
    """What is looked for of an item's text; empty if it has no letters or digits."""
    item = plain(text)
    return item if len(item) >= min_chars else bare(item)


def blocks(benchmark: DataFrame, item_id: str, item_text: str, min_chars: int, block_chars: int
           ) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of bounded size, brought to the driver one block at a time."""
    block, size = [], 0
    rows = benchmark.select(F.col(item_id).cast("string").alias("i"), F.col(item_text).alias("t")).distinct()
    for row in rows.where(F.col("t").isNotNull()).toLocalIterator():
        item = searched(row["t"], min_chars)
        if item:
            block.append((row["i"], item))
            size += len(item)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def contamination(docs: DataFrame, id: str, text: str, benchmark: DataFrame, item_id: str, item_text: str,
                  error_rate: float = 0.05, min_chars: int = MIN_CHARS, block_chars: int = 4_000_000) -> DataFrame:
    """One row per document and benchmark item that it holds.

    Columns: ``id``, ``item`` (the item's id as text), ``distance`` in edits,
    ``start`` and ``end`` of the place in the document's plain text, and
    ``item_length`` (characters; those of scripts without spaces count three).
    Up to ``error_rate`` edits per character of the item are allowed. Items of
    fewer than ``min_chars`` characters must stand exactly, between word
    boundaries; very short ones stand in clean documents too, which their
    length tells. Null texts and items without a letter or digit match
    nothing. A repeated row gives repeated results. A benchmark larger than
    ``block_chars`` is matched block by block, each against all documents.
    """
    keyed = docs.where(F.col(text).isNotNull()).select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text"))
    schema = T.StructType([keyed.schema["id"], *HIT])

    def search(items):
        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            machine = automaton(items, error_rate, min_chars)
            for batch in batches:
                rows = [(i, *hit) for i, t in zip(batch["id"], batch["text"])
                        for hit in matches(plain(t.decode("utf-8", "replace")), items, machine, error_rate, min_chars)]
                yield pd.DataFrame(rows, columns=["id", *[f.name for f in HIT]])
        return find

    found = None
    for items in blocks(benchmark, item_id, item_text, min_chars, block_chars):
        part = keyed.mapInPandas(search(items), schema)
        found = part if found is None else found.unionByName(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def decontaminated(docs: DataFrame, id: str, text: str, benchmark: DataFrame, item_id: str, item_text: str,
                   error_rate: float = 0.05, min_chars: int = MIN_CHARS, block_chars: int = 4_000_000,
                   min_length: int = MIN_LENGTH) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item of at least ``min_length`` (see ``contamination``).

    Each row is decided by its own text where it is read, so texts do not move
    and null or repeated ids make no difference. Null texts hold no item.
    """
    def holds(items):
        @F.pandas_udf("boolean")
        def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            machine = automaton(items, error_rate, min_chars)
            for batch in texts:
                yield pd.Series([t is not None and any(True for _ in matches(
                    plain(t.decode("utf-8", "replace")), items, machine, error_rate, min_chars)) for t in batch], dtype=bool)
        return found

    for items in blocks(benchmark, item_id, item_text, min_chars, block_chars):
        telling = [(i, item) for i, item in items if item_length(item) >= min_length]
        if telling:
            docs = docs.where(~holds(telling)(F.col(text).cast("binary")))
    return docs
