"""Token alignment against a byte-by-byte version, with the tokenizers' own libraries."""
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from wingspan.llm import token_alignment
from wingspan.llm.perfect_hash import PerfectHash

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
TEXTS = [None, "", " ", "a", "The quick brown fox", "the quick brown fox's tail, 12345 times", "<|endoftext|> and <s> are text here",
         "él niño 漢字 ﷺ 😀\n\n\ttabs  and   gaps", "▁ is a letter here", "<0x41> byte", "\x00 zero", "x" * 3000, "tail " * 500,
         "gap" + " " * 6000 + "end", "The quick brown fox"]


@pytest.fixture(scope="module")
def plainly():
    """Per text: its a tokens and b tokens as (id, bytes)."""
    a, b = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    found = []
    for text in TEXTS:
        said = (" " + (text or "")).encode()
        one = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(said.decode(), add_special_tokens=False).ids]
        two = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
               for i in b.encode(text or "")]
        same = text and all(b"".join(t for _, t in side) == said for side in (one, two))
        found.append((one, two) if same else ([], []))
    return found


def owners(tokens):
    return [at for at, (_, text) in enumerate(tokens) for _ in text]


def expected(plainly):
    links = [sorted(set(zip(owners(a), owners(b)))) for a, b in plainly]
    count = Counter((a[i][0], b[j][0]) for (a, b), found in zip(plainly, links) for i, j in found)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    rows = []
    for (a, b), found in zip(plainly, links):
        groups, i, j = [], 0, 0
        while i < len(a):
            left, right, x, y = [a[i]], [b[j]], len(a[i][1]), len(b[j][1])
            i, j = i + 1, j + 1
            while x != y:
                if x < y:
                    left.append(a[i]); x += len(a[i][1]); i += 1
                else:
                    right.append(b[j]); y += len(b[j][1]); j += 1
            groups.append(",".join(str(t) for t, _ in left) + "|" + ",".join(str(t) for t, _ in right))
        counts = [(count[a[i][0], b[j][0]], best[b[j][0]]) for i, j in found]
        rows.append((len(a), len(b), len(groups), len(found), sum(n == m for n, m in counts), sum(n for n, _ in counts), ";".join(groups)))
    return rows


@pytest.mark.parametrize("max_pairs", [4_000_000, 100])
def test_alignment(spark, plainly, max_pairs):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, a string, id int")
    found = token_alignment.align(docs.repartition(20), "doc_id", "text", *PATHS, max_pairs=max_pairs).orderBy("id").collect()
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert [tuple(r[n] for n in names) for r in found] == expected(plainly)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align(docs, "doc_id", "text", *PATHS).count() == 0
    nothing = spark.createDataFrame([(None, None)], "doc_id long, text string")
    assert [tuple(r) for r in token_alignment.align(nothing, "doc_id", "text", *PATHS).collect()] == [(None, 0, 0, 0, 0, 0, 0, "")]


def test_perfect_hash_fills_all_slots():
    keys = np.random.default_rng(3).integers(0, 2 ** 63, 50_000)
    hash = PerfectHash(keys)
    assert sorted(hash.slots(keys)) == list(range(len(np.unique(keys))))
    assert PerfectHash(keys[:0]).n == 0 and list(PerfectHash(keys[:0]).slots(keys[:2])) == [-1, -1]
