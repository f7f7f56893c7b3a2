"""Documents that share most of their n-grams, against a comparison of all pairs."""
import random

import numpy as np
import pytest

from tests.llm import plain
from wingspan.llm import jaccard_join

RANDOM = random.Random(11)


def prose(n):
    return [f"w{RANDOM.randrange(3000)}" for _ in range(n)]


def copies(words, n, most):
    """Copies with up to ``most`` words replaced, so that some are linked and some are not."""
    for _ in range(n):
        copy = list(words)
        for at in RANDOM.sample(range(len(copy)), RANDOM.randrange(most)):
            copy[at] = f"new{RANDOM.randrange(10 ** 6)}"
        yield " ".join(copy)


def texts():
    base, passage = prose(150), prose(60)
    found = [None, "", " \n ", "One", "one", "one two", "One two", "one two three four", "one two three four five"]
    found += list(copies(base, 120, 8)) + [" ".join(base)] * 3
    found += [" ".join(prose(80) + passage) for _ in range(20)]
    for n in (6, 7, 13, 40, 900):
        found += list(copies(prose(n), 6, max(2, n // 30)))
    return found + [" ".join(prose(20000))] * 2


def expected(rows, n, percent):
    sets = {}
    for id, text in rows:
        words = plain.WORD.findall(plain.ascii_lower(text))
        sets[id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("n, percent, max_rows", [(4, 85, 4096), (5, 80, 16)])
def test_groups_equal_those_of_all_pairs(spark, n, percent, max_rows):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], "doc_id long, text string, id string, keys string").repartition(3)
    found = jaccard_join.similar_documents(docs, "doc_id", "text", n, percent, max_rows).collect()
    assert len(found) == len(rows)
    assert {r["id"]: (r["n_grams"], r["component"]) for r in found} == expected(rows, n, percent)


def test_no_pair_is_verified_twice(spark, monkeypatch):
    seen, verified = [], jaccard_join.verified

    def watched(pairs, sets, percent):
        seen.append({tuple(r) for r in pairs.select("a", "b").collect()})
        return verified(pairs, sets, percent)
    monkeypatch.setattr(jaccard_join, "verified", watched)
    base = prose(150)
    docs = spark.createDataFrame(list(enumerate(copies(base, 60, 12))), "doc_id long, text string")
    jaccard_join.similar_documents(docs, "doc_id", "text", 4, 85).count()
    assert len(seen) > 1 and len(set().union(*seen)) == sum(map(len, seen))


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    text = " ".join(prose(30))
    rows = [(5, text), (5, text), (None, text), (None, "alone here"), (3, text), (7, None)]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, schema), "doc_id", "text").collect()
    assert sorted(((r["id"], r["component"]) for r in found), key=str) == sorted(
        [(5, 3), (5, 3), (None, 3), (None, None), (3, 3), (7, 7)], key=str)
    assert jaccard_join.similar_documents(spark.createDataFrame([], schema), "doc_id", "text").count() == 0


def test_linked_sizes_share_a_band():
    for percent in (80, 85, 99):
        starts, ends = map(np.array, jaccard_join.bands(percent))
        for a in [*range(1, 400), 10 ** 6]:
            b = 100 * a // percent
            assert ((starts <= a) & (b <= ends)).any()


def test_sets_without_common_ngrams_share_no_key():
    random = np.random.default_rng(5)
    found = [jaccard_join.keys(random.integers(0, 2 ** 64, 300, np.uint64), 85) for _ in range(4000)]
    _, times = np.unique(np.concatenate(found), return_counts=True)
    assert times.max() == 1


def test_a_link_holds_for_copies_of_either_text(spark):
    base = prose(200)
    near = " ".join(base[:-1] + ["other"])
    rows = [(None, near), (9, near), (9, near), (4, near), (None, " ".join(base)), (7, " ".join(base)), (8, " ".join(base))]
    for tasks in (1, 7):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(tasks)
        assert {r["component"] for r in jaccard_join.similar_documents(docs, "doc_id", "text", 4, 85).collect()} == {4}
