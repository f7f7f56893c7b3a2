"""Operators that read whole texts, against plain versions on small rows, odd ones included."""
import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from wingspan.llm import (edit_decontam, host_rules, language_gru, license_scan, repeated_bytes, secret_scan,
                          simhash_trie)

RANDOM = random.Random(5)
SENTENCE = "the quick brown fox jumps over the lazy dog near the old river bank while seven ships sail north "


def prose(n):
    return " ".join("".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 8))) for _ in range(n))


def edited(text, n):
    words = text.split(" ")
    for _ in range(n):
        words[RANDOM.randrange(len(words))] = "edited"
    return " ".join(words)


BASE = prose(200)
# The licenses, passwords and keys below are made up for the test.
TEXTS = [
    None, "", " \n\t", "a", "Word", "é ü ñ", BASE, BASE, edited(BASE, 1), edited(BASE, 2), BASE[:300], BASE[100:700] + prose(30),
    SENTENCE * 30, SENTENCE, "a" * 500, "ab" * 400, "line one\nline one\r\nline one\n\n \n" * 5, prose(5000), "x" * 100 + prose(20) + "x" * 101,
    "Released under the MIT License, or mit-license; see the GNU General Public License.", "APACHE LICENSE apache license",
    "password: hunter22 TOKEN='abc' api_key = \"Zk3/x+Q9\" secret=token:abcdef", "id AKIA" + "A1B2C3D4E5F6G7H8 end AKIASHORT",
    "é" * 5 + " hash 0123456789abcdef0123456789abcdef0 and deadbeef", "key Zx9Qw8Er7Ty6Ui5Op4As3Df2Gh1 end",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "host" if i % 3 else None, "en", -1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, spans int")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_quality_counts_and_verdicts(docs, nothing):
    found = {r["id"]: r for r in host_rules.judge(docs, "doc_id", "text", "source").collect()}
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "failed"]
    assert {i: tuple(r[n] for n in names) for i, r in found.items()} == {i: plain.quality(t) for i, t in enumerate(TEXTS)}
    assert not any(r["kept"] for r in found.values() if r["failed"])
    assert host_rules.judge(nothing, "doc_id", "text", "source").count() == 0


def test_a_bad_host_loses_its_good_documents_and_a_small_one_keeps_them(spark):
    good = prose(60)
    rows = [(i, good if i % 10 == 0 else "short", "bad") for i in range(100)]
    rows += [(100 + i, good, f"good{i % 20}") for i in range(400)] + [(600, "short", "good0"), (601, good, None)]
    found = host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"), "doc_id", "text", "source")
    kept = {(r["host"], r["host_kept"]) for r in found.collect()}
    assert ("bad", False) in kept and all(ok for host, ok in kept if host != "bad")


def test_two_bad_documents_do_not_condemn_a_small_host(spark):
    good = prose(60)  # every host fails about one time in ten, so all differences are chance
    rows = [(i, "short" if i % 10 == 0 else good, f"host{i // (1 + i % 2)}") for i in range(2000)]
    rows += [(3000 + i, "short" if i else good, "unlucky") for i in range(3)]
    rows += [(4000 + i, "short" if i % 10 else good, "bad") for i in range(300)]
    judge = lambda some: {r["host"]: r["host_kept"] for r in host_rules.judge(
        spark.createDataFrame(some, "i long, t string, h string"), "i", "t", "h").collect()}
    assert all(judge(rows[:-300]).values())
    assert not judge(rows)["bad"]


def test_repeated_bytes(spark, docs, nothing):
    rows = docs.unionByName(docs.where("doc_id in (6, 12)"))  # a repeated row is not a copy of itself
    found = repeated_bytes.without_repeats(rows, "doc_id", "text").select(
        "id", "n_bytes", F.length("kept").alias("left"), F.size("spans").alias("runs"), F.sha2("kept", 256).alias("sha")).collect()
    assert len(found) == len(TEXTS) + 2
    assert {r["id"]: (r["n_bytes"], r["n_bytes"] - r["left"], r["runs"], r["sha"]) for r in found} == \
        plain.repeats_removed(list(enumerate(TEXTS)))
    assert repeated_bytes.without_repeats(nothing, "doc_id", "text").count() == 0


def test_near_duplicates(docs, nothing):
    prints = {i: plain.simhash(t) for i, t in enumerate(TEXTS)}
    for most in (20_000, 1):  # with one leaf to a node, the tries are followed by Spark down to their leaves
        found = simhash_trie.near_duplicates(docs, "doc_id", "text", max_leaves=most).collect()
        assert {r["id"]: r["fingerprint"] % 2 ** 64 for r in found} == prints
        assert {r["id"]: r["component"] for r in found} == plain.groups(prints)
    kept = simhash_trie.one_of_each(docs.unionByName(docs), "doc_id", "text")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(plain.groups(prints).values()))
    assert simhash_trie.near_duplicates(nothing, "doc_id", "text").count() == 0


def test_rows_without_an_id_or_with_a_repeated_one_are_judged_by_their_text(spark):
    a, b, c = prose(80), prose(80), prose(80)
    rows = [(None, a, 1), (None, b, 2), (None, b, 2), (7, a, 3), (7, c, 4), (7, c, 4), (9, c, 5), (0, prose(80), 6)]
    docs = spark.createDataFrame(rows, "i long, t string, key int")
    kept = simhash_trie.one_of_each(docs, "i", "t")
    assert kept.columns == docs.columns and sorted(r["key"] for r in kept.collect()) == [2, 3, 4, 6]


def test_tries_link_what_all_pairs_would():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 20, np.uint64)
    code = np.unique(np.concatenate([c ^ (np.uint64(1) << rng.integers(0, 64, 30, np.uint64)) ^
                                     (np.uint64(1) << rng.integers(0, 64, 30, np.uint64)) for c in centres]))
    roots = simhash_trie.join_tries(code, np.array([[0, len(code), 0, len(code)]]), 3)
    assert dict(enumerate(roots.tolist())) == plain.groups(dict(enumerate(code.tolist())))


def test_licenses(docs, nothing):
    found = license_scan.scan(docs.unionByName(docs.where("doc_id = 20")), "doc_id", "text").collect()
    names = ["n_words", "n_phrases", "first_phrase", "last_phrase", "phrase_labels"]
    assert len(found) == len(TEXTS) + 1
    assert {r["id"]: tuple(r[n] for n in names) for r in found} == {i: plain.license_places(t) for i, t in enumerate(TEXTS)}
    assert license_scan.scan(nothing, "doc_id", "text").count() == 0


def test_a_notice_with_a_changed_word_is_found(spark):
    notice = list(license_scan.NOTICES)[0]
    changed = notice.replace("free of charge", "free of any charge")
    words = notice.replace(",", "").split()
    spread = " ".join(f"{a} {b} zz zz" for a, b in zip(words, words[1:]))  # all pairs, but no notice
    backwards = " ".join(f"{a} {b}" for a, b in reversed(list(zip(words, words[1:]))))
    texts = [f"see: {changed}.", notice[:60], spread, backwards, f"{spread} {changed} {spread}", notice.replace("obtaining", "getting")]
    found = license_scan.scan(spark.createDataFrame(list(enumerate(texts, 1)), "i long, t string"), "i", "t")
    assert {r["id"]: r["labels"] for r in found.collect()} == {1: "mit-text", 2: "", 3: "", 4: "", 5: "mit-text", 6: "mit-text"}


def test_secrets(docs, nothing):
    found = secret_scan.scan(docs, "doc_id", "text")
    count = lambda kind: F.size(F.filter("forms", lambda p: p["kind"] == kind))
    rows = found.select("id", count("assign"), count("access"), count("hex"),
                        F.sha2(secret_scan.listed(F.col("forms")).cast("binary"), 256)).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {i: plain.secrets(t) for i, t in enumerate(TEXTS)}
    kinds = {r["id"]: r["k"] for r in found.select("id", F.col("spans.kind").alias("k")).collect()}
    assert kinds[24] == ["base64"] and not kinds[6]
    assert secret_scan.scan(nothing, "doc_id", "text").count() == 0


def test_secrets_of_a_text_with_very_many(spark):
    # Checksums and tokens are made up for the test, and more than one run of places long.
    rng, parts = random.Random(2), []
    for i in range(1500):
        parts.append(rng.choice(["token=", "secret: ", "", "é "]) + "".join(rng.choices("0123456789abcdef", k=rng.randint(5, 40))))
        parts.append("Zx9Qw8Er7Ty6Ui5Op4As3Df2Gh1" if i % 3 else "_")
    text = " ".join(parts)
    row = secret_scan.scan(spark.createDataFrame([(1, text)], "i long, t string"), "i", "t").first()
    count = lambda kind: sum(p["kind"] == kind for p in row["forms"])
    assert (count("assign"), count("access"), count("hex")) == plain.secrets(text)[:3]
    assert all(text[p["start"]:p["end"]] == p["found"] for p in row["spans"])
    assert sum(p["kind"] == "base64" for p in row["spans"]) == 1000
    added = [p for p in row["spans"] if p["kind"] in secret_scan.CLASSES]
    assert not any(a["start"] < p["end"] and p["start"] < a["end"] for a in added for p in row["forms"])


def test_random_keys_are_found_and_paths_are_not(spark):
    # All keys are made up for the test, from random characters.
    rng, base64 = random.Random(11), string.ascii_letters + string.digits + "+/"
    keys = ["".join(rng.choices(base64, k=40)) for _ in range(200)]
    lower = ["".join(rng.choices(string.ascii_lowercase + string.digits, k=n)) for n in (20, 24, 32) for _ in range(100)]
    paths = ["/usr/lib/python3/dist-packages/numpy", "see en/2019/03/12/some-title-of-a-page now", "/home/user/MyProjects/readme2"]
    texts = [f"aws_secret_access_key = {k}" for k in keys] + [f"KEY={k} end" for k in keys] + [f"id {k}." for k in lower] + paths
    found = secret_scan.scan(spark.createDataFrame(list(enumerate(texts)), "i long, t string"), "i", "t").collect()
    spans = {r["id"]: [p["found"] for p in r["spans"]] for r in found}
    whole = [spans[i] == [k] for i, k in enumerate(keys + keys + lower)]
    assert sum(whole[:400]) >= 396 and sum(whole[400:]) >= 297
    assert not any(spans[len(whole) + i] for i in range(len(paths)))


def test_sliding_entropy(spark):
    texts = ["Zx9Qw8Er7Ty6Ui5Op4As3Df2Gh1", "a" * 40, "abc", "abababababababababababcdefghijklmnopqrstuvwxyz0123"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(secret_scan.best_entropy(F.col("t"))).collect()
    assert [r[0] for r in found] == pytest.approx([plain.best_entropy(t) for t in texts])


def test_benchmark_items_with_few_edits_are_found(spark, docs, nothing):
    item = prose(40)
    noisy = item[:50] + "#" + item[51:120] + item[122:]
    rows = [(1, f"before {item.upper()} after"), (2, f"{prose(50)} {noisy} {prose(50)}"), (3, prose(300)), (4, None), (5, edited(item, 20))]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "short"), (10, prose(40))], "item_id long, text string")
    found = edit_decontam.contamination(texts, "doc_id", "text", bench, "item_id", "text").collect()
    assert {(r["id"], r["item"]) for r in found} == {(1, "7"), (2, "7")}
    assert {r["id"]: r["distance"] for r in found}[1] == 0 and {r["item_length"] for r in found} == {len(item)}
    again = edit_decontam.contamination(texts, "doc_id", "text", bench, "item_id", "text", min_chars=len(item)).collect()
    assert {r["id"] for r in again} == {1, 2}
    kept = edit_decontam.decontaminated(texts, "doc_id", "text", bench, "item_id", "text", block_chars=1)
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5]
    assert edit_decontam.contamination(nothing, "doc_id", "text", bench, "item_id", "text").count() == 0
    assert edit_decontam.decontaminated(docs, "doc_id", "text", bench.limit(0), "item_id", "text").count() == len(TEXTS)


def test_short_benchmark_items_are_found_between_word_boundaries(spark):
    items = [(1, "Who wrote Hamlet?"), (2, "中国的首都是哪里？"), (3, "yes"), (4, "是的"), (5, None), (6, "art of war in china")]
    texts = [(1, "Q: who wrote  HAMLET. A: ..."), (2, "问题中国的首都是哪里呢"), (3, "yes, 是的, who wrote hamlets"), (4, "start of war in china"), (None, "Who wrote Hamlet")]
    bench, docs = spark.createDataFrame(items, "i long, t string"), spark.createDataFrame(texts, "d long, t string")
    found = edit_decontam.contamination(docs, "d", "t", bench, "i", "t").collect()
    assert {(r["id"], r["item"], r["item_length"]) for r in found} == {(1, "1", 16), (2, "2", 24), (3, "3", 3), (3, "4", 6), (None, "1", 16)}
    assert {(r["start"], r["end"]) for r in found if r["id"] in (1, 2)} == {(2, 18), (2, 10)}
    # Documents are dropped for telling items only, unless short ones are asked for.
    left = lambda **options: [r["d"] for r in edit_decontam.decontaminated(docs, "d", "t", bench, "i", "t", **options).collect()]
    assert left() == [3, 4] and left(min_length=1) == [4]


def test_edit_distance():
    for _ in range(200):
        item, text = ("".join(RANDOM.choices("ab", k=RANDOM.randint(1, n))) for n in (8, 14))
        best = min(plain.distance(item, text[a:b]) for a in range(len(text) + 1) for b in range(a, len(text) + 1))
        assert edit_decontam.best_match(item, text)[0] == best


def test_language_network(spark, docs, nothing):
    words = {"xx": "the of and to in is that", "yy": "der die und ist nicht ein zu"}
    text = lambda lang: " ".join(RANDOM.choices(words[lang].split(), k=60))
    rows = [(text(lang), lang) for lang in words for _ in range(120)] + [(None, "xx"), ("", "yy"), ("the", None)]
    learned = spark.createDataFrame(rows, "text string, lang string")
    network = language_gru.fit(learned, "text", "lang")
    tests = spark.createDataFrame([(text("xx"), "xx"), (text("yy") * 50, "yy"), (None, "und"), ("12 - 34", "und"), ("", "und")], learned.schema)
    found = tests.select("lang", language_gru.identify(F.col("text"), network).alias("f")).collect()
    assert all(r["f"]["language"] == r["lang"] and 0 <= r["f"]["score"] <= 1 for r in found)
    assert language_gru.with_known_language(tests, "text", network).count() == 2
    assert language_gru.fit(nothing, "text", "lang") is None
    assert language_gru.with_known_language(docs, "text", None).count() == len(TEXTS)
    assert docs.select(language_gru.identify(F.col("text"), None)["language"]).distinct().collect()[0][0] == "und"


def test_copies_do_not_crowd_out_other_excerpts(spark):
    texts = [prose(60) for _ in range(40)]
    rows = spark.createDataFrame([(t, "xx") for t in texts for _ in range(30)], "text string, lang string")
    assert len(set(language_gru.sample(rows, "text", "lang", 20, 7))) == 20


def test_network_gradients():
    rng = np.random.default_rng(1)
    network = language_gru.Network.new(["a", "b", "c"], 4, 1)
    for part in (network.forward, network.backward):
        part.inputs, part.hidden = part.inputs.astype(float), part.hidden.astype(float)
    network.output = network.output.astype(float)
    data, truth = rng.integers(1, 200, (7, 5)).astype(np.uint8), rng.integers(0, 3, 5)
    data[5:, 1] = 0
    _, gradients = network.loss_gradients(data, truth)
    for weight, gradient in zip(network.weights(), gradients):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weight[at] += 1e-3
        up, _ = network.loss_gradients(data, truth)
        weight[at] -= 2e-3
        down, _ = network.loss_gradients(data, truth)
        weight[at] += 1e-3
        assert (up - down) / 2e-3 == pytest.approx(gradient[at], rel=1e-3)
