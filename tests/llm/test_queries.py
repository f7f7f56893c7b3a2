"""The queries over whole tables and the pipeline, on small tables with odd rows and on empty ones."""
import random

import pytest

import corpus_pipeline
from wingspan.llm import queries

DOCUMENTS = "doc_id long, text string, lang string, source string, mix string, row string, found string"
COLUMNS = {
    "host_quality": ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    "repeated_text_removal": ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    "source_mix": ["doc_id", "size", "source_size", "target", "taken"],
    "curve_shards": ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"],
    "near_duplicate_groups": ["doc_id", "fingerprint", "component_id"],
    "license_labels": ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
    "secret_spans": ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
    "document_languages": ["doc_id", "held_out", "lang_pred", "score"],
    "similar_document_groups": ["doc_id", "n_shingles", "component_id"],
}
WORDS = {"xx": "the of and to in is that it was for".split(), "yy": "der die und ist nicht ein zu das von mit".split()}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """A collection of 120 documents in two languages with copies, leaks and odd rows, one without labels, and an empty one."""
    rng = random.Random(8)
    text = lambda lang: " ".join(rng.choice(WORDS[lang]) + str(rng.randrange(50)) * (rng.random() < 0.3) for _ in range(120))
    rows = [(i, text(lang), lang, f"source{i % 3}" if i % 7 else None, "m", "r", None) for i in range(120) for lang in [["xx", "yy"][i % 2]]]
    item = text("xx")[:200]
    rows += [(200, rows[0][1], "xx", "source0", "m", "r", "copy"), (201, f"{text('xx')} {item} {text('xx')}", "xx", "source1", "m", "r", "leak"),
             (202, None, None, None, None, None, None), (203, "", "xx", "", "m", "r", None), (None, text("yy"), "yy", "source2", "m", "r", "no id")]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    tables = {"full": docs, "unlabelled": docs.selectExpr(
        "doc_id", "text", "cast(null as string) lang", "source", "mix", "row", "found"), "empty": docs.limit(0)}
    found = {}
    for name, table in tables.items():
        found[name] = str(tmp_path_factory.mktemp(name))
        table.write.parquet(f"{found[name]}/documents.parquet")
        spark.createDataFrame([(1, item), (2, "yes"), (3, None)], "item_id long, text string").write.parquet(f"{found[name]}/benchmark.parquet")
    return found


@pytest.mark.parametrize("name", COLUMNS)
def test_queries_return_a_row_for_each_document(spark, folders, name):
    full, empty = (getattr(queries, name)(spark, folders[f]) for f in ("full", "empty"))
    assert full.columns[:len(COLUMNS[name])] == COLUMNS[name]
    assert full.count() == 125 and empty.count() == 0


def test_the_pipeline_drops_copies_and_leaks_only(spark, folders):
    found = corpus_pipeline.run(spark, folders["full"])
    assert found.columns == [*[c.split()[0] for c in DOCUMENTS.split(", ")], "shard"]
    before_mixing = spark.read.parquet(f"{folders['full']}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        before_mixing = stage(spark, before_mixing, folders["full"])
    assert sorted(r["doc_id"] or -1 for r in before_mixing.collect()) == sorted([-1, -1, *range(1, 120)])
    assert {r["shard"] for r in found.collect()} <= set(range(queries.N_SHARDS))


def test_the_pipeline_keeps_documents_when_none_has_a_language(spark, folders):
    assert corpus_pipeline.run(spark, folders["unlabelled"]).count() > 60
    assert corpus_pipeline.run(spark, folders["empty"]).count() == 0
