"""Source mixing and Hilbert-curve sharding."""
import random
from collections import Counter

from pyspark.sql import functions as F

from wingspan.llm import fair_mix, hilbert_shards

SCHEMA = "doc_id long, text string, lang string, source string, shard string, size string"


def rows(n):
    return [(i, "w " * (i % 7) if i % 11 else None, "en" if i % 3 else None, ["a", "b", None][i % 3] if i % 2 else "hot", "x", "y")
            for i in range(n)]


def test_curve_visits_every_cell_by_single_steps(spark):
    bits = 3
    cells = spark.range(8 ** bits).select(*[F.expr(f"cast(id div {8 ** i} % 8 as int)").alias(f"c{i}") for i in range(3)])
    found = cells.withColumn("at", hilbert_shards.hilbert_index([F.col(f"c{i}") for i in range(3)], bits)).orderBy("at").collect()
    assert [r["at"] for r in found] == list(range(8 ** bits))
    assert all(sum(abs(a[i] - b[i]) for i in range(3)) == 1 for a, b in zip(found, found[1:]))


def test_shards_hold_equal_counts_and_gapless_slots(spark):
    docs = spark.createDataFrame(rows(103) + rows(4), SCHEMA)  # four rows are repeated
    traits = [F.col("source"), F.length("text").cast("long")]
    found = hilbert_shards.shards(docs, "doc_id", traits, 10).collect()
    counts = Counter(r["shard"] for r in found)
    assert len(found) == 107 and set(counts) == set(range(10)) and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r["slot"] for r in found if r["shard"] == s) == list(range(n)) for s, n in counts.items())
    placed = hilbert_shards.with_shard(docs, "doc_id", traits, 10)
    assert placed.columns == ["doc_id", "text", "lang", "source", "size", "shard"]
    by_id = {r["id"]: r["shard"] for r in found}
    assert all(r["shard"] == by_id[r["doc_id"]] for r in placed.collect() if r["doc_id"] >= 4)


def test_texts_are_ranked_whole(spark):
    rng = random.Random(4)
    sources = [f"https://www.example.org/{i:02d}" for i in range(40)] + [None]
    values = [sources[int(rng.random() ** 2 * 41)] for _ in range(2000)]
    docs = spark.createDataFrame([(v,) for v in values], "source string")
    cell, = hilbert_shards.quantised([F.col("source")], docs, 3)
    found = {r["source"]: r["cell"] for r in docs.select("source", cell.alias("cell")).distinct().collect()}
    known = sorted(v for v in values if v)
    edges = {known[-(-len(known) * i // 8) - 1] for i in range(1, 8)}
    assert found == {v: sum(e < v for e in edges) if v else 0 for v in set(values)}


def test_rows_keep_columns_named_like_helpers(spark):
    docs = spark.createDataFrame(rows(60), SCHEMA).toDF("doc_id", "text", "copies", "source", "mix", "row")
    found = fair_mix.mixed(docs, "doc_id", "text", "source")
    assert found.columns == docs.columns and found.subtract(docs).isEmpty() and not found.isEmpty()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert hilbert_shards.shards(docs, "doc_id", [F.length("text")], 4).count() == 0
    assert hilbert_shards.with_shard(docs, "doc_id", [F.length("text")], 4).count() == 0
    assert fair_mix.mix(docs, "doc_id", "text", "source").count() == 0
    assert fair_mix.mixed(docs, "doc_id", "text", "source").count() == 0


def test_targets_are_capped_and_the_excess_is_shared():
    found = fair_mix.targets({"a": 10, "b": 1000, "c": 1000, "d": 0}, {"a": 5, "b": 1, "c": 2, "d": 9}, 2010)
    assert found == {"a": 30.0, "b": 660.0, "c": 1320.0, "d": 0.0}
    assert fair_mix.cyclic_weights([None, "b", "a", "é"]) == {"a": 1, "b": 2, "é": 3, None: 1}


def test_mix_takes_each_source_near_its_target(spark):
    docs = spark.createDataFrame(rows(3000), SCHEMA)
    found = fair_mix.mix(docs, "doc_id", "text", "source").collect()
    assert len(found) == 3000
    taken, target = Counter(), {}
    for r in found:
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    assert set(target) == {"a", "b", None, "hot"}
    assert all(abs(taken[s] - target[s]) <= 12 for s in target)
    again = {r["id"]: r["copies"] for r in fair_mix.mix(docs.repartition(7), "doc_id", "text", "source").collect()}
    assert again == {r["id"]: r["copies"] for r in found}
    copies = Counter(r["doc_id"] for r in fair_mix.mixed(docs, "doc_id", "text", "source").collect())
    assert copies == Counter({i: n for i, n in again.items() if n})
