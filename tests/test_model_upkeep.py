"""Calibrated probabilities, replacement of a model and drift of scored rows."""
import math
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from tests.helpers import D, util_df
from wingspan.ml import pipeline as P
from wingspan.operators import drift
from wingspan.plans import matrix, model, upkeep
from wingspan.plans.common import Inputs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A copy of the small tables that tests may add rows to."""
    source, target = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), str(tmp_path_factory.mktemp("fleet"))
    for t in ("sensor_files", "maintenanceevents"):
        shutil.copy(f"{source}/{t}.parquet", f"{target}/{t}.parquet")
    spark.read.parquet(f"{source}/aircraftutilization.parquet").write.parquet(f"{target}/aircraftutilization.parquet")
    return target


def test_probabilities_match_observed_rates(spark, folder):
    found = upkeep.model_calibrated(spark, folder).orderBy("score").collect()
    split = model.train_test_split(spark, folder)
    test = split.where("split = 'test'").agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    assert (sum(r["rows"] for r in found), sum(r["positives"] for r in found)) == tuple(test)
    assert len({r["score"] for r in found}) == len(found)
    chances = [r["probability"] for r in found]
    assert chances == sorted(chances) and all(0 <= c <= 1 and 0 <= r["score"] <= 1 for c, r in zip(chances, found))
    n, p = split.agg(F.count("*"), F.avg("label")).first()
    mean = sum(r["probability"] * r["rows"] for r in found) / test[0]
    assert abs(mean - test[1] / test[0]) <= 16 * math.sqrt(p * (1 - p) / n)
    saved = upkeep.latest(Inputs(spark, folder), "model_calibrated")
    rows = P.probabilities(saved, matrix.scoring_matrix(spark, folder)).collect()  # rows without labels
    assert rows and all(0 <= r["probability"] <= 1 for r in rows)


def test_a_better_candidate_replaces_the_model(spark, folder):
    in_use = model.saved_model(Inputs(spark, folder))[2]
    found = {r["model"]: r for r in upkeep.model_retrain(spark, folder).collect()}
    rows = matrix.training_matrix_build(spark, folder)
    size = lambda test: rows.where(test).count()
    assert found["current"]["train_rows"] == size("flight_date <= '2024-06-24'")
    assert found["candidate"]["train_rows"] == size("flight_date <= '2024-11-24'")
    for r in found.values():
        assert r["test_rows"] == size("flight_date >= '2024-12-01'") == r["tp"] + r["fp"] + r["tn"] + r["fn"]
        assert r["test_positives"] == size("flight_date >= '2024-12-01' and label = 1")
    assert found["candidate"]["chosen"] == (found["candidate"]["accuracy"] > found["current"]["accuracy"]) != found["current"]["chosen"]
    assert model.saved_model(Inputs(spark, folder))[2] == in_use
    kept = upkeep.latest(Inputs(spark, folder), "model_retrain")
    again = {r["model"]: r for r in upkeep.model_retrain(spark, folder, eval_from="2100-01-01", current=kept).collect()}
    assert again["current"]["chosen"] and again["current"]["train_rows"] is None and again["candidate"]["accuracy"] is None


def test_drift_is_the_largest_gap_between_shares(spark):
    rng = random.Random(3)
    draw = lambda n, top: [(D(2024, 1 + rng.randrange(2), 1), float(rng.randrange(top)), rng.randrange(3)) for _ in range(n)]
    trained, scored = draw(80, 9), draw(60, 14)
    frame = lambda rows: spark.createDataFrame(rows, "month date, a double, b int")
    found = drift.drift(drift.value_counts(frame(scored), ["a", "b"], "month"), drift.value_counts(frame(trained), ["a", "b"])).collect()
    assert len(found) == 4
    for r in found:
        at = 1 if r["feature"] == "a" else 2
        new, old = [x[at] for x in scored if x[0] == r["month"]], [x[at] for x in trained]
        share = lambda xs, top: sum(x <= top for x in xs) / len(xs)
        assert r["drift"] == pytest.approx(max(abs(share(new, x) - share(old, x)) for x in new + old))
        assert (r["scored_rows"], r["training_rows"]) == (len(new), len(old))
        assert (r["scored_mean"], r["training_mean"]) == pytest.approx((sum(new) / len(new), sum(old) / len(old)))
    same = drift.drift(drift.value_counts(frame(trained).withColumn("month", F.lit(D(2024, 1, 1))), ["a"], "month"),
                       drift.value_counts(frame(trained), ["a"])).first()
    assert same["drift"] == 0


def test_new_rows_leave_the_training_side_of_the_drift_report(spark, folder):
    trained = lambda: {tuple(r) for r in upkeep.scoring_drift_report(spark, folder).select("feature", "training_rows", "training_mean").collect()}
    before = trained()
    assert {r[1] for r in before} == {matrix.training_matrix_build(spark, folder).count()}
    util_df(spark, [("ZZ-AAA", D(2024, 12, 1), 99.0, 9, 9.0)]).write.mode("append").parquet(f"{folder}/aircraftutilization.parquet")
    assert trained() == before
