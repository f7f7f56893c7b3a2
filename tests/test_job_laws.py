"""Jobs without a DuckDB statement, checked by their laws and by brute force on the given tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from wingspan.plans import matrix, model, sensors, streams
from wingspan.plans.duckdb_sql import SCORING_MATRIX, SENSOR_FILE_READINGS, SENSOR_MEANS_STORE
from tests.frames import diff, duckdb_rows


@pytest.fixture(scope="module")
def src(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_split_and_balance_laws(spark, src):
    m = sorted(map(tuple, matrix.training_matrix_build(spark, src).collect()))
    split = sorted(map(tuple, model.train_test_split(spark, src).collect()))
    n = len(m)
    assert sorted(r[:-1] for r in split) == m
    train = [r for r in split if r[-1] == "train"]
    assert abs(len(train) / n - 0.7) <= 4.5 * math.sqrt(0.21 / n)
    assert sorted(map(tuple, model.train_test_split(spark, src).collect())) == split
    balanced = sorted(map(tuple, model.balanced_training_set(spark, src).collect()))
    assert sum(r[6] == 1 for r in balanced) == sum(r[6] == 1 for r in train)
    train_rows = {r[:-1] for r in train}
    assert all(r in train_rows for r in balanced)


def test_training_and_scoring_laws(spark, src):
    metrics = model.model_train_evaluate(spark, src).first()
    n = matrix.training_matrix_build(spark, src).count()
    assert metrics["tp"] + metrics["fp"] + metrics["tn"] + metrics["fn"] == metrics["test_rows"]
    assert metrics["train_rows"] + metrics["test_rows"] == n
    assert metrics["weighted_recall"] == pytest.approx(metrics["accuracy"])
    assert metrics["test_error"] == pytest.approx(1 - metrics["accuracy"])
    scored = model.score_from_date(spark, src, "2024-12-01")
    assert not diff(scored.drop("prediction"), duckdb_rows(SCORING_MATRIX, src))
    assert scored.where("prediction not in (0, 1)").count() == 0
    first = sorted(map(tuple, scored.collect()))
    assert sorted(map(tuple, model.score_from_date(spark, src, "2024-12-01").collect())) == first
    run_all = sorted(map(tuple, model.forecast_run_all(spark, src, "store", "2024-12-01").collect()))
    assert [r[:-1] for r in run_all] == [r[:-1] for r in first]


def test_holdout_and_per_aircraft(spark, src):
    hold = model.holdout_predictions(spark, src)
    metrics = model.model_train_evaluate(spark, src).first()
    counts = {(r["label"], r["prediction"]): r["count"]
              for r in hold.groupBy("label", "prediction").count().collect()}
    assert counts.get((1, 1), 0) == metrics["tp"] and counts.get((0, 1), 0) == metrics["fp"]
    assert counts.get((0, 0), 0) == metrics["tn"] and counts.get((1, 0), 0) == metrics["fn"]
    assert hold.where("(probability_1 > 0.5 and prediction = 0) or "
                      "(probability_1 < 0.5 and prediction = 1)").count() == 0
    per = {r["aircraft_id"]: r for r in model.per_aircraft_accuracy(spark, src).collect()}
    for r in hold.groupBy("aircraft_id").agg(
            F.count("*").alias("n"), F.count_if(F.col("label") == F.col("prediction")).alias("c")
    ).collect():
        assert per[r["aircraft_id"]]["test_rows"] == r["n"]
        assert per[r["aircraft_id"]]["correct"] == r["c"]


def test_model_studies(spark, src):
    imp = {r["feature"]: r["importance"] for r in model.feature_importances(spark, src).collect()}
    assert set(imp) == {"flight_hours", "flight_cycles", "delayed_minutes"}
    assert all(0 <= v <= 1 for v in imp.values())
    assert sum(imp.values()) == pytest.approx(1.0) or sum(imp.values()) == 0
    sweep = model.tree_depth_sweep(spark, src).collect()
    assert [r["max_depth"] for r in sorted(sweep, key=lambda r: r["max_depth"])] == list(range(1, 11))
    assert len({r["tp"] + r["fp"] + r["tn"] + r["fn"] for r in sweep}) == 1
    assert all(r["n_nodes"] <= 2 ** (r["max_depth"] + 1) - 1 for r in sweep)
    factors = model.sampling_factor_sweep(spark, src).collect()
    assert len({r["tp"] + r["fp"] + r["tn"] + r["fn"] for r in factors}) == 1
    negatives = model.train_test_split(spark, src).where("split = 'train' and label = 0").count()
    assert [r["kept_negatives"] for r in factors if r["factor"] == 0.0] == [negatives]
    cv = model.cross_validated_tree(spark, src).collect()
    assert sum(r["chosen"] for r in cv) == 1
    assert all((r["test_accuracy"] is None) != r["chosen"] for r in cv)
    with_sensor = model.model_with_sensor_feature(spark, src).first()
    assert with_sensor["features"] == ["flight_hours", "flight_cycles", "delayed_minutes",
                                       "sensor_avg"]


def test_backtest_months(spark, src):
    m = matrix.training_matrix_build(spark, src)
    rows = model.backtest_by_month(spark, src).collect()
    for r in rows:
        month = m.where(F.trunc("flight_date", "month") == F.lit(r["month"]))
        assert r["test_rows"] == month.count()
        assert r["test_positives"] == month.where("label = 1").count()
        assert r["train_rows"] == m.where(F.date_add("flight_date", 7) <= F.lit(r["month"])).count()


def test_ranking_and_monitoring(spark, src):
    top = model.top_risk_aircraft(spark, src, "2024-12-01", 3).collect()
    by_day = {}
    for r in top:
        by_day.setdefault(r["flight_date"], []).append(r)
    for rows in by_day.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(a["probability_1"] >= b["probability_1"] for a, b in zip(rows, rows[1:]))
        assert len({r["aircraft_id"] for r in rows}) == len(rows)
    rates = model.prediction_rate_by_day(spark, src, "2024-12-01").collect()
    scored = duckdb_rows(SCORING_MATRIX, src)
    assert sum(r["scored"] for r in rates) == len(scored)
    assert all(r["positive_share"] == pytest.approx(r["predicted_positive"] / r["scored"])
               for r in rates)


def test_sensor_approximations(spark, src):
    readings = duckdb_rows(SENSOR_FILE_READINGS, src)
    q = {(r["aircraft_id"], r["flight_date"]): r for r in
         sensors.sensor_quantiles_approx(spark, src).collect()}
    for (aircraft, day), grp in readings.groupby(["aircraft_id", "flight_date"]):
        values = sorted(grp["value"])
        n = len(values)
        row = q[(aircraft, day.date() if hasattr(day, "date") else day)]
        assert row["n_readings"] == n
        for quant, col in ((0.5, "p50"), (0.95, "p95")):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - math.ceil(quant * n)) for r in ranks) <= max(1, 0.01 * n)
    means = duckdb_rows(SENSOR_MEANS_STORE, src)
    approx = {r["flight_date"]: r for r in
              sensors.distinct_aircraft_per_day_approx(spark, src).collect()}
    exact = readings.groupby("flight_date").agg(a=("aircraft_id", "nunique"),
                                                f=("file_name", "nunique"))
    for day, r in exact.iterrows():
        got = approx[day.date() if hasattr(day, "date") else day]
        assert abs(got["aircraft_est"] - r["a"]) <= 0.05 * r["a"]
        assert abs(got["files_est"] - r["f"]) <= 0.05 * r["f"]
    assert len(means) > 0


def test_stream_jobs_on_tables(spark, src):
    labels = streams.maintenance_stream_labels(spark, src)
    multi = matrix.training_matrix_build(spark, src)
    assert labels.count() > 0 and multi.count() > 0
    scored = streams.streaming_scoring(spark, src, "2024-12-01")
    assert not diff(scored.drop("prediction"), duckdb_rows(SCORING_MATRIX, src))
