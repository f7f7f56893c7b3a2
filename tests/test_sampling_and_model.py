"""Repeatable split and balancing, the model pipeline, LIBSVM text and the means store.

Matrices here are made up for the test; labels follow simple rules so the
expected model behaviour is known.
"""

import datetime as dt
import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from wingspan import schemas
from wingspan.ml import pipeline as P
from wingspan.operators import sampling
from wingspan.settings import ForecastParams
from wingspan.sources import archive, libsvm

COLS = "aircraft_id string, flight_date date, flight_hours double, flight_cycles int, " \
       "delayed_minutes int, sensor_avg double, label int"


def _matrix(spark, n, positive, dm=lambda i, lab: 60 if lab else 0, fc=lambda i, lab: 1 + i % 9):
    rows = []
    for i in range(n):
        lab = int(positive(i))
        rows.append((f"ZZ-A{chr(65 + i % 26)}{chr(65 + (i // 26) % 26)}",
                     dt.date(2020, 1, 1) + dt.timedelta(days=i // 676), float(i % 13) / 4,
                     fc(i, lab), dm(i, lab), 50.0 + i % 7, lab))
    return spark.createDataFrame(rows, COLS)


def test_split_is_repeatable_and_partition_free(spark):
    m = _matrix(spark, 3000, lambda i: i % 5 == 0)
    a = {tuple(r[:-1]): r[-1] for r in sampling.assign_split(m).drop("_sample_draw").collect()}
    b = {tuple(r[:-1]): r[-1] for r in
         sampling.assign_split(m.repartition(7)).drop("_sample_draw").collect()}
    assert a == b
    n = len(a)
    share = sum(v == "train" for v in a.values()) / n
    assert abs(share - 0.7) <= 4.5 * math.sqrt(0.21 / n)


def test_identical_rows_get_their_own_draws(spark):
    row = ("ZZ-AAA", dt.date(2020, 1, 1), 1.0, 1, 1, 50.0, 0)
    m = spark.createDataFrame([row] * 400, COLS)
    sides = [r["split"] for r in sampling.assign_split(m).collect()]
    assert 0 < sides.count("test") < 400


def test_keep_fraction():
    assert sampling.negative_keep_fraction(20, 80, 1.7) == pytest.approx(0.34)
    assert sampling.negative_keep_fraction(70, 30, 1.7) == 1.0
    assert sampling.negative_keep_fraction(5, 95, 0) == 1.0
    with pytest.raises(ValueError, match="no positive"):
        sampling.negative_keep_fraction(0, 100, 1.7)


def test_balance_keeps_every_positive(spark):
    m = sampling.assign_split(_matrix(spark, 4000, lambda i: i % 5 == 0))
    train = m.where("split = 'train'")
    kept, f = sampling.balance(train)
    p = train.where("label = 1").count()
    n = train.where("label = 0").count()
    assert kept.where("label = 1").count() == p
    k = kept.where("label = 0").count()
    assert abs(k - f * n) <= 4.5 * math.sqrt(n * f * (1 - f)) + 1
    assert kept.join(train, list(train.columns), "left_anti").count() == 0


def _fit(spark, m, params=ForecastParams()):
    split = sampling.assign_split(m, params)
    idx = P.fit_indexers(split, params)
    balanced, _ = sampling.balance(split.where("split = 'train'"), params=params)
    return P.fit_model(idx, balanced, params), split


def test_separable_data_is_learned(spark):
    model, split = _fit(spark, _matrix(spark, 1500, lambda i: i % 4 == 0))
    metrics = P.metrics(P.predict(model, split.where("split = 'test'"))).first()
    assert metrics["accuracy"] == 1.0
    assert metrics["weighted_recall"] == pytest.approx(metrics["accuracy"])


def test_positive_majority_keeps_original_labels(spark):
    m = _matrix(spark, 1500, lambda i: i % 10 < 7)
    model, split = _fit(spark, m)
    assert P.positive_index(model) == 0
    preds = P.predict(model, split.where("split = 'test'"))
    assert preds.where("prediction != label").count() == 0
    assert preds.where("probability_1 < 0 or probability_1 > 1").count() == 0


def test_categorical_feature_survives_save_and_load(spark, scratch):
    m = _matrix(spark, 1500, lambda i: i % 5 in (0, 3), dm=lambda i, lab: i % 50,
                fc=lambda i, lab: 1 + i % 5)
    model, split = _fit(spark, m)
    assert model.stages[2].categoryMaps.get(1) is not None
    path = f"{scratch}/model"
    model.write().overwrite().save(path)
    rows = split.where("split = 'test'").select(*schemas.SCORING_COLUMNS)
    before = P.predict(model, rows).orderBy("aircraft_id", "flight_date").collect()
    after = P.predict(PipelineModel.load(path), rows).orderBy("aircraft_id", "flight_date").collect()
    assert before == after
    assert before[0]["prediction"] in (0, 1)


def test_feature_and_label_index(spark):
    m = _matrix(spark, 100, lambda i: i % 4 == 0, fc=lambda i, lab: i % 3)
    labels = {r["label"]: (r["n"], r["index"]) for r in P.label_index(m).collect()}
    assert labels == {0: (75, 0), 1: (25, 1)}
    idx = {(r["feature"], r["value"]): (r["categorical"], r["category"]) for r in
           P.feature_index(m, ["flight_hours", "flight_cycles", "delayed_minutes"]).collect()}
    assert idx[("flight_cycles", 0.0)] == (True, 0)
    assert idx[("flight_cycles", 2.0)] == (True, 2)
    assert idx[("delayed_minutes", 0.0)] == (True, 0)
    assert idx[("delayed_minutes", 60.0)] == (True, 1)
    assert idx[("flight_hours", None)] == (False, None)


def test_libsvm_round_trip(spark, scratch):
    m = spark.createDataFrame([
        ("ZZ-AAA", dt.date(2020, 1, 1), 2.67, 3, 0, 50.0, 1),
        ("ZZ-AAA", dt.date(2020, 1, 2), 0.0, 0, 12345678, 50.0, 0),
        ("ZZ-AAA", dt.date(2020, 1, 3), 10.1, 1, -2, 50.0, 0)], COLS)
    lines = sorted(r["line"] for r in libsvm.lines(m).collect())
    assert lines == ["0.0 1:0.0 2:0.0 3:12345678.0", "0.0 1:10.1 2:1.0 3:-2.0",
                     "1.0 1:2.67 2:3.0 3:0.0"]
    libsvm.write(m, f"{scratch}/svm")
    back = sorted((r["label"], tuple(r["features"].toArray())) for r in
                  libsvm.read(spark, f"{scratch}/svm").collect())
    assert back == [(0.0, (0.0, 0.0, 12345678.0)), (0.0, (10.1, 1.0, -2.0)),
                    (1.0, (2.67, 3.0, 0.0))]


@pytest.mark.parametrize("fmt", ["parquet", "avro"])
def test_means_store_round_trip(spark, scratch, fmt):
    means = spark.createDataFrame(
        [("ZZ-AAA", dt.date(2020, 1, 1), 1.5, 3), ("ZZ-AAB", dt.date(2020, 2, 29), 2.5, 1)],
        "aircraft_id string, flight_date date, sensor_avg double, n_readings long")
    archive.write_store(means, f"{scratch}/store", fmt)
    back = archive.read_store(spark, f"{scratch}/store", fmt)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, means.collect()))
    nested = spark.read.format("parquet").load(f"{scratch}/store") if fmt == "parquet" else None
    if nested is not None:
        assert nested.schema["_1"].dataType.simpleString() == "struct<_1:string,_2:string>"


def test_bad_stored_day_raises(spark):
    bad = spark.createDataFrame([(("ZZ-AAA", "2020-13-01"), 1.0)], schemas.SENSOR_ARCHIVE)
    with pytest.raises(Exception):
        archive.read_archive(bad).collect()
    assert archive.read_archive(bad).where(F.lit(False)).count() == 0


def test_jdbc_partitioned_read_needs_bounds(spark):
    from wingspan.sources import jdbc
    with pytest.raises(ValueError, match="lower_bound"):
        jdbc.read_jdbc(spark, "jdbc:none://nowhere", "aircraftutilization",
                       partition_column="timeid", num_partitions=4)
