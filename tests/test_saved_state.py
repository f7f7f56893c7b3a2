"""Saved models, stream state and inputs stored as folders, over a small copy of the tables."""
import os
import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import files_df, util_df
from wingspan.functions import columns as C
from wingspan.ml import pipeline as P
from wingspan.plans import matrix, model, streams
from wingspan.plans.common import Inputs
from wingspan.settings import ForecastParams

TABLES = ["sensor_files", "aircraftutilization", "maintenanceevents", "sensordata_archive"]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The smallest tables, once as single files and once as folders of three part files."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    single, parts = (str(tmp_path_factory.mktemp(n)) for n in ("single", "parts"))
    for t in TABLES:
        shutil.copy(f"{source}/{t}.parquet", f"{single}/{t}.parquet")
        spark.read.parquet(f"{source}/{t}.parquet").repartition(3).write.parquet(f"{parts}/{t}.parquet")
    return single, parts


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("job", [streams.utilization_merge, streams.maintenance_events_dedup,
                                 streams.sensor_stream_daily_means, streams.maintenance_stream_labels])
def test_streams_read_tables_stored_as_folders(spark, folders, job):
    one, many = (job(spark, f).orderBy(*job(spark, f).columns[:2]).collect() for f in folders)
    assert len(one) == len(many) > 0
    assert [tuple(r)[:2] for r in one] == [tuple(r)[:2] for r in many]


def test_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streams.utilization_merge(spark, str(tmp_path))


def test_late_cutoff_keeps_state_for_each_limit(spark, folders):
    none, all_ = (streams.sensor_stream_late_cutoff(spark, folders[0], max_days=n).count() for n in (-1, 4000))
    assert none == 0 < all_ == streams.sensor_stream_daily_means(spark, folders[0]).count()


def test_scoring_keeps_the_saved_model_when_data_arrive(spark, folders):
    folder = folders[1]
    before, path = rows(model.score_from_date(spark, folder)), model.saved_model(Inputs(spark, folder))[2]
    day = spark.read.parquet(f"{folder}/aircraftutilization.parquet").agg(F.max("timeid")).first()[0]
    util_df(spark, [("ZZ-AAA", day, 1.0, 1, 0.0)]).write.mode("append").parquet(f"{folder}/aircraftutilization.parquet")
    assert model.saved_model(Inputs(spark, folder))[2] == path
    assert set(before) <= set(rows(model.score_from_date(spark, folder)))


def test_studies_read_rows_that_arrive_after_training(spark, folders, tmp_path):
    folder = str(tmp_path)
    for t in TABLES:
        shutil.copytree(f"{folders[1]}/{t}.parquet", f"{folder}/{t}.parquet")
    model.saved_model(Inputs(spark, folder))
    before = {r["month"]: r["test_rows"] for r in model.backtest_by_month(spark, folder).collect()}
    last = matrix.training_matrix_build(spark, folder).orderBy(F.desc("flight_date")).first()
    util_df(spark, [(last["aircraft_id"], last["flight_date"] + timedelta(days=40), 1.0, 1, 0.0)]).write.mode("append").parquet(
        f"{folder}/aircraftutilization.parquet")
    name = (last["flight_date"] + timedelta(days=40)).strftime("%d%m%y") + f"-AAA-BBB-0001-{last['aircraft_id']}.csv"
    content = spark.read.parquet(f"{folder}/sensor_files.parquet").where(F.length("content") > 0).first()["content"]
    files_df(spark, [(name, content, datetime(2030, 1, 1))]).write.mode("append").parquet(f"{folder}/sensor_files.parquet")
    expected = {r["month"]: r["rows"] for r in matrix.label_rate_by_month(spark, folder).collect()}
    after = {r["month"]: r["test_rows"] for r in model.backtest_by_month(spark, folder).collect()}
    assert len(after) == len(before) + 1 and after.items() <= expected.items()
    sides = {r["split"]: r["count"] for r in model.train_test_split(spark, folder).groupBy("split").count().collect()}
    assert {r["test_rows"] for r in model.tree_depth_sweep(spark, folder, depths=[1]).select(
        (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("test_rows")).collect()} == {sides["test"]}


def test_patterns_reject_trailing_line_breaks(spark):
    name = "010120-AAA-BBB-0001-ZZ-AAA.csv"
    found = spark.createDataFrame([(name,), (name + "\n",), (name + "\r",)], "n string").select(C.name_is_valid("n")).collect()
    assert [r[0] for r in found] == [True, False, False]


def test_few_rows_fit_a_feature_with_more_categories(spark):
    params = ForecastParams(features=("f",), max_categories=5)
    everything = spark.createDataFrame([(float(i % 5), int(i % 5 > 2)) for i in range(20)], "f double, label int")
    few = everything.where("f in (0, 4)").dropDuplicates()
    fitted = P.fit_model(P.fit_indexers(everything, params), few, params)
    assert {(r["f"], r["prediction"]) for r in P.predict(fitted, few).collect()} == {(0.0, 0), (4.0, 1)}
    empty = P.metrics(P.predict(fitted, few.limit(0)))
    assert empty.first()["accuracy"] is None


def test_correlation_is_null_for_constant_labels(spark, folders, tmp_path):
    for t in TABLES[:2]:
        shutil.copy(f"{folders[0]}/{t}.parquet", f"{tmp_path}/{t}.parquet")
    spark.read.parquet(f"{folders[0]}/maintenanceevents.parquet").limit(0).write.parquet(f"{tmp_path}/maintenanceevents.parquet")
    assert all(r["correlation"] is None for r in matrix.feature_label_correlation(spark, str(tmp_path)).collect())
