"""Warnings of events, forecasts by subsystem, and training from exported or raw files."""
import os

import pytest

from tests.helpers import D, TS, events_df, files_df, sorted_rows, util_df
from wingspan.operators import labels as L
from wingspan.operators import maintenance as M
from wingspan.operators import sampling
from wingspan.operators import sensor_files as S
from wingspan.operators import sensor_stats as T
from wingspan.plans import forecasts, matrix

HEADER = "date;series;value"


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_an_event_counts_the_scored_and_warned_days_of_its_window(spark):
    log = events_df(spark, [(1, "QA-AAA", "3453", TS(2024, 12, 10, 5), "Delay"),
                            (2, "QB-BBB", "3453", TS(2024, 12, 10, 5), "Safety")])
    scored = [(D(2024, 12, 3), 1), (D(2024, 12, 4), 0), (D(2024, 12, 6), 1), (D(2024, 12, 6), 0), (D(2024, 12, 10), 1),
              (D(2024, 12, 11), 1)]  # the first and the last are outside the window
    found = L.event_warnings(M.qualifying(log), spark.createDataFrame(
        [("QA-AAA", day, p) for day, p in scored], "aircraft_id string, flight_date date, prediction int"))
    assert sorted_rows(found, "maintenanceid") == [
        (1, "QA-AAA", D(2024, 12, 10), "Delay", 3, 2, D(2024, 12, 6), 4),
        (2, "QB-BBB", D(2024, 12, 10), "Safety", 0, 0, None, None)]


def test_equal_rows_without_keys_are_split_one_by_one_and_alike_on_every_run(spark):
    rows = spark.createDataFrame([(1.0, 0)] * 1000 + [(2.0, 1)], "flight_hours double, label int")
    first = sampling.assign_split_by_values(rows)
    assert first.count() == 1001
    assert 600 < first.where("split = 'train'").count() < 800
    again = sampling.assign_split_by_values(rows.repartition(7))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_a_stored_libsvm_matrix_trains_alone(spark, tmp_path):
    lines = ["0 1:1.0 2:1.0"] * 30 + ["1 1:9.0 2:4.0 3:50.0"] * 30
    (tmp_path / "part.txt").write_text("\n".join(lines) + "\n")
    got = forecasts.model_train_from_libsvm(spark, str(tmp_path), str(tmp_path / "part.txt")).first()
    assert (got["rows"], got["positives"], got["accuracy"]) == (60, 30, 1.0)
    assert got["train_rows"] + got["test_rows"] == 60
    assert got["tp"] + got["fp"] + got["tn"] + got["fn"] == got["test_rows"]


def test_every_subsystem_is_forecast_on_the_same_rows(spark, source):
    found = {r["subsystem"]: r for r in forecasts.forecast_by_subsystem(spark, source).collect()}
    counts = matrix.class_counts(spark, source).first()
    assert found["3453"]["positives"] == counts["positives"]
    for r in found.values():
        assert r["rows"] == counts["rows"] and r["test_rows"] == found["3453"]["test_rows"]
        assert r["tp"] is None or r["tp"] + r["fp"] + r["tn"] + r["fn"] == r["test_rows"]


def test_the_matrix_from_a_folder_of_flight_files(spark, source, tmp_path):
    folder = tmp_path / "flights"
    folder.mkdir()
    reading = "2024-05-01 10:00:00.000;eventData;"
    (folder / "010524-AAA-BBB-0001-QA-AAA.csv").write_text(f"{HEADER}\n{reading}4\n{reading}6\n{reading}ERR")
    (folder / "010524-AAA-BBB-0002-QA-AAA.csv").write_text(f"{HEADER}\n{reading}20")
    (folder / "010524-AAA-BBB-0003-QB-BBB.csv").write_text(HEADER)
    (folder / "010524-AAA-BBB-0004-QB-BBB.csv").write_text("")
    (folder / "010524-AAA-BBB-0005-qb-bbb.csv").write_text(f"{HEADER}\n{reading}1")
    util = util_df(spark, [("QA-AAA", D(2024, 5, 1), 2.5, 2, 7.9), ("QB-BBB", D(2024, 5, 1), 1.0, 1, 0.0)])
    events = events_df(spark, [(1, "QA-AAA", "3453", TS(2024, 5, 7), "Delay")])
    from wingspan.sources.tables import read_flight_csv_folder
    found = matrix.training_matrix_build(spark, str(tmp_path), files=read_flight_csv_folder(spark, str(folder)),
                                         util=util, events=events)
    assert [tuple(r) for r in found.collect()] == [("QA-AAA", D(2024, 5, 1), 2.5, 2, 7, 10.0, 1)]
    assert matrix.training_matrix_from_folder(spark, source, str(folder)).count() == 0  # other aircraft


def test_one_pass_gives_profiles_and_malformed_lines(spark):
    name, reading = "010524-AAA-BBB-0001-QA-AAA.csv", "2024-05-01 10:00:00.000;eventData;"
    new = f"{HEADER}\n{reading}4\n{reading}ERR\nx"
    files = files_df(spark, [(name, f"{HEADER}\nold", TS(2024, 5, 2)), (name, new, TS(2024, 5, 3)), (name, new, TS(2024, 5, 3))])
    profiles = S.file_profiles(files, malformed=True)
    assert sorted_rows(S.malformed_lines(profiles), "line_no") == [
        (name, 3, f"{reading}ERR", "value"), (name, 4, "x", "fields")]
    assert profiles.first()["n_readings"] == 1 and profiles.first()["n_malformed"] == 2
    plan = S.malformed_lines(profiles)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("posexplode(") == 1


def test_rolling_mean_keeps_days_with_readings_only(spark):
    days = [(D(2024, 5, 1), 10.0, 1), (D(2024, 5, 3), 20.0, 3), (D(2024, 5, 10), 5.0, 2)]
    means = spark.createDataFrame([("QA-AAA", *d) for d in days], "aircraft_id string, flight_date date, sensor_avg double, n_readings long")
    found = T.rolling_mean(means).select("flight_date", "rolling_avg_7d", "days_with_data", "n_readings")
    assert sorted_rows(found, "flight_date") == [
        (D(2024, 5, 1), 10.0, 1, 1), (D(2024, 5, 3), 17.5, 2, 4), (D(2024, 5, 10), 5.0, 1, 2)]
