"""Sketched quantiles, episodes, survival and labels on small made-up tables."""
import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import D, TS, csv, events_df, files_df, sorted_rows
from wingspan.operators import event_risk as R
from wingspan.operators import labels as L
from wingspan.operators import maintenance as M
from wingspan.operators import sampling
from wingspan.operators import sensor_sketches as K
from wingspan.operators.sensor_files import readings
from wingspan.streaming import tables as ST


def flight(day, aircraft, route, values):
    return (f"{day:02d}0124-{route}-1234-{aircraft}.csv",
            csv("date;series;value", *[f"2024-01-01 10:00:00.000;eventData;{v}" for v in values]))


def test_quantiles_have_the_rank_they_should(spark):
    rows = []
    for i in range(60):
        name, text = flight(1 + i % 20, ["QZ-KTR", "AB-CDE"][i % 2], ["AAA-BBB", "BBB-AAA"][i // 2 % 2], [(7 * j + i) % 997 for j in range(i * 3)])
        rows += [(name, text, TS(2024, 2, 1, 0, i))] * 2  # later files replace earlier ones of the same name
    rows += [(flight(2, "QZ-KTR", "CCC-DDD", [1])[0], text, TS(2024, 2, 1, hour)) for hour, (_, text) in
             enumerate([flight(1, "", "", [5, 5, 5, 5]), flight(1, "", "", [8])])]
    rows += [("odd.csv", "x", TS(2024, 2, 1)), (flight(3, "QZ-KTR", "EEE-FFF", [])[0], "date;series;value\nbad", TS(2024, 2, 1))]
    files = files_df(spark, rows).repartition(5)
    sketches = K.summaries(K.file_sketches(files))
    found = K.quantiles(sketches, p50=0.5, p95=0.95).collect()
    values = {}
    for r in readings(files).collect():
        monday = D.fromordinal(r["flight_date"].toordinal() - r["flight_date"].weekday())
        for key in (("day", r["flight_date"], None, None, None), ("week", monday, r["aircraft_id"], None, None),
                    ("route", None, None, r["file_name"][7:10], r["file_name"][11:14])):
            values.setdefault(key, []).append(r["value"])
    assert {tuple(r)[:5]: r["n_readings"] for r in found} == {k: len(v) for k, v in values.items()}
    for r in found:
        ordered = sorted(values[tuple(r)[:5]])
        for q, value in ((0.5, r["p50"]), (0.95, r["p95"])):
            want, n = math.ceil(q * len(ordered)), len(ordered)
            assert any(v == value and abs(rank - want) <= max(1, 0.01 * n) for rank, v in enumerate(ordered, 1))
    whole = K.merged(sketches.where("level = 'route'"), "level").collect()
    assert whole[0]["n_readings"] == sum(len(v) for k, v in values.items() if k[0] == "route")


def test_windows_that_share_a_day_are_one_episode(spark):
    events = spark.createDataFrame([("A", D(2024, 1, 10)), ("A", D(2024, 1, 16)), ("A", D(2024, 1, 23)), ("A", D(2024, 1, 10)), ("B", D(2024, 1, 12))],
                                   "aircraft_id string, event_date date")
    found = {(r["aircraft_id"], r["flight_date"]): r["episode_start"] for r in L.episodes(events).collect()}
    assert {d.day: s.day for (a, d), s in found.items() if a == "A"} == {d: 4 if d <= 16 else 17 for d in range(4, 24)}
    assert {s.day for (a, _), s in found.items() if a == "B"} == {6}


def test_no_unit_lies_on_both_sides(spark):
    rows = spark.range(6000).select(F.concat(F.lit("A"), F.col("id") % 40).alias("aircraft_id"), F.expr("date_add(date'2024-01-01', cast(id div 40 as int))").alias("flight_date"))
    matrix = rows.withColumn("label", (F.dayofmonth("flight_date") < 10).cast("int")).withColumn(
        "episode_start", F.when(F.col("label") == 1, F.to_date(F.trunc("flight_date", "month"))))
    split = sampling.assign_split_by_episode(matrix.unionByName(matrix.limit(500)))
    units = split.groupBy("aircraft_id", F.coalesce("episode_start", "flight_date").alias("unit")).agg(F.collect_set("split").alias("sides"))
    sides = [r["sides"] for r in units.collect()]
    share = sum(s == ["train"] for s in sides) / len(sides)
    assert all(len(s) == 1 for s in sides) and abs(share - 0.7) <= 4.5 * math.sqrt(0.21 / len(sides))


def test_open_waits_count_as_at_risk_until_the_end_of_the_log(spark):
    days = spark.createDataFrame([("A", D(2024, 1, d)) for d in (1, 2, 5, 9)] + [("B", D(2024, 1, 8))], "aircraft_id string, flight_date date")
    events = spark.createDataFrame([("s", "A", D(2024, 1, 5)), ("s", "A", D(2024, 1, 5)), ("t", "X", D(2024, 1, 3))],
                                   "subsystem string, aircraft_id string, event_date date")
    # Waits: 4, 3 and 0 days that end in an event, 1 and 2 days that stay open on the 10th.
    assert sorted_rows(R.survival(days, events, "2024-01-10"), "days") == [
        ("s", 0, 5, 1, 0.8), ("s", 3, 2, 1, 0.4), ("s", 4, 1, 1, 0.0)]


def test_a_late_report_without_a_kind_does_not_qualify(spark):
    events = events_df(spark, [(1, "QZ-KTR", "3453", TS(2024, 1, 1), None, TS(2024, 1, 9)), (2, "QZ-KTR", None, TS(2024, 1, 1), "Delay", TS(2024, 1, 9)),
                               (3, "QZ-KTR", "3453", TS(2024, 1, 1), "Delay", TS(2024, 1, 9))])
    assert sorted_rows(M.late_reports(events).select("maintenanceid", "qualifying"), "maintenanceid") == [(1, False), (2, False), (3, True)]


def test_first_labels_are_written_again_after_a_stop(spark, scratch, monkeypatch):
    days = spark.createDataFrame([("A", D(2024, 1, 1)), ("A", D(2024, 1, 2))], "aircraft_id string, flight_date date")
    labels, write = ST.LabelState(spark, days, scratch), ST.state.overwrite_days

    def stop_midway(df, path, column, touched):
        first = F.col(column) == D(2024, 1, 1)
        write(df.where(first), path, column, touched.where(first))
        raise RuntimeError("stopped")
    with monkeypatch.context() as patched:
        patched.setattr(ST.state, "overwrite_days", stop_midway)
        with pytest.raises(RuntimeError):
            labels.initialise()
    labels.initialise()
    assert sorted_rows(labels.labels(), "flight_date") == [("A", D(2024, 1, 1), 0), ("A", D(2024, 1, 2), 0)]
