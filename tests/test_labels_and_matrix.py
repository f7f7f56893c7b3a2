"""Horizon labels, rounding, the training matrix and their edge cases.

All aircraft, days, figures and events here are made up for the test.
"""

import datetime as dt
import random

from tests.helpers import TS, D, events_df, sorted_rows, util_df
from wingspan.operators import labels as L
from wingspan.operators import maintenance as M
from wingspan.operators import matrix as X
from wingspan.operators import utilization as U
from wingspan.settings import ForecastParams


def _days(spark, aircraft, start, n):
    return util_df(spark, [(aircraft, start + dt.timedelta(days=i), 1.0, 1, 0.0) for i in range(n)])


def test_horizon_edges(spark):
    util = _days(spark, "ZZ-AAA", D(2019, 12, 30), 12)
    events = events_df(spark, [(1, "ZZ-AAA", "3453", TS(2020, 1, 7, 23, 59), "Delay")])
    labels = dict((str(r[1]), r[2]) for r in sorted_rows(
        L.horizon_labels(U.days(util), M.qualifying(events)), "flight_date"))
    assert labels["2019-12-31"] == 0 and labels["2020-01-08"] == 0
    assert all(labels[f"2020-01-0{d}"] == 1 for d in range(1, 8))


def test_event_filter_is_exact(spark):
    util = _days(spark, "ZZ-AAA", D(2020, 1, 1), 3)
    events = events_df(spark, [
        (1, "ZZ-AAA", "2100", TS(2020, 1, 2), "Delay"),       # other subsystem
        (2, "ZZ-AAA", "3453", TS(2020, 1, 2), "delay"),       # lower case kind
        (3, "ZZ-AAA", "3453", TS(2020, 1, 2), "Safety "),     # trailing space
        (4, "ZZ-AAA", "3453", TS(2020, 1, 2), None),          # null kind
        (5, "ZZ-AAA ", "3453", TS(2020, 1, 2), "Delay"),      # padded registration
        (6, "ZZ-AAA", "3453", None, "Delay"),                 # null start
        (7, "ZZ-AAB", "3453", TS(2020, 1, 2), "Delay"),       # other aircraft
        (8, "ZZ-AAA", "3453", TS(2020, 1, 2), "Maintenance"),  # scheduled kind
    ])
    labels = L.horizon_labels(U.days(util), M.qualifying(events))
    assert [r["label"] for r in labels.collect()] == [0, 0, 0]


def test_overlapping_and_resent_events(spark):
    util = _days(spark, "ZZ-AAA", D(2019, 12, 25), 20)
    events = events_df(spark, [(1, "ZZ-AAA", "3453", TS(2020, 1, 7), "Delay"),
                               (2, "ZZ-AAA", "3453", TS(2020, 1, 8), "Safety"),
                               (2, "ZZ-AAA", "3453", TS(2020, 1, 8), "Safety")])
    labels = L.horizon_labels(U.days(util), M.qualifying(events))
    assert labels.count() == 20
    assert labels.where("label = 1").count() == 8


def test_labels_agree_with_brute_force(spark):
    rng = random.Random(7)
    days = [("ZZ-A" + c, D(2020, 1, 1) + dt.timedelta(days=rng.randrange(60)))
            for c in "AB" for _ in range(40)]
    events = [(i, "ZZ-A" + rng.choice("AB"), "3453",
               TS(2020, 1, 1) + dt.timedelta(days=rng.randrange(70), hours=rng.randrange(24)),
               rng.choice(["Delay", "AircraftOnGround", "Safety"])) for i in range(12)]
    util = util_df(spark, [(a, d, 1.0, 1, 0.0) for a, d in days])
    ev = M.qualifying(events_df(spark, events))
    udays = U.days(util)

    def brute(a, d, h, kinds=None):
        return int(any(e[1] == a and 0 <= (e[3].date() - d).days < h
                       and (kinds is None or e[4] in kinds) for e in events))

    multi = {(r["aircraft_id"], r["flight_date"]): r for r in
             L.multi_horizon_labels(udays, ev).collect()}
    kinds = {(r["aircraft_id"], r["flight_date"]): r for r in L.labels_by_kind(udays, ev).collect()}
    nxt = {(r["aircraft_id"], r["flight_date"]): r for r in
           L.days_to_next_event(udays, ev).collect()}
    assert len(multi) == len(set(days))
    for a, d in set(days):
        for h in (1, 3, 7, 14, 30):
            assert multi[(a, d)][f"label_{h}"] == brute(a, d, h)
        assert kinds[(a, d)]["label_delay"] == brute(a, d, 7, {"Delay"})
        assert kinds[(a, d)]["label_any"] == brute(a, d, 7)
        ahead = sorted(((e[3].date() - d).days, e[3], e[0]) for e in events
                       if e[1] == a and (e[3].date() - d).days >= 0)
        behind = [(d - e[3].date()).days for e in events
                  if e[1] == a and (d - e[3].date()).days >= 1]
        row = nxt[(a, d)]
        assert row["days_to_next"] == (ahead[0][0] if ahead else None)
        assert row["next_event_id"] == (ahead[0][2] if ahead else None)
        assert row["days_since_last"] == (min(behind) if behind else None)


def test_rounding_and_truncation(spark):
    util = util_df(spark, [("ZZ-AAA", D(2020, 1, 1), fh, 3, dm) for fh, dm in
                           [(2.675, 2.7), (2.665, -2.7), (0.125, 0.0), (1.015, 59.99)]])
    rows = sorted_rows(U.kpis(util), "delayed_minutes")
    assert [(r[2], r[4]) for r in rows] == [(2.67, -2), (0.12, 0), (2.67, 2), (1.01, 59)]


def test_null_figures_are_dropped_and_reported(spark):
    util = util_df(spark, [("ZZ-AAA", D(2020, 1, 1), None, 3, 1.0),
                           ("ZZ-AAA", D(2020, 1, 2), 1.0, 3, 1.0)])
    assert U.kpis(util).count() == 1
    report = U.dropped_for_null_figures(util).first()
    assert (report["rows_read"], report["rows_kept"], report["rows_dropped"]) == (2, 1, 1)


def test_matrix_joins(spark):
    util = util_df(spark, [("ZZ-AAA", D(2020, 1, 1), 1.0, 1, 0.0),
                           ("ZZ-AAA", D(2020, 1, 1), 1.0, 1, 0.0),    # repeated row
                           ("ZZ-AAA", D(2020, 1, 2), 2.0, 2, 0.0),    # no sensor data
                           ("ZZ-AAA ", D(2020, 1, 1), 1.0, 1, 0.0)])  # padded id
    means = spark.createDataFrame(
        [("ZZ-AAA", D(2020, 1, 1), 5.0, 3), ("ZZ-AAA", D(2020, 1, 3), 6.0, 3)],
        "aircraft_id string, flight_date date, sensor_avg double, n_readings long")
    events = M.qualifying(events_df(spark, [(1, "ZZ-AAA", "3453", TS(2020, 1, 5), "Delay")]))
    matrix = X.training_matrix(U.kpis(util), means, events, ForecastParams())
    rows = matrix.collect()
    assert len(rows) == 2 and all(r["label"] == 1 and r["sensor_avg"] == 5.0 for r in rows)
    scoring = X.scoring_matrix(U.kpis(util), means, "2020-01-02")
    assert scoring.count() == 0
    losses = {(r["flight_date"], r["side"]) for r in
              X.join_losses(U.days(util), means).collect()}
    assert losses == {(D(2020, 1, 2), "utilization_only"), (D(2020, 1, 3), "sensor_only"),
                      (D(2020, 1, 1), "utilization_only")}


def test_from_date_keeps_the_day_itself(spark):
    util = util_df(spark, [("ZZ-AAA", D(2020, 1, d), 1.0, 1, 0.0) for d in (1, 2, 3)])
    means = spark.createDataFrame(
        [("ZZ-AAA", D(2020, 1, d), 5.0, 1) for d in (1, 2, 3)],
        "aircraft_id string, flight_date date, sensor_avg double, n_readings long")
    got = [r["flight_date"].day for r in
           X.scoring_matrix(U.kpis(util), means, "2020-01-02").orderBy("flight_date").collect()]
    assert got == [2, 3]
