"""Streaming and incremental merges over made-up arrivals.

The files, loads and events below are invented for the test. Each arrival is
one Parquet file in a landing folder, so the streams see several
micro-batches, out-of-order and repeated arrivals, and restarts.
"""

import datetime as dt
import glob
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import TS, D, csv, events_df, files_df, util_df
from wingspan import schemas
from wingspan.operators import labels as L
from wingspan.operators import maintenance as M
from wingspan.operators import matrix as X
from wingspan.operators import sensor_files as S
from wingspan.operators import utilization as U
from wingspan.streaming import matrix as SM
from wingspan.streaming import sensor_files as SF
from wingspan.streaming import state
from wingspan.streaming import tables as ST

HEADER = "date;series;value"
ARROW = {
    "sensor_files": pa.schema([("file_name", pa.string()), ("content", pa.string()),
                               ("received_at", pa.timestamp("us"))]),
    "aircraftutilization": pa.schema([
        ("aircraftid", pa.string()), ("timeid", pa.date32()), ("flighthours", pa.float64()),
        ("flightcycles", pa.int32()), ("scheduledoutofservice", pa.float64()),
        ("unscheduledoutofservice", pa.float64()), ("delays", pa.int32()),
        ("delayedminutes", pa.float64()), ("cancellations", pa.int32()),
        ("loaded_at", pa.timestamp("us"))]),
    "maintenanceevents": pa.schema([
        ("maintenanceid", pa.int64()), ("aircraftregistration", pa.string()),
        ("airport", pa.string()), ("subsystem", pa.string()), ("starttime", pa.timestamp("us")),
        ("duration", pa.int64()), ("kind", pa.string()), ("reported_at", pa.timestamp("us"))]),
}


def land(folder, table, index, df):
    """Drop one arrival file of ``table`` into the landing folder."""
    rows = [tuple(r) for r in df.collect()]
    cols = list(zip(*rows)) if rows else [[] for _ in ARROW[table]]
    arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, ARROW[table])]
    pq.write_table(pa.Table.from_arrays(arrays, schema=ARROW[table]),
                   os.path.join(folder, f"{table}-{index:03d}.parquet"))


def reading_file(day, flight, values, aircraft="ZZ-AAA"):
    name = f"{day:%d%m%y}-AAA-BBB-{flight:04d}-{aircraft}.csv"
    body = csv(HEADER, *[f"{day:%Y-%m-%d} 10:{i:02d}:00.000;eventData;{v}"
                         for i, v in enumerate(values)])
    return name, body


def _arrivals():
    a = reading_file(D(2020, 1, 1), 1, [1.0, 2.0])
    a2 = (a[0], csv(HEADER, "2020-01-01 10:00:00.000;eventData;10.0"))   # re-delivered, fixed
    b = reading_file(D(2020, 1, 2), 2, [4.0, 6.0, "ERR"])
    c = reading_file(D(2020, 1, 1), 3, [30.0])                            # late, old day
    bad = ("bad-name.csv", "whatever")
    return [
        [(a[0], a[1], TS(2020, 1, 1, 12)), (b[0], b[1], TS(2020, 1, 2, 12)),
         (bad[0], bad[1], TS(2020, 1, 2, 13))],
        [(a2[0], a2[1], TS(2020, 1, 3)), (c[0], c[1], TS(2020, 1, 9))],
        [(a[0], a[1], TS(2020, 1, 1, 12))],                                # stale copy again
    ]


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_file_state_merges_batches(spark, scratch):
    batches = _arrivals()
    fs = SF.FileState(spark, os.path.join(scratch, "state"))
    for rows in batches:
        fs.merge(files_df(spark, rows))
    fs.merge(files_df(spark, batches[1]))   # replaying a batch changes nothing
    everything = files_df(spark, [r for b in batches for r in b])
    expect = S.daily_means(S.file_profiles(everything))
    cols = ("aircraft_id", "flight_date", "sensor_avg", "n_readings")
    assert _rows(fs.means(), *cols) == _rows(expect, *cols)
    assert _rows(fs.means(), *cols) == [("ZZ-AAA", D(2020, 1, 1), 20.0, 2),
                                        ("ZZ-AAA", D(2020, 1, 2), 5.0, 2)]
    rcols = ("file_name", "line_no", "value")
    assert _rows(fs.readings(), *rcols) == _rows(S.readings(everything), *rcols)
    qcols = ("file_name", "line_no", "reason")
    assert _rows(fs.quarantine(), *qcols) == _rows(S.quarantined_lines(everything), *qcols)


def test_late_cutoff_sets_copies_aside(spark, scratch):
    batches = _arrivals()
    fs = SF.FileState(spark, os.path.join(scratch, "state"))
    for rows in batches:
        fs.merge(files_df(spark, rows), max_delay_days=2)
    means = _rows(fs.means(), "flight_date", "sensor_avg", "n_readings")
    # The fix of file 1 (2 days late) counts; file 3 (8 days late) is set aside.
    assert means == [(D(2020, 1, 1), 10.0, 1), (D(2020, 1, 2), 5.0, 2)]
    assert [r["file_name"] for r in fs.late().collect()] == [batches[1][1][0]]


def test_stream_restarts_where_it_stopped(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    batches = _arrivals()
    land(landing, "sensor_files", 0, files_df(spark, batches[0]))
    base = os.path.join(scratch, "job")
    first = SF.stream_files(spark, landing, base, "sensor_files*.parquet", 1)
    assert _rows(first.means(), "flight_date", "n_readings") == [(D(2020, 1, 1), 2),
                                                                 (D(2020, 1, 2), 2)]
    for i, rows in enumerate(batches[1:], start=1):
        land(landing, "sensor_files", i, files_df(spark, rows))
    again = SF.stream_files(spark, landing, base, "sensor_files*.parquet", 1)
    assert _rows(again.means(), "flight_date", "sensor_avg", "n_readings") == [
        (D(2020, 1, 1), 20.0, 2), (D(2020, 1, 2), 5.0, 2)]
    # A third run with nothing new leaves the state as it is.
    third = SF.stream_files(spark, landing, base, "sensor_files*.parquet", 1)
    assert _rows(third.means(), "flight_date", "n_readings") == [(D(2020, 1, 1), 2),
                                                                 (D(2020, 1, 2), 2)]


def test_utilization_merge_keeps_latest_load(spark, scratch):
    path = os.path.join(scratch, "current")
    new = util_df(spark, [("ZZ-AAA", D(2020, 1, 1), 9.0, 9, 9.0, TS(2020, 1, 5))])
    old = util_df(spark, [("ZZ-AAA", D(2020, 1, 1), 1.0, 1, 1.0, TS(2020, 1, 2)),
                          ("ZZ-AAB", D(2020, 1, 1), 2.0, 2, 2.0, TS(2020, 1, 2))])
    for batch in (new, old, old, new):
        ST.merge_utilization(spark, batch, path)
    got = _rows(ST.read_utilization(spark, path), "aircraftid", "flighthours")
    assert got == [("ZZ-AAA", 9.0), ("ZZ-AAB", 2.0)]


def test_event_merge_and_streamed_labels(spark, scratch):
    util = util_df(spark, [("ZZ-AAA", D(2020, 1, d), 1.0, 1, 0.0) for d in range(1, 21)])
    first = events_df(spark, [(1, "ZZ-AAA", "3453", TS(2020, 1, 15), "Delay", TS(2020, 1, 15))])
    late = events_df(spark, [(2, "ZZ-AAA", "3453", TS(2020, 1, 5), "Safety", TS(2020, 2, 1)),
                             (1, "ZZ-AAA", "3453", TS(2020, 1, 15), "Delay", TS(2020, 1, 15))])
    path = os.path.join(scratch, "events")
    for batch in (first, late, late):
        ST.merge_events(spark, batch, path)
    assert ST.read_events(spark, path).count() == 2
    labels = ST.LabelState(spark, U.days(util), os.path.join(scratch, "labels"))
    labels.initialise()
    for batch in (first, late):
        labels.merge(batch)
    expect = L.horizon_labels(U.days(util), M.qualifying(first.unionByName(late)))
    cols = ("aircraft_id", "flight_date", "label")
    assert _rows(labels.labels(), *cols) == _rows(expect, *cols)
    assert labels.labels().where("label = 1").count() == 5 + 7


def test_incremental_matrix_equals_rebuild(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    days = [D(2020, 1, 1) + dt.timedelta(days=i) for i in range(12)]
    util_rows = [("ZZ-AAA", d, 1.0 + i, i % 4, float(i), TS(2020, 1, 1) + dt.timedelta(days=i))
                 for i, d in enumerate(days)]
    util_rows.append(util_rows[3])  # the same load appended twice
    file_rows = []
    for i, d in enumerate(days[::2]):
        name, body = reading_file(d, i, [float(i), float(i + 2)])
        file_rows.append((name, body, TS(2020, 1, 1) + dt.timedelta(days=2 * i + 1)))
    event_rows = [(1, "ZZ-AAA", "3453", TS(2020, 1, 6), "Delay", TS(2020, 1, 6)),
                  (2, "ZZ-AAA", "3453", TS(2020, 1, 11), "Safety", TS(2020, 1, 30))]
    for i in range(3):
        land(landing, "aircraftutilization", i, util_df(spark, util_rows[i::3]))
        land(landing, "sensor_files", i, files_df(spark, file_rows[i::3]))
        land(landing, "maintenanceevents", i, events_df(spark, event_rows[i::3]))
    base = os.path.join(scratch, "job")
    st = SM.MatrixState(spark, os.path.join(base, "tables"))

    def run():
        SM.run_arrivals(
            st,
            state.stream_table(spark, landing, schemas.AIRCRAFT_UTILIZATION,
                               "aircraftutilization*.parquet", 1),
            state.stream_table(spark, landing, schemas.MAINTENANCE_EVENTS,
                               "maintenanceevents*.parquet", 1),
            state.stream_table(spark, landing, schemas.SENSOR_FILES, "sensor_files*.parquet", 1),
            os.path.join(base, "checkpoint"))

    run()
    run()   # nothing new: no duplicates
    util = util_df(spark, util_rows)
    files = files_df(spark, file_rows)
    events = events_df(spark, event_rows)
    expect = X.training_matrix(U.kpis(util), S.daily_means(S.file_profiles(files)),
                               M.qualifying(events))
    cols = schemas.MATRIX_COLUMNS
    assert _rows(st.matrix(), *cols) == _rows(expect, *cols)
    assert st.matrix().where(F.col("label") == 1).count() > 0


def test_a_stop_at_any_point_of_a_merge_loses_no_stored_row(spark, scratch, monkeypatch):
    table, days = f"{scratch}/current", (D(2024, 1, 1), D(2024, 1, 2))
    ids = lambda: sorted((r["aircraftid"], r["timeid"], r["flighthours"]) for r in ST.read_utilization(spark, table).collect())
    for hours in (1.0, 2.0):
        ST.merge_utilization(spark, util_df(spark, [("A", d, hours, 1, 0.0, TS(2024, 2, int(hours))) for d in days]), table)
    before = ids()
    batch = util_df(spark, [("B", days[0], 5.0, 1, 0.0, TS(2024, 2, 3))])
    with monkeypatch.context() as patched:
        def stop(*_):
            raise RuntimeError("stopped")
        patched.setattr(type(batch), "coalesce", stop)  # the new rows are written, the day is not switched yet
        with pytest.raises(RuntimeError):
            ST.merge_utilization(spark, batch, table)
    assert ids() == before == [("A", d, 2.0) for d in days]
    # A stop while files are replaced can leave the unused slot of a day without any of its files.
    unused = [p for p in glob.glob(f"{table}/rows/_slot=*/timeid=2024-01-01") if "_slot=0" in p]
    assert len(unused) == 1
    shutil.rmtree(unused[0])
    assert ids() == before
    for _ in range(2):  # the replayed batch counts once
        ST.merge_utilization(spark, batch, table)
        assert ids() == sorted([*before, ("B", days[0], 5.0)])


def test_a_day_is_written_as_one_file_however_many_tasks_hold_its_rows(spark, scratch):
    days = [D(2020, 1, 1), D(2020, 1, 2)]
    rows = util_df(spark, [(f"ZZ-A{i:02d}", d, 1.0, 1, 0.0) for i in range(16) for d in days]).repartition(8)
    state.overwrite_days(rows, scratch, "timeid", rows.select("timeid").distinct())
    assert [len(glob.glob(f"{scratch}/rows/_slot=0/timeid={d}/*.parquet")) for d in days] == [1, 1]
    assert ST.read_utilization(spark, scratch).count() == 32


def test_a_later_batch_leaves_the_stored_lines_as_they_are(spark, scratch):
    fs = SF.FileState(spark, scratch)
    batches = _arrivals()
    fs.merge(files_df(spark, batches[0]))
    stored = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{scratch}/log/*/lines/*.parquet")}
    fs.merge(files_df(spark, batches[1]))
    assert stored and stored.items() <= {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{scratch}/log/*/lines/*.parquet")}.items()
    assert [r["file_name"] for r in fs.invalid_names().collect()] == ["bad-name.csv"]


def test_a_state_for_means_stores_a_row_for_each_copy_and_each_malformed_line(spark, scratch):
    fs = SF.FileState(spark, scratch, keep_readings=False)
    batches = _arrivals()
    everything = files_df(spark, [r for b in batches for r in b])
    for rows in batches:
        fs.merge(files_df(spark, rows))
    cols = ("aircraft_id", "flight_date", "sensor_avg", "n_readings")
    assert _rows(fs.means(), *cols) == _rows(S.daily_means(S.file_profiles(everything)), *cols)
    qcols = ("file_name", "line_no", "line", "reason")
    assert _rows(fs.quarantine(), *qcols) == _rows(S.quarantined_lines(everything), *qcols)
    stored = fs.log.table("lines", SF.SUMS).where("reason is null")
    assert stored.count() == stored.select("entry", "copy").distinct().count()


def test_an_empty_later_copy_replaces_the_readings_in_one_batch_or_two(spark, scratch):
    name = "010120-AAA-BBB-0001-ZZ-AAA.csv"
    full = (name, "date;series;value\n2020-01-01 10:00:00.000;eventData;1.5", dt.datetime(2020, 1, 1, 12))
    empty = (name, "", dt.datetime(2020, 1, 2, 12))
    for i, batches in enumerate(([[full, empty]], [[full], [empty]], [[empty], [full]])):
        for keep in (True, False):
            fs = SF.FileState(spark, os.path.join(scratch, f"{i}-{keep}"), keep)
            for rows in batches:
                fs.merge(files_df(spark, rows))
            assert fs.means().count() == 0
            assert not keep or fs.readings().count() == 0
