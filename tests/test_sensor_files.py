"""File-name checks, line parsing, current copies and pooled daily means.

Every file below is made up for the test: names, readings and arrival times
are invented to hit one rule each.
"""

from pyspark.sql import functions as F

from tests.helpers import TS, csv, files_df
from wingspan.operators import sensor_files as S
from wingspan.operators import sensor_stats as T

HEADER = "date;series;value"


def test_name_validity(spark):
    names = [
        ("010120-AAA-BBB-0001-ZZ-AAA.csv", True),
        ("010120-AAA-BBB-0001-ZZ-AAA.CSV", False),      # upper-case extension
        ("010120-AAA-BBB-0001-ZZ-AAA.csv.tmp", False),  # temporary suffix
        ("010120-AAA-BBB-0001-zz-aaa.csv", False),      # lower-case registration
        ("20200101-AAA-BBB-0001-ZZ-AAA.csv", False),    # eight-digit date
        ("310220-AAA-BBB-0001-ZZ-AAA.csv", False),      # 31 February
        ("290220-AAA-BBB-0001-ZZ-AAA.csv", True),       # leap day
        (" 010120-AAA-BBB-0001-ZZ-AAA.csv", False),     # leading space
    ]
    df = files_df(spark, [(n, HEADER, TS(2020, 1, 2)) for n, _ in names])
    got = {r["file_name"]: r["valid"] for r in S.name_check(df).collect()}
    assert got == dict(names)
    row = S.name_check(df).where(F.col("file_name") == names[0][0]).first()
    assert (row["aircraft_id"], str(row["flight_date"]), row["origin"], row["destination"],
            row["flight_number"]) == ("ZZ-AAA", "2020-01-01", "AAA", "BBB", "0001")


def test_current_copy_and_copies_count(spark):
    name = "010120-AAA-BBB-0001-ZZ-AAA.csv"
    early = csv(HEADER, "2020-01-01 10:00:00.000;eventData;1.0")
    late = csv(HEADER, "2020-01-01 10:00:00.000;eventData;3.0",
               "2020-01-01 10:05:00.000;eventData;5.0")
    df = files_df(spark, [(name, early, TS(2020, 1, 1, 12)),
                          (name, late, TS(2020, 1, 3)),
                          (name, late, TS(2020, 1, 3))])
    check = S.name_check(df).first()
    assert check["copies"] == 3 and check["received_at"] == TS(2020, 1, 3)
    assert sorted(r["value"] for r in S.readings(df).collect()) == [3.0, 5.0]
    means = S.daily_means(S.file_profiles(df)).first()
    assert (means["sensor_avg"], means["n_readings"]) == (4.0, 2)


def test_line_rules(spark):
    name = "010120-AAA-BBB-0001-ZZ-AAA.csv"
    content = csv(
        HEADER,                                          # 1 header, skipped
        "2020-01-01 10:00:00.000;eventData;1.5",         # 2 reading
        "",                                              # 3 blank, skipped
        "2020-01-01 10:05:00.000;update;2.5",            # 4 other series, kept
        HEADER,                                          # 5 second header, skipped
        "2020-01-01 10:10:00.000;eventData;6,25",        # 6 comma decimal
        "2020-01-01 10:15:00.000;eventData;ERR",         # 7 text
        "2020-01-01 10:20:00.000;eventData;",            # 8 empty value
        "2020-01-01 10:25:00.000;eventData;0;4.0",       # 9 four fields
        "2020-01-01T10:30:00.000;eventData;4.0",         # 10 T separator
        "2020-02-30 10:35:00.000;eventData;4.0",         # 11 no such day
        "2020-01-01 10:40:60.000;eventData;4.0",         # 12 second 60
        "2020-01-01 10:45:00.000;eventData;-1.5e2",      # 13 exponent
        "2020-01-01 10:50:00.000;eventData;1e999",       # 14 not finite
        "2020-01-01 10:55:00.000;eventData;-",           # 15 dash
        "2020-01-01 11:00:00.000;eventData;7.0\r",       # 16 CRLF
        eol="\n", trailing=True)
    df = files_df(spark, [(name, content, TS(2020, 1, 2))])
    readings = {r["line_no"]: (r["series"], r["value"]) for r in S.readings(df).collect()}
    assert readings == {2: ("eventData", 1.5), 4: ("update", 2.5), 13: ("eventData", -150.0),
                        16: ("eventData", 7.0)}
    bad = {r["line_no"]: r["reason"] for r in S.quarantined_lines(df).collect()}
    assert bad == {6: "value", 7: "value", 8: "value", 9: "fields", 10: "timestamp",
                   11: "timestamp", 12: "timestamp", 14: "value", 15: "value"}
    profile = S.file_profiles(df).first()
    assert (profile["n_readings"], profile["n_malformed"]) == (4, 9)


def test_invalid_names_are_not_parsed(spark):
    df = files_df(spark, [("010120-AAA-BBB-0001-zz-aaa.csv",
                           csv(HEADER, "bad line"), TS(2020, 1, 2))])
    assert S.readings(df).count() == 0
    assert S.quarantined_lines(df).count() == 0
    assert S.file_profiles(df).count() == 0


def test_pooled_mean_uses_file_name_day(spark):
    # One flight crosses midnight; a second flight the same day holds one reading.
    a = csv(HEADER, "2020-01-01 23:55:00.000;eventData;10.0", "",
            "2020-01-02 00:00:00.000;eventData;20.0")
    b = csv(HEADER, "2020-01-01 08:00:00.000;eventData;60.0")
    df = files_df(spark, [("010120-AAA-BBB-0001-ZZ-AAA.csv", a, TS(2020, 1, 2)),
                          ("010120-BBB-CCC-0002-ZZ-AAA.csv", b, TS(2020, 1, 2))])
    rows = S.daily_means(S.file_profiles(df)).collect()
    assert [(r["aircraft_id"], str(r["flight_date"]), r["sensor_avg"], r["n_readings"])
            for r in rows] == [("ZZ-AAA", "2020-01-01", 30.0, 3)]
    by_ts = {str(r["reading_date"]): r["n_readings"]
             for r in T.by_reading_date(df).collect()}
    assert by_ts == {"2020-01-01": 2, "2020-01-02": 1}
    mismatch = T.file_date_mismatch(S.file_profiles(df)).collect()
    assert [(r["file_name"], r["n_other_date"]) for r in mismatch] == [
        ("010120-AAA-BBB-0001-ZZ-AAA.csv", 1)]


def test_profiles_match_readings(spark):
    # Made-up files with exact repeats, a re-send and a file without readings.
    files = []
    for i in range(30):
        name = f"{(i % 28) + 1:02d}0120-AAA-BBB-{i:04d}-ZZ-A{chr(65 + i % 3)}{chr(65 + i % 5)}.csv"
        body = csv(HEADER, *[f"2020-01-01 10:{m:02d}:00.000;eventData;{i + m * 0.5}"
                             for m in range(i % 7)])
        files.append((name, body, TS(2020, 2, 1)))
        if i % 4 == 0:
            files.append((name, body, TS(2020, 2, 1)))
        if i % 5 == 0:
            files.append((name, csv(HEADER, "2020-01-01 11:00:00.000;eventData;99.0"),
                          TS(2020, 2, 2)))
    df = files_df(spark, files)
    readings = S.readings(df)
    expected = {(r["aircraft_id"], str(r["flight_date"])): (r["a"], r["n"]) for r in
                readings.groupBy("aircraft_id", "flight_date")
                .agg(F.avg("value").alias("a"), F.count("*").alias("n")).collect()}
    got = {(r["aircraft_id"], str(r["flight_date"])): (r["sensor_avg"], r["n_readings"])
           for r in S.daily_means(S.file_profiles(df)).collect()}
    assert got.keys() == expected.keys()
    for k, (avg, n) in expected.items():
        assert got[k][1] == n
        assert abs(got[k][0] - avg) <= 1e-9 * abs(avg)


def test_quantiles_are_reading_values(spark):
    content = csv(HEADER, *[f"2020-01-01 10:{m:02d}:00.000;eventData;{v}.0"
                            for m, v in enumerate([5, 1, 4, 2, 3, 9, 8, 7, 6, 10])])
    df = files_df(spark, [("010120-AAA-BBB-0001-ZZ-AAA.csv", content, TS(2020, 1, 2))])
    row = T.quantiles(df).first()
    assert row["n_readings"] == 10 and row["p50"] == 5.0 and row["p95"] == 10.0


def test_raw_csv_folder_reads_like_the_extract(spark, scratch):
    from wingspan.sources.tables import read_flight_csv_folder
    import os
    # Two made-up flight files written as raw CSV, plus a file the glob skips.
    a = csv(HEADER, "2020-01-01 10:00:00.000;eventData;1.0", "2020-01-01 10:05:00.000;eventData;3.0",
            eol="\r\n", trailing=True)
    b = csv(HEADER, "2020-01-02 08:00:00.000;eventData;5.0")
    for name, body in (("010120-AAA-BBB-0001-ZZ-AAA.csv", a), ("020120-BBB-CCC-0002-ZZ-AAA.csv", b),
                       ("notes.txt", "not a flight")):
        with open(os.path.join(scratch, name), "w", newline="") as fh:
            fh.write(body)
    files = read_flight_csv_folder(spark, scratch)
    assert files.count() == 2
    means = sorted((str(r["flight_date"]), r["sensor_avg"], r["n_readings"])
                   for r in S.daily_means(S.file_profiles(files)).collect())
    assert means == [("2020-01-01", 2.0, 2), ("2020-01-02", 5.0, 1)]


def test_summaries_count_the_current_copy_and_never_shuffle_text(spark):
    day = "010120-AAA-BBB-000{}-ZZ-AAA.csv"
    lines = lambda *values: csv(HEADER, *[f"2020-01-01 23:5{i}:00.000;eventData;{v}" for i, v in enumerate(values)])
    df = files_df(spark, [(day.format(1), lines(9.0, 9.0, 9.0), TS(2020, 1, 1)), (day.format(1), lines(1e8, 1e8 + 1), TS(2020, 1, 2)),
                          (day.format(1), lines(1e8, 1e8 + 1), TS(2020, 1, 2)), (day.format(2), lines(1e8 + 2), TS(2020, 1, 1)),
                          (day.format(3), lines(5.0), TS(2020, 1, 1)), (day.format(3), "", TS(2020, 1, 2)),
                          ("020120-AAA-BBB-0001-ZZ-AAA.csv", lines(4.0), TS(2020, 1, 2))])
    got = [tuple(r)[2:] for r in T.daily_stats(df).orderBy("flight_date").collect()]
    assert got == [(3, 2, 1e8, 1e8 + 2, 1e8 + 1, 1.0), (1, 1, 4.0, 4.0, 4.0, None)]
    assert [tuple(r)[2:] for r in T.by_reading_date(df).collect()] == [((3e8 + 7) / 4, 4)]
    assert T.quantiles(df).orderBy("flight_date").first()["p50"] == 1e8 + 1
    for summary in (T.daily_stats(df), T.by_reading_date(df), T.quantiles(df)):
        plan = summary._jdf.queryExecution().optimizedPlan().toString()
        above_parsing = plan[:plan.index("posexplode")]
        assert "Window" in above_parsing and "content" not in above_parsing
