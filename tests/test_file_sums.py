"""Sums of whole files against the line by line classification. All file texts are made up for the test."""

import random

from tests.helpers import TS, csv, files_df
from wingspan.operators import file_sums as FS
from wingspan.operators import sensor_files as S

LINES = ["date;series;value", "", " ", ";;", "2024-02-29 10:00:00.000;eventData;1", "2023-02-29 10:00:00.000;eventData;1",
         "2000-02-29 10:00:00.000;eventData;2.5", "1900-02-29 10:00:00.000;eventData;2.5", "2024-04-31 10:00:00.000;eventData;3",
         "2024-12-31 23:59:59.999;update;-4.25", "2024-01-01 24:00:00.000;eventData;5", "2024-01-01 10:60:00.000;eventData;5",
         "2024-01-01 10:00:60.000;eventData;5", "2024-01-01T10:00:00.000;eventData;5", "2024-01-01 10:00:00.000;;+6.5",
         "2024-01-01 10:00:00.000;eventData;7e2", "2024-01-01 10:00:00.000;eventData;1e999", "2024-01-01 10:00:00.000;eventData;6,25",
         "2024-01-01 10:00:00.000;eventData;0;8", "2024-01-01 10:00:00.000;eventData;", "2024-01-01 10:00:00.000;é ;0009.5",
         "2024-01-01 10:00:00.000;eventData;1234567890123456789012", "2024-01-01 10:00:00.000;eventData;1.5\r",
         "2024-01-01 10:00:00.000;eventData;.5", "0000-01-01 10:00:00.000;eventData;1", "2024-00-10 10:00:00.000;eventData;1"]


def test_sums_and_malformed_lines_equal_those_of_single_lines(spark, monkeypatch):
    monkeypatch.setattr(FS, "FILES_AT_ONCE", 7)
    draw = random.Random(5)
    texts = ["", "\n", *LINES, *(csv(*draw.choices(LINES, k=draw.randrange(1, 30)), eol=draw.choice(["\n", "\r\n"])) for _ in range(60))]
    rows = [(f"010124-AAA-BBB-{i:04d}-ZZ-AAA.csv", text, TS(2024, 1, 2)) for i, text in enumerate(texts)]
    rows += [(rows[40][0], "", TS(2024, 1, 3)), (rows[41][0], LINES[4], TS(2024, 1, 1)), rows[42], ("bad.csv", LINES[4], TS(2024, 1, 2))]
    files = files_df(spark, rows).repartition(3)
    sums = lambda df: {r["file_name"]: (r["n_readings"], round(r["value_sum"], 6)) for r in df.select("file_name", "n_readings", "value_sum").collect()}
    assert sums(FS.file_sums(files)) == sums(S.file_profiles(files))
    bad = FS.summed_lines(files_df(spark, rows[:len(texts)])).where("reason is not null")
    expected = S.quarantined_lines(files_df(spark, rows[:len(texts)]))
    assert sorted(bad.select(*expected.columns).collect()) == sorted(expected.collect())
