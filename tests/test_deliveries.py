"""Deliveries that repeat, complete, correct or delay files, and a folder that files are dropped into.

All files and readings are made up for the test.
"""
import os

import pytest

from tests.helpers import TS, csv, files_df, sorted_rows
from wingspan.operators import sensor_files as S
from wingspan.sources import tables
from wingspan.streaming import deliveries as SD

A, B, C = (f"0{day}0125-AAA-BBB-1234-QZ-KTR.csv" for day in (1, 2, 3))


def text(*values):
    return csv("date;series;value", *[f"2025-01-01 10:0{i}:00.000;eventData;{v}" for i, v in enumerate(values)])


def at(minute):
    return TS(2025, 2, 1, 0, minute)


ARRIVALS = [
    [(A, text(1, 2, 3), at(5)), (A, text(1), at(4)), (B, text(7, "ERR"), at(5)), ("odd.csv", text(1), at(1))],
    [(A, text(9), at(6)), (B, text(8), at(5)), (C, text(4, 4), at(9)), (C, text(4, 4), at(9))],
    [(A, text(5, 5), at(5)), (C, text(6, 6, 6), at(8)), (B, text(), at(7))],
]
HELD = [(A, 9.0, 2), (C, 4.0, 2), (C, 4.0, 2)]


def held(taken):
    return sorted_rows(taken.readings().select("file_name", "value", "delivery"), "file_name", "value")


def test_only_a_later_copy_replaces_the_held_one(spark, scratch):
    taken = SD.Deliveries(spark, f"{scratch}/log")
    for number, rows in enumerate(ARRIVALS, 1):
        taken.take_in(files_df(spark, rows), number)
        if number == 1:
            assert held(taken) == [(A, 1.0, 1), (A, 2.0, 1), (A, 3.0, 1), (B, 7.0, 1)]
            assert [tuple(r)[1:] for r in taken.quarantine().collect()] == [(3, "2025-01-01 10:01:00.000;eventData;ERR", "value")]
    assert held(taken) == HELD
    assert sorted_rows(taken.invalid_names(), "file_name") == [("odd.csv",)]
    for again, rows in enumerate(ARRIVALS, 4):
        taken.take_in(files_df(spark, rows), again)
        assert held(taken) == HELD


def test_a_stopped_arrival_is_taken_in_whole_by_the_next_run(spark, scratch, monkeypatch):
    folder = f"{scratch}/deliveries"
    for number, rows in enumerate(ARRIVALS, 1):
        files_df(spark, rows).repartition(2).write.parquet(f"{scratch}/in/{number}")
    streams = lambda: [spark.readStream.schema(files_df(spark, []).schema).parquet(f"{scratch}/in/{n}") for n in (1, 2, 3)]
    add = SD.EntryLog.add

    def stop_midway(self, name, frames):
        if name.startswith("000002"):
            frames["copies"].write.parquet(f"{self.folder}/unfinished")
            raise RuntimeError("stopped")
        add(self, name, frames)
    with monkeypatch.context() as patched:
        patched.setattr(SD.EntryLog, "add", stop_midway)
        with pytest.raises(Exception):
            SD.stream_deliveries(spark, streams(), folder)
    assert {d for *_, d in held(SD.Deliveries(spark, f"{folder}/log"))} == {1}
    for _ in range(2):  # the second run finds nothing new
        taken = SD.stream_deliveries(spark, streams(), folder)
        assert held(taken) == HELD


def test_means_follow_the_folder(spark, scratch):
    folder = f"{scratch}/dropped"
    os.makedirs(folder)
    means = SD.FolderMeans(spark, folder, f"{scratch}/state")
    steps = [{A: text(1, 2, 3), "odd.csv": text(1)}, {A: text(9), B: text(7, "ERR", 8)}, {}, {B: text("-"), C: text(4)}]
    for step in steps:
        for name, content in step.items():
            with open(f"{folder}/{name}", "w") as file:
                file.write(content)
        found = sorted_rows(means.update(), "flight_date")
        whole = S.daily_means(S.file_profiles(tables.read_flight_csv_folder(spark, folder)))
        assert found == sorted_rows(whole, "flight_date") and found
    assert len(means.log.entries()) == 3
    assert sorted_rows(means.invalid_names(), "file_name") == [("odd.csv",)]
    assert [r[2] for r in sorted_rows(means.quarantine(), "file_name")] == ["2025-01-01 10:00:00.000;eventData;-"]
