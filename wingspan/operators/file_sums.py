"""Counts and sums of the readings of flight files, many lines at a time.

Daily means need no more of a file than how many readings it has and their sum.
Nearly all lines are plain readings: a date, a series and a decimal number. They
are recognised and added up in Arrow batches where the file was read. Every
other line goes on to ``sensor_files.classified``, which alone decides what a
malformed line is, and readings written in an unusual way are added from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wingspan.functions import columns as C
from wingspan.operators import sensor_files as S

# The dates of all months, without the 29th of February of centuries.
PLAIN_DATE = ("(?:[0-9]{4}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
              "|[0-9]{2}(?:0[48]|[2468][048]|[13579][26])-02-29)")
PLAIN_READING = (rf"\A{PLAIN_DATE} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{{3}};[^;]*;"
                 r"-?[0-9]{1,18}(?:\.[0-9]+)?\r?\z")
FILES_AT_ONCE = 1000


def _summed(files: pa.RecordBatch) -> pa.RecordBatch:
    """A row with the sums of each file's plain readings, and one for each line that is neither that nor a header or empty."""
    lines = pc.split_pattern(files["content"], "\n")
    file, line = pc.list_parent_indices(lines).to_numpy(), pc.list_flatten(lines)
    plain = pc.match_substring_regex(line, PLAIN_READING)
    fields = pc.split_pattern(line.filter(plain), ";", max_splits=1, reverse=True)
    value = pc.ascii_rtrim(pc.list_element(fields, 1), "\r").cast(pa.float64()).to_numpy()
    is_plain = plain.to_numpy(zero_copy_only=False)
    skipped = pc.is_in(line, pa.array(["", "\r", C.HEADER_LINE, f"{C.HEADER_LINE}\r"], line.type))
    other = np.flatnonzero(~is_plain & ~skipped.to_numpy(zero_copy_only=False))
    n, summed = len(files), file[is_plain]
    number = other - np.searchsorted(file, file[other]) + 1
    none = pa.nulls(n, pa.int32())
    found = {name: files[name].take(pa.array(np.concatenate([np.arange(n), file[other]])))
             for name in files.schema.names if name != "content"}
    found["line_no"] = pa.concat_arrays([none, pa.array(number, pa.int32())])
    found["line"] = pa.concat_arrays([none.cast(line.type), line.take(pa.array(other))])
    found["n_readings"] = pa.array(np.concatenate([np.bincount(summed, minlength=n), np.zeros(len(other))]), pa.int64())
    found["value_sum"] = pa.array(np.concatenate([np.bincount(summed, value, n), np.zeros(len(other))]), pa.float64())
    return pa.RecordBatch.from_pydict(found)


def summed_lines(files: DataFrame) -> DataFrame:
    """``n_readings`` and ``value_sum`` of ``files``, to be added up by file, and their malformed lines.

    Replaces ``content``, which must not be null. A malformed line has a row of
    its own with ``line_no``, ``line`` and ``reason``, which are null in other rows.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), FILES_AT_ONCE):
                yield _summed(batch.slice(start, FILES_AT_ONCE))

    kept = [f for f in files.schema if f.name != "content"]
    schema = T.StructType([*kept, *T._parse_datatype_string("line_no int, line string, n_readings long, value_sum double")])
    rows = S.classified(files.mapInArrow(sums, schema).withColumn("line", C.strip_cr("line")))
    bad = F.col("line").isNotNull() & F.col("reason").isNotNull()
    return rows.select(*[f.name for f in kept], *[F.when(bad, F.col(c)).alias(c) for c in ("line_no", "line", "reason")],
                       (F.col("n_readings") + F.col("value").isNotNull().cast("long")).alias("n_readings"),
                       (F.col("value_sum") + F.coalesce("value", F.lit(0.0))).alias("value_sum"))


def file_sums(files: DataFrame) -> DataFrame:
    """What ``sensor_files.daily_means`` needs of each validly named file's current copy: its count and sum of readings."""
    named = files.where(C.name_is_valid("file_name") & F.col("content").isNotNull() & F.col("received_at").isNotNull()).select(
        "file_name", "received_at", "content", F.monotonically_increasing_id().alias("_copy"))
    per_copy = summed_lines(named).groupBy("file_name", "received_at", "_copy").agg(
        F.sum("n_readings").alias("n_readings"), F.sum("value_sum").alias("value_sum"))
    return S.of_current_copies(per_copy)
