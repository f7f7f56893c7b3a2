"""Keeping readings, quarantines and daily sensor means current as flight files arrive.

Every arrived copy of a file is parsed where it was read, and what it held goes
into a log (see ``wingspan.streaming.log``): its lines, or only their sums where
no readings are asked for, and one row with its count and sum of readings. So
the text is never shuffled. Of a file's copies the latest counts (by
``received_at``). A batch lists the copies that do not count any more, so their
lines are left out on reading and no stored line is ever rewritten. Then the
means of the days named by the batch's files are worked out again from the rows
of sums, so a re-delivered file replaces its earlier copy instead of adding to
it, and a late file updates the mean of its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wingspan import schemas
from wingspan.functions import columns as C
from wingspan.operators import sensor_files as S
from wingspan.operators.file_sums import summed_lines
from wingspan.streaming import state
from wingspan.streaming.log import EntryLog

COPIES = "file_name string, received_at timestamp_ntz, entry int, copy long, n_readings long, value_sum double"
LINES = ("file_name string, received_at timestamp_ntz, entry int, copy long, line_no int, aircraft_id string, flight_date date, "
         "ts timestamp_ntz, series string, value double, line string, reason string")
SUMS = ("file_name string, received_at timestamp_ntz, entry int, copy long, line_no int, line string, reason string, "
        "n_readings long, value_sum double")
REPLACED = "entry int, copy long"
ASIDE = "file_name string, flight_date date, received_at timestamp_ntz, delay_days int"
MEANS = T.StructType([
    T.StructField("aircraft_id", T.StringType()),
    T.StructField("sensor_avg", T.DoubleType()),
    T.StructField("n_readings", T.LongType()),
    T.StructField("flight_date", T.DateType()),
])


class FileState:
    """The stored state of arrived flight files below ``state_dir``.

    With ``keep_readings`` off it stores sums and malformed lines only, which is all that daily means need.
    """

    def __init__(self, spark: SparkSession, state_dir: str, keep_readings: bool = True):
        self.spark = spark
        self.dir = state_dir
        self.keep_readings = keep_readings
        self.log = EntryLog(spark, self.path("log"))

    def path(self, name: str) -> str:
        return state.table_dir(self.dir, name)

    def copies(self) -> DataFrame:
        """The copy that counts of each file, with its count and sum of readings."""
        return _ranked(self.log.table("copies", COPIES)).where("_rank = 1").drop("_rank")

    def lines(self) -> DataFrame:
        lines = self.log.table("lines", LINES if self.keep_readings else SUMS)
        return lines.join(self.log.table("replaced", REPLACED), ["entry", "copy"], "left_anti")

    def readings(self) -> DataFrame:
        if not self.keep_readings:
            raise ValueError("this state keeps sums, not readings")
        return self.lines().where("value is not null").select(
            "file_name", "line_no", "aircraft_id", "flight_date", "ts", "series", "value")

    def quarantine(self) -> DataFrame:
        return self.lines().where("reason is not null").select("file_name", "line_no", "line", "reason")

    def means(self) -> DataFrame:
        return state.read_days(self.spark, self.path("means"), MEANS, "flight_date", None).select(
            "aircraft_id", "flight_date", "sensor_avg", "n_readings")

    def invalid_names(self) -> DataFrame:
        return self.log.table("aside", ASIDE).where("flight_date is null").select("file_name", "received_at").distinct()

    def late(self) -> DataFrame:
        return self.log.table("aside", ASIDE).where("flight_date is not null").distinct()

    def merge(self, batch: DataFrame, max_delay_days: int | None = None) -> DataFrame:
        """Merge a batch of arrived copies ``(file_name, content, received_at)``.

        With ``max_delay_days`` set, copies received more than that many days
        after their flight date are set aside, as files with invalid names are,
        and never counted. Returns the days whose means changed.
        """
        day = C.name_parts("file_name")["flight_date"]  # null for invalid names
        delay = F.datediff(F.to_date("received_at"), day)
        too_late = F.lit(False) if max_delay_days is None else day.isNotNull() & (delay > max_delay_days)
        entry = len(self.log.entries())
        held = self.copies()
        arrived = batch.where(day.isNotNull() & ~too_late & F.col("received_at").isNotNull()).select(
            "file_name", "received_at", F.lit(entry).alias("entry"), F.monotonically_increasing_id().alias("copy"),
            F.coalesce("content", F.lit("")).alias("content"))

        def copies(written: DataFrame) -> DataFrame:
            sums = ((F.count("value"), F.sum("value")) if self.keep_readings else (F.sum("n_readings"), F.sum("value_sum")))
            return written.groupBy("file_name", "received_at", "entry", "copy").agg(
                sums[0].alias("n_readings"), F.coalesce(sums[1], F.lit(0.0)).alias("value_sum"))

        self.log.add(f"{entry:09d}", {
            "lines": _lines(arrived) if self.keep_readings else summed_lines(arrived).select(*_names(SUMS)),
            "copies": lambda tables: copies(tables["lines"]),
            "replaced": lambda tables: _ranked(held.unionByName(tables["copies"])).where("_rank > 1").select("entry", "copy"),
            "aside": batch.where(day.isNull() | too_late).select("file_name", day.alias("flight_date"), "received_at",
                                                                 delay.cast("int").alias("delay_days"))})
        parts = C.name_parts("file_name")
        current = self.copies().select("entry", "n_readings", "value_sum", parts["aircraft_id"].alias("aircraft_id"),
                                       parts["flight_date"].alias("flight_date"))
        days = state.settle(current.where(F.col("entry") == entry).select("flight_date").distinct())
        touched = current.join(F.broadcast(days), "flight_date", "left_semi")  # one row a calendar day
        state.overwrite_days(S.daily_means(touched).select(*MEANS.fieldNames()), self.path("means"), "flight_date", days)
        return days


def _ranked(copies: DataFrame) -> DataFrame:
    """Each file's copies from the latest on; of those received at the same time, the one taken in last comes first."""
    latest = Window.partitionBy("file_name").orderBy(F.desc("received_at"), F.desc("entry"), F.desc("copy"))
    return copies.withColumn("_rank", F.row_number().over(latest))


def _lines(arrived: DataFrame) -> DataFrame:
    """The lines of arrived copies. Of empty lines and headers only a copy's first stays, so that each copy has a row."""
    parts = C.name_parts("file_name")
    lines = S.classified_lines(arrived.select("*", parts["aircraft_id"].alias("aircraft_id"), parts["flight_date"].alias("flight_date")))
    lines = S.keep_rows(lines, ~F.col("skip") | (F.col("line_no") == 1))
    return lines.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).select(*_names(LINES))


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def stream_files(spark: SparkSession, landing: str, state_dir: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None,
                 max_delay_days: int | None = None, keep_readings: bool = True) -> FileState:
    """Stream arriving sensor-file rows from ``landing`` into the file state, then stop.

    Each micro-batch is merged by ``FileState.merge``; progress is
    checkpointed below ``state_dir``, so rerunning continues after the last
    committed batch and a replayed batch changes nothing.
    """
    fs = FileState(spark, state.table_dir(state_dir, "tables"), keep_readings)
    source = state.stream_table(spark, landing, schemas.SENSOR_FILES, glob, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fs.merge(batch, max_delay_days)

    state.run_stream(source, handle, state.table_dir(state_dir, "checkpoint"), "sensor_files")
    return fs
