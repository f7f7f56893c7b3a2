"""Readings of sensor files that come in several deliveries, and daily means of a folder that files are dropped into.

Both keep what every taken-in copy held in a log (see ``wingspan.streaming.log``)
and decide on reading which copy of a file counts. A replaced copy stays in the
log, so no earlier row is ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wingspan import schemas
from wingspan.operators import sensor_files as S
from wingspan.sources import archive
from wingspan.sources.tables import flight_files, small_files
from wingspan.streaming import state
from wingspan.streaming.log import EntryLog

COPIES = "file_name string, received_at timestamp_ntz, delivery int"
LINES = ("file_name string, received_at timestamp_ntz, delivery int, line_no int, aircraft_id string, flight_date date, "
         "ts timestamp_ntz, series string, value double, line string, reason string")
SEEN = "path string, modified timestamp, length long, step int"


class Deliveries:
    """The readings of the copies that count after all deliveries taken in so far.

    A file's held copy is replaced only by one received strictly later, with
    all its readings, whichever delivery brings it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.log = EntryLog(spark, folder)

    def take_in(self, batch: DataFrame, delivery: int, part: int = 0) -> None:
        """Add the copies (file_name, content, received_at) of ``part`` of a delivery; once taken in, it changes nothing."""
        name = f"{delivery:06d}-{part:06d}"
        if name in self.log.entries():
            return
        held = self.held().select("file_name", F.col("received_at").alias("_held"))
        later = (S.current_valid_files(batch).join(held, "file_name", "left")
                 .where(F.col("_held").isNull() | (F.col("received_at") > F.col("_held")))
                 .withColumn("delivery", F.lit(delivery)))
        lines = S.classified_lines(later.select("file_name", "content", "received_at", "delivery", "aircraft_id", "flight_date"))
        lines = S.keep_rows(lines, ~F.col("skip")).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        self.log.add(name, {
            "copies": later.select("file_name", "received_at", "delivery"),
            "lines": lines.select(*[field.split()[0] for field in LINES.split(", ")]),
            "names": S.invalid_names(batch).select("file_name").distinct()})

    def held(self) -> DataFrame:
        """The copy that counts of each file: the latest, which only one delivery has added."""
        return self.log.table("copies", COPIES).groupBy("file_name").agg(
            F.max(F.struct("received_at", "delivery")).alias("held")).select("file_name", "held.*")

    def lines(self) -> DataFrame:
        """The lines of the held copies. Only the few replaced copies are sent to them."""
        replaced = self.log.table("copies", COPIES).join(self.held(), ["file_name", "received_at"], "left_anti")
        return self.log.table("lines", LINES).join(replaced.select("file_name", "received_at"), ["file_name", "received_at"], "left_anti")

    def readings(self) -> DataFrame:
        return self.lines().where("reason is null").select(
            "file_name", "line_no", "aircraft_id", "flight_date", "ts", "series", "value", "delivery")

    def quarantine(self) -> DataFrame:
        return self.lines().where("reason is not null").select("file_name", "line_no", "line", "reason")

    def invalid_names(self) -> DataFrame:
        return self.log.table("names", "file_name string").distinct()


def stream_deliveries(spark: SparkSession, streams: list[DataFrame], folder: str) -> Deliveries:
    """Take in ``streams`` of file copies as successive deliveries, each with its own checkpointed progress."""
    taken = Deliveries(spark, state.table_dir(folder, "log"))
    for number, stream in enumerate(streams, 1):
        state.run_stream(stream, lambda batch, part, number=number: taken.take_in(batch, number, part),
                         state.table_dir(folder, f"checkpoint-{number}"), f"sensor_delivery_{number}")
    return taken


class FolderMeans:
    """Daily means of the flight files in a folder where files are added or replaced.

    Spark's file streams take every path once and would miss a replaced file, so
    an update compares the folder's listing with what it has seen and reads the
    files whose time or length differs. One row of sums a file is kept, never
    the readings.
    """

    def __init__(self, spark: SparkSession, files_folder: str, folder: str):
        self.spark = spark
        self.files_folder = files_folder
        self.folder = folder
        self.log = EntryLog(spark, state.table_dir(folder, "log"))

    def update(self) -> DataFrame:
        """Take in new and replaced files, store the means and return them. Without either, nothing is written."""
        with small_files(self.spark):
            return self._update()

    def _update(self) -> DataFrame:
        listed = (self.spark.read.format("binaryFile").load(self.files_folder)
                  .select("path", F.col("modificationTime").alias("modified"), "length"))
        seen = self.log.table("seen", SEEN)
        latest = seen.groupBy("path").agg(F.max_by(F.struct("modified", "length"), "step").alias("s")).select("path", "s.*")
        changed = listed.join(latest, ["path", "modified", "length"], "left_anti").collect()  # names only, like Spark's own listing
        step = len(self.log.entries())
        if changed:
            files = flight_files(self.spark, [r["path"] for r in changed])
            profiles = S.file_profiles(files, malformed=True).withColumn("step", F.lit(step))
            self.log.add(f"{step:09d}", {
                "seen": self.spark.createDataFrame(changed, listed.schema).withColumn("step", F.lit(step)),
                "profiles": profiles, "names": S.invalid_names(files).select("file_name").distinct()})
            step += 1
        store = state.table_dir(self.folder, f"means-{step:09d}")
        if not state.exists(self.spark, f"{store}/_SUCCESS"):
            archive.write_store(S.daily_means(self.profiles()), store)
        return archive.read_store(self.spark, store)

    def profiles(self) -> DataFrame:
        """The summary of each valid file, as last taken in."""
        schema = S.file_profiles(self.spark.createDataFrame([], schemas.SENSOR_FILES), malformed=True).schema
        rows = self.log.table("profiles", schema.add("step", T.IntegerType()))
        return rows.groupBy("file_name").agg(F.max_by(F.struct("*"), "step").alias("p")).select("p.*")

    def quarantine(self) -> DataFrame:
        return S.malformed_lines(self.profiles())

    def invalid_names(self) -> DataFrame:
        return self.log.table("names", "file_name string").distinct()
