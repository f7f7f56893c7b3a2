"""Merging arriving utilization loads and maintenance reports, and keeping labels current.

* Utilization: the current table holds the latest load of each aircraft-day,
  partitioned by ``timeid``. A batch rewrites the days it names; an older row
  never replaces a newer stored one, and reapplying a batch changes nothing.
* Maintenance: one row per ``maintenanceid``, partitioned by the report day,
  so a re-sent row (identical, same report time) lands in the partition that
  already holds it and collapses.
* Labels: a qualifying event labels its own day and the ``horizon - 1`` days
  before it, so a batch of events rewrites only the label partitions of those
  days, however late the events were reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wingspan import schemas
from wingspan.operators import labels as L
from wingspan.operators import maintenance as M
from wingspan.settings import ForecastParams
from wingspan.streaming import state

EVENTS_STORED = T.StructType(
    [f for f in schemas.MAINTENANCE_EVENTS.fields] + [T.StructField("reported_date", T.DateType())])
LABELS = T.StructType([
    T.StructField("aircraft_id", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("flight_date", T.DateType()),
])
QUALIFYING = T.StructType([
    T.StructField("maintenanceid", T.LongType()),
    T.StructField("aircraft_id", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("kind", T.StringType()),
    T.StructField("reported_at", T.TimestampNTZType()),
    T.StructField("event_date", T.DateType()),
])


def merge_utilization(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Upsert a batch of utilization rows into the current table at ``path``."""
    days = state.settle(batch.select("timeid").distinct())
    stored = state.read_days(spark, path, schemas.AIRCRAFT_UTILIZATION, "timeid", days)
    newest = Window.partitionBy("aircraftid", "timeid").orderBy(F.col("loaded_at").desc())
    merged = (stored.unionByName(batch.select(*schemas.AIRCRAFT_UTILIZATION.fieldNames()))
              .withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n"))
    state.overwrite_days(state.settle(merged), path, "timeid", days)


def read_utilization(spark: SparkSession, path: str) -> DataFrame:
    return state.read_days(spark, path, schemas.AIRCRAFT_UTILIZATION, "timeid", None).select(
        *schemas.AIRCRAFT_UTILIZATION.fieldNames())


def merge_events(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Merge a batch of maintenance rows into the one-row-per-id table at ``path``."""
    rows = batch.select(*schemas.MAINTENANCE_EVENTS.fieldNames(),
                        F.to_date("reported_at").alias("reported_date"))
    days = state.settle(rows.select("reported_date").distinct())
    stored = state.read_days(spark, path, EVENTS_STORED, "reported_date", days)
    merged = stored.unionByName(rows).dropDuplicates(["maintenanceid"])
    state.overwrite_days(state.settle(merged), path, "reported_date", days)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return state.read_days(spark, path, EVENTS_STORED, "reported_date", None).select(
        *schemas.MAINTENANCE_EVENTS.fieldNames())


class LabelState:
    """Horizon labels of a static set of utilized days, updated as events arrive."""

    def __init__(self, spark: SparkSession, util_days: DataFrame, state_dir: str,
                 params: ForecastParams = ForecastParams()):
        self.spark = spark
        self.util_days = util_days
        self.params = params
        self.dir = state_dir
        self.ready_path = state.table_dir(state_dir, "ready/_SUCCESS")
        self.labels_path = state.table_dir(state_dir, "labels")
        self.events_path = state.table_dir(state_dir, "qualifying")

    def initialise(self) -> None:
        """Label every utilized day 0 before any event is seen (first run only)."""
        if state.exists(self.spark, self.ready_path):
            return
        zero = self.util_days.select("aircraft_id", F.lit(0).alias("label"), "flight_date")
        days = self.util_days.select("flight_date").distinct()
        state.overwrite_days(zero, self.labels_path, "flight_date", days)
        # Written last: a run that stopped before has merged no event yet, so the next one starts over.
        days.limit(0).write.mode("overwrite").parquet(state.table_dir(self.dir, "ready"))

    def merge(self, batch: DataFrame) -> None:
        """Store the batch's qualifying events and relabel the days they reach."""
        h = self.params.horizon_days
        new = M.qualifying(batch, self.params).select(*QUALIFYING.fieldNames())
        event_days = state.settle(new.select("event_date").distinct())
        stored = state.read_days(self.spark, self.events_path, QUALIFYING, "event_date", event_days)
        events = state.settle(stored.unionByName(new).dropDuplicates(["maintenanceid"]))
        state.overwrite_days(events, self.events_path, "event_date", event_days)
        touched = state.settle(event_days.select(F.explode(F.sequence(
            F.date_sub("event_date", h - 1), F.col("event_date"))).alias("flight_date")).distinct())
        reach = touched.select(F.explode(F.sequence(
            F.col("flight_date"), F.date_add("flight_date", h - 1))).alias("event_date")).distinct()
        nearby = state.read_days(self.spark, self.events_path, QUALIFYING, "event_date", reach)
        days = self.util_days.join(F.broadcast(touched), "flight_date", "left_semi")
        labels = L.horizon_labels(days, nearby, self.params).select(*LABELS.fieldNames())
        state.overwrite_days(state.settle(labels), self.labels_path, "flight_date", touched)

    def labels(self) -> DataFrame:
        return state.read_days(self.spark, self.labels_path, LABELS, "flight_date", None).select(
            "aircraft_id", "flight_date", "label")
