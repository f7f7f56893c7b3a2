"""Maintenance log: de-duplication, qualifying events and reliability figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingspan.settings import ForecastParams


def dedup(events: DataFrame) -> DataFrame:
    """One row per ``maintenanceid``; re-sent rows are identical and collapse."""
    return events.dropDuplicates(["maintenanceid"])


def qualifying(events: DataFrame, params: ForecastParams = ForecastParams()) -> DataFrame:
    """Events that drive the label: the chosen subsystem, an unscheduled kind, a start time.

    Matching is exact: a kind in lower case or with a trailing space does not
    qualify. The filter runs before de-duplication, so it is pushed to the
    scan and only qualifying rows are shuffled.
    """
    hit = events.where(
        (F.col("subsystem") == F.lit(params.subsystem))
        & F.col("kind").isin(list(params.kinds))
        & F.col("starttime").isNotNull())
    return dedup(hit).select(
        "maintenanceid",
        F.col("aircraftregistration").alias("aircraft_id"),
        F.col("starttime").alias("start_time"),
        F.to_date("starttime").alias("event_date"),
        "kind",
        "reported_at",
    )


def unscheduled(events: DataFrame, params: ForecastParams = ForecastParams()) -> DataFrame:
    """What ``qualifying`` keeps, for every subsystem instead of one."""
    hit = events.where(F.col("subsystem").isNotNull() & F.col("kind").isin(list(params.kinds))
                       & F.col("starttime").isNotNull())
    return dedup(hit).select("subsystem", "maintenanceid", F.col("aircraftregistration").alias("aircraft_id"),
                             F.to_date("starttime").alias("event_date"))


def is_qualifying(params: ForecastParams = ForecastParams()) -> F.Column:
    return ((F.col("subsystem") == F.lit(params.subsystem))
            & F.col("kind").isin(list(params.kinds)) & F.col("starttime").isNotNull())


def unknown_aircraft(events: DataFrame, util: DataFrame) -> DataFrame:
    """Events whose registration matches no utilization aircraft byte for byte."""
    known = util.select(F.col("aircraftid").alias("aircraftregistration")).distinct()
    return (dedup(events).join(known, "aircraftregistration", "left_anti")
            .select("maintenanceid", "aircraftregistration", "subsystem", "kind", "starttime"))


def late_reports(events: DataFrame, max_days: int = 2,
                 params: ForecastParams = ForecastParams()) -> DataFrame:
    """Events logged more than ``max_days`` after the day they started."""
    ev = dedup(events.where(F.col("starttime").isNotNull()))
    delay = F.datediff(F.to_date("reported_at"), F.to_date("starttime"))
    return (ev.withColumn("delay_days", delay)
            .where(F.col("delay_days") > max_days)
            .select("maintenanceid", "aircraftregistration", "starttime", "reported_at",
                    F.col("delay_days").cast("int").alias("delay_days"),
                    F.coalesce(is_qualifying(params), F.lit(False)).alias("qualifying")))


def counts_by_subsystem_kind(events: DataFrame) -> DataFrame:
    """Events, aircraft and downtime per subsystem, kind and start month, values as written."""
    return (dedup(events)
            .groupBy("subsystem", "kind", F.trunc("starttime", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_distinct("aircraftregistration").alias("n_aircraft"),
                 F.sum("duration").cast("long").alias("total_duration")))


def mean_days_between(qualifying_events: DataFrame) -> DataFrame:
    """Per aircraft: qualifying events, event days and the mean gap between event days."""
    agg = (qualifying_events.groupBy("aircraft_id")
           .agg(F.count(F.lit(1)).alias("n_events"),
                F.count_distinct("event_date").alias("n_event_days"),
                F.min("event_date").alias("first_event_date"),
                F.max("event_date").alias("last_event_date")))
    gap = F.datediff("last_event_date", "first_event_date") / (F.col("n_event_days") - 1)
    return agg.withColumn(
        "mean_gap_days", F.when(F.col("n_event_days") > 1, gap.cast("double")))
