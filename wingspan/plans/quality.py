"""Counts of known kinds of dirt in each input table, taken before the jobs run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingspan.operators import sensor_files as S
from wingspan.plans.common import Inputs
from wingspan.settings import KNOWN_KINDS


def _rows(table: str, agg_row: DataFrame) -> DataFrame:
    """Turn a one-row aggregate into ``(table_name, check, n)`` rows."""
    pairs = [F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("n"))
             for c in agg_row.columns]
    return agg_row.select(F.explode(F.array(*pairs)).alias("x")).select(
        F.lit(table).alias("table_name"), "x.check", "x.n")


def input_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of each known kind of dirt per input table, taken before the jobs run."""
    inp = Inputs(spark, source_dir)
    names = S.name_check(inp.files)
    profiles = inp.profiles
    # Each name row counts its copies, so the name aggregate also gives the row count.
    sensor = names.agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_names"),
        (F.sum("copies") - F.count(F.lit(1))).alias("extra_copies"),
        F.count_if(~F.col("valid")).alias("invalid_names"))
    lines = profiles.agg(
        F.coalesce(F.sum("n_malformed"), F.lit(0)).alias("malformed_lines"),
        F.coalesce(F.sum("n_readings"), F.lit(0)).alias("readings"))
    util = inp.util
    util_checks = util.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("aircraftid", "timeid").alias("distinct_days"),
        F.count_if(F.col("flighthours").isNull()).alias("null_flighthours"),
        F.count_if(F.col("flightcycles").isNull()).alias("null_flightcycles"),
        F.count_if(F.col("delayedminutes").isNull()).alias("null_delayedminutes"),
        F.count_if(F.col("aircraftid") != F.trim(F.col("aircraftid")))
        .alias("padded_ids"))
    ev = inp.events
    event_checks = ev.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("maintenanceid").alias("distinct_ids"),
        F.count_if(F.col("kind").isNull()).alias("null_kind"),
        F.count_if(F.col("subsystem").isNull()).alias("null_subsystem"),
        F.count_if(F.col("starttime").isNull()).alias("null_starttime"),
        F.count_if(F.col("kind").isNotNull() & ~F.col("kind").isin(list(KNOWN_KINDS)))
        .alias("odd_kind"))
    archive_checks = inp.archive.agg(F.count(F.lit(1)).alias("rows"))
    return (_rows("sensor_files", sensor)
            .unionByName(_rows("sensor_files", lines))
            .unionByName(_rows("aircraftutilization", util_checks))
            .unionByName(_rows("maintenanceevents", event_checks))
            .unionByName(_rows("sensordata_archive", archive_checks)))
