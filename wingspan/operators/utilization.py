"""Daily utilization extract: model figures, current versions, duplicates, monthly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wingspan.functions import columns as C

FIGURES = ["flighthours", "flightcycles", "delayedminutes"]


def figures_present() -> F.Column:
    """True when every figure the model uses is present."""
    return F.col("flighthours").isNotNull() & F.col("flightcycles").isNotNull() \
        & F.col("delayedminutes").isNotNull()


def kpis(util: DataFrame) -> DataFrame:
    """The figures the model uses, normalised; one row per complete utilization row.

    Flight hours are rounded to two places by the exact binary value (ties to
    even); cycles and delay minutes are truncated toward zero. Repeated and
    restated rows each keep their own row, and the registration is kept as
    written so it matches other tables byte for byte.
    """
    return util.where(figures_present()).select(
        F.col("aircraftid").alias("aircraft_id"),
        F.col("timeid").alias("flight_date"),
        C.round_exact("flighthours", 2).alias("flight_hours"),
        C.truncate_int("flightcycles").alias("flight_cycles"),
        C.truncate_int("delayedminutes").alias("delayed_minutes"),
    )


def dropped_for_null_figures(util: DataFrame) -> DataFrame:
    """One-row report: rows read, rows kept and rows dropped for a null figure."""
    return util.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(figures_present()).alias("rows_kept"),
        F.count_if(~figures_present()).alias("rows_dropped"),
    )


def days(util: DataFrame) -> DataFrame:
    """Distinct utilized aircraft-days, whatever their figures."""
    return util.select(F.col("aircraftid").alias("aircraft_id"),
                       F.col("timeid").alias("flight_date")).distinct()


def latest_versions(util: DataFrame) -> DataFrame:
    """The current version of each aircraft-day: the row with the latest ``loaded_at``.

    Rows sharing ``(aircraftid, timeid, loaded_at)`` are identical, so any of
    them may be kept. The aircraft-day key has few rows each, so the exchange
    on it carries no hot key.
    """
    newest = Window.partitionBy("aircraftid", "timeid").orderBy(F.col("loaded_at").desc())
    return (util.withColumn("_v", F.row_number().over(newest))
            .where(F.col("_v") == 1).drop("_v"))


def duplicates(util: DataFrame) -> DataFrame:
    """Aircraft-days present more than once, with how many distinct versions they hold."""
    every = F.struct(*[F.col(c) for c in util.columns])
    return (util.groupBy("aircraftid", "timeid")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(every).alias("n_distinct"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .where(F.col("n_rows") > 1))


def monthly(current: DataFrame) -> DataFrame:
    """Monthly totals per aircraft from current versions; nulls are ignored."""
    return (current.groupBy(F.col("aircraftid").alias("aircraft_id"),
                            F.trunc("timeid", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.sum("flighthours").alias("flight_hours"),
                 F.sum("flightcycles").cast("long").alias("flight_cycles"),
                 F.sum("delayedminutes").alias("delayed_minutes"),
                 F.sum("delays").cast("long").alias("delays"),
                 F.sum("cancellations").cast("long").alias("cancellations"),
                 F.sum("unscheduledoutofservice").alias("unscheduled_oos")))
