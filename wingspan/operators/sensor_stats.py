"""Summaries of sensor readings per aircraft-day, per file, per route and per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wingspan.operators import sensor_files as S
from wingspan.operators import sensor_sketches as K

KEYS = ["aircraft_id", "flight_date"]
# Exact for days with fewer readings; beyond that a rank is off by about 0.1% of the readings.
DAY_SKETCH_SIZE = 4000


def daily_stats(files: DataFrame) -> DataFrame:
    """Count, files, extremes, mean and sample spread of the pooled readings of each day.

    A day's spread is put together from the spread within each of its files and
    that of the files' means around the day's mean, which stays exact where
    sums of squares would cancel out. An aircraft's flights of one day, one
    small row each, meet in one task.
    """
    per_file = S.summed_up(files, F.count("value").alias("n"), F.sum("value").alias("s"), F.min("value").alias("low"),
                           F.max("value").alias("high"), F.var_pop("value").alias("var")).where("n > 0")
    day = Window.partitionBy(*KEYS)
    off = F.col("s") / F.col("n") - F.sum("s").over(day) / F.sum("n").over(day)
    squares = F.sum(F.col("n") * (F.col("var") + F.col("_off") * F.col("_off")))
    return (per_file.withColumn("_off", off).groupBy(*KEYS)
            .agg(F.sum("n").alias("n_readings"),
                 F.count(F.lit(1)).alias("n_files"),
                 F.min("low").alias("min_value"),
                 F.max("high").alias("max_value"),
                 (F.sum("s") / F.sum("n")).alias("mean_value"),
                 F.when(F.sum("n") > 1, F.sqrt(squares / (F.sum("n") - 1))).alias("stddev_value")))


def rolling_mean(means: DataFrame, days: int = 7) -> DataFrame:
    """Trailing pooled mean over ``[d - days + 1, d]`` for every day with readings.

    Each day's sum and count are expanded to the ``days`` days whose window
    contains it and summed per target day: a fixed ``days``-fold expansion of
    the daily table that parallelises by aircraft-day rather than by aircraft.
    Only days that have readings themselves are kept.
    """
    spread = means.select(
        "aircraft_id",
        (F.col("sensor_avg") * F.col("n_readings")).alias("s"),
        "n_readings",
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead"),
        "flight_date",
    ).withColumn("target", F.date_add("flight_date", F.col("ahead")))
    window = (spread.groupBy("aircraft_id", F.col("target").alias("flight_date"))
              .agg((F.sum("s") / F.sum("n_readings")).alias("rolling_avg_7d"),
                   F.count(F.lit(1)).cast("int").alias("days_with_data"),
                   F.sum("n_readings").alias("n_readings"),
                   F.min("ahead").alias("_nearest")))
    return window.where(F.col("_nearest") == 0).drop("_nearest")


def quantiles(files: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of each aircraft-day's readings, merged from sketches of its files."""
    return K.quantiles(K.merged(K.file_sketches(files, DAY_SKETCH_SIZE), *KEYS, size=DAY_SKETCH_SIZE), p50=0.5, p95=0.95)


def by_reading_date(files: DataFrame) -> DataFrame:
    """Pooled mean keyed by each reading's own timestamp date instead of the file name's."""
    per_file = S.summed_up(files, F.count("value").alias("n"), F.sum("value").alias("s"),
                           by=(F.to_date("ts").alias("reading_date"),)).where("n > 0")
    return (per_file.groupBy("aircraft_id", "reading_date")
            .agg((F.sum("s") / F.sum("n")).alias("sensor_avg"), F.sum("n").alias("n_readings")))


def file_date_mismatch(profiles: DataFrame) -> DataFrame:
    """Files with readings stamped on a day other than the file name's."""
    return profiles.where(F.col("n_other_date") > 0).select(
        "file_name", "aircraft_id", "flight_date", "n_readings",
        F.col("n_other_date").alias("n_other_date"), "first_ts", "last_ts")


def flight_summary(profiles: DataFrame) -> DataFrame:
    """One row per current valid file: route, flight number, reading span and mean."""
    return profiles.select(
        "file_name", "aircraft_id", "flight_date", "origin", "destination", "flight_number",
        "n_readings", "n_malformed",
        F.when(F.col("n_readings") > 0, F.col("first_ts")).alias("first_ts"),
        F.when(F.col("n_readings") > 0, F.col("last_ts")).alias("last_ts"),
        F.when(F.col("n_readings") > 0,
               F.col("value_sum") / F.col("n_readings")).alias("mean_value"),
    )


def route_stats(profiles: DataFrame) -> DataFrame:
    """Flights, aircraft, readings and pooled mean per directed route."""
    return (profiles.groupBy("origin", "destination")
            .agg(F.count(F.lit(1)).alias("n_flights"),
                 F.count_distinct("aircraft_id").alias("n_aircraft"),
                 F.sum("n_readings").alias("n_readings"),
                 (F.sum("value_sum") / F.sum("n_readings")).alias("mean_value"))
            .withColumn("mean_value",
                        F.when(F.col("n_readings") > 0, F.col("mean_value"))))


def distinct_per_day_approx(profiles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct aircraft and files with readings per day."""
    return (profiles.where(F.col("n_readings") > 0)
            .groupBy("flight_date")
            .agg(F.approx_count_distinct("aircraft_id", rsd).cast("double").alias("aircraft_est"),
                 F.approx_count_distinct("file_name", rsd).cast("double").alias("files_est")))


def late_files(profiles_or_names: DataFrame, max_days: int = 2) -> DataFrame:
    """Current valid files received more than ``max_days`` after their flight date."""
    delay = F.datediff(F.to_date("received_at"), F.col("flight_date"))
    return (profiles_or_names.where(F.col("flight_date").isNotNull())
            .withColumn("delay_days", delay.cast("int"))
            .where(F.col("delay_days") > max_days)
            .select("file_name", "aircraft_id", "flight_date", "received_at", "delay_days"))
