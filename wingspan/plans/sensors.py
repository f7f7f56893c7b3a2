"""Jobs over the flight sensor files and the stored daily means.

Each job takes the session and the folder holding the input tables, runs on
Spark and returns a DataFrame; jobs that keep a table write it below the
folder's workspace (under ``spark.checkpoint.dir``) and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingspan.operators import sensor_files as S
from wingspan.operators import sensor_sketches as K
from wingspan.operators import sensor_stats as T
from wingspan.plans.common import Inputs, write_table
from wingspan.sources import archive

SOURCES = ("files", "store")


def sensor_file_name_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every delivered file name; keep the check and quarantine invalid names."""
    inp = Inputs(spark, source_dir)
    check = write_table(S.name_check(inp.files), inp.out("sensor_file_name_check", "check"))
    write_table(check.where(~F.col("valid")), inp.out("sensor_file_name_check", "quarantine"))
    return check


def sensor_file_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse current, validly named files into typed readings and store them."""
    inp = Inputs(spark, source_dir)
    return write_table(inp.readings, inp.out("sensor_file_readings", "readings"))


def sensor_line_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every malformed line of current, validly named files with its reason.

    Only malformed lines and small file profiles cross the network, never the
    file text.
    """
    inp = Inputs(spark, source_dir)
    lines = S.malformed_lines(S.file_profiles(inp.files, malformed=True))
    return write_table(lines, inp.out("sensor_line_quarantine", "lines"))


def build_means_store(inp: Inputs, store_path: str, fmt: str = "parquet") -> DataFrame:
    """Compute pooled daily means from the raw files and overwrite the store.

    Invalid names and malformed lines are written to quarantine tables next
    to the store. Returns the store read back in flat form.
    """
    base = store_path.rstrip("/")
    write_table(S.invalid_names(inp.files), f"{base}_quarantine/names")
    profiles = write_table(S.file_profiles(inp.files, malformed=True), f"{base}_quarantine/profiles")
    write_table(S.malformed_lines(profiles), f"{base}_quarantine/lines")
    archive.write_store(S.daily_means(profiles), base, fmt)
    return archive.read_store(inp.spark, base, fmt)


def sensor_means_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turn raw files into pooled means per aircraft-day and store them, replacing the old store."""
    inp = Inputs(spark, source_dir)
    return build_means_store(inp, inp.out("sensor_means_store", "means"))


def sensor_means_avro_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pooled daily means stored as Avro in the nested layout, read back flat."""
    inp = Inputs(spark, source_dir)
    return build_means_store(inp, inp.out("sensor_means_avro_store", "means"), fmt="avro")


def stored_means_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """The archive of stored means in flat typed columns."""
    return archive.read_archive(Inputs(spark, source_dir).archive)


def means_from(inp: Inputs, source: str) -> DataFrame:
    """Daily means from raw files (``files``) or from the stored archive (``store``)."""
    if source == "files":
        return inp.means.select("aircraft_id", "flight_date", "sensor_avg")
    if source == "store":
        return archive.read_archive(inp.archive)
    raise ValueError(f"unknown sensor source {source!r}; use one of {', '.join(SOURCES)}")


def sensor_means_source(spark: SparkSession, source_dir: str, source: str = "files") -> DataFrame:
    """Daily means from the chosen source in one flat schema."""
    return means_from(Inputs(spark, source_dir), source)


def sensor_means_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored means of the purged period plus means from raw files; files win on overlap."""
    inp = Inputs(spark, source_dir)
    columns = ["aircraft_id", "flight_date", "sensor_avg"]
    both = (inp.means.select(*columns, F.lit("files").alias("source"))
            .unionByName(archive.read_archive(inp.archive).select(*columns, F.lit("store").alias("source"))))
    # Each source has one mean a day, and "files" sorts before "store".
    return (both.groupBy("aircraft_id", "flight_date").agg(F.min(F.struct("source", "sensor_avg")).alias("m"))
            .select("aircraft_id", "flight_date", "m.sensor_avg", "m.source"))


def sensor_daily_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, files, extremes, mean and sample spread of each aircraft-day's pooled readings."""
    return T.daily_stats(Inputs(spark, source_dir).files)


def sensor_rolling_mean_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing seven-day pooled sensor mean per aircraft-day, a smoother feature than one day."""
    return T.rolling_mean(Inputs(spark, source_dir).means, 7)


def sensor_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each aircraft-day's readings, for robust features."""
    return T.quantiles(Inputs(spark, source_dir).files)


def sensor_quantile_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store mergeable summaries of all readings and answer from them: medians and 95th percentiles by day, week and route.

    The stored sketches outlive the raw files. ``wingspan.operators.sensor_sketches`` merges them to larger groups.
    """
    inp = Inputs(spark, source_dir)
    store = write_table(K.summaries(K.file_sketches(inp.files)), inp.out("sensor_quantile_store", "sketches"))
    return K.quantiles(store, p50=0.5, p95=0.95)


def sensor_daily_mean_by_reading_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pooled daily mean keyed by each reading's own timestamp date instead of the file name's."""
    return T.by_reading_date(Inputs(spark, source_dir).files)


def file_date_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files whose readings are stamped on a day other than the one in their name."""
    return T.file_date_mismatch(Inputs(spark, source_dir).profiles)


def flight_sensor_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per current valid file: route, flight number, reading span, malformed lines and mean."""
    return T.flight_summary(Inputs(spark, source_dir).profiles)


def route_sensor_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights, aircraft, readings and pooled mean sensor value per directed route."""
    return T.route_stats(Inputs(spark, source_dir).profiles)


def distinct_aircraft_per_day_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct aircraft and flight files with readings per flight day (HyperLogLog++)."""
    return T.distinct_per_day_approx(Inputs(spark, source_dir).profiles)


def late_sensor_files(spark: SparkSession, source_dir: str, max_days: int = 2) -> DataFrame:
    """Current valid files that landed more than ``max_days`` after their flight date.

    Needs only names and arrival times, so the file text is never read.
    """
    names = S.name_check(Inputs(spark, source_dir).files).where(F.col("valid"))
    return T.late_files(names, max_days)
