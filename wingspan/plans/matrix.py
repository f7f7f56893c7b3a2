"""Jobs that build, export and describe the training and scoring matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingspan import schemas
from wingspan.operators import labels as L
from wingspan.operators import matrix as X
from wingspan.operators import sensor_files as S
from wingspan.operators import sensor_stats as T
from wingspan.operators import utilization as U
from wingspan.plans.common import Inputs, write_table
from wingspan.plans.sensors import means_from
from wingspan.settings import CANDIDATE_FEATURES
from wingspan.sources import libsvm, tables

DEFAULT_FROM_DATE = "2024-12-01"


def build_matrix(inp: Inputs, out_dir: str, source: str = "files",
                 means: DataFrame | None = None, exports: bool = True) -> DataFrame:
    """Build the labelled matrix, write it as a table and as LIBSVM text.

    Sensor means come from ``means`` when given, otherwise from ``source``
    (``files`` or the stored ``store``). Also writes the count of utilization
    rows dropped for null figures. With ``exports`` off only the matrix table
    is written (model jobs that just need a stored matrix). A rerun replaces
    every output. Returns the stored matrix.
    """
    base = out_dir.rstrip("/")
    if exports:
        write_table(U.dropped_for_null_figures(inp.util), f"{base}/dropped")
    means = means_from(inp, source) if means is None else means
    matrix = X.training_matrix(inp.kpis, means, inp.qualifying, inp.params)
    stored = write_table(matrix, f"{base}/matrix")
    if exports:
        libsvm.write(stored, f"{base}/libsvm", inp.params.features)
    return stored


def training_matrix_build(spark: SparkSession, source_dir: str, **sources: DataFrame) -> DataFrame:
    """Build the labelled training matrix from the raw files; write it as a table and as LIBSVM text.

    ``sources`` (``files``, ``util``, ``events``) replace tables of the folder.
    """
    inp = Inputs(spark, source_dir, **sources)
    return build_matrix(inp, inp.out("training_matrix_build"))


def training_matrix_from_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the labelled training matrix with sensor means taken from the stored archive."""
    inp = Inputs(spark, source_dir)
    return build_matrix(inp, inp.out("training_matrix_from_store"), source="store")


def training_matrix_from_folder(spark: SparkSession, source_dir: str, folder: str) -> DataFrame:
    """Build the labelled training matrix with sensor data from a folder of raw flight files.

    Files with invalid names are listed in a table of their own and not parsed.
    """
    inp = Inputs(spark, source_dir, files=tables.read_flight_csv_folder(spark, folder, "*"))
    out = inp.out("training_matrix_from_folder")
    with tables.small_files(spark):
        write_table(S.invalid_names(inp.files), f"{out}/set_aside")
        return build_matrix(inp, out)


def scoring_matrix(spark: SparkSession, source_dir: str,
                   from_date: str = DEFAULT_FROM_DATE) -> DataFrame:
    """Complete utilization rows from ``from_date`` that have a sensor mean, ready to score."""
    inp = Inputs(spark, source_dir)
    return X.scoring_matrix(inp.kpis, inp.means, from_date)


def libsvm_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the matrix as LIBSVM text (width 3) and return the written lines."""
    inp = Inputs(spark, source_dir)
    path = inp.out("libsvm_export", "lines")
    matrix = X.training_matrix(inp.kpis, inp.means, inp.qualifying, inp.params)
    libsvm.write(matrix, path, inp.params.features)
    return spark.read.text(path).withColumnRenamed("value", "line")


def scoring_libsvm_export(spark: SparkSession, source_dir: str,
                          from_date: str = DEFAULT_FROM_DATE) -> DataFrame:
    """Write the scoring rows from ``from_date`` as LIBSVM text with the placeholder label 99."""
    inp = Inputs(spark, source_dir)
    path = inp.out("scoring_libsvm_export", "lines")
    rows = X.scoring_matrix(inp.kpis, inp.means, from_date)
    libsvm.write(rows, path, inp.params.features, label=libsvm.SCORING_LABEL)
    return spark.read.text(path).withColumnRenamed("value", "line")


def matrix_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` matrix rows in a stable order (a top-n, not a full sort)."""
    inp = Inputs(spark, source_dir)
    matrix = X.training_matrix(inp.kpis, inp.means, inp.qualifying, inp.params)
    return matrix.orderBy(*schemas.MATRIX_COLUMNS).limit(n)


def join_loss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft-days lost by the utilization-sensor join, with the side they are on."""
    inp = Inputs(spark, source_dir)
    return X.join_losses(inp.util_days, inp.means)


def training_matrix_extended(spark: SparkSession, source_dir: str) -> DataFrame:
    """The matrix with sensor spread, a seven-day sensor mean and recent event history."""
    inp = Inputs(spark, source_dir)
    keys = schemas.KEYS
    # One parse of the files serves the daily statistics, the means and the rolling mean.
    daily = write_table(T.daily_stats(inp.files), inp.out("training_matrix_extended", "daily"))
    means = daily.select(*keys, F.col("mean_value").alias("sensor_avg"), "n_readings")
    matrix = X.training_matrix(inp.kpis, means, inp.qualifying, inp.params)
    stats = daily.select(*keys, "n_readings", "min_value", "max_value", "stddev_value")
    rolling = T.rolling_mean(means, 7).select(*keys, "rolling_avg_7d")
    days = matrix.select(*keys).distinct()
    since = L.days_to_next_event(days, inp.qualifying).select(*keys, "days_since_last")
    recent = L.events_in_window(days, inp.qualifying, 30, 1, "events_last_30")
    return (matrix.join(stats, keys, "left").join(rolling, keys, "left")
            .join(since, keys, "left").join(recent, keys, "left"))


def feature_summary_by_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, spread and range of each candidate feature per label."""
    inp = Inputs(spark, source_dir)
    matrix = X.training_matrix(inp.kpis, inp.means, inp.qualifying, inp.params)
    stacked = matrix.select("label", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v"))
        for f in CANDIDATE_FEATURES])).alias("x")).select("label", "x.*")
    return (stacked.groupBy("label", "feature")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"),
                 F.stddev_samp("v").alias("stddev"), F.min("v").alias("min"),
                 F.max("v").alias("max")))


def feature_label_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of each candidate feature with the label."""
    inp = Inputs(spark, source_dir)
    matrix = X.training_matrix(inp.kpis, inp.means, inp.qualifying, inp.params)
    stacked = matrix.select(F.col("label").cast("double").alias("y"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v"))
        for f in CANDIDATE_FEATURES])).alias("x")).select("y", "x.*")
    out = stacked.groupBy("feature").agg(F.count(F.lit(1)).alias("n"),
                                         F.try_divide(F.covar_pop("v", "y"),
                                                      F.stddev_pop("v") * F.stddev_pop("y"))
                                         .alias("correlation"))
    return out.withColumn("correlation", F.when(~F.isnan("correlation"), F.col("correlation")))


def aircraft_label_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive share per aircraft in the training matrix, to spot aircraft that dominate."""
    inp = Inputs(spark, source_dir)
    matrix = X.training_matrix(inp.kpis, inp.means, inp.qualifying, inp.params)
    return (matrix.groupBy("aircraft_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("positives"))
            .withColumn("positive_share", F.col("positives") / F.col("rows")))


def label_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive share per calendar month of the training matrix, to watch the target drift."""
    inp = Inputs(spark, source_dir)
    matrix = X.training_matrix(inp.kpis, inp.means, inp.qualifying, inp.params)
    return (matrix.groupBy(F.trunc("flight_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("positives"),
                 F.count_distinct("aircraft_id").alias("n_aircraft"))
            .withColumn("positive_share", F.col("positives") / F.col("rows"))
            .select("month", "rows", "positives", "positive_share", "n_aircraft"))


def fleet_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per utilized day: aircraft flying, totals, qualifying events and sensor coverage.

    Three independent daily aggregates joined on the day, which has one row
    per side.
    """
    inp = Inputs(spark, source_dir)
    current = U.latest_versions(inp.util)
    flying = (current.groupBy(F.col("timeid").alias("day"))
              .agg(F.count_distinct("aircraftid").alias("aircraft_flying"),
                   F.sum("flighthours").alias("flight_hours"),
                   F.sum("flightcycles").cast("long").alias("flight_cycles"),
                   F.sum("delayedminutes").alias("delayed_minutes")))
    events = (inp.qualifying.groupBy(F.col("event_date").alias("day"))
              .agg(F.count_distinct("maintenanceid").alias("qualifying_events")))
    sensors = (inp.means.groupBy(F.col("flight_date").alias("day"))
               .agg(F.count_distinct("aircraft_id").alias("aircraft_with_sensor")))
    return (flying.join(events, "day", "left").join(sensors, "day", "left")
            .select("day", "aircraft_flying", "flight_hours", "flight_cycles", "delayed_minutes",
                    F.coalesce("qualifying_events", F.lit(0)).cast("long").alias("qualifying_events"),
                    F.coalesce("aircraft_with_sensor", F.lit(0)).cast("long")
                    .alias("aircraft_with_sensor")))


def class_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, positives, negatives and the positive share the balancing step depends on."""
    from wingspan.operators import sampling
    inp = Inputs(spark, source_dir)
    return sampling.class_counts(X.training_matrix(inp.kpis, inp.means, inp.qualifying, inp.params))


def label_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label -> model index by descending frequency over the whole matrix."""
    from wingspan.ml import pipeline as P
    inp = Inputs(spark, source_dir)
    return P.label_index(X.training_matrix(inp.kpis, inp.means, inp.qualifying, inp.params))


def feature_index(spark: SparkSession, source_dir: str, max_categories: int = 5) -> DataFrame:
    """Which model features are categorical and how their categories are numbered."""
    from wingspan.ml import pipeline as P
    inp = Inputs(spark, source_dir)
    matrix = X.training_matrix(inp.kpis, inp.means, inp.qualifying, inp.params)
    return P.feature_index(matrix, inp.params.features, max_categories)
