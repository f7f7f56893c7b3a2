"""Jobs over the utilization extract and the maintenance log, and the label jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingspan.operators import event_risk as R
from wingspan.operators import labels as L
from wingspan.operators import maintenance as M
from wingspan.operators import utilization as U
from wingspan.plans.common import Inputs, write_table
from wingspan.plans.sensors import sensor_means_history


def event_risk_by_subsystem(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance that an unscheduled event of each subsystem starts within any number of days.

    Days whose outcome is still open at the end of the log are not taken for event-free ones.
    """
    inp = Inputs(spark, source_dir)
    last_day = inp.events.agg(F.max(F.to_date("starttime"))).first()[0]
    return R.survival(inp.util.select(F.col("aircraftid").alias("aircraft_id"), F.col("timeid").alias("flight_date")).distinct(),
                      M.unscheduled(inp.events, inp.params), last_day)


def sensor_profile_around_events(spark: SparkSession, source_dir: str, days_before: int = 30, days_after: int = 7) -> DataFrame:
    """Whether and how early sensor values announce an event: daily means around events against the aircraft's normal level."""
    inp = Inputs(spark, source_dir)
    means = sensor_means_history(spark, source_dir).select("aircraft_id", "flight_date", "sensor_avg")
    return R.sensor_profile(means, inp.qualifying.select("aircraft_id", "event_date").distinct(), days_before, days_after)


def utilization_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised model figures; the count of rows dropped for null figures is stored."""
    inp = Inputs(spark, source_dir)
    write_table(U.dropped_for_null_figures(inp.util), inp.out("utilization_kpis", "dropped"))
    return inp.kpis


def utilization_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft-days loaded more than once, with how many distinct versions they hold."""
    return U.duplicates(Inputs(spark, source_dir).util)


def utilization_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly totals per aircraft over the latest version of each aircraft-day."""
    return U.monthly(U.latest_versions(Inputs(spark, source_dir).util))


def unscheduled_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The qualifying unscheduled events of the target subsystem that drive the label."""
    return Inputs(spark, source_dir).qualifying


def unknown_aircraft_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintenance events whose registration never appears in the utilization data."""
    inp = Inputs(spark, source_dir)
    return M.unknown_aircraft(inp.events, inp.util)


def late_maintenance_reports(spark: SparkSession, source_dir: str, max_days: int = 2) -> DataFrame:
    """Events logged more than ``max_days`` after they started; they flip labels already set."""
    return M.late_reports(Inputs(spark, source_dir).events, max_days)


def event_counts_by_subsystem_kind(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events, aircraft and downtime per subsystem, kind and start month, values as written."""
    return M.counts_by_subsystem_kind(Inputs(spark, source_dir).events)


def mean_days_between_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reliability per aircraft: qualifying events, event days and the mean gap between them."""
    return M.mean_days_between(Inputs(spark, source_dir).qualifying)


def horizon_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-day labels of every utilized aircraft-day, stored as a table."""
    inp = Inputs(spark, source_dir)
    labels = L.horizon_labels(inp.util_days, inp.qualifying, inp.params)
    return write_table(labels, inp.out("horizon_labels", "labels"))


def horizon_labels_multi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels for horizons of 1, 3, 7, 14 and 30 days from one expansion of the events."""
    inp = Inputs(spark, source_dir)
    return L.multi_horizon_labels(inp.util_days, inp.qualifying)


def labels_by_kind(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-day labels per unscheduled kind (delay, aircraft on ground, safety) and their maximum."""
    inp = Inputs(spark, source_dir)
    return L.labels_by_kind(inp.util_days, inp.qualifying, inp.params)


def days_to_next_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days until the next qualifying event and since the last one, per utilized aircraft-day."""
    inp = Inputs(spark, source_dir)
    return L.days_to_next_event(inp.util_days, inp.qualifying)


def label_changes_asof(spark: SparkSession, source_dir: str,
                       as_of: str = "2024-12-01 00:00:00") -> DataFrame:
    """Day labels known at ``as_of`` that later reports turn positive."""
    inp = Inputs(spark, source_dir)
    return L.label_changes(inp.util_days, inp.qualifying, as_of, inp.params)
