"""Every job with a DuckDB statement returns exactly the DuckDB result on the given tables.

Runs at the smallest scale and on the dirty copy of the tables (nulls,
repeated rows and repeated keys).
"""

import os

import pytest

from tests.frames import diff, duckdb_rows
from wingspan.plans import matrix, model, quality, duckdb_sql, sensors, streams, tables

MODULES = (sensors, tables, matrix, model, quality, streams)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


# Jobs whose rules are about dirty input; they are also checked on the dirty tables.
DIRT = ["sensor_file_name_check", "sensor_file_readings", "sensor_line_quarantine",
        "sensor_means_store", "sensor_daily_stats", "sensor_daily_mean_by_reading_date", "flight_sensor_summary", "utilization_kpis",
        "utilization_duplicates", "utilization_merge", "maintenance_events_dedup",
        "unscheduled_events", "unknown_aircraft_events", "late_maintenance_reports",
        "event_counts_by_subsystem_kind", "horizon_labels", "days_to_next_event",
        "training_matrix_build", "input_quality_report", "sensor_stream_readings",
        "sensor_stream_readings_batches", "event_risk_by_subsystem", "sensor_profile_around_events"]


def _check(spark, source, name):
    problems = diff(job(name)(spark, source), duckdb_rows(duckdb_sql.BY_QUERY[name], source))
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(duckdb_sql.BY_QUERY))
def test_matches_duckdb(spark, data_dir, name):
    _check(spark, os.path.join(data_dir, "sf0.001"), name)


@pytest.mark.parametrize("name", DIRT)
def test_matches_duckdb_on_dirty_tables(spark, data_dir, name):
    _check(spark, os.path.join(data_dir, "odd"), name)
