"""Scoring from the stored archive of sensor means."""
import os

from wingspan.plans import model, sensors, tables


def test_rows_are_the_utilized_days_with_a_stored_mean(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = model.score_from_stored_means(spark, source, "2023-03-01").collect()
    means = {(r["aircraft_id"], r["flight_date"]): r["sensor_avg"] for r in sensors.stored_means_read(spark, source).collect()}
    days = [(r["aircraft_id"], r["flight_date"]) for r in tables.utilization_kpis(spark, source).collect()]
    wanted = sorted(d for d in days if str(d[1]) >= "2023-03-01" and d in means)
    assert sorted((r["aircraft_id"], r["flight_date"]) for r in found) == wanted and wanted
    assert all(r["sensor_avg"] == means[r["aircraft_id"], r["flight_date"]] and r["prediction"] in (0, 1) for r in found)
