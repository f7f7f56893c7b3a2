"""Training and scoring matrices: utilization figures joined to sensor means and labels.

All joins are equi-joins on the aircraft-day key, whose values each hold a
handful of rows, so shuffles spread evenly; the sensor means and the label
markers are unique per key, so no join multiplies rows. When a side is small
enough, adaptive execution turns the join into a broadcast at run time,
after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingspan import schemas
from wingspan.operators import labels as L
from wingspan.settings import ForecastParams

KEYS = schemas.KEYS


def training_matrix(kpis: DataFrame, means: DataFrame, events: DataFrame,
                    params: ForecastParams = ForecastParams()) -> DataFrame:
    """Label every complete utilization row that has a sensor mean.

    ``kpis`` are normalised utilization rows, ``means`` daily sensor means
    (``aircraft_id, flight_date, sensor_avg``) and ``events`` the qualifying
    events. Days without sensor data and sensor days without utilization
    drop out; repeated utilization rows each give a row.
    """
    near = L.nearest_event_offset(events, params.horizon_days)
    return (kpis.join(means.select(*KEYS, "sensor_avg"), KEYS, "inner")
            .join(near, KEYS, "left")
            .select(*KEYS, "flight_hours", "flight_cycles", "delayed_minutes", "sensor_avg",
                    F.col("offset").isNotNull().cast("int").alias("label")))


def scoring_matrix(kpis: DataFrame, means: DataFrame, from_date) -> DataFrame:
    """Complete utilization rows on or after ``from_date`` that have a sensor mean.

    The date filter is applied to the utilization side before the join; the
    means are computed over all files whatever the date.
    """
    recent = kpis.where(F.col("flight_date") >= F.lit(from_date).cast("date"))
    return recent.join(means.select(*KEYS, "sensor_avg"), KEYS, "inner").select(
        *schemas.SCORING_COLUMNS)


def join_losses(util_days: DataFrame, means: DataFrame) -> DataFrame:
    """Aircraft-days present on only one side of the utilization-sensor join."""
    u = util_days.select(*KEYS, F.lit(True).alias("_u"))
    s = means.select(*KEYS, "n_readings", F.lit(True).alias("_s"))
    both = u.join(s, KEYS, "full_outer")
    return both.where(F.col("_u").isNull() | F.col("_s").isNull()).select(
        *KEYS,
        F.when(F.col("_s").isNull(), F.lit("utilization_only"))
        .otherwise(F.lit("sensor_only")).alias("side"),
        F.when(F.col("_u").isNull(), F.col("n_readings")).alias("n_readings"),
    )
