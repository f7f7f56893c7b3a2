"""Quantile sketches of sensor readings, which answer for any group of flights after the raw files are gone.

Every delivered copy is summarised where its text was read, so only sketches
are shuffled. Sketches merge: a month's is merged from its days', a region's
from its routes'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingspan.functions import columns as C
from wingspan.operators import sensor_files as S

# With this size a returned value's rank is off by about 0.3% of the readings at most, in 99 of 100 cases.
SKETCH_SIZE = 1000


def file_sketches(files: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch for the current copy of each validly named file that has readings."""
    current = S.summed_up(files, F.kll_sketch_agg_double("value", size).alias("sketch"), F.count("value").alias("n_readings"))
    parts = C.name_parts("file_name")
    return current.where("n_readings > 0").select(
        "aircraft_id", "flight_date", parts["origin"].alias("origin"), parts["destination"].alias("destination"), "sketch", "n_readings")


def summaries(per_file: DataFrame) -> DataFrame:
    """Merged sketches of every fleet day, aircraft week and route; ``level`` tells which."""
    week = F.trunc("flight_date", "week")  # the Monday
    levels = {"day": {"period": F.col("flight_date")}, "week": {"period": week, "aircraft_id": F.col("aircraft_id")},
              "route": {"origin": F.col("origin"), "destination": F.col("destination")}}
    types = {"period": "date", "aircraft_id": "string", "origin": "string", "destination": "string"}
    groups = F.array(*[F.struct(F.lit(level).alias("level"), *[group.get(c, F.lit(None)).cast(t).alias(c) for c, t in types.items()])
                       for level, group in levels.items()])
    return merged(per_file.select(F.explode(groups).alias("g"), "sketch", "n_readings").select("g.*", "sketch", "n_readings"),
                  "level", *types)


def merged(sketches: DataFrame, *by: str, size: int = SKETCH_SIZE) -> DataFrame:
    """The sketches of larger groups, from those of smaller ones."""
    return sketches.groupBy(*by).agg(F.kll_merge_agg_double("sketch", size).alias("sketch"), F.sum("n_readings").alias("n_readings"))


def quantiles(sketches: DataFrame, **shares: float) -> DataFrame:
    """Replace each sketch by the readings at the given shares, for example ``p50=0.5``."""
    return sketches.select(*[c for c in sketches.columns if c != "sketch"], *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(float(share))).alias(name) for name, share in shares.items()])
