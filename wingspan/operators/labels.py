"""Look-ahead labels of aircraft-days.

A day ``d`` of an aircraft is positive for horizon ``h`` when a qualifying
event of that aircraft starts on a day in ``[d, d + h - 1]``. This is a range
join, which Spark has no operator for; it is written as an equi-join instead:
each event is expanded to the ``h`` days it labels (``h`` rows per event),
reduced to the nearest event per aircraft-day, and left-joined to the
utilized days on the aircraft-day key. The key has no hot values (an
aircraft-day has few rows), and the expanded side grows with the number of
events, not with the days or the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wingspan.settings import ForecastParams

KEYS = ["aircraft_id", "flight_date"]


def _expand(events: DataFrame, horizon: int, *extra) -> DataFrame:
    """Each event's own day and the ``horizon - 1`` days before it, with the offset."""
    return events.select(
        "aircraft_id", *extra, "event_date",
        F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("offset"),
    ).withColumn("flight_date", F.date_sub("event_date", F.col("offset")))


def event_warnings(events: DataFrame, forecasts: DataFrame, horizon: int = 7) -> DataFrame:
    """For each event, how many days of its window were scored and warned, and the earliest warning.

    A forecast covers its day and the ``horizon - 1`` days after it. ``forecasts``
    holds a ``prediction`` (0 or 1) for each aircraft-day row.
    """
    days = forecasts.groupBy("aircraft_id", "flight_date").agg(F.max("prediction").alias("warned"))
    event = ["maintenanceid", "aircraft_id", "event_date", "kind"]
    window = (events.select(*event, F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("lead"))
              .withColumn("flight_date", F.date_sub("event_date", F.col("lead"))))
    hit = F.col("warned") == 1
    return (window.join(days, ["aircraft_id", "flight_date"], "left").groupBy(*event)
            .agg(F.count("warned").cast("int").alias("scored_days"),
                 F.count_if(hit).cast("int").alias("warned_days"),
                 F.min(F.when(hit, F.col("flight_date"))).alias("first_warning"),
                 F.max(F.when(hit, F.col("lead"))).alias("lead_days")))


def subsystems_ahead(events: DataFrame, horizon: int = 7) -> DataFrame:
    """Per aircraft-day the ``subsystems`` with an event on that day or the ``horizon - 1`` days after it."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("ahead")
    return (events.select("aircraft_id", "subsystem", "event_date", ahead)
            .groupBy("aircraft_id", F.date_sub("event_date", F.col("ahead")).alias("flight_date"))
            .agg(F.collect_set("subsystem").alias("subsystems")))


def nearest_event_offset(events: DataFrame, horizon: int) -> DataFrame:
    """Per aircraft-day, the days until the nearest qualifying event within the horizon."""
    return (_expand(events, horizon).groupBy(*KEYS)
            .agg(F.min("offset").alias("offset")))


def horizon_labels(util_days: DataFrame, events: DataFrame,
                   params: ForecastParams = ForecastParams()) -> DataFrame:
    """One row per utilized aircraft-day with ``label`` 1 when an event starts within the horizon."""
    near = nearest_event_offset(events, params.horizon_days)
    return (util_days.join(near, KEYS, "left")
            .select(*KEYS, F.col("offset").isNotNull().cast("int").alias("label")))


def episodes(events: DataFrame, horizon: int = 7) -> DataFrame:
    """The aircraft-days before events, each with ``episode_start``, the first day of the episode it belongs to.

    An event's window is its day and the ``horizon - 1`` days before it. Windows of an aircraft that
    share a day, directly or through others, are one episode. A window function's
    partition holds one aircraft's event days.
    """
    days = events.select("aircraft_id", "event_date").distinct()
    order = Window.partitionBy("aircraft_id").orderBy("event_date")
    first = F.date_sub("event_date", horizon - 1)
    apart = F.coalesce(first > F.lag("event_date").over(order), F.lit(True))
    starts = days.withColumn("_start", F.when(apart, first)).withColumn("episode_start", F.last("_start", True).over(order))
    return _expand(starts, horizon, "episode_start").groupBy(*KEYS).agg(F.min("episode_start").alias("episode_start"))


def multi_horizon_labels(util_days: DataFrame, events: DataFrame,
                         horizons=(1, 3, 7, 14, 30)) -> DataFrame:
    """Labels for several horizons from one expansion to the longest horizon."""
    near = nearest_event_offset(events, max(horizons))
    labels = [(F.coalesce(F.col("offset") < h, F.lit(False))).cast("int").alias(f"label_{h}")
              for h in horizons]
    return util_days.join(near, KEYS, "left").select(*KEYS, *labels)


def labels_by_kind(util_days: DataFrame, events: DataFrame,
                   params: ForecastParams = ForecastParams()) -> DataFrame:
    """Seven-day labels per unscheduled kind, plus their maximum."""
    names = {"Delay": "label_delay", "AircraftOnGround": "label_aog", "Safety": "label_safety"}
    hits = (_expand(events, params.horizon_days, "kind").groupBy(*KEYS)
            .agg(*[F.max((F.col("kind") == k).cast("int")).alias(n) for k, n in names.items()]))
    out = util_days.join(hits, KEYS, "left")
    cols = [F.coalesce(F.col(n), F.lit(0)).alias(n) for n in names.values()]
    return out.select(*KEYS, *cols).withColumn(
        "label_any", F.greatest(*[F.col(n) for n in names.values()]))


def days_to_next_event(util_days: DataFrame, events: DataFrame) -> DataFrame:
    """Days until the next qualifying event (0 or more) and since the last one (1 or more).

    The look-ahead is unbounded, so this one uses windows: utilized days and
    event days of an aircraft are merged into one calendar (each event day
    pre-reduced to its earliest event), then a running minimum from the latest
    day backwards finds the next event and a running maximum forwards the last
    one. A partition holds one aircraft's distinct calendar days, at most a
    few hundred per year whatever the data volume, and both windows share one
    exchange.
    """
    first_event = (events.groupBy("aircraft_id", "event_date")
                   .agg(F.min(F.struct("start_time", "maintenanceid")).alias("first")))
    calendar = util_days.select(
        "aircraft_id", F.col("flight_date").alias("day"), F.lit(0).alias("is_event"),
        F.lit(None).cast("struct<event_date:date,start_time:timestamp_ntz,maintenanceid:bigint>")
        .alias("ev"),
    ).unionByName(first_event.select(
        "aircraft_id", F.col("event_date").alias("day"), F.lit(1).alias("is_event"),
        F.struct("event_date", F.col("first.start_time").alias("start_time"),
                 F.col("first.maintenanceid").alias("maintenanceid")).alias("ev"),
    ))
    backwards = (Window.partitionBy("aircraft_id")
                 .orderBy(F.col("day").desc(), F.col("is_event").desc())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    forwards = (Window.partitionBy("aircraft_id")
                .orderBy(F.col("day").asc(), F.col("is_event").asc())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = calendar.select(
        "aircraft_id", "day", "is_event",
        F.min("ev").over(backwards).alias("next"),
        F.max(F.col("ev.event_date")).over(forwards).alias("last_day"),
    )
    return marked.where(F.col("is_event") == 0).select(
        "aircraft_id",
        F.col("day").alias("flight_date"),
        F.datediff("next.event_date", "day").cast("int").alias("days_to_next"),
        F.col("next.maintenanceid").alias("next_event_id"),
        F.datediff("day", "last_day").cast("int").alias("days_since_last"),
    )


def events_in_window(days: DataFrame, events: DataFrame, back_from: int, back_to: int,
                     name: str) -> DataFrame:
    """Count distinct events whose day lies in ``[d - back_from, d - back_to]`` for each day.

    Expands each event forward over the days it is counted for, then joins on
    the aircraft-day key, like the horizon labels.
    """
    span = events.select(
        "aircraft_id", "maintenanceid",
        F.explode(F.sequence(F.lit(back_to), F.lit(back_from))).alias("lag"),
        "event_date",
    ).withColumn("flight_date", F.date_add("event_date", F.col("lag")))
    counted = span.groupBy(*KEYS).agg(F.count_distinct("maintenanceid").alias(name))
    return (days.join(counted, KEYS, "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long")))


def label_changes(util_days: DataFrame, events: DataFrame, as_of,
                  params: ForecastParams = ForecastParams()) -> DataFrame:
    """Labels that flip once reports logged after ``as_of`` are taken into account.

    One expansion serves both labels: each expanded event row carries whether
    it was already reported at ``as_of``.
    """
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    flagged = events.withColumn("known", F.col("reported_at") <= cutoff)
    hits = (_expand(flagged, params.horizon_days, "known").groupBy(*KEYS)
            .agg(F.max(F.col("known").cast("int")).alias("label_asof")))
    days = util_days.where(F.col("flight_date") <= F.to_date(cutoff))
    return (days.join(hits, KEYS, "inner")
            .where(F.col("label_asof") == 0)
            .select(*KEYS, F.col("label_asof").cast("int").alias("label_asof"),
                    F.lit(1).alias("label_final")))
