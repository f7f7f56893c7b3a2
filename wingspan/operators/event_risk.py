"""How soon events follow, and how sensors behave around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def waits(days: DataFrame, events: DataFrame) -> DataFrame:
    """For each utilized day and each subsystem that still fails on that aircraft: ``event_date``, the next event's day.

    A window's partition holds one aircraft's calendar days for one subsystem.
    """
    failing = events.select("aircraft_id", "subsystem").distinct()
    calendar = (days.join(failing, "aircraft_id").select("aircraft_id", "subsystem", F.col("flight_date").alias("day"), F.lit(None).cast("date").alias("event"))
                .unionByName(events.select("aircraft_id", "subsystem", F.col("event_date").alias("day"), F.col("event_date").alias("event")).distinct()))
    ahead = Window.partitionBy("aircraft_id", "subsystem").orderBy(F.desc("day")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (calendar.withColumn("event_date", F.min("event").over(ahead)).where("event is null and event_date is not null")
            .select("aircraft_id", "subsystem", F.col("day").alias("flight_date"), "event_date"))


def survival(days: DataFrame, events: DataFrame, last_day: str) -> DataFrame:
    """Kaplan-Meier estimate for each subsystem: the share of days after which no event starts within ``days`` days.

    ``days`` holds distinct utilized aircraft-days, ``events`` each event's ``subsystem``, ``aircraft_id`` and
    ``event_date``. A day without a later event waits openly until ``last_day``, the end of the log:
    it counts as at risk up to then and never as free of events.

    Days that wait openly are the same for every subsystem but for those with an event ahead. So
    they are counted once, and only days with an event ahead are paired with subsystems.
    """
    end = F.lit(last_day).cast("date")
    observed = days.where(F.col("flight_date") <= end)
    found = waits(observed, events)
    changes = found.select("subsystem", F.explode(F.array(
        F.struct(F.datediff("event_date", "flight_date").alias("days"), F.lit(1).alias("events"), F.lit(1).alias("at_risk")),
        F.struct(F.datediff(end, "flight_date").alias("days"), F.lit(0).alias("events"), F.lit(-1).alias("at_risk")))).alias("c"))
    changes = changes.select("subsystem", "c.*").groupBy("subsystem", "days").agg(
        F.sum("events").alias("events"), F.sum("at_risk").alias("change"))
    longer = Window.orderBy(F.desc("days"))  # one row for each day of the calendar
    span = observed.select(F.datediff(end, "flight_date").alias("days")).groupBy("days").agg(F.count(F.lit(1)).alias("n"))
    every = span.agg(F.max("days").alias("most")).select(F.explode(F.sequence(F.lit(0), "most")).alias("days"))
    open_days = every.join(span, "days", "left").select("days", F.sum(F.coalesce("n", F.lit(0))).over(longer).alias("open"))
    later = Window.partitionBy("subsystem").orderBy(F.desc("days"))
    counted = (changes.withColumn("change", F.sum("change").over(later)).where("events > 0").join(open_days, "days")
               .select("subsystem", "days", (F.col("open") + F.col("change")).alias("at_risk"), "events"))
    upto = Window.partitionBy("subsystem").orderBy("days")
    return counted.withColumn("survival", F.product(1 - F.col("events") / F.col("at_risk")).over(upto))


def sensor_profile(means: DataFrame, events: DataFrame, days_before: int, days_after: int) -> DataFrame:
    """Daily sensor means around events, as shares of the aircraft's normal level.

    ``events`` holds distinct event days of aircraft. Each is expanded to the days around
    it, so the join is on the aircraft-day. Aircraft with a level of 0 are left out.
    """
    level = means.groupBy("aircraft_id").agg(F.avg("sensor_avg").alias("level")).where("level != 0")
    around = events.select("aircraft_id", "event_date", F.explode(F.sequence(F.lit(-days_before), F.lit(days_after))).alias("day_offset"))
    pairs = (around.withColumn("flight_date", F.date_add("event_date", F.col("day_offset")))
             .join(means, ["aircraft_id", "flight_date"]).join(level, "aircraft_id"))
    ratio = F.col("sensor_avg") / F.col("level")
    return pairs.groupBy("day_offset").agg(
        F.count(F.lit(1)).alias("n_days"), F.count_distinct("aircraft_id").alias("n_aircraft"),
        F.avg(ratio).alias("mean_ratio"), F.stddev_samp(ratio).alias("stddev_ratio"))
