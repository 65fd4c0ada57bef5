"""Where and when trips start and end: flows between areas, cabs that gather there, and a forecast of pickups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.operators import metrics


def area_flows(trips: DataFrame) -> DataFrame:
    """Trips from each pickup area to each drop-off area, with their mean seconds and finite miles."""
    return trips.where("pickup_area is not null and dropoff_area is not null").groupBy("pickup_area", "dropoff_area").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_seconds").alias("avg_seconds"), F.avg(metrics.finite_miles()).alias("avg_miles"))


def area_balance(trips: DataFrame) -> DataFrame:
    """``pickups`` and ``dropoffs`` of every area by hour of day, and the cabs ``gathered`` there since midnight.

    ``gathered`` falls below zero where more trips start than end, so cabs have to come empty.
    An end of a trip without area or time isn't counted; the other end is. Hours without any
    have no row.
    """
    ends = [F.struct(F.col(f"{end}_area").alias("area"), F.hour(f"{end}_ts").alias("hour"),
                     F.lit(int(end == "pickup")).alias("pickup")) for end in ("pickup", "dropoff")]
    hourly = trips.select(F.inline(F.array(*ends))).where("area is not null and hour is not null").groupBy("area", "hour").agg(
        F.sum("pickup").alias("pickups"), F.sum(1 - F.col("pickup")).alias("dropoffs"))
    so_far = Window.partitionBy("area").orderBy("hour")
    return hourly.withColumn("gathered", F.sum(F.col("dropoffs") - F.col("pickups")).over(so_far))


def forecast_area_demand(trips: DataFrame, cutoff: str = "2016-12-01", end: str = "2017-01-01", recent_days: int = 28) -> DataFrame:
    """Pickups of every area in every hour from ``cutoff`` to ``end``, with a forecast from earlier ones.

    An area's level is its mean per hour over the last ``recent_days``; over the week it
    follows the pickups of the whole city, as most areas have too few of their own for each
    hour. An area without recent trips keeps a small level from its history. Only hourly
    counts leave the first aggregate.
    """
    start, stop = (F.lit(t).cast("timestamp_ntz") for t in (cutoff, end))
    hourly = trips.where("pickup_area is not null and pickup_ts is not null").groupBy(
        "pickup_area", F.date_trunc("hour", "pickup_ts").cast("timestamp_ntz").alias("hour_start")).agg(F.count(F.lit(1)).alias("trips"))
    past = hourly.where(F.col("hour_start") < start)
    slot = (F.weekday("hour_start") * 24 + F.hour("hour_start")).alias("slot")
    week = past.groupBy(slot).agg(F.sum("trips").alias("slot_trips"))
    week = week.select("slot", (F.col("slot_trips") * 168 / F.expr("sum(slot_trips) over ()")).alias("shape"))
    recent = F.col("hour_start") >= start - F.make_dt_interval(F.lit(recent_days))
    first = F.unix_timestamp(F.min("hour_start"))
    hours = F.greatest((F.unix_timestamp(start) - first) / 3600, F.lit(24 * recent_days))
    # The history counts as much as one more day, so that few recent trips don't decide alone.
    level = (F.coalesce(F.sum(F.when(recent, F.col("trips"))), F.lit(0)) + 24 * F.sum("trips") / hours) / (24 * (recent_days + 1))
    areas = past.groupBy("pickup_area").agg(level.alias("level"))
    coming = F.sequence(start, stop - F.expr("interval 1 hour"), F.expr("interval 1 hour"))
    grid = areas.withColumn("hour_start", F.explode(coming)).withColumn("slot", slot)
    return (grid.join(week, "slot", "left").join(hourly.where(F.col("hour_start") >= start), ["pickup_area", "hour_start"], "left")
            .select("pickup_area", "hour_start", F.coalesce("trips", F.lit(0)).alias("trips"),
                    (F.col("level") * F.coalesce("shape", F.lit(0.0))).alias("predicted")))
