"""Companies and vehicles: scorecards, working shifts, impossible overlaps, and fleet sizes over time.

The functions take typed trips with the columns they name, one row per trip.
A vehicle or company may hold a large share of all trips: its rows are
combined on each executor first, and windows run over what is left, which is
bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.functions import parsing
from ridegauge.operators import metrics


def company_scorecard(trips: DataFrame) -> DataFrame:
    """Trips, vehicles, mean seconds and miles, speed and revenue of every company with a digit code.

    Vehicles are counted exactly: Spark drops repeated (company, vehicle) pairs before the
    shuffle by company, so a company with a large share of the trips doesn't fill one task.
    """
    rows = trips.select(F.when(parsing.is_digits("company"), F.col("company")).alias("company"), "taxi_id", "trip_seconds",
                        metrics.finite_miles().alias("miles"), metrics.finite("total").alias("total"))
    cards = rows.groupBy("company").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("taxi_id").alias("vehicles"),
        F.avg("trip_seconds").alias("avg_seconds"), F.avg("miles").alias("avg_miles"), F.sum("total").alias("revenue"))
    return cards.where("company is not null").select(
        "company", "trips", "vehicles", "avg_seconds", "avg_miles",
        F.try_divide(F.col("avg_miles") * 3600, F.col("avg_seconds")).alias("mph"), "revenue")


def _driven(trips: DataFrame) -> DataFrame:
    """Trips of a known vehicle with both times, the second not before the first."""
    return trips.where("taxi_id is not null and pickup_ts is not null and dropoff_ts >= pickup_ts")


def vehicle_shifts(trips: DataFrame, rest_hours: int = 8) -> DataFrame:
    """Working shifts of every vehicle: a new one begins after ``rest_hours`` or more without a trip.

    Trips that start within one stretch of ``rest_hours`` can't be in different shifts, so
    they are summed up first. The window over a vehicle's time has one row per stretch.
    """
    rest = rest_hours * 3600
    stretch = F.floor(parsing.wall_seconds("pickup_ts") / rest)
    parts = _driven(trips).groupBy("taxi_id", stretch.alias("stretch")).agg(
        F.min("pickup_ts").alias("shift_start"), F.max("dropoff_ts").alias("shift_end"), F.count(F.lit(1)).alias("trips"),
        F.sum("trip_seconds").alias("ride_seconds"), F.sum(metrics.finite("total")).alias("takings"))
    order = Window.partitionBy("taxi_id").orderBy("stretch")
    last = F.max("shift_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rested = parsing.wall_seconds("shift_start") - parsing.wall_seconds("last") >= rest
    numbered = parts.withColumn("last", last).withColumn("shift", F.count(F.when(F.col("last").isNull() | rested, 1)).over(order))
    return numbered.groupBy("taxi_id", "shift").agg(
        F.min("shift_start").alias("shift_start"), F.max("shift_end").alias("shift_end"), F.sum("trips").alias("trips"),
        F.sum("ride_seconds").alias("ride_seconds"), F.sum("takings").alias("takings")).drop("shift")


def double_booked_vehicles(trips: DataFrame, slack_seconds: int = 900) -> DataFrame:
    """Pairs of trips of one vehicle that share more than ``slack_seconds``, each pair once.

    The trip that starts first is entered in every hour in which another could start and
    conflict with it, a trip of more than a day in every such day instead. The other trip is
    looked up by its start only, so a pair meets once and no vehicle's trips are all compared.
    """
    hour, day = 3600, 86400
    spans = _driven(trips).select("taxi_id", "ride_id", parsing.wall_seconds("pickup_ts").alias("start"),
                                  parsing.wall_seconds("dropoff_ts").alias("end"))
    spans = spans.where(F.col("end") - F.col("start") > slack_seconds)
    width = F.when(F.col("end") - F.col("start") > day, day).otherwise(hour)
    slots = F.sequence(F.floor(F.col("start") / width), F.floor((F.col("end") - slack_seconds - 1) / width))
    first = spans.withColumn("width", width).withColumn("slot", F.explode(slots)).alias("x")
    second = spans.withColumn("width", F.explode(F.array(F.lit(hour), F.lit(day)))).withColumn(
        "slot", F.floor(F.col("start") / F.col("width"))).alias("y")
    pairs = first.join(second, F.expr(f"""x.taxi_id = y.taxi_id and x.width = y.width and x.slot = y.slot
        and (x.start < y.start or x.start = y.start and x.ride_id < y.ride_id) and least(x.end, y.end) - y.start > {slack_seconds}"""))
    return pairs.select("x.taxi_id", F.least("x.ride_id", "y.ride_id").alias("ride_id"), F.greatest("x.ride_id", "y.ride_id").alias("other_ride_id"),
                        F.expr("least(x.end, y.end) - y.start").alias("shared_seconds"))


#: Sketches of 2^15 registers have a standard error of 0.6%.
SKETCH_SIZE = 15


def fleet_summaries(records: DataFrame) -> DataFrame:
    """One row per export file with sketches of its distinct companies and vehicles."""
    return records.groupBy("src_file").agg(F.hll_sketch_agg("company", SKETCH_SIZE).alias("companies"),
                                           F.hll_sketch_agg("taxi_id", SKETCH_SIZE).alias("vehicles"))


def fleet_over_periods(summaries: DataFrame) -> DataFrame:
    """Estimated companies and vehicles in every run of file months, from ``fleet_summaries`` alone.

    Files are merged by month first. Files without a month in their path are in no period.
    """
    month = F.regexp_extract("src_file", r"(?:\A|/)([0-9]{4}-[0-9]{2})(?:/|\z)", 1)
    merged = [F.hll_union_agg(c).alias(c) for c in ("companies", "vehicles")]
    months = summaries.groupBy(month.alias("month")).agg(*merged).where("month <> ''")
    periods = months.select(F.col("month").alias("from_month")).join(
        months.select(F.col("month").alias("to_month")), F.col("from_month") <= F.col("to_month"))
    held = periods.join(months, F.col("month").between(F.col("from_month"), F.col("to_month")))
    return held.groupBy("from_month", "to_month").agg(*merged).select(
        "from_month", "to_month", *[F.hll_sketch_estimate(c).cast("double").alias(c) for c in ("companies", "vehicles")])
