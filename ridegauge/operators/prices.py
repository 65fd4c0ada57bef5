"""What trips cost: fares per mile, and the tariff behind the fares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.functions import buckets
from ridegauge.operators import metrics


def fare_per_mile(trips: DataFrame) -> DataFrame:
    """Mean of each trip's fare per mile, per source and distance bracket, with the trips averaged.

    Trips without a finite fare or a finite distance above 0 are left out.
    """
    miles = metrics.finite_miles()
    price = F.when(miles > 0, metrics.finite("fare") / miles)
    rows = trips.select("source", buckets.distance_bucket("trip_miles").alias("bracket"), price.alias("price"))
    means = rows.groupBy("source", "bracket").agg(F.avg("price").alias("fare_per_mile"), F.count("price").alias("n"))
    return means.where(F.col("n") > 0)


def tariff_by_month(trips: DataFrame) -> DataFrame:
    """Base fare and prices per mile and minute that fit each month's fares best, per source.

    The least squares fit needs only means, variances and covariances, which tasks merge
    without loss of precision, so no trip leaves its task. The prices are NULL when trips
    don't tell distance and time apart, as with fewer than three of them. ``trip_seconds``
    should be elapsed time.
    """
    rows = trips.select("source", F.month("pickup_ts").cast("int").alias("month"), metrics.finite("fare").alias("fare"),
                        metrics.finite_miles().alias("miles"), (F.col("trip_seconds") / 60).alias("minutes"))
    good = F.expr("month is not null and fare is not null and miles > 0 and minutes > 0")
    x, y, z = (F.when(good, F.col(c)) for c in ("miles", "minutes", "fare"))
    sums = rows.groupBy("source", "month").agg(
        F.count(x).alias("n"), F.avg(x).alias("x"), F.avg(y).alias("y"), F.avg(z).alias("z"), F.var_pop(x).alias("xx"),
        F.var_pop(y).alias("yy"), F.covar_pop(x, y).alias("xy"), F.covar_pop(x, z).alias("xz"), F.covar_pop(y, z).alias("yz"))
    # What is left of both variances when one explains the other; rounding leaves a trace of nothing.
    apart = F.expr("if(xx * yy - xy * xy > 1e-10 * xx * yy, xx * yy - xy * xy, null)")
    fitted = sums.where(F.col("n") > 0).withColumn("apart", apart).withColumns({
        "per_mile": F.expr("(xz * yy - yz * xy) / apart"), "per_minute": F.expr("(yz * xx - xz * xy) / apart")})
    return fitted.select("source", "month", F.expr("z - per_mile * x - per_minute * y").alias("base_fare"), "per_mile", "per_minute", "n")
