"""City reports and the city comparison report, each from one scan.

Every number the city jobs print is a count over one key: duration bracket,
distance bracket, company, pickup hour, month, calendar day, or all records.
``metric_counts`` computes all of them with a single ``GROUPING SETS``
aggregate: Spark expands each trip row once per set, aggregates partially on
each executor and shuffles only one row per (set, key) and task. Everything
after that (day rankings, per-day average, shares, pivots) works on the
aggregated rows, which are bounded by the key spaces (a calendar, 24 hours,
a few brackets, the company codes), not by the number of trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.functions import buckets, parsing
from ridegauge.operators import metrics, shares

# Metrics of the two city jobs, in the order they print them.
CAB_METRICS = ("duration", "distance", "company", "hour", "month",
               "trips_per_day", "busiest_day", "quietest_day")
GREEN_METRICS = ("miles_per_record", "duration", "distance", "hour", "month",
                 "trips_per_day", "busiest_day", "quietest_day")

# Grouping sets by name; each is grouped together with the source.
_SETS = {
    "duration": ["dur"],
    "distance": ["dist"],
    "company": ["comp"],
    "hour": ["hour"],
    "month": ["month"],
    "day": ["month", "day"],
    "records": [],
}
_KEYS = ["dur", "dist", "comp", "hour", "month", "day"]


def metric_counts(trips: DataFrame, sets: Sequence[str] = tuple(_SETS), weight: str | None = None) -> DataFrame:
    """Trips per (source, metric, key) for the named grouping sets, one pass.

    Each row counts once, or as many times as its ``weight`` column says.

    Output: source, metric, num_key (BIGINT, NULL for companies), text_key
    (company code), month, day, trips, sum_miles (finite distances of the
    group, used by the miles-per-record metric).
    Rows whose key is missing in their set (no pickup, no valid duration, a
    company that is not a digit code) are dropped after aggregation.
    """
    keyed = trips.select(
        "source",
        F.when(F.col("trip_seconds") >= 0, buckets.duration_bucket("trip_seconds")).alias("dur"),
        buckets.distance_bucket("trip_miles").cast("bigint").alias("dist"),
        F.when(parsing.is_digits("company"), F.col("company")).alias("comp"),
        F.hour("pickup_ts").cast("bigint").alias("hour"),
        F.month("pickup_ts").cast("bigint").alias("month"),
        F.dayofmonth("pickup_ts").cast("bigint").alias("day"),
        metrics.finite_miles().alias("miles"),
        *([weight] if weight else []),
    )
    wanted = [["source"] + _SETS[s] for s in sets]
    agg = keyed.groupingSets(wanted, "source", *_KEYS).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("trips"),
        F.sum("miles").alias("sum_miles"),
        F.grouping_id().alias("gid"),
    )
    # grouping_id() sets bit (n-1-i) for every grouping column i left out of
    # the set; source (i = 0) is in every set, so key j has bit len(_KEYS)-1-j.
    gid_of = {}
    for s in sets:
        gid = 0
        for i, k in enumerate(_KEYS):
            if k not in _SETS[s]:
                gid |= 1 << (len(_KEYS) - 1 - i)
        gid_of[s] = gid
    metric = None
    for s, g in gid_of.items():
        cond = F.col("gid") == g
        metric = F.when(cond, F.lit(s)) if metric is None else metric.when(cond, F.lit(s))
    num_key = (F.when(F.col("metric") == "duration", F.col("dur"))
               .when(F.col("metric") == "distance", F.col("dist"))
               .when(F.col("metric") == "hour", F.col("hour"))
               .when(F.col("metric") == "month", F.col("month")))
    key_present = (F.when(F.col("metric") == "records", F.lit(True))
                   .when(F.col("metric") == "company", F.col("comp").isNotNull())
                   .when(F.col("metric") == "day", F.col("month").isNotNull())
                   .otherwise(num_key.isNotNull()))
    out = agg.select("*", metric.alias("metric"))
    return out.where(key_present).select(
        "source", "metric", num_key.alias("num_key"), F.col("comp").alias("text_key"),
        F.col("month").cast("int").alias("month"), F.col("day").cast("int").alias("day"),
        "trips", "sum_miles",
    )


def with_every_source(counts: DataFrame, sources: Sequence[str]) -> DataFrame:
    """``counts`` with a record count for each of ``sources``, 0 for one without records."""
    none = counts.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, sources))).alias("source"), F.lit("records").alias("metric"), F.lit(0).cast("bigint").alias("trips"))
    keys = [c for c in counts.columns if c not in ("trips", "sum_miles")]
    return (counts.unionByName(none, allowMissingColumns=True).groupBy(*keys)
            .agg(F.sum("trips").alias("trips"), F.sum("sum_miles").alias("sum_miles")))


def _row(metric: str | Column, key: Column, rank: Column | None, value: Column) -> Column:
    m = F.lit(metric) if isinstance(metric, str) else metric
    r = rank if rank is not None else F.lit(None).cast("int")
    return F.struct(m.alias("metric"), key.cast("string").alias("key"),
                    r.cast("int").alias("rank"), value.cast("double").alias("value"))


def report_from_counts(counts: DataFrame, metrics_wanted: Sequence[str], k: int = 5,
                       days: int = 366) -> DataFrame:
    """Labelled report rows (source, metric, key, rank, value) from metric counts.

    Day rankings are row numbers over each source's day rows (at most 366),
    ordered by trips, then month, then day; each aggregated row becomes zero,
    one or two report rows through a single generator, so the counts are
    read once.
    """
    by_day = Window.partitionBy("source", "metric")
    busy = F.row_number().over(by_day.orderBy(F.desc("trips"), "month", "day"))
    quiet = F.row_number().over(by_day.orderBy(F.asc("trips"), "month", "day"))
    is_day = F.col("metric") == "day"
    ranked = counts.select(
        "*",
        F.when(is_day, busy).alias("busy_rank"),
        F.when(is_day, quiet).alias("quiet_rank"),
    )
    label = parsing.day_label("month", "day")
    null_key = F.lit(None).cast("string")
    candidates = []
    for m in metrics_wanted:
        if m in ("duration", "distance", "hour", "month"):
            candidates.append(F.when(F.col("metric") == m, _row(m, F.col("num_key"), None, F.col("trips"))))
        elif m == "company":
            candidates.append(F.when(F.col("metric") == m, _row(m, F.col("text_key"), None, F.col("trips"))))
        elif m == "trips_per_day":
            per_day = F.floor(F.col("trips") / F.lit(days))
            candidates.append(F.when(F.col("metric") == "records", _row(m, null_key, None, per_day)))
        elif m == "miles_per_record":
            mpr = F.try_divide(F.coalesce("sum_miles", F.lit(0.0)), F.col("trips"))
            candidates.append(F.when(F.col("metric") == "records", _row(m, null_key, None, mpr)))
        elif m == "busiest_day":
            candidates.append(F.when(is_day & (F.col("busy_rank") <= k),
                                     _row(m, label, F.col("busy_rank"), F.col("trips"))))
        elif m == "quietest_day":
            candidates.append(F.when(is_day & (F.col("quiet_rank") <= k),
                                     _row(m, label, F.col("quiet_rank"), F.col("trips"))))
        else:
            raise ValueError(f"unknown metric {m!r}")
    rows = F.filter(F.array(*candidates), lambda x: x.isNotNull())
    return ranked.select("source", F.inline(rows))


def _sets_for(metrics_wanted: Sequence[str]) -> list[str]:
    need = set()
    for m in metrics_wanted:
        if m in ("trips_per_day", "miles_per_record"):
            need.add("records")
        elif m in ("busiest_day", "quietest_day"):
            need.add("day")
        else:
            need.add(m)
    return [s for s in _SETS if s in need]


def city_report(trips: DataFrame, metrics_by_source: dict[str, Sequence[str]] | None = None,
                k: int = 5, days: int = 366) -> DataFrame:
    """Every city's report rows, with a source column, from one scan of ``trips``.

    ``metrics_by_source`` maps a source to the metrics its job prints; by
    default layout A prints the company volumes and layout B the mean
    distance per record, as the two city jobs do. Values are DOUBLE.
    """
    if metrics_by_source is None:
        metrics_by_source = {"a": CAB_METRICS, "b": GREEN_METRICS}
    every = sorted({m for ms in metrics_by_source.values() for m in ms})
    counts = with_every_source(metric_counts(trips, _sets_for(every)), list(metrics_by_source))
    rows = report_from_counts(counts, every, k, days)
    allowed = None
    for src, ms in metrics_by_source.items():
        cond = (F.col("source") == src) & F.col("metric").isin(list(ms))
        allowed = cond if allowed is None else (allowed | cond)
    return rows.where(allowed)


def cab_city_report(cab_trips: DataFrame, k: int = 5, days: int = 366) -> DataFrame:
    """The monthly-files job: its eight results as (metric, key, rank, value BIGINT)."""
    r = city_report(cab_trips, {"a": CAB_METRICS}, k, days)
    return r.select("metric", "key", "rank", F.col("value").cast("bigint").alias("value"))


def green_city_report(green_trips: DataFrame, k: int = 5, days: int = 366) -> DataFrame:
    """The yearly-file job: its eight results as (metric, key, rank, value DOUBLE)."""
    r = city_report(green_trips, {"b": GREEN_METRICS}, k, days)
    return r.select("metric", "key", "rank", "value")


def comparison_report(trips: DataFrame, threshold: int = 50000,
                      duration_exclude=(0,), distance_exclude=(buckets.DISTANCE_OUTLIER,),
                      sources: Sequence[str] = ("a", "b")) -> DataFrame:
    """The six comparison charts as one long table (chart, key, source, value).

    One grouping-sets pass over both sources gives the company, month, hour
    and bracket counts. Company thresholds filter layout-A company counts
    (a company with exactly ``threshold`` trips is in neither chart);
    monthly and hourly counts are lined up by key with 0 for a missing
    source; bracket shares are percentages over the brackets left after the
    exclusions. The first of ``sources`` is the one with company codes.
    """
    counts = metric_counts(trips, ["duration", "distance", "company", "hour", "month"])
    c = counts.where(~((F.col("metric") == "company") & (F.col("source") != sources[0])))
    chart_key = (F.when(F.col("metric") == "company", F.col("text_key"))
                 .when(F.col("metric") == "hour",
                       F.when(F.col("num_key") == 0, F.lit(24)).otherwise(F.col("num_key")).cast("string"))
                 .otherwise(F.col("num_key").cast("string")))
    excluded = (((F.col("metric") == "duration") & F.col("num_key").isin(list(duration_exclude)))
                | ((F.col("metric") == "distance") & F.col("num_key").isin(list(distance_exclude))))
    c = c.where(~excluded) if (duration_exclude or distance_exclude) else c
    is_share = F.col("metric").isin("duration", "distance")
    total = F.sum("trips").over(Window.partitionBy("source", "metric"))
    value = F.when(is_share, F.col("trips").cast("double") * 100.0 / total).otherwise(
        F.col("trips").cast("double"))
    keyed = c.select("source", "metric", chart_key.alias("key"), value.alias("value"))
    # One row per chart key with one value column per source (0 where a source
    # has no trips there); company rows exist for layout A only, where the
    # value is the trip count that the thresholds compare.
    lined = shares.side_by_side(keyed, key=["metric", "key"], value="value", sources=sources,
                                prefix="v_", fill=0.0)
    trips_a = F.col(f"v_{sources[0]}")
    company_chart = (F.when(trips_a > threshold, F.lit("companies_above"))
                     .when(trips_a < threshold, F.lit("companies_below")))
    chart = (F.when(F.col("metric") == "month", "monthly").when(F.col("metric") == "hour", "hourly")
             .when(F.col("metric") == "duration", "duration_share").otherwise("distance_share"))
    is_company = F.col("metric") == "company"
    candidates = [F.when(is_company & company_chart.isNotNull(),
                         F.struct(company_chart.alias("chart"), F.col("key"),
                                  F.lit(sources[0]).alias("source"), trips_a.alias("value")))]
    candidates += [
        F.when(~is_company, F.struct(chart.alias("chart"), F.col("key"), F.lit(s).alias("source"),
                                     F.col(f"v_{s}").alias("value")))
        for s in sources
    ]
    # Each aggregated row becomes its chart rows through one generator, so the
    # counts are read once for all six charts.
    return lined.select(F.inline(F.filter(F.array(*candidates), lambda x: x.isNotNull())))
