"""A city report for every month of deliveries, kept current from new files alone.

Each monthly delivery adds trips and corrects some that came earlier. The
report of a month counts every trip once, in the latest version delivered by
then. It is kept as counts: a version adds 1 to the month it came in, and takes
1 from the month in which a later version replaced it, so a month's report is
the sum of all counts up to it.

When files arrive, are replaced or go, only the rides in them are looked up.
What these rides counted before is taken off, and what they count now is
added, so files can come in any order. Counts and report are written before the
list of files that they cover; a run that stops in between is repeated by the
next one with the same result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegauge import stores
from ridegauge.plans import reports
from ridegauge.sources.layouts import Layout

MONTH_RE = r"(?:\A|/)([0-9]{4}-[0-9]{2})(?:/|\z)"
COUNTS = "source string, metric string, num_key bigint, text_key string, month int, day int, trips bigint"
KEYS = ("source", "metric", "num_key", "text_key", "month", "day")


def file_month(name: str) -> str | None:
    """The month in a file's path, as ``cab/2016-03/part.csv`` has it."""
    found = re.search(MONTH_RE.replace(r"\z", r"\Z"), name)
    return found[1] if found else None


def weighted(versions: DataFrame) -> DataFrame:
    """Each version of a trip with weight 1 in the month it came, and -1 in the month a later one replaced it.

    The month is the column ``source``. A file without a month in its path is in no report.
    """
    month = F.regexp_extract("src_file", MONTH_RE, 1)
    dated = versions.withColumn("since", month).where("since <> ''")
    later = F.lead("since").over(Window.partitionBy("ride_id").orderBy("src_file"))
    marks = F.array(F.struct(F.col("since").alias("source"), F.lit(1).alias("weight")),
                    F.struct(F.col("until").alias("source"), F.lit(-1).alias("weight")))
    return (dated.withColumn("until", later).select("pickup_ts", "trip_seconds", "trip_miles", "company", F.inline(marks))
            .where("source is not null"))


def _counts(versions: DataFrame) -> DataFrame:
    found = reports.metric_counts(weighted(versions), reports._sets_for(reports.CAB_METRICS), weight="weight")
    return found.select(*KEYS, "trips")


def _up_to(counts: DataFrame, months: Iterable[str]) -> DataFrame:
    """The counts of each month and all months before it."""
    later = F.filter(F.array(*map(F.lit, months)).cast("array<string>"), lambda m: m >= F.col("source"))
    each = counts.withColumn("source", F.explode(later))
    return each.groupBy(*KEYS).agg(F.sum("trips").alias("trips")).where("trips > 0")


def monthly_releases(records: DataFrame, layout: Layout, path: str, k: int = 5, days: int = 366) -> DataFrame:
    """The report of each file month in ``records``: release, metric, key, rank and value.

    ``records`` are all text records there are, read from files; ``path`` keeps the state
    between runs. File names must sort by month, as they decide which version is the latest.
    """
    spark = records.sparkSession
    build = lambda rows: layout.typed(rows).select("ride_id", "src_file", "pickup_ts", "trip_seconds", "trip_miles", "company").distinct()
    store = stores.FileStore(spark, f"{path}/trips", build(records).schema)
    before, after = store.files, store.add(records, build)
    schema = "release string, metric string, key string, rank int, value bigint"
    if after == before:
        return stores.published(spark, f"{path}/report", schema)
    counts_of = lambda files: f"{path}/counts/{hashlib.sha1(repr(sorted(files.items())).encode()).hexdigest()}"
    if before:
        moved = [{f: s for f, s in files.items() if before.get(f) != after.get(f)} for files in (before, after)]
        touched = store.read(moved[0]).select("ride_id").unionByName(store.read(moved[1]).select("ride_id")).distinct()
        was, now = (_counts(store.read(files).join(touched, "ride_id", "left_semi")) for files in (before, after))
        parts = spark.read.schema(COUNTS).parquet(counts_of(before)).unionByName(now).unionByName(was.withColumn("trips", -F.col("trips")))
        counts = parts.groupBy(*KEYS).agg(F.sum("trips").alias("trips")).where("trips <> 0")
    else:
        counts = _counts(store.read(after))
    counts.coalesce(1).write.mode("overwrite").parquet(counts_of(after))
    months = sorted({m for m in map(file_month, after) if m})
    totals = _up_to(spark.read.schema(COUNTS).parquet(counts_of(after)), months)
    rows = reports.report_from_counts(totals, reports.CAB_METRICS, k, days).select(
        F.col("source").alias("release"), "metric", "key", "rank", F.col("value").cast("bigint").alias("value"))
    report = stores.publish(rows.coalesce(1), f"{path}/report")
    store.commit(after)
    return report
