"""Batch jobs that write: typed ingest with quarantine, stored city reports.

Writes replace what an earlier run of the same job wrote (overwrite mode), so
rerunning a job over the same inputs leaves the stored tables unchanged and
never appends a second copy. Spark's commit protocol publishes a write only
when all its tasks have finished, and failed tasks are retried, so a lost
executor does not leave a partial table behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge import stores
from ridegauge.sources import raw_lines
from ridegauge.sources.layouts import Layout

LINES_TABLE = "lines_by_status"
TRIP_COLUMNS = ("src_file", "line_no", "source", "ride_id", "pickup_ts", "dropoff_ts",
                "trip_seconds", "trip_miles", "company")


def ingest_trip_files(spark: SparkSession, lines: DataFrame, out_dir: str,
                      layouts: Sequence[Layout] = raw_lines.DEFAULT_LAYOUTS) -> DataFrame:
    """Decode raw lines of every layout into one stored table under ``out_dir``.

    Each line lands in the partition of its status: ``record`` lines as typed
    trip rows keyed by (src_file, line_no), ``blank``, ``header`` and
    ``malformed`` lines and those of ``unknown`` layouts as the quarantine
    with their raw text. One scan of
    the input writes both; readers prune to the partitions they need.
    Returns the typed trip table read back from storage.
    """
    rows = raw_lines.triage(lines, layouts)
    rows.write.mode("overwrite").partitionBy("status").parquet(f"{out_dir}/{LINES_TABLE}")
    return read_ingested(spark, out_dir)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed trip table written by ``ingest_trip_files``."""
    t = spark.read.parquet(f"{out_dir}/{LINES_TABLE}").where(F.col("status") == "record")
    return t.select(*TRIP_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined lines written by ``ingest_trip_files``."""
    q = spark.read.parquet(f"{out_dir}/{LINES_TABLE}").where(F.col("status") != "record")
    return q.select("src_file", "line_no", F.col("status").alias("reason"), "line")


def write_report(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    """Store a report at ``path`` in place of the last one and read it back.

    The report is a few hundred rows, so it is written as one file; the
    schema, NULL keys included, survives the round trip unchanged. Readers
    (``stores.published``) get the last report until the new one is complete.
    """
    return stores.publish(report.coalesce(1), path)


def load_city_layout(lines: DataFrame, layout: Layout) -> DataFrame:
    """Typed trip rows of a further city's raw CSV lines, from its layout alone.

    The layout gives field names, which fields hold times, distance, duration
    and company, the time form and the duration mode; the raw-line rules
    (header, blank and malformed lines) are those of every other layout.
    """
    return raw_lines.typed_records(lines, (layout,))
