"""Trip counts kept current over records that arrive as files.

A landing folder receives record files (Parquet, the stored export layout)
in any order and in any batches. Each job reads the folder as a file stream,
keeps its counts in Spark's state store under a checkpoint folder, and after
every micro-batch replaces a small result table with the complete current
counts.

Restarts: the checkpoint records which files each batch read and the state
after it; a stopped job resumes with the next unread file. A batch that ran
but was not committed is run again on the same files from the same state and
rewrites the same result, so no file is lost or counted twice. The result
tables are bounded by their key spaces (24 hours, a few brackets, the company
codes, a calendar), so complete output mode stays small at any input size,
and no watermark is needed: keys are pooled over all days, so no window ever
closes and late records still count.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridegauge.functions import buckets, parsing
from ridegauge.operators import normalize
from ridegauge.plans import reports
from ridegauge.sources.layouts import CAB_SCHEMA, GREEN_SCHEMA


def watched(path: str) -> str:
    """A pattern that matches ``path`` only. A stream reads one file as well as a folder by a pattern, but only a folder by its path."""
    head, name = os.path.split(path)
    return os.path.join(head, f"[{name[0]}]{name[1:]}")


def oldest_file(spark: SparkSession, path: str) -> str:
    """Path, time and size of the file that was written first under ``path``; files added later don't change it."""
    files = spark.read.format("binaryFile").load(path).select("modificationTime", "path", "length")
    return str(files.agg(F.min(F.struct("modificationTime", "path", "length")).cast("string")).first()[0])


def landing_stream(spark: SparkSession, landing: str, schema: StructType,
                   file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``landing`` whose names match ``file_glob``, as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def run_complete(spark: SparkSession, result: DataFrame, out_dir: str,
                 on_batch: Callable[[DataFrame, str], None] | None = None) -> None:
    """Run a streaming aggregate over everything landed so far, then stop.

    After each micro-batch the complete result replaces ``out_dir/current``;
    ``on_batch`` may derive further tables from it. Progress and state live in
    ``out_dir/checkpoint``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.repartition(1).write.mode("overwrite").parquet(f"{out_dir}/current")
        if on_batch is not None:
            on_batch(batch, out_dir)
        batch.unpersist()

    query = (result.writeStream.outputMode("complete")
             .foreachBatch(write)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current(spark: SparkSession, landing: str, out_dir: str, schema: StructType | str, table: str = "current") -> DataFrame:
    """The latest complete result written by ``run_complete``; empty while no file has landed."""
    try:
        return spark.read.schema(schema).parquet(f"{out_dir}/{table}")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND" or not spark.read.format("binaryFile").load(landing).select("path").isEmpty():
            raise
        return spark.createDataFrame([], schema)


def _count(records: DataFrame, keys: list[Column]) -> DataFrame:
    return records.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"))


def trips_by_hour(spark: SparkSession, landing: str, out_dir: str, file_glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Layout-A trips per pickup hour, over every record file landed so far."""
    s = landing_stream(spark, landing, CAB_SCHEMA, file_glob, max_files_per_trigger)
    pickup = parsing.parse_ymd24("start_time")
    t = s.where(pickup.isNotNull())
    result = _count(t, [F.hour(pickup).cast("int").alias("hour")])
    run_complete(spark, result, out_dir)
    return current(spark, landing, out_dir, result.schema)


def duration_histogram(spark: SparkSession, landing: str, out_dir: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Layout-B trips per duration bracket (clock durations), over landed files."""
    s = landing_stream(spark, landing, GREEN_SCHEMA, file_glob, max_files_per_trigger)
    t = normalize.trips(None, s).where(F.col("trip_seconds") >= 0)
    result = _count(t, [buckets.duration_bucket("trip_seconds").cast("int").alias("bracket")])
    run_complete(spark, result, out_dir)
    return current(spark, landing, out_dir, result.schema)


def company_counts(spark: SparkSession, landing: str, out_dir: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Layout-A trips per digit company code, over landed files."""
    s = landing_stream(spark, landing, CAB_SCHEMA, file_glob, max_files_per_trigger)
    t = s.where(parsing.is_digits("company"))
    result = _count(t, [F.col("company")])
    run_complete(spark, result, out_dir)
    return current(spark, landing, out_dir, result.schema)


REPORT_TABLE = "report"


def city_report(spark: SparkSession, landing: str, out_dir: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None, k: int = 5, days: int = 366) -> DataFrame:
    """The layout-A city report kept current as monthly files land.

    The stream keeps the report's metric counts (one grouping-sets aggregate,
    bounded by the key spaces); after each batch the report rows are derived
    from the complete counts and stored. A batch takes all files that wait, or
    ``max_files_per_trigger`` of them.
    """
    s = landing_stream(spark, landing, CAB_SCHEMA, file_glob, max_files_per_trigger)
    counts = reports.metric_counts(normalize.trips(s, None),
                                   reports._sets_for(reports.CAB_METRICS))

    def write_report(batch: DataFrame, folder: str) -> None:
        rows = reports.report_from_counts(reports.with_every_source(batch, ["a"]), reports.CAB_METRICS, k, days)
        rows = rows.select("metric", "key", "rank", F.col("value").cast("bigint").alias("value"))
        rows.repartition(1).write.mode("overwrite").parquet(f"{folder}/{REPORT_TABLE}")

    run_complete(spark, counts, out_dir, write_report)
    return current(spark, landing, out_dir, "metric string, key string, rank int, value bigint", REPORT_TABLE)
