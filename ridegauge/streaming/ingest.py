"""Raw trip files ingested as they land, with the quarantine, exactly once.

Raw lines (the ``ride_lines`` layout: src_file, line_no, line) land as files
in a folder. Decoding a line needs nothing but the line itself, so the stream
is stateless: every micro-batch runs the same one-pass triage as the batch
ingest and appends to one Parquet table partitioned by line status. Spark's
file sink keeps a log of committed files next to the data, so a batch that
is run again after a stop does not add its rows twice, and readers of the
folder see only committed files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ridegauge.plans import ingest
from ridegauge.sources import raw_lines
from ridegauge.sources.layouts import LINES_SCHEMA, Layout
from ridegauge.streaming.counts import landing_stream


def ingest_trip_files(spark: SparkSession, landing: str, out_dir: str,
                      file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                      layouts: Sequence[Layout] = raw_lines.DEFAULT_LAYOUTS) -> DataFrame:
    """Ingest every raw-line file landed so far; return the typed trip table."""
    lines = landing_stream(spark, landing, LINES_SCHEMA, file_glob, max_files_per_trigger)
    rows = raw_lines.triage(lines, layouts)
    query = (rows.writeStream.format("parquet")
             .partitionBy("status")
             .option("path", f"{out_dir}/{ingest.LINES_TABLE}")
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return ingest.read_ingested(spark, out_dir)
