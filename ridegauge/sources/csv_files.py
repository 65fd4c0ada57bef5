"""Read CSV export files of one layout straight from storage.

``read_layout_csv`` takes one file, a list of files or a glob (one month or a
whole year of monthly exports), and returns the layout's text records with
the file each came from. Every field is read as text, so no value is lost to
type inference; typing happens afterwards with the layout's rules. The
header line of every file is skipped, a header repeated inside a file is
dropped, short rows are padded with NULL and longer rows are cut to the
layout's fields.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.sources.layouts import Layout, text_schema


def read_layout_csv(spark: SparkSession, paths: str | list[str], layout: Layout) -> DataFrame:
    """Text records of CSV files in ``layout``, with ``src_file``."""
    schema = text_schema(layout.fields, extra=())
    df = (spark.read.schema(schema)
          .option("header", True)
          .option("sep", layout.separator)
          .option("escape", '"')
          .option("mode", "PERMISSIVE")
          .csv(paths))
    repeated_header = reduce(lambda a, b: a & b,
                             [F.col(f).eqNullSafe(F.lit(f)) for f in layout.fields])
    return (df.where(~repeated_header)
            .withColumn("src_file", F.col("_metadata.file_path")))


def read_trips_csv(spark: SparkSession, paths: str | list[str], layout: Layout) -> DataFrame:
    """Typed trip rows of CSV files in ``layout``."""
    return layout.typed(read_layout_csv(spark, paths, layout))
