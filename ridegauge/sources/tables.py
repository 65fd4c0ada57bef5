"""Readers for the stored trip tables.

Exports already split into fields are kept as Parquet tables of text
columns: ``cab_rides`` (monthly-file layout, source ``a``), ``green_rides``
(yearly-file layout, source ``b``) and ``ride_lines`` (raw file lines of both
layouts). Each reader takes the folder holding the tables; Parquet gives
column pruning and filter pushdown to every query built on top.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CAB_TABLE = "cab_rides"
GREEN_TABLE = "green_rides"
LINES_TABLE = "ride_lines"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def cab_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Layout-A text records, one row per record of a monthly file."""
    return read_table(spark, folder, CAB_TABLE)


def green_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Layout-B text records, one row per record of a yearly file."""
    return read_table(spark, folder, GREEN_TABLE)


def ride_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines (src_file, line_no, line) of CSV files of both layouts."""
    return read_table(spark, folder, LINES_TABLE)
