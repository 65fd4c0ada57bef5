"""Vectors in DataFrame columns: which rows count, and their arrays inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(rows: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The rows whose vector has finite entries only and the usual length, and that length.

    The usual length is that of most such vectors, the larger one of two as common. Null and
    empty vectors and those with null entries aren't usable. Without usable rows it is 0.
    """
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))))
    good = rows.where(F.col(column).isNotNull() & finite)
    lengths = good.groupBy(F.size(column).alias("length")).count().where("length > 0")
    usual = lengths.agg(F.max(F.struct("count", "length"))["length"]).first()[0] or 0
    return good.where(F.size(column) == usual) if usual else good.limit(0), usual


def matrix(column: pa.ChunkedArray | pa.Array, length: int) -> np.ndarray:
    """A column of vectors of one length as the rows of an array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
