"""Tells most rows apart by their key where they are read, with a table that keeps its size as data grows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mark_among(rows: DataFrame, keys: DataFrame, key: str, name: str, seed: int = 1, bits: int = 1 << 23) -> DataFrame:
    """``rows`` with a column ``name``: whether ``key`` may be one of ``keys``, which have a column of that name.

    This is looked up in a broadcast table of ``bits`` bits, 64 to a row. Some other keys pass by
    chance; which ones depends on ``seed``.
    """
    slot = f"pmod(xxhash64({key}, {seed}), {bits})"
    word, bit = F.expr(f"{slot} div 64"), F.expr(f"shiftleft(1L, cast({slot} % 64 as int))")
    table = keys.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_held"))
    found = rows.withColumn("_word", word).join(F.broadcast(table), "_word", "left")
    return found.withColumn(name, F.coalesce(F.col("_held").bitwiseAND(bit) != 0, F.lit(False))).drop("_word", "_held")
