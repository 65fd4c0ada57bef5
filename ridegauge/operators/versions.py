"""Current versions of re-exported records: later file wins.

A monthly export may repeat a record exactly, or carry a corrected version of
a record first exported in an earlier month. Keeping, per ride id, the row
from the greatest file name is commutative, associative and idempotent, so
files may be merged in any order, in one pass or one at a time, and applying
a file twice changes nothing.

The reduction is ``max(struct(src_file, ...))`` per ride id: a partial
aggregate on each executor collapses repeats before the shuffle, and only one
row per id and task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge import stores
from ridegauge.operators.bit_tables import mark_among


def latest_versions(records: DataFrame, key: str = "ride_id", order: str = "src_file") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value."""
    others = [c for c in records.columns if c not in (key, order)]
    latest = records.groupBy(key).agg(F.max(F.struct(order, *others)).alias("_v"))
    return latest.select(*[
        F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in records.columns
    ])


def latest_of_repeated(records: DataFrame, key: str = "ride_id", order: str = "src_file") -> DataFrame:
    """``latest_versions`` where most keys have one row: such a row is current, and isn't shuffled.

    Keys with more rows are found by a digest of the key alone. A small table of bits picks
    their rows out, and a few others, which are merged with them and stay as they are.
    """
    rows = records.withColumn("_digest", F.xxhash64(key))
    repeated = rows.groupBy("_digest").agg(F.count("*").alias("n")).where("n > 1")
    marked = mark_among(rows, repeated, "_digest", "_repeated")
    several = latest_versions(marked.where("_repeated").select(records.columns), key, order)
    return marked.where("not _repeated").select(records.columns).unionByName(several)


def merged_once(records: DataFrame, key: str = "ride_id", order: str = "src_file", many: int = 100_000) -> DataFrame:
    """``latest_versions`` for wide rows: each is shuffled once, and sorted only after that.

    To collapse repeats before the shuffle, Spark sorts all rows that a task reads, and wide
    ones spill. This is left to keys with more than ``many`` rows, which would otherwise all
    meet in one task. There are few such keys, and finding them reads no other column.
    """
    crowded = F.broadcast(records.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > many).select(key))
    rest = records.join(crowded, key, "left_anti").repartition(key)
    parts = [latest_versions(rows, key, order) for rows in (rest, records.join(crowded, key, "left_semi"))]
    return parts[0].unionByName(parts[1]).select(records.columns)


def apply_exports(incoming: DataFrame, store: str, key: str = "ride_id", order: str = "src_file",
                  whole: bool = False) -> DataFrame:
    """Upsert export files into the table stored at ``store`` and return the current rows.

    The table keeps each file's rows apart. A file that is applied again unchanged is not
    read, and one that was replaced takes the place of its earlier rows. The current version
    of a ride is worked out from all files, so any order or repeat of files gives the same
    rows. With ``whole``, ``incoming`` holds all files there are, and others leave the table.

    Rows are stored as they come. Repeats collapse together with older versions, so that each
    row is shuffled once.
    """
    rows = stores.refreshed(incoming, store, lambda records: records, others=not whole, name=order)
    return merged_once(rows, key, order)


def change_log(records: DataFrame, key: str = "ride_id", order: str = "src_file") -> DataFrame:
    """What each later file changed in records that an earlier one delivered.

    The versions of a record are its rows with different ``order`` values; each is compared
    with the one just before it, NULL being equal to NULL only. One row per version that
    differs: ``key``, ``order``, ``previous_file``, ``changed_fields`` (names in column order)
    and both versions as ``before`` and ``after``. Rows equal in ``key`` and ``order`` must be
    copies. They collapse on each executor, so a record holds at most one row per file after
    the one shuffle.
    """
    fields = [c for c in records.columns if c not in (key, order)]
    delivered = records.groupBy(key).agg(F.sort_array(F.collect_set(F.struct(order, *fields))).alias("v"))
    pairs = F.transform(F.sequence(F.lit(2), F.size("v")), lambda i: F.struct(
        F.element_at("v", i - 1).alias("before"), F.element_at("v", i).alias("after")))
    each = delivered.where(F.size("v") > 1).select(key, F.inline(pairs))
    differs = [F.when(~F.col(f"before.{f}").eqNullSafe(F.col(f"after.{f}")), F.lit(f)) for f in fields]
    return each.select(key, F.col(f"after.{order}").alias(order), F.col(f"before.{order}").alias("previous_file"),
                       F.array_compact(F.array(*differs)).alias("changed_fields"), "before", "after"
                       ).where(F.size("changed_fields") > 0)
