"""Stored tables that stay whole while they are replaced, and rows kept per export file.

``publish`` writes a new version of a table next to the current one and then
switches to it, so a reader always finds a whole table and a write that fails
midway changes nothing.

A ``FileStore`` keeps what a job worked out for each export file. A file whose
stored copy hasn't changed since is not read again, and files that are gone
drop out. Each run adds the rows of new and changed files as a batch of its
own; the list of files, published last, names the batch that holds each of
them. Until then the store gives its earlier rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _read(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path``, empty while there is none."""
    try:
        return spark.read.schema(schema).option("ignoreMissingFiles", True).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _current(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number of the last finished version, 0 for none, and the slot that holds it."""
    done = _read(spark, f"{path}/done", "number bigint, slot int").agg(F.max(F.struct("number", "slot"))).first()[0]
    return (done["number"], done["slot"]) if done else (0, 1)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the table that ``published`` reads at ``path``, and read it back.

    Versions take turns in two slots. The one that readers use is left alone until the new
    version is complete, and its number is written last.
    """
    spark = df.sparkSession
    number, slot = _current(spark, path)
    slot = 1 - slot
    df.write.mode("overwrite").parquet(f"{path}/rows-{slot}")
    spark.range(number + 1, number + 2, 1, 1).toDF("number").write.mode("overwrite").parquet(f"{path}/done/slot={slot}")
    return spark.read.schema(df.schema).parquet(f"{path}/rows-{slot}")


def published(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The last table that was published at ``path``; empty when none was."""
    number, slot = _current(spark, path)
    return _read(spark, f"{path}/rows-{slot}", schema) if number else spark.createDataFrame([], schema)


FILES = "name string, state string, batch string"


class StoredFile(NamedTuple):
    """Which copy of an export file was read, and the batch that holds its rows."""

    state: str
    batch: str


def file_states(records: DataFrame, name: str = "src_file") -> dict[str, str]:
    """Each export file in ``records`` with a digest of the stored files that hold its rows.

    ``records`` must come from files. Only the column of names is read. The answer has one
    entry per export file, like the list of files that Spark itself keeps on the driver.
    """
    held = records.select(F.col(name).alias("name"), "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    held = held.where("name is not null").distinct()
    digest = F.xxhash64("file_path", "file_size", "file_modification_time")
    states = held.groupBy("name").agg(F.concat_ws("-", F.count("*"), F.hex(F.bit_xor(digest))).alias("state"))
    return {r["name"]: r["state"] for r in states.collect()}


class FileStore:
    """Rows worked out from export files and kept at ``path``; ``schema`` is that of the rows.

    Export files are told apart by the column ``name``, which the rows must keep; rows without it are left out.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, name: str = "src_file") -> None:
        self.spark, self.path, self.schema, self.name = spark, path, schema, name
        listed = published(spark, f"{path}/files", FILES)
        self.files = {r["name"]: StoredFile(r["state"], r["batch"]) for r in listed.collect()}

    def add(self, records: DataFrame, build: Callable[[DataFrame], DataFrame], others: bool = False) -> dict[str, StoredFile]:
        """Store ``build`` of the new and changed files in ``records``; return the files that count from now on.

        Files that aren't in ``records`` are left out, or kept with ``others``. The store gives
        the new rows to others only after ``commit``.
        """
        states = file_states(records, self.name)
        changed = sorted(f for f, state in states.items() if f not in self.files or self.files[f].state != state)
        after = {f: kept for f, kept in self.files.items() if others or f in states}
        if changed:
            batch = f"b{uuid.uuid4().hex}"
            rows = build(records.where(F.col(self.name).isin(changed)))
            # A folder for each export file, as older batches have, would make Spark sort all rows before it writes them.
            rows.write.parquet(f"{self.path}/rows/stored_batch={batch}/stored_file=all")
            after |= {f: StoredFile(states[f], batch) for f in changed}
        return after

    def commit(self, files: Mapping[str, StoredFile]) -> None:
        """Let the store consist of ``files`` from now on."""
        if files != self.files:
            rows = json.dumps([{"name": name, **stored._asdict()} for name, stored in sorted(files.items())])
            listed = self.spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(rows), f"array<struct<{FILES}>>")))
            publish(listed, f"{self.path}/files")
            self.files = dict(files)

    def read(self, files: Mapping[str, StoredFile] | None = None) -> DataFrame:
        """The stored rows of ``files``, or of all files in the store. Batches without any of them are not read."""
        batches: dict[str, list[str]] = {}
        for name, stored in (self.files if files is None else files).items():
            batches.setdefault(stored.batch, []).append(name)
        if not batches:
            return self.spark.createDataFrame([], self.schema)
        schema = StructType([*self.schema.fields]).add("stored_batch", "string").add("stored_file", "string")
        rows = (self.spark.read.schema(schema).option("basePath", f"{self.path}/rows")
                .parquet(*[f"{self.path}/rows/stored_batch={b}" for b in batches]))
        wanted = [(F.col("stored_batch") == b) & F.col(self.name).isin(names) for b, names in batches.items()]
        return rows.where(reduce(lambda a, b: a | b, wanted)).select(self.schema.names)


def refreshed(records: DataFrame, path: str, build: Callable[[DataFrame], DataFrame], others: bool = False,
              name: str = "src_file") -> DataFrame:
    """``build`` of each export file in ``records``, read from the store at ``path`` and worked out only for new and changed files."""
    store = FileStore(records.sparkSession, path, build(records).schema, name)
    store.commit(store.add(records, build, others))
    return store.read()
