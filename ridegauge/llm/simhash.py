"""Near-duplicate groups by SimHash fingerprints and a binary trie self-join.

Each text gets a 64-bit fingerprint: a bit is set when more than half of its
word shingles have it set in their XXH64 hash. Texts whose fingerprints
differ in at most ``max_distance`` bits are linked, and links form groups.

The join walks a binary trie of the distinct fingerprints against itself. A
pair of trie nodes carries the number of bits in which their prefixes
differ; its child pairs are visited only while that number is within
``max_distance``. To spread the work, the walk is started once for each of
``max_distance + 1`` rotations of the bits. Two linked fingerprints agree in
a whole block of bits in one of the rotations, so there the pair meets below
a common node and each subtree can be joined by itself. Subtrees with too
many fingerprints for one task are rotated again and split further; equal
texts never crowd a subtree, as they share one fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ridegauge.llm.checkpoints import saved
from ridegauge.llm.components import components

SEED = 42
#: Shingles hashed, node pairs visited and rows joined at a time.
SHINGLES, PAIRS, ROWS = 1 << 16, 1 << 18, 1 << 17


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 for a text without words or a null."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES):
        part = words[at:min(at + SHINGLES, n) + shingle - 1]
        count = min(SHINGLES, n - at)
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(part[i:i + shingle]), SEED) for i in range(count)],
                          ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                 also: Sequence[str] = ()) -> DataFrame:
    """``id``, ``fingerprint`` (the 64 bits as a signed bigint) and the columns ``also`` of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], np.uint64).view(np.int64)
            yield batch.drop_columns("text").append_column("fingerprint", pa.array(bits))

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), *also, F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(hashed, StructType(rows.schema.fields[:-1]).add("fingerprint", LongType()))


def _split(values: np.ndarray, low: np.ndarray, bit: np.uint64) -> np.ndarray:
    """For each node starting at ``low``, where its child with ``bit`` set starts."""
    return np.searchsorted(values, (values[low] & ~(bit | (bit - np.uint64(1)))) | bit)


def trie_pairs(values: np.ndarray, shared: int, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted distinct 64-bit ``values`` that share their first ``shared`` bits
    and differ in at most ``max_distance`` bits.

    A node is the range of values below it. Node pairs wait on a stack in bounded blocks.
    """
    prefix = values >> np.uint64(64 - shared) if shared else np.zeros(len(values), np.uint64)
    starts = np.flatnonzero(np.r_[True, prefix[1:] != prefix[:-1]]) if len(values) else np.zeros(0, np.int64)
    ends = np.r_[starts[1:], len(values)]
    many = ends - starts > 1
    a, b = starts[many], ends[many]
    stack = [(shared, np.stack([a, b, a, b, np.zeros_like(a)]))] if len(a) else []
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > PAIRS:
            stack.append((depth, pairs[:, PAIRS:]))
            pairs = pairs[:, :PAIRS]
        low, high, low2, high2, errors = pairs
        single = (high - low == 1) & (high2 - low2 == 1)
        if single.any():
            x, y = low[single], low2[single]
            near = np.bitwise_count(values[x] ^ values[y]) <= max_distance
            yield x[near], y[near]
            low, high, low2, high2, errors = pairs[:, ~single]
        if not len(low):
            continue
        bit = np.uint64(1 << (63 - depth))
        middle = np.clip(_split(values, low, bit), low, high)
        middle2 = np.clip(_split(values, low2, bit), low2, high2)
        same, apart = low == low2, errors + 1
        children = np.concatenate([
            np.stack([low, middle, low2, middle2, errors]),
            np.stack([middle, high, middle2, high2, errors]),
            np.stack([low, middle, middle2, high2, apart]),
            np.stack([middle, high, low2, middle2, apart])[:, ~same],
        ], axis=1)
        low, high, low2, high2, errors = children
        lone = (low == low2) & (high - low == 1)
        children = children[:, (high > low) & (high2 > low2) & (errors <= max_distance) & ~lone]
        if children.shape[1]:
            stack.append((depth + 1, children))


def _roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after joining the groups of each a with those of b; a group's root is its smallest index."""
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return root
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def _rotated(value: Column, shared: int, by: int) -> Column:
    """``value`` with its first ``shared`` bits kept and the others rotated left by ``by``."""
    free = 64 - shared
    if by == 0:
        return value
    ones = (1 << free) - 1
    mask = F.lit(ones - (1 << 64) if ones >= 1 << 63 else ones).cast("bigint")
    low = value.bitwiseAND(mask)
    turned = F.shiftleft(low, by).bitwiseOR(F.shiftrightunsigned(low, free - by)).bitwiseAND(mask)
    return value.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(turned)


def _turned(rows: DataFrame, shared: int, blocks: int) -> tuple[DataFrame, int]:
    """Each row in all rotations of its free bits, and the number of leading bits that linked rows share in one."""
    width = (64 - shared) // blocks
    turns = F.array(*[F.struct((F.col("path") * blocks + i).alias("path"),
                               _rotated(F.col("value"), shared, i * width).alias("value")) for i in range(blocks)])
    shared += width
    out = rows.select("node", F.explode(turns).alias("t")).select("node", "t.path", "t.value")
    return out.withColumn("prefix", F.shiftrightunsigned("value", 64 - shared)), shared


def _joined(rows: DataFrame, shared: int, max_distance: int) -> DataFrame:
    """Links (a, b) within each (path, prefix) subtree; every group of linked nodes gets a link to its root."""

    def join(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for _, tree in part.groupby("path", sort=False):
            values, where = np.unique(tree["value"].to_numpy().view(np.uint64), return_index=True)
            nodes, root = tree["node"].to_numpy()[where], np.arange(len(values))
            for a, b in trie_pairs(values, shared, max_distance):
                root = _roots(root, a, b)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})

    def whole_subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []
        for batch in batches:
            if batch.empty:
                continue
            last = batch[["path", "prefix"]].iloc[-1]
            open_ = ((batch["path"] == last["path"]) & (batch["prefix"] == last["prefix"])).to_numpy()
            if open_.all() and kept and (kept[-1][["path", "prefix"]].iloc[-1] == last).all():
                kept.append(batch)
                continue
            kept.append(batch[~open_])
            if sum(map(len, kept)) >= ROWS:
                yield from join(pd.concat(kept))
                kept = []
            kept.append(batch[open_])
        if kept:
            yield from join(pd.concat(kept))

    dealt = rows.repartition("path", "prefix").sortWithinPartitions("path", "prefix")
    return dealt.mapInPandas(whole_subtrees, "a bigint, b bigint")


def links(nodes: DataFrame, max_distance: int = 2, subtree_rows: int = 50_000) -> DataFrame:
    """Links (a, b) that join all ``node`` rows whose ``fingerprint`` differs in at most ``max_distance`` bits.

    ``nodes`` holds each fingerprint once. Groups are exact; within a group, links are
    reduced to one per node and subtree. A subtree of more than ``subtree_rows``
    fingerprints is split before a task joins it.
    """
    blocks, found = max_distance + 1, None
    rows, shared = _turned(nodes.select("node", F.lit(0).cast("bigint").alias("path"),
                                        F.col("fingerprint").alias("value")), 0, blocks)
    while True:
        crowded = rows.groupBy("path", "prefix").count().where(F.col("count") > subtree_rows).drop("count")
        last = (64 - shared) // blocks < 2 or crowded.isEmpty()
        done = rows if last else rows.join(crowded, ["path", "prefix"], "left_anti")
        part = _joined(done, shared, max_distance)
        found = part if found is None else found.unionByName(part)
        if last:
            return found
        rows, shared = _turned(rows.join(crowded, ["path", "prefix"], "left_semi").drop("prefix"), shared, blocks)


def _by_id(marks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links (a, b) between the nodes of all fingerprints that one ``id`` has, for ids with more than one."""
    several = marks.where("id is not null").groupBy("id").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
    rows = marks.join(several.where("low <> high").select("id"), "id", "left_semi")
    return rows.join(nodes, "fingerprint").select(F.col("id").alias("a"), F.col("node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_distance: int = 2, also: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hex digits), ``component_id`` and the columns ``also``.

    ``component_id`` is the smallest id that links of at most ``max_distance`` bits reach,
    the row's own included. Ids are whole numbers; rows that repeat an id count as one
    document. Texts without words, nulls included, have fingerprint 0 and are linked like
    any other. A row without an id gets the component of its fingerprint, null if no row
    of that fingerprint has an id. Other columns are not read.
    """
    marks = saved(fingerprints(docs, id_col, text_col, shingle, also))
    nodes = saved(marks.groupBy("fingerprint").agg(F.min("id").alias("node")))
    groups = components(links(nodes.where("node is not null"), max_distance).unionByName(_by_id(marks, nodes)))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marks.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", *also)
