"""Find benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words, and a document is
contaminated when it holds all words of a window in their order. A document
that holds a window holds each of the window's word shingles, so it is enough
to look each window up by one of them, the prefix of its shingles ordered by
rarity in the corpus. Places with that shingle are joined with the windows;
the position must leave room for the window; then all its words are compared.

A fixed-size bit table of the shingles sought goes to every task, so only
places that may match leave the scan. The table stays the same size however
large the benchmark is; the joins that follow are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.checkpoints import saved
from ridegauge.llm.words import ALPHANUMERIC, shingle_hashes, word_hashes

#: Words in a shingle; windows of fewer words are one shingle.
SHINGLE = 4
#: Bits in the table of sought shingles.
TABLE_BITS = 1 << 23


def _words(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(ALPHANUMERIC)


def benchmark_windows(items: DataFrame, window: int = 10) -> DataFrame:
    """``item_id``, ``window`` (its words, space-joined) and one row per shingle: ``key`` and its ``offset`` in the window."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"]):
                data = _words(text)
                words, hashes = data.split(), word_hashes(data)[2]
                size = min(window, len(words))
                if not size:
                    continue
                keys = shingle_hashes(hashes, min(SHINGLE, size)).view(np.int64)
                each = size - min(SHINGLE, size) + 1
                first = np.arange(len(words) - size + 1)
                joined = [b" ".join(words[at:at + size]).decode("utf-8", "surrogatepass") for at in first]
                offsets = np.tile(np.arange(each), len(first))
                yield pd.DataFrame({"item_id": item, "window": np.repeat(np.array(joined, object), each), "size": size,
                                    "key": keys[np.repeat(first, each) + offsets], "offset": offsets})

    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("string").alias("text"))
    return rows.mapInPandas(cut, "item_id string, window string, size int, key bigint, offset int")


def _bit_table(keys: DataFrame) -> Broadcast:
    """The keys as bits of a table of ``TABLE_BITS``; at most that many bits reach the driver."""
    slot = F.col("key").bitwiseAND(F.lit(TABLE_BITS - 1))
    words = (keys.groupBy(F.shiftright(slot, 6).cast("int").alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toPandas())
    table = np.zeros(TABLE_BITS // 64, np.uint64)
    table[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(table)


def _sought(words: np.ndarray, sizes: list[int], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and keys of the shingles that the bit table holds."""
    places, keys = [], []
    for size in sizes:
        found = shingle_hashes(words, size)
        slots = found & np.uint64(TABLE_BITS - 1)
        there = np.flatnonzero(table[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1))
        places.append(there)
        keys.append(found[there])
    return np.concatenate(places), np.concatenate(keys).view(np.int64)


def _corpus_counts(texts: DataFrame, keys: DataFrame, sizes: list[int]) -> DataFrame:
    """``key`` and ``n``, its number of places in all texts; other keys of the same bits may be among them."""
    table = _bit_table(keys)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_sought(word_hashes(_words(t))[2], sizes, table.value)[1] for t in batch["text"]]
            key, n = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]), return_counts=True)
            yield pd.DataFrame({"key": key, "n": n})

    return texts.select("text").mapInPandas(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def _places(texts: DataFrame, keys: DataFrame, sizes: list[int], window: int) -> DataFrame:
    """A row for each text with its word count, and one for each place of a sought shingle with the words around it."""
    table, id_type = _bit_table(keys), texts.schema["id"].dataType.simpleString()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row, id_, text in zip(batch["row"], batch["id"], batch["text"]):
                data = _words(text)
                starts, ends, words = word_hashes(data)
                rows.append((row, id_, len(words), None, 0, 0, None))
                for place, key in zip(*_sought(words, sizes, table.value)):
                    first, last = max(0, place - window + 1), min(len(words), place + window)
                    near = b" ".join(data[starts[first]:ends[last - 1]].split())
                    rows.append((row, id_, len(words), key, place, first, near.decode("utf-8", "surrogatepass")))
            # Through floats, which pandas takes for whole numbers beside nulls, keys would lose their last bits.
            columns = dict(zip(("row", "id", "n_words", "key", "place", "first", "near"), zip(*rows)))
            text = {"near"} | ({"id"} if id_type == "string" else set())
            yield pd.DataFrame({k: pd.array(v, "string" if k in text else "Int64") for k, v in columns.items()})

    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    return numbered.mapInPandas(find, f"row bigint, id {id_type}, n_words bigint, key bigint, place bigint, first bigint, near string")


def _covered(spans: str) -> str:
    """SQL for the number of words in a sorted array of (start, end) spans, overlaps counted once."""
    return f"""aggregate({spans}, named_struct('n', 0L, 'upto', 0L), (a, s) -> named_struct(
        'n', a.n + greatest(0L, s.end - greatest(s.start, a.upto)), 'upto', greatest(a.upto, s.end)), a -> a.n)"""


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` (words inside any benchmark window) and ``item_ids`` (sorted text) per document.

    Words are runs of letters A-Z in either case, digits and non-ASCII characters. An item
    of fewer than ``window`` words is one window; an item without words, or a null, is
    none. Each row has the findings of its own text, also if its ``doc_id`` is repeated or
    null; repeated items count once. Ids are whole numbers or text. Other columns are not read.
    """
    windows = saved(benchmark_windows(items, window))
    sizes = [r[0] for r in windows.select(F.least("size", F.lit(SHINGLE))).distinct().collect()]
    id_type = "string" if docs.schema["doc_id"].dataType.simpleString() == "string" else "bigint"
    texts = docs.select(F.col("doc_id").cast(id_type).alias("id"), F.col("text").cast("string").alias("text"))
    if not sizes:
        sizes = [SHINGLE]
    counts = _corpus_counts(texts, windows.select("key").distinct(), sizes)
    rarest = saved(windows.join(counts, "key", "left").groupBy("window", "size").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "offset")).alias("prefix"),
        F.collect_set("item_id").alias("items"))
        .select("window", "size", "items", "prefix.key", "prefix.offset"))
    places = _places(texts, rarest.select("key").distinct(), sizes, window)
    # A text's own row has no key; one of its row keeps such rows from meeting in one task.
    p, w = places.withColumn("key", F.coalesce("key", F.xxhash64("row"))).alias("p"), rarest.alias("w")
    start = F.expr("p.place - w.offset")
    fits = (start >= F.col("p.first")) & (start + F.col("w.size") <= F.col("p.n_words"))
    same = F.expr("array_join(slice(split(p.near, ' '), cast(p.place - w.offset - p.first + 1 as int), w.size), ' ')"
                  " = w.window")
    found = p.join(w, (F.col("p.key") == F.col("w.key")) & fits & same, "left").select(
        "row", "id", "n_words", "items", F.when(F.col("w.size").isNotNull(), F.struct(
            start.alias("start"), (start + F.col("w.size")).alias("end"))).alias("span"))
    return (found.groupBy("row", "id", "n_words").agg(F.array_sort(F.collect_set("span")).alias("spans"),
                                                      F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
            .select(F.col("id").alias("doc_id"), "n_words", F.expr(_covered("spans")).alias("n_hit"), "item_ids"))
