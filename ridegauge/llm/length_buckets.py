"""Group texts of similar length into batches with little padding.

Texts in a batch are padded to the length of their bucket. The bucket
boundaries that waste the fewest tokens are found by dynamic programming over
the number of texts of each length, which Spark counts over the whole corpus.
Batches are then filled inside each bucket up to a budget of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridegauge.llm.checkpoints import stored
from ridegauge.llm.token_counts import shared_vocabulary
from ridegauge.llm.token_cuts import cutter

#: Texts of a bucket that are put into batches together; only the last batch of each such share may have room left.
SHARE_ROWS = 10_000


def boundaries(counts: np.ndarray, buckets: int) -> list[int]:
    """The at most ``buckets`` lengths to pad to that waste the fewest tokens.

    ``counts[n]`` is the number of texts of length n. The largest length in use is always
    among the boundaries. Without texts there are none.
    """
    used = np.flatnonzero(counts)
    if not len(used):
        return []
    n = np.concatenate([[0], np.cumsum(counts[used], dtype=np.int64)]).astype(float)
    buckets = min(buckets, len(used))
    # padded[i, j]: tokens when the lengths i up to j are padded to the j-th.
    padded = np.where(np.tri(len(used), dtype=bool).T, (n[1:][None, :] - n[:-1][:, None]) * used[None, :], np.inf)
    cost, choices = padded[0], []
    for _ in range(buckets - 1):
        total = np.concatenate([[np.inf], cost[:-1]])[:, None] + padded
        first = total.argmin(axis=0)
        better = total.min(axis=0) < cost
        choices.append(np.where(better, first, -1))
        cost = np.where(better, total.min(axis=0), cost)
    ends, at = [int(used[-1])], len(used) - 1
    for choice in reversed(choices):
        if choice[at] > 0:
            at = int(choice[at]) - 1
            ends.append(int(used[at]))
    return ends[::-1]


def pieces(docs: DataFrame, tokenizer_file: str, max_length: int) -> DataFrame:
    """``doc_id``, ``piece`` (from 0), ``text`` and ``n_tokens``: texts cut so that none has more than ``max_length`` tokens.

    The pieces of a text add up to it, white space included. Empty texts and nulls are one empty piece.
    """
    vocabulary = shared_vocabulary(docs.sparkSession, tokenizer_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut_text = cutter(vocabulary.value).cut
        for batch in batches:
            found = [(row, piece, text, n) for row, whole in enumerate(batch["text"].to_pylist())
                     for piece, (text, n) in enumerate(cut_text(whole, max_length))]
            if found:
                row, piece, text, n = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(text, pa.string()), pa.array(n, pa.int32())],
                    ["doc_id", "piece", "text", "n_tokens"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = StructType([texts.schema["doc_id"]]).add("piece", "integer").add("text", "string").add("n_tokens", "integer")
    return texts.mapInArrow(cut, schema)


def _bucket(length: Column, ends: list[int]) -> Column:
    # Without rows there are no ends. Spark then works out later steps for the last value alone, and divides by it.
    return F.coalesce(*[F.when(length <= end, F.lit(end)) for end in ends], F.lit(1))


def batches(docs: DataFrame, tokenizer_file: str, buckets: int = 16, batch_tokens: int = 65_536,
            max_length: int = 2_048) -> DataFrame:
    """Every piece of every text with its bucket and batch.

    Tokens are those of the byte-level BPE vocabulary in ``tokenizer_file``, a JSON file that the
    driver can read. Returns ``batch`` (bucket, share and number, joined by dashes), ``slot`` (place in the batch, from 0), ``padded_to``, ``doc_id``,
    ``piece``, ``n_tokens`` and ``text``. A batch takes at most ``batch_tokens`` padded
    tokens, or one text if the bucket is longer than that. Rows that repeat a document are
    batched each. Empty texts take one token. An empty table gives no rows.
    """
    rows = stored(pieces(docs, tokenizer_file, max_length))
    length = F.greatest("n_tokens", F.lit(1))
    counts = np.zeros(max_length + 1, np.int64)
    for row in rows.groupBy(length.alias("length")).count().collect():
        counts[row["length"]] = row["count"]
    ends = boundaries(counts, buckets)
    totals = [int(counts[start + 1:end + 1].sum()) for start, end in zip([0, *ends], ends)]
    shares = F.coalesce(*[F.when(F.col("padded_to") == end, F.lit(-(-total // SHARE_ROWS))) for end, total in zip(ends, totals)], F.lit(1))
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_to")))
    order = Window.partitionBy("padded_to", "share").orderBy("doc_id", "piece")
    return (rows.withColumn("padded_to", _bucket(length, ends))
            .withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), shares))
            .withColumn("place", F.row_number().over(order) - 1)
            .select(F.concat_ws("-", "padded_to", "share", F.floor(F.col("place") / room)).alias("batch"),
                    (F.col("place") % room).cast("int").alias("slot"), "padded_to", "doc_id", "piece", "n_tokens", "text"))
