"""Align the tokens that two tokenizers give for the same texts, and count which ids meet.

Both tokenizers cut a text's bytes into tokens. Places where tokens of both end
cut it into groups, and two tokens are linked when their bytes overlap. Between
two neighbouring token ends lies exactly one link, so a full join of both sides
on the place of their ends, with gaps filled from the next token, lists all links.

The work is done on Arrow tables: token lists are flattened with their parents,
cumulative sums of token sizes give the ends, and an Acero hash join matches
them. The same task counts its id pairs with ``Table.group_by``, and Spark adds the
counts up. Counts of the most frequent pairs, a bounded number, are sent to all
tasks; links of other pairs are joined with their counts by Spark.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.checkpoints import stored
from ridegauge.llm.token_cuts import PIECES, ranks

#: Characters aligned at a time; a longer text is aligned by itself.
CHARACTERS = 1 << 18
#: Links whose pairs are counted or looked up at a time.
LINKS = 1 << 18
#: Id pairs whose counts every task gets, at most.
FREQUENT = 1 << 19
#: Links in one stored row, at most, so that rows read together stay small.
ROW_LINKS = 128
#: Distinct id pairs that a task counts before it passes them on.
PAIRS = 1 << 18


@dataclass(frozen=True)
class Tokenizers:
    """Both tokenizers, and the bytes of each of their tokens."""

    first: tiktoken.Encoding
    second: sentencepiece.SentencePieceProcessor
    first_bytes: pa.Array
    second_bytes: pa.Array
    #: Tokens as decimal text after each separator that can stand before them in a digest.
    labels: pa.Array

    @staticmethod
    def load(byte_bpe: str, piece_model: bytes) -> Tokenizers:
        """From a byte-level BPE vocabulary in JSON form, whose ids follow its merges, and a SentencePiece model."""
        ids = ranks(json.loads(byte_bpe))
        second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        as_bytes = lambda piece: bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", piece) else piece.replace("▁", " ").encode()
        first_bytes = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            first_bytes[i] = token
        second_bytes = [as_bytes(second.id_to_piece(i)) for i in range(second.get_piece_size())]
        labels = [f"{mark}{i}" for marks, size in ((";,", len(first_bytes)), ("|,", len(second_bytes))) for mark in marks for i in range(size)]
        return Tokenizers(tiktoken.Encoding("given", pat_str=PIECES, mergeable_ranks=ids, special_tokens={}), second,
                          pa.array(first_bytes, pa.large_binary()), pa.array(second_bytes, pa.large_binary()), pa.array(labels, pa.large_string()))

    def encode(self, texts: list[str]) -> list[tuple[pa.Array, pa.Array]]:
        """For both tokenizers the ids of all texts in one array and, beside it, the text of each."""
        lists = [self.first.encode_to_numpy(" " + t, disallowed_special=()) for t in texts], [self.second.encode_as_numpy(t) for t in texts]
        arrays = [pa.LargeListArray.from_arrays(np.r_[0, np.cumsum([len(x) for x in each], dtype=np.int64)],
                                                pa.array(np.concatenate([np.zeros(0, np.int32), *each]).astype(np.int32))) for each in lists]
        return [(pc.list_flatten(x), pc.list_parent_indices(x)) for x in arrays]


def _whole(tokenizers: Tokenizers, texts: list[str]) -> tuple[np.ndarray, list[tuple[pa.Array, pa.Array]]]:
    """Which texts both tokenizers give back byte for byte, and the tokens of these."""
    given = [(" " + t).encode("utf-8", "surrogatepass") for t in texts]
    good, encoded = np.ones(len(texts), bool), tokenizers.encode(texts)
    for tokens, (ids, parents) in zip((tokenizers.first_bytes, tokenizers.second_bytes), encoded):
        taken = tokens.take(ids)
        joined = memoryview(taken.buffers()[2] or b"").cast("B")
        ends = np.cumsum(np.bincount(parents.to_numpy(), pc.binary_length(taken).to_numpy(), len(texts)).astype(np.int64))
        good &= [joined[start:end] == text for start, end, text in zip(np.r_[0, ends], ends, given)]
    if good.all():
        return np.arange(len(texts)), encoded
    place = np.cumsum(good) - 1
    kept = [(ids.filter(pa.array(good[parents.to_numpy()])), parents.to_numpy()) for ids, parents in encoded]
    return np.flatnonzero(good), [(ids, pa.array(place[parents[good[parents]]])) for ids, parents in kept]


def aligned(tokenizers: Tokenizers, texts: list[str | None]) -> pa.Table:
    """One row per text: ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` and the links as lists ``a`` and ``b`` of their ids."""
    named = [i for i, t in enumerate(texts) if t]
    good, ((a, of_a), (b, of_b)) = _whole(tokenizers, [texts[i] for i in named])
    ends = [pc.cumulative_sum(pc.cast(pc.binary_length(tokens.take(ids)), pa.int64())) for tokens, ids in ((tokenizers.first_bytes, a), (tokenizers.second_bytes, b))]
    # Texts follow each other without a gap, so a place in all of them names a document and an end in it.
    sides = [pa.table({"end": end, name: np.arange(len(end))}) for end, name in zip(ends, ("a", "b"))]
    met = sides[0].join(sides[1], "end", join_type="full outer", use_threads=False).sort_by("end")
    shared = met.filter(pc.and_(pc.is_valid(met["a"]), pc.is_valid(met["b"])))
    last_a, last_b = (shared[c].to_numpy() for c in ("a", "b"))
    links = [pc.fill_null_backward(met[c].combine_chunks()) for c in ("a", "b")]
    count = lambda parents: np.bincount(parents, minlength=len(good))
    of_a = of_a.to_numpy()
    n_links, n_groups = count(of_a[links[0].to_numpy()]), count(of_a[last_a])

    # Each token goes after those of its side before it and the other side's in earlier groups; side a comes first in a group.
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    at_a = np.arange(len(a)) + np.repeat(last_b + 1 - size_b, size_a)
    at_b = np.arange(len(b)) + np.repeat(last_a + 1, size_b)
    first_a, first_b = (np.isin(np.arange(len(side)), last + 1 - size, assume_unique=True) for side, last, size in ((a, last_a, size_a), (b, last_b, size_b)))
    label = np.empty(len(a) + len(b), np.int64)
    label[at_a] = a.to_numpy() + np.where(first_a, 0, len(tokenizers.first_bytes))
    label[at_b] = b.to_numpy() + np.where(first_b, 0, len(tokenizers.second_bytes)) + 2 * len(tokenizers.first_bytes)
    written = tokenizers.labels.take(pa.array(label))
    text = memoryview(written.buffers()[2] or b"").cast("B")
    n_a, n_b = count(of_a), count(of_b.to_numpy())
    upto = np.r_[0, np.cumsum(pc.binary_length(written).to_numpy())][np.r_[0, np.cumsum(n_a + n_b)]]
    # A document's first group has no separator before it.
    digests = [hashlib.sha256(text[start + 1:end]).hexdigest() for start, end in zip(upto, upto[1:])]

    rows = np.array([named[i] for i in good], int)
    full = lambda found: np.bincount(rows, found, len(texts)).astype(np.int64)
    shas = np.full(len(texts), "", object)
    shas[rows] = digests
    offsets = pa.array(np.r_[0, np.cumsum(full(n_links))], pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, ids.take(side)) for ids, side in zip((a, b), links)]
    return pa.table({"n_a": full(n_a), "n_b": full(n_b), "n_groups": full(n_groups), "groups_sha256": pa.array(shas, pa.string()),
                     "a": lists[0], "b": lists[1]})


def _blocks(batches: Iterator[pa.RecordBatch], sizes: Callable[[pa.RecordBatch], pa.Array], most: int) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in blocks whose ``sizes`` add up to about ``most``, or one row that is larger."""
    for batch in batches:
        upto = np.cumsum(pc.fill_null(sizes(batch), 0).to_numpy(), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = upto[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(upto, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end


_loaded: dict[int, Tokenizers] = {}


def _tokenizers(files: tuple[str, bytes]) -> Tokenizers:
    """The tokenizers that this process keeps until others are asked for."""
    key = hash(files)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Tokenizers.load(*files)
    return _loaded[key]


def _grouped(pairs: pa.Table) -> pa.Table:
    """``count`` added up for each ``a`` and ``b``."""
    found = pairs.group_by(["a", "b"], use_threads=False).aggregate([("count", "sum")])
    return found.select(["a", "b", "count_sum"]).rename_columns(["a", "b", "count"])


def _in_rows(columns: dict[str, np.ndarray], starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Ranges of flat columns as lists of at most ``ROW_LINKS`` values, at least one for each range, and the range of each."""
    number = np.maximum(1, -(-(ends - starts) // ROW_LINKS))
    of = np.repeat(np.arange(len(starts)), number)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number)
    offsets = pa.array(np.r_[starts[of] + nth * ROW_LINKS, ends[-1:]] if len(of) else [0], pa.int32())
    return of, {name: pa.ListArray.from_arrays(offsets, pa.array(values)) for name, values in columns.items()}


def _frequent(counts: DataFrame) -> DataFrame:
    """The pairs from the least count on that leaves at most ``FREQUENT`` of them."""
    step = F.floor(F.log2("count") * 8).cast("int")
    least, total = None, 0
    for row in sorted(counts.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min("count").alias("least")).collect(), reverse=True):
        total += row["n"]
        if total > FREQUENT:
            break
        least = row["least"]
    return counts.where(F.col("count") >= least) if least else counts.limit(0)


def alignment(docs: DataFrame, byte_bpe_file: str, piece_model_file: str) -> DataFrame:
    """How the tokens of a byte-level BPE vocabulary (a) and a SentencePiece model (b) align in every text.

    Returns, per row of ``docs``, doc_id, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``groups_sha256`` (of the groups as ``a1,a2|b1;a3|b2``), and two figures from the whole
    corpus: ``count_sum``, the sum over the row's links of how often their id pair is linked,
    and ``n_best``, how many of them have the pair that their b id is linked in most, ties
    included. Both tokenizers read a space before the text. Texts that are null, empty, or that
    a tokenizer doesn't give back byte for byte have no tokens, zeros and an empty digest.
    Repeated rows have their own results, and their links count each time. Both files must be
    readable by the driver. Other columns are not read.
    """
    spark = docs.sparkSession
    with open(byte_bpe_file, encoding="utf-8") as bpe, open(piece_model_file, "rb") as pieces:
        files = spark.sparkContext.broadcast((bpe.read(), pieces.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, counted = _tokenizers(files.value), None
        schema = pa.schema([*((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string()),
                            *((c, pa.list_(pa.int32())) for c in ("a", "b")), ("count", pa.list_(pa.int64())), ("row", pa.int64()), ("doc_id", pa.int64())])

        def stored_rows(columns: dict[str, pa.Array], size: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(size, f.type)) for f in schema], schema=schema)

        def counts(pairs: pa.Table) -> pa.RecordBatch:
            flat = {c: pairs[c].to_numpy() for c in ("a", "b", "count")}
            of, lists = _in_rows(flat, np.zeros(1, int), np.array([len(pairs)]))
            return stored_rows(lists, len(of))

        for block in _blocks(batches, lambda batch: pc.utf8_length(batch["text"]), CHARACTERS):
            found = aligned(tokenizers, block["text"].to_pylist())
            flat = {c: found[c].combine_chunks().flatten().to_numpy() for c in ("a", "b")}
            sizes = pc.list_value_length(found["a"]).to_numpy()
            of, lists = _in_rows(flat, np.cumsum(sizes) - sizes, np.cumsum(sizes))
            # A document's figures stand in its first row only.
            first = pa.array(np.where(np.r_[True, of[1:] != of[:-1]], of, -1), mask=np.r_[False, of[1:] == of[:-1]])
            told = {c: found[c].combine_chunks().take(first) for c in ("n_a", "n_b", "n_groups", "groups_sha256")}
            yield stored_rows(lists | told | {"n_links": pa.array(sizes.astype(np.int64)).take(first), "row": block["row"].take(pa.array(of)),
                                              "doc_id": block["doc_id"].take(pa.array(of))}, len(of))
            pairs = _grouped(pa.table(flat | {"count": np.ones(len(flat["a"]), np.int64)}))
            counted = pairs if counted is None else _grouped(pa.concat_tables([counted, pairs]))
            if len(counted) >= PAIRS:
                yield counts(counted)
                counted = None
        if counted is not None:
            yield counts(counted)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = stored(rows.mapInArrow(align, "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
                                          "a array<int>, b array<int>, count array<bigint>, row bigint, doc_id bigint"))
    links = found.where("row is not null")
    counts = found.where("row is null").select(F.inline(F.arrays_zip("a", "b", "count"))).groupBy("a", "b").agg(F.sum("count").alias("count"))
    counts = stored(counts)
    best = np.zeros(1 << 16, np.int64)
    for b, most in counts.groupBy("b").agg(F.max("count")).collect():
        best = np.pad(best, (0, max(0, b + 1 - len(best))))
        best[b] = most
    common = _frequent(counts).toArrow()
    key = common["a"].to_numpy().astype(np.int64) << 32 | common["b"].to_numpy()
    order = np.argsort(key)
    known = spark.sparkContext.broadcast((key[order], common["count"].to_numpy()[order], best))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, number, most = known.value
        for batch in _blocks(batches, lambda batch: pc.list_value_length(batch["a"]), LINKS):
            a, b = (pc.list_flatten(batch[c]).to_numpy(zero_copy_only=False) for c in ("a", "b"))
            row = pc.list_parent_indices(batch["a"]).to_numpy()
            pair = a.astype(np.int64) << 32 | b
            at = np.minimum(np.searchsorted(keys, pair), max(0, len(keys) - 1))
            there = keys[at] == pair if len(keys) else np.zeros(len(pair), bool)
            n = number[at[there]] if len(keys) else np.zeros(0, np.int64)
            # Whole numbers in floats are exact up to 2^53, so sums are split in two.
            total = lambda values: np.bincount(row[there], values, batch.num_rows).astype(np.int64)
            sums = (total(n >> 26) << 26) + total(n & ((1 << 26) - 1))
            rare, rows_ = np.flatnonzero(~there), batch["row"].to_numpy()
            yield pa.RecordBatch.from_pydict({
                "row": np.r_[rows_, rows_[row[rare]]], "a": pa.array(np.r_[np.full(len(rows_), -1), a[rare]], pa.int32()),
                "b": pa.array(np.r_[np.full(len(rows_), -1), b[rare]], pa.int32()),
                "best": np.r_[total(n == most[b[there]]), most[b[rare]]], "total": np.r_[sums, np.zeros(len(rare), np.int64)]})

    found = links.select("row", "a", "b").mapInArrow(add_up, "row bigint, a int, b int, best bigint, total bigint")
    whole = found.where("a < 0").select("row", F.col("best").alias("n_best"), F.col("total").alias("count_sum"))
    rare = found.where("a >= 0").join(counts, ["a", "b"]).select(
        "row", (F.col("count") == F.col("best")).cast("bigint").alias("n_best"), F.col("count").alias("count_sum"))
    sums = whole.unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    told = links.where("n_a is not null").select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    return told.join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
