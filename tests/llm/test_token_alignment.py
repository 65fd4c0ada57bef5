"""Aligned tokens against a plain restatement that asks both tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import re
import sys
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest

sys.path.insert(0, os.path.dirname(__file__))
import rows

from ridegauge.llm import token_alignment, token_counts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = ["a  b\n\n\tc  ", "x<|endoftext|></s> <s>", "日本語🙂é́", "▁ ▁", "\x00 \x7f", " ", "'s've", "a" * 3000 + "=" * 700, "don't\r\nstop"]


def plain_tokens(text, first, second):
    """Both libraries' ids with the bytes of each token; none if they don't give the text back."""
    if not text:
        return [], []
    letters = token_counts.byte_letters()
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    as_bytes = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
    b = [(i, as_bytes(second.id_to_piece(i))) for i in second.encode(text)]
    whole = (" " + text).encode()
    return (a, b) if all(b"".join(t for _, t in side) == whole for side in (a, b)) else ([], [])


def spans(tokens):
    at, out = 0, []
    for i, token in tokens:
        out.append((i, at, at + len(token)))
        at += len(token)
    return out


def test_alignment_matches_the_libraries(spark, monkeypatch):
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    first = tokenizers.Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    # Few frequent pairs, so that most counts are joined by Spark.
    monkeypatch.setattr(token_alignment, "FREQUENT", 20)
    given = [(i, t) for i, t in rows.texts() if len(t or "") < 10_000] + list(enumerate(ODD, 5000)) + [(5000, ODD[0])]
    docs, counts = [], Counter()
    for i, text in given:
        a, b = map(spans, plain_tokens(text, first, second))
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        shared = sorted({x[2] for x in a} & {y[2] for y in b})
        groups, start = [], 0
        for end in shared:
            groups.append("|".join(",".join(str(t[0]) for t in side if start <= t[1] < end) for side in (a, b)))
            start = end
        counts.update(links)
        docs.append((i, a, b, groups, links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = Counter((i, len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                    hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "") for i, a, b, groups, links in docs)
    got = token_alignment.alignment(rows.documents(spark, given), *FILES).collect()
    assert Counter(map(tuple, got)) == want
    assert sum(r.n_a == 0 for r in got) < len(got) / 3


def test_blocks_of_a_batch_and_empty_tables(spark):
    docs = rows.documents(spark)
    whole = Counter((r.n_a, r.groups_sha256) for r in token_alignment.alignment(docs, *FILES).collect())
    size = lambda batch: pc.utf8_length(batch["text"])
    batch = lambda texts: pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    cut = token_alignment._blocks(iter([batch(["a" * 60, None, "b" * 60, "c" * 500, ""]), batch([])]), size, 100)
    assert [len(b) for b in cut] == [2, 1, 1, 1]
    with open(FILES[0], encoding="utf-8") as bpe, open(FILES[1], "rb") as pieces:
        tokenizers = token_alignment.Tokenizers.load(bpe.read(), pieces.read())
    found = Counter()
    for block in token_alignment._blocks(iter([batch([t for _, t in rows.texts()])]), size, 100):
        table = token_alignment.aligned(tokenizers, block["text"].to_pylist())
        found.update(zip(table["n_a"].to_pylist(), table["groups_sha256"].to_pylist()))
    assert found == whole
    assert token_alignment.alignment(docs.limit(0), *FILES).count() == 0
