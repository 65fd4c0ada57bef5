"""The text operators against plain restatements over made-up rows, odd ones included."""

from __future__ import annotations

import os
import re
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))
import rows

from ridegauge.llm import (components, decontamination, length_buckets, license_scan, quality_classifier, quality_rules,
                           simhash, token_counts, token_cuts)

WHITE = r"[^\x20\x09-\x0D]+"
ALNUM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain_fingerprint(text):
    words = re.findall(WHITE, lower(text))
    if not words:
        return 0
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks, distance):
    """Smallest id reachable from each id over links between near fingerprints and rows that share an id."""
    group = {i: i for i, _ in marks if i is not None}
    by_id = [(i, m) for i, m in marks if i is not None]
    changed = True
    while changed:
        changed = False
        for i, m in by_id:
            for j, n in by_id:
                if (m ^ n).bit_count() <= distance and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_fingerprints_and_groups_match_all_pairs(spark):
    given = [(i, t) for i, t in rows.texts() if len(t or "") < 10_000]
    marks = [(i, plain_fingerprint(t)) for i, t in given]
    expected = plain_groups(marks, 2)
    got = simhash.near_duplicates(rows.documents(spark, given)).collect()
    assert Counter((r[0], int(r.fingerprint, 16)) for r in got) == Counter(marks)
    for r in got:
        if r[0] is not None:
            assert r.component_id == expected[r[0]]


def test_rows_that_share_an_id_share_their_group(spark):
    a, b, c = ("".join(f"{word}{i} " for i in range(40)) for word in ("river", "stone", "light"))
    given = [(5, a), (5, b), (2, a), (9, b), (9, c), (7, c), (None, c), (8, None), (8, "x")]
    got = simhash.near_duplicates(rows.documents(spark, given)).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter({(5, 2): 2, (2, 2): 1, (9, 2): 2, (7, 2): 1, (None, 2): 1, (8, 8): 2})


def test_large_ids_stay_exact_beside_missing_ones(spark):
    given = [((1 << 62) + 1, "river"), ((1 << 62) + 3, "river stone light"), (None, "rain")]
    got = simhash.near_duplicates(rows.documents(spark, given), also=["label"]).collect()
    assert {(r.doc_id, r.component_id, r.label) for r in got} == {(i, i, "l") for i, _ in given}


def test_trie_join_finds_every_near_pair_even_in_crowded_subtrees(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    flips = [np.uint64(1) << np.uint64(b) for b in range(0, 64, 3)]
    values = sorted({int(c ^ a ^ b) for c in centres for a in flips[:12] for b in flips[8:]})
    nodes = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)], "node bigint, fingerprint bigint")
    expected = plain_groups(list(enumerate(values)), 2)
    for limit in (50_000, 8):
        found = {r.node: r.component for r in components.components(simhash.links(nodes, 2, limit)).collect()}
        assert {i: found.get(i, i) for i in expected} == expected


def test_components_of_chains_and_hubs(spark):
    pairs = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(7, 7), (8, 7), (None, 3)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert got == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(8, 60)}


def plain_statistics(text):
    text = text or ""
    words = re.findall(WHITE, text)
    lines = [x for x in text.split("\n") if re.search(WHITE, x)]
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i:i + 5])].append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_word_statistics(spark):
    docs = rows.documents(spark)
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (None, 1)], "doc_id bigint, quality int")
    model = quality_rules.gram_weights(docs, quality_rules.trusted_documents(labels), buckets=512)
    got = quality_rules.judged(docs, model)
    table = got.collect()
    assert Counter((r.doc_id, *r[1:7]) for r in table) == Counter((i, *plain_statistics(t)) for i, t in rows.texts())
    kept = quality_rules.kept(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in table)
    two = quality_rules.gram_weights(docs, quality_rules.trusted_documents(labels), buckets=512, gram_words=2)
    assert quality_rules.judged(docs, two).count() == len(table)


def test_all_good_labels_are_trusted(spark):
    labels = spark.range(30_000).selectExpr("id as doc_id", "int(id % 10 > 0) as quality")
    assert quality_rules.trusted_documents(labels.union(labels)).count() == 27_000


def test_gram_weights_without_trusted_documents_are_zero(spark):
    docs = rows.documents(spark)
    none = quality_rules.trusted_documents(spark.createDataFrame([], "doc_id bigint, quality int"))
    assert set(quality_rules.gram_weights(docs, none, buckets=64).weights) == {0.0}


@pytest.mark.parametrize("bits", [64, 1 << 23])
def test_trusted_texts_are_settled_where_they_are_read(spark, bits):
    ids = [*range(300), 4, 4, 5, None, None]
    docs = spark.createDataFrame([(i, f"{i} {k}") for k, i in enumerate(ids)] + [(6, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0 or i == 4)) for i in range(600)] + [(None, 1), (4, 1)], "doc_id bigint, quality int")
    every, late = quality_rules._with_trust(docs, quality_rules.trusted_documents(labels), bits)
    found = [r.text for r in every.where("trusted").union(late).collect()]
    assert Counter(found) == Counter([f"{i} {k}" for k, i in enumerate(ids) if i is not None and (i % 3 == 0 or i == 4)] + [None])
    # Small tables are nearly full, so that many texts must be joined; large ones leave none to join.
    assert every.count() == len(ids) + 1 and (late.count() > 0) == (bits == 64)


def test_classifier_separates_held_out_junk(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = quality_classifier.fit(docs, labels.where("doc_id % 3 <> 1"))
    held = docs.join(labels.where("doc_id % 3 = 1"), "doc_id").select("quality", quality_classifier.score(model, F.col("text")).alias("p"))
    right = held.where("(p >= 0.5) = (quality = 1)").count()
    assert right >= 0.97 * held.count()


def test_classifier_scores_odd_rows_and_single_labels(spark):
    docs = rows.documents(spark)
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)] + [(None, 1)], "doc_id bigint, quality int")
    for given in (labels, labels.where("quality = 1"), labels.limit(0)):
        scores = [r[0] for r in docs.select(quality_classifier.score(quality_classifier.fit(docs, given), F.col("text"))).collect()]
        assert len(scores) == len(rows.texts()) and all(0 <= s <= 1 for s in scores)


def plain_contamination(text, items, size=10):
    words, hit, found = re.findall(ALNUM, lower(text)), set(), set()
    for item, item_text in items:
        w = re.findall(ALNUM, lower(item_text))
        windows = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
        for window in windows:
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_contamination_matches_every_window(spark):
    given = [(i, t) for i, t in rows.texts() if len(t or "") < 10_000]
    long = [t for _, t in given if len(re.findall(ALNUM, lower(t))) > 30]
    given += [(5, long[0]), (5, long[1]), (None, long[1])]
    items = [(1, long[0]), (2, " ".join(long[1].split()[5:25])), (3, "cc BY"), (4, ""), (5, None), (6, "light cold 42"), (7, long[0]), (10, "one")]
    table = spark.createDataFrame(items, "item_id int, text string")
    got = decontamination.contamination(rows.documents(spark, given), table).collect()
    key = lambda i, n, hit, found: (i, n, hit, tuple(found))
    assert Counter(key(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got) == Counter(key(i, *plain_contamination(t, items)) for i, t in given)
    none = decontamination.contamination(rows.documents(spark, given), table.where("item_id = 4")).collect()
    assert len(none) == len(given) and not any(r.n_hit for r in none)


def test_license_phrases_and_quoted_templates(spark):
    # A made-up notice that changes a few words of a licence.
    edited = "x " * 20 + license_scan.TEMPLATES[0][0].replace("any person", "any one person") + " y" * 9
    phrase = "CC by, x cc-BY"
    given = rows.texts() + [(900, edited), (900, edited), (901, phrase), (901, phrase), (901, "all rights"), (901, "x x reserved"), (None, phrase)]
    expected = Counter()
    for i, text in given:
        words, places, labels = re.findall(ALNUM, lower(text)), [], set()
        for phrase, label in license_scan.PHRASES:
            p = phrase.split()
            at = [k for k in range(len(words)) if words[k:k + len(p)] == p]
            places += at
            labels |= {label} if at else set()
        expected[i, len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))] += 1
    got = license_scan.license_scan(rows.documents(spark, given)).collect()
    assert Counter(tuple(r[:6]) for r in got) == expected
    quoted = [r for r in got if r.doc_id == 900]
    assert len(quoted) == 2 and all(r.labels == "mit" and 0.6 <= r.score <= 1 for r in quoted)


def test_passages_from_the_middle_of_a_licence(spark):
    # Made-up texts around quoted, slightly edited licence passages, and near misses.
    warranty = next(t for t, label in license_scan.TEMPLATES if label == "apache-2.0" and t.startswith("Unless"))
    edited = warranty.replace("applicable law", "the law").replace("either express", "express")
    start = " ".join(warranty.split()[:9])
    given = [(1, f"once upon a time {edited} and so on"), (2, start), (3, f"{start} " * 5), (4, " ".join(reversed(warranty.split()))),
             (5, "this work is licensed under a creative commons attribution sharealike 4 0 international license")]
    got = {r.doc_id: r for r in license_scan.license_scan(rows.documents(spark, given)).collect()}
    assert got[1].labels == "apache-2.0" and got[1].base_labels == "" and 0.6 <= got[1].score < 1
    assert all(got[i].labels == "" and got[i].score == 0 for i in (2, 3, 4))
    assert "cc-by-sa" in got[5].labels.split(",")


def test_length_boundaries_are_optimal():
    from itertools import combinations
    rng = np.random.default_rng(1)
    for _ in range(20):
        counts = rng.integers(0, 4, 12) * (np.arange(12) > 0)
        used = np.flatnonzero(counts)
        waste = lambda ends: sum(int(c) * (min(e for e in ends if e >= n) - n) for n, c in enumerate(counts) if c)
        for k in range(1, 5):
            ends = length_buckets.boundaries(counts, k)
            if len(used):
                best = min(waste((*c, used[-1])) for c in combinations(used[:-1], min(k, len(used)) - 1))
                assert len(ends) <= k and waste(ends) == best
            else:
                assert ends == []


def test_batches_hold_all_text_within_the_budget(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    got = length_buckets.batches(rows.documents(spark), path, buckets=5, batch_tokens=200, max_length=50).collect()
    texts = defaultdict(list)
    for r in got:
        texts[r.doc_id].append((r.piece, r.text))
        assert r.n_tokens == len(library.encode(r.text, add_special_tokens=False).ids) <= r.padded_to <= 50
    for i, text in rows.texts():
        if i not in (None, 3):
            assert "".join(t for _, t in sorted(texts[i])) == (text or "")
    sizes = Counter((r.batch, r.padded_to) for r in got)
    assert all(n * padded <= 200 or n == 1 for (_, padded), n in sizes.items())
    assert len({(r.batch, r.slot) for r in got}) == len(got)


def test_cut_texts_have_exact_counts_and_add_up():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        cutter = token_cuts.Cutter(f.read())
    odd = ["qzx" * 900, "a\n\n\nb  \n c\t\td " * 40, "=" * 700 + "'s" * 50, "日本語のテキスト🙂" * 60, "x <|endoftext|>y" * 30, " " * 900 + "b", "", None,
           "é \xa0 ü\u3000 ß " * 90, "один два\n три " * 60, "🙂" * 90 + " " + "🙂" * 90]
    for text in odd + [t for _, t in rows.texts() if len(t or "") < 10_000]:
        for most in (4, 7, 50):
            cut = list(cutter.cut(text, most))
            assert "".join(t for t, _ in cut) == (text or "")
            assert all(n == len(library.encode(t, add_special_tokens=False).ids) <= most for t, n in cut)


def test_token_counts_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    extra = ["a<|endoftext|> b  <|endoftext|>", "I'm you'll 'S x \x1c y", "a" * 3000, "=" * 500 + "  " * 300, "½ ² Ⅷ ٣4 _x_ é́ 日本語のテキスト"]
    given = rows.texts() + [(1000 + i, t) for i, t in enumerate(extra)]
    expected = Counter((i, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in given)
    docs = rows.documents(spark, given)
    got = docs.select("doc_id", token_counts.token_count(spark, path, F.col("text")).alias("n")).collect()
    assert Counter(map(tuple, got)) == expected
    with open(path, encoding="utf-8") as f:
        transducer = token_counts.Transducer(f.read())
    assert all(transducer.count(t, 7) == transducer.count(t) for _, t in given)


def test_empty_tables(spark):
    docs = rows.documents(spark, [])
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    items = spark.createDataFrame([], "item_id int, text string")
    model = quality_rules.gram_weights(docs, quality_rules.trusted_documents(labels), buckets=64)
    for result in (simhash.near_duplicates(docs), quality_rules.judged(docs, model), length_buckets.batches(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
                   license_scan.license_scan(docs), decontamination.contamination(docs, items)):
        assert result.count() == 0
