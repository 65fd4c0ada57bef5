"""Whitening and nearest neighbours against plain restatements, odd vectors included."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegauge.llm import neighbours, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, x string, id string, v int, count int"


def table(spark, rows):
    """The rows as a table that also has columns named like an operator's own."""
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], 1, "x", "i", 2, 3) for i, v in rows], SCHEMA)


def vectors(seed=1, n=300, dims=12):
    """Vectors in clusters, with copies, near copies, and rows that must be left out."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n, dims)) * np.linspace(1, 2, dims) + 3 * rng.integers(0, 3, (n, 1))
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(points)]
    rows += [(1000 + i, rows[7][1]) for i in range(40)] + [(2000 + i, [2 * c for c in rows[9][1]]) for i in range(3)]
    odd = [None, [], [None] * dims, [math.nan] + [1.0] * (dims - 1), [math.inf] * dims, [1.0] * (dims + 1)]
    return rows + [(3000 + i, v) for i, v in enumerate(odd)] + [rows[0]]


def good(rows, dims=12):
    return [(i, v) for i, v in rows if v and len(v) == dims and all(c is not None and math.isfinite(c) for c in v)]


@pytest.mark.parametrize("kind", ["distinct", "equal", "close", "flat", "diagonal", "one"])
def test_leading_components_match_a_full_decomposition(kind):
    rng = np.random.default_rng(3)
    values = {"distinct": np.linspace(1, 30, 30), "equal": np.r_[np.full(5, 2.0), np.ones(7)], "close": np.r_[1 + 1e-9 * np.arange(6), np.full(9, 0.1)],
              "flat": np.r_[5.0, 3.0, np.zeros(10)], "diagonal": np.array([1.0, 4.0, 2.0]), "one": np.array([7.0])}[kind]
    turn = np.eye(len(values)) if kind == "diagonal" else np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
    a = turn @ np.diag(values) @ turn.T
    a = (a + a.T) / 2
    found, parts = whitening.leading_components(a, 4)
    want = np.sort(values)[::-1][:4]
    want = want[want > 0]
    assert np.allclose(found, want, rtol=1e-12, atol=1e-12) and np.allclose(parts @ parts.T, np.eye(len(want)), atol=1e-12)
    assert np.abs(a @ parts.T - parts.T * found).max() < 1e-12 * values.max()
    form = whitening.tridiagonal(a)
    assert [whitening.count_above(*form, s) for s in (-1.0, 0.55, 3.3)] == [int((values > s).sum()) for s in (-1.0, 0.55, 3.3)]


def test_whitening_matches_a_full_decomposition(spark):
    rows = vectors()
    kept = good(rows)
    x = np.floor(256 * np.array([v for _, v in kept], np.float32).astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, turn = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    got = whitening.whitened(table(spark, rows)).collect()
    want = Counter((i, k, n, sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums))) for (i, _), row in zip(kept, x) for k in range(1, 5))
    assert Counter((r.vec_id, r.component, r.n, int(r.deviation)) for r in got) == want
    places = {i: np.abs((row - sums / n) @ turn[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])) for (i, _), row in zip(kept, x)}
    for r in got:
        assert abs(r.whitened) == pytest.approx(places[r.vec_id][r.component - 1], abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_whitening_of_few_or_no_vectors(spark):
    assert whitening.whitened(table(spark, [])).count() == whitening.whitened(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)])).count() == 0
    line = whitening.whitened(table(spark, [(1, [0.0, 0.0]), (2, [1.0, 1.0]), (None, [2.0, 2.0])])).collect()
    assert [r.component for r in line] == [1, 1, 1] and all(r.explained == pytest.approx(1) for r in line)


def plain_neighbours(rows, k=5):
    cosine = lambda a, b: float(np.dot(a, b) / math.sqrt(np.dot(a, a) * np.dot(b, b)))
    kept = {(i, tuple(v)) for i, v in good(rows) if any(v)}
    near = {}
    for i, v in kept:
        if i % 10 == 0:
            scores = sorted((-round(cosine(v, w), 12), j) for j, w in kept if j != i)
            near[i] = [(j, -s) for s, j in scores[:k]]
    return near


@pytest.mark.parametrize("leaf", [8, 256])
def test_neighbours_match_all_pairs(spark, monkeypatch, leaf):
    monkeypatch.setattr(neighbours, "SHARDS", 3)
    rows = vectors() + [(5000, [0.0] * 12), (4000, [5.0] * 12)]
    want = plain_neighbours(rows)
    got = neighbours.nearest(table(spark, rows), F.col("vec_id") % 10 == 0).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(want)
    for i, near in want.items():
        assert [s for _, s in found[i]] == pytest.approx([s for _, s in near], abs=1e-12)
        # Multiples of one vector differ by rounding only, so their order isn't fixed.
        assert {j for j, _ in found[i]} == {j for j, _ in near} or any(2000 <= j < 2003 or j == 9 for j, _ in near)


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_trees_find_all_neighbours_and_skip_far_sides(monkeypatch, spread):
    monkeypatch.setattr(neighbours, "LEAF", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 8))
    points = neighbours._units(centres[rng.integers(0, 40, 3000)] + spread * rng.normal(size=(3000, 8)))
    tree, names = neighbours.VantagePointTree(points), np.arange(3000)
    assert sorted(tree.order) == list(range(3000))
    queries, own = points[:200], names[:200]
    cosines = queries @ points.T
    cosines[own, own] = -2
    want = np.argsort(-cosines, axis=1)[:, :5]
    exact = tree.search(queries, own, names, 5, 1.0)
    assert (np.sort(exact[:, :5]) == np.sort(want)).all()
    quick = tree.search(queries, own, names, 5, 2.0)
    recall = np.mean([len(set(a[:5]) & set(b)) / 5 for a, b in zip(quick, want)])
    assert recall > 0.5 and (spread > 1 or recall > 0.9)


def test_neighbours_of_few_vectors(spark):
    few = table(spark, [(0, [1.0, 0.0]), (10, [1.0, 1.0]), (3, [0.0, 1.0]), (None, [1.0, 0.0])])
    got = neighbours.nearest(few, F.col("vec_id") % 10 == 0).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in got} == {(0, 1, 10), (0, 2, 3), (10, 1, 0), (10, 2, 3)}
    assert neighbours.nearest(few.limit(0), F.col("vec_id") == 0).count() == neighbours.nearest(few.where("vec_id = 3"), F.col("vec_id") == 3).count() == 0
