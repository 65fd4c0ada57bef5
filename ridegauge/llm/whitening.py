"""Whiten embeddings along their leading principal components, found by spectrum slicing.

The factorisation of a shifted covariance as L D Lᵀ has as many positive pivots
as the covariance has eigenvalues above the shift. The covariance is brought to
tridiagonal form once, so that a count takes one pass over its diagonal. Bisection on this count
isolates each leading eigenvalue, Rayleigh quotient iteration then converges to
it within a few steps, and two more counts certify that it has the right
number. Nothing but one small matrix reaches the driver.

Vectors are put on a grid of whole numbers first, so that means and deviations
are exact and repeated vectors can be told. Each distinct vector counts once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.checkpoints import stored
from ridegauge.llm.vectors import matrix, usable

#: Steps of the grid in one unit.
GRID = 256


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of the symmetric matrix ``a``."""
    a, beside = a.copy(), np.zeros(max(0, len(a) - 1))
    for k in range(len(a) - 1):
        x = a[k + 1:, k]
        beside[k] = -np.copysign(np.linalg.norm(x), x[0])
        mirror = x.copy()
        mirror[0] -= beside[k]
        size = np.linalg.norm(mirror)
        if size:
            mirror /= size
            rest = a[k + 1:, k + 1:]
            w = rest @ mirror
            w -= (mirror @ w) * mirror
            rest -= 2 * (np.outer(mirror, w) + np.outer(w, mirror))
    return a.diagonal().copy(), beside


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix are above ``shift``: the positive pivots D of its L D Lᵀ factorisation."""
    tiny, pivot, positive = np.finfo(float).tiny, np.inf, 0
    for entry, square in zip((diagonal - shift).tolist(), [0.0, *(beside * beside).tolist()]):
        pivot = entry - square / pivot or -tiny
        positive += pivot > 0
    return positive


def _refined(a: np.ndarray, low: float, high: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the middle of an interval, at right angles to the vectors in ``found``."""
    at, identity = (low + high) / 2, np.eye(len(a))
    v = np.random.default_rng(len(found)).normal(size=len(a))
    for step in range(60):
        try:
            v = np.linalg.solve(a - at * identity, v)
        except np.linalg.LinAlgError:
            v = np.linalg.solve(a - (at + 4 * np.finfo(float).eps * scale) * identity, v)
        for _ in range(2):
            v = v - found.T @ (found @ v)
            v = v / np.linalg.norm(v)
        value = float(v @ a @ v)
        if np.abs(a @ v - value * v).max() <= 8 * np.finfo(float).eps * scale:
            break
        # The first steps stay at the middle, so that the vector turns to the interval's own eigenvalue.
        at = value if step >= 2 and low <= value <= high else (low + high) / 2
    return value, v


def leading_components(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as rows.

    Eigenvalues that rounding can't tell from 0 have no component. Equal eigenvalues have
    vectors at right angles in their common space.
    """
    scale = float(np.abs(a).sum(axis=1).max()) if len(a) else 0.0
    form = tridiagonal(a)
    least = len(a) * np.finfo(float).eps * scale
    values, vectors = np.zeros(0), np.zeros((0, len(a)))
    for number in range(1, min(most, count_above(*form, least)) + 1 if scale else 1):
        low, high = least, scale * (1 + 1e-12) + least
        halve = lambda middle: (middle, high) if count_above(*form, middle) >= number else (low, middle)
        # Until no other eigenvalue is in the interval, or those that are can't be told apart.
        while high - low > least and not count_above(*form, low) == number == count_above(*form, high) + 1:
            low, high = halve((low + high) / 2)
        while True:
            value, vector = _refined(a, low, high, vectors, scale)
            certain = count_above(*form, value - 4 * least) >= number > count_above(*form, value + 4 * least)
            if certain or high - low <= least:
                break
            low, high = halve((low + high) / 2)
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


def _summed(rows: DataFrame, length: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``part`` of the vectors ``x``, added up within each task and then by Spark; its size must not depend on the rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(matrix(batch["x"], length))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    sums = rows.select("x").mapInArrow(add, f"at bigint, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("at").collect()])


def whitened(rows: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component: its place along the component in units of standard deviation.

    Returns the id, ``component`` (from 1, by falling variance), ``n`` (distinct vectors on
    the grid), ``deviation`` (sum over dimensions of the squares of n times the entry less the
    dimension's sum, exact, decimal), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the covariance of the whitened vectors is from
    the identity). Vectors that are null or empty, hold null or non-finite entries, or have an
    unusual length are left out. Repeated rows have their own results. There are fewer
    components when the vectors span fewer dimensions, and none, so no rows, for equal vectors.
    Other columns are not read.
    """
    good, length = usable(rows.select(id_col, vector_col), vector_col)
    placed = good.select(id_col, F.transform(vector_col, lambda c: F.floor(c.cast("double") * GRID)).alias("x"))
    fit = stored(placed.select("x").distinct())
    sums = _summed(fit, length, lambda x: np.append(x.sum(axis=0), len(x)), "bigint") if length else np.zeros(1, np.int64)
    sums = [int(s) for s in sums] or [0]
    n, mean = sums.pop(), None
    values, vectors, error, trace = np.zeros(0), np.zeros((0, length)), 0.0, 1.0
    if n:
        mean = np.array(sums) / n
        spread = _summed(fit, length, lambda x: ((x - mean).T @ (x - mean)).ravel(), "double").reshape(length, length) / n
        spread, trace = (spread + spread.T) / 2, float(np.trace(spread))
        values, vectors = leading_components(spread, components)
        turned = vectors / np.sqrt(values)[:, None]
        error = float(np.abs(turned @ spread @ turned.T - np.eye(len(values))).max(initial=0.0))
    scaled, found = vectors / np.sqrt(values)[:, None], len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not (batch.num_rows and found):
                continue
            x = matrix(batch["x"], length)
            places = (x - mean) @ scaled.T
            each = lambda column: pa.array(np.repeat(column, found))
            squares, products = (x * x).sum(axis=1), x @ np.array(sums)
            yield pa.RecordBatch.from_arrays(
                [batch[id_col].take(pa.array(np.repeat(np.arange(len(x)), found))), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                 each(squares), each(products), pa.array(places.ravel()), pa.array(np.tile(values / trace, len(x)))],
                [id_col, "component", "squares", "products", "whitened", "explained"])

    kind = placed.schema[id_col].dataType.simpleString()
    out = placed.mapInArrow(project, f"`{id_col}` {kind}, component int, squares bigint, products bigint, whitened double, explained double")
    # n^2 x·x - 2n x·S + S·S, in decimals, as it outgrows 64 bits on large tables.
    exact = lambda number: F.lit(str(number)).cast("decimal(38,0)")
    deviation = F.col("squares") * exact(n * n) - F.col("products") * exact(2 * n) + exact(sum(s * s for s in sums))
    return out.select(id_col, "component", F.lit(n).cast("bigint").alias("n"), deviation.cast("decimal(38,0)").alias("deviation"),
                      "whitened", "explained", F.lit(error).alias("identity_error"))
