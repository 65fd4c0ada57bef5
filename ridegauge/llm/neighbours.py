"""Nearest neighbours by cosine from vantage-point trees, one per shard.

A tree node picks one of its points and splits the others by their distance to
it. By the triangle inequality a search passes over a side that can't hold a
point as near as those found so far. With a ``factor`` above 1 it passes over
sides that are nearly too far as well, which is faster and may miss neighbours;
factor 1 finds all of them.

Each shard is searched in a task of its own, for blocks of queries, and the best
of all shards are merged. Of equal vectors only as many as could be wanted go
into the trees, so a large group of copies doesn't fill a shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.llm.checkpoints import saved
from ridegauge.llm.vectors import matrix, usable

#: Points of a tree node that are compared one by one.
LEAF = 256
#: Vectors in a shard, and queries searched in it together, at most; small tables have ``SHARDS`` shards.
SHARD_ROWS, QUERY_ROWS, SHARDS = 200_000, 100_000, 32
#: More neighbours than wanted are kept until scores are worked out exactly.
SPARE = 8
#: Distances come from rounded cosines, so bounds give way by this much.
ROUNDING = 1e-7


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, without overflow on the way."""
    v = vectors.astype(float)
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def _distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2 - 2 * cosines))


class VantagePointTree:
    """Unit vectors, ordered so that every node holds a range of them."""

    def __init__(self, points: np.ndarray) -> None:
        self.order = np.arange(len(points))
        #: (start, end, vantage point, split, and for both sides the nearest and farthest distance); leaves have no vantage point.
        self.nodes: list[tuple] = []
        waiting = [(0, len(points))]
        while waiting:
            start, end = waiting.pop()
            if end - start <= LEAF:
                self.nodes.append((start, end, None, 0, ()))
                continue
            held = self.order[start:end]
            vantage = points[held[0]]
            away = _distance(points[held] @ vantage)
            half = len(held) // 2
            parts = np.argpartition(away, half)
            self.order[start:end] = held[parts]
            near, far = away[parts[:half]], away[parts[half:]]
            self.nodes.append((start, end, vantage, start + half, (near.min(), near.max(), far.min(), far.max())))
            waiting += [(start + half, end), (start, start + half)]
        self.points = points[self.order]
        self.at = {(start, end): i for i, (start, end, *_) in enumerate(self.nodes)}

    def search(self, queries: np.ndarray, excluded: np.ndarray, names: np.ndarray, k: int, factor: float) -> np.ndarray:
        """For each query the indexes of its nearest points, ``k`` and some to spare, -1 where there are fewer.

        Points whose ``names`` entry is the query's ``excluded`` one are passed over.
        """
        names = names[self.order]
        best = np.full((len(queries), k + SPARE), -np.inf)
        found = np.full(best.shape, -1)
        home = np.full(len(queries), -1)

        def look(node: int, who: np.ndarray) -> None:
            start, end, *_ = self.nodes[node]
            cosines = queries[who] @ self.points[start:end].T
            cosines[excluded[who][:, None] == names[None, start:end]] = -np.inf
            scores = np.concatenate([best[who], cosines], axis=1)
            where = np.concatenate([found[who], np.broadcast_to(np.arange(start, end), cosines.shape)], axis=1)
            top = np.argpartition(-scores, k + SPARE - 1, axis=1)[:, :k + SPARE]
            top = np.take_along_axis(top, np.argsort(-np.take_along_axis(scores, top, axis=1), axis=1, kind="stable"), axis=1)
            best[who], found[who] = np.take_along_axis(scores, top, axis=1), np.take_along_axis(where, top, axis=1)

        # First each query's own leaf, for a good bound; then all that the bound can't rule out.
        for first in (True, False):
            waiting = [(0, np.arange(len(queries)))]
            while waiting:
                node, who = waiting.pop()
                start, end, vantage, split, limits = self.nodes[node]
                if vantage is None:
                    who = who if first else who[home[who] != node]
                    if first:
                        home[who] = node
                    if len(who):
                        look(node, who)
                    continue
                away = _distance(queries[who] @ vantage)
                sides = self.at[start, split], self.at[split, end]
                gaps = [np.maximum(limits[2 * i] - away, away - limits[2 * i + 1]) for i in (0, 1)]
                if first:
                    chosen = [gaps[0] <= gaps[1], gaps[0] > gaps[1]]
                else:
                    reach = np.where(np.isfinite(best[who, k - 1]), _distance(np.maximum(best[who, k - 1], -1)), np.inf) + ROUNDING
                    chosen = [factor * gap <= reach for gap in gaps]
                waiting += [(side, who[go]) for side, go in zip(sides, chosen) if go.any()]
        return np.where(np.isfinite(best), np.where(found >= 0, self.order[found], -1), -1)


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of the rows of ``a`` with those of ``b``; equal rows give equal results wherever they stand."""
    a, b = (v.astype(float) / np.abs(v).max(axis=1, keepdims=True) for v in (a, b))
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def nearest(rows: DataFrame, is_query: Column, k: int = 5, factor: float = 1.0, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of every query: ``query_id``, ``rank`` (from 1), the id and ``score`` (their cosine).

    ``is_query`` tells by the id which rows are queries; all rows are candidates, except those
    with the query's own id. Ties go to the smaller id. Vectors that are null, empty or zero,
    hold null or non-finite entries or have an unusual length take no part, nor do rows without
    an id. Equal rows count once; different vectors of one id are queries of their own. A query
    has fewer neighbours when there are fewer candidates. Other columns are not read.
    """
    good, length = usable(rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("v"), is_query.alias("asks")), "v")
    good = saved(good.where(F.col("id").isNotNull() & F.exists("v", lambda c: c != 0)).distinct())
    copies = Window.partitionBy("v").orderBy("id")
    points = good.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "v")
    queries = good.where("asks").select("id", "v")
    n, asked = good.count(), queries.count()
    shards, blocks = max(SHARDS, -(-n // SHARD_ROWS)), max(1, -(-asked // QUERY_ROWS))
    all_of = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    points = points.withColumn("shard", F.pmod(F.xxhash64("id", "v"), F.lit(shards)).cast("int")).withColumn("block", all_of(blocks))
    asking = queries.withColumn("block", F.pmod(F.xxhash64("v", "id"), F.lit(blocks)).cast("int")).withColumn("shard", all_of(shards))

    def search(held: pa.Table, wanted: pa.Table) -> pa.Table:
        ids, names, out = held["id"].to_numpy(), wanted["id"].to_numpy(), []
        if len(ids) and len(names):
            vectors, given = matrix(held["v"], length), matrix(wanted["v"], length)
            tree, units = VantagePointTree(_units(vectors)), _units(given)
            for at in range(0, len(names), 4096):
                part = slice(at, at + 4096)
                found = tree.search(units[part], names[part], ids, k, factor)
                who, place = np.nonzero(found >= 0)
                which = found[who, place]
                scores = cosine(given[part][who], vectors[which])
                order = np.lexsort([ids[which], -scores, who])
                first = np.r_[True, who[order][1:] != who[order][:-1]]
                rank = np.arange(len(order)) - np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
                order = order[rank < k]
                out.append((who[order] + at, ids[which[order]], scores[order]))
        who, near, score = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        marks = wanted["mark"].to_numpy()
        return pa.table({"query_id": pa.array(names[who], pa.int64()), "mark": pa.array(marks[who], pa.int64()),
                         "near": pa.array(near, pa.int64()), "score": pa.array(score, pa.float64())})

    marked = asking.withColumn("mark", F.xxhash64("v"))
    pairs = points.groupBy("shard", "block").cogroup(marked.groupBy("shard", "block")).applyInArrow(
        search, "query_id bigint, mark bigint, near bigint, score double")
    place = F.row_number().over(Window.partitionBy("query_id", "mark").orderBy(F.desc("score"), "near"))
    return (pairs.withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), F.col("near").alias(id_col), "score"))
