"""Approximate nearest neighbours by inner product, over stable projections.

Vectors are dealt to shards. Each shard projects its vectors to a few
dimensions and keeps the projections in the leaves of a kd-tree. A query
visits leaves by their distance and verifies their vectors on the original
dimensions, until a chi-square test says that a nearer neighbour would, with
the wanted confidence, have been projected no farther away. The shards'
findings are merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTED = 8  # dimensions; an even number keeps the chi-square distribution a finite sum
CONFIDENCE = 0.97
LEAF_ROWS = 64
SHARD_ROWS = 16_384
LEAST_SHARDS = 24  # spreads small tables, too
QUERY_ROWS = 2048  # queries that a shard answers at once


def chi_square_cdf(x: np.ndarray, dimensions: int) -> np.ndarray:
    """For an even number of dimensions."""
    half = np.minimum(x, 1e4) / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(dimensions // 2))


def leaves(points: np.ndarray, most: int = LEAF_ROWS) -> list[np.ndarray]:
    """Rows of a kd-tree's leaves: halved at the median of the widest dimension."""
    todo, done = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= most:
            done.append(rows)
            continue
        widest = np.ptp(points[rows], axis=0).argmax()
        rows = rows[np.argsort(points[rows, widest], kind="stable")]
        todo += [rows[len(rows) // 2 :], rows[: len(rows) // 2]]
    return done


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, confidence: float = CONFIDENCE) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the ``k`` vectors found for each query, and their inner products; -1 where there are fewer.

    A vector with the query's own id is passed over. Ties go to the smaller id.
    """
    # With one more coordinate all vectors have the same length, and the largest product is the nearest vector.
    squares = (vectors**2).sum(1)
    radius = math.sqrt(squares.max())
    scale = radius / np.linalg.norm(queries, axis=1)
    projection = np.random.default_rng(11).normal(size=(vectors.shape[1] + 1, PROJECTED))
    points = np.column_stack([vectors, np.sqrt(np.maximum(radius**2 - squares, 0))]) @ projection
    targets = (queries * scale[:, None]) @ projection[:-1]
    tree = leaves(points)
    away = np.zeros((len(queries), len(tree)))
    for leaf, rows in enumerate(tree):
        low, high = points[rows].min(0), points[rows].max(0)
        away[:, leaf] = (np.maximum(np.maximum(low - targets, targets - high), 0) ** 2).sum(1)
    order = np.argsort(away, axis=1, kind="stable")
    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), -1)
    active = np.arange(len(queries))
    for turn in range(len(tree)):
        kth = 2 * (radius**2 - scale[active] * best[active, -1])  # squared distance of the k-th neighbour so far
        ratio = away[active, order[active, turn]] / np.maximum(kth, 1e-12)
        active = active[~(chi_square_cdf(ratio, PROJECTED) >= confidence)]
        if not len(active):
            break
        visited = order[active, turn]
        by_leaf = np.argsort(visited, kind="stable")
        for part in np.split(by_leaf, np.flatnonzero(np.diff(visited[by_leaf])) + 1):
            asking, rows = active[part], tree[visited[part[0]]]
            products = np.where(ids[rows] == query_ids[asking, None], -np.inf, queries[asking] @ vectors[rows].T)
            scores = np.concatenate([best[asking], products.round(12)], 1)
            places = np.concatenate([found[asking], np.broadcast_to(rows, products.shape)], 1)
            top = np.lexsort((ids[places], -scores))[:, :k]
            best[asking] = np.take_along_axis(scores, top, 1)
            found[asking] = np.take_along_axis(places, top, 1)
    found[np.isneginf(best)] = -1
    exact = (queries[:, None, :] * vectors[found]).sum(2) if len(found) else best
    return found, exact


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: it has no null or non-finite component and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank from 1, vec_id and score of the ``k`` nearest vectors found for each query.

    Both tables have vec_id and embedding. Rows without an id, or whose
    vector has no direction, take no part, and vectors are compared with
    those of their own length only. Repeated queries are answered once.
    """
    def ready(df: DataFrame) -> DataFrame:
        df = df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        return df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).withColumn("width", F.size("embedding"))

    vectors, queries = ready(vectors), ready(queries).dropDuplicates(["vec_id"])
    shards = max(LEAST_SHARDS, math.ceil(vectors.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("block", every(blocks))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))

    def answer(key: tuple[pa.Scalar, ...], asked: pa.Table, stored: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(asked) or not len(stored):
            return pa.table([pa.array([], x) for x in (pa.int64(), pa.int64(), pa.float64())], names)
        (a, q), (b, x) = ((side.column("vec_id").to_numpy(), side.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(side), -1)) for side in (asked, stored))
        found, scores = search(q, a, x, b, k)
        real = found >= 0
        return pa.table([np.repeat(a, real.sum(1)), b[found[real]], scores[real]], names)

    keys = ["shard", "block", "width"]
    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(answer, "query_id bigint, vec_id bigint, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
