"""Hard negatives: vectors of other labels that are nearly as close to an anchor as its positives.

Each vector is rotated and reduced to one-bit codes: the signs of its
components, then the signs of what the code before leaves over. With each code
its alignment with the vector is stored. Bit counts against an anchor's bit
planes give an estimate of the inner product, and the length of the last
remainder bounds its error by the Cauchy-Schwarz inequality. So every product
lies in a known interval. Only vectors whose interval can still hold a result
are scored, exactly and in whole numbers.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.neighbours import usable
from hirescope.operators.components import checkpointed

CODES = 4  # one after the other, for each vector
PLANES = 6  # bits of an anchor's components
SHARD_ROWS = 32_768
LEAST_SHARDS = 12  # spreads small tables, too
ANCHOR_ROWS = 8192  # anchors that a shard answers at once
STEP_ROWS = 32  # of these, compared at a time
EXACT = 2.0**53  # whole numbers below are exact in double precision


@lru_cache(maxsize=4)
def rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(131).normal(size=(width, width)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    filled = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    filled[:, : bits.shape[1]] = bits
    return np.packbits(filled, axis=1, bitorder="little").view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's codes as 64-bit words, and their alignments followed by the lengths of the remainder and of the vector."""
    rest, codes, sizes = vectors @ rotation(vectors.shape[1]), [], []
    for _ in range(CODES):
        signs = np.where(rest >= 0, 1, -1) / math.sqrt(vectors.shape[1])
        sizes.append((rest * signs).sum(1))
        codes.append(_packed(rest >= 0))
        rest = rest - sizes[-1][:, None] * signs
    sizes += [np.linalg.norm(rest, axis=1), np.linalg.norm(vectors, axis=1)]
    return np.stack(codes, 1), np.stack(sizes, 1)


def intervals(anchors: np.ndarray, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the inner products of all anchors (rows) and encoded vectors (columns)."""
    width = anchors.shape[1]
    turned = anchors @ rotation(width)
    lowest = turned.min(1, keepdims=True)
    step = np.maximum((turned.max(1, keepdims=True) - lowest) / (2**PLANES - 1), 1e-300)
    grades = np.rint((turned - lowest) / step).astype(np.uint8)
    rounded = lowest + grades * step
    planes = [_packed(grades >> bit & 1 == 1) for bit in range(PLANES)]
    estimate = np.zeros((len(anchors), len(codes)))
    for level in range(CODES):
        common = np.zeros(estimate.shape, np.int32)
        for bit, plane in enumerate(planes):
            for word in range(codes.shape[2]):
                common += np.bitwise_count(codes[:, level, word] & plane[:, word, None]).astype(np.int32) << bit
        positive = lowest * np.bitwise_count(codes[:, level]).sum(1) + step * common  # components with a set bit
        estimate += sizes[:, level] / math.sqrt(width) * (2 * positive - rounded.sum(1, keepdims=True))
    rest, length = sizes[:, -2], sizes[:, -1]
    asked, off = np.linalg.norm(turned, axis=1)[:, None], np.linalg.norm(turned - rounded, axis=1)[:, None]
    error = rest * asked + (rest + length) * off + 1e-9 * length * asked
    return estimate - error, estimate + error


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers."""
    if len(a) and len(b) and np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() >= EXACT / 2:
        whole = np.frompyfunc(int, 1, 1)
        return whole(a) @ whole(b).T
    return (a @ b.T).astype(np.int64)


def _kth(values: np.ndarray, k: int) -> np.ndarray:
    """Each row's k-th largest value; no limit where there are fewer."""
    if values.shape[1] < k:
        return np.full((len(values), 1), -np.inf)
    return np.partition(values, values.shape[1] - k, axis=1)[:, -k, None]


class Shard:
    """Encoded vectors in the order of their ids, of which those in question are scored."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("vec_id")
        self.ids, self.labels = (table.column(name).to_numpy() for name in ("vec_id", "label"))
        self.vectors, self.sizes = (_matrix(table, name) for name in ("whole", "sizes"))
        self.codes = _matrix(table, "codes").view(np.uint64).reshape(len(table), CODES, -1)

    def ranked(self, anchors: np.ndarray, rows: np.ndarray, possible: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each anchor its ``possible`` ones of the ``rows``, best first, with their scores."""
        wanted = np.flatnonzero(possible.any(0))
        products = scores(anchors, self.vectors[rows[wanted]])
        found = []
        for own, product in zip(possible[:, wanted], products):
            order = np.argsort(-product[own], kind="stable")
            found.append((rows[wanted[own]][order], product[own][order]))
        return found


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def nearest_alike(anchors: pa.Table, shard: Shard, k: int) -> pa.Table:
    """The shard's ``k`` best vectors of each anchor's own label."""
    out = []
    ids, labels, vectors = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy(), _matrix(anchors, "whole")
    for label in np.unique(labels):
        asking, rows = np.flatnonzero(labels == label), np.flatnonzero(shard.labels == label)
        for part in np.split(asking, range(STEP_ROWS, len(asking), STEP_ROWS)):
            low, high = intervals(vectors[part], shard.codes[rows], shard.sizes[rows])
            other = shard.ids[rows] != ids[part, None]
            possible = other & (high >= _kth(np.where(other, low, -np.inf), k))
            for anchor, (found, product) in zip(ids[part], shard.ranked(vectors[part], rows, possible)):
                out += [(anchor, shard.ids[row], score) for row, score in zip(found[:k], product[:k])]
    return _table(out, ["anchor_id", "positive_id", "positive_score"])


def nearly_as_close(anchors: pa.Table, shard: Shard, k: int, least: int, most: int) -> pa.Table:
    """For each anchor and positive, the shard's ``k`` best vectors of other labels within the two percentages of the positive's score."""
    out, every = [], np.arange(len(shard.ids))
    ids, labels, vectors = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy(), _matrix(anchors, "whole")
    limits = [[(x["positive_id"], x["positive_score"], -(-least * x["positive_score"] // 100), most * x["positive_score"] // 100) for x in own]
              for own in anchors.column("positives").to_pylist()]
    for start in range(0, len(ids), STEP_ROWS):
        part = slice(start, start + STEP_ROWS)
        low, high = intervals(vectors[part], shard.codes, shard.sizes)
        floors, ceilings = ([np.array([x[at] for x in own], float) for own in limits[part]] for at in (2, 3))
        edge = lambda reduce, values: np.array([[reduce(x)] for x in values])
        other = shard.labels != labels[part, None]
        # Vectors that are within the limits of all positives, whatever their exact score.
        sure = other & (low >= edge(np.max, floors)) & (high <= edge(np.min, ceilings))
        worst = np.maximum(_kth(np.where(sure, low, -np.inf), k), edge(np.min, floors))
        possible = other & (high >= worst) & (low <= edge(np.max, ceilings))
        for anchor, own, (found, product) in zip(ids[part], limits[part], shard.ranked(vectors[part], every, possible)):
            for positive, score, floor, ceiling in own:
                first = np.searchsorted(-product, -ceiling, "left")
                last = min(first + k, np.searchsorted(-product, -floor, "right"))
                out += [(anchor, positive, shard.ids[row], score, s) for row, s in zip(found[first:last], product[first:last])]
    return _table(out, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.table([pa.array(map(int, column), pa.int64()) for column in columns], names)


def _encoded(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label, the vector in whole numbers, its codes and their sizes."""
    schema = "vec_id bigint, label bigint, width int, whole array<double>, codes array<bigint>, sizes array<double>"

    def run(batches):
        for batch in batches:
            table = pa.table(batch)
            for width in table.column("width").unique().to_pylist():
                own = table.filter(pa.compute.equal(table.column("width"), width))
                whole = np.floor(scale * _matrix(own, "embedding"))
                codes, sizes = encode(whole)
                columns = [whole, codes.reshape(len(own), -1).view(np.int64), sizes]
                lists = [pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * x.shape[1], x.ravel()) for x in columns]
                yield from pa.table([*(own.column(name) for name in ("vec_id", "label", "width")), *lists], ["vec_id", "label", "width", "whole", "codes", "sizes"]).to_batches()

    finite = usable(F.concat("embedding", F.array(F.lit(1.0))))  # a zero vector has scores, too
    ready = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("embedding").cast("array<double>"))
    ready = ready.dropna().where(finite & (F.size("embedding") > 0))
    return ready.withColumn("width", F.size("embedding")).mapInArrow(run, schema)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and embedding; ``anchors`` is a condition on
    vec_id. Components are multiplied by ``scale`` and rounded down, and the
    score of two vectors is their inner product, which has to fit into 64 bits.
    An anchor's positives are its ``positives`` best other vectors of the same
    label. Its negatives for one of them are the ``negatives`` best vectors of
    other labels with ``least`` to ``most`` percent of the positive's score.
    Ties go to the smaller vec_id; all are taken where there are fewer.

    Rows without id or label, and vectors that are null, empty or hold a null
    or non-finite component, take no part. Vectors are compared with those of
    their own length only. A repeated anchor is asked once; other repeated
    rows count each time. Other columns are ignored.
    """
    stored = _encoded(vectors, scale).transform(checkpointed)
    # New names for the same columns, as both sides come from one table.
    asked = stored.where(anchors).select(*(F.col(name).alias(name) for name in ("vec_id", "label", "width", "whole"))).dropDuplicates(["vec_id"])
    shards = max(LEAST_SHARDS, math.ceil(stored.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(asked.count() / ANCHOR_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    keys = ["shard", "block", "width"]
    dealt = stored.withColumn("shard", place(shards)).withColumn("block", every(blocks)).groupBy(*keys)

    def compare(asked: DataFrame, answer, schema: str) -> DataFrame:
        def run(key: tuple[pa.Scalar, ...], asked: pa.Table, stored: pa.Table) -> pa.Table:
            return answer(asked, Shard(stored)) if len(asked) and len(stored) else _table([], [x.split()[0] for x in schema.split(", ")])

        sent = asked.withColumn("block", place(blocks)).withColumn("shard", every(shards))
        return sent.groupBy(*keys).cogroup(dealt).applyInArrow(run, schema)

    def first(found: DataFrame, k: int, by: list[str], score: str, vec_id: str) -> DataFrame:
        ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), vec_id)))
        return ranked.where(F.col("rank") <= k)

    near = compare(asked, lambda a, b: nearest_alike(a, b, positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    near = first(near, positives, ["anchor_id"], "positive_score", "positive_id")
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    hard = compare(asked.join(near, "vec_id"), lambda a, b: nearly_as_close(a, b, negatives, least, most),
                   "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint")
    hard = first(hard, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id")
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
