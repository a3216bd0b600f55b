"""Hard negatives against all pairs, on vectors made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirescope.llm import hard_negatives as h


@pytest.mark.parametrize("width", [3, 64, 100])
def test_intervals_hold_every_product(width):
    chance = np.random.default_rng(width)
    vectors = np.floor(256 * chance.normal(size=(300, width)))
    vectors[5], vectors[6] = 0, vectors[7]
    low, high = h.intervals(vectors[:40], *h.encode(vectors))
    products = h.scores(vectors[:40], vectors)
    assert ((low <= products) & (products <= high)).all()
    lengths = np.linalg.norm(vectors, axis=1)
    assert np.median((high - low) / np.maximum(np.outer(lengths[:40], lengths), 1)) < 0.5


def test_large_numbers_are_scored_exactly():
    assert h.scores(np.array([[2.0**30, 1]]), np.array([[2.0**30, 1]])).tolist() == [[2**60 + 1]]


def brute_force(rows, anchor, positives, negatives):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, label, vector in usable:
        if i % anchor:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), j, other) for j, other, v in usable if j != i and len(v) == len(vector))
        for minus, j, _ in [x for x in ranked if x[2] == label][:positives]:
            fit = [(-s, n) for s, n, other in ranked if other != label and 30 * -minus <= 100 * -s <= 90 * -minus]
            out |= {(i, j, rank, n, -minus, s) for rank, (s, n) in enumerate(fit[:negatives], 1)}
    return out


def test_result_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(h, "ANCHOR_ROWS", 20)  # several blocks
    chance = np.random.default_rng(8)
    vectors = chance.normal(size=(700, 10)).astype(np.float32) / 3
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist(), int(i) % 4 if i % 3 else 0) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1010, [1.0] * 10, None), (1020, [None] + [1.0] * 9, 1), (1030, [float("nan")] * 10, 1),
             (1040, [float("inf")] * 10, 1), (None, [1.0] * 10, 1), (1050, [1.0, 2.0], 1), (1060, [], 1), (1070, [0.0] * 10, 2)]
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id bigint, embedding array<float>, label int, rank string")
    found = [tuple(r) for r in h.mine(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) > 1000
    assert set(found) == brute_force(rows, 10, 5, 10)
    assert h.mine(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
