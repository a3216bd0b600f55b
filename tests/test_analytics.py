"""Histogram ranks and medians against brute force on small made rows."""

import random
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from hirescope.operators.analytics import exact_median, median_from_positions, median_positions, rank_by_count


def _rows(seed):
    rng = random.Random(seed)
    rows = []
    for g in ["a", "b", "c", None]:
        for _ in range(rng.randint(1, 9)):
            v = rng.choice([None, Decimal("0.00"), Decimal("1.50"), Decimal("2.00"), Decimal("7.25"),
                            Decimal(rng.randint(0, 40))])
            rows.append((g, v))
    rows.append(("only_nulls", None))
    return rows


def test_median_equals_brute_force(spark):
    for seed in range(5):
        rows = _rows(seed)
        df = spark.createDataFrame(rows, "g string, v decimal(18,2)")
        got = {r.g: r.median for r in exact_median(df, "v", ["g"]).collect()}
        want = {}
        for g in {g for g, _ in rows}:
            vals = [v for k, v in rows if k == g and v is not None]
            if vals:
                want[g] = statistics.median(sorted(vals))
        assert set(got) == set(want)
        for g, m in want.items():
            assert Decimal(got[g]) == Decimal(m), (seed, g, got[g], m)


def test_median_positions_keep_groups_without_values(spark):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "g string, v decimal(18,2)")
    hist = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    out = {r.g: r.m for r in median_positions(hist, "v", "n", ["g"]).groupBy("g")
           .agg(median_from_positions("v", "n").alias("m")).collect()}
    assert out["only_nulls"] is None
    assert set(out) == {g for g, _ in rows}


def test_rank_by_count_matches_sql_rank(spark):
    rows = [("x", 5), ("y", 3), ("z", 5), ("w", 1), ("v", 3), ("u", 9)]
    df = spark.createDataFrame(rows, "k string, c bigint")
    got = {r.k: r.rk for r in rank_by_count(df, "c", "rk").collect()}
    want = {k: 1 + sum(1 for _, o in rows if o > c) for k, c in rows}
    assert got == want
