"""Exact quantiles against brute force, and approximate ones against their bound."""

import math
import random

import pytest
from pyspark.sql import functions as F

from rfmlens.operators.quantiles import approx_quantiles, bucket_of, exact_quantiles


def brute(values, p):
    v = sorted(values)
    h = (len(v) - 1) * p
    lo, hi = math.floor(h), math.ceil(h)
    return v[lo] + (h - lo) * (v[hi] - v[lo])


def test_bucket_is_order_preserving(spark):
    # Made-up values around every power of two, both signs.
    vals = sorted({s * ((1 << k) + d) for k in range(0, 62) for d in (-2, -1, 0, 1) for s in (1, -1)} | {0})
    df = spark.createDataFrame([(v,) for v in vals], "v bigint").select("v", bucket_of(F.col("v")).alias("b"))
    rows = sorted((r["v"], r["b"]) for r in df.collect())
    buckets = [b for _, b in rows]
    assert buckets == sorted(buckets)
    assert all(b == v for v, b in rows if 0 <= v < 1 << 16)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    # Made-up metrics: skewed small counts, wide money-like cents with negatives, and ties.
    rows = [
        (rnd.choice([1, 1, 1, 2, 3, 40]), rnd.randint(-10**7, 10**12), rnd.choice([5, 5, 7]))
        for _ in range(rnd.randint(1, 400))
    ]
    df = spark.createDataFrame(rows, "a bigint, b bigint, c bigint").repartition(7)
    got = {(r["metric"], r["p"]): float(r["value"]) for r in exact_quantiles(df, ["a", "b", "c"]).collect()}
    for i, m in enumerate("abc"):
        for p in (0.25, 0.5, 0.75):
            assert got[(m, p)] == pytest.approx(brute([r[i] for r in rows], p), rel=1e-12, abs=1e-9)


def test_single_value_and_empty(spark):
    one = spark.createDataFrame([(7,)], "a bigint")
    assert {r["value"] for r in exact_quantiles(one, ["a"]).collect()} == {7.0}
    empty = spark.createDataFrame([], "a bigint")
    assert exact_quantiles(empty, ["a"]).count() == 0
    nulls = spark.createDataFrame([(None,), (3,)], "a bigint")
    assert {r["value"] for r in exact_quantiles(nulls, ["a"]).collect()} == {3.0}


def test_frequencies_mostly_one(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (1,), (5,)], "a bigint")
    assert sorted(r["value"] for r in exact_quantiles(df, ["a"]).collect()) == [1.0, 1.0, 1.0]


def test_approx_rank_bound(spark):
    rnd = random.Random(9)
    values = [int(rnd.paretovariate(1.2) * 1000) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "a bigint")
    n = len(values)
    for r in approx_quantiles(df, ["a"]).collect():
        v, p = r["value"], r["p"]
        assert v in set(values)
        assert sum(x < v for x in values) <= (p + 0.01) * n
        assert sum(x > v for x in values) <= (1 - p + 0.01) * n
