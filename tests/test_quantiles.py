"""Exact quantiles against a sorted list, and how little of the data they rank."""

from __future__ import annotations

import random

import pytest

from permitwise.operators.quantiles import brackets, exact_quantiles


def _interp(values, q):
    v = sorted(values)
    p = (len(v) - 1) * q
    lo, hi = int(p // 1), int(-(-p // 1))
    return v[lo] + (p - lo) * (v[hi] - v[lo])


@pytest.mark.parametrize("accuracy", [200, 100_000])
def test_matches_sorted_list(spark, accuracy):
    rnd = random.Random(3)
    # Made-up values with ties, nulls and a heavy repeated value.
    vals = [round(rnd.lognormvariate(8, 2), 2) for _ in range(3000)] + [500.0] * 900 + [None] * 50
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    qs = [0.0, 0.05, 0.5, 0.95, 1.0]
    got = exact_quantiles(df, "x", qs, accuracy=accuracy)
    clean = [v for v in vals if v is not None]
    assert got == pytest.approx([_interp(clean, q) for q in qs])


def test_empty_gives_none(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(df, "x", [0.5]) == [None]


def test_distant_ranks_have_small_brackets(spark):
    values = spark.range(200_000).selectExpr("cast((id * 7919) % 200000 as double) as v")
    found = brackets(values, [10_000, 190_000], 200_000, 10_000, 2 / 10_000)
    assert all(below <= rank < below + inside and inside < 400 for rank, _, _, below, inside in found)
    assert exact_quantiles(values, "v", [0.05, 0.95]) == pytest.approx([9_999.95, 189_999.05])
