"""Quantiles from merged yearly sketches lie close to the exact ranks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from permitwise.operators.year_sketches import span_quantiles, year_sketches, year_spans
from permitwise.plans import contractors

RANKS = {"p5": 0.05, "median": 0.5, "p95": 0.95}


def assert_close_ranks(found, values):
    """``values``: {year: array}; a quantile may be off by 1 % of the rows."""
    for r in found:
        whole = np.concatenate([v for year, v in values.items() if r["first_year"] <= year <= r["last_year"]])
        assert r["n"] == len(whole)
        for name, rank in RANKS.items():
            slack = 0.01 + 1 / len(whole)
            assert np.mean(whole < r[name]) <= rank + slack and np.mean(whole <= r[name]) >= rank - slack


def test_every_span_of_years(spark):
    year = F.lit(2015) + (F.col("id") % 5).cast("int")
    rows = spark.range(60_000).select(F.when(F.col("id") % 11 > 0, year).alias("filed_year"), F.when(F.col("id") % 7 > 0, F.exp(F.randn(4)) * F.sqrt("id")).alias("v")).checkpoint()
    known = rows.dropna().toPandas()
    sketches = year_sketches(rows, "v")
    found = span_quantiles(sketches, year_spans(sketches), RANKS).collect()
    assert len(found) == 15
    assert_close_ranks(found, {y: g.to_numpy() for y, g in known.groupby("filed_year")["v"]})
    assert year_spans(year_sketches(rows.limit(0), "v")).isEmpty()


def test_contractor_waits(spark, base):
    found = contractors.contractor_wait_spans(spark, base).collect()
    history = contractors.contractor_history(spark, base).select("filed_year", "avg_wait").dropna().toPandas()
    assert found
    assert_close_ranks(found, {y: g.to_numpy() for y, g in history.groupby("filed_year")["avg_wait"]})
