"""Cleaning jobs against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from permitwise.functions import text
from permitwise.plans import permits as P
from permitwise.plans import reference_sql as R
from tests.compare import assert_same_rows

CASES = [
    (P.parse_currency_columns, R.PARSED_CURRENCY_COLUMNS, ["permit_id"]),
    (P.parse_date_columns, R.PARSED_DATE_COLUMNS, ["permit_id"]),
    (P.parse_flag_columns, R.PARSED_FLAG_COLUMNS, ["permit_id"]),
    (P.parse_numeric_columns, R.PARSED_NUMERIC_COLUMNS, ["permit_id"]),
    (P.wait_targets, R.WAIT_TARGETS, ["permit_id"]),
    (P.filing_calendar, R.FILING_CALENDAR, ["permit_id"]),
    (P.extract_region, R.REGION_OF_EXPORTS, ["permit_id"]),
    (P.cleaning_audit, R.CLEANING_AUDIT, None),
    (P.wait_profile, R.WAIT_PROFILE, None),
    (P.wait_profile_by_class_year, R.WAIT_PROFILE_BY_CLASS_YEAR, ["commercialresidential", "filed_year"]),
    (P.wait_profile_by_region, R.WAIT_PROFILE_BY_REGION, ["region"]),
    (P.fast_track_rate_by_flag, R.FAST_TRACK_RATE_BY_FLAG, ["flag"]),
    (P.trainable_split_counts, R.TRAINABLE_SPLIT_COUNTS, ["split"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, base, duck, job, sql, key):
    assert_same_rows(job(spark, base), duck.sql(sql).df(), key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_base, duck_odd, job, sql, key):
    assert_same_rows(job(spark, odd_base), duck_odd.sql(sql).df(), key)


def test_approx_quantiles_within_rank_error(spark, base):
    approx = {r.filed_year: r for r in P.approx_wait_quantiles(spark, base).collect()}
    clean = P.clean_permit_table(spark, base).filter("wait_days IS NOT NULL AND filed_year IS NOT NULL")
    waits = {}
    for r in clean.select("filed_year", "wait_days").collect():
        waits.setdefault(r.filed_year, []).append(r.wait_days)
    assert set(approx) == set(waits)
    for year, ws in waits.items():
        ws.sort()
        n = len(ws)
        assert approx[year].n_with_wait == n
        for q, got in ((0.5, approx[year].p50), (0.9, approx[year].p90), (0.99, approx[year].p99)):
            ranks = [i + 1 for i, w in enumerate(ws) if w == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


# Made-up cells for the test, covering the documented edge cases.
def test_scalar_edge_cases(spark):
    df = spark.createDataFrame(
        [
            ("$1,234.50", "1/5/2020", "1200", "y"),
            ("$ 1 200", "01/05/2020", "1,200", " Y"),
            ("-$5", "02/30/2020", "2.5", "Yes"),
            ("(5)", "2020-01-05", "nan", None),
            ("nan", "010/27/2023", "N/A", "Y"),
            ("", "13/01/2020", "-1e3", "1"),
        ],
        "money string, d string, n string, f string",
    )
    got = df.select(
        text.parse_currency("money").alias("m"),
        text.parse_mdy_date("d").alias("d"),
        text.parse_numeric("n").alias("n"),
        text.parse_yn_flag("f").alias("f"),
    ).collect()
    assert [r.m for r in got] == [1234.5, 1200.0, -5.0, None, None, None]
    assert [r.d for r in got] == [dt.date(2020, 1, 5), dt.date(2020, 1, 5), None, None, None, None]
    assert [r.n for r in got] == [1200.0, None, 2.5, None, None, -1000.0]
    assert [r.f for r in got] == [True, False, False, False, True, False]


def test_region_examples(spark):
    df = spark.createDataFrame(
        [("12 Rowan St / Upper Venn 96740", None), ("Upper Venn 96740", None), (None, "x / Lowtown 96701"), (None, None)],
        "a string, b string",
    )
    got = [r.r for r in df.select(text.extract_region("a", "b").alias("r")).collect()]
    assert got == ["Upper Venn", "Unknown", "Lowtown", "Unknown"]


def test_cleaning_is_map_only(spark, base):
    plan = P.clean_permit_table(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_dates_are_typed_without_building_arrays(spark, base):
    plan = P.parse_date_columns(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in plan and "split" not in plan.lower()
