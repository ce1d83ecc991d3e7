"""Contractor jobs against their reference SQL; edge cases of the text parser."""

from __future__ import annotations

import pytest

from permitwise.functions.contractor import contractor_columns
from permitwise.plans import contractors as C
from permitwise.plans import reference_sql as R
from tests.compare import assert_same_rows

CASES = [
    (C.parse_contractors, R.PARSED_CONTRACTORS, ["permit_id"]),
    (C.contractor_history_asof, R.CONTRACTOR_HISTORY_ASOF, ["permit_id"]),
    (C.contractor_quantile_scale, R.CONTRACTOR_QUANTILE_SCALE, None),
    (C.contractor_scores, R.CONTRACTOR_SCORES, ["permit_id"]),
    (C.contractor_score_profile, R.CONTRACTOR_SCORE_PROFILE, None),
    (C.contractor_year_profile, R.CONTRACTOR_YEAR_PROFILE, ["contractor_key", "filed_year"]),
    (C.top_contractors_by_volume, R.TOP_CONTRACTORS_BY_VOLUME, ["filed_year", "rank"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, base, duck, job, sql, key):
    assert_same_rows(job(spark, base), duck.sql(sql).df(), key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_base, duck_odd, job, sql, key):
    assert_same_rows(job(spark, odd_base), duck_odd.sql(sql).df(), key)


# Made-up contractor cells for the test.
def test_contractor_text_cases(spark):
    rows = [
        ("ACME ** c/o: Pat\nState Lic: CT1\nID: 7", None),
        ("ACME\nID: 7", None),
        ("NONE\nID: 7", "Volt Co"),
        ("NONE\nState Lic: B2", None),
        ("ACME\nState Lic:\nID: 5", None),
        (None, "NONE"),
        ("acme co\r\nstate lic: bc9\r\nId: 12", None),
    ]
    df = spark.createDataFrame(rows, "contractor string, contractorelectrical string")
    cols = contractor_columns("contractor", "contractorelectrical", None)
    got = [tuple(r) for r in df.select(*[cols[k] for k in ("name", "licence", "contractor_id", "contractor_key")]).collect()]
    assert got == [
        ("ACME", "CT1", "7", "CT1"),
        ("ACME", None, "7", "7"),
        ("Volt Co", None, "7", None),
        (None, "B2", None, "B2"),
        ("ACME", "ID", "5", "ID"),
        (None, None, None, None),
        ("acme co", "bc9", "12", "bc9"),
    ]


def test_history_window_is_bounded_by_days(spark, base):
    plan = C.contractor_history_asof(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
