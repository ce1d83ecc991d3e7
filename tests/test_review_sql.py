"""Upload, page-budget and quota jobs against their reference SQL."""

from __future__ import annotations

import pytest

from permitwise.plans import admission as AP
from permitwise.plans import review as R
from permitwise.plans import review_sql as Q
from tests.compare import assert_same_rows

CASES = [
    (R.scan_documents, Q.SCANNED_DOCUMENTS, ["permit_id", "position"]),
    (R.submission_limits, Q.SUBMISSION_LIMITS, ["permit_id"]),
    (R.page_budget, Q.PAGE_BUDGET, ["permit_id", "position"]),
    (AP.daily_quota, Q.DAILY_QUOTA, ["event_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, base, duck, job, sql, key):
    assert_same_rows(job(spark, base), duck.sql(sql).df(), key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_base, duck_odd, job, sql, key):
    assert_same_rows(job(spark, odd_base), duck_odd.sql(sql).df(), key)
