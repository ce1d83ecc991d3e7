"""Review jobs over whole tables: quota, daily report, extraction requests, payloads, written warnings."""

from __future__ import annotations

import base64
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from permitwise.plans import applications as A
from permitwise.plans import contractors as C
from permitwise.plans import review as R
from permitwise.sources.tables import read_table

QUOTA = 5


@pytest.fixture(scope="module")
def checked(spark, base, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("quota"))
    return out, {r.permit_id: r for r in R.check_permits_within_quota(spark, base, out, QUOTA).collect()}


def eligible_calls(spark, base):
    first = {}
    for r in read_table(spark, base, "api_requests").orderBy("received_ts").collect():
        first.setdefault(r.event_id, r)
    calls = defaultdict(list)
    for r in first.values():
        if r.has_files and r.endpoint in ("/check", "/extract"):
            calls[r.ts.date()].append(r.ts)
    return calls


def test_spent_quota_falls_back_to_the_record(spark, base, checked):
    _, rows = checked
    calls = eligible_calls(spark, base)
    with_files = {r.permit_id for r in read_table(spark, base, "plan_files").select("permit_id").distinct().collect()}
    limits = {r.permit_id: r for r in R.submission_limits(spark, base).collect()}
    reviewed = {r.permit_id: r for r in R.check_permits_reviewed(spark, base).collect()}
    plain = {r.permit_id: r for r in A.check_permits(spark, base).collect()}
    expected = {}
    for app in A.ingest_applications(spark, base).filter("is_valid").collect():
        spent = app.permit_id in with_files and sum(t < app.submitted_ts for t in calls[app.submitted_ts.date()]) >= QUOTA
        if spent and limits[app.permit_id].reason != "too_many_files":
            expected[app.permit_id] = (*plain[app.permit_id], "quota_spent")
        elif limits[app.permit_id].accepted:
            expected[app.permit_id] = tuple(reviewed[app.permit_id])
    assert {k: tuple(v) for k, v in rows.items()} == expected
    assert {"quota_spent", None} <= {r.fallback_reason for r in rows.values()}


def test_warnings_come_in_order(spark, checked):
    out, _ = checked
    for r in spark.read.json(f"{out}/reports").select("fallback_reason", "warnings").distinct().collect():
        notice = R.RU.METADATA_NOTICE
        reason = R.RV.FALLBACK_NOTES.get(r.fallback_reason)
        if r.fallback_reason == "no_files":
            assert r.warnings == [notice, reason]
        elif r.fallback_reason == "quota_spent":
            assert r.warnings == [reason, notice]
        elif r.fallback_reason:
            assert r.warnings[-2:] == [reason, notice]
        else:
            assert notice not in r.warnings


def test_daily_report_adds_up(spark, base, checked):
    rows = R.daily_review_report(spark, base, QUOTA).collect()
    calls = eligible_calls(spark, base)
    apps = read_table(spark, base, "applications").select("permit_id", "submitted_ts").collect()
    per_day = Counter(a.submitted_ts.date() for a in apps)
    assert {r.day for r in rows} == set(per_day) | set(calls)
    parts = ["n_invalid", "n_upload_rejected", "n_reviewed", "n_no_files", "n_quota_spent", "n_no_pages", "n_call_failed", "n_unparseable"]
    for r in rows:
        assert sum(r[p] for p in parts) == r.n_applications == per_day[r.day]
        assert (r.n_calls, r.n_calls_refused) == (len(calls[r.day]), max(0, len(calls[r.day]) - QUOTA))
    assert sum(r.n_quota_spent for r in rows) == sum(c.fallback_reason == "quota_spent" for c in checked[1].values())


def test_extraction_requests_name_every_category(spark, base):
    rows = R.extraction_requests(spark, base).collect()
    pages = {r.permit_id: r.n for r in R.page_budget(spark, base).groupBy("permit_id").agg(F.sum("granted_pages").alias("n")).collect()}
    usable = {r.permit_id for r in R.submission_limits(spark, base).filter("extraction_ok").collect()}
    assert {r.permit_id: r.total_pages for r in rows} == {k: n for k, n in pages.items() if n and k in usable}
    (prompt,) = {r.prompt for r in rows}
    assert all(f'"{v.value}"' in prompt for v in R.ordinal_vocabulary(spark, base).filter("value <> 'Unknown'").collect())


def test_rejected_categories_leave_warnings(spark, base, tmp_path):
    rows = R.sanitize_fields(spark, base, str(tmp_path)).collect()
    written = Counter(r.permit_id for r in spark.read.parquet(str(tmp_path / "warnings")).collect())
    assert written == Counter({r.permit_id: r.n_warnings for r in rows if r.n_warnings})


def test_directory_scores_match_a_permit_filed_last(spark, base):
    rows = {r.contractor_key: r for r in C.contractor_directory(spark, base).collect()}
    keyed = C.keyed_permits(spark, base).select("contractor_key", "permit_id", "createddate").filter("contractor_key is not null")
    last = keyed.agg(F.max("createddate")).first()[0]
    scores = C.contractor_scores(spark, base).join(keyed.filter(F.col("createddate") == F.lit(last)).select("permit_id"), "permit_id").collect()
    assert scores and set(rows) == {r.contractor_key for r in keyed.select("contractor_key").distinct().collect()}
    for s in scores:
        if s.contractor_key:
            r = rows[s.contractor_key]
            assert r.volume == s.volume and r.contractor_score == pytest.approx(s.contractor_score) and r.avg_wait == pytest.approx(s.avg_wait)


def test_verdicts_and_counts_follow_the_findings(spark, base):
    required = {r.rule_id for r in read_table(spark, base, "rule_catalog").collect() if r.required}
    found = defaultdict(list)
    for r in A.metadata_findings(spark, base).collect():
        found[r.permit_id].append(r)
    counts = Counter()
    for r in A.overall_verdict(spark, base).collect():
        rows = found[r.permit_id]
        blocked = any(f.status == "FAIL" and f.rule_id in required for f in rows)
        expected = "INCOMPLETE" if blocked else "REVIEW" if any(f.status in ("FAIL", "FLAG") for f in rows) else "READY"
        assert r.overall_status == expected
        counts[expected] += 1
        counts.update((expected, f.status) for f in rows)
    totals = Counter()
    for r in A.finding_counts(spark, base).collect():
        totals[r.overall_status] += r.n_permits
        totals.update({(r.overall_status, "PASS"): r.n_pass, (r.overall_status, "FLAG"): r.n_flag, (r.overall_status, "FAIL"): r.n_fail})
    assert +totals == counts


def test_no_quota_leaves_every_upload_unreviewed(spark, base):
    with_files = {r.permit_id for r in R.plan_files(spark, base).select("permit_id").distinct().collect()}
    assert {r.permit_id for r in R.spent_permits(spark, base, 0).collect()} == with_files
