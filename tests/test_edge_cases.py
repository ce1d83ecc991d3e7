"""Cells with a trailing line break, an empty export, and a body that is parsed once."""

from __future__ import annotations

from pyspark.sql import functions as F

from permitwise.functions.text import parse_mdy_date, parse_numeric
from permitwise.operators.cleaning import cleaning_audit
from permitwise.plans.review import review_requests
from permitwise.plans import permits
from permitwise.sources.applications import ingest, rejected_applications, valid_applications


def test_trailing_line_break_is_not_trimmed(spark):
    df = spark.createDataFrame([("1/5/2020\n", "1200\n"), ("1/5/2020", "1200")], "d string, n string")
    found = df.select(parse_mdy_date("d").cast("string"), parse_numeric("n")).collect()
    assert [tuple(r) for r in found] == [(None, None), ("2020-01-05", 1200.0)]


def test_audit_of_an_empty_export(spark):
    empty = spark.createDataFrame([], "permit_id long, createddate string, issuedate string")
    row = cleaning_audit(empty).first()
    assert row["n_raw"] == 0 and row["never_issued_share"] is None


def test_valid_bodies_are_parsed_once(spark):
    apps = spark.createDataFrame([(1, "{}")], "permit_id long, body string").withColumn("submitted_ts", F.current_timestamp())
    plan = valid_applications(ingest(apps))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_reviewer_requests_have_five_columns(spark, base):
    found = review_requests(spark, base)
    assert found.columns == ["permit_id", "rule_ids", "attachment_positions", "total_pages", "prompt"]
    assert all(len(r["attachment_positions"]) > 0 and 0 < r["total_pages"] <= 10 for r in found.collect())


def test_rejected_bodies_keep_their_text(spark):
    # Made-up bodies for the test.
    apps = spark.createDataFrame([(1, None, "{'a': 1}"), (2, None, "{}"), (3, None, "[1]")], "permit_id long, submitted_ts timestamp, body string")
    found = {r.permit_id: (r.reject_reason, r.rejected_body) for r in rejected_applications(ingest(apps)).collect()}
    assert found == {1: ("invalid_json", "{'a': 1}"), 3: ("not_object", "[1]")}


def test_csv_export_cleans_like_the_landed_table(spark, tmp_path):
    # A made-up export with a line break inside a quoted cell.
    rows = [(1, "1/2/2019", "1/5/2019", "ACME\nState Lic: C1"), (2, "1/2/2019", None, "B"), (3, "1/9/2019", "1/5/2019", "C")]
    raw = spark.createDataFrame(rows, "permit_id long, createddate string, issuedate string, contractor string")
    raw.coalesce(1).write.option("header", True).option("escape", '"').csv(str(tmp_path / "csv"))
    raw.write.parquet(str(tmp_path / "permit_exports.parquet"))
    for pending, kept in ((False, [1]), (True, [1, 2])):
        landed = permits.clean_permits(spark, str(tmp_path), keep_pending=pending).orderBy("permit_id").collect()
        read = permits.clean_permits(spark, str(tmp_path), csv=str(tmp_path / "csv"), keep_pending=pending).orderBy("permit_id")
        assert [r.permit_id for r in landed] == kept
        assert read.select(list(landed[0].asDict())).collect() == landed
