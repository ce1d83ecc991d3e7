"""Document review: page budgets, reply tiers, normalisation and backfill on made-up inputs."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import functions as F

from permitwise.functions import json_values as J
from permitwise.operators import review as RV
from permitwise.plans import review as R
from permitwise.sources.tables import read_table

MANIFEST = "permit_id long, position int, path string, length long, pages int, present boolean, readable boolean"


def test_page_budget_examples(spark):
    # Made-up manifests for the test.
    rows = [
        (1, 0, "a/x.pdf", 10, 7, True, True),
        (1, 1, "a/y.PDF", 10, 7, True, True),
        (1, 2, "a/z.png", 10, 1, True, True),
        (2, 0, "b/big.pdf", 10, 12, True, True),
        (3, 0, "c/scan.tif", 10, 1, True, True),
        (3, 1, "c/nopages.pdf", 10, None, True, True),
        (3, 2, "c/gone.jpg", 10, 1, False, False),
        (3, 3, "c/ok.jpeg", 10, 1, True, True),
    ]
    df = spark.createDataFrame(rows, MANIFEST)
    got = {(r.permit_id, r.position): r for r in RV.page_budget(RV.file_kinds(df)).collect()}
    assert [got[(1, i)].granted_pages for i in range(3)] == [7, 3, 0]
    assert got[(1, 2)].skipped and got[(1, 0)].truncated
    assert got[(2, 0)].granted_pages == 10 and not got[(2, 0)].truncated
    assert [got[(3, i)].warning for i in range(4)] == ["unsupported", "unreadable", "missing", None]
    assert [got[(3, i)].granted_pages for i in range(4)] == [0, 0, 0, 1]
    assert got[(1, 1)].mime == "application/pdf" and got[(3, 3)].mime == "image/jpeg"


def _parse(spark, replies):
    df = spark.createDataFrame(
        [(i, "check", r, None) for i, r in enumerate(replies)], "permit_id long, task string, reply string, error string"
    )
    return {r.permit_id: r for r in RV.reply_summary(RV.parse_review_replies(df)).collect()}


# Made-up reviewer replies for the test.
def test_reply_tiers(spark):
    arr = [{"id": f"U-00{k}", "status": "PASS", "description": "d", "rationale": "r"} for k in range(1, 9)]
    text = json.dumps(arr)
    broken = text.replace('"r"}', '"say "hi""}', 1)
    replies = [
        text,
        "Here you go:\n```json\n" + text + "\n```",
        broken,
        json.dumps({"findings": arr}),
        "[]",
        '[{"id":"[U-001]","status":" pass "}]',
        "",
        "No findings today.",
    ]
    got = _parse(spark, replies)
    assert [got[i].tier for i in range(8)] == [1, 2, 3, 3, 1, 1, None, None]
    assert got[0].n_items == 8 and got[3].n_items == 8 and got[4].n_items == 0
    assert got[5].ids == ["[U-001]"] and got[5].statuses == [" pass "]


def test_normalize_and_backfill(spark, base):
    catalog = read_table(spark, base, "rule_catalog")
    pairs = catalog.filter(F.size("applies_to") == 0).select(
        F.lit(7).cast("long").alias("permit_id"), "rule_id", "position", "required", "description"
    )
    df = spark.createDataFrame(
        [(7, "check", '[{"id":"[U-001]","status":" pass "},{"id":"u-001","status":"PASS"},{"id":"ZZ-999","status":"FAIL"},{"status":"NA"}]', None)],
        "permit_id long, task string, reply string, error string",
    )
    parsed = RV.parse_review_replies(df)
    norm = sorted(RV.normalize_findings(parsed, pairs).collect(), key=lambda r: r.item_index)
    assert [(r.finding_id, r.status, r.is_applicable) for r in norm] == [
        ("U-001", "PASS", True),
        ("u-001", "PASS", False),
        ("ZZ-999", "FAIL", False),
        ("?", "FLAG", False),
    ]
    filled = sorted(RV.backfill_findings(parsed, RV.normalize_findings(parsed, pairs), pairs).collect(), key=lambda r: r.ordinal)
    assert [r.ordinal for r in filled] == list(range(11))
    assert [r.finding_id for r in filled if r.backfilled] == [f"U-00{k}" for k in range(2, 9)]


def test_reviewed_check_is_consistent(spark, base):
    rows = R.check_permits_reviewed(spark, base).collect()
    fb = {r.permit_id: r.fallback_reason for r in R.review_fallback(spark, base).collect()}
    assert {r.permit_id for r in rows} == set(fb)
    for r in rows:
        assert r.fallback_reason == fb[r.permit_id]
        assert r.metadata_mode == (r.fallback_reason is not None)
        assert r.n_pass + r.n_flag + r.n_fail <= len(r.finding_ids)


def test_extraction_and_sanitize(spark, base):
    ext = {r.permit_id: r for r in R.parse_extraction_replies(spark, base).collect()}
    san = R.sanitize_fields(spark, base).collect()
    assert {r.permit_id for r in san} == {k for k, v in ext.items() if v.ok}
    vocab = {(r.column, r.value) for r in R.ordinal_vocabulary(spark, base).collect()}
    for r in san:
        for c in ("buildingpermittype", "commercialresidential"):
            assert r[c] is None or (c, r[c]) in vocab
    full = R.apply_defaults(spark, base).collect()
    assert all(r.commercialresidential is not None and r.solar is not None for r in full)


def test_few_texts_are_unpacked_at_once():
    most = [0]

    class Slices:
        """Stands for a column of texts and notes how many are unpacked at a time."""

        def __len__(self):
            return 1000

        def slice(self, at, n):
            most[0] = max(most[0], n)
            return pa.array([f'{{"a": {i}}}' if i % 2 else None for i in range(at, min(1000, at + n))])

    found = J.read_in_slices(Slices(), J.read_object, J.OBJECT_RESULT).to_pylist()
    assert most[0] <= 256 and len(found) == 1000
    assert found[0] == {"reason": "empty", "n_keys": None, "fields": None}
    assert found[999] == {"reason": None, "n_keys": 1, "fields": '{"a": ["number", "999"]}'}
    assert len(J.read_in_slices(pa.array([], pa.string()), J.read_items, J.ITEMS_RESULT)) == 0


def test_filters_on_parsed_replies_do_not_parse_again(spark, base):
    plan = R.parsed_replies(spark, base).filter("tier is not null")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_review_facts_are_joined_once(spark):
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6)], "permit_id long")
    files = spark.createDataFrame([(i,) for i in (2, 2, 3, 4, 5)], "permit_id long")
    pages = spark.createDataFrame([(2, 0), (2, 0), (3, 1), (4, 2), (5, 3)], "permit_id long, granted_pages int")
    # Made-up replies: 3 has none, 4 can't be read, 5 comes twice.
    replies = spark.createDataFrame(
        [(3, "check", "timeout", None), (4, "check", None, "?"), (5, "check", None, "[]"), (5, "check", None, "[]"), (3, "extract", None, "{}")],
        "permit_id long, task string, error string, reply string",
    )
    parsed = spark.createDataFrame([(4, None), (5, 1)], "permit_id long, tier int")
    modes = RV.review_fallback(ids, files, pages, RV.answered_checks(replies), parsed)
    assert {r.permit_id: r.fallback_reason for r in modes.collect()} == {
        1: "no_files", 2: "no_pages", 3: "call_failed", 4: "unparseable", 5: None, 6: "no_files"
    }
    assert modes._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
