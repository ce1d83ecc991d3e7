"""Application ingest and metadata rule checks: samples, edge cases and a brute-force check."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from permitwise.functions import json_values as J
from permitwise.operators import rules as RU
from permitwise.plans import applications as A
from permitwise.sources.applications import ingest
from permitwise.sources.tables import read_table

# Made-up applications for the test, shaped like the two sample submissions.
SOLAR = {
    "buildingpermittype": "4 - Addition, alteration or repair (no change in units)",
    "commercialresidential": "Residential",
    "estimatedvalueofwork": 25000,
    "solar": True,
    "solarvpinstallation": True,
    "electricalwork": True,
    "alteration": True,
    "applicant": "Pat Example",
    "planmaker": "Sun Design Co",
    "jobaddress": "1 Test St / Kaneohe 96744",
}
NEW_BUILDING = {
    "buildingpermittype": "1 - New",
    "commercialresidential": "Residential",
    "estimatedvalueofwork": 450000,
    "newbuilding": True,
    "electricalwork": True,
    "plumbingwork": True,
    "applicant": "Lee Example",
    "planmaker": "Plan Works",
}


def _check(spark, base, bodies):
    apps = spark.createDataFrame(
        [(i, json.dumps(b) if not isinstance(b, str) else b) for i, b in enumerate(bodies)],
        "permit_id long, body string",
    ).withColumn("submitted_ts", F.current_timestamp())
    valid = ingest(apps).filter("is_valid")
    tagged = RU.with_tags(valid)
    findings = RU.metadata_findings(RU.applicable_rules(tagged, read_table(spark, base, "rule_catalog")))
    return {r.permit_id: r for r in RU.metadata_reports(valid, findings).collect()}


def test_samples_give_expected_verdicts(spark, base):
    no_planmaker = dict(SOLAR)
    del no_planmaker["planmaker"]
    low_value = dict(NEW_BUILDING, estimatedvalueofwork=5000)
    got = _check(spark, base, [SOLAR, no_planmaker, NEW_BUILDING, low_value, {}, {"commercialresidential": "Hotel"}])
    expect = [
        (17, 1, 16, 0, "REVIEW"),
        (17, 1, 12, 4, "INCOMPLETE"),
        (17, 1, 16, 0, "REVIEW"),
        (17, 1, 13, 3, "INCOMPLETE"),
        (8, 0, 8, 0, "REVIEW"),
        (9, 0, 9, 0, "REVIEW"),
    ]
    for i, (n, p, fl, fa, v) in enumerate(expect):
        r = got[i]
        assert (len(r.finding_ids), r.n_pass, r.n_flag, r.n_fail, r.overall_status) == (n, p, fl, fa, v), i
    assert got[0].finding_ids[:8] == [f"U-00{k}" for k in range(1, 9)]


# Made-up bodies for the test, covering each reject reason.
def test_ingest_reasons(spark):
    bodies = ['{"a": 1}', "  {}  ", "", "   ", None, '{"a": 1', "{'a': 1}", '{"a": 1} x', "[1, 2]", '"text"', '{"a": NaN, "a": 2}']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "permit_id long, body string")
    got = {r.permit_id: r for r in ingest(df).collect()}
    reasons = [got[i].reject_reason for i in range(len(bodies))]
    assert reasons == [None, None, "empty", "empty", "empty", "invalid_json", "invalid_json", "invalid_json", "not_object", "not_object", None]
    assert got[10].n_keys == 1 and got[1].n_keys == 0


# Made-up flag values for the test.
def test_flag_dialects(spark):
    body = json.dumps({"a": "Y", "b": "yes", "c": " Y ", "d": True, "e": 1, "f": 2, "g": 1.0, "h": "", "i": None, "j": "N", "k": 0})
    df = spark.createDataFrame([(1, body)], "permit_id long, body string")
    f = ingest(df).first().fields
    row = spark.createDataFrame([(f,)], "fields map<string, array<string>>")
    keys = list("abcdefghijk")
    score = row.select(*[J.score_flag(F.col("fields"), k).alias(k) for k in keys]).first()
    tag = row.select(*[J.tag_flag(F.col("fields"), k).alias(k) for k in keys]).first()
    assert [score[k] for k in keys] == [1, 1, 1, 1, 1, 1, 1, 0, 0, 0, 0]
    assert [tag[k] for k in keys] == [True, True, False, True, True, False, False, False, False, False, False]


def _py_text(v):
    return v if isinstance(v, str) else str(v)


def _py_tags(app, catalog_rows):
    tags = set()
    cr = app.get("commercialresidential")
    if cr is not None:
        c = _py_text(cr).strip()
        if c:
            tags.add(c)
            if c == "Residential":
                tags.update(RU.RESIDENTIAL_TAGS)
            if c == "Commercial":
                tags.update(RU.COMMERCIAL_TAGS)
    for fl in RU.TAG_FLAGS + RU.SOLAR_TAGS:
        v = app.get(fl)
        if v is not None and (v is True or _py_text(v).upper() in ("Y", "TRUE", "1", "YES")):
            tags.update(RU.SOLAR_TAGS if fl in RU.SOLAR_TAGS else [fl])
    pt = app.get("buildingpermittype")
    text = _py_text(pt).lower() if pt is not None else ""
    for word, ts in RU.TYPE_KEYWORDS:
        if word in text:
            tags.update(ts)
    return [r for r in catalog_rows if not r.applies_to or set(r.applies_to) & tags]


def _py_money(v):
    if v is None or v == "":
        return None
    import re

    s = _py_text(v).replace("$", "").replace(",", "").strip()
    return float(s) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", s) else None


def test_check_permits_matches_brute_force(spark, base):
    catalog_rows = sorted(read_table(spark, base, "rule_catalog").collect(), key=lambda r: r.position)
    got = {r.permit_id: r for r in A.check_permits(spark, base).collect()}
    n_valid = 0
    for r in read_table(spark, base, "applications").collect():
        try:
            app = json.loads(r.body) if r.body is not None and r.body.strip() else None
        except ValueError:
            app = None
        if not isinstance(app, dict):
            assert r.permit_id not in got
            continue
        n_valid += 1
        rules = _py_tags(app, catalog_rows)
        statuses = []
        for rule in rules:
            rid = rule.rule_id
            if rid == "U-001":
                a = app.get("applicant")
                statuses.append("PASS" if isinstance(a, str) and a.strip() else "FLAG")
            elif rid in RU.NB_VALUE_RULES:
                m = _py_money(app.get("estimatedvalueofwork"))
                statuses.append("FLAG" if m is not None and m > 5000 else "FAIL")
            elif rid in RU.PV_PLANMAKER_RULES:
                p = app.get("planmaker")
                statuses.append("FLAG" if isinstance(p, str) and p.strip() else "FAIL")
            else:
                statuses.append("FLAG")
        out = got[r.permit_id]
        assert out.finding_ids == [x.rule_id for x in rules], r.permit_id
        assert out.finding_statuses == statuses, r.permit_id
        req_fail = any(s == "FAIL" and x.required for s, x in zip(statuses, rules))
        assert out.overall_status == ("INCOMPLETE" if req_fail else "REVIEW" if statuses else "READY")
    assert n_valid == len(got)


def test_rule_rates_cover_catalogue(spark, base):
    rates = A.rule_outcome_rates(spark, base).collect()
    assert len(rates) == read_table(spark, base, "rule_catalog").count()
    n_valid = A.valid(spark, base).count()
    assert {r.rule_id: r.n_applicable for r in rates}["U-001"] == n_valid


def test_rule_join_has_no_nested_loop(spark, base):
    plan = A.applicable_rules(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_scope_tags_are_worked_out_once(spark, base):
    plan = A.applicable_rules(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_distinct(") == 1
