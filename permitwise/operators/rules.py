"""Submittal rule checks over application tables.

An application's scope tags come from its class, work flags and permit-type
text. A rule applies when its scope is empty or shares a tag with the
application. That overlap test is turned into an equi-join: both sides are
exploded to one row per tag (an empty scope becomes a catch-all tag that
every application carries), joined on the tag, and each (application, rule)
pair is kept only on its smallest shared tag, so no pair repeats and no
de-duplication shuffle is needed. The catalogue is the side that is broadcast:
left to measured sizes, the applications' tags, which compress well, would be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitwise.functions import json_values as J
from permitwise.functions.text import is_blank, strip_ends

# Extra tags implied by the two standard classes.
RESIDENTIAL_TAGS = ["R-3 Dwelling", "Single Family Dwelling", "SFD"]
COMMERCIAL_TAGS = ["Store", "Office", "Hotel", "Multi-Family"]

# Work flags that add their own name as a tag (the two solar flags add both solar tags).
TAG_FLAGS = ["newbuilding", "addition", "alteration", "electricalwork", "plumbingwork", "demolition", "pool", "fence"]
SOLAR_TAGS = ["solar", "solarvpinstallation"]

# Substrings of the lower-cased permit type and the tags they add.
TYPE_KEYWORDS = [
    ("new building", ["newbuilding"]),
    ("addition", ["addition"]),
    ("alteration", ["alteration"]),
    ("demolition", ["demolition"]),
    ("solar", SOLAR_TAGS),
    ("pool", ["pool"]),
    ("fence", ["fence"]),
    ("electrical", ["electricalwork"]),
    ("plumbing", ["plumbingwork"]),
]

# Tag standing for "every application" on rules with an empty scope.
ALL_TAG = "\u0000all"

NB_VALUE_RULES = ["NB-001", "NB-002", "NB-003"]
PV_PLANMAKER_RULES = ["PV-001", "PV-002", "PV-003", "PV-005"]
VALUE_THRESHOLD = 5000.0

METADATA_NOTICE = "Checked from the application record only; upload plan documents for a full plan review."


def active_tags(fields: Column) -> Column:
    """Sorted distinct scope tags of one parsed application."""
    cls = F.when(J.present(fields, "commercialresidential"), strip_ends(J.vtext(fields, "commercialresidential")))
    parts = [F.when(cls != "", F.array(cls))]
    parts.append(F.when(cls == "Residential", F.array(*[F.lit(t) for t in RESIDENTIAL_TAGS])))
    parts.append(F.when(cls == "Commercial", F.array(*[F.lit(t) for t in COMMERCIAL_TAGS])))
    for flag in TAG_FLAGS:
        parts.append(F.when(J.tag_flag(fields, flag), F.array(F.lit(flag))))
    solar = J.tag_flag(fields, "solar") | J.tag_flag(fields, "solarvpinstallation")
    parts.append(F.when(solar, F.array(*[F.lit(t) for t in SOLAR_TAGS])))
    ptype = F.lower(F.when(J.present(fields, "buildingpermittype"), J.vtext(fields, "buildingpermittype")))
    for word, tags in TYPE_KEYWORDS:
        parts.append(F.when(F.coalesce(ptype.contains(word), F.lit(False)), F.array(*[F.lit(t) for t in tags])))
    arrays = [F.coalesce(p, F.array().cast("array<string>")) for p in parts]
    return F.array_sort(F.array_distinct(F.flatten(F.array(*arrays))))


def with_tags(valid: DataFrame) -> DataFrame:
    """Add the scope tags and the three record facts the metadata check reads.

    Only these small columns travel through the rule join; the parsed record
    itself stays behind.
    """
    f = F.col("fields")
    return valid.select(
        "*",
        active_tags(f).alias("tags"),
        F.coalesce(~is_blank(J.string_value(f, "applicant")), F.lit(False)).alias("applicant_ok"),
        F.coalesce(~is_blank(J.string_value(f, "planmaker")), F.lit(False)).alias("planmaker_ok"),
        F.coalesce(J.money_value(f) > VALUE_THRESHOLD, F.lit(False)).alias("value_ok"),
    )


def applicable_rules(tagged: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (application, applicable rule) with the rule's columns and the application's fields."""
    scope = F.when(F.size("applies_to") == 0, F.array(F.lit(ALL_TAG))).otherwise(F.col("applies_to"))
    rules = catalog.select(
        F.col("rule_id"),
        F.col("position"),
        F.col("required"),
        F.col("description"),
        F.col("section"),
        scope.alias("scope"),
    ).withColumn("tag", F.explode("scope"))
    apps = tagged.select("permit_id", "tags", "applicant_ok", "planmaker_ok", "value_ok").withColumn("_tags", F.concat(F.col("tags"), F.array(F.lit(ALL_TAG))))
    # Every application has a tag; a plain explode would check that first, and work out the tags once more for it.
    apps = apps.withColumn("tag", F.explode_outer("_tags"))
    pairs = apps.join(F.broadcast(rules), "tag")
    first_shared = F.array_min(F.array_intersect(F.col("_tags"), F.col("scope")))
    return pairs.filter(F.col("tag") == first_shared).drop("tag", "_tags", "scope")


def metadata_status(rule_id: Column, applicant_ok: Column, planmaker_ok: Column, value_ok: Column) -> tuple[Column, Column]:
    """(status, rationale) of one rule from the application record alone."""
    status = (
        F.when(rule_id == "U-001", F.when(applicant_ok, "PASS").otherwise("FLAG"))
        .when(rule_id.isin(NB_VALUE_RULES), F.when(value_ok, "FLAG").otherwise("FAIL"))
        .when(rule_id.isin(PV_PLANMAKER_RULES), F.when(planmaker_ok, "FLAG").otherwise("FAIL"))
        .otherwise("FLAG")
    )
    rationale = (
        F.when(rule_id == "U-001", F.when(applicant_ok, "The record names an applicant.").otherwise("The record names no applicant."))
        .when(rule_id == "U-002", "Ownership evidence cannot be confirmed from the record.")
        .when(
            rule_id.isin(NB_VALUE_RULES),
            F.when(value_ok, "A plausible value of work is stated; the drawings still need a plan review.").otherwise(
                "The value of work is missing or too low for a new building."
            ),
        )
        .when(
            rule_id.isin(PV_PLANMAKER_RULES),
            F.when(planmaker_ok, "A plan designer is named; the solar sheets still need a plan review.").otherwise(
                "No plan designer is named, so the solar sheets are likely missing."
            ),
        )
        .otherwise("Needs a review of the plan documents.")
    )
    return status, rationale


def metadata_findings(pairs: DataFrame) -> DataFrame:
    status, rationale = metadata_status(F.col("rule_id"), F.col("applicant_ok"), F.col("planmaker_ok"), F.col("value_ok"))
    return pairs.withColumn("status", status).withColumn("rationale", rationale)


def verdict(has_required_fail: Column, has_fail_or_flag: Column) -> Column:
    return F.when(has_required_fail, "INCOMPLETE").when(has_fail_or_flag, "REVIEW").otherwise("READY")


def overall_verdict(valid: DataFrame, findings: DataFrame) -> DataFrame:
    """One verdict per valid application; an application without findings is READY."""
    per = findings.groupBy("permit_id").agg(
        F.bool_or((F.col("status") == "FAIL") & F.col("required")).alias("has_required_fail"),
        F.bool_or(F.col("status").isin("FAIL", "FLAG")).alias("has_fail_or_flag"),
    )
    out = valid.select("permit_id").join(per, "permit_id", "left")
    req = F.coalesce(F.col("has_required_fail"), F.lit(False))
    any_ = F.coalesce(F.col("has_fail_or_flag"), F.lit(False))
    return out.select("permit_id", req.alias("has_required_fail"), any_.alias("has_fail_or_flag"), verdict(req, any_).alias("overall_status"))


def text_or_unknown(fields: Column, key: str) -> Column:
    return F.coalesce(F.when(J.present(fields, key), J.vtext(fields, key)), F.lit("Unknown"))


def permit_summary(fields: Column) -> Column:
    return F.format_string(
        "%s permit: type %s", text_or_unknown(fields, "commercialresidential"), text_or_unknown(fields, "buildingpermittype")
    )


def by_permit(rows: DataFrame) -> DataFrame:
    """Rows to join on the permit by sorting both sides.

    Findings are so alike that they compress to little; judged by that size they
    would be broadcast, and unpacked in the driver's memory.
    """
    return rows.hint("merge")


def roll_up_findings(findings: DataFrame) -> DataFrame:
    """Per permit: ordered findings, their ids and statuses, and counts."""
    item = F.struct("position", "rule_id", "description", "status", "rationale", "required")
    per = findings.groupBy("permit_id").agg(F.sort_array(F.collect_list(item)).alias("_f"))
    return per.select(
        "permit_id",
        F.transform("_f", lambda x: F.struct(x["rule_id"].alias("id"), x["description"].alias("description"), x["status"].alias("status"), x["rationale"].alias("rationale"))).alias("findings"),
        F.transform("_f", lambda x: x["rule_id"]).alias("finding_ids"),
        F.transform("_f", lambda x: x["status"]).alias("finding_statuses"),
        F.exists("_f", lambda x: (x["status"] == "FAIL") & x["required"]).alias("_req_fail"),
    )


def count_status(statuses: Column, s: str) -> Column:
    return F.size(F.filter(statuses, lambda x: x == s)).cast("int")


def metadata_reports(valid: DataFrame, findings: DataFrame) -> DataFrame:
    """One nested metadata-mode report per valid application, with flat summary columns."""
    rolled = roll_up_findings(findings)
    out = valid.select("permit_id", "fields").join(by_permit(rolled), "permit_id", "left")
    ids = F.coalesce(F.col("finding_ids"), F.array().cast("array<string>"))
    sts = F.coalesce(F.col("finding_statuses"), F.array().cast("array<string>"))
    n_pass, n_flag, n_fail = count_status(sts, "PASS"), count_status(sts, "FLAG"), count_status(sts, "FAIL")
    return out.select(
        "permit_id",
        verdict(F.coalesce(F.col("_req_fail"), F.lit(False)), (n_flag + n_fail) > 0).alias("overall_status"),
        permit_summary(F.col("fields")).alias("permit_summary"),
        F.lit(True).alias("metadata_mode"),
        ids.alias("finding_ids"),
        sts.alias("finding_statuses"),
        n_pass.alias("n_pass"),
        n_flag.alias("n_flag"),
        n_fail.alias("n_fail"),
        F.col("findings"),
        F.array(F.lit(METADATA_NOTICE)).alias("warnings"),
    )
