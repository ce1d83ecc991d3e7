"""Plan-document review: upload limits, page budgets, reviewer requests and replies.

The reviewer itself is outside Spark: one job builds the request table, the
replies come back as a table, and these operators turn them into findings.
Everything is keyed by permit; the per-permit windows (files of one upload,
findings of one reply) are small by nature, and all roll-ups are aggregates
on the permit key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from permitwise.functions import json_values as J
from permitwise.functions.text import is_blank, strip_ends
from permitwise.operators.rules import by_permit

MAX_FILES = 10
MAX_FILE_BYTES = 50 * 1024 * 1024
PAGE_BUDGET = 10

# File suffix → (kind, MIME type).
FILE_KINDS = {
    "pdf": ("pdf", "application/pdf"),
    "png": ("image", "image/png"),
    "jpg": ("image", "image/jpeg"),
    "jpeg": ("image", "image/jpeg"),
    "webp": ("image", "image/webp"),
}

STATUSES = ["PASS", "FLAG", "FAIL", "N/A"]
RULE_ID_PATTERN = r"[A-Z]{1,3}-[0-9]{3}"
# Pattern tier: an "id" then a "status" field, tolerating missing quotes and bracketed ids.
ITEM_PATTERN = (
    r'(?i)"id"\s*:\s*"?\s*\[?\s*([A-Za-z]{1,3}-[0-9]{3})\s*\]?\s*"?\s*,\s*"status"\s*:\s*"?\s*(PASS|FAIL|FLAG|N/A|NA)'
)

FALLBACK_NOTES = {
    "no_files": "No plan files were uploaded, so only the record was checked.",
    "no_pages": "No readable plan pages were available for review.",
    "call_failed": "The document reviewer did not return a usable reply.",
    "unparseable": "The reviewer's reply could not be read.",
    "quota_spent": "The day's review quota was spent, so the plan files were not read.",
}
TRUNCATION_NOTE = f"Only the first {PAGE_BUDGET} pages were reviewed."


def file_kinds(plan_files: DataFrame) -> DataFrame:
    """Add suffix, kind, mime and warning to each manifest row."""
    seg = F.substring_index(F.col("path"), "/", -1)
    suffix = F.when(seg.contains("."), F.lower(F.substring_index(seg, ".", -1))).otherwise(F.lit(""))
    kind = F.lit("unsupported")
    mime = F.lit(None).cast("string")
    for suf, (k, m) in FILE_KINDS.items():
        kind = F.when(F.col("suffix") == suf, F.lit(k)).otherwise(kind)
        mime = F.when(F.col("suffix") == suf, F.lit(m)).otherwise(mime)
    warning = (
        F.when(~F.col("present"), "missing")
        .when(F.col("kind") == "unsupported", "unsupported")
        .when(~F.col("readable") | ((F.col("kind") == "pdf") & F.col("pages").isNull()), "unreadable")
    )
    return (
        plan_files.withColumn("suffix", suffix)
        .withColumn("kind", kind)
        .withColumn("mime", mime)
        .withColumn("warning", warning)
    )


def submission_limits(apps: DataFrame, plan_files: DataFrame, max_files: int = MAX_FILES, max_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    per = plan_files.groupBy("permit_id").agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("max_length"))
    j = apps.select("permit_id").join(by_permit(per), "permit_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("int")
    reason = F.when(n > max_files, "too_many_files").when(F.coalesce(F.col("max_length") > max_bytes, F.lit(False)), "file_too_large")
    return j.select(
        "permit_id",
        n.alias("n_files"),
        "max_length",
        reason.alias("reason"),
        reason.isNull().alias("accepted"),
        (reason.isNull() & (n >= 1)).alias("extraction_ok"),
    )


def page_budget(kinds: DataFrame, budget: int = PAGE_BUDGET) -> DataFrame:
    """Pages granted per file in upload order, at most ``budget`` per permit.

    With cost = pages for a good pdf, 1 for a good image and 0 otherwise, the
    greedy grant leaves min(budget, sum of earlier costs) pages used before
    each file, so a running sum over the permit's files is exact.
    """
    good = F.col("warning").isNull()
    cost = F.when(good & (F.col("kind") == "pdf"), F.greatest(F.col("pages"), F.lit(0))).when(good & (F.col("kind") == "image"), 1).otherwise(0)
    w = Window.partitionBy("permit_id").orderBy("position")
    used = F.least(F.lit(budget), F.coalesce(F.sum("_cost").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    staged = kinds.withColumn("_cost", cost.cast("bigint")).withColumn("_used", used)
    skipped = F.col("_used") >= budget
    granted = F.when(skipped, 0).otherwise(F.least(F.col("_cost"), F.lit(budget) - F.col("_used"))).cast("int")
    out = staged.withColumn("skipped", skipped).withColumn("granted_pages", granted)
    return out.withColumn("truncated", F.max(F.col("skipped").cast("int")).over(Window.partitionBy("permit_id")) == 1).drop("_cost", "_used")


def dedupe_replies(replies: DataFrame) -> DataFrame:
    """One reply row per (permit, task); repeated rows are copies."""
    return replies.dropDuplicates(["permit_id", "task"])


def parse_review_replies(replies: DataFrame) -> DataFrame:
    """Tiered parse of check replies: (permit_id, tier, items as [id, status, description, rationale])."""
    usable = replies.filter((F.col("task") == "check") & F.col("error").isNull() & F.col("reply").isNotNull())
    p = usable.withColumn("_p", J.parse_items_udf(F.col("reply")))
    json_items = J.parsed_items(F.col("_p.items"))
    ids = F.regexp_extract_all(F.col("reply"), F.lit(ITEM_PATTERN), 1)
    sts = F.regexp_extract_all(F.col("reply"), F.lit(ITEM_PATTERN), 2)
    pattern_items = F.zip_with(ids, sts, lambda i, s: F.array(i, s, F.lit(None).cast("string"), F.lit(None).cast("string")))
    tier = F.when(F.col("_p.tier").isNotNull(), F.col("_p.tier")).when(F.size(ids) > 0, F.lit(3))
    items = F.when(F.col("_p.tier").isNotNull(), json_items).when(F.size(ids) > 0, pattern_items)
    return p.select("permit_id", tier.cast("int").alias("tier"), items.alias("items"))


def reply_summary(parsed: DataFrame) -> DataFrame:
    items = F.coalesce(F.col("items"), F.array().cast("array<array<string>>"))
    return parsed.select(
        "permit_id",
        "tier",
        F.size(items).cast("int").alias("n_items"),
        F.transform(items, lambda x: x[0]).alias("ids"),
        F.transform(items, lambda x: x[1]).alias("statuses"),
    )


def canonical_id(raw: Column) -> Column:
    found = F.regexp_extract(raw, RULE_ID_PATTERN, 0)
    return F.when(raw.isNull(), F.lit("?")).when(found != "", found).otherwise(strip_ends(raw))


def canonical_status(raw: Column) -> Column:
    s = F.upper(strip_ends(raw))
    return F.when(s.isin(STATUSES), s).otherwise(F.lit("FLAG"))


def normalize_findings(parsed: DataFrame, applicable: DataFrame) -> DataFrame:
    """One row per parsed item: canonical id and status, applicability and description."""
    items = parsed.filter(F.col("tier").isNotNull()).select(
        "permit_id", F.posexplode("items").alias("item_index", "it")
    )
    norm = items.select(
        "permit_id",
        F.col("item_index").cast("int"),
        canonical_id(F.col("it")[0]).alias("finding_id"),
        canonical_status(F.col("it")[1]).alias("status"),
        F.col("it")[2].alias("_desc"),
        F.col("it")[3].alias("rationale"),
    )
    rules = applicable.select("permit_id", F.col("rule_id").alias("finding_id"), F.col("description").alias("_rule_desc"), "required", "position")
    j = norm.join(by_permit(rules), ["permit_id", "finding_id"], "left")
    return j.select(
        "permit_id",
        "item_index",
        "finding_id",
        "status",
        F.col("_rule_desc").isNotNull().alias("is_applicable"),
        F.coalesce(F.col("_rule_desc"), F.col("_desc"), F.lit("")).alias("description"),
        F.coalesce(F.col("rationale"), F.lit("")).alias("rationale"),
        F.coalesce(F.col("required"), F.lit(True)).alias("required"),
    )


def backfill_findings(parsed: DataFrame, normalized: DataFrame, applicable: DataFrame) -> DataFrame:
    """Items in reply order, then a FLAG for each applicable rule no item names, in catalogue order."""
    replied = parsed.filter(F.col("tier").isNotNull()).select("permit_id", F.size(F.coalesce("items", F.array())).alias("_n"))
    named = normalized.select("permit_id", F.col("finding_id").alias("rule_id")).distinct()
    missing = (
        applicable.join(by_permit(replied), "permit_id")
        .join(by_permit(named), ["permit_id", "rule_id"], "left_anti")
        .withColumn("_k", F.row_number().over(Window.partitionBy("permit_id").orderBy("position")))
    )
    filled = missing.select(
        "permit_id",
        (F.col("_n") + F.col("_k") - 1).cast("int").alias("ordinal"),
        F.col("rule_id").alias("finding_id"),
        F.lit("FLAG").alias("status"),
        F.lit(True).alias("backfilled"),
        "description",
        F.lit("Not addressed by the reviewer; needs a manual check.").alias("rationale"),
        "required",
        F.lit(True).alias("is_applicable"),
    )
    given = normalized.select(
        "permit_id",
        F.col("item_index").alias("ordinal"),
        "finding_id",
        "status",
        F.lit(False).alias("backfilled"),
        "description",
        "rationale",
        "required",
        "is_applicable",
    )
    return given.unionByName(filled)


def answered_checks(replies: DataFrame) -> DataFrame:
    """Whether the reviewer answered, per permit: permit_id and answered. The replies' long texts stay behind."""
    answered = (F.col("error").isNull() & F.col("reply").isNotNull()).alias("answered")
    return dedupe_replies(replies.filter(F.col("task") == "check").select("permit_id", "task", answered)).drop("task")


def review_fallback(accepted_valid: DataFrame, plan_files: DataFrame, budget: DataFrame, answered: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per accepted valid application: why the metadata check is used instead of the reviewer, if it is.

    What is known of a permit is grouped first and joined once, since each
    further join would hold two more sorted inputs in the same task.
    """
    known = plan_files.select("permit_id", F.lit(True).alias("_files"))
    for rows in (
        budget.select("permit_id", F.col("granted_pages").alias("_pages")),
        answered.select("permit_id", F.col("answered").alias("_reply_ok")),
        parsed.select("permit_id", F.col("tier").alias("_tier")),
    ):
        known = known.unionByName(rows, allowMissingColumns=True)
    per = known.groupBy("permit_id").agg(
        F.max("_files").alias("_files"), F.sum("_pages").alias("_pages"), F.max("_reply_ok").alias("_reply_ok"), F.max("_tier").alias("_tier")
    )
    j = accepted_valid.select("permit_id").join(by_permit(per), "permit_id", "left")
    reason = (
        F.when(F.col("_files").isNull(), "no_files")
        .when(F.coalesce(F.col("_pages"), F.lit(0)) < 1, "no_pages")
        .when(~F.coalesce(F.col("_reply_ok"), F.lit(False)), "call_failed")
        .when(F.col("_tier").isNull(), "unparseable")
    )
    return j.select("permit_id", reason.isNotNull().alias("metadata_mode"), reason.alias("fallback_reason"))


def parse_extraction_replies(replies: DataFrame) -> DataFrame:
    ext = replies.filter(F.col("task") == "extract")
    failed = F.col("error").isNotNull() | F.col("reply").isNull()
    p = ext.withColumn("_p", F.when(~failed, J.parse_reply_object_udf(F.col("reply"))))
    reason = F.when(failed, "call_failed").otherwise(F.col("_p.reason"))
    return p.select(
        "permit_id",
        reason.isNull().alias("ok"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("_p.n_keys")).alias("n_keys"),
        F.when(reason.isNull(), J.parsed_fields(F.col("_p.fields"))).alias("fields"),
    )


def text_field(fields: Column, key: str) -> Column:
    v = J.string_value(fields, key)
    return F.when(~is_blank(v), strip_ends(v))
