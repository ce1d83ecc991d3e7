"""Application jobs: ingest, field coercion, scope tags and metadata rule checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from permitwise.functions import json_values as J
from permitwise.operators import rules as RU
from permitwise.schema import WORK_FLAGS
from permitwise.session import checkpoint_root, stage_dir
from permitwise.sources.applications import ingest, valid_applications
from permitwise.sources.sinks import write_strict_json
from permitwise.sources.tables import read_table


def ingested(spark: SparkSession, base: str) -> DataFrame:
    return ingest(read_table(spark, base, "applications"))


def valid(spark: SparkSession, base: str) -> DataFrame:
    return valid_applications(ingested(spark, base))


def catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "rule_catalog")


def ingest_applications(spark: SparkSession, base: str) -> DataFrame:
    """Every submitted body: valid or not, why not, key count and the two class fields."""
    df = ingested(spark, base)
    f = F.col("fields")
    return df.select(
        "permit_id",
        "submitted_ts",
        "is_valid",
        "reject_reason",
        "n_keys",
        J.string_value(f, "commercialresidential").alias("commercialresidential"),
        J.string_value(f, "buildingpermittype").alias("buildingpermittype"),
    )


def coerce_flags(spark: SparkSession, base: str) -> DataFrame:
    """Each present work flag of each valid application in the scoring and rule-tag dialects."""
    f, k = F.col("fields"), F.col("flag")
    names = F.array(*[F.lit(n) for n in WORK_FLAGS])
    return (
        valid(spark, base)
        .select("permit_id", "fields", F.explode(names).alias("flag"))
        .filter(J.present(f, k))
        .select("permit_id", "flag", J.score_flag(f, k).cast("int").alias("score_flag"), J.tag_flag(f, k).alias("tag_flag"))
    )


def coerce_money(spark: SparkSession, base: str) -> DataFrame:
    """Each valid application's estimated value of work as a number."""
    v = J.money_value(F.col("fields"))
    return valid(spark, base).select("permit_id", v.alias("value"), F.coalesce(v > RU.VALUE_THRESHOLD, F.lit(False)).alias("exceeds_5000"))


def tagged(spark: SparkSession, base: str) -> DataFrame:
    return RU.with_tags(valid(spark, base))


def active_tags(spark: SparkSession, base: str) -> DataFrame:
    """Scope tags of each valid application."""
    return tagged(spark, base).select("permit_id", "tags")


def rule_pairs(spark: SparkSession, base: str) -> DataFrame:
    return RU.applicable_rules(tagged(spark, base), catalog(spark, base))


def applicable_rules(spark: SparkSession, base: str) -> DataFrame:
    """Each valid application paired with every rule that applies to it."""
    return rule_pairs(spark, base).select("permit_id", "rule_id", "position", "required")


def findings(spark: SparkSession, base: str) -> DataFrame:
    return RU.metadata_findings(rule_pairs(spark, base))


def metadata_findings(spark: SparkSession, base: str) -> DataFrame:
    """Status and rationale of each applicable rule from the record alone."""
    return findings(spark, base).select("permit_id", "rule_id", "position", "status", "rationale")


def overall_verdict(spark: SparkSession, base: str) -> DataFrame:
    """One verdict per valid application."""
    return RU.overall_verdict(valid(spark, base), findings(spark, base))


REPORT_COLUMNS = [
    "permit_id",
    "overall_status",
    "permit_summary",
    "metadata_mode",
    "finding_ids",
    "finding_statuses",
    "n_pass",
    "n_flag",
    "n_fail",
]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("permit_id", T.LongType()),
        T.StructField("overall_status", T.StringType()),
        T.StructField("permit_summary", T.StringType()),
        T.StructField("metadata_mode", T.BooleanType()),
        T.StructField("finding_ids", T.ArrayType(T.StringType())),
        T.StructField("finding_statuses", T.ArrayType(T.StringType())),
        T.StructField("n_pass", T.IntegerType()),
        T.StructField("n_flag", T.IntegerType()),
        T.StructField("n_fail", T.IntegerType()),
        T.StructField(
            "findings",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("description", T.StringType()),
                        T.StructField("status", T.StringType()),
                        T.StructField("rationale", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("warnings", T.ArrayType(T.StringType())),
    ]
)


def metadata_reports(spark: SparkSession, base: str) -> DataFrame:
    return RU.metadata_reports(valid(spark, base), findings(spark, base))


def check_permits(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Check every valid application from its record alone and write one JSON report each.

    The nested reports (verdict, summary, mode, ordered findings with
    descriptions and rationales, warnings) are written as JSON lines; the
    returned table is the flat summary read back from them.
    """
    path = out or stage_dir(spark, "check_reports")
    checkpoint_root(spark)
    # The parsed records feed both the rule join and the report; parse them once.
    parsed = valid(spark, base).select("permit_id", "fields").checkpoint()
    findings = RU.metadata_findings(RU.applicable_rules(RU.with_tags(parsed), catalog(spark, base)))
    write_strict_json(RU.metadata_reports(parsed, findings), path)
    return spark.read.schema(REPORT_SCHEMA).json(path).select(*REPORT_COLUMNS)


def finding_counts(spark: SparkSession, base: str) -> DataFrame:
    """Finding and verdict counts by applicant class."""
    reports = metadata_reports(spark, base)
    cls = valid(spark, base).select("permit_id", J.string_value(F.col("fields"), "commercialresidential").alias("_c"))
    from permitwise.functions.text import strip_ends

    return (
        reports.join(cls, "permit_id")
        .groupBy(strip_ends(F.col("_c")).alias("class"), "overall_status")
        .agg(
            F.count(F.lit(1)).alias("n_permits"),
            F.sum("n_pass").cast("bigint").alias("n_pass"),
            F.sum("n_flag").cast("bigint").alias("n_flag"),
            F.sum("n_fail").cast("bigint").alias("n_fail"),
        )
    )


def rule_outcome_rates(spark: SparkSession, base: str) -> DataFrame:
    """How often each catalogue rule applies and how the metadata check rates it."""
    per = findings(spark, base).groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("n_applicable"),
        F.count_if(F.col("status") == "PASS").alias("n_pass"),
        F.count_if(F.col("status") == "FLAG").alias("n_flag"),
        F.count_if(F.col("status") == "FAIL").alias("n_fail"),
    )
    out = catalog(spark, base).select("rule_id", "position").join(per, "rule_id", "left")
    n = F.coalesce(F.col("n_applicable"), F.lit(0))
    return out.select(
        "rule_id",
        "position",
        n.alias("n_applicable"),
        F.coalesce(F.col("n_pass"), F.lit(0)).alias("n_pass"),
        F.coalesce(F.col("n_flag"), F.lit(0)).alias("n_flag"),
        F.coalesce(F.col("n_fail"), F.lit(0)).alias("n_fail"),
        F.when(n > 0, F.col("n_fail") / n).alias("fail_share"),
    )
