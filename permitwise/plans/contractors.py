"""Contractor jobs: key parsing, point-in-time history, score and contractor reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitwise.operators import history as H
from permitwise.operators.identity import least_of_group
from permitwise.operators.year_sketches import span_quantiles, year_sketches, year_spans
from permitwise.plans.permits import clean_permit_table
from permitwise.schema import CONTRACTOR_COLS
from permitwise.session import checkpoint_root, stage_dir
from permitwise.sources.sinks import write_stage


def keyed_permits(spark: SparkSession, base: str) -> DataFrame:
    return H.with_contractor_key(clean_permit_table(spark, base, keep=CONTRACTOR_COLS))


def contractor_history(spark: SparkSession, base: str) -> DataFrame:
    return H.history_asof(keyed_permits(spark, base))


def parse_contractors(spark: SparkSession, base: str) -> DataFrame:
    """Name, licence, id and contractor key of every clean permit."""
    return keyed_permits(spark, base).select(
        "permit_id", "name", "licence", "contractor_id", "primary_name", "contractor_key"
    )


def contractor_history_asof(spark: SparkSession, base: str) -> DataFrame:
    """Each filing's contractor track record known strictly before its filing date."""
    return contractor_history(spark, base).select(
        "permit_id", "contractor_key", "volume", "avg_wait", "last_issue", "years_since"
    )


def contractor_quantile_scale(spark: SparkSession, base: str) -> DataFrame:
    """Exact 5th/95th percentile of contractor average wait used to scale the score."""
    return H.quantile_scale(contractor_history(spark, base))


def approx_contractor_quantile_scale(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Sketch-based 5th/95th percentile of contractor average wait, for very large histories."""
    return H.quantile_scale(contractor_history(spark, base), approx_accuracy=accuracy)


def contractor_wait_spans(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """How contractors' average waits spread over every span of filing years.

    One sketch per year is written to ``out``, or to a new folder below the
    session's checkpoint folder; all spans are answered from these sketches.
    """
    sketches = write_stage(year_sketches(contractor_history(spark, base), "avg_wait"), out or stage_dir(spark, "contractor_wait_sketches"))
    return span_quantiles(sketches, year_spans(sketches), {"p5": 0.05, "q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95})


def score_table(spark: SparkSession, base: str) -> DataFrame:
    """Scores of every clean permit.

    The history feeds both the fitted scale and the scores, so its narrow
    columns are checkpointed once (below spark.checkpoint.dir) and read twice.
    """
    checkpoint_root(spark)
    hist = (
        contractor_history(spark, base)
        .select("permit_id", "contractor_key", "createddate", "filed_year", "volume", "avg_wait", "years_since")
        .checkpoint()
    )
    return H.contractor_scores(hist, H.quantile_scale(hist))


def contractor_scores(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Score every clean permit's contractor and write the score table.

    The table is written (overwriting) to ``out``, or to a new folder below the
    session's checkpoint folder, and the written table is returned.
    """
    path = out or stage_dir(spark, "contractor_scores")
    return write_stage(score_table(spark, base), path)


def contractor_score_profile(spark: SparkSession, base: str) -> DataFrame:
    """Distribution of contractor scores over clean permits."""
    return H.score_profile(score_table(spark, base))


def contractor_year_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per contractor and filing year: filings, same-day count and mean wait."""
    return H.year_profile(keyed_permits(spark, base))


def top_contractors_by_volume(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ten busiest contractors of each filing year."""
    return H.top_by_volume(H.year_profile(keyed_permits(spark, base)), n)


def contractor_directory(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each contractor's track record and score for a permit filed on the latest filing date.

    Only outcomes issued before that date count; the score keeps the scale of
    ``contractor_scores``. The name is the one on the contractor's latest named permit.
    """
    columns = ["permit_id", "contractor_key", "name", "createddate", "issuedate", "wait_days", "filed_year"]
    keyed = write_stage(keyed_permits(spark, base).select(columns), stage_dir(spark, "keyed_permits"))
    today = F.lit(keyed.agg(F.max("createddate")).first()[0]).cast("date")
    known = (F.col("issuedate") < today) & F.col("wait_days").isNotNull()
    record = keyed.filter("contractor_key is not null").groupBy("contractor_key").agg(
        F.max_by("name", F.when(F.col("name").isNotNull(), F.struct("createddate", "permit_id"))).alias("name"),
        F.count_if(known).alias("volume"),
        F.avg(F.when(known, F.col("wait_days"))).alias("avg_wait"),
        F.max(F.when(known, F.col("issuedate"))).alias("last_issue"),
    )
    years = H.clip_keep_null(F.datediff(today, "last_issue") / F.lit(365.25), 0.0, H.MAX_YEARS_SINCE)
    rows = record.select("contractor_key", "volume", "avg_wait", years.alias("years_since"), today.alias("createddate"), F.lit(None).cast("long").alias("permit_id"))
    scored = H.contractor_scores(rows, H.quantile_scale(H.history_asof(keyed))).drop("permit_id")
    table = scored.join(record.select("contractor_key", "name"), "contractor_key")
    return write_stage(table.select("contractor_key", "name", "volume", "avg_wait", "years_since", "contractor_score"), out or stage_dir(spark, "contractor_directory"))


def resolve_contractors(spark: SparkSession, base: str) -> DataFrame:
    """Which licences and ids belong to one contractor, with its permits and their mean wait.

    Identifiers on one permit belong together, and so does all that such permits
    connect. The text ID, which an empty licence leaves behind, is no licence.
    """
    licence = F.when(F.upper("licence") != "ID", F.col("licence"))
    number = F.when(F.col("primary_name").isNotNull(), F.col("contractor_id"))
    found = keyed_permits(spark, base).select(F.coalesce(licence, number).alias("a"), F.coalesce(number, licence).alias("b"), "wait_days").filter("a is not null")
    # One row per pair of identifiers is left, however many permits the busiest contractor has.
    pairs = write_stage(found.groupBy("a", "b").agg(F.count("*").alias("n"), F.count("wait_days").alias("waits"), F.sum("wait_days").alias("days")), stage_dir(spark, "contractor_pairs"))
    groups = least_of_group(pairs.select("a", "b")).select(F.col("a").alias("identifier"), F.col("b").alias("least"))
    every = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "identifier")
    named = every.join(groups, "identifier", "left").select("identifier", F.coalesce("least", "identifier").alias("contractor"))
    permits = pairs.join(named, F.col("a") == F.col("identifier")).groupBy("contractor").agg(F.sum("n").alias("n_permits"), F.try_divide(F.sum("days"), F.sum("waits")).alias("mean_wait"))
    sizes = named.groupBy("contractor").agg(F.count("*").alias("n_identifiers"))
    return named.join(sizes, "contractor").join(permits, "contractor").select("identifier", "contractor", "n_identifiers", "n_permits", "mean_wait")
