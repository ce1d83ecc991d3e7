"""Jobs over the permit export: typing, cleaning and wait-time reports.

Each job takes a ``SparkSession`` and the base folder holding the tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permitwise.functions.text import extract_region as region_expr
from permitwise.operators import cleaning
from permitwise.schema import CURRENCY_COLS, DATE_COLS, FLAG_COLS, NUMERIC_COLS, WORK_FLAGS
from permitwise.session import stage_dir
from permitwise.sources.sinks import write_stage
from permitwise.sources.tables import read_permit_csv, read_table


def permit_exports(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "permit_exports")


def clean_permit_table(spark: SparkSession, base: str, keep_pending: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Clean permits; ``keep`` names the export columns to type besides the dates (all if None)."""
    return cleaning.clean_permits(permit_exports(spark, base), keep_pending=keep_pending, keep=keep)


def clean_permits(spark: SparkSession, base: str, out: str | None = None, csv: str | None = None, keep_pending: bool = False) -> DataFrame:
    """Write the clean permit table, partitioned by filing year, and return it.

    Reads the landed export, or the CSV export at ``csv``.
    """
    raw = read_permit_csv(spark, csv) if csv else permit_exports(spark, base)
    table = cleaning.clean_permits(raw, keep_pending=keep_pending)
    return write_stage(table, out or stage_dir(spark, "clean_permits"), ["filed_year"]).select(table.columns)


def parse_currency_columns(spark: SparkSession, base: str) -> DataFrame:
    """The three currency columns of every exported row as numbers."""
    return cleaning.type_permits(permit_exports(spark, base), CURRENCY_COLS).select("permit_id", *CURRENCY_COLS)


def parse_date_columns(spark: SparkSession, base: str) -> DataFrame:
    """The four month/day/year dates of every exported row as dates."""
    return cleaning.type_permits(permit_exports(spark, base), DATE_COLS).select("permit_id", *DATE_COLS)


def parse_flag_columns(spark: SparkSession, base: str) -> DataFrame:
    """The eighteen Y/N flags of every exported row as non-null booleans."""
    return cleaning.type_permits(permit_exports(spark, base), FLAG_COLS).select("permit_id", *FLAG_COLS)


def parse_numeric_columns(spark: SparkSession, base: str) -> DataFrame:
    """The eight area and count columns of every exported row as numbers."""
    return cleaning.type_permits(permit_exports(spark, base), NUMERIC_COLS).select("permit_id", *NUMERIC_COLS)


def wait_targets(spark: SparkSession, base: str) -> DataFrame:
    """Wait, same-day label, log target and the keep decision of every exported row."""
    typed = cleaning.type_permits(permit_exports(spark, base), [])
    return cleaning.with_wait_targets(typed).select(
        "permit_id", "wait_days_raw", "is_fast_track", "log_target", "kept"
    )


def filing_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Filing year, month and Monday-based weekday of every exported row."""
    typed = cleaning.type_permits(permit_exports(spark, base), [])
    return typed.select("permit_id", *cleaning.filing_calendar_columns())


def extract_region(spark: SparkSession, base: str) -> DataFrame:
    """Locality name of every exported row, from its job address or job location."""
    raw = permit_exports(spark, base)
    return raw.select("permit_id", region_expr("jobaddress", "joblocation").alias("region"))


def cleaning_audit(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of one cleaning run."""
    return cleaning.cleaning_audit(permit_exports(spark, base))


def wait_profile(spark: SparkSession, base: str) -> DataFrame:
    """Wait statistics and same-day share over all clean permits."""
    return cleaning.wait_profile(clean_permit_table(spark, base, keep=[]))


def wait_profile_by_class_year(spark: SparkSession, base: str) -> DataFrame:
    """How long permits wait and what share is issued the same day, by class and filing year."""
    clean = clean_permit_table(spark, base, keep=["commercialresidential"])
    return cleaning.wait_profile_by(clean, ["commercialresidential", "filed_year"])


def wait_profile_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Wait statistics per locality."""
    clean = clean_permit_table(spark, base, keep=["jobaddress", "joblocation"]).withColumn("region", region_expr("jobaddress", "joblocation"))
    return cleaning.wait_profile_by(clean, ["region"], with_mean=False)


def fast_track_rate_by_flag(spark: SparkSession, base: str) -> DataFrame:
    """Same-day share and median review wait for each kind of work."""
    return cleaning.fast_track_rate_by_flag(clean_permit_table(spark, base, keep=WORK_FLAGS))


def trainable_split_counts(spark: SparkSession, base: str) -> DataFrame:
    """Trainable permits per temporal split."""
    from permitwise.operators.features import temporal_split, trainable_rows

    rows = temporal_split(trainable_rows(clean_permit_table(spark, base, keep=[])))
    return (
        rows.filter(F.col("split").isNotNull())
        .groupBy("split")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("is_fast_track").cast("bigint").alias("n_fast_track"),
            F.sum("wait_days").cast("bigint").alias("sum_wait"),
            F.count_if(F.col("is_fast_track") == 0).alias("n_review"),
        )
    )


def approx_wait_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate p50, p90 and p99 wait per filing year."""
    return cleaning.approx_wait_quantiles(clean_permit_table(spark, base, keep=[]))


def issue_curves(spark: SparkSession, base: str) -> DataFrame:
    """Per class, what share of permits still waits after any number of days, counting those not issued yet.

    A permit without an issue date by the latest filing date was watched up to
    that date; it counts as waiting until then and not at all after.
    """
    latest = cleaning.type_permits(permit_exports(spark, base), ["createddate"]).agg(F.max("createddate")).first()[0]
    end = F.lit(latest).cast("date")
    issued = F.col("issuedate").isNotNull() & (F.col("issuedate") <= end)
    rows = clean_permit_table(spark, base, keep_pending=True, keep=["commercialresidential"]).filter("createddate is not null")
    days = F.when(issued, F.datediff("issuedate", "createddate")).otherwise(F.datediff(end, "createddate")).alias("wait_days")
    # One row per class and day is left before any window.
    counted = rows.groupBy("commercialresidential", days).agg(F.count(F.lit(1)).alias("n"), F.count_if(issued).alias("n_issued"))
    group = Window.partitionBy("commercialresidential")
    watched = counted.withColumn("n_watched", F.sum("n").over(group.orderBy(F.desc("wait_days")))).filter("n_issued > 0")
    share = F.product(1 - F.col("n_issued") / F.col("n_watched")).over(group.orderBy("wait_days"))
    return watched.select("commercialresidential", "wait_days", "n_watched", "n_issued", share.alias("share_waiting"))
