"""Typing and cleaning of the raw permit export, and the wait-time profiles built on it.

The cleaning run keeps one row per exported line: cells are typed column by
column, the wait is ``issuedate - createddate`` in days, rows issued before
they were filed are data errors and are dropped, and permits never issued are
dropped unless pending permits are kept. Everything here is a projection or a
filter, so a cleaning run is a single map-only stage over the export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitwise.functions.text import (
    na_to_null,
    parse_currency,
    parse_mdy_date,
    parse_numeric,
    parse_yn_flag,
)
from permitwise.schema import (
    CURRENCY_COLS,
    DATE_COLS,
    FLAG_COLS,
    NUMERIC_COLS,
    TEXT_COLS,
    WORK_FLAGS,
)


def typed_columns(columns: list[str]) -> list[Column]:
    """Typed expressions for whichever export columns are present."""
    present = set(columns)
    out = [F.col("permit_id")]
    for c in TEXT_COLS:
        if c in present:
            out.append(na_to_null(c).alias(c))
    for c in DATE_COLS:
        if c in present:
            out.append(parse_mdy_date(c).alias(c))
    for c in FLAG_COLS:
        if c in present:
            out.append(parse_yn_flag(c).alias(c))
    for c in CURRENCY_COLS:
        if c in present:
            out.append(parse_currency(c).alias(c))
    for c in NUMERIC_COLS:
        if c in present:
            out.append(parse_numeric(c).alias(c))
    return out


# Columns every cleaning run needs: the row id and the two dates of the wait.
CORE_COLUMNS = ["createddate", "issuedate"]


def type_permits(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type the known columns of a raw export (only ``keep`` plus the dates, if given).

    The optimizer would prune unused expressions anyway; naming the needed
    columns also keeps the plan small to build and analyse.
    """
    cols = raw.columns if keep is None else [c for c in raw.columns if c in set(keep) | set(CORE_COLUMNS)]
    return raw.select(*typed_columns(cols))


def with_wait_targets(typed: DataFrame, keep_pending: bool = False) -> DataFrame:
    """Add ``wait_days_raw``, ``is_fast_track``, ``log_target`` and ``kept``."""
    wait = F.datediff("issuedate", "createddate")
    kept = ~F.coalesce(wait < 0, F.lit(False))
    if not keep_pending:
        kept = kept & F.col("issuedate").isNotNull()
    return typed.select(
        "*",
        wait.alias("wait_days_raw"),
        F.coalesce((wait == 0).cast("int"), F.lit(0)).alias("is_fast_track"),
        F.when(wait >= 0, F.log1p(wait.cast("double"))).alias("log_target"),
        kept.alias("kept"),
    )


def filing_calendar_columns(date_col: str = "createddate") -> list[Column]:
    d = F.col(date_col)
    return [
        F.year(d).alias("filed_year"),
        F.month(d).alias("filed_month"),
        F.weekday(d).alias("filed_dow"),
    ]


def clean_permits(raw: DataFrame, keep_pending: bool = False, keep: list[str] | None = None) -> DataFrame:
    """The clean permit table: typed columns, targets and filing calendar.

    Drops rows issued before filing, and rows never issued unless
    ``keep_pending``. Rows whose filing date is unreadable stay, with a null
    wait. ``keep`` limits the typed export columns to those a job needs.
    """
    typed = type_permits(raw, keep)
    wait = F.datediff("issuedate", "createddate")
    kept = ~F.coalesce(wait < 0, F.lit(False))
    if not keep_pending:
        kept = kept & F.col("issuedate").isNotNull()
    return typed.filter(kept).select(
        "*",
        wait.alias("wait_days_raw"),
        wait.alias("wait_days"),
        F.coalesce((wait == 0).cast("int"), F.lit(0)).alias("is_fast_track"),
        *filing_calendar_columns(),
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row counting raw, negative-wait, never-issued and clean rows."""
    typed = type_permits(raw.select("permit_id", "createddate", "issuedate"))
    wait = F.datediff("issuedate", "createddate")
    negative = F.coalesce(wait < 0, F.lit(False))
    never = ~negative & F.col("issuedate").isNull()
    return typed.agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(negative).alias("n_negative"),
        F.count_if(never).alias("n_never_issued"),
        F.count_if(~negative & ~never).alias("n_clean"),
    ).select(
        "n_raw",
        "n_negative",
        "n_never_issued",
        F.try_divide("n_never_issued", "n_raw").alias("never_issued_share"),
        "n_clean",
    )


def wait_profile(clean: DataFrame) -> DataFrame:
    """Min, median, mean, p90 and max wait plus the same-day share over clean rows.

    ``percentile`` is exact with linear interpolation and merges partial
    aggregates; wait days are whole numbers, so its value map stays small.
    """
    w = F.col("wait_days")
    return clean.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(w).alias("n_with_wait"),
        F.min(w).alias("min_wait"),
        F.percentile(w, 0.5).alias("median_wait"),
        F.avg(w).alias("mean_wait"),
        F.percentile(w, 0.9).alias("p90_wait"),
        F.max(w).alias("max_wait"),
        F.sum("is_fast_track").alias("_fast"),
    ).select(
        "n_rows",
        "n_with_wait",
        "min_wait",
        "median_wait",
        "mean_wait",
        "p90_wait",
        "max_wait",
        (F.col("_fast") / F.col("n_rows")).alias("fast_track_share"),
    )


def wait_profile_by(clean: DataFrame, keys: list[str], with_mean: bool = True) -> DataFrame:
    """Per-group wait profile: counts, interpolated median, mean and same-day share."""
    w = F.col("wait_days")
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count(w).alias("n_with_wait"),
        F.percentile(w, 0.5).alias("median_wait"),
    ]
    if with_mean:
        aggs.append(F.avg(w).alias("mean_wait"))
    aggs.append(F.sum("is_fast_track").alias("_fast"))
    return (
        clean.groupBy(*keys)
        .agg(*aggs)
        .withColumn("fast_track_share", F.col("_fast") / F.col("n_rows"))
        .drop("_fast")
    )


def fast_track_rate_by_flag(clean: DataFrame, flags: list[str] = WORK_FLAGS) -> DataFrame:
    """Same-day share and median review wait among permits with each work flag.

    All flags are folded in one global aggregate (partial aggregation keeps the
    shuffle at one row per task) and then unpivoted, so flags no permit carries
    still get a row.
    """
    aggs = []
    for f in flags:
        on = F.col(f)
        aggs += [
            F.count_if(on).alias(f"{f}__n"),
            F.sum(F.when(on, F.col("is_fast_track"))).alias(f"{f}__fast"),
            F.percentile(F.when(on & (F.col("is_fast_track") == 0), F.col("wait_days")), 0.5).alias(f"{f}__med"),
        ]
    wide = clean.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("flag"),
                    F.col(f"{f}__n").alias("n_rows"),
                    F.col(f"{f}__fast").alias("n_fast"),
                    F.col(f"{f}__med").alias("median_review_wait"),
                )
                for f in flags
            ]
        )
    ).alias("r")
    return wide.select(rows).select(
        "r.flag",
        "r.n_rows",
        F.when(F.col("r.n_rows") > 0, F.col("r.n_fast") / F.col("r.n_rows")).alias("fast_track_share"),
        "r.median_review_wait",
    )


def approx_wait_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per filing year: exact count and approximate p50, p90, p99 of wait days.

    ``percentile_approx`` keeps a bounded sketch per group, so the memory per
    year stays fixed however many permits a year holds.
    """
    w = F.col("wait_days")
    q = F.percentile_approx(w, [0.5, 0.9, 0.99], accuracy)
    return (
        clean.filter(w.isNotNull() & F.col("filed_year").isNotNull())
        .groupBy("filed_year")
        .agg(F.count(w).alias("n_with_wait"), q.alias("q"))
        .select(
            "filed_year",
            "n_with_wait",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )
