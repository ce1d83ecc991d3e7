"""Point-in-time contractor track record and score.

For each filing, a contractor's history is every outcome of the same key
issued strictly before the filing date. Outcomes and filings are first
collapsed to one row per (key, day); a running window over those day rows
then gives, for each filing day, the totals of all earlier issue days. The
window input per key is bounded by the number of calendar days, not by the
number of permits, so a contractor that files a third of all permits costs
no more in the window than any other. The per-day history then joins back to
the permits on (key, filing date), which spreads a hot key over its days.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from permitwise.functions.contractor import contractor_columns
from permitwise.operators.features import is_training
from permitwise.operators.quantiles import exact_quantiles
from permitwise.schema import TRAIN_MAX_YEAR

# Score weights: scaled average wait, volume and recency.
WAIT_WEIGHT = 0.55
VOLUME_WEIGHT = 0.25
RECENCY_WEIGHT = 0.20
VOLUME_SATURATION = 500  # volume at which the volume term reaches 1
NEUTRAL_SCORE = 50.0
MAX_YEARS_SINCE = 10.0


def with_contractor_key(clean: DataFrame) -> DataFrame:
    """Add name, licence, contractor_id, primary_name and contractor_key."""
    present = set(clean.columns)
    cols = contractor_columns(
        "contractor",
        "contractorelectrical" if "contractorelectrical" in present else None,
        "contractorplumbing" if "contractorplumbing" in present else None,
    )
    return clean.select("*", *[v.alias(k) for k, v in cols.items()])


def daily_history(keyed: DataFrame) -> DataFrame:
    """(contractor_key, createddate) → volume, sum_wait, last_issue of strictly earlier outcomes."""
    key = F.col("contractor_key")
    outcomes = (
        keyed.filter(key.isNotNull() & F.col("issuedate").isNotNull() & F.col("wait_days").isNotNull())
        .groupBy("contractor_key", F.col("issuedate").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("wait_days").cast("double").alias("w"))
        .select("contractor_key", "day", "n", "w", F.lit(False).alias("is_filing"))
    )
    filings = (
        keyed.filter(key.isNotNull() & F.col("createddate").isNotNull())
        .select("contractor_key", F.col("createddate").alias("day"))
        .distinct()
        .select("contractor_key", "day", F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("w"), F.lit(True).alias("is_filing"))
    )
    earlier = (
        Window.partitionBy("contractor_key")
        .orderBy(F.unix_date("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    days = outcomes.unionByName(filings).select(
        "contractor_key",
        "day",
        "is_filing",
        F.sum("n").over(earlier).alias("volume"),
        F.sum("w").over(earlier).alias("sum_wait"),
        F.max(F.when(~F.col("is_filing"), F.col("day"))).over(earlier).alias("last_issue"),
    )
    return days.filter("is_filing").select(
        "contractor_key",
        F.col("day").alias("createddate"),
        F.coalesce(F.col("volume"), F.lit(0)).cast("bigint").alias("volume"),
        F.col("sum_wait"),
        F.col("last_issue"),
    )


def clip_keep_null(c: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; unlike least/greatest this keeps null as null."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def history_asof(keyed: DataFrame) -> DataFrame:
    """Attach volume, avg_wait, last_issue and years_since to every keyed clean row."""
    hist = daily_history(keyed)
    joined = keyed.join(hist, ["contractor_key", "createddate"], "left")
    vol = F.coalesce(F.col("volume"), F.lit(0)).cast("bigint")
    avg_wait = F.when(vol > 0, F.col("sum_wait") / vol)
    years = F.datediff("createddate", "last_issue") / F.lit(365.25)
    return joined.select(
        *[c for c in keyed.columns],
        vol.alias("volume"),
        avg_wait.alias("avg_wait"),
        F.col("last_issue"),
        clip_keep_null(years, 0.0, MAX_YEARS_SINCE).alias("years_since"),
    )


def quantile_scale(history: DataFrame, lo: float = 0.05, hi: float = 0.95, train_max_year: int = TRAIN_MAX_YEAR, approx_accuracy: int | None = None) -> DataFrame:
    """One row: n_fit, p5, p95 and spread of avg_wait over fit rows.

    Fit rows are keyed rows with a filing date from training years, or all
    keyed rows with a filing date when no training row exists. The exact
    percentiles use the two-pass quantile (a sketch brackets each rank, only
    the bracketing band is ranked); with ``approx_accuracy`` the sketch alone
    is used.
    """
    base = history.filter(F.col("contractor_key").isNotNull() & F.col("createddate").isNotNull())
    if approx_accuracy is not None:
        return _approx_quantile_scale(base, lo, hi, train_max_year, approx_accuracy)
    from pyspark import StorageLevel

    vals = base.select("avg_wait", is_training(train_max_year=train_max_year).alias("train")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = vals.filter("train") if vals.filter("train").limit(1).count() > 0 else vals
        n_fit = fit.filter(F.col("avg_wait").isNotNull()).count()
        p_lo, p_hi = exact_quantiles(fit, "avg_wait", [lo, hi])
    finally:
        vals.unpersist()
    spread = max(p_hi - p_lo, 1.0) if n_fit > 0 else None
    return history.sparkSession.createDataFrame(
        [(n_fit, p_lo if n_fit else None, p_hi if n_fit else None, spread)],
        "n_fit bigint, p5 double, p95 double, spread double",
    )


def _approx_quantile_scale(base: DataFrame, lo: float, hi: float, train_max_year: int, accuracy: int) -> DataFrame:
    train = is_training(train_max_year=train_max_year)
    v = F.col("avg_wait")
    agg = base.agg(
        F.count_if(train).alias("_n_train_rows"),
        F.count(F.when(train, v)).alias("_n_train"),
        F.count(v).alias("_n_all"),
        F.percentile_approx(F.when(train, v), [lo, hi], accuracy).alias("_q_train"),
        F.percentile_approx(v, [lo, hi], accuracy).alias("_q_all"),
    )
    t = F.col("_n_train_rows") > 0
    n_fit = F.when(t, F.col("_n_train")).otherwise(F.col("_n_all")).cast("bigint")
    q = F.when(t, F.col("_q_train")).otherwise(F.col("_q_all"))
    return agg.select(
        n_fit.alias("n_fit"),
        F.when(n_fit > 0, q[0]).alias("p5"),
        F.when(n_fit > 0, q[1]).alias("p95"),
    )


def score_expr(avg_wait: Column, volume: Column, years_since: Column, p5: Column, spread: Column) -> Column:
    scaled = F.lit(1.0) - clip_keep_null((avg_wait - p5) / spread, 0.0, 1.0)
    vol_term = F.least(F.lit(1.0), F.log1p(volume.cast("double")) / F.lit(math.log(1 + VOLUME_SATURATION)))
    recency = F.lit(1.0) - years_since / F.lit(MAX_YEARS_SINCE)
    return F.lit(100.0) * (F.lit(WAIT_WEIGHT) * scaled + F.lit(VOLUME_WEIGHT) * vol_term + F.lit(RECENCY_WEIGHT) * recency)


def contractor_scores(history: DataFrame, scale: DataFrame) -> DataFrame:
    """Score every row; neutral 50 without key, filing date or history.

    ``scale`` is a single row; its two numbers are attached as literals.
    """
    sc = scale.first()
    joined = history.withColumn("_p5", F.lit(sc.p5).cast("double")).withColumn("_spread", F.lit(sc.spread).cast("double"))
    no_history = F.col("contractor_key").isNull() | F.col("createddate").isNull() | (F.col("volume") == 0)
    score = F.when(no_history, F.lit(NEUTRAL_SCORE)).otherwise(
        F.when(
            F.col("_p5").isNotNull(),
            score_expr(F.col("avg_wait"), F.col("volume"), F.col("years_since"), F.col("_p5"), F.col("_spread")),
        )
    )
    return joined.select(
        "permit_id",
        "contractor_key",
        F.col("volume").cast("int").alias("volume"),
        "avg_wait",
        "years_since",
        score.alias("contractor_score"),
    )


def score_profile(scores: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of contractor_score."""
    s = F.col("contractor_score")
    moments = scores.agg(
        F.count(s).alias("n"),
        F.avg(s).alias("mean"),
        F.stddev_samp(s).alias("stddev"),
        F.min(s).alias("min"),
        F.max(s).alias("max"),
    )
    quartiles = [F.lit(q).cast("double") for q in exact_quantiles(scores, s, [0.25, 0.5, 0.75])]
    return moments.select(
        "n",
        "mean",
        "stddev",
        "min",
        quartiles[0].alias("q1"),
        quartiles[1].alias("median"),
        quartiles[2].alias("q3"),
        "max",
    )


def year_profile(keyed: DataFrame) -> DataFrame:
    """Per (contractor_key, filed_year): filings, same-day count and mean wait."""
    return (
        keyed.filter(F.col("contractor_key").isNotNull() & F.col("filed_year").isNotNull())
        .groupBy("contractor_key", "filed_year")
        .agg(
            F.count(F.lit(1)).alias("n_permits"),
            F.sum("is_fast_track").cast("bigint").alias("n_fast_track"),
            F.avg("wait_days").alias("mean_wait"),
        )
    )


def top_by_volume(profile: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest contractors of each filing year (ties by key).

    The rank filter lets Spark cut each task's rows to the top ``n`` per year
    before the shuffle.
    """
    w = Window.partitionBy("filed_year").orderBy(F.col("n_permits").desc(), F.col("contractor_key").asc())
    return (
        profile.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("filed_year", F.col("rank").cast("int"), "contractor_key", "n_permits", "mean_wait")
    )
