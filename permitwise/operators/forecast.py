"""Turning the two model stages' outputs into a forecast.

``p`` is the probability of same-day issue and ``z`` the predicted log1p
wait of a permit that is not issued the same day. The expected wait blends
them; the interval is a fixed ±0.5 band in log space (a heuristic, not a
calibrated interval); the risk band reads the unrounded expected wait.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from permitwise.schema import RISK_BAND_EDGES, RISK_BAND_TOP

LOG_UNCERTAINTY = 0.5
TOP_PER_STAGE = 6
TOP_FACTORS = 8


def expected_wait(p: Column, z: Column) -> Column:
    return (F.lit(1.0) - p) * F.greatest(F.lit(0.0), F.expm1(z))


def wait_interval(p: Column, z: Column, u: float = LOG_UNCERTAINTY) -> tuple[Column, Column]:
    low = (F.lit(1.0) - p) * F.expm1(F.greatest(F.lit(0.0), z - F.lit(u)))
    high = (F.lit(1.0) - p) * F.greatest(F.lit(0.0), F.expm1(z + F.lit(u)))
    return low, high


def risk_band(days: Column) -> Column:
    """Fast below 7 days, Normal below 60, Slow below 180, otherwise High-risk."""
    (e1, l1), (e2, l2), (e3, l3) = RISK_BAND_EDGES
    return F.when(days < e1, l1).when(days < e2, l2).when(days < e3, l3).otherwise(RISK_BAND_TOP)


def score_forecasts(scores: DataFrame, p: str = "p_fast", z: str = "log_wait") -> DataFrame:
    """Expected wait, interval and risk band per scored permit (unrounded)."""
    pc, zc = F.col(p), F.col(z)
    low, high = wait_interval(pc, zc)
    exp = expected_wait(pc, zc)
    return scores.select(
        "permit_id",
        exp.alias("expected_wait_days"),
        low.alias("ci_low"),
        high.alias("ci_high"),
        risk_band(exp).alias("risk_band"),
    )


def top_importances(importances: DataFrame, n: int = 10) -> DataFrame:
    """Per stage, the ``n`` largest importances (ties by feature position)."""
    w = Window.partitionBy("stage").orderBy(F.col("importance").desc(), F.col("position").asc())
    return (
        importances.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("stage", F.col("rank").cast("int"), "feature", "importance")
    )


def factor_table(importances: DataFrame, classifier: str = "classifier", regressor: str = "regressor", k: int = TOP_PER_STAGE) -> DataFrame:
    """One row holding the merged top-``k`` factor list of both stages.

    Each entry carries the classifier weight ``a`` and regressor weight ``b``
    (4 decimals, 0 for a missing side) and an order key: the classifier's
    order first, then regressor-only features in the regressor's order. The
    list has at most 2k entries whatever the size of the importance table.
    """
    top = top_importances(importances, k).withColumn("imp", F.round("importance", 4))
    a = top.filter(F.col("stage") == classifier).select("feature", F.col("rank").alias("ra"), F.col("imp").alias("a"))
    b = top.filter(F.col("stage") == regressor).select("feature", F.col("rank").alias("rb"), F.col("imp").alias("b"))
    merged = a.join(b, "feature", "full_outer").select(
        "feature",
        F.coalesce("a", F.lit(0.0)).alias("a"),
        F.coalesce("b", F.lit(0.0)).alias("b"),
        F.when(F.col("ra").isNotNull(), F.col("ra")).otherwise(F.col("rb") + F.lit(k)).alias("ord"),
    )
    return merged.agg(F.sort_array(F.collect_list(F.struct("ord", "feature", "a", "b"))).alias("factors"))


FACTOR_TYPE = "array<struct<ord:int,feature:string,a:double,b:double>>"


def factor_literal(importances: DataFrame) -> Column:
    """The merged factor list (at most 2k entries by construction) as a literal array column."""
    entries = factor_table(importances).first().factors or []
    items = [
        F.struct(
            F.lit(int(e["ord"])).alias("ord"),
            F.lit(e["feature"]).alias("feature"),
            F.lit(float(e["a"])).alias("a"),
            F.lit(float(e["b"])).alias("b"),
        )
        for e in entries
    ]
    return F.array(*items).cast(FACTOR_TYPE) if items else F.array().cast(FACTOR_TYPE)


def blended_factors(p: Column, factors: Column, keep: int = TOP_FACTORS) -> Column:
    """Array of (feature, importance) blended by ``p``, sorted, first ``keep``."""
    weighted = F.transform(
        factors,
        lambda f: F.struct(
            F.round(p * f["a"] + (F.lit(1.0) - p) * f["b"], 4).alias("importance"),
            f["ord"].alias("ord"),
            f["feature"].alias("feature"),
        ),
    )
    ordered = F.array_sort(
        weighted,
        lambda x, y: F.when(x["importance"] > y["importance"], -1)
        .when(x["importance"] < y["importance"], 1)
        .when(x["ord"] < y["ord"], -1)
        .when(x["ord"] > y["ord"], 1)
        .otherwise(0),
    )
    return F.transform(F.slice(ordered, 1, keep), lambda x: F.struct(x["feature"].alias("feature"), x["importance"].alias("importance")))


def top_factor_rows(scores: DataFrame, importances: DataFrame, p: str = "p_fast") -> DataFrame:
    """One row per (permit, rank) of its blended top factors."""
    factors = factor_literal(importances)
    return scores.select(
        "permit_id", F.posexplode(blended_factors(F.col(p), factors)).alias("pos", "f")
    ).select(
        "permit_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("f.feature").alias("feature"),
        F.col("f.importance").alias("weight"),
    )
