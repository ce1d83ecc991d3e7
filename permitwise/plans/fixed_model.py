"""Forecast and evaluation jobs over fixed model outputs.

``model_scores`` holds a trained model's two outputs per permit (same-day
probability and predicted log1p wait); these jobs turn them into forecasts
and measure them on the held-out test years against the clean permits.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from permitwise.operators import evaluation as E
from permitwise.operators import forecast as FC
from permitwise.operators.quantiles import SKETCH_ACCURACY, values_at
from permitwise.plans.permits import clean_permit_table
from permitwise.schema import TEST_MIN_YEAR, TRAIN_MAX_YEAR
from permitwise.session import checkpoint_root, stage_dir
from permitwise.sources.sinks import read_json, write_strict_json
from permitwise.sources.tables import read_table


def model_scores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_scores")


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Global importances; repeated (stage, position) rows are copies and count once."""
    return read_table(spark, base, "feature_importance").dropDuplicates(["stage", "position"])


def known_rows(spark: SparkSession, base: str) -> DataFrame:
    return clean_permit_table(spark, base, keep=[]).filter(F.col("createddate").isNotNull() & F.col("wait_days").isNotNull())


def scored_test_rows(spark: SparkSession, base: str) -> DataFrame:
    """Clean test-year permits with a known wait that have model outputs."""
    test = known_rows(spark, base).filter(F.col("filed_year") >= TEST_MIN_YEAR)
    return test.select("permit_id", "filed_year", "wait_days", "is_fast_track").join(
        model_scores(spark, base).select("permit_id", "p_fast", "log_wait"), "permit_id"
    )


def test_review_rows(spark: SparkSession, base: str) -> DataFrame:
    return scored_test_rows(spark, base).filter(F.col("is_fast_track") == 0)


def train_review_rows(spark: SparkSession, base: str) -> DataFrame:
    return known_rows(spark, base).filter((F.col("filed_year") <= TRAIN_MAX_YEAR) & (F.col("is_fast_track") == 0))


def score_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Expected wait, interval and risk band of every scored permit."""
    return FC.score_forecasts(model_scores(spark, base))


def calibrate_intervals(spark: SparkSession, base: str, share: Fraction = Fraction(4, 5)) -> DataFrame:
    """How wide an interval must be to hold ``share`` of the waits, and what share it holds in later years.

    The half-width is the miss of the fitting year's permits that at least the
    wanted share stays within, one permit added for the one to come. Slow permits
    only; null where the fitting year has too few of them.
    """
    scores = model_scores(spark, base).select("permit_id", "log_wait")
    slow = known_rows(spark, base).filter((F.col("is_fast_track") == 0) & (F.col("filed_year") > TRAIN_MAX_YEAR)).select("permit_id", "filed_year", "wait_days")
    rows = slow.join(scores, "permit_id").withColumn("miss", F.abs(F.log1p("wait_days") - F.col("log_wait")))
    fitting = rows.filter(F.col("filed_year") < TEST_MIN_YEAR).select(F.col("miss").alias("v")).persist(StorageLevel.MEMORY_AND_DISK)
    n = fitting.count()
    k = ceil(share * (n + 1))
    width = F.lit(values_at(fitting, [k - 1], n, SKETCH_ACCURACY)[k - 1] if k <= n else None).cast("double")
    fitting.unpersist()

    def days(u: Column) -> Column:
        return F.avg(F.greatest(F.lit(0.0), F.expm1(F.col("log_wait") + u)) - F.greatest(F.lit(0.0), F.expm1(F.col("log_wait") - u)))

    def coverage(u: Column) -> Column:
        return F.avg((F.col("miss") <= u).cast("double"))

    fixed = F.lit(FC.LOG_UNCERTAINTY)
    return rows.filter(F.col("filed_year") >= TEST_MIN_YEAR).groupBy("filed_year").agg(
        F.count(F.lit(1)).alias("n_permits"),
        F.first(width).alias("half_width"),
        coverage(width).alias("coverage"),
        F.when(F.first(width).isNotNull(), days(width)).alias("mean_days"),
        coverage(fixed).alias("default_coverage"),
        days(fixed).alias("default_mean_days"),
    )


def risk_band_mix(spark: SparkSession, base: str) -> DataFrame:
    """Forecast risk bands against actual waits per filing year."""
    fc = score_forecasts(spark, base)
    clean = clean_permit_table(spark, base, keep=[]).select("permit_id", "filed_year", "wait_days", "is_fast_track")
    return (
        fc.join(clean, "permit_id")
        .groupBy("filed_year", "risk_band")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("expected_wait_days").alias("mean_expected"),
            F.avg("wait_days").alias("mean_actual"),
            F.sum("is_fast_track").alias("_fast"),
        )
        .select(
            "filed_year",
            "risk_band",
            "n_rows",
            "mean_expected",
            "mean_actual",
            (F.col("_fast") / F.col("n_rows")).alias("share_fast_track"),
        )
    )


def top_importances(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Each model stage's most important features."""
    return FC.top_importances(feature_importance(spark, base), n)


def top_factors(spark: SparkSession, base: str) -> DataFrame:
    """Each scored permit's top factors, both stages blended by its same-day probability."""
    return FC.top_factor_rows(model_scores(spark, base), feature_importance(spark, base))


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC-AUC of the same-day probabilities on the test years."""
    return E.roc_auc(scored_test_rows(spark, base), "p_fast", "is_fast_track")


def average_precision(spark: SparkSession, base: str) -> DataFrame:
    """Step-wise average precision of the same-day probabilities on the test years."""
    return E.average_precision(scored_test_rows(spark, base), "p_fast", "is_fast_track")


def duration_errors(spark: SparkSession, base: str) -> DataFrame:
    """Duration prediction errors on slow test permits."""
    return E.duration_errors(test_review_rows(spark, base))


def constant_baselines(spark: SparkSession, base: str) -> DataFrame:
    """Duration predictions against constant training mean and median."""
    return E.constant_baselines(train_review_rows(spark, base), test_review_rows(spark, base))


def mae_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Mean absolute duration error per test filing year."""
    return E.mae_by_year(test_review_rows(spark, base))


MODEL_CARD_SCHEMA = T.StructType(
    [
        T.StructField("n_test", T.LongType()),
        T.StructField("n_test_review", T.LongType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("average_precision", T.DoubleType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("median_ae", T.DoubleType()),
        T.StructField("bias", T.DoubleType()),
        T.StructField("baseline_mean_mae", T.DoubleType()),
        T.StructField("baseline_median_mae", T.DoubleType()),
        T.StructField("model_better", T.BooleanType()),
        T.StructField("mae_by_year", T.MapType(T.IntegerType(), T.DoubleType())),
        T.StructField("top_classifier", T.ArrayType(T.StringType())),
        T.StructField("notes", T.ArrayType(T.StringType())),
    ]
)


def _finite(c):
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def card_notes(ablated_auc=None) -> F.Column:
    """Up to three readable lines: baseline verdict, ablation and bias, each only when finite."""
    verdict = F.when(
        _finite(F.col("mae")) & _finite(F.col("best_mae")),
        F.format_string(
            "Duration model MAE %.2f days %s the best constant baseline (%.2f days).",
            F.col("mae"),
            F.when(F.col("model_better"), F.lit("beats")).otherwise(F.lit("does not beat")),
            F.col("best_mae"),
        ),
    )
    ablation = None
    if ablated_auc is not None:
        ablation = F.when(
            _finite(ablated_auc), F.format_string("ROC-AUC with the ablated feature shuffled: %.4f.", ablated_auc)
        )
    bias = F.when(
        _finite(F.col("bias")),
        F.format_string(
            "Predictions run %.1f days %s on average on slow permits.",
            F.abs(F.col("bias")),
            F.when(F.col("bias") < 0, F.lit("short")).otherwise(F.lit("long")),
        ),
    )
    parts = [verdict] + ([ablation] if ablation is not None else []) + [bias]
    return F.filter(F.array(*parts), lambda x: x.isNotNull())


def model_card_frame(scored: DataFrame, train_review: DataFrame, importances: DataFrame, ablated_auc: float | None = None) -> DataFrame:
    """One-row model card over a scored test table (p_fast, log_wait, wait_days, is_fast_track).

    ``ablated_auc`` is the ROC-AUC with one input shuffled; it adds a note.
    """
    review = scored.filter(F.col("is_fast_track") == 0)
    counts = scored.agg(F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("is_fast_track") == 0).alias("n_test_review"))
    auc = E.roc_auc(scored, "p_fast", "is_fast_track").select("roc_auc")
    ap = E.average_precision(scored, "p_fast", "is_fast_track").select("average_precision")
    dur = E.duration_errors(review).select("mae", "median_ae", "bias")
    base = E.constant_baselines(train_review, review).select(
        F.col("mean_mae").alias("baseline_mean_mae"),
        F.col("median_mae").alias("baseline_median_mae"),
        "model_better",
        F.least("mean_mae", "median_mae").alias("best_mae"),
    )
    by_year = E.mae_by_year(review).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.col("filed_year").cast("int"), "mae")))).alias("mae_by_year")
    )
    top = FC.top_importances(importances).filter(F.col("stage") == "classifier").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "feature"))), lambda x: x["feature"]).alias("top_classifier")
    )
    row = counts
    for part in (auc, ap, dur, base, by_year, top):
        row = row.crossJoin(part)
    return row.select(
        "n_test",
        "n_test_review",
        "roc_auc",
        "average_precision",
        "mae",
        "median_ae",
        "bias",
        "baseline_mean_mae",
        "baseline_median_mae",
        "model_better",
        "mae_by_year",
        "top_classifier",
        card_notes(F.lit(ablated_auc).cast("double")).alias("notes"),
    )


def model_card(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Gather the fixed model's test metrics, baselines and importances into one card.

    The card is written as strict JSON (non-finite numbers as null) and read
    back with a fixed schema, as a cached metrics file would be.
    """
    checkpoint_root(spark)
    # The scored test rows feed seven aggregates; checkpoint them once.
    scored = scored_test_rows(spark, base).checkpoint()
    card = model_card_frame(scored, train_review_rows(spark, base), feature_importance(spark, base))
    path = out or stage_dir(spark, "model_card")
    write_strict_json(card.coalesce(1), path)
    return read_model_card(spark, path)


def read_model_card(spark: SparkSession, path: str) -> DataFrame:
    """Read a written model card back with its fixed schema.

    JSON object keys are text, so the per-year map is read with text keys and
    converted to integer years.
    """
    on_disk = T.StructType(
        [
            T.StructField(f.name, T.MapType(T.StringType(), T.DoubleType())) if f.name == "mae_by_year" else f
            for f in MODEL_CARD_SCHEMA.fields
        ]
    )
    df = read_json(spark, path, on_disk)
    return df.withColumn("mae_by_year", F.transform_keys("mae_by_year", lambda k, _v: k.cast("int")))
