"""Two-stage delay model: boosted trees for same-day issue and for the (capped)
log wait of permits that are not issued on the day of filing.

The validation year is only monitored, never used for early stopping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitwise.operators.boosting import BoostedTrees, BoostParams, fit_models
from permitwise.operators.features import assert_no_leakage

CLASSIFIER_PARAMS = BoostParams(trees=400)
REGRESSOR_PARAMS = BoostParams(trees=500)
WINSOR_QUANTILE = 0.995


class TrainingDataError(ValueError):
    """The training split cannot fit a model (empty or one class)."""


def align_inputs(df: DataFrame, feature_order: list[str]) -> DataFrame:
    """All model inputs as doubles; missing columns and nulls are taken as 0."""
    assert_no_leakage(feature_order)
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if c in df.columns else F.lit(0.0) for c in feature_order})


def check_classes(train: DataFrame, label: str) -> None:
    row = train.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(label).alias("k")).first()
    if row.n == 0:
        raise TrainingDataError("the training split is empty")
    if row.k < 2:
        raise TrainingDataError("the training split has only one class")


def winsor_cap(train: DataFrame, q: float = WINSOR_QUANTILE) -> DataFrame:
    """One row: the interpolated ``q`` quantile of all training waits."""
    return train.agg(F.percentile("wait_days", q).alias("cap"))


def duration_target(df: DataFrame, cap: DataFrame) -> DataFrame:
    value = cap.first().cap
    c = F.least(F.col("wait_days").cast("double"), F.lit(value).cast("double"))
    return df.withColumn("target", F.log1p(c))


def fit_stages(train: DataFrame, inputs: list[str], classifier: BoostParams | None = None, regressor: BoostParams | None = None) -> tuple[BoostedTrees, BoostedTrees]:
    """Fit both stages side by side on training rows: the same-day classifier, and the regressor on the slow rows' capped log wait."""
    check_classes(train, "is_fast_track")
    slow = duration_target(train.filter(F.col("is_fast_track") == 0), winsor_cap(train))
    fitted = fit_models(
        {
            "classifier": (train, "is_fast_track", classifier or CLASSIFIER_PARAMS, True),
            "regressor": (slow, "target", regressor or REGRESSOR_PARAMS, False),
        },
        inputs,
    )
    return fitted["classifier"], fitted["regressor"]


def p_fast(clf: BoostedTrees) -> Column:
    """The probability of same-day issue."""
    return 1 / (1 + F.exp(-clf.column()))


def score(df: DataFrame, clf: BoostedTrees, reg: BoostedTrees) -> DataFrame:
    """Add p_fast (probability of class 1) and log_wait (the regressor's prediction)."""
    return df.withColumns({"p_fast": p_fast(clf), "log_wait": reg.column()})


def importances(clf: BoostedTrees, reg: BoostedTrees) -> list[tuple[str, int, str, float]]:
    """(stage, position, feature, importance) rows of both stages."""
    return [(stage, i, f, value) for stage, m in (("classifier", clf), ("regressor", reg)) for i, (f, value) in enumerate(zip(m.inputs, m.importances()))]
