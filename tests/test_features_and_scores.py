"""Feature jobs and fixed-model evaluation against reference SQL and hand-derived values."""

from __future__ import annotations

import math

import pytest

from permitwise.operators import evaluation as E
from permitwise.operators import forecast as FC
from permitwise.plans import features as FJ
from permitwise.plans import fixed_model as M
from permitwise.plans import reference_sql as R
from tests.compare import assert_same_rows

CASES = [
    (FJ.ordinal_vocabulary, R.ORDINAL_VOCABULARY, ["column", "value"]),
    (FJ.median_impute, R.MEDIAN_IMPUTE, None),
    (FJ.winsorize_target, R.WINSORIZED_TARGET, ["permit_id"]),
    (FJ.build_feature_table, R.FEATURE_TABLE, ["permit_id"]),
    (M.score_forecasts, R.SCORED_FORECASTS, ["permit_id"]),
    (M.risk_band_mix, R.RISK_BAND_MIX, ["filed_year", "risk_band"]),
    (M.top_importances, R.TOP_IMPORTANCES, ["stage", "rank"]),
    (M.top_factors, R.TOP_FACTORS, ["permit_id", "rank"]),
    (M.roc_auc, R.ROC_AUC, None),
    (M.average_precision, R.AVERAGE_PRECISION, None),
    (M.duration_errors, R.DURATION_ERRORS, None),
    (M.constant_baselines, R.CONSTANT_BASELINES, None),
    (M.mae_by_year, R.MAE_BY_YEAR, ["filed_year"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, base, duck, job, sql, key):
    assert_same_rows(job(spark, base), duck.sql(sql).df(), key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_base, duck_odd, job, sql, key):
    assert_same_rows(job(spark, odd_base), duck_odd.sql(sql).df(), key)


def test_ranking_metrics_on_small_example(spark):
    df = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 1), (0.1, 0)], "s double, y int")
    auc = E.roc_auc(df, "s", "y").first()
    ap = E.average_precision(df, "s", "y").first()
    assert math.isclose(auc.roc_auc, 0.75)
    assert round(ap.average_precision, 4) == 0.8056
    one = spark.createDataFrame([(0.9, 1), (0.2, 1)], "s double, y int")
    assert E.roc_auc(one, "s", "y").first().roc_auc is None
    assert E.average_precision(one, "s", "y").first().average_precision is None


def test_forecast_example_and_bands(spark):
    df = spark.createDataFrame([(1, 0.25, math.log(101))], "permit_id long, p_fast double, log_wait double")
    r = FC.score_forecasts(df).first()
    assert round(r.expected_wait_days, 1) == 75.0
    assert round(r.ci_low, 1) == 45.2 and round(r.ci_high, 1) == 124.1
    assert r.risk_band == "Slow"
    days = spark.createDataFrame([(6.99,), (7.0,), (60.0,), (180.0,)], "d double")
    assert [x.b for x in days.select(FC.risk_band(days.d).alias("b")).collect()] == ["Fast", "Normal", "Slow", "High-risk"]


def test_model_card_agrees_with_parts(spark, base):
    card = M.model_card(spark, base).first()
    assert card.roc_auc == pytest.approx(M.roc_auc(spark, base).first().roc_auc)
    assert card.mae == pytest.approx(M.duration_errors(spark, base).first().mae)
    years = {r.filed_year: r.mae for r in M.mae_by_year(spark, base).collect()}
    assert set(card.mae_by_year) == set(years)
    assert len(card.notes) <= 3
    assert card.top_classifier == [r.feature for r in M.top_importances(spark, base).filter("stage = 'classifier'").orderBy("rank").collect()]


def test_leakage_guard_and_schema(spark, base):
    rows = {r.column: r for r in FJ.leakage_guard(spark, base).collect()}
    feats = sorted((r.position, c) for c, r in rows.items() if r.role == "feature")
    assert [c for _, c in feats][:3] == ["buildingpermittype", "commercialresidential", "estimatedvalueofwork"]
    assert len(feats) == 19
    assert rows["wait_days"].role == "target" and rows["permit_id"].role == "id"
    schema = {r.field: r for r in FJ.input_schema(spark, base).collect()}
    assert schema["commercialresidential"].kind == "category"
    assert "Unknown" not in (schema["commercialresidential"].categories or [])
    assert schema["solar"].kind == "flag" and schema["solar"].categories is None


def test_leakage_is_refused():
    from permitwise.operators.features import LeakageError, assert_no_leakage

    with pytest.raises(LeakageError):
        assert_no_leakage(["estimatedvalueofwork", "issuedate"])


def test_metrics_on_empty_input(spark):
    empty = spark.createDataFrame([], "s double, y int, log_wait double, wait_days int")
    assert E.roc_auc(empty, "s", "y").first().roc_auc is None
    assert E.average_precision(empty, "s", "y").first().average_precision is None
    d = E.duration_errors(empty).first()
    assert d.n == 0 and d.mae is None and d.median_ae is None
    b = E.constant_baselines(empty, empty).first()
    assert b.mean_days is None and b.model_better is None


def test_fitted_encoders_do_not_read_the_export_again(spark, base):
    state = FJ.fit_encoders(FJ.clean_permit_table(spark, base, keep=FJ.FEATURE_INPUTS))
    for table in (state.vocabulary, state.medians):
        assert table.inputFiles() and not any("permit_exports" in f for f in table.inputFiles())
