"""Model jobs with small boosted models: training, reload, forecasting and its laws."""

from __future__ import annotations

import pytest

from permitwise.operators import training as TR


@pytest.fixture(scope="module")
def small_models():
    # Small ensembles keep the test quick; the registered jobs use the full settings.
    old = TR.CLASSIFIER_PARAMS, TR.REGRESSOR_PARAMS
    TR.CLASSIFIER_PARAMS = TR.BoostParams(trees=6, depth=4)
    TR.REGRESSOR_PARAMS = TR.BoostParams(trees=6, depth=4)
    yield
    TR.CLASSIFIER_PARAMS, TR.REGRESSOR_PARAMS = old


def test_train_reload_and_forecast(spark, base, small_models):
    from permitwise.plans import models as M

    m = M.train_delay_model(spark, base).first()
    assert m.n_train > 0 and m.n_test > 0
    assert m.roc_auc > 0.7
    ev = M.evaluate_saved_model(spark, base).first()
    assert ev.roc_auc == pytest.approx(m.roc_auc) and ev.mae_days == pytest.approx(m.mae_days)
    fc = M.forecast_permits(spark, base).collect()
    assert fc
    for r in fc:
        assert 0 <= r.fast_track_probability <= 1
        assert r.ci_low <= r.expected_wait_days + 0.05 and r.expected_wait_days <= r.ci_high + 0.05
        assert len(r.top_factors) <= 8


def test_missing_bundle_part_fails(spark, tmp_path):
    from permitwise.plans.models import Bundle

    with pytest.raises(FileNotFoundError):
        Bundle.load(spark, str(tmp_path / "nothing-here"))


def test_one_class_training_is_refused(spark):
    df = spark.createDataFrame([(1, 1.0, 3, 0), (2, 2.0, 4, 0)], "permit_id long, estimatedvalueofwork double, wait_days int, is_fast_track int")
    for rows in (df, df.limit(0)):
        with pytest.raises(TR.TrainingDataError):
            TR.fit_stages(TR.align_inputs(rows, ["estimatedvalueofwork"]), ["estimatedvalueofwork"])


def test_pending_permits_are_forecast(spark, base, small_models):
    from permitwise.plans import models as M
    from permitwise.plans import permits as P

    rows = M.forecast_pending_permits(spark, base).collect()
    assert len(rows) == P.cleaning_audit(spark, base).first().n_never_issued
    for r in rows:
        assert r.predicted_days >= 0
        assert r.overdue == (None if r.days_open is None else r.days_open > r.predicted_days)


def test_training_writes_card_and_damage_is_an_error(spark, base, small_models, tmp_path):
    from permitwise.plans import fixed_model as FM
    from permitwise.plans import models as M

    path = str(tmp_path / "bundle")
    metrics = M.train_delay_model(spark, base, path).first()
    card = FM.read_model_card(spark, f"{path}/model_card").first()
    assert card.roc_auc == pytest.approx(metrics.roc_auc) and card.mae == pytest.approx(metrics.mae_days) and card.notes
    (tmp_path / "bundle" / "importances").rename(tmp_path / "elsewhere")
    with pytest.raises(FileNotFoundError, match="importances"):
        M.evaluate_saved_model(spark, base, path)
