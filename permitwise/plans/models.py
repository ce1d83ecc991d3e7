"""Model jobs: train, save, reload and evaluate the two-stage delay model, and forecast applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitwise.functions import json_values as J
from permitwise.operators import evaluation as E
from permitwise.operators import features as FE
from permitwise.operators import forecast as FC
from permitwise.operators import training as TR
from permitwise.operators.attribution import condition_shares, explain
from permitwise.operators.boosting import BoostedTrees
from permitwise.operators.cleaning import type_permits
from permitwise.plans import applications as A
from permitwise.plans.features import FEATURE_INPUTS, EncoderState, fit_encoders
from permitwise.plans.fixed_model import model_card_frame, read_model_card
from permitwise.plans.permits import clean_permit_table, permit_exports
from permitwise.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, UNKNOWN, WORK_FLAGS
from permitwise.session import checkpoint_root, stage_dir
from permitwise.sources.sinks import write_stage, write_strict_json

#: The input whose weight the model card reports.
ABLATED_INPUT = "estimatedvalueofwork"
BUNDLE_PARTS = ["classifier", "regressor", "encoders", "importances"]


def split_features(spark: SparkSession, base: str, state: EncoderState | None = None) -> tuple[DataFrame, EncoderState]:
    """Trainable feature rows with split, filing year and all model inputs."""
    clean = clean_permit_table(spark, base, keep=FEATURE_INPUTS)
    st = state or fit_encoders(clean)
    table = FE.feature_table(clean, st.vocabulary, st.medians, st.feature_order)
    rows = FE.temporal_split(FE.trainable_rows(table.withColumn("filed_year", F.year("createddate"))))
    return TR.align_inputs(rows, st.feature_order), st


class Bundle:
    def __init__(self, clf: BoostedTrees, reg: BoostedTrees, state: EncoderState, importances: DataFrame):
        self.clf, self.reg, self.state, self.importances = clf, reg, state, importances

    def save(self, path: str) -> "Bundle":
        spark = self.importances.sparkSession
        self.clf.save(spark, f"{path}/classifier")
        self.reg.save(spark, f"{path}/regressor")
        state = self.state.save(f"{path}/encoders")
        self.importances.write.mode("overwrite").parquet(f"{path}/importances")
        return Bundle(self.clf, self.reg, state, spark.read.parquet(f"{path}/importances"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Bundle":
        """Load every part; a missing part is an error naming it."""
        parts = {}
        loaders = {
            "classifier": lambda p: BoostedTrees.load(spark, p),
            "regressor": lambda p: BoostedTrees.load(spark, p),
            "encoders": lambda p: EncoderState.load(spark, p),
            "importances": lambda p: spark.read.parquet(p),
        }
        for name in BUNDLE_PARTS:
            try:
                parts[name] = loaders[name](f"{path}/{name}")
            except Exception as e:
                raise FileNotFoundError(f"model bundle part '{name}' is missing or unreadable at {path}") from e
        return Bundle(parts["classifier"], parts["regressor"], parts["encoders"], parts["importances"])


def fit_bundle(spark: SparkSession, base: str) -> Bundle:
    # One read of the export serves the encoders and both stages; its cells are costly to type.
    typed = write_stage(clean_permit_table(spark, base, keep=FEATURE_INPUTS).filter(FE.is_training()), stage_dir(spark, "training_permits"))
    state = fit_encoders(typed)
    rows = TR.align_inputs(FE.trainable_rows(FE.feature_table(typed, state.vocabulary, state.medians, state.feature_order)), state.feature_order)
    train = write_stage(rows.select(*state.feature_order, "permit_id", "wait_days", "is_fast_track"), stage_dir(spark, "training_rows"))
    clf, reg = TR.fit_stages(train, state.feature_order)
    imps = spark.createDataFrame(TR.importances(clf, reg), "stage string, position int, feature string, importance double")
    return Bundle(clf, reg, state, imps)


def scored_test_rows(rows: DataFrame, bundle: Bundle) -> DataFrame:
    """Test rows with both stages' predictions, written once, since every metric reads them."""
    checkpoint_root(rows.sparkSession)
    test = rows.filter(F.col("split") == "test")
    return TR.score(test, bundle.clf, bundle.reg).select("permit_id", "filed_year", "wait_days", "is_fast_track", "p_fast", "log_wait", *bundle.state.feature_order).checkpoint()


def test_metrics(scored: DataFrame) -> DataFrame:
    """One row of held-out metrics over scored test rows."""
    review = scored.filter(F.col("is_fast_track") == 0)
    auc = E.roc_auc(scored, "p_fast", "is_fast_track").select("roc_auc")
    ap = E.average_precision(scored, "p_fast", "is_fast_track").select("average_precision")
    dur = E.duration_errors(review).select(F.col("mae").alias("mae_days"), F.col("median_ae").alias("median_ae_days"), F.col("bias").alias("bias_days"))
    counts = scored.agg(F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("is_fast_track") == 0).alias("n_test_review"))
    return counts.crossJoin(auc).crossJoin(ap).crossJoin(dur)


def input_fingerprint(spark: SparkSession, base: str) -> str:
    """Hash of the permit export's files (path, size, modification time) and the model settings."""
    import hashlib

    df = spark.read.parquet(f"{base.rstrip('/')}/permit_exports.parquet")
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for f in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(f)
        st = path.getFileSystem(conf).getFileStatus(path)
        parts.append(f"{f}|{st.getLen()}|{st.getModificationTime()}")
    parts.append(repr((TR.CLASSIFIER_PARAMS, TR.REGRESSOR_PARAMS, TR.WINSOR_QUANTILE)))
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:20]


_BUNDLES: dict[str, str] = {}


def shared_bundle(spark: SparkSession, base: str) -> str:
    """Path of the bundle trained on ``base``: trained and saved once, then reused.

    Training is deterministic (fixed seed), so a bundle saved below the
    checkpoint folder for the same input files and settings is the same model.
    It appears there only when complete, so a part missing later is an error on loading.
    """
    key = input_fingerprint(spark, base)
    if key in _BUNDLES:
        return _BUNDLES[key]
    path = f"{checkpoint_root(spark).rstrip('/')}/delay_model-{key}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(target):
        made = train_and_save(spark, base)
        store.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made), target)
    _BUNDLES[key] = path
    return path


def train_fast_track(spark: SparkSession, base: str) -> DataFrame:
    """Fit the same-day classifier on training years and score the test permits."""
    bundle = Bundle.load(spark, shared_bundle(spark, base))
    rows, _ = split_features(spark, base, bundle.state)
    test = rows.filter(F.col("split") == "test")
    return test.withColumn("p_fast", TR.p_fast(bundle.clf)).select("permit_id", F.col("filed_year").cast("int"), "is_fast_track", "p_fast")


def train_duration(spark: SparkSession, base: str) -> DataFrame:
    """Fit the wait regressor on slow training permits and predict slow test permits."""
    bundle = Bundle.load(spark, shared_bundle(spark, base))
    rows, _ = split_features(spark, base, bundle.state)
    test = rows.filter((F.col("split") == "test") & (F.col("is_fast_track") == 0))
    return test.withColumn("log_wait", bundle.reg.column()).select("permit_id", "wait_days", "log_wait", E.predicted_days(F.col("log_wait")).alias("predicted_days"))


def train_and_save(spark: SparkSession, base: str, path: str | None = None) -> str:
    path = path or stage_dir(spark, "delay_model")
    fit_bundle(spark, base).save(path)
    return path


def train_delay_model(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Train both stages, save the bundle, and report split sizes and held-out test metrics.

    Metrics and a model card are written as strict JSON next to the bundle.
    """
    path = out or shared_bundle(spark, base)
    if out:
        train_and_save(spark, base, out)
    bundle = Bundle.load(spark, path)
    rows, _ = split_features(spark, base, bundle.state)
    scored = scored_test_rows(rows, bundle)
    sizes = rows.agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "validation").alias("n_val"),
    )
    train_review = rows.filter((F.col("split") == "train") & (F.col("is_fast_track") == 0))
    ablated = ablated_auc(scored, bundle, ABLATED_INPUT).first().ablated_roc_auc
    write_strict_json(model_card_frame(scored, train_review, bundle.importances, ablated).coalesce(1), f"{path}/model_card")
    found = {"mae": "mae_days", "median_ae": "median_ae_days", "bias": "bias_days"}
    card = read_model_card(spark, f"{path}/model_card").select("n_test", "n_test_review", "roc_auc", "average_precision", *[F.col(c).alias(name) for c, name in found.items()])
    metrics = sizes.crossJoin(card)
    write_strict_json(metrics.coalesce(1), f"{path}/metrics")
    return spark.read.schema(metrics.schema).json(f"{path}/metrics")


def evaluate_saved_model(spark: SparkSession, base: str, bundle_path: str | None = None) -> DataFrame:
    """Reload a saved bundle and recompute test metrics with constant baselines.

    Without ``bundle_path`` the bundle that train_delay_model saves for the
    same input is used (trained first if there is none yet).
    """
    path = bundle_path or shared_bundle(spark, base)
    bundle = Bundle.load(spark, path)
    rows, _ = split_features(spark, base, bundle.state)
    scored = scored_test_rows(rows, bundle)
    review = scored.filter(F.col("is_fast_track") == 0)
    train_review = rows.filter((F.col("split") == "train") & (F.col("is_fast_track") == 0))
    base_cols = E.constant_baselines(train_review, review).select(
        F.col("mean_days").alias("baseline_mean_days"),
        F.col("median_days").alias("baseline_median_days"),
        F.col("mean_mae").alias("baseline_mean_mae"),
        F.col("median_mae").alias("baseline_median_mae"),
    )
    return test_metrics(scored).crossJoin(base_cols)


def encode_with(valid: DataFrame, state: EncoderState) -> DataFrame:
    """Model inputs of parsed applications under saved encoder state (all doubles)."""
    f = F.col("fields")
    cats = [F.coalesce(F.when(J.present(f, c), J.vtext(f, c)), F.lit(UNKNOWN)).alias(c) for c in CATEGORICAL_FEATURES]
    base = valid.select("permit_id", *cats, J.money_value(f).alias("estimatedvalueofwork"), *[J.score_flag(f, c).cast("double").alias(c) for c in WORK_FLAGS])
    enc = FE.encode_categories(base, state.vocabulary)
    med = state.medians.select(*NUMERIC_FEATURES).first()
    for c in NUMERIC_FEATURES:
        enc = enc.withColumn(f"_med_{c}", F.lit(med[c]).cast("double"))
    cols = []
    for c in state.feature_order:
        if c in NUMERIC_FEATURES:
            cols.append(F.coalesce(F.col(c), F.col(f"_med_{c}")).alias(c))
        elif c in enc.columns:
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(F.lit(0.0).alias(c))
    return enc.select("permit_id", *cols)


def encode_applications(spark: SparkSession, base: str) -> DataFrame:
    """Valid applications encoded with encoders fitted on the permit export's training years."""
    state = fit_encoders(clean_permit_table(spark, base, keep=FEATURE_INPUTS))
    return encode_with(A.valid(spark, base), state)


def forecast_frame(encoded: DataFrame, bundle: Bundle) -> DataFrame:
    scored = TR.score(TR.align_inputs(encoded, bundle.state.feature_order), bundle.clf, bundle.reg)
    p, z = F.col("p_fast"), F.col("log_wait")
    low, high = FC.wait_interval(p, z)
    exp = FC.expected_wait(p, z)
    factors = FC.factor_literal(bundle.importances)
    return scored.select(
        "permit_id",
        F.bround(p, 3).alias("fast_track_probability"),
        F.bround(exp, 1).alias("expected_wait_days"),
        F.bround(low, 1).alias("ci_low"),
        F.bround(high, 1).alias("ci_high"),
        FC.risk_band(exp).alias("risk_band"),
        FC.blended_factors(p, factors).alias("top_factors"),
    )


def forecast_permits(spark: SparkSession, base: str, bundle_path: str | None = None) -> DataFrame:
    """Forecast wait, same-day probability, interval, risk band and top factors for each valid application."""
    path = bundle_path or shared_bundle(spark, base)
    bundle = Bundle.load(spark, path)
    return forecast_frame(encode_with(A.valid(spark, base), bundle.state), bundle)


def explain_forecasts(spark: SparkSession, base: str, bundle_path: str | None = None) -> DataFrame:
    """How much each field of each valid application raised or lowered its own forecast.

    Effects are on the log-odds of same-day issue and on the log wait; with the
    base, the mean over the stage's training rows, they add up to the prediction.
    """
    bundle = Bundle.load(spark, bundle_path or shared_bundle(spark, base))
    rows, _ = split_features(spark, base, bundle.state)
    train = rows.filter(F.col("split") == "train").select(*bundle.state.feature_order, "is_fast_track")
    stages = {"fast": (bundle.clf, condition_shares(train, bundle.clf)), "wait": (bundle.reg, condition_shares(train.filter("is_fast_track = 0"), bundle.reg))}
    return explain(TR.align_inputs(encode_with(A.valid(spark, base), bundle.state), bundle.state.feature_order), "permit_id", stages)


def forecast_pending_permits(spark: SparkSession, base: str, bundle_path: str | None = None) -> DataFrame:
    """Predicted wait of every permit without an issue date, and whether it has waited longer already.

    Open days count up to the latest filing date of the export. Encoders and
    models are those of the trained bundle; pending permits never change them.
    """
    bundle = Bundle.load(spark, bundle_path or shared_bundle(spark, base))
    state = bundle.state
    latest = type_permits(permit_exports(spark, base), []).agg(F.max("createddate")).first()[0]
    pending = clean_permit_table(spark, base, keep_pending=True, keep=[*FEATURE_INPUTS, "statusdescription"]).filter("issuedate is null")
    rows = FE.feature_table(pending, state.vocabulary, state.medians, state.feature_order, carry=("statusdescription",))
    days, open_days = E.predicted_days(F.col("log_wait")), F.datediff(F.lit(latest).cast("date"), "createddate")
    return TR.align_inputs(rows, state.feature_order).withColumn("log_wait", bundle.reg.column()).select(
        "permit_id", "createddate", "statusdescription", open_days.alias("days_open"), days.alias("predicted_days"), (open_days > days).alias("overdue")
    )


def ablated_auc(scored: DataFrame, bundle: Bundle, column: str, seed: int = 42) -> DataFrame:
    """One row: the classifier's ROC-AUC with the values of ``column`` dealt out anew among all rows."""
    shuffled = E.shuffle_column(scored.drop("p_fast", "log_wait"), column, seed).withColumn("p_fast", TR.p_fast(bundle.clf))
    return E.roc_auc(shuffled.select("p_fast", "is_fast_track").checkpoint(), "p_fast", "is_fast_track").select(F.col("roc_auc").alias("ablated_roc_auc"))


def permutation_ablation(spark: SparkSession, base: str, column: str = ABLATED_INPUT, seed: int = 42) -> DataFrame:
    """Shuffle one input column of the test rows, rescore with the trained classifier, report ROC-AUC before and after."""
    bundle = Bundle.load(spark, shared_bundle(spark, base))
    rows, _ = split_features(spark, base, bundle.state)
    scored = scored_test_rows(rows, bundle)
    before = E.roc_auc(scored, "p_fast", "is_fast_track")
    return before.crossJoin(ablated_auc(scored, bundle, column, seed)).select(F.lit(column).alias("feature"), "n_pos", "n_neg", "roc_auc", "ablated_roc_auc")
