"""Feature jobs: fitted encoder state, the leakage-safe feature table and its schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from permitwise.operators import features as FE
from permitwise.plans.permits import clean_permit_table
from permitwise.schema import CATEGORICAL_FEATURES, FEATURE_ORDER, NUMERIC_FEATURES, UNKNOWN, WORK_FLAGS
from permitwise.session import stage_dir
from permitwise.sources.sinks import write_stage

# Export columns the feature table reads besides the dates.
FEATURE_INPUTS = ["buildingpermitno"] + FEATURE_ORDER

MAX_LISTED_CATEGORIES = 60


class EncoderState:
    """Fitted encoder state: vocabulary table, one-row medians and the input order."""

    def __init__(self, vocabulary: DataFrame, medians: DataFrame, feature_order: list[str]):
        self.vocabulary = vocabulary
        self.medians = medians
        self.feature_order = list(feature_order)

    def save(self, path: str) -> "EncoderState":
        spark = self.vocabulary.sparkSession
        vocab = write_stage(self.vocabulary, f"{path}/vocabulary")
        med = write_stage(self.medians, f"{path}/medians")
        order = spark.createDataFrame(list(enumerate(self.feature_order)), "position int, feature string")
        write_stage(order.coalesce(1), f"{path}/feature_order")
        return EncoderState(vocab, med, self.feature_order)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "EncoderState":
        vocab = spark.read.parquet(f"{path}/vocabulary")
        med = spark.read.parquet(f"{path}/medians")
        order = [r.feature for r in spark.read.parquet(f"{path}/feature_order").orderBy("position").collect()]
        return EncoderState(vocab, med, order)


def fit_encoders(clean: DataFrame) -> EncoderState:
    """Encoders of the training years.

    The export is read and typed once, for the few columns that are fitted; the
    fitted tables are written, since each use would fit them again.
    """
    path = stage_dir(clean.sparkSession, "encoders")
    fitted = write_stage(clean.filter(FE.is_training()).select("filed_year", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES), f"{path}/inputs")
    return EncoderState(write_stage(FE.fit_vocabulary(fitted), f"{path}/vocabulary"), write_stage(FE.fit_medians(fitted), f"{path}/medians"), FEATURE_ORDER)


def ordinal_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Category code table of the two categorical inputs, fitted on training years."""
    return FE.fit_vocabulary(clean_permit_table(spark, base, keep=FEATURE_INPUTS))


def median_impute(spark: SparkSession, base: str) -> DataFrame:
    """Training median of the estimated value and how many clean rows it fills."""
    clean = clean_permit_table(spark, base, keep=FEATURE_INPUTS)
    c = NUMERIC_FEATURES[0]
    fit = FE.fit_medians(clean, [c]).select(F.col(c).alias("median_value"), F.col(f"n_fit_{c}").alias("n_fit"))
    filled = clean.agg(F.count_if(F.col(c).isNull()).alias("n_filled"))
    return fit.crossJoin(filled)


def split_rows(spark: SparkSession, base: str) -> DataFrame:
    return FE.temporal_split(FE.trainable_rows(clean_permit_table(spark, base, keep=FEATURE_INPUTS)))


def winsorize_target(spark: SparkSession, base: str) -> DataFrame:
    """Regression target of train and validation rows, waits capped at the training 99.5th percentile."""
    return FE.winsorize_target(split_rows(spark, base))


def feature_frame(spark: SparkSession, base: str, state: EncoderState | None = None) -> DataFrame:
    clean = clean_permit_table(spark, base, keep=FEATURE_INPUTS)
    st = state or fit_encoders(clean)
    return FE.feature_table(clean, st.vocabulary, st.medians, st.feature_order)


def leakage_guard(spark: SparkSession, base: str) -> DataFrame:
    """Every feature-table column with its role and input position; fails on a post-filing input."""
    cols = feature_frame(spark, base).columns
    inputs = [c for c in cols if c in set(FEATURE_ORDER)]
    FE.assert_no_leakage(inputs)
    roles = {c: r for c, r, _ in FE.leakage_report(inputs)}
    rows = [(c, roles.get(c, "id"), inputs.index(c) if c in inputs else None) for c in cols]
    return spark.createDataFrame(rows, "column string, role string, position int")


def input_schema(spark: SparkSession, base: str) -> DataFrame:
    """Categories, flags and numbers the trained encoder accepts."""
    vocab = FE.fit_vocabulary(clean_permit_table(spark, base, keep=FEATURE_INPUTS))
    known = vocab.filter(F.col("value") != UNKNOWN)
    cats = known.groupBy(F.col("column").alias("field")).agg(
        F.count(F.lit(1)).cast("int").alias("n_categories"),
        F.sort_array(F.collect_list("value")).alias("_values"),
    )
    names = spark.createDataFrame([(c,) for c in CATEGORICAL_FEATURES], "field string")
    cat_rows = names.join(cats, "field", "left").select(
        "field",
        F.lit("category").alias("kind"),
        F.coalesce(F.col("n_categories"), F.lit(0)).alias("n_categories"),
        F.when(F.coalesce(F.col("n_categories"), F.lit(0)) <= MAX_LISTED_CATEGORIES, F.coalesce(F.col("_values"), F.array().cast("array<string>"))).alias("categories"),
    )
    others = [(c, "number") for c in NUMERIC_FEATURES] + [(c, "flag") for c in WORK_FLAGS]
    other_rows = spark.createDataFrame(others, "field string, kind string").select(
        "field", "kind", F.lit(None).cast("int").alias("n_categories"), F.lit(None).cast(T.ArrayType(T.StringType())).alias("categories")
    )
    return cat_rows.unionByName(other_rows)


def build_feature_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Encode clean permits into the feature table with encoders fitted on training years.

    Saves the encoder state (vocabularies, medians, input order) next to the
    table, refuses post-filing inputs, and writes the table with overwrite.
    """
    path = out or stage_dir(spark, "features")
    clean = clean_permit_table(spark, base, keep=FEATURE_INPUTS)
    FE.assert_no_leakage(FEATURE_ORDER)
    state = fit_encoders(clean).save(f"{path}/encoders")
    table = FE.feature_table(clean, state.vocabulary, state.medians, state.feature_order)
    return write_stage(table, f"{path}/table")
