"""Leakage-safe feature encoding for the permit delay model.

Encoder state (category vocabularies and the value median) is fitted on
training filing years only and kept as small DataFrames, so rows of later
years can never change a code or a fill value. Applying the state is a join
on the vocabulary (adaptive execution broadcasts it when its measured size is
small) and one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from permitwise.schema import (
    CATEGORICAL_FEATURES,
    FEATURE_ORDER,
    ID_CARRY_COLS,
    NUMERIC_FEATURES,
    POST_FILING_COLS,
    TARGET_COLS,
    TEST_MIN_YEAR,
    TRAIN_MAX_YEAR,
    UNKNOWN,
    VALIDATION_YEAR,
)


class LeakageError(ValueError):
    """A column known only after filing reached the model inputs."""


def is_training(year_col: str = "filed_year", train_max_year: int = TRAIN_MAX_YEAR) -> Column:
    return F.coalesce(F.col(year_col) <= train_max_year, F.lit(False))


def trainable_rows(df: DataFrame) -> DataFrame:
    """Rows with a filing date, a wait and a label."""
    return df.filter(
        F.col("createddate").isNotNull() & F.col("wait_days").isNotNull() & F.col("is_fast_track").isNotNull()
    )


def split_column(
    year_col: str = "filed_year",
    train_max_year: int = TRAIN_MAX_YEAR,
    validation_year: int = VALIDATION_YEAR,
    test_min_year: int = TEST_MIN_YEAR,
) -> Column:
    y = F.col(year_col)
    return (
        F.when(y <= train_max_year, "train")
        .when(y == validation_year, "validation")
        .when(y >= test_min_year, "test")
    )


def temporal_split(df: DataFrame, **kw) -> DataFrame:
    """Add ``split``: train, validation, test, or null for years between cut-offs."""
    return df.withColumn("split", split_column(**kw))


def fit_vocabulary(clean: DataFrame, columns: list[str] = CATEGORICAL_FEATURES, train_max_year: int = TRAIN_MAX_YEAR) -> DataFrame:
    """Category code table (column, value, code) fitted on training years.

    Null becomes ``Unknown``; codes are 0-based ranks in code-point order.
    The distinct step aggregates map-side, so only distinct values shuffle.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit(UNKNOWN)).alias("value")) for c in columns])
    ).alias("p")
    distinct = clean.filter(is_training(train_max_year=train_max_year)).select(pairs).select("p.column", "p.value").distinct()
    w = Window.partitionBy("column").orderBy("value")
    return distinct.select("column", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def fit_medians(clean: DataFrame, columns: list[str] = NUMERIC_FEATURES, train_max_year: int = TRAIN_MAX_YEAR) -> DataFrame:
    """One row: the interpolated training median of each numeric input, plus counts.

    Money values have high cardinality, so the median is found with the
    two-pass exact quantile rather than an all-values buffer.
    """
    from permitwise.operators.quantiles import exact_quantiles

    train = clean.filter(is_training(train_max_year=train_max_year))
    meds = {c: exact_quantiles(train, c, [0.5])[0] for c in columns}
    counts = train.agg(*[F.count(c).alias(f"n_fit_{c}") for c in columns])
    return counts.select(*[F.lit(meds[c]).cast("double").alias(c) for c in columns], *[f"n_fit_{c}" for c in columns])


def encode_categories(df: DataFrame, vocab: DataFrame, columns: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Replace each categorical column by its code (-1 when unseen), as double."""
    out = df
    for c in columns:
        v = vocab.filter(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        out = out.join(v, F.coalesce(F.col(c), F.lit(UNKNOWN)) == F.col(f"_v_{c}"), "left")
        out = out.withColumn(c, F.coalesce(F.col(f"_code_{c}"), F.lit(-1)).cast("double")).drop(f"_v_{c}", f"_code_{c}")
    return out


def assert_no_leakage(feature_cols: list[str], banned: list[str] = POST_FILING_COLS) -> None:
    bad = [c for c in feature_cols if c in set(banned)]
    if bad:
        raise LeakageError(f"post-filing columns in model inputs: {bad}")


def feature_table(
    clean: DataFrame, vocab: DataFrame, medians: DataFrame, feature_order: list[str] = FEATURE_ORDER, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Encode clean permits: codes, median-filled value, 0/1 flags, plus targets, ids and the ``carry`` columns."""
    assert_no_leakage(feature_order)
    present = set(clean.columns)
    med_cols = [c for c in NUMERIC_FEATURES if c in present]
    enc = encode_categories(clean, vocab, [c for c in CATEGORICAL_FEATURES if c in present])
    # The medians are one row of scalars; they are attached as literals.
    med_row = medians.select(*med_cols).first() if med_cols else None
    for c in med_cols:
        enc = enc.withColumn(f"_med_{c}", F.lit(med_row[c]).cast("double"))
    cols = []
    for c in feature_order:
        if c not in present:
            continue
        if c in CATEGORICAL_FEATURES:
            cols.append(F.col(c))
        elif c in med_cols:
            cols.append(F.coalesce(F.col(c).cast("double"), F.col(f"_med_{c}")).alias(c))
        else:
            cols.append(F.col(c).cast("int").alias(c))
    return enc.select(
        "permit_id",
        "buildingpermitno",
        "createddate",
        *cols,
        *TARGET_COLS,
        *carry,
    )


def leakage_report(feature_cols: list[str] = FEATURE_ORDER) -> list[tuple[str, str, int | None]]:
    """(column, role, position) for every column of the feature table."""
    assert_no_leakage(feature_cols)
    rows = [(c, "id", None) for c in ID_CARRY_COLS]
    rows += [(c, "feature", i) for i, c in enumerate(feature_cols)]
    rows += [(c, "target", None) for c in TARGET_COLS]
    return rows


def winsorize_target(rows: DataFrame, quantile: float = 0.995) -> DataFrame:
    """Cap train and validation waits at the training ``quantile`` of wait days.

    The cap is one exact interpolated percentile over all training rows
    (zeros included), attached as a literal; test rows are left out.
    """
    cap = rows.filter(F.col("split") == "train").agg(F.percentile("wait_days", quantile).alias("cap")).first().cap
    kept = rows.filter(F.col("split").isin("train", "validation"))
    capped = F.least(F.col("wait_days").cast("double"), F.lit(cap).cast("double"))
    return kept.select(
        "permit_id",
        "split",
        "wait_days",
        capped.alias("capped_wait"),
        F.log1p(capped).alias("target"),
    )

