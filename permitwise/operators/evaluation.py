"""Held-out evaluation: exact ROC-AUC, step-wise average precision, duration errors.

Both ranking metrics need, for every distinct score, the class counts of all
lower scores. Rows first collapse to one row per distinct score; scores are then
range-partitioned, and a running sum inside each partition and a small table of
offsets give the exact prefix counts. No step puts all rows (or all distinct
scores) into one task, also where most scores lie close together.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from permitwise.session import checkpoint_root


def score_prefix_counts(df: DataFrame, score: str, label: str) -> DataFrame:
    """Per distinct score: pos, neg at the score and pos_below, neg_below strictly lower."""
    s = F.col(score)
    per_score = (
        df.filter(s.isNotNull() & F.col(label).isNotNull())
        .groupBy(s.alias("score"))
        .agg(
            F.count_if(F.col(label) == 1).alias("pos"),
            F.count_if(F.col(label) != 1).alias("neg"),
        )
    )
    checkpoint_root(df.sparkSession)
    # Written once, because the rows of a range partition may change when it is computed again.
    with_bucket = per_score.repartitionByRange("score").withColumn("bucket", F.spark_partition_id()).checkpoint()
    totals = with_bucket.groupBy("bucket").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so this single ordered window stays small.
    offsets = totals.select(
        "bucket",
        F.coalesce(F.sum("bpos").over(before), F.lit(0)).alias("opos"),
        F.coalesce(F.sum("bneg").over(before), F.lit(0)).alias("oneg"),
    )
    inner = Window.partitionBy("bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    within = with_bucket.select(
        "score",
        "bucket",
        "pos",
        "neg",
        F.coalesce(F.sum("pos").over(inner), F.lit(0)).alias("ipos"),
        F.coalesce(F.sum("neg").over(inner), F.lit(0)).alias("ineg"),
    )
    return within.join(F.broadcast(offsets), "bucket").select(
        "score",
        "pos",
        "neg",
        (F.col("opos") + F.col("ipos")).alias("pos_below"),
        (F.col("oneg") + F.col("ineg")).alias("neg_below"),
    )


def roc_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row: n_pos, n_neg and the exact ROC-AUC (ties count one half)."""
    pc = score_prefix_counts(df, score, label)
    agg = pc.agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("_wins"),
    )
    n_pos = F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint")
    n_neg = F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint")
    return agg.select(
        n_pos.alias("n_pos"),
        n_neg.alias("n_neg"),
        F.when((n_pos > 0) & (n_neg > 0), F.col("_wins") / (n_pos.cast("double") * n_neg)).alias("roc_auc"),
    )


def average_precision(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row: n_pos and the step-wise average precision over distinct scores."""
    pc = score_prefix_counts(df, score, label)
    tot = pc.agg(F.sum("pos").alias("tp"), F.sum("neg").alias("fp")).first()
    tp_all, fp_all = int(tot.tp or 0), int(tot.fp or 0)
    tp = F.lit(tp_all) - F.col("pos_below")  # positives scoring >= this threshold
    fp = F.lit(fp_all) - F.col("neg_below")
    term = F.col("pos").cast("double") / F.lit(max(tp_all, 1)) * (tp / (tp + fp))
    agg = pc.agg(F.sum(term).alias("_ap")).select(F.lit(tp_all).alias("n_pos"), F.lit(fp_all).alias("n_neg"), "_ap")
    n_pos = F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint")
    n_neg = F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint")
    return agg.select(n_pos.alias("n_pos"), F.when((n_pos > 0) & (n_neg > 0), F.col("_ap")).alias("average_precision"))


def permuted_ranks(ranks: np.ndarray, n: int, seed: int) -> np.ndarray:
    """A seeded one-to-one mapping of 0 .. n - 1 onto itself, computed for each rank on its own.

    A rank is a pair of digits that change in turns, each by a hash of the other,
    so every step can be undone; the few pairs beyond ``n`` go round again.
    """
    width = max(1, math.isqrt(n))
    height = -(-n // width)

    def mixed(x: np.ndarray, turn: int) -> np.ndarray:
        x = x.astype(np.uint64) + np.uint64((seed * 1_000_003 + turn) % 2**63)
        for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return ((x ^ (x >> np.uint64(33))) >> np.uint64(1)).astype(np.int64)

    out = ranks.astype(np.int64)
    todo = np.arange(len(out))
    while todo.size:
        high, low = np.divmod(out[todo], width)
        for turn in range(0, 8, 2):
            high = (high + mixed(low, turn) % height) % height
            low = (low + mixed(high, turn + 1) % width) % width
        out[todo] = high * width + low
        todo = todo[out[todo] >= n]
    return out


def shuffle_column(rows: DataFrame, column: str, seed: int) -> DataFrame:
    """Deal the values of one column out anew among all rows, each value once.

    Rows are ranked by their place in the written partitions, and each takes the
    value of the row at its permuted rank. Null values are dealt out too.
    """
    placed = rows.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    sizes = dict(sorted(placed.groupBy(part.alias("p")).count().collect()))
    starts = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
    n = sum(sizes.values())
    if not n:
        return rows
    first = F.create_map(*[F.lit(x).cast("long") for pair in starts.items() for x in pair])

    @F.pandas_udf("long")
    def moved(rank: pd.Series) -> pd.Series:
        return pd.Series(permuted_ranks(rank.to_numpy(), n, seed))

    ranked = placed.withColumn("_rank", first[part] + place).drop("_id")
    values = ranked.select(moved("_rank").alias("_rank"), F.col(column).alias("_value"))
    return ranked.drop(column).join(values, "_rank").withColumnRenamed("_value", column).select(rows.columns)


def predicted_days(z: Column) -> Column:
    return F.greatest(F.lit(0.0), F.expm1(z))


def duration_errors(review: DataFrame, z: str = "log_wait", truth: str = "wait_days") -> DataFrame:
    """One row: n, MAE, interpolated median absolute error and bias (predicted - true)."""
    from permitwise.operators.quantiles import exact_quantiles

    err = predicted_days(F.col(z)) - F.col(truth)
    errors = review.select(err.alias("e"))
    median_ae = exact_quantiles(errors, F.abs(F.col("e")), [0.5])[0]
    return errors.agg(
        F.count("e").alias("n"),
        F.avg(F.abs("e")).alias("mae"),
        F.lit(median_ae).cast("double").alias("median_ae"),
        F.avg("e").alias("bias"),
    ).select("n", "mae", F.when(F.col("n") > 0, F.col("median_ae")).alias("median_ae"), "bias")


def mae_by_year(review: DataFrame, z: str = "log_wait", truth: str = "wait_days") -> DataFrame:
    err = F.abs(predicted_days(F.col(z)) - F.col(truth))
    return review.groupBy("filed_year").agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mae"))


def constant_baselines(train_review: DataFrame, test_review: DataFrame, z: str = "log_wait", truth: str = "wait_days") -> DataFrame:
    """Mean and median of training review waits, each constant's test MAE, and the model's."""
    consts = train_review.agg(F.avg(truth).alias("mean_days"), F.median(truth).alias("median_days")).first()
    mean_days = F.lit(consts.mean_days).cast("double")
    median_days = F.lit(consts.median_days).cast("double")
    # A global aggregate yields one row even over an empty test side, so the constants are always reported.
    agg = test_review.agg(
        F.avg(F.abs(F.col(truth) - mean_days)).alias("mean_mae"),
        F.avg(F.abs(F.col(truth) - median_days)).alias("median_mae"),
        F.avg(F.abs(predicted_days(F.col(z)) - F.col(truth))).alias("model_mae"),
    ).select(mean_days.alias("mean_days"), median_days.alias("median_days"), "mean_mae", "median_mae", "model_mae")
    best = F.when(F.col("median_mae") < F.col("mean_mae"), "median").otherwise("mean")
    best_mae = F.when(F.col("median_mae") < F.col("mean_mae"), F.col("median_mae")).otherwise(F.col("mean_mae"))
    return agg.select(
        "mean_days",
        "median_days",
        "mean_mae",
        "median_mae",
        F.when(F.col("mean_mae").isNotNull() | F.col("median_mae").isNotNull(), best).alias("best"),
        "model_mae",
        (F.col("model_mae") < best_mae).alias("model_better"),
    )
