"""Mixing sources to target weights.

A corpus is a tree of domain, language and source. Weights flow from the root
to the leaves. A node can take at most what its documents hold in
``max_epochs`` passes; what it cannot take goes to its siblings by their
weights, and only when a whole subtree is exhausted to the siblings of its
ancestors. Each leaf then takes whole passes over its documents and, of the
next pass in seeded random order, the shortest prefix that reaches its budget.

Null or unlisted levels form nodes of their own. Documents without text hold
no tokens and follow their place in the order. Repeated rows of one doc_id are
taken or left together. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permitwise.llm.stages import stage
from permitwise.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
MAX_LEAVES = 100_000
TARGET_WEIGHTS = {
    "domain": {"crawl": 0.3, "curated": 0.7},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
    "source": {},
}
CRAWL_SOURCES = ("src0",)


def share_out(amount: float, wants: Mapping[str, tuple[float, float]]) -> dict[str, float]:
    """Split ``amount`` among {name: (weight, capacity)} by weight; what exceeds a capacity goes to the others."""
    given, left, open_ = dict.fromkeys(wants, 0.0), amount, {k: v for k, v in wants.items() if v[0] > 0 and v[1] > 0}
    while open_ and left > 0:
        weight = sum(w for w, _ in open_.values())
        full = {k: c for k, (w, c) in open_.items() if left * w / weight >= c}
        if not full:
            return given | {k: left * w / weight for k, (w, _) in open_.items()}
        given |= full
        left -= sum(full.values())
        open_ = {k: v for k, v in open_.items() if k not in full}
    return given


def leaf_budgets(
    capacity: Mapping[tuple[str, ...], float], weights: Mapping[str, Mapping[str, float]], amount: float,
    levels: tuple[str, ...] = LEVELS,
) -> dict[tuple[str, ...], float]:
    """Tokens for each leaf path; a node without a listed weight has weight 1 where its level lists none, else 0.01."""
    if not levels:
        return {(): amount}
    below: dict[str, dict] = defaultdict(dict)
    for path, tokens in capacity.items():
        below[path[0]][path[1:]] = tokens
    listed = weights.get(levels[0], {})
    shares = share_out(amount, {k: (listed.get(k, 0.01 if listed else 1.0), sum(v.values())) for k, v in below.items()})
    return {
        (name, *path): tokens
        for name, part in below.items()
        for path, tokens in leaf_budgets(part, weights, shares[name], levels[1:]).items()
    }


def mix_sources(
    docs: DataFrame, domain: Column, weights: Mapping[str, Mapping[str, float]] = TARGET_WEIGHTS,
    budget_share: float = 1.0, max_epochs: int = 2, seed: int = 17,
) -> DataFrame:
    """Every document with ``copies``, how often the mix takes it (0: left out), and its ``domain`` as ``mix_domain``.

    The budget is ``budget_share`` of the corpus's whitespace-separated words.
    The tree's leaves are planned on the driver; more than ``MAX_LEAVES`` is an error.
    """
    spark = docs.sparkSession
    level = {"_l0": F.coalesce(domain, F.lit("unknown"))}
    level |= {f"_l{i}": F.coalesce(F.col(c), F.lit("unknown")) for i, c in enumerate(LEVELS[1:], 1)}
    leaf = list(level)
    rows = stage(
        docs.select("doc_id", *[c.alias(k) for k, c in level.items()], F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).alias("tokens")),
        "mix-rows",
    )
    found = rows.groupBy(leaf).agg(F.sum("tokens").alias("tokens")).limit(MAX_LEAVES + 1).collect()
    if len(found) > MAX_LEAVES:
        raise ValueError(f"the source tree has more than {MAX_LEAVES} leaves; group small sources first")
    held = {tuple(r)[:-1]: r["tokens"] for r in found}
    budgets = leaf_budgets({k: v * max_epochs for k, v in held.items()}, weights, budget_share * sum(held.values()))
    plan = [
        (*k, int(passes := budgets[k] // n if n else 0), float(budgets[k] - passes * n))
        for k, n in held.items()
    ]
    schema = ", ".join(f"{c} string" for c in leaf) + ", _passes int, _rest double"
    plan_df = F.broadcast(spark.createDataFrame(plan, schema))
    order = F.xxhash64(F.lit(seed), F.col("_passes"), F.col("doc_id"))
    cuts = F.broadcast(prefix_ends(rows.join(plan_df, leaf).withColumn("_h", order), leaf))
    return (
        docs.withColumns(level).join(plan_df, leaf).join(cuts, leaf, "left")
        .withColumn("copies", F.col("_passes") + F.when(order <= F.col("_end"), 1).otherwise(0))
        .select(*[docs[c] for c in docs.columns if c not in ("copies", "mix_domain")], F.col("_l0").alias("mix_domain"), "copies")
    )


def prefix_ends(rows: DataFrame, leaf: list[str]) -> DataFrame:
    """The last order value of each leaf's prefix that reaches ``_rest`` tokens.

    Order values are summed in 65,536 ranges per leaf first, so that only the
    range in which the prefix ends is ranked row by row.
    """
    upto = Window.partitionBy(leaf).orderBy("_range")
    ends = (
        rows.groupBy(*leaf, "_rest", F.shiftright("_h", 48).alias("_range")).agg(F.sum("tokens").alias("_sum"))
        .withColumn("_before", F.sum("_sum").over(upto) - F.col("_sum"))
        .filter("_before < _rest").groupBy(leaf).agg(F.max_by(F.struct("_range", "_before"), "_range").alias("_last"))
    )
    exact = Window.partitionBy(leaf).orderBy("_h").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.join(F.broadcast(ends), leaf).filter(F.shiftright("_h", 48) == F.col("_last._range"))
        .withColumn("_before", F.col("_last._before") + F.sum("tokens").over(exact))
        .groupBy(*leaf, "_h", "_rest").agg(F.max("_before").alias("_upto"), F.sum("tokens").alias("_own"))
        .filter(F.col("_upto") - F.col("_own") < F.col("_rest"))
        .groupBy(leaf).agg(F.max("_h").alias("_end"))
    )


def crawl_or_curated() -> Column:
    """The domain of a document by its source."""
    return F.when(F.col("source").isin(*CRAWL_SOURCES), "crawl").when(F.col("source").isNotNull(), "curated")


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """How often each document enters a mix of the corpus's own size at the target weights."""
    mixed = mix_sources(read_table(spark, base, "documents"), crawl_or_curated())
    return mixed.select("doc_id", F.col("mix_domain").alias("domain"), "lang", "source", "copies")
