"""Quantiles over any span of filing years, from one small sketch per year.

The rows are read once for all spans. A sketch keeps a bounded sample of weighted
values, and sketches of several years merge into one of the same precision, so a
new year only adds its own sketch to those that are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_SIZE = 1000  # the rank of a quantile is off by less than 0.5 % of the rows


def year_sketches(rows: DataFrame, value: str) -> DataFrame:
    """filed_year, n and sketch of the values of each year; rows without a year or a value take no part."""
    known = rows.filter(F.col("filed_year").isNotNull() & F.col(value).isNotNull())
    return known.groupBy("filed_year").agg(F.count("*").alias("n"), F.kll_sketch_agg_double(F.col(value).cast("double"), F.lit(SKETCH_SIZE)).alias("sketch"))


def year_spans(sketches: DataFrame) -> DataFrame:
    """first_year and last_year of every span that begins and ends in a year with a sketch."""
    years = sketches.agg(F.collect_set("filed_year").alias("years"))
    firsts = years.select("years", F.explode("years").alias("first_year"))
    return firsts.select("first_year", F.explode(F.filter("years", lambda y: y >= F.col("first_year"))).alias("last_year"))


def span_quantiles(sketches: DataFrame, spans: DataFrame, ranks: dict[str, float]) -> DataFrame:
    """first_year, last_year, n and one column for each named rank (0 to 1)."""
    years = spans.withColumn("filed_year", F.explode(F.sequence("first_year", "last_year")))
    merged = years.join(sketches, "filed_year").groupBy("first_year", "last_year").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select("first_year", "last_year", "n", *[F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name) for name, rank in ranks.items()])
