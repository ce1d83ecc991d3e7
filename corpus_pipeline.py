"""From raw documents to training shards, in five stages.

Each stage takes (spark, docs, base folder) and returns a table that is written
as Parquet and read again as the next stage's documents, so a lost executor
costs at most one stage. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitwise.llm import decontaminate, language, mixing, ngram_join, sharding
from permitwise.llm.stages import stage
from permitwise.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose language can be told; ``lang`` becomes the language found."""
    found = language.identify_language(docs, language.learn_dictionaries(docs)).filter("not lang_rejected")
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without those that a group of near-duplicates holds besides its smallest doc_id."""
    copies = ngram_join.near_duplicates(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, base, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def target_mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Four fifths of the words, at the target weights of domains, languages and sources, each document at most once."""
    mixed = mixing.mix_sources(docs, mixing.crawl_or_curated(), budget_share=0.8, max_epochs=1)
    return mixed.filter("copies > 0").select(docs.columns)


def shards(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The shard and slot of every document."""
    return sharding.assign_shards(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mix", target_mix),
    ("shards", shards),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents table; the result is the shard assignment."""
    docs = read_table(spark, base, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, base), name)
    return docs
