"""Written stages that several steps of one job read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from permitwise.session import stage_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and return the written table.

    The table outlives lost executors, cuts the lineage and is computed once.
    """
    path = stage_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
