"""Readers for the permit tables and the raw CSV export.

All tables are Parquet, one directory or file per table under a base path.
Reads are lazy: column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from permitwise.schema import (
    CURRENCY_COLS,
    DATE_COLS,
    FLAG_COLS,
    NUMERIC_COLS,
    TEXT_COLS,
)
from permitwise.sources.csv_records import read_csv

RAW_EXPORT_COLUMNS = TEXT_COLS + DATE_COLS + FLAG_COLS + CURRENCY_COLS + NUMERIC_COLS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one named table below ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_permit_csv(spark: SparkSession, path: str, id_col: str = "permit_id") -> DataFrame:
    """Read a headed permit CSV export as text, quoted cells may span lines.

    Only the known export columns are kept (whichever exist); every value stays
    a string so that typing is explicit. Many tasks read one large file. A
    ``permit_id`` is added on landing when the file has none.
    """
    df = read_csv(spark, path)
    keep = [c for c in df.columns if c in set(RAW_EXPORT_COLUMNS)]
    cols = [F.col(c).cast(T.StringType()).alias(c) for c in keep]
    if id_col in df.columns:
        return df.select(F.col(id_col).cast("bigint").alias("permit_id"), *cols)
    return df.select(F.monotonically_increasing_id().alias("permit_id"), *cols)
