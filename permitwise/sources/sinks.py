"""Sinks: Parquet stages and strict JSON documents.

Stages are written with overwrite and read back, which also cuts the lineage
of long plans. JSON output maps non-finite numbers to null and keeps null
fields, so every document parses with a strict JSON reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (overwriting) and return the written table."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def finite_or_null(c: Column, dtype: T.DataType) -> Column:
    """Replace NaN and infinities by null, recursing into arrays, maps and structs."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: finite_or_null(x, dtype.elementType))
    if isinstance(dtype, T.MapType):
        return F.transform_values(c, lambda _k, v: finite_or_null(v, dtype.valueType))
    if isinstance(dtype, T.StructType):
        return F.when(
            c.isNotNull(),
            F.struct(*[finite_or_null(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]),
        )
    return c


def strict_json_frame(df: DataFrame) -> DataFrame:
    """The same rows with every non-finite number replaced by null."""
    return df.select(*[finite_or_null(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def write_strict_json(df: DataFrame, path: str) -> None:
    """Write JSON lines with non-finite numbers as null and null fields kept."""
    strict_json_frame(df).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines back with a fixed schema (no inference)."""
    return spark.read.schema(schema).json(path)
