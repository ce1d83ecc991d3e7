"""Admission jobs over the API request log: rate limit, review quota and their summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from permitwise.operators import admission as AD
from permitwise.sources.tables import read_table


def requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_requests")


def sliding_admission(spark: SparkSession, base: str, limit: int = AD.DEFAULT_LIMIT) -> DataFrame:
    """Admit or reject each distinct request by its identity's sliding 60-second limit."""
    return AD.sliding_admission(requests(spark, base), limit)


def daily_quota(spark: SparkSession, base: str, quota: int = AD.DAILY_QUOTA) -> DataFrame:
    """Spend each UTC day's shared review quota on the first eligible requests."""
    return AD.daily_quota(requests(spark, base), quota)


def admission_summary_by_identity(spark: SparkSession, base: str) -> DataFrame:
    """Per identity and day: requests, rate-limited, eligible and reviewed counts."""
    req = requests(spark, base)
    return AD.admission_summary(req, AD.sliding_admission(req), AD.daily_quota(req))
