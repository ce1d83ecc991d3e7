"""Reading submitted application bodies.

Every row is kept: valid JSON objects get their parsed fields, rejected
bodies a reason (``empty``, ``invalid_json`` or ``not_object``), so a batch
or a stream can route rejects to a side output instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitwise.functions import json_values as J


def ingest(apps: DataFrame, body: str = "body") -> DataFrame:
    """Add reject_reason, is_valid, n_keys and fields (parsed map) to each application row.

    Rejected rows keep their text as rejected_body.
    """
    parsed = apps.withColumn("_p", J.parse_object_udf(F.col(body)))
    return parsed.select(
        *[c for c in apps.columns if c != body],
        F.col("_p.reason").alias("reject_reason"),
        F.col("_p.reason").isNull().alias("is_valid"),
        F.col("_p.n_keys").alias("n_keys"),
        J.parsed_fields(F.col("_p.fields")).alias("fields"),
        F.when(F.col("_p.reason").isNotNull(), F.col(body)).alias("rejected_body"),
    )


def valid_applications(ingested: DataFrame) -> DataFrame:
    return ingested.filter("is_valid")


def rejected_applications(ingested: DataFrame) -> DataFrame:
    return ingested.filter(~F.col("is_valid")).select("permit_id", "submitted_ts", "reject_reason", "rejected_body")
