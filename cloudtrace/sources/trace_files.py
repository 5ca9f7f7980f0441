"""Readers of published trace files (CSV or JSON Lines) for analysis.

``PROPERTIES`` may be JSON text or a Python-style dict literal (single quotes, ``None``); older instance
traces carry flat ``VCPUS``, ``MEMORY_MB`` and ``DISK_GB`` columns instead, which are folded into the same
nested form (``root_gb`` is ``DISK_GB``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtrace.functions.timeparse import parse_time

INSTANCE_PROPERTIES = "struct<memory_mb: bigint, root_gb: bigint, vcpus: bigint>"


def _properties_text(col):
    # Dict literals: None -> null; single quotes are accepted by the JSON reader.
    return F.regexp_replace(col, r"\bNone\b", "null")


def read_instance_trace_csv(spark: SparkSession, path: str) -> DataFrame:
    """A published instance trace CSV with typed times, seconds and nested PROPERTIES."""
    raw = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    cols = set(raw.columns)
    if "PROPERTIES" in cols:
        props = F.from_json(_properties_text(F.col("PROPERTIES")), INSTANCE_PROPERTIES, {"allowSingleQuotes": "true"})
    else:
        props = F.struct(
            F.col("MEMORY_MB").cast("bigint").alias("memory_mb"),
            F.col("DISK_GB").cast("bigint").alias("root_gb"),
            F.col("VCPUS").cast("bigint").alias("vcpus"),
        )
    def masked(c: str):
        # Masked identifiers are never NULL in a trace (NULL and '' both mask to ''); CSV writes '' as an empty cell.
        return F.coalesce(F.col(c), F.lit("")).alias(c)

    return raw.select(
        masked("INSTANCE_UUID"), "EVENT",
        parse_time(F.col("START_TIME")).alias("START_TIME"), F.col("START_SEC").cast("double").alias("START_SEC"),
        parse_time(F.col("FINISH_TIME")).alias("FINISH_TIME"), F.col("FINISH_SEC").cast("double").alias("FINISH_SEC"),
        F.col("EVENT_DURATION").cast("double").alias("EVENT_DURATION"),
        "RESULT", masked("INSTANCE_NAME"), masked("USER_ID"), masked("PROJECT_ID"), masked("HOST_NAME (PHYSICAL)"),
        props.alias("PROPERTIES"),
        F.monotonically_increasing_id().alias("event_audit_id"),
    )


def read_machine_trace_csv(spark: SparkSession, path: str) -> DataFrame:
    """A published machine trace CSV with a typed time and a PROPERTIES map (values as text)."""
    raw = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    props = F.from_json(_properties_text(F.col("PROPERTIES")), "map<string,string>", {"allowSingleQuotes": "true"})
    return raw.select(
        parse_time(F.col("EVENT_TIME")).alias("EVENT_TIME"),
        F.col("EVENT_TIME_SEC").cast("double").alias("EVENT_TIME_SEC"),
        F.coalesce(F.col("HOST_NAME (PHYSICAL)"), F.lit("")).alias("HOST_NAME (PHYSICAL)"), "EVENT", props.alias("PROPERTIES"),
    )
