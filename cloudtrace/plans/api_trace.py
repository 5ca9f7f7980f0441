"""Instance trace from stored API documents (server listings and action documents).

Every listed server row is used (no admin or time filter); the host is the server's hypervisor name and the
size comes from its flavor. Steps without a finish time are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtrace.functions.masking import Masker
from cloudtrace.plans.instances import pack_instance_properties, trace_from_finished
from cloudtrace.plans.masking import session_masker
from cloudtrace.settings import DEFAULT_SETTINGS, TraceSettings
from cloudtrace.sources.api import api_flatten


def trace_from_api_rows(rows: DataFrame, masker: Masker, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Flattened API rows -> instance-trace rows (vm layout)."""
    finished = rows.where(F.col("finish_time").isNotNull()).select(
        F.col("server_id").alias("uuid"),
        "event", "start_time", "finish_time", "result",
        F.lit(None).cast("string").alias("event_host"),
        F.col("hypervisor_hostname").alias("instance_host"),
        F.lit(None).cast("string").alias("node"),
        F.col("name").alias("hostname"),
        "user_id", "project_id", "vcpus",
        F.col("ram").alias("memory_mb"),
        F.col("disk").alias("root_gb"),
        F.xxhash64("server_id", "listing", "request_id", "event", "start_time").alias("event_audit_id"),
    )
    return pack_instance_properties(trace_from_finished(finished, "vm", masker, settings), "vm")


def instance_trace_api(spark: SparkSession, data_dir: str, salt: str | None = None,
                       settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The instance trace of the stored API listings."""
    trace = trace_from_api_rows(api_flatten(spark, data_dir), session_masker(spark, salt), settings)
    return trace.drop("event_audit_id")
