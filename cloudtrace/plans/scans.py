"""Typed scans of the nine change logs, one row per distinct captured change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cloudtrace.functions.timeparse import parse_time
from cloudtrace.sources import changelog as cl


def audit_scan_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instance change log: envelope plus identity, owner, placement, size and lifecycle fields."""
    return cl.scan_changes(spark, data_dir, cl.INSTANCES)


def audit_scan_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instance-action change log: which action ran on which instance, when, and for whom."""
    return cl.scan_changes(spark, data_dir, cl.ACTIONS)


def audit_scan_action_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action-event change log (the largest input): one step of an action, with its times and result."""
    return cl.scan_changes(spark, data_dir, cl.ACTION_EVENTS)


def audit_scan_compute_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hypervisor (compute node) change log with names, sizes and lifecycle times."""
    return cl.scan_changes(spark, data_dir, cl.COMPUTE_NODES)


def audit_scan_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service change log; the capture time is stored as text and the disabled flag is decoded."""
    return cl.scan_changes(spark, data_dir, cl.SERVICES)


def audit_scan_ironic_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bare-metal node change log with a decoded maintenance flag."""
    return cl.scan_changes(spark, data_dir, cl.IRONIC_NODES)


def audit_scan_capabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservation-host capability change log (entity-attribute-value rows); values keep their spaces."""
    return cl.scan_changes(spark, data_dir, cl.CAPABILITIES)


def audit_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action-event start and finish times, as stored and as parsed naive timestamps."""
    raw = cl.read_change_log(spark, data_dir, cl.ACTION_EVENTS.table)
    schema = StructType([StructField("start_time", StringType()), StructField("finish_time", StringType())])
    texts = raw.select("audit_id", F.from_json("data", schema).alias("_p")).select(
        "audit_id",
        F.col("_p.start_time").alias("start_text"),
        F.col("_p.finish_time").alias("finish_text"),
    )
    return cl.distinct_changes(texts).select(
        "audit_id",
        "start_text",
        parse_time("start_text").alias("start_time"),
        "finish_text",
        parse_time("finish_text").alias("finish_time"),
    )
