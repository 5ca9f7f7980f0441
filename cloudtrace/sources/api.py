"""Stored API documents: server listings and their action documents.

Servers come from two listings (``live`` and ``deleted``) and may repeat; every stored row is kept. Each
action document holds an ``events`` array; flattening gives one row per event of a server row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtrace.functions.timeparse import parse_time


def read_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored server listings (``api_servers``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/api_servers.parquet")


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored action documents (``api_actions``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/api_actions.parquet")


def union_listings(servers: DataFrame, include_deleted: bool = True) -> DataFrame:
    """Deleted servers (optionally) plus live ones; no de-duplication."""
    return servers if include_deleted else servers.where(F.col("listing") == "live")


def flatten_actions(servers: DataFrame, actions: DataFrame) -> DataFrame:
    """One row per (server row, action, event); servers without actions and empty event lists vanish."""
    s = servers.select(
        F.col("id").alias("server_id"), "name", "user_id", "project_id", "hypervisor_hostname",
        F.col("flavor.vcpus").alias("vcpus"), F.col("flavor.ram").alias("ram"), F.col("flavor.disk").alias("disk"),
        "listing",
    )
    a = actions.select("server_id", "request_id", "action", F.explode("events").alias("e"))
    joined = s.join(a, "server_id", "inner")
    return joined.select(
        "server_id", "name", "user_id", "project_id", "hypervisor_hostname", "vcpus", "ram", "disk", "listing",
        "request_id", "action",
        F.col("e.event").alias("event"),
        parse_time(F.col("e.start_time")).alias("start_time"),
        parse_time(F.col("e.finish_time")).alias("finish_time"),
        F.col("e.result").alias("result"),
    )


def api_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored server listings joined to their action documents, one row per action event."""
    return flatten_actions(union_listings(read_servers(spark, data_dir)), read_actions(spark, data_dir))
