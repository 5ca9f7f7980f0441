"""Flavor lookup: name an instance size after the published flavor with the same (vCPUs, memory, disk)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The eight published flavors: name, vCPUs, memory in MB, disk in GB.
PUBLISHED_FLAVORS = (
    ("m1.tiny", 1, 512, 1),
    ("m1.small", 1, 2048, 20),
    ("m1.medium", 2, 4096, 40),
    ("storage.medium", 1, 4096, 2048),
    ("m1.large", 4, 8192, 80),
    ("m1.xlarge", 8, 16384, 160),
    ("m1.xxlarge", 8, 32768, 160),
    ("m1.xxxlarge", 16, 32768, 160),
)


def flavor_table(spark: SparkSession, flavors=PUBLISHED_FLAVORS) -> DataFrame:
    """The flavor dimension as a small DataFrame (FLAVOR, VCPUS, MEMORY_MB, DISK_GB)."""
    return spark.createDataFrame(
        list(flavors), "FLAVOR string, VCPUS bigint, MEMORY_MB bigint, DISK_GB bigint"
    )


def flavor_name(vcpus: Column, memory_mb: Column, disk_gb: Column, flavors=PUBLISHED_FLAVORS) -> Column:
    """The matching flavor name as an inline expression; NULL when nothing matches or a size is NULL.

    The flavor list is a fixed literal of a handful of rows, so it is compiled into a CASE expression
    (no join, no shuffle, stays inside whole-stage code generation).
    """
    expr = None
    for name, v, m, d in flavors:
        cond = (vcpus == F.lit(v)) & (memory_mb == F.lit(m)) & (disk_gb == F.lit(d))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def share_percent(count: Column, total: Column) -> Column:
    """100 * count / total rounded to two decimals, halves to even, in exact decimal arithmetic."""
    exact = count.cast("decimal(20,0)") * F.lit(100) / total.cast("decimal(20,0)")
    return F.bround(exact, 2).cast("double")
