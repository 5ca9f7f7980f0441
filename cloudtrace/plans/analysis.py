"""Trace analyses: flavor popularity, step-duration quantiles, monthly active users, cell unions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloudtrace.functions.masking import Masker
from cloudtrace.operators.flavors import flavor_name, share_percent
from cloudtrace.plans import instances as inst
from cloudtrace.settings import DEFAULT_SETTINGS, TraceSettings
from cloudtrace.sources import changelog as cl

# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY (exact up to 100 rows).
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (about 2% at 95% confidence).
DISTINCT_RSD = 0.01


def instance_flavors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered instance with the published flavor matching its size (NULL when none)."""
    reg = inst.registry_from_changes(cl.changes(spark, data_dir, cl.INSTANCES, inst.REGISTRY_FIELDS))
    return reg.select(
        "uuid", "vcpus", "memory_mb", "root_gb",
        flavor_name(F.col("vcpus"), F.col("memory_mb"), F.col("root_gb")).alias("FLAVOR"),
    )


def count_flavors(flavored: DataFrame) -> DataFrame:
    """(FLAVOR, COUNT) over rows with a flavor, most common first."""
    return (
        flavored.where(F.col("FLAVOR").isNotNull())
        .groupBy("FLAVOR")
        .agg(F.count(F.lit(1)).alias("COUNT"))
        .orderBy(F.col("COUNT").desc(), F.col("FLAVOR"))
    )


def with_share(counts: DataFrame) -> DataFrame:
    """Add PERCENT: each flavor's share of all counted rows, two decimals, halves to even.

    ``counts`` has one row per named flavor (a handful), so the total is a window over that small table.
    """
    total = F.sum("COUNT").over(Window.partitionBy())
    return counts.select(
        "FLAVOR", "COUNT", share_percent(F.col("COUNT"), total).alias("PERCENT")
    ).orderBy(F.col("COUNT").desc(), F.col("FLAVOR"))


def flavor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered instances per named flavor; unmatched instances are left out."""
    return count_flavors(instance_flavors(spark, data_dir))


def api_flavor_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flavor popularity over stored API server listings, each server counted once."""
    servers = spark.read.parquet(f"{data_dir.rstrip('/')}/api_servers.parquet")
    first = servers.groupBy("id").agg(
        F.min_by(
            F.struct(F.col("flavor.vcpus").alias("v"), F.col("flavor.ram").alias("r"), F.col("flavor.disk").alias("d")),
            F.struct("listing", "listed_at", "flavor.vcpus", "flavor.ram", "flavor.disk"),
        ).alias("f")
    )
    flavored = first.select(flavor_name(F.col("f.v"), F.col("f.r"), F.col("f.d")).alias("FLAVOR"))
    return with_share(count_flavors(flavored))


def instance_trace_vm(spark: SparkSession, data_dir: str, masker: Masker, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The virtual-machine instance trace the analyses read (with its ordering column)."""
    return inst.instance_trace_audit(spark, data_dir, "vm", masker, settings)


def flavor_popularity_of(trace: DataFrame) -> DataFrame:
    """Instances per flavor in a ``vm`` instance trace, with shares.

    A row's flavor comes from its PROPERTIES; an instance's flavor is its first non-NULL one in trace
    order (start time, missing first, then capture order).
    """
    flavored = trace.select(
        "INSTANCE_UUID",
        flavor_name(F.col("PROPERTIES.vcpus"), F.col("PROPERTIES.memory_mb"), F.col("PROPERTIES.root_gb")).alias("FLAVOR"),
        F.struct("START_TIME", "event_audit_id").alias("_order"),
    )
    per_instance = (
        flavored.where(F.col("FLAVOR").isNotNull())
        .groupBy("INSTANCE_UUID")
        .agg(F.min_by("FLAVOR", "_order").alias("FLAVOR"))
    )
    return with_share(count_flavors(per_instance))


def flavor_popularity(spark: SparkSession, data_dir: str, masker: Masker, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Instances and share per named flavor in the virtual-machine instance trace."""
    return flavor_popularity_of(instance_trace_vm(spark, data_dir, masker, settings))


def event_duration_quantiles_of(trace: DataFrame) -> DataFrame:
    """Per event name: exact count and approximate 50th, 90th and 99th percentile of the step duration."""
    timed = trace.where(F.col("EVENT_DURATION").isNotNull())
    q = F.percentile_approx("EVENT_DURATION", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return timed.groupBy("EVENT").agg(F.count(F.lit(1)).alias("events"), q.alias("_q")).select(
        "EVENT", "events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def event_duration_quantiles(spark: SparkSession, data_dir: str, masker: Masker, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Step-duration quantiles per event name of the virtual-machine instance trace."""
    return event_duration_quantiles_of(instance_trace_vm(spark, data_dir, masker, settings))


def distinct_users_monthly_of(trace: DataFrame) -> DataFrame:
    """Per calendar month of the start time: exact row count and approximate distinct (masked) users."""
    started = trace.where(F.col("START_TIME").isNotNull())
    month = F.make_timestamp_ntz(F.year("START_TIME"), F.month("START_TIME"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return started.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("USER_ID", DISTINCT_RSD).alias("users"),
    )


def distinct_users_monthly(spark: SparkSession, data_dir: str, masker: Masker, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows and approximate distinct users per month of the virtual-machine instance trace."""
    return distinct_users_monthly_of(instance_trace_vm(spark, data_dir, masker, settings))


def union_cells(traces: dict[str, DataFrame]) -> DataFrame:
    """UNION ALL of per-cell traces, each row tagged with its ``cell``."""
    out = None
    for cell, trace in traces.items():
        tagged = trace.withColumn("cell", F.lit(cell))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def instance_trace_cells(
    spark: SparkSession, cell_dirs: dict[str, str], instance_type: str, masker: Masker, settings: TraceSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Instance traces of several cells (each joined within its own cell), unioned with a ``cell`` tag."""
    return union_cells(
        {cell: inst.instance_trace_audit(spark, d, instance_type, masker, settings) for cell, d in cell_dirs.items()}
    )


__all__ = [
    "instance_flavors", "flavor_counts", "api_flavor_popularity", "flavor_popularity", "event_duration_quantiles",
    "distinct_users_monthly", "union_cells", "instance_trace_cells",
]


def trace_preview(trace: DataFrame, order, rows: int = 10) -> DataFrame:
    """The first ``rows`` rows of a trace in its order (a top-k: each task keeps its own first rows)."""
    return trace.orderBy(*order).limit(rows)
