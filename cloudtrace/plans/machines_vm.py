"""Hypervisor machine trace from change logs.

compute-node change rows --normalise--> versions --as-of join with compute services--> raw events
--last write per (time, host, event)--> refine --> mask, seconds, rack ranks --> machine trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtrace.functions.racks import extract_rack
from cloudtrace.operators.events import emit, empty_properties, last_write_per_event
from cloudtrace.operators.history import DAY_SECONDS, asof_join, materialize
from cloudtrace.operators.refine import (
    alternate_lifecycle,
    alternate_pairs,
    alternate_status,
    drop_noop_updates,
    refine_events,
    trim_before_create,
)
from cloudtrace.settings import COMPUTE_BINARY, DEFAULT_SETTINGS, TraceSettings
from cloudtrace.sources import changelog as cl


def node_versions_from_changes(node_changes: DataFrame) -> DataFrame:
    """Normalise hypervisor change rows to (host, capture time, creation, deletion, size).

    Host is the hypervisor name, else the service host (empty counts as missing); rows with neither are
    dropped. Creation falls back to the capture time; deletion falls back to the capture time on DELETE
    rows only.
    """
    host = F.coalesce(F.nullif(F.col("hypervisor_hostname"), F.lit("")), F.nullif(F.col("host"), F.lit("")))
    audit_time = F.col("audit_changed_at")
    return node_changes.select(
        "audit_id",
        "audit_event_type",
        host.alias("host"),
        audit_time.alias("audit_time"),
        F.coalesce(F.col("created_at"), audit_time).alias("created"),
        F.coalesce(F.col("deleted_at"), F.when(F.col("audit_event_type") == "DELETE", audit_time)).alias("deleted"),
        "vcpus",
        "memory_mb",
        "local_gb",
    ).where(F.col("host").isNotNull())


def compute_services_from_changes(service_changes: DataFrame) -> DataFrame:
    """Compute-service states: (host, service_time, disabled, service_audit_id)."""
    return service_changes.where(F.col("binary") == COMPUTE_BINARY).select(
        "host",
        F.col("audit_changed_at").alias("service_time"),
        "disabled",
        F.col("audit_id").alias("service_audit_id"),
    )


def service_asof_from(versions: DataFrame, services: DataFrame, slice_seconds: int = DAY_SECONDS) -> DataFrame:
    """Each node version with its host's latest compute-service state at or before its capture time."""
    joined = asof_join(
        versions, services, by="host", left_time="audit_time", right_time="service_time",
        right_tiebreak="service_audit_id", right_columns=["service_time", "disabled", "service_audit_id"],
        slice_seconds=slice_seconds,
    )
    return joined.withColumn("disabled", F.coalesce(F.col("disabled"), F.lit(False)))


def vm_events_from_asof(asof: DataFrame, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Raw hypervisor events: CREATE, UPDATE, DELETE and ENABLE/DISABLE per joined change record.

    Properties are the rack and the three sizes as decimal text (present with NULL when unknown); a DELETE
    carries an empty map. Per (time, host, event) the record with the greatest (capture time, audit_id)
    wins, so a CREATE carries the latest size seen.
    """
    props = F.create_map(
        F.lit("rack"), extract_rack(F.col("host"), settings.rack_regex, settings.rack_group),
        F.lit("vcpu_capability"), F.col("vcpus").cast("string"),
        F.lit("memory_capability_mb"), F.col("memory_mb").cast("string"),
        F.lit("disk_capability_gb"), F.col("local_gb").cast("string"),
    )
    has_service = F.col("service_time").isNotNull()
    events = asof.select(
        "host",
        "audit_time",
        "audit_id",
        F.inline(
            emit(
                [
                    ("CREATE", F.col("created"), props, F.lit(True)),
                    ("UPDATE", F.col("audit_time"), props, F.lit(True)),
                    ("DELETE", F.col("deleted"), empty_properties(), F.lit(True)),
                    ("DISABLE", F.col("service_time"), props, has_service & F.col("disabled")),
                    ("ENABLE", F.col("service_time"), props, has_service & ~F.col("disabled")),
                ]
            )
        ),
    )
    return last_write_per_event(events, ["audit_time", "audit_id"]).select(
        "event_time", "host", "event", "properties"
    )


NODE_FIELDS = ("host", "hypervisor_hostname", "vcpus", "memory_mb", "local_gb", "created_at", "deleted_at")
SERVICE_FIELDS = ("host", "binary", "disabled")


def compute_node_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hypervisor change record normalised to host, creation, deletion and size."""
    return node_versions_from_changes(cl.scan_changes(spark, data_dir, cl.COMPUTE_NODES, NODE_FIELDS))


def service_asof(spark: SparkSession, data_dir: str, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Hypervisor change records, each with its host's latest compute-service state at or before it."""
    versions = compute_node_versions(spark, data_dir)
    services = compute_services_from_changes(cl.changes(spark, data_dir, cl.SERVICES, SERVICE_FIELDS))
    return service_asof_from(versions, services, settings.history_slice_seconds).select(
        "audit_id", "audit_event_type", "host", "audit_time", "created", "deleted", "vcpus", "memory_mb",
        "local_gb", "service_time", "disabled", "service_audit_id",
    )


def vm_audit_events(spark: SparkSession, data_dir: str, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Raw hypervisor lifecycle, update and status events from the as-of joined change records."""
    return vm_events_from_asof(service_asof(spark, data_dir, settings), settings)


def refine_vm_events(spark: SparkSession, data_dir: str, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The raw hypervisor events cleaned into a valid per-host lifecycle."""
    return refine_events(vm_audit_events(spark, data_dir, settings), settings.history_slice_seconds)


def vm_trim_before_create(spark: SparkSession, data_dir: str, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Raw hypervisor events from each host's first CREATE on."""
    return trim_before_create(materialize(vm_audit_events(spark, data_dir, settings)))


def vm_alternate_lifecycle(spark: SparkSession, data_dir: str, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Trimmed hypervisor events with CREATE and DELETE alternating."""
    return alternate_lifecycle(vm_trim_before_create(spark, data_dir, settings), settings.history_slice_seconds)


def vm_alternate_status(spark: SparkSession, data_dir: str, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Trimmed hypervisor events with ENABLE and DISABLE alternating (a host starts disabled)."""
    return alternate_status(vm_trim_before_create(spark, data_dir, settings), settings.history_slice_seconds)


def vm_drop_noop_updates(spark: SparkSession, data_dir: str, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Trimmed, alternating hypervisor events without updates or repeats that change nothing."""
    trimmed = vm_trim_before_create(spark, data_dir, settings)
    alternating = materialize(alternate_pairs(trimmed, settings.history_slice_seconds))
    return drop_noop_updates(alternating, settings.history_slice_seconds)


def hypervisor_racks(spark: SparkSession, data_dir: str, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The rack token of every hypervisor name."""
    hosts = compute_node_versions(spark, data_dir).select("host").distinct()
    return hosts.select("host", extract_rack(F.col("host"), settings.rack_regex, settings.rack_group).alias("rack"))
