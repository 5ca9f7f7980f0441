"""Bare-metal machine trace from change logs.

Nodes (Ironic) are matched to reservation hosts (Blazar ``computehosts``) by node uuid, hosts to their
capability rows, and capability rows to property names. Joining every stored version of the four tables
multiplies versions; the trace only needs, per node,

* the property map: per name, the value of the last joining row in join order
  (node, host, capability, property audit ids, ascending);
* the create time (``created_at`` of the first joining host version) and update time (latest capture time
  of a joining capability row, else the create time);
* the first joining (property, value) pair, which labels every maintenance status event;

and each is computed from per-host and per-capability summaries joined on keys, never from the product.
:func:`baremetal_capability_rows` still produces the full product for callers that ask for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtrace.operators.events import emit
from cloudtrace.operators.refine import refine_events
from cloudtrace.settings import DEFAULT_SETTINGS, TraceSettings
from cloudtrace.sources import changelog as cl


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.scan_changes(spark, data_dir, cl.IRONIC_NODES, ("uuid", "maintenance")).select(
        F.col("uuid").alias("node_uuid"),
        F.col("audit_id").alias("node_audit_id"),
        F.col("audit_changed_at").alias("node_time"),
        "maintenance",
    )


def _hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.scan_changes(spark, data_dir, cl.COMPUTEHOSTS, ("id", "hypervisor_hostname", "created_at")).select(
        F.col("hypervisor_hostname").alias("node_uuid"),
        F.col("id").alias("computehost_id"),
        F.col("audit_id").alias("host_audit_id"),
        F.col("created_at").alias("host_created_at"),
    )


def _capabilities(spark: SparkSession, data_dir: str, settings: TraceSettings) -> DataFrame:
    """Capability rows joined to their (allow-listed) property names: the capability side of the join."""
    caps = cl.scan_changes(spark, data_dir, cl.CAPABILITIES, ("computehost_id", "property_id", "capability_value")).select(
        "computehost_id",
        "property_id",
        "capability_value",
        F.col("audit_id").alias("cap_audit_id"),
        F.col("audit_changed_at").alias("cap_time"),
    )
    props = (
        cl.scan_changes(spark, data_dir, cl.RESOURCE_PROPERTIES, ("id", "property_name"))
        .where(F.col("property_name").isin(*settings.baremetal_properties))
        .select(F.col("id").alias("property_id"), F.col("audit_id").alias("prop_audit_id"), "property_name")
    )
    return caps.join(props, "property_id", "inner")


def baremetal_capability_rows(
    spark: SparkSession, data_dir: str, settings: TraceSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Every joining combination of node, host, capability and property versions (versions multiply)."""
    host_caps = _hosts(spark, data_dir).join(_capabilities(spark, data_dir, settings), "computehost_id", "inner")
    rows = _nodes(spark, data_dir).join(host_caps, "node_uuid", "inner")
    return rows.select(
        "node_uuid", "node_audit_id", "host_audit_id", "cap_audit_id", "prop_audit_id", "node_time",
        "maintenance", "host_created_at", "cap_time", "property_name", "capability_value",
    )


def node_summaries(spark: SparkSession, data_dir: str, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per node with at least one joining row: create/update time, property map and first property.

    Within one node every node version joins the same (host, capability, property) combinations, so the
    join order inside a node is the order of (host audit id, capability audit id, property audit id). The
    summaries are one aggregation chain: capability rows per (host id, name), joined to the host versions
    per (node, host id), then per (node, name), then per node.
    """
    cap_key = F.struct("cap_audit_id", "prop_audit_id")
    per_name = _capabilities(spark, data_dir, settings).groupBy("computehost_id", "property_name").agg(
        F.max_by("capability_value", cap_key).alias("last_value"),
        F.max(cap_key).alias("last_key"),
        F.min_by("capability_value", cap_key).alias("first_value"),
        F.min(cap_key).alias("first_key"),
        F.max("cap_time").alias("last_cap_time"),
    )
    hosts = _hosts(spark, data_dir).groupBy("node_uuid", "computehost_id").agg(
        F.min("host_audit_id").alias("h_first"),
        F.max("host_audit_id").alias("h_last"),
        F.min_by("host_created_at", "host_audit_id").alias("created_first"),
    )
    first_order = F.struct("h_first", "first_key")
    per_node_name = (
        hosts.join(per_name, "computehost_id", "inner")
        .groupBy("node_uuid", "property_name")
        .agg(
            F.max_by("last_value", F.struct("h_last", "last_key")).alias("value"),
            F.min_by(F.struct("created_first", "first_value"), first_order).alias("first_entry"),
            F.min(first_order).alias("first_order"),
            F.max("last_cap_time").alias("last_cap_time"),
        )
    )
    per_node = per_node_name.groupBy("node_uuid").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("property_name", "value")))).alias("properties"),
        F.min_by(
            F.struct(
                F.col("first_entry.created_first").alias("created_first"),
                F.col("property_name").alias("first_property"),
                F.col("first_entry.first_value").alias("first_value"),
            ),
            "first_order",
        ).alias("_first"),
        F.max("last_cap_time").alias("last_cap_time"),
    )
    node_ids = _nodes(spark, data_dir).select("node_uuid").distinct()
    return per_node.join(node_ids, "node_uuid", "inner").select(
        "node_uuid",
        F.col("_first.created_first").alias("create_time"),
        F.coalesce(F.col("last_cap_time"), F.col("_first.created_first")).alias("update_time"),
        "properties",
        F.col("_first.first_property").alias("first_property"),
        F.col("_first.first_value").alias("first_value"),
    )


def capability_map(spark: SparkSession, data_dir: str, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each bare-metal node's capabilities folded into one map; the last value per name wins."""
    return node_summaries(spark, data_dir, settings).select("node_uuid", "properties")


def node_times(spark: SparkSession, data_dir: str, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each bare-metal node's create and update times."""
    return node_summaries(spark, data_dir, settings).select("node_uuid", "create_time", "update_time")


def _maintenance_states_from(nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    states = nodes.select("node_uuid", "node_time", "maintenance").distinct()
    return states.join(summaries.select("node_uuid", "first_property", "first_value"), "node_uuid", "inner")


def maintenance_states(spark: SparkSession, data_dir: str, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each node's distinct (capture time, maintenance flag) states, with the node's first joined property."""
    return _maintenance_states_from(_nodes(spark, data_dir), node_summaries(spark, data_dir, settings)).select(
        "node_uuid", "node_time", "maintenance", "first_property", "first_value"
    )


def baremetal_audit_events(
    spark: SparkSession, data_dir: str, settings: TraceSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Raw bare-metal events: CREATE and UPDATE with the full map, DISABLE/ENABLE with the first property."""
    summaries = node_summaries(spark, data_dir, settings)
    lifecycle = summaries.select(
        F.col("node_uuid").alias("host"),
        F.inline(
            emit(
                [
                    ("CREATE", F.col("create_time"), F.col("properties"), F.lit(True)),
                    ("UPDATE", F.col("update_time"), F.col("properties"), F.lit(True)),
                ]
            )
        ),
    )
    states = _maintenance_states_from(_nodes(spark, data_dir), summaries)
    status = states.where(F.col("node_time").isNotNull()).select(
        F.col("node_time").alias("event_time"),
        F.col("node_uuid").alias("host"),
        F.when(F.col("maintenance"), F.lit("DISABLE")).otherwise(F.lit("ENABLE")).alias("event"),
        F.create_map(F.col("first_property"), F.col("first_value")).alias("properties"),
    )
    return lifecycle.select("event_time", "host", "event", "properties").unionByName(status)


def refine_baremetal_events(
    spark: SparkSession, data_dir: str, settings: TraceSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The raw bare-metal events cleaned into a valid per-node lifecycle."""
    return refine_events(baremetal_audit_events(spark, data_dir, settings), settings.history_slice_seconds)
