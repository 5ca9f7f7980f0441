"""Machine traces from database snapshots (nightly backups).

A snapshot series is one long DataFrame with a ``snapshot_time`` column: every snapshot's rows, side by
side, so that per-snapshot logic is a join or aggregate keyed by ``snapshot_time`` rather than a loop over
files. Snapshots come from SQL dumps (:mod:`cloudtrace.sources.dumps`) or are rebuilt from change logs as
point-in-time copies (:func:`cloudtrace.operators.state.daily_states`). Traces over copies of every day don't
make the copies: they join the spans of days on which the rows are valid (:func:`node_service_spans`).

Hypervisors (``vm``): per snapshot, compute nodes joined to their host's compute service emit CREATE,
UPDATE, DELETE and ENABLE/DISABLE events; across snapshots the earliest snapshot supplies an event's
properties; a host present in one snapshot and absent from the next gets a DELETE at the later snapshot.

Bare metal: per snapshot, nodes joined to reservation hosts and capabilities (capability names inline in
older schemas, or through a lookup table in newer ones) emit CREATE, UPDATE and a status event per node.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloudtrace.functions.racks import extract_rack
from cloudtrace.functions.timeparse import as_naive_time
from cloudtrace.operators.events import emit, empty_properties, first_write_per_event
from cloudtrace.operators.history import materialize
from cloudtrace.operators.refine import refine_events
from cloudtrace.operators.state import constant_spans, daily_states, join_spans, merged_spans, snapshot_time, valid_spans
from cloudtrace.settings import COMPUTE_BINARY, DEFAULT_SETTINGS, TraceSettings
from cloudtrace.sources import changelog as cl
from cloudtrace.sources.dumps import (
    COMPLETED_PATTERN,
    LINES_AT_ONCE,
    dump_table_scan,
    readable_catalog,
    rows_of_lines,
    stored_backups,
    stored_table_rows,
    structural_lines,
)

SNAPSHOT_COLUMNS = (
    "snapshot_time", "kind", "id", "host", "hypervisor_hostname", "binary", "disabled", "vcpus", "memory_mb",
    "local_gb", "created_at", "updated_at", "deleted_at",
)
NODE_FIELDS = ("host", "hypervisor_hostname", "vcpus", "memory_mb", "local_gb", "created_at", "updated_at", "deleted_at")
SERVICE_FIELDS = ("host", "binary", "disabled", "updated_at")


def _as_snapshot_rows(states: DataFrame, kind: str, fields) -> DataFrame:
    cols = []
    for c in SNAPSHOT_COLUMNS:
        if c == "kind":
            cols.append(F.lit(kind).alias("kind"))
        elif c in ("snapshot_time", "id") or c in fields:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).alias(c))
    return states.select(*cols)


# A nightly backup holds all of these tables, so one series of days serves both kinds of machine.
BACKED_UP = (
    cl.COMPUTE_NODES, cl.SERVICES, cl.IRONIC_NODES, cl.COMPUTEHOSTS, cl.CAPABILITIES, cl.RESOURCE_PROPERTIES,
)


def capture_days(
    spark: SparkSession, data_dir: str, specs: tuple[cl.ChangeLogSpec, ...] = BACKED_UP
) -> dict[str, _dt.date]:
    """First and last day on which any of the change logs holds a change, as arguments of the snapshot jobs."""
    days = None
    for spec in specs:
        raw = cl.read_change_log(spark, data_dir, spec.table)
        changed_at = as_naive_time("audit_changed_at", raw.schema["audit_changed_at"].dataType)
        day = raw.select(F.to_date(changed_at).alias("day"))
        days = day if days is None else days.unionByName(day)
    first, last = days.agg(F.min("day"), F.max("day")).first()
    today = _dt.date.today()
    return {"first_day": first or today, "last_day": last or today}


def vm_daily_snapshots(
    spark: SparkSession, data_dir: str, *, first_day: _dt.date, last_day: _dt.date
) -> DataFrame:
    """Daily copies of the compute-node and service tables rebuilt from their change logs."""
    nodes = daily_states(cl.changes(spark, data_dir, cl.COMPUTE_NODES), "id", NODE_FIELDS, first_day, last_day)
    services = daily_states(cl.changes(spark, data_dir, cl.SERVICES), "id", SERVICE_FIELDS, first_day, last_day)
    schema_nodes = _as_snapshot_rows(nodes, "node", NODE_FIELDS)
    schema_services = _as_snapshot_rows(services, "service", SERVICE_FIELDS)
    return schema_nodes.unionByName(schema_services, allowMissingColumns=False).select(
        F.col("snapshot_time"), F.col("kind"), F.col("id"), F.col("host"), F.col("hypervisor_hostname"),
        F.col("binary"), F.col("disabled").cast("boolean"), F.col("vcpus").cast("long"),
        F.col("memory_mb").cast("long"), F.col("local_gb").cast("long"), F.col("created_at").cast("timestamp_ntz"),
        F.col("updated_at"), F.col("deleted_at").cast("timestamp_ntz"),
    )


def _parts(table: DataFrame, *names: str) -> list[str]:
    """Those of the columns that say which part of a snapshot series a row is from, if the table has them.

    Snapshots of one database have none. Backups tell the ``server``, each with a series of its own, and the ``cell``.
    """
    return [name for name in names if name in table.columns]


def node_service_pairs(snapshots: DataFrame) -> DataFrame:
    """Per snapshot and cell, each compute-node row with the compute-service rows on the same host."""
    parts = ["snapshot_time", *_parts(snapshots, "server", "cell")]
    nodes = snapshots.where(F.col("kind") == "node").select(
        *parts, F.col("id").alias("node_id"), "host", "hypervisor_hostname", "vcpus", "memory_mb",
        "local_gb", "created_at", F.col("updated_at").alias("node_updated_at"), "deleted_at",
    )
    services = snapshots.where((F.col("kind") == "service") & (F.col("binary") == COMPUTE_BINARY)).select(
        *parts, F.col("id").alias("service_id"), "host", "disabled",
        F.col("updated_at").alias("service_updated_at"),
    )
    return nodes.join(services, [*parts, "host"], "inner")


def snapshot_hosts_of(snapshots: DataFrame) -> DataFrame:
    """Distinct (snapshot_time, host): hypervisors with a compute service on the same host."""
    return hosts_from_pairs(node_service_pairs(snapshots))


def hosts_from_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct (snapshot_time, host) of node-service pairs, by server if they are from several."""
    return (
        pairs
        .where(F.col("hypervisor_hostname").isNotNull())
        .select("snapshot_time", *_parts(pairs, "server"), F.col("hypervisor_hostname").alias("host"))
        .distinct()
    )


def snapshot_catalog_of(first_day: _dt.date, last_day: _dt.date, spark: SparkSession, snapshot_hour: int = 1) -> DataFrame:
    """The snapshot times of a daily series (one per day), with each snapshot's successor."""
    days = spark.range(0, (last_day - first_day).days + 1).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("_d")
    )
    times = days.select(snapshot_time(F.col("_d"), snapshot_hour).alias("snapshot_time"))
    return with_next_snapshot(times)


def with_next_snapshot(catalog: DataFrame) -> DataFrame:
    """Add ``next_time``: the following snapshot's time. The catalog has one row per snapshot (one per backup)."""
    return catalog.select(
        "snapshot_time", F.lead("snapshot_time").over(Window.orderBy("snapshot_time")).alias("next_time")
    )


def snapshot_deletes_of(hosts: DataFrame, catalog: DataFrame) -> DataFrame:
    """DELETE at the later snapshot for every host present in one snapshot and absent from the next."""
    series = _parts(hosts, "server")
    catalog = catalog.where(F.col("next_time").isNotNull()).select("snapshot_time", "next_time", *series)
    paired = hosts.join(catalog, ["snapshot_time", *series], "inner")
    following = hosts.withColumnRenamed("snapshot_time", "next_time")
    gone = paired.join(following, ["next_time", *series, "host"], "left_anti")
    return gone.select(
        F.col("next_time").alias("event_time"), "host", F.lit("DELETE").alias("event"),
        empty_properties().alias("properties"),
    )


def vm_snapshot_events_of(snapshots: DataFrame, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Raw hypervisor events per snapshot; per (snapshot, host, time, event) the greatest (node, service) id pair wins."""
    return events_from_pairs(node_service_pairs(snapshots), settings)


def _pair_events(pairs: DataFrame, seen: str, settings: TraceSettings) -> DataFrame:
    """Every event of every node-service pair, with both ids and the column ``seen`` that dates the pair."""
    pairs = pairs.where(F.col("hypervisor_hostname").isNotNull())
    host = F.col("hypervisor_hostname")
    props = F.create_map(
        F.lit("rack"), extract_rack(host, settings.rack_regex, settings.rack_group),
        F.lit("vcpu_capability"), F.col("vcpus").cast("string"),
        F.lit("memory_capability_mb"), F.col("memory_mb").cast("string"),
        F.lit("disk_capability_gb"), F.col("local_gb").cast("string"),
    )
    disabled = F.coalesce(F.col("disabled"), F.lit(False))
    return pairs.select(
        seen,
        host.alias("host"),
        "node_id",
        "service_id",
        *_parts(pairs, "cell"),
        F.inline(
            emit(
                [
                    ("CREATE", F.col("created_at"), props, F.lit(True)),
                    ("UPDATE", F.col("node_updated_at"), props, F.lit(True)),
                    ("DELETE", F.col("deleted_at"), empty_properties(), F.lit(True)),
                    ("DISABLE", F.col("service_updated_at"), props, disabled),
                    ("ENABLE", F.col("service_updated_at"), props, ~disabled),
                ]
            )
        ),
    )


def events_from_pairs(pairs: DataFrame, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Raw hypervisor events of node-service pairs (see :func:`vm_snapshot_events_of`)."""
    events = _pair_events(pairs, "snapshot_time", settings)
    return events.groupBy("snapshot_time", "host", "event_time", "event").agg(
        F.max_by("properties", F.struct(*_parts(pairs, "cell"), "node_id", "service_id")).alias("properties")
    ).select("event_time", "host", "event", "properties", "snapshot_time")


def earliest_snapshot_wins_of(snapshot_events: DataFrame) -> DataFrame:
    """One row per (event_time, host, event); the earliest snapshot supplies the properties."""
    return first_write_per_event(snapshot_events, ["snapshot_time"]).select("event_time", "host", "event", "properties")


def merge_snapshot_events(events: DataFrame, deletes: DataFrame) -> DataFrame:
    """Snapshot events plus snapshot-difference DELETEs; an event row wins over a DELETE with the same key."""
    tagged = events.withColumn("_rank", F.lit(1)).unionByName(deletes.withColumn("_rank", F.lit(0)))
    return tagged.groupBy("event_time", "host", "event").agg(
        F.max_by("properties", "_rank").alias("properties")
    )


# ---- the same over spans of days, without a copy per day -------------------------------------------------


def node_service_spans(spark: SparkSession, data_dir: str, first_day: _dt.date, last_day: _dt.date) -> DataFrame:
    """Compute-node rows with the compute-service rows on the same host, and the days on which both are valid."""
    nodes = valid_spans(cl.changes(spark, data_dir, cl.COMPUTE_NODES), "id", NODE_FIELDS, first_day, last_day)
    services = valid_spans(cl.changes(spark, data_dir, cl.SERVICES), "id", SERVICE_FIELDS, first_day, last_day)
    nodes = nodes.where(F.col("hypervisor_hostname").isNotNull()).withColumnsRenamed(
        {"id": "node_id", "updated_at": "node_updated_at"}
    )
    services = services.where(F.col("binary") == COMPUTE_BINARY).drop("binary").withColumnsRenamed(
        {"id": "service_id", "updated_at": "service_updated_at"}
    )
    return join_spans(nodes, services, ["host"])


def earliest_events_of_spans(spans: DataFrame, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """What :func:`earliest_snapshot_wins_of` gives for the daily copies: an event is first seen when its pair begins."""
    first = F.struct("valid_from", -F.col("node_id"), -F.col("service_id"))
    return _pair_events(spans, "valid_from", settings).groupBy("event_time", "host", "event").agg(
        F.min_by("properties", first).alias("properties")
    )


def deletes_of_spans(spans: DataFrame, last_day: _dt.date) -> DataFrame:
    """What :func:`snapshot_deletes_of` gives for the daily copies: a DELETE at the first copy after each stretch of
    days with the host."""
    present = spans.groupBy(F.col("hypervisor_hostname").alias("host"), "valid_from").agg(F.max("valid_to").alias("valid_to"))
    order = Window.partitionBy("host").orderBy("valid_from")
    present = present.select(
        "host",
        F.date_add(F.max("valid_to").over(order), 1).alias("gone"),
        F.lead("valid_from").over(order).alias("back"),
    )
    ended = (F.col("gone") <= F.lit(last_day)) & (F.col("back").isNull() | (F.col("back") > F.col("gone")))
    return present.where(ended).select(
        snapshot_time(F.col("gone")).alias("event_time"), "host", F.lit("DELETE").alias("event"),
        empty_properties().alias("properties"),
    )


# ---- jobs over daily snapshots rebuilt from the change logs (first_day..last_day inclusive) -------------


def _vm_snaps(spark, data_dir, first_day, last_day) -> DataFrame:
    return vm_daily_snapshots(spark, data_dir, first_day=first_day, last_day=last_day)


def snapshot_hosts(spark: SparkSession, data_dir: str, *, first_day: _dt.date, last_day: _dt.date) -> DataFrame:
    """Hypervisors present in each daily snapshot."""
    return snapshot_hosts_of(_vm_snaps(spark, data_dir, first_day, last_day))


def snapshot_deletes(spark: SparkSession, data_dir: str, *, first_day: _dt.date, last_day: _dt.date) -> DataFrame:
    """DELETE events for hypervisors that disappear between consecutive daily snapshots."""
    return deletes_of_spans(node_service_spans(spark, data_dir, first_day, last_day), last_day)


def vm_snapshot_events(spark: SparkSession, data_dir: str, *, first_day: _dt.date, last_day: _dt.date,
                       settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Raw hypervisor events of every daily snapshot."""
    return vm_snapshot_events_of(_vm_snaps(spark, data_dir, first_day, last_day), settings)


def earliest_snapshot_wins(spark: SparkSession, data_dir: str, *, first_day: _dt.date, last_day: _dt.date,
                           settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per-snapshot hypervisor events merged so that the earliest snapshot supplies the properties."""
    return earliest_events_of_spans(node_service_spans(spark, data_dir, first_day, last_day), settings)


def refine_vm_snapshot_events(
    spark: SparkSession, data_dir: str, settings: TraceSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The hypervisor events from snapshots of every captured day, with snapshot-difference DELETEs, refined."""
    days = capture_days(spark, data_dir)
    spans = materialize(node_service_spans(spark, data_dir, **days))
    events = merge_snapshot_events(earliest_events_of_spans(spans, settings), deletes_of_spans(spans, days["last_day"]))
    return refine_events(events, settings.history_slice_seconds)


# ---- bare metal -------------------------------------------------------------------------------------------


# The tables that a bare-metal snapshot joins, with the columns it needs.
BAREMETAL_IMAGES = {
    "nodes": (cl.IRONIC_NODES, ["uuid", "maintenance", "updated_at"]),
    "hosts": (cl.COMPUTEHOSTS, ["hypervisor_hostname", "created_at"]),
    "capabilities": (cl.CAPABILITIES, ["computehost_id", "property_id", "capability_value", "created_at", "updated_at"]),
    "names": (cl.RESOURCE_PROPERTIES, ["property_name"]),
}


def baremetal_daily_snapshots(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Copies of the node, reservation-host, capability and property-name tables for every captured day."""
    days = capture_days(spark, data_dir)
    return {
        table: daily_states(cl.changes(spark, data_dir, spec), "id", fields, **days)
        for table, (spec, fields) in BAREMETAL_IMAGES.items()
    }


def baremetal_snapshot_join_of(
    nodes: DataFrame,
    hosts: DataFrame,
    capabilities: DataFrame,
    names: DataFrame | None = None,
    properties=DEFAULT_SETTINGS.baremetal_properties,
) -> DataFrame:
    """Per snapshot: nodes x reservation hosts x capability rows, keeping the configured capability names.

    Capability rows carry their name inline (``capability_name``, older schema) or refer to a name table by
    ``property_id`` (newer schema, ``names`` with ``id`` and ``property_name``); both may be present and
    the inline name wins.
    """
    n = nodes.select(
        "snapshot_time", F.col("uuid").alias("node_id"), F.col("updated_at").alias("node_updated_at"),
        F.coalesce(F.col("maintenance").cast("boolean"), F.lit(False)).alias("maintenance"),
    )
    h = hosts.select(
        "snapshot_time", F.col("id").alias("computehost_id"), F.col("hypervisor_hostname").alias("node_id"),
        F.col("created_at").alias("create_date"),
    )
    inline = F.col("capability_name") if "capability_name" in capabilities.columns else F.lit(None).cast("string")
    ref = F.col("property_id") if "property_id" in capabilities.columns else F.lit(None).cast("string")
    c = capabilities.select(
        "snapshot_time", "computehost_id", F.col("id").alias("capability_row_id"), ref.alias("property_id"),
        inline.alias("inline_name"), "capability_value",
        F.col("created_at").alias("cap_created_at"), F.col("updated_at").alias("cap_updated_at"),
    )
    if names is not None:
        lookup = names.select("snapshot_time", F.col("id").alias("property_id"), F.col("property_name").alias("lookup_name"))
        c = c.join(lookup, ["snapshot_time", "property_id"], "left")
    else:
        c = c.withColumn("lookup_name", F.lit(None).cast("string"))
    c = c.withColumn("capability_name", F.coalesce("inline_name", "lookup_name")).where(
        F.col("capability_name").isin(*properties)
    )
    joined = n.join(h, ["snapshot_time", "node_id"], "inner").join(c, ["snapshot_time", "computehost_id"], "inner")
    return joined.select(
        "snapshot_time", "node_id", "computehost_id", "capability_row_id", "create_date", "cap_created_at",
        "cap_updated_at", "node_updated_at", "maintenance", "capability_name", "capability_value",
    )


def baremetal_snapshot_events_of(joined: DataFrame) -> DataFrame:
    """Per snapshot and node: CREATE at the host's creation, UPDATE at the latest capability change, and a
    status event (DISABLE in maintenance, else ENABLE) at the node's update time, all with the full map.

    Within a snapshot the joined rows of a node are taken in (host id, capability row id) order: the last
    value per name wins and the last row's host creation time is the CREATE time.
    """
    per_node = _properties_of(joined, ["snapshot_time", "node_id"])
    status = joined.select("snapshot_time", "node_id", "node_updated_at", "maintenance").distinct()
    return _node_events(per_node, status.join(per_node, ["snapshot_time", "node_id"]), "snapshot_time")


def _properties_of(joined: DataFrame, keys: list[str]) -> DataFrame:
    """Per node and snapshot (or stretch of days): the property map and the times of creation and last change."""
    order = F.struct("computehost_id", "capability_row_id")
    per_name = joined.groupBy(*keys, "capability_name").agg(
        F.max_by("capability_value", order).alias("value"),
        F.max(F.struct(order.alias("order"), "create_date")).alias("last"),
        F.max(F.greatest("cap_created_at", "cap_updated_at")).alias("changed"),
    )
    return per_name.groupBy(*keys).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("capability_name", "value")))).alias("properties"),
        F.max("last")["create_date"].alias("create_time"),
        F.max("changed").alias("update_time"),
    )


def _node_events(per_node: DataFrame, status: DataFrame, seen: str) -> DataFrame:
    """CREATE and UPDATE events of nodes with properties, and the status events of node rows; ``seen`` dates both."""
    props = F.col("properties")
    lifecycle = [("CREATE", F.col("create_time"), props, F.lit(True)), ("UPDATE", F.col("update_time"), props, F.lit(True))]
    states = [
        ("DISABLE", F.col("node_updated_at"), props, F.col("maintenance")),
        ("ENABLE", F.col("node_updated_at"), props, ~F.col("maintenance")),
    ]
    parts = [rows.select(seen, F.col("node_id").alias("host"), F.inline(emit(events))) for rows, events in
             ((per_node, lifecycle), (status, states))]
    return parts[0].unionByName(parts[1]).select("event_time", "host", "event", "properties", seen)


def baremetal_event_spans(spark: SparkSession, data_dir: str, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The events of :func:`baremetal_snapshot_events` without a copy of each row per day; ``valid_from`` is the day on
    which an event is first seen with its properties.

    Capabilities, names, reservation hosts and nodes are joined by the days on which their rows are valid. A node's
    properties are put together once for each stretch of days in which none of them changes, and its status rows, which
    change far more often, then meet these stretches.
    """
    days = capture_days(spark, data_dir)
    nodes, hosts, capabilities, names = (
        valid_spans(cl.changes(spark, data_dir, spec), "id", fields, **days) for spec, fields in BAREMETAL_IMAGES.values()
    )
    nodes = materialize(nodes.where(F.col("uuid").isNotNull()).drop("id").withColumnsRenamed(
        {"uuid": "node_id", "updated_at": "node_updated_at"}
    ).withColumn("maintenance", F.coalesce("maintenance", F.lit(False))))
    names = names.where(F.col("property_name").isin(*settings.baremetal_properties)).withColumnsRenamed(
        {"id": "property_id", "property_name": "capability_name"}
    )
    hosts = hosts.withColumnsRenamed({"id": "computehost_id", "hypervisor_hostname": "node_id", "created_at": "create_date"})
    capabilities = capabilities.withColumnsRenamed(
        {"id": "capability_row_id", "created_at": "cap_created_at", "updated_at": "cap_updated_at"}
    )
    rows = join_spans(join_spans(capabilities, names, ["property_id"]), hosts, ["computehost_id"])
    rows = materialize(join_spans(rows, merged_spans(nodes, "node_id"), ["node_id"]))
    stretches = constant_spans(rows, "node_id").withColumns({"from": F.col("valid_from"), "to": F.col("valid_to")})
    per_node = _properties_of(join_spans(rows, stretches, ["node_id"]), ["node_id", "from", "to"])
    per_node = materialize(per_node.withColumnsRenamed({"from": "valid_from", "to": "valid_to"}))
    return _node_events(per_node, join_spans(nodes, per_node, ["node_id"]), "valid_from")


def baremetal_snapshot_join(spark: SparkSession, data_dir: str,
                            settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Node, reservation-host and capability rows joined within each daily snapshot."""
    t = baremetal_daily_snapshots(spark, data_dir)
    return baremetal_snapshot_join_of(t["nodes"], t["hosts"], t["capabilities"], t["names"], settings.baremetal_properties)


def baremetal_snapshot_events(spark: SparkSession, data_dir: str,
                              settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per-snapshot bare-metal CREATE, UPDATE and status events with the full property map."""
    return baremetal_snapshot_events_of(
        baremetal_snapshot_join(spark, data_dir, settings=settings)
    )


def refine_baremetal_snapshot_events(spark: SparkSession, data_dir: str,
                                     settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Bare-metal events from daily snapshots, earliest snapshot winning per event, refined."""
    events = first_write_per_event(baremetal_event_spans(spark, data_dir, settings), ["valid_from"])
    return refine_events(events, settings.history_slice_seconds)


# ---- snapshots from SQL dumps -------------------------------------------------------------------------------


def vm_snapshots_from_dump_rows(rows: DataFrame) -> DataFrame:
    """Dump rows of ``compute_nodes`` and ``services`` (from :func:`cloudtrace.sources.dumps.dump_table_scan`)
    in the snapshot-table form used by the hypervisor snapshot jobs; the database is the cell."""
    from cloudtrace.functions.payload import json_int
    from cloudtrace.functions.timeparse import parse_time

    v = F.col("values")

    def num(k: str) -> Column:
        return json_int(v[k])

    parts = [F.col("database").alias("cell"), *map(F.col, _parts(rows, "server"))]
    common = [F.col("snapshot_time"), num("id").alias("id"), v["host"].alias("host")]
    nodes = rows.where(F.col("table") == "compute_nodes").select(
        *common[:1], F.lit("node").alias("kind"), *common[1:],
        v["hypervisor_hostname"].alias("hypervisor_hostname"), F.lit(None).cast("string").alias("binary"),
        F.lit(None).cast("boolean").alias("disabled"), num("vcpus").alias("vcpus"), num("memory_mb").alias("memory_mb"),
        num("local_gb").alias("local_gb"), parse_time(v["created_at"]).alias("created_at"),
        parse_time(v["updated_at"]).alias("updated_at"), parse_time(v["deleted_at"]).alias("deleted_at"), *parts,
    )
    services = rows.where(F.col("table") == "services").select(
        *common[:1], F.lit("service").alias("kind"), *common[1:],
        F.lit(None).cast("string").alias("hypervisor_hostname"), v["binary"].alias("binary"),
        _is_one(v["disabled"]).alias("disabled"), F.lit(None).cast("long").alias("vcpus"),
        F.lit(None).cast("long").alias("memory_mb"), F.lit(None).cast("long").alias("local_gb"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"), parse_time(v["updated_at"]).alias("updated_at"),
        F.lit(None).cast("timestamp_ntz").alias("deleted_at"), *parts,
    )
    return nodes.unionByName(services).select(*SNAPSHOT_COLUMNS, "cell", *_parts(rows, "server"))


def _is_one(value: Column) -> Column:
    """Whether a flag of a dump is set."""
    return F.coalesce(value == "1", F.lit(False))


def refine_vm_dump_events(snapshots: DataFrame, catalog: DataFrame, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The hypervisor events of a snapshot series (snapshot rows plus its catalog), refined.

    The node-service pairs feed both the events and the host-presence difference, so they are stored once.
    """
    pairs = materialize(node_service_pairs(snapshots))
    events = earliest_snapshot_wins_of(events_from_pairs(pairs, settings))
    deletes = snapshot_deletes_of(hosts_from_pairs(pairs), catalog)
    return refine_events(merge_snapshot_events(events, deletes), settings.history_slice_seconds)


# Tables of a hypervisor backup, in the database of each cell.
VM_TABLES = ["compute_nodes", "services"]
# Tables of a bare-metal backup. Older schemas hold capability names inline, newer ones in one of the lookup tables.
BAREMETAL_TABLES = {"ironic": ["nodes"], "blazar": ["computehosts", "computehost_extra_capabilities"]}
CAPABILITY_NAME_TABLES = ["extra_capabilities", "resource_properties"]


def baremetal_snapshots_from_dump_rows(rows: DataFrame) -> dict[str, DataFrame]:
    """Dump rows of the bare-metal tables as the arguments of :func:`baremetal_snapshot_join_of`; ids stay text."""
    from cloudtrace.functions.timeparse import parse_time

    v = F.col("values")

    def table(names: list[str], *columns: Column) -> DataFrame:
        return rows.where(F.col("table").isin(names)).select("snapshot_time", v["id"].alias("id"), *columns)

    created, updated = (parse_time(v[name]).alias(name) for name in ("created_at", "updated_at"))
    return {
        "nodes": table(["nodes"], v["uuid"].alias("uuid"), _is_one(v["maintenance"]).alias("maintenance"), updated),
        "hosts": table(["computehosts"], v["hypervisor_hostname"].alias("hypervisor_hostname"), created),
        "capabilities": table(
            ["computehost_extra_capabilities"], v["computehost_id"].alias("computehost_id"),
            F.coalesce(v["capability_id"], v["property_id"]).alias("property_id"),
            v["capability_name"].alias("capability_name"), v["capability_value"].alias("capability_value"), created, updated,
        ),
        "names": table(CAPABILITY_NAME_TABLES, F.coalesce(v["capability_name"], v["property_name"]).alias("property_name")),
    }


def baremetal_backup_rows(spark: SparkSession, data_dir: str, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Node, reservation-host and capability rows joined within each SQL backup of the table ``backup_lines``.

    The table holds the lines of the backups (file_name, modified_at, line_id, line). A backup without its closing
    comment was cut short and is skipped.
    """
    stored = spark.read.parquet(f"{data_dir.rstrip('/')}/backup_lines.parquet").select(
        F.struct("modified_at", "file_name").alias("path"),
        F.floor(F.col("line_id") / LINES_AT_ONCE).alias("split"), F.col("line_id").alias("pos"), "line",
    )
    complete = stored.where(F.col("line").rlike(COMPLETED_PATTERN)).select("path").distinct()
    tables = BAREMETAL_TABLES | {"blazar": [*BAREMETAL_TABLES["blazar"], "extra_capabilities"]}
    rows = rows_of_lines(structural_lines(stored).join(complete, "path", "left_semi"), tables)
    # A backup stands for one snapshot, known by its file's time and name.
    snapshots = baremetal_snapshots_from_dump_rows(materialize(rows.withColumnRenamed("path", "snapshot_time")))
    joined = baremetal_snapshot_join_of(**snapshots, properties=settings.baremetal_properties)
    return joined.select(
        F.col("snapshot_time.file_name").alias("file_name"), F.col("snapshot_time.modified_at").alias("file_time"),
        F.col("node_id").alias("node_uuid"), "node_updated_at", "maintenance", F.col("create_date").alias("host_created_at"),
        F.col("capability_row_id").alias("cap_id"), "cap_created_at", "cap_updated_at",
        F.col("capability_name").alias("property_name"), "capability_value",
    )


def refine_baremetal_dump_events(rows: DataFrame, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The bare-metal events of a backup series, from its dump rows, refined."""
    joined = baremetal_snapshot_join_of(**baremetal_snapshots_from_dump_rows(rows), properties=settings.baremetal_properties)
    events = earliest_snapshot_wins_of(baremetal_snapshot_events_of(joined))
    return refine_events(events, settings.history_slice_seconds)


def refine_backup_events(spark: SparkSession, catalog: DataFrame, instance_type: str,
                         settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The machine events of the readable backups of a catalog, refined; other backups are skipped.

    Hypervisors come from the databases of all cells of the settings that a backup holds.
    """
    tables = dict.fromkeys(settings.cells, VM_TABLES) if instance_type == "vm" else BAREMETAL_TABLES
    catalog = readable_catalog(spark, catalog, tables, any_database=instance_type == "vm")
    if instance_type == "vm":
        return refine_vm_dump_events(vm_snapshots_from_dump_rows(dump_table_scan(spark, catalog, tables)), catalog, settings)
    tables = tables | {"blazar": tables["blazar"] + CAPABILITY_NAME_TABLES}
    return refine_baremetal_dump_events(dump_table_scan(spark, catalog, tables), settings)


# ---- backups that are stored as tables of lines ---------------------------------------------------------------


def stored_backup_catalog(spark: SparkSession, data_dir: str, name_regex: str = r"mysql_backup_\d{8}-\d{6}\.sql") -> DataFrame:
    """The bare-metal backups of the table ``backup_lines`` whose names match, in the order of their times."""
    return stored_backups(spark, data_dir, "backup_lines", name_regex)[0]


def stored_backup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the bare-metal tables in all complete backups of the table ``backup_lines``."""
    catalog, lines = stored_backups(spark, data_dir, "backup_lines")
    return stored_table_rows(catalog, lines, BAREMETAL_TABLES)[1]


def refine_stored_vm_backup_events(spark: SparkSession, data_dir: str, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The hypervisor events of the backups in the table ``vm_backup_lines``, from the databases of all cells, refined."""
    catalog, lines = stored_backups(spark, data_dir, "vm_backup_lines")
    catalog, rows = stored_table_rows(catalog, lines, dict.fromkeys(settings.cells, VM_TABLES), any_database=True)
    return refine_vm_dump_events(vm_snapshots_from_dump_rows(rows), catalog, settings)
