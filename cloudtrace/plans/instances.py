"""Instance trace from change logs: which steps finished on which host, and how long they took.

Plan shape:

* instances: INSERT images, admin excluded, first image per uuid (``min_by`` aggregate, combined map-side);
* actions: INSERT images, optional creation-time bounds, first image per id (same aggregate);
* events: INSERT images with replayed copies removed by a hash ``distinct`` (a single action with a huge
  number of event rows is still spread over many tasks);
* (instances x actions) on ``uuid``, with the actions of an instance in lists, then x events on the action id. The
  events, by far the largest input, are shuffled once for the joins and never by instance, so a busy instance's
  events stay spread by their actions.

Null keys never match in the joins. Both are asked to merge sorted rows: Spark takes decoded change logs for far smaller
than they are, and would broadcast whole tables through the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtrace.functions.masking import Masker, mask_column
from cloudtrace.functions.timeparse import epoch_literal, parse_time, seconds_between
from cloudtrace.operators.dedup import first_by
from cloudtrace.settings import DEFAULT_SETTINGS, TraceSettings
from cloudtrace.sources import changelog as cl

ADMIN = "admin"

INSTANCE_TRACE_COLUMNS = (
    "INSTANCE_UUID", "EVENT", "START_TIME", "START_SEC", "FINISH_TIME", "FINISH_SEC", "EVENT_DURATION",
    "RESULT", "INSTANCE_NAME", "USER_ID", "PROJECT_ID", "HOST_NAME (PHYSICAL)", "PROPERTIES",
)

JOINED_EVENT_COLUMNS = (
    "event_audit_id", "uuid", "action_id", "event", "start_time", "finish_time", "result", "event_host",
    "instance_host", "node", "hostname", "user_id", "project_id", "vcpus", "memory_mb", "root_gb",
)


def registry_from_changes(instance_changes: DataFrame) -> DataFrame:
    """One creation record per instance: the first non-admin INSERT image (smallest audit_id) of each uuid.

    A NULL user or project is kept; only the exact value ``admin`` is excluded.
    """
    inserts = instance_changes.where(
        (F.col("audit_event_type") == "INSERT")
        & F.col("uuid").isNotNull()
        & ~F.col("user_id").eqNullSafe(F.lit(ADMIN))
        & ~F.col("project_id").eqNullSafe(F.lit(ADMIN))
    )
    return first_by(
        inserts,
        ["uuid"],
        ["audit_id"],
        ["audit_id", "user_id", "project_id", "hostname", "host", "node", "vcpus", "memory_mb", "root_gb"],
    )


def action_registry_from_changes(
    action_changes: DataFrame, start: _dt.datetime | str | None = None, end: _dt.datetime | str | None = None
) -> DataFrame:
    """One record per action id: its first INSERT image, optionally within inclusive creation-time bounds.

    An unparseable creation time fails any bound. Bounds apply before the first image is chosen.
    """
    inserts = action_changes.where((F.col("audit_event_type") == "INSERT") & F.col("id").isNotNull())
    if start is not None:
        inserts = inserts.where(F.col("created_at") >= _bound(start))
    if end is not None:
        inserts = inserts.where(F.col("created_at") <= _bound(end))
    return first_by(inserts, ["id"], ["audit_id"], ["audit_id", "instance_uuid", "created_at"]).select(
        "id", "audit_id", "instance_uuid", "created_at"
    )


def _bound(value: _dt.datetime | str) -> Column:
    if isinstance(value, _dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    return parse_time(F.lit(str(value)))


def event_inserts(event_changes: DataFrame) -> DataFrame:
    """INSERT images of action events with replayed copies removed."""
    inserts = event_changes.where(
        (F.col("audit_event_type") == "INSERT") & F.col("action_id").isNotNull()
    ).select(
        F.col("audit_id").alias("event_audit_id"),
        "action_id",
        "event",
        "start_time",
        "finish_time",
        "result",
        F.col("host").alias("event_host"),
    )
    return inserts.distinct()


def join_instance_action_events(registry: DataFrame, actions: DataFrame, events: DataFrame) -> DataFrame:
    """Inner-join instances to their actions, then to the actions' events; one row per joining event record."""
    acted = actions_of_instances(registry, actions)
    return events.join(acted.hint("merge"), "action_id").withColumnRenamed("instance_uuid", "uuid").select(*JOINED_EVENT_COLUMNS)


# Actions whose ids agree in all but their last bits travel in one list.
LIST_BITS = 10


def actions_of_instances(registry: DataFrame, actions: DataFrame) -> DataFrame:
    """Each action with its instance's record.

    Actions meet the record in lists of up to 2 ** LIST_BITS ids. The lists are dealt out again before they are unpacked, so
    the actions of a busy instance are spread over tasks, and no record is copied for instances with few actions.
    """
    inst = registry.select(
        F.col("uuid").alias("instance_uuid"),
        F.col("host").alias("instance_host"),
        "node", "hostname", "user_id", "project_id", "vcpus", "memory_mb", "root_gb",
    )
    lists = actions.groupBy("instance_uuid", F.shiftright("id", LIST_BITS).alias("_list")).agg(F.collect_list("id").alias("_ids"))
    met = lists.join(inst.hint("merge"), "instance_uuid").repartition("instance_uuid", "_list")
    return met.withColumn("action_id", F.explode("_ids")).drop("_list", "_ids")


REGISTRY_FIELDS = ("uuid", "user_id", "project_id", "hostname", "host", "node", "vcpus", "memory_mb", "root_gb")
ACTION_FIELDS = ("id", "instance_uuid", "created_at")
EVENT_FIELDS = ("action_id", "event", "start_time", "finish_time", "result", "host")


def instance_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """First non-admin INSERT image of each instance uuid."""
    return registry_from_changes(cl.changes(spark, data_dir, cl.INSTANCES, REGISTRY_FIELDS)).select(
        "uuid", "audit_id", "user_id", "project_id", "hostname", "host", "node", "vcpus", "memory_mb", "root_gb"
    )


def action_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """First INSERT image of each instance action id."""
    return action_registry_from_changes(cl.changes(spark, data_dir, cl.ACTIONS, ACTION_FIELDS))


def instance_action_events(
    spark: SparkSession, data_dir: str, start=None, end=None
) -> DataFrame:
    """Instances joined to their actions and the actions' event records."""
    registry = registry_from_changes(cl.changes(spark, data_dir, cl.INSTANCES, REGISTRY_FIELDS))
    actions = action_registry_from_changes(cl.changes(spark, data_dir, cl.ACTIONS, ACTION_FIELDS), start, end)
    events = event_inserts(cl.changes(spark, data_dir, cl.ACTION_EVENTS, EVENT_FIELDS))
    return join_instance_action_events(registry, actions, events)


def finished_only(joined: DataFrame) -> DataFrame:
    """Event records with a finish time (a missing start time is allowed)."""
    return joined.where(F.col("finish_time").isNotNull())


def finished_events(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The joined event records that finished."""
    return finished_only(instance_action_events(spark, data_dir, start, end))


def _first_non_empty(*cols: str) -> Column:
    return F.coalesce(*[F.nullif(F.col(c), F.lit("")) for c in cols])


def trace_from_finished(
    finished: DataFrame,
    instance_type: str,
    masker: Masker,
    settings: TraceSettings = DEFAULT_SETTINGS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Shape finished event records into instance-trace rows (masked, with derived seconds).

    The host is the event's host, else the instance's; for bare metal the instance's node comes first.
    Identifiers are masked; NULL or empty identifiers become ``''``. Seconds are fractional, NULL-propagating
    and may be negative. The result keeps ``event_audit_id`` as a stable tie-breaker for ordering, the
    three size fields for packing, and the ``keep`` columns.
    """
    if instance_type == "vm":
        host = _first_non_empty("event_host", "instance_host")
    elif instance_type == "baremetal":
        host = _first_non_empty("node", "event_host", "instance_host")
    else:
        raise ValueError(f"unknown instance type {instance_type!r}")
    epoch = epoch_literal(settings.epoch)
    return finished.select(
        mask_column(F.col("uuid"), masker).alias("INSTANCE_UUID"),
        F.col("event").alias("EVENT"),
        F.col("start_time").alias("START_TIME"),
        seconds_between(epoch, F.col("start_time")).alias("START_SEC"),
        F.col("finish_time").alias("FINISH_TIME"),
        seconds_between(epoch, F.col("finish_time")).alias("FINISH_SEC"),
        seconds_between(F.col("start_time"), F.col("finish_time")).alias("EVENT_DURATION"),
        F.col("result").alias("RESULT"),
        mask_column(F.col("hostname"), masker).alias("INSTANCE_NAME"),
        mask_column(F.col("user_id"), masker).alias("USER_ID"),
        mask_column(F.col("project_id"), masker).alias("PROJECT_ID"),
        mask_column(host, masker).alias("HOST_NAME (PHYSICAL)"),
        "memory_mb",
        "root_gb",
        "vcpus",
        "event_audit_id",
        *keep,
    )


def pack_instance_properties(trace: DataFrame, instance_type: str) -> DataFrame:
    """Move the size fields into ``PROPERTIES`` (``vm``); bare-metal traces carry an empty ``PROPERTIES``."""
    if instance_type == "vm":
        return trace.withColumn("PROPERTIES", F.struct("memory_mb", "root_gb", "vcpus")).drop(
            "memory_mb", "root_gb", "vcpus"
        )
    return trace.withColumn("PROPERTIES", F.create_map().cast("map<string,string>"))


def instance_trace_audit(
    spark: SparkSession,
    data_dir: str,
    instance_type: str,
    masker: Masker,
    settings: TraceSettings = DEFAULT_SETTINGS,
    start=None,
    end=None,
) -> DataFrame:
    """The published instance trace from change logs (13 columns, plus ``event_audit_id`` for ordering)."""
    trace = trace_from_finished(finished_events(spark, data_dir, start, end), instance_type, masker, settings)
    return pack_instance_properties(trace, instance_type)


def instance_trace_order() -> list[Column]:
    """Trace order: start time with missing times first, then capture order of the event record."""
    return [F.col("START_TIME").asc_nulls_first(), F.col("event_audit_id").asc()]
