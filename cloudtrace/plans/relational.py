"""Instance trace from relational tables (live databases, one per cell).

The rules differ from the change-log path in the ways the relational extractor did: rows with a NULL or
``admin`` user or project are excluded (SQL ``!=`` semantics), the host is the instance's host, and joins
run within a cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtrace.functions.masking import Masker
from cloudtrace.plans.instances import pack_instance_properties, trace_from_finished
from cloudtrace.settings import DEFAULT_SETTINGS, TraceSettings
from cloudtrace.sources.jdbc import read_cells


def relational_finished_events(
    instances: DataFrame, actions: DataFrame, events: DataFrame, start=None, end=None
) -> DataFrame:
    """Join cell tables (each with a ``cell`` column) into finished event records."""
    inst = instances.where((F.col("user_id") != "admin") & (F.col("project_id") != "admin")).select(
        "cell", "uuid", F.col("host").alias("instance_host"), "node", "hostname", "user_id", "project_id",
        "vcpus", "memory_mb", "root_gb",
    )
    acts = actions
    if start is not None:
        acts = acts.where(F.col("created_at") >= F.lit(start))
    if end is not None:
        acts = acts.where(F.col("created_at") <= F.lit(end))
    acts = acts.select("cell", F.col("id").alias("action_id"), F.col("instance_uuid").alias("uuid"))
    evs = events.where(F.col("finish_time").isNotNull()).select(
        "cell", "action_id", F.col("id").alias("event_audit_id"), "event", "start_time", "finish_time", "result",
        F.lit(None).cast("string").alias("event_host"),
    )
    return evs.join(acts, ["cell", "action_id"], "inner").join(inst, ["cell", "uuid"], "inner")


def relational_instance_trace(
    instances: DataFrame, actions: DataFrame, events: DataFrame, masker: Masker,
    settings: TraceSettings = DEFAULT_SETTINGS, start=None, end=None,
) -> DataFrame:
    """The instance trace of relational cell tables (host = the instance's host), with ``cell``."""
    finished = relational_finished_events(instances, actions, events, start, end)
    trace = trace_from_finished(finished, "vm", masker, settings, keep=("cell",))
    return pack_instance_properties(trace, "vm")


def instance_trace_tables(
    spark: SparkSession,
    url_for_cell: Callable[[str], str],
    masker: Masker,
    cells: Iterable[str] = DEFAULT_SETTINGS.cells,
    settings: TraceSettings = DEFAULT_SETTINGS,
    start=None,
    end=None,
    **read_options,
) -> DataFrame:
    """Read the three instance tables of every cell over JDBC and build their instance trace."""
    cells = list(cells)
    instances = read_cells(spark, url_for_cell, cells, "instances", **read_options)
    actions = read_cells(spark, url_for_cell, cells, "instance_actions", **read_options)
    events = read_cells(spark, url_for_cell, cells, "instance_actions_events", **read_options)
    return relational_instance_trace(instances, actions, events, masker, settings, start, end)
