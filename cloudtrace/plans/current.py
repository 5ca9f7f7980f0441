"""Current state of the instance and compute-node tables, merged from their change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtrace.operators.keyed_table import merge_into_table
from cloudtrace.operators.state import current_rows, merge_changes
from cloudtrace.session import work_dir
from cloudtrace.sources import changelog as cl

INSTANCE_IMAGE = (
    "id", "user_id", "project_id", "hostname", "host", "node", "vcpus", "memory_mb", "root_gb", "vm_state",
    "deleted_at",
)
NODE_IMAGE = (
    "host", "hypervisor_hostname", "vcpus", "memory_mb", "local_gb", "created_at", "updated_at", "deleted_at",
)


def instances_current(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the instance change log into a stored table and return its current rows.

    Soft-deleted rows stay; deleted ones are gone. Without ``table_path``, a new table is made in the session's shared
    checkpoint folder.
    """
    changes = cl.changes(spark, data_dir, cl.INSTANCES, ("uuid", *INSTANCE_IMAGE))
    state = merge_into_table(table_path or work_dir(spark, "instances"), changes, "uuid", INSTANCE_IMAGE)
    return current_rows(state).select("uuid", *INSTANCE_IMAGE, "last_audit_id")


def compute_nodes_current(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the hypervisor change log into a stored table and return its current rows.

    A host re-created under a new id has two rows. ``table_path`` as for :func:`instances_current`.
    """
    changes = cl.changes(spark, data_dir, cl.COMPUTE_NODES, ("id", *NODE_IMAGE))
    state = merge_into_table(table_path or work_dir(spark, "compute-nodes"), changes, "id", NODE_IMAGE)
    return current_rows(state).select("id", *NODE_IMAGE, "last_audit_id")


def count_per_cell(cell_tables: dict[str, DataFrame]) -> DataFrame:
    """Instance rows per cell plus the total over all cells (cell NULL), as the pre-extraction check."""
    tagged = None
    for cell, table in cell_tables.items():
        t = table.select(F.lit(cell).alias("cell"))
        tagged = t if tagged is None else tagged.unionByName(t)
    return tagged.rollup("cell").agg(F.count(F.lit(1)).alias("instance_count"))


def instance_count(spark: SparkSession, data_dir: str, cell: str = "nova") -> DataFrame:
    """Instance rows (admin and soft-deleted included) of one cell's current table, and the total."""
    changes = cl.changes(spark, data_dir, cl.INSTANCES, ("uuid",))
    return count_per_cell({cell: current_rows(merge_changes(None, changes, "uuid", ()))})
