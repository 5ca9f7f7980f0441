"""Change-log (audit) tables.

A change log holds one row per captured change of a source table::

    audit_id BIGINT           capture order; a replayed capture batch repeats whole rows with the same id
    audit_event_type STRING   INSERT, UPDATE or DELETE
    audit_changed_at          capture time, TIMESTAMP or ISO text
    data STRING               JSON object: the row image after the change (before it, for DELETE)

Payloads are decoded with a declared schema (never inferred): every field is first extracted as text
and then typed, so that a JSON number and a digit-only string give the same integer, and a flag encoded
as ``0/1``, ``true/false`` or NULL decodes the same way. A missing key reads as NULL.

Catalyst prunes the ``from_json`` schema down to the fields a query uses, so a job that needs two
payload keys parses only those two.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from cloudtrace.functions.payload import variant_flag, variant_int
from cloudtrace.functions.timeparse import as_naive_time, parse_time

ENVELOPE = ("audit_id", "audit_event_type", "audit_changed_at")

TEXT, INT, TIME, FLAG = "text", "int", "time", "flag"


@dataclass(frozen=True)
class ChangeLogSpec:
    """A change-log table: its dataset name and the payload fields decoded from ``data``, in output order."""

    table: str
    fields: tuple[tuple[str, str], ...]

    @property
    def payload_schema(self) -> StructType:
        """The ``from_json`` schema: numbers and flags as variants, all other fields as text."""
        kinds = {INT: VariantType(), FLAG: VariantType()}
        return StructType([StructField(name, kinds.get(kind, StringType())) for name, kind in self.fields])

    def subset(self, names) -> "ChangeLogSpec":
        """The same table decoding only ``names`` (in declared order): large fields that a job does not
        need (tracebacks, details) are then never materialised."""
        wanted = set(names)
        unknown = wanted - {n for n, _ in self.fields}
        if unknown:
            raise ValueError(f"{self.table} has no payload fields {sorted(unknown)}")
        return ChangeLogSpec(self.table, tuple((n, k) for n, k in self.fields if n in wanted))


INSTANCES = ChangeLogSpec(
    "audit_nova_instances",
    (
        ("uuid", TEXT), ("id", INT), ("user_id", TEXT), ("project_id", TEXT), ("display_name", TEXT),
        ("hostname", TEXT), ("host", TEXT), ("node", TEXT), ("vcpus", INT), ("memory_mb", INT),
        ("root_gb", INT), ("vm_state", TEXT), ("created_at", TIME), ("deleted_at", TIME),
    ),
)

ACTIONS = ChangeLogSpec(
    "audit_nova_instance_actions",
    (
        ("id", INT), ("instance_uuid", TEXT), ("action", TEXT), ("request_id", TEXT), ("user_id", TEXT),
        ("project_id", TEXT), ("message", TEXT), ("created_at", TIME), ("start_time", TIME),
        ("finish_time", TIME),
    ),
)

ACTION_EVENTS = ChangeLogSpec(
    "audit_nova_instance_actions_events",
    (
        ("id", INT), ("action_id", INT), ("event", TEXT), ("result", TEXT), ("host", TEXT),
        ("traceback", TEXT), ("details", TEXT), ("start_time", TIME), ("finish_time", TIME),
    ),
)

COMPUTE_NODES = ChangeLogSpec(
    "audit_nova_compute_nodes",
    (
        ("id", INT), ("uuid", TEXT), ("host", TEXT), ("hypervisor_hostname", TEXT), ("vcpus", INT),
        ("memory_mb", INT), ("local_gb", INT), ("created_at", TIME), ("updated_at", TIME),
        ("deleted_at", TIME),
    ),
)

SERVICES = ChangeLogSpec(
    "audit_nova_services",
    (
        ("id", INT), ("host", TEXT), ("binary", TEXT), ("topic", TEXT), ("disabled", FLAG),
        ("disabled_reason", TEXT), ("updated_at", TIME), ("deleted_at", TIME),
    ),
)

IRONIC_NODES = ChangeLogSpec(
    "audit_ironic_nodes",
    (
        ("id", INT), ("uuid", TEXT), ("name", TEXT), ("provision_state", TEXT), ("power_state", TEXT),
        ("maintenance", FLAG), ("updated_at", TIME),
    ),
)

COMPUTEHOSTS = ChangeLogSpec(
    "audit_blazar_computehosts",
    (("id", TEXT), ("hypervisor_hostname", TEXT), ("created_at", TIME), ("updated_at", TIME)),
)

CAPABILITIES = ChangeLogSpec(
    "audit_blazar_extra_capabilities",
    (
        ("id", TEXT), ("computehost_id", TEXT), ("property_id", TEXT), ("capability_value", TEXT),
        ("created_at", TIME), ("updated_at", TIME),
    ),
)

RESOURCE_PROPERTIES = ChangeLogSpec(
    "audit_blazar_resource_properties",
    (("id", TEXT), ("property_name", TEXT), ("resource_type", TEXT)),
)

ALL_CHANGE_LOGS = (
    INSTANCES, ACTIONS, ACTION_EVENTS, COMPUTE_NODES, SERVICES, IRONIC_NODES, COMPUTEHOSTS, CAPABILITIES,
    RESOURCE_PROPERTIES,
)


# An exported dataset may carry the name of its database, and the capabilities that of their whole table.
DATABASE_PREFIXES = ("", "openstack_audit.")
FULL_NAMES = {"audit_blazar_extra_capabilities": "audit_blazar_computehost_extra_capabilities"}


def change_log_paths(data_dir: str, table: str) -> list[str]:
    """Where a change-log dataset may lie in a data folder, ``<dir>/<table>.parquet`` first."""
    names = [table, *(FULL_NAMES[t] for t in (table,) if t in FULL_NAMES)]
    return [f"{data_dir.rstrip('/')}/{prefix}{name}.parquet" for prefix in DATABASE_PREFIXES for name in names]


def read_change_log(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The raw change log, envelope and JSON text, as stored."""
    return find_change_log(spark, data_dir, table)[1]


def find_change_log(spark: SparkSession, data_dir: str, table: str) -> tuple[str, DataFrame]:
    """The path and rows of a change log, under the first of its names that exists."""
    missing = None
    for path in change_log_paths(data_dir, table):
        try:
            return path, spark.read.parquet(path)
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
            missing = missing or problem
    raise missing


def _typed(value, name: str, kind: str):
    if kind == TEXT:
        return value
    if kind == INT:
        return variant_int(value)
    if kind == TIME:
        return parse_time(value)
    if kind == FLAG:
        return variant_flag(value)
    raise ValueError(f"unknown field kind {kind!r}")


def decode_changes(raw: DataFrame, spec: ChangeLogSpec, strict: bool = False) -> DataFrame:
    """One typed row per stored row: envelope, then the payload fields of ``spec`` (replays kept).

    A payload that is not valid JSON decodes to NULL fields (and is reported by the validation profile);
    with ``strict`` it fails the job instead.
    """
    changed_at_type = raw.schema["audit_changed_at"].dataType
    # The payload is exploded from a one-element array: predicates on payload fields then stay above the
    # generator instead of being pushed below the parse as a second from_json over the same text.
    with_payload = raw.select(
        F.col("audit_id"),
        F.col("audit_event_type"),
        as_naive_time("audit_changed_at", changed_at_type).alias("audit_changed_at"),
        F.inline(F.array(F.from_json("data", spec.payload_schema, {"mode": "FAILFAST"} if strict else {}))),
    )
    return with_payload.select(
        *ENVELOPE, *[_typed(F.col(name), name, kind).alias(name) for name, kind in spec.fields]
    )


def distinct_changes(decoded: DataFrame) -> DataFrame:
    """One row per audit_id.

    Rows that share an audit_id are replayed copies (whole rows repeated), so removing exact duplicates
    leaves one row per id; as a hash aggregate this avoids the two sorts of a keyed ``dropDuplicates``.
    """
    return decoded.distinct()


def scan_changes(spark: SparkSession, data_dir: str, spec: ChangeLogSpec, fields=None) -> DataFrame:
    """Decoded change log with replays removed: one row per distinct audit_id (``fields`` as in :func:`changes`)."""
    return distinct_changes(changes(spark, data_dir, spec, fields))


def changes(spark: SparkSession, data_dir: str, spec: ChangeLogSpec, fields=None, strict: bool = False) -> DataFrame:
    """Decoded change log with replays still present (for consumers that reduce by key anyway).

    ``fields`` restricts decoding to the payload fields a job uses; ``strict`` fails on invalid JSON.
    """
    chosen = spec if fields is None else spec.subset(fields)
    return decode_changes(read_change_log(spark, data_dir, spec.table), chosen, strict)
