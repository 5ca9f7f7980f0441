"""Finishing and publishing traces.

Machine events are finished with: host masking, seconds since the epoch (negative clamped to -1) and the
rack replaced by its rank among the distinct racks of the refined events. Both traces render to JSON Lines
(nested ``PROPERTIES``, NULLs written as ``null``) or CSV (``PROPERTIES`` as JSON text, seconds as plain
decimals, empty cells for NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtrace.functions.masking import Masker, mask_column
from cloudtrace.functions.timeparse import iso_time, machine_event_seconds
from cloudtrace.operators.history import materialize
from cloudtrace.operators.lookup import join_summary
from cloudtrace.operators.ranks import rank_dictionary, replace_with_rank
from cloudtrace.settings import DEFAULT_SETTINGS, TraceSettings
from cloudtrace.sinks.render import json_number, json_object, json_object_from_map, json_string
from cloudtrace.sinks.writers import write_csv, write_lines

HOST_COLUMN = "HOST_NAME (PHYSICAL)"
MACHINE_TRACE_COLUMNS = ("EVENT_TIME", "EVENT_TIME_SEC", HOST_COLUMN, "EVENT", "PROPERTIES")
VM_MACHINE_NUMERIC = ("rack", "vcpu_capability", "memory_capability_mb", "disk_capability_gb")


def rack_ranks_of(refined: DataFrame, rack_key: str) -> DataFrame:
    """(rack, rank): the rank dictionary of the rack property over refined machine events."""
    racks = refined.select(F.col("properties")[rack_key].alias("rack"))
    return rank_dictionary(racks, "rack").withColumnRenamed("value", "rack")


def finish_machine_events(
    refined: DataFrame, masker: Masker, rack_key: str, settings: TraceSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refined events -> machine trace rows (masked host, clamped seconds, rack rank in PROPERTIES)."""
    refined = materialize(refined)
    ranks = rack_ranks_of(refined, rack_key).select(F.col("rack").alias("_rack"), F.col("rank").alias("_rank"))
    with_rack = refined.withColumn("_rack", F.col("properties")[rack_key])
    ranked = join_summary(with_rack, ranks, "_rack", ["host", "event_time"], "left")
    return ranked.select(
        F.col("event_time").alias("EVENT_TIME"),
        machine_event_seconds(F.col("event_time"), settings.epoch).alias("EVENT_TIME_SEC"),
        mask_column(F.col("host"), masker).alias(HOST_COLUMN),
        F.col("event").alias("EVENT"),
        replace_with_rank(F.col("properties"), rack_key, F.col("_rank")).alias("PROPERTIES"),
    )


def machine_trace_order() -> list[Column]:
    """Host, then time, then event name."""
    return [F.col(HOST_COLUMN), F.col("EVENT_TIME"), F.col("EVENT")]


def machine_numeric_keys(instance_type: str, rack_key: str) -> tuple[str, ...]:
    """Property keys written as JSON numbers: the rank and, for hypervisors, the sizes."""
    return VM_MACHINE_NUMERIC if instance_type == "vm" else (rack_key,)


def machine_trace_lines(trace: DataFrame, instance_type: str, rack_key: str) -> DataFrame:
    """One JSON object per machine-trace row, in column ``line``."""
    line = json_object(
        [
            ("EVENT_TIME", json_string(iso_time(F.col("EVENT_TIME")))),
            ("EVENT_TIME_SEC", json_number(F.col("EVENT_TIME_SEC"))),
            (HOST_COLUMN, json_string(F.col(HOST_COLUMN))),
            ("EVENT", json_string(F.col("EVENT"))),
            ("PROPERTIES", json_object_from_map(F.col("PROPERTIES"), machine_numeric_keys(instance_type, rack_key))),
        ]
    )
    return trace.select(HOST_COLUMN, "EVENT_TIME", "EVENT", line.alias("line"))


def instance_trace_lines(trace: DataFrame, instance_type: str) -> DataFrame:
    """One JSON object per instance-trace row, in column ``line`` (plus ordering columns)."""
    fields = [
        ("INSTANCE_UUID", json_string(F.col("INSTANCE_UUID"))),
        ("EVENT", json_string(F.col("EVENT"))),
        ("START_TIME", json_string(iso_time(F.col("START_TIME")))),
        ("START_SEC", json_number(F.col("START_SEC"))),
        ("FINISH_TIME", json_string(iso_time(F.col("FINISH_TIME")))),
        ("FINISH_SEC", json_number(F.col("FINISH_SEC"))),
        ("EVENT_DURATION", json_number(F.col("EVENT_DURATION"))),
        ("RESULT", json_string(F.col("RESULT"))),
        ("INSTANCE_NAME", json_string(F.col("INSTANCE_NAME"))),
        ("USER_ID", json_string(F.col("USER_ID"))),
        ("PROJECT_ID", json_string(F.col("PROJECT_ID"))),
        (HOST_COLUMN, json_string(F.col(HOST_COLUMN))),
    ]
    if instance_type == "vm":
        props = json_object(
            [(k, json_number(F.col("PROPERTIES")[k])) for k in ("memory_mb", "root_gb", "vcpus")]
        )
    else:
        fields += [(k, json_number(F.col(k))) for k in ("memory_mb", "root_gb", "vcpus")]
        props = F.lit("{}")
    fields.append(("PROPERTIES", props))
    return trace.select("START_TIME", "event_audit_id", json_object(fields).alias("line"))


def instance_trace_csv_table(trace: DataFrame, instance_type: str) -> DataFrame:
    """Instance trace in CSV form: ISO times, plain-decimal seconds, PROPERTIES as JSON text."""
    if instance_type == "vm":
        props = F.to_json(F.col("PROPERTIES"))
    else:
        props = F.lit("{}")

    def sec(c: str) -> Column:
        return F.col(c).cast("decimal(24,6)").cast("string")

    return trace.select(
        "INSTANCE_UUID", "EVENT", iso_time(F.col("START_TIME")).alias("START_TIME"), sec("START_SEC").alias("START_SEC"),
        iso_time(F.col("FINISH_TIME")).alias("FINISH_TIME"), sec("FINISH_SEC").alias("FINISH_SEC"),
        sec("EVENT_DURATION").alias("EVENT_DURATION"), "RESULT", "INSTANCE_NAME", "USER_ID", "PROJECT_ID",
        HOST_COLUMN, props.alias("PROPERTIES"), "event_audit_id",
    )


def machine_trace_csv_table(trace: DataFrame, instance_type: str, rack_key: str) -> DataFrame:
    """Machine trace in CSV form: ISO time, plain-decimal seconds, PROPERTIES as JSON text."""
    return trace.select(
        iso_time(F.col("EVENT_TIME")).alias("EVENT_TIME"),
        F.col("EVENT_TIME_SEC").cast("decimal(24,6)").cast("string").alias("EVENT_TIME_SEC"),
        HOST_COLUMN,
        "EVENT",
        json_object_from_map(F.col("PROPERTIES"), machine_numeric_keys(instance_type, rack_key)).alias("PROPERTIES"),
    )


def write_instance_trace(trace: DataFrame, path: str, instance_type: str, fmt: str = "jsonl", single_file: bool = False) -> str:
    """Write an instance trace ordered by start time (missing first) and capture order."""
    order = [F.col("START_TIME").asc_nulls_first(), F.col("event_audit_id").asc()]
    if fmt == "jsonl":
        return write_lines(instance_trace_lines(trace, instance_type), path, order, single_file)
    if fmt == "csv":
        table = instance_trace_csv_table(trace, instance_type)
        return write_csv(table, path, order, single_file, drop=("event_audit_id",))
    raise ValueError(f"unknown trace format {fmt!r}")


def write_machine_trace(
    trace: DataFrame, path: str, instance_type: str, rack_key: str, fmt: str = "jsonl", single_file: bool = False
) -> str:
    """Write a machine trace ordered by host, time and event name."""
    if fmt == "jsonl":
        return write_lines(machine_trace_lines(trace, instance_type, rack_key), path, machine_trace_order(), single_file)
    if fmt == "csv":
        table = machine_trace_csv_table(trace, instance_type, rack_key)
        return write_csv(table, path, [F.col(HOST_COLUMN), F.col("EVENT_TIME"), F.col("EVENT")], single_file)
    raise ValueError(f"unknown trace format {fmt!r}")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a written JSON Lines trace back as one row per line (column ``line``)."""
    return spark.read.text(path).withColumnRenamed("value", "line")
