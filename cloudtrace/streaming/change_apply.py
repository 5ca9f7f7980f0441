"""Apply a growing change log to a keyed state table, batch by batch.

New change-log files dropped into a folder are read as a file stream; every micro-batch is decoded and merged into the
stored table by :func:`cloudtrace.operators.keyed_table.merge_into_table`, which rewrites only the buckets of keys that
the batch touches. A batch that is retried, or a stream that starts again with a new checkpoint, merges changes that
are already there, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from cloudtrace.operators.keyed_table import merge_into_table, read_keyed_table
from cloudtrace.operators.state import current_rows
from cloudtrace.sources.changelog import ChangeLogSpec, decode_changes


def change_log_schema(text_capture_time: bool = False) -> StructType:
    """The stored envelope of a change log (a file stream needs its schema up front)."""
    return StructType(
        [
            StructField("audit_id", LongType()),
            StructField("audit_event_type", StringType()),
            StructField("audit_changed_at", StringType() if text_capture_time else TimestampNTZType()),
            StructField("data", StringType()),
        ]
    )


def read_current_state(spark: SparkSession, state_path: str) -> DataFrame | None:
    """Live rows of the table (tombstones dropped)."""
    state = read_keyed_table(spark, state_path)
    return None if state is None else current_rows(state)


def apply_change_stream(
    spark: SparkSession,
    change_dir: str,
    spec: ChangeLogSpec,
    key: str,
    image: Sequence[str],
    state_path: str,
    checkpoint_location: str,
    text_capture_time: bool = False,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    buckets: int = 64,
) -> StreamingQuery:
    """Start a stream that merges every new change-log file in ``change_dir`` into ``state_path``.

    A table that the stream makes is divided into ``buckets``; its first batch says little about its later size.
    """
    reader = spark.readStream.schema(change_log_schema(text_capture_time))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.parquet(change_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into_table(state_path, decode_changes(batch, spec), key, image, buckets)

    writer = raw.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
