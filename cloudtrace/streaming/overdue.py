"""Follow the change log of action events and report steps that don't finish in time.

Every micro-batch is reduced to one row per step (when it was first seen unfinished, and first seen finished) and stored
under the number of the batch, so a retried batch replaces itself. Minima don't depend on the order in which
changes arrive: a finish that was captured in time but arrives late still clears its step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cloudtrace.session import work_dir
from cloudtrace.sources import changelog as cl

FIELDS = ("id", "action_id", "event", "host", "finish_time")


def sightings_of(changes: DataFrame) -> DataFrame:
    """Per step: its first unfinished change, its first finished capture, and its latest capture."""
    opened = F.struct(F.col("audit_changed_at").alias("opened_at"), "audit_id", "action_id", "event", "host")
    finished = F.col("finish_time").isNotNull()
    return changes.where("audit_event_type <> 'DELETE' AND id IS NOT NULL").groupBy("id").agg(
        F.min(F.when(~finished, opened)).alias("opened"),
        F.min(F.when(finished, F.col("audit_changed_at"))).alias("closed_at"),
        F.max("audit_changed_at").alias("latest"),
    )


def overdue_of(sightings: DataFrame, minutes: int = 5) -> DataFrame:
    """Steps that were still unfinished ``minutes`` after they were first seen; ``sightings`` may have several rows per step."""
    steps = sightings.groupBy("id").agg(F.min("opened").alias("opened"), F.min("closed_at").alias("closed_at"))
    latest = sightings.agg(F.max("latest").alias("latest"))
    due = F.col("opened.opened_at") + F.make_dt_interval(mins=F.lit(minutes))
    late = (due < F.col("latest")) & (F.col("closed_at").isNull() | (F.col("closed_at") > due))
    return steps.join(F.broadcast(latest)).where(late).select(
        "id", "opened.action_id", "opened.event", "opened.host", "opened.opened_at", "closed_at"
    )


def follow_steps(changes: DataFrame, sightings_path: str, checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream that stores the sightings of each micro-batch of decoded changes under ``sightings_path``."""

    def store(batch: DataFrame, batch_id: int) -> None:
        sightings_of(batch).write.mode("overwrite").parquet(f"{sightings_path}/batch={batch_id}")

    writer = changes.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_location)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def overdue_steps(spark: SparkSession, data_dir: str, minutes: int = 5, files_per_batch: int = 1000) -> DataFrame:
    """Read the change log of action events as a stream to its present end, and report the steps overdue by then."""
    place, stored = cl.find_change_log(spark, data_dir, cl.ACTION_EVENTS.table)
    pattern = f"{place[:-1]}[{place[-1]}]"  # streams read folders, but as a pattern a path may also name a single file
    raw = spark.readStream.schema(stored.schema).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
    path = work_dir(spark, "step-sightings")
    follow_steps(cl.decode_changes(raw, cl.ACTION_EVENTS.subset(FIELDS)), path, work_dir(spark, "step-stream")).awaitTermination()
    return overdue_of(spark.read.parquet(path).drop("batch"), minutes)
