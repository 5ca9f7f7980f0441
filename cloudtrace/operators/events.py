"""Machine-event generation helpers: one source row to several events, and last-write-wins per event key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_SCHEMA_DDL = "event_time timestamp_ntz, host string, event string, properties map<string,string>"


def empty_properties() -> Column:
    """An empty property map (the properties of a DELETE)."""
    return F.create_map().cast("map<string,string>")


def emit(candidates: Sequence[tuple[str, Column, Column, Column]]) -> Column:
    """An array of (event, time, properties) structs for the events whose condition holds.

    ``candidates`` holds (event name, time, properties, condition) tuples; events with a NULL time are
    never emitted. Use with ``inline`` to turn one source row into its events.
    """
    structs = [
        F.when(
            cond & t.isNotNull(),
            F.struct(F.lit(name).alias("event"), t.alias("event_time"), props.alias("properties")),
        )
        for name, t, props, cond in candidates
    ]
    return F.filter(F.array(*structs), lambda s: s.isNotNull())


def last_write_per_event(events: DataFrame, order: Sequence[str]) -> DataFrame:
    """One row per (event_time, host, event); the row with the greatest ``order`` tuple supplies properties.

    An aggregate (``max_by``), so repeats of a key are combined map-side before the shuffle.
    """
    return events.groupBy("event_time", "host", "event").agg(
        F.max_by("properties", F.struct(*[F.col(o) for o in order])).alias("properties")
    )


def first_write_per_event(events: DataFrame, order: Sequence[str]) -> DataFrame:
    """One row per (event_time, host, event); the row with the smallest ``order`` tuple supplies properties."""
    return events.groupBy("event_time", "host", "event").agg(
        F.min_by("properties", F.struct(*[F.col(o) for o in order])).alias("properties")
    )
