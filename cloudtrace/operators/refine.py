"""Machine-event refinement: turn raw per-host events into a valid lifecycle.

Per host, in order of event time and then event name (``CREATE < DELETE < DISABLE < ENABLE < UPDATE``,
plain byte order), an event is dropped when

* nothing is kept yet and it is not a CREATE (trim before the first CREATE);
* it is CREATE while created, DELETE while not created (CREATE and DELETE alternate);
* it is ENABLE while enabled, DISABLE while not enabled (a host starts disabled);
* its properties equal those of the last kept event and it is an UPDATE or repeats that event's name.

A DELETE blocks nothing later and does not reset the enabled state.

The rules read like a sequential state machine, but each is a look-back along the host's history:

* the "created" flag after any CREATE/DELETE, kept or dropped, equals that event's type, so it is the
  previous lifecycle event (likewise for ENABLE/DISABLE, among rows at or after the first CREATE);
* a dropped no-op carries the properties of the last kept event, so once the first three rules have
  removed their rows, the previous remaining row holds the last kept properties.

So the refinement is: a per-host minimum (first CREATE), one segmented look-back for the previous
lifecycle and status events, and one for the previous remaining row (:mod:`cloudtrace.operators.history`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudtrace.operators.history import DAY_SECONDS, last_before, materialize, time_slice
from cloudtrace.operators.lookup import join_summary

LIFECYCLE = ("CREATE", "DELETE")
STATUS = ("ENABLE", "DISABLE")

EVENT_COLUMNS = ("event_time", "host", "event", "properties")


def property_entries(properties: Column) -> Column:
    """Canonical, comparable form of a property map: its entries sorted by key.

    Maps cannot be compared in Spark; sorted entry arrays can, with NULL equal to NULL, and an absent key
    differs from a key holding NULL.
    """
    return F.array_sort(F.map_entries(properties))


def trim_before_create(events: DataFrame) -> DataFrame:
    """Rows at or after each host's first CREATE; hosts without a CREATE vanish."""
    first_create = events.where(F.col("event") == "CREATE").groupBy("host").agg(
        F.min("event_time").alias("_first_create")
    )
    # Every event name sorts at or after CREATE, so "at or after (t, CREATE)" is "time >= t". The summary grows with the
    # hosts and is copied, which Spark's size estimate leaves out, so both sides are merged rather than broadcast.
    return (
        join_summary(events, first_create.hint("merge"), "host", ["event_time", "event"])
        .where(F.col("event_time") >= F.col("_first_create"))
        .select(*EVENT_COLUMNS)
    )


def _with_previous_pairs(trimmed: DataFrame, slice_seconds: int) -> DataFrame:
    is_life = F.col("event").isin(*LIFECYCLE)
    is_status = F.col("event").isin(*STATUS)
    return last_before(
        trimmed,
        ["host"],
        ["event_time", "event"],
        {
            "_prev_life": F.when(is_life, F.col("event")),
            "_prev_status": F.when(is_status, F.col("event")),
        },
        time_slice("event_time", slice_seconds),
    )


def _lifecycle_ok() -> Column:
    return ~(F.col("event").isin(*LIFECYCLE) & (F.coalesce("_prev_life", F.lit("DELETE")) == F.col("event")))


def _status_ok() -> Column:
    return ~(F.col("event").isin(*STATUS) & (F.coalesce("_prev_status", F.lit("DISABLE")) == F.col("event")))


def alternate_lifecycle(trimmed: DataFrame, slice_seconds: int = DAY_SECONDS) -> DataFrame:
    """Drop a CREATE or DELETE whose previous lifecycle event (kept or not) has the same name."""
    return _with_previous_pairs(trimmed, slice_seconds).where(_lifecycle_ok()).select(*EVENT_COLUMNS)


def alternate_status(trimmed: DataFrame, slice_seconds: int = DAY_SECONDS) -> DataFrame:
    """Drop an ENABLE or DISABLE whose previous status event (kept or not) has the same name."""
    return _with_previous_pairs(trimmed, slice_seconds).where(_status_ok()).select(*EVENT_COLUMNS)


def alternate_pairs(trimmed: DataFrame, slice_seconds: int = DAY_SECONDS) -> DataFrame:
    """Rows kept by both :func:`alternate_lifecycle` and :func:`alternate_status` (one look-back pass)."""
    return (
        _with_previous_pairs(trimmed, slice_seconds)
        .where(_lifecycle_ok() & _status_ok())
        .select(*EVENT_COLUMNS)
    )


def drop_noop_updates(alternating: DataFrame, slice_seconds: int = DAY_SECONDS) -> DataFrame:
    """Drop an UPDATE, or a repeat of the previous remaining event, that changes no property."""
    prev = last_before(
        alternating.withColumn("_entries", property_entries(F.col("properties"))),
        ["host"],
        ["event_time", "event"],
        {"_prev": F.struct(F.col("event").alias("event"), F.col("_entries").alias("entries"))},
        time_slice("event_time", slice_seconds),
    )
    same_props = F.col("_prev").isNotNull() & F.col("_entries").eqNullSafe(F.col("_prev.entries"))
    noop = same_props & ((F.col("event") == "UPDATE") | (F.col("event") == F.col("_prev.event")))
    return prev.where(~noop).select(*EVENT_COLUMNS)


def refine_events(events: DataFrame, slice_seconds: int = DAY_SECONDS) -> DataFrame:
    """The full refinement: trim, alternate lifecycle and status, drop no-op updates."""
    trimmed = trim_before_create(materialize(events.select(*EVENT_COLUMNS)))
    alternating = materialize(alternate_pairs(trimmed, slice_seconds))
    return drop_noop_updates(alternating, slice_seconds).select(*EVENT_COLUMNS)
