"""Keyed state from change logs: merge (upsert and delete) and point-in-time snapshots.

A state table holds, per key, the image of the change that decides it, that change's capture time and
audit id, and a tombstone flag. Merging a batch of changes keeps, per key, whichever of (stored row,
newest change in the batch) is later by (capture time, audit id):

* an INSERT or UPDATE becomes the row, a DELETE becomes a tombstone;
* a late change (early capture time, high audit id) applies at its capture time and cannot undo a newer
  state, because tombstones are kept;
* re-applying the same changes leaves the table unchanged (the same change wins again).

Both the batch reduction and the merge are ``max_by`` aggregates, combined map-side.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloudtrace.operators.dedup import last_by

CHANGED_AT = "_changed_at"
DELETED = "_deleted"
LAST_AUDIT_ID = "last_audit_id"


def changes_to_state_rows(changes: DataFrame, key: str, image: Sequence[str]) -> DataFrame:
    """The newest change per key of a batch, in state-table form."""
    keyed = changes.where(F.col(key).isNotNull())
    latest = last_by(
        keyed,
        [key],
        ["audit_changed_at", "audit_id"],
        [*image, "audit_event_type", "audit_changed_at", "audit_id"],
    )
    return latest.select(
        key,
        *image,
        F.col("audit_changed_at").alias(CHANGED_AT),
        F.col("audit_id").alias(LAST_AUDIT_ID),
        (F.col("audit_event_type") == "DELETE").alias(DELETED),
    )


def merge_changes(state: DataFrame | None, changes: DataFrame, key: str, image: Sequence[str]) -> DataFrame:
    """Merge a batch of decoded changes into a state table (``None`` for an empty table)."""
    incoming = changes_to_state_rows(changes, key, image)
    if state is None:
        return incoming
    both = state.select(*incoming.columns).unionByName(incoming)
    return last_by(both, [key], [CHANGED_AT, LAST_AUDIT_ID], [c for c in incoming.columns if c != key]).select(
        *incoming.columns
    )


def current_rows(state: DataFrame) -> DataFrame:
    """The live rows of a state table (tombstones dropped, bookkeeping hidden)."""
    return state.where(~F.col(DELETED)).drop(DELETED, CHANGED_AT)


def valid_spans(
    changes: DataFrame, key: str, image: Sequence[str], first_day: _dt.date, last_day: _dt.date
) -> DataFrame:
    """The images that daily copies of a keyed table hold, each with the days ``valid_from`` to ``valid_to``.

    The copy of a day holds, per key, the image of the newest change captured by the end of that day, unless that
    change is a DELETE. Each key's changes are first reduced to the last one of each capture day (an aggregate),
    whose image then lasts until the key's next change day, so a key has at most one span per change day.
    """
    keyed = changes.where(F.col(key).isNotNull() & F.col("audit_changed_at").isNotNull()).withColumn(
        "_day", F.to_date("audit_changed_at")
    )
    per_day = last_by(keyed, [key, "_day"], ["audit_changed_at", "audit_id"], [*image, "audit_event_type"])
    w = Window.partitionBy(key).orderBy("_day")
    spans = per_day.withColumn("_next", F.lead("_day").over(w)).where(F.col("audit_event_type") != "DELETE")
    start = F.greatest(F.col("_day"), F.lit(first_day))
    end = F.least(F.coalesce(F.date_sub(F.col("_next"), 1), F.lit(last_day)), F.lit(last_day))
    return spans.where(start <= end).select(key, *image, start.alias("valid_from"), end.alias("valid_to"))


def join_spans(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of both sides that are valid on common days, with the first and last of these days.

    Both sides have ``valid_from`` and ``valid_to``, as from :func:`valid_spans`. Long histories of one key meet month
    by month rather than all against all, and a pair is kept in the month in which it begins.
    """
    months = F.explode(F.sequence(F.trunc("valid_from", "month"), F.trunc("valid_to", "month"), F.expr("interval 1 month")))
    right = right.withColumn("_month", months).withColumnsRenamed({"valid_from": "_from", "valid_to": "_to"})
    pairs = left.withColumn("_month", months).join(right, [*on, "_month"]).withColumns({
        "valid_from": F.greatest("valid_from", "_from"), "valid_to": F.least("valid_to", "_to"),
    })
    begins_here = F.trunc("valid_from", "month") == F.col("_month")
    return pairs.where(begins_here & (F.col("valid_from") <= F.col("valid_to"))).drop("_month", "_from", "_to")


def merged_spans(spans: DataFrame, key: str) -> DataFrame:
    """The stretches of days on which any row of a key is valid; they neither overlap nor touch."""
    order = Window.partitionBy(key).orderBy("valid_from")
    before = F.max("valid_to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.select(key, "valid_from", "valid_to").withColumn(
        "_starts", (before.isNull() | (F.col("valid_from") > F.date_add(before, 1))).cast("int")
    )
    numbered = starts.withColumn("_stretch", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_stretch").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
    ).drop("_stretch")


def constant_spans(spans: DataFrame, key: str) -> DataFrame:
    """A key's days cut wherever one of its rows begins or ends; no row changes within a stretch."""
    edges = spans.select(key, F.explode(F.array("valid_from", F.date_add("valid_to", 1))).alias("valid_from")).distinct()
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return edges.withColumn("valid_to", F.date_sub(following, 1)).where(F.col("valid_to").isNotNull())


def snapshot_time(day: Column, snapshot_hour: int = 1) -> Column:
    """When the copy of a day is taken: at ``snapshot_hour`` on the following day."""
    taken = F.date_add(day, 1)
    return F.make_timestamp_ntz(
        F.year(taken), F.month(taken), F.dayofmonth(taken), F.lit(snapshot_hour), F.lit(0), F.lit(0)
    )


def daily_states(
    changes: DataFrame,
    key: str,
    image: Sequence[str],
    first_day: _dt.date,
    last_day: _dt.date,
    snapshot_hour: int = 1,
) -> DataFrame:
    """Point-in-time copies of a keyed table, one per day, as a nightly backup would hold them.

    Every span of :func:`valid_spans` is repeated for each of its days. Jobs that only ask when something was first
    or last seen work on the spans themselves.
    """
    spans = valid_spans(changes, key, image, first_day, last_day)
    days = spans.withColumn("_snap_day", F.explode(F.sequence("valid_from", "valid_to")))
    return days.select(snapshot_time(F.col("_snap_day"), snapshot_hour).alias("snapshot_time"), key, *image)
