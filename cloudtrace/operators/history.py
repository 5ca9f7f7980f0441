"""Ordered per-key history scans that do not put a whole key into one task.

Many trace rules look back along one host's history: "the latest service state at or before this change",
"the previous lifecycle event", "the last kept properties". The direct statement is a window partitioned by
host, which sends each host's full history to a single task; one busy host then decides the run time.

:func:`last_before` computes the same answer as a *segmented scan*:

1. rows are cut into (key, slice) groups, where the slice is a coarse function of the ordering (by default
   the calendar day of the time column); the window runs per (key, slice), so a hot key is spread over
   as many tasks as it has slices;
2. each (key, slice) is reduced to its last non-null value (a ``max_by`` aggregate, combined map-side);
3. a window over that small per-slice table carries the last value of the earlier slices forward;
4. rows take the in-slice value, else the carried one.

The result is exactly that of the single window (tested against it), and the plan has one shuffle of the
event data plus shuffles of the per-slice summary, whose size is bounded by (keys x slices). That grows with the
hosts, so the summary meets the rows by a merge of both and is never broadcast through the driver; the rows lie
sorted by key and slice already.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE = "_slice"


DAY_SECONDS = 86_400


def time_slice(time_col: str, seconds: int = DAY_SECONDS) -> Column:
    """Slices of ``seconds`` of naive wall-clock time (zone-free): whole days by default.

    Narrower slices spread a burst of one key's rows within a day over more tasks; the per-slice summary
    grows accordingly (one row per key and slice).
    """
    t = F.col(time_col)
    day = F.unix_date(F.to_date(t)).cast("long")
    if seconds % DAY_SECONDS == 0:
        return F.floor(day / F.lit(seconds // DAY_SECONDS))
    of_day = F.hour(t) * 3600 + F.minute(t) * 60 + F.floor(F.second(t))
    return F.floor((day * DAY_SECONDS + of_day) / F.lit(seconds))


def last_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
    slice_col: Column,
    inclusive: bool = False,
) -> DataFrame:
    """Add, for every row, the last non-null value of each expression over the earlier rows of its key.

    ``order`` names the ordering columns (ascending, NULLs first). It must be a total order within a key
    whose first component grows with ``slice_col`` (slices are contiguous ranges of the order). With ``inclusive`` the current row counts as "earlier". Output
    columns are named after the keys of ``values``.

    The per-slice summary reads the input a second time (only the key, order and value columns); an
    expensive input should be materialised first (see :func:`materialize`).
    """
    names = list(values)
    tmp_in = {n: f"_in_{n}" for n in names}
    tmp_bucket = {n: f"_b_{n}" for n in names}
    tmp_carry = {n: f"_c_{n}" for n in names}

    part = [*keys, _SLICE]
    sliced = df.withColumn(_SLICE, slice_col)
    end = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(*part).orderBy(*[F.col(o).asc_nulls_first() for o in order]).rowsBetween(Window.unboundedPreceding, end)
    within = sliced.withColumns({tmp_in[n]: F.last(values[n], ignorenulls=True).over(w_in) for n in names})

    order_key = F.struct(*[F.col(o) for o in order])
    per_slice = sliced.groupBy(*part).agg(
        *[F.max_by(values[n], F.when(values[n].isNotNull(), order_key)).alias(tmp_bucket[n]) for n in names]
    )
    w_carry = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.select(
        *part, *[F.last(tmp_bucket[n], ignorenulls=True).over(w_carry).alias(tmp_carry[n]) for n in names]
    )
    joined = within.join(carried.hint("merge"), part, "left")
    return joined.withColumns({n: F.coalesce(F.col(tmp_in[n]), F.col(tmp_carry[n])) for n in names}).drop(
        _SLICE, *tmp_in.values(), *tmp_carry.values()
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's reliable checkpoint folder and continue from the written copy.

    Used where one intermediate result feeds two branches of a plan (a segmented scan reads its input for
    the windows and again for the per-slice summary): the branches then read the stored rows instead of
    recomputing the lineage, and a lost executor costs a re-read, not a re-run.
    """
    from cloudtrace.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_time: str,
    right_time: str,
    right_tiebreak: str,
    right_columns: Sequence[str],
    slice_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Backward as-of left join with no tolerance.

    Each ``left`` row takes the ``right`` row with the same ``by`` value and the greatest
    (``right_time``, ``right_tiebreak``) not after its ``left_time``; right rows at the same time as the
    left row count. Unmatched left rows get NULLs. Right rows with a NULL time never match; left rows with
    a NULL time match nothing.

    Implemented as a union of both sides and a segmented "last value at or before" scan
    (:func:`last_before`), so neither side is replicated and no range join is formed.
    """
    left_cols = left.columns
    l_side = left.select(
        F.col(by).alias("_by"),
        F.col(left_time).alias("_t"),
        F.lit(1).alias("_side"),
        F.lit(None).cast("long").alias("_tie"),
        F.struct(*[F.col(c) for c in left_cols]).alias("_left"),
        F.lit(None).cast(right.select(F.struct(*right_columns)).schema[0].dataType).alias("_right"),
    )
    r_side = right.where(F.col(right_time).isNotNull() & F.col(by).isNotNull()).select(
        F.col(by).alias("_by"),
        F.col(right_time).alias("_t"),
        F.lit(0).alias("_side"),
        F.col(right_tiebreak).cast("long").alias("_tie"),
        F.lit(None).cast(l_side.schema["_left"].dataType).alias("_left"),
        F.struct(*[F.col(c) for c in right_columns]).alias("_right"),
    )
    both = l_side.unionByName(r_side)
    scanned = last_before(
        both,
        ["_by"],
        ["_t", "_side", "_tie"],
        {"_match": F.col("_right")},
        time_slice("_t", slice_seconds),
        inclusive=True,
    )
    matched = scanned.where(F.col("_side") == 1).select(
        "_left", F.when(F.col("_t").isNotNull(), F.col("_match")).alias("_match")
    )
    return matched.select(
        *[F.col("_left")[c].alias(c) for c in left_cols], *[F.col("_match")[c].alias(c) for c in right_columns]
    )
