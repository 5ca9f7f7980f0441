"""Keyed first/last selection.

``first_by`` / ``last_by`` are aggregations (``min_by`` / ``max_by`` over a struct), so Spark combines
them map-side before the shuffle: a key holding a third of all rows is reduced in every task before
anything moves. They never rely on ``dropDuplicates`` picking a particular row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], fn) -> DataFrame:
    picked = fn(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    return df.groupBy(*keys).agg(picked.alias("_picked")).select(*keys, *[F.col("_picked")[v].alias(v) for v in values])


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values of the row with the smallest ``order`` tuple."""
    return _pick(df, keys, order, values, F.min_by)


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values of the row with the greatest ``order`` tuple."""
    return _pick(df, keys, order, values, F.max_by)
