"""Join long tables with one-row-per-key summaries without sending a busy key to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks over which one key is spread; the summary is copied as often.
PARTS = 32


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str, spread_by: Sequence[str], how: str = "inner", parts: int = PARTS
) -> DataFrame:
    """Join ``rows`` with ``summary``, which has one row per ``key``.

    The rows of a key, NULL included, are spread by a hash of the ``spread_by`` columns over ``parts`` tasks, and every
    part meets its own copy of the summary row. NULL keys match nothing, as in any join.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*spread_by), F.lit(parts)))
    copies = F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))
    summary = summary.withColumn("_part", F.explode(copies))
    return rows.join(summary, [key, "_part"], how).drop("_part")
