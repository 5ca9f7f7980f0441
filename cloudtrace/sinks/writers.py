"""Trace writers.

Both writers take the trace DataFrame and an ordering. By default a trace is written as a folder of part
files, range-partitioned and sorted so that the parts, read in name order, form the ordered trace; the
work is spread over all tasks. ``single_file=True`` writes one file (the published layout), which funnels
only the final sort and write through one task (joins and rendering come before a shuffle) and suits outputs that fit one executor's disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def _ordered(df: DataFrame, order: Sequence[Column], single_file: bool) -> DataFrame:
    if single_file:
        return df.repartition(1).sortWithinPartitions(*order)
    return df.orderBy(*order)


def write_lines(
    lines: DataFrame, path: str, order: Sequence[Column] = (), single_file: bool = False, compression: str | None = None
) -> str:
    """Write a one-column (``line``) DataFrame as text lines; returns the output folder."""
    df = _ordered(lines, order, single_file) if order else (lines.repartition(1) if single_file else lines)
    writer = df.select("line").write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
    return path


def write_csv(
    table: DataFrame,
    path: str,
    order: Sequence[Column] = (),
    single_file: bool = False,
    drop: Sequence[str] = (),
) -> str:
    """Write a trace as CSV with a header row, minimal quoting, empty cells for NULL and LF line ends.

    ``drop`` names ordering-only columns removed after sorting.
    """
    df = _ordered(table, order, single_file) if order else (table.repartition(1) if single_file else table)
    (
        df.drop(*drop).write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("lineSep", "\n")
        .csv(path)
    )
    return path


__all__ = ["write_lines", "write_csv"]
