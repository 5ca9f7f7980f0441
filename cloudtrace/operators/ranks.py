"""Rank dictionaries: replace a free-text property (the rack) by its position among the distinct values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_dictionary(values: DataFrame, value_col: str) -> DataFrame:
    """(value, rank): 0-based position of each distinct non-empty value in ascending byte (UTF-8) order.

    The distinct values are range-partitioned (ordered, disjoint ranges), numbered within their range, and
    each range is offset by the number of values in the ranges before it. Only the one-row-per-range size
    table is scanned as a whole, so no task has to hold the whole dictionary.
    """
    distinct = (
        values.select(F.col(value_col).alias("value"))
        .where(F.col("value").isNotNull() & (F.col("value") != ""))
        .distinct()
    )
    ranged = distinct.repartitionByRange("value").withColumn("_range", F.spark_partition_id())
    numbered = ranged.withColumn("_pos", F.row_number().over(Window.partitionBy("_range").orderBy("value")))
    sizes = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return numbered.join(offsets, "_range", "inner").select(
        "value", (F.col("_offset") + F.col("_pos") - 1).cast("long").alias("rank")
    )


def replace_with_rank(properties: Column, key: str, rank: Column) -> Column:
    """The property map with ``key`` set to ``rank`` (as text); the key is added with NULL when absent."""
    rest = F.map_filter(properties, lambda k, v: k != F.lit(key))
    return F.map_concat(rest, F.create_map(F.lit(key), rank.cast("string")))
