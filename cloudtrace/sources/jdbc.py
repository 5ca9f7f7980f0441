"""Live relational tables over JDBC, one database (cell) at a time.

Nova keeps the same tables in several cell databases. Each cell's table is read with partitioned range
reads on a numeric column (``id``), so large tables are fetched by many tasks in parallel, and the cells
are unioned with a ``cell`` column that becomes part of every join key (ids repeat across cells).
Simple filters (``user_id != 'admin'``, time bounds) are pushed into the database by Spark's JDBC source.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_cell_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """One table of one database; range-partitioned when a partition column and bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def read_cells(
    spark: SparkSession,
    url_for_cell: Callable[[str], str],
    cells: Iterable[str],
    table: str,
    **read_options,
) -> DataFrame:
    """The same table from every cell database, unioned, with a ``cell`` column."""
    out = None
    for cell in cells:
        df = read_cell_table(spark, url_for_cell(cell), table, **read_options).withColumn("cell", F.lit(cell))
        out = df if out is None else out.unionByName(df)
    return out
