"""Intermediate tables in the cluster's shared folder, and even slices of a corpus."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtrace.session import work_dir


# What a row counts for beside its text, so that many empty ones fill a slice, too.
ROW_BYTES = 8
# Folders of the tables stored in the present block of ``working_tables``.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """A block that doesn't leave its intermediate tables behind.

    Yields a function that deletes all tables stored in the block so far except the newest; call it when nothing but that
    one is read any more.
    """
    made: list[str] = []

    def clear() -> None:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for folder in made[:-1]:
            path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path(folder), True)
        del made[:-1]

    outer = _made.set(made)
    try:
        yield clear
    finally:
        _made.reset(outer)


def free_name(docs: DataFrame, name: str) -> str:
    """The name, or one like it that no column has."""
    while name.lower() in (column.lower() for column in docs.columns):
        name += "_"
    return name


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from the files: they aren't computed twice, and survive the loss of any executor.
    """
    path = work_dir(table.sparkSession, purpose)
    table.write.parquet(path)
    if (made := _made.get()) is not None:
        made.append(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def numbered(docs: DataFrame, key: str) -> DataFrame:
    """The documents with a key that is different in every row; they are stored, so that the keys stay the same."""
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "numbered")


def dealt(docs: DataFrame, slice_bytes: int, distinct: bool = False) -> tuple[DataFrame, int]:
    """Deal documents by a hash of doc_id into slices of about ``slice_bytes`` of text; returns the number of slices too.

    Documents without an id are dealt by their text. If the rows of one id, or equal texts without an id, would fill a slice
    between them, every row is dealt by a key of its own instead, so that they spread over all slices. ``distinct`` says that
    no id repeats, which saves looking for such rows.
    """
    owner, size = F.coalesce("doc_id", F.xxhash64("text")), F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    sizes = docs.select(owner.alias("owner"), size.alias("size"))
    if distinct:
        total, repeated = sizes.agg(F.sum("size")).first()[0], None
    else:
        sizes = sizes.groupBy("owner").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        total, repeated = sizes.agg(F.sum("size"), F.max(F.when(F.col("n") > 1, F.col("size")))).first()
    slices = math.ceil(((total or 0) + 1) / slice_bytes)
    spare = free_name(docs, "row_key")
    if (repeated or 0) > slice_bytes:
        docs, owner = numbered(docs, spare), F.xxhash64(spare)
    return docs.withColumn("slice", F.pmod(F.xxhash64(owner), F.lit(slices))).drop(spare), slices
