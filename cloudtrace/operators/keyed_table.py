"""A keyed state table in a folder, into which batches of changes are merged.

The table is divided into buckets by a hash of its key. A merge rewrites the buckets that its changes touch, in a new
folder, and then adds one row for each of them to ``commits``, which says where a bucket's newest rows are. A merge that
fails before that leaves the table as it was, and merging the same changes again changes no row. Nothing is deleted:
old folders can be removed once no reader needs them.

One merge at a time may run on a table. A table keeps the number of buckets it was made with. By default that suits the first
merge; where later ones bring far more keys, choose it so that one bucket suits one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cloudtrace.operators.dedup import last_by
from cloudtrace.operators.history import materialize
from cloudtrace.operators.state import CHANGED_AT, LAST_AUDIT_ID, changes_to_state_rows

_BUCKET = "_bucket"
# Rows of a bucket when a table is made, about.
BUCKET_ROWS = 250_000
_COMMITS = "version long, bucket int, buckets int, folder string"


def _newest_buckets(spark: SparkSession, path: str) -> list[Row]:
    """The last commit of each bucket: at most one row per bucket."""
    try:
        commits = spark.read.schema(_COMMITS).parquet(f"{path}/commits")
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return last_by(commits, ["bucket"], ["version"], ["version", "buckets", "folder"]).collect()


def _rows_of(spark: SparkSession, path: str, commits: Sequence[Row]) -> DataFrame | None:
    folders = [f"{path}/rows/{c.folder}/{_BUCKET}={c.bucket}" for c in commits]
    return spark.read.parquet(*folders) if folders else None


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of the table, tombstones included; ``None`` if nothing has been merged yet."""
    return _rows_of(spark, path, _newest_buckets(spark, path))


def merge_into_table(path: str, changes: DataFrame, key: str, image: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Merge decoded changes into the table at ``path`` and return all of its rows, tombstones included."""
    spark = changes.sparkSession
    commits = _newest_buckets(spark, path)
    incoming = materialize(changes_to_state_rows(changes, key, image))
    buckets = commits[0].buckets if commits else buckets or 1 + incoming.count() // BUCKET_ROWS
    columns = incoming.columns
    bucket = F.pmod(F.hash(key), F.lit(buckets)).alias(_BUCKET)
    touched = {row[0] for row in incoming.select(bucket).distinct().collect()}
    if touched:
        stored = _rows_of(spark, path, [c for c in commits if c.bucket in touched])
        both = incoming if stored is None else incoming.unionByName(stored)
        # Dealt by bucket, the rows need no further shuffle for the keys, and one task writes each bucket.
        dealt = both.select(bucket, *columns).repartition(_BUCKET)
        merged = last_by(dealt, [_BUCKET, key], [CHANGED_AT, LAST_AUDIT_ID], [c for c in columns if c != key])
        folder, version = uuid.uuid4().hex, max((c.version for c in commits), default=0) + 1
        merged.write.partitionBy(_BUCKET).parquet(f"{path}/rows/{folder}")
        added = spark.createDataFrame([(version, b, buckets, folder) for b in touched], _COMMITS)
        added.coalesce(1).write.mode("append").parquet(f"{path}/commits")
    rows = read_keyed_table(spark, path)
    return incoming if rows is None else rows.select(*columns)
