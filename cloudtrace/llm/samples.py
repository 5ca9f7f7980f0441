"""Bounded samples of labelled documents, for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Up to ``rows`` labelled documents with all their columns, picked by a hash of doc_id, with their label (0 or 1).

    Documents without a label are left out, and a repeated one comes once.
    """
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    picked = labels.where("label IN (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    return docs.join(F.broadcast(picked.dropDuplicates(["doc_id"])), "doc_id").dropDuplicates(["doc_id"])
