"""Drop lines that many documents share, with a growing index of line counts.

The index is a set of runs: tables of line hashes with the number of documents that hold the line, divided into buckets
and sorted by hash. Each batch of documents is merged against the runs first. Lines that a run already counts often
enough are settled and fall out (an anti-join); the rest becomes a run of its own at the lowest level. Once a level is
full, its runs are compacted into one of the next level. So a batch is written a few times in all, however many follow.

A line's key is the line without white space at both ends, with A to Z in lower case; keys are compared by 64-bit
hashes. Every row is a document of its own, also if it repeats. Null and empty texts are one empty line.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtrace.llm.batches import SPACE, slices, span_hashes, text_buffer
from cloudtrace.llm.tables import dealt, numbered, stored
from cloudtrace.session import work_dir

# Text of one slice, on average.
SLICE_BYTES = 2 << 20
_KEYS = "slice long, line long, docs long"


class LineRuns:
    """Levelled runs of line counts; lines in ``least`` or more documents are common.

    ``runs`` are pairs of a level and a table name. To go on with an index in another session, keep them, in a catalog
    that lasts. Compaction drops the tables it replaces from the catalog only; their files stay. Runs have as many buckets
    as the session has shuffle partitions, so a batch that is grouped by line meets them without another shuffle.
    """

    def __init__(self, spark: SparkSession, least: int, full: int = 4, runs: list[tuple[int, str]] = ()):
        self.spark, self.least, self.full, self.runs = spark, least, full, list(runs)

    def _write(self, level: int, counts: DataFrame) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        table = counts.write.bucketBy(int(self.spark.conf.get("spark.sql.shuffle.partitions")), "line").sortBy("line")
        table.option("path", work_dir(self.spark, name)).saveAsTable(name)
        self.runs.append((level, name))

    def _total(self, names: list[str]) -> DataFrame:
        return reduce(_merged, [self.spark.table(name) for name in names])

    def add(self, counts: DataFrame) -> None:
        """Add a batch: rows of line (a hash) and docs, with each line once."""
        for _, name in self.runs:
            settled = self.spark.table(name).where(F.col("docs") >= self.least).select("line")
            counts = counts.join(settled.hint("merge"), "line", "left_anti")
        self._write(0, counts)
        level = 0
        while len(old := [run for run in self.runs if run[0] == level]) >= self.full:
            self._write(level + 1, self._total([name for _, name in old]))
            self.runs = [run for run in self.runs if run not in old]
            for _, name in old:
                self.spark.sql(f"DROP TABLE {name}")
            level += 1

    def common(self) -> DataFrame:
        """Hashes of the common lines."""
        return self._total([name for _, name in self.runs]).where(F.col("docs") >= self.least).select("line")


def _merged(one: DataFrame, other: DataFrame) -> DataFrame:
    """Two runs as one, bucket by bucket."""
    both = one.join(other.withColumnRenamed("docs", "more").hint("merge"), "line", "full")
    return both.select("line", (F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("docs"))


class Lines:
    """The lines of some texts: bounds in ``data``, the row of each, and the hash of its key (0 where it has none)."""

    def __init__(self, column: pa.Array, shortest: int):
        self.data, offsets = text_buffer(column)
        breaks = np.flatnonzero(self.data == 10)
        self.start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
        self.end = np.sort(np.concatenate([breaks, offsets[1:]]))
        counts = np.diff(np.searchsorted(breaks, offsets)) + 1
        self.row = np.repeat(np.arange(len(counts)), counts)
        self.first = np.concatenate([[0], np.cumsum(counts)])
        solid = np.flatnonzero(~SPACE[self.data])
        first, after = np.searchsorted(solid, self.start), np.searchsorted(solid, self.end)
        self.hash = np.zeros(len(self.start), np.int64)
        full = np.flatnonzero(after > first)
        begin, end = solid[first[full]], solid[after[full] - 1] + 1
        long = np.ones(len(full), bool)
        if shortest > 1:
            letters = np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])
            long = letters[end] - letters[begin] >= shortest
        lower = np.where((self.data >= 65) & (self.data <= 90), self.data + 32, self.data).astype(np.uint8)
        self.hash[full[long]] = span_hashes(lower, begin[long], end[long]).view(np.int64)


def drop_common_lines(docs: DataFrame, least: int = 10, shortest: int = 1, batches: int = 5) -> DataFrame:
    """Documents without the lines that ``least`` or more documents hold; ``docs`` needs doc_id and text.

    Keys with fewer than ``shortest`` code points stay. The documents come in ``batches`` to the index. Returns doc_id, text
    (other lines, joined by line breaks), n_lines (before) and n_dropped.
    """
    rows = numbered(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "row")
    rows, _ = dealt(rows.withColumnsRenamed({"doc_id": "id", "row": "doc_id"}), SLICE_BYTES, distinct=True)

    def count(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            for part in slices(chunk):
                lines = Lines(part.column("text"), shortest)
                own = np.unique(np.stack([lines.row, lines.hash], axis=1)[lines.hash != 0], axis=0)
                piece = part.column("slice").to_numpy()[own[:, 0]]
                own, docs = np.unique(np.stack([piece, own[:, 1]], axis=1), axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own[:, 0], own[:, 1], docs)], ["slice", "line", "docs"])

    def cut(key: tuple, texts: pa.Table, common: pa.Table) -> pa.Table:
        column = texts.column("text").cast(pa.large_string()).combine_chunks()
        lines = Lines(column, shortest)
        gone = np.isin(lines.hash, common.column("line").to_numpy())
        dropped = np.bincount(lines.row[gone], minlength=len(column))
        left = []
        for row, n in enumerate(dropped.tolist()):
            a, b = lines.first[row], lines.first[row + 1]
            kept = np.flatnonzero(~gone[a:b]) + a
            spans = zip(lines.start[kept].tolist(), lines.end[kept].tolist())
            whole = lines.data[lines.start[a] : lines.end[b - 1]]
            left.append((b"\n".join(lines.data[s:e].tobytes() for s, e in spans) if n else whole.tobytes()).decode())
        columns = [texts.column("id"), pa.array(left, pa.string()), pa.array(np.diff(lines.first)), pa.array(dropped)]
        return pa.Table.from_arrays(columns, ["doc_id", "text", "n_lines", "n_dropped"])

    # A line is a row for each slice that holds it, so one that a third of all documents share stays small.
    found = rows.select("slice", "text").mapInArrow(count, _KEYS).groupBy("slice", "line").agg(F.sum("docs").alias("docs"))
    found, index = stored(found, "line-counts"), LineRuns(docs.sparkSession, least)
    for batch in range(batches):
        index.add(found.where(F.col("slice") % batches == batch).groupBy("line").agg(F.sum("docs").alias("docs")))
    common = found.join(index.common(), "line").select("slice", "line")
    schema = "doc_id long, text string, n_lines long, n_dropped long"
    return rows.groupBy("slice").cogroup(common.groupBy("slice")).applyInArrow(cut, schema)


def documents_without_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the lines of ten or more documents, as counts and a digest."""
    left = drop_common_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"), least=10, shortest=1)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
