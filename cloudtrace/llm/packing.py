"""Pack documents into training sequences whose sources keep target proportions.

Each source is a queue of documents, served by deficit round-robin: in every round, which fills one sequence, a
source is owed its share of the sequence's tokens, and is served in segments as long as what it is owed covers
them; the rest stays owed in the next round. Documents are dealt to slices by a hash of their id, so a large source
is spread over all slices. What earlier slices gave a source too little or too much is added up from their sizes
beforehand and opens its account in the next slice, so slices run independently of each other.

Null texts count as empty and null sources as one source of their own; a repeated row is packed again. Only the
last sequence of a slice can be short.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloudtrace.llm.batches import words_of
from cloudtrace.llm.tables import dealt
from cloudtrace.llm.token_tables import token_table, tokenizer_file

# Text of one slice, on average.
SLICE_BYTES = 4 << 20
_PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"
)
_NAMES = [column.split()[0] for column in _PIECES.split(", ")]


def serve(
    queues: dict[str, deque[int]], sizes: list[int], owed: dict[str, float], quantum: dict[str, float], segment: int
) -> Iterator[tuple[int, int, int]]:
    """Deficit round-robin: yields (document, start, length) in the order of the token stream."""
    taken = dict.fromkeys(queues, 0)
    while queues:
        for source in list(queues):
            queue = queues[source]
            owed[source] += quantum[source]
            while queue:
                left = sizes[queue[0]] - taken[source]
                part = min(left, segment)
                if part > owed[source] and len(queues) > 1:
                    break
                yield queue[0], taken[source], part
                owed[source] -= part
                taken[source] += part
                if part == left:
                    queue.popleft()
                    taken[source] = 0
            if not queue:
                del queues[source]


def _fill(parts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Lay the served parts end to end and cut them where a sequence is full; joins neighbours of one document."""
    doc, start, size = parts.T
    fresh = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + size[:-1]))
    begins = np.cumsum(size) - size
    cuts = np.union1d(begins[fresh], np.arange(0, size.sum(), length))
    of = np.searchsorted(begins, cuts, "right") - 1
    return doc[of], start[of] + cuts - begins[of], np.diff(np.append(cuts, size.sum())), cuts


def _openings(docs: DataFrame) -> DataFrame:
    """For each slice and source: the source's share of all text, and what earlier slices owe it, in bytes."""
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    sizes = docs.groupBy("slice", "source").agg(F.sum(size).cast("double").alias("size"))
    by_slice = sizes.groupBy("slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    by_slice = by_slice.withColumn("before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0.0)))
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    total = by_source.agg(F.sum("source_size").alias("total"))
    own = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("given", F.coalesce(F.sum("size").over(own), F.lit(0.0)))
        .join(by_slice, "slice")
        .join(by_source, "source")
        .join(F.broadcast(total))
        .withColumn("share", F.col("source_size") / F.col("total"))
        .withColumn("owed", F.col("share") * F.col("before") - F.col("given"))
        .select(*(F.col(c).alias(c) for c in ("slice", "source", "share", "owed")))  # apart from the same columns of docs
    )


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048, segment: int = 512) -> DataFrame:
    """Sequences of ``length`` tokens that hold every token of every document once.

    ``docs`` needs doc_id, text and source; ``tokenizer`` is the content of a word-level ``tokenizers`` file, and
    ``end_id`` closes every document. The target share of a source is its share of all text. Returns a row for
    each piece of a document in a sequence: doc_id, start (tokens of the document before the piece), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens, sequence_id, offset and source.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col("source"), F.lit("")).alias("source"))
    rows, _ = dealt(docs, SLICE_BYTES)
    shared = spark.sparkContext.broadcast(tokenizer)

    def run(key: tuple, rows: pa.Table, opening: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        words = words_of(rows.column("text").cast(pa.large_string()).combine_chunks())
        lengths, ids = token_table(shared.value).ids(words.data, words.start, words.end)
        ends = np.concatenate([[0], np.cumsum(lengths)])[words.first[1:]]
        ids = np.insert(ids, ends, end_id).astype("<u4")
        first = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
        sizes, sources = np.diff(first), rows.column("source").to_pylist()
        queues: dict[str, deque[int]] = {}
        for row, source in enumerate(sources):
            queues.setdefault(source, deque()).append(row)
        rate = len(ids) / (words.offsets[-1] + len(sizes))
        accounts = opening.sort_by("source").to_pydict()
        owed = {s: x * rate for s, x in zip(accounts["source"], accounts["owed"])}
        quantum = {s: x * length for s, x in zip(accounts["source"], accounts["share"])}
        served = serve({s: queues[s] for s in sorted(queues)}, sizes.tolist(), owed, quantum, segment)
        doc, start, size, at = _fill(np.array(list(served), np.int64), length)
        begins = (first[doc] + start).tolist()
        sums = [zlib.crc32(ids[b : b + n]) for b, n in zip(begins, size.tolist())]
        sequence = (int(key[0].as_py()) << 32) + at // length
        columns = [rows.column("doc_id").combine_chunks().take(pa.array(doc)), start, size, np.array(sums, np.int64)]
        columns += [sizes[doc], sequence, at % length, [sources[d] for d in doc.tolist()]]
        return pa.Table.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], _NAMES)

    return rows.groupBy("slice").cogroup(_openings(rows).groupBy("slice")).applyInArrow(run, _PIECES)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens of the word-level 49k vocabulary."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
