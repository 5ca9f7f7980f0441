"""Compress vectors into short codes: one byte for each part of a vector, which names the nearest entry of a codebook.

Each part position has a codebook of its own. Codebooks start as the parts of the first vectors by id, and every round
of training assigns all parts to their nearest entries and moves each entry to the mean of its parts. Components are
whole numbers, so results are the same on any cluster.

The nearest entry is found by an equal-average search. Entries are sorted by the sum of their components, and the search
moves outward from the part's own sum. A squared distance is at least the squared gap of the sums divided by the length of
the part, so a direction ends where that bound exceeds the best distance.

Left out are vectors that are null, hold nulls or components that aren't finite or are too large to square (over
``LARGEST`` after scaling), can't be cut into equal parts, or differ in length from the first vector kept. Repeated rows
count each. With fewer vectors than entries, codebooks have an entry for each vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtrace.llm.tables import stored
from cloudtrace.operators.lookup import join_summary

LARGEST = 1 << 24
# Vectors that are assigned at once.
AT_ONCE = 4096


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry and its squared distance, for each part; the lower index wins a tie."""
    length = parts.shape[1]
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums, own = entries.sum(axis=1)[order], parts.sum(axis=1)
    best, found = np.full(len(parts), np.iinfo(np.int64).max // length), np.full(len(parts), len(entries))
    after = np.searchsorted(sums, own)
    everyone = np.arange(len(parts))
    below, above = (everyone, after - 1), (everyone, after)
    while len(below[0]) or len(above[0]):
        moved = []
        for (rows, at), step in ((below, -1), (above, 1)):
            inside = (at >= 0) & (at < len(sums))
            rows, at = rows[inside], at[inside]
            inside = (sums[at] - own[rows]) ** 2 <= best[rows] * length
            rows, at = rows[inside], at[inside]
            entry = order[at]
            distance = ((parts[rows] - entries[entry]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | (distance == best[rows]) & (entry < found[rows])
            best[rows[better]], found[rows[better]] = distance[better], entry[better]
            moved.append((rows, at + step))
        below, above = moved
    return found, best


def _components(column: pa.Array, scale: int) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).astype(np.int64).reshape(len(column), -1)


def _assigned(batch: pa.RecordBatch, books: np.ndarray, scale: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts, codes and squared distances of a batch, some rows at a time: arrays of (row, part, ...)."""
    for first in range(0, batch.num_rows, AT_ONCE):
        rows = slice(first, first + AT_ONCE)
        vectors = _components(batch.column("embedding")[rows], scale)
        parts = vectors.reshape(len(vectors), len(books), -1)
        pairs = [nearest(parts[:, i], book) for i, book in enumerate(books)]
        yield rows, parts, np.stack([p[0] for p in pairs], axis=1), np.stack([p[1] for p in pairs], axis=1)


def usable_vectors(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """vec_id, embedding and label of the vectors that can be coded; all have one length."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale <= LARGEST))
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    vectors = vectors.where(F.size("embedding") > 0).where(sound).where(F.size("embedding") % parts == 0)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").select(F.size("embedding")).first()
    return vectors.where(F.size("embedding") == (first[0] if first else 0))


def train_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int, scale: int) -> np.ndarray:
    """Codebooks of usable vectors, as an array of (part, entry, component)."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    start = np.floor(np.array([row[0] for row in first], np.float64) * scale).astype(np.int64)
    books = start.reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    shape = books.shape

    for _ in range(rounds):

        def totals(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
            for batch in batches:
                for _, cut, codes, _ in _assigned(batch, books, scale):
                    for i in range(parts):
                        np.add.at(sums[i], codes[:, i], cut[:, i])
                        np.add.at(counts[i], codes[:, i], 1)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, sums.ravel()[used], counts.ravel()[used])], ["at", "sum", "n"])

        found = vectors.select("embedding").mapInArrow(totals, "at long, sum long, n long")
        # One row for each component of the codebooks, however many vectors there are.
        for at, total, n in found.groupBy("at").agg(F.sum("sum"), F.sum("n")).collect():
            books[np.unravel_index(at, shape)] = total // n
    return books


def encode(vectors: DataFrame, books: np.ndarray, scale: int) -> DataFrame:
    """vec_id, label, code (two hexadecimal digits for each part) and error (squared distance) of usable vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, codes, distances in _assigned(batch, books, scale):
                text = pa.array([code.tobytes().hex() for code in codes.astype(np.uint8)], pa.string())
                columns = [batch.column("vec_id")[rows], batch.column("label")[rows], text, pa.array(distances.sum(axis=1))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id long, label {label}, code string, error long")


def compress(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks that turn them back into vectors.

    ``vectors`` needs vec_id, embedding and label; a component x counts as ``floor(scale * x)``, and ``entries`` is at
    most 256. The codes are stored.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries: a code has one byte for each part")
    usable = usable_vectors(vectors, parts, scale)
    books = train_codebooks(usable, parts, entries, rounds, scale)
    return stored(encode(usable, books, scale), "vector-codes"), books


def restore(codes: list[str], books: np.ndarray, scale: int = 256) -> np.ndarray:
    """Approximate vectors of some codes."""
    picked = np.array([list(bytes.fromhex(code)) for code in codes], int).reshape(-1, len(books))
    return books[np.arange(len(books)), picked].reshape(len(codes), -1) / scale


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, with their errors, those of their labels and a digest of the codebooks."""
    codes, books = compress(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    group = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))  # a null label is a label, too
    codes = codes.withColumn("group", group)
    errors = codes.groupBy("group").agg(F.sum("error").alias("label_error"))
    rows = join_summary(codes, errors, "group", ["vec_id"])
    return rows.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
