"""Remove passages that earlier documents already hold, with suffix trees split by prefix.

A passage repeats if some ``window`` consecutive words of a document also start in a document with a smaller id. In
the suffix tree of the whole corpus, these are the nodes at depth ``window`` under which several documents lie. The
tree is never built whole: suffixes are split into groups by their prefixes, and each group is a subtree that fits in
memory.

1. Short prefixes are counted first, since one that lies in a single document heads no repeat. Only sampled ones
   count: every window has one sampled prefix, that with the least hash, and equal windows have equal samples.
2. The suffixes under the remaining prefixes are cut at depth ``window`` and go to the group of their prefix. A prefix
   that most of the corpus shares is lengthened to the whole window, which splits its group.
3. Each group sorts its suffixes; equal neighbours are a node, and its smallest document keeps the passage.

Documents are dealt into slices by a hash of their id. A slice reports a prefix or suffix once, with its smallest
document, however often it occurs, so a passage that a third of all documents share is a row for each slice and no more.
Words are compared by 64-bit hashes.

Null texts have no words. Rows that repeat a doc_id are documents of equal rank: they don't remove each other. Rows
without a doc_id come after all others, as documents of equal rank.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cloudtrace.llm.batches import Words, gram_hashes, gram_starts, span_hashes, words_of
from cloudtrace.llm.tables import dealt

# Text of one slice, on average; words in a short prefix; share of the slices that makes a prefix a frequent one.
SLICE_BYTES, PREFIX, FREQUENT = 4 << 20, 4, 0.5
# Rank of documents without an id: the last.
NO_ID = np.iinfo(np.int64).max
_PACKED = "part long, slice long, keys binary, values binary"
_NAMES = ["part", "slice", "keys", "values"]


class Suffixes:
    """The suffixes of a slice's documents with at least ``window`` words: hashes of their beginnings."""

    def __init__(self, docs: pa.Table, window: int):
        self.words: Words = words_of(docs.column("text").cast(pa.large_string()).combine_chunks())
        self.doc_id = pc.fill_null(docs.column("doc_id"), NO_ID).to_numpy()
        hashes = span_hashes(self.words.data, self.words.start, self.words.end)
        self.start = gram_starts(self.words, window)
        self.doc = self.doc_id[self.words.row[self.start]]
        self.path = gram_hashes(hashes, window)[self.start]
        short = min(PREFIX, window)
        prefixes = gram_hashes(hashes, short)
        self.sample = prefixes[self.start]
        for step in range(1, window - short + 1):
            np.minimum(self.sample, prefixes[self.start + step], out=self.sample)


def _least(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, with the least and the greatest value of each."""
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    if not len(keys):
        return keys, values, values
    return keys[first], np.minimum.reduceat(values, first), np.maximum.reduceat(values, first)


def _pack(part: np.ndarray, piece: np.ndarray, keys: np.ndarray, values: np.ndarray) -> pa.Table:
    """A row for each part and slice, with its keys and values as packed 64-bit numbers."""
    order = np.lexsort((piece, part))
    part, piece, keys, values = part[order], piece[order], keys[order], values[order]
    new = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (piece[1:] != piece[:-1]))) if len(part) else []
    bounds = list(zip(new, [*new[1:], len(part)]))
    packed = [pa.array([x[a:b].tobytes() for a, b in bounds], pa.binary()) for x in (keys, values)]
    return pa.Table.from_arrays([pa.array(part[new].astype(np.int64)), pa.array(piece[new].astype(np.int64)), *packed], _NAMES)


def _unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slice, key and value of everything in packed rows."""
    keys, values = (b"".join(rows.column(c).to_pylist()) for c in ("keys", "values"))
    sizes = [len(k) // 8 for k in rows.column("keys").to_pylist()]
    return np.repeat(rows.column("slice").to_numpy(), sizes), np.frombuffer(keys, np.uint64), np.frombuffer(values, np.int64)


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it is among the sorted ``wanted``, and where."""
    at = np.minimum(np.searchsorted(wanted, keys), max(0, len(wanted) - 1))
    return (wanted[at] == keys if len(wanted) else np.zeros(len(keys), bool)), at


def remove_repeats(docs: DataFrame, window: int = 13, carried: Sequence[str] = ()) -> DataFrame:
    """Documents without the words of repeated passages; ``docs`` needs doc_id and text.

    Returns doc_id, text (what is left, with its own white space), n_words, n_removed and, if any columns are to be
    ``carried`` along, a struct of them under that name.
    """
    others = [F.struct(*carried).alias("carried")] if carried else []
    docs, parts = dealt(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *others), SLICE_BYTES)
    count = np.uint64(parts)

    def prefixes(key: tuple, rows: pa.Table) -> pa.Table:
        own = Suffixes(rows, window)
        keys, least, most = _least(own.sample, own.doc)
        return _pack(keys % count, np.full(len(keys), key[0].as_py()), keys, (least != most).astype(np.int64))

    def repeated_prefixes(rows: pa.Table) -> pa.Table:
        piece, keys, several = _unpack(rows)
        distinct, inverse, slices = np.unique(keys, return_inverse=True, return_counts=True)
        repeated = (slices > 1) | (np.bincount(inverse, several, len(distinct)) > 0)
        frequent = (slices > max(1, FREQUENT * parts)).astype(np.int64)
        keep = repeated[inverse]
        return _pack(piece[keep], piece[keep], keys[keep], frequent[inverse][keep])

    def suffixes(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        own, (_, wanted, frequent) = Suffixes(rows, window), _unpack(answers)
        order = np.argsort(wanted)
        some, at = _found(own.sample, wanted[order])
        group = np.where(frequent[order][at[some]] > 0, own.path[some], own.sample[some]) % count
        paths, least, _ = _least(own.path[some], own.doc[some])
        first = np.unique(own.path[some], return_index=True)[1]
        return _pack(group[first], np.full(len(paths), key[0].as_py()), paths, least)

    def subtree(rows: pa.Table) -> pa.Table:
        piece, paths, least = _unpack(rows)
        nodes, owner, _ = _least(paths, least)
        owner = owner[np.searchsorted(nodes, paths)]
        other = owner < least
        return _pack(piece[other], piece[other], paths[other], owner[other])

    def cut(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        own, (_, nodes, owner) = Suffixes(rows, window), _unpack(answers)
        paths, least, _ = _least(own.path, own.doc)
        known, at = _found(nodes, paths)
        least[at[known]] = np.minimum(least[at[known]], owner[known])
        repeated = own.start[own.doc > least[np.searchsorted(paths, own.path)]]
        gone = np.zeros(len(own.words.start) + 1, np.int64)
        np.add.at(gone, repeated, 1)
        np.add.at(gone, repeated + window, -1)
        gone = np.cumsum(gone)[:-1] > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[own.words.first])
        texts = [t if not n else "\n".join(_kept(own.words, gone, row)) for row, (t, n) in enumerate(
            zip(rows.column("text").to_pylist(), removed.tolist()))]
        columns = [rows.column("doc_id"), pa.array(texts, pa.string()), pa.array(own.words.counts), pa.array(removed)]
        return pa.Table.from_arrays(columns + [rows.column(name) for name in names[4:]], names)

    schema = StructType.fromDDL("doc_id long, text string, n_words long, n_removed long")
    schema = StructType(schema.fields + [field for field in docs.schema if field.name == "carried"])
    names = schema.names
    by_slice = docs.groupBy("slice")
    answers = by_slice.applyInArrow(prefixes, _PACKED).groupBy("part").applyInArrow(repeated_prefixes, _PACKED)
    found = by_slice.cogroup(answers.groupBy("part")).applyInArrow(suffixes, _PACKED)
    owners = found.groupBy("part").applyInArrow(subtree, _PACKED)
    return by_slice.cogroup(owners.groupBy("part")).applyInArrow(cut, schema)


def _kept(words: Words, gone: np.ndarray, row: int) -> Iterator[str]:
    """The stretches of a row's text between removed words."""
    a, b = words.first[row], words.first[row + 1]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone[a:b], [True]]))) + a
    for first, after in edges.reshape(-1, 2):
        yield words.data[words.start[first] : words.end[after - 1]].tobytes().decode()


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words from earlier ones, as counts and a digest."""
    left = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), window=13)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
