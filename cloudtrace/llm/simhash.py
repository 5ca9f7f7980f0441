"""Near-duplicate documents by SimHash fingerprints, found by meeting in the middle.

Two fingerprints within ``distance`` bits have a value within half that distance of both. Every distinct
fingerprint therefore stands for all its variants within half the distance; fingerprints with a common variant
are linked, and all links come out this way. The variants meet by their leading bits: a fingerprint is sent once to
each group of leading bits that it has variants in, and its variants there are made and compared inside the group.
Equal fingerprints are one fingerprint, and a group passes on a spanning forest of its links, so copies never
multiply.

Texts without words (null, empty or white space) have fingerprint zero. Repeated rows keep their own row each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtrace.llm.batches import SPACE, Words, slices, words_of
from cloudtrace.llm.components import SPREAD, connected_components
from cloudtrace.llm.tables import stored
from cloudtrace.operators.lookup import join_summary

# Distinct fingerprints that one group of leading bits holds, about.
GROUP_SIZE = 4096
# Variants that are compared at once; a group with more is split by its next bits.
VARIANTS_AT_ONCE = 4_000_000
# Shingles that are hashed at once, about 100 kB of text.
SHINGLES_AT_ONCE = 1 << 14


def _lower(words: Words, first: int, after: int) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Some neighbouring words in lower case (A to Z only) with one space between them: the text and bounds of the words."""
    begin = words.start[first]
    data = words.data[begin : words.end[after - 1]]
    start, end = words.start[first:after] - begin, words.end[first:after] - begin
    keep = ~SPACE[data]
    keep[end[:-1]] = True  # the byte after a word is its one space, or the next row's first
    place = np.append(0, np.cumsum(keep))
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    data = np.where(SPACE[data], 32, data).astype(np.uint8)[keep]
    return data.tobytes(), place[start], place[end - 1] + 1


def fingerprints(column: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of every row: a bit is set if it is set in over half of the shingles' hashes."""
    words = words_of(column)
    size = np.minimum(words.counts, shingle)
    grams = np.where(words.counts > 0, words.counts - size + 1, 0)
    after = np.cumsum(grams)
    digest, ones = xxhash.xxh64_intdigest, np.zeros((len(grams), 64), np.int64)
    for begin in range(0, grams.sum(), SHINGLES_AT_ONCE):  # also within a long row
        gram = np.arange(begin, min(begin + SHINGLES_AT_ONCE, after[-1]))
        row = np.searchsorted(after, gram, "right")
        head = words.first[row] + gram - (after - grams)[row]
        tail = head + size[row] - 1
        text, start, end = _lower(words, head[0], tail[-1] + 1)
        spans = zip(start[head - head[0]].tolist(), end[tail - head[0]].tolist())
        hashes = np.array([digest(text[a:b], 42) for a, b in spans], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        new = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        ones[row[new]] += np.add.reduceat(bits, new, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > grams[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


@lru_cache(maxsize=64)
def flips(bits: int, most: int) -> np.ndarray:
    """All masks over the lowest ``bits`` bits with at most ``most`` ones."""
    return np.array([sum(1 << b for b in c) for k in range(most + 1) for c in combinations(range(bits), k)], np.uint64)


def _meetings(value: np.ndarray, who: np.ndarray, left: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Pairs of fingerprints with a common variant, when each may still flip ``left`` of the lowest ``bits`` bits."""
    choices = [len(flips(bits, k)) for k in range(int(left.max(initial=0)) + 1)]
    if np.take(choices, left).sum() > VARIANTS_AT_ONCE and bits:
        top = np.uint64(1 << (bits - 1))
        side = (value & top) != 0
        for wanted in (False, True):
            same, moved = side == wanted, (side != wanted) & (left > 0)
            yield from _meetings(
                np.concatenate([value[same], value[moved] ^ top]),
                np.concatenate([who[same], who[moved]]),
                np.concatenate([left[same], left[moved] - 1]),
                bits - 1,
            )
        return
    variants, owners = [], []
    for k in range(len(choices)):
        variants.append((value[left == k][:, None] ^ flips(bits, k)).ravel())
        owners.append(np.repeat(who[left == k], choices[k]))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variants)
    same = np.flatnonzero(variants[order[1:]] == variants[order[:-1]])
    pairs = np.stack([owners[order[same]], owners[order[same + 1]]])
    yield np.unique(pairs.min(axis=0) << 32 | pairs.max(axis=0))


def _forest(pairs: np.ndarray, size: int) -> np.ndarray:
    """The smallest member that each of ``size`` members reaches over the pairs."""
    a, b = pairs >> 32, pairs & 0xFFFFFFFF
    root = np.arange(size)
    while (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        while (root != root[root]).any():
            root = root[root]
    return root


def link_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """Components of distinct 64-bit fingerprints (column fingerprint) that link at ``distance`` or fewer bits."""
    half = distance // 2
    prefix = min(24, max(1, math.ceil(math.log2(max(1, distinct.count() / GROUP_SIZE)))))
    low = 64 - prefix
    masks = [int(m) for m in flips(prefix, half)]
    moves = F.explode(F.array(*(F.lit(m - (1 << prefix) if m >> (prefix - 1) else m).cast("long") for m in masks)))
    sent = distinct.select("fingerprint", moves.alias("move")).select(
        "fingerprint",
        F.bit_count(F.shiftleft("move", low)).alias("flipped"),
        F.shiftrightunsigned(F.col("fingerprint").bitwiseXOR(F.shiftleft("move", low)), low).alias("prefix"),
    )

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("fingerprint")
        own = group["fingerprint"].to_numpy()
        value = own.view(np.uint64) & np.uint64((1 << low) - 1)
        left = half - group["flipped"].to_numpy(np.int64)
        pairs = np.unique(np.concatenate(list(_meetings(value, np.arange(len(own)), left, low))))
        root = _forest(pairs, len(own))
        linked = np.flatnonzero(root != np.arange(len(own)))
        return pd.DataFrame({"a": own[linked], "b": own[root[linked]]})

    return connected_components(sent.groupBy("prefix").applyInPandas(run, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    ``docs`` needs doc_id and text; ``distance`` is even. Returns doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id that can be reached over links of at most ``distance`` different bits.
    """
    if distance % 2:
        raise ValueError("distance must be even: variants reach half of it from either side")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                own = pa.array(fingerprints(part.column("text"), shingle).view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), own], ["doc_id", "fingerprint"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    marked = stored(docs.mapInArrow(run, "doc_id long, fingerprint long"), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = link_fingerprints(distinct.select("fingerprint"), distance).withColumnRenamed("node", "fingerprint")
    members = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = members.groupBy("component").agg(F.min("first").alias("component_id"))
    members = join_summary(members, least, "component", ["fingerprint"], parts=SPREAD).select("fingerprint", "component_id")
    return join_summary(marked, members, "fingerprint", ["doc_id"], parts=SPREAD).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: shingles of four words, links at four or fewer bits."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=4, distance=4)
