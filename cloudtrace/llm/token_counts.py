"""Exact token counts of every prefix of a text, and what follows from them: totals, budgets and cuts.

``T(i)``, the number of tokens of the first ``i`` characters, is built by dynamic programming on two levels.
At the end of each word it is the count at the end of the word before plus the word's own tokens, since no token
reaches over the white space between them. Inside a word, the last token of a prefix is the one that the merges
leave intact beside the last token of the shorter prefix, so ``T(i) = T(i - length of that token) + 1``. Whole
columns need only the first level; a cut looks into the one word where the budget ends.

Null texts count as empty: no bytes, no tokens. Repeated rows are counted each for itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtrace.llm.batches import Words, slices, words_of
from cloudtrace.llm.token_tables import Encoder, encoder, token_table, tokenizer_file

# White space beyond ASCII, in UTF-8. Where a word ends with it, the next word's white space continues the same run.
_WIDE_SPACE = [c.encode() for c in "\x85\xa0     　"] + [
    chr(c).encode() for c in range(0x2000, 0x200B)
]


def _piece_counts(coder: Encoder, text: str) -> list[int]:
    """Token counts of every prefix of one piece of the split pattern."""
    piece, ranks = text.encode(), coder.ranks
    counts, last = [0], [b""]
    for end in range(1, len(piece) + 1):
        for start in range(max(0, end - coder.longest), end):
            token = piece[start:end]
            if token in ranks and (
                not start or coder.merge(last[start] + token) == [ranks[last[start]], ranks[token]]
            ):
                counts.append(counts[start] + 1)
                last.append(token)
                break
    return [counts[i] for i in accumulate((len(c.encode()) for c in text), initial=0)]


def _ordinary_counts(coder: Encoder, text: str) -> list[int]:
    counts, before, settled = [0] * (len(text) + 1), {}, 0
    for piece in coder.pattern.finditer(text):
        start, inside = piece.start(), _piece_counts(coder, piece.group())
        before[start] = settled
        counts[start : piece.end() + 1] = [settled + n for n in inside]
        if piece.group() in ("'re", "'ve", "'ll"):
            counts[start + 2] = settled + 2  # not yet a contraction: the apostrophe and a letter
        settled += inside[-1]
    for run in re.finditer(r"\s+", text):  # a prefix that ends in white space has the run so far as one piece
        inside = _piece_counts(coder, run.group())
        counts[run.start() + 1 : run.end() + 1] = [before[run.start()] + n for n in inside[1:]]
    return counts


def prefix_counts(text: str, content: str) -> list[int]:
    """Token counts of ``text[:0]``, ``text[:1]`` and so on to the whole text, for a byte-level tokenizer file."""
    coder, counts, base = encoder(content), [], 0
    special = re.compile("|".join(map(re.escape, coder.special)) or "(?!)")
    while found := special.search(text):
        counts += [base + n for n in _ordinary_counts(coder, text[: found.end() - 1])]
        base = counts[found.start() - found.end()] + 1
        text = text[found.end() :]
    return counts + [base + n for n in _ordinary_counts(coder, text)]


def fitting(text: str, room: int, content: str) -> int:
    """Characters of the longest prefix with at most ``room`` tokens.

    Counts depend on the prefix only, and every one is a count within the last token's length before it, plus one. So once
    a stretch as long as the longest token has more than ``room`` throughout, no later prefix fits.
    """
    coder = encoder(content)
    reach = max([coder.longest, *map(len, coder.special)])
    size = room + reach
    while True:
        counts = prefix_counts(text[:size], content)
        if size >= len(text) or min(counts[-reach:]) > room:
            return max(i for i, n in enumerate(counts) if n <= room)
        size *= 2


def _spans(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Cut every row at its word ends, so that each span but the last of a row is white space and a word.

    Returns the spans' bounds in the buffer and the number of each row's first span.
    """
    final = np.zeros(len(words.end), bool)
    final[words.first[1:][words.counts > 0] - 1] = True
    joined = final.copy()
    for space in _WIDE_SPACE:
        at = words.end[:, None] - np.arange(len(space), 0, -1)
        joined |= (words.data[np.maximum(at, 0)] == np.frombuffer(space, np.uint8)).all(axis=1)
    filled = words.offsets[:-1][np.diff(words.offsets) > 0]
    bounds = np.sort(np.concatenate([filled, words.end[~joined], words.offsets[-1:]]))
    return bounds, np.searchsorted(bounds[:-1], words.offsets)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Size and token count of every text, and how much of it fits a budget.

    ``docs`` needs doc_id and text; ``tokenizer`` is the content of a byte-level ``tokenizers`` file. Returns
    doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens) and fit_chars, the characters of the longest
    prefix that has at most ``limit`` tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(shared.value)
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                bounds, first = _spans(words)
                counts = np.concatenate([[0], np.cumsum(table.lengths(words.data, bounds[:-1], bounds[1:]))])
                totals = counts[first[1:]] - counts[first[:-1]]
                fit = np.add.reduceat(np.append((words.data & 0xC0) != 0x80, False), words.offsets)[:-1].astype(np.int64)
                fit[np.diff(words.offsets) == 0] = 0
                for row in np.flatnonzero(totals > limit):
                    span = np.searchsorted(counts, counts[first[row]] + limit, "right") - 1
                    whole = words.data[words.offsets[row] : bounds[span]].tobytes().decode()
                    rest = words.data[bounds[span] : bounds[span + 1]].tobytes().decode()
                    room = limit - int(counts[span] - counts[first[row]])
                    fit[row] = len(whole) + fitting(rest, room, shared.value)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, (np.diff(words.offsets), totals, totals > limit, fit))],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars"],
                )

    columns = docs.select(F.col("doc_id").cast("long"), "text")
    return columns.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents for the byte-level 50k vocabulary, against a budget of 512 tokens."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"), 512)
