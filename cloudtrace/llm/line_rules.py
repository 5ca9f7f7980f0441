"""Quality rules: keep documents whose lines are mostly content.

A linear-chain conditional random field labels each line as content or boilerplate from what the line looks like
and from its neighbours' labels; Viterbi decoding finds the best labelling of the whole document. A document stays
if enough of its words are in content lines and if it passes two plain rules: at least 50 words, and at most half
of its words in repeated runs of three.

Null and empty texts have no words and are rejected. Repeated rows are judged each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtrace.llm.batches import SPACE, Words, gram_hashes, gram_starts, mix, slices, span_hashes, words_of
from cloudtrace.llm.samples import labelled_sample

CONTENT, BOILERPLATE = 0, 1
# The most labelled documents that the field is fitted on.
SAMPLE = 6000
LEAST_WORDS, LEAST_CONTENT = 50, 0.5


def _bytes(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOLS = _bytes(b"#*$%&|<>")
_MARKS = _bytes(b"#*$%&|<>!=_~^{}[]\\/@+")
_UPPER = _bytes(bytes(range(65, 91)))
_LOWER = _bytes(bytes(range(97, 123)))
_DIGITS = _bytes(b"0123456789")
_STOPS = _bytes(b".!?:;\"')")


def _totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it occurred before."""
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return counts[inverse] > 1, first[inverse] != np.arange(len(keys))


@dataclass
class Lines:
    """The lines with a word, in order: their row, number of words, whether an earlier line is equal, and features."""

    row: np.ndarray
    n_words: np.ndarray
    repeated: np.ndarray
    features: np.ndarray


def lines_of(words: Words) -> Lines:
    data, offsets = words.data, words.offsets
    starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(data == 10) + 1)
    bounds = np.append(starts[starts < len(data)], len(data))
    first_word = np.searchsorted(words.start, bounds)
    some = np.diff(first_word) > 0
    starts, ends = bounds[:-1][some], bounds[1:][some]
    n_words, last_word = np.diff(first_word)[some], first_word[1:][some] - 1
    row = np.searchsorted(offsets, starts, "right") - 1
    ends = ends - (data[ends - 1] == 10)

    def share(table: np.ndarray) -> np.ndarray:
        return _totals(table[data], bounds)[some] / (ends - starts)

    marks, upper = share(_MARKS), share(_UPPER)
    marked = np.add.reduceat(_MARKS[data], words.start, dtype=np.int64) > 0 if len(words.start) else np.zeros(0, bool)
    repeated = _repeats(mix(span_hashes(data, starts, ends) + row.astype(np.uint64)))[1]
    features = [
        np.ones(len(row)), marks > 0.02, marks > 0.08, marks > 0.2, _totals(marked, first_word)[some] > 0.3 * n_words,
        upper > 0.3, upper > share(_LOWER), share(_DIGITS) > 0.2, ends - starts > 12 * n_words, n_words < 3,
        n_words < 8, n_words > 40, repeated, _STOPS[data[words.end[last_word] - 1]],
    ]
    return Lines(row, n_words, repeated, np.stack(features, axis=1).astype(np.float32))


@dataclass
class LineField:
    """A chain over lines: the log-odds that a line is boilerplate, and the scores of label changes."""

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, lines: Lines) -> np.ndarray:
        """Viterbi: the best labels of all lines, for all rows side by side."""
        odds = lines.features @ self.weights
        begin = np.flatnonzero(np.append(True, lines.row[1:] != lines.row[:-1])) if len(odds) else np.zeros(0, int)
        length = np.diff(np.append(begin, len(odds)))
        order = np.argsort(-length, kind="stable")
        begin, length = begin[order], length[order]
        came_from, labels = np.zeros((len(odds), 2), np.int8), np.zeros(len(odds), np.int8)
        score = np.stack([np.zeros(len(begin)), odds[begin]], axis=1)
        for step in range(1, int(length.max(initial=0))):
            at = begin[: np.searchsorted(-length, -step)] + step
            paths = score[: len(at), :, None] + self.moves
            came_from[at] = paths.argmax(axis=1)
            score[: len(at)] = paths.max(axis=1) + np.stack([np.zeros(len(at)), odds[at]], axis=1)
        labels[begin + length - 1] = score.argmax(axis=1)
        for step in range(int(length.max(initial=0)) - 1, 0, -1):
            at = begin[: np.searchsorted(-length, -step)] + step
            labels[at - 1] = came_from[at, labels[at]]
        return labels


def _regression(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights)), slope)
    return weights


def fit_line_field(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineField:
    """Fit the field piece by piece on a bounded sample of documents labelled by quality (0 or 1).

    Only documents are labelled, so the lines of poor ones start as boilerplate; those that look like lines of good
    documents then count as content, and a second fit sees the corrected labels. Without labelled documents, every
    line is content.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                lines = lines_of(words_of(part.column("text")))
                columns = [part.column("doc_id").take(pa.array(lines.row)), part.column("label").take(pa.array(lines.row))]
                columns.append(pa.array(list(lines.features), pa.list_(pa.float32())))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "features"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = labelled_sample(docs, labels, "quality", sample).mapInArrow(run, "doc_id long, label int, features array<float>").toPandas()
    lines = lines.sort_values("doc_id", kind="stable")
    if lines["label"].nunique() < 2:
        return LineField(np.append(-1.0, np.zeros(13)), np.zeros((2, 2)))
    x, poor = np.stack(lines["features"]).astype(float), lines["label"].to_numpy() == 0
    junk = poor & (x @ _regression(x, poor) > 0)
    same = lines["doc_id"].to_numpy()[1:] == lines["doc_id"].to_numpy()[:-1]
    pairs = np.bincount(2 * junk[:-1][same] + junk[1:][same], minlength=4).reshape(2, 2) + 1.0
    moves = np.log(pairs * pairs.sum() / pairs.sum(axis=1, keepdims=True) / pairs.sum(axis=0))
    return LineField(_regression(x, junk), moves)


def judge_lines(docs: DataFrame, field: LineField) -> DataFrame:
    """Statistics and verdict of every document; ``docs`` needs doc_id and text.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, content_share and kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                lines, rows = lines_of(words), part.num_rows
                letters = ((words.data & 0xC0) != 0x80) & ~SPACE[words.data]
                grams = gram_starts(words, 3)
                keys = gram_hashes(span_hashes(words.data, words.start, words.end), 3)[grams]
                again = grams[_repeats(mix(keys + words.row[grams].astype(np.uint64)))[0]]
                covered = np.zeros(len(words.start), bool)
                for step in range(3):
                    covered[again + step] = True
                n_words, n_repeat = words.counts, _totals(covered, words.first)
                content = np.bincount(lines.row, lines.n_words * (field.decode(lines) == CONTENT), rows)
                failed = (n_words < LEAST_WORDS) | (100 * n_repeat > 50 * n_words)
                share = content / np.maximum(n_words, 1)
                columns = [
                    n_words, _totals(letters, words.offsets), _totals(_SYMBOLS[words.data], words.offsets),
                    np.bincount(lines.row, lines.repeated, rows).astype(np.int64), n_repeat, failed, share,
                    ~failed & (share >= LEAST_CONTENT),
                ]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)], names)

    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, content_share double, kept boolean"
    )
    names = [column.split()[0] for column in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def document_line_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality verdicts of all documents, by a line field fitted on the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return judge_lines(docs, fit_line_field(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
