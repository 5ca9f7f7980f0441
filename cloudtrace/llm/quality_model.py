"""Quality classifier: a factorisation machine over hashed words, text structure and metadata.

Every pair of features interacts through the product of their short factor vectors; the sum over all pairs is half
of the squared sum minus the sum of squares, so a text is scored in time linear in its distinct words. The model
is fitted on a bounded sample of labelled documents and then scores every whole text.

Null and empty texts are scored too, by their structure alone. Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtrace.llm.batches import SPACE, Words, slices, span_hashes, words_of
from cloudtrace.llm.samples import labelled_sample

WORD_BUCKETS, FACTORS = 1 << 15, 8
# Steps into which each structure statistic is cut, and the most labelled documents that are learned from.
STEPS, SAMPLE = 16, 8000
_CLASSES = {
    "symbols": b"#*$%&|<>=_~^{}[]\\/@+", "exclamations": b"!?", "capitals": bytes(range(65, 91)),
    "digits": b"0123456789", "stops": b".,;:", "line ends": b"\n",
}


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _structure(words: Words, distinct: np.ndarray, declared: np.ndarray) -> np.ndarray:
    """One feature number per row and statistic: shares of character classes, word and text sizes, declared length."""
    size, counts = np.maximum(np.diff(words.offsets), 1), np.maximum(words.counts, 1)
    columns = []
    for characters in _CLASSES.values():
        table = np.zeros(256, bool)
        table[list(characters)] = True
        columns.append(np.sqrt(_row_sums(table[words.data], words.offsets) / size) * 2)
    columns += [_row_sums(~SPACE[words.data], words.offsets) / counts / 16, distinct / counts]
    columns += [np.log2(counts) / 16, np.log2(1 + np.maximum(declared, 0)) / 20]
    steps = np.clip((np.stack(columns, axis=1) * STEPS).astype(np.int64), 0, STEPS - 1)
    return WORD_BUCKETS + np.arange(len(columns)) * STEPS + steps


def features_of(column: pa.Array, declared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature number and value of every feature that a row has, ordered by row."""
    words, rows = words_of(column), len(column)
    buckets = span_hashes(words.data, words.start, words.end) % np.uint64(WORD_BUCKETS)
    pairs = np.unique(words.row * WORD_BUCKETS + buckets.astype(np.int64))
    row, feature = pairs // WORD_BUCKETS, pairs % WORD_BUCKETS
    distinct = np.bincount(row, minlength=rows)
    structure = _structure(words, distinct, declared)
    value = np.concatenate([1 / np.sqrt(distinct[row]), np.ones(structure.size)])
    row = np.concatenate([row, np.repeat(np.arange(rows), structure.shape[1])])
    order = np.argsort(row, kind="stable")
    return row[order], np.concatenate([feature, structure.ravel()])[order], value[order].astype(np.float32)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, first: np.ndarray, feature: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of rows that begin at ``first``, and the factor sums that the pairs' formula squares."""
        scaled = self.factors[feature] * value[:, None]
        sums = np.add.reduceat(scaled, first, axis=0)
        pairs = 0.5 * ((sums**2).sum(axis=1) - np.add.reduceat((scaled**2).sum(axis=1), first))
        return self.bias + np.add.reduceat(self.weights[feature] * value, first) + pairs, sums


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12) -> FactorisationMachine:
    """Logistic loss, minimised by stochastic gradients with a step size of its own for each parameter (AdaGrad)."""
    rng, size = np.random.default_rng(11), WORD_BUCKETS + STEPS * (len(_CLASSES) + 4)
    model = FactorisationMachine(0.0, np.zeros(size, np.float32), rng.normal(0, 0.02, (size, FACTORS)).astype(np.float32))
    if len(labels) == 0:
        return model
    model.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    seen_w, seen_f = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 64)):
            feature = np.concatenate([rows[i][0] for i in batch])
            value = np.concatenate([rows[i][1] for i in batch])
            counts = np.array([len(rows[i][0]) for i in batch])
            margin, sums = model.margins(np.cumsum(counts) - counts, feature, value)
            error = np.repeat(1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch], counts) / len(batch)
            slope = error[:, None] * value[:, None] * (np.repeat(sums, counts, axis=0) - model.factors[feature] * value[:, None])
            touched, at = np.unique(feature, return_inverse=True)
            step_w = np.bincount(at, error * value) + 1e-5 * model.weights[touched]
            step_f = np.stack([np.bincount(at, s) for s in slope.T], axis=1) + 1e-5 * model.factors[touched]
            seen_w[touched] += step_w**2
            seen_f[touched] += step_f**2
            model.weights[touched] -= 0.1 * step_w / np.sqrt(seen_w[touched])
            model.factors[touched] -= 0.03 * step_f / np.sqrt(seen_f[touched])
    return model


def _features(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    declared = part.column("n_chars").to_numpy(zero_copy_only=False).astype(float)
    return features_of(part.column("text"), np.nan_to_num(declared))


def _inputs(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("n_chars").cast("long").alias("n_chars"))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """Learn from at most ``sample`` labelled documents; ``docs`` needs doc_id, text and n_chars, the stated length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                row, feature, value = _features(part)
                bounds = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (feature.astype(np.int32), value)]
                yield pa.RecordBatch.from_arrays([part.column("label"), *lists], ["label", "feature", "value"])

    rows = labelled_sample(_inputs(docs), labels, "quality", sample)
    rows = rows.mapInArrow(run, "label int, feature array<int>, value array<float>").toPandas()
    return fit(list(zip(rows["feature"], rows["value"])), rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: FactorisationMachine, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1, higher for good texts) and predicted (1 from ``threshold`` on) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                row, feature, value = _features(part)
                margin, _ = shared.value.margins(np.searchsorted(row, np.arange(part.num_rows)), feature, value)
                score = 1 / (1 + np.exp(-np.clip(margin.astype(float), -30, 30)))
                columns = [part.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    return _inputs(docs).mapInArrow(run, "doc_id long, score double, predicted int")


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them, by checksum of the id, is held out from learning.

    Documents without an id have no label to learn from, and don't count as held out.
    """
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scores = score_quality(docs, fit_quality_model(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
