"""Line rules against counts by hand, and both quality models against labels they haven't seen."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cloudtrace.llm import line_rules, quality_model

# Made-up texts: repeated lines and words, symbols, odd white space.
TEXTS = [
    None, "", " \n ", "one", "a b c a b c\na b c\n\na b c", "é ü | # é ü | #\n<x> & 5%", "same\nsame\nsame \nsame",
    "x " * 60, " ".join(f"word{i}" for i in range(70)), "tab\x0bfeed\x0c\xa0wide space",
]


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + j for i, w in enumerate(windows) if w in often for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_statistics(spark):
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(TEXTS)], "doc_id long, text string, kept string")
    field = line_rules.LineField(np.append(-1.0, np.zeros(13)), np.zeros((2, 2)))
    for row in line_rules.judge_lines(docs, field).collect():
        expected = plain_statistics(TEXTS[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert row.kept == (not row.base_failed)


def test_decoding_finds_the_best_labels():
    rng = np.random.default_rng(2)
    sizes, weights, moves = [1, 4, 6, 2], rng.normal(0, 1, 3), rng.normal(0, 1, (2, 2))
    row, x = np.repeat(np.arange(4), sizes), rng.normal(0, 1, (13, 3))
    found = line_rules.LineField(weights, moves).decode(line_rules.Lines(row, row, row, x))
    for r, n in enumerate(sizes):
        odds = x[row == r] @ weights
        def value(code):
            labels = [code >> i & 1 for i in range(n)]
            return sum(o * y for o, y in zip(odds, labels)) + sum(moves[a, b] for a, b in zip(labels, labels[1:]))
        best = max(range(2**n), key=value)
        assert found[row == r].tolist() == [best >> i & 1 for i in range(n)]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels")]


def test_line_rules_agree_with_labels(tables):
    docs, labels = tables
    field = line_rules.fit_line_field(docs, labels.where("doc_id % 2 = 0"))
    rows = line_rules.judge_lines(docs, field).join(labels, "doc_id").where("doc_id % 2 = 1 AND NOT base_failed").toPandas()
    good, poor = rows[rows.quality == 1], rows[rows.quality == 0]
    assert good.kept.mean() > 0.99
    assert poor.kept.mean() < 0.3


def test_quality_scores_on_held_out_documents(tables):
    docs, labels = tables
    model = quality_model.fit_quality_model(docs, labels.where("doc_id % 5 > 0"))
    rows = quality_model.score_quality(docs, model).join(labels, "doc_id").where("doc_id % 5 = 0").toPandas()
    ranks = rows.score.rank()
    good = rows.quality == 1
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.95
    assert ((rows.score >= 0.3) == good).mean() > 0.95
    assert (rows.predicted == (rows.score >= 0.3)).all()


def test_margins_equal_the_sum_over_all_pairs():
    """The linear-time formula against every pair of features, and the features against the words they stand for."""
    rng = np.random.default_rng(5)
    counts, size = [1, 7, 30], 50
    model = quality_model.FactorisationMachine(0.3, rng.normal(size=size), rng.normal(size=(size, 4)))
    feature, value = rng.integers(0, size, sum(counts)), rng.normal(size=sum(counts))
    first = np.cumsum(counts) - counts
    found, _ = model.margins(first, feature, value)
    for margin, a, n in zip(found, first, counts):
        own = list(zip(feature[a : a + n], value[a : a + n]))
        wanted = 0.3 + sum(model.weights[f] * v for f, v in own)
        wanted += sum(model.factors[f] @ model.factors[g] * v * w for (f, v), (g, w) in combinations(own, 2))
        assert abs(margin - wanted) < 1e-9
    row, feature, value = quality_model.features_of(pa.array(["a b a", "b", None]), np.zeros(3))
    words = [{f: v for r, f, v in zip(row, feature, value) if r == i and f < quality_model.WORD_BUCKETS} for i in range(3)]
    assert [len(w) for w in words] == [2, 1, 0] and words[1].keys() < words[0].keys()
    assert all(abs(v - 0.5**0.5) < 1e-6 for v in words[0].values())


def test_odd_and_no_rows(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scores = quality_model.score_quality(docs, quality_model.fit_quality_model(docs, labels)).collect()
    assert len(scores) == len(TEXTS) and all(0 <= r.score <= 1 for r in scores)
    assert line_rules.judge_lines(docs, line_rules.fit_line_field(docs, labels)).where("kept").count() == 1
    none = docs.where("doc_id < 0")
    assert quality_model.score_quality(none, quality_model.fit_quality_model(docs, labels)).count() == 0
    assert line_rules.judge_lines(none, line_rules.fit_line_field(none, labels)).count() == 0
