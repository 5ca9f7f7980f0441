"""Common lines against a plain count, and the growth of the index."""

from collections import Counter

import numpy as np

from cloudtrace.llm import line_runs

SPACES = " \t\n\v\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def plain(texts, least, shortest):
    lines = [(t or "").split("\n") for t in texts]
    counts = Counter(k for doc in lines for k in {key(line) for line in doc})
    common = {k for k, n in counts.items() if n >= least and len(k) >= max(1, shortest)}
    kept = [[line for line in doc if key(line) not in common] for doc in lines]
    return [("\n".join(k), len(doc), len(doc) - len(k)) for k, doc in zip(kept, lines)]


def test_documents_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(line_runs, "SLICE_BYTES", 2000)
    rng = np.random.default_rng(8)
    pool = ["", " ", "Menu", "menu\r", "\tMENU ", "É", "é", "a b", "a  b", "日本", "x", " x", "last one here"]
    texts = [None, "", "\n", "\n\n", "menu", "long\n" * 3000 + "menu"]
    texts += ["\n".join(rng.choice(pool + [f"own {i}"], int(rng.integers(1, 9)))) for i in range(150)]
    texts += [texts[20]] * 12
    rows = [(i if i % 9 else None, t, i, "a") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, slice int, line string").repartition(4)
    for least, shortest in ((10, 1), (3, 2)):
        found = line_runs.drop_common_lines(docs, least, shortest).collect()
        wanted = zip((r[0] for r in rows), plain(texts, least, shortest))
        assert Counter(tuple(r) for r in found) == Counter((i, *w) for i, w in wanted)


def test_runs_are_compacted(spark):
    index = line_runs.LineRuns(spark, least=3, full=2)
    for batch in range(7):
        lines = [(batch, 1), (100, 1), (200 + batch // 4, 1), (300, 5)]
        index.add(spark.createDataFrame(lines, "line long, docs long"))
    assert sorted(level for level, _ in index.runs) == [0, 1, 2]
    assert {r.line for r in index.common().collect()} == {100, 200, 201, 300}
    again = line_runs.LineRuns(spark, least=3, runs=index.runs)
    again.add(spark.createDataFrame([(6, 2), (100, 1), (5, 1)], "line long, docs long"))
    assert {r.line for r in again.common().collect()} == {6, 100, 200, 201, 300}


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert line_runs.drop_common_lines(empty).count() == 0
