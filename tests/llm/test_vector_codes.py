"""Vector codes against a search of all entries."""

import math

import numpy as np

from cloudtrace.llm import vector_codes


def plain(vectors, parts, entries, rounds, scale):
    """Codes, errors and codebooks by comparing each part with every entry."""
    whole = [[math.floor(x * scale) for x in v] for v in vectors]
    size = len(whole[0]) // parts
    cut = [[v[i * size : (i + 1) * size] for i in range(parts)] for v in whole]
    books = [[list(v[i]) for v in cut[:entries]] for i in range(parts)]

    def closest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for i, book in enumerate(books):
            members = {}
            for v in cut:
                members.setdefault(closest(v[i], book)[1], []).append(v[i])
            for at, group in members.items():
                book[at] = [sum(c) // len(group) for c in zip(*group)]
    found = [[closest(v[i], books[i]) for i in range(parts)] for v in cut]
    return ["".join(f"{at:02x}" for _, at in row) for row in found], [sum(d for d, _ in row) for row in found], books


def test_codes_match_a_full_search(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(300, 12)), 1).astype(np.float32).tolist()  # coarse, so that distances tie
    vectors[40:80] = [vectors[3]] * 40
    rows = [(i, v, i % 3 or None, "x") for i, v in enumerate(vectors)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.5] * 11, [0.5] * 8, [None] * 12, [nan] + [0.0] * 11, [-inf] + [0.0] * 11, [3e38] * 12]
    rows += [(-5 + i, v, 1, "x") for i, v in enumerate(odd) if i != 3] + [(900, odd[3], 1, "x")]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<float>, label int, code string").repartition(5)
    codes, books = vector_codes.compress(table, parts=4, entries=16, rounds=2, scale=8)
    wanted, errors, entries = plain(vectors, 4, 16, 2, 8)
    assert books.tolist() == entries
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == dict(enumerate(zip(wanted, errors)))
    restored = vector_codes.restore(wanted[:5], books, 8)
    whole = np.floor(np.array(vectors[:5]) * 8)
    assert (((restored * 8 - whole) ** 2).sum(axis=1) == errors[:5]).all()


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>, label string"
    codes, books = vector_codes.compress(spark.createDataFrame([], schema))
    assert codes.count() == 0 and books.size == 0
    two = spark.createDataFrame([(1, [0.0] * 16, None), (1, [1.0] * 16, "a")], schema)
    codes, books = vector_codes.compress(two)
    assert {tuple(r) for r in codes.collect()} == {(1, None, "00" * 16, 0), (1, "a", "01" * 16, 0)}


def test_queries_columns(spark, sf0001):
    rows = vector_codes.embedding_codes(spark, sf0001)
    total = sum({(r.label_error) for r in rows.collect()})
    assert rows.count() == spark.read.parquet(f"{sf0001}/embeddings.parquet").count()
    assert total == rows.agg({"error": "sum"}).first()[0]
