"""Rows that repeat as a whole are spread over slices, and the operators that work by slice stay right."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cloudtrace.llm import packing, substrings
from cloudtrace.llm.tables import dealt
from cloudtrace.llm.token_tables import tokenizer_file

COPIES = 400
PASSAGE = " ".join(f"shared{i}" for i in range(15))


@pytest.fixture(scope="module")
def docs(spark):
    """One row with most of the copies, one without an id, and others between them."""
    rows = [(7, f"{PASSAGE} and more", "a")] * COPIES + [(None, f"{PASSAGE} again", None)] * COPIES
    rows += [(i, f"text {i}", "b") for i in range(100, 200)] + [(1, PASSAGE, "row_key")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


@pytest.mark.parametrize("text", ["text", "CAST(NULL AS STRING)", "''"])
def test_copies_are_spread(docs, text):
    rows, slices = dealt(docs.withColumn("text", F.expr(text)).withColumnRenamed("source", "row_key"), 400)
    assert slices > 10 and rows.columns == ["doc_id", "text", "row_key", "slice"]
    assert rows.count() == docs.count()
    assert rows.groupBy("slice").count().agg(F.max("count")).first()[0] < 5 * docs.count() / slices + 20


def test_an_id_that_does_not_repeat_stays_in_one_slice(spark):
    rows, slices = dealt(spark.createDataFrame([(1, "x" * 9000), (2, "y"), (2, "z")], "doc_id long, text string"), 1000)
    assert slices > 5 and rows.where("doc_id = 2").select("slice").distinct().count() == 1


def test_passages_of_copies(docs, monkeypatch):
    monkeypatch.setattr(substrings, "SLICE_BYTES", 3000)
    found = substrings.remove_repeats(docs).select("doc_id", "n_words", "n_removed").collect()
    wanted = Counter({(7, 17, 15): COPIES, (None, 16, 15): COPIES, (1, 15, 0): 1})
    assert Counter(map(tuple, found)) == wanted + Counter((i, 2, 0) for i in range(100, 200))


def test_packed_copies(docs, monkeypatch):
    monkeypatch.setattr(packing, "SLICE_BYTES", 3000)
    pieces = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), length=64).cache()
    tokens = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("each"))
    totals = {r.doc_id: (r.n, r.each) for r in tokens.collect()}
    assert all(totals[doc_id][0] == COPIES * totals[doc_id][1] for doc_id in (7, None))
    assert len(totals) == 103 and pieces.where("start = 0").count() == docs.count()
    assert pieces.groupBy("sequence_id").agg((F.sum("length") - F.max(F.col("offset") + F.col("length"))).alias("gap")).where("gap <> 0").count() == 0
    pieces.unpersist()
