"""The corpus pipeline on the example documents, stage by stage."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

import corpus_pipeline
from cloudtrace.llm.tables import stored
from cloudtrace.session import ensure_checkpoint_dir


def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, counts = docs.dtypes, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf0001), "stage")
        assert docs.dtypes == columns, name
        assert docs.select("doc_id").distinct().count() == docs.count()
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.4 * counts[0] and counts[-1] < counts[0]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert pieces.select("doc_id").distinct().count() == counts[-1]


def test_repeated_rows_and_missing_ids(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, kept, sf0001), "stage")
    whole = kept.join(docs.select("doc_id", "text"), ["doc_id", "text"]).orderBy("doc_id").limit(3).collect()
    (again, unnamed, twin), columns = whole, docs.columns
    rows = [again] * 5 + [{**unnamed.asDict(), "doc_id": None}] * 2 + [{**twin.asDict(), "doc_id": again.doc_id}]
    rows = [tuple(row[column] for column in columns) for row in rows]
    docs = stored(spark.createDataFrame(rows, docs.schema), "stage")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf0001), "stage")
        counts.append(docs.count())
    assert counts == [8, 3, 3, 3]
    assert {(r.doc_id, r.text) for r in docs.collect()} == {
        (again.doc_id, again.text), (None, unnamed.text), (again.doc_id, twin.text)
    }
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert pieces.where("start = 0").count() == 3 and pieces.where(F.col("doc_id").isNull()).count() > 0


def test_whole_run_leaves_only_its_result(spark, sf0001):
    folder = Path(urlparse(ensure_checkpoint_dir(spark)).path)
    before = set(folder.iterdir())
    pieces = corpus_pipeline.run(spark, sf0001)
    (left,) = set(folder.iterdir()) - before
    assert left.name.startswith("packing-") and pieces.select("doc_id").distinct().count() > 50


def test_empty_tables_missing_texts_and_clashing_names(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = docs.limit(40).withColumns({"row_key": F.lit("mine"), "component_id": F.lit(7)})
    odd = stored(odd.unionByName(odd.limit(3).withColumn("text", F.lit(None).cast("string"))), "odd")
    for docs, least in ((odd, 1), (odd.where("false"), 0)):
        columns = docs.dtypes
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stored(stage(spark, docs, sf0001), "stage")
            assert docs.dtypes == columns, name
        assert docs.count() >= least and docs.where("row_key <> 'mine' OR component_id <> 7").count() == 0
        assert (corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).count() > 0) == bool(least)
