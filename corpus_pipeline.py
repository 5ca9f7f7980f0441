"""Clean a corpus for language-model training and pack it into sequences.

Each stage takes the session, the documents that the stage before kept, and the folder of the other tables. All but
the last return the columns of the documents they got. A doc_id may be missing or repeat, so every row counts as a
document of its own, and verdicts find their rows by a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtrace.llm.decontaminate import find_leaks
from cloudtrace.llm.line_rules import fit_line_field, judge_lines
from cloudtrace.llm.packing import pack
from cloudtrace.llm.simhash import near_duplicates
from cloudtrace.llm.substrings import remove_repeats
from cloudtrace.llm.tables import free_name, numbered, stored, working_tables
from cloudtrace.llm.token_tables import tokenizer_file


def _by_key(rows: DataFrame, key: str) -> DataFrame:
    """Numbered texts, with the key as their doc_id."""
    return rows.select(F.col(key).alias("doc_id"), "text")


def keep_good_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    field = fit_line_field(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    key = free_name(docs, "row_key")
    rows = numbered(docs, key)
    good = judge_lines(_by_key(rows, key), field).where("kept").select(F.col("doc_id").alias(key))
    return rows.join(good, key, "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: the first by doc_id, one without a doc_id only if none has any."""
    key = free_name(docs, "row_key")
    rows = numbered(docs, key)
    groups = near_duplicates(_by_key(rows, key), shingle=4, distance=4).select(F.col("doc_id").alias(key), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)).alias("first")
    firsts = rows.select("doc_id", key).join(groups, key).groupBy("component_id").agg(first).select(f"first.{key}")
    return rows.join(firsts, key, "left_semi").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 13 words that earlier documents hold; a document of nothing else goes."""
    carried = [column for column in docs.columns if column not in ("text", "n_chars")]
    left = remove_repeats(docs, window=13, carried=carried).where("n_removed = 0 OR n_removed < n_words")
    return left.select("carried.*", "text", F.length("text").cast("long").alias("n_chars")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    key = free_name(docs, "row_key")
    rows = numbered(docs, key)
    leaks = find_leaks(_by_key(rows, key), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rows.join(leaks.select(F.col("doc_id").alias(key)), key, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2,048 tokens."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_lines),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; every stage's result is stored before the next one reads it.

    What a stage stored on its way, and the result of the stage before, is deleted once its own result is there.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with working_tables(spark) as clear:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
            clear()
    return docs
