"""Token counts and ids against the tokenizers library itself."""

from functools import lru_cache

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cloudtrace.llm.batches import words_of
from cloudtrace.llm.token_counts import count_tokens, fitting, prefix_counts
from cloudtrace.llm.token_tables import TokenTable, encoder, tokenizer_file

# Made-up texts: odd white space, special strings, contractions, other scripts.
TEXTS = [
    None, "", " ", "\n\n", "a", "two  words\n\n here ", "it's we'll THEY'RE 'r 'tis", "x<|endoftext|> y <|endofte",
    "nb\xa0 sp　\n wide ", "Ünïcödé ñandú ß İstanbul", "日本語 テキスト", "é combined", "tab\x1cfile",
    "12345 67.8% (((", "long" * 400, "a b " * 600, "🎉🎉 ok", "ΟΔΟΣ ΣΑΣ",
]
BYTE, WORD = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("word_bpe_49k.json")


load = lru_cache(Tokenizer.from_str)


def library(content, text):
    return load(content).encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    for row in count_tokens(docs, BYTE, 5).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.n_bytes == len(text.encode())
        assert row.n_tokens == len(library(BYTE, text)), text
        assert row.over_limit == (row.n_tokens > 5)
        assert row.fit_chars == max(i for i in range(len(text) + 1) if len(library(BYTE, text[:i])) <= 5), text


def test_no_documents(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), BYTE).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet="abet 'srl\n.,1é<|>\t", max_size=25))
def test_every_prefix(text):
    assert prefix_counts(text, BYTE) == [len(library(BYTE, text[:i])) for i in range(len(text) + 1)]


def test_prefixes_over_a_special_string():
    text = "so <|endoftext|>  then<|endoftext|>"
    assert prefix_counts(text, BYTE) == [len(library(BYTE, text[:i])) for i in range(len(text) + 1)]


def test_budget_inside_long_text_without_spaces():
    text = "日本語のテキスト、長い文章です。" * 60 + "<|endoftext|>" * 9 + "ab" * 300
    counts = prefix_counts(text, BYTE)
    for room in (0, 1, 7, 300, counts[960] - 1, counts[960] + 3, counts[-1] - 1, counts[-1]):
        assert fitting(text, room, BYTE) == max(i for i, n in enumerate(counts) if n <= room)


@pytest.mark.parametrize("content", [WORD], ids=["word"])
def test_ids_of_words_join_to_those_of_the_text(content, data_root):
    import pyarrow as pa

    rows = duckdb.sql(f"select text from '{data_root}/sf0.001/documents.parquet' where text is not null").fetchall()
    texts = [t or "" for t in TEXTS] + [r[0] for r in rows]
    words = words_of(pa.array(texts))
    lengths, ids = TokenTable(content).ids(words.data, words.start, words.end)
    assert ids.tolist() == [i for t in texts for i in library(content, t)]
    assert lengths.sum() == len(ids)


def test_encoder_is_shared():
    assert encoder(BYTE) is encoder(BYTE)
