"""Packing: every token once, gapless sequences, sources near their shares."""

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from cloudtrace.llm import packing
from cloudtrace.llm.token_tables import tokenizer_file

WORD = tokenizer_file("word_bpe_49k.json")


def pieces_of(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, length string")
    return packing.pack(docs, WORD, **options).collect()


def check(rows, pieces, length):
    library, by_doc, by_sequence = Tokenizer.from_str(WORD), defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_doc[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
    for doc_id, text, *_ in rows:
        ids, at = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for piece in sorted(by_doc.pop(doc_id), key=lambda p: p.start):
            assert piece.start == at and piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    assert not by_doc
    for sequence in by_sequence.values():
        at = 0
        for piece in sorted(sequence, key=lambda p: p.offset):
            assert piece.offset == at and piece.length > 0
            at += piece.length
        assert at <= length
    return by_sequence


def test_every_token_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "SLICE_BYTES", 2000)
    texts = [None, "", "one two three", "word " * 900, "é\n" * 50, "same text", "same text"]
    rows = [(i, texts[i % len(texts)], ["a", "b", None][i % 3], "x") for i in range(60)]
    sequences = check(rows, pieces_of(spark, rows, length=64, segment=16), 64)
    slices = {s >> 32 for s in sequences}
    assert len(slices) > 1
    assert sum(sum(p.length for p in s) < 64 for s in sequences.values()) <= len(slices)


def test_sequences_keep_the_proportions(spark):
    rows = [(i, "a b c d e f g h " * 16, "large" if i % 4 else "small", "") for i in range(400)]
    sequences = check(rows, pieces_of(spark, rows, length=1024, segment=64), 1024)
    full = [s for s in sequences.values() if sum(p.length for p in s) == 1024]
    shares = [sum(p.length for p in s if p.source == "small") / 1024 for s in full]
    assert len(full) > 40 and all(0.15 < share < 0.35 for share in shares)


def test_no_documents(spark):
    assert pieces_of(spark, []) == []
