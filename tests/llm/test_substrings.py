"""Repeated passages against a plain table of windows."""

import random
import re

from cloudtrace.llm import substrings


def plain(rows, window):
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - window + 1):
            first.setdefault(tuple(words[d][i : i + window]), d)
    kept = {}
    for d, own in words.items():
        gone = {i + j for i in range(len(own) - window + 1) if first[tuple(own[i : i + window])] < d for j in range(window)}
        kept[d] = len(own), [w for i, w in enumerate(own) if i not in gone]
    return kept


def test_repeats(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SLICE_BYTES", 3000)
    rng = random.Random(6)
    say = lambda n: " ".join(rng.choices(["a", "b", "é", "stone", "river", "the", "of", "Lamp", "lamp"], k=n))
    shared = [say(rng.randint(5, 40)) for _ in range(6)]
    rows = [(0, None), (1, ""), (2, "\n \t"), (3, shared[0])]
    for d in range(4, 90):
        parts = [say(rng.randint(0, 12)), rng.choice(shared), say(rng.randint(0, 9)), rng.choice(shared)]
        rows.append((d, rng.choice([" ", "\n", " \x0b"]).join(parts)))
    rows += [(200, rows[20][1]), (-7, rows[21][1]), (201, shared[0] + "\xa0x")]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, slice int")
    for window in (13, 5, 2):
        expected = plain(rows, window)
        found = {r.doc_id: r for r in substrings.remove_repeats(frame, window).collect()}
        assert len(found) == len(rows)
        for d, (n, kept) in expected.items():
            assert (found[d].n_words, found[d].n_removed) == (n, n - len(kept))
            assert re.findall(r"[^\x20\x09-\x0D]+", found[d].text or "") == kept
    assert substrings.remove_repeats(frame.where("false")).count() == 0


def test_documents_without_an_id_come_last(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SLICE_BYTES", 300)
    say = lambda n: " ".join(f"word{n}x{i}" for i in range(15))
    rows = [(d, say(d)) for d in range(40)] + [(d + 100, f"more {say(d)}") for d in range(40)]
    rows += [(None, f"{say(d)} {say('new')}") for d in range(40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = substrings.remove_repeats(frame).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.n_removed == (0 if row.doc_id is not None and row.doc_id < 100 else 15), row


def test_digests(spark, sf0001):
    rows = substrings.documents_without_repeats(spark, sf0001)
    assert rows.where("n_removed > 0").count() > 0
    assert rows.where("n_removed = n_words").select("kept_sha256").distinct().count() == 1
