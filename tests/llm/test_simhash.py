"""SimHash groups against a brute-force version."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cloudtrace.llm import simhash
from cloudtrace.llm.components import connected_components


def fingerprint(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    grams = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, distance):
    """Smallest index reachable, by comparing all pairs."""
    root = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            root[i] = min(root[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= distance)
            root[i] = min(root[i], root[root[i]])
    return root


def test_documents_match_brute_force(spark):
    rng = np.random.default_rng(3)
    words = ["Alpha", "beta", "GAMMA,", "dé", "É", "eps", "zeta.", "eta"]
    texts = [None, "", " \n", "one", "one two", "Same text here now", "same TEXT  here\nnow"]
    base = [str(w) for w in rng.choice(words, 300)]
    texts += [" ".join([*base[:i], "x", *base[i + 1 :]]) for i in range(0, 300, 12)]
    texts += [" ".join(rng.choice(words, 30)) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, "", i) for i, t in enumerate(texts)], "doc_id int, text string, a string, component_id int")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [fingerprint(t) for t in texts]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == components(prints, 4)


@pytest.mark.parametrize("at_once", [500, 4_000_000])
def test_links_match_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(simhash, "GROUP_SIZE", 16)
    monkeypatch.setattr(simhash, "VARIANTS_AT_ONCE", 4000 if at_once == 500 else at_once)
    rng = np.random.default_rng(5)
    values = [int(v) for v in rng.integers(0, 2**64, 60, dtype=np.uint64)]
    for i in range(60):
        flipped = rng.choice(64, int(rng.integers(1, 7)), replace=False)
        values.append(values[i] ^ sum(1 << int(b) for b in flipped))
    rows = [(v - 2**64 if v >> 63 else v,) for v in values]
    found = dict(simhash.link_fingerprints(spark.createDataFrame(rows, "fingerprint long"), 4).collect())
    root = components(values, 4)
    groups = {}
    for i, (value,) in enumerate(rows):
        groups.setdefault(root[i], set()).add(found.get(value, value))
    assert all(len(g) == 1 for g in groups.values())
    assert len({min(g) for g in groups.values()}) == len(groups)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(7, 7), (3, 900)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {i: 100 for i in range(100, 161)} | {3: 3, 900: 3}


def test_long_texts_take_little_memory():
    words = [f"word{i % 1009}" for i in range(4_000_000)]
    text = " ".join(words)
    grams = Counter(tuple(words[i : i + 4]) for i in range(2018))  # every one of them comes again all 1009 words
    grams = {gram: len(range(i, len(words) - 3, 1009)) for i, gram in enumerate(list(grams)[:1009])}
    hashes = {xxhash.xxh64_intdigest(" ".join(gram).encode(), 42): n for gram, n in grams.items()}
    wanted = sum(1 << b for b in range(64) if 2 * sum(n for h, n in hashes.items() if h >> b & 1) > len(words) - 3)
    column = pa.array([None, text, "one more"])
    tracemalloc.start()
    found = simhash.fingerprints(column, 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(text) > 30_000_000 and int(found[1]) == wanted
    assert peak < 10 * len(text)


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
