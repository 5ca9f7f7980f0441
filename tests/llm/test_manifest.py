"""The hash tree against a plain recursive one."""

from hashlib import sha256

import pytest

from cloudtrace.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*fields):
    return h(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes, at):
    """Root of a tree, and the siblings on the way up from one leaf."""
    siblings = []
    while len(nodes) > 1:
        first = at // 3 * 3
        siblings += [n for i, n in enumerate(nodes[first : first + 3], first) if i != at]
        nodes, at = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], at // 3
    return nodes[0], siblings


@pytest.mark.parametrize("levels", range(1, 9))
def test_places_are_a_permutation_and_subtrees_lie_together(levels):
    places = [manifest.place(d, i, levels) for d in range(levels) for i in range(3**d)]
    assert sorted(places) == list(range(len(places)))
    upper = levels // 2
    if upper:
        tree = [manifest.place(upper + d, 3**d + i, levels) for d in range(levels - upper) for i in range(3**d)]
        assert max(tree) - min(tree) == len(tree) - 1  # the second subtree of the lower half


@pytest.mark.parametrize("levels", [2, 8])
def test_documents_match_a_plain_tree(spark, levels):
    sizes = {None: 1, "": 3, "b": 31, "a": 82, "é": 4, "Z": 2, "k1": 1, "k2": 1, "k3": 1, "k4": 1, "k5": 1}
    docs = [(i, s, "de" if i % 5 else None, i, f"tëxt\\n{i}\n\n" if i % 7 else None) for s, n in sizes.items() for i in range(n)]
    docs = [(i * 20 + j % 20, *row[1:]) for j, row in enumerate(docs) for i in [row[0]]]
    docs += [docs[9]] * 2 + [(None, "a", None, None, None), (None, "a", None, None, "")]
    received = [t and t.replace("\n", "") if (d or 1) % 2 else t for d, *_, t in docs]
    rows = [(*doc, copy, "x") for doc, copy in zip(docs, received)]
    schema = "doc_id int, source string, lang string, n_chars int, text string, received string, digest string"
    found = sorted(manifest.check_documents(spark.createDataFrame(rows, schema).repartition(5), levels).collect(), key=str)

    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted(((r[0] is not None, r[0] or 0, plain_leaf(*r[:5]), plain_leaf(*r[:4], r[5])) for r in rows if r[1] == s)) for s in sources}
    subroots = [climb([x[2] for x in leaves[s]], 0)[0] for s in sources]
    root = climb(subroots, 0)[0]
    wanted = []
    for at, s in enumerate(sources):
        for i, (known, doc_id, leaf, copy) in enumerate(leaves[s]):
            siblings = climb([x[2] for x in leaves[s]], i)[1] + climb(subroots, at)[1]
            own = [copy if j == i else x[2] for j, x in enumerate(leaves[s])]
            folded = climb([climb(own, i)[0] if j == at else x for j, x in enumerate(subroots)], at)[0]
            wanted.append((doc_id if known else None, leaf, subroots[at], root, h(*siblings), folded, folded == root))
    assert len(found) == len(wanted)
    assert {tuple(r) for r in found} == set(wanted)


def test_no_documents_and_a_single_one(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string, received string"
    assert manifest.check_documents(spark.createDataFrame([], schema)).count() == 0
    row = manifest.check_documents(spark.createDataFrame([(1, None, None, 1, "a", "a")], schema)).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == h()
