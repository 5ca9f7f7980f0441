"""Benchmark search against a plain edit-distance table."""

import random

from cloudtrace.llm.decontaminate import ERROR_SHARE, Item, _search, find_leaks, items_in, normalise


def plain_distance(item, text):
    """Edits between the item and the closest part of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_distance():
    rng = random.Random(4)
    for _ in range(300):
        item = "".join(rng.choices("ab c", k=rng.randint(1, 12)))
        window = "".join(rng.choices("ab c", k=rng.randint(0, 20)))
        assert Item(0, item, 0.1).distance(window) == plain_distance(item, window)


def test_leaks(spark):
    rng = random.Random(8)
    words = ["the", "of", "and", "river", "stone", "Été", "quick", "seven", "lamps", "under", "a"]
    say = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, say(rng.randint(3, 50))) for i in range(25)] + [(97, "lamps, seven"), (98, None), (99, ""), (96, "?!"), (3, "another text of the same id")]
    docs = [None, "", say(400)]
    for _, item in items[:25]:
        letters = list(item)
        for _ in range(rng.randint(0, len(item) // 8)):
            letters[rng.randrange(len(letters))] = rng.choice("xyz ")
        docs += [say(30) + "!\n" + "".join(letters).upper() + ", " + say(30)]
    frame = spark.createDataFrame([(i, t, "") for i, t in enumerate(docs)], "doc_id long, text string, item_id string")
    found = {(r.doc_id, r.item_id): r.edits for r in find_leaks(frame, spark.createDataFrame(items, "item_id long, text string")).collect()}
    expected = {}
    for doc_id, doc in enumerate(docs):
        for item_id, item in items:
            if 0 < len(item := normalise(item)) < 20:
                if f" {item} " in f" {normalise(doc)} ":
                    expected[doc_id, item_id] = 0
            elif item:
                edits = plain_distance(item, normalise(doc))
                if edits <= int(len(item) * ERROR_SHARE):
                    expected[doc_id, item_id] = min(edits, expected.get((doc_id, item_id), edits))
    assert found == expected and len(found) > 8


def test_items_with_inner_repeats():
    """A piece that recurs inside its item must not hide the item's own place; the texts are misspelt on purpose."""
    item = "what is the capital of france and what is the capital of spain"
    cases = [(item, "whut is the kapital of frence and what is the capital of spain")]
    rng = random.Random(5)
    for _ in range(300):
        part = "".join(rng.choices("abcd ", k=rng.randint(12, 30)))
        item = normalise(f"{part} {rng.choice('xyz')} {part} {rng.choice(['', part])}")
        letters = list(item)
        for _ in range(int(len(item) * ERROR_SHARE)):
            letters[rng.randrange(len(letters) // 2)] = rng.choice("xyz")
        cases.append((item, normalise(rng.choice(["", part, "q "]) + "".join(letters) + rng.choice(["", part]))))
    for item, text in cases:
        edits = plain_distance(item, text)
        expected = {1: edits} if edits <= int(len(item) * ERROR_SHARE) else {}
        assert items_in(text, _search(((1, item),), ERROR_SHARE)) == expected, (item, text)


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text that is long enough")], "item_id long, text string")
    assert find_leaks(docs, items.where("false")).count() == 0
    assert find_leaks(docs.where("false"), items).count() == 0
