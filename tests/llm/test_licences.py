"""Licence notices against a plain comparison with every template."""

import re

from cloudtrace.llm.licences import TEMPLATES, scan_licences


def pairs(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def dice(a, b):
    return 2 * len(a & b) / (len(a) + len(b)) if a and b else 0


def test_notices(spark):
    mit = TEMPLATES[14][1]
    docs = [
        None, "", "\n\n", "word", "No licence here at all.\nJust text.", "Text.\nReleased under the MIT license", "released UNDER the -- MIT License!\nx",
        "Intro\n\n" + mit.replace(", ", ",\n") + "\n\nThe end of it", "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0.",
        *(text for _, text in TEMPLATES), "This work is licensed under the GNU General Public License, version 3, or later.",
    ]
    frame = spark.createDataFrame([(i, t, "") for i, t in enumerate(docs)], "doc_id long, text string, size string")
    found = {(r.doc_id, r.licence): (round(r.dice, 6), r.n_places) for r in scan_licences(frame, TEMPLATES).collect()}
    expected = {}
    for doc_id, text in enumerate(docs):
        paragraphs = [p for p in re.split(r"\n\n", text or "") if "\n" in p.strip()]
        for passage in [*(text or "").split("\n"), *paragraphs]:
            score, licence = max((dice(pairs(passage), pairs(template)), licence) for licence, template in TEMPLATES)
            if score >= 0.8:
                best, places = expected.get((doc_id, licence), (0, 0))
                expected[doc_id, licence] = max(best, round(score, 6)), places + 1
    assert found == expected
    assert found[7, "MIT"][0] > 0.95 and (5, "MIT") in found and (6, "MIT") in found
    assert scan_licences(frame.where("false"), TEMPLATES).count() == 0


def test_notices_inside_longer_passages(spark):
    """Made-up texts around real notices."""
    story = "The river runs past seven lamps and an old stone bridge where nobody ever stops to look. "
    gpl = TEMPLATES[-3][1]
    cases = [
        (story * 3 + "Released under the MIT License.", {"MIT": 1}),
        (story + "Released under the MIT License. " + story + "Licensed under CC BY 4.0. " + story, {"MIT": 1, "CC-BY-4.0": 1}),
        (story + "\nReleased under the MIT License.\n" + story, {"MIT": 1}),
        (story + "\n" + story + "Released under\nthe MIT License. " + story, {"MIT": 1}),
        (story + gpl.replace("either", "\neither") + "\n" + story, {"GPL-3.0": 1}),
        ("Photo Ann Lee. Licensed under CC BY-NC 4.0.", {"CC-BY-NC-4.0": 1}),
        ("Released under the MIT License. " * 60, {"MIT": 1}),
        (story + "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
         "the following conditions are met: " + story, {"BSD": 1}),
        (story * 20, {}),
    ]
    frame = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = [{} for _ in cases]
    for row in scan_licences(frame, TEMPLATES).collect():
        found[row.doc_id][row.licence] = row.n_places
    assert found == [expected for _, expected in cases]


def test_texts_without_an_id(spark):
    texts = ["Released under the MIT License.", "Some text that goes on for a while.\nReleased under the MIT License.", "Licensed under CC BY 4.0."]
    frame = spark.createDataFrame([(None, text) for text in texts + texts[:1]], "doc_id long, text string")
    found = sorted((r.licence, r.n_places) for r in scan_licences(frame, TEMPLATES).collect())
    assert found == [("CC-BY-4.0", 1), ("MIT", 1), ("MIT", 1)]
