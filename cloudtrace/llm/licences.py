"""Find licence notices in documents by comparing lines, paragraphs and parts of them with licence templates.

Both sides are reduced to letters and digits in lower case, and compared by the Dice coefficient of their sets of
word pairs. A coefficient of ``d`` needs a share of ``d / (2 - d)`` of a template's pairs, so texts without any of a few
telling pairs are never compared.

Null and empty texts have no notice. A repeated row counts once; different texts of one id, or without an id, have rows of
their own. Of equally close templates, the last by name wins.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Notices by which works name their licence, and the short licences themselves.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
     "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
     "persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
     "products derived from this software without specific prior written permission."),
    *((name, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License "
       f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
      for name, work, kind, version in [
          ("GPL-2.0", "program", "General", "2"), ("GPL-3.0", "program", "General", "3"),
          ("LGPL-2.1", "library", "Lesser General", "2.1"), ("LGPL-3.0", "library", "Lesser General", "3"),
      ]),
]


def _plain(text: Column) -> Column:
    """Letters, digits and line breaks in lower case, with one space for anything between them."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def _pairs(passage: Column) -> Column:
    """The set of word pairs of a plain passage."""
    words = F.split(F.trim(F.translate(passage, "\n", " ")), " +")
    following = F.slice(words, 2, F.size(words))
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), following, lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(pairs)


def _hints(templates: list[tuple[str, str]], least: float) -> str:
    """A pattern that every plain text with a close enough passage matches.

    Such a passage has ``least / (2 - least)`` of a template's pairs at least, so it has one of any larger rest of them.
    """
    hints = set()
    for _, text in templates:
        words = re.findall(r"[^\W_]+", text.lower())
        pairs = sorted(set(zip(words, words[1:])), key=lambda pair: (-min(map(len, pair)), pair))
        hints.update(pairs[: len(pairs) - math.ceil(len(pairs) * least / (2 - least) - 1e-9) + 1])
    wanted = "|".join(rf"{a}[ \n]+{b}" for a, b in sorted(hints)) or "(?!)"
    return rf"(?<![^ \n])(?:{wanted})"  # tried where a word begins only


def scan_licences(docs: DataFrame, templates: list[tuple[str, str]], least: float = 0.8) -> DataFrame:
    """Licences named in documents; ``docs`` needs doc_id and text, ``templates`` are pairs of a name and a text.

    Each line, and each paragraph of several lines, is a passage; it counts for the template most like it. A passage
    like none is searched by windows of as many words as a template has; of windows that overlap, the one with most of
    its template counts. Returns doc_id, licence, dice (of the closest place, at least ``least``) and n_places.
    """
    known = docs.sparkSession.createDataFrame(templates, "licence string, template string")
    plain = _plain(F.col("template"))
    known = known.select("licence", _pairs(plain).alias("wanted"), F.size(F.split(F.trim(plain), " +")).alias("length"))
    hints = _hints(templates, least)

    text = F.col("text")
    several = F.filter(F.split(text, r"\n ?\n"), lambda p: F.trim(p).contains("\n"))
    passages = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _plain(text).alias("text"), F.xxhash64("text").alias("key")).where(text.rlike(hints))
    passages = passages.select("doc_id", "key", F.size(F.split(text, "\n")).alias("n_lines"), F.posexplode(F.concat(F.split(text, "\n"), several)).alias("place", "passage"))
    words = F.split(F.trim(F.regexp_replace("passage", r" *\n[ \n]*", "\n ")), " +")  # a line break stays with the word before it
    passages = passages.where(F.col("passage").rlike(hints)).select("doc_id", "key", "n_lines", "place", words.alias("words"), _pairs(F.col("passage")).alias("pairs"))

    def compared(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("common", F.size(F.array_intersect("pairs", "wanted")))
        return rows.withColumn("dice", 2 * F.col("common") / (F.size("pairs") + F.size("wanted")))

    near = compared(passages.join(F.broadcast(known))).where(F.col("common") >= F.size("wanted") * (least / (2 - least)) - 1e-9)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - F.col("length") + 1))
    whole = F.col("dice") >= least
    places = near.withColumn("whole", whole).withColumn("length", F.when(whole, F.size("words")).otherwise(F.col("length")))
    # Windows are cut out before they become rows, or each row would hold a copy of the whole passage.
    windows = F.transform(F.when(F.col("whole"), F.array(F.lit(1))).otherwise(starts), lambda start: F.struct(
        start.alias("start"), F.concat_ws(" ", F.slice("words", start, F.col("length"))).alias("window")))
    windows = F.explode(F.filter(windows, lambda w: w["window"].rlike(hints))).alias("part")
    places = places.select("doc_id", "key", "place", "n_lines", "licence", "wanted", "length", "whole", windows)
    places = places.select("*", "part.*").withColumn("pairs", _pairs(F.col("window")))
    places = compared(places).where(F.col("dice") >= least)
    # What one line of a paragraph says is counted with that line.
    lines = F.transform(F.split("window", "\n"), _pairs)
    alone = F.exists(lines, lambda p: 2 * F.size(F.array_intersect(p, "wanted")) / (F.size(p) + F.size("wanted")) >= least)
    places = places.withColumn("counted", F.col("whole") | (F.col("place") < F.col("n_lines")) | ~alone)
    rank = F.when(F.col("whole"), F.col("dice")).otherwise(F.col("common")).alias("rank")
    found = F.struct("whole", rank, "dice", "licence", "start", (F.col("start") + F.col("length")).alias("end"), "counted")
    ranked = places.groupBy("doc_id", "key", "place").agg(F.sort_array(F.collect_set(found), False).alias("ranked"))
    apart = F.aggregate("ranked", F.slice("ranked", 1, 0), lambda kept, new: F.when(
        F.exists(kept, lambda old: (old["start"] < new["end"]) & (new["start"] < old["end"])), kept
    ).otherwise(F.concat(kept, F.array(new))))
    best = ranked.select("doc_id", "key", F.explode(apart).alias("best")).select("doc_id", "key", "best.*").where("counted")
    found = best.groupBy("doc_id", "key", "licence").agg(F.max("dice").alias("dice"), F.count("*").alias("n_places"))
    return found.drop("key")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named in all documents."""
    return scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"), TEMPLATES)
