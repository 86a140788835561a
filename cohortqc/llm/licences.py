"""Licence scan by canonical digests, in built-in functions only.

A text and each of its paragraphs and lines are brought to a canonical form: lower case, without
punctuation, copyright lines and differences of spelling. Its digest is looked up among those of
known licences and notices, which are brought to the same form. ``licences.jsonl`` beside this
module has complete licences and the headers they ask for in source files.
"""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that mean the same, as (pattern, replacement) on lower-case words.
SPELLINGS = (
    (r"\blicence(s|d)?\b", "license$1"), (r"\bsub licen[sc]e\b", "sublicense"), (r"\bnon commercial\b", "noncommercial"),
    (r"\bcopyright owner\b", "copyright holder"), (r"\bversion (?=\d)", ""), (r"\bv(?=\d)", ""), (r"\bgnu gpl\b", "gnu general public license"),
)
#: Copyright lines. A line that starts with ``(c)`` may be a clause of a licence, so it needs a year.
COPYRIGHT = r"(?im)^[\W_]*(?:copyright\b(?=.*(?:\d{4}|©|\(c\)))|©|\(c\)(?=.*\b\d{4}\b)).*$"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ZERO_BSD = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."""

#: Between paragraphs: lines without a letter or digit, as the empty lines of a comment are.
BLANK = r"\n(?:[^\p{L}\p{N}\n]*\n)+"
#: Characters in the canonical form of a paragraph that tells a licence by itself.
TELLING = 80

#: Usual notices by SPDX identifier, and the licences that have many spellings of their title.
KNOWN = (
    ("MIT", _MIT), ("MIT", _MIT.split("\n\n")[0]), ("MIT", "MIT License\n\n" + _MIT),
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("ISC", _ISC), ("0BSD", _ZERO_BSD),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-4.0", "This work is licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."), ("CC-BY-SA-4.0", "This work is licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    *((name, f"SPDX-License-Identifier: {name}") for name in ("MIT", "ISC", "0BSD", "Apache-2.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0")),
    *((name, f"SPDX-License-Identifier: {name}{form}") for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for form in ("-only", "-or-later", "", "+")),
)


def canonical(text: Column) -> Column:
    """The canonical form of a licence text."""
    out = F.lower(F.regexp_replace(text, COPYRIGHT, " "))
    out = F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))
    usual = out
    for pattern, replacement in SPELLINGS:
        usual = F.regexp_replace(usual, pattern, replacement)
    # Few texts hold such a word at all; one search tells.
    return F.when(F.rlike(out, F.lit("|".join(pattern for pattern, _ in SPELLINGS))), usual).otherwise(out)


def known_digests(licences: DataFrame) -> DataFrame:
    """``digest, licence`` of a table ``licence, text``; if licences share a form, the smallest name has it."""
    form = canonical(F.col("text"))
    return licences.select(F.sha2(form, 256).alias("digest"), "licence", F.length(form).alias("size")).where("size > 0").groupBy("digest").agg(
        F.min("licence").alias("licence"), F.max("size").alias("size"))


def complete_licences(spark: SparkSession) -> DataFrame:
    """``licence, text``: complete licences and headers, and each of their long paragraphs that no other licence has."""
    lines = Path(__file__).with_name("licences.jsonl").read_text(encoding="utf-8").splitlines()
    rows = [(x["licence"], x["text"]) for x in map(json.loads, lines)]
    # Copies differ in how they write web addresses.
    rows = {(name, form) for name, text in rows for form in (text.replace("https://", "http://"), text.replace("http://", "https://"))}
    texts = spark.createDataFrame(sorted(rows), "licence string, text string")
    each = texts.select("licence", F.explode(F.split("text", BLANK)).alias("text")).withColumn("form", canonical(F.col("text")))
    own = each.where(F.length("form") >= TELLING).groupBy("form").agg(
        F.min("licence").alias("licence"), F.max("licence").alias("other"), F.min("text").alias("text")).where("licence = other")
    return texts.union(own.select("licence", "text"))


def scan_licences(docs: DataFrame, licences: DataFrame | None = None) -> DataFrame:
    """``doc_id, licence, part``: known licences of each document, and whether its text, a paragraph or a line is one.

    The whole text is looked up, and each of its paragraphs and lines. ``licences(licence, text)`` adds to the
    complete licences and :data:`KNOWN`. Every licence of a document is one
    row, for its largest part; documents without one, or without a text, have none.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(KNOWN, "licence string, text string").union(complete_licences(spark))
    known = known_digests(table if licences is None else table.union(licences.select("licence", "text")))
    text = F.col("text")

    def cut(pattern: str, rank: int) -> Column:
        """The parts between matches, unless the text is a single one."""
        parts = F.transform(F.split(text, pattern), lambda p: F.struct(F.lit(rank).alias("rank"), p.alias("part")))
        return F.when(F.rlike(text, F.lit(pattern)), parts).otherwise(F.array().cast("array<struct<rank:int,part:string>>"))

    parts = F.concat(F.array(F.struct(F.lit(0).alias("rank"), text.alias("part"))), cut(BLANK, 1), cut(r"\n", 2))
    each = docs.where("text is not null").select("doc_id", F.explode(parts).alias("p")).select("doc_id", "p.rank", F.sha2(canonical(F.col("p.part")), 256).alias("digest"))
    return each.join(F.broadcast(known), "digest").groupBy("doc_id", "licence").agg(F.min("rank").alias("rank")).select(
        "doc_id", "licence", F.element_at(F.array(F.lit("text"), F.lit("paragraph"), F.lit("line")), F.col("rank") + 1).alias("part"))
