import json
import random
import re
from collections import Counter
from pathlib import Path

from cohortqc.llm import licences
from cohortqc.llm.licences import scan_licences
from cohortqc.llm.quotes import rebuild_conversations, reply_links
from cohortqc.llm.sharding import fill_table, place_on_shards


def test_licences_in_any_spelling(spark, make_docs, odd):
    rows = odd + [
        (1, "Some words.\nlicensed under the APACHE licence -- version 2.0\nMore words."), (2, "Copyright (c) 2020 Somebody\nReleased under the MIT License"),
        (3, "Released under the MIT License, but not really."), (4, "House rules\n\nDo what\nyou like."),
        (5, "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0."),
    ]
    own = spark.createDataFrame([("House", "Do what you like")], "licence string, text string")
    got = {tuple(r) for r in scan_licences(make_docs(rows), own).collect()}
    assert got == {(1, "Apache-2.0", "line"), (2, "MIT", "text"), (4, "House", "paragraph"), (5, "CC-BY-NC-4.0", "line")}
    assert scan_licences(make_docs([])).collect() == []


def test_complete_licences_and_file_headers(make_docs):
    texts = {}
    for line in Path(licences.__file__).with_name("licences.jsonl").read_text(encoding="utf-8").splitlines():
        row = json.loads(line)
        texts.setdefault(row["licence"], row["text"])
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0"]
    # Source files made up for the test.
    header = """# Copyright 2021 Somebody
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     https://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
import os
"""
    gnu = """/* This file is part of a tool.
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */
int main() {}
"""
    rows = [(i, "Copyright (c) 2020 Somebody\n\n" + texts[name]) for i, name in enumerate(names)] + [(50, header), (51, gnu)]
    got = {(r.doc_id, r.licence, r.part) for r in scan_licences(make_docs(rows)).collect()}
    assert {(i, name, "text") for i, name in enumerate(names)} <= got
    assert {x for x in got if x[0] >= 50} == {(50, "Apache-2.0", "paragraph"), (51, "GPL-3.0", "paragraph")}
    assert len(got) == len(rows), "no text is taken for another licence"


def test_changed_clauses_and_other_line_breaks(make_docs):
    rows = map(json.loads, Path(licences.__file__).with_name("licences.jsonl").read_text(encoding="utf-8").splitlines())
    apache = max((x["text"] for x in rows if x["licence"] == "Apache-2.0"), key=len)
    paragraphs = re.split(r"\n\s*\n", apache)
    changed = [f"(c) You may do as you like{p[-1]}" if p.strip().startswith("(c)") else p for p in paragraphs]
    assert changed != paragraphs
    spdx = ["BSD-2-Clause", "GPL-2.0-only", "GPL-3.0-or-later"]
    docs = [(1, "\n\n".join(" ".join(p.split()) for p in paragraphs)), (2, "\n\n".join(changed)), (3, "(c) 2021 Somebody\n" + apache)]
    docs += [(10 + i, f"// SPDX-License-Identifier: {x}\nint x;") for i, x in enumerate(spdx)]
    got = {r.doc_id: (r.licence, r.part) for r in scan_licences(make_docs(docs)).collect()}
    assert got[1] == got[3] == ("Apache-2.0", "text") and got[2] != ("Apache-2.0", "text")
    assert [got[10 + i] for i in range(3)] == [("BSD-2-Clause", "line"), ("GPL-2.0", "line"), ("GPL-3.0", "line")]


def test_shards_are_even_and_stay(spark, make_docs, odd):
    names = [f"s{i}" for i in range(10)]
    table = fill_table(names, 1_009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = fill_table(names[:9], 1_009)
    moved = sum(names[a] != names[b] for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.15 * len(table), "few slots of the other shards move"
    docs = make_docs(odd + [(i, "t") for i in range(500)])
    placed = place_on_shards(docs, names)
    assert placed.columns == [*docs.columns, "slot", "shard"] and placed.count() == docs.count()
    again = {(r.doc_id, r.text): r.shard for r in place_on_shards(docs.repartition(5), names).collect()}
    assert all(again[r.doc_id, r.text] == r.shard for r in placed.collect())


def test_conversations_from_quotes(spark):
    # Messages made up for the test.
    messages = [
        (1, "user", "How do I bake bread?"), (2, "helper", "> How do I bake bread?\nWith flour and patience."),
        (3, "user", ">> How do I bake bread?\n> With flour and patience.\n\nHow much flour?"), (4, "user", "How do I bake bread?"),
        (5, "helper", "> how do I BAKE bread\nAgain: flour."), (6, "user", None), (7, None, "> nobody said this\nHm."), (8, "user", ""), (8, "user", ""),
        (None, "user", "lost"), (9, "user", "> Again: flour.\n> of the best kind?\nYes."),
    ]
    df = spark.createDataFrame(messages, "message_id long, role string, text string")
    got = {r.message_id: (r.conversation_id, r.position, r.parent_id, r.text) for r in rebuild_conversations(df).collect()}
    assert got == {
        1: (1, 0, None, "How do I bake bread?"), 2: (1, 1, 1, "With flour and patience."), 3: (1, 2, 2, "How much flour?"),
        4: (4, 0, None, "How do I bake bread?"), 5: (4, 1, 4, "Again: flour."), 6: (6, 0, None, ""), 7: (7, 0, None, "Hm."), 8: (8, 0, None, ""),
        9: (9, 0, None, "Yes."),
    }
    assert rebuild_conversations(df.where("false")).collect() == []


def test_single_quoted_passages(spark):
    # Messages made up for the test.
    first, second = "Bread needs flour.\nAnd water.", "Cake needs sugar, and eggs."
    messages = [
        (1, f"{first}\n\n{second}"), (2, "> Cake needs sugar,\n> and eggs.\nHow many eggs?"), (3, f"{first}\n\n{second}"),
        (4, "> Bread needs flour.\n> And water.\nYes.\n> Cake needs sugar, and eggs.\nNo."), (5, "Cake needs sugar, and eggs."),
        (6, "> Bread needs flour. And water.\n>\n> Cake needs sugar, and eggs.\n\nThanks."), (7, ">>> How many eggs?\n>> lost words\n> more lost words\nThree."),
        (8, "> Bread needs flour. And water.\n\n> Cake needs sugar, and eggs.\n> But why?\nWell."), (9, "> " * 300 + "deep\n" + "> Well.\n" + "Long.\n" * 20_000),
    ]
    df = spark.createDataFrame([(i, "user", t) for i, t in messages], "message_id long, role string, text string")
    assert {r.id: r.parent for r in reply_links(df).collect()} == {1: None, 2: 1, 3: None, 4: 3, 5: None, 6: 3, 7: 2, 8: 3, 9: 8}


def test_links_equal_a_plain_search(spark):
    """Random messages that quote all or some paragraphs of earlier ones; many share their words."""
    r = random.Random(8)
    own, quoted, texts = {}, {}, {}
    for i in range(400):
        own[i] = [r.choice(["yes", "no", "thanks", f"word{r.randrange(60)} and more", f"only {i}"]) for _ in range(r.randint(1, 3))]
        quoted[i] = []
        if i and r.random() < 0.8:
            of = r.randrange(i)
            quoted[i] = own[of] if r.random() < 0.5 else r.sample(own[of], r.randint(1, len(own[of])))
        texts[i] = "\n>\n".join("> " + p for p in quoted[i]) + "\n" + "\n\n".join(own[i])

    def plain(parts):
        return "".join(parts).replace(" ", "")

    def search(i):
        if not quoted[i]:
            return None
        whole = plain(quoted[i])
        for same in (lambda j: plain(own[j]) == whole and not quoted[j], lambda j: whole in {plain(own[j]), *map(plain, ([p] for p in own[j]))}):
            found = [j for j in range(i) if same(j)]
            if found:
                return found[-1]
        sizes = Counter()
        for p in set(quoted[i]):
            sizes[max(j for j in range(i) if p in own[j])] += len(plain([p]))
        return max(sizes, key=lambda j: (sizes[j], j))

    df = spark.createDataFrame([(i, "user", t) for i, t in texts.items()], "message_id long, role string, text string")
    assert {x.id: x.parent for x in reply_links(df).collect()} == {i: search(i) for i in texts}
