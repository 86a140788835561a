import math
import random
import re
from collections import Counter

import pytest

from cohortqc.llm import ranking

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def brute_force(docs, items, k=20):
    """Every document scored against every item, word by word."""
    bags = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n, length = len(bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(w for _, b in bags for w in b)
    asked = {}
    for i, text in set(items):
        asked.setdefault(i, Counter()).update(terms(text))
    out = []
    for item, wanted in asked.items():
        scored = []
        for i, bag in bags:
            m = 75 + 25 * sum(bag.values()) * n // length
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 12 * m))
                        for w, times in wanted.items() if w in bag)
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [16_000_000, 500])
def test_equals_brute_force(spark, monkeypatch, make_docs, odd, block):
    monkeypatch.setattr(ranking, "BLOCK", block)
    if block < 1_000:
        monkeypatch.setattr(ranking, "ITEMS", 3)
        monkeypatch.setattr(ranking, "ROWS", 7)
    r = random.Random(4)
    said = [f"w{i}" for i in range(40)] + ["Été", "ÉTÉ", "naïve", "日本", "K9", "it's", "A-B"]
    docs = [(i, " ".join(r.choices(said, k=r.randint(1, 60)))) for i in range(120)]
    docs += [(i, docs[i % 3][1]) for i in range(130, 190)]  # many exact copies
    docs += [(i, f"w1 w2 other{i} words{i}") for i in range(200, 240)]  # one bag, different texts
    docs += odd
    items = [(i, " ".join(r.choices(said, k=r.randint(1, 12)))) for i in range(12)]
    items += [(20, "w1 W1 w2"), (21, None), (22, ""), (23, "nowhere"), (20, "w1 W1 w2"), (24, "one TWO three sentence")]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in items], "item_id int, text string, rank int, bag string")
    got = sorted(map(tuple, ranking.rank_documents(make_docs(docs), table).collect()))
    assert got == brute_force(docs, items)


def test_empty_sides(spark, make_docs):
    items = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert ranking.rank_documents(make_docs([]), items).collect() == []
    assert ranking.rank_documents(make_docs([(1, "a word")]), items.where("false")).collect() == []
