import random
import re

import numpy as np

from cohortqc.llm.similarity import _sketch_keys, keep_one_of_each_group, similar_documents


def brute_force(rows, size, percent):
    def shingles(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        if len(words) < size:
            return {tuple(words)} if words else set()
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}

    rows = [(i, shingles(t)) for i, t in rows]
    part = {i: i for i, _ in rows if i is not None}

    def top(i):
        while part[i] != i:
            i = part[i]
        return i

    for k, (i, a) in enumerate(rows):
        for j, b in rows[:k]:
            if i is not None and j is not None and a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((top(i), top(j)))
                part[y] = x
    return sorted(((i, len(s), top(i) if i is not None else None) for i, s in rows), key=repr)


def corpus(prose, odd):
    """Copies, chains of small edits, and short texts that share most of their words."""
    r = random.Random(5)
    rows, n = list(odd), 0
    for seed, words, copies in ((1, 60, 40), (2, 200, 25), (3, 900, 6), (4, 12, 30)):
        base = prose(seed, words).split()
        last = base
        for k in range(copies):
            at = base if k % 3 else last
            last = list(at)
            for _ in range(r.choice([0, 1, 1, 2, words // 60 + 1])):
                last[r.randrange(len(last))] = f"edit{r.randrange(9)}"
            rows.append((n := n + 1, (" " if k % 2 else "\n").join(last)))
    rows += [(500 + i, prose(100 + i, 40)) for i in range(20)]
    return rows + [(600 + i, f"one very common line of eleven words that many texts share {i}") for i in range(12)]


def test_equals_brute_force(make_docs, prose, odd):
    rows = corpus(prose, odd)
    for size, percent in ((3, 90), (5, 80)):
        got = sorted(map(tuple, similar_documents(make_docs(rows), size, percent).collect()), key=repr)
        assert got == brute_force(rows, size, percent)


def test_one_of_each_group_stays(make_docs, prose, odd):
    rows = corpus(prose, odd)
    docs = make_docs(rows)
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    want = [i for i, _, part in brute_force(rows, 5, 80) if i is None or i == part]
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == sorted(want, key=repr)


def test_no_rows(make_docs):
    assert similar_documents(make_docs([])).collect() == []


def test_linked_sets_share_a_sketch_word():
    r = np.random.default_rng(1)
    for percent in (50, 80, 90):
        linked = 0
        while linked < 500:
            n = int(r.integers(1, 120))
            most = n * (100 - percent) // 100 + 1
            a = np.unique(r.integers(0, 1 << 63, n, dtype=np.uint64))
            b = np.union1d(a[r.integers(0, most):], r.integers(0, 1 << 63, r.integers(0, most + 1), dtype=np.uint64))
            both = len(np.intersect1d(a, b))
            if 100 * both >= percent * (len(a) + len(b) - both) and both:
                linked += 1
                assert len(np.intersect1d(_sketch_keys(a, percent), _sketch_keys(b, percent)))
