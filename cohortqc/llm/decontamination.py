"""Benchmark passages in a corpus, also slightly changed ones, by the q-gram lemma and banded alignment.

Two strings within ``e`` edits of each other, the shorter of length ``m``, share at least
``m - q + 1 - q * e`` q-grams, and at almost the same offset. So a task counts the q-grams that a
document shares with each passage in overlapping bands of diagonals, keeps the bands that reach
this number, and aligns only there. Both sides are compared as lower-case words with single
spaces.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes in a q-gram.
Q = 12
#: Edits allowed in a passage, in hundredths of its length.
EDITS = 6
#: Benchmark text that one pass over the corpus takes, in bytes; a larger benchmark takes several.
PASS_BYTES = 8_000_000

_WORD = re.compile(r"\w+")
_FILTER_BITS = 22
_CHUNK = 1 << 20


def words_only(text: str | None) -> bytes:
    """Lower-case words with single spaces."""
    return " ".join(_WORD.findall((text or "").lower())).encode("utf-8", "replace")


def edit_budget(length: int) -> int:
    """Edits allowed in a passage, no more than leave it a shared q-gram."""
    return max(0, min(length * EDITS // 100, (length - Q) // Q))


def _grams(raw: np.ndarray) -> np.ndarray:
    n = max(len(raw) - Q + 1, 0)
    out = np.zeros(n, dtype=np.uint64)
    low = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        out = out << np.uint64(8) | raw[i:i + n]
    for i in range(8, Q):
        low = low << np.uint64(8) | raw[i:i + n]
    return (out ^ low * np.uint64(0xC2B2AE3D27D4EB4F)) * np.uint64(0x9E3779B97F4A7C15)


def aligned_edits(passage: bytes, region: bytes, most: int, slack: int) -> int | None:
    """Fewest edits that turn the passage into a part of the region, if at most ``most``.

    The part starts within ``slack`` bytes of the region's start; the alignment table is only
    filled in the band of diagonals that this leaves.
    """
    if passage in region:
        return 0
    width = slack + 2 * most + 1
    a, b = np.frombuffer(passage, np.uint8), np.frombuffer(region, np.uint8)
    b = np.concatenate([np.zeros(most, np.uint8), b, np.zeros(width + len(a), np.uint8)])
    far, steps = len(passage) + 1, np.arange(width)
    row = np.zeros(width, dtype=np.int64)  # edits at column i + k - most after i letters of the passage
    for i, letter in enumerate(a):
        same = row + (b[i:i + width] != letter)
        down = np.append(row[1:], far) + 1
        row = np.minimum(same, down)
        row = np.minimum.accumulate(row - steps) + steps
        if row.min() > most:
            return None
    return int(row.min())


class PassageIndex:
    """The q-grams of some benchmark passages, with their offsets."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.items = [(i, p) for i, p in items if len(p) >= Q]
        self.edits = np.array([edit_budget(len(p)) for _, p in self.items], dtype=np.int64)
        self.least = np.array([len(p) - Q + 1 - Q * e for (_, p), e in zip(self.items, self.edits.tolist())], dtype=np.int64)
        grams = [_grams(np.frombuffer(p, np.uint8)) for _, p in self.items]
        gram = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        offset = np.concatenate([np.arange(len(g)) for g in grams]) if grams else item
        order = np.argsort(gram, kind="stable")
        self.item, self.offset = item[order], offset[order]
        self.gram, self.start, self.count = np.unique(gram[order], return_index=True, return_counts=True)
        self.perhaps = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.perhaps[self.gram >> np.uint64(64 - _FILTER_BITS)] = True
        self.band = int(2 * self.edits.max(initial=0) + 16)

    def search(self, data: bytes, bounds: np.ndarray) -> list[tuple[int, int, int, int]]:
        """``(text number, item, byte offset, edits)`` for texts that lie in ``data`` between ``bounds``."""
        if not self.items:
            return []
        grams = _grams(np.frombuffer(data, np.uint8))
        at = np.flatnonzero(self.perhaps[grams >> np.uint64(64 - _FILTER_BITS)])
        slot = np.minimum(np.searchsorted(self.gram, grams[at]), len(self.gram) - 1)
        real = self.gram[slot] == grams[at]
        at, slot = at[real], slot[real]
        n = self.count[slot]
        entry = np.repeat(self.start[slot] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
        item = self.item[entry]
        diagonal = np.repeat(at, n) - self.offset[entry] + len(data)  # of the data against the passage, never negative
        best: dict[tuple[int, int], tuple[int, int]] = {}
        width = self.band
        bands = np.concatenate([diagonal // width, diagonal // width - 1])  # each band overlaps the next by half
        key, shared = np.unique(np.tile(item, 2) << 40 | bands + 1, return_counts=True)
        for k, s in zip(key.tolist(), shared.tolist()):
            i, band = k >> 40, (k & (1 << 40) - 1) - 1
            if s < self.least[i]:
                continue
            passage, most = self.items[i][1], int(self.edits[i])
            start = band * width - len(data)
            end = start + 2 * width + len(passage) + most
            first, last = np.searchsorted(bounds, [max(start - most, 0), end], side="right").tolist()
            for t in range(first - 1, min(last, len(bounds) - 1)):
                low, high = max(start - most, int(bounds[t])), min(end, int(bounds[t + 1]) - 1)
                if high - low < len(passage) - most:
                    continue
                edits = aligned_edits(passage, data[low:high], most, 2 * width + 2 * most)
                if edits is not None and edits < best.get((t, i), (most + 1,))[0]:
                    best[t, i] = (edits, low)
        return [(t, self.items[i][0], low, e) for (t, i), (e, low) in best.items()]


def _found(shared):
    @F.arrow_udf("array<struct<item_id:bigint,edits:int>>")
    def found(texts: pa.Array) -> pa.Array:
        index = shared.value
        out: list[list[dict]] = []
        held, size = [], 0
        rows = texts.to_pylist()
        for k, text in enumerate(rows):
            held.append(words_only(text))
            size += len(held[-1])
            if size >= _CHUNK or k == len(rows) - 1:
                bounds = np.cumsum([0] + [len(h) + 1 for h in held])
                hits = defaultdict(list)
                for t, item, _, edits in index.search(b"\n".join(held), bounds):
                    hits[t].append({"item_id": item, "edits": edits})
                out.extend(sorted(hits[t], key=lambda h: h["item_id"]) for t in range(len(held)))
                held, size = [], 0
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])))
    return found.asNondeterministic()  # or filters on the result would search each text again


def _indexes(benchmark: DataFrame):
    """The benchmark's passages as indexes of bounded size, read in order of their id."""
    items, size = [], 0
    for row in benchmark.where("item_id is not null and text is not null").select("item_id", "text").orderBy("item_id", "text").toLocalIterator():
        items.append((row["item_id"], words_only(row["text"])))
        size += len(items[-1][1])
        if size >= PASS_BYTES:
            yield PassageIndex(items)
            items, size = [], 0
    yield PassageIndex(items)


def with_leaks(docs: DataFrame, benchmark: DataFrame, column: str) -> DataFrame:
    """``docs`` with an array column of the benchmark items found in ``text``: ``(item_id, edits)``.

    A passage is found if up to six in a hundred of its letters are inserted, deleted or changed;
    case, punctuation and spacing do not count. Passages of under twelve letters are not searched
    for. Null and empty texts hold none.
    """
    spark = docs.sparkSession
    parts = [_found(spark.sparkContext.broadcast(index))("text") for index in _indexes(benchmark)]
    return docs.withColumn(column, parts[0] if len(parts) == 1 else F.concat(*parts))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits``: each benchmark item that a document holds, with the edits it took."""
    return with_leaks(docs.select("doc_id", "text"), benchmark, "leaks").select("doc_id", F.inline("leaks"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    return with_leaks(docs, benchmark, "_leaks").where(F.size("_leaks") == 0).drop("_leaks")
