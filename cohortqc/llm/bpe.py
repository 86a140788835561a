"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

A task gathers the distinct words of a batch of texts and lays their bytes out as rows of equal
width. In each step every word merges its pair of lowest rank, for all words at once in numpy; a
merge touches only its own place and the two neighbouring pairs. Long words lie in one linked
sequence instead, and a heap gives their pairs in rank order. Words repeat, so a bounded cache
keeps their ids from one batch to the next.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the rank files split a text into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A worker remembers the ids of this many words, and of as many older ones that it still meets.
#: Both together take about 40 MB.
CACHED_WORDS = 80_000
#: Longer words (characters) are not remembered.
LONG_WORD = 64

#: Words of at most so many bytes are merged together, in rows as wide as the longest of a class.
WIDTHS = (8, 16, 32)
#: Rows merged at once; they take some 20 MB at the greatest width.
ROWS = 20_000

#: Stands between words; larger than any id, so that it forms no pair.
END = (1 << 20) - 1


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their rank, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encodes and decodes with one rank table."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = dict(zip(ranks.values(), ranks.keys()))
        self.decimal = {rank: str(rank) for rank in self.tokens}
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        self.pairs = {
            ranks[token[:i]] << 20 | ranks[token[i:]]: rank
            for token, rank in ranks.items() for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        pairs = np.fromiter(self.pairs.items(), np.dtype((np.int64, 2)), len(self.pairs))
        pairs = pairs[pairs[:, 0].argsort()]
        # The last key is larger than any pair's.
        self.keys, self.merged = np.append(pairs[:, 0], 1 << 40), np.append(pairs[:, 1], END).astype(np.int32)
        self.first = np.array(self.bytes, np.int32)
        self.cached: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.words = regex.compile(SPLIT)
        self.spaces = regex.compile(r"\s\s")

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as the bytes of 32-bit integers. A word that is a token needs no merges."""
        out = [array("i", [self.ranks[w]]).tobytes() if w in self.ranks else b"" for w in words]
        sizes = np.fromiter((0 if done else len(w) for w, done in zip(words, out)), np.int64, len(words))
        least = 0
        for width in WIDTHS:
            some = np.flatnonzero((sizes > least) & (sizes <= width))
            for i in range(0, len(some), ROWS):
                at = some[i:i + ROWS].tolist()
                for k, ids in zip(at, self._merge_rows([words[k] for k in at], width)):
                    out[k] = ids
            least = width
        at = np.flatnonzero(sizes > least).tolist()
        for k, ids in zip(at, self._merge_long([words[k] for k in at])):
            out[k] = ids.tobytes()
        return out

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, or END if they don't merge."""
        key = left.astype(np.int64) << 20 | right
        at = self.keys.searchsorted(key)
        return np.where(self.keys[at] == key, self.merged[at], END)

    def _merge_rows(self, words: list[bytes], width: int) -> list[bytes]:
        """Token ids of words of at most ``width`` bytes: each step merges every word's first pair of lowest rank."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        wide = width + 2  # an END on both sides
        ids = np.full((len(words), wide), END, np.int32)
        inside = np.arange(wide) - 1
        ids[(inside >= 0) & (inside < sizes[:, None])] = self.first[np.frombuffer(b"".join(words), np.uint8)]
        ids = ids.ravel()
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        ranks = np.full(len(ids), END, np.int32)
        held = np.flatnonzero((ids[:-1] != END) & (ids[1:] != END))
        ranks[held] = self._ranks_of(ids[held], ids[held + 1])
        rows, table = np.arange(len(words)), ranks.reshape(-1, wide)
        while len(rows):
            p = rows * wide + table[rows].argmin(axis=1)
            rank = ranks[p]
            more = rank != END
            rows, p, rank = rows[more], p[more], rank[more]
            q, prev = after[p], before[p]
            nxt = after[q]
            ids[p], ids[q], ranks[q] = rank, END, END
            after[p], before[nxt] = nxt, p
            ranks[p] = self._ranks_of(rank, ids[nxt])
            ranks[prev] = self._ranks_of(ids[prev], rank)
        left = ids.reshape(-1, wide) != END
        ends = (4 * left.sum(axis=1).cumsum()).tolist()
        flat = ids[left.ravel()].tobytes()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_long(self, words: list[bytes]) -> list[array]:
        """Token ids of words of any length: all merges of all words, lowest rank first, left to right."""
        out: list[array | None] = [None] * len(words)
        ids, starts = [END], []
        for i, word in enumerate(words):
            starts.append((i, len(ids)))
            ids.extend(map(self.bytes.__getitem__, word))
            ids.append(END)
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        pairs = self.pairs
        where: dict[int, list[int]] = {}
        # A pair is keyed by both ids in one number; a word's end gives a key that no pair has.
        for p, (left, right) in enumerate(zip(ids, ids[1:])):
            rank = pairs.get(left << 20 | right)
            if rank is not None:
                if rank in where:
                    where[rank].append(p)
                else:
                    where[rank] = [p]
        heap = list(where)
        heapq.heapify(heap)
        while heap:
            rank = heapq.heappop(heap)
            positions = where.pop(rank, None)
            if positions is None:
                continue
            positions.sort()
            for k, p in enumerate(positions):
                q = after[p]
                if pairs.get(ids[p] << 20 | ids[q]) != rank:
                    continue  # a neighbour has changed since
                nxt, prev = after[q], before[p]
                ids[p], ids[q] = rank, END
                after[p], before[nxt] = nxt, p
                new = pairs.get(ids[prev] << 20 | rank)
                other = pairs.get(rank << 20 | ids[nxt])
                if new is not None:
                    if new in where:
                        where[new].append(prev)
                    else:
                        where[new] = [prev]
                        heapq.heappush(heap, new)
                if other is not None:
                    if other in where:
                        where[other].append(p)
                    else:
                        where[other] = [p]
                        heapq.heappush(heap, other)
                if (new is not None and new < rank) or (other is not None and other < rank):
                    # The word has a better merge now; the other positions of this rank wait.
                    if rest := positions[k + 1:]:
                        if rank not in where:
                            heapq.heappush(heap, rank)
                        where[rank] = where.get(rank, []) + rest
                    break
        for i, p in starts:
            found = array("i")
            while ids[p] != END:
                found.append(ids[p])
                p = after[p]
            out[i] = found
        return out

    def _pieces(self, text: str) -> list[str]:
        """The text cut before single spaces, where the split pattern always cuts."""
        parts = text.split(" ")
        if not self.spaces.search(text):
            return parts[:1] + [" " + p for p in parts[1:]]
        out = [parts[0]]
        for part in parts[1:]:
            if part and not part[0].isspace() and out[-1] and not out[-1][-1].isspace():
                out.append(" " + part)
            else:
                out[-1] += " " + part
        return out

    def encode(self, texts: list[str]) -> list[array]:
        """Token ids of each text."""
        cut = [self._pieces(t) for t in texts]
        known, older = self.cached, self.older
        fresh = {p for pieces in cut for p in pieces if p not in known}
        known.update((p, older[p]) for p in fresh if p in older)
        split = {p: self.words.findall(p) for p in fresh if p not in known}
        words = list({w for ws in split.values() for w in ws if w not in known})
        for word, ids in zip(words, self.merge([w.encode("utf-8", "replace") for w in words])):
            known[word] = ids
        for piece, ws in split.items():
            if len(ws) != 1:
                known[piece] = b"".join([known[w] for w in ws])
        out = [array("i", b"".join([known[p] for p in pieces])) for pieces in cut]
        for word in [w for w in (*words, *split) if len(w) > LONG_WORD]:
            known.pop(word, None)
        if len(known) > CACHED_WORDS:
            self.cached, self.older = {}, known
        return out

    def decode(self, ids) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


_REPLAYS: dict[int, MergeReplay] = {}


def _worker_replay(shared) -> MergeReplay:
    """This worker's codec for a broadcast rank table; it lives as long as the worker, with its cache."""
    key = hash(frozenset(list(shared.value.items())[-100:])) ^ len(shared.value)
    if key not in _REPLAYS:
        _REPLAYS.clear()
        _REPLAYS[key] = MergeReplay(shared.value)
    return _REPLAYS[key]


def _groups(texts: pa.Array, limit: int = 500_000):
    """Runs of texts of about ``limit`` characters, so that a batch needs little memory at once."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held


def token_ids(spark: SparkSession, text: str | Column, ranks: dict[bytes, int]) -> Column:
    """Column of token ids (array of int) of a text column; a null text has none."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        replay = _worker_replay(shared)
        offsets, values = [0], array("i")
        for group in _groups(texts):
            for ids in replay.encode(group):
                values.extend(ids)
                offsets.append(len(values))
        flat = pa.Array.from_buffers(pa.int32(), len(values), [None, pa.py_buffer(values)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)
    return encoded(text)


def token_digests(spark: SparkSession, text: str | Column, ranks: dict[bytes, int]) -> Column:
    """Struct column that proves a round trip: ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The first digest is that of the decimal ids joined by single spaces, the second that of the
    bytes that decoding these ids gives. A null text counts as empty.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digests(texts: pa.Array) -> pa.Array:
        replay = _worker_replay(shared)
        rows = []
        for group in _groups(texts):
            for ids in replay.encode(group):
                ids = ids.tolist()
                said = " ".join(map(replay.decimal.__getitem__, ids)).encode()
                rows.append((len(ids), hashlib.sha256(said).hexdigest(), hashlib.sha256(replay.decode(ids)).hexdigest()))
        n, said, decoded = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(said, pa.string()), pa.array(decoded, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"])
    return digests(text)
