"""Word shingles of whole texts as sorted 64-bit hashes, computed with numpy inside tasks.

Words are the runs between ASCII white space, with A-Z lower-cased. A text with fewer words
than a shingle holds has its whole word sequence as one shingle; one without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mixed(np.arange(1, 257, dtype=np.uint64) * _PRIME)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _PRIME, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start offset of each word of ``data``."""
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = np.concatenate(([False], ~_SPACE[raw], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    lengths = ends - starts
    letters = raw[inside[1:-1]]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    values = _LETTER[_LOWER[letters]] * _powers(int(lengths.max()))[place]
    return mixed(np.add.reduceat(values, first)), starts


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order. Short texts are hashed together."""
    weights = mixed(np.arange(1, size + 1, dtype=np.uint64))
    pending: list[bytes] = []
    held = 0
    for i, text in enumerate(texts):
        pending.append((text or "").encode("utf-8", "replace"))
        held += len(pending[-1])
        if held >= _CHUNK or i == len(texts) - 1:
            words, starts = _word_hashes(b"\n".join(pending))
            bounds = np.cumsum([0] + [len(p) + 1 for p in pending])
            cuts = np.searchsorted(starts, bounds)
            n = max(len(words) - size + 1, 0)
            rows = np.zeros(n, np.uint64)
            for k in range(size):
                rows += words[k:k + n] * weights[k]
            rows = mixed(rows)
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b - a >= size:
                    yield np.unique(rows[a:b - size + 1])
                elif b > a:
                    few = words[a:b] * weights[:b - a]
                    yield mixed(np.add.reduce(few, keepdims=True) + np.uint64(b - a))
                else:
                    yield np.zeros(0, np.uint64)
            pending, held = [], 0
