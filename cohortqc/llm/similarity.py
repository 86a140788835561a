"""Exact Jaccard join of documents on word shingles, by parity sketches.

A document is a set of shingles. Each shingle is XORed into one word of a sketch, so two sets
that differ in ``d`` shingles differ in at most ``d`` sketch words, and if the sketch has
``d + 1`` words they share one at least. The largest ``d`` that a linked pair can have follows
from the sizes, so documents are sketched per band of sizes and joined on single sketch words
(pigeonhole). A second sketch flips one of 1,024 bits per shingle; its Hamming distance never
exceeds the number of differing shingles and so rules out pairs before their texts are read.

Groups of thousands of copies stay linear: equal sets are one node, and the members of a shared
word are first compared only with its best connected member. Members that this leaves in
different components are then compared with each other, so no link between components is lost.
"""

from __future__ import annotations

import math
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortqc.llm.graph import connected_components
from cohortqc.llm.idfilter import perhaps_listed
from cohortqc.llm.shingles import mixed, shingle_sets
from cohortqc.runtime import settle

#: Sizes in one band differ by this factor at most.
BAND = 1.6
#: Sketch words that a task sorts together before they are shuffled.
SORTED = 1 << 20


@cache
def _band_words(band: int, percent: int) -> tuple[int, int]:
    """The largest set of a band, and its number of sketch words: more than linked sets there can differ in."""
    largest = math.ceil(BAND ** (band + 1))
    needed = 2 * largest * (100 - percent) // (100 + percent) + 1
    return largest, needed + needed // 24 + (needed > 1)


@cache
def _cuts(words: int) -> np.ndarray:
    return np.array([i * (1 << 64) // words for i in range(words)], dtype=np.uint64)


def _sketch_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """One key per sketch word, for the document's own band and each higher one where a partner can lie.

    Unrelated documents share words that are empty in both, so these get no key if a partner must
    share others too: the set's own size bounds how many words a partner there can differ in.
    """
    n, keys = len(shingles), []
    for band in count(int(math.log(n) / math.log(BAND) + 1e-9)):
        if keys and n * 100 < math.floor(BAND ** band) * percent:
            return np.concatenate(keys)
        largest, words = _band_words(band, percent)
        differ = (n + min(n * 100 // percent, largest)) * (100 - percent) // (100 + percent)
        starts = np.searchsorted(shingles, _cuts(words))
        parity = np.bitwise_xor.reduceat(np.append(shingles, np.uint64(0)), starts)
        empty = starts == np.append(starts[1:], n)
        parity[empty] = 0
        key = mixed(parity + mixed(np.arange(words, dtype=np.uint64) + np.uint64(band << 40)))
        keys.append(key[~empty] if empty.sum() < words - differ else key)


def _parities(shingles: np.ndarray, size: int) -> np.ndarray:
    """A sketch of ``size`` bits, each flipped once per shingle that falls on it."""
    flips = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def _node(shingles: np.ndarray) -> int:
    """One number for a whole set; equal sets have the same."""
    return int(mixed(np.bitwise_xor.reduce(mixed(shingles + np.uint64(len(shingles))), keepdims=True)).view(np.int64)[0])


def _features(size: int):
    @F.arrow_udf("struct<n:bigint,node:bigint,bits:array<bigint>,wide:array<bigint>>")
    def features(texts: pa.Array) -> pa.Array:
        counts, nodes, bits, wide, seen = [], [], [], [], set()
        for s in shingle_sets(texts.to_pylist(), size):
            counts.append(len(s))
            node = _node(s) if len(s) else None
            nodes.append(node)
            new = len(s) > 0 and node not in seen  # copies within a batch send one sketch
            seen.add(node)
            bits.append(_parities(s, 1024) if new else None)
            wide.append(_parities(s, 4096) if new and len(s) > 400 else None)
        longs = pa.list_(pa.int64())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), pa.array(bits, longs), pa.array(wide, longs)], ["n", "node", "bits", "wide"])
    return features


def _sorted_words(keys: list[np.ndarray], nodes: list[int]) -> pa.RecordBatch:
    """The distinct ``(key, node)`` pairs; the first node of a key has ``place`` 0 and tells if there are more."""
    key, node = np.concatenate(keys).view(np.int64), np.repeat(np.array(nodes, np.int64), [len(k) for k in keys])
    order = np.lexsort((node, key))
    key, node = key[order], node[order]
    new = np.append(True, (key[1:] != key[:-1]) | (node[1:] != node[:-1]))
    key, node = key[new], node[new]
    first = np.append(True, key[1:] != key[:-1])
    return pa.record_batch({"key": key, "node": node, "place": np.where(first, 0, node), "more": first & ~np.append(first[1:], True)})


def _words(size: int, percent: int):
    def words(batches):
        keys, nodes, held = [], [], 0
        for batch in batches:
            for s in shingle_sets(batch.column("text").to_pylist(), size):
                if len(s):
                    keys.append(_sketch_keys(s, percent))
                    nodes.append(_node(s))
                    held += len(keys[-1])
                if held >= SORTED:
                    yield from _slices(_sorted_words(keys, nodes))
                    keys, nodes, held = [], [], 0
        if held:
            yield from _slices(_sorted_words(keys, nodes))
    return words


def _slices(batch: pa.RecordBatch, rows: int = 1 << 16):
    return (batch.slice(at, rows) for at in range(0, len(batch), rows))


def _shared_words(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``key, node``: the sketch words that different sets have, with each set that has them.

    Words are shuffled once. Tasks group theirs first and send one set of each word to the task
    that compares them; the others are known to share it and go anywhere. So a word that a third
    of all documents have meets in one task only as often as there are groups.
    """
    words = docs.where("doc_id is not null").select("text").mapInArrow(_words(size, percent), "key long, node long, place long, more boolean")
    met = Window.partitionBy("key", "place")
    return words.select(
        "key", "node", "place", F.max("more").over(met).alias("more"), (F.min("node").over(met) < F.max("node").over(met)).alias("differ"),
    ).where("place <> 0 or more or differ").select("key", "node")


def _linked(size: int, percent: int):
    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(shingle_sets(left.to_pylist(), size), shingle_sets(right.to_pylist(), size)):
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())
    return linked


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs of ids whose whole texts reach the similarity. Only texts named in a pair are moved."""
    ids = settle(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
    texts = (
        perhaps_listed(docs.where("doc_id is not null"), "doc_id", ids, "_listed").where("_listed")
        .join(ids, F.col("doc_id") == F.col("id")).groupBy("id").agg(F.min("text").alias("text"))
    )
    texts = settle(texts)
    return settle(
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
        .where(_linked(size, percent)("left", "right")).select("a", "b"))


def _may_link(a: str, b: str, percent: int) -> Column:
    """False if sizes or sketches of the rows aliased ``a`` and ``b`` rule out a link."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    flipped = sum((F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(16)), F.lit(0))
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (flipped * (100 + percent) <= (n + m) * (100 - percent))


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The ``(a, b)`` pairs of ids that the sketches, with those of large sets, leave possible."""
    n, m = F.col("x.n"), F.col("y.n")
    flipped = F.aggregate(F.zip_with("x.wide", "y.wide", lambda v, w: F.bit_count(v.bitwiseXOR(w))), F.lit(0), lambda s, v: s + v)
    return (
        pairs.join(nodes.alias("x"), F.col("a") == F.col("x.id")).join(nodes.alias("y"), F.col("b") == F.col("y.id"))
        .where(_may_link("x", "y", percent) & F.coalesce(flipped * (100 + percent) <= (n + m) * (100 - percent), F.lit(True)))
        .select("a", "b"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents are linked when their sets of ``size``-word shingles have a Jaccard similarity
    of ``percent`` / 100 or more; ``component_id`` is the smallest doc_id that links can reach.
    Texts without words are linked with nothing, nor are rows without a doc_id, whose
    component_id is null. Repeated rows are returned as often as they occur.
    """
    docs = docs.select("doc_id", "text")
    found = _features(size)("text")
    rows = settle(docs.select("doc_id", found.alias("f")).select("doc_id", "f.*"))
    named = rows.where("doc_id is not null and node is not null")
    nodes = settle(named.groupBy("node").agg(F.min("doc_id").alias("id"), F.min("n").alias("n"), F.first("bits", True).alias("bits"), F.first("wide", True).alias("wide")))

    members = settle(_shared_words(docs, size, percent))
    degree = members.groupBy("node").agg(F.count("*").alias("degree"))
    centre = members.join(degree, "node").groupBy("key").agg(F.max(F.struct("degree", "node"))["node"].alias("centre"))
    ids = nodes.select("node", "id")
    spokes = settle(
        members.join(centre, "key").where("node <> centre")
        .select(F.least("node", "centre").alias("left"), F.greatest("node", "centre").alias("right")).distinct()
        .join(ids.alias("a"), F.col("left") == F.col("a.node")).join(ids.alias("b"), F.col("right") == F.col("b.node"))
        .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")))
    links = _verified(settle(_likely(spokes, nodes, percent)), docs, size, percent)
    part = connected_components(links)

    placed = (
        members.join(nodes, "node").join(part.withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"), "left")
        .select("key", "id", "n", "bits", F.coalesce("component", "id").alias("part"))
    )
    # Where only two meet, they have been compared.
    apart = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("count")).where(
        "low < high and count > 2").select("key")
    apart = settle(placed.join(apart, "key"))
    a, b = apart.alias("a"), apart.alias("b")
    rest = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id"))
                  & (F.col("a.part") != F.col("b.part"))
                  & _may_link("a", "b", percent))
    rest = rest.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct().join(spokes, ["a", "b"], "left_anti")
    rest = settle(_likely(rest, nodes, percent))
    part = connected_components(links.union(_verified(rest, docs, size, percent)))

    reached = ids.join(part.withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"), "left").select(
        "node", F.coalesce("component", "id").alias("component_id"))
    return rows.join(reached, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without those that links join to a document of smaller doc_id; rows without a doc_id stay.

    Of rows that repeat a doc_id, all stay or go together.
    """
    go = similar_documents(docs, size, percent).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(go, "doc_id", "left_anti").select(docs.columns)
