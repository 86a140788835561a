"""Near duplicates among embeddings: spherical k-means cells, blocked cosine products, components.

Vectors go to the cell of their nearest centre. A vector is also shown, as a guest, to every
other cell that can hold a partner of it: if u lies in cell c and v in cell b, then
``v.b - v.c <= |v - u| * |b - c|``, and linked unit vectors are at most ``sqrt(2 - 2 * least)``
apart. So no link is lost, whatever the centres are; they only decide how much work is saved.
Large cells are cut into blocks, and each pair of blocks is one matrix product.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortqc.llm.graph import connected_components
from cohortqc.runtime import settle

#: The centres are fitted on this many vectors at most, chosen by a hash of their id.
SAMPLE = 20_000
#: Vectors that a cell should hold, and most centres.
CELL, MOST_CENTRES = 2_000, 4_096
#: Vectors in a block.
BLOCK = 1_024


def _unit(rows: list) -> np.ndarray:
    x = np.array(rows, dtype=np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # first, so that no square over- or underflows
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """``k`` unit centres of unit vectors, by spherical k-means from evenly spaced rows."""
    centres = sample[np.linspace(0, len(sample) - 1, k).astype(int)]
    for _ in range(rounds):
        home = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def _cells(centres: np.ndarray, least: float):
    reach = math.sqrt(2 - 2 * least) + 1e-9
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2) if len(centres) <= 512 else None

    @F.arrow_udf("array<int>")
    def cells(vectors: pa.Array) -> pa.Array:
        """The home cell, then those that the vector visits as a guest."""
        out = []
        rows = vectors.to_pylist()
        for at in range(0, len(rows), 2_000):
            near = _unit(rows[at:at + 2_000]) @ centres.T
            home = np.argmax(near, axis=1)
            for i, h in enumerate(home):
                gap = apart[h] if apart is not None else np.linalg.norm(centres - centres[h], axis=1)
                guests = np.flatnonzero(near[i, h] - near[i] <= reach * gap + 1e-12)
                out.append([int(h), *(int(c) for c in guests if c != h)])
        return pa.array(out, pa.list_(pa.int32()))
    return cells


def _compare(least: float):
    def compare(table: pa.Table) -> pa.Table:
        """Per vector at home here: how many vectors it links to; per linked vector: its smallest fellow."""
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        x = _unit(table["embedding"].to_pylist())
        left, right = (np.flatnonzero(table[side].to_numpy(zero_copy_only=False)) for side in ("left", "right"))
        linked = x[left] @ x[right].T >= least
        links = linked @ copies[right]
        rows, cols = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        linked = linked[np.ix_(rows, cols)]
        a, b, top = ids[left][rows], ids[right][cols], np.iinfo(np.int64).max
        low_a, low_b = a.copy(), b.copy()
        while len(rows):
            new_b = np.minimum(low_b, np.where(linked, low_a[:, None], top).min(axis=0))
            new_a = np.minimum(low_a, np.where(linked, new_b[None], top).min(axis=1))
            if (new_a == low_a).all() and (new_b == low_b).all():
                break
            low_a, low_b = new_a, new_b
        return pa.table({
            "id": np.concatenate([ids[left], b]), "links": np.concatenate([links, np.zeros(len(b), np.int64)]),
            "low": np.concatenate([ids[left], low_b])} if not len(rows) else {
            "id": np.concatenate([ids[left], a, b]),
            "links": np.concatenate([links, np.zeros(len(a) + len(b), np.int64)]),
            "low": np.concatenate([ids[left], low_a, low_b])})
    return compare


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding, label)``.

    Vectors of the same label are linked when their cosine, in double precision, is ``least`` or
    more. ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest
    vec_id that links reach, and the vector of that id is kept. Vectors that are null, empty,
    zero, or hold a null or a non-finite number, and those without a label or vec_id, have no
    links. Vectors of different lengths are never linked.
    """
    x = F.col("embedding")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    fit = F.coalesce((F.size(x) > 0) & ~odd & F.exists(x, lambda v: v != 0) & F.col("label").isNotNull()
                     & F.col("vec_id").isNotNull(), F.lit(False))
    rows = vectors.select("vec_id", "label", "embedding", fit.alias("fit")).withColumn(
        "same", F.when(F.col("fit"), F.struct(F.xxhash64("label", "embedding").alias("h"), F.hash("embedding", "label").alias("g"))))
    # Equal vectors are compared once.
    distinct = settle(rows.where("fit").groupBy("same").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")).withColumn("length", F.size("embedding")))
    shown = []
    for length, count in sorted(distinct.groupBy("length").count().collect()):
        alike = distinct.where(F.col("length") == length)
        sample = alike.orderBy(F.xxhash64("id")).limit(SAMPLE).select("embedding").toArrow()["embedding"].to_pylist()
        k = max(1, min(MOST_CENTRES, count // CELL, len(sample)))
        shown.append(alike.withColumn("cells", _cells(fit_centres(_unit(sample), k), least)("embedding")))
    if not shown:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    placed = shown[0]
    for more in shown[1:]:
        placed = placed.union(more)
    placed = settle(placed.select("id", "copies", "label", "length", "embedding", F.posexplode("cells").alias("guest", "cell")))
    cell = ["label", "length", "cell"]
    sizes = placed.groupBy(cell).agg(
        F.ceil(F.sum((F.col("guest") == 0).cast("int")) / BLOCK).cast("int").alias("homes"), F.ceil(F.count("*") / BLOCK).cast("int").alias("all"))
    sizes = sizes.where("homes > 0")
    spread = placed.join(sizes, cell)
    home, other = F.pmod(F.xxhash64("id"), F.col("homes")), F.pmod(F.xxhash64("id", F.lit(1)), F.col("all"))
    # Each row goes to the block pairs where it is on the left (at home), on the right, or both.
    as_left = F.when(F.col("guest") == 0, F.transform(F.sequence(F.lit(0), F.col("all") - 1), lambda j: F.struct(home.cast("int").alias("i"), j.alias("j"))))
    as_right = F.transform(F.sequence(F.lit(0), F.col("homes") - 1), lambda i: F.struct(i.alias("i"), other.cast("int").alias("j")))
    spread = spread.withColumn("at", F.explode(F.array_union(as_right, F.coalesce(as_left, F.array().cast("array<struct<i:int,j:int>>")))))
    spread = spread.select(
        *cell, "id", "copies", "embedding", F.col("at.i").alias("i"), F.col("at.j").alias("j"),
        ((F.col("guest") == 0) & (F.col("at.i") == home)).alias("left"), (F.col("at.j") == other).alias("right"))
    found = settle(spread.groupBy(*cell, "i", "j").applyInArrow(_compare(least), "id long, links long, low long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.where("id <> low").select(F.col("id").alias("a"), F.col("low").alias("b")))
    known = distinct.select("same", "id").join(links, "id").join(parts, "id", "left").select(
        "same", (F.col("links") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    part = F.coalesce("component", "vec_id")
    return rows.join(known, "same", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), part.alias("component_id"),
        F.coalesce(part == F.col("vec_id"), F.lit(True)).alias("kept"))
