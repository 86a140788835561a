"""Toxicity by class-conditional Kneser-Ney models of short letter sequences.

One model is learned from texts labelled toxic and one from the others. Both count in how many
documents each run of four bytes occurs, subtract a discount from every count, and give the freed
probability to the counts that the classes share, so an expression seen once or twice says
nothing about either. A text's score follows from the difference of its two log-likelihoods per
byte, through a logistic curve fitted on labelled texts that the counts leave out.

Texts are lower-cased, and everything in ASCII but letters separates words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortqc.llm.idfilter import perhaps_listed
from cohortqc.runtime import settle

#: Bytes in a run, and the discount of each count.
RUN, DISCOUNT = 4, 0.75
#: The model is a table of this many entries (16 MB), whatever the corpus.
SLOTS = 1 << 22
#: One in so many labelled texts fits the curve instead of the counts.
HELD_BACK = 4
#: Texts that score this much or more are taken for toxic.
TOXIC = 0.7

_WORDS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


class Model(NamedTuple):
    """Log-likelihood difference per run, and the curve ``1 / (1 + exp(-(shift + slope * x)))``."""

    table: np.ndarray
    shift: float
    slope: float


def _runs(text: str | None) -> np.ndarray:
    """Every run of four bytes of a text, as numbers."""
    words = b" ".join((text or "").lower().encode("utf-8", "replace").translate(_WORDS).split())
    b = np.frombuffer(b" " + words + b" ", dtype=np.uint8).astype(np.uint32) if words else np.zeros(0, np.uint32)
    n = max(len(b) - RUN + 1, 0)
    out = np.zeros(n, np.uint32)
    for i in range(RUN):
        out = out << np.uint32(8) | b[i:i + n]
    return out


def _slots(runs: np.ndarray) -> np.ndarray:
    return runs * np.uint32(2654435769) >> np.uint32(10)


def _count(batches):
    """Per class and run of bytes: the documents of a batch that hold it."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        texts = batch.column("text").to_pylist()
        for kind in (0, 1):
            held: list[np.ndarray] = []
            size = 0
            chosen = np.flatnonzero(toxic == kind)
            for k, i in enumerate(chosen):
                held.append(np.unique(_runs(texts[i])))
                size += len(held[-1])
                if size > 2_000_000 or k == len(chosen) - 1:
                    runs, n = np.unique(np.concatenate(held), return_counts=True)
                    yield pa.record_batch({
                        "run": runs.astype(np.int64), "slot": _slots(runs).astype(np.int64),
                        "ordinary": n * (kind == 0), "toxic": n * (kind == 1)})
                    held, size = [], 0


def _likelihoods(counts: DataFrame) -> DataFrame:
    """``slot, gain``: how much likelier a run's last byte is after the others in toxic texts, as a logarithm."""
    counts = counts.groupBy("run", "slot").agg(F.sum("ordinary").alias("n0"), F.sum("toxic").alias("n1"))
    counts = settle(counts.withColumn("context", F.shiftright("run", 8)))
    contexts = counts.groupBy("context").agg(*(f(F.col(f"n{k}")).alias(f"{name}{k}") for k in (0, 1) for name, f in (
        ("all", F.sum), ("freed", lambda n: F.sum(F.least(n.cast("double"), F.lit(DISCOUNT)))))))
    shared = (F.col("n0") + F.col("n1")) / (F.col("all0") + F.col("all1"))
    p = [F.when(F.col(f"all{k}") > 0, (F.greatest(F.col(f"n{k}") - DISCOUNT, F.lit(0.0)) + F.col(f"freed{k}") * shared) / F.col(f"all{k}"))
         .otherwise(shared) for k in (0, 1)]
    seen = F.col("n0") + F.col("n1")
    return counts.join(contexts, "context").groupBy("slot").agg(
        (F.sum((F.log(p[1]) - F.log(p[0])) * seen) / F.sum(seen)).cast("float").alias("gain"))


def _gain(shared):
    @F.arrow_udf("double")
    def gain(texts: pa.Array) -> pa.Array:
        table = shared.value
        return pa.array([float(table[_slots(r)].mean(dtype=np.float64)) if len(r) else 0.0 for r in map(_runs, texts.to_pylist())], pa.float64())
    return gain


def _curve(bins: list) -> tuple[float, float]:
    """Shift and slope of the logistic curve through ``(gain, toxic, count)``, by Newton's method with a weak prior."""
    if not bins or len({b["toxic"] for b in bins}) < 2:
        return (-9.0 if not any(b["toxic"] for b in bins) else 9.0), 0.0
    x, y, n = (np.array([b[c] for b in bins], dtype=float) for c in ("gain", "toxic", "count"))
    scale = x.std() or 1.0
    rows, w = np.stack([np.ones_like(x), x / scale], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (n * (y - p)) - 0.01 * w
        curve = (rows * (n * p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        w += step * min(1.0, 4 / (np.abs(step).max() + 1e-12))
    return float(w[0]), float(max(w[1], 0) / scale)


def learns_from(doc_id: Column) -> Column:
    """Labels are only learned where the id's checksum leaves 0 or 2 when divided by three; the rest tests the model."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) != 1


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from all documents with a label (``doc_id, toxic``) that :func:`learns_from` admits.

    Null and repeated labels are ignored; if an id has both labels, toxic counts. Without
    labelled texts of both classes every score is the same.
    """
    labels = settle(labels.where("toxic in (0, 1)").where(learns_from(F.col("doc_id"))).groupBy(F.col("doc_id").alias("id"))
                    .agg(F.max("toxic").cast("long").alias("toxic")))
    texts = settle(
        perhaps_listed(docs.select("doc_id", "text"), "doc_id", labels.select("id"), "_listed").where("_listed")
        .join(labels, F.col("doc_id") == F.col("id")).select("text", "toxic", (F.pmod(F.xxhash64("id"), F.lit(HELD_BACK)) == 0).alias("held")))
    counts = texts.where("not held").select("text", "toxic").mapInArrow(_count, "run long, slot long, ordinary long, toxic long")
    found = _likelihoods(counts).toArrow()
    table = np.zeros(SLOTS, dtype=np.float32)
    table[found["slot"].to_numpy()] = found["gain"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(table)
    gain = F.round(_gain(shared)("text"), 3)
    bins = texts.where("held").select(gain.alias("gain"), "toxic").groupBy("gain", "toxic").agg(F.count("*").alias("count")).collect()
    return Model(table, *_curve([b.asDict() for b in bins]))


def toxicity(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """Column of scores from 0 to 1 for a text column of ``docs``. An empty or null text has the score of no evidence."""
    gain = _gain(docs.sparkSession.sparkContext.broadcast(model.table))(text)
    return 1 / (1 + F.exp(-(model.shift + gain * model.slope)))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, by a model learned from its labelled ones."""
    score = toxicity(docs, train(docs, labels))
    return docs.select("doc_id", F.coalesce(~learns_from(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those taken for toxic."""
    return docs.where(toxicity(docs, train(docs, labels)) < TOXIC)
