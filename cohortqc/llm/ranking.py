"""Ranked lexical search of many items over all documents, scoring equal bags of words once.

For a search only the words of the items matter. Each document is cut to these words and their
counts, its bag; what else it holds only enters its length. Documents with equal bags and equal
length measure form a class, which is scored once for each item. The best classes are then
expanded to their members, smallest doc_id first.

* The items' words reach the tasks as a bitmap of ``BITS`` bits, whatever their number. The few
  other words that pass it split classes but weigh nothing.
* Classes are grouped by their whole bag; the hash before it only makes comparisons cheap.
* Classes and items meet in blocks of limited size. A block keeps the best classes of each item.
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortqc.llm.idfilter import perhaps_listed
from cohortqc.runtime import settle

#: Size of the bitmap of words.
BITS = 1 << 22
#: Characters of bags, items, and items' words in one block.
BLOCK, ITEMS, WORDS = 16_000_000, 256, 50_000
#: Classes scored at once, and words counted before a task passes them on.
ROWS, COUNTED = 4_096, 500_000

# Words are runs of ASCII letters and digits and of all that is not ASCII; only A-Z changes case.
# In UTF-8 all bytes of other characters are 128 or more, so bytes tell words apart.
_CUT = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text."""
    return text.translate(_CUT).split()


class _Listed(dict):
    """Whether each word passes the bitmap, looked up once a word."""

    def __init__(self, bitmap: bytes | None):
        self.bitmap = bitmap

    def __missing__(self, word: bytes) -> bool:
        at = crc32(word) % BITS
        passes = self[word] = self.bitmap is None or bool(self.bitmap[at >> 3] >> (at & 7) & 1)
        return passes


def _bags(bitmap: bytes | None):
    @F.arrow_udf("struct<n:bigint,bag:string>")
    def bags(texts: pa.Array) -> pa.Array:
        """How many words a text has, and its listed words in order, each followed by its count."""
        listed, sizes, out = _Listed(bitmap), [], []
        for text in texts.cast(pa.binary()).to_pylist():
            found = words(text or b"")
            counts = Counter(filter(listed.__getitem__, found))
            sizes.append(len(found))
            out.append(b" ".join([b"%b %d" % pair for pair in sorted(counts.items())]))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(out, pa.binary()).cast(pa.string())], ["n", "bag"])
    return bags


def _item_words(items: DataFrame) -> DataFrame:
    """``item_id, word, times``."""
    parts = items.select("item_id", "text").distinct().select("item_id", F.split(_bags(None)("text")["bag"], " ").alias("p"))
    pairs = F.arrays_zip(F.filter("p", lambda _, i: i % 2 == 0).alias("word"), F.filter("p", lambda _, i: i % 2 == 1).alias("times"))
    return parts.where("item_id is not null and p[0] <> ''").select("item_id", F.explode(pairs).alias("w")).groupBy("item_id", F.col("w.word").alias("word")).agg(
        F.sum(F.col("w.times").cast("long")).alias("times"))


def _bitmap(vocabulary: DataFrame) -> bytes:
    """The words of ``vocabulary`` as set bits."""
    slot = F.crc32(F.encode("word", "utf-8")) % BITS + 1
    parts = vocabulary.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    found = {r.part - 1: bytes(r.bits) for r in parts}
    return b"".join(found.get(i, bytes(4_096)) for i in range(BITS // 32_768))


def _holders(batches):
    """``word, df``: in how many documents of these classes each word is."""
    found: Counter = Counter()

    def counted():
        return pa.record_batch({"word": pa.array(found.keys(), pa.string()), "df": pa.array(found.values(), pa.int64())})

    for batch in batches:
        for bag, size in zip(batch.column("bag").to_pylist(), batch.column("size").to_pylist()):
            if size == 1:
                found.update(bag.split(" ")[::2])
            else:
                found.update(dict.fromkeys(bag.split(" ")[::2], size))
        if len(found) > COUNTED:
            yield counted()
            found.clear()
    yield counted()


def _best(k: int):
    def best(classes: pa.Table, items: pa.Table) -> pa.Table:
        """The ``k`` best classes of this block for each of its items."""
        slots: dict[str, int] = {}
        asked = items["words"].to_pylist()
        for pairs in asked:
            for p in pairs:
                slots.setdefault(p["word"], len(slots) + 1)  # slot 0 is for all other words
        weights = np.zeros((len(slots) + 1, len(asked)), np.int64)
        for i, pairs in enumerate(asked):
            for p in pairs:
                weights[slots[p["word"]], i] = p["weight"]
        first, m = classes["first"].to_numpy(), classes["m"].to_numpy()
        order = np.argsort(first, kind="stable")
        top, held = np.zeros((0, len(asked)), np.int64), np.zeros((0, len(asked)), np.int64)
        for at in range(0, len(order), ROWS):
            rows = order[at:at + ROWS]
            scores = np.zeros((len(rows), len(asked)), np.int64)
            for i, (bag, length) in enumerate(zip(classes["bag"].take(rows).to_pylist(), m[rows].tolist())):
                parts = bag.split(" ")
                tf = np.array(list(map(int, parts[1::2])), np.int64)
                scores[i] = (1_000_000_000 * tf // (1_000 * tf + 12 * length)) @ weights[list(map(slots.get, parts[::2], repeat(0)))]
            scores, rows = np.vstack([top, scores]), np.vstack([held, np.broadcast_to(rows[:, None], scores.shape)])
            keep = np.argsort(-scores, axis=0, kind="stable")[:k]
            top, held = np.take_along_axis(scores, keep, 0), np.take_along_axis(rows, keep, 0)
        rank, item = np.nonzero(top > 0)
        return pa.table({
            "item_id": items["item_id"].take(item), "score": top[rank, item], "first": first[held[rank, item]],
            "mark": classes["mark"].to_numpy()[held[rank, item]]})
    return best


def _first_of(group, order, k: int):
    """A row's place in its group, for use as ``place <= k``; tasks drop later rows before any shuffle."""
    return F.row_number().over(Window.partitionBy(*group).orderBy(*order))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that fit each item best, fewer if fewer share a word with it.

    ``docs`` has ``doc_id`` (integer) and ``text``, ``items`` has ``item_id`` and ``text``. A score
    adds, for each word of the item, its weight times a share that grows with its count in the
    document and falls with the document's length. Weights fall with the number of documents that
    hold the word. Equal scores rank by doc_id. Null and wordless texts are never found, and rows
    without an id are left out. Rows that repeat a doc_id are documents of their own. Rows that
    repeat an item_id make one item, and equal ones count once.
    """
    asked = settle(_item_words(items))
    bags = settle(docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), _bags(_bitmap(asked))("text").alias("b")).select("doc_id", "b.*"))
    n_docs, n_words = bags.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    length = F.expr(f"75 + (25 * n * {n_docs}L) div {max(n_words, 1)}L")
    members = bags.where("bag <> ''").select("doc_id", "bag", length.alias("m")).withColumn("mark", F.xxhash64("m", "bag"))
    classes = settle(members.groupBy("mark", "m", "bag").agg(F.min("doc_id").alias("first"), F.count("*").alias("size")))

    holders = classes.select("bag", "size").mapInArrow(_holders, "word string, df long").groupBy("word").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2).cast("double") / (2 * F.col("df") + 1))) * F.col("times")
    weighed = settle(asked.join(holders, "word").groupBy("item_id").agg(F.collect_list(F.struct("word", weight.alias("weight"))).alias("words")))

    n_items, n_asked = weighed.agg(F.count("*"), F.coalesce(F.sum(F.size("words")), F.lit(0))).first()
    sides = -(-max(n_items * WORDS, n_asked * ITEMS) // (ITEMS * WORDS)) or 1
    parts = (classes.agg(F.sum(F.length("bag"))).first()[0] or 0) // BLOCK + 1
    left = classes.select("mark", "m", "bag", "first", F.pmod("mark", F.lit(parts)).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(sides - 1))).alias("side"))
    right = weighed.select("item_id", "words", F.pmod(F.xxhash64("item_id"), F.lit(sides)).cast("int").alias("side"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
    kind = items.schema["item_id"].dataType.simpleString()
    found = left.groupBy("part", "side").cogroup(right.groupBy("part", "side")).applyInArrow(_best(k), f"item_id {kind}, score long, first long, mark long")
    best = settle(found.withColumn("place", _first_of(["item_id"], [F.desc("score"), "first"], k)).where(F.col("place") <= k).drop("place"))

    group = Window.partitionBy("mark", "m", "bag").orderBy("doc_id")
    near = perhaps_listed(members, "mark", best.select("mark").distinct(), "wanted").where("wanted").select(
        "mark", "doc_id", F.row_number().over(group).alias("place"), F.first("doc_id").over(group.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("first")
    ).where(F.col("place") <= k).drop("place")
    return best.join(near, ["mark", "first"]).withColumn("rank", _first_of(["item_id"], [F.desc("score"), "doc_id"], k)).where(
        F.col("rank") <= k).select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
