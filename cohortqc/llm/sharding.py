"""Placement of documents on shards by a permutation-filled lookup table, in built-in functions only.

Every shard prefers the slots of a prime-sized table in an order of its own. The shards take
turns, and each claims the first slot on its list that is still free, so all get equally many
slots, and adding or removing a shard moves few of the others' slots. A key's hash names its
slot, and the table, which is of fixed size, is broadcast: placing a row needs one lookup.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots in the table; a prime, and many times the number of shards.
SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the position in ``shards`` of the shard that claims it. ``slots`` must be prime."""
    if not 0 < len(shards) <= slots:
        raise ValueError(f"{len(shards)} shards for {slots} slots")
    start = [zlib.crc32(f"start {s}".encode()) % slots for s in shards]
    step = [zlib.crc32(f"step {s}".encode()) % (slots - 1) + 1 for s in shards]
    table, free = [-1] * slots, slots
    while free:
        for i in range(len(shards)):
            while table[start[i]] >= 0:
                start[i] = (start[i] + step[i]) % slots
            table[start[i]] = i
            free -= 1
            if not free:
                break
    return table


def place_on_shards(docs: DataFrame, shards: list[str], key: Column | None = None, slots: int = SLOTS) -> DataFrame:
    """``docs`` with columns ``slot`` and ``shard``, the shard's name; columns of these names are replaced.

    The key is doc_id unless given. Rows with the same key meet on one shard; those with a null
    key are spread by their text, so that they do not crowd one shard.
    """
    rows = list(enumerate(fill_table(shards, slots)))
    table = docs.sparkSession.createDataFrame(rows, "slot int, place int").select(
        "slot", F.element_at(F.array(*map(F.lit, shards)), F.col("place") + 1).alias("shard"))
    key = F.col("doc_id") if key is None else key
    slot = F.pmod(F.when(key.isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64("text")), F.lit(slots)).cast("int")
    return docs.drop("slot", "shard").withColumn("slot", slot).join(F.broadcast(table), "slot").select(
        *[c for c in docs.columns if c not in ("slot", "shard")], "slot", "shard")
