"""A filter of fixed size that drops rows of other keys before they are parsed or shuffled.

A semi join with a long list of keys would shuffle every row, text included. The keys are
therefore hashed into a bitmap of ``BITS`` bits, which is broadcast as 64-bit words: 4 MB at
most, however long the list. A row whose bit isn't set is surely not listed. A set bit means
"perhaps", so an exact join must follow, on rows that are small by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


def perhaps_listed(df: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """``df`` without the rows whose ``key`` is surely not in ``listed`` (one column of the same type)."""
    def slot(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(BITS))

    place = slot(listed[listed.columns[0]])
    one = F.expr("1L")
    words = listed.select(F.floor(place / 64).alias("word"), (place % 64).cast("int").alias("bit")).groupBy("word").agg(
        F.bit_or(F.call_function("shiftleft", one, F.col("bit"))).alias("bits"))
    mine = slot(df[key])
    return df.join(
        F.broadcast(words), (F.floor(mine / 64) == words["word"]) & (F.getbit(words["bits"], (mine % 64).cast("int")) == 1), "left_semi")
