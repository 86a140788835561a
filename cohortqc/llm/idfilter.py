"""A filter of fixed size that keeps long texts out of a shuffle.

Joining a corpus to a list of ids moves every text, though most are not on the list. The ids
are therefore hashed into a bitmap of ``BITS`` bits first, at most 4 MB whatever their number,
which is broadcast. A row whose bit is not set is not on the list. A set bit means "perhaps",
so an exact join must follow; with very long lists more rows pass, and the result is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25


def _slot(column: Column) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(BITS)) + 1


def perhaps_listed(df: DataFrame, key: str, ids: DataFrame, flag: str) -> DataFrame:
    """``df`` with a boolean column ``flag``: false where ``key`` is surely not in ``ids`` (one column)."""
    slot = _slot(ids[ids.columns[0]])
    bitmap = ids.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))
    place = F.bitmap_bit_position(_slot(F.col(key)))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    bit = F.pow(F.lit(2), place % 8).cast("int")
    return (
        df.withColumn("_bucket", F.bitmap_bucket_number(_slot(F.col(key))))
        .join(F.broadcast(bitmap), "_bucket", "left")
        .withColumn(flag, F.coalesce(byte.bitwiseAND(bit) > 0, F.lit(False)))
        .drop("_bucket", "_bits")
    )
