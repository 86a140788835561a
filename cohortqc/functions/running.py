"""Running sums, minima and maxima along positions, however many rows share a key.

They are taken in two steps, within stretches of ``STRETCH`` positions and over whole stretches,
so neither a deep file nor a long chromosome is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

STRETCH = 1 << 16


def running(df: DataFrame, by: list[str], order: list[Column], value: Column, combine: Callable, out: str,
             upto: int = 0, backwards: bool = False) -> DataFrame:
    """``df`` with ``combine`` of ``value`` over all rows of equal ``by`` up to this one, by ``order``.

    ``at`` is the position that ``order`` starts with. With ``upto`` -1 the row itself is left
    out. The result is two columns, ``out`` for the row's own stretch and ``out_before`` for all
    stretches before it; either is null if it has no rows.
    """
    df = df.withColumn("stretch", F.expr(f"at div {STRETCH}"))
    stretch = F.desc("stretch") if backwards else F.col("stretch")
    whole = df.groupBy(*by, "stretch").agg(combine(value).alias("whole"))
    before = Window.partitionBy(*by).orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    whole = whole.select(*by, "stretch", combine("whole").over(before).alias(f"{out}_before"))
    inside = Window.partitionBy(*by, "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    return df.withColumn(out, combine(value).over(inside)).join(whole, [*by, "stretch"]).drop("stretch")
