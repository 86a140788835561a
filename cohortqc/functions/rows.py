"""Selecting rows by a condition computed from expensive parsed values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, condition: Column, columns) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, with ``columns`` (names or Columns).

    A plain ``filter`` on a column derived from parsed text lets the optimizer
    push the predicate below the projection that parses the line, copying the
    whole parsing expression into the filter, where it is evaluated without
    common-subexpression elimination (about ten times slower on gVCF lines).
    Here the condition and the kept values are computed in one projection and
    the kept row travels in a one-element array that is exploded; rows failing
    the condition produce no array and no output row.
    """
    kept = F.when(condition, F.array(F.struct(*columns)))
    return df.select(F.explode(kept).alias("_kept")).select("_kept.*")
