"""Reading back per-cohort datasets written separately, possibly with different schemas.

Datasets written one cohort at a time by other tools can disagree on column sets and types (a
measure stored as integer in one, as text in another). Each is brought to the six columns of a
cohort dataset; a column that it lacks is null there, and so is text that is no finite decimal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortqc.config import DATASET_COLUMNS
from cohortqc.functions.text import decimal_or_null


def as_cohort_dataset(df: DataFrame) -> DataFrame:
    """The six dataset columns, whatever types ``df`` stores them in."""
    given = {c: F.col(c).cast("string") if c in df.columns else F.lit(None).cast("string") for c in DATASET_COLUMNS}
    number = {"Age": "double", "IQ": "double", "Het_Count": "bigint"}
    return df.select(*[(decimal_or_null(v).cast(number[c]) if c in number else v).alias(c) for c, v in given.items()])


def union_datasets(spark: SparkSession, paths) -> DataFrame:
    """All datasets at ``paths`` as one table; one read per path."""
    frames = [as_cohort_dataset(spark.read.parquet(p)) for p in paths]
    if not frames:
        raise FileNotFoundError("no datasets to combine")
    return reduce(DataFrame.union, frames)
