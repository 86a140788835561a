"""Keeping a cohort dataset current as late files arrive, by merging only the affected samples.

The table lives in a folder: ``base/`` holds the dataset as first built
(Parquet, partitioned by a copy of the cohort) and ``updates/version=<n>/``
the replacement rows of each merge. Rows carry their sample key (``Cohort``
plus the raw metadata ID, '' when empty); a merge writes the full new rows of
the keys whose status or count changed and nothing else. Readers take, per
key, the rows of the newest version holding the key, else the base rows
(merge on read), so the current table equals a full rebuild.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortqc.config import DATASET_COLUMNS
from cohortqc.operators.matching import match_facts
from cohortqc.plans.dataset import _typed_dataset, matched_het_counts, upsert_changes
from cohortqc.runtime import join_small
from cohortqc.sinks.writers import write_by_cohort
from cohortqc.sources.tables import InputTables

KEY = ["Cohort", "sample_key"]


def keyed_dataset(t: InputTables) -> DataFrame:
    """The cohort dataset with each row's sample key."""
    rows = matched_het_counts(t).withColumn("sample_key", F.col("id"))
    return _typed_dataset(rows, "sample_key")


def write_base(dataset: DataFrame, path: str) -> None:
    """Write the first build of the keyed dataset."""
    write_by_cohort(dataset, f"{path}/base")


def merge_changes(t: InputTables, cutoff, path: str, version: int) -> int:
    """Write the new rows of samples changed by files arriving at or after ``cutoff``.

    Returns the number of changed keys; version folders are overwritten, so
    re-running a merge with the same version is harmless.
    """
    changed = upsert_changes(t, cutoff).select("Cohort", F.col("SampleID").alias("id"), F.col("new_Het_Count").alias("Het_Count"))
    fresh = _typed_dataset(join_small(match_facts(t), changed, ["Cohort", "id"]).withColumn("sample_key", F.col("id")), "sample_key")
    fresh.write.mode("overwrite").parquet(f"{path}/updates/version={version}")
    return spark_count(f"{path}/updates/version={version}", fresh.sparkSession)


def spark_count(path: str, spark: SparkSession) -> int:
    return spark.read.parquet(path).select(*KEY).distinct().count()


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The dataset as of the newest merge: base rows of untouched keys plus each key's newest rows."""
    base = spark.read.parquet(f"{path}/base").drop("cohort_dir")
    try:
        updates = spark.read.parquet(f"{path}/updates")
    except AnalysisException:
        return base.select(*DATASET_COLUMNS)
    newest = updates.groupBy(*KEY).agg(F.max("version").alias("version"))
    latest = updates.join(newest, [*KEY, "version"], "left_semi").drop("version")
    kept = base.join(newest.select(*KEY), KEY, "left_anti")
    return kept.unionByName(latest).select(*DATASET_COLUMNS)
