"""The cohort dataset from the metadata rows that identify a sample, with the others set aside."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortqc.operators.matching import normal_files, settled_matches
from cohortqc.operators.metadata import metadata_quarantine
from cohortqc.operators.variants import file_counts
from cohortqc.plans.dataset import _typed_dataset
from cohortqc.runtime import settle
from cohortqc.sinks.writers import write_by_cohort
from cohortqc.sources.tables import InputTables


def write_quarantine_run(t: InputTables, out: str) -> None:
    """Write ``out/passing``, by cohort, and ``out/quarantined``, both with ``line_no`` and ``reason``.

    A quarantined row has no count, even if a file matches it, and changes no other row's match.
    """
    reasons = metadata_quarantine(t).select("Cohort", "line_no", "reason")
    rows = settle(settled_matches(t).join(reasons, ["Cohort", "line_no"], "left"))
    passing = rows.filter("reason is null")
    counts = file_counts(t.variant_lines, normal_files(passing), ("Het_Count",)).select("GZ_File", "Het_Count")
    write_by_cohort(_typed_dataset(passing.join(counts, "GZ_File", "left"), "line_no", "reason"), f"{out}/passing")
    aside = rows.filter("reason is not null").withColumn("Het_Count", F.lit(None).cast("bigint"))
    _typed_dataset(aside, "line_no", "reason").write.mode("overwrite").parquet(f"{out}/quarantined")
