"""Clusters of samples and files linked by name-prefix matches (connected components).

All SampleIDs that hit one file are prefixes of its name, so the smallest of them is a prefix
of the others and hits every file that they hit. Each file's smallest SampleID is therefore
that of its whole cluster, and no search through the graph is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortqc.operators.cohorts import bound_metadata, cohort_files
from cohortqc.operators.matching import prefix_hits
from cohortqc.sources.tables import InputTables


def match_ambiguity_groups(t: InputTables) -> DataFrame:
    """SampleIDs in clusters with two or more IDs: group_id (smallest ID), n_samples, n_files."""
    ids = bound_metadata(t).select("Cohort", F.col("SampleID").alias("id")).filter(F.col("id") != "").distinct()
    files = cohort_files(t).select("Cohort", "GZ_File", "file_name")
    hits = prefix_hits(ids, files).select("Cohort", "id", "GZ_File").distinct()
    clusters = hits.groupBy("Cohort", "GZ_File").agg(F.min("id").alias("group_id"))
    samples = hits.join(clusters, ["Cohort", "GZ_File"]).select("Cohort", F.col("id").alias("SampleID"), "group_id").distinct()
    n_samples = samples.groupBy("Cohort", "group_id").agg(F.count("*").alias("n_samples")).filter("n_samples >= 2")
    n_files = clusters.groupBy("Cohort", "group_id").agg(F.count("*").alias("n_files"))
    return samples.join(n_samples, ["Cohort", "group_id"]).join(n_files, ["Cohort", "group_id"]).select(
        "Cohort", "SampleID", "group_id", "n_samples", "n_files")
