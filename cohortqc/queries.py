"""Ready-made queries: each takes a session and the folder holding the input tables.

Each function reads the tables it needs from ``root`` (see
:mod:`cohortqc.sources.tables`) and returns a DataFrame. Building it may already run
small jobs: match tables and per-file counts that several branches reuse are written
once under the checkpoint folder. Queries that must write (round trips, streams, the
filtered files) write under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortqc.functions.rows import rows_where
from cohortqc.operators import association, cohorts, concordance, graph, matching, metadata, runlog, sites, variants
from cohortqc.plans import dataset, quarantine
from cohortqc.runtime import scratch_path
from cohortqc.sources.tables import load_tables, read_table

# The deep sample used by the single-file entry point.
DEEP_SAMPLE_FILE = "/data/cohorts/input/Cohort_A/A00000000.g.vcf.gz"
# Files that arrived at or after this instant are the late ones merged by the upsert.
UPSERT_CUTOFF = "2026-03-01T00:00:00Z"


def _t(spark: SparkSession, root: str):
    return load_tables(spark, root)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "variant_lines")


# Sources and listings

def discover_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.discover_cohorts(read_table(spark, root, "cohort_dirs"))


def scan_metadata(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.scan_metadata(_t(spark, root))


def list_variant_files(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.list_variant_files(_t(spark, root))


def path_parts(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.path_parts(_t(spark, root))


def metadata_header_profile(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.metadata_header_profile(_t(spark, root))


def shared_basename_files(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.shared_basename_files(_t(spark, root))


# Matching

def sample_file_matches(spark: SparkSession, root: str) -> DataFrame:
    return matching.sample_file_matches(_t(spark, root))


def processable_file_index(spark: SparkSession, root: str) -> DataFrame:
    return matching.processable_file_index(_t(spark, root))


def manifest_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return matching.manifest_status_summary(_t(spark, root))


def ambiguous_match_candidates(spark: SparkSession, root: str) -> DataFrame:
    return matching.ambiguous_match_candidates(_t(spark, root))


def orphan_variant_files(spark: SparkSession, root: str) -> DataFrame:
    return matching.orphan_variant_files(_t(spark, root))


def case_mismatch_candidates(spark: SparkSession, root: str) -> DataFrame:
    return matching.case_mismatch_candidates(_t(spark, root))


def prefix_capture_report(spark: SparkSession, root: str) -> DataFrame:
    return matching.prefix_capture_report(_t(spark, root))


def match_ambiguity_groups(spark: SparkSession, root: str) -> DataFrame:
    return graph.match_ambiguity_groups(_t(spark, root))


# Metadata

def normalized_metadata(spark: SparkSession, root: str) -> DataFrame:
    return metadata.normalized_metadata(_t(spark, root))


def typed_metadata(spark: SparkSession, root: str) -> DataFrame:
    return metadata.typed_metadata(_t(spark, root))


def metadata_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return metadata.metadata_quarantine(_t(spark, root))


def metadata_missingness(spark: SparkSession, root: str) -> DataFrame:
    return metadata.metadata_missingness(_t(spark, root))


def duplicate_sample_ids(spark: SparkSession, root: str) -> DataFrame:
    return metadata.duplicate_sample_ids(_t(spark, root))


# Variant lines

def parsed_vcf_records(spark: SparkSession, root: str) -> DataFrame:
    return variants.parsed_vcf_records(_lines(spark, root))


def genotype_calls(spark: SparkSession, root: str) -> DataFrame:
    return variants.genotype_calls(_lines(spark, root))


def record_filter_stage(spark: SparkSession, root: str) -> DataFrame:
    return variants.record_filter_stage(_lines(spark, root))


def line_anomaly_profile(spark: SparkSession, root: str) -> DataFrame:
    return variants.line_anomaly_profile(_lines(spark, root))


def genotype_class_counts(spark: SparkSession, root: str) -> DataFrame:
    return variants.genotype_class_counts(_lines(spark, root))


def format_key_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    files = cohorts.cohort_files(t).select("Cohort", F.col("GZ_File").alias("file_path"))
    recs = variants.parse_lines(t.variant_lines)
    recs = rows_where(recs, F.col("kind") == "record", [
        "file_path", "line_no", F.get(F.col("fields"), 8).alias("FORMAT")
    ]).distinct()
    per_file = recs.groupBy("FORMAT", "file_path").agg(F.count("*").alias("n")).join(files, "file_path")
    keys = F.split(F.col("FORMAT"), ":", -1)
    return per_file.groupBy("Cohort", "FORMAT").agg(
        F.sum("n").cast("bigint").alias("n_records"), F.count("*").alias("n_files")
    ).select(
        "Cohort", "FORMAT", "n_records", "n_files",
        F.array_contains(keys, "GT").alias("has_gt"),
        F.array_contains(keys, "DP").alias("has_dp"),
        F.array_contains(keys, "GQ").alias("has_gq"),
        (F.size(F.array_distinct(keys)) < F.size(keys)).alias("has_repeat"),
    )


def depth_quality_histogram(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    files = cohorts.cohort_files(t).select("Cohort", F.col("GZ_File").alias("file_path"))
    return variants.depth_quality_histogram(t.variant_lines, files)


def filter_single_file(spark: SparkSession, root: str, path: str = DEEP_SAMPLE_FILE) -> DataFrame:
    t = _t(spark, root)
    listed = t.variant_files.filter(F.col("file_path") == path).limit(1).count()
    if not listed:
        raise FileNotFoundError(f"input not found: {path}")
    lines = t.variant_lines.filter(F.col("file_path") == path)
    return variants.kept_lines(lines).select("line_no", "line")


# Stages and datasets


def cohort_quarantine_run(spark: SparkSession, root: str) -> DataFrame:
    """The cohort dataset without the rows that cannot identify a sample, beside those rows and the reasons.

    Both are written, the passing rows by cohort, and read back.
    """
    out = scratch_path(spark, "quarantine")
    quarantine.write_quarantine_run(_t(spark, root), out)
    return spark.read.parquet(f"{out}/passing").drop("cohort_dir").unionByName(spark.read.parquet(f"{out}/quarantined"))


def verify_inputs(spark: SparkSession, root: str) -> DataFrame:
    return dataset.verify_inputs(_t(spark, root))


def file_line_counts(spark: SparkSession, root: str) -> DataFrame:
    return dataset.file_line_counts(_t(spark, root))


def progressive_counts(spark: SparkSession, root: str) -> DataFrame:
    return dataset.progressive_counts(_t(spark, root))


def filter_variant_files(spark: SparkSession, root: str) -> DataFrame:
    return dataset.filter_variant_files(_t(spark, root))


def filtered_variant_lines(spark: SparkSession, root: str) -> DataFrame:
    return dataset.filtered_variant_lines(_t(spark, root))


def cohort_funnel_totals(spark: SparkSession, root: str) -> DataFrame:
    return dataset.cohort_funnel_totals(_t(spark, root))


def cohort_het_counts(spark: SparkSession, root: str) -> DataFrame:
    return dataset.cohort_het_counts(_t(spark, root))


def sample_progressive_counts(spark: SparkSession, root: str) -> DataFrame:
    return dataset.sample_progressive_counts(_t(spark, root))


def merge_progressive_counts(spark: SparkSession, root: str) -> DataFrame:
    return dataset.merge_progressive_counts(_t(spark, root))


def cohort_parquet_export(spark: SparkSession, root: str) -> DataFrame:
    return dataset.cohort_parquet_export(_t(spark, root))


def resume_pending_files(spark: SparkSession, root: str) -> DataFrame:
    return dataset.resume_pending_files(_t(spark, root))


def log_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return dataset.log_consistency_check(_t(spark, root))


def empty_variant_files(spark: SparkSession, root: str) -> DataFrame:
    return dataset.empty_variant_files(_t(spark, root))


def upsert_cohort_dataset(spark: SparkSession, root: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    return dataset.upsert_changes(_t(spark, root), cutoff)


# Run log

def parsed_run_log(spark: SparkSession, root: str) -> DataFrame:
    return runlog.parsed_run_log(read_table(spark, root, "run_log"))


def latest_log_per_file(spark: SparkSession, root: str) -> DataFrame:
    return runlog.latest_log_per_file(read_table(spark, root, "run_log"))


def log_error_lines(spark: SparkSession, root: str) -> DataFrame:
    return runlog.log_error_lines(read_table(spark, root, "run_log"))


def run_log_sessions(spark: SparkSession, root: str) -> DataFrame:
    return runlog.run_log_sessions(read_table(spark, root, "run_log"))


def rerun_history(spark: SparkSession, root: str) -> DataFrame:
    return runlog.rerun_history(read_table(spark, root, "run_log"))


# Report over the final dataset

def _dataset(spark: SparkSession, root: str) -> DataFrame:
    return dataset.cohort_het_counts(_t(spark, root))


# Sites

def _calls(spark: SparkSession, root: str, files_of):
    t = _t(spark, root)
    files = files_of(t)
    return sites.passing_calls(t.variant_lines, files)


def _normal(t):
    return matching.normal_files(matching.settled_matches(t))


def chrom_het_counts(spark: SparkSession, root: str) -> DataFrame:
    return sites.chrom_het_counts(_calls(spark, root, _normal))


def het_sites_per_megabase(spark: SparkSession, root: str) -> DataFrame:
    return sites.het_sites_per_megabase(_calls(spark, root, _normal))


def recurrent_het_sites(spark: SparkSession, root: str) -> DataFrame:
    return sites.recurrent_het_sites(_calls(spark, root, _normal))


def approx_distinct_het_sites(spark: SparkSession, root: str) -> DataFrame:
    return sites.approx_distinct_het_sites(_calls(spark, root, _normal))


def rerun_concordance(spark: SparkSession, root: str) -> DataFrame:
    """How far the genotypes of each two files of a sample agree."""
    t = _t(spark, root)
    return concordance.file_concordance(t.variant_lines, concordance.file_pairs(matching.ambiguous_match_candidates(t)))


def iq_site_association(spark: SparkSession, root: str) -> DataFrame:
    """Per site, the IQ of the samples that carry it against that of their cohort's others."""
    t = _t(spark, root)
    samples = dataset.matched_samples(t).select("Cohort", F.col("GZ_File").alias("file_path"), F.col("IQ").alias("value")).where("value is not null")
    carried = sites.site_files(sites.passing_calls(t.variant_lines, samples.select("Cohort", F.col("file_path").alias("GZ_File"))))
    return association.site_association(carried, samples)


def iq_het_regression(spark: SparkSession, root: str) -> DataFrame:
    """IQ explained by the heterozygous count and age, within cohorts."""
    return association.within_cohort_regression(cohort_het_counts(spark, root), "IQ", ("Het_Count", "Age"))


def sample_het_sites(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    m = matching.settled_matches(t)
    samples = m.filter((F.col("Note") == "NORMAL") & (F.col("id") != "")).select(
        "Cohort", F.col("id").alias("SampleID"), "GZ_File"
    ).distinct()
    calls = sites.passing_calls(t.variant_lines, matching.normal_files(m))
    return sites.sample_het_sites(calls, samples)


# Round trips through the written outputs
