"""Passing heterozygous calls by site, chromosome and window, across matched files.

Inputs are the passing records of matched files (:func:`passing_records`),
deduplicated on ``(file_path, line_no)`` after the filter, so the shuffle only
carries surviving calls. Counts of distinct files per site are two-level
aggregations (site+file, then site), so a common site shared by every sample
is pre-aggregated per task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortqc.functions.text import digits_as_bigint
from cohortqc.operators.variants import lines_of, passing_records
from cohortqc.runtime import settle
from cohortqc.plans.dataset import STAGE_CTES


def passing_calls(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Passing records of ``files`` (``Cohort, GZ_File``), tagged with their cohort."""
    f = settle(files.select("Cohort", F.col("GZ_File").alias("file_path")).distinct())
    return passing_records(lines_of(lines, f)).join(f, "file_path")


def chrom_het_counts(calls: DataFrame) -> DataFrame:
    """Per file and CHROM text: passing records."""
    return calls.groupBy("Cohort", F.col("file_path").alias("GZ_File"), "CHROM").agg(
        F.count("*").alias("Het_Count")
    )


def het_sites_per_megabase(calls: DataFrame, width: int = 1_000_000) -> DataFrame:
    """Per cohort, CHROM and window of ``width`` bases: passing records and distinct files."""
    pos = digits_as_bigint(F.col("POS_text"))
    c = calls.withColumn("POS", pos).filter(F.col("POS").isNotNull())
    c = c.withColumn("window_start", F.expr(f"POS div {width}") * F.lit(width))
    per_file = c.groupBy("Cohort", "CHROM", "window_start", "file_path").agg(F.count("*").alias("n"))
    return per_file.groupBy("Cohort", "CHROM", "window_start").agg(
        F.sum("n").cast("bigint").alias("n_records"), F.count("*").alias("n_files")
    )


def site_files(calls: DataFrame) -> DataFrame:
    """One row for each site and file that passes it."""
    return calls.select(
        "Cohort", "CHROM", F.col("POS_text").alias("POS"), "REF", "ALT", "file_path"
    ).distinct()


def recurrent_het_sites(calls: DataFrame, min_files: int = 2) -> DataFrame:
    """Sites (CHROM, POS, REF, ALT as text) passing in at least ``min_files`` files of a cohort."""
    return (
        site_files(calls).groupBy("Cohort", "CHROM", "POS", "REF", "ALT")
        .agg(F.count("*").alias("n_files"))
        .filter(F.col("n_files") >= min_files)
    )


def approx_distinct_het_sites(calls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per cohort: HyperLogLog estimate of distinct passing sites, and exact files with any."""
    site = F.concat_ws("\t", "CHROM", "POS_text", "REF", "ALT")
    sites = calls.groupBy("Cohort").agg(F.approx_count_distinct(site, rsd).alias("n_sites"))
    files = calls.select("Cohort", "file_path").distinct().groupBy("Cohort").agg(
        F.count("*").alias("n_files")
    )
    return sites.join(files, "Cohort").select("Cohort", "n_sites", "n_files")


def sample_het_sites(calls: DataFrame, samples: DataFrame) -> DataFrame:
    """Every passing call of each sample's file: ``samples`` has ``Cohort, SampleID, GZ_File``.

    The per-sample side is small (one row per sample), so the join is either a
    broadcast or, for a huge cohort, a shuffle join whose skewed file side AQE
    splits; the calls are never grouped by file.
    """
    c = calls.select(
        F.col("file_path").alias("GZ_File"), "line_no", "CHROM",
        digits_as_bigint(F.col("POS_text")).alias("POS"), "REF", "ALT", "GT", "DP", "GQ",
    )
    return c.join(settle(samples), "GZ_File").select(
        "Cohort", "SampleID", "GZ_File", "line_no", "CHROM", "POS", "REF", "ALT", "GT", "DP", "GQ"
    )


# Reference SQL (DuckDB): passing calls of NORMAL files.
_CALLS = STAGE_CTES + """,
calls AS (
  SELECT n.Cohort, s.file_path, s.line_no, s.f[1] AS CHROM, s.f[2] AS POS_text, s.f[4] AS REF, s.f[5] AS ALT,
         s.GT, s.DP, s.GQ
  FROM vstages s JOIN normal_files n ON n.GZ_File = s.file_path WHERE s.stage = 3
)"""

CHROM_HET_COUNTS_SQL = f"""WITH {_CALLS}
SELECT Cohort, file_path AS GZ_File, CHROM, count(*) AS Het_Count FROM calls GROUP BY ALL"""

HET_SITES_PER_MEGABASE_SQL = f"""WITH {_CALLS},
p AS (SELECT *, CASE WHEN regexp_full_match(POS_text, '[0-9]+') THEN TRY_CAST(POS_text AS BIGINT) END AS POS FROM calls)
SELECT Cohort, CHROM, CAST(floor(POS / 1000000) * 1000000 AS BIGINT) AS window_start,
       count(*) AS n_records, count(DISTINCT file_path) AS n_files
FROM p WHERE POS IS NOT NULL GROUP BY ALL"""

RECURRENT_HET_SITES_SQL = f"""WITH {_CALLS}
SELECT Cohort, CHROM, POS_text AS POS, REF, ALT, count(DISTINCT file_path) AS n_files
FROM calls GROUP BY ALL HAVING count(DISTINCT file_path) >= 2"""

SAMPLE_HET_SITES_SQL = f"""WITH {_CALLS},
samples AS (SELECT DISTINCT Cohort, SampleID, GZ_File FROM matches WHERE Note = 'NORMAL' AND SampleID <> '')
SELECT s.Cohort, s.SampleID, s.GZ_File, c.line_no, c.CHROM,
       CASE WHEN regexp_full_match(c.POS_text, '[0-9]+') THEN TRY_CAST(c.POS_text AS BIGINT) END AS POS,
       c.REF, c.ALT, c.GT, c.DP, c.GQ
FROM samples s JOIN calls c ON c.file_path = s.GZ_File"""
