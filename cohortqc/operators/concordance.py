"""How well the genotypes of several files of one sample agree, to find swapped samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortqc.operators.coverage import BLOCK, CONFIDENT_CTES, confident_calls
from cohortqc.runtime import settle

_SITE = ("CHROM", "POS_text", "REF", "ALT")


def file_pairs(candidates: DataFrame) -> DataFrame:
    """``Cohort, SampleID, file_a, file_b``: each two files whose names state the same sample.

    ``candidates`` has a row for each ambiguous metadata row and file it matches, with ``exact_name``.
    """
    files = settle(candidates.where("exact_name and SampleID <> ''").select("Cohort", "SampleID", "GZ_File").distinct())
    a, b = files.withColumnRenamed("GZ_File", "file_a"), files.withColumnRenamed("GZ_File", "file_b")
    return a.join(b, ["Cohort", "SampleID"]).where("file_a < file_b")


def file_concordance(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` with the number of sites called in both files, and of those with the same alleles.

    Phase and order of alleles don't count. A file's last call of a site does. Only the lines of
    files in ``pairs`` are parsed, and files meet site by site, never line by line.
    """
    pairs = settle(pairs)
    files = pairs.select("Cohort", F.explode(F.array("file_a", "file_b")).alias("GZ_File"))
    alleles = F.array_sort(F.split("GT", r"[|/]", -1))
    calls = settle(confident_calls(lines, files).where(F.col("ALT") != BLOCK).groupBy("file_path", *_SITE).agg(
        F.max(F.struct("line_no", alleles.alias("alleles")))["alleles"].alias("alleles")))
    a = calls.select(F.col("file_path").alias("file_a"), *_SITE, F.col("alleles").alias("a"))
    b = calls.select(F.col("file_path").alias("file_b"), *_SITE, F.col("alleles").alias("b"))
    met = pairs.select("file_a", "file_b").distinct().join(a, "file_a").join(b, ["file_b", *_SITE]).groupBy("file_a", "file_b").agg(
        F.count("*").alias("n_shared"), F.count_if(F.col("a") == F.col("b")).alias("n_same"))
    none = F.expr("0L")
    return pairs.join(met, ["file_a", "file_b"], "left").select(
        "Cohort", "SampleID", "file_a", "file_b", F.coalesce("n_shared", none).alias("n_shared"), F.coalesce("n_same", none).alias("n_same"),
        (F.col("n_same") / F.col("n_shared")).alias("concordance"))


# Reference SQL (DuckDB). The files of ambiguous samples stand in for those of normal ones.

RERUN_CONCORDANCE_SQL = f"""WITH {CONFIDENT_CTES.replace("JOIN normal_files n ON", "JOIN files n ON")},
candidates AS (
  SELECT DISTINCT m.Cohort, m.SampleID, h.GZ_File FROM matches m JOIN hits h ON h.Cohort = m.Cohort AND h.line_no = m.line_no
  WHERE m.Note = 'MULTIPLE_MATCH' AND m.SampleID <> '' AND substr(h.file_name, length(m.SampleID) + 1, 1) = '.'
),
calls AS (
  SELECT file_path, CHROM, POS_text, REF, ALT, list_sort(string_split(replace(arg_max(GT, line_no), '|', '/'), '/')) AS alleles
  FROM numbered WHERE ALT <> '<NON_REF>' GROUP BY ALL
),
met AS (
  SELECT a.file_path AS file_a, b.file_path AS file_b, count(*) AS n_shared, count(*) FILTER (WHERE a.alleles = b.alleles) AS n_same
  FROM calls a JOIN calls b USING (CHROM, POS_text, REF, ALT) WHERE a.file_path < b.file_path
    AND a.file_path IN (SELECT GZ_File FROM candidates) AND b.file_path IN (SELECT GZ_File FROM candidates) GROUP BY ALL
)
SELECT a.Cohort, a.SampleID, a.GZ_File AS file_a, b.GZ_File AS file_b, coalesce(n_shared, 0) AS n_shared, coalesce(n_same, 0) AS n_same,
       n_same / n_shared AS concordance
FROM candidates a JOIN candidates b ON a.Cohort = b.Cohort AND a.SampleID = b.SampleID AND a.GZ_File < b.GZ_File
LEFT JOIN met ON met.file_a = a.GZ_File AND met.file_b = b.GZ_File"""
