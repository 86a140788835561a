"""Matching metadata rows to variant files by name prefix, within a cohort.

A row's files are the cohort's '.gz' files named ``<SampleID><anything>.gz``:
one hit is NORMAL, none MISSING, several MULTIPLE_MATCH. Prefix matching is a
theta join; to keep it an equi-join, each file name is cut to every distinct
SampleID length present in its cohort, and the cut is joined to the IDs of that
length. The work grows with files x distinct ID lengths, never with the product
of samples and files, and the per-ID result is aggregated before it meets the
metadata rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortqc.config import MISSING, MULTIPLE_MATCH, NORMAL
from cohortqc.operators.cohorts import COHORT_CTES, bound_metadata, cohort_files
from cohortqc.runtime import settle
from cohortqc.sources.tables import InputTables


def prefix_hits(ids: DataFrame, files: DataFrame, fold_case: bool = False) -> DataFrame:
    """Pairs of (ID, file) where the file name is the ID, then any text, then '.gz'.

    ``ids`` has ``Cohort, id``; ``files`` has ``Cohort, GZ_File, file_name`` and
    any extra columns, which are carried along. With ``fold_case`` the ID and the
    name are compared lower-cased.
    """
    def norm(c: Column) -> Column:
        # Two capitals have a lower-case form that depends on their place or takes two characters.
        return F.lower(F.translate(c, "Σİ", "σi")) if fold_case else c

    keys = ids.select("Cohort", "id").distinct().withColumn("prefix", norm(F.col("id")))
    keys = keys.withColumn("L", F.length("prefix"))
    lengths = keys.select("Cohort", "L").distinct()
    cuts = (
        files.join(lengths, "Cohort")
        .filter(F.length("file_name") >= F.col("L") + 3)
        .withColumn("prefix", norm(F.col("file_name")).substr(F.lit(1), F.col("L")))
    )
    return cuts.join(keys, ["Cohort", "L", "prefix"]).drop("prefix", "L")


def prefix_hit_counts(ids: DataFrame, files: DataFrame) -> DataFrame:
    """Per ``(Cohort, id)``: how many files it hits and the smallest hit path.

    Files are grouped per cohort, ID length and name prefix *before* the join,
    so each ID meets exactly one pre-aggregated group: no (ID, file) pair is
    formed, and an ID that hits every file (the empty ID) costs one row.
    """
    keys = ids.select("Cohort", "id").distinct().withColumn("L", F.length("id"))
    lengths = keys.select("Cohort", "L").distinct()
    groups = (
        files.join(lengths, "Cohort")
        .filter(F.length("file_name") >= F.col("L") + 3)
        .withColumn("prefix", F.col("file_name").substr(F.lit(1), F.col("L")))
        .groupBy("Cohort", "L", "prefix")
        .agg(F.count("*").alias("n_hits"), F.min("GZ_File").alias("first_hit"))
    )
    return keys.join(groups, (keys.Cohort == groups.Cohort) & (keys.L == groups.L) & (keys.id == groups.prefix)).select(
        keys.Cohort, keys.id, groups.n_hits, groups.first_hit
    )


def _metadata_ids(rows: DataFrame) -> DataFrame:
    return rows.withColumn("id", F.coalesce("SampleID", F.lit("")))


def match_facts(t: InputTables) -> DataFrame:
    """Metadata rows with their match: raw values, ``id`` ('' for null), n_hits, first_hit, Note, GZ_File."""
    rows = _metadata_ids(bound_metadata(t))
    files = cohort_files(t).select("Cohort", "GZ_File", "file_name")
    per_id = prefix_hit_counts(rows.select("Cohort", "id"), files)
    m = rows.join(per_id, ["Cohort", "id"], "left").withColumn(
        "n_hits", F.coalesce("n_hits", F.lit(0)).cast("bigint")
    )
    note = (
        F.when(F.col("n_hits") == 1, F.lit(NORMAL))
        .when(F.col("n_hits") == 0, F.lit(MISSING))
        .otherwise(F.lit(MULTIPLE_MATCH))
    )
    return m.withColumn("Note", note).withColumn(
        "GZ_File", F.when(F.col("n_hits") == 1, F.col("first_hit"))
    )


def settled_matches(t: InputTables) -> DataFrame:
    """:func:`match_facts` computed once and kept in the checkpoint folder.

    One row per metadata row: small next to the variant lines, and reused by
    every branch of a plan (file list, counts join, outputs).
    """
    return settle(match_facts(t))


def sample_file_matches(t: InputTables) -> DataFrame:
    """Per metadata row: hits by name prefix within its cohort and the resulting status."""
    return match_facts(t).select(
        "Cohort", "line_no", F.col("id").alias("SampleID"), "n_hits", "Note", "GZ_File", "first_hit"
    )


def normal_files(matches: DataFrame) -> DataFrame:
    """Distinct files matched by a NORMAL row: ``Cohort, GZ_File``."""
    return matches.filter(F.col("Note") == NORMAL).select("Cohort", "GZ_File").distinct()


def processable_file_index(t: InputTables) -> DataFrame:
    """One path per NORMAL metadata row (not deduplicated): the filter stage's work list."""
    return match_facts(t).filter(
        (F.col("Note") == NORMAL) & (F.col("GZ_File") != "")
    ).select("GZ_File")


def manifest_status_summary(t: InputTables) -> DataFrame:
    """Per cohort: metadata rows by match status, and listed files."""
    m = match_facts(t)
    per_cohort = m.groupBy("Cohort").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("Note") == NORMAL).alias("n_normal"),
        F.count_if(F.col("Note") == MISSING).alias("n_missing"),
        F.count_if(F.col("Note") == MULTIPLE_MATCH).alias("n_multiple"),
    )
    files = cohort_files(t).groupBy("Cohort").agg(F.count("*").alias("n_files"))
    return per_cohort.join(files, "Cohort", "left").select(
        "Cohort", "n_rows", "n_normal", "n_missing", "n_multiple",
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
    )


def ambiguous_match_candidates(t: InputTables) -> DataFrame:
    """Every candidate file of each MULTIPLE_MATCH row, so a curator can pick one."""
    m = match_facts(t).filter(F.col("Note") == MULTIPLE_MATCH).select("Cohort", "line_no", "id")
    files = cohort_files(t).select("Cohort", "GZ_File", "file_name", "size_bytes", "arrived_at")
    hits = prefix_hits(m.select("Cohort", "id"), files)
    out = m.join(hits, ["Cohort", "id"])
    exact = F.col("file_name").substr(F.length("id") + 1, F.lit(1)) == F.lit(".")
    return out.select(
        "Cohort", "line_no", F.col("id").alias("SampleID"), "GZ_File", "size_bytes", "arrived_at",
        exact.alias("exact_name"),
    )


def orphan_variant_files(t: InputTables) -> DataFrame:
    """Listed files that no metadata row of their cohort matches, so a run never reads them."""
    rows = _metadata_ids(bound_metadata(t)).select("Cohort", "id")
    files = cohort_files(t).select("Cohort", "GZ_File", "file_name", "size_bytes")
    hit = prefix_hits(rows, files.select("Cohort", "GZ_File", "file_name")).select("GZ_File")
    return files.join(hit, "GZ_File", "left_anti").select("Cohort", "GZ_File", "file_name", "size_bytes")


def case_mismatch_candidates(t: InputTables) -> DataFrame:
    """MISSING rows that would match a file if letter case were ignored, with that file."""
    m = match_facts(t).filter((F.col("Note") == MISSING) & (F.col("id") != "")).select(
        "Cohort", "line_no", "id"
    )
    files = cohort_files(t).select("Cohort", "GZ_File", "file_name")
    hits = prefix_hits(m.select("Cohort", "id"), files, fold_case=True)
    return m.join(hits, ["Cohort", "id"]).select(
        "Cohort", "line_no", F.col("id").alias("SampleID"), "GZ_File"
    )


def prefix_capture_report(t: InputTables) -> DataFrame:
    """NORMAL samples whose only file is also a hit of a longer sample ID in the cohort."""
    m = match_facts(t)
    files = cohort_files(t).select("Cohort", "GZ_File", "file_name")
    hits = prefix_hits(m.select("Cohort", "id"), files).select(
        "Cohort", "GZ_File", F.col("id").alias("other_SampleID")
    ).distinct()
    normal = m.filter(F.col("Note") == NORMAL).select(
        "Cohort", F.col("id").alias("SampleID"), "GZ_File"
    ).distinct()
    return (
        normal.join(hits, ["Cohort", "GZ_File"])
        .filter(F.length("other_SampleID") > F.length("SampleID"))
        .select("Cohort", "SampleID", "GZ_File", "other_SampleID")
    )


# Reference SQL (DuckDB): prefix matching stated directly as a theta join.

MATCH_CTES = COHORT_CTES + """,
hits AS (
  SELECT m.Cohort, m.line_no, f.GZ_File, f.file_name, f.size_bytes, f.arrived_at
  FROM meta m JOIN files f ON f.Cohort = m.Cohort
   AND starts_with(f.file_name, coalesce(m.SampleID, ''))
   AND length(f.file_name) >= length(coalesce(m.SampleID, '')) + 3
),
match_counts AS (
  SELECT m.Cohort, m.line_no, any_value(m.SampleID) AS raw_id, any_value(m.Age) AS Age,
         any_value(m.Ancestry) AS Ancestry, any_value(m.IQ) AS IQ,
         count(h.GZ_File) AS n_hits, min(h.GZ_File) AS first_hit
  FROM meta m LEFT JOIN hits h ON h.Cohort = m.Cohort AND h.line_no = m.line_no
  GROUP BY m.Cohort, m.line_no
),
matches AS (
  SELECT Cohort, line_no, coalesce(raw_id, '') AS SampleID, raw_id, Age, Ancestry, IQ, n_hits, first_hit,
         CASE WHEN n_hits = 1 THEN 'NORMAL' WHEN n_hits = 0 THEN 'MISSING' ELSE 'MULTIPLE_MATCH' END AS Note,
         CASE WHEN n_hits = 1 THEN first_hit END AS GZ_File
  FROM match_counts
)"""

SAMPLE_FILE_MATCHES_SQL = f"""WITH {MATCH_CTES}
SELECT Cohort, line_no, SampleID, n_hits, Note, GZ_File, first_hit FROM matches"""

PROCESSABLE_FILE_INDEX_SQL = f"""WITH {MATCH_CTES}
SELECT GZ_File FROM matches WHERE Note = 'NORMAL' AND GZ_File <> ''"""

MANIFEST_STATUS_SUMMARY_SQL = f"""WITH {MATCH_CTES},
per AS (
  SELECT Cohort, count(*) AS n_rows, count(*) FILTER (WHERE Note = 'NORMAL') AS n_normal,
         count(*) FILTER (WHERE Note = 'MISSING') AS n_missing,
         count(*) FILTER (WHERE Note = 'MULTIPLE_MATCH') AS n_multiple
  FROM matches GROUP BY Cohort
)
SELECT p.*, (SELECT count(*) FROM files f WHERE f.Cohort = p.Cohort) AS n_files FROM per p"""

AMBIGUOUS_MATCH_CANDIDATES_SQL = f"""WITH {MATCH_CTES}
SELECT m.Cohort, m.line_no, m.SampleID, h.GZ_File, h.size_bytes, h.arrived_at,
       substr(h.file_name, length(m.SampleID) + 1, 1) = '.' AS exact_name
FROM matches m JOIN hits h ON h.Cohort = m.Cohort AND h.line_no = m.line_no
WHERE m.Note = 'MULTIPLE_MATCH'"""

ORPHAN_VARIANT_FILES_SQL = f"""WITH {MATCH_CTES}
SELECT Cohort, GZ_File, file_name, size_bytes FROM files
WHERE GZ_File NOT IN (SELECT GZ_File FROM hits)"""

CASE_MISMATCH_CANDIDATES_SQL = f"""WITH {MATCH_CTES}
SELECT m.Cohort, m.line_no, m.SampleID, f.GZ_File
FROM matches m JOIN files f ON f.Cohort = m.Cohort
 AND starts_with(lower(f.file_name), lower(m.SampleID))
 AND length(f.file_name) >= length(lower(m.SampleID)) + 3
WHERE m.Note = 'MISSING' AND m.SampleID <> ''"""

PREFIX_CAPTURE_REPORT_SQL = f"""WITH {MATCH_CTES}
SELECT DISTINCT a.Cohort, a.SampleID, a.GZ_File, b.SampleID AS other_SampleID
FROM matches a JOIN matches b ON a.Cohort = b.Cohort
JOIN hits h ON h.Cohort = b.Cohort AND h.line_no = b.line_no AND h.GZ_File = a.GZ_File
WHERE a.Note = 'NORMAL' AND length(b.SampleID) > length(a.SampleID)
  AND starts_with(b.SampleID, a.SampleID)"""
