"""Cohort folders, their metadata tables and their variant file listings.

A cohort is a folder named ``Cohort_*`` that holds a ``metadata.tsv``. Its
metadata is bound to columns by each file's own header, never by position across
files, because cohorts order (and name) their columns differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortqc.config import COHORT_PREFIX, METADATA_COLUMNS, METADATA_FILE, OPTIONAL_METADATA
from cohortqc.functions.text import base_name, filtered_name, parent_name, strip_gz
from cohortqc.sources.tables import InputTables


def discover_cohorts(cohort_dirs: DataFrame) -> DataFrame:
    """Cohort folders holding a metadata file: ``Cohort, metadata_path``."""
    return cohort_dirs.filter(
        F.col("dir_name").startswith(COHORT_PREFIX) & F.col("has_metadata")
    ).select(
        F.col("dir_name").alias("Cohort"),
        F.concat(F.col("dir_path"), F.lit("/" + METADATA_FILE)).alias("metadata_path"),
    )


def cohort_metadata_lines(t: InputTables) -> DataFrame:
    """Each cohort's metadata lines, one per line_no: ``Cohort, line_no, line``."""
    cohorts = discover_cohorts(t.cohort_dirs)
    lines = t.metadata_lines.select("meta_path", "line_no", "line").distinct()
    return lines.join(cohorts, lines.meta_path == cohorts.metadata_path).select(
        "Cohort", "line_no", "line"
    )


def metadata_headers(lines: DataFrame) -> DataFrame:
    """Header (line 0) of each cohort's metadata: ``Cohort, header`` (array of names)."""
    return lines.filter(F.col("line_no") == 0).select(
        "Cohort", F.split("line", "\t", -1).alias("header")
    )


def _column_index(header: Column, name: str) -> Column:
    """1-based position of the last header field named exactly ``name``; 0 when absent."""
    from_end = F.array_position(F.reverse(header), F.lit(name))
    return F.when(from_end > 0, F.size(header) - from_end + 1).otherwise(F.lit(0)).cast("int")


def require_sample_id(headers: DataFrame) -> DataFrame:
    """The headers, failing the query that reads them if one lacks SampleID.

    The check is part of the plan (``raise_error`` on the offending header),
    so it costs no separate job and cannot be skipped by a caller.
    """
    ok = F.when(F.array_contains("header", "SampleID"), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("metadata header lacks SampleID in: "), F.col("Cohort")))
    )
    return headers.filter(ok)


def bound_metadata(t: InputTables, check: bool = True) -> DataFrame:
    """Metadata rows bound by header name, with the shape facts QC needs.

    Columns: ``Cohort, line_no, SampleID, Age, Ancestry, IQ, n_fields, n_header``.
    Empty lines are skipped; missing trailing fields and absent columns are null.
    """
    lines = cohort_metadata_lines(t)
    headers = metadata_headers(lines)
    if check:
        headers = require_sample_id(headers)
    rows = lines.filter((F.col("line_no") != 0) & (F.col("line") != ""))
    # One header per cohort: adaptive execution measures the header stage and
    # broadcasts it, so the rows are not grouped by cohort for the join.
    rows = rows.join(headers, "Cohort").withColumn("fields", F.split("line", "\t", -1))
    values = [
        F.when(_column_index(F.col("header"), name) > 0,
               F.try_element_at("fields", _column_index(F.col("header"), name))).alias(name)
        for name in METADATA_COLUMNS
    ]
    return rows.select(
        "Cohort", "line_no", *values,
        F.size("fields").alias("n_fields"), F.size("header").alias("n_header"),
    )


def scan_metadata(t: InputTables) -> DataFrame:
    """Every cohort's metadata rows, bound by header name: ``Cohort, line_no, SampleID, Age, Ancestry, IQ``."""
    return bound_metadata(t).select("Cohort", "line_no", *METADATA_COLUMNS)


def metadata_header_profile(t: InputTables) -> DataFrame:
    """Per cohort: header names, required and optional columns present, and row shape counts."""
    cohorts = discover_cohorts(t.cohort_dirs).select("Cohort")
    lines = cohort_metadata_lines(t)
    headers = metadata_headers(lines)
    body = lines.filter(F.col("line_no") != 0).join(headers, "Cohort", "left")
    width = F.size(F.split("line", "\t", -1))
    nonempty = F.col("line") != ""
    counts = body.groupBy("Cohort").agg(
        F.count_if(nonempty).alias("n_rows"),
        F.count_if(~nonempty).alias("n_blank"),
        F.count_if(nonempty & (width < F.size("header"))).alias("n_short"),
        F.count_if(nonempty & (width > F.size("header"))).alias("n_long"),
    )
    known = F.array(*[F.lit(c) for c in METADATA_COLUMNS])
    optional = F.array(*[F.lit(c) for c in OPTIONAL_METADATA])
    profile = cohorts.join(headers, "Cohort", "left").join(counts, "Cohort", "left")
    return profile.select(
        "Cohort",
        F.col("header").alias("columns"),
        F.coalesce(F.array_contains("header", "SampleID"), F.lit(False)).alias("has_sample_id"),
        F.filter(optional, lambda c: ~F.coalesce(F.array_contains("header", c), F.lit(False))).alias("missing_optional"),
        F.filter("header", lambda c: ~F.array_contains(known, c)).alias("extra"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_blank", "n_short", "n_long")],
    )


def cohort_files(t: InputTables) -> DataFrame:
    """'.gz' files directly inside cohort folders, with listing facts.

    Columns: ``Cohort, GZ_File, file_name, size_bytes, arrived_at, file_id``.
    """
    cohorts = discover_cohorts(t.cohort_dirs).select(F.col("Cohort").alias("cohort_dir"))
    files = t.variant_files.filter(F.col("file_name").endswith(".gz"))
    return files.join(cohorts, "cohort_dir", "left_semi").select(
        F.col("cohort_dir").alias("Cohort"),
        F.col("file_path").alias("GZ_File"),
        "file_name", "size_bytes", "arrived_at", "file_id",
    )


def list_variant_files(t: InputTables) -> DataFrame:
    """Variant files in cohort folders, read from the listing only: ``Cohort, GZ_File, file_name, size_bytes``."""
    return cohort_files(t).select("Cohort", "GZ_File", "file_name", "size_bytes")


def path_parts(t: InputTables) -> DataFrame:
    """Each listed path split into cohort folder, base name, stem and filtered output name."""
    files = list_variant_files(t)
    name = base_name(F.col("GZ_File"))
    return files.select(
        "GZ_File",
        parent_name(F.col("GZ_File")).alias("Cohort"),
        name.alias("file_name"),
        strip_gz(name).alias("stem"),
        filtered_name(name).alias("Filtered_GZ_File"),
    )


def shared_basename_files(t: InputTables) -> DataFrame:
    """File names present in two or more cohorts: ``file_name, n_cohorts, cohorts``."""
    files = list_variant_files(t)
    return (
        files.groupBy("file_name")
        .agg(F.count_distinct("Cohort").alias("n_cohorts"),
             F.sort_array(F.collect_set("Cohort")).alias("cohorts"))
        .filter(F.col("n_cohorts") >= 2)
    )


# Reference SQL (DuckDB, over views named after the input tables) stating what
# the queries above return; the test suite compares the Spark plans with it.

def _last_field(name: str) -> str:
    return f"f[len(header) + 1 - list_position(list_reverse(header), '{name}')] AS \"{name}\""


COHORT_CTES = f"""
cohorts AS (
  SELECT dir_name AS Cohort, dir_path || '/metadata.tsv' AS metadata_path
  FROM cohort_dirs WHERE starts_with(dir_name, 'Cohort_') AND has_metadata
),
meta_lines AS (
  SELECT DISTINCT c.Cohort, m.line_no, m.line
  FROM metadata_lines m JOIN cohorts c ON m.meta_path = c.metadata_path
),
meta_header AS (
  SELECT Cohort, string_split(line, chr(9)) AS header FROM meta_lines WHERE line_no = 0
),
meta_split AS (
  SELECT r.Cohort, r.line_no, string_split(r.line, chr(9)) AS f, h.header
  FROM meta_lines r JOIN meta_header h USING (Cohort)
  WHERE r.line_no <> 0 AND r.line <> ''
),
meta AS (
  SELECT Cohort, line_no, {", ".join(_last_field(c) for c in METADATA_COLUMNS)},
         len(f) AS n_fields, len(header) AS n_header
  FROM meta_split
),
files AS (
  SELECT cohort_dir AS Cohort, file_path AS GZ_File, file_name, size_bytes, arrived_at
  FROM variant_files
  WHERE ends_with(file_name, '.gz') AND cohort_dir IN (SELECT Cohort FROM cohorts)
)"""

DISCOVER_COHORTS_SQL = f"WITH {COHORT_CTES} SELECT Cohort, metadata_path FROM cohorts"

SCAN_METADATA_SQL = f"WITH {COHORT_CTES} SELECT Cohort, line_no, SampleID, Age, Ancestry, IQ FROM meta"

LIST_VARIANT_FILES_SQL = f"WITH {COHORT_CTES} SELECT Cohort, GZ_File, file_name, size_bytes FROM files"

PATH_PARTS_SQL = f"""WITH {COHORT_CTES}
SELECT GZ_File, string_split(GZ_File, '/')[-2] AS Cohort, string_split(GZ_File, '/')[-1] AS file_name,
       left(file_name, length(file_name) - 3) AS stem,
       left(file_name, length(file_name) - 3) || '.het_dp20_gq30.gz' AS Filtered_GZ_File
FROM files"""

SHARED_BASENAME_FILES_SQL = f"""WITH {COHORT_CTES}
SELECT file_name, count(DISTINCT Cohort) AS n_cohorts, list_sort(list_distinct(list(Cohort))) AS cohorts
FROM files GROUP BY file_name HAVING count(DISTINCT Cohort) >= 2"""

METADATA_HEADER_PROFILE_SQL = f"""WITH {COHORT_CTES},
body AS (
  SELECT l.Cohort, l.line, len(string_split(l.line, chr(9))) AS width, h.header
  FROM meta_lines l LEFT JOIN meta_header h USING (Cohort) WHERE l.line_no <> 0
),
counts AS (
  SELECT Cohort, count(*) FILTER (WHERE line <> '') AS n_rows, count(*) FILTER (WHERE line = '') AS n_blank,
         count(*) FILTER (WHERE line <> '' AND width < len(header)) AS n_short,
         count(*) FILTER (WHERE line <> '' AND width > len(header)) AS n_long
  FROM body GROUP BY Cohort
)
SELECT c.Cohort, h.header AS columns, coalesce(list_contains(h.header, 'SampleID'), false) AS has_sample_id,
       list_filter(['Age', 'Ancestry', 'IQ'], lambda x: NOT coalesce(list_contains(h.header, x), false)) AS missing_optional,
       list_filter(h.header, lambda x: x NOT IN ('SampleID', 'Age', 'Ancestry', 'IQ')) AS extra,
       coalesce(n.n_rows, 0) AS n_rows, coalesce(n.n_blank, 0) AS n_blank,
       coalesce(n.n_short, 0) AS n_short, coalesce(n.n_long, 0) AS n_long
FROM cohorts c LEFT JOIN meta_header h USING (Cohort) LEFT JOIN counts n USING (Cohort)"""
