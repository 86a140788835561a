"""The pipeline's stage outputs as DataFrame plans over the input tables.

Stage one (:func:`verify_inputs`) matches metadata rows to files and counts the
matched files' lines. Stage two (:func:`filter_variant_files`) filters each
matched file and counts the funnel. Stage three (:func:`merge_progressive_counts`)
joins the manifest to a run log's newest counts. Stage four
(:func:`cohort_parquet_export`) projects the six-column cohort dataset. The
flagship :func:`cohort_het_counts` computes the final dataset straight from the
lines, without a log.

Every plan reads only the lines of files matched by a NORMAL metadata row, and
aggregates them to one row per file before any join with the metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortqc.config import FUNNEL_COUNTS, MISSING_TOKENS, NORMAL, PROGRESSIVE_COLUMNS
from cohortqc.functions.text import base_name, decimal_or_null, filtered_name, null_if_missing
from cohortqc.operators.matching import MATCH_CTES, match_facts, normal_files, settled_matches
from cohortqc.runtime import settle
from cohortqc.operators.runlog import latest_log_per_file
from cohortqc.operators.variants import FUNNEL, LINE_CTES, file_counts, filtered_lines_of
from cohortqc.sources.tables import InputTables


class SchemaMismatch(ValueError):
    """A stage's input differs from the columns and types that it reads."""


def expect_schema(df: DataFrame, expected: T.StructType) -> DataFrame:
    """``df`` with the expected columns only; fails, naming all differences, if one is absent or of another type."""
    actual = {f.name: f.dataType for f in df.schema}
    wrong = [f"{f.name} is {actual[f.name].simpleString() if f.name in actual else 'absent'}, not {f.dataType.simpleString()}"
             for f in expected if actual.get(f.name) != f.dataType]
    if wrong:
        raise SchemaMismatch("; ".join(wrong))
    return df.select(*expected.names)


PROGRESSIVE_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c in FUNNEL_COUNTS else T.StringType()) for c in PROGRESSIVE_COLUMNS]
)


def _normal_counts(t: InputTables, m: DataFrame, measures) -> DataFrame:
    """Counts of the distinct NORMAL files of the matches ``m``: ``Cohort, GZ_File, <measures>``."""
    return file_counts(t.variant_lines, normal_files(m), measures)


def _with_counts(m: DataFrame, counts: DataFrame) -> DataFrame:
    """Matched rows with their file's counts (rows without a NORMAL file get nulls).

    Both sides are metadata-scale (a row per sample, a row per file). Adaptive
    execution measures the counts stage and broadcasts it when small; when it
    is not, its skew-join handling splits the partition holding the rows
    without a file (they share the null key).
    """
    return m.join(counts, "GZ_File", "left")


def manifest(t: InputTables) -> DataFrame:
    """Stage one with row positions kept: the eight manifest columns plus ``line_no``."""
    m = settled_matches(t)
    counts = _normal_counts(t, m, ("n_lines",)).select("GZ_File", F.col("n_lines").alias("Line_Count"))
    j = _with_counts(m, counts)
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("SampleID", "Age", "Ancestry", "IQ")]
    return j.select(
        *text, "Cohort",
        F.coalesce("GZ_File", F.lit("")).alias("GZ_File"),
        F.col("Line_Count").cast("bigint").alias("Line_Count"),
        "Note", "line_no",
    )


def verify_inputs(t: InputTables) -> DataFrame:
    """Manifest: each metadata row's match status, its file and the file's line count."""
    return manifest(t).drop("line_no")


def file_line_counts(t: InputTables) -> DataFrame:
    """Every line of each NORMAL-matched file, headers, blank and malformed lines included."""
    m = settled_matches(t)
    return _normal_counts(t, m, ("n_lines",)).select("GZ_File", F.col("n_lines").alias("Line_Count"))


def progressive_counts(t: InputTables) -> DataFrame:
    """The cumulative filter funnel of every '.gz' file in a cohort folder (zeros for no records)."""
    from cohortqc.operators.cohorts import cohort_files

    files = cohort_files(t).select("Cohort", "GZ_File")
    return file_counts(t.variant_lines, files, FUNNEL)


def filter_variant_files(t: InputTables) -> DataFrame:
    """Stage two: per distinct NORMAL file, base names and the counts a log line reports."""
    c = _normal_counts(t, settled_matches(t), FUNNEL)
    name = base_name(F.col("GZ_File"))
    return c.select(
        "Cohort", name.alias("GZ_File"), filtered_name(name).alias("Filtered_GZ_File"),
        *[F.col(k) for k in FUNNEL_COUNTS],
    )


def filtered_variant_lines(t: InputTables) -> DataFrame:
    """Content of every filtered output: headers and passing records of each NORMAL file."""
    return filtered_lines_of(t.variant_lines, normal_files(settled_matches(t)))


def cohort_funnel_totals(t: InputTables) -> DataFrame:
    """Per cohort, the funnel summed over its distinct NORMAL files."""
    c = _normal_counts(t, settled_matches(t), FUNNEL)
    return c.groupBy("Cohort").agg(
        F.count("*").alias("n_files"),
        *[F.sum(k).cast("bigint").alias(k) for k in ("N_Records", "GT_Missing", "After_GT_Het", "After_DP", "Het_Count")],
    )


def _typed_dataset(rows: DataFrame, *extra: str) -> DataFrame:
    return rows.select(
        null_if_missing(F.col("SampleID")).alias("SampleID"),
        decimal_or_null(null_if_missing(F.col("Age"))).alias("Age"),
        null_if_missing(F.col("Ancestry")).alias("Ancestry"),
        decimal_or_null(null_if_missing(F.col("IQ"))).alias("IQ"),
        "Cohort",
        F.col("Het_Count").cast("bigint").alias("Het_Count"),
        *extra,
    )


def matched_file_counts(t: InputTables, measures=FUNNEL) -> DataFrame:
    """``Cohort, GZ_File`` (full path) and counts of each distinct NORMAL file."""
    return _normal_counts(t, settled_matches(t), measures)


def matched_samples(t: InputTables) -> DataFrame:
    """The metadata rows with a NORMAL file, typed, with its full path; no line is read for them."""
    m = settled_matches(t).where(F.col("Note") == NORMAL).withColumn("Het_Count", F.lit(None).cast("bigint"))
    return settle(_typed_dataset(m, "GZ_File").drop("Het_Count"))


def matched_het_counts(t: InputTables) -> DataFrame:
    """Raw matched rows with ``Het_Count`` of their NORMAL file (null otherwise)."""
    m = settled_matches(t)
    counts = _normal_counts(t, m, ("Het_Count",)).select("GZ_File", "Het_Count")
    return _with_counts(m, counts)


def cohort_het_counts(t: InputTables) -> DataFrame:
    """The flagship: one row per metadata row with its high-quality phased heterozygous count."""
    return _typed_dataset(matched_het_counts(t))


def sample_progressive_counts(t: InputTables) -> DataFrame:
    """The twelve-column progressive table computed from the lines, one row per metadata row."""
    m = settled_matches(t)
    counts = _normal_counts(t, m, FUNNEL_COUNTS).drop("Cohort")
    j = _with_counts(m, counts)
    name = base_name(F.col("GZ_File"))
    return j.select(
        *[null_if_missing(F.col(c)).alias(c) for c in ("SampleID", "Age", "Ancestry", "IQ")],
        "Cohort",
        name.alias("GZ_File"),
        F.when(F.col("GZ_File").isNotNull(), filtered_name(name)).alias("Filtered_GZ_File"),
        *[F.col(k).cast("bigint").alias(k) for k in FUNNEL_COUNTS],
    )


def merge_with_log(manifest_rows: DataFrame, run_log: DataFrame) -> DataFrame:
    """Stage three: manifest rows (text) joined to the log's newest counts per file base name."""
    text = [null_if_missing(F.col(c)).alias(c) for c in ("SampleID", "Age", "Ancestry", "IQ", "Cohort")]
    gz = null_if_missing(F.col("GZ_File"))
    # A manifest that names filtered outputs itself keeps its names.
    rows = manifest_rows.select(*text, F.when(gz.isNotNull(), base_name(gz)).alias("GZ_File"), own_name(manifest_rows).alias("own_name"))
    log = latest_log_per_file(run_log).drop("line_no")
    return rows.join(log, "GZ_File", "left").select(
        "SampleID", "Age", "Ancestry", "IQ", "Cohort", "GZ_File",
        F.coalesce("own_name", "Filtered_GZ_File").alias("Filtered_GZ_File"), *FUNNEL_COUNTS
    )


def own_name(manifest_rows: DataFrame) -> F.Column:
    """The name that a manifest itself gives a filtered output; null if it has none."""
    return null_if_missing(F.col("Filtered_GZ_File")) if "Filtered_GZ_File" in manifest_rows.columns else F.lit(None).cast("string")


def merge_with_counts(manifest_rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Manifest rows joined to the counts of their own file (``GZ_File`` a full path on both sides).

    A manifest that names filtered outputs itself keeps its names.
    """
    text = [null_if_missing(F.col(c)).alias(c) for c in ("SampleID", "Age", "Ancestry", "IQ", "Cohort")]
    rows = manifest_rows.select(*text, F.when(F.col("GZ_File") != "", F.col("GZ_File")).alias("GZ_File"), own_name(manifest_rows).alias("own_name"))
    name = base_name(F.col("GZ_File"))
    return rows.join(counts.select("GZ_File", *FUNNEL_COUNTS), "GZ_File", "left").select(
        "SampleID", "Age", "Ancestry", "IQ", "Cohort", name.alias("GZ_File"),
        F.coalesce("own_name", F.when(F.col("GZ_File").isNotNull(), filtered_name(name))).alias("Filtered_GZ_File"), *FUNNEL_COUNTS)


def merge_progressive_counts(t: InputTables) -> DataFrame:
    """The twelve-column progressive counts table from the manifest and the run log."""
    if t.run_log is None:
        raise FileNotFoundError("the run log is required to merge progressive counts")
    return merge_with_log(verify_inputs(t), t.run_log)


def export_dataset(progressive: DataFrame) -> DataFrame:
    """Stage four: the six dataset columns, Age and IQ as finite doubles."""
    return expect_schema(progressive, PROGRESSIVE_SCHEMA).select(
        "SampleID",
        decimal_or_null(F.col("Age")).alias("Age"),
        "Ancestry",
        decimal_or_null(F.col("IQ")).alias("IQ"),
        "Cohort",
        F.col("Het_Count").cast("bigint").alias("Het_Count"),
    )


def cohort_parquet_export(t: InputTables) -> DataFrame:
    return export_dataset(merge_progressive_counts(t))


def resume_pending_files(t: InputTables) -> DataFrame:
    """NORMAL files with no complete success line (non-null Het_Count) as the newest for their name."""
    files = normal_files(settled_matches(t)).withColumn("name", base_name(F.col("GZ_File")))
    done = latest_log_per_file(t.run_log).filter(F.col("Het_Count").isNotNull()).select(
        F.col("GZ_File").alias("name")
    )
    return files.join(done, "name", "left_anti").select("Cohort", "GZ_File")


def log_consistency_check(t: InputTables) -> DataFrame:
    """Per NORMAL file and funnel measure, logged values that differ from recomputed ones or are absent."""
    computed = filter_variant_files(t)
    log = latest_log_per_file(t.run_log).select(
        "GZ_File", *[F.col(k).alias("log_" + k) for k in FUNNEL_COUNTS]
    )
    j = computed.join(log, "GZ_File", "left")
    pairs = F.array(*[
        F.struct(F.lit(k).alias("measure"), F.col("log_" + k).alias("logged"), F.col(k).alias("computed"))
        for k in FUNNEL_COUNTS
    ])
    long = j.select("Cohort", "GZ_File", F.explode(pairs).alias("p")).select(
        "Cohort", "GZ_File", "p.measure", "p.logged", "p.computed"
    )
    return long.filter(~F.col("logged").eqNullSafe(F.col("computed")))


def empty_variant_files(t: InputTables) -> DataFrame:
    """Listed '.gz' files with no records, why, and how many NORMAL rows match them (they count 0)."""
    from cohortqc.operators.cohorts import cohort_files

    files = cohort_files(t).select("Cohort", "GZ_File", "size_bytes")
    c = file_counts(t.variant_lines, files, ("N_Records", "n_lines")).filter(F.col("N_Records") == 0)
    m = settled_matches(t).filter(F.col("Note") == NORMAL).groupBy("GZ_File").agg(
        F.count("*").alias("n_normal_rows")
    )
    reason = (
        F.when(F.col("size_bytes") == 0, F.lit("zero_bytes"))
        .when(F.col("n_lines") == 0, F.lit("no_lines"))
        .otherwise(F.lit("header_only"))
    )
    return c.join(m, "GZ_File", "left").select(
        "Cohort", "GZ_File", "size_bytes", reason.alias("reason"),
        F.coalesce("n_normal_rows", F.lit(0)).cast("bigint").alias("n_normal_rows"),
    )


def _before(t: InputTables, cutoff) -> InputTables:
    return t.replace(variant_files=t.variant_files.filter(F.col("arrived_at") < F.lit(cutoff).cast("timestamp")))


def upsert_changes(t: InputTables, cutoff) -> DataFrame:
    """Samples whose status or count changes when files arriving at or after ``cutoff`` are added.

    One row per distinct ``(Cohort, SampleID)`` (raw ID, '' when empty). A file's count does not
    depend on when it arrived, so a sample can only change if its status or file does. The
    listing tells which ones do, and only the lines of their files are counted.
    """
    def state(m: DataFrame, tag: str) -> DataFrame:
        return m.select("Cohort", F.col("id").alias("SampleID"), F.col("Note").alias(tag + "_Note"),
                        F.when(F.col("Note") == NORMAL, F.col("GZ_File")).alias(tag + "_file")).distinct()

    both = state(match_facts(_before(t, cutoff)), "old").join(state(match_facts(t), "new"), ["Cohort", "SampleID"])
    moved = settle(both.where("not (old_Note <=> new_Note and old_file <=> new_file)"))
    files = settle(moved.select(F.explode(F.array("old_file", "new_file")).alias("GZ_File")).where("GZ_File is not null").distinct())
    counts = settle(file_counts(t.variant_lines, files, ("Het_Count",)))
    for tag in ("old", "new"):
        moved = moved.join(counts.select(F.col("GZ_File").alias(tag + "_file"), F.col("Het_Count").alias(tag + "_Het_Count")), tag + "_file", "left")
    return moved.where("not (old_Note <=> new_Note and old_Het_Count <=> new_Het_Count)").select(
        "Cohort", "SampleID", "old_Note", "new_Note", "old_Het_Count", "new_Het_Count")


# Reference SQL (DuckDB) for the stage outputs, built on the shared CTEs.

_TOKEN_LIST = ", ".join("'" + tok.replace("'", "''") + "'" for tok in MISSING_TOKENS)
_DECIMAL_RE = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _nullify(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKEN_LIST}) THEN NULL ELSE {col} END"


def _decimal(col: str) -> str:
    v = f"CASE WHEN regexp_full_match({col}, '{_DECIMAL_RE}') THEN TRY_CAST(trim({col}) AS DOUBLE) END"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


STAGE_CTES = MATCH_CTES + "," + LINE_CTES + """,
normal_files AS (SELECT DISTINCT Cohort, GZ_File FROM matches WHERE Note = 'NORMAL'),
normal_counts AS (
  SELECT n.Cohort, n.GZ_File,
         coalesce(v.n_lines, 0) AS n_lines, coalesce(v.N_Records, 0) AS N_Records,
         coalesce(v.GT_Missing, 0) AS GT_Missing, coalesce(v.After_GT_Het, 0) AS After_GT_Het,
         coalesce(v.After_DP, 0) AS After_DP, coalesce(v.After_GQ, 0) AS After_GQ,
         coalesce(v.After_GQ, 0) AS Het_Count
  FROM normal_files n LEFT JOIN vfunnel v ON v.file_path = n.GZ_File
),
matched AS (
  SELECT m.*, c.n_lines, c.N_Records, c.GT_Missing, c.After_GT_Het, c.After_DP, c.After_GQ, c.Het_Count
  FROM matches m LEFT JOIN normal_counts c ON c.GZ_File = m.GZ_File
)"""

VERIFY_INPUTS_SQL = f"""WITH {STAGE_CTES}
SELECT coalesce(raw_id, '') AS SampleID, coalesce(Age, '') AS Age, coalesce(Ancestry, '') AS Ancestry,
       coalesce(IQ, '') AS IQ, Cohort, coalesce(GZ_File, '') AS GZ_File, n_lines AS Line_Count, Note
FROM matched"""

FILE_LINE_COUNTS_SQL = f"WITH {STAGE_CTES} SELECT GZ_File, n_lines AS Line_Count FROM normal_counts"

PROGRESSIVE_COUNTS_SQL = f"""WITH {STAGE_CTES}
SELECT f.Cohort, f.GZ_File, coalesce(v.N_Records, 0) AS N_Records, coalesce(v.GT_Missing, 0) AS GT_Missing,
       coalesce(v.After_GT_Het, 0) AS After_GT_Het, coalesce(v.After_DP, 0) AS After_DP,
       coalesce(v.After_GQ, 0) AS After_GQ, coalesce(v.After_GQ, 0) AS Het_Count
FROM files f LEFT JOIN vfunnel v ON v.file_path = f.GZ_File"""

FILTER_VARIANT_FILES_SQL = f"""WITH {STAGE_CTES}
SELECT Cohort, string_split(GZ_File, '/')[-1] AS GZ_File,
       regexp_replace(string_split(GZ_File, '/')[-1], '\\.gz$', '') || '.het_dp20_gq30.gz' AS Filtered_GZ_File,
       N_Records, After_GT_Het, After_DP, After_GQ, Het_Count
FROM normal_counts"""

COHORT_HET_COUNTS_SQL = f"""WITH {STAGE_CTES}
SELECT {_nullify("raw_id")} AS SampleID, {_decimal(_nullify("Age"))} AS Age,
       {_nullify("Ancestry")} AS Ancestry, {_decimal(_nullify("IQ"))} AS IQ, Cohort, Het_Count
FROM matched"""

COHORT_FUNNEL_TOTALS_SQL = f"""WITH {STAGE_CTES}
SELECT Cohort, count(*) AS n_files, CAST(sum(N_Records) AS BIGINT) AS N_Records,
       CAST(sum(GT_Missing) AS BIGINT) AS GT_Missing, CAST(sum(After_GT_Het) AS BIGINT) AS After_GT_Het,
       CAST(sum(After_DP) AS BIGINT) AS After_DP, CAST(sum(Het_Count) AS BIGINT) AS Het_Count
FROM normal_counts GROUP BY Cohort"""

SAMPLE_PROGRESSIVE_COUNTS_SQL = f"""WITH {STAGE_CTES}
SELECT {_nullify("raw_id")} AS SampleID, {_nullify("Age")} AS Age, {_nullify("Ancestry")} AS Ancestry,
       {_nullify("IQ")} AS IQ, Cohort, string_split(GZ_File, '/')[-1] AS GZ_File,
       regexp_replace(string_split(GZ_File, '/')[-1], '\\.gz$', '') || '.het_dp20_gq30.gz' AS Filtered_GZ_File,
       N_Records, After_GT_Het, After_DP, After_GQ, Het_Count
FROM matched"""

EMPTY_VARIANT_FILES_SQL = f"""WITH {STAGE_CTES}
SELECT f.Cohort, f.GZ_File, f.size_bytes,
       CASE WHEN f.size_bytes = 0 THEN 'zero_bytes' WHEN coalesce(v.n_lines, 0) = 0 THEN 'no_lines'
            ELSE 'header_only' END AS reason,
       (SELECT count(*) FROM matches m WHERE m.Note = 'NORMAL' AND m.GZ_File = f.GZ_File) AS n_normal_rows
FROM files f LEFT JOIN vfunnel v ON v.file_path = f.GZ_File
WHERE coalesce(v.N_Records, 0) = 0"""

MERGE_PROGRESSIVE_COUNTS_SQL = f"""WITH {STAGE_CTES},
ok AS (
  SELECT line_no, regexp_extract_all(line, '(\\w+)=(\\S+)', 1) AS keys,
         regexp_extract_all(line, '(\\w+)=(\\S+)', 2) AS vals
  FROM run_log WHERE starts_with(line, '[OK]')
),
kv AS (
  SELECT line_no, {", ".join(f"vals[len(keys) + 1 - list_position(list_reverse(keys), '{k}')] AS {k}_v" for k in ("in", "out") + FUNNEL_COUNTS)}
  FROM ok WHERE list_contains(keys, 'in')
),
latest AS (
  SELECT * FROM kv QUALIFY row_number() OVER (PARTITION BY in_v ORDER BY line_no DESC) = 1
)
SELECT {_nullify("raw_id")} AS SampleID, {_nullify("Age")} AS Age, {_nullify("Ancestry")} AS Ancestry,
       {_nullify("IQ")} AS IQ, Cohort, string_split(m.GZ_File, '/')[-1] AS GZ_File, l.out_v AS Filtered_GZ_File,
       {", ".join(f"CASE WHEN regexp_full_match(l.{k}_v, '[+-]?[0-9]+') THEN TRY_CAST(l.{k}_v AS BIGINT) END AS {k}" for k in FUNNEL_COUNTS)}
FROM matches m LEFT JOIN latest l ON l.in_v = string_split(m.GZ_File, '/')[-1]"""

_LATEST_LOG = """
ok AS (
  SELECT line_no, regexp_extract_all(line, '(\\w+)=(\\S+)', 1) AS keys,
         regexp_extract_all(line, '(\\w+)=(\\S+)', 2) AS vals
  FROM run_log WHERE starts_with(line, '[OK]')
),
kv AS (
  SELECT line_no, """ + ", ".join(f"vals[len(keys) + 1 - list_position(list_reverse(keys), '{k}')] AS {k}_v"
                               for k in ("in", "out") + FUNNEL_COUNTS) + """
  FROM ok WHERE list_contains(keys, 'in')
),
latest AS (
  SELECT in_v AS name, """ + ", ".join(
    f"CASE WHEN regexp_full_match({k}_v, '[+-]?[0-9]+') THEN TRY_CAST({k}_v AS BIGINT) END AS {k}"
    for k in FUNNEL_COUNTS) + """
  FROM kv QUALIFY row_number() OVER (PARTITION BY in_v ORDER BY line_no DESC) = 1
)"""

RESUME_PENDING_FILES_SQL = f"""WITH {STAGE_CTES}, {_LATEST_LOG}
SELECT Cohort, GZ_File FROM normal_files
WHERE string_split(GZ_File, '/')[-1] NOT IN (SELECT name FROM latest WHERE Het_Count IS NOT NULL)"""

LOG_CONSISTENCY_CHECK_SQL = f"""WITH {STAGE_CTES}, {_LATEST_LOG},
computed AS (
  SELECT Cohort, string_split(GZ_File, '/')[-1] AS GZ_File, N_Records, After_GT_Het, After_DP, After_GQ, Het_Count
  FROM normal_counts
),
pairs AS (
  SELECT c.Cohort, c.GZ_File, m.measure,
         CASE m.measure WHEN 'N_Records' THEN l.N_Records WHEN 'After_GT_Het' THEN l.After_GT_Het
              WHEN 'After_DP' THEN l.After_DP WHEN 'After_GQ' THEN l.After_GQ ELSE l.Het_Count END AS logged,
         CASE m.measure WHEN 'N_Records' THEN c.N_Records WHEN 'After_GT_Het' THEN c.After_GT_Het
              WHEN 'After_DP' THEN c.After_DP WHEN 'After_GQ' THEN c.After_GQ ELSE c.Het_Count END AS computed
  FROM computed c
  CROSS JOIN (VALUES ('N_Records'), ('After_GT_Het'), ('After_DP'), ('After_GQ'), ('Het_Count')) m(measure)
  LEFT JOIN latest l ON l.name = c.GZ_File
)
SELECT * FROM pairs WHERE logged IS DISTINCT FROM computed"""

FILTERED_VARIANT_LINES_SQL = f"""WITH {STAGE_CTES}
SELECT n.Cohort,
       regexp_replace(string_split(n.GZ_File, '/')[-1], '\\.gz$', '') || '.het_dp20_gq30.gz' AS Filtered_GZ_File,
       n.GZ_File, k.line_no, k.text AS line
FROM vkinds k JOIN normal_files n ON n.GZ_File = k.file_path
LEFT JOIN vstages s ON s.file_path = k.file_path AND s.line_no = k.line_no
WHERE k.kind = 'header' OR s.stage = 3"""

FILTER_SINGLE_FILE_SQL = f"""WITH {LINE_CTES}
SELECT k.line_no, k.text AS line
FROM vkinds k LEFT JOIN vstages s ON s.file_path = k.file_path AND s.line_no = k.line_no
WHERE k.file_path = '/data/cohorts/input/Cohort_A/A00000000.g.vcf.gz' AND (k.kind = 'header' OR s.stage = 3)"""

UPSERT_COHORT_DATASET_SQL = """WITH
cohorts AS (
  SELECT dir_name AS Cohort, dir_path || '/metadata.tsv' AS metadata_path
  FROM cohort_dirs WHERE starts_with(dir_name, 'Cohort_') AND has_metadata
),
meta_lines AS (
  SELECT DISTINCT c.Cohort, m.line_no, m.line FROM metadata_lines m JOIN cohorts c ON m.meta_path = c.metadata_path
),
meta_header AS (SELECT Cohort, string_split(line, chr(9)) AS header FROM meta_lines WHERE line_no = 0),
meta AS (
  SELECT r.Cohort, r.line_no,
         coalesce(string_split(r.line, chr(9))[len(h.header) + 1 - list_position(list_reverse(h.header), 'SampleID')], '') AS SampleID
  FROM meta_lines r JOIN meta_header h USING (Cohort) WHERE r.line_no <> 0 AND r.line <> ''
),
all_files AS (
  SELECT cohort_dir AS Cohort, file_path AS GZ_File, file_name, arrived_at < TIMESTAMPTZ '2026-03-01 00:00:00+00' AS early
  FROM variant_files WHERE ends_with(file_name, '.gz') AND cohort_dir IN (SELECT Cohort FROM cohorts)
),
hits AS (
  SELECT m.Cohort, m.SampleID, f.GZ_File, f.early FROM (SELECT DISTINCT Cohort, SampleID FROM meta) m
  JOIN all_files f ON f.Cohort = m.Cohort AND starts_with(f.file_name, m.SampleID)
   AND length(f.file_name) >= length(m.SampleID) + 3
),
ids AS (SELECT DISTINCT Cohort, SampleID FROM meta),
state AS (
  SELECT i.Cohort, i.SampleID,
         count(h.GZ_File) FILTER (WHERE h.early) AS n_old, min(h.GZ_File) FILTER (WHERE h.early) AS f_old,
         count(h.GZ_File) AS n_new, min(h.GZ_File) AS f_new
  FROM ids i LEFT JOIN hits h ON h.Cohort = i.Cohort AND h.SampleID = i.SampleID
  GROUP BY i.Cohort, i.SampleID
),
vlines AS (SELECT DISTINCT file_path, line_no, line FROM variant_lines),
vsplit AS (
  SELECT file_path, line_no, string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f,
         starts_with(line, '#') AS is_header
  FROM vlines
),
vkeys AS (
  SELECT file_path, string_split(f[9], ':') AS keys, string_split(f[10], ':') AS vals
  FROM vsplit WHERE NOT is_header AND len(f) >= 10
),
vcalls AS (
  SELECT file_path,
    vals[n + 1 - list_position(list_reverse(keys[1:n]), 'GT')] AS GT,
    vals[n + 1 - list_position(list_reverse(keys[1:n]), 'DP')] AS DP,
    vals[n + 1 - list_position(list_reverse(keys[1:n]), 'GQ')] AS GQ
  FROM (SELECT *, least(len(keys), len(vals)) AS n FROM vkeys)
),
het AS (
  SELECT file_path, count(*) AS Het_Count FROM vcalls
  WHERE GT IN ('0|1', '1|0') AND regexp_full_match(DP, '[0-9]+') AND TRY_CAST(DP AS DOUBLE) > 20
    AND regexp_full_match(GQ, '[0-9]+') AND TRY_CAST(GQ AS DOUBLE) >= 30
  GROUP BY file_path
),
both_states AS (
  SELECT s.Cohort, s.SampleID,
    CASE WHEN n_old = 1 THEN 'NORMAL' WHEN n_old = 0 THEN 'MISSING' ELSE 'MULTIPLE_MATCH' END AS old_Note,
    CASE WHEN n_new = 1 THEN 'NORMAL' WHEN n_new = 0 THEN 'MISSING' ELSE 'MULTIPLE_MATCH' END AS new_Note,
    CASE WHEN n_old = 1 THEN coalesce(ho.Het_Count, 0) END AS old_Het_Count,
    CASE WHEN n_new = 1 THEN coalesce(hn.Het_Count, 0) END AS new_Het_Count
  FROM state s LEFT JOIN het ho ON ho.file_path = s.f_old LEFT JOIN het hn ON hn.file_path = s.f_new
)
SELECT * FROM both_states
WHERE old_Note IS DISTINCT FROM new_Note OR old_Het_Count IS DISTINCT FROM new_Het_Count"""
