"""Variant file lines: parsing, per-record filter stages and per-file counts.

Scale notes. ``variant_lines`` is the big table (one row per gVCF line, with
one deep sample holding a large share of all lines). Everything here is a
narrow map over lines followed by aggregation:

* parsing is a projection of built-in string/array expressions (codegen'd);
* stored copies of a line are removed by grouping on ``(file_path, line_no)``
  *after* the line has been reduced to a few small facts, so the shuffle never
  carries the line text and its keys spread evenly (no skew from a deep file);
* per-file counts are a second aggregation whose map-side partial aggregate
  collapses each task's lines to one row per file before the shuffle.

Work on a set of files (matched files only) first drops the lines of other files
with a filter of fixed size, before anything is parsed. The exact join with the file
list follows when lines have been reduced to counts or kept records, so line text is
never shuffled, whichever join Spark picks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortqc.functions.members import perhaps_listed
from cohortqc.functions.rows import rows_where
from cohortqc.operators.cohorts import COHORT_CTES
from cohortqc.functions.text import base_name, digits_as_bigint, filtered_name, keys_from_end, value_for_key
from cohortqc.runtime import settle
from cohortqc.functions.vcf import (
    HEADER, MALFORMED, RECORD, RECORD_FIELDS, STAGE_DP, STAGE_GQ, STAGE_HET,
    clean_line, field, filter_stage, format_keys, is_gt_missing, line_kind, sample_values,
    stage_name, tab_fields,
)


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``lines`` without those that surely belong to no file of ``files`` (``GZ_File`` or ``file_path``).

    A few others may stay, so callers join their result with ``files``.
    """
    return perhaps_listed(lines, "file_path", files.select("GZ_File" if "GZ_File" in files.columns else "file_path"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (CR dropped), ``fields``, ``n_fields`` and ``kind`` to ``file_path, line_no, line``."""
    text = clean_line(F.col("line"))
    return (
        lines.withColumn("text", text)
        .withColumn("fields", tab_fields(F.col("text")))
        .withColumn("n_fields", F.size("fields"))
        .withColumn("kind", line_kind(F.col("text"), F.col("fields")))
    )


def with_calls(parsed: DataFrame) -> DataFrame:
    """Add raw ``GT, DP, GQ``, ``gt_missing`` and numeric ``stage`` to parsed record lines."""
    fields = F.col("fields")
    # Both lists are split once for all three keys.
    lists = parsed.withColumn("_values", sample_values(fields)).withColumn("_keys", keys_from_end(format_keys(fields), F.col("_values")))
    return (
        lists.withColumns({key: value_for_key(F.col("_keys"), F.col("_values"), key) for key in ("GT", "DP", "GQ")})
        .drop("_keys", "_values")
        .withColumn("gt_missing", is_gt_missing(F.col("GT")))
        .withColumn("stage", filter_stage(F.col("GT"), F.col("DP"), F.col("GQ")))
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_path, line_no)``.

    Stored copies of a line agree in every column, so a plain ``distinct`` (a
    hash aggregate on the row) removes them; deduplicating on the key alone
    would need a first-value aggregate over text, which Spark runs as a
    sort-based aggregate.
    """
    return lines.distinct()


#: Lines whose rows a task compares; they take some 150 MB there.
LINES_PER_TASK = 1 << 18


def once_per_line(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct ``rows`` made from ``lines``, dealt by line to tasks whose number grows with the lines.

    A task holds the rows that it compares, so what it holds stays bounded. Rows are dealt
    first, as few lines are stored twice and comparing them before would hold a whole split.
    """
    least = lines.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(least, -(-lines.count() // LINES_PER_TASK)), "file_path", "line_no").distinct()


def parsed_vcf_records(lines: DataFrame) -> DataFrame:
    """Every line classified as header, record or malformed; records split into ten named fields."""
    p = parse_lines(distinct_lines(lines))
    is_record = F.col("kind") == RECORD
    named = [F.when(is_record, field(F.col("fields"), n)).alias(n) for n in RECORD_FIELDS]
    return p.select("file_path", "line_no", "kind", F.col("n_fields").cast("int"), *named)


def record_calls(lines: DataFrame) -> DataFrame:
    """Record lines (not deduplicated) with parsed calls and stage."""
    p = parse_lines(lines)
    p = rows_where(p, F.col("kind") == RECORD, p.columns)
    return with_calls(p)


def genotype_calls(lines: DataFrame) -> DataFrame:
    """One typed row per record: site, raw GT/DP/GQ and their integer values."""
    c = record_calls(lines)
    f = F.col("fields")
    extra = [x for x in lines.columns if x not in ("file_path", "line_no", "line")]
    return once_per_line(c.select(
        "file_path", "line_no", *extra,
        field(f, "CHROM").alias("CHROM"),
        digits_as_bigint(field(f, "POS")).alias("POS"),
        field(f, "REF").alias("REF"),
        field(f, "ALT").alias("ALT"),
        "GT", "DP", "GQ",
        digits_as_bigint(F.col("DP")).alias("DP_value"),
        digits_as_bigint(F.col("GQ")).alias("GQ_value"),
    ), lines)


def depth_quality_histogram(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per cohort of ``files`` (``Cohort, file_path``): records by depth and by quality, in bins of ten.

    Values of 100 and more share bin 100; records without a whole number go to bin null.
    """
    files = settle(files)
    calls = once_per_line(record_calls(lines_of(lines, files)).select(
        "file_path", "line_no", digits_as_bigint(F.col("DP")).alias("DP"), digits_as_bigint(F.col("GQ")).alias("GQ")
    ), lines)
    v = F.col("v")
    bin_ = F.when(v >= 100, F.lit(100)).when(v.isNotNull(), F.floor(v / 10) * 10).cast("bigint")
    per_file = calls.unpivot(["file_path"], ["DP", "GQ"], "metric", "v").groupBy(
        "file_path", "metric", bin_.alias("bin")).agg(F.count("*").alias("n"))
    return per_file.join(files, "file_path").groupBy("Cohort", "metric", "bin").agg(F.sum("n").alias("n_records"))


def record_filter_stage(lines: DataFrame) -> DataFrame:
    """Per record: whether its genotype is missing and the last filter stage it passes."""
    return once_per_line(record_calls(lines).select(
        "file_path", "line_no", "gt_missing", stage_name(F.col("stage")).alias("stage")
    ), lines)


def passing_records(lines: DataFrame) -> DataFrame:
    """Records passing all three filters, one per ``(file_path, line_no)``, with site and call fields."""
    c = record_calls(lines)
    f = F.col("fields")
    extra = [x for x in lines.columns if x not in ("file_path", "line_no", "line")]
    c = rows_where(c, F.col("stage") == STAGE_GQ, [
        "file_path", "line_no", *extra,
        field(f, "CHROM").alias("CHROM"),
        field(f, "POS").alias("POS_text"),
        field(f, "REF").alias("REF"),
        field(f, "ALT").alias("ALT"),
        "GT", "DP", "GQ",
    ])
    return c.distinct()


def line_facts(lines: DataFrame) -> DataFrame:
    """Small per-line facts, one row per stored copy; the input of every per-file count."""
    p = with_calls(parse_lines(lines))
    kind = F.col("kind")
    is_record = kind == RECORD
    return p.select(
        "file_path", "line_no",
        (kind == HEADER).alias("is_header"),
        is_record.alias("is_record"),
        (kind == MALFORMED).alias("is_malformed"),
        (F.col("text") == "").alias("is_blank"),
        F.col("line").endswith("\r").alias("has_cr"),
        F.col("line").contains("�").alias("has_replacement"),
        (is_record & (F.col("n_fields") > 10)).alias("has_extra_columns"),
        (is_record & F.col("gt_missing")).alias("gt_missing"),
        F.when(is_record, F.col("stage")).otherwise(F.lit(-1)).alias("stage"),
    )


def _funnel() -> list[Column]:
    """The cumulative filter funnel of lines with ``is_record``, ``gt_missing`` and ``stage``."""
    stage = F.col("stage")
    return [
        F.count_if("is_record").alias("N_Records"),
        F.count_if("gt_missing").alias("GT_Missing"),
        F.count_if(stage >= STAGE_HET).alias("After_GT_Het"),
        F.count_if(stage >= STAGE_DP).alias("After_DP"),
        F.count_if(stage >= STAGE_GQ).alias("After_GQ"),
        F.count_if(stage >= STAGE_GQ).alias("Het_Count"),
    ]


def file_line_stats(lines: DataFrame) -> DataFrame:
    """Per file: line kinds, defects and the cumulative filter funnel, over distinct lines.

    Two aggregations: by ``(file_path, line_no)`` to drop stored copies (narrow
    rows, evenly spread keys), then by ``file_path`` with map-side partial
    aggregation. Columns that a caller does not select are pruned by Catalyst.
    """
    facts = line_facts(lines)
    flags = ["is_header", "is_record", "is_malformed", "is_blank", "has_cr",
             "has_replacement", "has_extra_columns", "gt_missing"]
    per_line = facts.groupBy("file_path", "line_no").agg(
        F.count("*").alias("copies"),
        *[F.max(c).alias(c) for c in flags],
        F.max("stage").alias("stage"),
    )
    return per_line.groupBy("file_path").agg(
        F.count("*").alias("n_lines"),
        F.count_if("is_header").alias("n_header"),
        F.count_if("is_malformed").alias("n_malformed"),
        F.count_if("is_blank").alias("n_blank"),
        F.count_if("has_cr").alias("n_cr"),
        F.count_if("has_replacement").alias("n_replacement"),
        F.count_if("has_extra_columns").alias("n_extra_columns"),
        F.sum(F.col("copies") - 1).alias("n_repeated_rows"),
        *_funnel(),
    )


FUNNEL = ("N_Records", "GT_Missing", "After_GT_Het", "After_DP", "After_GQ", "Het_Count")


def file_counts(lines: DataFrame, files: DataFrame, measures=FUNNEL) -> DataFrame:
    """``files`` (with ``GZ_File``) plus per-file counts; a file with no lines gets zeros.

    Lines of other files are not parsed. Lines are counted per file first, and the counts joined.
    """
    files = settle(files)
    stats = file_line_stats(lines_of(lines, files)).select(
        F.col("file_path").alias("GZ_File"), *measures
    )
    out = files.join(stats, "GZ_File", "left")
    return out.select(
        *[c for c in files.columns],
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures],
    )


def line_anomaly_profile(lines: DataFrame) -> DataFrame:
    """Per stored file: counts of line kinds and the defects a parser must survive."""
    cols = ("n_lines", "n_header", "N_Records", "n_malformed", "n_blank", "n_cr",
            "n_replacement", "n_extra_columns", "n_repeated_rows")
    s = file_line_stats(lines)
    return s.select(
        "file_path",
        *[F.col(c).cast("bigint").alias("n_records" if c == "N_Records" else c) for c in cols],
    )


def genotype_class_counts(lines: DataFrame) -> DataFrame:
    """Per file and exact GT text (null for no GT key): number of records."""
    c = once_per_line(record_calls(lines).select("file_path", "line_no", "GT"), lines)
    return c.groupBy("file_path", "GT").agg(F.count("*").alias("n_records"))


def sifted_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each line of ``files`` once, with its filter stage and, if the filter keeps it, its text (``kept``).

    Both the filtered files and their counts follow from it, so lines are read and parsed once.
    """
    p = with_calls(parse_lines(lines_of(lines, files)))
    is_record, stage = F.col("kind") == RECORD, F.when(F.col("kind") == RECORD, F.col("stage")).otherwise(F.lit(-1))
    keep = (F.col("kind") == HEADER) | (stage == STAGE_GQ)
    return p.select("file_path", "line_no", is_record.alias("is_record"), (is_record & F.col("gt_missing")).alias("gt_missing"),
                    stage.alias("stage"), F.when(keep, F.col("text")).alias("kept"))


def sifted_counts(sifted: DataFrame, files: DataFrame) -> DataFrame:
    """``files`` (with ``GZ_File``) plus the filter funnel of each; a file without lines gets zeros."""
    counts = sifted.groupBy(F.col("file_path").alias("GZ_File")).agg(*_funnel())
    return files.join(counts, "GZ_File", "left").select(*files.columns, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in FUNNEL])


def kept_lines(lines: DataFrame) -> DataFrame:
    """Header lines and passing records, one per ``(file_path, line_no)``, CR dropped."""
    p = with_calls(parse_lines(lines))
    keep = (F.col("kind") == HEADER) | ((F.col("kind") == RECORD) & (F.col("stage") == STAGE_GQ))
    extra = [x for x in lines.columns if x not in ("file_path", "line_no", "line")]
    return rows_where(p, keep, ["file_path", "line_no", *extra, F.col("text").alias("line")]).distinct()


def filtered_lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Content of each filtered output for ``files`` (``Cohort, GZ_File``)."""
    named = settle(files.select(
        F.col("GZ_File").alias("file_path"), "Cohort",
        filtered_name(base_name(F.col("GZ_File"))).alias("Filtered_GZ_File"),
    ).distinct())
    kept = kept_lines(lines_of(lines, named)).join(named, "file_path")
    return kept.select("Cohort", "Filtered_GZ_File", F.col("file_path").alias("GZ_File"), "line_no", "line")


# Reference SQL (DuckDB): line classification, FORMAT lookup and filter stage.

def _format_value(key: str) -> str:
    return f"vals[n + 1 - list_position(list_reverse(keys[1:n]), '{key}')] AS {key}"


LINE_CTES = f"""
vlines AS (SELECT DISTINCT file_path, line_no, line FROM variant_lines),
vtexts AS (
  SELECT file_path, line_no, line,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM vlines
),
vsplit AS (SELECT *, string_split(text, chr(9)) AS f FROM vtexts),
vkinds AS (
  SELECT *, len(f) AS n_fields,
         CASE WHEN starts_with(text, '#') THEN 'header' WHEN len(f) < 10 THEN 'malformed' ELSE 'record' END AS kind
  FROM vsplit
),
vkeys AS (
  SELECT file_path, line_no, f, string_split(f[9], ':') AS keys, string_split(f[10], ':') AS vals
  FROM vkinds WHERE kind = 'record'
),
vcalls AS (
  SELECT file_path, line_no, f, {_format_value("GT")}, {_format_value("DP")}, {_format_value("GQ")}
  FROM (SELECT *, least(len(keys), len(vals)) AS n FROM vkeys)
),
vstages AS (
  SELECT *,
    (GT IS NULL OR GT IN ('.', './.', '.|.')) AS gt_missing,
    CASE WHEN NOT coalesce(GT IN ('0|1', '1|0'), false) THEN 0
         WHEN NOT coalesce(regexp_full_match(DP, '[0-9]+') AND TRY_CAST(DP AS DOUBLE) > 20, false) THEN 1
         WHEN NOT coalesce(regexp_full_match(GQ, '[0-9]+') AND TRY_CAST(GQ AS DOUBLE) >= 30, false) THEN 2
         ELSE 3 END AS stage
  FROM vcalls
),
vfunnel AS (
  SELECT k.file_path, count(*) AS n_lines,
         count(*) FILTER (WHERE kind = 'header') AS n_header,
         count(*) FILTER (WHERE kind = 'record') AS N_Records,
         count(*) FILTER (WHERE kind = 'malformed') AS n_malformed,
         count(*) FILTER (WHERE s.gt_missing) AS GT_Missing,
         count(*) FILTER (WHERE s.stage >= 1) AS After_GT_Het,
         count(*) FILTER (WHERE s.stage >= 2) AS After_DP,
         count(*) FILTER (WHERE s.stage >= 3) AS After_GQ
  FROM vkinds k LEFT JOIN vstages s ON s.file_path = k.file_path AND s.line_no = k.line_no
  GROUP BY k.file_path
)"""

_STAGE_NAMES = "['record', 'het', 'dp', 'gq'][stage + 1]"

RECORD_FILTER_STAGE_SQL = f"""WITH {LINE_CTES}
SELECT file_path, line_no, gt_missing, {_STAGE_NAMES} AS stage FROM vstages"""

GENOTYPE_CALLS_SQL = f"""WITH {LINE_CTES}
SELECT file_path, line_no, f[1] AS CHROM,
       CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS POS,
       f[4] AS REF, f[5] AS ALT, GT, DP, GQ,
       CASE WHEN regexp_full_match(DP, '[0-9]+') THEN TRY_CAST(DP AS BIGINT) END AS DP_value,
       CASE WHEN regexp_full_match(GQ, '[0-9]+') THEN TRY_CAST(GQ AS BIGINT) END AS GQ_value
FROM vstages"""

PARSED_VCF_RECORDS_SQL = f"""WITH {LINE_CTES}
SELECT file_path, line_no, kind, CAST(n_fields AS INTEGER) AS n_fields,
       {", ".join(f"CASE WHEN kind = 'record' THEN f[{i + 1}] END AS {n}" for i, n in enumerate(RECORD_FIELDS))}
FROM vkinds"""

LINE_ANOMALY_PROFILE_SQL = f"""WITH {LINE_CTES},
copies AS (SELECT file_path, count(*) - count(DISTINCT line_no) AS n_repeated_rows FROM variant_lines GROUP BY file_path)
SELECT k.file_path, count(*) AS n_lines,
       count(*) FILTER (WHERE kind = 'header') AS n_header,
       count(*) FILTER (WHERE kind = 'record') AS n_records,
       count(*) FILTER (WHERE kind = 'malformed') AS n_malformed,
       count(*) FILTER (WHERE text = '') AS n_blank,
       count(*) FILTER (WHERE ends_with(line, chr(13))) AS n_cr,
       count(*) FILTER (WHERE contains(line, chr(65533))) AS n_replacement,
       count(*) FILTER (WHERE kind = 'record' AND n_fields > 10) AS n_extra_columns,
       any_value(c.n_repeated_rows) AS n_repeated_rows
FROM vkinds k JOIN copies c ON c.file_path = k.file_path
GROUP BY k.file_path"""

GENOTYPE_CLASS_COUNTS_SQL = f"""WITH {LINE_CTES}
SELECT file_path, GT, count(*) AS n_records FROM vstages GROUP BY file_path, GT"""

FORMAT_KEY_PROFILE_SQL = f"""WITH {COHORT_CTES}, {LINE_CTES},
recs AS (
  SELECT f.Cohort, k.file_path, k.f[9] AS FORMAT FROM vkinds k JOIN files f ON f.GZ_File = k.file_path
  WHERE k.kind = 'record'
)
SELECT Cohort, FORMAT, count(*) AS n_records, count(DISTINCT file_path) AS n_files,
       list_contains(string_split(FORMAT, ':'), 'GT') AS has_gt,
       list_contains(string_split(FORMAT, ':'), 'DP') AS has_dp,
       list_contains(string_split(FORMAT, ':'), 'GQ') AS has_gq,
       len(list_distinct(string_split(FORMAT, ':'))) < len(string_split(FORMAT, ':')) AS has_repeat
FROM recs GROUP BY Cohort, FORMAT"""

DEPTH_QUALITY_HISTOGRAM_SQL = f"""WITH {COHORT_CTES}, {LINE_CTES},
vals AS (
  SELECT f.Cohort, 'DP' AS metric,
         CASE WHEN regexp_full_match(s.DP, '[0-9]+') THEN TRY_CAST(s.DP AS BIGINT) END AS v
  FROM vstages s JOIN files f ON f.GZ_File = s.file_path
  UNION ALL
  SELECT f.Cohort, 'GQ', CASE WHEN regexp_full_match(s.GQ, '[0-9]+') THEN TRY_CAST(s.GQ AS BIGINT) END
  FROM vstages s JOIN files f ON f.GZ_File = s.file_path
)
SELECT Cohort, metric, CASE WHEN v >= 100 THEN 100 ELSE CAST(floor(v / 10) * 10 AS BIGINT) END AS bin, count(*) AS n_records
FROM vals GROUP BY ALL"""
