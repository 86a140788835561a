"""Metadata cleaning and QC: missing tokens, numeric typing, quarantine, completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortqc.config import METADATA_COLUMNS
from cohortqc.functions.text import decimal_or_null, null_if_missing
from cohortqc.operators.cohorts import bound_metadata
from cohortqc.operators.matching import match_facts
from cohortqc.plans.dataset import STAGE_CTES, _decimal, _nullify
from cohortqc.sources.tables import InputTables


def normalized_metadata(t: InputTables) -> DataFrame:
    """Matched metadata rows with every missing-value token turned into null (after matching)."""
    m = match_facts(t)
    return m.select(
        "Cohort", "line_no", "Note", *[null_if_missing(F.col(c)).alias(c) for c in METADATA_COLUMNS]
    )


def typed_metadata(t: InputTables) -> DataFrame:
    """Normalized metadata with Age and IQ as doubles; the normalized text is kept beside them."""
    n = normalized_metadata(t)
    return n.select(
        "Cohort", "line_no", "SampleID",
        decimal_or_null(F.col("Age")).alias("Age"),
        decimal_or_null(F.col("IQ")).alias("IQ"),
        F.col("Age").alias("Age_raw"),
        F.col("IQ").alias("IQ_raw"),
        "Ancestry",
    )


def metadata_quarantine(t: InputTables) -> DataFrame:
    """Metadata rows that cannot identify a sample cleanly, with the first failing reason.

    Repeated IDs are found with a grouped count joined back, so a heavily
    repeated ID is pre-aggregated rather than held in one window partition.
    """
    rows = bound_metadata(t)
    has_id = F.col("SampleID").isNotNull() & (F.col("SampleID") != "")
    repeats = (
        rows.filter(has_id).groupBy("Cohort", "SampleID").agg(F.count("*").alias("n_same"))
        .filter(F.col("n_same") >= 2)
    )
    tagged = rows.join(repeats, ["Cohort", "SampleID"], "left")
    reason = (
        F.when(~has_id, F.lit("empty_id"))
        .when(F.col("n_fields") < F.col("n_header"), F.lit("short_row"))
        .when(F.col("n_same").isNotNull(), F.lit("repeated_id"))
    )
    return tagged.select("Cohort", "line_no", "SampleID", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def metadata_missingness(t: InputTables) -> DataFrame:
    """Per cohort and metadata column: rows, missing values and (Age, IQ) non-numeric values."""
    ty = typed_metadata(t)
    aggs = [F.count("*").alias("n_rows")]
    for c in METADATA_COLUMNS:
        raw = F.col(c + "_raw") if c in ("Age", "IQ") else F.col(c)
        aggs.append(F.count_if(raw.isNull()).alias(f"{c}_missing"))
        if c in ("Age", "IQ"):
            aggs.append(F.count_if(raw.isNotNull() & F.col(c).isNull()).alias(f"{c}_non_numeric"))
    per = ty.groupBy("Cohort").agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}_missing").alias("n_missing"),
            (F.col(f"{c}_non_numeric") if c in ("Age", "IQ") else F.lit(None).cast("bigint")).alias("n_non_numeric"),
        )
        for c in METADATA_COLUMNS
    ])
    return per.select("Cohort", "n_rows", F.explode(entries).alias("e")).select(
        "Cohort", "e.column", "n_rows", "e.n_missing", "e.n_non_numeric"
    )


def duplicate_sample_ids(t: InputTables) -> DataFrame:
    """Non-empty SampleIDs on two or more metadata rows, within or across cohorts."""
    rows = bound_metadata(t).filter(F.col("SampleID").isNotNull() & (F.col("SampleID") != ""))
    return (
        rows.groupBy("SampleID")
        .agg(F.count("*").alias("n_rows"),
             F.count_distinct("Cohort").alias("n_cohorts"),
             F.sort_array(F.collect_set("Cohort")).alias("cohorts"))
        .filter(F.col("n_rows") >= 2)
    )


# Reference SQL (DuckDB).

NORMALIZED_METADATA_SQL = f"""WITH {STAGE_CTES}
SELECT Cohort, line_no, Note, {_nullify("raw_id")} AS SampleID,
       {", ".join(f"{_nullify(c)} AS {c}" for c in ("Age", "Ancestry", "IQ"))}
FROM matches"""

TYPED_METADATA_SQL = f"""WITH {STAGE_CTES}
SELECT Cohort, line_no, {_nullify("raw_id")} AS SampleID, {_decimal(_nullify("Age"))} AS Age,
       {_decimal(_nullify("IQ"))} AS IQ, {_nullify("Age")} AS Age_raw, {_nullify("IQ")} AS IQ_raw,
       {_nullify("Ancestry")} AS Ancestry
FROM matches"""

DUPLICATE_SAMPLE_IDS_SQL = f"""WITH {STAGE_CTES}
SELECT SampleID, count(*) AS n_rows, count(DISTINCT Cohort) AS n_cohorts,
       list_sort(list_distinct(list(Cohort))) AS cohorts
FROM meta WHERE SampleID IS NOT NULL AND SampleID <> ''
GROUP BY SampleID HAVING count(*) >= 2"""

METADATA_QUARANTINE_SQL = f"""WITH {STAGE_CTES},
tagged AS (
  SELECT m.Cohort, m.line_no, m.SampleID,
         CASE WHEN m.SampleID IS NULL OR m.SampleID = '' THEN 'empty_id'
              WHEN m.n_fields < m.n_header THEN 'short_row'
              WHEN (SELECT count(*) FROM meta o WHERE o.Cohort = m.Cohort AND o.SampleID = m.SampleID) >= 2
                THEN 'repeated_id' END AS reason
  FROM meta m
)
SELECT * FROM tagged WHERE reason IS NOT NULL"""

METADATA_MISSINGNESS_SQL = f"""WITH {STAGE_CTES},
typed AS (
  SELECT Cohort, {_nullify("raw_id")} AS SampleID, {_nullify("Age")} AS Age_raw, {_nullify("IQ")} AS IQ_raw,
         {_nullify("Ancestry")} AS Ancestry, {_decimal(_nullify("Age"))} AS Age, {_decimal(_nullify("IQ"))} AS IQ
  FROM matches
)
SELECT Cohort, 'SampleID' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE SampleID IS NULL) AS n_missing,
       CAST(NULL AS BIGINT) AS n_non_numeric FROM typed GROUP BY Cohort
UNION ALL
SELECT Cohort, 'Age', count(*), count(*) FILTER (WHERE Age_raw IS NULL),
       count(*) FILTER (WHERE Age_raw IS NOT NULL AND Age IS NULL) FROM typed GROUP BY Cohort
UNION ALL
SELECT Cohort, 'Ancestry', count(*), count(*) FILTER (WHERE Ancestry IS NULL), NULL FROM typed GROUP BY Cohort
UNION ALL
SELECT Cohort, 'IQ', count(*), count(*) FILTER (WHERE IQ_raw IS NULL),
       count(*) FILTER (WHERE IQ_raw IS NOT NULL AND IQ IS NULL) FROM typed GROUP BY Cohort"""
