"""The filter stage's run log as a table: success lines, errors, runs and reruns.

Success lines look like ``[OK] in=<file> out=<file> N_Records=n ...``. Keys and
values are every ``word=non-space`` match; a later repeat of a key wins; a line
cut off mid-way keeps the keys it still has. "Newest" always means the largest
``line_no``, and picking it is an aggregation (max of a struct keyed by line_no),
so a file logged many times never becomes one oversized window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortqc.config import FUNNEL_COUNTS, MERGE_FINISHED_PREFIX, RUN_START_LINE
from cohortqc.functions.text import integer_or_null, last_value_for_key

# key=value pairs of a log line; (?U) gives \w and \S their Unicode meaning.
_PAIR = r"(?U)(\w+)=(\S+)"

LOG_COLUMNS = ("line_no", "GZ_File", "Filtered_GZ_File", *FUNNEL_COUNTS)


def parsed_run_log(run_log: DataFrame) -> DataFrame:
    """One row per '[OK]' line with an 'in' key: file names and the five counts."""
    ok = run_log.filter(F.col("line").startswith("[OK]"))
    kv = ok.select(
        "line_no",
        F.regexp_extract_all("line", F.lit(_PAIR), 1).alias("keys"),
        F.regexp_extract_all("line", F.lit(_PAIR), 2).alias("values"),
    )
    def value(key: str):
        return last_value_for_key(F.col("keys"), F.col("values"), key)

    return kv.filter(F.array_contains("keys", "in")).select(
        "line_no",
        value("in").alias("GZ_File"),
        value("out").alias("Filtered_GZ_File"),
        *[integer_or_null(value(k)).alias(k) for k in FUNNEL_COUNTS],
    )


def latest_log_per_file(run_log: DataFrame) -> DataFrame:
    """The newest parsed success line of each file name, with all its columns."""
    parsed = parsed_run_log(run_log)
    rest = [c for c in LOG_COLUMNS if c not in ("line_no", "GZ_File")]
    newest = parsed.groupBy("GZ_File").agg(
        F.max(F.struct("line_no", *rest)).alias("r")
    )
    return newest.select(
        F.col("r.line_no").alias("line_no"), "GZ_File", *[F.col("r." + c).alias(c) for c in rest]
    )


def log_error_lines(run_log: DataFrame) -> DataFrame:
    """'[ERROR]' lines: the error kind, the path they name (if any) and the whole message."""
    err = run_log.filter(F.col("line").startswith("[ERROR]"))
    after = F.regexp_replace("line", r"^\[ERROR\] ?", "")
    kind = F.trim(F.substring_index(after, ":", 1))
    tail = F.regexp_extract("line", r"^.*: (.*)\z", 1)
    has_sep = F.col("line").contains(": ")
    unquoted = F.regexp_replace(tail, r"^'(.*)'\z", "$1")
    path = F.when(has_sep & unquoted.startswith("/"), unquoted)
    return err.select("line_no", kind.alias("error"), path.alias("path"), F.col("line").alias("message"))


def rerun_history(run_log: DataFrame) -> DataFrame:
    """Files logged more than once: how many times, first and last line, and whether counts changed."""
    p = parsed_run_log(run_log)
    counts = F.struct(*FUNNEL_COUNTS)
    # Structs compare field by field with nulls equal, so a changed count shows
    # as different distinct values; collecting them is bounded per file by its reruns.
    return (
        p.groupBy("GZ_File")
        .agg(
            F.count("*").alias("n_runs"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            (F.min(F.to_json(counts)) != F.max(F.to_json(counts))).alias("counts_changed"),
        )
        .filter(F.col("n_runs") >= 2)
    )


def running_count(df: DataFrame, order_col: str, flag: str, out: str,
                  bucket_width: int = 1 << 20) -> DataFrame:
    """Add ``out``: how many rows up to and including this one (by ``order_col``) have ``flag``.

    Distributed prefix count: rows are cut into buckets of ``bucket_width`` order
    values; a window inside each bucket counts locally (bounded partitions), and
    a cumulative sum over the per-bucket totals (one row per bucket) carries the
    count in from earlier buckets.
    """
    from pyspark.sql import Window

    b = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    inside = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_local", F.sum(F.col(flag).cast("bigint")).over(inside))
    totals = b.groupBy("_bucket").agg(F.sum(F.col(flag).cast("bigint")).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_prior", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        b.join(totals.select("_bucket", "_prior"), "_bucket")
        .withColumn(out, F.col("_prior") + F.col("_local"))
        .drop("_bucket", "_local", "_prior")
    )


def run_log_sessions(run_log: DataFrame) -> DataFrame:
    """Runs of the pipeline in the log: span, successes, incomplete lines, errors, finished or not.

    A run starts at each run-start line; a line's run number is the count of
    start lines at or before it (0 before the first start).
    """
    parsed = parsed_run_log(run_log).select("line_no", F.col("Het_Count").isNull().alias("incomplete"))
    lines = run_log.join(parsed, "line_no", "left").select(
        "line_no", "line",
        F.col("incomplete").isNotNull().alias("is_ok"),
        F.coalesce("incomplete", F.lit(False)).alias("incomplete"),
        (F.col("line") == RUN_START_LINE).alias("is_start"),
    )
    tagged = running_count(lines, "line_no", "is_start", "run")
    return tagged.groupBy("run").agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.count_if("is_ok").alias("n_ok"),
        F.count_if("incomplete").alias("n_incomplete"),
        F.count_if(F.col("line").startswith("[ERROR]")).alias("n_error"),
        F.max(F.col("line").startswith(MERGE_FINISHED_PREFIX)).alias("finished"),
    ).select(F.col("run").cast("int"), "first_line", "last_line", "n_ok", "n_incomplete", "n_error", "finished")


# Reference SQL (DuckDB) for the log queries.
_KV = r"(\w+)=(\S+)"
PARSED_LOG_CTES = f"""
ok AS (
  SELECT line_no, regexp_extract_all(line, '{_KV}', 1) AS keys, regexp_extract_all(line, '{_KV}', 2) AS vals
  FROM run_log WHERE starts_with(line, '[OK]')
),
kv AS (
  SELECT line_no, {", ".join(f"vals[len(keys) + 1 - list_position(list_reverse(keys), '{k}')] AS {k}_v" for k in ("in", "out") + FUNNEL_COUNTS)}
  FROM ok WHERE list_contains(keys, 'in')
),
parsed AS (
  SELECT line_no, in_v AS GZ_File, out_v AS Filtered_GZ_File,
         {", ".join(f"CASE WHEN regexp_full_match({k}_v, '[+-]?[0-9]+') THEN TRY_CAST({k}_v AS BIGINT) END AS {k}" for k in FUNNEL_COUNTS)}
  FROM kv
)"""

PARSED_RUN_LOG_SQL = f"WITH {PARSED_LOG_CTES} SELECT * FROM parsed"

LATEST_LOG_PER_FILE_SQL = f"""WITH {PARSED_LOG_CTES}
SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY GZ_File ORDER BY line_no DESC) = 1"""

LOG_ERROR_LINES_SQL = r"""
SELECT line_no,
       trim(split_part(regexp_replace(line, '^\[ERROR\] ?', ''), ':', 1)) AS error,
       CASE WHEN contains(line, ': ')
             AND starts_with(regexp_replace(regexp_extract(line, '^.*: (.*)$', 1), '^''(.*)''$', '\1'), '/')
            THEN regexp_replace(regexp_extract(line, '^.*: (.*)$', 1), '^''(.*)''$', '\1') END AS path,
       line AS message
FROM run_log WHERE starts_with(line, '[ERROR]')"""

RERUN_HISTORY_SQL = f"""WITH {PARSED_LOG_CTES}
SELECT GZ_File, count(*) AS n_runs, min(line_no) AS first_line, max(line_no) AS last_line,
       count(DISTINCT ({", ".join(FUNNEL_COUNTS)})) > 1 AS counts_changed
FROM parsed GROUP BY GZ_File HAVING count(*) >= 2"""

RUN_LOG_SESSIONS_SQL = f"""WITH {PARSED_LOG_CTES},
tagged AS (
  SELECT r.line_no, r.line, p.line_no IS NOT NULL AS is_ok, p.line_no IS NOT NULL AND p.Het_Count IS NULL AS incomplete,
         sum(CASE WHEN r.line = '[INFO] Running check_inputs' THEN 1 ELSE 0 END)
           OVER (ORDER BY r.line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM run_log r LEFT JOIN parsed p ON p.line_no = r.line_no
)
SELECT CAST(run AS INTEGER) AS run, min(line_no) AS first_line, max(line_no) AS last_line,
       count(*) FILTER (WHERE is_ok) AS n_ok, count(*) FILTER (WHERE incomplete) AS n_incomplete,
       count(*) FILTER (WHERE starts_with(line, '[ERROR]')) AS n_error,
       bool_or(starts_with(line, '[OK] Merge finished')) AS finished
FROM tagged GROUP BY run"""
