"""Small input tables built inside tests, and row comparison helpers."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import types as T

from cohortqc.sources.tables import InputTables

ROOT = "/in"
_T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)

COHORT_DIRS = T.StructType([
    T.StructField("dir_name", T.StringType()), T.StructField("dir_path", T.StringType()),
    T.StructField("has_metadata", T.BooleanType()), T.StructField("created_at", T.TimestampType()),
])
METADATA_LINES = T.StructType([
    T.StructField("meta_path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
VARIANT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("file_path", T.StringType()),
    T.StructField("cohort_dir", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()), T.StructField("arrived_at", T.TimestampType()),
])
VARIANT_LINES = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
RUN_LOG = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])


def make_tables(spark, spec: dict, log: list[str] | None = None, repeat_lines: bool = False) -> InputTables:
    """Input tables from ``{folder: {"metadata": [lines] | None, "files": {name: [lines] | None}}}``.

    A file given as None has zero bytes and no lines. With ``repeat_lines`` every
    line is stored twice, as the tables allow.
    """
    dirs, meta, files, lines = [], [], [], []
    fid = 1 << 33
    for i, (name, folder) in enumerate(spec.items()):
        path = f"{ROOT}/{name}"
        has_meta = folder.get("metadata") is not None
        dirs.append((name, path, has_meta, _T0 + dt.timedelta(days=i)))
        for n, line in enumerate(folder.get("metadata") or []):
            meta.append((f"{path}/metadata.tsv", n, line))
        for j, (fname, content) in enumerate(folder.get("files", {}).items()):
            fid += 1
            fpath = f"{path}/{fname}"
            size = 0 if content is None else 100 + sum(len(x) for x in content)
            files.append((fid, fpath, name, fname, size, _T0 + dt.timedelta(days=j, hours=i)))
            for n, line in enumerate(content or [], start=1):
                lines.append((fpath, n, line))
                if repeat_lines:
                    lines.append((fpath, n, line))
    logs = [(i + 1, line) for i, line in enumerate(log or [])]
    return InputTables(
        cohort_dirs=spark.createDataFrame(dirs, COHORT_DIRS),
        metadata_lines=spark.createDataFrame(meta, METADATA_LINES),
        variant_files=spark.createDataFrame(files, VARIANT_FILES),
        variant_lines=spark.createDataFrame(lines, VARIANT_LINES),
        run_log=spark.createDataFrame(logs, RUN_LOG),
    )


def record(fmt: str, sample: str, chrom: str = "chr1", pos: int = 100) -> str:
    return "\t".join([chrom, str(pos), ".", "G", "A", "50", "PASS", ".", fmt, sample])


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(df, cols=None) -> list[tuple]:
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, cols: list[str]) -> list[tuple]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in cols]
    return sorted((tuple(norm(r[i]) for i in idx) for r in cur.fetchall()), key=repr)


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("cohort_dirs", "metadata_lines", "variant_files", "variant_lines", "run_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con
