"""The five input tables of a cohort run, read from a folder of Parquet tables.

* ``cohort_dirs``: folders under the input root (dir_name, dir_path, has_metadata, created_at)
* ``metadata_lines``: lines of every metadata.tsv (meta_path, line_no, line)
* ``variant_files``: listing of every file in the folders
  (file_id, file_path, cohort_dir, file_name, size_bytes, arrived_at)
* ``variant_lines``: lines of every variant file (file_path, line_no, line)
* ``run_log``: lines of the filter stage's log (line_no, line)

Rows of ``metadata_lines`` and ``variant_lines`` may be stored more than once;
copies agree on every column, so operators deduplicate on the key.
:mod:`cohortqc.sources.files` builds the same tables from a real input folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("cohort_dirs", "metadata_lines", "variant_files", "variant_lines", "run_log")


@dataclass(frozen=True)
class InputTables:
    cohort_dirs: DataFrame
    metadata_lines: DataFrame
    variant_files: DataFrame
    variant_lines: DataFrame
    run_log: DataFrame | None = None

    def replace(self, **changes) -> "InputTables":
        values = {name: getattr(self, name) for name in TABLE_NAMES}
        values.update(changes)
        return InputTables(**values)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table, stored as ``<root>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, root: str, with_log: bool = True) -> InputTables:
    """Lazily read the input tables under ``root``; nothing is scanned until an action."""
    return InputTables(
        cohort_dirs=read_table(spark, root, "cohort_dirs"),
        metadata_lines=read_table(spark, root, "metadata_lines"),
        variant_files=read_table(spark, root, "variant_files"),
        variant_lines=read_table(spark, root, "variant_lines"),
        run_log=read_table(spark, root, "run_log") if with_log else None,
    )
