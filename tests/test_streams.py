"""A stream that stops and starts again keeps the same table as one batch job over all that arrived."""

import datetime as dt

import pytest

from cohortqc.operators.runlog import latest_log_per_file
from cohortqc.plans import dataset
from cohortqc.streaming import arrivals, runlog
from helpers import make_tables, record, rows

HET = record("GT:DP:GQ", "0|1:30:40")
# The n-th file of a folder arrives on day n, from 2026-01-05 on.
SPEC = {"Cohort_A": {"metadata": ["SampleID", "a1", "a2"],
                     "files": {"a1.gvcf.gz": ["##h", HET], "a2.gvcf.gz": ["##h", HET, HET], "a3.gvcf.gz": None}},
        "Cohort_B": {"metadata": ["SampleID", "b1"], "files": {"b1.gvcf.gz": [HET, HET, HET]}}}
LOG = ["[OK] in=a1.gvcf.gz out=a1.filtered.gvcf.gz N_Records=1 GT_Missing=0 After_GT_Het=1 After_DP=1 After_GQ=1 Het_Count=1",
       "[OK] in=a2.gvcf.gz out=a2.filtered.gvcf.gz N_Records=2 GT_Missing=0 After_GT_Het=2 After_DP=2 After_GQ=2 Het_Count=2",
       "[OK] in=a1.gvcf.gz out=a1.filtered.gvcf.gz N_Records=9 GT_Missing=0 After_GT_Het=9 After_DP=9 After_GQ=9 Het_Count=9"]


def _run_in_two_parts(spark, table, early, folder, start):
    """Let the early rows land, run the stream and stop it, then do the same with the others."""
    for name, part in (("first", table.where(early)), ("second", table.where(f"not ({early})"))):
        part.coalesce(1).write.parquet(f"{folder}/landing/{name}")
        query = start(arrivals.arrivals_stream(spark, f"{folder}/landing/*", table.schema))
        query.processAllAvailable()
        query.stop()


@pytest.fixture
def tables(spark):
    return make_tables(spark, SPEC, log=LOG)


def test_file_counts_after_restart(spark, out_dir, tables):
    _run_in_two_parts(spark, tables.variant_files, "arrived_at < timestamp'2026-01-06'", out_dir, lambda s: arrivals.start_file_counts(
        s, tables.variant_lines, tables.cohort_dirs, f"{out_dir}/table", f"{out_dir}/checkpoint"))
    batch = dataset.progressive_counts(tables)
    assert rows(arrivals.current_file_counts(spark, f"{out_dir}/table").select(batch.columns)) == rows(batch)


def test_daily_arrivals_after_restart(spark, out_dir, tables):
    _run_in_two_parts(spark, tables.variant_files, "arrived_at < timestamp'2026-01-06'", out_dir, lambda s: arrivals.start_daily_arrivals(
        s, tables.variant_lines, tables.cohort_dirs, f"{out_dir}/table", f"{out_dir}/checkpoint"))
    found = {tuple(r) for r in arrivals.current_daily_arrivals(spark, f"{out_dir}/table").collect()}
    day = [dt.date(2026, 1, 5 + i) for i in range(3)]
    assert found == {("Cohort_A", day[0], 1, 1, 1), ("Cohort_A", day[1], 1, 2, 2), ("Cohort_A", day[2], 1, 0, 0), ("Cohort_B", day[0], 1, 3, 3)}


def test_newest_log_lines_after_restart(spark, out_dir, tables):
    _run_in_two_parts(spark, tables.run_log, "line_no < 3", out_dir,
                      lambda s: runlog.start_latest_per_file(s, f"{out_dir}/table", f"{out_dir}/checkpoint"))
    batch = latest_log_per_file(tables.run_log).drop("line_no")
    assert rows(runlog.current_latest_per_file(spark, f"{out_dir}/table").select(batch.columns)) == rows(batch)


def test_log_state_has_no_more_parts_than_tasks_at_once(spark, tmp_path, tables):
    tables.run_log.coalesce(1).write.parquet(f"{tmp_path}/landing/first")
    slots, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", slots + 3)
    try:
        query = runlog.start_latest_per_file(
            arrivals.arrivals_stream(spark, f"{tmp_path}/landing/*", tables.run_log.schema), f"{tmp_path}/table", f"{tmp_path}/checkpoint")
        query.processAllAvailable()
        query.stop()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(slots + 3)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([p for p in (tmp_path / "checkpoint/state/0").iterdir() if p.name.isdigit()]) == slots
