"""Plan shape of the heavy queries: built-in expressions only, no pair-producing joins, pruned scans."""

import contextlib
import io
import re

import pytest

from cohortqc import queries as q
from cohortqc.operators import variants


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_plan_has_no_python_and_no_pairs(spark, data_dir):
    plan = _plan(q.cohort_het_counts(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_line_count_scan_prunes_the_line_text(spark, data_dir):
    plan = _plan(q.file_line_counts(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<file_path:string,line_no:bigint>" in plan


def test_line_text_is_never_shuffled(spark, data_dir):
    for name in ("progressive_counts", "genotype_calls", "depth_quality_histogram", "genotype_class_counts"):
        plan = _plan(getattr(q, name)(spark, f"{data_dir}/sf0.001"))
        inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
        assert inputs and not any(re.search(r"\b(line|text|fields)#", i) for i in inputs), name


def test_matching_plans_no_nested_loop(spark, data_dir):
    for name in ("sample_file_matches", "orphan_variant_files", "prefix_capture_report"):
        plan = _plan(getattr(q, name)(spark, f"{data_dir}/sf0.001"))
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_unmatched_lines_are_dropped_before_parsing(spark, data_dir):
    """Below every parsing step stands the file filter, right above the scan of the lines."""
    for name in ("cohort_het_counts", "filter_variant_files", "filtered_variant_lines", "recurrent_het_sites", "depth_quality_histogram"):
        df = getattr(q, name)(spark, f"{data_dir}/sf0.001")
        tree = df._jdf.queryExecution().optimizedPlan().toString()
        upto_scan = tree[:re.search(r"Relation \[file_path#\d+,line_no#\d+L?(,line#\d+)?\] parquet", tree).start()].splitlines()
        above = [line for line in upto_scan if "split(" in line or "LeftSemi" in line]
        assert above and "LeftSemi" in above[-1], name


def test_only_listed_keys_pass_the_filter(spark):
    from cohortqc.functions.members import perhaps_listed
    rows = spark.createDataFrame([(f"file {i}", i) for i in range(2000)] + [(None, -1)], "path string, n int")
    listed = rows.where("n % 10 = 3").select("path")
    passed = {r.n for r in perhaps_listed(rows, "path", listed).collect()}
    assert passed >= set(range(3, 2000, 10)) and len(passed) < 210 and -1 not in passed
    assert perhaps_listed(rows, "path", listed.where("false")).count() == 0


@pytest.mark.parametrize("name", ["depth_quality_histogram", "genotype_calls", "genotype_class_counts", "record_filter_stage"])
def test_tasks_grow_with_the_lines(spark, data_dir, monkeypatch, name):
    """Rows are compared by tasks that hold a bounded number of lines, whatever the session's partitions."""
    n = spark.read.parquet(f"{data_dir}/sf0.001/variant_lines.parquet").count()
    monkeypatch.setattr(variants, "LINES_PER_TASK", n // 40)
    plan = _plan(getattr(q, name)(spark, f"{data_dir}/sf0.001"))
    dealt = re.findall(r"hashpartitioning\(file_path#\d+, line_no#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan)
    assert dealt and int(dealt[0]) >= 40
