"""Run log parsing on made-up log lines (invented for the test), including cut-off lines."""

from cohortqc.operators import runlog
from helpers import make_tables, rows

LOG = [
    "[INFO] Running check_inputs",
    "[OK] in=a.gvcf.gz out=a.gvcf.het_dp20_gq30.gz N_Records=10 After_GT_Het=5 After_DP=3 After_GQ=2 Het_Count=2",
    "[OK] in=my file.gvcf.gz out=x N_Records=1",
    "[ERROR] I/O failure: [Errno 5] Input/output error: '/in/Cohort_A/a.gvcf.gz'",
    "[OK] in=a.gvcf.gz out=a.gvcf.het_dp20_gq30.gz N_Records=12 After_GT_Het=",
    "[OK] Finished check_inputs",
    "[ERROR] Input not found: /in/Cohort_B/b.gvcf.gz",
    "[INFO] Running check_inputs",
    "[OK] in=b.gvcf.gz N_Records=+7 N_Records=8 Het_Count=99999999999999999999",
    "[OK] Merge finished: ../output",
]


def test_parse_and_latest(spark):
    t = make_tables(spark, {}, log=LOG)
    parsed = rows(runlog.parsed_run_log(t.run_log))
    assert parsed == [
        (2, "a.gvcf.gz", "a.gvcf.het_dp20_gq30.gz", 10, 5, 3, 2, 2),
        (3, "my", "x", 1, None, None, None, None),
        (5, "a.gvcf.gz", "a.gvcf.het_dp20_gq30.gz", 12, None, None, None, None),
        (9, "b.gvcf.gz", None, 8, None, None, None, None),
    ]
    latest = {r.GZ_File: r.line_no for r in runlog.latest_log_per_file(t.run_log).collect()}
    assert latest == {"a.gvcf.gz": 5, "my": 3, "b.gvcf.gz": 9}


def test_errors_sessions_reruns(spark):
    t = make_tables(spark, {}, log=LOG)
    errs = rows(runlog.log_error_lines(t.run_log).select("line_no", "error", "path"))
    assert errs == [(4, "I/O failure", "/in/Cohort_A/a.gvcf.gz"), (7, "Input not found", "/in/Cohort_B/b.gvcf.gz")]
    sessions = rows(runlog.run_log_sessions(t.run_log))
    assert sessions == [(1, 1, 7, 3, 2, 2, False), (2, 8, 10, 1, 1, 0, True)]
    reruns = rows(runlog.rerun_history(t.run_log))
    assert reruns == [("a.gvcf.gz", 2, 2, 5, True)]


def test_running_count_across_buckets(spark):
    df = spark.createDataFrame([(i, i % 3 == 0) for i in range(1, 40)], "line_no long, flag boolean")
    got = {r.line_no: r.n for r in runlog.running_count(df, "line_no", "flag", "n", bucket_width=4).collect()}
    assert got == {i: i // 3 for i in range(1, 40)}
