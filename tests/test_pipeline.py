"""The five-stage job and its written outputs, read back."""

import glob
import gzip
import os

import pytest
from cohortqc.plans import dataset, quarantine
from helpers import make_tables, record, rows

HET = record("GT:DP:GQ", "0|1:30:40")


def _gz_lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with gzip.open(part, "rt", encoding="utf-8") as fh:
            out += fh.read().splitlines()
    return out


def test_quarantined_rows_stand_beside_the_dataset(spark, out_dir):
    spec = {"Cohort_A": {"metadata": ["SampleID\tAge", "a\t40", "twice\t1", "twice\t2", "\t5", "short"],
                         "files": {"a.gvcf.gz": [HET], "twice.gvcf.gz": [HET], "short.gvcf.gz": [HET]}}}
    quarantine.write_quarantine_run(make_tables(spark, spec), out_dir)
    passing = spark.read.parquet(f"{out_dir}/passing")
    assert rows(passing, ["line_no", "SampleID", "Age", "Het_Count", "reason"]) == [(1, "a", 40.0, 1, None)]
    aside = rows(spark.read.parquet(f"{out_dir}/quarantined"), ["line_no", "SampleID", "Het_Count", "reason"])
    assert aside == [(2, "twice", None, "repeated_id"), (3, "twice", None, "repeated_id"), (4, None, None, "empty_id"), (5, "short", None, "short_row")]


def test_stage_input_of_another_schema(spark):
    df = spark.createDataFrame([("a", 1)], "SampleID string, Age int")
    with pytest.raises(dataset.SchemaMismatch, match="Age is int, not string; Ancestry is absent"):
        dataset.export_dataset(df)
