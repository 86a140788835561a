"""Merging late files into a cohort dataset touches only changed samples and equals a rebuild."""

from cohortqc.plans import dataset, upsert
from helpers import make_tables, record, rows

HET = record("GT:DP:GQ", "0|1:30:40")


def test_merge_equals_rebuild(spark, out_dir):
    spec = {"Cohort_A": {"metadata": ["SampleID\tAge", "a1\t1", "a2\t2", "a2\t3", "a3\t4"],
                         "files": {"a1.gvcf.gz": ["##h", HET], "a2.gvcf.gz": ["##h", HET, HET],
                                   "a3.gvcf.gz": ["##h"], "a3.rerun.gvcf.gz": ["##h", HET]}}}
    t = make_tables(spark, spec)
    # In make_tables the n-th file of a folder arrives on day n (2026-01-05 + n days).
    cutoff = "2026-01-06T00:00:00Z"
    before = t.replace(variant_files=t.variant_files.filter(f"arrived_at < timestamp'{cutoff}'"))
    upsert.write_base(upsert.keyed_dataset(before), out_dir)
    changes = rows(dataset.upsert_changes(t, cutoff))
    assert changes == [("Cohort_A", "a2", "MISSING", "NORMAL", None, 2),
                       ("Cohort_A", "a3", "MISSING", "MULTIPLE_MATCH", None, None)]
    assert upsert.merge_changes(t, cutoff, out_dir, version=1) == 2
    assert rows(upsert.read_current(spark, out_dir)) == rows(dataset.cohort_het_counts(t))
    written = spark.read.parquet(f"{out_dir}/updates/version=1")
    assert sorted(r.sample_key for r in written.collect()) == ["a2", "a2", "a3"]
