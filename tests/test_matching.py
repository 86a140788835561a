"""File-level matching, manifest and dataset semantics on hand-made cohorts."""

import pytest

from cohortqc.operators import cohorts, matching, metadata
from cohortqc.plans import dataset
from helpers import make_tables, record, rows

HET = record("GT:DP:GQ", "0|1:30:40")
HOM = record("GT:DP:GQ", "1|1:30:40")
HEADER = "##fileformat=VCFv4.2"


def _spec():
    return {
        "Cohort_A": {
            "metadata": ["SampleID\tAge\tAncestry\tIQ", "007\t30\tEUR\t100", "id2\tunknown\tNA\t90",
                         "id1\t40\tAFR\t", "id10\t41\tAFR\t101", "id3\t 52\tEAS\t1e2", "id30\t53\tEAS\tNaN",
                         "007\t31\tEUR\t99", "", "short"],
            "files": {
                "007.gvcf.gz": [HEADER, HET, HET, HOM],
                "id1.gvcf.gz": [HEADER, HET],
                "id10.gvcf.gz": [HEADER, HOM],
                "id30.gvcf.gz": [HEADER, HET, HET, HET],
                "orphan.gvcf.gz": [HEADER, HET],
                "007.gvcf.gz.tbi": None,
            },
        },
        # Columns in another order, no IQ column; a header-only and a zero-byte file.
        "Cohort_B": {
            "metadata": ["Ancestry\tSampleID\tAge", "SAS\tB1\t20", "SAS\tB2\t21", "SAS\tshared\t22"],
            "files": {"B1.vcf.gz": [HEADER], "B2.vcf.gz": None, "shared.gvcf.gz": [HEADER, HET]},
        },
        "Cohort_C": {
            "metadata": ["SampleID", "shared"],
            "files": {"shared.gvcf.gz": [HEADER, HET, HET]},
        },
        # No metadata: skipped; not a cohort name: skipped.
        "Cohort_NoMeta": {"metadata": None, "files": {"N1.gvcf.gz": [HEADER, HET]}},
        "misc": {"metadata": ["SampleID", "M1"], "files": {"M1.gvcf.gz": [HEADER, HET]}},
    }


@pytest.fixture(scope="module")
def t(spark):
    return make_tables(spark, _spec(), repeat_lines=True)


def test_status_per_row(t):
    got = rows(matching.sample_file_matches(t).select("Cohort", "SampleID", "Note", "n_hits"))
    assert got == sorted([
        ("Cohort_A", "007", "NORMAL", 1), ("Cohort_A", "007", "NORMAL", 1), ("Cohort_A", "id2", "MISSING", 0),
        ("Cohort_A", "id1", "MULTIPLE_MATCH", 2), ("Cohort_A", "id10", "NORMAL", 1),
        ("Cohort_A", "id3", "NORMAL", 1), ("Cohort_A", "id30", "NORMAL", 1),
        ("Cohort_A", "short", "MISSING", 0),
        ("Cohort_B", "B1", "NORMAL", 1), ("Cohort_B", "B2", "NORMAL", 1), ("Cohort_B", "shared", "NORMAL", 1),
        ("Cohort_C", "shared", "NORMAL", 1),
    ], key=repr)


def test_flagship_dataset(t):
    got = rows(dataset.cohort_het_counts(t))
    assert got == sorted([
        ("007", 30.0, "EUR", 100.0, "Cohort_A", 2), ("007", 31.0, "EUR", 99.0, "Cohort_A", 2),
        ("id2", None, None, 90.0, "Cohort_A", None),
        ("id1", 40.0, "AFR", None, "Cohort_A", None), ("id10", 41.0, "AFR", 101.0, "Cohort_A", 0),
        ("id3", 52.0, "EAS", 100.0, "Cohort_A", 3), ("id30", 53.0, "EAS", None, "Cohort_A", 3),
        ("short", None, None, None, "Cohort_A", None),
        ("B1", 20.0, "SAS", None, "Cohort_B", 0), ("B2", 21.0, "SAS", None, "Cohort_B", 0),
        ("shared", 22.0, "SAS", None, "Cohort_B", 1), ("shared", None, None, None, "Cohort_C", 2),
    ], key=repr)


def test_manifest_line_counts_and_text(t):
    got = {(r.Cohort, r.SampleID): (r.Age, r.IQ, r.GZ_File.split("/")[-1], r.Line_Count, r.Note)
           for r in dataset.verify_inputs(t).collect()}
    assert got[("Cohort_B", "B2")] == ("21", "", "B2.vcf.gz", 0, "NORMAL")
    assert got[("Cohort_B", "B1")] == ("20", "", "B1.vcf.gz", 1, "NORMAL")
    assert got[("Cohort_A", "id2")] == ("unknown", "90", "", None, "MISSING")
    assert got[("Cohort_A", "short")] == ("", "", "", None, "MISSING")


def test_merge_by_base_name_shares_counts_across_cohorts(spark):
    log = ["[INFO] Running check_inputs",
           "[OK] in=shared.gvcf.gz out=shared.gvcf.het_dp20_gq30.gz N_Records=1 After_GT_Het=1 After_DP=1 After_GQ=1 Het_Count=1",
           "[OK] in=shared.gvcf.gz out=shared.gvcf.het_dp20_gq30.gz N_Records=2 After_GT_Het=2 After_DP=2 After_GQ=2 Het_Count=2"]
    t = make_tables(spark, _spec(), log=log)
    got = {(r.Cohort, r.SampleID): r.Het_Count for r in dataset.merge_progressive_counts(t).collect()}
    assert got[("Cohort_B", "shared")] == 2 and got[("Cohort_C", "shared")] == 2
    assert got[("Cohort_A", "007")] is None


def test_orphans_ambiguity_and_prefix_capture(t):
    assert [r.file_name for r in matching.orphan_variant_files(t).collect()] == ["orphan.gvcf.gz"]
    amb = rows(matching.ambiguous_match_candidates(t).select("SampleID", "GZ_File", "exact_name"))
    assert amb == [("id1", "/in/Cohort_A/id1.gvcf.gz", True), ("id1", "/in/Cohort_A/id10.gvcf.gz", False)]
    cap = rows(matching.prefix_capture_report(t))
    assert cap == [("Cohort_A", "id3", "/in/Cohort_A/id30.gvcf.gz", "id30")]


def test_empty_id_matches_every_file_and_case_mismatch(spark):
    spec = {"Cohort_A": {"metadata": ["SampleID\tAge", "\t1", "ab\t2", "Zz\t3"],
                         "files": {"AB.gvcf.gz": [HEADER], "zz.g.vcf.gz": [HEADER]}}}
    t = make_tables(spark, spec)
    notes = {r.SampleID: (r.Note, r.n_hits) for r in matching.sample_file_matches(t).collect()}
    assert notes == {"": ("MULTIPLE_MATCH", 2), "ab": ("MISSING", 0), "Zz": ("MISSING", 0)}
    got = rows(matching.case_mismatch_candidates(t).select("SampleID", "GZ_File"))
    assert got == [("Zz", "/in/Cohort_A/zz.g.vcf.gz"), ("ab", "/in/Cohort_A/AB.gvcf.gz")]


def test_header_without_sample_id_fails(spark):
    t = make_tables(spark, {"Cohort_A": {"metadata": ["Sample\tAge", "x\t1"], "files": {}},
                            "Cohort_B": {"metadata": ["SampleID", "y"], "files": {}}})
    with pytest.raises(Exception, match="lacks SampleID in: Cohort_A"):
        cohorts.scan_metadata(t).collect()


def test_quarantine_and_duplicates(t):
    q = rows(metadata.metadata_quarantine(t).select("SampleID", "reason"))
    assert q == [("007", "repeated_id"), ("007", "repeated_id"), ("short", "short_row")]
    d = rows(metadata.duplicate_sample_ids(t))
    assert d == [("007", 2, 1, ("Cohort_A",)), ("shared", 2, 2, ("Cohort_B", "Cohort_C"))]


def test_header_profile(t):
    got = {r.Cohort: r for r in cohorts.metadata_header_profile(t).collect()}
    b = got["Cohort_B"]
    assert b.columns == ["Ancestry", "SampleID", "Age"] and b.missing_optional == ["IQ"] and b.extra == []
    a = got["Cohort_A"]
    assert (a.n_rows, a.n_blank, a.n_short, a.n_long) == (8, 1, 1, 0)
