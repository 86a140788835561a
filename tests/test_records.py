"""Record- and line-level filter semantics on hand-made gVCF lines."""

from pyspark.sql import functions as F

from cohortqc.operators import variants
from cohortqc.plans import dataset
from helpers import make_tables, record, rows

# (FORMAT, sample column, GT missing, last stage reached)
CASES = [
    ("GT:AD:DP:GQ", "1|0:20,9:29:61", False, "gq"),
    ("GT:AD:DP:GQ", "0|1:8,4:12:44", False, "het"),
    ("GT:AD:DP:GQ", "1|1:1,32:33:70", False, "record"),
    ("GT:DP:GQ", "0|1:20:99", False, "het"),
    ("GT:DP:GQ", "0|1:21:30", False, "gq"),
    ("GT:DP:GQ", "0|1:21:29", False, "dp"),
    ("GT:DP:GQ", "0/1:50:99", False, "record"),
    ("GT:DP:GQ", "1|2:50:99", False, "record"),
    ("GT:DP:GQ", "./.:50:99", True, "record"),
    ("GT:DP:GQ", ".|.:50:99", True, "record"),
    ("GT", ".", True, "record"),
    ("DP:GQ", "50:99", True, "record"),
    ("GT:DP:GQ", "./1:50:99", False, "record"),
    ("GT:DP:GQ", ":50:99", False, "record"),
    ("GT:DP:GQ", "0|1:.:99", False, "het"),
    ("GT:DP:GQ", "0|1:+25:99", False, "het"),
    ("GT:DP:GQ", "0|1:25:99.0", False, "dp"),
    ("GT:DP:GQ", "0|1:025:030", False, "gq"),
    ("GT:GQ:DP", "0|1:30:21", False, "gq"),
    ("GT:DP:GQ", "0|1:25", False, "dp"),
    ("GT:DP:GQ", "0|1:25:40:7", False, "gq"),
    ("GT:DP:DP:GQ", "0|1:5:25:40", False, "gq"),
    ("GT:GQ:DP:DP", "0|1:40:25", False, "gq"),
    ("GT:DP:GQ", "0|1:99999999999999999999999:40", False, "gq"),
]


def _lines():
    return ["##fileformat=VCFv4.2", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1"] + [
        record(fmt, sample, pos=100 + i) for i, (fmt, sample, _, _) in enumerate(CASES)
    ]


def test_each_record_reaches_its_stage(spark):
    t = make_tables(spark, {"Cohort_A": {"metadata": ["SampleID", "S1"], "files": {"S1.gvcf.gz": _lines()}}})
    got = {r["line_no"]: (r["gt_missing"], r["stage"]) for r in variants.record_filter_stage(t.variant_lines).collect()}
    expected = {i + 3: (m, s) for i, (_, _, m, s) in enumerate(CASES)}
    assert got == expected


def test_funnel_of_the_case_file(spark):
    t = make_tables(spark, {"Cohort_A": {"metadata": ["SampleID", "S1"], "files": {"S1.gvcf.gz": _lines()}}},
                    repeat_lines=True)
    (r,) = dataset.progressive_counts(t).collect()
    assert (r.N_Records, r.GT_Missing, r.After_GT_Het, r.After_DP, r.After_GQ, r.Het_Count) == (24, 4, 15, 11, 8, 8)


def test_line_kinds_and_line_endings(spark):
    rec = record("GT:DP:GQ", "0|1:30:40")
    lines = [
        "##meta",
        rec,
        "## a stray header line between records",
        "",
        "\t".join(["chr1"] * 9),
        rec + "\tEXTRA",
        rec.replace("PASS", "LowQual"),
        rec + "\r",
        "chr1\t5\t.\tG\tA\t50\tPASS\t.\tGT:DP:GQ\t0|1:30:40�",
    ]
    t = make_tables(spark, {"Cohort_A": {"metadata": ["SampleID", "S1"], "files": {"S1.gvcf.gz": lines}}})
    kinds = {r["line_no"]: r["kind"] for r in variants.parsed_vcf_records(t.variant_lines).collect()}
    assert kinds == {1: "header", 2: "record", 3: "header", 4: "malformed", 5: "malformed",
                     6: "record", 7: "record", 8: "record", 9: "record"}
    (p,) = variants.line_anomaly_profile(t.variant_lines).collect()
    assert (p.n_lines, p.n_header, p.n_records, p.n_malformed, p.n_blank, p.n_cr, p.n_replacement,
            p.n_extra_columns, p.n_repeated_rows) == (9, 2, 5, 2, 1, 1, 1, 1, 0)
    (c,) = dataset.progressive_counts(t).collect()
    # The CRLF record counts like the LF one; the U+FFFD one fails GQ parsing.
    assert (c.N_Records, c.After_GT_Het, c.After_DP, c.After_GQ) == (5, 5, 5, 4)


def test_kept_lines_keep_headers_in_place_and_drop_the_cr(spark):
    good = record("GT:DP:GQ", "1|0:30:40")
    lines = ["##a", record("GT:DP:GQ", "0/1:30:40"), "##b", good + "\r", "", good]
    t = make_tables(spark, {"Cohort_A": {"metadata": ["SampleID", "S1"], "files": {"S1.gvcf.gz": lines}}},
                    repeat_lines=True)
    got = rows(variants.kept_lines(t.variant_lines).select("line_no", "line"))
    assert got == [(1, "##a"), (3, "##b"), (4, good), (6, good)]


def test_genotype_calls_types(spark):
    lines = [
        record("GT:DP:GQ", "0|1:025:99999999999999999999999", pos=7),
        "chr2\t+5\t.\tA\tC\t.\t.\t.\tGT\t0|1",
    ]
    t = make_tables(spark, {"Cohort_A": {"metadata": ["SampleID", "S1"], "files": {"S1.gvcf.gz": lines}}})
    got = rows(variants.genotype_calls(t.variant_lines).select("POS", "DP", "DP_value", "GQ_value", "GT"))
    assert got == sorted([(7, "025", 25, None, "0|1"), (None, None, None, None, "0|1")], key=repr)


def test_stage_counts_do_not_depend_on_partitioning(spark):
    t = make_tables(spark, {"Cohort_A": {"metadata": ["SampleID", "S1"], "files": {"S1.gvcf.gz": _lines()}}})
    one = rows(dataset.progressive_counts(t.replace(variant_lines=t.variant_lines.coalesce(1))))
    many = rows(dataset.progressive_counts(t.replace(variant_lines=t.variant_lines.repartition(7, F.rand(3)))))
    assert one == many


def test_histogram_bins(spark):
    """Values at the edges, one wider than 64 bits, and records without a whole number."""
    depths = ["0", "9", "10", "99", "100", "250", "9" * 30, ".", "25.0", ""]
    lines = [record("GT:DP", f"0|1:{d}") for d in depths] + [record("GT", "0|1")]
    t = make_tables(spark, {"Cohort_A": {"metadata": ["SampleID"], "files": {"a.gvcf.gz": lines}}}, repeat_lines=True)
    files = t.variant_files.select(F.col("cohort_dir").alias("Cohort"), "file_path")
    got = {(r.metric, r.bin): r.n_records for r in variants.depth_quality_histogram(t.variant_lines, files).collect()}
    assert got == {("DP", 0): 2, ("DP", 10): 1, ("DP", 90): 1, ("DP", 100): 2, ("DP", None): 5, ("GQ", None): 11}
