"""Queries without an exact SQL statement, checked against brute force on small inputs."""

from pyspark.sql import functions as F

from cohortqc.operators import graph, matching, sites
from cohortqc.sources.tables import load_tables
from helpers import make_tables, rows

H = "##h"


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def test_match_clusters_equal_union_find(spark):
    spec = {"Cohort_E": {"metadata": ["SampleID", "B001-1", "B001-17", "B001-2", "B001-1", "", "C9"],
                         "files": {"B001-1.g.vcf.gz": [H], "B001-17.gvcf.gz": [H], "B001-2.gvcf.gz": [H],
                                   "B001-1.rerun.gvcf.gz": [H], "C9.gvcf.gz": [H], "C99.gvcf.gz": [H],
                                   "C999.gvcf.gz": [H]}},
            "Cohort_F": {"metadata": ["SampleID", "C9", "C99"], "files": {"C99.gvcf.gz": [H]}}}
    t = make_tables(spark, spec)
    ids = t.metadata_lines.filter("line_no > 0 and line <> ''").select("meta_path", "line").distinct().collect()
    files = t.variant_files.collect()
    edges = []
    for r in ids:
        cohort = r.meta_path.split("/")[-2]
        for f in files:
            if f.cohort_dir == cohort and f.file_name.startswith(r.line) and len(f.file_name) >= len(r.line) + 3:
                edges.append((("S", cohort, r.line), ("F", cohort, f.file_path)))
    find = _union_find(edges)
    comps = {}
    for s, f in edges:
        comps.setdefault(find(s), (set(), set()))
        comps[find(s)][0].add(s)
        comps[find(s)][1].add(f)
    expected = []
    for samples, fs in comps.values():
        if len(samples) >= 2:
            group = min(x[2] for x in samples)
            expected += [(x[1], x[2], group, len(samples), len(fs)) for x in samples]
    got = rows(graph.match_ambiguity_groups(t))
    assert got == sorted(expected, key=repr)
    assert ("Cohort_E", "B001-17", "B001-1", 2, 3) in got


def test_approx_distinct_sites_within_five_percent(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    calls = sites.passing_calls(t.variant_lines, matching.normal_files(matching.settled_matches(t)))
    approx = {r.Cohort: (r.n_sites, r.n_files) for r in sites.approx_distinct_het_sites(calls).collect()}
    exact = {r.Cohort: (r.n, r.f) for r in calls.groupBy("Cohort").agg(
        F.count_distinct("CHROM", "POS_text", "REF", "ALT").alias("n"),
        F.count_distinct("file_path").alias("f")).collect()}
    assert approx.keys() == exact.keys()
    for c, (n, f) in exact.items():
        assert abs(approx[c][0] - n) <= 0.05 * n and approx[c][1] == f
