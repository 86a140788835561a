"""Properties of the filter on generated gVCF records."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortqc.operators import variants
from cohortqc.plans import dataset
from helpers import make_tables, record

GT = st.sampled_from(["0|1", "1|0", "0/1", "1|1", "./.", ".", "", "1|2", "0|0"])
NUM = st.one_of(st.integers(0, 120).map(str), st.sampled_from([".", "", "+25", "25.0", "025", "-5", "7 "]))
KEYS = st.permutations(["GT", "DP", "GQ", "AD"])


@st.composite
def gvcf(draw):
    out = ["##fileformat=VCFv4.2"]
    for i in range(draw(st.integers(0, 25))):
        keys = draw(KEYS)
        vals = {"GT": draw(GT), "DP": draw(NUM), "GQ": draw(NUM), "AD": "3,4"}
        n = draw(st.integers(1, len(keys)))
        out.append(record(":".join(keys), ":".join(vals[k] for k in keys[:n]), pos=i + 1))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(gvcf())
def test_funnel_never_grows_and_filtering_is_idempotent(spark, lines):
    t = make_tables(spark, {"Cohort_A": {"metadata": ["SampleID", "S"], "files": {"S.gvcf.gz": lines}}})
    (c,) = dataset.progressive_counts(t).collect()
    assert c.N_Records >= c.After_GT_Het >= c.After_DP >= c.After_GQ == c.Het_Count >= 0
    kept = [r.line for r in variants.kept_lines(t.variant_lines).orderBy("line_no").collect()]
    again = make_tables(spark, {"Cohort_A": {"metadata": ["SampleID", "S"], "files": {"S.gvcf.gz": kept}}})
    kept2 = [r.line for r in variants.kept_lines(again.variant_lines).orderBy("line_no").collect()]
    assert kept2 == kept
    assert sum(1 for x in kept if not x.startswith("#")) == c.Het_Count
