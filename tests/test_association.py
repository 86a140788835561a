"""Site scan, regression and file concordance against direct computations on made-up samples."""

import random
import statistics

import numpy as np
import pytest

from cohortqc.operators import association, concordance
from helpers import make_tables, rows


def test_site_scan_against_every_sample(spark):
    rng = random.Random(4)
    # Invented values: a large offset, a cohort of equal values, and two files shared by several rows.
    samples = [("A", f"f{rng.randint(0, 14)}", 1e6 + rng.choice([0.1, 0.2, 0.3])) for _ in range(30)]
    samples += [("B", f"g{i}", 0.1) for i in range(6)] + [("C", f"h{i}", 100.0 + (i > 2)) for i in range(6)]
    carried = {(c, "1", str(p), "A", "G", f) for c, f, _ in samples for p in range(12) if rng.random() < p / 12}
    carried |= {("C", "1", "99", "A", "G", f"h{i}") for i in range(3)}
    got = {tuple(r)[:5]: tuple(r)[5:] for r in association.site_association(
        spark.createDataFrame(sorted(carried), "Cohort string, CHROM string, POS string, REF string, ALT string, file_path string"),
        spark.createDataFrame(samples, "Cohort string, file_path string, value double")).collect()}
    expected = {}
    for site in {c[:5] for c in carried}:
        on = [v for c, f, v in samples if c == site[0] and (*site, f) in carried]
        off = [v for c, f, v in samples if c == site[0] and (*site, f) not in carried]
        if len(on) >= 2 and len(off) >= 2:
            a, b = (statistics.variance(g) if len(set(g)) > 1 else 0 for g in (on, off))
            t = (statistics.mean(on) - statistics.mean(off)) / (a / len(on) + b / len(off)) ** 0.5 if a or b else None
            expected[site] = (len(on), len(off), statistics.mean(on), statistics.mean(off), t)
    assert got.keys() == expected.keys() and any(site[0] == "B" for site in got)
    assert got["C", "1", "99", "A", "G"] == (3, 3, 100.0, 101.0, None)
    for site, values in expected.items():
        assert got[site][:2] == values[:2] and got[site][2:4] == pytest.approx(values[2:4])
        assert (got[site][4] is None) == (values[4] is None) and (values[4] is None or got[site][4] == pytest.approx(values[4], rel=1e-4, abs=1e-6))


def _fit(spark, data):
    frame = spark.createDataFrame(data, "Cohort string, IQ double, Het_Count bigint, Age double")
    return {r.term: tuple(r)[1:] for r in association.within_cohort_regression(frame, "IQ", ("Het_Count", "Age")).collect()}


def test_regression_against_dense_solution(spark):
    rng = random.Random(5)
    data = [(c, 100 + 0.3 * h - 0.2 * a + rng.gauss(0, 3), h, a) for c in "ABC" for h, a in [(rng.randint(0, 50), float(rng.randint(20, 70))) for _ in range(15)]]
    x = np.array([[h, a, *(float(c == k) for k in "ABC")] for c, _, h, a in data])
    y = np.array([row[1] for row in data])
    beta, rest, *_ = np.linalg.lstsq(x, y, rcond=None)
    error = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rest[0] / (len(y) - 5))
    found = _fit(spark, data + [("A", None, 3, 1.0), ("D", 100.0, None, 1.0)])
    for i, term in enumerate(("Het_Count", "Age")):
        assert found[term] == pytest.approx((45, beta[i], error[i]))
    moved = _fit(spark, [(c, iq + 1e5 * (c == "B"), h, a) for c, iq, h, a in data])
    assert moved["Age"] == pytest.approx(found["Age"])


def test_regression_without_a_unique_solution(spark):
    none = {"Het_Count": (4, None, None), "Age": (4, None, None)}
    assert _fit(spark, [("A", 1.0, 1, 0.1), ("A", 2.0, 2, 0.1), ("B", 1.0, 4, 0.7), ("B", 5.0, 5, 0.7)]) == none  # no age differs in a cohort
    assert _fit(spark, [("A", 1.0, i, 2.0 * i) for i in range(4)]) == none
    assert _fit(spark, []) == {"Het_Count": (0, None, None), "Age": (0, None, None)}
    exact = _fit(spark, [("A", 1.0, 0, 0.0), ("A", 2.0, 1, 0.0), ("A", 4.0, 0, 1.0)])
    assert exact["Age"][1] == pytest.approx(3) and exact["Age"][2] is None  # no degrees of freedom left


def _call(pos, ref, alt, sample):
    return "\t".join(["1", pos, ".", ref, alt, "50", "PASS", ".", "GT:DP:GQ", sample])


def test_concordance_of_reruns(spark):
    # Calls made up for the test: a repeated site, swapped alleles, a weak call, a reference block.
    a = [_call("5", "A", "G", "0|1:40:50"), _call("5", "A", "G", "1|1:40:50"), _call("6", "A", "G", "0/1:40:50"), _call("7", "A", "G", "0|1:5:50"), _call("x", "A", "G", "0|1:40:50")]
    b = [_call("5", "A", "G", "0|1:40:50"), _call("6", "A", "G", "1|0:40:50"), _call("7", "A", "G", "0|1:40:50"), _call("8", "A", "<NON_REF>", "0/0:40:50"), _call("x", "A", "G", "1/0:40:50")]
    t = make_tables(spark, {"Cohort_A": {"metadata": ["SampleID", "s", "s"], "files": {"s.gz": a, "s.rerun.gz": b, "s.x.gz": None, "s2.gz": a}}}, repeat_lines=True)
    from cohortqc.operators.matching import ambiguous_match_candidates
    found = concordance.file_concordance(t.variant_lines, concordance.file_pairs(ambiguous_match_candidates(t)))
    at = "/in/Cohort_A/s"
    assert rows(found) == [
        ("Cohort_A", "s", f"{at}.gz", f"{at}.rerun.gz", 3, 2, 0.666667), ("Cohort_A", "s", f"{at}.gz", f"{at}.x.gz", 0, 0, None),
        ("Cohort_A", "s", f"{at}.rerun.gz", f"{at}.x.gz", 0, 0, None)]
