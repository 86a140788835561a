import numpy as np
import pytest

from cohortqc.llm import vectors


def brute_force(rows, least=0.98):
    fit = {}
    for i, v, label in rows:
        if v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v):
            x = np.array(v, dtype=np.float64)
            fit[i] = (x / np.linalg.norm(x), label)
    part = {i: i for i, _, _ in rows}
    links = dict.fromkeys(part, 0)
    for i in fit:
        for j in fit:
            if i != j and fit[i][1] == fit[j][1] and len(fit[i][0]) == len(fit[j][0]) and fit[i][0] @ fit[j][0] >= least:
                links[i] += 1
                low, high = sorted((part[i], part[j]))
                part = {k: low if p == high else p for k, p in part.items()}
    return sorted((i, links[i], part[i], i == part[i]) for i in part)


@pytest.mark.parametrize("cell, block", [(2_000, 1_024), (20, 16)])
def test_equals_brute_force(spark, monkeypatch, cell, block):
    monkeypatch.setattr(vectors, "CELL", cell)
    monkeypatch.setattr(vectors, "BLOCK", block)
    r = np.random.default_rng(3)
    rows = [(i, r.normal(size=8).astype("float32").tolist(), i % 3) for i in range(300)]
    for i in range(300, 420):  # a chain of near copies, and exact ones
        base = np.array(rows[i % 7 if i % 2 else i - 1][1], dtype="float32")
        rows.append((i, (base + r.normal(size=8).astype("float32") * 0.08 * (i % 4 > 0)).tolist(), rows[i % 7][2]))
    rows += [(500, None, 1), (501, [], 1), (502, [0.0] * 8, 1), (503, [float("nan")] * 8, 1), (504, [1.0, None] * 4, 1),
             (505, rows[0][1], None), (506, [float("inf")] + [1.0] * 7, 1), (507, [1.0, 2.0], 1), (508, [2.0, 4.0], 1), (509, [1e-30] * 8, 2), (510, [3e30] * 8, 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    rounded = [(x.vec_id, x.embedding, x.label) for x in df.collect()]
    assert sorted(map(tuple, vectors.near_duplicate_vectors(df).collect())) == brute_force(rounded)
    assert vectors.near_duplicate_vectors(df.where("false")).collect() == []
