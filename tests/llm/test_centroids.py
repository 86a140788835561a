import hashlib
import math

import numpy as np
import pytest

from cohortqc.llm.centroids import cluster_vectors


def brute_force(rows, k, rounds, length):
    """Plain k-means in Python's own whole numbers, every distance from scratch."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in order[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        near = assign()
        for c in range(len(centroids)):
            own = [v for (_, v), (_, home) in zip(kept, near) if home == c]
            if own:
                centroids[c] = [sum(parts) // len(own) for parts in zip(*own)]
    near = assign()
    inertia = [sum(d for d, home in near if home == c) for c in range(len(centroids))]
    said = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, c, d, inertia[c], sum(inertia), said[c]) for (i, _), (d, c) in zip(kept, near)), key=repr)


@pytest.mark.parametrize("k, rounds", [(8, 10), (3, 1), (2, 0), (400, 2)])
def test_equals_brute_force(spark, k, rounds):
    r = np.random.default_rng(5)
    rows = [(i, (r.normal(size=6) * (1 + i % 3)).astype("float32").tolist()) for i in range(150)]
    rows += [(i, rows[7][1]) for i in range(150, 200)] + [(7, rows[7][1]), (None, rows[9][1])]  # copies, a repeated row, no id
    rows += [(300, None), (301, []), (302, [1.0] * 5), (303, [float("nan")] * 6), (304, [1.0, None] * 3), (305, [float("-inf")] * 6), (306, [0.0] * 6)]
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<float>, x string, cluster int").repartition(5)
    got = cluster_vectors(df, k=k, rounds=rounds, length=6)
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(rows, k, rounds, 6)


def test_nothing_to_place(spark):
    df = spark.createDataFrame([(1, None), (2, [1.0]), (3, [1e30] * 64)], "vec_id long, embedding array<double>")
    assert cluster_vectors(df).collect() == []
