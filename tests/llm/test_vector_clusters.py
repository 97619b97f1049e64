"""Clusters of vectors against plain integer k-means."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from keytally.llm.vector_clusters import cluster_vectors


def _plain(rows, dimensions, clusters, rounds):
    kept = [
        (i, [math.floor(256 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, group in groups.items():
            centroids[i] = [sum(x) // len(group) for x in zip(*group)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    sums = {}
    for _, cluster, distance in found:
        sums[cluster] = sums.get(cluster, 0) + distance
    return [(i, c, d, sums[c], sum(sums.values()), centroids[c]) for i, c, d in found]


@pytest.mark.parametrize("bits", [1, 6])
def test_clusters_equal_plain_means(spark, bits):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(i % 3, 0.4) for _ in range(4)]) for i in range(300)]
    rows += [(300, None), (301, []), (302, [1.0, None, 0.0, 0.0]), (303, [math.nan] * 4), (304, [math.inf, 0.0, 0.0, 0.0])]
    rows += [(5, rows[5][1]), (None, [0.5] * 4), (306, [0.5] * 4), (307, [40.0, -3.0, 0.0, 0.0]), *[(400 + i, [1.0] * 4) for i in range(50)]]
    table = spark.createDataFrame([(i, v, 0, 0) for i, v in rows], "vec_id long, embedding array<double>, cluster int, cells int")
    for clusters in (7, 1, 1000):
        found = cluster_vectors(table, dimensions=4, clusters=clusters, rounds=3, cell_bits=bits)
        assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, _plain(rows, 4, clusters, 3)))


def test_odd_tables_have_defined_results(spark):
    schema = "vec_id long, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([(1, [0.0] * 3), (2, None)], schema)).count() == 0
    assert cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    with pytest.raises(ValueError):
        cluster_vectors(spark.createDataFrame([(1, [1e20] * 2)], schema), dimensions=2)
