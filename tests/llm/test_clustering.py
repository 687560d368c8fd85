"""Centroid clustering against a plain k-means over Python integers."""

import math
import random
from hashlib import sha256

from tessera.llm.clustering import cluster_vectors
from tessera.llm.jobs import vector_clusters

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def plain_kmeans(vectors, k, rounds, dims):
    """The same rule, one vector at a time: {id: (cluster, distance)} and the centroids."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: sha256(f"3:{r[0]}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return {i: nearest(v)[::-1] for i, v in kept}, centroids


def test_against_plain_kmeans(spark):
    rng = random.Random(7)
    for dims, k, rounds in ((10, 4, 3), (3, 8, 10), (64, 8, 10)):
        rows = [(i, [rng.randint(-900, 900) / 512 + i % 3 for _ in range(dims)]) for i in range(300)]
        rows += [(1000 + i, rows[0][1]) for i in range(200)]  # one vector again and again
        odd = [(2000, None), (2001, []), (2002, [1.0] * (dims + 1)), (2003, [None] + [1.0] * (dims - 1)),
               (2004, [float("nan")] + [1.0] * (dims - 1)), (2005, [float("-inf")] + [1.0] * (dims - 1))]
        table = spark.createDataFrame([(*row, "extra") for row in rows + odd], SCHEMA).repartition(6)
        found = cluster_vectors(table, k, rounds, dims)
        expected, centroids = plain_kmeans(rows + odd, k, rounds, dims)
        assert {r.vec_id: (r.cluster, r.distance) for r in found.assigned.collect()} == expected
        assert found.centroids == centroids
        assert found.inertia == [sum(d for c, d in expected.values() if c == n) for n in range(k)]


def test_few_and_repeated_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0], ""), (1, [0.5, 1.0], ""), (None, [2.0, 2.0], ""), (3, [1e30, 0.0], "")], SCHEMA)
    found = cluster_vectors(table, dims=2)
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found.assigned.collect()) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    nothing = cluster_vectors(table.where("false"))
    assert nothing.assigned.count() == 0 and nothing.centroids == [] == nothing.inertia


def test_job_sums(spark, data_root):
    rows = vector_clusters(spark, f"{data_root}/sf0.01").collect()
    assert len({r.vec_id for r in rows}) == len(rows) == 500
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    for cluster in range(8):
        assert {r.cluster_inertia for r in rows if r.cluster == cluster} <= {sum(r.distance for r in rows if r.cluster == cluster)}
