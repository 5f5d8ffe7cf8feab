"""Clusters against a plain loop in Python integers, on made-up vectors."""

import hashlib
import math
import random

import numpy as np

from jobsift.llm import centroids


def plainly(rows, k, rounds, scale, seed):
    """Every vector's cluster and distance, one after the other."""
    points = [(i, [math.floor(x * scale) for x in v]) for i, v in rows]
    middle = [p for _, p in sorted(points, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), n) for n, c in enumerate(middle)) for _, p in points]

    for _ in range(rounds):
        near = assign()
        for n in range(len(middle)):
            own = [p for (_, p), (_, number) in zip(points, near, strict=True) if number == n]
            if own:
                middle[n] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return {(i, number, distance, tuple(middle[number])) for (i, _), (distance, number) in zip(points, assign(), strict=True)}


def test_clusters_equal_a_plain_loop(corpus_spark):
    rng = random.Random(8)
    rows = [(i, [rng.choice([-1.5, 0.0, 0.25, 3.0]) + rng.random() * (i % 3) for _ in range(6)]) for i in range(400)]
    rows += [(1000 + i, rows[5][1]) for i in range(60)]  # many equal vectors, hence ties
    odd = [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0] * 5 + [None]), (2004, [float("nan")] * 6), (2005, [float("inf")] * 6), (2006, [1e30] * 6)]
    table = corpus_spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").selectExpr("*", "7 AS cluster", "'x' AS point").repartition(5)
    found = centroids.cluster(table, 5, 3, 6, 64, 1, 2).collect()
    assert {(r.vec_id, r.cluster, r.distance, tuple(r.centroid)) for r in found} == plainly(rows, 5, 3, 64, 1)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    assert all(r.cluster_inertia == sum(x.distance for x in found if x.cluster == r.cluster) for r in found)


def test_no_centroid_is_ruled_out_wrongly():
    rng = np.random.default_rng(2)
    points, middle = rng.integers(-(2**26), 2**26, (500, 8)), rng.integers(-(2**26), 2**26, (40, 8))
    middle[7] = middle[3]
    rotation = centroids.Rotation(np.linalg.qr(rng.normal(size=(8, 8)))[0][:, :3])
    number, distance = centroids.nearest_centroid(points, *rotation.parts(points), middle, rotation)
    exact = ((points[:, None] - middle) ** 2).sum(axis=2)
    assert (number == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


def test_few_and_repeated_vectors(corpus_spark):
    table = corpus_spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.5])], "vec_id bigint, embedding array<double>")
    found = centroids.cluster(table, 16, 3, 2).collect()
    assert len(found) == 3 and len({(r.cluster, r.distance) for r in found if r.vec_id == 1}) == 1
    assert centroids.cluster(table.limit(0), 16, 3, 2).count() == centroids.cluster(table.filter("vec_id IS NULL"), 16, 3, 2).count() == 0
