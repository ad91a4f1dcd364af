import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from weathervane.llm.clusters import approach, clustered_vectors, reassigned, scanned

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_hand(rows, clusters, rounds, size):
    """Plain k-means in Python integers."""
    kept = [
        (i, [int(np.floor(1024 * float(np.float32(x)))) for x in v])
        for i, v in rows
        if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min(range(len(centroids)), key=lambda k: (gap(v, centroids[k]), k))
    for _ in range(rounds):
        own = [nearest(v) for _, v in kept]
        for k in range(len(centroids)):
            mine = [v for (_, v), o in zip(kept, own) if o == k]
            if mine:
                centroids[k] = [sum(c) // len(mine) for c in zip(*mine)]
    return sorted(((i, nearest(v), gap(v, centroids[nearest(v)])) for i, v in kept), key=repr), centroids


@pytest.mark.parametrize("seed", range(2))
def test_matches_plain_k_means(spark, seed):
    rng = random.Random(seed)
    spots = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(spots)]) for i in range(300)]
    rows += rows[:20] + [(900, None), (901, [0.1, None, 0.2, 0.3]), (902, [0.1]), (903, [float("nan")] * 4)]
    rows += [(904, [float("inf")] * 4), (None, [0.5, 0.5, 0.5, 0.5]), (905, [0.0] * 4), (906, [0.0] * 4)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).withColumn("cluster", F.lit("x")).repartition(5)
    got = clustered_vectors(table, clusters=6, rounds=5, components=4).collect()
    want, centroids = by_hand(rows, 6, 5, 4)
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in got), key=repr) == want
    for r in got:
        assert r.inertia == sum(w[2] for w in want)
        assert r.cluster_inertia == sum(w[2] for w in want if w[1] == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_empty_and_tiny_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert clustered_vectors(empty).count() == 0
    one = spark.createDataFrame([(5, [0.25, -0.1], 1)] * 2, SCHEMA)
    assert [(r.cluster, r.distance) for r in clustered_vectors(one, components=2).collect()] == [(0, 0)] * 2


def test_no_place_in_the_sphere_gains_more_than_the_bound():
    rng = np.random.default_rng(4)
    for _ in range(2000):
        centre, old = rng.normal(size=(2, 3)) * 3
        new, radius = old + rng.normal(size=3) * rng.uniform(0.01, 2), rng.uniform(0, 3)
        away = rng.normal(size=(50, 3))
        places = centre + away / np.linalg.norm(away, axis=1)[:, None] * radius * rng.uniform(0, 1, (50, 1))
        gains = np.linalg.norm(places - old, axis=1) - np.linalg.norm(places - new, axis=1)
        assert gains.max() <= approach(centre, radius, old, new) + 1e-9


def test_bounds_spare_most_vectors():
    rng = np.random.default_rng(5)
    spots = rng.integers(-900, 900, (4, 16))
    x = spots[rng.integers(0, 4, 4000)] + rng.integers(-90, 90, (4000, 16))
    moved = spots + rng.integers(-20, 20, spots.shape)
    cluster, upper, lower, measured = reassigned(x, *scanned(x, spots), spots, moved)
    assert (cluster == scanned(x, moved)[0]).all() and measured < 400
