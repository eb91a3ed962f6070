"""Clusters against plain k-means on Python's integers."""

import hashlib
import math

import numpy as np
import pytest

from roadlens.llm import centroid_clustering as cc


def plain_clusters(rows, clusters, rounds, dimensions, scale):
    """Id, cluster, distance and centroid of every row, comparing every pair."""
    kept = [(i, [math.floor(scale * x) if abs(x) < 2**53 else scale * int(x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = lambda row: (row[0] is None, hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1])
    centres = [v for _, v in sorted(kept, key=order)[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        own = [[] for _ in centres]
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        centres = [[sum(column) // len(vs) for column in zip(*vs)] if vs else c for vs, c in zip(own, centres)]
    return [(i, nearest(v)[1], nearest(v)[0], ",".join(map(str, centres[nearest(v)[1]]))) for i, v in kept]


def found(spark, rows, **options):
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "vec_id long, embedding array<double>, cluster string, distance int")
    return cc.cluster_vectors(table, **options).collect()


@pytest.mark.parametrize("size", [1.0, 1e9, 1e300])
def test_clusters_equal_plain_ones(spark, size):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(5, 4))
    table = centres[draw.integers(0, 5, 300)] + 0.4 * draw.normal(size=(300, 4))
    rows = list(enumerate(table.tolist()))
    rows += [(i, v) for i, v in enumerate(table[:20].tolist(), 100)]  # repeated ids
    rows += [(None, [0.5] * 4), (1000, None), (1001, []), (1002, [1.0] * 3), (1003, [1.0, None, 0.0, 0.0]), (1004, [math.nan] * 4), (1005, [math.inf] * 4)]
    rows += [(2000 + i, [size * (i % 3), 0.0, -size, 1.0]) for i in range(9)]
    want = plain_clusters(rows, 7, 3, 4, 64)
    got = found(spark, rows, clusters=7, dimensions=4)
    key = lambda row: tuple(map(str, row))
    assert sorted(((r.vec_id, r.cluster, r.distance, r.centroid) for r in got), key=key) == sorted(
        ((i, n, min(d, cc.MOST), c) for i, n, d, c in want), key=key)
    for r in got:
        assert r.cluster_inertia == min(cc.MOST, sum(min(d, cc.MOST) for _, n, d, _ in want if n == r.cluster))
        assert r.inertia == min(cc.MOST, sum(min(d, cc.MOST) for _, _, d, _ in want))


def test_ties_and_small_tables(spark):
    # Vectors halfway between centroids, equal centroids, and fewer rows than clusters.
    rows = [(i, [float(i % 5), float(i % 2)]) for i in range(60)]
    for options in ({"clusters": 9, "rounds": 0}, {"clusters": 60, "rounds": 2}, {"clusters": 100, "rounds": 1}):
        got = found(spark, rows, dimensions=2, scale=1, **options)
        want = plain_clusters(rows, options["clusters"], options["rounds"], 2, 1)
        assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in got) == sorted(want)
    assert found(spark, [], dimensions=2) == []
    assert found(spark, [(1, [1.0])], dimensions=2) == []


def test_search_ends_early():
    draw = np.random.default_rng(3)
    centres = (1000 * draw.normal(size=(200, 2))).astype(int)
    search = cc.Centroids(centres.tolist())
    vectors = centres[draw.integers(0, 200, 500)] + draw.integers(-5, 6, (500, 2))
    best, distance = search.nearest(vectors)
    every = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (best == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_query(spark, data_root):
    import duckdb

    folder = f"{data_root}/sf0.001"
    rows = duckdb.sql(f"SELECT vec_id, embedding FROM read_parquet('{folder}/embeddings.parquet')").fetchall()
    want = [(i, n, d, hashlib.sha256(c.encode()).hexdigest()) for i, n, d, c in plain_clusters(rows, 16, 3, 64, 64)]
    got = cc.clustering_query(spark, folder).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in got) == sorted(want)
