"""Clustering and nearest neighbours against brute-force versions, on small rows made up here."""

import hashlib

import numpy as np
import pytest

from ledgerlens.llm.clustering import cluster_vectors, distances, far_pivots, lower_bounds
from ledgerlens.llm.nearest_vectors import distance_bounds, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id int, v string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, 2, "x") for i, v in rows], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    """Groups, exact copies, and rows that no vector operator can use; some ids repeat."""
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.standard_normal((150, 64)), rng.standard_normal((5, 64)).repeat(30, axis=0) + 0.1 * rng.standard_normal((150, 64))])
    points[200:230] = points[200]
    rows = [(i, [float(x) for x in np.float32(p / 4)]) for i, p in enumerate(points)]
    odd = [None, [], [None] * 64, [1.0, None] * 32, [float("nan")] + [1.0] * 63, [float("-inf")] + [1.0] * 63, [3.0, 4.0]]
    return rows + [(1000 + 100 * i, v) for i, v in enumerate(odd)] + [(5000, [0.0] * 64), (None, rows[7][1]), rows[3], rows[3]]


def finite(v, size=None):
    return v and None not in v and np.isfinite(v).all() and (size is None or len(v) == size)


@pytest.mark.parametrize("clusters", [12, 1000])
def test_clusters_match_plain_rounds(spark, vectors, clusters):
    kept = [(i, np.floor(np.float64(np.float32(v)) * 256).astype(int)) for i, v in vectors if finite(v, 64)]
    points = np.stack([p for _, p in kept])
    digest = lambda i: "~" if i is None else hashlib.sha256(f"2:{i}".encode()).hexdigest()
    first = sorted(range(len(kept)), key=lambda n: (digest(kept[n][0]), kept[n][1].tolist()))[:clusters]
    centroids = points[first]
    for step in range(6):
        square = ((points[:, None] - centroids) ** 2).sum(axis=2)
        cluster = square.argmin(axis=1)
        if step < 5:
            for c in set(cluster.tolist()):
                centroids[c] = points[cluster == c].sum(axis=0) // (cluster == c).sum()
    best = square.min(axis=1)
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    expected = [(i, int(c), int(d), int(best[cluster == c].sum()), int(best.sum()), sha[c]) for (i, _), c, d in zip(kept, cluster, best, strict=True)]
    found = cluster_vectors(table(spark, vectors).repartition(3), clusters=clusters)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_no_vectors_no_clusters(spark):
    assert cluster_vectors(table(spark, [])).collect() == []
    assert cluster_vectors(table(spark, [(1, None), (2, [1.0])])).collect() == []


def test_lower_bounds_never_exceed_the_distance():
    rng = np.random.default_rng(1)
    points, centroids = rng.integers(-300, 300, (500, 16)), rng.integers(-300, 300, (20, 16))
    points[:20] = centroids
    pivots = far_pivots(centroids)
    bounds = lower_bounds(distances(points, pivots), centroids, pivots)
    assert (bounds <= distances(points, centroids)).all()
    assert bounds.max() > 0.5 * distances(points, centroids).max()  # they do rule something out


def test_neighbours_match_a_full_scan(spark, vectors):
    rows = {i: np.float64(np.float32(v)) for i, v in vectors if i is not None and finite(v) and any(v)}
    near = table(spark, vectors).repartition(3)
    found = {}
    for r in nearest_vectors(near, near.where("vec_id % 10 = 0"), k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    expected = {}
    for q in rows:
        if q % 10 == 0:
            order = sorted((np.sqrt(((rows[q] - v) ** 2).sum()), i) for i, v in rows.items() if i != q and len(v) == len(rows[q]))
            if order:
                expected[q] = [(n + 1, i, d) for n, (d, i) in enumerate(order[:7])]
    assert {q: [(n, i) for n, i, _ in near] for q, near in found.items()} == {q: [(n, i) for n, i, _ in near] for q, near in expected.items()}
    assert all(abs(a[2] - b[2]) < 1e-12 for q in found for a, b in zip(found[q], expected[q], strict=True))


def test_neighbours_of_few_or_no_vectors(spark):
    few = table(spark, [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0, 0.0])])
    assert [(r.query_id, r["rank"], r.vec_id) for r in nearest_vectors(few, few).orderBy("query_id").collect()] == [(0, 1, 1), (1, 1, 0)]
    assert nearest_vectors(few, few.where("false")).collect() == []
    assert nearest_vectors(few.where("false"), few).collect() == []


def test_distance_bounds_hold_at_all_scales():
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((300, 32)) * 10.0 ** rng.integers(-6, 6, (300, 1))
    vectors[10] = vectors[11]
    for at, away, error in distance_bounds(vectors, vectors):
        exact = np.sqrt(((vectors[at : at + len(away), None] - vectors) ** 2).sum(axis=2))
        assert (np.abs(exact - away) <= error).all()
