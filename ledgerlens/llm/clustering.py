"""Clustering of integer vectors around centroids, with Ptolemaic pivots.

For any vector x, centroid c and pivots p, s, Ptolemy's inequality gives

    d(x, c) >= |d(x, p) d(c, s) - d(x, s) d(c, p)| / d(p, s).

The pivots stay the same in all rounds, so each vector's distances to them are computed
once and kept. In every round they rule out centroids that cannot be the nearest; only the
others are compared, in exact integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored
from ledgerlens.llm.vector_join import matrix

PIVOTS = 6
LARGEST = 1 << 26
STEP = 4096


def far_pivots(points: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` different rows of ``points``, each as far as possible from those before it."""
    chosen = [0]
    nearest = np.full(len(points), np.inf)
    while len(chosen) < PIVOTS:
        nearest = np.minimum(nearest, ((points - points[chosen[-1]]).astype(float) ** 2).sum(axis=1))
        if not nearest.max() > 0:
            break
        chosen.append(int(nearest.argmax()))
    return points[chosen]


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``left`` to every row of ``right``."""
    return np.sqrt(np.stack([((left - row).astype(float) ** 2).sum(axis=1) for row in right], axis=1))


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """A distance that each centroid is at least away from each vector, given the vectors' pivot distances.

    Rounded down by more than the error of double precision.
    """
    from_centroids, between = distances(centroids, pivots), distances(pivots, pivots)
    bounds = np.zeros((len(to_pivots), len(centroids)))
    for i, j in combinations(range(len(pivots)), 2):
        a, b = np.outer(to_pivots[:, i], from_centroids[:, j]), np.outer(to_pivots[:, j], from_centroids[:, i])
        np.maximum(bounds, (np.abs(a - b) - 1e-12 * (a + b)) / between[i, j], out=bounds)
    return bounds


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, ties to the smaller number, and its exact squared distance."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    every = np.arange(len(vectors))
    # The centroid with the smallest bound is a good first guess.
    guess = bounds.argmin(axis=1)
    best = ((vectors - centroids[guess]) ** 2).sum(axis=1)
    cluster = guess.copy()
    open_pairs = bounds <= (np.sqrt(best.astype(float)) * (1 + 1e-12))[:, None]
    open_pairs[every, guess] = False
    for c in range(len(centroids)):
        at = np.flatnonzero(open_pairs[:, c])
        square = ((vectors[at] - centroids[c]) ** 2).sum(axis=1)
        better = (square < best[at]) | ((square == best[at]) & (c < cluster[at]))
        best[at[better]], cluster[at[better]] = square[better], c
    return cluster, best


def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2
) -> DataFrame:
    """``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of every usable vector.

    Each component x becomes the integer floor(``scale`` * x). The first centroids are the
    ``clusters`` vectors whose ids have the smallest hashes. Every round gives each vector to its nearest
    centroid, then moves each centroid to the floored mean of its vectors; one without
    vectors stays. A last pass assigns the vectors to the final centroids.

    Vectors that are null, have another number of components than ``size``, or hold null or
    non-finite ones are left out, and so are integers beyond 2^26, whose squared distances
    would not fit. Rows that repeat an id count as vectors of their own. With fewer vectors
    than ``clusters``, each is a first centroid. No usable vectors give an empty result.
    """
    spark = vectors.sparkSession
    sound = f"size(v) = {size} AND forall(v, x -> x IS NOT NULL AND abs(double(x)) <= {LARGEST / scale})"
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where(f"CASE WHEN v IS NOT NULL THEN {sound} END")
    whole = rows.select("id", F.transform("v", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("v"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = whole.orderBy(digest.asc_nulls_last(), "v").limit(clusters).toArrow()
    kind = rows.schema["id"].dataType.simpleString()
    if not first.num_rows:
        return spark.createDataFrame([], f"`{id_col}` {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = matrix(first.column("v")).astype(np.int64)
    pivots = far_pivots(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = distances(matrix(batch.column("v")).astype(np.int64), pivots)
            offsets = np.arange(len(away) + 1, dtype=np.int32) * len(pivots)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("v"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(away.ravel()))], names=["id", "v", "to_pivots"]
            )

    measured = stored(whole.mapInArrow(measure, f"id {kind}, v array<int>, to_pivots array<double>"), "measured")

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                part = batch.slice(at, STEP)
                points = matrix(part.column("v")).astype(np.int64)
                yield part, points, *nearest_centroids(points, matrix(part.column("to_pivots")), centroids, pivots)

    def moved(centroids: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), size + 1), dtype=np.int64)
            for _, points, cluster, _ in assigned(batches, centroids):
                np.add.at(sums, cluster, np.column_stack([points, np.ones(len(points), np.int64)]))
            c, place = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(c), pa.array(place), pa.array(sums[c, place])], names=["cluster", "place", "total"])

        # One number per centroid and component, whatever the number of vectors.
        totals = measured.mapInArrow(add, "cluster long, place long, total long").groupBy("cluster", "place").agg(F.sum("total").alias("total")).toArrow()
        sums = np.zeros((len(centroids), size + 1), dtype=np.int64)
        sums[totals.column("cluster").to_numpy(), totals.column("place").to_numpy()] = totals.column("total").to_numpy()
        filled = sums[:, size] > 0
        new = centroids.copy()
        new[filled] = sums[filled, :size] // sums[filled, size:]
        return new

    for _ in range(rounds):
        centroids = moved(centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, square in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(cluster.astype(np.int32)), pa.array(square)], names=["id", "cluster", "distance"])

    placed = stored(measured.select("id", "v", "to_pivots").mapInArrow(place, f"id {kind}, cluster int, distance long"), "clusters")
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    summary = spark.createDataFrame(
        [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return placed.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
