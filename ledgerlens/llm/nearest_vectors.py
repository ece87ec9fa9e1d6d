"""Nearest neighbours by a block matrix join.

Queries and vectors are dealt into blocks of bounded size, and every pair of blocks is one
tile. A tile multiplies 8-bit versions of its vectors. The product gives each distance up to
a known error: the two rounding errors, which are measured. Pairs that may be among a query's
nearest are computed again from the original vectors. Every tile returns a short sorted list
per query, and a heap merges the lists.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored
from ledgerlens.llm.vector_join import matrix

# Components in a block: 4,096 vectors or 2,048 queries of 64 components.
VECTOR_BLOCK = 1 << 18
QUERY_BLOCK = 1 << 17
STEP = 128
PAIRS = 1 << 15


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit versions of the rows, their scales, and how far each scaled version is from its row."""
    scale = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    return small, scale, np.sqrt(((vectors - small * scale[:, None]) ** 2).sum(axis=1))


def distance_bounds(queries: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For ``STEP`` queries at a time: the first one's position, their distances to all vectors, and how wrong those may be."""
    (a, a_scale, a_error), (b, b_scale, b_error) = quantise(queries), quantise(vectors)
    # Sums of products stay whole numbers: up to 1,040 components in single precision.
    exact = np.float32 if a.shape[1] <= 1040 else np.float64
    a, b = a.astype(exact), b.astype(exact)
    a_norm, b_norm = (np.sqrt((x.astype(float) ** 2).sum(axis=1)) * s for x, s in ((a, a_scale), (b, b_scale)))
    for at in range(0, len(a), STEP):
        to = at + STEP
        inner = (a[at:to] @ b.T) * a_scale[at:to, None] * b_scale
        square = a_norm[at:to, None] ** 2 + b_norm**2 - 2 * inner
        # The last term covers what double precision loses in small differences of large squares.
        error = a_error[at:to, None] + b_error + 1e-7 * (a_norm[at:to, None] + b_norm)
        yield at, np.sqrt(np.maximum(square, 0)), error


def exact_distances(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The Euclidean distance of ``left[a]`` and ``right[b]`` for every pair, in double precision."""
    out = np.empty(len(a))
    for at in range(0, len(a), PAIRS):
        gap = left[a[at : at + PAIRS]] - right[b[at : at + PAIRS]]
        out[at : at + PAIRS] = np.sqrt((gap * gap).sum(axis=1))
    return out


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` (named as ``id_col``) and ``score`` of the ``k`` nearest vectors of every query.

    ``score`` is the Euclidean distance. Nothing is missed: the tiles rule out only pairs that
    their error bounds exclude. Ties go to the smaller id, and a query's own id is left out.
    Fewer than ``k`` candidates give fewer rows.

    Vectors that are null, empty or zero, or hold null or non-finite components, and rows
    with a null id take no part. Only vectors with as many components as the query are
    candidates. Of rows that repeat an id, the one with the smallest vector counts. Empty
    tables give an empty result.
    """
    sound = "id IS NOT NULL AND CASE WHEN v IS NOT NULL THEN forall(v, x -> x IS NOT NULL AND abs(x) < double('Infinity')) AND exists(v, x -> x <> 0) END"

    def usable(df: DataFrame, name: str) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")).where(sound).groupBy("id").agg(F.min("v").alias("v"))
        return stored(rows.withColumn("size", F.size("v")), name)

    rows, asked = usable(vectors, "vectors"), usable(queries, "queries")

    def blocks(df: DataFrame, most: int, name: str) -> DataFrame:
        """How many blocks the vectors of each size need."""
        return df.groupBy("size").agg(F.ceil(F.count("*") * F.col("size") / most).cast("int").alias(name))

    tiles = blocks(rows, VECTOR_BLOCK, "n_i").join(blocks(asked, QUERY_BLOCK, "n_j"), "size")

    def dealt(df: DataFrame, own: str, other: str, is_query: bool) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.col(f"n_{own}")).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(f"n_{other}") - 1)).alias(other)
        return df.join(tiles, "size").select("size", "id", "v", F.lit(is_query).alias("asks"), place, every)

    def search(tile: pa.Table) -> pa.Table:
        asks = tile.column("asks").to_numpy()
        ids = tile.column("id").to_numpy()
        points = matrix(tile.column("v")).astype(np.float64)
        points, query_points = points[~asks], points[asks]
        ids, query_ids = ids[~asks], ids[asks]
        out = []
        if len(ids) and len(query_ids):
            for at, away, error in distance_bounds(query_points, points):
                mine = query_ids[at : at + STEP]
                surest = np.where(np.isfinite(away + error), away + error, np.inf)
                surest[ids == mine[:, None]] = np.inf
                limit = np.partition(surest, k - 1, axis=1)[:, k - 1] if k < len(ids) else np.full(len(mine), np.inf)
                q, v = np.nonzero(~(away - error > limit[:, None]) & (ids != mine[:, None]))
                score = exact_distances(query_points[at : at + STEP], points, q, v)
                order = np.lexsort((ids[v], score, q))
                q, v, score = q[order], v[order], score[order]
                first = np.searchsorted(q, np.arange(len(mine)))
                best = np.arange(len(q)) - first[q] < k
                q, v, score = q[best], v[best], score[best]
                offsets = pa.array(np.searchsorted(q, np.arange(len(mine) + 1)).astype(np.int32))
                out.append(pa.table({
                    "query_id": mine, "scores": pa.ListArray.from_arrays(offsets, pa.array(score)), "ids": pa.ListArray.from_arrays(offsets, pa.array(ids[v])),
                }))
        return pa.concat_tables(out) if out else schema.empty_table()

    schema = pa.schema([("query_id", pa.int64()), ("scores", pa.list_(pa.float64())), ("ids", pa.list_(pa.int64()))])
    both = dealt(rows, "i", "j", False).unionByName(dealt(asked, "j", "i", True))
    found = both.groupBy("size", "i", "j").applyInArrow(search, "query_id long, scores array<double>, ids array<long>")

    @F.pandas_udf("array<struct<score: double, id: long>>")
    def merged(lists: pd.Series) -> pd.Series:
        def merge(tiles: list[dict]) -> list[tuple]:
            ordered = heapq.merge(*(zip(tile["scores"].tolist(), tile["ids"].tolist(), strict=True) for tile in tiles))
            return [{"score": score, "id": vec_id} for score, vec_id in islice(ordered, k)]

        return lists.map(merge)

    nearest = found.groupBy("query_id").agg(F.collect_list(F.struct("scores", "ids")).alias("lists"))
    return nearest.select("query_id", F.posexplode(merged("lists")).alias("rank", "near")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("near.id").alias(id_col), F.col("near.score").alias("score")
    )
