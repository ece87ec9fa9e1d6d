"""Exact nearest neighbours among binary codes by incremental multi-index hashing.

Each 64-bit code is indexed under each of its segments. In round r a query looks up all
values that differ from its own segments in r bits. Two codes within distance
``segments`` * (r + 1) - 1 agree on some segment up to r bits, so once the kth best code
found lies within that bound, no better one can be missing and the query is done.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored

CODE_BITS = 64


def binary_code(vector: Column) -> Column:
    """The signs of a vector's projections on 64 fixed random directions, as one long; null for unusable vectors."""

    def signs(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        planes: dict[int, np.ndarray] = {}
        for vectors in batches:
            codes = np.zeros(len(vectors), dtype=np.int64)
            valid = np.zeros(len(vectors), dtype=bool)
            for i, v in enumerate(vectors):
                v = None if v is None else np.asarray(v, dtype=np.float64)
                if v is None or not len(v) or not np.isfinite(v).all():
                    continue
                if len(v) not in planes:
                    planes[len(v)] = np.random.default_rng(7).standard_normal((CODE_BITS, len(v)))
                codes[i] = np.packbits(planes[len(v)] @ v > 0).view(np.int64)[0]
                valid[i] = True
            yield pd.Series(codes, dtype="Int64").where(valid)

    return F.pandas_udf(signs, "long")(vector)


def _segments(code: str, segments: int) -> Column:
    """The code cut into (place, value) pairs."""
    width = CODE_BITS // segments
    return F.explode(F.expr(
        f"transform(sequence(0, {segments - 1}), i -> struct(i AS place, shiftrightunsigned({code}, i * {width}) & {(1 << width) - 1}L AS value))"
    )).alias("segment")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, segments: int = 4, id_col: str = "id", code_col: str = "code") -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``distance`` of the ``k`` nearest codes of every query.

    Exact: ordered by Hamming distance, then id. A query's own id is left out. Fewer than
    ``k`` other codes give fewer rows. Null codes and ids are left out on both sides, and
    rows that repeat an id with the same code count once.
    """
    want = k + 1  # one more, for the query itself
    rows = codes.select(F.col(id_col).alias("id"), F.col(code_col).alias("code")).dropna().distinct()
    asked = queries.select(F.col(id_col).alias("query_id"), F.col(code_col).alias("query")).dropna().distinct()
    # Of many ids with one code only the smallest can rank; Spark limits them before the shuffle.
    place = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    listed = stored(rows.withColumn("place", place).where(F.col("place") <= want), "codes")
    distinct = stored(listed.groupBy("code").agg(F.min("id").alias("least"), F.count("*").alias("copies")), "distinct_codes")
    enough = min(want, listed.count())
    index = stored(distinct.select("*", _segments("code", segments)).select("code", "least", "copies", "segment.*"), "code_index")
    asked = stored(asked, "queries")
    # No code farther than ``worst`` can still be among a query's nearest.
    open_queries = stored(asked.select("query", F.lit(CODE_BITS).alias("worst"), F.lit(0).alias("radius")).distinct(), "open")
    width = CODE_BITS // segments
    # Every way to change ``radius`` bits of a segment: 2^width numbers in all, listed once.
    masks = codes.sparkSession.range(1 << width).groupBy(F.bit_count("id").alias("radius")).agg(F.collect_list("id").alias("masks"))
    masks = stored(masks, "masks")
    best = None
    done = []
    for radius in range(width + 1):
        probes = (
            open_queries.join(F.broadcast(masks), "radius").select("query", "worst", "masks", _segments("query", segments))
            .select("query", "worst", F.col("segment.place").alias("place"), F.explode("masks").alias("mask"), F.col("segment.value").alias("own"))
            .select("query", "worst", "place", F.col("own").bitwiseXOR(F.col("mask")).alias("value"))
        )
        # Spark takes the probes for as few as the queries and would broadcast them.
        same = (probes["place"] == index["place"]) & (probes["value"] == index["value"])
        away = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
        found = probes.hint("merge").join(index, same & (away <= F.col("worst"))).select("query", "code", "least", "copies", away.alias("distance"))
        found = found if best is None else found.unionByName(best)
        order = Window.partitionBy("query").orderBy("distance", "least")
        found = found.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= want).drop("place")
        found = stored(found, "nearest")
        covered = segments * (radius + 1) - 1
        closed = found.where(F.col("distance") <= covered).groupBy("query").agg(F.sum("copies").alias("n")).where(F.col("n") >= enough)
        if radius < width:
            closed = stored(closed.select("query"), "closed")
            limits = found.groupBy("query").agg(F.when(F.count("*") >= want, F.max("distance")).alias("limit"))
            still_open = open_queries.join(closed, "query", "left_anti").join(limits, "query", "left")
            open_queries = stored(still_open.select("query", F.coalesce("limit", "worst").alias("worst"), F.lit(radius + 1).alias("radius")), "open")
            done.append(found.join(closed, "query", "left_semi"))
            best = found.join(closed, "query", "left_anti")
            if open_queries.isEmpty():
                break
        else:
            done.append(found)
    nearest = done[0]
    for more in done[1:]:
        nearest = nearest.unionByName(more)
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return (
        asked.join(nearest.select("query", "code", "distance"), "query").join(listed.select("code", "id"), "code")
        .where("id <> query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "distance")
    )
