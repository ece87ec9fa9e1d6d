"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node``, ``component`` (the smallest node reachable) for every node that has an edge.

    Alternates two steps until nothing changes: each node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. The smallest
    neighbour comes from a partial aggregation and joins back on the node, so a
    node with very many neighbours is not gathered in one task. Edges of a node
    to itself and edges with a null end are ignored; no edges give no rows.
    """
    a, b = F.col(left), F.col(right)
    links = stored(
        edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links"
    )
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        up = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(down.unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == mark:
            break
        mark = now
    return (
        links.groupBy(F.col("u").alias("node"))
        .agg(F.min("v").alias("component"))
        .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
    )
