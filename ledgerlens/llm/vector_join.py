"""Exact near-duplicate search among embeddings by a metric range join.

Unit vectors with a cosine of at least c lie within sqrt(2 - 2c) of each other. Pivots cut
each label's vectors into cells, every vector at home in its nearest pivot's cell. By the
triangle inequality a vector can only have a neighbour in another cell if it lies within
that distance of the border between the two pivots; such vectors are copied across. Each
cell then joins its own vectors with all it holds, independent of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.tables import stored

CELL_ROWS = 4096
STEP = 512
MAX_PIVOTS = 1 << 15


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision; scaled twice so that no square overflows."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists of numbers as rows of a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks)
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def local_roots(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """The smallest point reachable from each of ``n`` points over the links given."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = np.minimum(new, new[new])
        if (new == root).all():
            return root
        root = new


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.98) -> DataFrame:
    """One row per row of ``vectors``: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and not null and their cosine, in double
    precision, is at least ``cosine``. ``n_links`` counts the other vectors linked directly;
    the component is the smallest id reachable by links, the vector itself included; ``kept``
    is true for that one.

    Vectors that are null, empty or zero, hold a null or non-finite component, or have a
    null label link with nothing. Vectors of different lengths never link. Rows that repeat
    an id count as vectors of their own. An empty table gives an empty result.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("v")
    )
    sound = F.expr("forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(v, x -> x <> 0)")
    sound = F.coalesce(sound & F.col("label").isNotNull() & F.col("id").isNotNull(), F.lit(False))
    # Equal vectors are compared once, for all their copies, and named by their content.
    rows = rows.withColumn("node", F.when(sound, F.xxhash64("label", "v")))
    distinct = stored(
        rows.where("node IS NOT NULL").groupBy("node", "label", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("label", F.concat_ws("/", F.size("v"), "label")),
        "vectors",
    )
    # About sqrt(n) / 4 pivots for a label that outgrows one cell, and about MAX_PIVOTS in all, however many
    # labels there are. A label left without pivots is one cell, joined in blocks like any crowded one.
    sizes = distinct.groupBy("label").agg(F.count("*").alias("n")).where(F.col("n") > CELL_ROWS)
    expected = sizes.agg(F.sum(F.sqrt("n") / 4)).first()[0] or 0
    share = F.lit(min(1.0, MAX_PIVOTS / max(expected, 1))) / (4 * F.sqrt("n"))
    chosen = distinct.join(sizes, "label").where(F.pmod(F.xxhash64("node"), F.lit(10**9)) < share * 10**9).select("label", "v").toArrow()
    pivots: dict[str, np.ndarray] = {}
    names = np.array(chosen.column("label").to_pylist(), dtype=object)
    for name in set(names):
        pivots[name] = unit(matrix(chosen.column("v").filter(pa.array(names == name))))
    known = vectors.sparkSession.sparkContext.broadcast(pivots)
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch.column("label").to_pylist(), dtype=object)
            for name in set(labels):
                at = np.flatnonzero(labels == name)
                part = batch.take(pa.array(at))
                centres = known.value.get(name)
                if centres is None:
                    home, row, cell = np.zeros(len(at), int), np.arange(len(at)), np.zeros(len(at), int)
                else:
                    square = np.maximum(0, 2 - 2 * unit(matrix(part.column("v"))) @ centres.T)
                    home = square.argmin(axis=1)
                    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-18))[home]
                    # Distance to the plane between the home pivot and the other one.
                    border = (square - square[np.arange(len(at)), home][:, None]) / (2 * apart)
                    border[np.arange(len(at)), home] = 0
                    row, cell = np.nonzero(border <= reach)
                part = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("label", "node", "copies", "v")), pa.array(cell), pa.array(home[row] == cell)],
                    names=["label", "node", "copies", "v", "cell", "home"],
                )

    kind = distinct.schema["v"].dataType.simpleString()
    placed = stored(
        distinct.select("label", "node", "copies", "v").mapInArrow(place, f"label string, node long, copies long, v {kind}, cell long, home boolean"),
        "cells",
    )
    # Crowded cells are joined in blocks of bounded size.
    blocks = F.ceil(F.count("*") / CELL_ROWS).cast("int")
    blocked = placed.join(placed.groupBy("label", "cell").agg(blocks.alias("blocks")), ["label", "cell"])
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = ["label", "cell", "node", "copies", "v"]
    homes = blocked.where("home").select(*columns, F.lit(True).alias("home"), own.alias("i"), every.alias("j"))
    others = blocked.select(*columns, F.lit(False).alias("home"), every.alias("i"), own.alias("j"))

    def join(cell: pa.Table) -> pa.Table:
        home = cell.column("home").to_numpy()
        nodes, copies = cell.column("node").to_numpy(), cell.column("copies").to_numpy()
        directions = unit(matrix(cell.column("v")))
        left, right = np.flatnonzero(home), np.flatnonzero(~home)
        links = np.zeros(len(nodes), dtype=np.int64)
        root = np.arange(len(nodes))
        for at in range(0, len(left), STEP):
            mine = left[at : at + STEP]
            a, b = np.nonzero(directions[mine] @ directions[right].T >= cosine)
            a, b = mine[a], right[b]
            other = nodes[a] != nodes[b]
            np.add.at(links, a[other], copies[b[other]])
            # Only a spanning forest of the links leaves the cell.
            root = local_roots(np.concatenate([a, np.arange(len(nodes))]), np.concatenate([b, root]), len(nodes))
        use = np.flatnonzero((links > 0) | (root != np.arange(len(nodes))))
        return pa.table({"node": nodes[use], "links": links[use], "root": nodes[root[use]]})

    joined = stored(
        homes.unionByName(others).groupBy("label", "cell", "i", "j").applyInArrow(join, "node long, links long, root long"), "links"
    )
    components = connected_components(joined, "node", "root")
    counts = joined.groupBy("node").agg(F.sum("links").alias("links"))
    group = F.coalesce("component", "node")
    found = stored(
        distinct.select("node", "id", "copies").join(counts, "node", "left").join(components, "node", "left")
        .select("node", "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), group.alias("group")),
        "found",
    )
    found = found.join(found.groupBy("group").agg(F.min("id").alias("least")), "group").select("node", "links", "least")
    component = F.coalesce("least", "id")
    return rows.select("id", "node").join(found, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
