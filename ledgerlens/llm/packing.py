"""Packing token pieces into training sequences by non-negative least squares.

Lengths are rounded up to a grain, which leaves a short histogram. All combinations of up
to three lengths that fill a window exactly are listed, and non-negative least squares
finds how often to repeat each so that together they use up the histogram. The counts are
rounded down, and what is left over is packed greedily, again by length class rather than
by piece. Spark then deals the pieces of each class to the places made for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored
from ledgerlens.llm.tokens import encoded

GRAINS = 256


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``start``, ``ids`` and ``doc_tokens`` of every piece of at most ``window`` ids.

    A document gives full windows and then the rest. ``end_id`` closes it; a null or empty
    text has that id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, ids, bounds in encoded(batch, tokenizer_path, end_id):
                sizes = np.diff(bounds)
                pieces = -(-sizes // window)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                ends = bounds[doc] + np.minimum(start + window, sizes[doc])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), pa.array(start), lists, pa.array(sizes[doc])],
                    names=["doc_id", "start", "ids", "doc_tokens"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, start long, ids array<int>, doc_tokens long")


def fillings(grains: int) -> np.ndarray:
    """One column for each way to fill ``grains`` with up to three lengths: how often it uses each length."""
    a, b = np.meshgrid(np.arange(grains + 1), np.arange(grains + 1), indexing="ij")
    use = (a <= b) & (b <= grains - a - b)
    parts = np.stack([a[use], b[use], grains - a[use] - b[use]])
    table = np.zeros((grains + 1, parts.shape[1]))
    for row in parts:
        np.add.at(table, (row, np.arange(parts.shape[1])), 1)
    return table[1:]  # length 0 stands for "none"


def non_negative_least_squares(table: np.ndarray, goal: np.ndarray, rounds: int = 1000) -> np.ndarray:
    """x >= 0 that brings ``table @ x`` closest to ``goal``, by growing a set of used columns."""
    x = np.zeros(table.shape[1])
    used = np.zeros(table.shape[1], dtype=bool)
    for _ in range(rounds):
        gain = table.T @ (goal - table @ x)
        gain[used] = 0
        best = int(gain.argmax())
        if gain[best] <= 1e-9:
            break
        used[best] = True
        while True:
            at = np.flatnonzero(used)
            tried = np.linalg.lstsq(table[:, at], goal, rcond=None)[0]
            if (tried > 0).all():
                x[:] = 0
                x[at] = tried
                break
            # Step towards the solution until the first column runs empty, and drop it.
            low = tried <= 0
            step = (x[at][low] / np.maximum(x[at][low] - tried[low], 1e-300)).min()
            x[at] += step * (tried - x[at])
            used[at[x[at] <= 1e-12]] = False
            x[~used] = 0
            if not used.any():
                break
    return x


def recipes(histogram: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """How often to repeat which filling, so that all pieces are used; ``histogram[i]`` counts those of i + 1 grains."""
    grains = len(histogram)
    left = histogram.astype(np.int64).copy()
    out = []
    if left.sum():
        table = fillings(grains)
        times = non_negative_least_squares(table, left / left.sum()) * left.sum()
        for column in np.argsort(-times, kind="stable"):
            if times[column] < 1:
                break
            need = table[:, column].astype(np.int64)
            n = min(int(times[column]), int((left[need > 0] // need[need > 0]).min()))
            if n:
                out.append((n, need))
                left -= n * need
    while left.any():
        need = np.zeros(grains, dtype=np.int64)
        room = grains
        while room:
            fits = np.flatnonzero(left[:room] > need[:room])
            if not len(fits):
                break
            length = int(fits[-1]) + 1
            n = min(room // length, int(left[length - 1] - need[length - 1]))
            need[length - 1] += n
            room -= n * length
        n = int((left[need > 0] // need[need > 0]).min())
        out.append((n, need))
        left -= n * need
    return out


def pack_pieces(pieces: DataFrame, length_col: str = "length", window: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies in which sequence of ``window`` ids.

    Pieces follow each other without gaps from offset 0. All other columns are kept. A piece
    longer than the window fails the job; pieces without a length or of length 0 are left out.
    An empty table gives an empty result.
    """
    grain = -(-window // GRAINS)
    names = pieces.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(GRAINS + 1, dtype=np.int64)
        for batch in batches:
            kind = batch.column("_kind").to_numpy()
            if kind.max(initial=0) > GRAINS:
                raise ValueError(f"a piece is longer than {window}")
            order = np.argsort(kind, kind="stable")
            counts = np.bincount(kind, minlength=GRAINS + 1)
            nth = np.empty(len(kind), dtype=np.int64)
            nth[order] = np.arange(len(kind)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(seen, counts)
            seen += counts
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nth)], names=[*batch.schema.names, "_nth"])

    rows = pieces.where(F.col(length_col) > 0).withColumns(
        {"_kind": F.ceil(F.col(length_col) / grain).cast("int"), "_part": F.spark_partition_id()}
    )
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    rows = stored(rows.mapInArrow(number, f"{schema}, _nth long"), "pieces")
    counts = rows.groupBy("_kind", "_part").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("_kind").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    counts = stored(counts.withColumn("_base", F.coalesce(earlier, F.lit(0))), "lengths")

    histogram = np.zeros(GRAINS, dtype=np.int64)
    for kind, n in counts.groupBy("_kind").agg(F.sum("n")).collect():  # one row per length class
        histogram[kind - 1] = n
    # For each length class: from which piece on a recipe applies, its first sequence, and its places.
    steps, used, sequence = [], np.zeros(GRAINS, dtype=np.int64), 0
    for times, need in recipes(histogram):
        place = 0
        for kind in np.flatnonzero(need)[::-1]:
            steps.append((kind + 1, used[kind], sequence, need[kind], place))
            used[kind] += times * need[kind]
            place += need[kind]
        sequence += times
    steps = np.array(sorted(steps), dtype=np.int64).reshape(-1, 5)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (steps[:, 0] << 48) + steps[:, 1]
        for batch in batches:
            kind, nth = batch.column("_kind").to_numpy().astype(np.int64), batch.column("_nth").to_numpy()
            step = steps[np.searchsorted(keys, (kind << 48) + nth, side="right") - 1]
            copy, place = np.divmod(nth - step[:, 1], step[:, 3])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(step[:, 2] + copy), pa.array(step[:, 4] + place)],
                names=[*names, "sequence_id", "_place"],
            )

    ranked = rows.join(counts.select("_kind", "_part", "_base"), ["_kind", "_part"]).withColumn("_nth", F.col("_nth") + F.col("_base"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    dealt = ranked.select(*names, "_kind", "_nth").mapInArrow(deal, f"{schema}, sequence_id long, _place long")
    before = F.sum(length_col).over(Window.partitionBy("sequence_id").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1))
    return dealt.withColumn("offset", F.coalesce(before, F.lit(0)).cast("long")).drop("_place")
