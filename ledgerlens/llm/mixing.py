"""Mixing sources to target weights by nested hash thresholds.

To take a budget of words from a source, keep its documents with the lowest hashes.
The right threshold comes from a histogram of words by hash bucket, not from a sort:
the running sum shows in which bucket the budget ends, and only that bucket is split
further, level by level. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored

LEVEL_BITS = 12
LEVELS = 4


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words, from one row per source.

    Sources in code-point order, null last, take the weights in turn and share the total
    size by weight. A target stops at ``most`` times its source's size, and the excess goes
    to the others by weight. Sources fill up in the order of limit per weight, so one pass
    finds the level at which the rest share. Works on one row per source.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights)).cast("int")))
    full = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) / F.sum(
        "weight"
    ).over(order.rowsBetween(0, Window.unboundedFollowing))
    levelled = weighted.withColumn("ratio", full / F.col("weight")).withColumn("level", level)
    final = F.first(F.when(F.col("ratio") >= F.col("level"), F.col("level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return levelled.withColumn("final", final).select("source", "source_size", F.least(full, F.col("final") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """One row per row of ``docs``: id, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` words.

    A source is taken whole as often as its target allows; the rest of the target comes
    from the documents with the lowest hashes of their ids. The last of these gives only
    the words still missing, so every source meets its target to the word. No document
    gives more than ``most`` times its size. The choice depends on ids alone: reruns agree.

    Null and empty texts have size 0 and give nothing. A null source is a source of its
    own. Rows that repeat an id are chosen together, the larger first. An empty table
    gives an empty result.
    """
    sized = stored(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
        .withColumn("hash", F.xxhash64("id").bitwiseAND(F.lit((1 << 60) - 1))),
        "sized",
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    whole = F.when(F.col("source_size") > 0, F.least(F.lit(most), F.floor(F.col("target") / F.col("source_size")))).otherwise(0)
    targets = stored(
        targets.withColumn("rounds", whole.cast("long")).withColumn(
            "budget", F.greatest(F.lit(0), F.round("target").cast("long") - F.col("rounds") * F.col("source_size"))
        ),
        "targets",
    )
    # The path of buckets in which each source's budget ends, and what is left of it there.
    path = targets.select(F.col("source").alias("s"), F.lit(0).cast("long").alias("prefix"), F.col("budget").alias("left"))
    for level in range(1, LEVELS + 1):
        shift = 60 - level * LEVEL_BITS
        bucket = F.shiftright("hash", shift)
        inside = sized.join(path, F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("hash", shift + LEVEL_BITS) == F.col("prefix")))
        histogram = inside.groupBy("s", "left", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        before = F.sum("words").over(Window.partitionBy("s").orderBy("bucket")) - F.col("words")
        path = stored(
            histogram.withColumn("before", before).where("before <= left AND before + words > left")
            .groupBy("s").agg(F.min(F.struct("bucket", (F.col("left") - F.col("before")).alias("left"))).alias("x"))
            .select("s", F.col("x.bucket").alias("prefix"), F.col("x.left").alias("left")),
            "path",
        )
    shift = 60 - LEVELS * LEVEL_BITS
    edge = path.select("s", F.col("prefix").alias("edge"), "left")
    marked = (
        sized.join(targets.withColumnRenamed("source", "t"), F.col("source").eqNullSafe(F.col("t")))
        .join(edge, F.col("source").eqNullSafe(F.col("s")), "left")
        .withColumn("bucket", F.shiftright("hash", shift))
    )
    # The last bucket of 2^-48 of all hashes holds a document or two: fill it one by one.
    last = marked.where("bucket = edge")
    before = F.sum("size").over(Window.partitionBy("s").orderBy("hash", F.desc("size")).rowsBetween(Window.unboundedPreceding, -1))
    part = F.greatest(F.lit(0), F.least("size", F.col("left") - F.coalesce(before, F.lit(0))))
    # Without an edge the budget is nothing or the whole source.
    rest = marked.where("edge IS NULL OR bucket <> edge")
    below = F.when(F.coalesce(F.col("bucket") < F.col("edge"), F.col("budget") > 0), F.col("size")).otherwise(0)
    columns = [F.col("id").alias(id_col), "source", "size", "source_size", "target"]
    taken = F.col("rounds") * F.col("size")
    return rest.select(*columns, (taken + below).alias("taken")).unionByName(last.select(*columns, (taken + part).alias("taken")))
