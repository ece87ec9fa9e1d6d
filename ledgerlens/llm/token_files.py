"""Tokenised corpora as ORC files.

ORC suits token ids: its integer run-length encoding packs them into few bits, and
readers take stripes in parallel. Row indexes and a Bloom filter on the document id let
a lookup skip every stripe that does not hold the document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import encoded


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", stripe_bytes: int = 64 << 20) -> None:
    """Write ``doc_id, ids, file_no, file_start`` in ascending id order to a new folder ``path``.

    Each file holds a range of ids; ``file_start`` counts the ids before the document in
    its file. A null or empty text has the end id alone. Null ids come first; rows that
    repeat an id follow each other, ordered by text. An empty table writes no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            for part, ids, bounds in encoded(batch, tokenizer_path, end_id):
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                starts = before + bounds[:-1]
                before += len(ids)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, part.column("file_no"), pa.array(starts)], names=["doc_id", "ids", "file_no", "file_start"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    # Texts are ranged before they are encoded: finding the ranges reads them once more, encoding runs once.
    (
        rows.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("file_no", F.spark_partition_id())
        .mapInArrow(encode, "doc_id long, ids array<int>, file_no int, file_start long")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("orc.stripe.size", str(stripe_bytes))
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``start``, the number of ids in all documents before it."""
    rows = spark.read.schema("doc_id long, ids array<int>, file_no int, file_start long").orc(path)
    # One row per file, so the window stays small.
    files = rows.groupBy("file_no").agg(F.sum(F.size("ids")).alias("file_ids"))
    before = F.sum("file_ids").over(Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file_no", F.coalesce(before, F.lit(0)).alias("base"))
    return rows.join(files, "file_no").select("doc_id", "ids", (F.col("base") + F.col("file_start")).alias("start"))


def id_checksums(tokens: DataFrame, ids_col: str = "ids") -> DataFrame:
    """``tokens`` with ``ids_col`` replaced by ``n_tokens`` and ``ids_crc32`` of the little-endian 32-bit ids."""
    others = [f for f in tokens.schema.fields if f.name != ids_col]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(ids_col)
            values, at = lists.values.to_numpy(), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].astype("<u4").tobytes()) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in others), pa.array(np.diff(at).astype(np.int64)), pa.array(sums, pa.int64())],
                names=[*(f.name for f in others), "n_tokens", "ids_crc32"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return tokens.select(*[f.name for f in others], ids_col).mapInArrow(check, f"{schema}, n_tokens long, ids_crc32 long")
