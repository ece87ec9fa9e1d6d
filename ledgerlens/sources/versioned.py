"""Parquet tables kept current by batches: merge on read, idempotent batch writes.

Parquet has no in-place update, and the library never deletes data it did not
create in the same run. A table is therefore a folder of immutable batch
parts, ``<root>/batch_id=<n>/``. Writing a batch overwrites only its own part
(dynamic partition overwrite), so re-running a batch after a failure changes
nothing, and a reader merges the parts:

* :class:`CurrentLedgerTable` keeps the latest delivery per ``entry_id``.

Merging on read is one aggregation over the parts, the same work as the
first deduplication, and it partially aggregates before shuffling.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import current_ledger


def write_part(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as the part of batch ``batch_id``, replacing only that part."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(root)
    )


def read_parts(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batch parts under ``root`` with a declared schema; empty when nothing was written yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _has_parts(spark: SparkSession, root: str) -> bool:
    if os.path.isdir(root):
        return any(name.startswith("batch_id=") for name in os.listdir(root))
    try:
        spark.read.parquet(root).limit(0).collect()
        return True
    except Exception:
        return False


class CurrentLedgerTable:
    """The current ledger: one row per entry, the delivery with the greatest ``loaded_at`` winning."""

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.root = root
        self.schema = schema

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one batch of feed rows, in any split and order.

        Each batch needs an id of its own; merging an id again replaces that batch.
        """
        write_part(current_ledger(batch), self.root, batch_id)

    def read(self) -> DataFrame:
        from ledgerlens.streaming.feeds import FEED_SCHEMA

        parts = read_parts(self.spark, self.root, FEED_SCHEMA + ", batch_id bigint").drop("batch_id")
        return current_ledger(parts)

    def exists(self) -> bool:
        return _has_parts(self.spark, self.root)
