"""One ledger from overlapping statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRANSACTION = ("account_id", "txn_date", "description", "amount")


def consolidate(lines: DataFrame) -> DataFrame:
    """Transactions of all statements of each account, counting shared ones once.

    ``lines`` have ``file``, ``account_id``, ``txn_date``, ``description`` and ``amount``. Equal lines of
    one file are separate transactions; equal lines of different files are the same ones
    seen again. So a transaction occurs as often as in the file that holds it most often, and
    uploading a file twice, whole or in part, changes nothing. ``occurrence`` numbers equal
    transactions from 1. Counts are added up before rows move, so no key is gathered whole.
    """
    per_file = lines.groupBy("file", *TRANSACTION).agg(F.count(F.lit(1)).alias("n"))
    most = per_file.groupBy(*TRANSACTION).agg(F.max("n").alias("n"))
    return most.select(*TRANSACTION, F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("occurrence"))


def write_consolidated(lines: DataFrame, path: str) -> DataFrame:
    """Write the consolidated ledger to ``path`` and return it as written."""
    ledger = consolidate(lines)
    ledger.write.parquet(path)
    return lines.sparkSession.read.schema(ledger.schema).parquet(path)
