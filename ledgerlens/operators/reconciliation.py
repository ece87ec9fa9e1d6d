"""Checks of uploaded statements: against the bank's own ledger, and against their own balances."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import money, parse_amount

BLOCK_LINES = 1 << 16


def reconcile(entries: DataFrame, lines: DataFrame, days: int = 2) -> DataFrame:
    """Ledger entries without a statement line, and statement lines without an entry.

    Both tables have ``account_id``, ``txn_date`` and ``amount``. A line can match an entry of the same
    account and amount of the same day or up to ``days`` days before. Lines go in date order, each
    taking the earliest free entry, which leaves as few unmatched as any pairing. ``side`` is
    ``ledger`` or ``statement``, and ``n`` counts equal rows left over.

    Equal rows are counted before they move, so an account and amount have one row per day at
    most, and a busy account spreads over the cluster by its amounts.
    """
    def counted(rows: DataFrame, entry: int) -> DataFrame:
        return rows.select("account_id", "amount", "txn_date", F.lit(entry).alias("entry"), F.lit(1 - entry).alias("line"))

    per_day = counted(entries, 1).unionByName(counted(lines, 0)).groupBy(
        "account_id", (F.col("amount") * 100).cast("bigint").alias("cents"), F.unix_date("txn_date").alias("day")
    ).agg(F.sum("entry").alias("entries"), F.sum("line").alias("lines"))

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["side", "account_id", "cents", "day", "n"]
        key, free = None, deque()  # free: [day, count] of entries that a line can still take
        for batch in batches:
            left = []
            for account, cents, day, n_entries, n_lines in batch.itertuples(index=False):
                if (account, cents) != key:
                    left += [("ledger", *key, *lot) for lot in free]
                    key, free = (account, cents), deque()
                while free and free[0][0] < day - days:
                    left.append(("ledger", *key, *free.popleft()))
                if n_entries:
                    free.append([day, n_entries])
                while n_lines and free:
                    taken = min(n_lines, free[0][1])
                    n_lines -= taken
                    free[0][1] -= taken
                    if not free[0][1]:
                        free.popleft()
                if n_lines:
                    left.append(("statement", *key, day, n_lines))
            yield pd.DataFrame(left, columns=columns)
        yield pd.DataFrame([("ledger", *key, *lot) for lot in free], columns=columns)

    group = ["account_id", "cents"]
    ordered = per_day.repartition(*group).sortWithinPartitions(*group, "day")
    return ordered.mapInPandas(match, "side string, account_id string, cents bigint, day int, n bigint").select(
        "side", "account_id", F.date_from_unix_date("day").alias("txn_date"),
        (F.col("cents") * F.expr("0.01BD")).cast("decimal(18,2)").alias("amount"), "n",
    )


def balance_breaks(ledger: DataFrame) -> DataFrame:
    """Statement lines whose balance is not the balance of the line before plus their own amount.

    ``ledger`` holds kept statement lines with the balance as text; lines whose balance is not a
    number are passed over. A file's first line has no line before it and is never a break.

    Long files are compared in blocks of lines; the last balance of each block is carried into
    the next one that has lines, so no task holds a whole file.
    """
    rows = ledger.select(
        "file_id", "line_no", "amount", parse_amount(F.col("balance")).alias("balance"), F.expr(f"line_no div {BLOCK_LINES}").alias("_block")
    ).where(F.col("balance").isNotNull())
    ends = rows.groupBy("file_id", "_block").agg(F.max_by("balance", "line_no").alias("_end"))
    carried = ends.select("file_id", "_block", F.lag("_end").over(Window.partitionBy("file_id").orderBy("_block")).alias("_carried"))
    before = F.lag("balance").over(Window.partitionBy("file_id", "_block").orderBy("line_no"))
    checked = rows.withColumn("_before", before).join(carried, ["file_id", "_block"])
    expected = F.coalesce("_before", "_carried") + F.col("amount")
    return checked.where(F.col("balance") != expected).select(
        "file_id", "line_no", "amount", "balance", money(expected).alias("expected"), money(F.col("balance") - expected).alias("difference")
    )
