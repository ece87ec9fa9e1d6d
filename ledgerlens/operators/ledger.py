"""The current ledger: one row per entry from the posted-transaction feed.

The feed delivers an entry again when it is corrected (a later ``loaded_at``)
and sometimes delivers exact copies. Every analysis works on the *current*
ledger: per ``entry_id`` the delivery with the greatest ``loaded_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.functions import (
    month_label,
    month_start,
    strip_unicode_space,
    weekday_index,
    weekday_name,
)

FEED_COLUMNS = (
    "entry_id",
    "account_id",
    "posted_at",
    "description",
    "amount",
    "balance",
    "txn_type",
    "category",
    "loaded_at",
)


def current_ledger(feed: DataFrame) -> DataFrame:
    """Latest delivery of every entry (a merge of the feed by ``entry_id``).

    Written as "row number 1 per entry, latest ``loaded_at`` first", which
    Spark plans as a group limit: each task first keeps only its latest
    delivery per entry (so an entry delivered very many times collapses before
    the shuffle), and only those partial winners are shuffled by ``entry_id``.
    Entry ids are near unique, so the shuffle is balanced even when one
    account dominates the feed. Rows sharing ``entry_id`` and ``loaded_at`` are
    identical copies, so the winner is well defined. Nothing else is filtered
    or changed.
    """
    others = [c for c in feed.columns if c != "entry_id"]
    latest_first = Window.partitionBy("entry_id").orderBy(F.col("loaded_at").desc())
    ranked = feed.withColumn("_delivery", F.row_number().over(latest_first))
    return ranked.where(F.col("_delivery") == 1).select("entry_id", *others)


def canonical_category(tag: Column) -> Column:
    """Map a customer tag to one of the 14 category names, ignoring case and padding; else null."""
    lookup = F.create_map(*[x for name in config.CATEGORIES for x in (F.lit(name.lower()), F.lit(name))])
    return F.try_element_at(lookup, F.lower(strip_unicode_space(tag)))


def priced_ledger(feed: DataFrame, *extra: str) -> DataFrame:
    """Current ledger rows that carry an amount, with the tag matched to a category.

    This is the ledger every money report and the risk score read. Only the
    columns it needs, plus ``extra``, are read from the feed, so the scan and
    the deduplication shuffle carry no descriptions unless asked.
    """
    needed = ["entry_id", "account_id", "posted_at", "amount", "category", "loaded_at", *extra]
    return (
        current_ledger(feed.select(*needed))
        .where(F.col("amount").isNotNull())
        .withColumn("category", canonical_category(F.col("category")))
    )


def calendar_columns(ledger: DataFrame, ts: str = "posted_at") -> DataFrame:
    """Add month (first day), month label (``Jan 2024``), weekday name and weekday index (Monday 1)."""
    t = F.col(ts)
    return ledger.select(
        "*",
        month_start(t).alias("month"),
        month_label(t).alias("month_label"),
        weekday_name(t).alias("day_of_week"),
        weekday_index(t).alias("day_index"),
    )


def flow_direction(ledger: DataFrame) -> DataFrame:
    """Add ``flow`` (income, expense or zero), ``is_expense`` and ``abs_amount``."""
    amount = F.col("amount")
    flow = F.when(amount > 0, "income").when(amount < 0, "expense").when(amount == 0, "zero")
    return ledger.select(
        "*",
        flow.alias("flow"),
        (amount < 0).alias("is_expense"),
        F.abs(amount).alias("abs_amount"),
    )
