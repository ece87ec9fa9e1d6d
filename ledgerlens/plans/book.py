"""Shared sub-plans over the posted-transaction feed (the book of accounts).

``Book`` builds each intermediate DataFrame once per job, so a job that needs
both the monthly aggregate and the risk profiles plans them from the same
lineage and Spark can reuse the shuffle between them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import forecast as fc
from ledgerlens.operators import ledger as lg
from ledgerlens.operators import reports as rp
from ledgerlens.operators import risk as rk
from ledgerlens.sources.tables import LEDGER_FEED, STATE_ADVICE, read_table


class Book:
    """Lazily built views of one ledger feed."""

    def __init__(self, feed: DataFrame, advice: DataFrame | None = None):
        self.feed = feed
        self._advice = advice

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "Book":
        """Views over the feed and advice tables in ``tables_dir``."""
        return cls(read_table(spark, tables_dir, LEDGER_FEED), read_table(spark, tables_dir, STATE_ADVICE))

    @property
    def advice(self) -> DataFrame:
        """The advice table; raises when none was given."""
        if self._advice is None:
            raise ValueError("no advice table was given")
        return self._advice

    @cached_property
    def current(self) -> DataFrame:
        """Latest delivery per entry, all columns."""
        return lg.current_ledger(self.feed)

    @cached_property
    def priced(self) -> DataFrame:
        """Current entries with an amount, tags matched to categories."""
        return lg.priced_ledger(self.feed)

    @cached_property
    def priced_described(self) -> DataFrame:
        """As :attr:`priced`, with descriptions."""
        return lg.priced_ledger(self.feed, "description")

    @cached_property
    def months(self) -> DataFrame:
        """Totals per account and month (see ``operators.risk.account_months``)."""
        return rk.account_months(self.priced.select("account_id", "posted_at", "amount", "category"))

    @cached_property
    def totals(self) -> DataFrame:
        """Totals per account."""
        return rk.account_totals(self.months)

    @cached_property
    def profiles(self) -> DataFrame:
        """Risk profiles per account."""
        return rk.score_ratios(rk.settle(rk.financial_ratios(self.totals), rk.ACCOUNT))

    @cached_property
    def forecast(self) -> DataFrame:
        """Scored accounts with their state forecast columns."""
        return fc.with_forecast(self.profiles)

    @cached_property
    def category_totals(self) -> DataFrame:
        """Expense count and total per account and category."""
        return rp.category_totals(self.priced.select("account_id", "amount", "category"))

    @cached_property
    def category_summary(self) -> DataFrame:
        """Category summary per account."""
        return rp.category_summary(self.category_totals)
