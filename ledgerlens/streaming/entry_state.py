"""What every ledger entry adds to its account's totals, kept in Spark's state store.

The state is keyed by groups of 64 neighbouring entry ids. New entries come in order of
their ids, so a batch meets few groups, each read and written once. A corrected entry reads its
own group and nothing else, however long the ledger has grown.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ledgerlens.operators.ledger import canonical_category

#: The key of a total, then what is added up.
CHANGE_SCHEMA = (
    "account_id string, month date, net decimal(18,2), n bigint, income decimal(18,2), expense decimal(18,2), "
    "emi decimal(18,2), investment decimal(18,2), discretionary decimal(18,2)"
)
KEY_COLUMNS = 2
GROUP_BITS = 6
_change = Row(*(field.split(" ")[0] for field in CHANGE_SCHEMA.split(", ")))
#: The state store that keyed state needs.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def contributions(feed: DataFrame) -> DataFrame:
    """Each delivery's share of its (account, month) totals: all zeros where it has no amount."""
    amount = F.col("amount")
    category = canonical_category(F.col("category"))

    def part(condition, value):
        return F.when(condition, value).otherwise(F.lit(0)).cast("decimal(18,2)")

    return feed.select(
        F.expr(f"shiftright(entry_id, {GROUP_BITS})").alias("entry_group"),
        "entry_id",
        "loaded_at",
        "account_id",
        F.trunc(F.to_date("posted_at"), "month").alias("month"),
        part(amount.isNotNull(), amount).alias("net"),
        amount.isNotNull().cast("bigint").alias("n"),
        part(amount > 0, amount).alias("income"),
        part(amount < 0, -amount).alias("expense"),
        part(category == "EMI & Loan", F.abs(amount)).alias("emi"),
        part(category == "Investment", F.abs(amount)).alias("investment"),
        part((amount < 0) & category.isin("Shopping", "Entertainment", "Food & Dining"), -amount).alias("discretionary"),
    )


class _LatestContributions(StatefulProcessor):
    """Keeps the latest delivery of each entry; a later one takes the earlier one's share back and adds its own."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", f"entries array<struct<entry_id bigint, loaded_at timestamp_ntz, {CHANGE_SCHEMA}>>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        state = self.latest.get()
        before = {entry[0]: tuple(entry) for entry in state[0]} if state else {}
        latest = dict(before)
        newer = set()
        for _, *values in rows:
            entry_id, loaded_at = values[:2]
            if entry_id not in latest or latest[entry_id][1] < loaded_at:
                latest[entry_id] = tuple(values)
                newer.add(entry_id)
        if newer:
            self.latest.update((list(latest.values()),))
        for entry_id in newer:
            added = latest[entry_id][2:]
            taken = before[entry_id][2:] if entry_id in before else None
            if taken == added:
                continue
            if taken:
                yield _change(*taken[:KEY_COLUMNS], *(-x for x in taken[KEY_COLUMNS:]))
            yield _change(*added)

    def close(self) -> None:
        pass


def total_changes(feed: DataFrame) -> DataFrame:
    """What a stream of deliveries changes in the (account, month) totals, as rows to add up.

    A correction moves the difference, a late entry lands in its own month, and copies and
    outdated deliveries change nothing. Start the query with the settings in ``STATE_STORE``.
    """
    return contributions(feed).groupBy("entry_group").transformWithState(_LatestContributions(), CHANGE_SCHEMA, "Update", "none")
