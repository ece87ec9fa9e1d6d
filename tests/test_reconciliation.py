"""Statement checks on small rows made up here."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from ledgerlens.operators import reconciliation as rc

SCHEMA = "account_id string, txn_date date, amount decimal(18,2)"
FIRST = dt.date(2024, 2, 25)


def most_pairs(entries, lines):
    """Size of a largest pairing, by augmenting paths."""
    taken = {}

    def place(i, seen):
        for j, (account, day, amount) in enumerate(entries):
            if j not in seen and (account, amount) == (lines[i][0], lines[i][2]) and 0 <= (lines[i][1] - day).days <= 2:
                seen.add(j)
                if j not in taken or place(taken[j], seen):
                    taken[j] = i
                    return True
        return False

    return sum(place(i, set()) for i in range(len(lines)))


def test_as_many_rows_match_as_in_any_pairing(spark):
    rng = random.Random(3)

    def rows(n):
        return [(rng.choice("AB"), FIRST + dt.timedelta(rng.randrange(12)), Decimal(rng.choice(["-5.00", "0.00", "7.10"]))) for _ in range(n)]

    entries, lines = rows(70), rows(60)
    left = rc.reconcile(spark.createDataFrame(entries, SCHEMA), spark.createDataFrame(lines, SCHEMA)).collect()
    pairs = most_pairs(entries, lines)
    assert sum(r.n for r in left if r.side == "ledger") == len(entries) - pairs
    assert sum(r.n for r in left if r.side == "statement") == len(lines) - pairs
    for side, given in (("ledger", Counter(entries)), ("statement", Counter(lines))):
        assert all(r.n <= given[r.account_id, r.txn_date, r.amount] for r in left if r.side == side)


def test_lines_take_the_earliest_free_entry(spark):
    day = lambda n: FIRST + dt.timedelta(n)
    entries = spark.createDataFrame([("A", day(0), Decimal(1)), ("A", day(1), Decimal(1)), ("B", day(1), Decimal(1))], SCHEMA)
    lines = spark.createDataFrame([("A", day(2), Decimal(1)), ("B", day(0), Decimal(1)), ("B", day(4), Decimal(1))], SCHEMA)
    assert {tuple(r) for r in rc.reconcile(entries, lines).collect()} == {
        ("ledger", "A", day(1), Decimal(1), 1), ("ledger", "B", day(1), Decimal(1), 1),
        ("statement", "B", day(0), Decimal(1), 1), ("statement", "B", day(4), Decimal(1), 1),
    }
    assert rc.reconcile(entries.where("false"), lines.where("false")).collect() == []


@pytest.mark.parametrize("block", [1, 3, 1 << 16])
def test_balances_are_followed_across_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(rc, "BLOCK_LINES", block)
    rows = [(1, 1, "5", "105"), (1, 2, "5", "110.00"), (1, 9, "1", "n/a"), (1, 11, "-10", "(101)"), (1, 12, "1", "-100"), (2, 4, "1", "0"), (2, 40, "0", "0")]
    ledger = spark.createDataFrame(rows, "file_id long, line_no int, amount string, balance string").selectExpr(
        "file_id", "line_no", "CAST(amount AS decimal(18,2)) AS amount", "balance"
    )
    found = [(r.file_id, r.line_no, r.expected, r.difference) for r in rc.balance_breaks(ledger).collect()]
    assert found == [(1, 11, Decimal(100), Decimal(-201))]
