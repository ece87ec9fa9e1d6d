"""Spending anomalies on made-up expenses whose medians are easy to see."""

import datetime as dt
from decimal import Decimal

from ledgerlens.operators import reports as rp


def test_only_more_than_five_times_the_median_counts(spark):
    groups = {
        ("A", "Transport"): ["10.00", "10.01", "50.02", "50.03", "50.04", "9.00", "1.00", "2.00"],  # median 10.005
        ("A", None): ["1.00", "1.00", "5.00", "5.01"],  # median 3.00
        ("B", "Transport"): ["2.00", "2.00", "2.00", "10.00", "10.01"],  # exactly five times is not enough
        ("C", "Other"): ["1.00", "900.00"],  # two entries never stand out
    }
    rows = [(account, category, Decimal("-" + x)) for (account, category), sizes in groups.items() for x in sizes]
    rows.append(("B", "Transport", Decimal("999.00")))  # money in is no expense
    rows = [(i, *row, dt.datetime(2024, 1, 1)) for i, row in enumerate(rows)]
    ledger = spark.createDataFrame(rows, "entry_id long, account_id string, category string, amount decimal(18,2), posted_at timestamp_ntz")
    found = rp.spending_anomalies(ledger).collect()
    assert sorted((r.account_id, r.category, str(r.amount), r.usual_amount) for r in found) == [
        ("A", "Transport", "-50.03", 10.005), ("A", "Transport", "-50.04", 10.005), ("B", "Transport", "-10.01", 2.0),
    ]
