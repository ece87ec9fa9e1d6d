"""Ledger listing numbers a hot account split over many tasks exactly like a sort would."""

import datetime as dt
import random
from decimal import Decimal

from ledgerlens.operators import reports as rp


def test_hot_account_numbering_matches_sort(spark):
    rng = random.Random(7)
    rows = []
    # Made-up ledger: one account holds most rows; equal timestamps and odd descriptions included.
    for i in range(3000):
        account = "HOT" if i % 4 else f"A{i % 13:02d}"
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(0, 200))
        desc = rng.choice([None, "", "Café Noir ünïcödé " * 4, "SHORT", "x" * 36, "y" * 37])
        rows.append((account, 10_000 + i, ts, desc, Decimal(rng.randrange(-500, 500))))
    df = spark.createDataFrame(rows, "account_id string, entry_id long, posted_at timestamp_ntz, description string, amount decimal(18,2)")
    got = {r.entry_id: r for r in rp.ledger_listing(df).collect()}
    assert len(got) == len(rows)
    expected = {}
    for account in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == account), key=lambda r: (r[2], r[1]))
        for pos, r in enumerate(mine, start=1):
            expected[r[1]] = pos
    assert {k: v.position for k, v in got.items()} == expected
    for r in rows:
        short = got[r[1]].short_description
        if r[3] is None:
            assert short is None
        elif len(r[3]) <= 36:
            assert short == r[3]
        else:
            assert short == r[3][:36] + ".."
