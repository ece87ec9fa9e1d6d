"""Laws that hold for any ledger: per-account results do not depend on other accounts or partitioning."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.operators import forecast as fc
from ledgerlens.operators import reports as rp
from ledgerlens.operators import risk as rk

SCHEMA = "account_id string, entry_id long, posted_at timestamp_ntz, amount decimal(18,2), category string"


@pytest.fixture(scope="module")
def ledger(spark):
    rng = random.Random(11)
    rows = []
    # Made-up ledger: random amounts, some zero, some untagged, one account much larger than the rest.
    for i in range(4000):
        account = "BIG" if rng.random() < 0.4 else f"A{rng.randrange(40):02d}"
        amount = rng.choice([0, rng.randrange(-5000, 5000), rng.randrange(1, 90000)])
        category = rng.choice([*config.CATEGORIES, None])
        ts = dt.datetime(2023, 1, 1) + dt.timedelta(days=rng.randrange(0, 700))
        rows.append((account, i, ts, Decimal(amount), category))
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_account_alone_equals_account_among_others(spark, ledger):
    together = {r.account_id: r.asDict() for r in rk.risk_profiles(ledger.repartition(5, "posted_at")).collect()}
    for account in ("BIG", "A03", "A17"):
        alone = rk.risk_profiles(ledger.where(F.col("account_id") == account).coalesce(1)).first().asDict()
        assert alone == together[account]


def test_category_totals_add_up_and_scores_stay_in_range(spark, ledger):
    summary = rp.category_summary(rp.category_totals(ledger)).groupBy("account_id").agg(F.sum("total_amount").alias("s"))
    totals = rk.account_totals(rk.account_months(ledger)).select("account_id", "total_expense")
    joined = summary.join(totals, "account_id").collect()
    assert joined and all(r.s == r.total_expense for r in joined)
    scores = [r.risk_score for r in rk.risk_profiles(ledger).collect() if r.risk_score is not None]
    assert scores and all(0 <= s <= 100 for s in scores)


def test_chain_rows_sum_to_one_and_equilibrium_is_stationary(spark, ledger):
    f = fc.with_forecast(rk.risk_profiles(ledger)).collect()
    for r in f:
        p = [[r[f"p{i}{j}"] for j in range(3)] for i in range(3)]
        pi = [r.pi_stable, r.pi_moderate, r.pi_high]
        assert all(abs(sum(row) - 1) < 1e-12 for row in p)
        for j in range(3):
            assert abs(sum(pi[i] * p[i][j] for i in range(3)) - pi[j]) < 1e-12
    steps = fc.state_forecast(fc.with_forecast(rk.risk_profiles(ledger))).collect()
    assert all(abs(s.p_stable + s.p_moderate + s.p_high - 1) < 1e-9 for s in steps)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentiles_are_scores_within_rank_tolerance(spark, scale):
    from ledgerlens import jobs
    from tests.compare import tables_dir

    folder = tables_dir(scale)
    scores = sorted(r.risk_score for r in jobs.score_accounts(spark, folder).collect() if r.risk_score is not None)
    n = len(scores)
    tolerance = max(1.0, 0.01 * n)
    for row in jobs.risk_score_percentiles(spark, folder).collect():
        positions = [i + 1 for i, s in enumerate(scores) if s == row.value]
        assert positions, row
        target = row.p * n
        assert any(abs(pos - target) <= tolerance for pos in positions) or (
            min(positions) <= target + tolerance and max(positions) >= target - tolerance
        ), row


def test_insights_and_outlook_agree_with_their_rules(spark):
    import json

    from ledgerlens import jobs
    from tests.compare import tables_dir

    folder = tables_dir("sf0.01")
    insights = jobs.risk_insights(spark, folder).toPandas()
    stored = {r.account_id: r for r in jobs.upsert_risk(spark, folder).collect()}
    for account, rows in insights.groupby("account_id"):
        rows = rows.sort_values("position")
        assert list(rows.position) == list(range(1, len(rows) + 1))
        assert set(rows.list) <= {"risk", "positive", "neither"} and rows.message.notna().all()
        assert list(rows.code) == json.loads(stored[account].insights_json)
        assert list(rows.code[rows.list == "risk"]) == json.loads(stored[account].risk_factors_json)
    outlook = jobs.state_outlook(spark, folder).collect()
    for r in outlook:
        expected = "improving" if r.next_index < r.current_index else "deteriorating" if r.next_index > r.current_index else "stable"
        assert r.outlook == expected and "%" in r.explanation
