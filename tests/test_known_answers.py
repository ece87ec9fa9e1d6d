"""Small made-up ledgers with answers worked out by hand: thresholds, rounding and the forecast."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import forecast as fc
from ledgerlens.operators import reports as rp
from ledgerlens.operators import risk as rk

SCHEMA = "account_id string, entry_id long, posted_at timestamp_ntz, description string, amount decimal(18,2), category string"

# A made-up single-account statement.
SMALL = [
    ("2024-01-01", "ACME WAGES JAN", "50000", "Salary & Income"),
    ("2024-01-03", "MORTGAGE 01", "-10000", "EMI & Loan"),
    ("2024-01-06", "CORNER BAKERY", "-6000", "Food & Dining"),
    ("2024-01-10", "TRACKER UNITS", "-10000", "Investment"),
    ("2024-02-01", "ACME WAGES FEB", "50000", "Salary & Income"),
    ("2024-02-03", "MORTGAGE 02", "-10000", "EMI & Loan"),
    ("2024-02-10", "SOFA WAREHOUSE", "-17000", "Shopping"),
    ("2024-02-14", "CITY POWER", "-13500", "Bills & Utilities"),
    ("2024-03-03", "MORTGAGE 03", "-10000", "EMI & Loan"),
    ("2024-03-09", "OPERA SEATS", "-1000", "Entertainment"),
    ("2024-03-11", "TRAM FARE", "-500", "Transport"),
    ("2024-03-15", "STAMP DUTY", "-2000", "Other"),
    ("2024-03-20", "CARD CHECK", "0", "Other"),
]


def _ledger(spark, account, rows, start_id=1):
    data = [
        (account, start_id + i, dt.datetime.fromisoformat(d), desc, Decimal(a), c)
        for i, (d, desc, a, c) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SCHEMA)


@pytest.fixture(scope="module")
def small(spark):
    return _ledger(spark, "A", SMALL)


def test_summary_and_shares(small):
    totals = rk.account_totals(rk.account_months(small))
    s = rp.statement_summary(totals).first()
    assert (s.n_txn, s.n_income, s.n_expense) == (13, 2, 10)
    assert (s.total_income, s.total_expense, s.net) == (Decimal("100000.00"), Decimal("80000.00"), Decimal("20000.00"))
    assert s.savings_pct == 20.0 and s.avg_expense == 8000.0
    shares = {r.category: r.share_pct for r in rp.category_share(rp.category_totals(small)).collect()}
    assert shares == {"EMI & Loan": 37.5, "Shopping": 21.25, "Bills & Utilities": 16.88, "Investment": 12.5,
                      "Food & Dining": 7.5, "Other": 2.5, "Entertainment": 1.25, "Transport": 0.62}
    dist = rp.spend_distribution(rp.category_summary(rp.category_totals(small))).collect()
    rollup = [r for r in dist if r.is_rollup]
    assert len(dist) == 7 and len(rollup) == 1
    assert (rollup[0].total_amount, rollup[0].txn_count, rollup[0].percentage) == (Decimal("1500.00"), 2, 1.87)


def test_months_and_weekdays(small):
    months = rk.account_months(small)
    net = {r.month.month: r.net for r in rp.monthly_net_flow(months).collect()}
    assert net == {1: Decimal("24000.00"), 2: Decimal("9500.00"), 3: Decimal("-13500.00")}
    trend = {r.month.month: r for r in rp.monthly_trend(months).collect()}
    assert trend[3].income == 0 and trend[3].savings == 0
    feb = {r.day_of_week: r.expense for r in rp.weekday_month_spend(small).collect() if r.month.month == 2}
    assert feb["Saturday"] == Decimal("27000.00") and feb["Wednesday"] == Decimal("13500.00")
    assert sum(feb.values()) == Decimal("40500.00") and len(feb) == 7


def test_small_ledger_score_and_insights(small):
    p = rk.risk_profiles(small)
    row = p.first()
    assert (row.expense_score, row.savings_score, row.debt_score, row.discretionary_score, row.consistency_score) == pytest.approx((60, 20, 25, 40, 70))
    assert row.bonus == pytest.approx(5) and row.risk_score == 34.5 and row.risk_level == "Moderate Risk"
    codes = [r.code for r in rk.risk_insights(p).orderBy("position").collect()]
    assert codes == ["expense_high", "savings_good", "debt_manageable", "discretionary_moderate", "investment_regular", "negative_cash_flow"]


def test_scorecard_thresholds(small):
    f = fc.with_forecast(rk.risk_profiles(small))
    kpis = {r.kpi: r for r in fc.kpi_scorecard(f).collect()}
    assert kpis["savings_rate"].value == pytest.approx(0.2) and kpis["savings_rate"].status == "green"
    assert kpis["debt_ratio"].value == pytest.approx(0.3) and kpis["debt_ratio"].status == "red"
    assert kpis["risk_score"].status == "yellow" and kpis["total_income"].value == 100000.0
    assert kpis["next_state"].value is None and kpis["next_state"].text in ("Stable", "Moderate Risk", "High Risk")


def _months(*rows):
    out = []
    for month, items in enumerate(rows, start=1):
        for amount, category in items:
            out.append((f"2024-{month:02d}-05", "MADE UP", str(amount), category))
    return out


CASES = {
    # name: (ledger, sub-scores, bonus, score, level)
    "floor": (_months([(250, "Salary & Income"), (-200, "Investment"), (-40, "Shopping")], [(250, "Salary & Income"), (-60, "Other")],
                      [(250, "Salary & Income"), (-50, "Other")], [(250, "Salary & Income"), (-50, "Other")]), (16, 5, 0, 10, 5), 10, 0.0, "Low Risk"),
    "bonus_cap": (_months([(1000, "Salary & Income"), (-400, "Investment")]), (16, 5, 0, 10, 5), 15, 0.0, "Low Risk"),
    "no_expense": (_months([(1000, "Salary & Income")]), (0, 5, 0, 10, 5), 0, 2.8, "Low Risk"),
    "thresholds": (_months([(150, "Salary & Income"), (-100, "EMI & Loan")], [(50, "Salary & Income"), (-100, "EMI & Loan")],
                           [(100, "Salary & Income"), (-100, "EMI & Loan")], [(100, "Salary & Income"), (-100, "Shopping")],
                           [(100, "Salary & Income"), (-50, "Shopping")], [(100, "Salary & Income"), (-100, "Other")],
                           [(100, "Salary & Income"), (-100, "Other")], [(100, "Salary & Income"), (-100, "Other")],
                           [(100, "Salary & Income")], [(100, "Salary & Income")]), (55, 20, 25, 10, 5), 0, 31.5, "Moderate Risk"),
    "middling": (_months([(400, "Salary & Income"), (-350, "EMI & Loan")], [(300, "Salary & Income"), (-40, "Investment"), (-240, "Shopping")],
                         [(200, "Salary & Income"), (-60, "Other")], [(100, "Salary & Income"), (-110, "Other")]), (60, 20, 42.5, 40, 40), 2, 39.5, "Moderate Risk"),
    "no_income": (_months([(-1000, "Other")]), (79.00990099, 90, 0, 10, 95), 0, 60.4, "High Risk"),
    "overspent": (_months([(1000, "Salary & Income"), (-100, "Other")], [(-600, "EMI & Loan")], [(-300, "Shopping")], [(-300, "Food & Dining")]),
                  (100, 90, 80, 80, 95), 0, 90.8, "High Risk"),
    "all_zero": (_months([(0, "Other")], [(0, "Shopping")]), None, None, None, None),
}


def test_risk_cases_side_by_side(spark):
    frames = [_ledger(spark, name, rows, start_id=1000 * i) for i, (name, (rows, *_)) in enumerate(CASES.items())]
    ledger = frames[0]
    for f in frames[1:]:
        ledger = ledger.unionByName(f)
    got = {r.account_id: r for r in rk.risk_profiles(ledger.repartition(3)).collect()}
    for name, (_, subs, bonus, score, level) in CASES.items():
        r = got[name]
        if subs is None:
            assert r.risk_score is None and r.risk_level is None and r.expense_ratio is None
            continue
        assert (r.expense_score, r.savings_score, r.debt_score, r.discretionary_score, r.consistency_score) == pytest.approx(subs, abs=1e-6), name
        assert r.bonus == pytest.approx(bonus) and r.risk_score == score and r.risk_level == level, name
    assert got["no_income"].income_imputed and not got["middling"].income_imputed


FORECASTS = [
    # (score, savings, expense, debt), step 1, step 6, states 0-6, equilibrium
    ((55, 0.12, 0.78, 0.35), (0.3, 0.5, 0.2), (0.427021, 0.362029, 0.210950), [1, 1, 1, 0, 0, 0, 0], (0.430556, 0.361111, 0.208333)),
    ((10, 0.60, 0.40, 0.00), (0.75, 0.208333, 0.041667), (0.609201, 0.271633, 0.119166), [0] * 7, (0.606061, 0.272727, 0.121212)),
    ((90, -0.30, 1.30, 0.60), (0.071429, 0.25, 0.678571), (0.191005, 0.293818, 0.515177), [2] * 7, (0.194295, 0.294783, 0.510923)),
    ((60, -0.05, 1.05, 0.00), (0.266667, 0.333333, 0.4), (0.263881, 0.324919, 0.411200), [1, 2, 2, 2, 2, 2, 2], (0.263703, 0.324920, 0.411377)),
    ((60.1, 0.30, 0.90, 0.50), (0.1, 0.35, 0.55), (0.411240, 0.365910, 0.222850), [2, 2, 1, 1, 1, 0, 0], (0.430556, 0.361111, 0.208333)),
    ((45, 0.10, 0.40, 0.05), (0.416667, 0.416667, 0.166667), (0.529458, 0.315644, 0.154897), [1, 0, 0, 0, 0, 0, 0], (0.531967, 0.314754, 0.153279)),
]


def test_forecast_cases(spark):
    rows = [(str(i), float(s), float(sr), float(ei), float(di)) for i, ((s, sr, ei, di), *_) in enumerate(FORECASTS)]
    acc = spark.createDataFrame(rows, "account_id string, risk_score double, savings_rate double, expense_ratio double, debt_ratio double")
    f = fc.with_forecast(acc)
    steps = {}
    for r in fc.state_forecast(f).collect():
        steps[(r.account_id, r.step)] = r
    longrun = {r.account_id: r for r in fc.long_run_distribution(f).collect()}
    edges = fc.transition_edges(f).where("account_id = '1'").collect()
    for i, (_, s1, s6, states, eq) in enumerate(FORECASTS):
        a = str(i)
        assert (steps[(a, 1)].p_stable, steps[(a, 1)].p_moderate, steps[(a, 1)].p_high) == pytest.approx(s1, abs=1e-6)
        assert (steps[(a, 6)].p_stable, steps[(a, 6)].p_moderate, steps[(a, 6)].p_high) == pytest.approx(s6, abs=1e-6)
        assert [steps[(a, k)].state for k in range(7)] == states, a
        lr = longrun[a]
        assert (lr.pi_stable, lr.pi_moderate, lr.pi_high) == pytest.approx(eq, abs=1e-6)
    assert (0, 2) not in {(e.from_state, e.to_state) for e in edges}
    matrix = fc.transition_matrix(f).groupBy("account_id", "from_state").agg(F.sum("probability").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-12 for r in matrix)
