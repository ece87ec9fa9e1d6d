"""Reference SQL (DuckDB dialect) stating what the ledger, report, risk and forecast jobs return.

Each constant is a full query over the input tables registered as views
under their own names (``ledger_entries``, ``state_advice``). Tests run them
in DuckDB and compare with the Spark jobs. Rounding follows the library's
rule: round to 6 decimals, then half to even.
"""

# Shared prefix: the current ledger (latest delivery per entry), the priced
# ledger (amount present, tag matched to a category), per account and month
# totals, per account totals, ratios, sub-scores and the score.
LEDGER_CTES = r"""
cur AS (
  SELECT * FROM ledger_entries
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC) = 1
),
names(name) AS (VALUES ('Food & Dining'), ('Transport'), ('Shopping'), ('Bills & Utilities'),
  ('Entertainment'), ('Healthcare'), ('Education'), ('Salary & Income'), ('Investment'),
  ('EMI & Loan'), ('Transfer'), ('ATM & Cash'), ('Insurance'), ('Other')),
priced AS (
  SELECT c.entry_id, c.account_id, c.posted_at, c.description, c.amount, n.name AS category
  FROM cur c LEFT JOIN names n
    ON lower(regexp_replace(c.category, '^\s+|\s+$', '', 'g')) = lower(n.name)
  WHERE c.amount IS NOT NULL
)
"""

AGGREGATE_CTES = r"""
months AS (
  SELECT account_id, CAST(date_trunc('month', posted_at) AS DATE) AS month,
    CAST(sum(amount) AS DECIMAL(18,2)) AS net, count(*) AS n,
    count(*) FILTER (WHERE amount > 0) AS n_income, count(*) FILTER (WHERE amount < 0) AS n_expense,
    CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(18,2)) AS income,
    CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(18,2)) AS expense,
    CAST(coalesce(sum(abs(amount)) FILTER (WHERE category = 'EMI & Loan'), 0) AS DECIMAL(18,2)) AS emi,
    CAST(coalesce(sum(abs(amount)) FILTER (WHERE category = 'Investment'), 0) AS DECIMAL(18,2)) AS investment,
    CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0 AND category IN ('Shopping', 'Entertainment', 'Food & Dining')), 0) AS DECIMAL(18,2)) AS discretionary,
    min(posted_at) AS first_ts, max(posted_at) AS last_ts
  FROM priced GROUP BY 1, 2
),
totals AS (
  SELECT account_id, sum(n) AS n_txn, sum(n_income) AS n_income, sum(n_expense) AS n_expense,
    CAST(sum(income) AS DECIMAL(18,2)) AS total_income, CAST(sum(expense) AS DECIMAL(18,2)) AS total_expense,
    CAST(sum(emi) AS DECIMAL(18,2)) AS total_emi, CAST(sum(investment) AS DECIMAL(18,2)) AS total_investment,
    CAST(sum(discretionary) AS DECIMAL(18,2)) AS discretionary,
    count(*) AS months, count(*) FILTER (WHERE net < 0) AS negative_months,
    min(first_ts) AS first_ts, max(last_ts) AS last_ts
  FROM months GROUP BY 1
),
den AS (
  SELECT *, (total_income > 0 OR total_expense > 0) AS scorable,
    CAST(CASE WHEN total_income > 0 THEN total_income ELSE total_expense * 1.01 END AS DOUBLE) AS d
  FROM totals
),
ratios AS (
  SELECT *,
    CASE WHEN scorable THEN CAST(total_expense AS DOUBLE) / d END AS expense_ratio,
    CASE WHEN scorable THEN CAST(total_income - total_expense AS DOUBLE) / d END AS savings_rate,
    CASE WHEN scorable THEN CAST(total_emi AS DOUBLE) / d END AS debt_ratio,
    CASE WHEN scorable THEN CAST(total_investment AS DOUBLE) / d END AS investment_rate,
    CASE WHEN scorable THEN (CASE WHEN total_expense > 0 THEN CAST(discretionary AS DOUBLE) / CAST(total_expense AS DOUBLE) ELSE 0.0 END) END AS discretionary_ratio,
    (total_income = 0 AND total_expense > 0) AS income_imputed,
    CAST(negative_months AS DOUBLE) / CAST(months AS DOUBLE) AS negative_share
  FROM den
),
subs AS (
  SELECT *,
    CASE WHEN expense_ratio IS NULL THEN NULL
      WHEN expense_ratio <= 0.5 THEN 0.0 + least(greatest((expense_ratio - 0.0) / (0.5::DOUBLE - 0.0::DOUBLE), 0.0), 1.0) * 20.0
      WHEN expense_ratio <= 0.75 THEN 20.0 + least(greatest((expense_ratio - 0.5::DOUBLE) / (0.75::DOUBLE - 0.5::DOUBLE), 0.0), 1.0) * 35.0
      ELSE 55.0 + least(greatest((expense_ratio - 0.75::DOUBLE) / (1.2::DOUBLE - 0.75::DOUBLE), 0.0), 1.0) * 45.0 END AS expense_score,
    CASE WHEN savings_rate IS NULL THEN NULL WHEN savings_rate >= 0.30 THEN 5.0 WHEN savings_rate >= 0.20 THEN 20.0
      WHEN savings_rate >= 0.10 THEN 45.0 WHEN savings_rate >= 0 THEN 70.0 ELSE 90.0 END AS savings_score,
    CASE WHEN debt_ratio IS NULL THEN NULL
      WHEN debt_ratio <= 0.3 THEN 0.0 + least(greatest((debt_ratio - 0.0) / (0.3::DOUBLE - 0.0::DOUBLE), 0.0), 1.0) * 25.0
      WHEN debt_ratio <= 0.4 THEN 25.0 + least(greatest((debt_ratio - 0.3::DOUBLE) / (0.4::DOUBLE - 0.3::DOUBLE), 0.0), 1.0) * 35.0
      ELSE 60.0 + least(greatest((debt_ratio - 0.4::DOUBLE) / (0.8::DOUBLE - 0.4::DOUBLE), 0.0), 1.0) * 40.0 END AS debt_score,
    CASE WHEN discretionary_ratio IS NULL THEN NULL WHEN discretionary_ratio <= 0.20 THEN 10.0
      WHEN discretionary_ratio <= 0.35 THEN 40.0 ELSE 80.0 END AS discretionary_score,
    CASE WHEN expense_ratio IS NULL THEN NULL WHEN negative_share <= 0.10 THEN 5.0 WHEN negative_share <= 0.25 THEN 40.0
      WHEN negative_share <= 0.50 THEN 70.0 ELSE 95.0 END AS consistency_score
  FROM ratios
),
scored AS (
  SELECT *,
    expense_score * 0.35::DOUBLE + savings_score * 0.30::DOUBLE + debt_score * 0.20::DOUBLE
      + discretionary_score * 0.10::DOUBLE + consistency_score * 0.05::DOUBLE AS raw_score,
    CASE WHEN investment_rate IS NOT NULL THEN least(15.0, investment_rate * 50.0) END AS bonus
  FROM subs
),
profile AS (
  SELECT *,
    CASE WHEN raw_score - bonus IS NOT NULL THEN round_even(round(least(100.0, greatest(0.0, raw_score - bonus)) * 10.0, 6), 0) / 10.0 END AS risk_score
  FROM scored
),
prof AS (
  SELECT *,
    CASE WHEN risk_score <= 30 THEN 'Low Risk' WHEN risk_score <= 60 THEN 'Moderate Risk'
      WHEN risk_score IS NOT NULL THEN 'High Risk' END AS risk_level,
    CASE WHEN risk_score <= 30 THEN 'green' WHEN risk_score <= 60 THEN 'orange'
      WHEN risk_score IS NOT NULL THEN 'red' END AS colour
  FROM profile
)
"""

PROFILE_CTE = "\nWITH " + LEDGER_CTES.strip() + ",\n" + AGGREGATE_CTES


SCORE_ACCOUNTS_SQL = PROFILE_CTE + """
SELECT account_id, total_income, total_expense, CAST(total_income - total_expense AS DECIMAL(18,2)) AS net_savings,
  total_emi, total_investment, income_imputed, expense_ratio, savings_rate, debt_ratio, investment_rate,
  discretionary_ratio, expense_score, savings_score, debt_score, discretionary_score, consistency_score,
  risk_score, risk_level
FROM prof
"""

RISK_TOTALS_SQL = PROFILE_CTE + """
SELECT account_id, total_income, total_expense, CAST(total_income - total_expense AS DECIMAL(18,2)) AS net,
  total_emi, total_investment, discretionary FROM prof
"""

FINANCIAL_RATIOS_SQL = PROFILE_CTE + """
SELECT account_id, expense_ratio, savings_rate, debt_ratio, investment_rate, discretionary_ratio, income_imputed FROM prof
"""

EXPENSE_RISK_SQL = PROFILE_CTE + "SELECT account_id, expense_ratio AS ratio, expense_score FROM prof WHERE risk_score IS NOT NULL"
SAVINGS_RISK_SQL = PROFILE_CTE + "SELECT account_id, savings_rate AS ratio, savings_score FROM prof WHERE risk_score IS NOT NULL"
DEBT_RISK_SQL = PROFILE_CTE + "SELECT account_id, debt_ratio AS ratio, debt_score FROM prof WHERE risk_score IS NOT NULL"
DISCRETIONARY_RISK_SQL = PROFILE_CTE + (
    "SELECT account_id, discretionary_ratio AS ratio, discretionary_score FROM prof WHERE risk_score IS NOT NULL"
)
CONSISTENCY_RISK_SQL = PROFILE_CTE + (
    "SELECT account_id, negative_share AS ratio, consistency_score FROM prof WHERE risk_score IS NOT NULL"
)
RISK_SCORE_SQL = PROFILE_CTE + "SELECT account_id, raw_score, bonus, risk_score FROM prof WHERE risk_score IS NOT NULL"
RISK_LEVEL_SQL = PROFILE_CTE + "SELECT account_id, risk_score, risk_level, colour FROM prof WHERE risk_score IS NOT NULL"

RISK_BREAKDOWN_SQL = PROFILE_CTE + """
SELECT account_id, 'Expense' AS dimension, expense_score AS value, 0.35::DOUBLE AS weight FROM prof WHERE risk_score IS NOT NULL
UNION ALL SELECT account_id, 'Savings', savings_score, 0.30::DOUBLE FROM prof WHERE risk_score IS NOT NULL
UNION ALL SELECT account_id, 'Debt', debt_score, 0.20::DOUBLE FROM prof WHERE risk_score IS NOT NULL
UNION ALL SELECT account_id, 'Discretionary', discretionary_score, 0.10::DOUBLE FROM prof WHERE risk_score IS NOT NULL
UNION ALL SELECT account_id, 'Consistency', consistency_score, 0.05::DOUBLE FROM prof WHERE risk_score IS NOT NULL
"""

PORTFOLIO_RISK_LEVELS_SQL = PROFILE_CTE + """
, lv(risk_level) AS (VALUES ('Low Risk'), ('Moderate Risk'), ('High Risk'))
SELECT lv.risk_level, CAST(count(p.account_id) AS BIGINT) AS accounts, avg(p.risk_score) AS mean_score
FROM lv LEFT JOIN prof p ON p.risk_level = lv.risk_level GROUP BY 1
UNION ALL
SELECT NULL, count(*), NULL::DOUBLE FROM prof WHERE risk_level IS NULL HAVING count(*) > 0
"""

STATEMENT_SUMMARY_SQL = PROFILE_CTE + """
SELECT account_id, CAST(n_txn AS BIGINT) AS n_txn, CAST(n_income AS BIGINT) AS n_income, CAST(n_expense AS BIGINT) AS n_expense,
  total_income, total_expense, CAST(total_income - total_expense AS DECIMAL(18,2)) AS net,
  CASE WHEN total_income > 0 THEN round_even(round(CAST(total_income - total_expense AS DOUBLE) / CAST(total_income AS DOUBLE) * 100.0 * 100.0, 6), 0) / 100.0 ELSE 0.0 END AS savings_pct,
  CAST(first_ts AS DATE) AS first_date, CAST(last_ts AS DATE) AS last_date,
  CASE WHEN n_expense > 0 THEN round_even(round(CAST(total_expense AS DOUBLE) / CAST(n_expense AS DOUBLE) * 100.0, 6), 0) / 100.0 ELSE 0.0 END AS avg_expense
FROM prof
"""

MONTHLY_NET_FLOW_SQL = PROFILE_CTE + "SELECT account_id, month, net FROM months"

NEGATIVE_MONTHS_SQL = PROFILE_CTE + """
SELECT account_id, CAST(months AS BIGINT) AS months, CAST(negative_months AS BIGINT) AS negative_months, negative_share FROM prof
"""

MONTHLY_TREND_SQL = PROFILE_CTE + """
SELECT account_id, month, income, expense,
  CAST(CASE WHEN income - expense < 0 THEN 0 ELSE income - expense END AS DECIMAL(18,2)) AS savings
FROM months WHERE n_income > 0 OR n_expense > 0
"""

MONTHLY_COMPARISON_SQL = PROFILE_CTE + """
SELECT account_id, month, strftime(month, '%b %Y') AS month_label, income, expense,
  CAST(income - expense AS DECIMAL(18,2)) AS net, (income - expense) < 0 AS deficit
FROM months WHERE n_income > 0 OR n_expense > 0
"""

CATEGORY_TAIL = """
, cat AS (
  SELECT account_id, category, count(*) AS txn_count, CAST(sum(-amount) AS DECIMAL(18,2)) AS total_amount
  FROM priced WHERE amount < 0 GROUP BY 1, 2
),
catsum AS (
  SELECT account_id, category, CAST(txn_count AS BIGINT) AS txn_count, total_amount,
    round_even(round(CAST(total_amount AS DOUBLE) / CAST(txn_count AS DOUBLE) * 100.0, 6), 0) / 100.0 AS avg_amount,
    round_even(round(CAST(total_amount AS DOUBLE) / CAST(sum(total_amount) OVER (PARTITION BY account_id) AS DOUBLE) * 100.0 * 100.0, 6), 0) / 100.0 AS percentage,
    sum(total_amount) OVER (PARTITION BY account_id) AS account_total
  FROM cat
)
"""

CATEGORY_CTE = PROFILE_CTE + CATEGORY_TAIL

CATEGORY_SUMMARY_SQL = CATEGORY_CTE + "SELECT account_id, category, txn_count, total_amount, avg_amount, percentage FROM catsum"

CATEGORY_SHARE_SQL = CATEGORY_CTE + """
SELECT account_id, category, total_amount AS expense, percentage AS share_pct,
  CAST(row_number() OVER (PARTITION BY account_id ORDER BY total_amount DESC, category ASC NULLS LAST) AS INTEGER) AS rank
FROM catsum
"""

TOP_SPEND_CATEGORIES_SQL = CATEGORY_CTE + """
SELECT account_id, rank, category, total_amount, percentage FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY total_amount DESC, category ASC NULLS LAST) AS INTEGER) AS rank
  FROM catsum) WHERE rank <= 10
"""

TOP_COUNT_CATEGORIES_SQL = CATEGORY_CTE + """
SELECT account_id, rank, category, txn_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY txn_count DESC, category ASC NULLS LAST) AS INTEGER) AS rank
  FROM catsum) WHERE rank <= 12
"""

SPEND_DISTRIBUTION_SQL = CATEGORY_CTE + """
SELECT account_id, category, false AS is_rollup, txn_count, total_amount, percentage
FROM catsum WHERE total_amount >= account_total * 0.02
UNION ALL
SELECT account_id, 'Other', true, CAST(sum(txn_count) AS BIGINT), CAST(sum(total_amount) AS DECIMAL(18,2)),
  round_even(round(sum(percentage) * 100.0, 6), 0) / 100.0
FROM catsum WHERE total_amount < account_total * 0.02 GROUP BY account_id
"""

WEEKDAY_MONTH_SPEND_SQL = PROFILE_CTE + """
, days(day_index, day_of_week) AS (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
  (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')),
em AS (SELECT DISTINCT account_id, CAST(date_trunc('month', posted_at) AS DATE) AS month FROM priced WHERE amount < 0)
SELECT em.account_id, em.month, CAST(d.day_index AS INTEGER) AS day_index, d.day_of_week,
  CAST(coalesce((SELECT sum(-p.amount) FROM priced p WHERE p.account_id = em.account_id AND p.amount < 0
    AND CAST(date_trunc('month', p.posted_at) AS DATE) = em.month AND isodow(p.posted_at) = d.day_index), 0) AS DECIMAL(18,2)) AS expense
FROM em CROSS JOIN days d
"""

CALENDAR_COLUMNS_SQL = """
SELECT entry_id, CAST(date_trunc('month', posted_at) AS DATE) AS month, strftime(posted_at, '%b %Y') AS month_label,
  strftime(posted_at, '%A') AS day_of_week, CAST(isodow(posted_at) AS INTEGER) AS day_index
FROM ledger_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC) = 1
"""

FLOW_DIRECTION_SQL = """
SELECT entry_id, account_id,
  CASE WHEN amount > 0 THEN 'income' WHEN amount < 0 THEN 'expense' ELSE 'zero' END AS flow,
  amount < 0 AS is_expense, abs(amount) AS abs_amount
FROM (SELECT * FROM ledger_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC) = 1)
WHERE amount IS NOT NULL
"""

MERGE_LEDGER_ENTRIES_SQL = """
SELECT entry_id, account_id, posted_at, description, amount, balance, txn_type, category, loaded_at
FROM ledger_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC) = 1
"""

LEDGER_LISTING_SQL = PROFILE_CTE + """
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY posted_at, entry_id) AS position, entry_id, posted_at,
  CASE WHEN length(description) <= 36 THEN description ELSE substring(description, 1, 36) || '..' END AS short_description,
  amount
FROM priced
"""

NORMALIZE_TEXT_SQL = """
SELECT description, trim(regexp_replace(lower(description), '[^a-z]+', ' ', 'g')) AS normalized
FROM (SELECT DISTINCT description FROM ledger_entries WHERE description IS NOT NULL)
"""

FORECAST_CTE = PROFILE_CTE + """
, st AS (
  SELECT account_id, risk_score, savings_rate AS sr, expense_ratio AS ei, debt_ratio AS di,
    CASE WHEN risk_score <= 30 THEN 0 WHEN risk_score <= 60 THEN 1 ELSE 2 END AS cur
  FROM prof WHERE risk_score IS NOT NULL
),
raw AS (
  SELECT *,
    70 + CASE WHEN sr > 0.30 THEN 10 ELSE 0 END + CASE WHEN ei < 0.50 THEN 10 ELSE 0 END AS a00,
    25 + CASE WHEN sr < 0 THEN 15 ELSE 0 END + CASE WHEN di > 0.50 THEN 10 ELSE 0 END AS a01,
    5 + CASE WHEN ei > 0.90 THEN 10 ELSE 0 END AS a02,
    30 + CASE WHEN sr > 0.30 THEN 15 ELSE 0 END + CASE WHEN ei < 0.50 THEN 10 ELSE 0 END + CASE WHEN di < 0.10 THEN 10 ELSE 0 END AS a10,
    50 AS a11,
    20 + CASE WHEN sr < 0 THEN 20 ELSE 0 END + CASE WHEN ei > 0.90 THEN 20 ELSE 0 END + CASE WHEN di > 0.50 THEN 15 ELSE 0 END AS a12,
    10 + CASE WHEN sr > 0.30 THEN 10 ELSE 0 END AS a20,
    35 + CASE WHEN di < 0.10 THEN 10 ELSE 0 END AS a21,
    55 + CASE WHEN sr < 0 THEN 15 ELSE 0 END + CASE WHEN ei > 0.90 THEN 15 ELSE 0 END + CASE WHEN di > 0.50 THEN 10 ELSE 0 END AS a22
  FROM st
),
cl AS (
  SELECT *,
    least(greatest(a00::DOUBLE / (a00 + a01 + a02)::DOUBLE, 0.01), 0.99) AS c00,
    least(greatest(a01::DOUBLE / (a00 + a01 + a02)::DOUBLE, 0.01), 0.99) AS c01,
    least(greatest(a02::DOUBLE / (a00 + a01 + a02)::DOUBLE, 0.01), 0.99) AS c02,
    least(greatest(a10::DOUBLE / (a10 + a11 + a12)::DOUBLE, 0.01), 0.99) AS c10,
    least(greatest(a11::DOUBLE / (a10 + a11 + a12)::DOUBLE, 0.01), 0.99) AS c11,
    least(greatest(a12::DOUBLE / (a10 + a11 + a12)::DOUBLE, 0.01), 0.99) AS c12,
    least(greatest(a20::DOUBLE / (a20 + a21 + a22)::DOUBLE, 0.01), 0.99) AS c20,
    least(greatest(a21::DOUBLE / (a20 + a21 + a22)::DOUBLE, 0.01), 0.99) AS c21,
    least(greatest(a22::DOUBLE / (a20 + a21 + a22)::DOUBLE, 0.01), 0.99) AS c22
  FROM raw
),
pm AS (
  SELECT account_id, risk_score, cur,
    c00 / (c00 + c01 + c02) AS p00, c01 / (c00 + c01 + c02) AS p01, c02 / (c00 + c01 + c02) AS p02,
    c10 / (c10 + c11 + c12) AS p10, c11 / (c10 + c11 + c12) AS p11, c12 / (c10 + c11 + c12) AS p12,
    c20 / (c20 + c21 + c22) AS p20, c21 / (c20 + c21 + c22) AS p21, c22 / (c20 + c21 + c22) AS p22
  FROM cl
),
nx AS (
  SELECT *,
    CASE cur WHEN 0 THEN p00 WHEN 1 THEN p10 ELSE p20 END AS q0,
    CASE cur WHEN 0 THEN p01 WHEN 1 THEN p11 ELSE p21 END AS q1,
    CASE cur WHEN 0 THEN p02 WHEN 1 THEN p12 ELSE p22 END AS q2,
    p10 * p20 + p12 * p20 + p21 * p10 AS w0, p01 * p21 + p02 * p21 + p20 * p01 AS w1, p02 * p12 + p01 * p12 + p10 * p02 AS w2
  FROM pm
),
fc AS (
  SELECT *,
    CASE WHEN q0 >= greatest(q0, q1, q2) - 1e-12 THEN 0 WHEN q1 >= greatest(q0, q1, q2) - 1e-12 THEN 1 ELSE 2 END AS nxt,
    w0 / (w0 + w1 + w2) AS pi0, w1 / (w0 + w1 + w2) AS pi1, w2 / (w0 + w1 + w2) AS pi2
  FROM nx
)
"""

CURRENT_STATE_SQL = FORECAST_CTE + """
SELECT account_id, risk_score, CAST(cur AS INTEGER) AS state_index,
  CASE cur WHEN 0 THEN 'Stable' WHEN 1 THEN 'Moderate Risk' ELSE 'High Risk' END AS state_name FROM fc
"""

TRANSITION_MATRIX_SQL = FORECAST_CTE + """
SELECT account_id, CAST(f AS INTEGER) AS from_state, CAST(t AS INTEGER) AS to_state, p AS probability FROM (
  SELECT account_id, 0 f, 0 t, p00 p FROM fc UNION ALL SELECT account_id, 0, 1, p01 FROM fc UNION ALL SELECT account_id, 0, 2, p02 FROM fc
  UNION ALL SELECT account_id, 1, 0, p10 FROM fc UNION ALL SELECT account_id, 1, 1, p11 FROM fc UNION ALL SELECT account_id, 1, 2, p12 FROM fc
  UNION ALL SELECT account_id, 2, 0, p20 FROM fc UNION ALL SELECT account_id, 2, 1, p21 FROM fc UNION ALL SELECT account_id, 2, 2, p22 FROM fc)
"""

NEXT_STATE_SQL = FORECAST_CTE + """
SELECT account_id, CAST(cur AS INTEGER) AS current_index, q0 AS p_stable, q1 AS p_moderate, q2 AS p_high,
  CAST(nxt AS INTEGER) AS next_index, CASE nxt WHEN 0 THEN 'Stable' WHEN 1 THEN 'Moderate Risk' ELSE 'High Risk' END AS next_name
FROM fc
"""

LONG_RUN_DISTRIBUTION_SQL = FORECAST_CTE + """
SELECT account_id, pi0 AS pi_stable, pi1 AS pi_moderate, pi2 AS pi_high,
  CAST(CASE WHEN pi0 >= greatest(pi0, pi1, pi2) - 1e-12 THEN 0 WHEN pi1 >= greatest(pi0, pi1, pi2) - 1e-12 THEN 1 ELSE 2 END AS INTEGER) AS most_likely
FROM fc
"""

TRANSITION_EDGES_SQL = FORECAST_CTE + """
, e AS (
  SELECT account_id, cur, nxt, 0 f, 0 t, p00 p FROM fc UNION ALL SELECT account_id, cur, nxt, 0, 1, p01 FROM fc
  UNION ALL SELECT account_id, cur, nxt, 0, 2, p02 FROM fc UNION ALL SELECT account_id, cur, nxt, 1, 0, p10 FROM fc
  UNION ALL SELECT account_id, cur, nxt, 1, 1, p11 FROM fc UNION ALL SELECT account_id, cur, nxt, 1, 2, p12 FROM fc
  UNION ALL SELECT account_id, cur, nxt, 2, 0, p20 FROM fc UNION ALL SELECT account_id, cur, nxt, 2, 1, p21 FROM fc
  UNION ALL SELECT account_id, cur, nxt, 2, 2, p22 FROM fc)
SELECT account_id, CAST(f AS INTEGER) AS from_state, CAST(t AS INTEGER) AS to_state, p AS probability,
  (f = cur AND t = nxt AND cur <> nxt) AS predicted
FROM e WHERE f = t OR p >= 0.05
"""

RECOMMENDATIONS_SQL = FORECAST_CTE + """
SELECT fc.account_id, a.state_name, CAST(a.rank AS INTEGER) AS rank, a.advice_text
FROM fc JOIN state_advice a
  ON a.state_name = CASE fc.cur WHEN 0 THEN 'Stable' WHEN 1 THEN 'Moderate Risk' ELSE 'High Risk' END
WHERE a.rank BETWEEN 1 AND 5
"""

STREAM_ACCOUNT_RISK_SQL = PROFILE_CTE + "SELECT account_id, risk_score, risk_level FROM prof"

_STATE_NAME = "CASE {x} WHEN 0 THEN 'Stable' WHEN 1 THEN 'Moderate Risk' ELSE 'High Risk' END"
_ARGMAX = (
    "CASE WHEN {a} >= greatest({a}, {b}, {c}) - 1e-12 THEN 0 "
    "WHEN {b} >= greatest({a}, {b}, {c}) - 1e-12 THEN 1 ELSE 2 END"
)

# Distributions for steps 0 to 6: certainty in the current state, then times the matrix.
TRAJECTORY_CTE = FORECAST_CTE.replace("\nWITH cur AS", "\nWITH RECURSIVE cur AS", 1) + """
, path(account_id, step, a, b, c) AS (
  SELECT account_id, 0, CASE WHEN cur = 0 THEN 1.0 ELSE 0.0 END::DOUBLE, CASE WHEN cur = 1 THEN 1.0 ELSE 0.0 END::DOUBLE,
    CASE WHEN cur = 2 THEN 1.0 ELSE 0.0 END::DOUBLE FROM fc
  UNION ALL
  SELECT p.account_id, p.step + 1,
    p.a * f.p00 + p.b * f.p10 + p.c * f.p20,
    p.a * f.p01 + p.b * f.p11 + p.c * f.p21,
    p.a * f.p02 + p.b * f.p12 + p.c * f.p22
  FROM path p JOIN fc f USING (account_id) WHERE p.step < 6
),
states AS (SELECT *, """ + _ARGMAX.format(a="a", b="b", c="c") + """ AS state FROM path)
"""

STATE_FORECAST_SQL = TRAJECTORY_CTE + """
SELECT account_id, CAST(step AS INTEGER) AS step, CASE WHEN step = 0 THEN 'Now' ELSE 'M+' || step END AS label,
  a AS p_stable, b AS p_moderate, c AS p_high, CAST(state AS INTEGER) AS state
FROM states
"""

FORECAST_ACCOUNTS_SQL = TRAJECTORY_CTE + """
, traj AS (SELECT account_id, list(""" + _STATE_NAME.format(x="state") + """ ORDER BY step) AS forecast_states FROM states GROUP BY account_id)
SELECT fc.account_id, """ + _STATE_NAME.format(x="fc.cur") + """ AS current_state, """ + _STATE_NAME.format(x="fc.nxt") + """ AS next_state,
  [fc.q0, fc.q1, fc.q2] AS next_probs, traj.forecast_states, [fc.pi0, fc.pi1, fc.pi2] AS equilibrium,
  CASE WHEN fc.nxt < fc.cur THEN 'improving' WHEN fc.nxt > fc.cur THEN 'deteriorating' ELSE 'stable' END AS outlook
FROM fc JOIN traj USING (account_id)
"""

KPI_SCORECARD_SQL = FORECAST_CTE + """
, k AS (SELECT p.*, fc.nxt FROM prof p JOIN fc USING (account_id))
SELECT account_id, 'total_income' AS kpi, CAST(total_income AS DOUBLE) AS value, NULL::VARCHAR AS text, 'green' AS status FROM k
UNION ALL SELECT account_id, 'total_expense', CAST(total_expense AS DOUBLE), NULL, 'red' FROM k
UNION ALL SELECT account_id, 'net_savings', CAST(total_income - total_expense AS DOUBLE), NULL,
  CASE WHEN total_income >= total_expense THEN 'green' ELSE 'red' END FROM k
UNION ALL SELECT account_id, 'savings_rate', savings_rate, NULL, CASE WHEN savings_rate >= 0.20 THEN 'green' ELSE 'yellow' END FROM k
UNION ALL SELECT account_id, 'debt_ratio', debt_ratio, NULL, CASE WHEN debt_ratio < 0.30 THEN 'green' ELSE 'red' END FROM k
UNION ALL SELECT account_id, 'risk_score', risk_score, NULL,
  CASE WHEN risk_score <= 30 THEN 'green' WHEN risk_score <= 60 THEN 'yellow' ELSE 'red' END FROM k
UNION ALL SELECT account_id, 'next_state', NULL, """ + _STATE_NAME.format(x="nxt") + """,
  CASE nxt WHEN 0 THEN 'green' WHEN 1 THEN 'yellow' ELSE 'red' END FROM k
UNION ALL SELECT account_id, 'investment_rate', investment_rate, NULL, 'neutral' FROM k
"""

HIGH_RISK_ACCOUNTS_SQL = PROFILE_CTE + """
SELECT account_id, risk_score,
  list_filter([
    CASE WHEN expense_ratio > 0.90 THEN 'expense_critical' WHEN expense_ratio > 0.75 THEN 'expense_high' END,
    CASE WHEN savings_rate < 0 THEN 'savings_negative' WHEN savings_rate < 0.10 THEN 'savings_very_low' END,
    CASE WHEN debt_ratio > 0.50 THEN 'debt_very_high' WHEN debt_ratio > 0.40 THEN 'debt_high' END,
    CASE WHEN discretionary_ratio > 0.40 THEN 'discretionary_high' END,
    CASE WHEN investment_rate = 0 THEN 'investment_none' END,
    CASE WHEN negative_months > 0 THEN 'negative_cash_flow' END
  ], lambda x: x IS NOT NULL) AS risk_factors,
  CASE greatest(expense_score * 0.35::DOUBLE, savings_score * 0.30::DOUBLE, debt_score * 0.20::DOUBLE,
                discretionary_score * 0.10::DOUBLE, consistency_score * 0.05::DOUBLE)
    WHEN expense_score * 0.35::DOUBLE THEN 'Expense' WHEN savings_score * 0.30::DOUBLE THEN 'Savings'
    WHEN debt_score * 0.20::DOUBLE THEN 'Debt' WHEN discretionary_score * 0.10::DOUBLE THEN 'Discretionary'
    ELSE 'Consistency' END AS worst_dimension
FROM prof WHERE risk_level = 'High Risk'
"""

ACCOUNT_REPORT_SQL = FORECAST_CTE + """
, adv AS (SELECT state_name, list(advice_text ORDER BY rank) AS advice FROM state_advice WHERE rank BETWEEN 1 AND 5 GROUP BY state_name)
SELECT p.account_id, CAST(p.n_txn AS BIGINT) AS n_txn, p.total_income, p.total_expense, p.risk_score, p.risk_level,
  """ + _STATE_NAME.format(x="fc.cur") + """ AS current_state, """ + _STATE_NAME.format(x="fc.nxt") + """ AS next_state,
  CASE WHEN fc.nxt < fc.cur THEN 'improving' WHEN fc.nxt > fc.cur THEN 'deteriorating' ELSE 'stable' END AS outlook,
  coalesce(adv.advice, []::VARCHAR[]) AS advice
FROM prof p JOIN fc USING (account_id)
LEFT JOIN adv ON adv.state_name = """ + _STATE_NAME.format(x="fc.cur") + """
"""

# Statement ingest. Trimming removes white space of every kind at both ends.
_TRIM = r"regexp_replace({x}, '^[\s\x{{0B}}\x{{85}}\p{{Z}}\x{{FEFF}}]+|[\s\x{{0B}}\x{{85}}\p{{Z}}\x{{FEFF}}]+$', '', 'g')"
_BLANK = "({x} IS NULL OR " + _TRIM + " = '')"
_DATE_FORMS = (
    r"^(?:\d{4}-\d{1,2}-\d{1,2}(?: \d{1,2}:\d{2}(?::\d{2})?)?|\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{2}:\d{2}"
    r"|\d{1,2}-\d{1,2}-\d{4}(?: \d{1,2}:\d{2}(?::\d{2})?)?|\d{1,2}/\d{1,2}/\d{4}(?: \d{1,2}:\d{2}(?::\d{2})?)?"
    r"|\d{1,2}-[A-Za-z]{3}-\d{4}(?: \d{1,2}:\d{2}(?::\d{2})?)?|\d{1,2} [A-Za-z]{3} \d{4}(?: \d{1,2}:\d{2}(?::\d{2})?)?)$"
)
_AMOUNT = (
    "CASE WHEN regexp_full_match(regexp_replace(regexp_replace({x}, '[₹$€£,\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]', '', 'g'), '^\\((.*)\\)$', '-\\1'), "
    "'[+-]?(0+(\\.0*)?|\\.0+)([eE][+-]?\\d+)?') THEN CAST(0 AS DECIMAL(18,2)) "
    "WHEN regexp_full_match(regexp_replace(regexp_replace({x}, '[₹$€£,\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]', '', 'g'), '^\\((.*)\\)$', '-\\1'), "
    "'[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') "
    "THEN TRY_CAST(regexp_replace(regexp_replace({x}, '[₹$€£,\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]', '', 'g'), '^\\((.*)\\)$', '-\\1') AS DECIMAL(18,2)) END"
)

INGEST_CTE = r"""
WITH hdr AS (
  SELECT file_id, unnest(header) AS h, generate_subscripts(header, 1) AS pos FROM statement_files
),
hr AS (
  SELECT file_id, pos, h, lower(""" + _TRIM.format(x="h") + r""") AS lh, """ + _TRIM.format(x="h") + r""" AS th FROM hdr
),
hrole AS (
  SELECT *, CASE WHEN contains(lh, 'date') THEN 'date'
    WHEN contains(lh, 'desc') OR contains(lh, 'narration') OR contains(lh, 'particulars') OR contains(lh, 'remarks') OR contains(lh, 'details') THEN 'description'
    WHEN contains(lh, 'amount') OR contains(lh, 'debit') OR contains(lh, 'credit') OR contains(lh, 'withdrawal') OR contains(lh, 'deposit') THEN 'amount' END AS role
  FROM hr
),
hagg AS (
  SELECT file_id,
    coalesce(min(pos) FILTER (WHERE lh = 'date'), max(pos) FILTER (WHERE role = 'date')) AS date_pos0,
    coalesce(min(pos) FILTER (WHERE lh = 'description'), max(pos) FILTER (WHERE role = 'description')) AS description_pos0,
    coalesce(min(pos) FILTER (WHERE lh = 'amount'), max(pos) FILTER (WHERE role = 'amount')) AS amount_pos0,
    bool_or(contains(lh, 'amount')) AS has_amount_word,
    min(pos) FILTER (WHERE lh = 'debit') AS debit0, min(pos) FILTER (WHERE lh = 'credit') AS credit0,
    min(pos) FILTER (WHERE th = 'Balance') AS balance_pos, min(pos) FILTER (WHERE th = 'Type') AS type_pos
  FROM hrole GROUP BY file_id
),
res AS (
  SELECT f.file_id, f.account_id, f.file_name, f.received_at,
    CAST(h.date_pos0 AS INTEGER) AS date_pos, CAST(h.description_pos0 AS INTEGER) AS description_pos,
    CAST(CASE WHEN NOT (NOT coalesce(h.has_amount_word, false) AND h.debit0 IS NOT NULL AND h.credit0 IS NOT NULL) THEN h.amount_pos0 END AS INTEGER) AS amount_pos,
    CAST(CASE WHEN NOT coalesce(h.has_amount_word, false) AND h.debit0 IS NOT NULL AND h.credit0 IS NOT NULL THEN h.debit0 END AS INTEGER) AS debit_pos,
    CAST(CASE WHEN NOT coalesce(h.has_amount_word, false) AND h.debit0 IS NOT NULL AND h.credit0 IS NOT NULL THEN h.credit0 END AS INTEGER) AS credit_pos,
    CAST(h.balance_pos AS INTEGER) AS balance_pos, CAST(h.type_pos AS INTEGER) AS type_pos
  FROM statement_files f LEFT JOIN hagg h USING (file_id)
),
resolved AS (
  SELECT *, list_filter([CASE WHEN date_pos IS NULL THEN 'date' END, CASE WHEN description_pos IS NULL THEN 'description' END,
      CASE WHEN amount_pos IS NULL AND debit_pos IS NULL THEN 'amount' END], lambda x: x IS NOT NULL) AS missing_roles,
    lower(regexp_extract(file_name, '(\.[^./\\]*)$', 1)) AS ext
  FROM res
),
status AS (
  SELECT *, CASE WHEN ext NOT IN ('.csv', '.xlsx', '.xls') THEN 'bad_extension' WHEN len(missing_roles) > 0 THEN 'missing_role' ELSE 'ok' END AS status
  FROM resolved
),
cellv AS (
  SELECT r.file_id, r.line_no, s.status, s.missing_roles, s.date_pos, s.description_pos, s.amount_pos, s.debit_pos, s.credit_pos,
    s.balance_pos, s.type_pos, s.account_id,
    r.cells[s.date_pos] AS date_cell, r.cells[s.description_pos] AS desc_cell, r.cells[s.amount_pos] AS amount_cell,
    r.cells[s.debit_pos] AS debit_cell, r.cells[s.credit_pos] AS credit_cell,
    r.cells[s.balance_pos] AS balance_cell, r.cells[s.type_pos] AS type_cell
  FROM statement_rows r JOIN status s USING (file_id)
),
parts AS (
  SELECT *, """ + _TRIM.format(x="date_cell") + r""" AS dtext,
    string_split_regex(regexp_replace(""" + _TRIM.format(x="date_cell") + r""", '(\d)T(\d)', '\1 \2'), '[-/ :]') AS dp
  FROM cellv
),
dated AS (
  SELECT *,
    CASE WHEN length(dp[1]) = 4 THEN TRY_CAST(dp[1] AS INTEGER) ELSE TRY_CAST(dp[3] AS INTEGER) END AS y,
    coalesce(TRY_CAST(dp[2] AS INTEGER), nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(dp[2])), 0)) AS mo,
    CASE WHEN length(dp[1]) = 4 THEN TRY_CAST(dp[3] AS INTEGER) ELSE TRY_CAST(dp[1] AS INTEGER) END AS dd,
    coalesce(TRY_CAST(dp[4] AS INTEGER), 0) AS hh, coalesce(TRY_CAST(dp[5] AS INTEGER), 0) AS mi, coalesce(TRY_CAST(dp[6] AS INTEGER), 0) AS ss
  FROM parts
),
parsed AS (
  SELECT file_id, line_no, status, missing_roles, date_pos, description_pos, amount_pos, debit_pos, account_id,
    date_cell AS raw_date,
    CASE WHEN regexp_matches(dtext, '""" + _DATE_FORMS + r"""') AND hh < 24 AND mi < 60 AND ss < 60 AND mo >= 1
      THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', y, mo, dd, hh, mi, ss) AS TIMESTAMP) END AS txn_ts,
    CASE WHEN amount_pos IS NULL AND debit_pos IS NOT NULL THEN coalesce(debit_cell, '') || '|' || coalesce(credit_cell, '') ELSE amount_cell END AS raw_amount,
    CASE WHEN amount_pos IS NULL AND debit_pos IS NOT NULL THEN
      CASE WHEN """ + _BLANK.format(x="debit_cell") + " AND " + _BLANK.format(x="credit_cell") + r""" THEN NULL
        ELSE CAST((CASE WHEN """ + _BLANK.format(x="credit_cell") + " THEN 0 ELSE " + _AMOUNT.format(x="credit_cell") + r""" END)
          - (CASE WHEN """ + _BLANK.format(x="debit_cell") + " THEN 0 ELSE " + _AMOUNT.format(x="debit_cell") + r""" END) AS DECIMAL(18,2)) END
      ELSE """ + _AMOUNT.format(x="amount_cell") + r""" END AS amount,
    CASE WHEN desc_cell IS NULL OR """ + _TRIM.format(x="desc_cell") + " = '' OR lower(" + _TRIM.format(x="desc_cell") + r""") IN ('nan', 'n/a', 'na', 'null', 'none')
      THEN NULL ELSE """ + _TRIM.format(x="desc_cell") + r""" END AS description,
    CASE WHEN """ + _BLANK.format(x="balance_cell") + r""" THEN NULL ELSE balance_cell END AS balance,
    CASE WHEN """ + _BLANK.format(x="type_cell") + r""" THEN NULL ELSE type_cell END AS txn_type,
    (""" + " AND ".join(
        "({p} IS NULL OR {b})".format(p=p, b=_BLANK.format(x=c))
        for p, c in (("date_pos", "date_cell"), ("description_pos", "desc_cell"), ("amount_pos", "amount_cell"),
                     ("debit_pos", "debit_cell"), ("credit_pos", "credit_cell"), ("balance_pos", "balance_cell"),
                     ("type_pos", "type_cell"))
    ) + r""") AS is_blank
  FROM dated
),
judged AS (
  SELECT *, CASE WHEN is_blank THEN 'blank' WHEN txn_ts IS NULL THEN 'bad_date' WHEN amount IS NULL THEN 'bad_amount'
    WHEN description IS NULL THEN 'bad_description' END AS reason
  FROM parsed
)
"""

RESOLVE_STATEMENT_COLUMNS_SQL = INGEST_CTE + """
SELECT file_id, date_pos, description_pos, amount_pos, debit_pos, credit_pos, missing_roles FROM resolved
"""

DROP_BLANK_LINES_SQL = INGEST_CTE + "SELECT file_id, line_no FROM judged WHERE len(missing_roles) = 0 AND NOT is_blank"

PARSE_STATEMENT_DATES_SQL = INGEST_CTE + "SELECT file_id, line_no, raw_date, txn_ts FROM judged WHERE date_pos IS NOT NULL"

PARSE_STATEMENT_AMOUNTS_SQL = INGEST_CTE + """
SELECT file_id, line_no, raw_amount, amount FROM judged WHERE amount_pos IS NOT NULL OR debit_pos IS NOT NULL
"""

CLEAN_DESCRIPTIONS_SQL = INGEST_CTE + "SELECT file_id, line_no, description FROM judged WHERE description_pos IS NOT NULL"

INGEST_STATEMENTS_SQL = INGEST_CTE + """
SELECT file_id, line_no, account_id, txn_ts, description, amount, balance, txn_type
FROM judged WHERE status = 'ok' AND reason IS NULL
"""

INGEST_AUDIT_SQL = INGEST_CTE + """
, counts AS (
  SELECT file_id, count(*) AS lines_read,
    count(*) FILTER (WHERE reason = 'blank') AS blank, count(*) FILTER (WHERE reason = 'bad_date') AS bad_date,
    count(*) FILTER (WHERE reason = 'bad_amount') AS bad_amount, count(*) FILTER (WHERE reason = 'bad_description') AS bad_description,
    count(*) FILTER (WHERE reason IS NULL) AS kept
  FROM judged GROUP BY file_id
)
SELECT s.file_id, s.file_name, s.status, CAST(coalesce(c.lines_read, 0) AS BIGINT) AS lines_read,
  CAST(CASE WHEN s.status = 'ok' THEN coalesce(c.blank, 0) ELSE 0 END AS BIGINT) AS blank,
  CAST(CASE WHEN s.status = 'ok' THEN coalesce(c.bad_date, 0) ELSE 0 END AS BIGINT) AS bad_date,
  CAST(CASE WHEN s.status = 'ok' THEN coalesce(c.bad_amount, 0) ELSE 0 END AS BIGINT) AS bad_amount,
  CAST(CASE WHEN s.status = 'ok' THEN coalesce(c.bad_description, 0) ELSE 0 END AS BIGINT) AS bad_description,
  CAST(CASE WHEN s.status = 'ok' THEN coalesce(c.kept, 0) ELSE 0 END AS BIGINT) AS kept
FROM status s LEFT JOIN counts c USING (file_id)
"""

CATEGORY_MONTH_SPEND_SQL = PROFILE_CTE + """
SELECT account_id, CAST(date_trunc('month', posted_at) AS DATE) AS month, category, count(*) AS txn_count,
  CAST(sum(-amount) AS DECIMAL(18,2)) AS expense
FROM priced WHERE amount < 0 GROUP BY ALL
"""

SPENDING_ANOMALIES_SQL = PROFILE_CTE + """
, spent AS (
  SELECT *, median((-amount * 100)::DOUBLE) OVER (PARTITION BY account_id, category) / 100 AS usual_amount FROM priced WHERE amount < 0
)
SELECT entry_id, account_id, posted_at, description, category, amount, usual_amount, -amount::DOUBLE / usual_amount AS times_usual
FROM spent WHERE -amount > 5 * usual_amount::DECIMAL(21,3)
"""

UPSERT_FORECAST_SQL = TRAJECTORY_CTE + """
, traj AS (SELECT account_id, list(""" + _STATE_NAME.format(x="state") + """ ORDER BY step) AS names FROM states GROUP BY account_id),
adv1 AS (SELECT state_name, rank, arg_min(advice_text, advice_id) AS advice_text FROM state_advice GROUP BY state_name, rank),
adv AS (SELECT state_name, list(advice_text ORDER BY rank) AS advice FROM adv1 GROUP BY state_name)
SELECT 'ledger_run' AS run_id, fc.account_id, """ + _STATE_NAME.format(x="fc.cur") + """ AS current_state,
  """ + _STATE_NAME.format(x="fc.nxt") + """ AS predicted_next_state,
  to_json([[fc.p00, fc.p01, fc.p02], [fc.p10, fc.p11, fc.p12], [fc.p20, fc.p21, fc.p22]])::VARCHAR AS transition_probs_json,
  to_json(traj.names)::VARCHAR AS forecast_states_json,
  to_json([fc.pi0, fc.pi1, fc.pi2])::VARCHAR AS stationary_dist_json,
  to_json(coalesce(adv.advice, []::VARCHAR[]))::VARCHAR AS recommendations_json
FROM fc JOIN traj USING (account_id)
LEFT JOIN adv ON adv.state_name = """ + _STATE_NAME.format(x="fc.cur") + """
"""

RECURRING_PAYMENTS_SQL = PROFILE_CTE + """
, paid AS (SELECT DISTINCT account_id, category, -amount AS payment, date_trunc('month', posted_at)::DATE AS m FROM priced WHERE amount < 0),
runs AS (
  SELECT *, m - to_months(row_number() OVER (PARTITION BY account_id, category, payment ORDER BY m)::INTEGER) AS start FROM paid
),
latest AS (SELECT account_id, date_trunc('month', max(posted_at))::DATE AS last FROM priced GROUP BY 1)
SELECT account_id, category, payment::DECIMAL(18,2) AS payment, min(m) AS first_month, max(m) AS last_month, count(*)::INTEGER AS months,
  max(m) = any_value(last) AS active
FROM runs JOIN latest USING (account_id) GROUP BY account_id, category, payment, start HAVING count(*) >= 3
"""

# Every account is scored anew for each cut, from its scaled entries.
SPENDING_CUT_NEEDED_SQL = "WITH today AS (" + PROFILE_CTE + """
SELECT account_id, risk_score, risk_level FROM prof WHERE risk_level <> 'Low Risk'
), cuts AS (WITH """ + LEDGER_CTES.strip().replace("priced AS", "uncut AS") + """, priced AS (
  SELECT entry_id, {'account': u.account_id, 'cut': c.range} AS account_id, posted_at, category,
    (CASE WHEN amount < 0 AND category IN ('Shopping', 'Entertainment', 'Food & Dining') THEN amount * (100 - c.range) ELSE amount * 100 END
    )::DECIMAL(30,4) * 0.01::DECIMAL(3,2) AS amount
  FROM uncut u SEMI JOIN today USING (account_id) CROSS JOIN range(1, 101) c
), """ + AGGREGATE_CTES.replace("DECIMAL(18,2)", "DECIMAL(30,4)") + """
SELECT account_id.account AS account_id, account_id.cut AS cut_percent, risk_score, risk_level FROM prof
)
SELECT t.account_id, any_value(t.risk_score) AS risk_score, any_value(t.risk_level) AS risk_level, min(c.cut_percent)::INTEGER AS cut_percent,
  arg_min(c.risk_score, c.cut_percent) AS new_score, arg_min(c.risk_level, c.cut_percent) AS new_level
FROM today t LEFT JOIN cuts c ON c.account_id = t.account_id
  AND (c.risk_level = 'Low Risk' OR (c.risk_level = 'Moderate Risk' AND t.risk_level = 'High Risk'))
GROUP BY t.account_id
"""

SUGGEST_TRAINING_PHRASES_SQL = PROFILE_CTE + r"""
, known AS (SELECT DISTINCT unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word FROM labelled_phrases),
tokens AS (
  SELECT entry_id, word, row_number() OVER (PARTITION BY entry_id ORDER BY place) AS place
  FROM (SELECT entry_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM (SELECT entry_id, regexp_extract_all(lower(description), '[a-z]+') AS w FROM priced))
  WHERE length(word) > 1
),
new AS (SELECT *, place - row_number() OVER (PARTITION BY entry_id ORDER BY place) AS run FROM tokens ANTI JOIN known USING (word)),
found AS (SELECT DISTINCT entry_id, phrase FROM (SELECT entry_id, string_agg(word, ' ' ORDER BY place) AS phrase FROM new GROUP BY entry_id, run)),
tags AS (SELECT phrase, category, count(*) AS n FROM found JOIN priced USING (entry_id) WHERE category IS NOT NULL GROUP BY ALL)
SELECT phrase, count(*) AS n_entries, count(DISTINCT account_id) AS n_accounts,
  (SELECT t.category FROM tags t WHERE t.phrase = f.phrase ORDER BY t.n DESC, t.category LIMIT 1) AS category
FROM found f JOIN priced USING (entry_id) GROUP BY phrase
"""

CHECK_STATEMENT_BALANCES_SQL = INGEST_CTE + """
, kept AS (SELECT file_id, line_no, amount, """ + _AMOUNT.format(x="balance") + """ AS balance FROM judged WHERE status = 'ok' AND reason IS NULL),
pairs AS (SELECT *, lag(balance) OVER (PARTITION BY file_id ORDER BY line_no) + amount AS expected FROM kept WHERE balance IS NOT NULL)
SELECT file_id, line_no, amount, balance, expected::DECIMAL(18,2) AS expected, (balance - expected)::DECIMAL(18,2) AS difference
FROM pairs WHERE balance <> expected
"""
