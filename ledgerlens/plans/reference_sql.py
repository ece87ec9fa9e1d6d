"""Reference SQL (DuckDB dialect) for the naive Bayes classifier path.

Each constant is a full query over the input tables registered as views
under their own names. Tests run them in DuckDB and compare with the Spark
jobs: training (corpus, n-grams, vocabulary, TF-IDF, weights), scoring of
distinct descriptions, the income override and the reports built on the
predicted categories.
"""

from ledgerlens.operators.reference_sql import (
    AGGREGATE_CTES,
    CATEGORY_CTE,
    CATEGORY_TAIL,
    INGEST_CTE,
    LEDGER_CTES,
    PROFILE_CTE,
)

# Training: corpus, n-grams, vocabulary with idf, unit TF-IDF weights and the
# naive Bayes weights and biases (model rows: category, term, weight; bias rows have term NULL).
NAIVE_BAYES_CTE = r"""
cats(name) AS (VALUES ('Food & Dining'), ('Transport'), ('Shopping'), ('Bills & Utilities'),
  ('Entertainment'), ('Healthcare'), ('Education'), ('Salary & Income'), ('Investment'),
  ('EMI & Loan'), ('Transfer'), ('ATM & Cash'), ('Insurance'), ('Other')),
corpus AS (
  SELECT phrase_id, trim(regexp_replace(lower(text), '[^a-z]+', ' ', 'g')) AS text, category AS label
  FROM labelled_phrases
),
ctok AS (SELECT phrase_id, regexp_extract_all(text, '[a-z]{2,}') AS t FROM corpus),
cgrams AS (
  SELECT phrase_id, array_to_string(t[i:i + n - 1], ' ') AS term
  FROM (SELECT phrase_id, t, n, unnest(range(1, len(t) - n + 2)) AS i
        FROM ctok, (VALUES (1), (2), (3)) v(n) WHERE len(t) >= n)
),
ccounts AS (SELECT phrase_id, term, count(*) AS c FROM cgrams GROUP BY ALL),
ndocs AS (SELECT count(*)::DOUBLE AS n FROM corpus),
vocab AS (
  SELECT term, total_count, df, ln((1 + n) / (1 + df)) + 1 AS idf,
    CAST(row_number() OVER (ORDER BY total_count DESC, term) AS INTEGER) AS rank
  FROM (SELECT term, sum(c) AS total_count, count(*) AS df FROM ccounts GROUP BY term
        ORDER BY total_count DESC, term LIMIT 8000), ndocs
),
craw AS (SELECT c.phrase_id, c.term, (1 + ln(c.c)) * v.idf AS raw FROM ccounts c JOIN vocab v USING (term)),
tfidf AS (SELECT phrase_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY phrase_id)) AS weight FROM craw),
sums AS (SELECT corpus.label, tfidf.term, sum(tfidf.weight) AS s FROM tfidf JOIN corpus USING (phrase_id) GROUP BY ALL),
grid AS (
  SELECT cats.name AS category, vocab.term, coalesce(sums.s, 0.0) AS s
  FROM cats CROSS JOIN vocab LEFT JOIN sums ON sums.label = cats.name AND sums.term = vocab.term
),
gtot AS (SELECT category, sum(s) AS st FROM grid GROUP BY category),
vsize AS (SELECT count(*)::DOUBLE AS v FROM vocab),
model AS (
  SELECT g.category, g.term, ln((g.s + 0.1) / (t.st + 0.1 * vsize.v)) AS weight
  FROM grid g JOIN gtot t USING (category), vsize
  UNION ALL
  SELECT label, NULL, ln(count(*) / any_value(n)) FROM corpus, ndocs WHERE label IN (SELECT name FROM cats) GROUP BY label
)
"""

# Scoring of the texts in CTE ``texts(text)`` (already normalised): probabilities,
# top category (ties to the alphabetically first name) and top probability.
SCORE_CTE = r"""
ttok AS (SELECT text, regexp_extract_all(text, '[a-z]{2,}') AS t FROM texts),
tgrams AS (
  SELECT text, array_to_string(t[i:i + n - 1], ' ') AS term
  FROM (SELECT text, t, n, unnest(range(1, len(t) - n + 2)) AS i
        FROM ttok, (VALUES (1), (2), (3)) v(n) WHERE len(t) >= n)
),
tcounts AS (SELECT text, term, count(*) AS c FROM tgrams GROUP BY ALL),
traw AS (SELECT c.text, c.term, (1 + ln(c.c)) * v.idf AS raw FROM tcounts c JOIN vocab v USING (term)),
tnorm AS (SELECT text, sqrt(sum(raw * raw)) AS nrm FROM traw GROUP BY text),
tdot AS (
  SELECT r.text, m.category, sum(r.raw * m.weight) AS dot
  FROM traw r JOIN model m ON m.term = r.term GROUP BY ALL
),
tscore AS (
  SELECT x.text, b.category, b.weight + coalesce(d.dot / n.nrm, 0.0) AS score
  FROM texts x CROSS JOIN (SELECT category, weight FROM model WHERE term IS NULL) b
  LEFT JOIN tdot d ON d.text = x.text AND d.category = b.category
  LEFT JOIN tnorm n ON n.text = x.text
),
tmax AS (SELECT text, category, score, exp(score - max(score) OVER (PARTITION BY text)) AS e FROM tscore),
tprob AS (SELECT text, category, score, e / sum(e) OVER (PARTITION BY text) AS p FROM tmax),
text_scores AS (
  SELECT text, category, p AS top_probability FROM tprob
  QUALIFY row_number() OVER (PARTITION BY text ORDER BY score DESC, category) = 1
)
"""

LABELLED_CORPUS_SQL = "WITH " + NAIVE_BAYES_CTE + """
SELECT c.phrase_id, c.text, c.label,
  CAST(CASE c.label WHEN 'Food & Dining' THEN 0 WHEN 'Transport' THEN 1 WHEN 'Shopping' THEN 2
    WHEN 'Bills & Utilities' THEN 3 WHEN 'Entertainment' THEN 4 WHEN 'Healthcare' THEN 5 WHEN 'Education' THEN 6
    WHEN 'Salary & Income' THEN 7 WHEN 'Investment' THEN 8 WHEN 'EMI & Loan' THEN 9 WHEN 'Transfer' THEN 10
    WHEN 'ATM & Cash' THEN 11 WHEN 'Insurance' THEN 12 WHEN 'Other' THEN 13 END AS INTEGER) AS label_index
FROM corpus c
"""

WORD_NGRAMS_SQL = "WITH " + NAIVE_BAYES_CTE + "SELECT phrase_id, term, c AS count FROM ccounts"

FIT_VOCABULARY_SQL = "WITH " + NAIVE_BAYES_CTE + "SELECT term, total_count, df, idf, rank FROM vocab"

TFIDF_FEATURES_SQL = "WITH " + NAIVE_BAYES_CTE + "SELECT phrase_id, term, weight FROM tfidf"

TRAIN_NAIVE_BAYES_SQL = "WITH " + NAIVE_BAYES_CTE + "SELECT category, term, weight FROM model"

CLASSIFY_DESCRIPTIONS_SQL = "WITH " + NAIVE_BAYES_CTE + """,
descs AS (SELECT DISTINCT description FROM ledger_entries WHERE description IS NOT NULL),
texts AS (SELECT DISTINCT trim(regexp_replace(lower(description), '[^a-z]+', ' ', 'g')) AS text FROM descs),
""" + SCORE_CTE + """
SELECT d.description, s.category, round_even(round(s.top_probability * 100.0 * 10.0, 6), 0) / 10.0 AS confidence
FROM descs d JOIN text_scores s ON s.text = trim(regexp_replace(lower(d.description), '[^a-z]+', ' ', 'g'))
"""

# The priced ledger with naive Bayes categories: predicted, then money in forced to
# income; the risk and category CTEs then run on it unchanged.
CLASSIFIED_PROFILE_CTE = (
    "\nWITH " + NAIVE_BAYES_CTE.strip() + ",\n" + LEDGER_CTES.strip().replace("priced AS (", "priced0 AS (", 1) + """,
texts AS (SELECT DISTINCT trim(regexp_replace(lower(coalesce(description, '')), '[^a-z]+', ' ', 'g')) AS text FROM priced0),
""" + SCORE_CTE.strip() + """,
priced AS (
  SELECT p.entry_id, p.account_id, p.posted_at, p.description, p.amount,
    CASE WHEN p.amount > 0 THEN 'Salary & Income' ELSE s.category END AS category,
    s.category AS predicted_category, s.top_probability
  FROM priced0 p JOIN text_scores s ON s.text = trim(regexp_replace(lower(coalesce(p.description, '')), '[^a-z]+', ' ', 'g'))
),
""" + AGGREGATE_CTES
)

INCOME_OVERRIDE_SQL = CLASSIFIED_PROFILE_CTE + "SELECT entry_id, amount, predicted_category, category FROM priced"

MEAN_CONFIDENCE_SQL = CLASSIFIED_PROFILE_CTE + """
SELECT account_id, count(*) AS n_classified, avg(top_probability * 100.0) AS mean_confidence
FROM priced WHERE description IS NOT NULL GROUP BY account_id
"""

CLASSIFIED_CATEGORY_SUMMARY_SQL = CLASSIFIED_PROFILE_CTE + CATEGORY_TAIL + (
    "SELECT account_id, category, txn_count, total_amount, avg_amount, percentage FROM catsum"
)

CLASSIFIED_RISK_SCORE_SQL = CLASSIFIED_PROFILE_CTE + (
    "SELECT account_id, debt_ratio, discretionary_ratio, risk_score, risk_level FROM prof"
)


# Rows one run stores: priced ledger rows whose description is not blank.
_DESCRIBED = (
    "description IS NOT NULL AND regexp_replace(description, "
    r"'^[\s\x{0B}\x{85}\p{Z}\x{FEFF}]+|[\s\x{0B}\x{85}\p{Z}\x{FEFF}]+$', '', 'g') <> ''"
)

WRITE_TRANSACTIONS_SQL = PROFILE_CTE + """
SELECT 'ledger_run' AS run_id, entry_id, account_id, CAST(posted_at AS DATE) AS txn_date, description, amount, category,
  0.0::DOUBLE AS confidence, abs(amount) AS abs_amount, amount < 0 AS is_expense, strftime(posted_at, '%Y-%m') AS month_str,
  strftime(posted_at, '%A') AS day_of_week
FROM priced WHERE """ + _DESCRIBED

WRITE_CATEGORY_SUMMARY_SQL = CATEGORY_CTE + """
SELECT 'ledger_run' AS run_id, account_id, category, txn_count, total_amount, avg_amount, percentage FROM catsum
"""

STORE_ANALYSIS_RUN_SQL = CATEGORY_CTE + """
SELECT 'transactions' AS table_name, (SELECT count(*) FROM priced WHERE """ + _DESCRIBED + """) AS row_count
UNION ALL SELECT 'category_summary', (SELECT count(*) FROM catsum)
UNION ALL SELECT 'risk_assessments', (SELECT count(*) FROM prof WHERE risk_score IS NOT NULL)
UNION ALL SELECT 'markov_results', (SELECT count(*) FROM prof WHERE risk_score IS NOT NULL)
UNION ALL SELECT 'analysis_runs', (SELECT count(*) FROM prof)
"""

# One analysis per statement file: kept lines, naive Bayes categories with money
# in forced to income, then the risk CTEs with the file standing in for the account.
SCORE_STATEMENT_FILES_SQL = (
    "\nWITH " + NAIVE_BAYES_CTE.strip() + ",\n" + INGEST_CTE.strip()[len("WITH "):] + """,
kept AS (SELECT * FROM judged WHERE status = 'ok' AND reason IS NULL),
texts AS (SELECT DISTINCT trim(regexp_replace(lower(coalesce(description, '')), '[^a-z]+', ' ', 'g')) AS text FROM kept),
""" + SCORE_CTE.strip() + """,
priced AS (
  SELECT CAST(k.file_id AS VARCHAR) AS account_id, k.txn_ts AS posted_at, k.amount,
    CASE WHEN k.amount > 0 THEN 'Salary & Income' ELSE s.category END AS category
  FROM kept k JOIN text_scores s ON s.text = trim(regexp_replace(lower(coalesce(k.description, '')), '[^a-z]+', ' ', 'g'))
),
""" + AGGREGATE_CTES + """
SELECT CAST(account_id AS BIGINT) AS file_id, CAST(n_txn AS BIGINT) AS n_lines, risk_score, risk_level FROM prof
"""
)

REGISTER_RUN_SQL = INGEST_CTE + """
, kept AS (SELECT * FROM judged WHERE status = 'ok' AND reason IS NULL),
per AS (SELECT file_id, count(*) AS row_count, min(txn_ts) AS first_ts, max(txn_ts) AS last_ts FROM kept GROUP BY file_id)
SELECT s.file_id,
  CASE WHEN left(regexp_replace(s.file_name, '\\.[^.]*$', ''), 20) = '' THEN 'run'
    ELSE left(regexp_replace(s.file_name, '\\.[^.]*$', ''), 20) END || '_' || strftime(s.received_at, '%Y%m%d_%H%M%S') AS run_id,
  s.account_id, s.file_name AS filename, CAST(p.row_count AS BIGINT) AS row_count,
  strftime(p.first_ts, '%d %b %Y') || ' to ' || strftime(p.last_ts, '%d %b %Y') AS date_range,
  'completed' AS status, s.received_at AS created_at
FROM status s JOIN per p USING (file_id)
"""

# Fired insight codes per rule group, in group order: (code list, risk list, positive list).
_GROUPS = [
    [("expense_ratio > 0.90", "expense_critical", "risk"), ("expense_ratio > 0.75", "expense_high", "risk"),
     ("expense_ratio < 0.50", "expense_healthy", "positive")],
    [("savings_rate < 0", "savings_negative", "risk"), ("savings_rate < 0.10", "savings_very_low", "risk"),
     ("savings_rate < 0.20", "savings_below_target", "neither"), ("savings_rate >= 0.30", "savings_excellent", "positive"),
     ("TRUE", "savings_good", "positive")],
    [("debt_ratio > 0.50", "debt_very_high", "risk"), ("debt_ratio > 0.40", "debt_high", "risk"),
     ("debt_ratio > 0.30", "debt_moderate", "neither"), ("debt_ratio > 0", "debt_manageable", "positive"),
     ("TRUE", "debt_free", "positive")],
    [("discretionary_ratio > 0.40", "discretionary_high", "risk"), ("discretionary_ratio > 0.25", "discretionary_moderate", "neither")],
    [("investment_rate >= 0.15", "investment_strong", "positive"), ("investment_rate >= 0.05", "investment_regular", "positive"),
     ("investment_rate = 0", "investment_none", "risk")],
    [("negative_months > 0", "negative_cash_flow", "risk")],
]


def _codes(wanted: str | None) -> str:
    items = []
    for group in _GROUPS:
        whens = " ".join(
            f"WHEN {cond} THEN " + (f"'{code}'" if wanted in (None, lst) else "NULL") for cond, code, lst in group
        )
        items.append(f"CASE {whens} END")
    return "to_json(list_filter([" + ", ".join(items) + "], lambda x: x IS NOT NULL))"


UPSERT_RISK_SQL = PROFILE_CTE + f"""
SELECT 'ledger_run' AS run_id, account_id, total_income, total_expense,
  CAST(total_income - total_expense AS DECIMAL(18,2)) AS net_savings, expense_ratio, savings_rate, debt_ratio,
  investment_rate, risk_score, risk_level,
  {_codes(None)}::VARCHAR AS insights_json, {_codes('risk')}::VARCHAR AS risk_factors_json,
  {_codes('positive')}::VARCHAR AS positive_factors_json
FROM prof WHERE risk_score IS NOT NULL
"""
