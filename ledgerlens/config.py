"""Fixed vocabularies, thresholds and weights used across the library.

These values define the product's rules: the category names, the risk
score's breakpoints and weights, and the state chain's base matrix and
adjustments. They are plain data so that callers can read them and tests
can check against them.
"""

from __future__ import annotations

# The 14 transaction categories, in their canonical order (index 0 to 13).
CATEGORIES = (
    "Food & Dining",
    "Transport",
    "Shopping",
    "Bills & Utilities",
    "Entertainment",
    "Healthcare",
    "Education",
    "Salary & Income",
    "Investment",
    "EMI & Loan",
    "Transfer",
    "ATM & Cash",
    "Insurance",
    "Other",
)

INCOME_CATEGORY = "Salary & Income"
LOAN_CATEGORY = "EMI & Loan"
INVESTMENT_CATEGORY = "Investment"
# Categories whose spending counts as discretionary.
DISCRETIONARY_CATEGORIES = ("Shopping", "Entertainment", "Food & Dining")

# Piecewise-linear breakpoints (ratio, score) of the expense and debt scores;
# the score stays at the last value beyond the last point.
EXPENSE_POINTS = ((0.0, 0.0), (0.50, 20.0), (0.75, 55.0), (1.20, 100.0))
DEBT_POINTS = ((0.0, 0.0), (0.30, 25.0), (0.40, 60.0), (0.80, 100.0))

# Step scores: (lower bound, score) for the savings rate, best step first;
# a rate below every bound scores SAVINGS_FLOOR_SCORE.
SAVINGS_STEPS = ((0.30, 5.0), (0.20, 20.0), (0.10, 45.0), (0.0, 70.0))
SAVINGS_FLOOR_SCORE = 90.0
# Step scores: (upper bound, score) for the discretionary share.
DISCRETIONARY_STEPS = ((0.20, 10.0), (0.35, 40.0))
DISCRETIONARY_CEILING_SCORE = 80.0
# Step scores: (upper bound, score) for the share of negative months.
CONSISTENCY_STEPS = ((0.10, 5.0), (0.25, 40.0), (0.50, 70.0))
CONSISTENCY_CEILING_SCORE = 95.0

# Weights of the five sub-scores, in dimension order.
DIMENSIONS = ("Expense", "Savings", "Debt", "Discretionary", "Consistency")
WEIGHTS = (0.35, 0.30, 0.20, 0.10, 0.05)
# Investment bonus: min(BONUS_CAP, BONUS_PER_RATE * investment_rate).
BONUS_CAP = 15.0
BONUS_PER_RATE = 50.0
# Stand-in denominator factor when an account has no income.
NO_INCOME_FACTOR = "1.01"

# Risk bands: (upper bound of the rounded score, level, colour).
RISK_BANDS = ((30.0, "Low Risk", "green"), (60.0, "Moderate Risk", "orange"))
TOP_BAND = ("High Risk", "red")

# Financial states of the forecast chain, by index.
STATES = ("Stable", "Moderate Risk", "High Risk")
STATE_UPPER_BOUNDS = (30.0, 60.0)
# Base transition matrix, rows from state 0, 1, 2.
BASE_MATRIX = (
    (0.70, 0.25, 0.05),
    (0.30, 0.50, 0.20),
    (0.10, 0.35, 0.55),
)
# Matrix adjustments: (ratio, comparison, bound, ((from, to, added), ...)).
MATRIX_ADJUSTMENTS = (
    ("savings_rate", ">", 0.30, ((0, 0, 0.10), (1, 0, 0.15), (2, 0, 0.10))),
    ("savings_rate", "<", 0.0, ((0, 1, 0.15), (1, 2, 0.20), (2, 2, 0.15))),
    ("expense_ratio", ">", 0.90, ((0, 2, 0.10), (1, 2, 0.20), (2, 2, 0.15))),
    ("expense_ratio", "<", 0.50, ((0, 0, 0.10), (1, 0, 0.10))),
    ("debt_ratio", ">", 0.50, ((0, 1, 0.10), (1, 2, 0.15), (2, 2, 0.10))),
    ("debt_ratio", "<", 0.10, ((1, 0, 0.10), (2, 1, 0.10))),
)
CLIP_LOW, CLIP_HIGH = 0.01, 0.99
FORECAST_STEPS = 6
# Edges of the state diagram other than self-loops need at least this probability.
EDGE_MIN_PROBABILITY = 0.05
# Probabilities closer than this count as tied; ties go to the lower state.
TIE_TOLERANCE = 1e-12

# Placeholder descriptions that mean "no description" (compared ignoring case).
PLACEHOLDER_DESCRIPTIONS = ("nan", "n/a", "na", "null", "none")
# Statement file extensions the ingest accepts.
STATEMENT_EXTENSIONS = (".csv", ".xlsx", ".xls")

# Text classifier settings.
VOCABULARY_SIZE = 8000
NGRAM_MAX = 3
NAIVE_BAYES_ALPHA = 0.1
HOLDOUT_FRACTION = 0.2
SPLIT_SEED = 42
LOW_ACCURACY = 0.70
LOGISTIC_MAX_ITER = 1000

# Display width of shortened descriptions in ledger listings.
LISTING_WIDTH = 36
# Spending categories below this share of expense roll up into one Other row.
ROLLUP_SHARE = 0.02
