"""Every ledger, report, risk and forecast job agrees with its reference SQL run in DuckDB."""

import pytest

from ledgerlens import jobs
from ledgerlens.operators import reference_sql as sql
from ledgerlens.plans import reference_sql as run_sql
from tests.compare import assert_same_rows, duckdb_rows, tables_dir

CASES = [
    ("merge_ledger_entries", sql.MERGE_LEDGER_ENTRIES_SQL, ["entry_id"]),
    ("calendar_columns", sql.CALENDAR_COLUMNS_SQL, ["entry_id"]),
    ("flow_direction", sql.FLOW_DIRECTION_SQL, ["entry_id"]),
    ("normalize_text", sql.NORMALIZE_TEXT_SQL, ["description"]),
    ("statement_summary", sql.STATEMENT_SUMMARY_SQL, ["account_id"]),
    ("category_summary", sql.CATEGORY_SUMMARY_SQL, ["account_id", "category"]),
    ("category_share", sql.CATEGORY_SHARE_SQL, ["account_id", "category"]),
    ("monthly_net_flow", sql.MONTHLY_NET_FLOW_SQL, ["account_id", "month"]),
    ("negative_months", sql.NEGATIVE_MONTHS_SQL, ["account_id"]),
    ("weekday_month_spend", sql.WEEKDAY_MONTH_SPEND_SQL, ["account_id", "month", "day_index"]),
    ("monthly_trend", sql.MONTHLY_TREND_SQL, ["account_id", "month"]),
    ("monthly_comparison", sql.MONTHLY_COMPARISON_SQL, ["account_id", "month"]),
    ("spend_distribution", sql.SPEND_DISTRIBUTION_SQL, ["account_id", "category", "is_rollup"]),
    ("top_spend_categories", sql.TOP_SPEND_CATEGORIES_SQL, ["account_id", "rank"]),
    ("top_count_categories", sql.TOP_COUNT_CATEGORIES_SQL, ["account_id", "rank"]),
    ("ledger_listing", sql.LEDGER_LISTING_SQL, ["entry_id"]),
    ("risk_totals", sql.RISK_TOTALS_SQL, ["account_id"]),
    ("financial_ratios", sql.FINANCIAL_RATIOS_SQL, ["account_id"]),
    ("expense_risk", sql.EXPENSE_RISK_SQL, ["account_id"]),
    ("savings_risk", sql.SAVINGS_RISK_SQL, ["account_id"]),
    ("debt_risk", sql.DEBT_RISK_SQL, ["account_id"]),
    ("discretionary_risk", sql.DISCRETIONARY_RISK_SQL, ["account_id"]),
    ("consistency_risk", sql.CONSISTENCY_RISK_SQL, ["account_id"]),
    ("risk_score", sql.RISK_SCORE_SQL, ["account_id"]),
    ("risk_level", sql.RISK_LEVEL_SQL, ["account_id"]),
    ("score_accounts", sql.SCORE_ACCOUNTS_SQL, ["account_id"]),
    ("risk_breakdown", sql.RISK_BREAKDOWN_SQL, ["account_id", "dimension"]),
    ("portfolio_risk_levels", sql.PORTFOLIO_RISK_LEVELS_SQL, ["risk_level"]),
    ("current_state", sql.CURRENT_STATE_SQL, ["account_id"]),
    ("transition_matrix", sql.TRANSITION_MATRIX_SQL, ["account_id", "from_state", "to_state"]),
    ("next_state", sql.NEXT_STATE_SQL, ["account_id"]),
    ("long_run_distribution", sql.LONG_RUN_DISTRIBUTION_SQL, ["account_id"]),
    ("transition_edges", sql.TRANSITION_EDGES_SQL, ["account_id", "from_state", "to_state"]),
    ("recommendations", sql.RECOMMENDATIONS_SQL, ["account_id", "rank"]),
    ("category_month_spend", sql.CATEGORY_MONTH_SPEND_SQL, ["account_id", "month", "category"]),
    ("spending_anomalies", sql.SPENDING_ANOMALIES_SQL, ["entry_id"]),
    ("recurring_payments", sql.RECURRING_PAYMENTS_SQL, ["account_id", "category", "payment", "first_month"]),
    ("spending_cut_needed", sql.SPENDING_CUT_NEEDED_SQL, ["account_id"]),
    ("suggest_training_phrases", sql.SUGGEST_TRAINING_PHRASES_SQL, ["phrase"]),
    ("check_statement_balances", sql.CHECK_STATEMENT_BALANCES_SQL, ["file_id", "line_no"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, query, keys):
    folder = tables_dir(scale)
    result = getattr(jobs, name)(spark, folder)
    expected = duckdb_rows(query, folder)
    assert_same_rows(result, expected, keys)

MORE = [
    ("state_forecast", sql.STATE_FORECAST_SQL, ["account_id", "step"]),
    ("forecast_accounts", sql.FORECAST_ACCOUNTS_SQL, ["account_id"]),
    ("kpi_scorecard", sql.KPI_SCORECARD_SQL, ["account_id", "kpi"]),
    ("high_risk_accounts", sql.HIGH_RISK_ACCOUNTS_SQL, ["account_id"]),
    ("account_report", sql.ACCOUNT_REPORT_SQL, ["account_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,keys", MORE, ids=[c[0] for c in MORE])
def test_forecast_job_matches_reference_sql(spark, scale, name, query, keys):
    folder = tables_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), duckdb_rows(query, folder), keys)

INGEST = [
    ("resolve_statement_columns", sql.RESOLVE_STATEMENT_COLUMNS_SQL, ["file_id"]),
    ("drop_blank_lines", sql.DROP_BLANK_LINES_SQL, ["file_id", "line_no"]),
    ("parse_statement_dates", sql.PARSE_STATEMENT_DATES_SQL, ["file_id", "line_no"]),
    ("parse_statement_amounts", sql.PARSE_STATEMENT_AMOUNTS_SQL, ["file_id", "line_no"]),
    ("clean_descriptions", sql.CLEAN_DESCRIPTIONS_SQL, ["file_id", "line_no"]),
    ("ingest_audit", sql.INGEST_AUDIT_SQL, ["file_id"]),
    ("ingest_statements", sql.INGEST_STATEMENTS_SQL, ["file_id", "line_no"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,keys", INGEST, ids=[c[0] for c in INGEST])
def test_ingest_job_matches_reference_sql(spark, scale, name, query, keys):
    folder = tables_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), duckdb_rows(query, folder), keys)


RUNS = [
    ("write_transactions", run_sql.WRITE_TRANSACTIONS_SQL, ["entry_id"]),
    ("write_category_summary", run_sql.WRITE_CATEGORY_SUMMARY_SQL, ["account_id", "category"]),
    ("store_analysis_run", run_sql.STORE_ANALYSIS_RUN_SQL, ["table_name"]),
    ("score_statement_files", run_sql.SCORE_STATEMENT_FILES_SQL, ["file_id"]),
    ("register_run", run_sql.REGISTER_RUN_SQL, ["file_id"]),
    ("upsert_risk", run_sql.UPSERT_RISK_SQL, ["account_id"]),
    ("upsert_forecast", sql.UPSERT_FORECAST_SQL, ["account_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,keys", RUNS, ids=[c[0] for c in RUNS])
def test_run_job_matches_reference_sql(spark, scale, name, query, keys):
    folder = tables_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), duckdb_rows(query, folder), keys)


@pytest.mark.parametrize(
    "name,query,keys",
    [
        ("monthly_comparison", sql.MONTHLY_COMPARISON_SQL, ["account_id", "month"]),
        ("weekday_month_spend", sql.WEEKDAY_MONTH_SPEND_SQL, ["account_id", "month", "day_index"]),
        ("parse_statement_dates", sql.PARSE_STATEMENT_DATES_SQL, ["file_id", "line_no"]),
        ("register_run", run_sql.REGISTER_RUN_SQL, ["file_id"]),
    ],
)
def test_results_do_not_depend_on_session_time_zone(spark, name, query, keys):
    folder = tables_dir("sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same_rows(getattr(jobs, name)(spark, folder), duckdb_rows(query, folder), keys)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
