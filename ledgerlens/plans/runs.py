"""Building and storing analysis runs: the five run tables from a categorised ledger.

A run is identified by ``run_id`` and ``created_at`` columns on the ledger, so
one pass can build many runs at once (for example one per month): every
aggregate is keyed by (run_id, created_at, account_id).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import money, strip_unicode_space, weekday_name
from ledgerlens.operators import forecast as fc
from ledgerlens.operators import reports as rp
from ledgerlens.operators import risk as rk
from ledgerlens.sources.store import RunStore, restated_accounts

RUN_KEYS = ("run_id", "created_at", "account_id")


def now_second() -> dt.datetime:
    """The current time to the second, used as a run's created_at."""
    return dt.datetime.now().replace(microsecond=0)


def with_run(ledger: DataFrame, run_id: str, created_at: dt.datetime) -> DataFrame:
    """Tag every row of ``ledger`` with one run id and creation time."""
    # Cast from text so the wall-clock time is kept whatever the session time zone.
    created = F.lit(created_at.isoformat(sep=" ")).cast("timestamp_ntz")
    return ledger.select("*", F.lit(run_id).alias("run_id"), created.alias("created_at"))


def transactions_table(ledger: DataFrame) -> DataFrame:
    """Rows to store: those with a non-blank description; confidence 0 when not given."""
    described = ledger.where(F.col("description").isNotNull() & (strip_unicode_space(F.col("description")) != ""))
    confidence = F.col("confidence") if "confidence" in ledger.columns else F.lit(None).cast("double")
    ts = F.col("posted_at")
    return described.select(
        "run_id",
        "entry_id",
        "account_id",
        F.to_date(ts).alias("txn_date"),
        "description",
        "amount",
        "category",
        F.coalesce(confidence, F.lit(0.0)).alias("confidence"),
        F.abs("amount").alias("abs_amount"),
        (F.col("amount") < 0).alias("is_expense"),
        F.date_format(ts, "yyyy-MM").alias("month_str"),
        weekday_name(ts).alias("day_of_week"),
        "created_at",
    )


def category_summary_table(ledger: DataFrame) -> DataFrame:
    """Category summary rows of every run in ``ledger``."""
    slim = ledger.select(*RUN_KEYS, "amount", "category")
    return rp.category_summary(rp.category_totals(slim, RUN_KEYS), RUN_KEYS)


def _json_codes(insights: Column, lst: str | None) -> Column:
    return F.to_json(rk.codes_of(insights, lst))


def risk_table(profiles: DataFrame, filename: Column) -> DataFrame:
    """One row per scored account of each run, insights and factors as JSON arrays of rule codes."""
    scored = profiles.where(F.col("risk_score").isNotNull())
    with_ins = scored.withColumn("_ins", rk.insights_array(scored))
    return with_ins.select(
        "run_id",
        "account_id",
        filename.alias("filename"),
        "total_income",
        "total_expense",
        money(F.col("total_income") - F.col("total_expense")).alias("net_savings"),
        "total_emi",
        "total_investment",
        "expense_ratio",
        "savings_rate",
        "debt_ratio",
        "investment_rate",
        "risk_score",
        "risk_level",
        _json_codes(F.col("_ins"), None).alias("insights_json"),
        _json_codes(F.col("_ins"), "risk").alias("risk_factors_json"),
        _json_codes(F.col("_ins"), "positive").alias("positive_factors_json"),
        "created_at",
    )


def forecast_table(profiles: DataFrame, advice: DataFrame) -> DataFrame:
    """One row per forecast account of each run, matrix, trajectory, equilibrium and advice as JSON."""
    forecast = fc.with_forecast(profiles, RUN_KEYS)
    advised = fc.attach_advice(forecast, advice, first=None)
    return advised.select(
        "run_id",
        "account_id",
        F.col("state_name").alias("current_state"),
        F.col("next_name").alias("predicted_next_state"),
        F.to_json(fc.matrix_column()).alias("transition_probs_json"),
        F.to_json(fc.forecast_state_names()).alias("forecast_states_json"),
        F.to_json(F.array("pi_stable", "pi_moderate", "pi_high")).alias("stationary_dist_json"),
        F.to_json("advice").alias("recommendations_json"),
        "created_at",
    )


def date_range(first: Column, last: Column) -> Column:
    """``dd MMM yyyy to dd MMM yyyy``."""
    return F.concat(F.date_format(first, "dd MMM yyyy"), F.lit(" to "), F.date_format(last, "dd MMM yyyy"))


def runs_table(totals: DataFrame, filename: Column) -> DataFrame:
    """One completed-run row per account of each run."""
    return totals.select(
        "run_id",
        "account_id",
        F.lit(None).cast("bigint").alias("file_id"),
        filename.alias("filename"),
        F.col("n_txn").cast("bigint").alias("row_count"),
        date_range(F.col("first_ts"), F.col("last_ts")).alias("date_range"),
        F.lit("completed").alias("status"),
        "created_at",
    )


def build_run_tables(ledger: DataFrame, advice: DataFrame, filename: str = "ledger_entries") -> dict[str, DataFrame]:
    """The five run tables for every run present in ``ledger``.

    ``ledger`` needs run_id, created_at, account_id, entry_id, posted_at,
    description, amount and category (confidence optional). The profiles are
    computed once and shared by the risk, forecast and run tables.
    """
    slim = ledger.select(*RUN_KEYS, "posted_at", "amount", "category")
    totals = rk.account_totals(rk.account_months(slim, RUN_KEYS), RUN_KEYS)
    profiles = rk.score_ratios(rk.settle(rk.financial_ratios(totals), RUN_KEYS), RUN_KEYS)
    name = F.lit(filename)
    return {
        "transactions": transactions_table(ledger),
        "category_summary": category_summary_table(ledger),
        "risk_assessments": risk_table(profiles, name),
        "markov_results": forecast_table(profiles, advice),
        "analysis_runs": runs_table(totals, name),
    }


def store_run(store: RunStore, tables: dict[str, DataFrame], shared: DataFrame | None = None, run_ids: list[str] | None = None) -> None:
    """Write a run's tables, ``analysis_runs`` last, and commit them together.

    Name the ``run_ids`` where a run may be without rows, so that it replaces its last version too.

    ``shared`` (the run's ledger, which every table reads) is kept in memory,
    spilling to disk, while the five tables are written, so it is computed once.
    """
    if shared is not None:
        shared.persist()
    try:
        store.write_run(tables, run_ids)
    finally:
        if shared is not None:
            shared.unpersist()


def restate_runs(store: RunStore, ledger: DataFrame, advice: DataFrame) -> DataFrame:
    """Bring every stored run up to date with ``ledger``; return the accounts whose figures changed.

    ``ledger`` holds the entries of all runs, as for :func:`build_run_tables`. Stored runs keep
    their ``created_at``, runs that the store lacks are added, and a run without entries
    loses its rows. Runs that come out the same in all five tables aren't written. The others
    change together, in one commit, so a restatement that fails midway changes nothing.
    """
    before = store.last_commit()
    created = store.read("analysis_runs").groupBy("run_id").agg(F.min("created_at").alias("_created"))
    dated = ledger.join(created, "run_id", "left").withColumn("created_at", F.coalesce("_created", "created_at")).drop("_created")
    dated = dated.persist()
    changed = store.differing_runs(build_run_tables(dated, advice)).persist()
    try:
        # Counted first: its size is then known to the joins below.
        if changed.count():
            store.write_run(build_run_tables(dated.join(changed, "run_id", "left_semi"), advice), changed)
    finally:
        changed.unpersist()
        dated.unpersist()
    return restated_accounts(store, before, store.last_commit())


def statement_run_id(file_name: Column, created_at: Column) -> Column:
    """File name without its last extension, first 20 characters ('run' if empty), '_' and yyyyMMdd_HHmmss."""
    stem = F.regexp_replace(file_name, r"\.[^.]*$", "")
    head = F.substring(stem, 1, 20)
    return F.concat(F.when(head == "", F.lit("run")).otherwise(head), F.lit("_"), F.date_format(created_at, "yyyyMMdd_HHmmss"))


def with_statement_run_ids(files: DataFrame) -> DataFrame:
    """``files`` with a ``run_id`` each.

    Of files that would share one, the lowest ``file_id`` keeps it, and the others' ends with
    their own ``file_id``.
    """
    named = files.withColumn("run_id", statement_run_id(F.col("file_name"), F.col("received_at")))
    first = named.groupBy("run_id").agg(F.min("file_id").alias("first_file"))
    own = F.when(F.col("file_id") == F.col("first_file"), F.col("run_id")).otherwise(F.concat_ws("_", "run_id", "file_id"))
    return named.join(first, "run_id").withColumn("run_id", own).drop("first_file")
