"""Ready-to-run jobs: each takes a session and the folder holding the input tables.

Every job reads the whole input tables it names and returns a DataFrame; a
caller triggers it with an action or a write. Jobs that keep state (the run
store, the current ledger table, streams) write under the session's shared
checkpoint folder unless given a location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import normalize_text as normalize_column
from ledgerlens.operators import forecast as fc
from ledgerlens.operators import ledger as lg
from ledgerlens.operators import reports as rp
from ledgerlens.operators import risk as rk
from ledgerlens.plans.book import Book
from ledgerlens.sources.tables import LEDGER_FEED, read_table


def _book(spark: SparkSession, tables_dir: str) -> Book:
    return Book.from_tables(spark, tables_dir)


# ---------------------------------------------------------------- ledger


def merge_ledger_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ledger: the latest delivery of every entry of the feed."""
    from ledgerlens.sources.versioned import CurrentLedgerTable
    from ledgerlens.session import work_dir

    table = CurrentLedgerTable(spark, work_dir(spark, "current_ledger"))
    table.merge(read_table(spark, tables_dir, LEDGER_FEED), batch_id=0)
    return table.read()


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month, month label, weekday name and weekday index of every current entry."""
    current = lg.current_ledger(read_table(spark, tables_dir, LEDGER_FEED, "entry_id", "posted_at", "loaded_at"))
    return lg.calendar_columns(current).select("entry_id", "month", "month_label", "day_of_week", "day_index")


def flow_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every priced current entry is income, expense or zero, with its size."""
    priced = _book(spark, tables_dir).priced.select("entry_id", "account_id", "amount")
    return lg.flow_direction(priced).select("entry_id", "account_id", "flow", "is_expense", "abs_amount")


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct description of the feed with its normalised form."""
    feed = read_table(spark, tables_dir, LEDGER_FEED, "description")
    distinct = feed.where(F.col("description").isNotNull()).distinct()
    return distinct.select("description", normalize_column(F.col("description")).alias("normalized"))


# ---------------------------------------------------------------- reports


def statement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures per account: counts, income, expense, net, savings percent, dates, mean expense."""
    return rp.statement_summary(_book(spark, tables_dir).totals)


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense count, total, mean and share per account and category."""
    return _book(spark, tables_dir).category_summary


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's percent of an account's expense, ranked largest first."""
    return rp.category_share(_book(spark, tables_dir).category_totals)


def monthly_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed net flow per account and month with any priced entry."""
    return rp.monthly_net_flow(_book(spark, tables_dir).months)


def negative_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active months per account, those with negative net flow, and their share."""
    return rp.negative_months(_book(spark, tables_dir).totals)


def weekday_month_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense per account, month and weekday, all seven weekdays zero-filled: the heat map."""
    priced = _book(spark, tables_dir).priced.select("account_id", "posted_at", "amount")
    return rp.weekday_month_spend(priced)


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly income, expense and savings floored at zero, per account."""
    return rp.monthly_trend(_book(spark, tables_dir).months)


def monthly_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly income against expense per account, with signed savings and a deficit flag."""
    return rp.monthly_comparison(_book(spark, tables_dir).months)


def spend_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pie-chart split per account: categories of at least 2% of expense plus one roll-up row."""
    return rp.spend_distribution(_book(spark, tables_dir).category_summary)


def top_spend_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's ten largest spending categories by amount."""
    return rp.top_spend_categories(_book(spark, tables_dir).category_summary, 10)


def top_count_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's twelve most frequent spending categories."""
    return rp.top_count_categories(_book(spark, tables_dir).category_summary, 12)


def ledger_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every priced entry in date order per account, numbered, descriptions shortened."""
    priced = _book(spark, tables_dir).priced_described
    return rp.ledger_listing(priced).select(
        "account_id", "position", "entry_id", "posted_at", "short_description", "amount"
    )


# ---------------------------------------------------------------- risk


def risk_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account income, expense, net, loan, investment and discretionary totals."""
    return rk.risk_totals(_book(spark, tables_dir).totals)


def financial_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account expense, savings, debt, investment and discretionary ratios."""
    return _book(spark, tables_dir).profiles.select(
        "account_id", "expense_ratio", "savings_rate", "debt_ratio", "investment_rate", "discretionary_ratio",
        "income_imputed",
    )


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _book(spark, tables_dir).profiles.where(F.col("risk_score").isNotNull())


def expense_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense ratio and its piecewise-linear sub-score per scorable account."""
    return _scored(spark, tables_dir).select("account_id", F.col("expense_ratio").alias("ratio"), "expense_score")


def savings_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Savings rate and its step sub-score per scorable account."""
    return _scored(spark, tables_dir).select("account_id", F.col("savings_rate").alias("ratio"), "savings_score")


def debt_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debt ratio and its piecewise-linear sub-score per scorable account."""
    return _scored(spark, tables_dir).select("account_id", F.col("debt_ratio").alias("ratio"), "debt_score")


def discretionary_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discretionary share and its step sub-score per scorable account."""
    return _scored(spark, tables_dir).select(
        "account_id", F.col("discretionary_ratio").alias("ratio"), "discretionary_score"
    )


def consistency_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of negative months and its step sub-score per scorable account."""
    return _scored(spark, tables_dir).select("account_id", F.col("negative_share").alias("ratio"), "consistency_score")


def risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted raw score, investment bonus and the rounded 0-100 score per scorable account."""
    return _scored(spark, tables_dir).select("account_id", "raw_score", "bonus", "risk_score")


def risk_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk band and colour of each scorable account's rounded score."""
    return _scored(spark, tables_dir).select("account_id", "risk_score", "risk_level", "colour")


def score_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full rule-based risk profile of every account (nulls for all-zero accounts)."""
    return rk.score_accounts(_book(spark, tables_dir).profiles)


def risk_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered insights explaining each score, each a risk factor, a positive factor or neither."""
    return rk.risk_insights(_book(spark, tables_dir).profiles)


def risk_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five sub-scores of each account as dimension rows, for a radar chart."""
    return rk.risk_breakdown(_book(spark, tables_dir).profiles)


def kpi_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight headline figures per scored account with traffic-light statuses."""
    return fc.kpi_scorecard(_book(spark, tables_dir).forecast)


def high_risk_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-risk accounts with their risk factor codes and weakest dimension."""
    return rk.high_risk_accounts(_book(spark, tables_dir).profiles)


def portfolio_risk_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts and mean score per risk level across the book."""
    return rk.portfolio_risk_levels(_book(spark, tables_dir).profiles)


def risk_score_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of the risk score across the book."""
    return rk.risk_score_percentiles(_book(spark, tables_dir).profiles)


# ---------------------------------------------------------------- forecast


def current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored account's current financial state from its score."""
    return fc.current_state(_book(spark, tables_dir).forecast)


def transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored account's adjusted 3x3 state transition matrix as rows."""
    return fc.transition_matrix(_book(spark, tables_dir).forecast)


def next_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored account's next-month state probabilities and most likely state."""
    return fc.next_state(_book(spark, tables_dir).forecast)


def state_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored account's state distribution for now and the next six months."""
    return fc.state_forecast(_book(spark, tables_dir).forecast)


def long_run_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored account's equilibrium share of the three states."""
    return fc.long_run_distribution(_book(spark, tables_dir).forecast)


def state_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each scored account is improving, deteriorating or stable, explained."""
    return fc.state_outlook(_book(spark, tables_dir).forecast)


def transition_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of each scored account's state diagram, flagging the predicted move."""
    return fc.transition_edges(_book(spark, tables_dir).forecast)


def forecast_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One forecast row per scored account: states, probabilities, trajectory, equilibrium, outlook."""
    return fc.forecast_accounts(_book(spark, tables_dir).forecast)


def recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five advice lines for each scored account's current state."""
    book = _book(spark, tables_dir)
    return fc.recommendations(book.forecast, book.advice, first=5)


def account_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One headline row per scored account: totals, score, states, outlook and first five advice lines."""
    book = _book(spark, tables_dir)
    with_advice = fc.attach_advice(book.forecast, book.advice, first=5)
    return with_advice.select(
        "account_id",
        F.col("n_txn").cast("bigint").alias("n_txn"),
        "total_income",
        "total_expense",
        "risk_score",
        "risk_level",
        F.col("state_name").alias("current_state"),
        F.col("next_name").alias("next_state"),
        "outlook",
        "advice",
    )


# ---------------------------------------------------------------- classifier


def _phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlens.sources.tables import LABELLED_PHRASES

    return read_table(spark, tables_dir, LABELLED_PHRASES, "phrase_id", "text", "category")


def labelled_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised training texts with their labels and label positions."""
    from ledgerlens.plans import classifier as cl

    return cl.labelled_corpus(_phrases(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded hold-out flags, about 20% per category."""
    from ledgerlens.plans import classifier as cl

    return cl.stratified_split(_phrases(spark, tables_dir))


def word_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word 1- to 3-gram counts of every labelled phrase."""
    from ledgerlens.plans import classifier as cl

    return cl.word_ngram_counts(cl.labelled_corpus(_phrases(spark, tables_dir)))


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classifier vocabulary with document frequencies and idf."""
    from ledgerlens.plans import classifier as cl

    corpus = cl.labelled_corpus(_phrases(spark, tables_dir))
    return cl.fit_vocabulary(cl.word_ngram_counts(corpus), corpus.count())


def tfidf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-length sublinear TF-IDF weights of every labelled phrase."""
    from ledgerlens.plans import classifier as cl

    corpus = cl.labelled_corpus(_phrases(spark, tables_dir))
    counts = cl.word_ngram_counts(corpus)
    return cl.tfidf_features(counts, cl.fit_vocabulary(counts, corpus.count()))


def train_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes weights per category and term, plus a bias per category."""
    from ledgerlens.plans import classifier as cl

    return cl.train_naive_bayes(_phrases(spark, tables_dir)).weights


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression weights per category and term, plus an intercept per category."""
    from ledgerlens.plans import classifier as cl

    return cl.train_logistic(_phrases(spark, tables_dir)).weights


def holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy of the default classifier, flagged when below 70%."""
    from ledgerlens.plans import classifier as cl

    return cl.fit_default_classifier(_phrases(spark, tables_dir)).evaluation


def train_transaction_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the default classifier, keep its vocabulary and weights as tables, report per category."""
    from ledgerlens.plans import classifier as cl
    from ledgerlens.session import work_dir

    fitted = cl.fit_default_classifier(_phrases(spark, tables_dir))
    fitted.model.save(model_dir or work_dir(spark, "classifier"))
    counts = fitted.split.groupBy("category").agg(
        F.count_if(~F.col("is_test")).cast("bigint").alias("n_train"),
        F.count_if(F.col("is_test")).cast("bigint").alias("n_test"),
    )
    return counts.select(
        "category",
        "n_train",
        "n_test",
        F.lit(fitted.accuracy).cast("double").alias("holdout_accuracy"),
        F.lit(fitted.low).cast("boolean").alias("accuracy_low"),
    )


def classify_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes category and confidence for every distinct description of the feed."""
    from ledgerlens.plans import classifier as cl

    model = cl.train_naive_bayes(_phrases(spark, tables_dir))
    feed = read_table(spark, tables_dir, LEDGER_FEED, "description")
    distinct = feed.where(F.col("description").isNotNull()).distinct()
    return cl.classify_texts(distinct, "description", model).select("description", F.col("predicted_category").alias("category"), "confidence")


def _untagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current ledger without tags, written once: a classifier reads it for its texts and to attach results."""
    from ledgerlens.session import work_dir

    path = work_dir(spark, "current_ledger")
    priced = _book(spark, tables_dir).priced_described.drop("category")
    priced.write.parquet(path)
    return spark.read.schema(priced.schema).parquet(path)


def _nb_classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlens.plans import classifier as cl

    model = cl.train_naive_bayes(_phrases(spark, tables_dir))
    priced = _untagged(spark, tables_dir)
    return cl.income_override(cl.classify_texts(priced, "description", model))


def classify_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default (logistic) classifier over the current ledger, money in forced to income."""
    from ledgerlens.plans import classifier as cl

    fitted = cl.fit_default_classifier(_phrases(spark, tables_dir), check=False)
    priced = _untagged(spark, tables_dir)
    classified = cl.income_override(cl.classify_texts(priced, "description", fitted.model))
    return classified.select("entry_id", "account_id", "amount", "predicted_category", "category", "confidence")


def income_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes category of every priced entry, money in forced to income."""
    return _nb_classified(spark, tables_dir).select("entry_id", "amount", "predicted_category", "category")


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both classifiers judged on the same held-out phrases and customer-tagged expenses."""
    from ledgerlens.plans import classifier as cl

    tagged = _book(spark, tables_dir).priced_described.where("amount < 0").where(F.col("category").isin(*cl.CATEGORIES))
    return cl.compare_models(_phrases(spark, tables_dir), tagged)


def retrain_on_customer_tags(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Whether customers' tags up to June 2024 teach the categories better than the phrase corpus, judged on later entries."""
    from ledgerlens.plans import classifier as cl
    from ledgerlens.session import work_dir

    tagged = _book(spark, tables_dir).priced_described.where(F.col("category").isin(*cl.CATEGORIES))
    return cl.retrain_on_tags(tagged, _phrases(spark, tables_dir), "2024-07-01", model_dir or work_dir(spark, "retrained_classifier"))


def backtest_state_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast and observed chances of each month-to-month move between financial states, over all accounts."""
    from ledgerlens.operators import forecast as fc

    keys = ("account_id", "month")
    ledger = _book(spark, tables_dir).priced.withColumn("month", F.trunc("posted_at", "month"))
    return fc.backtest(fc.with_forecast(rk.risk_profiles(ledger, keys), keys))


def mean_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account count of classified entries and mean classifier confidence."""
    described = _nb_classified(spark, tables_dir).where(F.col("description").isNotNull())
    return described.groupBy("account_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_classified"),
        F.avg(F.col("top_probability") * F.lit(100.0)).alias("mean_confidence"),
    )


def classified_category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category summary with categories from the classifier instead of tags."""
    classified = _nb_classified(spark, tables_dir).select("account_id", "amount", "category")
    return rp.category_summary(rp.category_totals(classified))


def classified_risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk score and level with categories from the classifier instead of tags."""
    classified = _nb_classified(spark, tables_dir).select("account_id", "posted_at", "amount", "category")
    profiles = rk.risk_profiles(classified)
    return profiles.select("account_id", "debt_ratio", "discretionary_ratio", "risk_score", "risk_level")


# ---------------------------------------------------------------- statement ingest


def _statement_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    from ledgerlens.sources.tables import STATEMENT_FILES, STATEMENT_ROWS

    files = read_table(spark, tables_dir, STATEMENT_FILES, "file_id", "account_id", "file_name", "header", "received_at")
    lines = read_table(spark, tables_dir, STATEMENT_ROWS, "file_id", "line_no", "cells")
    return files, lines


def resolve_statement_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, description and amount column positions of every statement file."""
    from ledgerlens.operators import ingest as ig

    files, _ = _statement_tables(spark, tables_dir)
    return ig.resolve_columns(files).select(
        "file_id", "date_pos", "description_pos", "amount_pos", "debit_pos", "credit_pos", "missing_roles"
    )


def _all_parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlens.operators import ingest as ig

    files, lines = _statement_tables(spark, tables_dir)
    resolved = ig.resolve_columns(files)
    return ig.parsed_lines(lines, resolved.withColumn("complete", F.size("missing_roles") == 0))


def drop_blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a value in some kept column, for files whose roles all resolve."""
    from ledgerlens.operators import ingest as ig

    files, lines = _statement_tables(spark, tables_dir)
    complete = ig.resolve_columns(files).where(F.size("missing_roles") == 0)
    return ig.parsed_lines(lines, complete).where(~F.col("is_blank")).select("file_id", "line_no")


def parse_statement_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed date of every line of files with a date column."""
    parsed = _all_parsed_lines(spark, tables_dir)
    return parsed.where(F.col("date_pos").isNotNull()).select("file_id", "line_no", "raw_date", "txn_ts")


def parse_statement_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed signed amount of every line of files with an amount column."""
    parsed = _all_parsed_lines(spark, tables_dir)
    resolves = F.col("amount_pos").isNotNull() | F.col("debit_pos").isNotNull()
    return parsed.where(resolves).select("file_id", "line_no", "raw_amount", "amount")


def clean_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned description of every line of files with a description column."""
    parsed = _all_parsed_lines(spark, tables_dir)
    return parsed.where(F.col("description_pos").isNotNull()).select("file_id", "line_no", "description")


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per statement file: status, lines read, lines dropped per rule and lines kept."""
    from ledgerlens.operators import ingest as ig

    files, lines = _statement_tables(spark, tables_dir)
    return ig.ingest(files, lines).audit


def ingest_statements(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest every statement file; write ledger, quarantine, rejected files and audit; return the ledger."""
    from ledgerlens.operators import ingest as ig
    from ledgerlens.session import work_dir

    files, lines = _statement_tables(spark, tables_dir)
    root = output_dir or work_dir(spark, "ingest")
    ig.ingest(files, lines).write(root)
    return spark.read.parquet(f"{root}/ledger")


# ---------------------------------------------------------------- run store


def _store(spark: SparkSession, store_root: str | None):
    from ledgerlens.session import work_dir
    from ledgerlens.sources.store import RunStore

    return RunStore(spark, store_root or work_dir(spark, "run_store"))


def _ledger_run(spark: SparkSession, tables_dir: str, run_id: str, created_at):
    from ledgerlens.plans import runs

    book = _book(spark, tables_dir)
    ledger = runs.with_run(book.priced_described, run_id, created_at or runs.now_second())
    return book, ledger


def write_transactions(spark: SparkSession, tables_dir: str, run_id: str = "ledger_run", created_at=None,
                       store_root: str | None = None) -> DataFrame:
    """Store the current ledger as one run's transactions (tags as categories, confidence 0); return them.

    The number of stored rows is measured during the write and reported.
    """
    import sys

    from pyspark.sql import Observation

    from ledgerlens.plans import runs

    _, ledger = _ledger_run(spark, tables_dir, run_id, created_at)
    store = _store(spark, store_root)
    stored = Observation("stored_transactions")
    store.write("transactions", runs.transactions_table(ledger).observe(stored, F.count(F.lit(1)).alias("rows")), [run_id])
    print(f"stored {stored.get['rows']} transactions for run {run_id}", file=sys.stderr)
    return store.read("transactions", run_id).drop("created_at")


def write_category_summary(spark: SparkSession, tables_dir: str, run_id: str = "ledger_run", created_at=None,
                           store_root: str | None = None) -> DataFrame:
    """Store the category summary as one run; return the stored rows."""
    from ledgerlens.plans import runs

    _, ledger = _ledger_run(spark, tables_dir, run_id, created_at)
    store = _store(spark, store_root)
    store.write("category_summary", runs.category_summary_table(ledger), [run_id])
    return store.read("category_summary", run_id).drop("created_at")


def _run_tables(spark: SparkSession, tables_dir: str, run_id: str, created_at, with_ledger: bool = False):
    from ledgerlens.plans import runs

    book, ledger = _ledger_run(spark, tables_dir, run_id, created_at)
    tables = runs.build_run_tables(ledger, book.advice)
    return (tables, ledger) if with_ledger else tables


def upsert_risk(spark: SparkSession, tables_dir: str, run_id: str = "ledger_run", created_at=None,
                store_root: str | None = None) -> DataFrame:
    """Store or replace one run's risk rows with insights as JSON; return them."""
    store = _store(spark, store_root)
    store.write("risk_assessments", _run_tables(spark, tables_dir, run_id, created_at)["risk_assessments"], [run_id])
    return store.read("risk_assessments", run_id).select(
        "run_id", "account_id", "total_income", "total_expense", "net_savings", "expense_ratio", "savings_rate",
        "debt_ratio", "investment_rate", "risk_score", "risk_level", "insights_json", "risk_factors_json",
        "positive_factors_json",
    )


def upsert_forecast(spark: SparkSession, tables_dir: str, run_id: str = "ledger_run", created_at=None,
                    store_root: str | None = None) -> DataFrame:
    """Store or replace one run's forecast rows with matrix and trajectory as JSON; return them."""
    store = _store(spark, store_root)
    store.write("markov_results", _run_tables(spark, tables_dir, run_id, created_at)["markov_results"], [run_id])
    return store.read("markov_results", run_id).drop("created_at")


def store_analysis_run(spark: SparkSession, tables_dir: str, run_id: str = "ledger_run", created_at=None,
                       store_root: str | None = None) -> DataFrame:
    """Write one run over the whole current ledger into all five tables; return each table's rows for it."""
    from ledgerlens.plans import runs
    from ledgerlens.sources.store import TABLES

    store = _store(spark, store_root)
    tables, ledger = _run_tables(spark, tables_dir, run_id, created_at, with_ledger=True)
    runs.store_run(store, tables, shared=ledger, run_ids=[run_id])
    parts = [
        store.read(t, run_id).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- statement analysis


def _ingested(spark: SparkSession, tables_dir: str):
    from ledgerlens.operators import ingest as ig

    files, lines = _statement_tables(spark, tables_dir)
    return files, ig.ingest(files, lines)


def score_statement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One analysis per uploaded statement file: its kept lines classified (naive Bayes), scored and banded."""
    from ledgerlens.plans import classifier as cl

    _, result = _ingested(spark, tables_dir)
    model = cl.train_naive_bayes(_phrases(spark, tables_dir))
    classified = cl.income_override(cl.classify_texts(result.ledger, "description", model))
    keys = ("file_id",)
    slim = classified.select("file_id", "txn_ts", "amount", "category")
    profiles = rk.risk_profiles(slim, keys, ts="txn_ts")
    return profiles.select("file_id", F.col("n_txn").cast("bigint").alias("n_lines"), "risk_score", "risk_level")


def _line_entry_id() -> Column:
    """An entry id for each statement line: file id and line number side by side, or their hash where the file id is too large for that."""
    return F.coalesce(F.try_add(F.try_multiply("file_id", F.lit(1 << 31)), F.col("line_no")), F.xxhash64("file_id", "line_no"))


def _statement_ledger(files: DataFrame, ledger: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Kept statement lines shaped as ledger rows: a per-line entry id, posting time, file run id."""
    from ledgerlens.plans import runs

    source = classified if classified is not None else ledger
    named = runs.with_statement_run_ids(files.join(ledger.select("file_id").distinct(), "file_id", "left_semi"))
    joined = source.join(named.select("file_id", "file_name", "received_at", "run_id"), "file_id")
    return joined.select(
        "*",
        _line_entry_id().alias("entry_id"),
        F.col("txn_ts").alias("posted_at"),
        F.col("received_at").cast("timestamp_ntz").alias("created_at"),
    )


def register_run(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Analyse every statement file as its own run and record it; the run row is written last.

    Each file's kept lines are classified with the default classifier, then the
    five run tables are written, ``analysis_runs`` (one row per file) last.
    """
    from ledgerlens.plans import classifier as cl
    from ledgerlens.plans import runs
    from ledgerlens.sources.tables import STATE_ADVICE

    files, result = _ingested(spark, tables_dir)
    fitted = cl.fit_default_classifier(_phrases(spark, tables_dir), check=False)
    classified = cl.income_override(cl.classify_texts(result.ledger, "description", fitted.model))
    ledger = _statement_ledger(files, result.ledger, classified)
    advice = read_table(spark, tables_dir, STATE_ADVICE)
    tables = runs.build_run_tables(ledger, advice, filename="statement")
    per_file = ledger.groupBy("file_id", "run_id", "account_id", "file_name", "created_at").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.min("posted_at").alias("_first"),
        F.max("posted_at").alias("_last"),
    )
    tables["analysis_runs"] = per_file.select(
        "run_id", "account_id", "file_id", F.col("file_name").alias("filename"), "row_count",
        runs.date_range(F.col("_first"), F.col("_last")).alias("date_range"), F.lit("completed").alias("status"),
        "created_at",
    )
    filenames = per_file.groupBy("run_id", "account_id").agg(F.min("file_name").alias("_fname"))
    # A run's risk row names its statement file (the first name when files share a run id).
    risk = tables["risk_assessments"].drop("filename").join(filenames, ["run_id", "account_id"], "left")
    tables["risk_assessments"] = risk.withColumnRenamed("_fname", "filename")
    store = _store(spark, store_root)
    runs.store_run(store, tables, shared=ledger)
    return store.read("analysis_runs").where(F.col("file_id").isNotNull()).select(
        "file_id", "run_id", "account_id", "filename", "row_count", "date_range", "status", "created_at"
    )


def analyze_accounts(spark: SparkSession, tables_dir: str, run_id: str | None = None, created_at=None,
                     store_root: str | None = None, model: str = "logistic") -> DataFrame:
    """End to end: ingest every statement, classify, summarise, score, forecast and store one run.

    Writes the ingest tables (clean ledger, quarantine, rejected files, audit)
    and the five run tables; returns each run table's row count for the run.
    """
    from ledgerlens.plans import analysis
    from ledgerlens.session import work_dir
    from ledgerlens.sources.tables import STATE_ADVICE

    _, result = _ingested(spark, tables_dir)
    out = work_dir(spark, "analysis")
    result.write(f"{out}/ingest")
    ingested = spark.read.parquet(f"{out}/ingest/ledger")
    ledger = ingested.select(
        "account_id",
        _line_entry_id().alias("entry_id"),
        F.col("txn_ts").alias("posted_at"),
        "description",
        "amount",
    )
    advice = read_table(spark, tables_dir, STATE_ADVICE)
    done = analysis.analyze_ledger(
        ledger, _phrases(spark, tables_dir), advice, _store(spark, store_root), run_id, created_at, model
    )
    return done.counts()


# ---------------------------------------------------------------- streams


def _feed_path(tables_dir: str) -> str:
    import os

    return os.path.join(tables_dir, f"{LEDGER_FEED}.parquet")


def stream_ledger_entries(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the feed into the current ledger table; return the table once the feed is read."""
    from ledgerlens.session import work_dir
    from ledgerlens.streaming.feeds import LedgerStream

    job = LedgerStream(spark, state_dir or work_dir(spark, "stream_ledger"))
    job.run(_feed_path(tables_dir))
    return job.ledger.read()


def stream_monthly_net_flow(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the feed and keep monthly net flow current; return it once the feed is read."""
    from ledgerlens.session import work_dir
    from ledgerlens.streaming.feeds import LedgerStream

    job = LedgerStream(spark, state_dir or work_dir(spark, "stream_months"), monthly=True, ledger=False)
    job.run(_feed_path(tables_dir))
    return job.monthly_net_flow()


def stream_account_risk(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the feed and keep each account's risk current; return it once the feed is read."""
    from ledgerlens.session import work_dir
    from ledgerlens.streaming.feeds import LedgerStream

    job = LedgerStream(spark, state_dir or work_dir(spark, "stream_risk"), risk=True, ledger=False)
    job.run(_feed_path(tables_dir))
    return job.account_risk()


def stream_statement_files(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ingest statement files as a stream, each once; return the clean ledger."""
    import os

    from ledgerlens.session import work_dir
    from ledgerlens.sources.tables import STATEMENT_FILES
    from ledgerlens.streaming.feeds import StatementStream

    _, lines = _statement_tables(spark, tables_dir)
    job = StatementStream(spark, state_dir or work_dir(spark, "stream_statements"), lines)
    job.run(os.path.join(tables_dir, f"{STATEMENT_FILES}.parquet"))
    return job.ledger()


# ---------------------------------------------------------------- further reports


def category_month_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense per account, month and category: the table behind category trend charts."""
    priced = _book(spark, tables_dir).priced.select("account_id", "posted_at", "amount", "category")
    return rp.category_month_spend(priced).select("account_id", "month", "category", "txn_count", "expense")


def spending_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expenses of more than five times what the account usually spends in their category, for review."""
    return rp.spending_anomalies(_book(spark, tables_dir).priced_described).select(
        "entry_id", "account_id", "posted_at", "description", "category", "amount", "usual_amount", "times_usual"
    )


def classifier_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out phrases of the default classifier counted by true and predicted category."""
    from ledgerlens.plans import classifier as cl

    phrases = _phrases(spark, tables_dir)
    train, test, _ = cl.holdout_split(phrases)
    return cl.confusion_counts(cl.train_logistic(train), test)


def recurring_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's standing payments: equal expenses in three or more months in a row, and whether they still run."""
    from ledgerlens.operators.standing_payments import standing_payments

    return standing_payments(_book(spark, tables_dir).priced.select("account_id", "posted_at", "amount", "category"))


def spending_cut_needed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each account at moderate or high risk must cut discretionary spending to reach a better level."""
    from ledgerlens.operators import spending_cuts

    book = _book(spark, tables_dir)
    return spending_cuts.spending_cut_needed(book.months, book.profiles)


def suggest_training_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant names in the ledger that the phrase corpus lacks, with the category customers give them."""
    from ledgerlens.plans.phrases import suggest_phrases

    return suggest_phrases(_book(spark, tables_dir).priced_described, _phrases(spark, tables_dir))


def check_statement_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement lines whose running balance does not follow from their amounts: a sign of missing or altered lines."""
    from ledgerlens.operators.reconciliation import balance_breaks

    _, result = _ingested(spark, tables_dir)
    return balance_breaks(result.ledger)
