"""Every ready-to-run job copes with empty feed and statement tables."""

import inspect
import tempfile

import pytest

from ledgerlens import jobs
from tests.compare import tables_dir

JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
)


@pytest.fixture(scope="module")
def empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for table in ("ledger_entries", "statement_files", "statement_rows", "labelled_phrases", "state_advice"):
        df = spark.read.parquet(f"{tables_dir('sf0.001')}/{table}.parquet")
        keep_rows = table in ("labelled_phrases", "state_advice")
        (df if keep_rows else df.limit(0)).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_tables, name):
    rows = getattr(jobs, name)(spark, empty_tables).collect()
    if name in ("portfolio_risk_levels",):
        assert [r.accounts for r in rows] == [0, 0, 0]
    elif name == "backtest_state_forecasts":
        assert [(r.n_moves, r.observed) for r in rows] == [(0, None)] * 9
    elif name == "compare_classifiers":
        assert [(r.n_tagged, r.tag_agreement) for r in rows] == [(0, None)] * 2
    elif name in ("store_analysis_run", "analyze_accounts"):
        assert all(r.row_count == 0 for r in rows)
    elif name not in ("labelled_corpus", "stratified_split", "word_ngrams", "fit_vocabulary", "tfidf_features",
                      "train_naive_bayes", "train_logistic", "holdout_accuracy", "train_transaction_classifier",
                      "classifier_confusion"):
        assert rows == []
