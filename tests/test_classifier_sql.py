"""The naive Bayes path of the classifier agrees with its reference SQL run in DuckDB."""

import pytest

from ledgerlens import jobs
from ledgerlens.plans import reference_sql as sql
from tests.compare import assert_same_rows, duckdb_rows, tables_dir

CASES = [
    ("labelled_corpus", sql.LABELLED_CORPUS_SQL, ["phrase_id"]),
    ("word_ngrams", sql.WORD_NGRAMS_SQL, ["phrase_id", "term"]),
    ("fit_vocabulary", sql.FIT_VOCABULARY_SQL, ["term"]),
    ("tfidf_features", sql.TFIDF_FEATURES_SQL, ["phrase_id", "term"]),
    ("train_naive_bayes", sql.TRAIN_NAIVE_BAYES_SQL, ["category", "term"]),
    ("classify_descriptions", sql.CLASSIFY_DESCRIPTIONS_SQL, ["description"]),
    ("income_override", sql.INCOME_OVERRIDE_SQL, ["entry_id"]),
    ("mean_confidence", sql.MEAN_CONFIDENCE_SQL, ["account_id"]),
    ("classified_category_summary", sql.CLASSIFIED_CATEGORY_SUMMARY_SQL, ["account_id", "category"]),
    ("classified_risk_score", sql.CLASSIFIED_RISK_SCORE_SQL, ["account_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,keys", CASES, ids=[c[0] for c in CASES])
def test_classifier_job_matches_reference_sql(spark, scale, name, query, keys):
    folder = tables_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), duckdb_rows(query, folder), keys, rel=1e-7)
