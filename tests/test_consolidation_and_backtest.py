"""Overlapping statements, forecasts against history, and classifiers with open categories, on rows made up here."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators.consolidation import consolidate
from ledgerlens.operators.forecast import backtest
from ledgerlens.plans import classifier as cl


def test_uploading_again_changes_nothing(spark):
    day = dt.date(2024, 1, 5)
    march = [("A", day, "TEA", Decimal("-2.00"))] * 3 + [("A", day, "BUS", Decimal("-1.00")), ("A", None, None, None)]
    files = {"march": march, "again": march[1:4], "other account": [("B", *march[0][1:])], "more": [march[3]] * 2}
    expected = sorted(map(str, [(*march[0], i) for i in (1, 2, 3)] + [(*march[3], i) for i in (1, 2)] + [(*march[4], 1), ("B", *march[0][1:], 1)]))
    schema = "file string, account_id string, txn_date date, description string, amount decimal(18,2)"
    for names in (list(files), [*files, "march", "again"]):
        rows = [(f"{name} {i}", *row) for i, name in enumerate(names) for row in files[name]]
        assert sorted(str(tuple(r)) for r in consolidate(spark.createDataFrame(rows, schema)).collect()) == expected
    assert consolidate(spark.createDataFrame([], schema)).collect() == []


def test_backtest_pairs_consecutive_months_only(spark):
    # Account A moves 0 -> 1, has a gap, then 1 -> 1; B has one month; C's second month has no score.
    rows = [("A", 1, 10.0, 0, [0.7, 0.2, 0.1]), ("A", 2, 50.0, 1, [0.3, 0.5, 0.2]), ("A", 4, 50.0, 1, [0.1, 0.6, 0.3]), ("A", 5, 50.0, 1, [0.3, 0.5, 0.2]),
            ("B", 5, 90.0, 2, [0.0, 0.0, 1.0]), ("C", 1, 10.0, 0, [0.5, 0.4, 0.1]), ("C", 2, None, None, [0.0, 0.0, 0.0]), ("C", 3, 10.0, 0, [1.0, 0.0, 0.0])]
    schema = "account_id string, month date, risk_score double, current_index int, p_stable double, p_moderate double, p_high double"
    monthly = spark.createDataFrame([(a, dt.date(2024, m, 1), s, i, *p) for a, m, s, i, p in rows], schema)
    found = {(r.from_state, r.to_state): (r.n_moves, r.observed, r.forecast) for r in backtest(monthly).collect()}
    assert found == {
        (0, 0): (0, 0.0, 0.7), (0, 1): (1, 1.0, 0.2), (0, 2): (0, 0.0, 0.1), (1, 0): (0, 0.0, 0.1), (1, 1): (1, 1.0, 0.6), (1, 2): (0, 0.0, 0.3),
        **{(2, j): (0, None, None) for j in range(3)},
    }
    assert backtest(monthly.where("false")).count() == 9


@pytest.fixture(scope="module")
def pets(spark):
    phrases = [("dog food", "Pet's `care`"), ("cat food", "Pet's `care`"), ("bus ticket", "Transport"), ("train ticket", "Transport"), ("night train", "Transport")]
    return spark.createDataFrame([(i, *p) for i, p in enumerate(phrases)], "phrase_id long, text string, category string")


@pytest.mark.parametrize("train", [cl.train_naive_bayes, cl.train_logistic])
def test_categories_come_from_the_phrases(spark, pets, train, tmp_path):
    model = train(pets)
    model.save(str(tmp_path))
    texts = spark.createDataFrame([("food for the dog",), ("train to the sea",), ("",)], "text string")
    for m in (model, cl.TextModel.load(spark, str(tmp_path))):
        assert m.categories == ("Transport", "Pet's `care`")
        found = {r.text: r.category for r in cl.score_texts(texts, m).collect()}
        assert found == {"food for the dog": "Pet's `care`", "train to the sea": "Transport", "": "Transport"}


def test_repeated_examples_count_each_time(spark, pets):
    def weights(phrases):
        return {(r.category, r.term): r.weight for r in cl.train_naive_bayes(phrases).weights.collect()}

    twice = weights(pets.unionByName(pets))
    once = weights(pets)
    assert twice.keys() == once.keys()
    assert twice["Transport", None] == pytest.approx(once["Transport", None])
    assert twice["Transport", "train"] != once["Transport", "train"]  # the smoothing weighs less


def test_retraining_counts_earlier_and_later_entries(spark, pets):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 8, 1)
    rows = [(early, "ZORB 1", "Toys"), (early, "ZORB 2", "Toys"), (early, "BUS", "Transport"), (late, "zorb", "Toys"), (late, "bus ticket", "Transport"), (late, "zorb", "Gifts"), (late, None, None)]
    entries = spark.createDataFrame(rows, "posted_at timestamp_ntz, description string, category string")
    found = {r.category: tuple(r)[1:] for r in cl.retrain_on_tags(entries, pets, "2024-07-01").collect()}
    assert found == {"Toys": (2, 1, 1, 0), "Transport": (1, 1, 1, 1), "Gifts": (0, 1, 0, 0)}
    only_late = {r.category: r.n_correct for r in cl.retrain_on_tags(entries.where("posted_at > '2024-07-01'"), pets, "2024-07-01").collect()}
    assert only_late == {"Toys": 0, "Transport": 0, "Gifts": 0}
