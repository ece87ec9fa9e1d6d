"""The run store: empty reads, run replacement, latest run, history and JSON round trips."""

import datetime as dt
import json
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.plans import runs
from ledgerlens.sources import store as st
from tests.test_known_answers import SMALL, _ledger


def _advice(spark):
    # Made-up advice lines for the test.
    rows = [(i, s, r, f"{s} advice {r}") for i, (s, r) in enumerate(
        [("Stable", k) for k in range(1, 5)] + [("Moderate Risk", k) for k in range(1, 6)] + [("High Risk", k) for k in range(1, 8)])]
    return spark.createDataFrame(rows, "advice_id long, state_name string, rank int, advice_text string")


def _counts(store):
    return {r.table_name: r.row_count for r in store.counts().collect()}


def test_store_lifecycle(spark):
    store = st.RunStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.initialize()
    store.initialize()
    assert set(_counts(store).values()) == {0}
    assert st.latest_run(store).count() == 0

    ledger = runs.with_run(_ledger(spark, "A", SMALL), "r1", dt.datetime(2024, 4, 1))
    runs.store_run(store, runs.build_run_tables(ledger, _advice(spark)), shared=ledger)
    assert _counts(store) == {"transactions": 13, "category_summary": 8, "risk_assessments": 1, "markov_results": 1, "analysis_runs": 1}

    later = spark.createDataFrame(
        [("r2", "A", None, "later", 0, None, "completed", dt.datetime(2024, 5, 1))],
        "run_id string, account_id string, file_id long, filename string, row_count long, date_range string, status string, created_at timestamp_ntz",
    )
    store.write("analysis_runs", later)
    latest = st.latest_run(store).first()
    assert latest.run_id == "r2"
    history = st.run_history(store).orderBy("rank").collect()
    assert [h.run_id for h in history] == ["r2", "r1"] and history[0].risk_score is None
    assert history[1].risk_score == 34.5

    runs.store_run(store, runs.build_run_tables(ledger, _advice(spark)), shared=ledger)
    assert _counts(store) == {"transactions": 13, "category_summary": 8, "risk_assessments": 1, "markov_results": 1, "analysis_runs": 2}
    assert store.read("analysis_runs").where("run_id = 'r2'").count() == 1

    risk = store.read("risk_assessments").first()
    assert json.loads(risk.risk_factors_json) == ["expense_high", "negative_cash_flow"]
    assert json.loads(risk.positive_factors_json) == ["savings_good", "debt_manageable", "investment_regular"]
    markov = store.read("markov_results").first()
    matrix = json.loads(markov.transition_probs_json)
    assert len(matrix) == 3 and all(abs(sum(row) - 1) < 1e-12 for row in matrix)
    assert json.loads(markov.forecast_states_json)[0] == "Moderate Risk"
    assert json.loads(markov.recommendations_json) == [f"Moderate Risk advice {k}" for k in range(1, 6)]
    tx = st.run_transactions(store, "r1").orderBy("position").collect()
    assert [t.position for t in tx] == list(range(1, 14)) and tx[0].amount == Decimal("50000.00")
    summary = store.read("analysis_runs").where("run_id = 'r1'").first()
    assert summary.date_range == "01 Jan 2024 to 20 Mar 2024" and summary.row_count == 13


def test_every_writer_replaces_whole_versions(spark):
    store = st.RunStore(spark, tempfile.mkdtemp(prefix="store-"))
    rows = runs.category_summary_table(runs.with_run(_ledger(spark, "A", SMALL), "r1", dt.datetime(2024, 4, 1)))
    store.write("category_summary", rows)
    assert store.read("category_summary").count() == store.read("category_summary", "r1").count() == 8
    store._append("category_summary", rows, "of a write that failed before its commit")
    store.write("category_summary", rows.withColumn("run_id", F.lit("r2")).limit(3), ["r2"])
    assert {r.run_id: r["count"] for r in store.read("category_summary").groupBy("run_id").count().collect()} == {"r1": 8, "r2": 3}
    store.write("category_summary", rows.limit(0), ["r1"])
    assert store.read("category_summary", "r1").count() == 0 and store.read("category_summary", "r2").count() == 3
    assert store.read("transactions").count() == 0


def test_statement_run_ids_name_one_file_each(spark):
    at = dt.datetime(2024, 1, 2, 3, 4, 5)
    files = spark.createDataFrame([(7, "march.csv", at), (5, "march.xlsx", at), (9, "march.csv", at), (6, ".csv", at)], "file_id long, file_name string, received_at timestamp_ntz")
    assert {r.file_id: r.run_id for r in runs.with_statement_run_ids(files).collect()} == {
        5: "march_20240102_030405", 7: "march_20240102_030405_7", 9: "march_20240102_030405_9", 6: "run_20240102_030405",
    }


def test_worsened_accounts_compare_the_last_two_scored_runs(spark):
    store = st.RunStore(spark, tempfile.mkdtemp(prefix="store-"))
    months = {"m1": 1, "m2": 2, "m4": 4}
    # Made-up scores: A rises from its second run to its third, B falls, C has one run, D is unchanged.
    scores = [("A", "m1", 90.0, "[]"), ("A", "m2", 30.2, '["debt"]'), ("A", "m4", 41.5, '["late", "debt", "cash"]'), ("B", "m1", 50.0, "[]"), ("B", "m2", 40.0, "[]"),
              ("C", "m4", 99.0, "[]"), ("D", "m1", 20.0, "[]"), ("D", "m4", 20.0, '["x"]')]
    rows = spark.createDataFrame(
        [(run, account, score, f"level {score:.0f}", factors, dt.datetime(2024, months[run], 1)) for account, run, score, factors in scores],
        "run_id string, account_id string, risk_score double, risk_level string, risk_factors_json string, created_at timestamp_ntz",
    )
    from pyspark.sql.types import StructType

    missing = [f for f in StructType.fromDDL(st.SCHEMAS["risk_assessments"]) if f.name not in rows.columns]
    rows = rows.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in missing))
    expected = [("A", "m2", "m4", 30.2, 41.5, 11.3, "level 30", "level 42", ["late", "cash"])]
    for _ in range(2):  # storing the runs again changes nothing
        store.write("risk_assessments", rows)
        assert [tuple(r) for r in st.worsened_accounts(store).collect()] == expected


def test_restated_runs_equal_those_written_at_once(spark):
    import datetime as dt

    def entries(rows):
        schema = "entry_id long, account_id string, posted_at timestamp_ntz, description string, amount decimal(18,2), category string, run_id string, created_at timestamp_ntz"
        # Made-up entries; a run's creation time in the store differs from the one given later.
        return spark.createDataFrame([(i, a, dt.datetime(2024, m, 5), d, Decimal(x), c, f"m{m}", dt.datetime(2024, m + 1, day)) for i, a, m, d, x, c, day in rows], schema)

    kept = [(1, "A", 1, "pay", "1000", None, 1), (2, "A", 1, "rent", "-400", "Other", 1), (3, "B", 1, None, "0", None, 1), (8, "F", 2, "pay", "70", None, 1)]
    earlier = entries([*kept, (4, "C", 1, "shop", "-5", None, 1), (5, "A", 3, "gone", "-9", None, 1), (9, "F", 4, None, "-3", "Other", 1)])
    now = [*kept, (6, "A", 1, "late", "-100", "Shopping", 1), (7, "D", 5, "new", "20", None, 1), (9, "F", 4, None, "-3", "Transfer", 1)]
    store, whole = (st.RunStore(spark, tempfile.mkdtemp(prefix="store-")) for _ in range(2))
    runs.store_run(store, runs.build_run_tables(earlier, _advice(spark)))
    runs.store_run(whole, runs.build_run_tables(entries(now), _advice(spark)))
    untouched = store._files("analysis_runs").where("run_id = 'm2'").collect()

    later = entries([(*row[:-1], 9) for row in now])
    changes = {(r.run_id, r.account_id): tuple(r)[2:] for r in runs.restate_runs(store, later, _advice(spark)).collect()}
    assert {k: v[:4] for k, v in changes.items()} == {
        ("m1", "A"): (2, 3, Decimal("600.00"), Decimal("500.00")), ("m1", "C"): (1, None, Decimal("-5.00"), None),
        ("m3", "A"): (1, None, Decimal("-9.00"), None), ("m5", "D"): (None, 1, None, Decimal("20.00")),
    }
    for table in st.TABLES:
        # The new run alone takes the creation time given with it.
        rows, expected = (sorted(map(str, s.read(table).where("run_id <> 'm5'").collect())) for s in (store, whole))
        assert rows == expected, table
    assert store.read("analysis_runs", "m5").first().created_at == dt.datetime(2024, 6, 9)
    assert store._files("analysis_runs").where("run_id = 'm2'").collect() == untouched
    commit = store.last_commit()
    assert runs.restate_runs(store, later, _advice(spark)).count() == 0 and store.last_commit() == commit
