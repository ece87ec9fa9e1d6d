"""Reruns replace what they wrote before; damaged or oddly named files spare the others."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import round_half_even
from ledgerlens.plans import runs
from ledgerlens.sources import store as st
from tests.test_known_answers import SMALL, _ledger
from tests.test_statement_folders import _write
from tests.test_store import _advice, _counts


def test_a_rerun_without_rows_leaves_none_of_the_old_ones(spark):
    store = st.RunStore(spark, tempfile.mkdtemp(prefix="rerun-"))
    first = runs.with_run(_ledger(spark, "A", SMALL), "r1", dt.datetime(2024, 4, 1))
    runs.store_run(store, runs.build_run_tables(first, _advice(spark)), shared=first)
    assert _counts(store)["category_summary"] == 8
    tables = runs.build_run_tables(first, _advice(spark))
    store.write_run({t: rows if t == "analysis_runs" else rows.limit(0) for t, rows in tables.items()})
    assert _counts(store) == {"transactions": 0, "category_summary": 0, "risk_assessments": 0, "markov_results": 0, "analysis_runs": 1}


def test_score_ties_are_judged_on_six_decimals(spark):
    rows = spark.createDataFrame([(34.4500003,), (34.55,)], "x double")
    assert [r[0] for r in rows.select(round_half_even(F.round("x", 6), 1)).collect()] == [34.4, 34.6]
