"""Physical plans: scans are pruned, the hot paths stay in the JVM, run reads prune partitions."""

import contextlib
import io
import os
import tempfile

import pytest

from ledgerlens import jobs
from ledgerlens.functions.calendar import DATE_FORMS
from ledgerlens.operators import ingest
from ledgerlens.sources import store as st
from tests.compare import tables_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    ["score_accounts", "category_summary", "weekday_month_spend", "forecast_accounts", "monthly_comparison", "risk_insights"],
)
def test_money_jobs_read_no_descriptions_and_run_no_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir("sf0.01")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("description" not in line and "balance" not in line for line in scan)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scoring_text_runs_in_the_jvm(spark):
    plan = _plan(jobs.classify_descriptions(spark, tables_dir("sf0.01")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_run_reads_prune_to_the_run(spark):
    root = tempfile.mkdtemp(prefix="plan-store-")
    jobs.store_analysis_run(spark, tables_dir("sf0.001"), run_id="r1", store_root=os.path.join(root, "s")).collect()
    store = st.RunStore(spark, os.path.join(root, "s"))
    plan = _plan(st.run_transactions(store, "r1"))
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(run_id,r1)" in plan


def test_a_ledger_parses_each_statement_line_once(spark):
    files = spark.createDataFrame([(1, "A1", "a.csv", ["Date", "Details", "Amount"])], "file_id long, account_id string, file_name string, header array<string>")
    lines = spark.createDataFrame([(1, 1, ["05-JAN-2024", "RENT", "-5"])], "file_id long, line_no int, cells array<string>")
    assert _plan(ingest.ingest(files, lines).ledger).count(DATE_FORMS) == 1
