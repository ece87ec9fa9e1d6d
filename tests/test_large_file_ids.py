"""Statement files may carry any 64-bit id."""

import datetime as dt

import pytest

from ledgerlens import jobs


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # Made-up statements of one account; the second file's id leaves no room for a line number beside it.
    root = str(tmp_path_factory.mktemp("large-ids"))
    at = dt.datetime(2024, 3, 1)
    files = [(i, "A", f"{n}.csv", ["Date", "Details", "Amount"], None, at) for i, n in ((7, "small"), (1 << 62, "large"))]
    lines = [(f[0], n, ["05-01-2024", text, amount]) for f in files for n, (text, amount) in enumerate([("wages", "900"), ("bakery", "-30")], start=1)]
    phrases = [(i, text, label) for i, (text, label) in enumerate([("bakery", "Food & Dining"), ("wages", "Salary & Income"), ("bakery cafe", "Food & Dining"), ("monthly wages", "Salary & Income")])]
    for name, rows, schema in (
        ("statement_files", files, "file_id long, account_id string, file_name string, header array<string>, sheet_name string, received_at timestamp_ntz"),
        ("statement_rows", lines, "file_id long, line_no int, cells array<string>"),
        ("labelled_phrases", phrases, "phrase_id long, text string, category string"),
        ("state_advice", [(1, "Stable", 1, "Keep going.")], "advice_id long, state_name string, rank int, advice_text string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_an_analysis_takes_files_with_large_ids(spark, tables, tmp_path):
    counts = {r.table_name: r.row_count for r in jobs.analyze_accounts(spark, tables, run_id="r", store_root=str(tmp_path), model="bayes").collect()}
    assert counts["transactions"] == 4
    ids = [r.entry_id for r in spark.read.parquet(f"{tmp_path}/transactions").collect()]
    assert len(set(ids)) == 4 and {(7 << 31) + 1, (7 << 31) + 2} < set(ids)


def test_a_run_is_registered_for_a_file_with_a_large_id(spark, tables, tmp_path):
    assert {(r.file_id, r.row_count) for r in jobs.register_run(spark, tables, store_root=str(tmp_path)).collect()} == {(7, 2), (1 << 62, 2)}
