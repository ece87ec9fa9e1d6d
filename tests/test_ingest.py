"""Statement ingest: header resolution, date, amount and description rules, and the audit law."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.functions import clean_description, parse_amount, parse_statement_date
from ledgerlens.operators import ingest as ig
from tests.compare import tables_dir

DATES = [
    ("2024-01-05", dt.datetime(2024, 1, 5)),
    ("05-01-2024", dt.datetime(2024, 1, 5)),
    ("5/1/2024 9:30", dt.datetime(2024, 1, 5, 9, 30)),
    ("05-JAN-2024", dt.datetime(2024, 1, 5)),
    ("05 Jan 2024", dt.datetime(2024, 1, 5)),
    ("05-OCT-2024", dt.datetime(2024, 10, 5)),
    ("5 oct 2024 7:05", dt.datetime(2024, 10, 5, 7, 5)),
    ("29/02/2023", None),
    ("2024-1-5T1:02:03", dt.datetime(2024, 1, 5, 1, 2, 3)),
    ("2024-01-05T10:15", None),
    ("2024-01-05T10:15:30", dt.datetime(2024, 1, 5, 10, 15, 30)),
    ("  05-01-2024 23:59:59 ", dt.datetime(2024, 1, 5, 23, 59, 59)),
    ("31/02/2024", None),
    ("opening balance", None),
    ("", None),
    (None, None),
    ("TOTAL", None),
    ("05-01-2024 24:00", None),
    ("2024-13-01", None),
    ("5 Foo 2024", None),
]

AMOUNTS = [
    ("₹1,23,456.50", Decimal("123456.50")),
    ("($ 100)", Decimal("-100.00")),
    ("-€7.5", Decimal("-7.50")),
    ("1e3", Decimal("1000.00")),
    ("0", Decimal("0.00")),
    ("1.234,56", Decimal("1.23")),
    ("0.125", Decimal("0.13")),
    ("-0.125", Decimal("-0.13")),
    ("(-5)", None),
    ("100 CR", None),
    ("NaN", None),
    ("Rs. 250", None),
    ("", None),
    (None, None),
]


def test_dates(spark):
    df = spark.createDataFrame([(d,) for d, _ in DATES], "d string")
    got = [r.t for r in df.select(parse_statement_date(F.col("d")).alias("t")).collect()]
    assert got == [e for _, e in DATES]


def test_amounts(spark):
    df = spark.createDataFrame([(a,) for a, _ in AMOUNTS], "a string")
    got = [r.x for r in df.select(parse_amount(F.col("a")).alias("x")).collect()]
    assert got == [e for _, e in AMOUNTS]


def test_descriptions(spark):
    rows = ["  POS CAFE \t", " nan ", "N/A", "na", "NULL", "None", "", "   ", None, "Café  Noir"]
    df = spark.createDataFrame([(r,) for r in rows], "d string")
    got = [r.x for r in df.select(clean_description(F.col("d")).alias("x")).collect()]
    assert got == ["POS CAFE", None, None, None, None, None, None, None, None, "Café  Noir"]


HEADERS = [
    (["Date", "Description", "Amount"], (1, 2, 3, None, None), []),
    (["TXN DATE", "Narration", "Amount (INR)", "Balance", "Branch"], (1, 2, 3, None, None), []),
    (["Amount", "Particulars", "Value Date"], (3, 2, 1, None, None), []),
    (["Txn Date", "Value Date", "Remarks", "Amount"], (2, 3, 4, None, None), []),
    (["Date", "Value Date", "Details", "Amount"], (1, 3, 4, None, None), []),
    (["Date", "Details", "Debit", "Credit"], (1, 2, None, 3, 4), []),
    (["Date", "Memo", "Amount"], (1, None, 3, None, None), ["description"]),
    (["Value Dt", "Narration", "Amount"], (None, 2, 3, None, None), ["date"]),
    ([" Date ", "Description", "Amount", "Balance", "Type"], (1, 2, 3, None, None), []),
]


def test_resolve_headers(spark):
    df = spark.createDataFrame([(i, h) for i, (h, _, _) in enumerate(HEADERS)], "file_id long, header array<string>")
    got = {r.file_id: r for r in ig.resolve_columns(df).collect()}
    for i, (_, pos, missing) in enumerate(HEADERS):
        r = got[i]
        assert (r.date_pos, r.description_pos, r.amount_pos, r.debit_pos, r.credit_pos) == pos, HEADERS[i]
        assert r.missing_roles == missing


def test_lines_bind_by_their_own_header(spark):
    files = spark.createDataFrame(
        [
            (1, "A1", "a.csv", ["Date", "Description", "Amount", "Balance", "Type"]),
            (2, "A2", "b.CSV", ["Amount", "Particulars", "Value Date"]),
            (3, "A3", "c.xlsx", ["Date", "Details", "Debit", "Credit"]),
            (4, "A4", "d.pdf", ["Date", "Description", "Amount"]),
            (5, "A5", "e.csv", ["Date", "Memo", "Amount"]),
        ],
        "file_id long, account_id string, file_name string, header array<string>",
    )
    lines = spark.createDataFrame(
        [
            (1, 1, ["05-01-2024", "POS CAFE", "-10", " ", "DR"]),
            (1, 2, ["05-01-2024", "POS CAFE", "-10", None, None]),
            (1, 3, ["", " ", None, "", ""]),
            (1, 4, ["31/02/2024", "X", "1"]),
            (1, 5, ["05-01-2024", "X", "100 CR"]),
            (1, 6, ["05-01-2024", "nan", "1"]),
            (1, 7, ["closing balance"]),
            (2, 1, ["1,000", "SALARY", "2024-02-01"]),
            (3, 1, ["2024-03-01", "RENT", "500", ""]),
            (3, 2, ["2024-03-02", "REFUND", "", "20"]),
            (3, 3, ["2024-03-03", "BOTH EMPTY", "", ""]),
            (4, 1, ["2024-03-01", "IGNORED", "1"]),
            (5, 1, ["2024-03-01", "IGNORED", "1"]),
        ],
        "file_id long, line_no int, cells array<string>",
    )
    result = ig.ingest(files, lines)
    kept = {(r.file_id, r.line_no): r for r in result.ledger.collect()}
    assert set(kept) == {(1, 1), (1, 2), (2, 1), (3, 1), (3, 2)}
    assert kept[(1, 1)].amount == Decimal("-10.00") and kept[(1, 1)].txn_type == "DR" and kept[(1, 1)].balance is None
    assert kept[(2, 1)].amount == Decimal("1000.00") and kept[(2, 1)].txn_ts == dt.datetime(2024, 2, 1)
    assert kept[(3, 1)].amount == Decimal("-500.00") and kept[(3, 2)].amount == Decimal("20.00")
    reasons = {(r.file_id, r.line_no): r.reason for r in result.rejected_lines.collect()}
    assert reasons == {(1, 3): "blank", (1, 4): "bad_date", (1, 5): "bad_amount", (1, 6): "bad_description",
                       (1, 7): "bad_date", (3, 3): "bad_amount"}
    audit = {r.file_id: r for r in result.audit.collect()}
    assert audit[4].status == "bad_extension" and audit[5].status == "missing_role" and audit[4].lines_read == 1
    assert (audit[1].blank, audit[1].bad_date, audit[1].bad_amount, audit[1].bad_description, audit[1].kept) == (1, 2, 1, 1, 2)
    rejected = {r.file_id: r.reason for r in result.rejected_files.collect()}
    assert rejected == {4: "bad_extension", 5: "missing_role:description"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_law(spark, scale):
    audit = jobs.ingest_audit(spark, tables_dir(scale)).toPandas()
    ok = audit[audit.status == "ok"]
    assert (ok.lines_read == ok.blank + ok.bad_date + ok.bad_amount + ok.bad_description + ok.kept).all()
    ledger = jobs.ingest_statements(spark, tables_dir(scale)).toPandas()
    assert len(ledger) == ok.kept.sum()
    assert ledger.groupby(["file_id", "line_no"]).size().max() == 1


def test_caller_mapping_wins(spark):
    df = spark.createDataFrame([(1, ["Date", "Memo", "Amount"]), (2, ["Txn Date", "Value Date", "Remarks", "Amount"])],
                               "file_id long, header array<string>")
    got = {r.file_id: r for r in ig.resolve_columns(df, mapping={"description": " memo ", "date": "Txn Date"}).collect()}
    assert (got[1].date_pos, got[1].description_pos, got[1].missing_roles) == (1, 2, [])
    assert (got[2].date_pos, got[2].description_pos) == (1, 3)
    with pytest.raises(ValueError):
        ig.resolve_columns(df, mapping={"memo": "Memo"})
