"""Folder readers: mixed CSV layouts bound by name, workbooks read from their first sheet."""

import datetime as dt
import os
import tempfile
import zipfile
from decimal import Decimal


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def _workbook(path, sheets):
    """A minimal workbook; ``sheets`` is a list of (name, rows); shared strings hold the text."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    shared = []
    parts = []
    for name, rows in sheets:
        body = []
        for r, cells in enumerate(rows, start=1):
            cs = []
            for c, v in enumerate(cells):
                if v is None:
                    continue
                shared.append(v)
                cs.append(f'<c r="{chr(65 + c)}{r}" t="s"><v>{len(shared) - 1}</v></c>')
            body.append(f'<row r="{r}">{"".join(cs)}</row>')
        parts.append("<worksheet xmlns=\"http://schemas.openxmlformats.org/spreadsheetml/2006/main\"><sheetData>" + "".join(body) + "</sheetData></worksheet>")
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheets_xml = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
        for i in range(len(sheets))
    )
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {ns}><sheets>{sheets_xml}</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        for i, xml in enumerate(parts):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)


def test_analyze_folder_end_to_end(spark):
    import pytest

    from ledgerlens.plans import analysis
    from ledgerlens.sources.store import RunStore

    root = tempfile.mkdtemp(prefix="analyze-folder-")
    # Made-up statements and corpus for the test.
    _write(f"{root}/a.csv", "Date,Description,Amount\n05-01-2024,ACME WAGES,5000\n06-01-2024,CORNER BAKERY,-300\n"
                            "07-02-2024,CITY POWER BILL,-900\n08-02-2024,ACME WAGES,5000\nsoon,LATE FEE,-1\n")
    _write(f"{root}/b.csv", "Colour,Size\nred,5\n")
    phrases = spark.createDataFrame(
        [(1, "bakery cafe", "Food & Dining"), (2, "power bill", "Bills & Utilities"), (3, "wages salary", "Salary & Income"),
         (4, "coffee bakery", "Food & Dining"), (5, "electricity bill", "Bills & Utilities")],
        "phrase_id long, text string, category string")
    advice = spark.createDataFrame([(1, "Stable", 1, "Keep going.")], "advice_id long, state_name string, rank int, advice_text string")
    store = RunStore(spark, tempfile.mkdtemp(prefix="analyze-store-"))
    done = analysis.analyze_folder(spark, root, phrases, advice, store, run_id="r1", model="bayes")
    counts = {r.table_name: r.row_count for r in done.counts().collect()}
    assert counts == {"transactions": 4, "category_summary": 2, "risk_assessments": 1, "markov_results": 1, "analysis_runs": 1}
    assert [(r.source_file, r.line_no, r.reason) for r in done.skipped.rejected_lines.collect()] == [("a.csv", 5, "bad_date")]
    assert [r.source_file for r in done.skipped.rejected_files.collect()] == ["b.csv"]
    risk = done.table("risk_assessments").first()
    assert (risk.total_income, risk.total_expense) == (10000, 1200) and risk.risk_level == "Low Risk"
    cats = {r.description: r.category for r in done.table("transactions").collect()}
    assert cats["CORNER BAKERY"] == "Food & Dining" and cats["ACME WAGES"] == "Salary & Income"
    with pytest.raises(ValueError):
        analysis.fit_model(phrases, "forest")


def _made_up_lines(n):
    """A header and ``n`` different lines, made up for the test."""
    return [["Date", "Details", "Amount"], *(["01/02/2024", f"tea {i * 7919 % 10007}", str(i + 1)] for i in range(n))]
