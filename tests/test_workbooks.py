"""Workbook decoding: hand-built .xlsx files read back as export rows."""

import os
import zipfile
from decimal import Decimal
from xml.etree import ElementTree
from xml.sax.saxutils import escape

from tillroll.plans import loading
from tillroll.sources import exports
from tillroll.sources.sinks import read_latest
from tillroll.sources.workbooks import MAIN, _text, plain_number, read_workbooks

HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]


def _cell(ref, value, strings):
    if value is None:
        return ""
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if value.startswith("inline:"):
        return f'<c r="{ref}" t="inlineStr"><is><t>{escape(value[7:])}</t></is></c>'
    if value not in strings:
        strings.append(value)
    return f'<c r="{ref}" t="s"><v>{strings.index(value)}</v></c>'


def _write_xlsx(path, sheets):
    strings = []
    sheet_xml = []
    for rows in sheets.values():
        body = []
        for r, row in rows:
            cells = "".join(_cell(f"{chr(65 + i)}{r}", v, strings) for i, v in enumerate(row))
            body.append(f'<row r="{r}">{cells}</row>')
        sheet_xml.append('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                         f'<sheetData>{"".join(body)}</sheetData></worksheet>')
    names = list(sheets)
    workbook = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
                + "</sheets></workbook>")
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" '
                      'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/>'
                      for i in range(len(names))) + "</Relationships>")
    shared = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
              + "".join(f"<si><t>{escape(s)}</t></si>" for s in strings) + "</sst>")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", shared)
        for i, xml in enumerate(sheet_xml):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)


def test_a_table_of_workbooks_survives_broken_files(spark, tmp_path):
    # Made-up workbooks: a whole one with columns in another order and notes, one cut short, one that is no workbook.
    order = ["Notes", "Price", "Quantity", "Invoice", "StockCode", "Description", "Country", "Customer ID", "InvoiceDate"]
    _write_xlsx(str(tmp_path / "a" / "good.xlsx"), {
        "Returns": [(1, order), (3, ["x", 2.5499999999999998, -1, "C1", "10001", " MUG ", "UK", 5, 45000.5013888888891])],
        "Sales": [(1, order), (2, ["only a note"]), (4, [None, "2.50", "n/a", "2", "10002", "inline:", "UK", None, "#VALUE!"]),
                  (5, [None, 2.5, 3, "3", "10002", None, "UK", 1e-7, 45000]), (6, order)]})
    good = (tmp_path / "a" / "good.xlsx").read_bytes()
    rows = [("good", good), ("short", good[: len(good) // 2]), ("text", b"no workbook"), ("none", None)]
    spark.createDataFrame(rows, "file string, content binary").write.parquet(str(tmp_path / "in" / "workbooks.parquet"))
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    got = sorted(tuple(r) for r in loading.ingest_workbooks(spark, root, out).collect())
    assert got == [
        ("good", "Returns", 3, "C1", "10001", " MUG ", "-1", "45000.5013888889", "2.55", "5", "UK"),
        ("good", "Sales", 4, "2", "10002", None, "n/a", "#VALUE!", "2.50", None, "UK"),
        ("good", "Sales", 5, "3", "10002", None, "3", "45000", "2.5", "0.0000001", "UK"),
        ("good", "Sales", 6, "Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country")]
    assert sorted(r.file for r in read_latest(spark, f"{out}/unreadable").collect()) == ["none", "short", "text"]
    for _ in range(2):
        report = {r.file: tuple(r)[1:] for r in loading.load_workbooks(spark, root, out).collect()}
        assert report == {"good": (True, 4, 2, 1, 1, 1, Decimal("7.500")), **{x: (False, 0, 0, 0, 0, 0, Decimal(0)) for x in ("none", "short", "text")}}
        tables = read_latest(spark, f"{out}/tables")
        assert sorted((r["table"], r.invoice) for r in tables.collect()) == [("returns", "C1"), ("sales", "3")]
        assert sorted(r.status for r in read_latest(spark, f"{out}/rejected").collect()) == ["bad_quantity", "header"]


def test_formatted_runs_are_one_text_and_numbers_are_plain():
    runs = ElementTree.fromstring(f'<si xmlns="{MAIN[1:-1]}"><r><t>RED </t></r><r><t>MUG</t></r><rPh><t>aid</t></rPh></si>')
    assert _text(runs) == "RED MUG"
    assert list(map(plain_number, ["6", "6.0", "2.5499999999999998", "1E+20", "-0", "44902.501388888886", "x"])) == [
        "6", "6", "2.55", "100000000000000000000", "0", "44902.5013888889", "x"]


def test_workbooks_read_as_export_rows(spark, tmp_path):
    # Made-up branch workbooks: two sheets, a note with a comma, quote and accent, a blank row.
    _write_xlsx(str(tmp_path / "branch001" / "sales_2024_05.xlsx"), {
        "Sales": [(1, HEADER),
                  (2, ["7000001", "10001", 'MUG, "large" CAFÉ', 6, 45431.5, 2.55, 500123, "United Kingdom "]),
                  (3, ["7000001", "10002", "inline:TRAY", "6.0", "28/05/2024 10:05", "2.5", None, "France"]),
                  (4, [None] * 8)],
        "Returns": [(1, HEADER), (2, ["C7000002", "10001", "MUG", -2, "2024-05-30 09:00:00", 2.55, 500123, "UK"])],
    })
    _write_xlsx(str(tmp_path / "branch002" / "sales_2024_06.xlsx"), {
        "Sales": [(1, HEADER), (2, ["7000100", "10003", "LAMP", 1, "n/a", 20, None, "UK"])]})
    rows = {(r["file"], r["sheet"], r["row_number"]): r for r in read_workbooks(spark, str(tmp_path)).collect()}
    assert set(rows) == {("branch001/sales_2024_05.xlsx", "Sales", 2), ("branch001/sales_2024_05.xlsx", "Sales", 3),
                         ("branch001/sales_2024_05.xlsx", "Sales", 4), ("branch001/sales_2024_05.xlsx", "Returns", 2),
                         ("branch002/sales_2024_06.xlsx", "Sales", 2)}
    first = rows[("branch001/sales_2024_05.xlsx", "Sales", 2)]
    assert (first["description"], first["quantity"], first["invoice_date"], first["customer_id"],
            first["country"]) == ('MUG, "large" CAFÉ', "6", "45431.5", "500123", "United Kingdom ")
    assert rows[("branch001/sales_2024_05.xlsx", "Sales", 3)]["description"] == "TRAY"
    parsed = {(r["sheet"], r["row_number"], r["file"]): r["status"]
              for r in exports.parse_export_rows(read_workbooks(spark, str(tmp_path))).collect()}
    assert parsed == {("Sales", 2, "branch001/sales_2024_05.xlsx"): "ok",
                      ("Sales", 3, "branch001/sales_2024_05.xlsx"): "ok",
                      ("Sales", 4, "branch001/sales_2024_05.xlsx"): "blank",
                      ("Returns", 2, "branch001/sales_2024_05.xlsx"): "ok",
                      ("Sales", 2, "branch002/sales_2024_06.xlsx"): "bad_date"}
