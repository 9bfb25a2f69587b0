"""Export ingestion, SQL over the clean tables and the business questions."""

import pytest
from pyspark.sql import functions as F

from tillroll.plans import loading, sales
from tillroll.sources import exports
from sqlcheck import assert_matches_sql


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_ingest_matches_reference_sql(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    out = str(tmp_path / "exports")
    assert_matches_sql(loading.ingest_exports(spark, root, out=out), loading.INGEST_EXPORTS_SQL, root)
    again = loading.ingest_exports(spark, root, out=out)
    assert again.count() == again.select("file", "sheet", "row_number").distinct().count()
    assert_matches_sql(again, loading.INGEST_EXPORTS_SQL, root)


def test_export_parsing_rules(spark):
    # Made-up cells covering each status and date form.
    rows = [
        ("b/f.xlsx", "Sales", 2, "1001", "A1", "MUG", " 6", "2024-02-28 10:00:00", " 2.55 ", "500123.0", "UK "),
        ("b/f.xlsx", "Sales", 3, "1002", "A1", "MUG", "6.0", "28/02/2024 10:05", "2.5", "500123", "UK"),
        ("b/f.xlsx", "Sales", 4, "1003", "A1", "MUG", "6", "44931.43125", "2", None, "UK"),
        ("b/f.xlsx", "Sales", 5, "1004", "A1", "MUG", "12 pcs", "2024-02-28 10:00:00", "2", None, "UK"),
        ("b/f.xlsx", "Sales", 6, "1005", "A1", "MUG", "6", "31/02/2024 10:00", "2", None, "UK"),
        ("b/f.xlsx", "Sales", 7, "1006", "A1", "MUG", "6", "#VALUE!", "2", None, "UK"),
        ("b/f.xlsx", "Sales", 8, "1007", "A1", "MUG", "6", "2024-02-28 10:00:00", "N/A", None, "UK"),
        ("b/f.xlsx", "Sales", 9, None, "A1", "MUG", "6", "2024-02-28 10:00:00", "2", None, "UK"),
        ("b/f.xlsx", "Sales", 10, "Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price",
         "Customer ID", "Country"),
        ("b/f.xlsx", "Sales", 11, None, None, " ", None, "", None, None, None),
        ("b/f.xlsx", "Returns", 2, "C1008", "A1", "MUG", "-2", "2024-03-01 09:00:00", "2.55", "500123", "UK"),
    ]
    df = spark.createDataFrame(rows, "file string, sheet string, row_number bigint, invoice string, "
                                     "stock_code string, description string, quantity string, "
                                     "invoice_date string, price string, customer_id string, country string")
    got = {(r["sheet"], r["row_number"]): r for r in exports.parse_export_rows(df).collect()}
    status = {k: r["status"] for k, r in got.items()}
    assert status == {("Sales", 2): "ok", ("Sales", 3): "ok", ("Sales", 4): "ok", ("Sales", 5): "bad_quantity",
                      ("Sales", 6): "bad_date", ("Sales", 7): "bad_date", ("Sales", 8): "bad_price",
                      ("Sales", 9): "missing_key", ("Sales", 10): "header", ("Sales", 11): "blank",
                      ("Returns", 2): "ok"}
    import datetime as dt
    from decimal import Decimal
    first = got[("Sales", 2)]
    assert (first["quantity"], str(first["price"]), first["customer_id"], first["country"]) == (
        6, "2.550", 500123, "UK")
    assert got[("Sales", 3)]["invoice_ts"] == dt.datetime(2024, 2, 28, 10, 5)
    assert got[("Sales", 4)]["invoice_ts"] == dt.datetime(2023, 1, 5, 10, 21)
    assert got[("Returns", 2)]["quantity"] == -2 and got[("Returns", 2)]["price"] == Decimal("2.550")
    assert got[("Sales", 5)]["invoice"] is None


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_run_sql_matches_reference(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(loading.run_sql(spark, root), loading.RUN_SQL_SQL, root)


def test_run_sql_rejects_mixed_parameters(spark, small_root):
    with pytest.raises(Exception):
        loading.run_sql_over(spark, "SELECT * FROM sales WHERE country = :c AND quantity > ?",
                             {"c": "United Kingdom"}, root=small_root).collect()


def test_business_questions_cover_seven(spark, small_root):
    answers = loading.business_questions(spark, small_root)
    assert answers.select("question").distinct().count() == 7
    kpi = sales.kpi_summary(spark, small_root).collect()[0]
    got = {r["metric"]: r["value"] for r in answers.where(F.col("question") == "q1_headline_kpis").collect()}
    assert got["orders"] == kpi["orders"] and got["revenue"] == pytest.approx(float(kpi["revenue"]))
