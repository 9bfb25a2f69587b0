"""Inputs at the edge of what the jobs meet: one line, one month, none of a kind, odd text."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll import schema
from tillroll.functions.lines import clean_text
from tillroll.operators import business, forecast
from tillroll.operators.clean import normalize_lines
from tillroll.plans import loading
from tillroll.sources import exports
from tillroll.streaming import jobs as streams


def line(invoice="1", price="2.40", quantity=1, customer=7, description="MUG", day=5):
    at = dt.datetime(2024, 3, day, 10)
    return (invoice, "10001", description, quantity, at, Decimal(price), customer, "Spain", at)


@pytest.fixture
def root_of(spark, tmp_path):
    def write(rows):
        spark.createDataFrame(rows, schema.INVOICE_LINES).coalesce(1).write.parquet(f"{tmp_path}/in/invoice_lines.parquet")
        return f"file:{tmp_path}/in"
    return write


def test_white_space_of_every_kind_is_trimmed(spark):
    rows = spark.createDataFrame([("A\t",), ("\n B C\r\n",), (" ",), (" \t ",)], "t string")
    assert [r[0] for r in rows.select(clean_text("t")).collect()] == ["A", "B C", None, None]


def test_customers_that_reach_the_target_exactly_are_enough(spark):
    sales = spark.createDataFrame([(1, Decimal("2.40")), (2, Decimal("0.60"))], "customer_id long, amount decimal(18,3)")
    reach = business.revenue_concentration(sales).where("cut_pct is null").first()
    assert (reach.customers, round(reach.revenue_share, 9)) == (1, 0.8)


def test_a_date_cell_beyond_the_calendar_is_no_date(spark):
    cells = spark.createDataFrame([("5012345678901",), ("2958466",), ("45000.5",)], "t string")
    assert [r[0] for r in cells.select(exports.parse_date(F.col("t"))).collect()] == [None, None, dt.datetime(2023, 3, 15, 12)]


def test_a_single_partial_month_has_no_series(spark):
    sales = normalize_lines(spark.createDataFrame([line()], schema.INVOICE_LINES))
    assert forecast.monthly_series(sales).count() == 0


def test_a_stream_without_valid_sales_has_no_months(spark, root_of, tmp_path):
    root = root_of([line("C1", quantity=-1)])
    assert streams.stream_monthly_kpis(spark, root, str(tmp_path / "out")).count() == 0


def test_sql_reads_published_tables_and_skips_other_months(spark, root_of):
    root = root_of([line(), line("2", "3.00", day=6), line("C3", quantity=-1)])
    found = loading.run_sql(spark, root, "SELECT count(*) AS n FROM sales WHERE month = :month", {"month": dt.date(2024, 3, 1)})
    assert found.first().n == 2
    assert "month" in found._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: ")[1].split("]")[0]
