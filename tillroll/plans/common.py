"""Shared loading steps for the jobs, and SQL fragments for their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.clean import cancelled_lines, known_sales, normalize_lines, valid_sales
from tillroll.sources.tables import read_invoice_lines


def lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw invoice lines, trimmed, with amount and month."""
    return normalize_lines(read_invoice_lines(spark, root))


def sales(spark: SparkSession, root: str) -> DataFrame:
    return valid_sales(lines(spark, root))


def customer_sales(spark: SparkSession, root: str) -> DataFrame:
    return known_sales(lines(spark, root))


def returns(spark: SparkSession, root: str) -> DataFrame:
    return cancelled_lines(lines(spark, root))


# Valid sales of the raw table, trimmed like normalize_lines (DuckDB dialect).
VALID_SALES_SQL = """
SELECT invoice, NULLIF(trim(stock_code), '') AS stock_code,
       NULLIF(trim(description), '') AS description, quantity, invoice_ts, price,
       customer_id, NULLIF(trim(country), '') AS country,
       quantity * price AS amount, CAST(date_trunc('month', invoice_ts) AS DATE) AS month
FROM invoice_lines
WHERE NOT starts_with(invoice, 'C') AND quantity > 0 AND price > 0
"""

# All raw lines, trimmed like normalize_lines (DuckDB dialect).
CLEAN_LINES_SQL = """
SELECT invoice, NULLIF(trim(stock_code), '') AS stock_code,
       NULLIF(trim(description), '') AS description, quantity, invoice_ts, price,
       customer_id, NULLIF(trim(country), '') AS country,
       quantity * price AS amount, CAST(date_trunc('month', invoice_ts) AS DATE) AS month
FROM invoice_lines
"""
