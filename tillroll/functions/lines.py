"""Column expressions for invoice lines, shared by every job.

Definitions used throughout:
  * a line is *cancelled* when its invoice starts with ``C``;
  * a *valid sale* is a line that is not cancelled, with quantity > 0 and price > 0
    (anonymous lines, without a customer, are valid sales too);
  * ``amount`` is quantity x price, kept as an exact decimal;
  * ``month`` is the first day of the calendar month of ``invoice_ts``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: What surrounds text that was typed or pasted: spaces, tabs, line breaks and no-break spaces.
WHITE_SPACE = " \t\n\r\f\v\u00a0"


def trimmed(col: str | Column) -> Column:
    """Text without white space around it."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))


def clean_text(col: str | Column) -> Column:
    """Trim surrounding white space; text empty after trimming becomes null."""
    return F.nullif(trimmed(col), F.lit(""))


def is_cancelled() -> Column:
    return F.col("invoice").startswith("C")


def is_valid_sale() -> Column:
    return (~is_cancelled()) & (F.col("quantity") > 0) & (F.col("price") > 0)


def line_amount() -> Column:
    return F.col("quantity") * F.col("price")


def month_start(col: str | Column = "invoice_ts") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month")


def customer_type() -> Column:
    return F.when(F.col("customer_id").isNull(), F.lit("anonymous")).otherwise(F.lit("known"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
