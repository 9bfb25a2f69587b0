"""Cleaning: normalise raw lines, classify them and split them by purpose.

Raw input is never changed; every function returns a new lazy DataFrame.
Anonymous lines (no customer) are kept as sales: they count in revenue,
baskets and series, and are left out only of per-customer work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import (
    trimmed,
    clean_text, is_cancelled, is_valid_sale, line_amount, month_start,
)

SERVICE_CODES = ["SHIP", "DISC", "ADJ", "FEE", "MAN"]  # non-product stock codes

PURPOSE_TABLES = ["sales", "customer_sales", "returns"]


def normalize_lines(raw: DataFrame) -> DataFrame:
    """Trim text columns (empty becomes null) and add ``amount`` and ``month``."""
    return raw.select(
        "invoice",
        clean_text("stock_code").alias("stock_code"),
        clean_text("description").alias("description"),
        "quantity",
        "invoice_ts",
        "price",
        "customer_id",
        clean_text("country").alias("country"),
        line_amount().alias("amount"),
        month_start("invoice_ts").alias("month"),
    )


def valid_sales(lines: DataFrame) -> DataFrame:
    """Lines that are not cancelled, with positive quantity and price."""
    return lines.where(is_valid_sale())


def known_sales(lines: DataFrame) -> DataFrame:
    """Valid sales that carry a customer."""
    return valid_sales(lines).where(F.col("customer_id").isNotNull())


def cancelled_lines(lines: DataFrame) -> DataFrame:
    return lines.where(is_cancelled())


def tag_by_purpose(lines: DataFrame) -> DataFrame:
    """One row per line and per purpose table it belongs to, tagged in ``table``.

    A known-customer sale belongs to ``sales`` and ``customer_sales``; a cancelled
    line to ``returns``; write-offs, adjustments and free items to none.  The tags
    are generated in one pass over the input instead of three filtered scans.
    """
    sale = is_valid_sale()
    tags = F.array_compact(F.array(
        F.when(sale, F.lit("sales")),
        F.when(sale & F.col("customer_id").isNotNull(), F.lit("customer_sales")),
        F.when(is_cancelled(), F.lit("returns")),
    ))
    cols = [c for c in lines.columns]
    return lines.select(F.explode(tags).alias("table"), *cols)


def classify_first_match(
    df: DataFrame,
    rules: Sequence[tuple[str, Column]],
    default: str | None = None,
    output: str = "class",
) -> DataFrame:
    """Label each row with the name of the first rule whose condition is true.

    Rules are tried in order.  A row that no rule covers gets ``default``; without
    a default, evaluating such a row raises an error, so a gap in the rules can
    never silently produce a null class.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    if default is not None:
        expr = expr.otherwise(F.lit(default))
    else:
        expr = expr.otherwise(F.raise_error(F.lit("a row matches no classification rule")).cast("string"))
    return df.withColumn(output, expr)


LEDGER_CLASSES = ["cancelled", "invalid", "anonymous_sale", "known_sale"]


def ledger_rules() -> list[tuple[str, Column]]:
    """Cleaning classes in priority order; ``known_sale`` is the default."""
    return [
        ("cancelled", is_cancelled()),
        ("invalid", (F.col("quantity") <= 0) | (F.col("price") <= 0)),
        ("anonymous_sale", F.col("customer_id").isNull()),
    ]


def line_class_rules() -> list[tuple[str, Column]]:
    """Finer line classes in priority order; ``known_sale`` is the default."""
    return [
        ("cancelled", is_cancelled()),
        ("write_off", F.col("quantity") < 0),
        ("adjustment", F.col("price") < 0),
        ("free", F.col("price") == 0),
        ("service", trimmed("stock_code").isin(SERVICE_CODES)),
        ("anonymous_sale", F.col("customer_id").isNull()),
    ]


def cleaning_ledger(lines: DataFrame) -> DataFrame:
    """Rows, amount and share of every cleaning class, all four always present.

    One global aggregation computes every class at once (partial aggregates per
    task, one tiny final merge), so the classes add up to the input by
    construction.
    """
    classified = classify_first_match(lines, ledger_rules(), default="known_sale")
    amount = line_amount()
    aggs = [F.count(F.lit(1)).alias("all_rows")]
    for c in LEDGER_CLASSES:
        hit = F.col("class") == c
        aggs.append(F.count_if(hit).alias(f"{c}_rows"))
        aggs.append(F.coalesce(F.sum(F.when(hit, amount)), F.lit(0).cast("decimal(38,3)")).alias(f"{c}_amount"))
    totals = classified.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("class"), F.col(f"{c}_rows").alias("rows"),
                 F.col(f"{c}_amount").cast("decimal(38,3)").alias("amount"),
                 F.try_divide(F.col(f"{c}_rows").cast("double"), F.col("all_rows").cast("double")).alias("share"))
        for c in LEDGER_CLASSES
    ])
    return totals.select(F.inline(rows))


def line_classes(lines: DataFrame, rules=None, default: str | None = "known_sale") -> DataFrame:
    """Every raw line with its first-match class, repeats kept."""
    classified = classify_first_match(lines, rules if rules is not None else line_class_rules(), default)
    return classified.select("invoice", "stock_code", "quantity", "price", "customer_id", "class")
