"""Publishing the cleaned tables for month and customer lookups.

Each table is stored in folders by month (``month=YYYY-MM-01``), so a filter on
month prunes whole folders, and is sorted by customer within the month, so
Parquet row-group statistics let a customer lookup skip most files of a month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import line_amount, month_start
from tillroll.operators.clean import PURPOSE_TABLES, tag_by_purpose
from tillroll.schema import CLEAN_COLUMNS
from tillroll.sources.sinks import refuse_raw_zone, write_version


def publish_tables(lines: DataFrame, out: str, raw_root: str | None = None) -> dict[str, DataFrame]:
    """Write ``sales``, ``customer_sales`` and ``returns`` under ``out``.

    ``lines`` are normalised raw lines.  One pass tags every line with its
    tables, after the lines were dealt out by month and customer, so that each
    is moved once, and writes them partitioned by (table, month) into a new version
    folder; each table is then a folder of its own, ``<version>/table=<name>``.
    Amount and month are worked out again afterwards instead of being moved.
    A rerun publishes a newer version, which readers take instead of the
    earlier one.  A target inside ``raw_root`` is refused before anything is
    written.
    """
    spark = lines.sparkSession
    refuse_raw_zone(spark, out, raw_root)
    moved = lines.select(*[c for c in CLEAN_COLUMNS if c not in ("amount", "month")])
    dealt = (moved.repartitionByRange(month_start(), "customer_id", "invoice_ts")
             .select("*", line_amount().alias("amount"), month_start().alias("month")).select(*CLEAN_COLUMNS)
             .sortWithinPartitions("month", "customer_id", "invoice_ts"))
    version = write_version(tag_by_purpose(dealt), out, partition_by=["table", "month"], raw_root=raw_root)
    return published_tables(spark, version)


#: Given when reading, so that a version in which a table has no lines can be read.
PUBLISHED = """invoice string, stock_code string, description string, quantity int, invoice_ts timestamp_ntz,
    price decimal(18,3), customer_id bigint, country string, amount decimal(29,3), table string, month date"""


def published_tables(spark, version: str) -> dict[str, DataFrame]:
    """The three tables of one published version folder.

    Filters on month reach the folder names, so other months are not read.
    """
    lines = spark.read.schema(PUBLISHED).parquet(version)
    return {t: lines.where(F.col("table") == t).drop("table") for t in PURPOSE_TABLES}


def publish_report(published: str | DataFrame, spark=None) -> DataFrame:
    """Rows, orders and amount per table and month of a published folder."""
    df = published if isinstance(published, DataFrame) else spark.read.parquet(published)
    return df.groupBy("table", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("invoice").alias("orders"),
        F.sum("amount").cast("decimal(38,3)").alias("amount"),
    )
