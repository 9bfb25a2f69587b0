"""Typing and validation of branch spreadsheet export rows.

Export rows arrive as raw cell text (one row per spreadsheet row, keyed by
file, sheet and row number).  Every cell is trimmed and empty text becomes
null.  A row gets the first status that applies:

  blank        all eight value cells are null
  header       a copy of the header row (invoice cell reads ``Invoice``)
  missing_key  invoice or stock code is missing
  bad_quantity quantity is not an integer (``6`` and ``6.0`` are integers)
  bad_date     the date is none of the accepted forms
  bad_price    price is not a decimal number
  ok           everything typed

Accepted dates: ``YYYY-MM-DD HH:MM:SS``, ``DD/MM/YYYY HH:MM`` (real calendar
dates only) and spreadsheet serial days since 1899-12-30, rounded to the
nearest minute.  All parsing is built-in column expressions, so it runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import clean_text

VALUE_CELLS = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price",
               "customer_id", "country"]
KEY_CELLS = ["file", "sheet", "row_number"]
TYPED_COLUMNS = ["invoice", "stock_code", "description", "quantity", "invoice_ts", "price",
                 "customer_id", "country"]
OUTPUT_COLUMNS = [*KEY_CELLS, "status", *TYPED_COLUMNS]

ISO_TS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
DMY_TS = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"
SERIAL = r"^\d+(\.\d+)?$"
INTEGER = r"^[+-]?\d+(\.0)?$"
DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
#: The serial day after 9999-12-31; spreadsheets have no later dates.
LAST_SERIAL = 2958466
CUSTOMER = r"^(\d+)(\.0+)?$"


def _part(col: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(col, pattern, i).cast("int")


def parse_date(text: Column) -> Column:
    """Timestamp of a date cell in any accepted form; null when invalid."""
    iso = F.try_make_timestamp_ntz(_part(text, ISO_TS, 1), _part(text, ISO_TS, 2), _part(text, ISO_TS, 3),
                                   _part(text, ISO_TS, 4), _part(text, ISO_TS, 5), _part(text, ISO_TS, 6))
    dmy = F.try_make_timestamp_ntz(_part(text, DMY_TS, 3), _part(text, DMY_TS, 2), _part(text, DMY_TS, 1),
                                   _part(text, DMY_TS, 4), _part(text, DMY_TS, 5), F.lit(0))
    epoch = F.make_timestamp_ntz(F.lit(1899), F.lit(12), F.lit(30), F.lit(0), F.lit(0), F.lit(0))
    days = text.try_cast("double")
    minutes = F.when(days < LAST_SERIAL, F.round(days * 1440.0).cast("long"))
    serial = F.timestamp_add("MINUTE", minutes, epoch)
    return (F.when(text.rlike(ISO_TS), iso)
            .when(text.rlike(DMY_TS), dmy)
            .when(text.rlike(SERIAL), serial))


def parse_export_rows(rows: DataFrame) -> DataFrame:
    """Status and typed columns of every export row (typed columns only for ``ok``)."""
    cells = rows.select(*KEY_CELLS, *[clean_text(c).alias(c) for c in VALUE_CELLS])
    qty = F.when(F.col("quantity").rlike(INTEGER),
                 F.regexp_extract("quantity", r"^([+-]?\d+)", 1).try_cast("int"))
    ts = parse_date(F.col("invoice_date"))
    price = F.when(F.col("price").rlike(DECIMAL), F.col("price").try_cast("decimal(18,3)"))
    customer = F.regexp_extract("customer_id", CUSTOMER, 1).try_cast("bigint")
    typed = cells.select(*KEY_CELLS, *VALUE_CELLS, qty.alias("_qty"), ts.alias("_ts"), price.alias("_price"),
                         F.when(F.col("customer_id").rlike(CUSTOMER), customer).alias("_cust"))
    all_null = None
    for c in VALUE_CELLS:
        cond = F.col(c).isNull()
        all_null = cond if all_null is None else all_null & cond
    status = (F.when(all_null, "blank")
              .when(F.col("invoice") == "Invoice", "header")
              .when(F.col("invoice").isNull() | F.col("stock_code").isNull(), "missing_key")
              .when(F.col("_qty").isNull(), "bad_quantity")
              .when(F.col("_ts").isNull(), "bad_date")
              .when(F.col("_price").isNull(), "bad_price")
              .otherwise("ok"))
    ok = F.col("status") == "ok"
    with_status = typed.withColumn("status", status)
    return with_status.select(
        *KEY_CELLS, "status",
        F.when(ok, F.col("invoice")).alias("invoice"),
        F.when(ok, F.col("stock_code")).alias("stock_code"),
        F.when(ok, F.col("description")).alias("description"),
        F.when(ok, F.col("_qty")).alias("quantity"),
        F.when(ok, F.col("_ts")).alias("invoice_ts"),
        F.when(ok, F.col("_price")).alias("price"),
        F.when(ok, F.col("_cust")).alias("customer_id"),
        F.when(ok, F.col("country")).alias("country"),
        *[F.col(c).alias(f"raw_{c}") for c in VALUE_CELLS],
    )


def good_lines(parsed: DataFrame) -> DataFrame:
    """Typed lines of the rows that passed every check."""
    return parsed.where(F.col("status") == "ok").select(*KEY_CELLS, *TYPED_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected rows with their status and trimmed cells, for inspection."""
    return parsed.where(F.col("status") != "ok").select(*KEY_CELLS, "status",
                                                       *[f"raw_{c}" for c in VALUE_CELLS])


def as_status_rows(lines: DataFrame, rejected: DataFrame) -> DataFrame:
    """Both written tables back as one row per export row, typed columns null when rejected."""
    back = rejected.select(*KEY_CELLS, "status", *[F.lit(None).cast(t).alias(c) for c, t in [
        ("invoice", "string"), ("stock_code", "string"), ("description", "string"), ("quantity", "int"),
        ("invoice_ts", "timestamp_ntz"), ("price", "decimal(18,3)"), ("customer_id", "bigint"),
        ("country", "string")]])
    good = lines.select(*KEY_CELLS, F.lit("ok").alias("status"), *TYPED_COLUMNS)
    return good.unionByName(back).select(*OUTPUT_COLUMNS)


def by_kind(parsed: DataFrame) -> DataFrame:
    """Parsed rows with the table each belongs to: ``lines`` or ``quarantine``."""
    return parsed.withColumn("kind", F.when(F.col("status") == "ok", "lines").otherwise("quarantine"))


def written_status_rows(written: DataFrame) -> DataFrame:
    """One row per export row, read from the two tables that were written by kind."""
    return as_status_rows(good_lines(written.where("kind = 'lines'")), quarantine(written.where("kind = 'quarantine'")))
