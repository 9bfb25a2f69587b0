"""Canonical schemas of the three input tables and of the cleaned line table."""

from pyspark.sql import types as T

INVOICE_LINES = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_ts", T.TimestampNTZType()),
    T.StructField("price", T.DecimalType(18, 3)),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

EXPORT_ROWS = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_number", T.LongType()),
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
])

WORKBOOKS = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

SERIES_HISTORY = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("y", T.DoubleType()),
])

# Columns of a cleaned line, in output order.
CLEAN_COLUMNS = [
    "invoice", "stock_code", "description", "quantity", "invoice_ts",
    "price", "customer_id", "country", "amount", "month",
]
