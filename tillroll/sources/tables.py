"""Typed readers for the three input tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files).
The explicit schema keeps ``invoice`` a string even in a file without
cancellations, and makes timestamps ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schema
from tillroll.sources.sinks import is_file


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schema.INVOICE_LINES).parquet(table_path(root, "invoice_lines"))


def read_export_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schema.EXPORT_ROWS).parquet(table_path(root, "export_rows"))


def read_workbook_files(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schema.WORKBOOKS).parquet(table_path(root, "workbooks"))


def read_series_history(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schema.SERIES_HISTORY).parquet(table_path(root, "series_history"))


def read_stream(spark: SparkSession, root: str, name: str, table_schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's Parquet files as they arrive.

    A table stored as one file is streamed from its folder with a file-name
    filter; a table stored as a folder of part files is streamed from that
    folder, so new part files dropped into it are picked up.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(table_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, _, file = path.rpartition("/")
        return reader.option("pathGlobFilter", file).parquet(folder)
    return reader.parquet(path)
