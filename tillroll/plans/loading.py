"""Loading jobs: spreadsheet export ingestion, SQL over the published tables and
the seven business questions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.lines import is_cancelled, is_valid_sale, line_amount
from tillroll.operators import clean
from tillroll.plans import common
from tillroll.session import job_dir
from tillroll.sources import exports, workbooks
from tillroll.sources.publish import publish_tables, published_tables
from tillroll.sources.sinks import latest_version, new_version_id, write_table
from tillroll.sources.tables import read_export_rows, read_workbook_files


def ingest_export_rows(rows: DataFrame, out: str, raw_root: str | None = None) -> DataFrame:
    """Type and validate export rows; write two tables in one pass, ``kind=lines`` with the typed good lines and
    ``kind=quarantine`` with the rejected rows and their status.  Each run writes both into one new version folder
    under ``out``, so after a rerun the newest version holds each row exactly once."""
    parsed = exports.by_kind(exports.parse_export_rows(rows))
    written = write_table(parsed, out, partition_by=["kind"], raw_root=raw_root)
    return exports.written_status_rows(written)


def ingest_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read branch export rows, keep good lines and quarantine rejected rows with a reason."""
    rows = read_export_rows(spark, root)
    return ingest_export_rows(rows, out or job_dir(spark, "exports"), raw_root=root)


def _decoded_workbooks(spark: SparkSession, root: str, out: str) -> DataFrame:
    """All workbooks decoded once and kept, with the names of unreadable ones in a quarantine table."""
    decoded = write_table(workbooks.decode_files(read_workbook_files(spark, root)), f"{out}/decoded", raw_root=root)
    write_table(workbooks.file_states(decoded).where("not readable").select("file"), f"{out}/unreadable", raw_root=root)
    return decoded


def ingest_workbooks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the shops' workbooks, every sheet of each, into untyped export rows, setting unreadable files aside."""
    return workbooks.sheet_rows(_decoded_workbooks(spark, root, out or job_dir(spark, "workbooks")))


def load_workbooks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the shops' workbooks into the three cleaned tables, and report what came of every file.

    Rows are typed once and stored with their status; the tables, the quarantine of rejected rows and the report are
    made from that.  Every write is a new version, so a rerun leaves each row in the newest one exactly once.
    """
    out = out or job_dir(spark, "workbook_load")
    decoded = _decoded_workbooks(spark, root, out)
    typed = write_table(exports.parse_export_rows(workbooks.sheet_rows(decoded)), f"{out}/typed", raw_root=root)
    write_table(exports.quarantine(typed), f"{out}/rejected", raw_root=root)
    ok = typed.where("status = 'ok'")
    publish_tables(clean.normalize_lines(ok), f"{out}/tables", raw_root=root)
    rejected = F.col("status").isin("missing_key", "bad_quantity", "bad_date", "bad_price")
    fine, sale = F.col("status") == "ok", is_valid_sale()
    counts = typed.groupBy("file").agg(
        F.count("*").alias("rows"), F.count_if(fine).alias("ok_rows"), F.count_if(rejected).alias("rejected_rows"),
        F.count_if(fine & sale).alias("sales_lines"), F.count_if(fine & is_cancelled()).alias("return_lines"),
        F.sum(F.when(fine & sale, line_amount())).cast("decimal(38,3)").alias("revenue"))
    files = workbooks.file_states(decoded).join(counts, "file", "left")
    return files.na.fill(0, ["rows", "ok_rows", "rejected_rows", "sales_lines", "return_lines"]).withColumn(
        "revenue", F.coalesce("revenue", F.lit(0).cast("decimal(38,3)")))


INGEST_EXPORTS_SQL = r"""
WITH c AS (
  SELECT file, sheet, row_number,
         NULLIF(trim(invoice), '') AS invoice, NULLIF(trim(stock_code), '') AS stock_code,
         NULLIF(trim(description), '') AS description, NULLIF(trim(quantity), '') AS quantity,
         NULLIF(trim(invoice_date), '') AS invoice_date, NULLIF(trim(price), '') AS price,
         NULLIF(trim(customer_id), '') AS customer_id, NULLIF(trim(country), '') AS country
  FROM export_rows),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(quantity, '[+-]?\d+(\.0)?')
         THEN TRY_CAST(regexp_extract(quantity, '^([+-]?\d+)', 1) AS INTEGER) END AS q,
    CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN CAST(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
         WHEN regexp_full_match(invoice_date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
           THEN CAST(try_strptime(invoice_date, '%d/%m/%Y %H:%M') AS TIMESTAMP)
         WHEN regexp_full_match(invoice_date, '\d+(\.\d+)?')
           THEN TIMESTAMP '1899-12-30 00:00:00'
                + to_minutes(CAST(round(CAST(invoice_date AS DOUBLE) * 1440) AS BIGINT)) END AS ts,
    CASE WHEN regexp_full_match(price, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(price AS DECIMAL(18,3)) END AS p,
    CASE WHEN regexp_full_match(customer_id, '(\d+)(\.0+)?')
         THEN TRY_CAST(regexp_extract(customer_id, '^(\d+)', 1) AS BIGINT) END AS cid
  FROM c),
s AS (
  SELECT *, CASE
    WHEN invoice IS NULL AND stock_code IS NULL AND description IS NULL AND quantity IS NULL
         AND invoice_date IS NULL AND price IS NULL AND customer_id IS NULL AND country IS NULL THEN 'blank'
    WHEN invoice = 'Invoice' THEN 'header'
    WHEN invoice IS NULL OR stock_code IS NULL THEN 'missing_key'
    WHEN q IS NULL THEN 'bad_quantity'
    WHEN ts IS NULL THEN 'bad_date'
    WHEN p IS NULL THEN 'bad_price'
    ELSE 'ok' END AS status FROM t)
SELECT file, sheet, row_number, status,
       CASE WHEN status = 'ok' THEN invoice END AS invoice,
       CASE WHEN status = 'ok' THEN stock_code END AS stock_code,
       CASE WHEN status = 'ok' THEN description END AS description,
       CASE WHEN status = 'ok' THEN q END AS quantity,
       CASE WHEN status = 'ok' THEN ts END AS invoice_ts,
       CASE WHEN status = 'ok' THEN p END AS price,
       CASE WHEN status = 'ok' THEN cid END AS customer_id,
       CASE WHEN status = 'ok' THEN country END AS country
FROM s
"""


def register_clean_tables(spark: SparkSession, root: str | None, published: str | None = None) -> dict[str, DataFrame]:
    """Register ``sales``, ``customer_sales`` and ``returns`` as temporary views.

    With ``published`` (a folder written by the publish job) the views read its
    newest version, so month filters prune folders; otherwise they are lazy
    views over the cleaned raw lines.
    """
    if published:
        tables = published_tables(spark, latest_version(spark, published))
    else:
        lines = common.lines(spark, root)
        tables = {"sales": clean.valid_sales(lines), "customer_sales": clean.known_sales(lines),
                  "returns": clean.cancelled_lines(lines)}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def run_sql_over(spark: SparkSession, text: str, args: Mapping | list | None = None,
                 root: str | None = None, published: str | None = None) -> DataFrame:
    """Run a caller's parameterised SQL over the clean tables.

    ``args`` is a mapping for named markers (``:name``) or a list for positional
    ones (``?``); Spark rejects a statement that mixes the two.
    """
    register_clean_tables(spark, root, published)
    return spark.sql(text, args=args) if args is not None else spark.sql(text)


# Example query for run_sql: monthly revenue of known customers in one country,
# against their returns, joining two CTEs on month.
RUN_SQL_EXAMPLE = """
WITH bought AS (
  SELECT month, sum(amount) AS revenue, count(DISTINCT invoice) AS orders
  FROM customer_sales WHERE country = :country AND month >= :since GROUP BY month),
returned AS (
  SELECT month, -sum(amount) AS returned_value FROM returns
  WHERE country = :country AND month >= :since GROUP BY month)
SELECT b.month, b.orders, b.revenue, coalesce(r.returned_value, 0) AS returned_value
FROM bought b LEFT JOIN returned r ON r.month = b.month
"""

RUN_SQL_EXAMPLE_ARGS = {"country": "United Kingdom", "since": "2023-01-01"}


def run_sql(spark: SparkSession, root: str, text: str | None = None, args: Mapping | list | None = None,
            published: str | None = None) -> DataFrame:
    """Run a parameterised query over the published clean tables.

    ``published`` names a folder of published tables, of which the newest complete
    version is read; without it the tables are published from the raw lines first.
    Without ``text`` the example above runs.
    """
    if published is None:
        published = job_dir(spark, "published_for_sql", new_version_id())
        publish_tables(common.lines(spark, root), published, raw_root=root)
    if text is not None:
        return run_sql_over(spark, text, args, published=published)
    return run_sql_over(spark, RUN_SQL_EXAMPLE, args or RUN_SQL_EXAMPLE_ARGS, published=published).select(
        "month", "orders", F.col("revenue").cast("decimal(38,3)").alias("revenue"),
        F.col("returned_value").cast("decimal(38,3)").alias("returned_value"))


RUN_SQL_SQL = """
WITH l AS (SELECT *, quantity * price AS amount, CAST(date_trunc('month', invoice_ts) AS DATE) AS month,
                  NULLIF(trim(country), '') AS c FROM invoice_lines),
bought AS (SELECT month, sum(amount) AS revenue, count(DISTINCT invoice) AS orders FROM l
           WHERE NOT starts_with(invoice, 'C') AND quantity > 0 AND price > 0 AND customer_id IS NOT NULL
             AND c = 'United Kingdom' AND month >= DATE '2023-01-01' GROUP BY month),
returned AS (SELECT month, -sum(amount) AS rv FROM l WHERE starts_with(invoice, 'C')
             AND c = 'United Kingdom' AND month >= DATE '2023-01-01' GROUP BY month)
SELECT b.month, b.orders::BIGINT AS orders, CAST(b.revenue AS DECIMAL(38,3)) AS revenue,
       CAST(coalesce(r.rv, 0) AS DECIMAL(38,3)) AS returned_value
FROM bought b LEFT JOIN returned r ON r.month = b.month
"""

# The seven business questions, as Spark SQL over the clean tables.  Each
# returns (item, metric, value) rows; item names the group (a month, country,
# product or customer) or is null for a total.
BUSINESS_QUESTIONS = {
    "q1_headline_kpis": """
        SELECT CAST(NULL AS STRING) AS item, stack(5, 'lines', CAST(count(*) AS DOUBLE),
               'orders', CAST(count(DISTINCT invoice) AS DOUBLE), 'revenue', CAST(sum(amount) AS DOUBLE),
               'aov', CAST(sum(amount) AS DOUBLE) / count(DISTINCT invoice),
               'customers', CAST(count(DISTINCT customer_id) AS DOUBLE)) AS (metric, value)
        FROM sales""",
    "q2_monthly_revenue": """
        SELECT CAST(month AS STRING) AS item, 'revenue' AS metric, CAST(sum(amount) AS DOUBLE) AS value
        FROM sales GROUP BY month""",
    "q3_top_products": """
        WITH p AS (SELECT stock_code, sum(amount) AS revenue FROM sales GROUP BY stock_code)
        SELECT stock_code AS item, 'revenue' AS metric, CAST(revenue AS DOUBLE) AS value
        FROM p ORDER BY revenue DESC, stock_code LIMIT 10""",
    "q4_country_share": """
        WITH c AS (SELECT country, sum(amount) AS revenue FROM sales GROUP BY country)
        SELECT coalesce(country, '(none)') AS item, 'revenue_share' AS metric,
               CAST(revenue AS DOUBLE) / (SELECT CAST(sum(revenue) AS DOUBLE) FROM c) AS value FROM c""",
    "q5_anonymous_vs_known": """
        SELECT CASE WHEN customer_id IS NULL THEN 'anonymous' ELSE 'known' END AS item, 'aov' AS metric,
               CAST(sum(amount) AS DOUBLE) / count(DISTINCT invoice) AS value
        FROM sales GROUP BY 1""",
    "q6_top_customers": """
        WITH c AS (SELECT customer_id, sum(amount) AS revenue FROM customer_sales GROUP BY customer_id)
        SELECT CAST(customer_id AS STRING) AS item, 'revenue' AS metric, CAST(revenue AS DOUBLE) AS value
        FROM c ORDER BY revenue DESC, customer_id LIMIT 20""",
    "q7_return_rate": """
        SELECT CAST(NULL AS STRING) AS item,
               stack(2, 'unit_return_rate', -CAST(sum(quantity) AS DOUBLE) / (SELECT sum(quantity) FROM sales),
                     'value_return_rate',
                     -CAST(sum(amount) AS DOUBLE) / (SELECT CAST(sum(amount) AS DOUBLE) FROM sales))
               AS (metric, value)
        FROM returns""",
}


def business_questions(spark: SparkSession, root: str, published: str | None = None) -> DataFrame:
    """Answer the seven business questions over the clean tables, as one long table
    (question, item, metric, value)."""
    register_clean_tables(spark, root, published)
    out = None
    for name, text in BUSINESS_QUESTIONS.items():
        part = spark.sql(text).select(F.lit(name).alias("question"), "item", "metric", "value")
        out = part if out is None else out.unionByName(part)
    return out


def ingest_workbook_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Decode every ``.xlsx`` workbook under ``folder`` (one task per workbook) and
    ingest its rows like :func:`ingest_exports`: good lines and quarantine."""
    from tillroll.sources.workbooks import read_workbooks

    return ingest_export_rows(read_workbooks(spark, folder), out, raw_root=folder)
