"""The streaming jobs."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll import schema
from tillroll.operators import rfm
from tillroll.operators.clean import normalize_lines, tag_by_purpose, valid_sales
from tillroll.schema import CLEAN_COLUMNS
from tillroll.session import job_dir
from tillroll.sources import exports
from tillroll.sources.sinks import VERSION, open_folders, path_exists, refuse_raw_zone, versions
from tillroll.sources.tables import read_stream, table_path


# Part of each default stream folder's name: a change of output layout starts a
# new folder instead of resuming a checkpoint written for the old one.
LAYOUT = "commits-1"


def _folder(spark: SparkSession, job: str, root: str) -> str:
    key = hashlib.sha1(f"{LAYOUT}:{table_path(root, job)}".encode("utf-8")).hexdigest()[:16]
    return job_dir(spark, "streams", f"{job}-{key}")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_clean_split(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Clean and tag arriving lines into ``out/table=<name>`` through the file sink.

    Classification depends on the row alone, so a late row is handled like any
    other and nothing is dropped for lateness.
    """
    tagged = tag_by_purpose(normalize_lines(stream).select(*CLEAN_COLUMNS))
    writer = (tagged.writeStream.format("parquet").partitionBy("table")
              .option("path", out).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_clean_split(spark: SparkSession, root: str, out: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the cleaning stream over everything available and return what it wrote."""
    base = out or _folder(spark, "invoice_lines", root)
    refuse_raw_zone(spark, base, root)
    stream = read_stream(spark, root, "invoice_lines", schema.INVOICE_LINES, max_files_per_trigger)
    with open_folders(spark):
        _run(start_clean_split(stream, f"{base}/tables", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/tables").select("table", *CLEAN_COLUMNS)


#: Shares of a customer's invoices that are handled apart, so that no account's lines or state sit in one task or row.
SHARES = 64
_MONTHLY = "month date, lines bigint, orders bigint, revenue decimal(38,3), customers bigint"


def _share() -> Column:
    return F.pmod(F.xxhash64("invoice"), F.lit(SHARES))


def monthly_changes(lines: DataFrame) -> DataFrame:
    """What ``lines`` add to the KPIs of their months: each line, each order and each customer of a month once.

    On a stream, Spark's state remembers the (month, invoice) and (month, customer) keys seen so far, spread over the
    tasks by hash, so a batch costs what its own lines cost, however long the history.  A customer's lines are first
    reduced within shares of their invoices, so that a large account doesn't load one task.
    """
    sales = valid_sales(normalize_lines(lines)).select("month", "invoice", "customer_id", "amount")
    orders = sales.select("month", "invoice").dropDuplicates()
    shares = sales.where("customer_id IS NOT NULL").select("month", "customer_id", _share().alias("share")).dropDuplicates()
    customers = shares.dropDuplicates(["month", "customer_id"])

    def change(rows: DataFrame, **counted: Column) -> DataFrame:
        none = F.lit(0)
        return rows.select("month", *[counted.get(c, none).cast(t).alias(c) for c, t in
                                      [("lines", "long"), ("orders", "long"), ("revenue", "decimal(38,3)"), ("customers", "long")]])

    one = F.lit(1)
    return (change(sales, lines=one, revenue=F.col("amount")).union(change(orders, orders=one))
            .union(change(customers, customers=one)))


def _monthly_before(spark: SparkSession, out: str, batch_id: int | None = None) -> DataFrame:
    """The newest complete monthly table, or the newest one from before ``batch_id``."""
    found = [v for v in versions(spark, f"{out}/monthly") if batch_id is None or v.rsplit(VERSION, 1)[1] < f"{batch_id:012d}"]
    return spark.read.schema(_MONTHLY).parquet(found[-1]) if found else spark.createDataFrame([], _MONTHLY)


def monthly_kpi_batch(out: str):
    """foreachBatch handler that publishes the monthly table anew with each batch's changes added.

    The table has one row per calendar month.  Each batch writes it whole into a version folder that carries the
    batch's number, starting from the newest table of an earlier batch.  A batch that is run again after a stop
    therefore starts from the same table, and its changes count once; a write that was cut off is never read.
    """
    def handle(changes: DataFrame, batch_id: int) -> None:
        monthly = _monthly_before(changes.sparkSession, out, batch_id).unionByName(changes).groupBy("month").agg(
            F.sum("lines").alias("lines"), F.sum("orders").alias("orders"),
            F.sum("revenue").cast("decimal(38,3)").alias("revenue"), F.sum("customers").alias("customers"))
        monthly.coalesce(1).write.parquet(f"{out}/monthly/{VERSION}{batch_id:012d}-{uuid.uuid4().hex[:8]}")
    return handle


def published_monthly(spark: SparkSession, out: str) -> DataFrame:
    """The newest monthly KPIs; no rows before the first valid sale."""
    return _monthly_before(spark, out)


def stream_monthly_kpis(spark: SparkSession, root: str, out: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the monthly KPI stream over everything available; return the published table."""
    base = out or _folder(spark, "monthly_kpi_tables", root)
    refuse_raw_zone(spark, base, root)
    stream = read_stream(spark, root, "invoice_lines", schema.INVOICE_LINES, max_files_per_trigger)
    _run(monthly_changes(stream).writeStream.foreachBatch(monthly_kpi_batch(base))
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    return published_monthly(spark, base)


#: Limits of a high score, fixed so that no customer's segment depends on another's.
AS_OF, RECENT_DAYS, MANY_ORDERS, MUCH_SPENT = dt.date(2024, 12, 10), 100, 8, 4500


def rfm_batch(out: str):
    """foreachBatch handler that publishes the segments of the customers whose shares a batch changed.

    The stream's own state holds each share's invoices, so an invoice counts once however its lines arrive.  A batch
    that is run again after a stop writes equal rows under its number, and readers take one row of the latest number.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        try:
            changed.write.mode("append").parquet(f"{out}/shares")
            touched = changed.select("customer_id").distinct()
            shares = spark.read.schema(changed.schema).parquet(f"{out}/shares").join(touched, "customer_id", "left_semi")
            newest = shares.groupBy("customer_id", "share").agg(F.max(F.struct("batch_id", "last", "orders", "paid")).alias("s"))
            customers = newest.groupBy("customer_id").agg(
                F.datediff(F.lit(AS_OF), F.max("s.last")).cast("int").alias("recency"), F.sum("s.orders").alias("frequency"),
                F.sum("s.paid").cast("decimal(38,3)").alias("monetary"))
            high = {"r_score": F.col("recency") <= RECENT_DAYS, "f_score": F.col("frequency") >= MANY_ORDERS, "m_score": F.col("monetary") >= MUCH_SPENT}
            segments = rfm.rfm_segments(customers.withColumns({c: F.when(x, 5).otherwise(1) for c, x in high.items()})).drop(*high)
            segments.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{out}/segments")
        finally:
            changed.unpersist()
    return handle


def published_segments(spark: SparkSession, out: str) -> DataFrame:
    """The newest segment of every customer; no rows before the first valid sale."""
    columns = "customer_id bigint, recency int, frequency bigint, monetary decimal(38,3), segment string"
    if not path_exists(spark, f"{out}/segments"):
        return spark.createDataFrame([], columns)
    rows = spark.read.schema(f"{columns}, batch_id long").parquet(f"{out}/segments")
    newest = rows.groupBy("customer_id").agg(F.max(F.struct("batch_id", "recency", "frequency", "monetary", "segment")).alias("s"))
    return newest.select("customer_id", "s.recency", "s.frequency", "s.monetary", "s.segment")


def stream_rfm_refresh(spark: SparkSession, root: str, out: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Refresh the RFM segments of the customers that arriving lines touch; return the published table."""
    base = out or _folder(spark, "rfm_refresh", root)
    refuse_raw_zone(spark, base, root)
    stream = read_stream(spark, root, "invoice_lines", schema.INVOICE_LINES, max_files_per_trigger)
    sales = valid_sales(normalize_lines(stream)).where(F.col("customer_id").isNotNull())
    shares = sales.groupBy("customer_id", _share().alias("share")).agg(
        F.max(F.to_date("invoice_ts")).alias("last"), F.size(F.collect_set("invoice")).cast("long").alias("orders"),
        F.sum("amount").cast("decimal(38,3)").alias("paid"))
    _run(shares.writeStream.outputMode("update").foreachBatch(rfm_batch(base))
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    return published_segments(spark, base)


STREAM_RFM_REFRESH_SQL = """
WITH c AS (SELECT customer_id, CAST(DATE '2024-12-10' - max(CAST(invoice_ts AS DATE)) AS INTEGER) AS recency,
                  count(DISTINCT invoice)::BIGINT AS frequency, CAST(sum(quantity * price) AS DECIMAL(38,3)) AS monetary
           FROM invoice_lines WHERE NOT starts_with(invoice, 'C') AND quantity > 0 AND price > 0 AND customer_id IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN monetary >= 4500
               THEN CASE WHEN recency <= 100 AND frequency >= 8 THEN 'champion' WHEN recency <= 100 THEN 'promising_high_value'
                         WHEN frequency >= 8 THEN 'at_risk_high_value' ELSE 'lapsed_high_value' END
               ELSE CASE WHEN recency <= 100 AND frequency >= 8 THEN 'regular' WHEN recency <= 100 THEN 'new'
                         WHEN frequency >= 8 THEN 'fading' ELSE 'lost' END END AS segment
FROM c
"""


def stream_ingest_exports(spark: SparkSession, root: str, out: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest export rows as workbooks arrive, through the exactly-once file sink.

    Typed good lines land in ``rows/kind=lines`` and rejected rows with their
    status in ``rows/kind=quarantine``; the sink's log records which files each
    batch committed, so a restart resumes without writing a row twice.
    Returns one row per export row, read through the sink's log.
    """
    base = out or _folder(spark, "export_rows", root)
    refuse_raw_zone(spark, base, root)
    stream = read_stream(spark, root, "export_rows", schema.EXPORT_ROWS, max_files_per_trigger)
    parsed = exports.by_kind(exports.parse_export_rows(stream))
    with open_folders(spark):
        _run(parsed.writeStream.format("parquet").partitionBy("kind")
             .option("path", f"{base}/rows").option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start())
    return exports.written_status_rows(spark.read.parquet(f"{base}/rows"))


STREAM_MONTHLY_KPIS_SQL = """
WITH s AS (SELECT *, quantity * price AS amount, CAST(date_trunc('month', invoice_ts) AS DATE) AS month
           FROM invoice_lines WHERE NOT starts_with(invoice, 'C') AND quantity > 0 AND price > 0)
SELECT month, count(*)::BIGINT AS lines, count(DISTINCT invoice)::BIGINT AS orders,
       CAST(sum(amount) AS DECIMAL(38,3)) AS revenue, count(DISTINCT customer_id)::BIGINT AS customers
FROM s GROUP BY month
"""
