"""Cohorts, retention, repeat purchase, order-count funnel and repurchase gaps.

Inputs are known-customer valid sales.  Per-customer work starts with a
partial aggregation (one row per customer and month, or per order), which
collapses a wholesale account with millions of lines to a handful of rows per
task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.lines import ratio
from tillroll.functions.ranking import exact_percentiles
from tillroll.session import checkpointed


def data_bounds(sales: DataFrame) -> DataFrame:
    """One row: first and last month of the data, and whether the last is partial.

    The last month is partial when the latest sale falls before its last day.
    """
    return sales.agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                     F.max("invoice_ts").alias("last_ts")).select(
        "first_month", "last_month",
        (F.to_date("last_ts") < F.last_day("last_month")).alias("last_partial"))


def customer_cohorts(customer_sales: DataFrame, first_month: Column | None = None) -> DataFrame:
    """First purchase time and month per customer; flags the left-truncated first month.

    Customers whose first month is the first month of the data may have bought
    before it starts, so their cohort is not a true first-purchase cohort.
    """
    if first_month is None:
        first_month = customer_sales.agg(F.min("month")).scalar()
    per = customer_sales.groupBy("customer_id").agg(F.min("invoice_ts").alias("first_ts"))
    return per.select(
        "customer_id", "first_ts",
        F.trunc(F.to_date("first_ts"), "month").alias("cohort_month"),
    ).withColumn("left_truncated", F.col("cohort_month") == first_month)


def cohort_retention(customer_sales: DataFrame, max_period: int = 12,
                     last_month: Column | None = None) -> DataFrame:
    """Share of each first-purchase cohort active in each following month.

    Cells exist for periods 0..max_period whose month is not after the last month
    of data; an observed month without buyers has ``active`` 0.
    """
    if last_month is None:
        last_month = customer_sales.agg(F.max("month")).scalar()
    per = customer_sales.groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    activity = per.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    active = F.coalesce("cell.customers", F.lit(0)).cast("long")
    return _cohort_cells(activity, max_period, last_month).select(
        "cohort_month", "period", "cohort_size", active.alias("active"),
        ratio(active, F.col("cohort_size")).alias("retention"),
    )


def _cohort_cells(activity: DataFrame, max_period: int, last_month: Column, *sums: Column) -> DataFrame:
    """cohort_month, period, cohort_size and cell (customers and ``sums``) up to the last month.

    ``activity`` has one row per customer and active month.  Every customer is
    active in the cohort month, so period 0 gives the cohort's size.  A cohort's
    few cells are kept as a map, which fills the periods without buyers without
    another pass over the sales; their ``cell`` is null.
    """
    cells = (activity.withColumn("period", F.months_between("month", "cohort_month").cast("int"))
             .where(F.col("period") <= max_period)
             .groupBy("cohort_month", "period")
             .agg(F.struct(F.count(F.lit(1)).alias("customers"), *sums).alias("cell")))
    return (cells.groupBy("cohort_month")
            .agg(F.map_from_entries(F.collect_list(F.struct("period", "cell"))).alias("cells"))
            .select("cohort_month", "cells", F.explode(F.sequence(F.lit(0), F.lit(max_period))).alias("period"))
            .where(F.add_months("cohort_month", F.col("period")) <= last_month)
            .select("cohort_month", "period", F.try_element_at("cells", F.lit(0))["customers"].alias("cohort_size"),
                    F.try_element_at("cells", F.col("period")).alias("cell")))


def retention_matrix(cells: DataFrame, max_period: int = 12) -> DataFrame:
    """Cohort x period display of retention: one row per cohort, columns p0..pN.

    The period values are listed up front, so the pivot needs no extra pass to
    discover them; unobserved cells stay null, observed empty ones are 0.
    """
    periods = list(range(max_period + 1))
    wide = cells.groupBy("cohort_month", "cohort_size").pivot("period", periods).agg(F.first("retention"))
    return wide.select("cohort_month", "cohort_size", *[F.col(str(p)).alias(f"p{p}") for p in periods])


def retention_curve(retention: DataFrame, first_month: Column, last_month: Column,
                    last_partial: Column) -> DataFrame:
    """Size-weighted retention per period, without the left-truncated first cohort
    and without cells in a partial last month."""
    cell_month = F.add_months("cohort_month", F.col("period"))
    kept = retention.where((F.col("cohort_month") != first_month)
                           & ~((cell_month == last_month) & last_partial))
    return kept.groupBy("period").agg(
        F.count(F.lit(1)).alias("cohorts"),
        F.sum("cohort_size").cast("long").alias("customers"),
        F.sum("active").cast("long").alias("active"),
    ).select("period", "cohorts", "customers", "active",
             ratio(F.col("active"), F.col("customers")).alias("retention"))


def orders_per_customer(customer_sales: DataFrame) -> DataFrame:
    return customer_sales.groupBy("customer_id").agg(F.count_distinct("invoice").alias("orders"))


def repeat_rate(customer_sales: DataFrame) -> DataFrame:
    """Share of known customers with two or more distinct invoices."""
    return orders_per_customer(customer_sales).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_customers"),
    ).select("customers", "repeat_customers",
             ratio(F.col("repeat_customers"), F.col("customers")).alias("repeat_rate"))


def lifecycle_funnel(customer_sales: DataFrame, steps: Sequence[int] = (1, 2, 3, 5, 10)) -> DataFrame:
    """Customers reaching each order count, with step and overall conversion.

    One aggregation counts every step; conversions are computed on that row.
    """
    counts = orders_per_customer(customer_sales).agg(
        *[F.count_if(F.col("orders") >= s).alias(f"s{i}") for i, s in enumerate(steps)])
    rows = []
    for i, s in enumerate(steps):
        prev = F.col(f"s{i - 1}") if i else F.lit(None)
        rows.append(F.struct(
            F.lit(s).cast("int").alias("step"), F.col(f"s{i}").alias("customers"),
            ratio(F.col(f"s{i}"), prev).alias("step_conversion"),
            ratio(F.col(f"s{i}"), F.col("s0")).alias("overall_conversion")))
    return counts.select(F.inline(F.array(*rows)))


def order_gaps(customer_sales: DataFrame) -> DataFrame:
    """Days between each customer's consecutive orders (an order at its earliest time).

    A hot account may hold a large share of all orders, so the ordering is not
    done in one window per customer.  Orders are split by (customer, hour): a
    window inside each hour gives every gap but the first of the hour, and a
    second window over the customer's active hours (at most 24 a day, bounded
    by the calendar) links each hour's first order to the previous one's last.
    """
    orders = customer_sales.groupBy("customer_id", "invoice").agg(F.min("invoice_ts").alias("ts"))
    orders = orders.withColumn("hour", F.date_trunc("hour", "ts"))
    in_hour = Window.partitionBy("customer_id", "hour").orderBy("ts", "invoice")
    within = orders.withColumn("prev_ts", F.lag("ts").over(in_hour))
    hours = (orders.groupBy("customer_id", "hour").agg(F.max("ts").alias("hour_last"))
            .withColumn("prev_hour_last",
                        F.lag("hour_last").over(Window.partitionBy("customer_id").orderBy("hour")))
            .select("customer_id", "hour", "prev_hour_last"))
    firsts = within.where(F.col("prev_ts").isNull()).join(hours, ["customer_id", "hour"]).select(
        "customer_id", F.col("prev_hour_last").alias("prev_ts"), "ts")
    rest = within.where(F.col("prev_ts").isNotNull()).select("customer_id", "prev_ts", "ts")
    return (rest.unionByName(firsts).where(F.col("prev_ts").isNotNull())
            .select("customer_id",
                    (F.timestamp_diff("SECOND", F.col("prev_ts"), F.col("ts")) / 86400.0).alias("gap_days")))


GAP_PERCENTILES = [0.25, 0.5, 0.75, 0.9]


def repurchase_gaps(customer_sales: DataFrame, exact: bool = True) -> DataFrame:
    """Count, customers, mean and percentiles of the gaps between orders."""
    gaps = order_gaps(customer_sales)
    if exact:  # ranking reads the gaps more than once
        gaps = checkpointed(gaps)
    aggs = [F.count(F.lit(1)).alias("gaps"), F.count_distinct("customer_id").alias("customers"),
            F.avg("gap_days").alias("mean")]
    if not exact:
        aggs.append(F.percentile_approx("gap_days", GAP_PERCENTILES, 10000).alias("p"))
    head = gaps.agg(*aggs).collect()[0]
    if exact:
        _, pct = exact_percentiles(gaps, "gap_days", GAP_PERCENTILES)
        values = [pct[p] for p in GAP_PERCENTILES]
    else:
        values = list(head["p"]) if head["p"] is not None else [None] * len(GAP_PERCENTILES)
    return customer_sales.sparkSession.createDataFrame(
        [(head["gaps"], head["customers"], head["mean"], *values)],
        "gaps bigint, customers bigint, mean double, p25 double, p50 double, p75 double, p90 double")


def cohort_revenue(customer_sales: DataFrame, max_period: int = 12,
                   last_month: Column | None = None) -> DataFrame:
    """Revenue of each first-purchase cohort in each following month, per cohort
    customer and cumulated over the periods (a lifetime-value curve per cohort).

    Cells are those of :func:`cohort_retention`.  Revenue is first summed per
    (customer, month), so the window that finds a customer's cohort sees one row
    per month; the running sum is a window over a cohort's 13 cells.
    """
    if last_month is None:
        last_month = customer_sales.agg(F.max("month")).scalar()
    monthly = customer_sales.groupBy("customer_id", "month").agg(F.sum("amount").alias("_revenue"))
    activity = monthly.where("month is not null").withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    filled = _cohort_cells(activity, max_period, last_month, F.sum("_revenue").alias("revenue")).select(
        "cohort_month", "period", "cohort_size",
        F.coalesce("cell.revenue", F.lit(0)).cast("decimal(38,3)").alias("revenue"))
    w = Window.partitionBy("cohort_month").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "cohort_month", "period", "cohort_size", "revenue",
        ratio(F.col("revenue"), F.col("cohort_size")).alias("revenue_per_customer"),
        ratio(F.sum("revenue").over(w), F.col("cohort_size")).alias("cumulative_per_customer"))
