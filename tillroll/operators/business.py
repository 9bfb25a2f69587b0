"""Sales KPIs, rankings, shares and the dashboard cube.

Inputs are cleaned lines (see :mod:`tillroll.operators.clean`): ``sales`` means
valid sales, anonymous lines included; ``customer_sales`` the known-customer
subset; ``returns`` the cancelled lines.

An order is a distinct invoice, never a row.  Distinct counts over lines are
pre-aggregated to one row per (group, invoice, customer) first, which shrinks the
rows a distinct aggregation has to expand and shuffle by the lines-per-order
factor.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.lines import customer_type, ratio
from tillroll.functions.ranking import rank_rows

MONEY = "decimal(38,3)"


def _order_grain(sales: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Pre-aggregate lines to one row per (by..., invoice, customer_id)."""
    return sales.groupBy(*by, "invoice", "customer_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("amount").alias("_revenue"),
        F.sum("quantity").alias("_units"),
    )


def _kpis(grain: DataFrame, by: Sequence[str]) -> DataFrame:
    return grain.groupBy(*by).agg(
        F.sum("_lines").cast("long").alias("lines"),
        F.count_distinct("invoice").alias("orders"),
        F.sum("_revenue").cast(MONEY).alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


def kpi_summary(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lines, orders, revenue, average order value and known customers, overall
    (one row) or per group of ``by``."""
    by = list(by)
    k = _kpis(_order_grain(sales, by), by)
    return k.select(
        *by,
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        "orders",
        "revenue",
        ratio(F.col("revenue"), F.col("orders")).alias("aov"),
        "customers",
    )


def order_totals(sales: DataFrame) -> DataFrame:
    """One row per invoice: its (largest) customer, first time, lines, units, amount."""
    return sales.groupBy("invoice").agg(
        F.max("customer_id").alias("customer_id"),
        F.min("invoice_ts").alias("first_ts"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("amount").cast(MONEY).alias("amount"),
    )


def anonymous_vs_known(sales: DataFrame) -> DataFrame:
    """Orders, revenue and AOV of anonymous and known orders, and their AOV ratio.

    Both rows are always present; one conditional aggregation computes both
    sides in a single pass, with no join.
    """
    anon = F.col("customer_id").isNull()
    totals = _order_grain(sales, []).agg(
        F.count_distinct(F.when(anon, F.col("invoice"))).alias("a_orders"),
        F.coalesce(F.sum(F.when(anon, F.col("_revenue"))), F.lit(0)).cast(MONEY).alias("a_revenue"),
        F.count_distinct(F.when(~anon, F.col("invoice"))).alias("k_orders"),
        F.coalesce(F.sum(F.when(~anon, F.col("_revenue"))), F.lit(0)).cast(MONEY).alias("k_revenue"),
    ).select(
        "*",
        ratio(F.col("a_revenue"), F.col("a_orders")).alias("a_aov"),
        ratio(F.col("k_revenue"), F.col("k_orders")).alias("k_aov"),
    ).withColumn("aov_ratio", F.try_divide(F.col("a_aov"), F.col("k_aov")))
    rows = F.array(
        F.struct(F.lit("anonymous").alias("customer_type"), F.col("a_orders").alias("orders"),
                 F.col("a_revenue").alias("revenue"), F.col("a_aov").alias("aov"),
                 F.col("aov_ratio").alias("aov_ratio")),
        F.struct(F.lit("known").alias("customer_type"), F.col("k_orders").alias("orders"),
                 F.col("k_revenue").alias("revenue"), F.col("k_aov").alias("aov"),
                 F.col("aov_ratio").alias("aov_ratio")),
    )
    return totals.select(F.inline(rows))


def customer_spend(customer_sales: DataFrame) -> DataFrame:
    """Revenue and orders per known customer."""
    return customer_sales.groupBy("customer_id").agg(
        F.sum("amount").cast(MONEY).alias("revenue"),
        F.count_distinct("invoice").alias("orders"),
    )


def revenue_concentration(customer_sales: DataFrame, cuts: Sequence[int] = (1, 5, 10, 20, 50),
                          target: float = 0.8) -> DataFrame:
    """Revenue share of the top ``cut``% of customers, and the share reaching ``target``.

    Customers are ranked by spend (descending, ties by customer_id) with the
    distributed rank of :mod:`tillroll.functions.ranking`, which also carries the
    running spend; the answers are then a few filtered rows.
    """
    spend = customer_sales.groupBy("customer_id").agg(F.sum("amount").cast(MONEY).alias("spend"))
    ranked = rank_rows(spend, [-F.col("spend"), F.col("customer_id")], sums=["spend"])
    n, total = ranked.rows, ranked.totals["spend"]
    spark = customer_sales.sparkSession
    schema = "cut_pct double, customers bigint, customer_share double, revenue_share double"
    if n == 0:
        return spark.createDataFrame([(float(c), 0, None, None) for c in cuts] + [(None, 0, None, None)], schema)
    wanted = {c: (n * c + 99) // 100 for c in cuts}
    at = {r["rank"]: r["cum_spend"] for r in
          ranked.df.where(F.col("rank").isin(list(set(wanted.values())))).select("rank", "cum_spend").collect()}
    rows = [(float(c), m, m / n, float(at[m]) / float(total) if total else None) for c, m in wanted.items()]
    reach = (ranked.df.where(F.col("cum_spend") >= F.lit(total * Decimal(str(target))))
             .orderBy("rank").select("rank", "cum_spend").limit(1).collect())
    if reach:
        k, cum = reach[0]["rank"], reach[0]["cum_spend"]
        rows.append((None, k, k / n, float(cum) / float(total) if total else None))
    else:
        rows.append((None, n, 1.0, None))
    return spark.createDataFrame(rows, schema)


def full_calendar(months: DataFrame, start_col: str = "start", end_col: str = "end") -> DataFrame:
    """Every first-of-month date between two bounds of a one-row frame."""
    return months.select(F.explode(F.sequence(F.col(start_col), F.col(end_col),
                                              F.expr("INTERVAL 1 MONTH"))).alias("month"))


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Monthly KPIs on a gap-free calendar, with month-on-month and year-on-year growth.

    Growth is read with ``lag`` over the calendar, whose size is bounded by the
    number of months, so the single ordered window is small at any data size.
    """
    monthly = _kpis(_order_grain(sales, ["month"]), ["month"])
    calendar = full_calendar(sales.agg(F.min("month").alias("start"), F.max("month").alias("end"))
                             .where(F.col("start").isNotNull()))
    w = Window.orderBy("month")
    filled = calendar.join(monthly, "month", "left").select(
        "month",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
    )
    growth = lambda prev: F.try_subtract(F.try_divide(F.col("revenue").cast("double"),
                                                      F.nullif(prev.cast("double"), F.lit(0.0))), F.lit(1.0))
    return filled.select(
        "month", "lines", "orders", "revenue",
        ratio(F.col("revenue"), F.col("orders")).alias("aov"),
        growth(F.lag("revenue", 1).over(w)).alias("mom_growth"),
        growth(F.lag("revenue", 12).over(w)).alias("yoy_growth"),
    )


def top_products(sales: DataFrame, k: int = 10, measure: str = "revenue", by: Sequence[str] = (),
                 ties: Sequence[str] = ()) -> DataFrame:
    """The ``k`` best-selling stock codes by ``measure`` ('revenue' or 'units'),
    overall or within each group of ``by``; ties by the ``ties`` measures
    (descending), then by code.

    Overall, the limit is a distributed top-k (each task keeps its own best
    ``k``).  Per group it is planned as a window group limit, so each task keeps
    only its local top ``k`` per group before the shuffle.
    """
    if measure not in ("revenue", "units"):
        raise ValueError("measure must be 'revenue' or 'units'")
    by = list(by)
    per_code = sales.groupBy(*by, "stock_code").agg(
        F.sum("amount").cast(MONEY).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("invoice").alias("orders"),
    )
    order = [F.col(measure).desc(), *[F.col(t).desc() for t in ties], F.col("stock_code").asc()]
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return (per_code.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
                .select(*by, "rank", "stock_code", "revenue", "units", "orders"))
    top = per_code.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "stock_code", "revenue", "units", "orders")


def top_products_by_country(sales: DataFrame, k: int = 5) -> DataFrame:
    """Within each country, the ``k`` codes of most units (ties: revenue, then code)."""
    return (top_products(sales, k, "units", ["country"], ties=["revenue"])
            .select("country", "rank", "stock_code", "units", "revenue"))


def top_customers(customer_sales: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-spending known customers with orders and AOV."""
    top = (customer_spend(customer_sales)
           .orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(k))
    return top.select(
        F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()))
        .cast("int").alias("rank"),
        "customer_id", "revenue", "orders", ratio(F.col("revenue"), F.col("orders")).alias("aov"))


def country_share(sales: DataFrame) -> DataFrame:
    """KPIs and revenue share per country (null country is a group of its own)."""
    per = _kpis(_order_grain(sales, ["country"]), ["country"])
    total = sales.agg(F.sum("amount")).scalar()
    return per.select("country", "lines", "orders", "revenue", "customers",
                      ratio(F.col("revenue"), total).alias("revenue_share"))


def order_timing(sales: DataFrame) -> DataFrame:
    """Orders and revenue by weekday (1 = Monday) and hour, times as stored."""
    timed = sales.select(
        (F.weekday("invoice_ts") + 1).cast("int").alias("weekday"),
        F.hour("invoice_ts").cast("int").alias("hour"),
        "invoice", "amount")
    return timed.groupBy("weekday", "hour").agg(
        F.count_distinct("invoice").alias("orders"),
        F.sum("amount").cast(MONEY).alias("revenue"),
    )


def return_rates(sales: DataFrame, returns: DataFrame, by: str = "stock_code") -> DataFrame:
    """Returned units and value per ``by`` against units and value sold.

    Each side is aggregated to one row per code before the (full outer) join, so
    the join sees distinct codes only.
    """
    sold = sales.groupBy(by).agg(F.sum("quantity").cast("long").alias("sold_units"),
                                 F.sum("amount").cast(MONEY).alias("sold_value"))
    back = returns.groupBy(by).agg((-F.sum("quantity")).cast("long").alias("returned_units"),
                                   (-F.sum("amount")).cast(MONEY).alias("returned_value"))
    # A blank code is null on both sides and still one code.
    joined = sold.join(back.withColumnRenamed(by, "_back"), F.col(by).eqNullSafe(F.col("_back")), "full_outer")
    zero = F.lit(0)
    return joined.select(
        F.coalesce(by, "_back").alias(by),
        F.coalesce("sold_units", zero).cast("long").alias("sold_units"),
        F.coalesce("sold_value", zero).cast(MONEY).alias("sold_value"),
        F.coalesce("returned_units", zero).cast("long").alias("returned_units"),
        F.coalesce("returned_value", zero).cast(MONEY).alias("returned_value"),
    ).withColumn("unit_return_rate", ratio(F.col("returned_units"), F.nullif(F.col("sold_units"), F.lit(0))))


def kpi_cube(sales: DataFrame, dims: Sequence[str] = ("country", "month", "customer_type"),
             where: Column | str | None = None) -> DataFrame:
    """KPIs for every combination of ``dims`` with all subtotals.

    ``grouping_level`` has bit ``2**(len(dims)-1-i)`` set when dimension ``i`` is
    rolled up.  Orders and customers are distinct within each subtotal.  No order
    is copied for that: everything is summed to the finest cells first, and the
    subtotals are made from those few rows.
    """
    dims = list(dims)
    prepared = sales.withColumn("customer_type", customer_type())
    if where is not None:
        prepared = prepared.where(where)
    grain = _order_grain(prepared, dims)
    levels = range(2 ** len(dims))
    sums = grain.groupBy(*dims).agg(F.sum("_lines").alias("_lines"), F.sum("_revenue").alias("_revenue"))
    cells = sums.unionByName(_keys_by_level(grain, dims, "invoice"), allowMissingColumns=True).unionByName(
        _keys_by_level(grain, dims, "customer_id"), allowMissingColumns=True)
    cube = cells.cube(*dims).agg(
        F.grouping_id(*dims).cast("int").alias("grouping_level"), F.sum("_lines").cast("long").alias("lines"),
        F.sum("_revenue").cast(MONEY).alias("revenue"),
        *[F.coalesce(F.sum(f"_{key}_{n}"), F.lit(0)).alias(f"_{key}_{n}") for key in ("invoice", "customer_id") for n in levels])
    counted = {name: F.get(F.array(*[f"_{key}_{n}" for n in levels]), F.col("grouping_level"))
               for key, name in (("invoice", "orders"), ("customer_id", "customers"))}
    return cube.withColumns(counted).select(*dims, "grouping_level", "lines", "orders", "revenue", "customers",
                                            ratio(F.col("revenue"), F.col("orders")).alias("aov"))


def _keys_by_level(grain: DataFrame, dims: Sequence[str], key: str) -> DataFrame:
    """Per finest cell and grouping level, the keys that count there: ``_<key>_<level>``.

    A key with rows in several cells of one subtotal counts in the first of them alone, so the
    sum over a subtotal's cells is its exact number of distinct keys.
    """
    keys = grain.where(F.col(key).isNotNull()).select(*dims, key).distinct()
    firsts = {}
    for level in range(2 ** len(dims)):
        kept = [d for i, d in enumerate(dims) if not level >> (len(dims) - 1 - i) & 1]
        rolled = [d for d in dims if d not in kept]
        first = F.row_number().over(Window.partitionBy(key, *kept).orderBy(*rolled)) == 1 if rolled else F.lit(True)
        firsts[f"_{key}_{level}"] = first
    return keys.select(*dims, *[first.alias(name) for name, first in firsts.items()]).groupBy(*dims).agg(
        *[F.count_if(name).alias(name) for name in firsts])


def monthly_active_customers_approx(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines per month with HyperLogLog estimates of active customers and orders."""
    return sales.groupBy("month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers"),
        F.approx_count_distinct("invoice", rsd).cast("long").alias("approx_orders"),
    )
