"""Sales KPI jobs over the invoice lines, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import business
from tillroll.operators.clean import cancelled_lines, valid_sales
from tillroll.plans import common
from tillroll.plans.common import CLEAN_LINES_SQL, VALID_SALES_SQL


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline KPIs: lines, orders, revenue, average order value, known customers."""
    return business.kpi_summary(common.sales(spark, root))


KPI_SUMMARY_SQL = f"""
WITH s AS ({VALID_SALES_SQL})
SELECT count(*)::BIGINT AS lines, count(DISTINCT invoice)::BIGINT AS orders,
       CAST(sum(amount) AS DECIMAL(38,3)) AS revenue,
       CAST(sum(amount) AS DOUBLE) / NULLIF(count(DISTINCT invoice), 0) AS aov,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM s
"""


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with its customer, time, lines, units and amount."""
    return business.order_totals(common.sales(spark, root))


ORDER_TOTALS_SQL = f"""
WITH s AS ({VALID_SALES_SQL})
SELECT invoice, max(customer_id) AS customer_id, min(invoice_ts) AS first_ts,
       count(*)::BIGINT AS lines, sum(quantity)::BIGINT AS units,
       CAST(sum(amount) AS DECIMAL(38,3)) AS amount
FROM s GROUP BY invoice
"""


def anonymous_vs_known(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and AOV of anonymous against known-customer orders."""
    return business.anonymous_vs_known(common.sales(spark, root))


ANONYMOUS_VS_KNOWN_SQL = f"""
WITH s AS ({VALID_SALES_SQL}),
t AS (SELECT * FROM (VALUES ('anonymous'), ('known')) v(customer_type)),
g AS (
  SELECT CASE WHEN customer_id IS NULL THEN 'anonymous' ELSE 'known' END AS customer_type,
         count(DISTINCT invoice) AS orders, sum(amount) AS revenue
  FROM s GROUP BY 1),
k AS (
  SELECT t.customer_type, coalesce(g.orders, 0)::BIGINT AS orders,
         CAST(coalesce(g.revenue, 0) AS DECIMAL(38,3)) AS revenue,
         CAST(g.revenue AS DOUBLE) / NULLIF(g.orders, 0) AS aov
  FROM t LEFT JOIN g USING (customer_type))
SELECT customer_type, orders, revenue, aov,
       (SELECT aov FROM k WHERE customer_type = 'anonymous')
         / (SELECT aov FROM k WHERE customer_type = 'known') AS aov_ratio
FROM k
"""


def revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Pareto view of customer spend: top-x% shares and the share reaching 80%."""
    return business.revenue_concentration(common.customer_sales(spark, root))


REVENUE_CONCENTRATION_SQL = f"""
WITH s AS ({VALID_SALES_SQL}),
c AS (SELECT customer_id, sum(amount) AS spend FROM s WHERE customer_id IS NOT NULL GROUP BY 1),
r AS (SELECT spend, row_number() OVER (ORDER BY spend DESC, customer_id) AS rk,
             sum(spend) OVER (ORDER BY spend DESC, customer_id ROWS UNBOUNDED PRECEDING) AS cum
      FROM c),
n AS (SELECT count(*) AS n, sum(spend) AS total FROM c),
cuts AS (SELECT * FROM (VALUES (1), (5), (10), (20), (50)) v(p)),
m AS (SELECT p, CAST(ceil(n.n * p / 100.0) AS BIGINT) AS k FROM cuts, n)
SELECT CAST(m.p AS DOUBLE) AS cut_pct, m.k AS customers, m.k / n.n AS customer_share,
       CAST(r.cum AS DOUBLE) / CAST(n.total AS DOUBLE) AS revenue_share
FROM m JOIN r ON r.rk = m.k, n
UNION ALL
SELECT NULL, r.rk, r.rk / n.n, CAST(r.cum AS DOUBLE) / CAST(n.total AS DOUBLE)
FROM r, n WHERE r.rk = (SELECT min(rk) FROM r, n WHERE r.cum >= 0.8 * n.total)
"""


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly KPIs on a gap-free calendar with month-on-month and year-on-year growth."""
    return business.monthly_trend(common.sales(spark, root))


MONTHLY_TREND_SQL = f"""
WITH s AS ({VALID_SALES_SQL}),
cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
m AS (SELECT month, count(*) AS lines, count(DISTINCT invoice) AS orders, sum(amount) AS revenue
      FROM s GROUP BY month),
f AS (SELECT cal.month, coalesce(lines, 0)::BIGINT AS lines, coalesce(orders, 0)::BIGINT AS orders,
             CAST(coalesce(revenue, 0) AS DECIMAL(38,3)) AS revenue
      FROM cal LEFT JOIN m USING (month))
SELECT month, lines, orders, revenue, CAST(revenue AS DOUBLE) / NULLIF(orders, 0) AS aov,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(lag(revenue, 1) OVER w AS DOUBLE), 0) - 1 AS mom_growth,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(lag(revenue, 12) OVER w AS DOUBLE), 0) - 1 AS yoy_growth
FROM f WINDOW w AS (ORDER BY month)
"""


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling stock codes by revenue."""
    return business.top_products(common.sales(spark, root), 10)


TOP_PRODUCTS_SQL = f"""
WITH s AS ({VALID_SALES_SQL}),
p AS (SELECT stock_code, CAST(sum(amount) AS DECIMAL(38,3)) AS revenue, sum(quantity)::BIGINT AS units,
             count(DISTINCT invoice)::BIGINT AS orders FROM s GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, stock_code) AS INTEGER) AS rank,
       stock_code, revenue, units, orders
FROM p ORDER BY revenue DESC, stock_code LIMIT 10
"""


def top_products_by_country(spark: SparkSession, root: str) -> DataFrame:
    """The five best-selling stock codes by units within each country."""
    return business.top_products_by_country(common.sales(spark, root), 5)


TOP_PRODUCTS_BY_COUNTRY_SQL = f"""
WITH s AS ({VALID_SALES_SQL}),
p AS (SELECT country, stock_code, sum(quantity)::BIGINT AS units,
             CAST(sum(amount) AS DECIMAL(38,3)) AS revenue FROM s GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY units DESC, revenue DESC, stock_code)
                     AS INTEGER) AS rank FROM p)
SELECT country, rank, stock_code, units, revenue FROM r WHERE rank <= 5
"""


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The twenty highest-spending known customers."""
    return business.top_customers(common.customer_sales(spark, root), 20)


TOP_CUSTOMERS_SQL = f"""
WITH s AS ({VALID_SALES_SQL}),
c AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(38,3)) AS revenue,
             count(DISTINCT invoice)::BIGINT AS orders
      FROM s WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank,
       customer_id, revenue, orders, CAST(revenue AS DOUBLE) / orders AS aov
FROM c ORDER BY revenue DESC, customer_id LIMIT 20
"""


def country_share(spark: SparkSession, root: str) -> DataFrame:
    """Sales KPIs and revenue share per country."""
    return business.country_share(common.sales(spark, root))


COUNTRY_SHARE_SQL = f"""
WITH s AS ({VALID_SALES_SQL})
SELECT country, count(*)::BIGINT AS lines, count(DISTINCT invoice)::BIGINT AS orders,
       CAST(sum(amount) AS DECIMAL(38,3)) AS revenue, count(DISTINCT customer_id)::BIGINT AS customers,
       CAST(sum(amount) AS DOUBLE) / CAST((SELECT sum(amount) FROM s) AS DOUBLE) AS revenue_share
FROM s GROUP BY country
"""


def order_timing(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue by weekday and hour of the invoice time."""
    return business.order_timing(common.sales(spark, root))


ORDER_TIMING_SQL = f"""
WITH s AS ({VALID_SALES_SQL})
SELECT CAST(isodow(invoice_ts) AS INTEGER) AS weekday, CAST(hour(invoice_ts) AS INTEGER) AS hour,
       count(DISTINCT invoice)::BIGINT AS orders, CAST(sum(amount) AS DECIMAL(38,3)) AS revenue
FROM s GROUP BY 1, 2
"""


def return_rates(spark: SparkSession, root: str) -> DataFrame:
    """Returned units and value per stock code against units and value sold."""
    lines = common.lines(spark, root)
    return business.return_rates(valid_sales(lines), cancelled_lines(lines))


RETURN_RATES_SQL = f"""
WITH l AS ({CLEAN_LINES_SQL}),
sold AS (SELECT stock_code, sum(quantity) AS u, sum(amount) AS v FROM l
         WHERE NOT starts_with(invoice, 'C') AND quantity > 0 AND price > 0 GROUP BY 1),
back AS (SELECT stock_code, -sum(quantity) AS u, -sum(amount) AS v FROM l
         WHERE starts_with(invoice, 'C') GROUP BY 1)
SELECT stock_code, coalesce(sold.u, 0)::BIGINT AS sold_units,
       CAST(coalesce(sold.v, 0) AS DECIMAL(38,3)) AS sold_value,
       coalesce(back.u, 0)::BIGINT AS returned_units,
       CAST(coalesce(back.v, 0) AS DECIMAL(38,3)) AS returned_value,
       CAST(coalesce(back.u, 0) AS DOUBLE) / NULLIF(coalesce(sold.u, 0), 0) AS unit_return_rate
FROM sold FULL OUTER JOIN back USING (stock_code)
"""


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """KPIs for every combination of country, month and customer type, with subtotals."""
    return business.kpi_cube(common.sales(spark, root))


DASHBOARD_CUBE_SQL = f"""
WITH s AS (SELECT *, CASE WHEN customer_id IS NULL THEN 'anonymous' ELSE 'known' END AS customer_type
           FROM ({VALID_SALES_SQL}))
SELECT country, month, customer_type,
       CAST(grouping(country, month, customer_type) AS INTEGER) AS grouping_level,
       count(*)::BIGINT AS lines, count(DISTINCT invoice)::BIGINT AS orders,
       CAST(sum(amount) AS DECIMAL(38,3)) AS revenue, count(DISTINCT customer_id)::BIGINT AS customers,
       CAST(sum(amount) AS DOUBLE) / count(DISTINCT invoice) AS aov
FROM s GROUP BY CUBE (country, month, customer_type)
"""


def monthly_active_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers and orders active in each month."""
    return business.monthly_active_customers_approx(common.sales(spark, root))
