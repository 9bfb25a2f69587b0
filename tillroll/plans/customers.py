"""Customer jobs: RFM segments, cohorts and retention, repeat purchase, gaps, overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import retention, rfm
from tillroll.operators.business import MONEY
from tillroll.operators.clean import cancelled_lines, valid_sales
from tillroll.plans import common
from tillroll.plans.common import CLEAN_LINES_SQL, VALID_SALES_SQL
from tillroll.session import checkpointed, job_dir
from tillroll.sources.sinks import write_table


def _known(lines: DataFrame) -> DataFrame:
    return valid_sales(lines).where(F.col("customer_id").isNotNull())


def _segments(spark: SparkSession, root: str) -> DataFrame:
    lines = common.lines(spark, root)
    sales = valid_sales(lines)
    as_of = F.date_add(sales.agg(F.max(F.to_date("invoice_ts"))).scalar(), 1)
    return rfm.rfm_segmentation(_known(lines), as_of=as_of)


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """How many known customers move between RFM segments from each quarter to the next."""
    return rfm.segment_migration(common.customer_sales(spark, root))


SEGMENT_MIGRATION_SQL = f"""
WITH s AS (SELECT * FROM ({VALID_SALES_SQL}) WHERE customer_id IS NOT NULL),
d AS (SELECT min(CAST(invoice_ts AS DATE)) AS a, max(CAST(invoice_ts AS DATE)) AS z FROM s),
q AS (SELECT CAST(unnest(generate_series(date_trunc('quarter', a), CAST(z AS TIMESTAMP), INTERVAL 3 MONTH)) AS DATE) AS snapshot, a FROM d),
b AS (SELECT snapshot, customer_id, snapshot - max(CAST(invoice_ts AS DATE)) AS r, count(DISTINCT invoice) AS f, sum(amount) AS m
      FROM q JOIN s ON invoice_ts < snapshot WHERE snapshot > a GROUP BY 1, 2),
t AS (SELECT *, ntile(5) OVER (PARTITION BY snapshot ORDER BY r DESC, customer_id) >= 4 AS hr,
             ntile(5) OVER (PARTITION BY snapshot ORDER BY f, customer_id) >= 4 AS hf,
             ntile(5) OVER (PARTITION BY snapshot ORDER BY m, customer_id) >= 4 AS hm FROM b),
g AS (SELECT snapshot, customer_id,
             CASE WHEN hm THEN CASE WHEN hr AND hf THEN 'champion' WHEN hr THEN 'promising_high_value'
                                    WHEN hf THEN 'at_risk_high_value' ELSE 'lapsed_high_value' END
                  ELSE CASE WHEN hr AND hf THEN 'regular' WHEN hr THEN 'new' WHEN hf THEN 'fading' ELSE 'lost' END END AS segment FROM t)
SELECT snapshot, from_segment, to_segment, count(*)::BIGINT AS customers
FROM (SELECT snapshot, segment AS to_segment, lag(segment) OVER (PARTITION BY customer_id ORDER BY snapshot) AS from_segment FROM g)
GROUP BY 1, 2, 3
"""


def rfm_segmentation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score every known customer on recency, frequency and spend; write the segment table."""
    target = out or job_dir(spark, "rfm_segments")
    return write_table(_segments(spark, root), target, raw_root=root).select(
        "customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "segment")


RFM_SEGMENTATION_SQL = f"""
WITH s AS ({VALID_SALES_SQL}),
as_of_day AS (SELECT CAST(max(invoice_ts) AS DATE) + 1 AS d FROM s),
b AS (SELECT customer_id, CAST((SELECT d FROM as_of_day) - max(CAST(invoice_ts AS DATE)) AS INTEGER) AS recency,
             count(DISTINCT invoice)::BIGINT AS frequency, CAST(sum(amount) AS DECIMAL(38,3)) AS monetary
      FROM s WHERE customer_id IS NOT NULL GROUP BY 1),
sc AS (SELECT *, CAST(ntile(5) OVER (ORDER BY recency DESC, customer_id) AS INTEGER) AS r_score,
              CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
              CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score FROM b)
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
  CASE (CASE WHEN r_score >= 4 THEN 'H' ELSE 'L' END) || (CASE WHEN f_score >= 4 THEN 'H' ELSE 'L' END)
       || (CASE WHEN m_score >= 4 THEN 'H' ELSE 'L' END)
    WHEN 'HHH' THEN 'champion' WHEN 'HLH' THEN 'promising_high_value'
    WHEN 'LHH' THEN 'at_risk_high_value' WHEN 'LLH' THEN 'lapsed_high_value'
    WHEN 'HHL' THEN 'regular' WHEN 'HLL' THEN 'new' WHEN 'LHL' THEN 'fading' ELSE 'lost' END AS segment
FROM sc
"""


def rfm_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers, shares and mean R, F, M for each of the eight segments."""
    return rfm.rfm_segment_summary(_segments(spark, root))


RFM_SEGMENT_SUMMARY_SQL = f"""
WITH seg AS ({RFM_SEGMENTATION_SQL}),
names AS (SELECT * FROM (VALUES ('champion'), ('promising_high_value'), ('at_risk_high_value'),
          ('lapsed_high_value'), ('regular'), ('new'), ('fading'), ('lost')) v(segment)),
g AS (SELECT segment, count(*) AS customers, sum(monetary) AS money, avg(recency) AS r,
             avg(frequency) AS f, avg(CAST(monetary AS DOUBLE)) AS m FROM seg GROUP BY 1)
SELECT names.segment, coalesce(customers, 0)::BIGINT AS customers,
       coalesce(customers, 0) / (SELECT count(*) FROM seg) AS customer_share,
       CAST(coalesce(money, 0) AS DOUBLE) / CAST((SELECT sum(monetary) FROM seg) AS DOUBLE) AS revenue_share,
       CAST(r AS DOUBLE) AS avg_recency, CAST(f AS DOUBLE) AS avg_frequency, m AS avg_monetary
FROM names LEFT JOIN g USING (segment)
"""


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """First-purchase month per known customer, flagging the left-truncated first month."""
    lines = common.lines(spark, root)
    first = valid_sales(lines).agg(F.min("month")).scalar()
    return retention.customer_cohorts(_known(lines), first_month=first)


CUSTOMER_COHORTS_SQL = f"""
WITH s AS ({VALID_SALES_SQL})
SELECT customer_id, min(invoice_ts) AS first_ts, CAST(date_trunc('month', min(invoice_ts)) AS DATE) AS cohort_month,
       CAST(date_trunc('month', min(invoice_ts)) AS DATE) = (SELECT min(month) FROM s) AS left_truncated
FROM s WHERE customer_id IS NOT NULL GROUP BY 1
"""


def _bounds(lines: DataFrame):
    b = retention.data_bounds(valid_sales(lines))
    return (b.select("first_month").scalar(), b.select("last_month").scalar(),
            b.select("last_partial").scalar())


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each monthly first-purchase cohort that buys in each following month."""
    lines = common.lines(spark, root)
    _, last, _ = _bounds(lines)
    return retention.cohort_retention(_known(lines), 12, last_month=last)


COHORT_RETENTION_SQL = f"""
WITH s AS ({VALID_SALES_SQL}),
k AS (SELECT * FROM s WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM k GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
grid AS (SELECT cohort_month, cohort_size, p AS period FROM sizes, range(0, 13) t(p)
         WHERE cohort_month + to_months(CAST(p AS INTEGER)) <= (SELECT max(month) FROM s)),
act AS (SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS period,
               count(*) AS active
        FROM (SELECT DISTINCT customer_id, month FROM k) a JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT grid.cohort_month, CAST(grid.period AS INTEGER) AS period, cohort_size::BIGINT AS cohort_size,
       coalesce(active, 0)::BIGINT AS active, coalesce(active, 0) / cohort_size AS retention
FROM grid LEFT JOIN act ON grid.cohort_month = act.cohort_month AND grid.period = act.period
"""


def retention_curve(spark: SparkSession, root: str) -> DataFrame:
    """Size-weighted retention per month offset, without the left-truncated first
    cohort and without a partial last month."""
    lines = common.lines(spark, root)
    first, last, partial = _bounds(lines)
    cells = retention.cohort_retention(_known(lines), 12, last_month=last)
    return retention.retention_curve(cells, first, last, partial)


RETENTION_CURVE_SQL = f"""
WITH s AS ({VALID_SALES_SQL}),
b AS (SELECT min(month) AS fm, max(month) AS lm,
             CAST(max(invoice_ts) AS DATE) < last_day(max(month)) AS partial FROM s),
cells AS ({COHORT_RETENTION_SQL})
SELECT CAST(period AS INTEGER) AS period, count(*)::BIGINT AS cohorts, sum(cohort_size)::BIGINT AS customers,
       sum(active)::BIGINT AS active, sum(active) / sum(cohort_size) AS retention
FROM cells, b
WHERE cohort_month <> b.fm AND NOT (cohort_month + to_months(period) = b.lm AND b.partial)
GROUP BY period
"""


def repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of known customers who placed two or more orders."""
    return retention.repeat_rate(common.customer_sales(spark, root))


REPEAT_RATE_SQL = f"""
WITH s AS ({VALID_SALES_SQL}),
o AS (SELECT customer_id, count(DISTINCT invoice) AS n FROM s WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT count(*)::BIGINT AS customers, count(*) FILTER (WHERE n >= 2)::BIGINT AS repeat_customers,
       count(*) FILTER (WHERE n >= 2) / NULLIF(count(*), 0) AS repeat_rate
FROM o
"""


def lifecycle_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Known customers reaching 1, 2, 3, 5 and 10 orders, with conversions."""
    return retention.lifecycle_funnel(common.customer_sales(spark, root))


LIFECYCLE_FUNNEL_SQL = f"""
WITH s AS ({VALID_SALES_SQL}),
o AS (SELECT customer_id, count(DISTINCT invoice) AS n FROM s WHERE customer_id IS NOT NULL GROUP BY 1),
st AS (SELECT * FROM (VALUES (1, 0), (2, 1), (3, 2), (5, 3), (10, 4)) v(step, i)),
c AS (SELECT step, i, (SELECT count(*) FROM o WHERE n >= step) AS customers FROM st)
SELECT CAST(step AS INTEGER) AS step, customers::BIGINT AS customers,
       customers / NULLIF(lag(customers) OVER (ORDER BY i), 0) AS step_conversion,
       customers / NULLIF(first_value(customers) OVER (ORDER BY i), 0) AS overall_conversion
FROM c
"""


def repurchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of days between a known customer's consecutive orders."""
    return retention.repurchase_gaps(common.customer_sales(spark, root), exact=True)


def repurchase_gaps_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of days between consecutive orders."""
    return retention.repurchase_gaps(common.customer_sales(spark, root), exact=False)


REPURCHASE_GAPS_SQL = f"""
WITH s AS ({VALID_SALES_SQL}),
o AS (SELECT customer_id, invoice, min(invoice_ts) AS ts FROM s WHERE customer_id IS NOT NULL GROUP BY 1, 2),
g AS (SELECT customer_id,
             (epoch(ts) - epoch(lag(ts) OVER (PARTITION BY customer_id ORDER BY ts, invoice))) / 86400.0 AS gap
      FROM o)
SELECT count(gap)::BIGINT AS gaps, count(DISTINCT customer_id) FILTER (WHERE gap IS NOT NULL)::BIGINT AS customers,
       avg(gap) AS mean, quantile_cont(gap, 0.25) AS p25, quantile_cont(gap, 0.5) AS p50,
       quantile_cont(gap, 0.75) AS p75, quantile_cont(gap, 0.9) AS p90
FROM g
"""


def customer_overview(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per known customer: cohort, order history, returns and segment."""
    lines = common.lines(spark, root)
    known = _known(lines)
    history = known.groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_ts"), F.max("invoice_ts").alias("last_ts"),
        F.count_distinct("invoice").alias("orders"), F.sum("amount").cast(MONEY).alias("revenue"))
    returned = (cancelled_lines(lines).where(F.col("customer_id").isNotNull())
                .groupBy("customer_id").agg((-F.sum("amount")).cast(MONEY).alias("returned_value")))
    segments = _segments(spark, root).select("customer_id", "segment")
    return (history.join(returned, "customer_id", "left").join(segments, "customer_id", "left")
            .select("customer_id", F.trunc(F.to_date("first_ts"), "month").alias("cohort_month"),
                    "first_ts", "last_ts", "orders", "revenue",
                    F.coalesce("returned_value", F.lit(0).cast(MONEY)).cast(MONEY).alias("returned_value"),
                    "segment"))


CUSTOMER_OVERVIEW_SQL = f"""
WITH l AS ({CLEAN_LINES_SQL}),
s AS (SELECT * FROM l WHERE NOT starts_with(invoice, 'C') AND quantity > 0 AND price > 0
      AND customer_id IS NOT NULL),
h AS (SELECT customer_id, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
             count(DISTINCT invoice)::BIGINT AS orders, CAST(sum(amount) AS DECIMAL(38,3)) AS revenue
      FROM s GROUP BY 1),
r AS (SELECT customer_id, -sum(amount) AS rv FROM l WHERE starts_with(invoice, 'C') AND customer_id IS NOT NULL
      GROUP BY 1),
seg AS ({RFM_SEGMENTATION_SQL})
SELECT h.customer_id, CAST(date_trunc('month', first_ts) AS DATE) AS cohort_month, first_ts, last_ts, orders,
       revenue, CAST(coalesce(rv, 0) AS DECIMAL(38,3)) AS returned_value, seg.segment
FROM h LEFT JOIN r USING (customer_id) LEFT JOIN seg USING (customer_id)
"""


def retention_and_repeat(spark: SparkSession, root: str) -> DataFrame:
    """Cohort retention matrix and curve, repeat rate and order-count funnel in one
    long table: part, cohort_month, period, step, metric, value."""
    lines = common.lines(spark, root)
    known = checkpointed(_known(lines).select("customer_id", "invoice", "month").distinct())
    first, last, partial = _bounds(lines)
    cells = retention.cohort_retention(known, 12, last_month=last)
    curve = retention.retention_curve(cells, first, last, partial)
    repeat = retention.repeat_rate(known)
    funnel = retention.lifecycle_funnel(known)
    null_date, null_int = F.lit(None).cast("date"), F.lit(None).cast("int")

    def long(part, df, cohort, period, step, metrics):
        return df.select(F.lit(part).alias("part"), cohort.alias("cohort_month"), period.alias("period"),
                         step.alias("step"),
                         F.inline(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                     F.col(m).cast("double").alias("value"))
                                            for m in metrics])))

    return (long("cohort_retention", cells, F.col("cohort_month"), F.col("period"), null_int,
                 ["cohort_size", "active", "retention"])
            .unionByName(long("retention_curve", curve, null_date, F.col("period"), null_int,
                              ["cohorts", "customers", "active", "retention"]))
            .unionByName(long("repeat_rate", repeat, null_date, null_int, null_int,
                              ["customers", "repeat_customers", "repeat_rate"]))
            .unionByName(long("lifecycle_funnel", funnel, null_date, null_int, F.col("step"),
                              ["customers", "step_conversion", "overall_conversion"])))


def cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per cohort customer in each month after first purchase, and its running total."""
    lines = common.lines(spark, root)
    _, last, _ = _bounds(lines)
    return retention.cohort_revenue(_known(lines), 12, last_month=last)


COHORT_REVENUE_SQL = f"""
WITH s AS ({VALID_SALES_SQL}),
k AS (SELECT * FROM s WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM k GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
grid AS (SELECT cohort_month, cohort_size, p AS period FROM sizes, range(0, 13) t(p)
         WHERE cohort_month + to_months(CAST(p AS INTEGER)) <= (SELECT max(month) FROM s)),
rev AS (SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, k.month) AS INTEGER) AS period,
               sum(k.amount) AS revenue
        FROM k JOIN c USING (customer_id) GROUP BY 1, 2),
f AS (SELECT grid.cohort_month, CAST(grid.period AS INTEGER) AS period, cohort_size::BIGINT AS cohort_size,
             CAST(coalesce(rev.revenue, 0) AS DECIMAL(38,3)) AS revenue
      FROM grid LEFT JOIN rev ON grid.cohort_month = rev.cohort_month AND grid.period = rev.period)
SELECT cohort_month, period, cohort_size, revenue, CAST(revenue AS DOUBLE) / cohort_size AS revenue_per_customer,
       CAST(sum(revenue) OVER (PARTITION BY cohort_month ORDER BY period) AS DOUBLE) / cohort_size
         AS cumulative_per_customer
FROM f
"""
