"""Series jobs: store-product series decomposition and forecasts, and the
monthly revenue forecast of the invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import forecast
from tillroll.plans import common
from tillroll.plans.common import VALID_SALES_SQL
from tillroll.session import checkpointed, job_dir
from tillroll.sources.sinks import refuse_raw_zone, write_table
from tillroll.sources.tables import read_series_history

KEYS = ["series_id"]
HORIZON = 6


def _prepared(spark: SparkSession, root: str) -> DataFrame:
    return forecast.prepare_series(read_series_history(spark, root), KEYS)


def seasonal_decompose(spark: SparkSession, root: str) -> DataFrame:
    """Additive trend, seasonal and residual parts of every store-product series."""
    return forecast.seasonal_decompose(_prepared(spark, root), KEYS, "additive")


def seasonal_decompose_multiplicative(spark: SparkSession, root: str) -> DataFrame:
    """Multiplicative trend, seasonal and residual parts of every store-product series."""
    return forecast.seasonal_decompose(_prepared(spark, root), KEYS, "multiplicative")


def seasonal_index(spark: SparkSession, root: str) -> DataFrame:
    """Twelve additive seasonal indices per series, labelled by calendar month."""
    return forecast.seasonal_index(_prepared(spark, root), KEYS, "additive")


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """The last six months of every series of at least 19 months held out as test."""
    return forecast.holdout_split(_prepared(spark, root), HORIZON).select("series_id", "month", "y", "part")


def _split(spark, root):
    return forecast.holdout_split(_prepared(spark, root), HORIZON)


def forecast_seasonal_naive(spark: SparkSession, root: str) -> DataFrame:
    """Repeat the value of the same calendar month one year earlier."""
    return forecast.forecast_seasonal_naive(_split(spark, root), KEYS)


def forecast_linear(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares linear trend on the month number, over the holdout months."""
    return forecast.forecast_linear(_split(spark, root), KEYS)


def forecast_smoothing(spark: SparkSession, root: str) -> DataFrame:
    """Additive Holt-Winters (alpha 0.3, beta 0.1, gamma 0.2) over the holdout months."""
    return forecast.forecast_smoothing(_split(spark, root), KEYS)


def forecast_compare(spark: SparkSession, root: str) -> DataFrame:
    """MAPE of the three methods per series, and each series' winning method."""
    split = checkpointed(_split(spark, root))
    return forecast.forecast_compare({
        "seasonal_naive": forecast.forecast_seasonal_naive(split, KEYS),
        "linear": forecast.forecast_linear(split, KEYS),
        "smoothing": forecast.forecast_smoothing(split, KEYS),
    }, KEYS)


def forecast_next_months(spark: SparkSession, root: str) -> DataFrame:
    """The coming six months of every series, by the method that did best on its held-out months."""
    # Kept before the forecasts are made, so that no task holds the memory of both halves.
    best = checkpointed(forecast.best_methods(forecast_compare(spark, root), KEYS))
    prepared = forecast.prepare_series(read_series_history(spark, root), KEYS)
    return forecast.forecast_next(checkpointed(prepared), best, KEYS)


def monthly_series(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free monthly revenue and units per country, without a partial final month."""
    return forecast.monthly_series(common.sales(spark, root), ["country"])


def sales_forecast_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Monthly revenue, last six months held out; seasonal naive, linear trend and
    Holt-Winters compared by MAPE.  Writes the monthly forecasts beside the actuals."""
    target = out or job_dir(spark, "sales_forecast")
    refuse_raw_zone(spark, target, root)
    monthly = forecast.monthly_series(common.sales(spark, root), [])
    series = monthly.select(F.lit("total").alias("series_id"), "month", F.col("revenue").cast("double").alias("y"))
    split = forecast.holdout_split(forecast.prepare_series(series, KEYS), HORIZON, min_months=HORIZON + 13)
    split = checkpointed(split)
    methods = {
        "seasonal_naive": forecast.forecast_seasonal_naive(split, KEYS),
        "linear": forecast.forecast_linear(split, KEYS),
        "smoothing": forecast.forecast_smoothing(split, KEYS),
    }
    beside = None
    for name, df in methods.items():
        part = df.select("month", F.col("y").alias("actual"), F.lit(name).alias("method"), "forecast")
        beside = part if beside is None else beside.unionByName(part)
    write_table(beside, f"{target}/forecasts", raw_root=root)
    return forecast.forecast_compare(methods, KEYS).select("method", "mape", "skipped", "is_best")


PREPARED_SERIES_SQL = """
WITH d AS (SELECT DISTINCT series_id, month, y FROM series_history),
span AS (SELECT series_id, min(month) AS f, max(month) AS l FROM d GROUP BY 1),
cal AS (SELECT series_id, f, l, CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS month FROM span)
SELECT cal.series_id, cal.month, coalesce(d.y, 0.0) AS y,
       CAST(datediff('month', f, cal.month) AS INTEGER) AS t,
       CAST(datediff('month', f, l) + 1 AS INTEGER) AS n_months
FROM cal LEFT JOIN d ON d.series_id = cal.series_id AND d.month = cal.month
"""

TREND_SQL = f"""
WITH p AS ({PREPARED_SERIES_SQL})
SELECT *, CASE WHEN n_months >= 24 AND lag(y, 6) OVER w IS NOT NULL AND lead(y, 6) OVER w IS NOT NULL
          THEN (sum(y) OVER (w ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
                - (lag(y, 6) OVER w + lead(y, 6) OVER w) / 2.0) / 12.0 END AS trend,
       CAST(month(month) AS INTEGER) AS month_of_year
FROM p WINDOW w AS (PARTITION BY series_id ORDER BY month)
"""

SEASONAL_INDEX_SQL = f"""
WITH t AS ({TREND_SQL}),
r AS (SELECT series_id, month_of_year, avg(y - trend) AS raw FROM t WHERE trend IS NOT NULL GROUP BY 1, 2)
SELECT series_id, month_of_year, raw - avg(raw) OVER (PARTITION BY series_id) AS "index" FROM r
"""

SEASONAL_DECOMPOSE_SQL = f"""
WITH t AS ({TREND_SQL}), i AS ({SEASONAL_INDEX_SQL})
SELECT t.series_id, t.month, t.y, t.trend, CASE WHEN n_months >= 24 THEN i."index" END AS seasonal,
       t.y - t.trend - CASE WHEN n_months >= 24 THEN i."index" END AS residual
FROM t LEFT JOIN i ON i.series_id = t.series_id AND i.month_of_year = t.month_of_year
"""

SEASONAL_DECOMPOSE_MULTIPLICATIVE_SQL = f"""
WITH t AS ({TREND_SQL}),
r AS (SELECT series_id, month_of_year, avg(CASE WHEN trend <> 0 THEN y / trend END) AS raw
      FROM t WHERE trend IS NOT NULL GROUP BY 1, 2),
i AS (SELECT series_id, month_of_year,
             CASE WHEN count(raw) OVER (PARTITION BY series_id) = 12
                  THEN raw / NULLIF(avg(raw) OVER (PARTITION BY series_id), 0) END AS idx FROM r)
SELECT t.series_id, t.month, t.y, t.trend, CASE WHEN n_months >= 24 THEN i.idx END AS seasonal,
       CASE WHEN t.trend * (CASE WHEN n_months >= 24 THEN i.idx END) <> 0
            THEN t.y / (t.trend * i.idx) END AS residual
FROM t LEFT JOIN i ON i.series_id = t.series_id AND i.month_of_year = t.month_of_year
"""

HOLDOUT_SPLIT_SQL = f"""
WITH p AS ({PREPARED_SERIES_SQL})
SELECT series_id, month, y, CASE WHEN t >= n_months - 6 THEN 'test' ELSE 'train' END AS part
FROM p WHERE n_months >= 19
"""

FORECAST_SEASONAL_NAIVE_SQL = f"""
WITH p AS ({PREPARED_SERIES_SQL}),
h AS (SELECT *, lag(y, 12) OVER (PARTITION BY series_id ORDER BY month) AS forecast FROM p WHERE n_months >= 19)
SELECT series_id, month, y, forecast FROM h WHERE t >= n_months - 6
"""

FORECAST_LINEAR_SQL = f"""
WITH p AS ({PREPARED_SERIES_SQL}),
e AS (SELECT * FROM p WHERE n_months >= 19),
f AS (SELECT series_id, regr_intercept(y, t) AS a, regr_slope(y, t) AS b FROM e WHERE t < n_months - 6 GROUP BY 1)
SELECT e.series_id, e.month, e.y, f.a + f.b * e.t AS forecast
FROM e JOIN f USING (series_id) WHERE e.t >= e.n_months - 6
"""

MONTHLY_SERIES_SQL = f"""
WITH s AS ({VALID_SALES_SQL}),
b AS (SELECT min(month) AS f,
             CASE WHEN CAST(max(invoice_ts) AS DATE) < last_day(max(month)) THEN max(month) - INTERVAL 1 MONTH
                  ELSE max(month) END AS l FROM s),
cal AS (SELECT CAST(unnest(generate_series(f, CAST(l AS DATE), INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
c AS (SELECT DISTINCT country FROM s),
m AS (SELECT country, month, sum(amount) AS revenue, sum(quantity) AS units FROM s GROUP BY 1, 2)
SELECT c.country, cal.month, CAST(coalesce(m.revenue, 0) AS DECIMAL(38,3)) AS revenue,
       coalesce(m.units, 0)::BIGINT AS units
FROM c CROSS JOIN cal LEFT JOIN m ON m.country IS NOT DISTINCT FROM c.country AND m.month = cal.month
"""
