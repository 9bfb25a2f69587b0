"""Monthly series: gap-free preparation, seasonal decomposition and forecasts.

Every operator works on many series at once, keyed by ``keys``.  A series is
at most a calendar's worth of months, so windows and collected arrays per
series are bounded by its length, whatever the number of series; the series
themselves spread over all tasks.

Seasonal labels follow the calendar month of each row, never its position: a
series starting in December has its first value under month 12.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month() -> Column:
    return F.expr("INTERVAL 1 MONTH")


def prepare_series(raw: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Repeated rows once; every month from first to last present; missing or null y as 0.

    Adds ``t`` (months since the series' first month) and ``n_months``.
    """
    keys = list(keys)
    dedup = raw.dropDuplicates([*keys, "month"])
    span = dedup.groupBy(*keys).agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    calendar = span.select(*keys, "_first", "_last",
                           F.explode(F.sequence("_first", "_last", _month())).alias("month"))
    return calendar.join(dedup, [*keys, "month"], "left").select(
        *keys, "month", F.coalesce(F.col("y").cast("double"), F.lit(0.0)).alias("y"),
        F.months_between("month", "_first").cast("int").alias("t"),
        (F.months_between("_last", "_first").cast("int") + 1).alias("n_months"))


def with_trend(prepared: DataFrame, keys: Sequence[str] = ("series_id",), min_months: int = 24) -> DataFrame:
    """Centred 2x12 moving average: (sum of the 13 centred values - (first + last) / 2) / 12.

    Null for the first and last six months and for series shorter than ``min_months``.
    """
    w = Window.partitionBy(*keys).orderBy("month")
    first, last = F.lag("y", 6).over(w), F.lead("y", 6).over(w)
    total = F.sum("y").over(w.rowsBetween(-6, 6))
    trend = F.when((F.col("n_months") >= min_months) & first.isNotNull() & last.isNotNull(),
                   (total - (first + last) / 2.0) / 12.0)
    return prepared.withColumn("trend", trend).withColumn("month_of_year", F.month("month").cast("int"))


def seasonal_index(prepared: DataFrame, keys: Sequence[str] = ("series_id",), model: str = "additive",
                   min_months: int = 24) -> DataFrame:
    """Twelve seasonal indices per series of at least ``min_months``, by calendar month.

    Additive: mean of y - trend per calendar month, centred to sum 0.
    Multiplicative: mean of y / trend (trend not 0) per calendar month, scaled to
    mean 1; a calendar month without ratios makes the series' indices null.
    """
    keys = list(keys)
    t = with_trend(prepared, keys, min_months).where(F.col("trend").isNotNull())
    if model == "additive":
        detrended = F.col("y") - F.col("trend")
    elif model == "multiplicative":
        detrended = F.when(F.col("trend") != 0, F.col("y") / F.col("trend"))
    else:
        raise ValueError("model must be 'additive' or 'multiplicative'")
    raw = (t.select(*keys, "month_of_year", detrended.alias("_d")).groupBy(*keys, "month_of_year")
           .agg(F.avg("_d").alias("_raw")))
    series = Window.partitionBy(*keys)
    if model == "additive":
        index = F.col("_raw") - F.avg("_raw").over(series)
    else:
        complete = F.count("_raw").over(series) == 12
        index = F.when(complete, F.try_divide(F.col("_raw"), F.nullif(F.avg("_raw").over(series), F.lit(0.0))))
    return raw.select(*keys, "month_of_year", index.alias("index"))


def seasonal_decompose(prepared: DataFrame, keys: Sequence[str] = ("series_id",), model: str = "additive",
                       min_months: int = 24) -> DataFrame:
    """Trend, seasonal and residual parts of every series; short series get nulls."""
    keys = list(keys)
    trended = with_trend(prepared, keys, min_months)
    index = seasonal_index(prepared, keys, model, min_months)
    joined = trended.join(index, [*keys, "month_of_year"], "left").withColumn(
        "seasonal", F.when(F.col("n_months") >= min_months, F.col("index")))
    if model == "additive":
        residual = F.col("y") - F.col("trend") - F.col("seasonal")
    else:
        product = F.col("trend") * F.col("seasonal")
        residual = F.when(product != 0, F.col("y") / product)
    return joined.select(*keys, "month", "y", "trend", "seasonal", residual.alias("residual"))


def holdout_split(prepared: DataFrame, horizon: int = 6, min_months: int = 19) -> DataFrame:
    """Mark the last ``horizon`` months of each long-enough series as 'test'."""
    eligible = prepared.where(F.col("n_months") >= min_months)
    return eligible.withColumn(
        "part", F.when(F.col("t") >= F.col("n_months") - horizon, F.lit("test")).otherwise(F.lit("train")))


def forecast_seasonal_naive(split: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Forecast = the value twelve months earlier (in training for horizons <= 12)."""
    w = Window.partitionBy(*keys).orderBy("month")
    return (split.withColumn("forecast", F.lag("y", 12).over(w)).where(F.col("part") == "test")
            .select(*keys, "month", "y", "forecast"))


def forecast_linear(split: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Least-squares line ``a + b t`` on the training months, extended to the test months."""
    keys = list(keys)
    fit = (split.where(F.col("part") == "train").groupBy(*keys)
           .agg(F.regr_intercept("y", "t").alias("_a"), F.regr_slope("y", "t").alias("_b")))
    test = split.where(F.col("part") == "test")
    return test.join(fit, keys).select(*keys, "month", "y",
                                       (F.col("_a") + F.col("_b") * F.col("t")).alias("forecast"))


def forecast_smoothing(split: DataFrame, keys: Sequence[str] = ("series_id",), alpha: float = 0.3,
                       beta: float = 0.1, gamma: float = 0.2, period: int = 12) -> DataFrame:
    """Additive Holt-Winters with fixed weights, run inside one SQL ``aggregate``.

    Start: level = mean of the first ``period`` training values, trend 0, season
    i = y_i - level.  Each later training month updates level, trend and its
    season slot in order.  Forecast h months ahead = level + h trend + the
    latest season of the same calendar month.  The recursion runs JVM-side over
    each series' ordered array of training values.
    """
    keys = list(keys)
    train = split.where(F.col("part") == "train")
    arrays = train.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("t", "y"))).alias("_pts"))
    ys = F.transform("_pts", lambda p: p["y"])
    level0 = F.aggregate(F.slice("_ys", 1, period), F.lit(0.0), lambda a, v: a + v) / float(period)
    arrays = arrays.select(*keys, ys.alias("_ys")).withColumn("_l0", level0).withColumn(
        "_n", F.size("_ys"))
    init = F.struct(F.col("_l0").alias("L"), F.lit(0.0).alias("T"),
                    F.transform(F.slice("_ys", 1, period), lambda v: v - F.col("_l0")).alias("S"),
                    F.lit(period).alias("i"))

    def step(acc, y):
        slot = acc["i"] % period
        s_old = F.element_at(acc["S"], slot + 1)
        level = alpha * (y - s_old) + (1 - alpha) * (acc["L"] + acc["T"])
        trend = beta * (level - acc["L"]) + (1 - beta) * acc["T"]
        season = gamma * (y - level) + (1 - gamma) * s_old
        return F.struct(level.alias("L"), trend.alias("T"),
                        F.transform(acc["S"], lambda s, k: F.when(k == slot, season).otherwise(s)).alias("S"),
                        (acc["i"] + 1).alias("i"))

    rest = F.slice("_ys", period + 1, F.greatest(F.col("_n") - period, F.lit(1)))
    rest = F.when(F.col("_n") > period, rest).otherwise(F.array().cast("array<double>"))
    state = arrays.select(*keys, "_n", F.aggregate(rest, init, step).alias("_s"))
    test = split.where(F.col("part") == "test")
    h = F.col("t") - (F.col("_n") - 1)
    forecast = (F.col("_s.L") + h * F.col("_s.T")
                + F.element_at(F.col("_s.S"), (F.col("t") % period) + 1))
    return test.join(state, keys).select(*keys, "month", "y", forecast.alias("forecast"))


def forecast_compare(forecasts: dict[str, DataFrame], keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """MAPE (over months with y != 0), skipped months and the best method per series."""
    keys = list(keys)
    union = None
    for method, df in forecasts.items():
        tagged = df.select(*keys, F.lit(method).alias("method"), "y", "forecast")
        union = tagged if union is None else union.unionByName(tagged)
    err = F.when(F.col("y") != 0, F.abs(F.col("y") - F.col("forecast")) / F.abs(F.col("y")))
    scores = union.groupBy(*keys, "method").agg(
        (F.avg(err) * 100.0).alias("mape"), F.count_if(F.col("y") == 0).cast("int").alias("skipped"))
    w = Window.partitionBy(*keys).orderBy(F.col("mape").asc_nulls_last(), F.col("method").asc())
    return scores.withColumn("is_best", (F.row_number().over(w) == 1) & F.col("mape").isNotNull()).select(
        *keys, "method", "mape", "skipped", "is_best")


def best_methods(scores: DataFrame, keys: Sequence[str] = ("series_id",), otherwise: str = "seasonal_naive") -> DataFrame:
    """The method of lowest MAPE of every series; within 1e-9 the first name wins, and without any MAPE `otherwise`."""
    least = F.min("mape").over(Window.partitionBy(*keys))
    near = F.when(F.col("mape") - F.col("_least") < 1e-9, F.col("method"))
    return scores.withColumn("_least", least).groupBy(*keys).agg(F.coalesce(F.min(near), F.lit(otherwise)).alias("method"))


def forecast_next(prepared: DataFrame, methods: DataFrame, keys: Sequence[str] = ("series_id",), horizon: int = 6) -> DataFrame:
    """Forecast the `horizon` months after each series' last with the method that `methods` names for it.

    The whole series is what the method learns from, held-out months included; each series is fitted once.
    """
    keys = list(keys)
    known = prepared.join(methods, keys).withColumn("part", F.lit("train"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    coming = known.where("t = n_months - 1").withColumn("_h", ahead).withColumn("part", F.lit("test")).withColumn(
        "month", F.add_months("month", F.col("_h"))).withColumn("t", F.col("t") + F.col("_h")).withColumn("y", F.lit(None).cast("double"))
    months = known.unionByName(coming.drop("_h"))
    forecasters = {"seasonal_naive": forecast_seasonal_naive, "linear": forecast_linear, "smoothing": forecast_smoothing}
    out = None
    for method, run in forecasters.items():
        own = run(months.where(F.col("method") == method), keys).select(*keys, "month", F.lit(method).alias("method"), "forecast")
        out = own if out is None else out.unionByName(own)
    return out


def monthly_series(sales: DataFrame, keys: Sequence[str] = ("country",), drop_partial_last: bool = True) -> DataFrame:
    """Gap-free monthly revenue and units per key over one shared calendar.

    The calendar runs from the first month with sales to the last complete
    month; every key that has sales gets every month, zero when empty.
    """
    keys = list(keys)
    bounds = sales.agg(F.min("month").alias("_first"), F.max("month").alias("_last"),
                       F.max("invoice_ts").alias("_last_ts"))
    end = F.col("_last")
    if drop_partial_last:
        end = F.when(F.to_date("_last_ts") < F.last_day("_last"), F.add_months("_last", -1)).otherwise(end)
    calendar = bounds.select(F.explode(F.when(end >= F.col("_first"), F.sequence("_first", end, _month()))).alias("month")).where(
        F.col("month").isNotNull())
    totals = sales.groupBy(*keys, "month").agg(F.sum("amount").cast("decimal(38,3)").alias("revenue"),
                                              F.sum("quantity").cast("long").alias("units"))
    if keys:
        members = sales.select(*keys).distinct()
        grid = _grid(members, calendar)
    else:
        grid = calendar
    g, m = grid.alias("g"), totals.alias("m")
    on = [F.col(f"g.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys] + [F.col("g.month") == F.col("m.month")]
    return g.join(m, on, "left").select(
        *[F.col(f"g.{k}").alias(k) for k in keys], F.col("g.month").alias("month"),
        F.coalesce("m.revenue", F.lit(0).cast("decimal(38,3)")).alias("revenue"),
        F.coalesce("m.units", F.lit(0)).cast("long").alias("units"))


def _grid(members: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every member with every calendar month.

    The calendar is a handful of months, so it is folded into an array column
    of each member row and exploded -- no join is needed.
    """
    months = calendar.agg(F.collect_list("month").alias("_months")).scalar()
    return members.select("*", F.explode(months).alias("month"))
