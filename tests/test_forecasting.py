"""Series jobs: reference SQL, a hand-built calendar fixture, and Holt-Winters
against a plain loop."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import forecast
from tillroll.plans import forecasting
from sqlcheck import assert_matches_sql, duckdb_result

CASES = [
    (forecasting.seasonal_decompose, forecasting.SEASONAL_DECOMPOSE_SQL),
    (forecasting.seasonal_decompose_multiplicative, forecasting.SEASONAL_DECOMPOSE_MULTIPLICATIVE_SQL),
    (forecasting.seasonal_index, forecasting.SEASONAL_INDEX_SQL),
    (forecasting.holdout_split, forecasting.HOLDOUT_SPLIT_SQL),
    (forecasting.forecast_seasonal_naive, forecasting.FORECAST_SEASONAL_NAIVE_SQL),
    (forecasting.forecast_linear, forecasting.FORECAST_LINEAR_SQL),
    (forecasting.monthly_series, forecasting.MONTHLY_SERIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), sql, root, rel=1e-6)


def _december_series(spark):
    rows = []
    for t in range(36):
        month = dt.date(2009 + (11 + t) // 12, (11 + t) % 12 + 1, 1)
        rows.append(("s", month, 100.0 + 2 * t + (22.0 if month.month == 11 else -2.0)))
    return spark.createDataFrame(rows, "series_id string, month date, y double")


def test_seasonal_labels_follow_the_calendar(spark):
    prepared = forecast.prepare_series(_december_series(spark))
    index = {r["month_of_year"]: r["index"] for r in forecast.seasonal_index(prepared).collect()}
    assert index[11] == pytest.approx(22.0) and all(index[m] == pytest.approx(-2.0) for m in index if m != 11)
    parts = forecast.seasonal_decompose(prepared).orderBy("month").collect()
    for t, r in enumerate(parts):
        if 6 <= t <= 29:
            assert r["trend"] == pytest.approx(100 + 2 * t)
            assert r["y"] == pytest.approx(r["trend"] + r["seasonal"] + r["residual"])
        else:
            assert r["trend"] is None


def _holt_winters(ys, horizon, alpha=0.3, beta=0.1, gamma=0.2):
    level = sum(ys[:12]) / 12
    trend = 0.0
    season = [y - level for y in ys[:12]]
    for t in range(12, len(ys)):
        old = season[t - 12]
        new_level = alpha * (ys[t] - old) + (1 - alpha) * (level + trend)
        trend = beta * (new_level - level) + (1 - beta) * trend
        season.append(gamma * (ys[t] - new_level) + (1 - gamma) * old)
        level = new_level
    n = len(ys)
    return [level + h * trend + season[n + h - 1 - 12] for h in range(1, horizon + 1)]


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_smoothing_matches_plain_loop(spark, request, which):
    root = request.getfixturevalue(which)
    _, split = duckdb_result(forecasting.HOLDOUT_SPLIT_SQL + " ORDER BY series_id, month", root)
    series = {}
    for sid, month, y, part in split:
        series.setdefault(sid, []).append((month, y, part))
    got = {(r["series_id"], r["month"]): r["forecast"] for r in forecasting.forecast_smoothing(spark, root).collect()}
    count = 0
    for sid, rows in series.items():
        train = [y for _, y, p in rows if p == "train"]
        test = [(m, y) for m, y, p in rows if p == "test"]
        for (m, _), f in zip(test, _holt_winters(train, len(test))):
            assert got[(sid, m)] == pytest.approx(f, rel=1e-9, abs=1e-9)
            count += 1
    assert count == len(got)


def test_compare_picks_lowest_mape(spark, small_root):
    rows = forecasting.forecast_compare(spark, small_root).collect()
    by_series = {}
    for r in rows:
        by_series.setdefault(r["series_id"], []).append(r)
    for sid, methods in by_series.items():
        assert sorted(m["method"] for m in methods) == ["linear", "seasonal_naive", "smoothing"]
        scored = [m for m in methods if m["mape"] is not None]
        best = [m for m in methods if m["is_best"]]
        if scored:
            want = min(scored, key=lambda m: (m["mape"], m["method"]))
            assert [b["method"] for b in best] == [want["method"]]
        else:
            assert not best


def _next_months(month, n):
    return [dt.date(month.year + (month.month - 1 + h) // 12, (month.month - 1 + h) % 12 + 1, 1) for h in range(1, n + 1)]


def test_next_months_use_the_best_method_on_the_whole_series(spark, small_root):
    _, rows = duckdb_result(forecasting.HOLDOUT_SPLIT_SQL + " ORDER BY series_id, month", small_root)
    series, scores = {}, {}
    for sid, month, y, _ in rows:
        series.setdefault(sid, []).append((month, y))
    for r in forecasting.forecast_compare(spark, small_root).collect():
        if r["mape"] is not None:
            scores.setdefault(r["series_id"], []).append((r["mape"], r["method"]))
    want = {}
    for sid, values in series.items():
        ys, n = [y for _, y in values], len(values)
        least = min(scores.get(sid, [(0, "")]))[0]
        method = min((m for s, m in scores.get(sid, []) if s - least < 1e-9), default="seasonal_naive")
        if method == "smoothing":
            ahead = _holt_winters(ys, 6)
        elif method == "linear":
            mid, mean = (n - 1) / 2, sum(ys) / n
            slope = sum((t - mid) * (y - mean) for t, y in enumerate(ys)) / sum((t - mid) ** 2 for t in range(n))
            ahead = [mean + slope * (n - 1 + h - mid) for h in range(1, 7)]
        else:
            ahead = ys[n - 12 : n - 6]
        want |= {(sid, m): (method, f) for m, f in zip(_next_months(values[-1][0], 6), ahead)}
    got = {(r["series_id"], r["month"]): r for r in forecasting.forecast_next_months(spark, small_root).collect()}
    assert got.keys() == want.keys() and len({m for m, _ in want.values()}) == 3
    for key, (method, value) in want.items():
        assert got[key]["method"] == method and got[key]["forecast"] == pytest.approx(value, rel=1e-7, abs=1e-7)


def test_sales_forecast_job_writes_forecasts(spark, small_root, tmp_path):
    out = str(tmp_path / "fc")
    result = forecasting.sales_forecast_job(spark, small_root, out=out).collect()
    assert sorted(r["method"] for r in result) == ["linear", "seasonal_naive", "smoothing"]
    assert sum(r["is_best"] for r in result) == 1
    from tillroll.sources.sinks import read_latest
    written = read_latest(spark, f"{out}/forecasts")
    assert written.count() == 18
    monthly = {r["month"]: float(r["revenue"]) for r in
               forecast.monthly_series(__import__("tillroll.plans.common", fromlist=["x"]).sales(spark, small_root), [])
               .collect()}
    for r in written.where(F.col("method") == "seasonal_naive").collect():
        prior = dt.date(r["month"].year - 1, r["month"].month, 1)
        assert r["forecast"] == pytest.approx(monthly[prior])


def test_next_months_are_forecast_apart_from_the_comparison(spark, small_root):
    plan = forecasting.forecast_next_months(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    assert "month" in plan and "mape" not in plan
