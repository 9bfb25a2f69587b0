"""Laws that hold on any input, checked on the odd tables (nulls, repeats, repeated keys)."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators import business, clean, forecast, retention, rfm
from tillroll.plans import customers, forecasting
from tillroll.sources.tables import read_invoice_lines, read_series_history


@pytest.fixture(scope="module")
def lines(spark, odd_root):
    return clean.normalize_lines(read_invoice_lines(spark, odd_root))


def test_segments_partition_customers(spark, odd_root, lines):
    summary = customers.rfm_segment_summary(spark, odd_root).collect()
    known = clean.known_sales(lines).select("customer_id").distinct().count()
    assert len(summary) == 8
    assert sum(r["customers"] for r in summary) == known
    assert sum(r["customer_share"] for r in summary) == pytest.approx(1.0)
    assert sum(r["revenue_share"] for r in summary) == pytest.approx(1.0)


def test_period_zero_is_one_and_funnel_never_rises(lines):
    known = clean.known_sales(lines)
    cells = retention.cohort_retention(known).where("period = 0").collect()
    assert cells and all(r["retention"] == 1.0 for r in cells)
    steps = [r["customers"] for r in retention.lifecycle_funnel(known).orderBy("step").collect()]
    assert steps == sorted(steps, reverse=True)


def test_additive_parts_sum_to_the_series(spark, odd_root):
    parts = forecasting.seasonal_decompose(spark, odd_root).where(F.col("residual").isNotNull())
    worst = parts.select(F.max(F.abs(F.col("y") - F.col("trend") - F.col("seasonal") - F.col("residual")))).first()[0]
    assert parts.count() > 0 and worst < 1e-9
    index = forecasting.seasonal_index(spark, odd_root)
    sums = index.groupBy("series_id").agg(F.sum("index").alias("s"), F.count("*").alias("n")).collect()
    assert all(r["n"] == 12 and abs(r["s"]) < 1e-9 for r in sums)


def test_repartitioning_changes_nothing(spark, odd_root):
    raw = read_invoice_lines(spark, odd_root)
    results = []
    for parts in (1, 13):
        shuffled = clean.normalize_lines(raw.repartition(parts))
        sales = clean.valid_sales(shuffled)
        results.append((
            sorted(business.kpi_summary(sales, ["country"]).collect(), key=repr),
            sorted(rfm.rfm_segmentation(clean.known_sales(shuffled)).collect(), key=repr),
            sorted(business.top_products(sales, 10).collect(), key=repr),
        ))
    assert results[0] == results[1]


def test_prepared_series_are_gap_free(spark, odd_root):
    prepared = forecast.prepare_series(read_series_history(spark, odd_root))
    spans = prepared.groupBy("series_id").agg(F.count("*").alias("n"), F.max("n_months").alias("m"),
                                              F.countDistinct("month").alias("d")).collect()
    assert all(r["n"] == r["m"] == r["d"] for r in spans)
