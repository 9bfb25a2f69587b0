"""Reports over a few made-up lines, with every value worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from tillroll import schema
from tillroll.plans import customers, loading, sales
from tillroll.streaming import jobs


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    def line(invoice, month, customer):
        at = dt.datetime(2024, month, 9, 10)
        return (invoice, "10001", "MUG", 2, at, Decimal("1.50"), customer, "Spain", at)

    folder = tmp_path_factory.mktemp("reports")
    rows = [line("1", 1, 1), line("2", 2, 1), line("3", 1, 2), line("4", 2, 3), line("5", 3, 3), line("6", 3, None)]
    spark.createDataFrame(rows, schema.INVOICE_LINES).coalesce(1).write.parquet(f"{folder}/invoice_lines.parquet")
    return str(folder)


def test_retention_and_repeat(spark, root):
    rows = customers.retention_and_repeat(spark, root).collect()

    def values(part, metric):
        return {(r.cohort_month and r.cohort_month.month, r.period, r.step): r.value for r in rows if (r.part, r.metric) == (part, metric)}

    assert values("cohort_retention", "active") == {(1, 0, None): 2, (1, 1, None): 1, (1, 2, None): 0, (2, 0, None): 1, (2, 1, None): 1}
    assert values("cohort_retention", "cohort_size") == {(1, 0, None): 2, (1, 1, None): 2, (1, 2, None): 2, (2, 0, None): 1, (2, 1, None): 1}
    assert values("retention_curve", "retention")[None, 0, None] == 1
    assert values("repeat_rate", "repeat_rate") == {(None, None, None): pytest.approx(2 / 3)}
    assert values("lifecycle_funnel", "customers") == {(None, None, 1): 3, (None, None, 2): 2, (None, None, 3): 0, (None, None, 5): 0, (None, None, 10): 0}


def test_estimates_are_exact_for_a_few_customers(spark, root):
    rows = sales.monthly_active_customers_approx(spark, root).collect()
    assert {r.month.month: (r.lines, r.approx_customers, r.approx_orders) for r in rows} == {1: (2, 2, 2), 2: (2, 2, 2), 3: (2, 1, 2)}


def test_business_questions(spark, tmp_path):
    def line(invoice, month, customer, code, quantity, price, country):
        at = dt.datetime(2024, month, 9, 10)
        return (invoice, code, "MUG", quantity, at, Decimal(price), customer, country, at)

    rows = [line("1", 1, 1, "A", 2, "1.50", "Spain"), line("1", 1, 1, "B", 1, "5.00", "Spain"), line("2", 2, 2, "A", 4, "1.50", "France"),
            line("3", 2, None, "A", 4, "0.50", None), line("C4", 2, 2, "A", -1, "1.50", "France")]
    spark.createDataFrame(rows, schema.INVOICE_LINES).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    found = {}
    for r in loading.business_questions(spark, str(tmp_path)).collect():
        found.setdefault(r.question[:2], {})[r.item or r.metric] = pytest.approx(r.value)
    assert found == {
        "q1": {"lines": 4, "orders": 3, "revenue": 16, "aov": 16 / 3, "customers": 2},
        "q2": {"2024-01-01": 8, "2024-02-01": 8},
        "q3": {"A": 11, "B": 5},
        "q4": {"Spain": 0.5, "France": 0.375, "(none)": 0.125},
        "q5": {"known": 7, "anonymous": 2},
        "q6": {"1": 8, "2": 6},
        "q7": {"unit_return_rate": 1 / 11, "value_return_rate": 1.5 / 16},
    }


def test_a_batch_run_again_counts_once(spark, root, tmp_path):
    """A batch is replayed when the stream stops before it is committed, with the same changes and number."""
    changes, out = jobs.monthly_changes(spark.read.parquet(f"{root}/invoice_lines.parquet")), str(tmp_path / "kpis")
    handle = jobs.monthly_kpi_batch(out)

    def published():
        return sorted((r.month.month, r.lines, r.orders, r.revenue, r.customers) for r in jobs.published_monthly(spark, out).collect())

    for _ in range(2):
        handle(changes, 0)
        assert published() == [(1, 2, 2, 6, 2), (2, 2, 2, 6, 2), (3, 2, 2, 6, 1)]
    for _ in range(2):
        handle(changes.where("month = '2024-03-01'"), 1)
        assert published() == [(1, 2, 2, 6, 2), (2, 2, 2, 6, 2), (3, 4, 4, 12, 2)]
    # A version that was cut off has no mark of completion.
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{out}/monthly/version=000000000002-x")
    assert len(published()) == 3
