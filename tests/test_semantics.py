"""Hand-checkable semantics on twelve made-up invoice lines and two small planted sets."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll import schema
from tillroll.operators import business, churn, clean, retention, rfm

# Made-up lines: a repeated row, a cancellation, an anonymous order, a write-off without text.
TINY = [
    ("1001", "A", "MUG", 2, "2009-12-01 09:00:00", "5.000", 1, "UK"),
    ("1001", "B", "TRAY", 1, "2009-12-01 09:00:00", "10.000", 1, "UK"),
    ("1002", "A", "MUG", 1, "2010-01-10 10:00:00", "5.000", 2, "FR"),
    ("1002", "A", "MUG", 1, "2010-01-10 10:00:00", "5.000", 2, "FR"),
    ("1002", "B", "TRAY", 2, "2010-01-10 10:00:00", "10.000", 2, "FR"),
    ("1003", "C", "LAMP", 1, "2010-01-31 23:59:00", "20.000", 3, "UK"),
    ("1004", "C", "LAMP", 5, "2010-02-01 00:00:00", "20.000", None, "UK"),
    ("1005", "A", "MUG", 4, "2010-02-15 12:00:00", "5.000", 2, "FR"),
    ("C1006", "B", "TRAY", -1, "2010-02-20 12:00:00", "10.000", 2, "FR"),
    ("1007", "D", None, 3, "2010-02-21 12:00:00", "0.000", None, "UK"),
    ("1008", "B", "TRAY", 1, "2010-03-05 12:00:00", "10.000", 1, "UK"),
    ("1008", "C", "LAMP", 1, "2010-03-05 12:00:00", "20.000", 1, "UK"),
]


@pytest.fixture(scope="module")
def tiny(spark):
    rows = [(i, s, d, q, dt.datetime.fromisoformat(t), Decimal(p), c, co, dt.datetime(2010, 3, 6))
            for i, s, d, q, t, p, c, co in TINY]
    return clean.normalize_lines(spark.createDataFrame(rows, schema.INVOICE_LINES))


def test_ledger_classes(spark, tiny):
    rows = {r["class"]: r["rows"] for r in clean.cleaning_ledger(
        spark.createDataFrame([(*r[:4], dt.datetime.fromisoformat(r[4]), Decimal(r[5]), r[6], r[7], None)
                               for r in TINY], schema.INVOICE_LINES)).collect()}
    assert rows == {"cancelled": 1, "invalid": 1, "anonymous_sale": 1, "known_sale": 9}


def test_kpis_count_orders_not_rows(tiny):
    k = business.kpi_summary(clean.valid_sales(tiny)).collect()[0]
    assert (k["lines"], k["orders"], k["revenue"], k["customers"]) == (10, 6, Decimal("220.000"), 3)
    assert k["aov"] == pytest.approx(220 / 6)
    a = {r["customer_type"]: r for r in business.anonymous_vs_known(clean.valid_sales(tiny)).collect()}
    assert a["anonymous"]["aov"] == pytest.approx(100.0) and a["known"]["aov"] == pytest.approx(24.0)


def test_month_boundaries(tiny):
    trend = {r["month"]: r["revenue"] for r in business.monthly_trend(clean.valid_sales(tiny)).collect()}
    assert [trend[dt.date(2009, 12, 1)], trend[dt.date(2010, 1, 1)], trend[dt.date(2010, 2, 1)],
            trend[dt.date(2010, 3, 1)]] == [20, 50, 120, 30]


def test_rfm_base_as_of_next_day(tiny):
    base = {r["customer_id"]: (r["recency"], r["frequency"], r["monetary"])
            for r in rfm.rfm_base(clean.known_sales(tiny)).collect()}
    assert base == {1: (1, 2, 50), 2: (19, 2, 50), 3: (34, 1, 20)}


def test_retention_zero_versus_unobserved(tiny):
    cells = {(r["cohort_month"], r["period"]): r["retention"]
             for r in retention.cohort_retention(clean.known_sales(tiny)).collect()}
    dec, jan = dt.date(2009, 12, 1), dt.date(2010, 1, 1)
    assert [cells[(dec, p)] for p in range(4)] == [1.0, 0.0, 0.0, 1.0]
    assert [cells[(jan, p)] for p in range(3)] == [1.0, 0.5, 0.0] and (jan, 3) not in cells


def test_curve_leaves_out_first_cohort_and_partial_month(tiny):
    sales = clean.valid_sales(tiny)
    b = retention.data_bounds(sales)
    cells = retention.cohort_retention(clean.known_sales(tiny))
    curve = {r["period"]: r["retention"] for r in retention.retention_curve(
        cells, b.select("first_month").scalar(), b.select("last_month").scalar(),
        b.select("last_partial").scalar()).collect()}
    assert curve == {0: 1.0, 1: 0.5}


def test_repeat_rate(tiny):
    assert retention.repeat_rate(clean.known_sales(tiny)).collect()[0]["repeat_rate"] == pytest.approx(2 / 3)


def test_churn_labels_use_only_the_horizon(tiny):
    labels = {r["customer_id"]: r["label"] for r in churn.churn_labels(
        clean.known_sales(tiny), dt.datetime(2010, 2, 1), 28, data_end=dt.datetime(2010, 3, 5, 12)).collect()}
    assert labels == {1: 1, 2: 0, 3: 1}


def test_first_matching_rule_wins(spark):
    df = spark.createDataFrame([(1, 10), (2, 5), (3, 0), (4, None)], "id int, x int")
    high, mid = ("high", F.col("x") >= 10), ("mid", F.col("x") >= 5)
    label = lambda rules, default: [r["class"] for r in
                                    clean.classify_first_match(df, rules, default).orderBy("id").collect()]
    assert label([high, mid], "other") == ["high", "mid", "other", "other"]
    assert label([mid, high], "other") == ["mid", "mid", "other", "other"]
    with pytest.raises(Exception, match="matches no classification rule"):
        label([high, mid], None)


def _planted(spark):
    rows = []
    for cid in range(1, 401):
        last = dt.date(2011, 7, 15) if cid % 2 == 0 else dt.date(2010, 6, 15)
        month = dt.date(2010, 1, 15)
        while month <= last:
            rows.append((f"{cid}-{month:%Y%m}", "A", "MUG", 1, dt.datetime(month.year, month.month, 15, 10),
                         Decimal("5.000"), cid, "UK", None))
            month = dt.date(month.year + (month.month == 12), month.month % 12 + 1, 15)
    # A customer first seen after the cutoff must not appear.
    rows.append(("late", "A", "MUG", 1, dt.datetime(2011, 3, 1), Decimal("5.000"), 9999, "UK", None))
    return clean.known_sales(clean.normalize_lines(spark.createDataFrame(rows, schema.INVOICE_LINES)))


def test_models_learn_planted_churn(spark):
    known = _planted(spark)
    cutoff = dt.datetime(2011, 1, 1)
    features = churn.churn_features(known, cutoff)
    labels = churn.churn_labels(known, cutoff, 180, data_end=dt.datetime(2011, 7, 15, 10))
    data = churn.churn_split(features.join(labels, "customer_id"))
    assert data.where(F.col("customer_id") == 9999).count() == 0
    assert {r["customer_id"] for r in labels.where("label = 1").collect()} == set(range(1, 401, 2))
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    for model in (churn.fit_logistic(train), churn.fit_forest(train, num_trees=20)):
        auc = churn.roc_auc(churn.score(model, test)).collect()[0]["auc"]
        assert auc > 0.95


def test_cube_filter_and_retention_matrix(tiny):
    cube = business.kpi_cube(clean.valid_sales(tiny), where=F.col("country") == "UK")
    total = cube.where("grouping_level = 7").collect()[0]
    assert (total["orders"], total["revenue"]) == (4, Decimal("170.000"))
    matrix = {r["cohort_month"]: r for r in retention.retention_matrix(
        retention.cohort_retention(clean.known_sales(tiny))).collect()}
    dec, jan = matrix[dt.date(2009, 12, 1)], matrix[dt.date(2010, 1, 1)]
    assert [dec[f"p{i}"] for i in range(4)] == [1.0, 0.0, 0.0, 1.0] and dec["p4"] is None
    assert [jan[f"p{i}"] for i in range(3)] == [1.0, 0.5, 0.0] and jan["p3"] is None
