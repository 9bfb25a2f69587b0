"""Churn jobs: reference SQL, the no-leakage law, the split, and model quality."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators import churn as ops
from tillroll.operators.clean import known_sales, normalize_lines
from tillroll.plans import churn
from tillroll.sources.sinks import read_latest
from tillroll.sources.tables import read_invoice_lines
from sqlcheck import assert_matches_sql
from conftest import DATA_DIR

MID_ROOT = os.path.join(DATA_DIR, "sf0.01")

CASES = [
    (churn.churn_features, churn.CHURN_FEATURES_SQL),
    (churn.churn_labels, churn.CHURN_LABELS_SQL),
    (churn.roc_auc, churn.ROC_AUC_SQL),
    (churn.churn_diagnostics, churn.CHURN_DIAGNOSTICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), sql, root)


def test_rows_after_cutoff_change_no_feature(spark, odd_root):
    known = known_sales(normalize_lines(read_invoice_lines(spark, odd_root)))
    base = ops.churn_features(known, churn.CUTOFF)
    altered = known.withColumn(
        "quantity", F.when(F.col("invoice_ts") >= F.lit(dt.datetime(2024, 6, 1)).cast("timestamp_ntz"),
                           F.col("quantity") * 7).otherwise(F.col("quantity")))
    extra = known.where(F.col("invoice_ts") >= F.lit(dt.datetime(2024, 6, 1)).cast("timestamp_ntz")).withColumn(
        "customer_id", F.col("customer_id") + 10_000_000)
    changed = ops.churn_features(altered.unionByName(extra), churn.CUTOFF)
    assert sorted(base.collect()) == sorted(changed.collect())


def test_labels_refuse_horizon_past_data(spark, small_root):
    known = known_sales(normalize_lines(read_invoice_lines(spark, small_root)))
    with pytest.raises(ValueError, match="after the latest invoice time"):
        ops.churn_labels(known, dt.datetime(2024, 11, 1), 180, data_end=dt.datetime(2024, 12, 9))


def test_split_depends_on_customer_id_only(spark):
    ids = spark.range(1, 5001).select(F.col("id").alias("customer_id"))
    a = ops.churn_split(ids).collect()
    b = ops.churn_split(ids.repartition(7).union(spark.range(10**9, 10**9 + 50).toDF("customer_id"))).where(
        F.col("customer_id") <= 5000).collect()
    assert sorted(a) == sorted(b)
    share = sum(r["split"] == "test" for r in a) / len(a)
    assert 0.22 <= share <= 0.28


@pytest.fixture(scope="module")
def mid_scores(spark):
    return churn.churn_compare(spark, MID_ROOT).collect()


def test_models_reach_auc(mid_scores):
    for row in mid_scores:
        assert row["test_customers"] >= 50
        assert row["auc"] >= 0.75, row
    assert sorted(r["rank"] for r in mid_scores) == [1, 2]


def test_scores_and_auc_agree_with_reference_formula(spark):
    scored = churn.churn_logistic(spark, MID_ROOT).collect()
    assert all(0.0 <= r["score"] <= 1.0 for r in scored)
    pos = [r["score"] for r in scored if r["label"] == 1]
    neg = [r["score"] for r in scored if r["label"] == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame(scored)
    assert ops.roc_auc(df).collect()[0]["auc"] == pytest.approx(brute)


def test_prediction_writes_the_auc_of_what_it_returns(spark, tmp_path):
    rows = churn.churn_prediction(spark, MID_ROOT, out=str(tmp_path / "churn")).collect()
    written = {r["model"]: r["auc"] for r in read_latest(spark, str(tmp_path / "churn" / "test_auc")).collect()}
    labels = {r["customer_id"]: r["label"] for r in churn.churn_labels(spark, MID_ROOT).collect()}
    held_out = {r["customer_id"] for r in churn.churn_split(spark, MID_ROOT).collect() if r["split"] == "test"}
    assert sorted(written) == ["forest", "logistic"]
    for model, auc in written.items():
        scored = [r for r in rows if r["model"] == model]
        assert sorted(r["customer_id"] for r in scored) == sorted(held_out)
        assert all(r["label"] == labels[r["customer_id"]] for r in scored)
        left, stayed = ([r["score"] for r in scored if r["label"] == x] for x in (1, 0))
        wins = sum((a > b) + 0.5 * (a == b) for a in left for b in stayed)
        assert auc == pytest.approx(wins / (len(left) * len(stayed)))


def test_risk_list_mostly_churners(spark):
    risk = churn.churn_risk_list(spark, MID_ROOT).collect()
    labels = {r["customer_id"]: r["label"] for r in churn.churn_labels(spark, MID_ROOT).collect()}
    assert [r["rank"] for r in risk] == list(range(1, 101))
    assert sum(labels[r["customer_id"]] for r in risk) >= 80


def test_drivers_laws(spark):
    rows = churn.churn_drivers(spark, MID_ROOT).collect()
    forest = [r["weight"] for r in rows if r["model"] == "forest"]
    assert len(forest) == 7 and min(forest) >= 0 and sum(forest) == pytest.approx(1.0)
    logistic = {r["feature"]: r["weight"] for r in rows if r["model"] == "logistic"}
    assert logistic["recency_days"] > 0
