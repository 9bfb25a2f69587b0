"""Churn jobs: cutoff 2024-06-01, horizon 180 days, a quarter of customers in test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators import churn
from tillroll.plans import common
from tillroll.plans.common import VALID_SALES_SQL
from tillroll.session import checkpointed, job_dir
from tillroll.sources.sinks import refuse_raw_zone, write_table

CUTOFF = dt.datetime(2024, 6, 1)
HORIZON_DAYS = 180
TEST_PCT = 25


def _dataset(spark: SparkSession, root: str) -> DataFrame:
    """Features, labels and split of every customer seen before the cutoff."""
    lines = common.lines(spark, root)
    known = common.customer_sales(spark, root)
    data_end = lines.agg(F.max("invoice_ts")).collect()[0][0]
    features = churn.churn_features(known, CUTOFF)
    labels = churn.churn_labels(known, CUTOFF, HORIZON_DAYS, data_end=data_end)
    return checkpointed(churn.churn_split(features.join(labels, "customer_id"), TEST_PCT))


def churn_features(spark: SparkSession, root: str) -> DataFrame:
    """Per known customer, purchase-history features from rows before the cutoff."""
    return churn.churn_features(common.customer_sales(spark, root), CUTOFF)


_CUT = "TIMESTAMP '2024-06-01 00:00:00'"

CHURN_FEATURES_SQL = f"""
WITH s AS ({VALID_SALES_SQL}),
b AS (SELECT * FROM s WHERE customer_id IS NOT NULL AND invoice_ts < {_CUT})
SELECT customer_id, CAST(DATE '2024-06-01' - max(CAST(invoice_ts AS DATE)) AS INTEGER) AS recency_days,
       count(DISTINCT invoice)::BIGINT AS frequency, CAST(sum(amount) AS DOUBLE) AS monetary,
       CAST(sum(amount) AS DOUBLE) / count(DISTINCT invoice) AS aov,
       CAST(DATE '2024-06-01' - min(CAST(invoice_ts AS DATE)) AS INTEGER) AS tenure_days,
       count(DISTINCT stock_code)::BIGINT AS distinct_products, count(DISTINCT month)::BIGINT AS active_months
FROM b GROUP BY 1
"""


def churn_labels(spark: SparkSession, root: str) -> DataFrame:
    """Churned (1) when a customer seen before the cutoff places no order in the horizon."""
    lines = common.lines(spark, root)
    data_end = lines.agg(F.max("invoice_ts")).collect()[0][0]
    return churn.churn_labels(common.customer_sales(spark, root), CUTOFF, HORIZON_DAYS, data_end=data_end)


CHURN_LABELS_SQL = f"""
WITH s AS ({VALID_SALES_SQL}),
k AS (SELECT * FROM s WHERE customer_id IS NOT NULL),
pop AS (SELECT DISTINCT customer_id FROM k WHERE invoice_ts < {_CUT}),
later AS (SELECT DISTINCT customer_id FROM k WHERE invoice_ts >= {_CUT}
          AND invoice_ts < {_CUT} + INTERVAL 180 DAY)
SELECT pop.customer_id, CAST(CASE WHEN later.customer_id IS NULL THEN 1 ELSE 0 END AS INTEGER) AS label
FROM pop LEFT JOIN later USING (customer_id)
"""


def churn_split(spark: SparkSession, root: str) -> DataFrame:
    """Train/test split decided by customer_id alone."""
    return _dataset(spark, root).select("customer_id", "label", "split")


def _fit(spark, root):
    data = _dataset(spark, root)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    return data, train, test


def churn_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression fitted on training customers; scores of the test customers."""
    _, train, test = _fit(spark, root)
    model = churn.fit_logistic(train)
    return churn.score(model, test).select("customer_id", "label", "score")


def churn_forest(spark: SparkSession, root: str) -> DataFrame:
    """Seeded random forest fitted on training customers; scores of the test customers."""
    _, train, test = _fit(spark, root)
    model = churn.fit_forest(train)
    return churn.score(model, test).select("customer_id", "label", "score")


def _scored_both(spark, root):
    _, train, test = _fit(spark, root)
    logistic, forest = churn.fit_logistic(train), churn.fit_forest(train)
    scored = (churn.score(logistic, test).select("customer_id", F.lit("logistic").alias("model"), "label", "score")
              .unionByName(churn.score(forest, test).select("customer_id", F.lit("forest").alias("model"),
                                                            "label", "score")))
    return scored, logistic, forest


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC of recency (days since last order) as a churn score."""
    data = _dataset(spark, root)
    return churn.roc_auc(data, score_col="recency_days", label_col="label")


ROC_AUC_SQL = f"""
WITH f AS ({CHURN_FEATURES_SQL}), l AS ({CHURN_LABELS_SQL}),
d AS (SELECT f.recency_days AS s, l.label FROM f JOIN l USING (customer_id)),
c AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM d),
u AS (SELECT sum(CASE WHEN x.s > y.s THEN 1.0 WHEN x.s = y.s THEN 0.5 ELSE 0.0 END) AS u
      FROM d x JOIN d y ON x.label = 1 AND y.label = 0)
SELECT p::BIGINT AS positives, n::BIGINT AS negatives,
       CASE WHEN p > 0 AND n > 0 THEN CAST(u AS DOUBLE) / (p * n) END AS auc FROM c, u
"""


def churn_compare(spark: SparkSession, root: str) -> DataFrame:
    """Rank the logistic and forest models by AUC on the same held-out customers."""
    scored, _, _ = _scored_both(spark, root)
    auc = churn.roc_auc(scored, by=["model"])
    w = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("model").asc())
    return auc.select("model", (F.col("positives") + F.col("negatives")).alias("test_customers"), "auc",
                      F.row_number().over(w).cast("int").alias("rank"))


def churn_risk_list(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` customers of highest logistic churn score, chosen from pre-cutoff features."""
    data, train, _ = _fit(spark, root)
    model = churn.fit_logistic(train)
    scored = churn.score(model, data.drop("label", "split"))
    top = scored.orderBy(F.col("score").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("score").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "score")


def churn_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision, recall and FPR of ``recency >= threshold``."""
    return churn.churn_diagnostics(_dataset(spark, root))


CHURN_DIAGNOSTICS_SQL = f"""
WITH f AS ({CHURN_FEATURES_SQL}), l AS ({CHURN_LABELS_SQL}),
d AS (SELECT f.recency_days AS r, l.label FROM f JOIN l USING (customer_id)),
t AS (SELECT * FROM (VALUES (30), (60), (90), (180), (365)) v(threshold)),
c AS (SELECT threshold, count(*) FILTER (WHERE r >= threshold AND label = 1) AS tp,
             count(*) FILTER (WHERE r >= threshold AND label = 0) AS fp,
             count(*) FILTER (WHERE r < threshold AND label = 0) AS tn,
             count(*) FILTER (WHERE r < threshold AND label = 1) AS fn FROM t, d GROUP BY threshold)
SELECT CAST(threshold AS INTEGER) AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn,
       fn::BIGINT AS fn, tp / NULLIF(tp + fp, 0) AS precision, tp / NULLIF(tp + fn, 0) AS recall,
       fp / NULLIF(fp + tn, 0) AS fpr FROM c
"""


def churn_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Weight of each churn feature in the fitted logistic and forest models."""
    _, train, _ = _fit(spark, root)
    rows = churn.model_weights(churn.fit_logistic(train), churn.fit_forest(train))
    return spark.createDataFrame(rows, "model string, feature string, weight double")


def churn_prediction(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit both models on training customers, write the test AUC of each and the
    scored test customers, and return the scored rows."""
    target = out or job_dir(spark, "churn_prediction")
    refuse_raw_zone(spark, target, root)
    scored, _, _ = _scored_both(spark, root)
    written = write_table(scored, f"{target}/scored", raw_root=root)
    write_table(churn.roc_auc(written, by=["model"]), f"{target}/test_auc", raw_root=root)
    return written.select("customer_id", "model", "label", "score")
