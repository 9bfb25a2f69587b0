"""Churn prediction: pre-cutoff features, horizon labels, a stable split, two
MLlib models, exact AUC and diagnostics.

No information from on or after the cutoff reaches the features, and the
models' scaling is fitted on training customers only.  Model training runs on
MLlib's distributed optimisers (L-BFGS for the logistic regression, per-node
histogram aggregation for the forest).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ranking import rank_rows

FEATURES = ["recency_days", "frequency", "monetary", "aov", "tenure_days", "distinct_products",
            "active_months"]


def _ts(value: dt.datetime | dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.make_timestamp_ntz(F.lit(value.year), F.lit(value.month), F.lit(value.day),
                                F.lit(value.hour), F.lit(value.minute), F.lit(value.second))


def churn_features(customer_sales: DataFrame, cutoff) -> DataFrame:
    """Per known customer, features from valid sales strictly before ``cutoff``.

    Products are counted apart from invoices: two distinct counts in one
    aggregate would copy every line for each of them.
    """
    cut = _ts(cutoff)
    before = customer_sales.where(F.col("invoice_ts") < cut)
    per = before.groupBy("customer_id").agg(
        F.max(F.to_date("invoice_ts")).alias("_last"),
        F.min(F.to_date("invoice_ts")).alias("_first"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum("amount").cast("double").alias("monetary"),
        F.size(F.collect_set("month")).cast("long").alias("active_months"),
    )
    products = before.groupBy("customer_id").agg(F.count_distinct("stock_code").alias("distinct_products"))
    cut_date = F.to_date(cut)
    return per.join(products, "customer_id").select(
        "customer_id",
        F.datediff(cut_date, F.col("_last")).cast("int").alias("recency_days"),
        "frequency", "monetary",
        (F.col("monetary") / F.col("frequency")).alias("aov"),
        F.datediff(cut_date, F.col("_first")).cast("int").alias("tenure_days"),
        "distinct_products", "active_months",
    )


def churn_labels(customer_sales: DataFrame, cutoff, horizon_days: int = 180,
                 data_end: dt.datetime | None = None) -> DataFrame:
    """Label 1 for customers seen before ``cutoff`` with no valid sale in the horizon.

    ``data_end`` is the latest invoice time of the input; when the horizon runs
    past it the labels would be guesses, so an error is raised instead.
    """
    cutoff = dt.datetime.fromisoformat(cutoff) if isinstance(cutoff, str) else cutoff
    end = cutoff + dt.timedelta(days=horizon_days)
    if data_end is not None and end > data_end:
        raise ValueError(f"horizon ends {end}, after the latest invoice time {data_end}")
    cut, stop = _ts(cutoff), _ts(end)
    population = customer_sales.where(F.col("invoice_ts") < cut).select("customer_id").distinct()
    buyers = (customer_sales.where((F.col("invoice_ts") >= cut) & (F.col("invoice_ts") < stop))
              .select("customer_id").distinct().withColumn("_bought", F.lit(1)))
    return population.join(buyers, "customer_id", "left").select(
        "customer_id", F.when(F.col("_bought").isNull(), 1).otherwise(0).cast("int").alias("label"))


def churn_split(dataset: DataFrame, test_pct: int = 25, seed: int = 20240601) -> DataFrame:
    """Add ``split`` ('train'/'test') decided by a hash of customer_id alone."""
    bucket = F.pmod(F.xxhash64(F.col("customer_id"), F.lit(seed)), F.lit(100))
    return dataset.withColumn("split", F.when(bucket < test_pct, "test").otherwise("train"))


def fit_logistic(train: DataFrame, features: Sequence[str] = FEATURES, reg_param: float = 0.0,
                 max_iter: int = 100) -> PipelineModel:
    """Standardise (train statistics only) and fit a logistic regression."""
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", regParam=reg_param, maxIter=max_iter),
    ]
    return Pipeline(stages=stages).fit(train.withColumn("label", F.col("label").cast("double")))


def fit_forest(train: DataFrame, features: Sequence[str] = FEATURES, seed: int = 42,
               num_trees: int = 100, max_depth: int = 6) -> PipelineModel:
    """Fit a seeded random forest."""
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep"),
        RandomForestClassifier(featuresCol="_features", labelCol="label", seed=seed, numTrees=num_trees,
                               maxDepth=max_depth),
    ]
    return Pipeline(stages=stages).fit(train.withColumn("label", F.col("label").cast("double")))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The model's churn probability as ``score``."""
    out = model.transform(rows)
    return out.withColumn("score", vector_to_array(F.col("probability"))[1]).drop(
        "_raw", "_features", "rawPrediction", "probability", "prediction")


def roc_auc(scored: DataFrame, score_col: str = "score", label_col: str = "label",
            by: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve per group; a tie counts one half.

    AUC = sum over positives of (negatives scored lower + half the negatives
    scored equal) / (P x N).  Rows are first counted per (group, score); the
    running count of negatives comes from the distributed rank, so no task
    sorts all scores.
    """
    by = list(by)
    per = scored.groupBy(*by, F.col(score_col).alias("_score")).agg(
        F.count_if(F.col(label_col) == 1).alias("_pos"),
        F.count_if(F.col(label_col) == 0).alias("_neg"))
    order = [F.col(c) for c in by] + [F.col("_score")]
    ranked = rank_rows(per, order, sums=["_neg"], rank_col="_rank").df
    if by:
        start = ranked.groupBy(*by).agg(F.min(F.col("cum__neg") - F.col("_neg")).alias("_start"))
        ranked = ranked.join(start, by)
    else:
        ranked = ranked.withColumn("_start", F.lit(0).cast("long"))
    below = F.col("cum__neg") - F.col("_neg") - F.col("_start")
    agg = ranked.groupBy(*by).agg(
        F.sum("_pos").cast("long").alias("positives"),
        F.sum("_neg").cast("long").alias("negatives"),
        F.sum(F.col("_pos").cast("double") * (below.cast("double") + 0.5 * F.col("_neg"))).alias("_u"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return agg.select(*by, "positives", "negatives", auc.alias("auc"))


def churn_diagnostics(rows: DataFrame, thresholds: Sequence[int] = (30, 60, 90, 180, 365),
                      score_col: str = "recency_days", label_col: str = "label") -> DataFrame:
    """Confusion counts, precision, recall and false-positive rate of the rule
    ``score >= threshold``, all thresholds counted in one pass."""
    pred = lambda t: F.col(score_col) >= t
    actual = F.col(label_col) == 1
    aggs = []
    for i, t in enumerate(thresholds):
        aggs += [F.count_if(pred(t) & actual).alias(f"tp{i}"), F.count_if(pred(t) & ~actual).alias(f"fp{i}"),
                 F.count_if(~pred(t) & ~actual).alias(f"tn{i}"), F.count_if(~pred(t) & actual).alias(f"fn{i}")]
    counts = rows.agg(*aggs)
    div = lambda a, b: F.try_divide(a.cast("double"), F.nullif(b, F.lit(0)).cast("double"))
    structs = []
    for i, t in enumerate(thresholds):
        tp, fp, tn, fn = (F.col(f"{k}{i}") for k in ("tp", "fp", "tn", "fn"))
        structs.append(F.struct(F.lit(t).cast("int").alias("threshold"), tp.alias("tp"), fp.alias("fp"),
                                tn.alias("tn"), fn.alias("fn"), div(tp, tp + fp).alias("precision"),
                                div(tp, tp + fn).alias("recall"), div(fp, fp + tn).alias("fpr")))
    return counts.select(F.inline(F.array(*structs)))


def model_weights(logistic: PipelineModel, forest: PipelineModel,
                  features: Sequence[str] = FEATURES) -> list[tuple[str, str, float]]:
    """Logistic coefficients on standardised features and forest importances."""
    coef = logistic.stages[-1].coefficients.toArray()
    imp = forest.stages[-1].featureImportances.toArray()
    return ([("logistic", f, float(c)) for f, c in zip(features, coef)]
            + [("forest", f, float(w)) for f, w in zip(features, imp)])
