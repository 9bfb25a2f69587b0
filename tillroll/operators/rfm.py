"""RFM segmentation: recency, frequency and spend scores, and eight value segments.

Scores are quintile tiles over all known customers.  SQL ``ntile`` over an
unpartitioned window would sort every customer in one task; here each score
comes from the distributed rank of :mod:`tillroll.functions.ranking`, and the
tile is computed from the rank with the same rule ``ntile`` uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.ranking import ntile_of_rank, rank_rows
from tillroll.operators.clean import classify_first_match
from tillroll.session import checkpointed

MONEY = "decimal(38,3)"

# Segment by high (H) or low (L) recency, frequency and monetary score.
SEGMENTS = {
    "HHH": "champion",
    "HLH": "promising_high_value",
    "LHH": "at_risk_high_value",
    "LLH": "lapsed_high_value",
    "HHL": "regular",
    "HLL": "new",
    "LHL": "fading",
    "LLL": "lost",
}


def rfm_base(customer_sales: DataFrame, as_of: dt.date | Column | None = None) -> DataFrame:
    """Days since last purchase, distinct orders and total spend per customer.

    ``as_of`` defaults to the day after the latest sale date in the input.
    """
    per = customer_sales.groupBy("customer_id").agg(
        F.max(F.to_date("invoice_ts")).alias("_last"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum("amount").cast(MONEY).alias("monetary"),
    )
    if as_of is None:
        as_of = F.date_add(customer_sales.agg(F.max(F.to_date("invoice_ts"))).scalar(), 1)
    elif not isinstance(as_of, Column):
        as_of = F.lit(as_of)
    return per.select("customer_id", F.datediff(as_of, F.col("_last")).cast("int").alias("recency"),
                      "frequency", "monetary")


def rfm_scores(base: DataFrame, tiles: int = 5) -> DataFrame:
    """Score recency, frequency and monetary 1..tiles, higher is better.

    Recency is ranked descending (the longest silence gets tile 1), frequency and
    monetary ascending; ties go by customer_id.  Each ranking is a distributed
    range-bucketed rank, checkpointed between steps.
    """
    orders = {
        "r_score": [-F.col("recency"), F.col("customer_id")],
        "f_score": [F.col("frequency"), F.col("customer_id")],
        "m_score": [F.col("monetary"), F.col("customer_id")],
    }
    df = base
    for score, order in orders.items():
        ranked = rank_rows(df, order, rank_col="_rank")
        df = ranked.df.withColumn(score, ntile_of_rank(F.col("_rank"), ranked.rows, tiles)).drop("_rank")
    return df


def quarter_snapshots(customer_sales: DataFrame) -> DataFrame:
    """customer_id, recency, frequency and monetary at every quarter start after a customer's first sale.

    Snapshots lie after the day of the earliest sale and not after that of the latest.  An invoice counts from its
    first line on, even if its lines are dated apart.  Sales are summed by customer and quarter first; what is then
    held for a customer grows with the quarters only.
    """
    day, quarter = F.to_date("invoice_ts"), F.trunc(F.to_date("invoice_ts"), "quarter")
    orders = customer_sales.groupBy("customer_id", "invoice").agg(F.min("invoice_ts").alias("invoice_ts"))
    starts = orders.groupBy("customer_id", quarter.alias("q")).agg(F.count("*").alias("n"))
    spent = customer_sales.groupBy("customer_id", quarter.alias("q")).agg(F.sum("amount").cast(MONEY).alias("paid"), F.max(day).alias("last"))
    quarters = spent.join(starts, ["customer_id", "q"], "left").groupBy("customer_id").agg(
        F.collect_list(F.struct("q", "last", F.coalesce("n", F.lit(0)).alias("n"), "paid")).alias("quarters"), F.min("q").alias("first"))
    latest = customer_sales.agg(F.max(day)).scalar()
    # The quarter start on the very day of a first sale is no snapshot for it: that sale lies on the day itself.
    after = F.add_months("first", 3)
    listed = quarters.where(after <= latest).withColumn("snapshot", F.explode(F.sequence(after, latest, F.expr("INTERVAL 3 MONTH"))))
    past = F.filter("quarters", lambda x: x["q"] < F.col("snapshot"))
    last = F.array_max(F.transform(past, lambda x: x["last"]))
    total = F.aggregate(past, F.lit(0).cast(MONEY), lambda a, x: (a + x["paid"]).cast(MONEY))
    return listed.select("snapshot", "customer_id", F.datediff("snapshot", last).cast("int").alias("recency"),
                         F.aggregate(past, F.lit(0).cast("long"), lambda a, x: a + x["n"]).alias("frequency"), total.alias("monetary"))


def segment_migration(customer_sales: DataFrame) -> DataFrame:
    """Customers who moved from one segment to another between consecutive quarter starts.

    All snapshots are ranked together: ranks run over (snapshot, score), and those of earlier snapshots are taken off.
    """
    df = checkpointed(quarter_snapshots(customer_sales))
    sizes = df.groupBy("snapshot").agg(F.count("*").alias("_size"))
    # One row for each quarter.
    before = sizes.withColumn("_before", F.sum("_size").over(Window.orderBy("snapshot")) - F.col("_size"))
    df = df.join(F.broadcast(before), "snapshot")
    for score, value in {"r_score": -F.col("recency"), "f_score": F.col("frequency"), "m_score": F.col("monetary")}.items():
        ranked = rank_rows(df, [F.col("snapshot"), value, F.col("customer_id")], rank_col="_rank").df
        df = ranked.withColumn(score, ntile_of_rank(F.col("_rank") - F.col("_before"), F.col("_size"), 5)).drop("_rank")
    moves = rfm_segments(df).withColumn("from_segment", F.lag("segment").over(Window.partitionBy("customer_id").orderBy("snapshot")))
    return moves.groupBy("snapshot", "from_segment", F.col("segment").alias("to_segment")).agg(F.count("*").alias("customers"))


def segment_rules(high: int = 4) -> list[tuple[str, Column]]:
    """Eight disjoint rules mapping high/low R, F, M flags to segment names."""
    flag = lambda c: F.col(c) >= high
    rules = []
    for code, name in SEGMENTS.items():
        cond = None
        for letter, col in zip(code, ["r_score", "f_score", "m_score"]):
            part = flag(col) if letter == "H" else ~flag(col)
            cond = part if cond is None else cond & part
        rules.append((name, cond))
    return rules


def rfm_segments(scores: DataFrame, high: int = 4) -> DataFrame:
    """Assign the segment; the rules cover every score, so none is left unlabelled."""
    return classify_first_match(scores, segment_rules(high), output="segment")


def rfm_segmentation(customer_sales: DataFrame, as_of=None, tiles: int = 5, high: int = 4) -> DataFrame:
    seg = rfm_segments(rfm_scores(rfm_base(customer_sales, as_of), tiles), high)
    return seg.select("customer_id", "recency", "frequency", "monetary", "r_score", "f_score",
                      "m_score", "segment")


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Customers, shares and mean R, F, M per segment; all eight segments present.

    The aggregate has one row per segment, so the totals over it are a tiny
    single-partition window.
    """
    spark = segments.sparkSession
    names = spark.createDataFrame([(n,) for n in SEGMENTS.values()], "segment string")
    per = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("_money"),
        F.avg(F.col("recency").cast("double")).alias("avg_recency"),
        F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
    )
    everything = Window.partitionBy()
    full = names.join(per, "segment", "left")
    return full.select(
        "segment",
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.try_divide(F.coalesce("customers", F.lit(0)).cast("double"),
                     F.sum("customers").over(everything).cast("double")).alias("customer_share"),
        F.try_divide(F.coalesce("_money", F.lit(0)).cast("double"),
                     F.sum("_money").over(everything).cast("double")).alias("revenue_share"),
        "avg_recency", "avg_frequency", "avg_monetary",
    )
