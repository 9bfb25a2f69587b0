"""Exact global ranks, running sums and percentiles without a single-task window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one task.
These helpers keep the work spread out, the way a range partitioner does:

1. deal rows out by ranges of the sort key, with Spark's own range partitioner, and store the number
   of its range with every row;
2. count (and sum) each range -- one row per range reaches the driver -- and turn those totals into
   offsets;
3. rank inside each range with a window, and add the range's offset.

The boundaries only affect balance, never the answer.  The sort key must be a
total order (append a unique column such as ``customer_id`` to break ties) and
must not contain nulls.  The dealt rows are checkpointed, because they are read twice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpointed

KEY = "_rank_key"
BUCKET = "_rank_bucket"


@dataclass
class Ranked:
    """Result of :func:`rank_rows`: the ranked rows and the grand totals."""

    df: DataFrame
    rows: int
    totals: dict


def rank_rows(
    df: DataFrame,
    order: Sequence[Column],
    sums: Sequence[str] = (),
    *,
    rank_col: str = "rank",
    buckets: int | None = None,
    seed: int = 7,
) -> Ranked:
    """Add ``rank_col`` (1..N in ascending ``order``) and ``cum_<c>`` running sums.

    ``order`` lists ascending sort expressions; negate a numeric column to sort it
    descending.  ``sums`` names numeric columns whose inclusive running totals are
    wanted.  ``buckets`` is the number of ranges ranked side by side, as many as there
    are shuffle partitions by default.  Returns the ranked DataFrame with the row count and the column totals.
    """
    spark = df.sparkSession
    key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = df.withColumn(KEY, key).repartitionByRange(buckets, KEY)
    # Stored with the rows, so later steps agree on the range of each.
    base = checkpointed(ranges.withColumn(BUCKET, F.spark_partition_id()))
    per_bucket = base.groupBy(BUCKET).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s{i}") for i, c in enumerate(sums)]
    ).orderBy(BUCKET).collect()

    offsets, running = [], [0] * (1 + len(sums))
    for bucket, *own in per_bucket:
        offsets.append((bucket, *running))
        running = [a + (b or 0) for a, b in zip(running, own)]
    fields = {c: base.schema[c].dataType for c in sums}
    types = ["double" if t.typeName() in ("double", "float") else f"decimal(38,{t.scale})" if t.typeName() == "decimal" else "long"
             for t in fields.values()]
    schema = ", ".join([f"{BUCKET} int, _o long", *[f"_o{i} {t}" for i, t in enumerate(types)]])
    rows = [(b, n, *[float(x) if t == "double" else Decimal(x) if t != "long" else x for x, t in zip(own, types)])
            for b, n, *own in offsets]
    # One row for each range.
    bucketed = base.join(F.broadcast(spark.createDataFrame(rows, schema)), BUCKET)
    w = Window.partitionBy(BUCKET).orderBy(KEY)
    up_to = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = bucketed.select(
        *df.columns, (F.col("_o") + F.row_number().over(w)).alias(rank_col),
        *[(F.col(f"_o{i}") + F.sum(c).over(up_to)).cast(t).alias(f"cum_{c}") for i, (c, t) in enumerate(zip(sums, types))])
    return Ranked(ranked, running[0], dict(zip(sums, running[1:])))


def ntile_of_rank(rank: Column, n: Column | int, tiles: int) -> Column:
    """Tile number of a 1-based rank among ``n`` rows, as SQL ``ntile`` assigns it.

    The first ``n mod tiles`` tiles hold ``n div tiles + 1`` rows, the rest
    ``n div tiles``.
    """
    n = F.lit(n) if isinstance(n, int) else n
    q = F.floor(n / tiles).cast("long")
    m = (n % tiles).cast("long")
    b = m * (q + 1)
    return F.when(rank <= b, F.floor((rank - 1) / (q + 1)) + 1).otherwise(
        m + F.floor((rank - 1 - b) / F.greatest(q, F.lit(1))) + 1
    ).cast("int")


def exact_percentiles(values: DataFrame, col: str, probs: Sequence[float]) -> tuple[int, dict]:
    """Exact linearly interpolated percentiles of ``col`` (nulls ignored).

    Percentile p is the value at zero-based position p(n - 1) of the sorted values.
    The values are first counted per distinct value (a partial aggregation), and
    the positions are found by ranking the distinct values, so no task holds the
    whole column.  Returns (n, {p: value or None}).
    """
    hist = (values.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    ranked = rank_rows(hist, [F.col("_v")], sums=["_c"])
    n = int(ranked.totals["_c"] or 0)
    if n == 0:
        return 0, {p: None for p in probs}
    wanted = sorted({int(math.floor(p * (n - 1))) for p in probs}
                    | {int(math.ceil(p * (n - 1))) for p in probs})
    hits = (ranked.df
            .where(F.exists(F.array(*[F.lit(i).cast("long") for i in wanted]),
                            lambda i: (F.col("cum__c") - F.col("_c") <= i) & (i < F.col("cum__c"))))
            .select("_v", "_c", "cum__c").collect())
    at = {}
    for i in wanted:
        for r in hits:
            if r["cum__c"] - r["_c"] <= i < r["cum__c"]:
                at[i] = float(r["_v"])
                break
    out = {}
    for p in probs:
        pos = p * (n - 1)
        lo, hi = int(math.floor(pos)), int(math.ceil(pos))
        out[p] = at[lo] + (pos - lo) * (at[hi] - at[lo])
    return n, out
