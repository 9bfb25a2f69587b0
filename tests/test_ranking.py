"""Distributed ranks, running sums, tiles and percentiles against plain Python,
with bucket sizes small enough that many buckets are used."""

import math
import random
from decimal import Decimal

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tillroll.functions.ranking import exact_percentiles, ntile_of_rank, rank_rows


@pytest.mark.parametrize("buckets", [1, 3, 40, 500])
def test_rank_and_running_sum_match_sorted_order(spark, buckets):
    rng = random.Random(buckets)
    # Heavy ties in the leading key, broken by a unique id, like frequency then customer_id.
    data = [(i, rng.choice([1, 1, 1, 2, 3, 5]), Decimal(rng.randint(0, 10_000)) / 100) for i in range(600)]
    df = spark.createDataFrame(data, "id bigint, freq int, spend decimal(18,2)").repartition(5)
    ranked = rank_rows(df, [F.col("freq"), -F.col("spend"), F.col("id")], sums=["spend"],
                       buckets=buckets)
    got = sorted(ranked.df.select("rank", "id", "cum_spend").collect())
    order = sorted(data, key=lambda r: (r[1], -r[2], r[0]))
    running = Decimal(0)
    for (rank, rid, cum), want in zip(got, order):
        running += want[2]
        assert rid == want[0] and cum == running
    assert [r[0] for r in got] == list(range(1, 601))
    assert ranked.rows == 600 and ranked.totals["spend"] == sum(r[2] for r in data)


@pytest.mark.parametrize("n", [1, 2, 4, 5, 6, 9, 23, 40])
def test_tiles_match_sql_ntile(spark, n):
    df = spark.range(1, n + 1).select(F.col("id").alias("rank"))
    tiles = df.select("rank", ntile_of_rank(F.col("rank"), n, 5).alias("tile"))
    from pyspark.sql import Window
    want = df.select("rank", F.ntile(5).over(Window.orderBy("rank")).alias("tile"))
    assert sorted(tiles.collect()) == sorted(want.collect())


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=300),
       st.integers(min_value=1, max_value=40))
def test_exact_percentiles_property(spark, values, bucket):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    import tillroll.functions.ranking as ranking
    original = ranking.rank_rows
    ranking.rank_rows = lambda *a, **k: original(*a, **{**k, "buckets": bucket})
    try:
        n, got = exact_percentiles(df, "v", [0.0, 0.1, 0.5, 0.9, 1.0])
    finally:
        ranking.rank_rows = original
    ordered = sorted(values)
    assert n == len(values)
    for p, v in got.items():
        pos = p * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        assert v == pytest.approx(ordered[lo] + (pos - lo) * (ordered[hi] - ordered[lo]))
