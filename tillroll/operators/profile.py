"""Profiling of raw lines: structure, quality rules, duplicates and grain.

Every profile reads the input in one (or a few) distributed aggregations; only
one small row per column or rule reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.lines import clean_text, is_cancelled, ratio, trimmed
from tillroll.functions.ranking import exact_percentiles

PERCENTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def _stats_array(df: DataFrame, distinct) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        col = F.col(c)
        aggs += [
            F.count(col).alias(f"_nn{i}"),
            distinct(col).alias(f"_d{i}"),
            F.min(col).cast("string").alias(f"_min{i}"),
            F.max(col).cast("string").alias(f"_max{i}"),
        ]
    return aggs


def _column_rows(df: DataFrame, stats: DataFrame, distinct_name: str) -> DataFrame:
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("rows"),
            (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
            ratio(F.col("_rows") - F.col(f"_nn{i}"), F.col("_rows")).alias("null_rate"),
            F.col(f"_d{i}").cast("long").alias(distinct_name),
            F.col(f"_min{i}").alias("min_value"),
            F.col(f"_max{i}").alias("max_value"),
        )
        for i, c in enumerate(df.columns)
    ])
    return stats.select(F.inline(rows))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: type, rows, nulls, null rate, exact distinct count, min and max.

    Text is compared exactly as stored; min and max use each column's own order
    and are rendered by the standard cast to string.  Counts, nulls, min and max
    come from one pass; each column's distinct count is its own aggregation
    (reading only that column and de-duplicating map-side), which avoids
    expanding every row once per column as a many-distinct aggregate would.
    """
    stats = df.agg(*_stats_array(df, lambda c: F.lit(0)))
    basic = _column_rows(df, stats, "_unused").drop("_unused")
    distinct = None
    for c in df.columns:
        one = (df.where(F.col(c).isNotNull()).select(c).distinct()
               .agg(F.count(F.lit(1)).alias("distinct_values"))
               .select(F.lit(c).alias("column_name"), "distinct_values"))
        distinct = one if distinct is None else distinct.unionByName(one)
    out = basic.join(distinct, "column_name")
    return out.select("column_name", "data_type", "rows", "nulls", "null_rate", "distinct_values",
                      "min_value", "max_value")


def profile_columns_approx(df: DataFrame, size: int = 14) -> DataFrame:
    """As :func:`profile_columns` with distinct counts from sketches, in one pass.

    A sketch keeps up to ``2 ** size`` values apart, so smaller counts are exact.
    It leaves out empty text, which is why every value gets a character in front.
    """
    def distinct(col: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), col.cast("string")), size))

    stats = df.agg(*_stats_array(df, distinct)).collect()[0]
    total = stats["_rows"]
    rows = []
    for i, c in enumerate(df.columns):
        nulls = total - stats[f"_nn{i}"]
        rows.append((c, df.schema[c].dataType.simpleString(), total, nulls,
                     nulls / total if total else None, stats[f"_d{i}"] or 0,
                     stats[f"_min{i}"], stats[f"_max{i}"]))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, data_type string, rows bigint, nulls bigint, null_rate double, "
              "approx_distinct bigint, min_value string, max_value string")


def profile_numeric(df: DataFrame, cols: Sequence[str] = ("quantity", "price"),
                    probs: Sequence[float] = PERCENTILES, exact: bool = True) -> DataFrame:
    """Count, mean, sample deviation, min, max and percentiles per numeric column.

    Exact percentiles use the distributed rank of distinct values (no task holds
    a whole column); approximate ones use ``percentile_approx`` with a rank error
    of 1/10000.
    """
    spark = df.sparkSession
    out = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs = [F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
                F.min(v).alias("min"), F.max(v).alias("max")]
        if not exact:
            aggs.append(F.percentile_approx(v, list(probs), 10000).alias("pcts"))
        base = df.agg(*aggs).collect()[0]
        if exact:
            _, pcts = exact_percentiles(df.select(v.alias(c)), c, probs)
            pct_values = [pcts[p] for p in probs]
        else:
            pct_values = list(base["pcts"]) if base["pcts"] is not None else [None] * len(probs)
        out.append((c, base["n"], base["mean"], base["stddev"], base["min"],
                    *[None if x is None else float(x) for x in pct_values], base["max"]))
    names = ", ".join(f"p{int(round(p * 100)):02d} double" for p in probs)
    return spark.createDataFrame(
        out, f"column_name string, n bigint, mean double, stddev double, min double, {names}, max double")


def quality_rules() -> list[tuple[str, Column]]:
    """Data-quality rules; a line may hit several."""
    return [
        ("no_customer", F.col("customer_id").isNull()),
        ("no_description", clean_text("description").isNull()),
        ("cancelled", is_cancelled()),
        ("nonpositive_quantity", F.col("quantity") <= 0),
        ("nonpositive_price", F.col("price") <= 0),
    ]


def profile_quality(lines: DataFrame, rules: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """Rows and share of lines hitting each rule, counted in one pass."""
    rules = list(rules) if rules is not None else quality_rules()
    totals = lines.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count_if(cond).alias(f"_r{i}") for i, (_, cond) in enumerate(rules)])
    rows = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").alias("rows"),
                 ratio(F.col(f"_r{i}"), F.col("_rows")).alias("share"))
        for i, (name, _) in enumerate(rules)
    ])
    return totals.select(F.inline(rows))


#: Tasks that count repeated rows, for each shuffle partition: the more, the fewer different rows a task holds.
COUNTING_TASKS = 4


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different values of each batch of one column, with their number."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays(batch.column(0).value_counts().flatten(), ["_row", "_copies"])


def profile_duplicates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact repeated rows: groups and surplus rows.  Nothing is removed.

    Null is equal to null.  Rows are told apart by a digest of all their values, so
    that long texts are neither kept in memory nor moved.  Copies are combined batch
    by batch before they are moved, so a row copied millions of times costs one
    partial row per batch, and no task holds all different rows that it reads.
    """
    cols = list(cols) if cols is not None else df.columns
    row = F.unhex(F.md5(F.to_json(F.struct(*cols), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
                                                    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"})))
    tasks = COUNTING_TASKS * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = df.select(row.alias("_row")).mapInArrow(_copies, "_row binary, _copies long")
    groups = counted.repartition(tasks, "_row").groupBy("_row").agg(F.sum("_copies").alias("_copies"))
    return groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_copies") > 1).alias("duplicate_groups"),
        (F.coalesce(F.sum("_copies"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("surplus_rows"),
        F.coalesce(F.max("_copies"), F.lit(1)).cast("long").alias("largest_group"),
    )


def profile_grain(lines: DataFrame) -> DataFrame:
    """Lines against distinct invoices, products and customers, and the time range.

    Each distinct count reads its own column only, so no line is copied for another one.
    """
    def distinct(value: Column | str) -> Column:
        return lines.agg(F.count_distinct(value)).scalar()

    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    ).select(
        "*", distinct("invoice").alias("invoices"), distinct(trimmed("stock_code")).alias("stock_codes"),
        distinct("customer_id").alias("customers"),
    ).select(
        "lines", "invoices", "stock_codes", "customers",
        ratio(F.col("lines"), F.col("invoices")).alias("lines_per_invoice"),
        "first_ts", "last_ts",
        (F.months_between(F.trunc(F.to_date("last_ts"), "month"), F.trunc(F.to_date("first_ts"), "month"))
         .cast("int") + 1).alias("months"),
    )


def profile_report(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """All profiles of the raw lines in one long table: section, item, metric, value."""
    parts = []

    def melt(section: str, df: DataFrame, item_col: str | None) -> DataFrame:
        metrics = [c for c in df.columns if c != item_col]
        item = F.col(item_col).cast("string") if item_col else F.lit(None).cast("string")
        return df.select(
            F.lit(section).alias("section"), item.alias("item"),
            F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"))
                               for m in metrics])))

    parts.append(melt("columns", profile_columns(lines), "column_name"))
    parts.append(melt("numeric", profile_numeric(lines), "column_name"))
    parts.append(melt("quality", profile_quality(lines), "rule"))
    parts.append(melt("duplicates", profile_duplicates(lines), None))
    parts.append(melt("grain", profile_grain(lines), None))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
