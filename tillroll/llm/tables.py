"""Small helpers that the operators of this package share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import job_dir
from tillroll.sources.sinks import write_table


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the corpus, a Parquet file or folder under `root`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the shared folder and read back, so that a lost executor costs no recomputation."""
    return write_table(df, job_dir(df.sparkSession, "llm", name))


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def join_by_share(rows: DataFrame, table: DataFrame, key: list[str], times: str, most: int = 1000) -> DataFrame:
    """`rows` joined with `table`, which has each key once and in `times` how many of `rows` hold it.

    Keys that more than one in `most` of all rows hold can't be more than `most`, so their part of `table` is sent to
    every task, and no task gets all rows of a common key.  The other keys are joined by a shuffle.
    """
    total = table.agg(F.sum(times)).first()[0] or 0
    common = F.col(times) * most > total
    often = F.broadcast(table.where(common).drop(times))
    return rows.join(often, key).unionByName(rows.join(often.select(*key), key, "left_anti").join(table.where(~common).drop(times), key))
