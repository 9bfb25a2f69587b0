"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept and leaves a table of the same columns, but for the
last, which leaves the training sequences themselves.  Rows are told apart by doc_id and text together, so texts that
share a doc_id, or have none, are judged each on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import secrets
from tillroll.llm.decontaminate import find_leaks
from tillroll.llm.queries import pack_documents
from tillroll.llm.simhash import near_duplicate_groups
from tillroll.llm.tables import read_table, stored
from tillroll.llm.toxicity import fit_toxicity, toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model of the labelled ones takes for clean."""
    model = fit_toxicity(docs, read_table(spark, root, "labels"))
    return docs.where(toxicity_scores(model)("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id; of a repeated row, one copy."""
    groups = near_duplicate_groups(docs, shingle=3, distance=3)
    first = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("_first"))
    named = docs.select(F.struct(*docs.columns).alias("_row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text"))
    chosen = F.col("_id").eqNullSafe(F.col("_first.doc_id")) & (F.col("_text") == F.col("_first.text_hash"))
    return named.join(first, chosen, "left_semi").dropDuplicates(["_id", "_text"]).select("_row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    row = F.xxhash64("doc_id", "text")
    leaks = find_leaks(docs.select(row.alias("doc_id"), "text"), read_table(spark, root, "benchmark"))
    named = docs.select(F.struct(*docs.columns).alias("_row"), row.alias("_key"))
    return named.join(leaks.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select("_row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sequences of 2048 token ids that hold all documents."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under `root`; each writes a table that the next one reads."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline_{name}")
    return docs
