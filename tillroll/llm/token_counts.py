"""Count the tokens of texts, encoding each different text once for each version of a tokenizer.

Counts are kept in a cache: a folder with one table for each tokenizer version, whose rows are the digest of a
text and its number of tokens.  Texts are looked up there by digest, the missing ones are encoded, one of each
group of copies, and their counts are appended to the cache.  A tokenizer version is the digest of its file and of
the library's version, so another vocabulary or release never meets counts that are not its own.

A null text counts as empty; rows come back as often as they are there, also those that repeat a doc_id or have
none.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_level import byte_level_encoder
from tillroll.llm.tables import join_by_share, stored
from tillroll.llm.workers import kept
from tillroll.sources.sinks import versions, write_version

_CACHE = "digest binary, n_tokens long"


def _library(path: str) -> str:
    return "sentencepiece" if path.endswith(".model") else "tokenizers"


def tokenizer_version(path: str) -> str:
    """A digest of what decides a tokenizer's counts: its file and the library that reads it."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read() + f"{_library(path)} {version(_library(path))}".encode()).hexdigest()


def token_counter(path: str) -> Callable[[str], int]:
    """A function that counts a text's tokens as the tokenizer's own library does, special strings included."""
    if _library(path) == "sentencepiece":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return lambda text: len(pieces.encode(text))

    encode = byte_level_encoder(path, special=True)
    return lambda text: len(encode(text))


def read_counts(spark: SparkSession, path: str, cache: str) -> DataFrame:
    """digest and n_tokens of all texts that `cache` knows for the tokenizer at `path`, each once."""
    parts = versions(spark, f"{cache}/{tokenizer_version(path)}")
    known = spark.read.schema(_CACHE).parquet(*parts) if parts else spark.createDataFrame([], _CACHE)
    # Runs at the same time may both have appended a text.
    return known.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, path: str, cache: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of each of `docs` (doc_id, text), with the tokenizer file at `path`."""
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    rows = stored(texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "text_digests")
    copies = rows.groupBy("digest").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"))
    misses = copies.join(read_counts(spark, path, cache), "digest", "left_anti").select("digest", F.col("doc_id").alias("first_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = kept(("counter", path), lambda: token_counter(path))
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([count(x.as_py()) for x in batch.column(1)], pa.int64())], ["digest", "n_tokens"])

    # The id in the key deals copies of a text over all tasks; only the first of them is encoded.
    firsts = texts.join(misses, (texts.digest == misses.digest) & texts.doc_id.eqNullSafe(misses.first_id)).select(texts.digest, "text")
    write_version(firsts.mapInArrow(run, _CACHE).dropDuplicates(["digest"]), f"{cache}/{tokenizer_version(path)}")
    counts = stored(copies.select("digest", "copies").join(read_counts(spark, path, cache), "digest"), "digest_counts")
    return join_by_share(rows, counts, ["digest"], "copies").select("doc_id", "n_bytes", "n_tokens")
