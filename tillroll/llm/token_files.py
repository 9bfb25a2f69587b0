"""Token ids of a corpus as compressed binary files that decode from any point.

Documents are dealt out by ascending doc_id into shards; a shard's task encodes them, appends the end id
to each and compresses blocks of documents with a grammar (`tillroll.llm.grammar`).  The file format is a
Parquet table with one row for each block:

    shard, block        place of the block; blocks of a shard follow each other, shards follow doc_id
    start               ids of the shard before the block
    doc_ids, n_tokens   the block's documents in order, and the ids of each with its end id
    symbols             the compressed ids, rules (pairs of symbols) and expansion lengths,
    rules, lengths      each as little-endian unsigned 32-bit integers

A null text counts as empty and so has the end id alone.  Documents with a null doc_id come first;
rows that repeat a doc_id are all kept, side by side.  An empty table gives an empty folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import grammar
from tillroll.llm.encoding import encoder
from tillroll.llm.tables import partitions
from tillroll.llm.workers import in_parts

#: Ids after which a block is closed.  A block holds whole documents.
BLOCK_IDS = 1_000_000
#: Bytes of text that are encoded together.
TEXTS_AT_ONCE = 16 << 20
_BLOCK = "shard int, block int, start long, doc_ids array<bigint>, n_tokens array<bigint>, symbols binary, rules binary, lengths binary"
_DOCUMENT = "shard int, shard_start long, doc_id bigint, n_tokens long, ids binary"


def token_blocks(docs: DataFrame, tokenizer: str, block_ids: int = BLOCK_IDS) -> DataFrame:
    """The blocks of `docs` (doc_id, text), ready to be written."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, shard = encoder(tokenizer).encode_texts, TaskContext.get().partitionId()
        ids, docs_in, sizes, total, held, block = [], [], [], 0, 0, 0
        end = np.array([grammar.END])

        def close() -> pa.RecordBatch:
            symbols, rules, lengths = grammar.compress(np.concatenate(ids))
            row = (shard, block, total - held, docs_in, sizes, symbols.tobytes(), rules.tobytes(), lengths.tobytes())
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names)

        names = ["shard", "block", "start", "doc_ids", "n_tokens", "symbols", "rules", "lengths"]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3]
        for batch in in_parts(batches, TEXTS_AT_ONCE):
            for doc_id, found in zip(batch.column(0).to_pylist(), encode_texts(batch.column(1)), strict=True):
                ids += [np.frombuffer(found.as_buffer(), "<u4"), end]
                docs_in.append(doc_id)
                sizes.append(len(ids[-2]) + 1)
                total += sizes[-1]
                held += sizes[-1]
                if held >= block_ids:
                    yield close()
                    ids, docs_in, sizes, held, block = [], [], [], 0, block + 1
        if docs_in:
            yield close()

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    dealt = rows.repartitionByRange(partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id", "text")
    return dealt.mapInArrow(encode, _BLOCK)


def read_ids(spark: SparkSession, path: str, end_id: int = 1) -> DataFrame:
    """doc_id, start, n_tokens and ids (binary) of every document in the files under `path`."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                symbols, rules = np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
                ids = grammar.expand(symbols, rules).copy()
                ids[ids == grammar.END] = end_id
                ends = np.cumsum(row["n_tokens"])
                starts = ends - row["n_tokens"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(starts + row["start"], pa.int64()), pa.array(row["doc_ids"], pa.int64()), pa.array(row["n_tokens"], pa.int64()), pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())],
                    ["shard", "shard_start", "doc_id", "n_tokens", "ids"],
                )

    blocks = spark.read.schema(_BLOCK).parquet(path)
    # One row for each shard, of which there are as many as shuffle partitions: small enough for one window and to broadcast.
    shards = blocks.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    found = blocks.mapInArrow(decode, _DOCUMENT).join(F.broadcast(shards.select("shard", before.alias("before"))), "shard")
    return found.select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids")


def document_ids(spark: SparkSession, path: str, doc_id: int, start: int = 0, count: int | None = None) -> list[int]:
    """Ids of one document from `start` on, decoding only the symbols that hold them; the end id reads 1 less than 0."""
    rows = spark.read.schema(_BLOCK).parquet(path).where(F.array_contains("doc_ids", doc_id)).limit(1).collect()
    for row in rows:
        k = row.doc_ids.index(doc_id)
        n = row.n_tokens[k] - 1 - start
        parts = (np.frombuffer(row.symbols, "<u4"), np.frombuffer(row.rules, "<u4").reshape(-1, 2), np.frombuffer(row.lengths, "<u4"))
        return grammar.expand_range(*parts, sum(row.n_tokens[:k]) + start, n if count is None else min(n, count)).tolist()
    raise KeyError(doc_id)
