"""The operators of this package applied to the tables of a corpus, with production settings."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import alignment, centroids, decontaminate, licenses, packing, repeats, secrets, simhash, token_counts, token_files
from tillroll.llm.tables import read_table, stored, tokenizer_file
from tillroll.llm.toxicity import fit_toxicity, toxicity_scores
from tillroll.session import job_dir
from tillroll.sources.sinks import new_version_id, write_version


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as sequences of 2048 token ids and report each piece as read back from them."""
    sequences = pack_documents(read_table(spark, root, "documents"))
    path = write_version(sequences, job_dir(spark, "llm", "packed_sequences"), options={"compression": "zstd"})
    pieces = packing.sequence_pieces(spark.read.schema(sequences.schema).parquet(path))
    return pieces.select("doc_id", "start", "length", "doc_tokens", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def pack_documents(docs: DataFrame) -> DataFrame:
    """The training sequences of `docs`, a row with up to 2048 token ids and the pieces they come from for each."""
    return packing.fill_sequences(packing.pack_pieces(packing.cut_documents(docs, tokenizer_file(), compressed=True)))


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into compressed token files and report each document as read back from them."""
    blocks = token_files.token_blocks(read_table(spark, root, "documents"), tokenizer_file())
    path = write_version(blocks, job_dir(spark, "llm", "token_ids"))
    ids = token_files.read_ids(spark, path)
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model that has not seen the labels of a fifth of them."""
    held_out = F.expr("crc32(cast(cast(doc_id as string) as binary)) % 5 = 0")
    docs = read_table(spark, root, "documents")
    model = fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity_scores(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of all documents; texts whose fingerprints differ in at most three bits are linked."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"), shingle=3, distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Passages of benchmark items in all documents."""
    return decontaminate.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without the stretches that stood before."""
    found = repeats.remove_repeats(read_table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.find_licenses(read_table(spark, root, "documents"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents: how many of each plain kind, a digest of those, and where all of them lie."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    plain = ("assign", "access", "hex")

    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*plain))
    return found.select("doc_id", *map(number, plain), F.sha2(told(base), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))


def token_totals(spark: SparkSession, root: str, cache: str | None = None) -> DataFrame:
    """Tokens of all documents, and whether they pass 1024.

    `cache` is a folder that keeps counts between runs.  Without it a run starts with an empty one of its own.
    """
    cache = cache or job_dir(spark, "llm", "token_counts", new_version_id())
    counts = token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def clustered_embeddings(spark: SparkSession, root: str, number: int = 40, rounds: int = 5, width: int = 64) -> DataFrame:
    """Cluster of each whole, finite embedding of `width` components, in steps of 1/256.

    The vectors whose ids have the smallest digests are the first centroids; those without an id come last.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = read_table(spark, root, "embeddings").where((F.size("embedding") == width) & finite)
    vectors = whole.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long")).alias("vector"))
    digest = F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256)
    start = np.array([r.vector for r in vectors.orderBy(digest.asc_nulls_last(), "vector").limit(number).collect()], np.int64).reshape(-1, width)
    if not len(start):
        return vectors.selectExpr("id as vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256")
    simplex = centroids.Simplex(start)
    placed = stored(centroids.with_apexes(vectors, simplex, width), "vectors")
    clusters, found = centroids.cluster_vectors(placed, simplex, start, rounds)
    clusters = stored(clusters, "clusters")
    sums = clusters.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()  # one row for each centroid
    told = [(r.cluster, r.inertia, sum(x.inertia for x in sums), hashlib.sha256(",".join(map(str, found[r.cluster].tolist())).encode()).hexdigest()) for r in sums]
    inertia = spark.createDataFrame(told, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return clusters.join(F.broadcast(inertia), "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of all documents by two tokenizers, and how well those that end together agree across the corpus."""
    return alignment.align_tokens(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
