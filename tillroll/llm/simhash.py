"""Near duplicates by SimHash fingerprints, found with the pigeonring principle.

A fingerprint of 64 bits is cut into one segment more than the bits in which two may differ.  If two
fingerprints are that close, then going round the segments there is a place from which every chain of
consecutive segments stays within its share of the differences: the first segment is equal, the first two
differ in one bit at most, the first three in two, and so on.  Equal first segments and an equal half of the
second give an index key; the chain condition then throws out most of what shares a key before the full
distance is computed.

Keys are looked up over distinct fingerprints, so any number of equal texts counts as one.  The fingerprints
of a key are cut into blocks of bounded size that meet each other in separate rows, and a row gives back a
spanning forest of its links instead of all pairs, so a large group of near copies stays linear in what it
emits.

A null text counts as empty.  Texts without words have the fingerprint zero and are linked like any other.
A null doc_id never becomes the id of a group unless a group has no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.components import connected_components
from tillroll.llm.tables import stored

SEED = 42
#: Fingerprints of one key that a row holds from each of two blocks.
BLOCK = 1024
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_AT_ONCE = 1 << 15


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text: bit k is set if it is set in over half of the hashes of its word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    parts = zip(*(words[k:] for k in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, parts), repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), _AT_ONCE):
        bits = np.unpackbits(hashes[k : k + _AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, text_hash and fingerprint (64 bits as a signed long) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py(), shingle) for x in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found.view(np.int64))], ["doc_id", "text_hash", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, "doc_id long, text_hash long, fingerprint long")


def segments(distance: int) -> list[tuple[int, int]]:
    """(lowest bit, bits) of the segments that fingerprints are cut into."""
    edges = [64 * k // (distance + 1) for k in range(distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def _bits(value: object, low: int, n: int):
    return F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << n) - 1).cast("bigint"))


def _keys(distance: int) -> list:
    """Index keys of the column fingerprint: a segment, and either half of the one that follows it."""
    parts = segments(distance)
    if distance == 0:
        return []
    found = []
    for k, (low, n) in enumerate(parts):
        after, m = parts[(k + 1) % len(parts)]
        for half, (start, size) in enumerate(((after, m // 2), (after + m // 2, m - m // 2))):
            found.append(F.struct(F.lit(2 * k + half).alias("place"), _bits("fingerprint", low, n).alias("first"), _bits("fingerprint", start, size).alias("second")))
    return found


def near(values: np.ndarray, place: int, distance: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among `values` whose chain begins at segment `place`."""
    parts = segments(distance)
    masks, mask = [], 0
    for k in range(1, len(parts)):
        low, n = parts[(place + k) % len(parts)]
        mask |= ((1 << n) - 1) << low
        masks.append((k, np.uint64(mask)))
    links, rest = [], np.arange(len(values))
    while len(rest) > 1:
        frontier, rest = rest[:1], rest[1:]
        while len(frontier) and len(rest):
            differences = values[frontier[:64], None] ^ values[None, rest]
            at = np.nonzero(np.bitwise_count(differences & masks[0][1]) <= 1)
            left = differences[at]
            for budget, mask in masks[1:]:
                keep = np.bitwise_count(left & mask) <= budget
                at, left = (at[0][keep], at[1][keep]), left[keep]
            found, first = np.unique(at[1], return_index=True)
            links += zip(values[frontier[at[0][first]]].tolist(), values[rest[found]].tolist(), strict=True)
            frontier = np.concatenate([frontier[64:], rest[found]])
            rest = np.delete(rest, found)
    return links


def fingerprint_links(distinct: DataFrame, distance: int, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that join all fingerprints of `distinct` within `distance` bits, directly or over others."""
    keyed = distinct.select("fingerprint", F.explode(F.array(*_keys(distance))).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / block).cast("int"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    meets = F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(0).alias("x"), F.lit(0).alias("y")))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != own), lambda k: F.struct(F.least(k, own).alias("x"), F.greatest(k, own).alias("y"))))
    rows = keyed.join(shared, "key").select("key", "fingerprint", F.explode(meets).alias("meeting")).groupBy("key", "meeting").agg(F.collect_list("fingerprint").alias("held"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for place, held in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                links += near(held.values.to_numpy().view(np.uint64), place // 2, distance)
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(pairs[:, k])) for k in (0, 1)], ["a", "b"])

    return rows.select("key.place", "held").mapInArrow(run, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (long) and component_id, the smallest doc_id reachable over links of at most `distance` bits.

    Where doc_ids repeat, text_hash (Spark's xxhash64 of the text) tells rows apart, and component tells groups apart.
    """
    told = ["doc_id", "fingerprint", "component_id", "text_hash", "component"]
    own = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = own.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    if distance == 0:
        return own.join(distinct.withColumnRenamed("least", "component_id"), "fingerprint").withColumn("component", F.col("fingerprint")).select(*told)
    roots = connected_components(fingerprint_links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    known = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = known.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = known.join(least, "root").select("fingerprint", "component_id", F.col("root").alias("component"))
    return own.join(groups, "fingerprint").select(*told)
