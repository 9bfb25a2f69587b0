"""Remove every stretch of text that has stood before, by sorting suffixes.

A byte goes if a string of LENGTH bytes that covers it also starts earlier: in a document with a smaller
doc_id, or further up in its own.  Strings are judged on the texts as they came.

Sorting every suffix of a corpus is out of reach, so places are chosen by content: of the places in any LENGTH
bytes, the one with the least hash of the SEED bytes that follow it.  Equal strings choose the same place, so
a repeated string has a chosen place that is repeated too, with the same SEED bytes behind it.

1. Hashes of chosen places are counted; those that occur once drop out.  A hash that a batch of texts holds several
   times is known to be repeated, so only its first place takes part in the count.
2. Tasks sort the suffixes at the places that are left and send them on as front-coded runs, dealt out by hash.  Of
   those with equal surroundings within a run, the earliest settles the others and alone goes on.
3. Each task merges its runs.  Suffixes that share their first SEED bytes come out one after the other; equal
   surroundings are settled as they pass, and where surroundings differ, each string of LENGTH bytes over the
   place is looked up among those that start earlier.
4. The repeated stretches of a document are joined and cut out.

Null texts count as empty, and a null doc_id as smaller than any other.  Rows that repeat both doc_id and text
count as one document and come back as often as they are there; with different texts they are documents of
their own, of which neither starts before the other.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import suffixes
from tillroll.llm.tables import partitions
from tillroll.llm.workers import in_parts

LENGTH, SEED = 100, 32
BEFORE = LENGTH - SEED
#: Suffixes that a task sorts and sends on together.
RUN = 150_000
#: Different surroundings that are compared together; suffixes that share SEED bytes are never parted.
TOGETHER = 100_000
#: Bytes of a text that are hashed at once; pieces overlap, so no place is missed.
_PIECE = 1 << 18
_FACTOR = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(3).integers(0, 1 << 63, 256, dtype=np.uint64)
_NO_ID = -(1 << 63)


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each `width` values in a row, by doubling."""
    n, out = 1, values
    while 2 * n <= width:
        out, n = pick(out[:-n], out[n:]), 2 * n
    return pick(out[: len(values) - width + 1], out[width - n : width - n + len(values) - width + 1])


def _hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the SEED bytes from each place on, by doubling."""
    out, n, factor = _BYTES[data], 1, _FACTOR
    while n < SEED:
        out = out[:-n] * np.uint64(factor) + out[n:]
        n, factor = 2 * n, factor * factor % (1 << 64)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def chosen_places(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and their hashes, so that any LENGTH bytes hold SEED bytes that start at one of them."""
    places, found, width = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], LENGTH - SEED + 1
    for start in range(0, max(0, len(data) - LENGTH + 1), _PIECE):
        hashes = _hashes(np.frombuffer(data, np.uint8, min(len(data) - start, _PIECE + LENGTH - 1), start))
        least = _extreme(hashes, width, np.minimum)
        edge = np.zeros(width - 1, np.uint64)
        at = np.flatnonzero(hashes == _extreme(np.concatenate([edge, least, edge]), width, np.maximum))
        places.append(at + start)
        found.append(hashes[at])
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(found)[first]


def _bytes(text: pa.Scalar) -> bytes:
    return (text.as_py() or "").encode("utf-8", "surrogatepass")


def _mark(data: bytes) -> int:
    """Tells texts apart that have the same doc_id."""
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chosen places with their hash and how many of the batch share it, told with the first of them.

    The others are numbered in `again`, so that places of a common hash can be dealt to many tasks.
    """
    for batch in batches:
        ids, places, hashes = [], [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            at, found = chosen_places(_bytes(text))
            ids.append(np.full(len(at), doc_id))
            places.append(at)
            hashes.append(found)
        if not ids:
            continue
        found = np.concatenate(hashes).view(np.int64)
        _, first, times = np.unique(found, return_index=True, return_counts=True)
        again, n = np.arange(1, len(found) + 1), np.ones(len(found), np.int64)
        again[first], n[first] = 0, times
        yield pa.RecordBatch.from_arrays([*map(pa.array, (found, again, n, np.concatenate(ids).astype(np.int64), np.concatenate(places)))], ["hash", "again", "n", "id", "place"])


Owner = tuple[int, int, int]


def settled(owner: Owner, other: Owner, key: bytes) -> tuple[Owner, tuple[int, ...] | None]:
    """Of two places (doc_id, mark, place) with the same surroundings: the earlier, and the stretch that the later repeats."""
    least, later = (owner, other) if owner <= other else (other, owner)
    size, before = key[LENGTH], len(key) - LENGTH - 1
    repeats = (least[0], least[2]) < (later[0], later[2]) and before + size >= LENGTH
    return least, (*later[:2], later[2] - before, later[2] + size) if repeats else None


def _runs(parts: int):
    """Sort the suffixes at each document's places and pack them by the task that merges them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[bytes, Owner]]] = defaultdict(list)

        def send() -> pa.RecordBatch:
            rows = []
            for part, entries in held.items():
                kept: dict[bytes, Owner] = {}
                found = []
                for key, owner in entries:
                    if earlier := kept.get(key):
                        owner, stretch = settled(earlier, owner, key)
                        found += stretch or ()
                    kept[key] = owner
                used = sorted({x[:2] for x in kept.values()})
                number = {k: n for n, k in enumerate(used)}
                run = suffixes.packed(sorted((key, number[x[:2]], x[2]) for key, x in kept.items()))
                rows.append((part, run, np.array(used, np.int64).tobytes(), np.array(found, np.int64).tobytes()))
            types = (pa.int32(), *[pa.binary()] * 3)
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], ["part", "run", "owners", "found"])

        n = 0
        for batch in batches:
            for doc_id, text, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                data = _bytes(text)
                mark = _mark(data)
                for place in sorted(set(places.as_py())):
                    after = data[place : place + LENGTH]
                    if len(after) >= SEED:
                        key = after.ljust(LENGTH, b"\0") + bytes([len(after)]) + data[max(0, place - BEFORE) : place][::-1]
                        held[zlib.crc32(after[:SEED]) % parts].append((key, (doc_id, mark, place)))
                        n += 1
                if n >= RUN:
                    yield send()
                    held.clear()
                    n = 0
        if n:
            yield send()

    return run


def _starts(shared: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Which class each row of a sorted table is in if rows of a class share `least` bytes, and whether it has company."""
    first = shared < least
    return np.cumsum(first), ~(first & np.append(first[1:], True))


def _partly_equal(owners: list[Owner], keys: list[bytes], shared: list[int]) -> Iterator[tuple[int, ...]]:
    """(doc_id, mark, start, end) of stretches that start earlier too, for sorted keys and what each shares with the one before.

    Equal strings hold equal places at equal distances from their start.  So for each distance, two entries hold
    the same string if they share enough bytes behind the place and enough before it.  Both are read from the
    bytes that neighbours share, in the order of the keys and in that of the bytes before; no string is built.
    """
    if (n := len(keys)) < 2:
        return
    doc_id, _, place = np.array(owners, np.int64).reshape(n, 3).T
    shared_after = np.array(shared)
    shared_after[:1] = 0
    after = np.array([key[LENGTH] for key in keys])
    before = np.array([len(key) - LENGTH - 1 for key in keys])
    texts = np.array([key[LENGTH + 1 :] for key in keys], f"S{BEFORE}")
    order = np.argsort(texts, kind="stable")
    letters = texts[order].view(np.uint8).reshape(n, BEFORE)
    differ = letters[1:] != letters[:-1]
    shared_before = np.append(0, np.where(differ.any(1), differ.argmax(1), BEFORE))
    by_age = np.lexsort((place, doc_id))
    older = (np.diff(doc_id[by_age]) != 0) | (np.diff(place[by_age]) != 0)
    age = np.empty(n, np.int64)
    age[by_age] = np.append(0, np.cumsum(older))
    least, most = np.full(n, LENGTH), np.full(n, -1)
    behind, company = np.empty(n, np.int64), np.empty(n, bool)
    for back in range(BEFORE + 1):
        ahead, held = _starts(shared_after, LENGTH - back)
        behind[order], company[order] = _starts(shared_before, back)
        held &= company & (after >= LENGTH - back) & (before >= back)
        at = by_age[held[by_age]]
        strings = ahead[at] * (n + 1) + behind[at]
        together = np.argsort(strings, kind="stable")  # the earliest of each string stays first
        at, strings = at[together], strings[together]
        first = np.maximum.accumulate(np.where(np.diff(strings, prepend=-1) != 0, np.arange(len(at)), 0))
        hits = at[age[at] > age[at[first]]]
        most[hits] = back
        least[hits] = np.minimum(least[hits], back)
    for k in np.flatnonzero(most >= 0).tolist():
        yield *owners[k][:2], int(place[k] - most[k]), int(place[k] - least[k]) + LENGTH


def repeated_stretches(entries: Iterator[tuple[int, Owner, bytes]]) -> Iterator[tuple[int, ...]]:
    """(doc_id, mark, start, end) of stretches that start earlier too.

    `entries` are (shared bytes with the one before, (doc_id, mark, place), key) in order of their keys.  Of
    equal surroundings only the earliest is held, so what is held grows with the different ones.
    """
    owners: list[Owner] = []
    keys: list[bytes] = []
    lengths: list[int] = []
    for shared, owner, key in entries:
        if shared < SEED and len(keys) >= TOGETHER:
            yield from _partly_equal(owners, keys, lengths)
            owners, keys, lengths = [], [], []
        if keys and keys[-1] == key:
            owners[-1], stretch = settled(owners[-1], owner, key)
            if stretch:
                yield stretch
        else:
            owners.append(owner)
            keys.append(key)
            lengths.append(shared)
    yield from _partly_equal(owners, keys, lengths)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each repeated stretch, so their number depends on the texts alone."""

    def stretches(found: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, found.reshape(-1, 4).T)], ["id", "mark", "start", "end"])

    runs, owners = [], []
    for batch in batches:
        for run, whose, found in zip(*batch.columns, strict=True):
            runs.append(suffixes.unpacked(run.as_py()))
            owners.append([tuple(x) for x in np.frombuffer(whose.as_py(), np.int64).reshape(-1, 2).tolist()])
            yield stretches(np.frombuffer(found.as_py(), np.int64))
    in_order = ((shared, (*owners[k][entry[1]], entry[2]), entry[0]) for shared, k, entry in suffixes.merged(runs))
    rest = repeated_stretches(in_order)
    while some := list(islice(rest, 50_000)):
        yield stretches(np.array(some, np.int64))


def joined(spans: np.ndarray) -> list[tuple[int, int]]:
    """Spans (start, end) put together where they overlap or touch, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans.tolist()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            data, own = _bytes(text), []
            if spans.is_valid:
                marks, starts, ends = (spans.values.field(k).to_numpy() for k in range(3))
                own = joined(np.stack([starts, ends], 1)[marks == _mark(data)])
            edges = [0, *(x for span in own for x in span), len(data)]
            rows.append((len(data), [{"start": a, "end": b} for a, b in own], b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        columns = list(zip(*rows, strict=True)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(x, t) for x, t in zip(columns, (pa.int64(), span, pa.binary()), strict=True)]], ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, removed (spans start, end in bytes) and kept (the bytes left) of each of `docs` (doc_id, text)."""
    parts = partitions(docs.sparkSession)
    doc_id = F.col("doc_id").cast("bigint")
    texts = docs.select(F.coalesce(doc_id, F.lit(_NO_ID)).alias("id"), F.col("text").cast("string").alias("text"))
    places = texts.mapInArrow(_places, "hash long, again long, n long, id long, place long")
    # At most one place of each batch is counted for a hash, so no hash fills a task.
    times = F.sum("n").over(Window.partitionBy("hash", "again"))
    chosen = places.withColumn("times", times).where("again > 0 or times > 1").groupBy("id").agg(F.collect_list(F.col("place").cast("int")).alias("places"))
    runs = texts.join(chosen, "id").select("id", "text", "places").mapInArrow(_runs(parts), "part int, run binary, owners binary, found binary")
    found = runs.repartition(parts, "part").select("run", "owners", "found").mapInArrow(_merge, "id long, mark long, start long, end long")
    spans = found.groupBy("id").agg(F.collect_list(F.struct("mark", F.col("start").cast("int"), F.col("end").cast("int"))).alias("spans"))
    cut = texts.join(spans, "id", "left").select(F.when(F.col("id") != _NO_ID, F.col("id")).alias("doc_id"), "text", "spans")
    span = "array<struct<start: long, end: long>>"
    return cut.mapInArrow(_cut, f"doc_id long, n_bytes long, removed {span}, kept binary")
