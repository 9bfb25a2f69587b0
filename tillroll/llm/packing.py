"""Pack documents into training sequences of a fixed length with little padding.

Documents longer than a sequence are cut into full pieces and a rest.  How the rests share sequences is a
cutting-stock problem: which patterns of piece lengths fill a sequence, and how often to use each.  It is
solved over the histogram of lengths, which has a fixed number of bins however large the corpus is: a linear
program finds the number of uses of each pattern, and a knapsack over the program's prices brings in patterns
that would lower the total, until none does.  Rounded down, the patterns take almost every piece; a few
pieces at most for each bin are left and are packed first-fit.  Pieces are numbered within their bin while they
are written, and the number alone tells a piece its sequence, so nothing but counts passes through the driver.
The ids are shuffled once, compressed, and put together in one row for each sequence, ready to train on.

A null text counts as empty: such a document is its end id alone.  Rows that repeat a doc_id are documents
of their own.  An empty table gives no sequences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.encoding import encoder
from tillroll.llm.tables import stored
from tillroll.llm.workers import make_room

#: Lengths are rounded up to this part of a sequence, which bounds the padding of a piece.
BINS = 128
#: The program ends when no pattern can lower the number of sequences by more than this share.
GAP = 0.001
#: Pieces sent on together, which bounds the memory of a batch.
_BATCH_IDS = 2_000_000
#: A piece's bin, the task that cut it, and its number among the task's pieces of that bin.
_NUMBERS = ("_bin", "_task", "_rank")
#: Tasks up to which a row for each, of a few kilobytes, is sent to every executor; beyond, it is joined by a shuffle.
BROADCAST_TASKS = 5000


def compressed_ids(ids: bytes) -> bytes:
    """Ids with their low bytes first, then the next ones and so on, which zstd shortens to about a third."""
    return pa.compress(np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def restored_ids(data: bytes, length: int) -> bytes:
    """The `length` ids behind `compressed_ids`."""
    return np.frombuffer(pa.decompress(data, 4 * length, "zstd"), np.uint8).reshape(4, -1).T.tobytes()


def cut_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1, compressed: bool = False) -> DataFrame:
    """Every document of `docs` (doc_id, text) as pieces of at most `size` ids.

    Columns: doc_id, start (ids of the document before the piece), length, doc_tokens (ids of the document,
    end id included) and ids (little-endian unsigned 32-bit integers, or what `compressed_ids` makes of them),
    and the numbers by which `pack_pieces` tells pieces of a length apart.
    """
    end, form = end_id.to_bytes(4, "little"), compressed_ids if compressed else bytes
    names, unit = ["doc_id", "start", "length", "doc_tokens", "ids", *_NUMBERS], -(-size // BINS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, rows, held = encoder(tokenizer).encode, [], 0
        task, seen = TaskContext.get().partitionId(), Counter()

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, pa.binary() if k == 4 else pa.int64()) for k, x in enumerate(zip(*found, strict=True))], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py()) + end
                n = len(ids) // 4
                for k in range(0, n, size):
                    length = min(size, n - k)
                    place = -(-length // unit)
                    rows.append((doc_id, k, length, n, form(ids[4 * k : 4 * (k + size)]), place, task, seen[place]))
                    seen[place] += 1
                held += n
                if held > _BATCH_IDS:
                    yield batch_of(rows)
                    rows, held = [], 0
        if rows:
            yield batch_of(rows)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, ids binary, _bin long, _task long, _rank long")


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The pattern of most value that fits into `room`: an unbounded knapsack by dynamic programming."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        best[space], last[space] = best[space - 1], -1
        fits = np.searchsorted(sizes, space, "right")
        if fits:
            worth = values[:fits] + best[space - sizes[:fits]]
            if worth[k := int(np.argmax(worth))] > best[space] + 1e-12:
                best[space], last[space] = worth[k], k
    pattern, space = np.zeros(len(sizes)), room
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            pattern[last[space]] += 1
            space -= sizes[last[space]]
    return float(best[room]), pattern


def patterns(counts: dict[int, int], room: int = BINS) -> list[tuple[dict[int, int], int]]:
    """(pattern, uses) pairs that together hold `counts[size]` pieces of each size exactly; a pattern maps sizes to numbers."""
    sizes = np.array(sorted(k for k, n in counts.items() if n > 0), dtype=int)
    if not len(sizes):
        return []
    need = np.array([counts[int(k)] for k in sizes], dtype=float)
    columns = np.diag(room // sizes).astype(float)
    inverse = np.diag(1.0 / np.diag(columns))
    for turn in range(1, 40 * len(sizes)):
        value, column = best_pattern(inverse.sum(0), sizes, room)
        if value <= 1 + GAP:
            break
        step, uses = inverse @ column, inverse @ need
        ratio = np.where(step > 1e-7, uses.clip(0) / np.maximum(step, 1e-7), np.inf)
        out = int(np.argmin(ratio))
        columns[:, out] = column
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        if turn % 32 == 0:  # updates add up rounding errors; a step of Newton's method takes them out
            inverse = 2 * inverse - inverse @ columns @ inverse
    uses = np.floor(inverse @ need + 1e-6).clip(0).astype(int)
    while (over := columns @ uses - need).max() > 0.5:  # a rounding error took one use too many
        uses[np.argmax(columns[int(np.argmax(over))] * (uses > 0))] -= 1
    found = Counter()
    for column, n in zip(columns.T, uses, strict=True):
        if n:
            found[tuple((int(s), int(a)) for s, a in zip(sizes, column, strict=True) if a)] += int(n)
    left = (need - columns @ uses).round().astype(int)
    bins: list[tuple[int, Counter]] = []
    for size in np.repeat(sizes, left)[::-1]:
        k = next((k for k, (free, _) in enumerate(bins) if free >= size), None)
        if k is None:
            bins.append((room, Counter()))
            k = len(bins) - 1
        bins[k][1][int(size)] += 1
        bins[k] = (bins[k][0] - int(size), bins[k][1])
    for _, held in bins:
        found[tuple(sorted(held.items()))] += 1
    return [(dict(pattern), n) for pattern, n in found.items()]


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """`pieces` of `cut_documents` with sequence_id and offset, gapless from 0 in each sequence, in place of their numbers."""
    spark, names = pieces.sparkSession, [c for c in pieces.columns if c not in _NUMBERS]
    # Written once: counts and numbers must belong to the same pieces, and encoding is the costly part.
    rows = stored(pieces, "pieces")
    counts = rows.groupBy("_bin", "_task").agg(F.count("*").alias("_n"))
    histogram = {r._bin: r.n for r in counts.groupBy("_bin").agg(F.sum("_n").alias("n")).collect()}
    slots, taken, sequence = {b: [] for b in histogram}, Counter(), 0
    for pattern, uses in patterns(histogram):
        for b, each in pattern.items():
            slots[b].append((taken[b], each, sequence))
            taken[b] += uses * each
        sequence += uses
    plan = spark.createDataFrame(list(slots.items()), "_bin long, _slots array<struct<rank: long, each: long, sequence: long>>")
    before = F.coalesce(F.sum("_n").over(Window.partitionBy("_bin").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each task, with a number for each bin.
    parts = counts.select("_task", F.struct("_bin", before.alias("n")).alias("_part")).groupBy("_task").agg(F.map_from_entries(F.collect_list("_part")).alias("_before"))
    at = F.col("_rank") + F.element_at("_before", F.col("_bin"))
    slot = F.element_at(F.filter("_slots", lambda s: s["rank"] <= F.col("_at")), -1)
    few = counts.select("_task").distinct().count() <= BROADCAST_TASKS
    placed = rows.join(F.broadcast(parts) if few else parts, "_task").withColumn("_at", at).drop("_before").join(F.broadcast(plan), "_bin").withColumn("_slot", slot)
    placed = placed.withColumn("sequence_id", F.col("_slot.sequence") + F.expr("(_at - _slot.rank) div _slot.each")).select(*names, "_bin", "_at", "sequence_id")
    inside = Window.partitionBy("sequence_id").orderBy("_bin", "_at").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0))).select(*names, "sequence_id", "offset")


def fill_sequences(placed: DataFrame, size: int = 2048, pad_id: int = 1) -> DataFrame:
    """A row for each training sequence of `placed`, the pieces of `pack_pieces` with compressed ids.

    Columns: sequence_id, length (ids before the padding), ids (little-endian unsigned 32-bit integers) and pieces
    (offset, length, doc_id, start and doc_tokens of each, by offset).  Sequences are filled up to `size` ids with
    `pad_id`, but for those whose length is a power of two, which stay as long as they are.
    """
    told, pad = ["offset", "length", "doc_id", "start", "doc_tokens"], pad_id.to_bytes(4, "little")
    piece = pa.struct([(name, pa.int64()) for name in told])
    types = {"sequence_id": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "pieces": pa.list_(piece)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room()
        for whole in batches:
            for k in range(0, len(whole), _BATCH_IDS // size):
                rows = []
                for sequence, held in zip(*(x.to_pylist() for x in whole.slice(k, _BATCH_IDS // size).columns), strict=True):
                    ids = b"".join([restored_ids(p.pop("ids"), p["length"]) for p in held])
                    n = len(ids) // 4
                    rows.append((sequence, n, ids + pad * (size - n if n & (n - 1) else 0), held))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types.values(), strict=True)], list(types))

    held = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct(*told, "ids"))).alias("held"))
    return held.mapInArrow(run, f"sequence_id long, length long, ids binary, pieces array<struct<{', '.join(f'{name}: long' for name in told)}>>")


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """The pieces in `sequences` (of `fill_sequences`), each with its own ids cut out of the sequence."""
    pieces = sequences.select("sequence_id", F.col("ids").alias("_all"), F.inline("pieces"))
    ids = F.substring("_all", (4 * F.col("offset") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    return pieces.select("doc_id", "start", "length", "doc_tokens", ids.alias("ids"), "sequence_id", "offset")
