"""Context-triggered piecewise hashes: fingerprints that stay alike when part of a text changes.

A rolling hash over the last few bytes ends a piece wherever it meets a pattern that depends on the block
size, so an edit moves the ends of nearby pieces only.  Each piece gives one character, however many there are:
the block size aims at AIM of them, and texts with many repeated lines can have more.  A fingerprint is
`block size:characters:characters at twice the block size`, and two of them are compared by edit distance at
a block size that both have.  Equal texts have equal fingerprints; a null text counts as empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tillroll.llm.workers import in_parts

WINDOW = 7
AIM = 64
SMALLEST_BLOCK = 4
#: Fingerprints without a common run of this many characters count as unrelated.
COMMON = 7
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _rolling(data: np.ndarray) -> np.ndarray:
    """A hash of the WINDOW bytes that end at each position (fewer at the start)."""
    out, weight = np.zeros(len(data), np.uint32), 1
    for k in range(min(WINDOW, len(data))):
        out[k:] += data[: len(data) - k] * np.uint32(weight)
        weight = weight * 0x01000193 & 0xFFFFFFFF
    out ^= out >> np.uint32(15)
    out *= np.uint32(0x2C1B3C6D)
    return out >> np.uint32(8)


def _signature(data: bytes, hashes: np.ndarray, block: int) -> str:
    ends = (np.flatnonzero((hashes & np.uint32(block - 1)) == block - 1) + 1).tolist()
    if not ends or ends[-1] < len(data):
        ends.append(len(data))
    return "".join([_ALPHABET[zlib.crc32(data[a:b]) & 63] for a, b in zip([0, *ends], ends, strict=False)])


def piecewise_hash(text: str | None) -> str:
    """The fingerprint of a text's UTF-8 bytes."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return f"{SMALLEST_BLOCK}::"
    hashes = _rolling(np.frombuffer(data, np.uint8).astype(np.uint32))
    block = SMALLEST_BLOCK
    while block * AIM < len(data) and block < 1 << 23:
        block *= 2
    while len(first := _signature(data, hashes, block)) < AIM // 2 and block > SMALLEST_BLOCK:
        block //= 2
    return f"{block}:{first}:{_signature(data, hashes, 2 * block)}"


def edit_distance(a: str, b: str) -> int:
    """Insertions, deletions and replacements between two strings, a column of the table at a time in one integer's bits."""
    # What both begin with costs nothing, and long fingerprints of edited texts share much of it.
    same = len(commonprefix((a, b)))
    a, b = a[same:], b[same:]
    if not a:
        return len(b)
    at: dict[str, int] = {}
    for k, x in enumerate(a):
        at[x] = at.get(x, 0) | 1 << k
    full, top = (1 << len(a)) - 1, 1 << len(a) - 1
    more, less, distance = full, 0, len(a)
    for x in b:
        same = at.get(x, 0)
        zero = (((same & more) + more) ^ more) | same | less
        up, down = less | ~(zero | more) & full, more & zero
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 | 1, down << 1
        more, less = (down | ~(zero | up)) & full, up & zero & full
    return distance


def _alike(a: str, b: str) -> float:
    if a == b:
        return 1.0
    run = min(COMMON, len(a), len(b))
    if not run or not {a[k : k + run] for k in range(len(a) - run + 1)} & {b[k : k + run] for k in range(len(b) - run + 1)}:
        return 0.0
    return 1 - edit_distance(a, b) / max(len(a), len(b))


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1; 0 if their block sizes are more than a factor of two apart."""
    if a == b:
        return 1.0
    (m, a1, a2), (n, b1, b2) = a.split(":"), b.split(":")
    m, n = int(m), int(n)
    if m == n:
        return max(_alike(a1, b1), _alike(a2, b2))
    if m == 2 * n:
        return _alike(a1, b2)
    return _alike(a2, b1) if n == 2 * m else 0.0


def compared(batch: pa.RecordBatch, text: str, others: Sequence[str]) -> pa.RecordBatch:
    """A batch with the fingerprint of `text`, that of each other text column, and how alike the two are.

    The text columns give way to fingerprint, and to <other>_fingerprint and near_<other> for each of `others`.
    """
    known = cache(piecewise_hash)  # where texts stand beside their neighbours, each comes by twice
    own = [known(x.as_py()) for x in batch.column(text)]
    columns = {name: batch.column(name) for name in batch.schema.names if name not in (text, *others)} | {"fingerprint": pa.array(own, pa.string())}
    for other in others:
        found = [known(x.as_py()) for x in batch.column(other)]
        columns |= {f"{other}_fingerprint": pa.array(found, pa.string()), f"near_{other}": pa.array(list(map(likeness, own, found)), pa.float64())}
    return pa.RecordBatch.from_arrays([*columns.values()], [*columns])


def compare_texts(rows: DataFrame, text: str, others: Sequence[str]) -> DataFrame:
    """`compared` for a whole table."""
    kept = [f for f in rows.schema if f.name not in (text, *others)]
    made = [StructField("fingerprint", StringType()), *(f for x in others for f in (StructField(f"{x}_fingerprint", StringType()), StructField(f"near_{x}", DoubleType())))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            yield compared(batch, text, others)

    return rows.mapInArrow(run, StructType([*kept, *made]))
