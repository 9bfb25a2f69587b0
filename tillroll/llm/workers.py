"""What the operators of this package share inside Python workers."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")
_KEPT: dict[Hashable, object] = {}


def make_room() -> None:
    """Drop what the worker keeps, for a task that gathers much of its own."""
    _KEPT.clear()


def kept(key: Hashable, make: Callable[[], T]) -> T:
    """What `make` gives, kept by the worker from task to task until another key is asked for.

    Spark uses workers again for later stages, so tables of words that one stage has gathered must make room for
    those of the next.
    """
    if key not in _KEPT:
        make_room()
        _KEPT[key] = make()
    return _KEPT[key]


def in_parts(batches: Iterable[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes, for work that holds a batch several times over."""
    for batch in batches:
        rows = max(1, len(batch) * size // max(1, batch.nbytes))
        yield from (batch.slice(k, rows) for k in range(0, len(batch), rows))
