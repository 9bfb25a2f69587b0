"""Sorted runs of suffixes: front-coded for the way between tasks, and merged without comparing a prefix twice.

A suffix here is the text from a place on, `length` bytes at most, with the bytes before that place beside it.
Runs are ordered by suffix, then by the bytes before it read backwards.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np

#: A sort key (the text from a place on, then the bytes before it backwards), whose text it is from, and the place.
Entry = tuple[bytes, int, int]


def common(a: bytes, b: bytes, start: int = 0) -> int:
    """How many bytes `a` and `b` share from the beginning, if `start` of them are known to."""
    if a[start : start + 8] != b[start : start + 8]:
        return start + len(os.path.commonprefix((a[start : start + 8], b[start : start + 8])))
    low, high = start, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def packed(entries: list[Entry]) -> bytes:
    """A sorted run as bytes: for each key only what differs from the one before it."""
    shared, sizes, tails, before = [], [], [], b""
    for key, _, _ in entries:
        same = len(key) if key == before else common(before, key)
        shared.append(same)
        sizes.append(len(key) - same)
        tails.append(key[same:])
        before = key
    parts = [np.array(x, "<u4").tobytes() for x in (shared, sizes, [e[1] for e in entries], [e[2] for e in entries])]
    return len(entries).to_bytes(4, "little") + zlib.compress(b"".join([*parts, *tails]), 1)


def unpacked(run: bytes) -> Iterator[tuple[int, Entry]]:
    """The entries of a packed run, each with the bytes that its key shares with the one before it."""
    n, data = int.from_bytes(run[:4], "little"), zlib.decompress(run[4:])
    shared, sizes, owners, places = np.frombuffer(data, "<u4", 4 * n).reshape(4, n).tolist()
    key, at = b"", 16 * n
    for same, size, owner, place in zip(shared, sizes, owners, places, strict=True):
        if size or same != len(key):
            key = key[:same] + data[at : at + size]
            at += size
        yield same, (key, owner, place)


def merged(runs: list[Iterator[tuple[int, Entry]]]) -> Iterator[tuple[int, int, Entry]]:
    """(shared bytes with the entry before, number of the run, entry) of all runs in order, by a tree of losers.

    Every loser remembers what it shares with the entry that beat it.  Two candidates that share different
    lengths with the last winner are told apart by these lengths alone; otherwise comparison goes on behind them.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    nothing = (0, None)
    heads = [next(r, nothing) for r in runs] + [nothing] * (leaves - len(runs))
    lengths, keys = [h[0] if h[1] else -1 for h in heads], [h[1][0] if h[1] else b"" for h in heads]
    lengths = [0 if x >= 0 else -1 for x in lengths]  # nothing is out yet
    entries, losers = [h[1] for h in heads], [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two candidates; the loser's length is then with the winner."""
        x, y = lengths[a], lengths[b]
        if x != y:
            return (a, b) if x > y else (b, a)
        if x < 0:
            return a, b
        p, q = keys[a], keys[b]
        if p == q:
            lengths[b] = len(q)
            return a, b
        same = common(p, q, x)
        if p[same:] < q[same:]:
            lengths[b] = same
            return a, b
        lengths[a] = same
        return b, a

    round_ = list(range(leaves))
    node = leaves
    while len(round_) > 1:
        node //= 2
        games = [play(a, b) for a, b in zip(round_[::2], round_[1::2], strict=True)]
        losers[node : node + len(games)] = [loser for _, loser in games]
        round_ = [winner for winner, _ in games]
    best = round_[0]
    while lengths[best] >= 0:
        yield lengths[best], best, entries[best]
        same, entry = next(runs[best], nothing)
        lengths[best], entries[best], keys[best] = (same, entry, entry[0]) if entry else (-1, None, b"")
        node = (best + leaves) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
