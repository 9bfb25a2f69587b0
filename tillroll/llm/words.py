"""Texts as arrays of word numbers, for searches against a small set of known passages."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import repeat

import numpy as np

_WORD = re.compile(r"\w+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[str]:
    """The words of a text in lower case: runs of letters, digits and underscores."""
    return _WORD.findall((text or "").lower())


def word_spans(text: str) -> list[tuple[int, int]]:
    """Where the words of a text lie.  A letter that grows in lower case could shift words, so case is not folded."""
    return [m.span() for m in _WORD.finditer(text)]


class Vocabulary:
    """Numbers from 1 for the words of the known passages, 0 for every other word."""

    def __init__(self, passages: Iterable[list[str]]):
        self.number: dict[str, int] = {}
        for passage in passages:
            for word in passage:
                self.number.setdefault(word, len(self.number) + 1)

    def ids(self, passage: list[str]) -> np.ndarray:
        return np.fromiter(map(self.number.get, passage, repeat(0)), np.uint64, len(passage))


def codes(ids: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """A hash of the words at `places` from each position on which all of them fit."""
    n = max(0, len(ids) - max(places))
    out = np.zeros(n, np.uint64)
    for place in places:
        out = (out ^ ids[place : place + n]) * _STEP
        out ^= out >> np.uint64(29)
    return out


class CodeFilter:
    """A bitmap that lets through every known code and few others."""

    def __init__(self, known: np.ndarray):
        self.bits = max(16, int(len(known)).bit_length() + 5)
        self.seen = np.zeros(1 << self.bits, bool)
        self.seen[self._slot(known)] = True

    def _slot(self, found: np.ndarray) -> np.ndarray:
        return (found & np.uint64((1 << self.bits) - 1)).astype(np.int64)

    def places(self, found: np.ndarray) -> np.ndarray:
        return np.flatnonzero(self.seen[self._slot(found)])
