"""Find passages of benchmarks in documents, also where single words were replaced.

Spaced seeds are masks over consecutive words that ignore some places.  Any MIN_WORDS words of which at most
two differ from the benchmark agree with it on one of the masks at some place (tests go through all cases), so
hashes of the masked words find them.  Each hit fixes how document and item lie against each other; the longest
stretch on which at least SHARE of the words agree is then counted out, and reported from MIN_WORDS words on.
An item with fewer words is found where it stands whole; items under SHORTEST words are not looked for, as they
cannot be told from chance.

Benchmark items are the query set of the search.  They go to the tasks in blocks of bounded size, one pass over
the documents for each block.  Null texts count as empty, and repeated rows are reported as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import CodeFilter, Vocabulary, codes, words

SEEDS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 7, 9, 10))
MIN_WORDS = 13
SHARE = 0.8
SHORTEST = 5
#: Characters of benchmark text that a pass over the documents looks for.
BLOCK_CHARS = 32_000_000
_LEAK = "doc_id long, item_id long, start_word int, n_words int, n_equal int"


class Passages:
    """The seeds of a block of benchmark items, and the search for them in a document."""

    def __init__(self, items: list[tuple[int | None, str | None]], share: float = SHARE):
        texts = [words(text) for _, text in items]
        self.share, self.names = share, [name for name, _ in items]
        self.vocabulary = Vocabulary(texts)
        self.items = [self.vocabulary.ids(x) for x in texts]
        self.tables = [self._table(seed, [k for k, x in enumerate(self.items) if len(x) >= MIN_WORDS]) for seed in SEEDS]
        for n in sorted({len(x) for x in self.items if SHORTEST <= len(x) < MIN_WORDS}):
            self.tables.append(self._table(tuple(range(n)), [k for k, x in enumerate(self.items) if len(x) == n]))
        self.tables = [t for t in self.tables if len(t[1])]

    def _table(self, seed: tuple[int, ...], chosen: list[int]) -> tuple:
        found = [codes(self.items[k], seed) for k in chosen]
        if not found:
            return seed, np.empty(0, np.uint64)
        code = np.concatenate(found)
        place = np.array([(k, at) for k, x in zip(chosen, found, strict=True) for at in range(len(x))]).reshape(-1, 2)
        order = np.argsort(code, kind="stable")
        return seed, code[order], place[order], CodeFilter(code)

    def search(self, text: str | None) -> list[tuple[int | None, int, int, int]]:
        """(item, first word, words, equal words) of the longest stretch that the text shares with each item."""
        ids = self.vocabulary.ids(words(text))
        lying: set[tuple[int, int]] = set()
        for seed, known, places, maybe in self.tables:
            found = codes(ids, seed)
            at = maybe.places(found)
            low, high = np.searchsorted(known, found[at], "left"), np.searchsorted(known, found[at], "right")
            for place, a, b in zip(at[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist(), strict=True):
                lying.update((k, place - begin) for k, begin in places[a:b].tolist())
        best: dict[int, tuple[int, int, int]] = {}
        for k, shift in lying:
            start, n, equal = self._stretch(ids, self.items[k], shift)
            if n >= min(MIN_WORDS, len(self.items[k])) and (k not in best or (equal, -start) > (best[k][2], -best[k][0])):
                best[k] = (start, n, equal)
        return [(self.names[k], *best[k]) for k in sorted(best)]

    def _stretch(self, ids: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
        low, high = max(0, -shift), min(len(item), len(ids) - shift)
        equal = ids[low + shift : high + shift] == item[low:high]
        need = self.share if len(item) >= MIN_WORDS else 1.0
        total = np.concatenate([[0], np.cumsum(np.where(equal, 1000 - round(1000 * need), -round(1000 * need)))])
        # For each end, the first start from which the sum is not negative: sums up to there fall to their least.
        start = np.searchsorted(-np.minimum.accumulate(total), -total, "left")
        n = np.arange(len(total)) - start
        end = int(np.argmax(n))
        begin = int(start[end])
        return low + shift + begin, end - begin, int(equal[begin:end].sum())


def find_leaks(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """A row for each document of `docs` (doc_id, text) and item of `benchmark` (item_id, text) that share a passage."""
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // block_chars)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def search_for(block: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages(block)
            for batch in batches:
                found = [(doc_id, *leak) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True) for leak in passages.search(text.as_py())]
                columns = list(zip(*found, strict=True)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64() if k < 2 else pa.int32()) for k, x in enumerate(columns)], ["doc_id", "item_id", "start_word", "n_words", "n_equal"])

        return rows.mapInArrow(run, _LEAK)

    parts = [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect() for k in range(blocks)]
    found = [search_for([tuple(x) for x in part]) for part in parts if part]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], _LEAK)
