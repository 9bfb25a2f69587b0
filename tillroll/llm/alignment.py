"""Align the tokens of two tokenizers over the same text, and count which tokens go together.

Both tokenizers cut the same bytes, a space and the text, so each gives an ascending list of the offsets where its
tokens end.  Offsets in both lists cut the tokens into groups that cover the same bytes: the shorter list is walked
through, and each of its offsets is sought in the longer one from the last find on, in steps that double, then by
halving.  The last tokens of a group end together and count as linked.

Tokenizer A is a byte-level tokenizers file, tokenizer B a sentencepiece model that puts a space before the text.
Special strings inside texts are plain text.  Null and empty texts have no tokens, nor have texts that a tokenizer
does not give back byte by byte.  Rows come back as often as they are there; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import json
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_level import byte_level_encoder, token_bytes
from tillroll.llm.tables import join_by_share, stored
from tillroll.llm.workers import in_parts, kept

#: Pairs that more than one in so many links hold are sent to every task; there can't be more of them than this.
COMMON = 200_000
#: Words that a worker remembers; the table is emptied when full.
MOST_WORDS = 300_000
#: Longer words seldom come again.
LONGEST = 40
#: Number of tokens by A and by B, the groups as text, and the linked ids of each, A's in the upper half of a long.
Aligned = tuple[int, int, str, bytes]
NOTHING: Aligned = (0, 0, "", b"")
_BETWEEN = re.compile(r"\s \s")


def common_ranks(a: Sequence[int], b: Sequence[int]) -> tuple[list[int], list[int]]:
    """Where the values that both ascending lists hold stand in `a` and in `b`."""
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    in_short, in_long, at, size = [], [], 0, len(long)
    for rank, end in enumerate(short):
        low, step = at, 1
        while at < size and long[at] < end:
            low = at + 1
            at += step
            step *= 2
        if low < at:
            at = bisect_left(long, end, low, min(at, size))
        if at >= size:
            break
        if long[at] == end:
            in_short.append(rank)
            in_long.append(at)
            at += 1
    return (in_short, in_long) if short is a else (in_long, in_short)


def spaced_words(text: str) -> list[str] | None:
    """The words of a text between single spaces, or None if tokens may depend on more than a word.

    Both tokenizers put the space before a word into the word's first token, and no token runs over the next space.
    So groups end there, and a text's groups are those of its words in order.  Other white space around a space is
    the exception.
    """
    words = None if _BETWEEN.search(text) else text.split(" ")
    return words if words and "" not in words else None


class Aligner:
    """Groups of tokens that cover the same bytes in both tokenizers' readings of a text."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = byte_level_encoder(path_a, special=False), SentencePieceProcessor(model_file=path_b)
        with open(path_a, encoding="utf-8") as file:
            known = token_bytes(json.load(file)["model"]["vocab"])
        self.bytes_a = [b""] * (max(known.values()) + 1)
        for data, k in known.items():
            self.bytes_a[k] = data
        pieces = range(self.b.get_piece_size())
        self.bytes_b = [bytes([int(self.b.id_to_piece(k)[3:-1], 16)]) if self.b.is_byte(k) else self.b.id_to_piece(k).replace("▁", " ").encode() for k in pieces]
        self.words: dict[str, Aligned] = {}

    def ids(self, text: str) -> tuple[list[int], list[int]] | None:
        """Token ids of a space and a text by A and by B, or None if one of them does not give all bytes back."""
        data, a, b = f" {text}".encode(), self.a(f" {text}"), self.b.encode(text)
        return (a, b) if b"".join([self.bytes_a[k] for k in a]) == data == b"".join([self.bytes_b[k] for k in b]) else None

    def align_parts(self, text: str, sizes: list[int]) -> list[Aligned] | None:
        """The groups of a text, dealt out to parts of it with `sizes` bytes at whose ends groups end."""
        if not (ids := self.ids(text)):
            return None
        a, b = ids
        ends_a = list(accumulate([len(self.bytes_a[k]) for k in a]))
        in_a, in_b = common_ranks(ends_a, list(accumulate([len(self.bytes_b[k]) for k in b])))
        pairs = np.array([a[m] << 32 | b[n] for m, n in zip(in_a, in_b, strict=True)], np.int64).tobytes()
        told, i, j = [], 0, 0
        for m, n in zip(in_a, in_b, strict=True):
            told.append(f"{a[i] if m == i else ','.join(map(str, a[i : m + 1]))}|{b[j] if n == j else ','.join(map(str, b[j : n + 1]))}")
            i, j = m + 1, n + 1
        closing = np.searchsorted(np.array([ends_a[m] for m in in_a]), np.cumsum(sizes)).tolist()
        out, group, i, j = [], 0, -1, -1
        for k in closing:
            out.append((in_a[k] - i, in_b[k] - j, ";".join(told[group : k + 1]), pairs[8 * group : 8 * k + 8]))
            group, i, j = k + 1, in_a[k], in_b[k]
        return out

    def align_whole(self, text: str) -> Aligned:
        found = self.align_parts(text, [len(text.encode()) + 1]) if text else None
        return found[0] if found else NOTHING

    def align(self, texts: list[str | None]) -> Iterator[Aligned]:
        """The groups of each text.  Words that are new to the worker are put together and aligned as one text."""
        split = [spaced_words(x) if x and "▁" not in x else None for x in texts]
        fresh = list(set().union(*filter(None, split)) - self.words.keys())
        if len(self.words) + len(fresh) > MOST_WORDS:
            self.words.clear()
            fresh = list(set().union(*filter(None, split)))
        if fresh:
            found = self.align_parts(" ".join(fresh), [len(x.encode()) + 1 for x in fresh])
            self.words.update(zip(fresh, found or map(self.align_whole, fresh), strict=True))
        for text, words in zip(texts, split, strict=True):
            n_a, n_b, told, pairs = zip(*map(self.words.__getitem__, words), strict=True) if words else ((0,), (), (), ())
            yield self.align_whole(text or "") if 0 in n_a else (sum(n_a), sum(n_b), ";".join(told), b"".join(pairs))
        for word in fresh:
            if len(word) > LONGEST:
                del self.words[word]


def aligned_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """For each of `docs` (doc_id, text): n_a and n_b tokens, n_groups, a digest of the groups, and the linked ids.

    `pairs` has each different pair of linked ids once, A's id in the upper half of a long, and `times` how often.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = kept(("aligner", path_a, path_b), lambda: Aligner(path_a, path_b))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32()))
        for batch in in_parts(batches):
            rows = []
            for n_a, n_b, told, linked in both.align(batch.column(1).to_pylist()):
                pairs, times = np.unique(np.frombuffer(linked, np.int64), return_counts=True)
                rows.append((n_a, n_b, len(linked) // 8, hashlib.sha256(told.encode()).hexdigest() if told else "", pairs, times))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True))], ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<int>")


def _links(aligned: DataFrame) -> DataFrame:
    return aligned.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """id_a, id_b and how many links of all documents hold them, a dictionary between the two vocabularies.

    `held` counts the documents, and `best` tells whether no other A id is linked to this B id more often.
    """
    counts = _links(aligned).groupBy("pair").agg(F.sum("times").alias("n_links"), F.count("*").alias("held"))
    counts = stored(counts.withColumn("id_b", F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int")), "linked_counts")
    most = counts.groupBy("id_b").agg(F.max("n_links").alias("most"))
    # One row for each id of B's vocabulary at most.
    return counts.join(F.broadcast(most), "id_b").select("pair", F.shiftright("pair", 32).cast("int").alias("id_a"), "id_b", "n_links", "held", (F.col("n_links") == F.col("most")).alias("best"))


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """`aligned_documents` with n_links, n_best (links whose pair is its B id's most frequent) and count_sum over links."""
    aligned = stored(aligned_documents(docs, path_a, path_b).withColumn("row", F.monotonically_increasing_id()), "aligned_documents")
    table = stored(linked_pairs(aligned).select("pair", "n_links", "held", "best"), "linked_pairs")
    links = join_by_share(_links(aligned), table, ["pair"], "held", most=COMMON)
    totals = links.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n_links")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return aligned.join(totals, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")
