"""Toxicity of texts by a subsequence string kernel and a support vector machine.

Two strings are alike if they share subsequences of three letters, where a subsequence counts less the more
letters lie between its first and its last (gaps cost DECAY each).  So an insult with letters put in between
(`id*iot`) or with another ending still resembles the insult.  Some landmarks stand for all training words
(Nyström's method): pieces of words that are common in toxic texts and rare in others.  A text is described by
how much its best-matching word resembles each landmark, whitened by the kernel among the landmarks, and a
linear support vector machine on that separates the labelled texts.  Its margins are turned into probabilities.

The model is fitted on at most SAMPLE labelled texts, chosen by a hash of their id.  Everything else covers
every word of every text.  Letters spelled out one by one (`i d i o t`) are read as one word as well.  Null and
empty texts have no words and get the score of a text that resembles no landmark.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored
from tillroll.llm.workers import in_parts, kept, make_room

SAMPLE = 8_000
LANDMARKS = 60
DECAY = 0.6
ORDER = 3
#: Likeness is raised to this power, so that many faint matches don't look like one good one.
POWER = 4
#: Longer words are read in windows of this many characters that overlap by half.
WIDTH = 24
#: Landmark candidates: pieces of this many characters, and whole words up to WHOLE characters.
PIECE, WHOLE = 5, 12
#: Words whose likenesses a worker remembers, and texts that it describes at once.
MOST_WORDS = 500_000
TOGETHER = 500
_SPELLED = re.compile(r"(?<!\S)\S(?:\s\S){2,}(?!\S)")
_MARKS = "!?.,;:'\"()[]{}|#$%&*-_=+/\\<>~`^@"


def text_words(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, with marks around them taken off."""
    if not text:
        return set()
    text = text.lower()
    found = set(text.split())
    found |= {"".join(m.split()) for m in _SPELLED.findall(text)}
    return found


def framed(word: str) -> str:
    """A word between signs for its beginning and its end, which count as letters."""
    return f"^{word.strip(_MARKS)}$"


def _coded(words: list[str]) -> np.ndarray:
    """Characters as numbers, one row for each word, filled up with zeros."""
    width = max(map(len, words), default=1)
    return np.array([w.ljust(width, "\0") for w in words], f"<U{width}").view(np.uint32).reshape(len(words), width)


def kernel(rows: np.ndarray, others: np.ndarray, order: int = ORDER, decay: float = DECAY) -> np.ndarray:
    """The subsequence kernel of each row of characters with the same row of `others`, by dynamic programming."""
    n, width = others.shape
    others = np.where(others > 0, others, np.uint32(0xFFFFFFFF))  # what fills up a row never matches
    # A match counts at every later letter, less for each one passed.
    steps = np.arange(width) - np.arange(width)[:, None]
    ages = np.where(steps >= 0, decay ** (steps + 2.0), 0).astype(np.float32)
    within = [np.ones((n, width + 1), np.float32)] + [np.zeros((n, width + 1), np.float32) for _ in range(order - 1)]
    out = np.zeros(n, np.float32)
    for letters in rows.T:
        same = letters[:, None] == others
        out += (same * within[-1][:, :-1]).sum(1)
        for level in range(order - 1, 0, -1):
            within[level][:, 1:] = decay * within[level][:, 1:] + (same * within[level - 1][:, :-1]) @ ages
    return out * decay * decay


def _letters(rows: np.ndarray) -> np.ndarray:
    """Which of 32 classes of letters each row has."""
    return np.bitwise_or.reduce(np.where(rows > 0, np.uint32(1) << (rows * np.uint32(2654435761) >> np.uint32(27)), np.uint32(0)), axis=1)


class Landmarks:
    """Likeness of words to landmark strings, from 0 to 1."""

    def __init__(self, strings: list[str]):
        self.strings = strings
        self.rows = _coded(strings)
        self.masks = _letters(_coded([x.strip("^$") for x in strings])) if strings else np.empty(0, np.uint32)
        self.own = kernel(self.rows, self.rows)
        self.nothing: set[str] = set()
        self.known: dict[str, np.ndarray] = {}

    def likeness(self, words: list[str]) -> np.ndarray:
        """How much of each landmark a word holds.  A word may lack one in five of its letters, or holds nothing of it."""
        parts = [(k, w[a : a + WIDTH]) for k, w in enumerate(map(framed, words)) for a in (range(0, len(w) - WIDTH // 2, WIDTH // 2) if len(w) > WIDTH else (0,))]
        out = np.zeros((len(words), len(self.strings)), np.float32)
        if not parts or not self.strings:
            return out
        owner, rows = np.array([k for k, _ in parts]), _coded([w for _, w in parts])
        missing = np.bitwise_count(~_letters(rows)[:, None] & self.masks)
        word, landmark = np.nonzero(missing <= np.bitwise_count(self.masks) // 5)
        for a in range(0, len(word), 50_000):
            w, m = word[a : a + 50_000], landmark[a : a + 50_000]
            np.maximum.at(out, (owner[w], m), np.minimum(1, kernel(rows[w], self.rows[m]) / self.own[m]) ** POWER)
        return out

    def describe(self, texts: list[str | None]) -> np.ndarray:
        """For each text, the likeness of its best-matching word to each landmark."""
        held = [text_words(x) for x in texts]
        if len(self.nothing) + len(self.known) > MOST_WORDS:
            self.nothing, self.known = set(), {}
        fresh = list(set().union(*held) - self.nothing - self.known.keys())
        for a in range(0, len(fresh), 50_000):
            some = fresh[a : a + 50_000]
            found = self.likeness(some)
            found[found < 0.05] = 0
            any_ = found.any(1)
            self.known.update((some[k], found[k]) for k in np.flatnonzero(any_).tolist())
            self.nothing.update(some[k] for k in np.flatnonzero(~any_).tolist())
        out = np.zeros((len(texts), len(self.strings)), np.float32)
        for k, words in enumerate(held):
            if hits := [self.known[w] for w in words - self.nothing]:
                out[k] = np.max(hits, axis=0)
        return out


@dataclass
class ToxicityModel:
    """Landmarks, the weight of each after whitening, and the curve from margins to probabilities."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    slope: float
    middle: float

    def scores(self, described: np.ndarray) -> np.ndarray:
        margin = described @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * (margin - self.middle), -30, 30)))


def _pieces(word: str) -> set[str]:
    word = framed(word)
    return {word[k : k + PIECE] for k in range(max(1, len(word) - PIECE + 1))} | ({word} if len(word) <= WHOLE + 2 else set())


def find_landmarks(sample: DataFrame, most: int = LANDMARKS) -> list[str]:
    """The strings that mark toxic texts of `sample` (text, toxic) best, no two of them much alike."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room()
        toxic, clean = Counter(), Counter()
        for batch in in_parts(batches):
            for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                (toxic if label else clean).update(set().union(*map(_pieces, text_words(text.as_py()))))
        names = [*(toxic.keys() | clean.keys())]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([toxic[x] for x in names], pa.int64()), pa.array([clean[x] for x in names], pa.int64())], ["piece", "toxic", "clean"])

    sizes = sample.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).first()
    counts = sample.select("text", "toxic").mapInArrow(count, "piece string, toxic long, clean long").groupBy("piece").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    rate = (F.col("toxic") + 0.5) / (sizes.toxic + 1)
    other = (F.col("clean") + 0.5) / (sizes.clean + 1)
    ranked = counts.where("toxic >= 3").withColumn("worth", (rate - other) * F.log(rate / other)).where("worth > 0").orderBy(F.desc("worth"), "piece").limit(20 * most).collect()
    chosen: list[str] = []
    for row in ranked:
        if len(chosen) < most and not any(row.piece in x or x in row.piece for x in chosen):
            chosen.append(row.piece)
    return chosen


def support_vector_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, rounds: int = 600) -> tuple[np.ndarray, float]:
    """Weights and bias of least squared hinge loss, both classes weighing the same, by accelerated descent."""
    sign = np.where(y > 0, 1.0, -1.0)
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y <= 0).sum()))
    rows = np.hstack([x, np.ones((len(x), 1))]).astype(float)
    step = 1 / (2 * np.linalg.norm((rows * share[:, None]).T @ rows, 2) + penalty)
    now = ahead = np.zeros(rows.shape[1])
    for k in range(rounds):
        short = np.maximum(0, 1 - sign * (rows @ ahead))
        slope = -2 * rows.T @ (share * sign * short) + penalty * np.append(ahead[:-1], 0)
        after = ahead - step * slope
        now, ahead = after, after + k / (k + 3) * (after - now)
    return now[:-1], float(now[-1])


def _curve(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve that gives the labels the greatest likelihood, found by Newton's method."""
    rows, at = np.stack([margin, np.ones_like(margin)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2)
        at = at - np.linalg.solve(curve, rows.T @ (p - y) + 1e-3 * at)
    slope = max(float(at[0]), 1e-3)
    return slope, -float(at[1]) / slope


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> ToxicityModel:
    """A model from the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic) names, `most` of them at most."""
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # `most` ids and labels: small enough to send to every task.
    texts = docs.select(F.col("doc_id").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled_texts")
    strings = find_landmarks(sample)
    rows = _described(sample, strings, "toxic", "bigint").collect()
    y = np.array([r.toxic for r in rows], float)
    if not strings or not 0 < y.sum() < len(y):
        share = min(max(y.mean() if len(y) else 0.0, 0.01), 0.99)
        return ToxicityModel([], np.zeros(0), 0.0, 1.0, float(np.log((1 - share) / share)))
    x = np.array([r.likeness for r in rows], np.float32)
    among = Landmarks(strings)
    n = np.arange(len(strings))
    pairs = kernel(among.rows[np.repeat(n, len(n))], among.rows[np.tile(n, len(n))]).reshape(len(n), len(n))
    own = pairs / np.sqrt(np.outer(among.own, among.own))
    values, vectors = np.linalg.eigh(own**POWER)
    white = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T
    weights, bias = support_vector_machine(x @ white, y)
    weights = white @ weights
    slope, middle = _curve(x @ weights + bias, y)
    return ToxicityModel(strings, weights, bias, slope, middle)


def _described(rows: DataFrame, strings: list[str], key: str, kind: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = kept(("landmarks", *strings), lambda: Landmarks(strings))
        for batch in in_parts(batches):
            found = landmarks.describe(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.tolist(), pa.list_(pa.float32()))], [key, "likeness"])

    return rows.select(F.col(key).cast(kind).alias(key), "text").mapInArrow(run, f"{key} {kind}, likeness array<float>")


def toxicity_scores(model: ToxicityModel):
    """A function of a text column that gives each text's probability of being toxic."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # Kept by the worker between tasks, so that a word is compared with the landmarks once.
        landmarks = kept(("landmarks", *model.landmarks), lambda: Landmarks(model.landmarks))
        for some in texts:
            # The words of many texts take more room than the texts, so a batch is described in parts.
            parts = [landmarks.describe([x if isinstance(x, str) else None for x in some[k : k + TOGETHER]]) for k in range(0, len(some), TOGETHER)]
            yield pd.Series(model.scores(np.vstack(parts)).astype(float) if parts else [], dtype=float)

    return score
