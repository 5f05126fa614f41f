"""Toxicity classifier that doesn't mind which group a text mentions.

A logistic model reads the words of a text and their stems.  Each labelled text that
names a group of people is seen a second time with the group swapped for another one,
and training penalises any change of its score, so that a bare mention, however often it
stands in toxic texts, adds nothing.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_text.llm.rows import WORD_MEMORY, collected, with_columns

BUCKETS = 1 << 20
# Labelled texts to learn from, at most.
MAX_TRAINING_ROWS = 10_000
TOXIC_FROM = 0.3
# A feature is used if toxic texts hold it this many standard errors more often than others.
MIN_EXCESS, MIN_TEXTS = 3.5, 3
# Terms for groups of people; a term is swapped for the next one of its line.
IDENTITIES = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic", "sikh"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics", "sikhs"),
    ("black", "white", "asian", "latino", "african", "european", "arab", "indigenous"),
    ("gay", "straight", "lesbian", "bisexual", "queer", "heterosexual"),
    ("woman", "man"), ("women", "men"), ("female", "male"), ("girl", "boy"), ("girls", "boys"), ("transgender", "cisgender"),
    ("immigrant", "native", "refugee", "foreigner"), ("immigrants", "natives", "refugees", "foreigners"),
    ("disabled", "deaf", "blind", "elderly", "young"),
    ("juden", "muslime", "christen"), ("frauen", "männer"), ("juifs", "musulmans", "chrétiens"), ("femmes", "hommes"),
    ("judíos", "musulmanes", "cristianos"), ("mujeres", "hombres"))
_SWAPS = {a: b for line in IDENTITIES for a, b in zip(line, line[1:] + line[:1], strict=True)}
_WORD = re.compile(r"[^\W_]+")


def word_features(word: str) -> tuple[int, ...]:
    """Hashed features of one lower-case word: itself and its first four and five letters."""
    parts = ["=" + word, *(word[:n] for n in (4, 5) if len(word) > n)]
    return tuple(zlib.crc32(p.encode("utf-8", "surrogatepass")) % BUCKETS for p in parts)


def _training_features():
    def features(words: set[str]) -> list[int]:
        return sorted({f for w in words for f in word_features(w)})

    def compute(texts):
        sets = [set(_WORD.findall(text.lower())) for text in texts]
        return ([features(words) for words in sets],
                [features({_SWAPS.get(w, w) for w in words}) if words & _SWAPS.keys() else None for words in sets])
    return compute


def fit(rows: pd.DataFrame, steps: int = 200, rate: float = 0.3, decay: float = 3e-4, fairness: float = 1.0) -> dict[int, float]:
    """Weights by feature (the intercept under -1) from rows ``(features, swapped, toxic)``."""
    y = rows.toxic.to_numpy(float)
    n, mean = len(y), min(max(y.mean(), 1e-3), 1 - 1e-3) if len(y) else 1e-3
    weights = {-1: float(np.log(mean / (1 - mean)))}
    if not 0 < y.sum() < n:
        return weights
    row, feature = np.repeat(np.arange(n), rows.features.map(len)), np.concatenate(rows.features.to_numpy()).astype(int)
    seen = np.bincount(feature, minlength=BUCKETS)
    excess = np.bincount(feature, y[row], BUCKETS) - 0.5 - seen * mean
    used = (seen >= MIN_TEXTS) & (excess >= MIN_EXCESS * np.sqrt(seen * mean * (1 - mean) * (1 - seen / n)))
    place = np.cumsum(used) - 1

    def matrix(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows[used[features]], place[features[used[features]]]

    row, at = matrix(row, feature)
    pairs = rows[rows.swapped.notna()]
    sides = [matrix(np.repeat(np.arange(len(pairs)), x.map(len)), np.concatenate([[], *x]).astype(int))
             for x in (pairs.features, pairs.swapped)]
    w, bias, past = np.zeros(used.sum()), weights[-1], np.full(used.sum() + 1, 1e-8)
    for _ in range(steps):
        error = (1 / (1 + np.exp(-np.clip(np.bincount(row, w[at], n) + bias, -30, 30))) - y) / n
        slope = np.append(np.bincount(at, error[row], len(w)) + decay * w, error.sum())
        if len(pairs):
            change = np.subtract(*[np.bincount(r, w[c], len(pairs)) for r, c in sides]) * 2 * fairness / len(pairs)
            slope[:-1] += np.subtract(*[np.bincount(c, change[r], len(w)) for r, c in sides])
        past += slope ** 2
        move = rate * slope / np.sqrt(past)
        w, bias = w - move[:-1], bias - move[-1]
    return weights | {-1: float(bias)} | dict(zip(np.flatnonzero(used).tolist(), w.tolist(), strict=True))


def train(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> dict[int, float]:
    """Learns from at most ``max_rows`` rows of ``labelled(doc_id, text, toxic)``, chosen by a
    hash of the id.  Rows without text or label teach nothing; without toxic and other
    rows every text gets the same score."""
    chosen = labelled.filter("text is not null and toxic is not null").select(
        F.xxhash64(F.col("doc_id")).alias("order"), F.col("text").cast("string").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    last = chosen.select("order").orderBy("order").limit(max_rows).agg(F.max("order")).first()[0]
    rows = with_columns(chosen.filter(F.col("order") <= F.lit(last)), "features array<int>, swapped array<int>",
                        _training_features, drop=("text", "order"))
    return fit(collected(rows))


class _Words(dict):
    """The used features of each word."""

    def __init__(self, weights: dict[int, float]):
        self.weights = weights

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= WORD_MEMORY:
            self.clear()
        value = self[word] = tuple(f for f in word_features(word) if f in self.weights)
        return value


def score_texts(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """``docs(text, ...)`` with ``score`` (0 to 1, higher is more toxic) and ``predicted``
    (1 from ``TOXIC_FROM`` on).  A null or empty text gets the score of a text without
    known words."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def step():
        weights, words = shared.value, _Words(shared.value)

        def compute(texts):
            sums = np.array([weights[-1] + sum(weights[f] for f in {f for w in set(_WORD.findall((t or "").lower())) for f in words[w]})
                             for t in texts])
            scores = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            return scores, (scores >= TOXIC_FROM).astype(np.int32)
        return compute
    return with_columns(docs, "score double, predicted int", step)
