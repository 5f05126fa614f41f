"""Quality classifier for graded ratings.

An ordinal (cumulative-link) regression: one weight per hashed word or other trait of a
text gives a single quality value, and ordered thresholds on it separate the grades.  It
yields the expected grade of a text and the probability of reaching a given grade.
"""

from __future__ import annotations

import operator
import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_text.llm.rows import collected, with_columns

# Hashed looks of words come first, then hashed words.
LOOKS, WORDS = 1 << 14, 1 << 16
BUCKETS = LOOKS + WORDS
# A word has a weight if it stands in so many texts to learn from, and if their mean grade is
# so many standard errors from that of all; others would only fit the texts they stand in.
MIN_TEXTS, MIN_DEVIATION = 5, 3.5
# Rated texts to learn from, at most.
MAX_TRAINING_ROWS = 10_000
KEEP_FROM = 0.5
# How words look: small and capital letters, digits, other characters as they are.
_LOOKS = bytes(97 if 97 <= b <= 122 or b >= 128 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b for b in range(256))
# Words are runs of ASCII letters, digits and characters beyond ASCII.
_WORD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class _Looks(dict):
    def __missing__(self, look: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
        short = re.sub(rb"(.)\1+", rb"\1\1", look)
        value = self[look] = zlib.crc32(short) % LOOKS
        return value


def traits(text: str | None, looks: _Looks) -> dict[int, float]:
    """Hashed traits of a text: each of its words, with value 1, and how many words in ten
    have a certain look or repeat the word before."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    out: dict[int, float] = {}
    for look, n in Counter(raw.translate(_LOOKS).split()).items():
        at = looks[look]
        out[at] = out.get(at, 0.0) + 10 * n / len(words)
    if repeats := sum(map(operator.eq, words, words[1:])):
        at = zlib.crc32(b"repeated word") % LOOKS
        out[at] = out.get(at, 0.0) + 10 * repeats / len(words)
    for word in set(raw.lower().translate(_WORD).split()):
        out[LOOKS + zlib.crc32(word) % WORDS] = 1.0
    return out


@dataclass
class Model:
    """Weights by trait and the ordered thresholds between neighbouring grades."""
    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def reaching(self, values: np.ndarray) -> np.ndarray:
        """Probability of each text to reach each grade but the lowest."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - values[:, None], -30, 30)))


def fit(rows: pd.DataFrame, steps: int = 300, rate: float = 0.3, decay: float = 1e-5) -> Model:
    """Maximum likelihood from rows ``(at, share, grade)``."""
    grades = sorted(rows.grade.unique().tolist())
    y, n = np.searchsorted(grades, rows.grade), len(rows)
    model = Model(grades, np.zeros(BUCKETS), np.linspace(-1, 1, len(grades) - 1) if len(grades) > 2 else np.zeros(len(grades) - 1))
    if len(grades) < 2:
        return model
    row, at, share = np.repeat(np.arange(n), rows["at"].map(len)), np.concatenate(rows["at"].to_numpy()).astype(int), np.concatenate(rows["share"].to_numpy())
    held = np.bincount(at, minlength=BUCKETS)
    deviation = np.abs(np.bincount(at, (y - y.mean())[row], BUCKETS)) / (y.std() * np.sqrt(held.clip(1)))
    telling = (held >= MIN_TEXTS) & (deviation >= MIN_DEVIATION)
    telling[:LOOKS] = True
    row, at, share = (x[telling[at]] for x in (row, at, share))
    past, gaps = np.full(BUCKETS, 1e-8), np.full(len(grades) - 1, 1e-8)
    ends = np.arange(n)
    for _ in range(steps):
        reach = np.column_stack([np.ones(n), model.reaching(np.bincount(row, share * model.weights[at], n)), np.zeros(n)])
        slopes = reach * (1 - reach)
        likely = np.maximum(reach[ends, y] - reach[ends, y + 1], 1e-9)
        pull = (slopes[ends, y] - slopes[ends, y + 1]) / likely / n
        g = decay * model.weights - np.bincount(at, share * pull[row], BUCKETS)
        t = np.array([(slopes[y == k, k] / likely[y == k]).sum() - (slopes[y == k - 1, k] / likely[y == k - 1]).sum()
                      for k in range(1, len(grades))]) / n
        past, gaps = past + g * g, gaps + t * t
        model.weights = model.weights - rate * g / np.sqrt(past)
        model.thresholds = np.maximum.accumulate(model.thresholds - rate * t / np.sqrt(gaps))
    return model


def _training_traits():
    looks = _Looks()

    def compute(texts):
        found = [traits(text, looks) for text in texts]
        return [list(x) for x in found], [list(x.values()) for x in found]
    return compute


def train(rated: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Model | None:
    """Learns from at most ``max_rows`` rows of ``rated(doc_id, text, grade)``, chosen by a hash
    of the id; grades are whole numbers, higher is better.  Rows without text or grade
    teach nothing; None if no row is left."""
    chosen = rated.filter("text is not null and grade is not null").select(
        F.xxhash64("doc_id").alias("order"), F.col("text").cast("string").alias("text"), F.col("grade").cast("int").alias("grade"))
    last = chosen.select("order").orderBy("order").limit(max_rows).agg(F.max("order")).first()[0]
    rows = collected(with_columns(chosen.filter(F.col("order") <= F.lit(last)), "at array<int>, share array<float>", _training_traits,
                                  drop=("text", "order")))
    return fit(rows) if len(rows) else None


def grade_texts(docs: DataFrame, model: Model | None, keep_grade: int | None = None) -> DataFrame:
    """``docs(text, ...)`` with ``expected_grade``, ``p_good`` and ``kept``.

    ``p_good`` is the probability of a grade of at least ``keep_grade`` (by default the
    lowest grade but one), and texts are kept from ``KEEP_FROM`` on.  Null and blank texts
    have no traits, so the thresholds alone grade them.  With fewer than two known grades
    nothing can be told apart: all texts are kept, with a null probability.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step():
        model, looks = shared.value, _Looks()

        def compute(texts):
            if model is None or len(model.grades) < 2:
                return [model and float(model.grades[0])] * len(texts), [None] * len(texts), [True] * len(texts)
            values = np.array([sum(model.weights[at] * share for at, share in traits(t, looks).items()) for t in texts], float)
            reach = model.reaching(values)
            expected = model.grades[0] + reach @ np.diff(model.grades)
            level = 0 if keep_grade is None else min(max(np.searchsorted(model.grades, keep_grade) - 1, 0), len(model.grades) - 2)
            return expected, reach[:, level], reach[:, level] >= KEEP_FROM
        return compute
    return with_columns(docs, "expected_grade double, p_good double, kept boolean", step)
