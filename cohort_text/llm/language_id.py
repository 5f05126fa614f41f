"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords (runs of two to four
characters within a word, word ends included), and a linear softmax names its language.
Both are trained together by stochastic gradient descent.  As averaging is linear, a
trained model is one table of language scores per subword.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_text.llm.rows import collected, with_columns

BUCKETS, DIMENSIONS = 1 << 15, 12
SIZES = (2, 3, 4)
# Labelled documents to learn from, at most.
MAX_TRAINING_ROWS = 3_000
# Documents rejected by the calibrated threshold, of those it was calibrated on.
REJECTED_SHARE = 0.001
_BLOCK_CHARS = 400_000
_EXTRA_EXAMPLES = 6


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _blocks(text: str) -> Iterator[str]:
    """A text in blocks that end at white space, if there is any."""
    start = 0
    while start < len(text):
        end = start + _BLOCK_CHARS
        if end < len(text):
            end = max(text.rfind(" ", start, end), text.rfind("\n", start, end)) + 1 or end
            end = end if end > start else start + _BLOCK_CHARS
        yield text[start:end]
        start = end


def subwords(text: str) -> np.ndarray:
    """Buckets of all subwords of a text."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = codes * letter
    out = []
    for size in SIZES:
        n = len(codes) - size + 1
        whole = np.ones(n, bool)
        for i in range(1, size - 1):
            whole &= letter[i:n + i]
        if size == 2:
            whole = letter[:n] | letter[1:]
        value = np.full(n, size, np.uint32)
        for i in range(size):
            value = (value ^ codes[i:n + i]) * np.uint32(0x01000193)
        value = value[whole]
        out.append((value ^ value >> np.uint32(15)) & np.uint32(BUCKETS - 1))
    return np.concatenate(out)


@dataclass
class Model:
    """Scores per subword bucket and language, and what calibration adds."""
    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    reject_below: float = 0.0

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        scores = np.exp(self.sharpness * (logits - logits.max(axis=-1, keepdims=True)))
        return scores / scores.sum(axis=-1, keepdims=True)

    def logits(self, text: str | None) -> np.ndarray | None:
        """Average scores over the text; None without letters."""
        total, n = np.zeros(len(self.languages)), 0
        for block in _blocks(text or ""):
            found = subwords(block)
            total += np.bincount(found, minlength=BUCKETS) @ self.table if len(found) > BUCKETS else self.table[found].sum(axis=0)
            n += len(found)
        return total / n + self.bias if n else None


def _examples():
    """Subword counts of each whole text and of some of its lines, spread over it."""
    def compute(texts):
        out = []
        for text in texts:
            lines = [x for x in text.split("\n") if x.strip()]
            rows = []
            for part in [text, *lines[::len(lines) // _EXTRA_EXAMPLES + 1], *(" ".join(x.split()[:4]) for x in lines[:2])]:
                counts = sum((np.bincount(subwords(b), minlength=BUCKETS) for b in _blocks(part)), np.zeros(BUCKETS, np.int64))
                if len(at := np.flatnonzero(counts)):
                    rows.append({"at": at, "share": counts[at] / counts.sum()})
            out.append(rows)
        return (out,)
    return compute


def fit(examples: pd.DataFrame, epochs: int = 6, batch: int = 32, rate: float = 2.0) -> Model:
    """Trains on rows ``(doc_id, lang, at, share)``; every tenth document calibrates."""
    languages = sorted(examples.lang.unique())
    y = examples.lang.map({x: i for i, x in enumerate(languages)}).to_numpy()
    documents = pd.factorize(examples.doc_id)[0]
    held = (documents % 10 == 9) if documents.max() >= 10 else np.zeros(len(y), bool)
    at, share = examples["at"].to_numpy(), examples["share"].to_numpy()
    draw = np.random.default_rng(3)
    words = draw.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    out, bias = draw.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    rows = np.flatnonzero(~held)
    steps = epochs * -(-len(rows) // batch)
    for step in range(steps):
        if step * batch % len(rows) < batch:
            draw.shuffle(rows)
        pick = np.take(rows, range(step * batch, step * batch + batch), mode="wrap")
        idx, weight = np.concatenate(at[pick]), np.concatenate(share[pick])
        starts = np.cumsum([0] + [len(a) for a in at[pick]][:-1])
        mean = np.add.reduceat(words[idx] * weight[:, None], starts)
        logits = mean @ out + bias
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(batch), y[pick]] -= 1
        pace = rate * (1 - step / steps)
        back = np.repeat(p @ out.T, np.diff([*starts, len(idx)]), axis=0)
        out -= pace / batch * mean.T @ p
        bias -= pace / batch * p.sum(axis=0)
        np.add.at(words, idx, -pace * weight[:, None] * back)
    model = Model(languages, words @ out, bias)
    return calibrated(model, at[held], share[held], y[held], np.diff(documents[held], prepend=-1) != 0) if held.any() else model


def calibrated(model: Model, at, share, y: np.ndarray, whole: np.ndarray) -> Model:
    """Fits the sharpness of the softmax to unseen examples, then the rejection threshold:
    the score that all but ``REJECTED_SHARE`` of the whole texts named rightly reach."""
    logits = np.array([s @ model.table[a] for a, s in zip(at, share, strict=True)]) + model.bias
    losses = {}
    for model.sharpness in np.geomspace(0.1, 10, 41):
        p = model.probabilities(logits)
        losses[model.sharpness] = -np.log(p[np.arange(len(y)), y] + 1e-12).mean()
    model.sharpness = min(losses, key=losses.get)
    p = model.probabilities(logits)
    right = whole & (p.argmax(axis=1) == y)
    if right.any():
        model.reject_below = min(0.5, float(np.quantile(p.max(axis=1)[right], REJECTED_SHARE)))
    return model


def train(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Model | None:
    """Learns from at most ``max_rows`` rows of ``labelled(doc_id, text, lang)``, chosen by a
    hash of the id.  Rows without text, letters or language teach nothing; None if no row
    is left."""
    chosen = labelled.filter("text is not null and lang is not null") \
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), "lang") \
        .withColumn("order", F.xxhash64("doc_id"))
    # The hash bound is found on ids alone, so that only chosen texts are moved.
    last = chosen.select("order").orderBy("order").limit(max_rows).agg(F.max("order")).first()[0]
    if last is None:
        return None
    rows = with_columns(chosen.filter(F.col("order") <= last), "e array<struct<at array<short>, share array<float>>>", _examples,
                        drop=("text", "order"))
    found = collected(rows.select("doc_id", "lang", F.explode("e").alias("e")).select("doc_id", "lang", "e.*"))
    return fit(found) if len(found) else None


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs(text, ...)`` with ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    Texts that are null or hold no letter are ``und`` with score 0 and are rejected, as
    all texts are without a model.  Other texts keep their best language even where its
    score is below the model's threshold, which ``rejected`` tells.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step():
        model = shared.value

        def compute(texts):
            found = [model and model.logits(text) for text in texts]
            best = [(None, 0.0) if x is None else ((p := model.probabilities(x)).argmax(), float(p.max())) for x in found]
            return (["und" if i is None else model.languages[i] for i, _ in best], [s for _, s in best],
                    [i is None or s < model.reject_below for i, s in best])
        return compute
    return with_columns(docs, "lang_pred string, score double, rejected boolean", step)
