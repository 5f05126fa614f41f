"""Documents that contain benchmark items, found by greedy string tiling.

A document and an item are compared where they share a run of ``MIN_RUN`` words.  The
longest run of words that both have and neither has used is marked as a tile, again and
again, until none of ``MIN_RUN`` words is left.  Tiles may come in any order, so reordered
passages count too.  An item is contained if the tiles cover enough of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_text.llm.rows import saved, with_columns
from cohort_text.llm.shingles import mixed, windows

MIN_RUN = 5
MIN_COVERAGE = 0.8
# Words of benchmark text that one pass over the documents looks for.
BLOCK_WORDS = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_WORD = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters and digits; case and punctuation don't hide a copy."""
    return _WORD.findall((text or "").lower())


class _Unused:
    """Words of a text that no tile has used, with running Karp-Rabin sums: the hash of a run of
    any length is a difference of two of them."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        up, self.down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, factor, np.uint64)])) for factor in (_BASE, pow(_BASE, -1, 1 << 64)))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(words) * up[:n])])
        self.used = np.zeros(n, bool)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and places of the runs of ``length`` unused words."""
        used = np.concatenate([[0], np.cumsum(self.used)])
        at = np.flatnonzero(used[length:] == used[:-length])
        return (self.sums[at + length] - self.sums[at]) * self.down[at], at


def tiled_words(doc: np.ndarray, item: np.ndarray, run: int) -> int:
    """Words of an item under greedy string tiling with a document; both are given as numbers of
    words, and tiles have ``run`` words or more.  Memory grows with the texts, not with the
    places where they agree."""
    texts, covered, longest = (_Unused(doc), _Unused(item)), 0, min(len(doc), len(item))
    while True:
        # If runs of some length agree, shorter ones do too.
        length, limit, places = run - 1, longest, None
        while length < limit:
            middle = (length + limit + 1) // 2
            (hashes, at), (wanted, item_at) = (text.runs(middle) for text in texts)
            same = np.flatnonzero(np.isin(hashes, wanted))
            if len(same):
                length, places = middle, (at[same[0]], item_at[np.argmax(wanted == hashes[same[0]])])
            else:
                limit = middle - 1
        if places is None:
            return covered
        for text, start in zip(texts, places, strict=True):
            text.used[start:start + length] = True
        covered, longest = covered + length, length


class _Seeds:
    """Running hashes of all runs of the items' words, to look up those of a document."""

    def __init__(self, items: list[tuple[int, list[str]]]):
        self.ids = [i for i, _ in items]
        self.lengths = np.array([len(words) for _, words in items])
        self.numbers = {w: n for n, w in enumerate(dict.fromkeys(w for _, words in items for w in words), 1)}
        self.words = [np.array([self.numbers[w] for w in words], np.uint64) for _, words in items]
        self.tables = {}
        for run in {min(MIN_RUN, len(words)) for _, words in items}:
            of = [k for k, words in enumerate(self.words) if min(MIN_RUN, len(words)) == run]
            hashes = [windows(self.words[k], run) for k in of]
            item = np.repeat(of, [len(h) for h in hashes])
            at = np.concatenate([np.arange(len(h)) for h in hashes])
            order = np.argsort(flat := np.concatenate(hashes), kind="stable")
            self.tables[run] = flat[order], item[order], at[order]

    def coverage(self, text: str | None) -> Iterator[tuple[int, float]]:
        """Items that share a run with the text, and how much of each the tiles cover."""
        words = words_of(text)
        doc = np.fromiter((self.numbers.get(w, 0) for w in words), np.uint64, len(words))
        for run, (hashes, items, places) in self.tables.items():
            if len(doc) < run:
                continue
            known = np.convolve(doc > 0, np.ones(run, int), "valid") == run
            at = np.flatnonzero(known)
            if not len(at):
                continue
            wanted = windows(doc, run)[at]
            low, high = np.searchsorted(hashes, wanted, "left"), np.searchsorted(hashes, wanted, "right")
            hits = high - low
            low, hits = low[hits > 0], hits[hits > 0]
            if not len(low):
                continue
            # Each place of an item counts once, however often the text repeats its words.
            low, first = np.unique(low, return_index=True)
            hits = hits[first]
            seed = np.repeat(low - np.concatenate([[0], np.cumsum(hits)[:-1]]), hits) + np.arange(hits.sum())
            item, item_at = items[seed], places[seed]
            for k in np.unique(item):
                # The tiles can't cover more words than the shared runs do.
                reach = np.zeros(self.lengths[k] + 1, int)
                np.add.at(reach, item_at[item == k], 1)
                np.add.at(reach, item_at[item == k] + run, -1)
                if (np.cumsum(reach)[:-1] > 0).mean() >= MIN_COVERAGE:
                    yield self.ids[k], tiled_words(doc, self.words[k], run) / self.lengths[k]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, list[str]]]]:
    """Items with words, in blocks of about ``BLOCK_WORDS`` words."""
    block, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")) \
            .filter("item_id is not null").toLocalIterator():
        if words := words_of(text):
            block.append((item_id, words))
            size += len(words)
            if size >= BLOCK_WORDS:
                yield block
                block, size = [], 0
    if block:
        yield block


def contained_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs(text, ...)`` with ``items``, the ids of the ``benchmark(item_id, text)`` items
    it contains (ascending), and ``coverage``, the greatest share of an item's words found.

    An item is contained if tiles of at least ``MIN_RUN`` words cover ``MIN_COVERAGE`` of
    it; a shorter item has to occur as a whole.  Coverage below that is given as 0.  Null
    and empty texts contain nothing, and items without words or id are never found.
    The benchmark passes through the driver in blocks; documents are never shuffled.
    """
    docs = docs.withColumns({"items": F.array().cast("array<long>"), "coverage": F.lit(0.0)})
    for n, block in enumerate(_blocks(benchmark)):
        if n:
            docs = saved(docs, "searched")
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def step(shared=shared):
            seeds = _Seeds(shared.value)

            def compute(texts, items, coverage):
                found = [[(i, c) for i, c in seeds.coverage(text) if c >= MIN_COVERAGE] for text in texts]
                return ([sorted({*old, *(i for i, _ in new)}) for old, new in zip(items, found, strict=True)],
                        [max([old, *(c for _, c in new)]) for old, new in zip(coverage, found, strict=True)])
            return compute
        docs = with_columns(docs, "items array<long>, coverage double", step, inputs=("text", "items", "coverage"))
    return docs
