"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct five-word shingles.  Each hash permutation yields
two signature values, the smallest and the greatest hash of the set, so half as many
permutations are evaluated as in plain MinHash.  Bands of the signature put similar
documents in common buckets; every link is confirmed on the full shingle sets.

Copies that were each changed in many places share buckets without being links.  Such
documents are compared only if they share one of their rarest shingles, which all links do.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_text.llm.groups import linked_groups
from cohort_text.llm.rows import WordHashes, saved, small, with_columns
from cohort_text.llm.shingles import mixed, shingle_set

# Two sets are linked if their intersection is at least this share of their union.
MIN_SIMILARITY = 0.85
# A band has 8 values (4 minima, 4 maxima); there are so many bands that a pair of the least
# similarity is missed once in 25,000: 32 for 0.85, 56 for 0.8.
PERMUTATIONS_PER_BAND, MISSED = 4, 1 / 25_000
_BLOCK = 1024


def band_count(min_similarity: float) -> int:
    """Number of bands that pairs of at least this similarity need."""
    agree = min(min_similarity, 1 - 1e-9) ** (2 * PERMUTATIONS_PER_BAND)
    return max(1, math.ceil(math.log(MISSED) / math.log1p(-agree)))


def _permutations(bands: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(1).integers(0, 2**64, (2, bands * PERMUTATIONS_PER_BAND, 1), np.uint64)
    return draw[0] | np.uint64(1), draw[1]


def band_keys(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One bucket key per band of a non-empty shingle set."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(factors), np.uint64)
    for i in range(0, len(shingles), _BLOCK):
        hashes = shingles[i:i + _BLOCK] * factors
        hashes += offsets
        np.minimum(low, hashes.min(axis=1), out=low)
        np.maximum(high, hashes.max(axis=1), out=high)
    low, high = (x.reshape(-1, PERMUTATIONS_PER_BAND) for x in (low, high))
    values = mixed(np.concatenate([low, high], axis=1))
    key = np.arange(len(values), dtype=np.uint64)
    for column in values.T:
        key = mixed(key * np.uint64(31) + column)
    return key


def _sketch(bands: int):
    memory, (factors, offsets) = WordHashes(), _permutations(bands)

    def compute(texts):
        counts, first, second, bands = [], [], [], []
        for text in texts:
            shingles = shingle_set(text, memory)
            counts.append(len(shingles))
            first.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
            second.append(int(mixed(shingles).sum(dtype=np.uint64).view(np.int64)))
            bands.append(band_keys(shingles, factors, offsets).view(np.int64) if len(shingles) else None)
        return counts, first, second, bands
    return compute


def _distances():
    """Jaccard distances; the shingles of the last left text are kept for its next pair."""
    memory, last = WordHashes(), [None, None]

    def compute(left, right):
        out = []
        for a, b in zip(left, right, strict=True):
            if a != last[0]:
                last[:] = a, shingle_set(a, memory)
            other = shingle_set(b, memory)
            common = len(np.intersect1d(last[1], other, assume_unique=True))
            out.append(1 - common / (len(last[1]) + len(other) - common))
        return (out,)
    return compute


def _shingles():
    memory = WordHashes()
    return lambda texts: ([shingle_set(text, memory).view(np.int64) for text in texts],)


def sharing_rare_shingles(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of ``texts(id, g, text)`` with different ``g``, among them all whose
    similarity is at least ``min_similarity``.

    Shingles are put in order, those of the fewest texts first.  Two similar sets have so
    much in common that their first common shingle stands near the start of both; how
    near follows from the sizes of the sets.
    """
    shingles = saved(with_columns(texts, "s array<long>", _shingles, drop=("text",))
                     .select("id", "g", F.size("s").alias("n"), F.explode("s").alias("s")), "shingles")
    common = saved(shingles.groupBy("s").agg(F.count(F.lit(1)).alias("held")).filter("held > 1"), "common")
    ordered = shingles.join(common, "s").groupBy("id", "g", "n").agg(F.sort_array(F.collect_list(F.struct("held", "s"))).alias("c"))
    # Shingles of one text only come before all others.
    placed = ordered.select("id", "g", "n", (F.col("n") - F.size("c")).alias("alone"), F.posexplode("c")) \
        .select("id", "g", "n", F.col("col.s").alias("s"), (F.col("n") - F.col("alone") - F.col("pos")).alias("left"))
    # Of two equal sets' shingles, this share at least is common to both.
    share = 2 * min_similarity / (1 + min_similarity) - 1e-9
    first = saved(placed.filter(F.col("left") >= F.col("n") * (min_similarity - 1e-9)), "rare")
    x = first.toDF("id_x", "g_x", "n_x", "s", "left_x")
    y = first.filter(F.col("left") >= F.col("n") * share).toDF("id_y", "g_y", "n_y", "s", "left_y")
    return x.join(y, "s").filter(
        F.expr("g_x <> g_y and (n_x > n_y or n_x = n_y and id_x > id_y)")
        & (F.least("left_x", "left_y") >= (F.col("n_x") + F.col("n_y")) * (share / 2))) \
        .select(F.col("id_y").alias("a"), F.col("id_x").alias("b")).distinct()


def near_duplicates(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row ``(doc_id, n_shingles, component_id, kept)`` per row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that links reach, and ``kept`` marks the
    document that bears it.  Words are runs of characters other than white space, with
    A-Z lower-cased.  A null, empty or blank text has no shingles and no links.  Rows that
    repeat a ``doc_id`` get the same component; a row without ``doc_id`` has no
    component and is kept.  An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = saved(with_columns(docs, "n_shingles long, k1 long, k2 long, bands array<long>",
                                  lambda: _sketch(band_count(min_similarity)), drop=("text",)), "sketches")
    some = sketches.filter("n_shingles > 0 and doc_id is not null")
    # Documents with equal sets go on as one.
    equal = ["n_shingles", "k1", "k2"]
    sets = saved(some.groupBy(*equal).agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("id")), "sets")

    def compare(pairs: DataFrame) -> DataFrame:
        ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ids")
        texts = saved(docs.join(small(ids), "doc_id").dropDuplicates(["doc_id"]), "texts")
        both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        reach = F.lit(1 - min_similarity + 1e-12)
        return with_columns(both, "distance double", _distances, inputs=("text_a", "text_b"),
                            drop=("text_a", "text_b")).withColumns({"reach_a": reach, "reach_b": reach})

    def remaining(items: DataFrame) -> DataFrame:
        named = docs.join(small(saved(items, "items")).withColumnRenamed("id", "doc_id"), "doc_id").dropDuplicates(["doc_id"])
        return sharing_rare_shingles(named.select(F.col("doc_id").alias("id"), "g", "text"), min_similarity)

    groups = linked_groups(sets.select(F.explode("bands").alias("bucket"), "id", F.col("n_shingles").alias("sketch")),
                           lambda m, n: F.least(m, n) >= F.greatest(m, n) * (min_similarity - 1e-12), compare, remaining)
    # Repeated ids can stand in several sets, which the smallest component then joins.
    named = sets.drop("bands").join(groups, "id", "left").select(*equal, F.coalesce("component", "id").alias("c"))
    return sketches.join(saved(named, "named"), equal, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("c", "doc_id")).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
