"""Hard negatives for training embedding models.

Every anchor is compared with every vector.  Components are whole numbers, so all scores are
exact.  Blocks of anchors are sent to the tasks, which multiply them with their own vectors
tile by tile (Strassen's method) and keep a short list per anchor: first of the best vectors
of its own label (positives), then, for each positive, of the best vectors of other labels
within a window below the positive's score.  The tasks' lists are merged afterwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohort_text.llm.rows import saved
from cohort_text.plans import storage

# Components are multiplied by this and rounded down.
SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# Hundredths of the positive's score between which a negative's score lies.
WINDOW = (30, 90)
# Anchors, and components of anchors, that are sent to the tasks at once.
BLOCK_ANCHORS, BLOCK_COMPONENTS = 1 << 15, 1 << 22
# Rows and columns of a tile of scores, the fewest vectors of a task, and the side of a matrix that is not halved.
TILE_ANCHORS, TILE_VECTORS, TASK_VECTORS, LEAF = 1 << 9, 1 << 12, 1 << 14, 32


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices by Strassen's seven products of halves.

    Sides are padded with zeros to halve evenly.  Sums are whole numbers throughout; the
    smallest products run in floating point only where that can't round.
    """
    (m, k), n = a.shape, b.shape[1]
    if not min(m, k, n):
        return np.zeros((m, n), np.int64)
    depth = max(0, (min(m, k, n) // LEAF).bit_length() - 1)
    step = 1 << depth
    a, b = np.pad(a, ((0, -m % step), (0, -k % step))), np.pad(b, ((0, -k % step), (0, -n % step)))
    # Each level at most doubles the size of the numbers on both sides.
    largest = [max(abs(float(x.min())), abs(float(x.max()))) * step for x in (a, b)]
    exact = largest[0] * largest[1] * k < 2**53

    def product(x: np.ndarray, y: np.ndarray, depth: int) -> np.ndarray:
        if not depth:
            return (x.astype(float) @ y.astype(float)).astype(np.int64) if exact else x @ y
        r, c, s, depth = x.shape[0] // 2, x.shape[1] // 2, y.shape[1] // 2, depth - 1
        x1, x2, x3, x4 = x[:r, :c], x[:r, c:], x[r:, :c], x[r:, c:]
        y1, y2, y3, y4 = y[:c, :s], y[:c, s:], y[c:, :s], y[c:, s:]
        p1, p2 = product(x1 + x4, y1 + y4, depth), product(x3 + x4, y1, depth)
        p3, p4 = product(x1, y2 - y4, depth), product(x4, y3 - y1, depth)
        p5, p6 = product(x1 + x2, y4, depth), product(x3 - x1, y1 + y2, depth)
        p7 = product(x2 - x4, y3 + y4, depth)
        return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])
    return product(a, b, depth)[:m, :n]


def whole_numbers(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Matrix of the scaled components; shorter vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = np.floor(SCALE * vectors.flatten().to_numpy().astype(float)).clip(-2.0**62, 2.0**62).astype(np.int64)
    width = max(width, int(lengths.max(initial=0)))
    if len(flat) == width * len(lengths):
        return flat.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = flat
    return matrix


class Best:
    """The ``size`` best vectors of each slot: higher scores first, then smaller ids."""

    def __init__(self, slots: int, size: int):
        self.size, self.least = size, np.full(slots, np.iinfo(np.int64).min)
        self.slot = self.score = self.id = np.empty(0, np.int64)

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(slot):
            return
        slot, score, ids = (np.concatenate(x) for x in ((self.slot, slot), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, ~score, slot))
        slot = slot[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        order, slot = order[rank < self.size], slot[rank < self.size]
        self.slot, self.score, self.id = slot, score[order], ids[order]
        full = rank[rank < self.size] == self.size - 1
        self.least[slot[full]] = self.score[full]


def _best(vectors: DataFrame, ids: np.ndarray, labels: np.ndarray, matrix: np.ndarray, size: int,
          windows: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """``(slot, score, id, rank)``: the best vectors for each anchor, or for each of the
    ``windows`` (anchor, lowest and highest score)."""
    shared = vectors.sparkSession.sparkContext.broadcast((ids, labels, matrix, windows))

    def run(batches):
        ids, labels, matrix, windows = shared.value
        best = Best(len(windows[0] if windows else ids), size)
        for whole in batches:
            for batch in (whole.slice(i, TILE_VECTORS) for i in range(0, whole.num_rows, TILE_VECTORS)):
                found, kinds = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                tile = whole_numbers(batch.column(2), matrix.shape[1])
                for i in range(0, len(ids), TILE_ANCHORS):
                    some = slice(i, i + TILE_ANCHORS)
                    scores = multiply(np.pad(matrix[some], ((0, 0), (0, tile.shape[1] - matrix.shape[1]))), tile.T)
                    same = labels[some, None] == kinds
                    if windows is None:
                        slot, at = np.nonzero(same & (ids[some, None] != found) & (scores >= best.least[some, None]))
                        best.add(slot + i, scores[slot, at], found[at])
                        continue
                    first, last = np.searchsorted(windows[0], [i, i + TILE_ANCHORS])
                    anchor, low, high = (x[first:last] for x in windows)
                    low = np.maximum(low, best.least[first:last])
                    for part in range(0, last - first, TILE_ANCHORS):
                        p = slice(part, part + TILE_ANCHORS)
                        mine = scores[anchor[p] - i]
                        slot, at = np.nonzero((mine >= low[p, None]) & (mine <= high[p, None]) & ~same[anchor[p] - i])
                        best.add(slot + first + part, mine[slot, at], found[at])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.slot, best.score, best.id)], names=["slot", "score", "id"])

    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return vectors.select("vec_id", "label", "embedding").mapInArrow(run, "slot long, score long, id long") \
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def mine(embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the
    rows of ``embeddings(vec_id, label, embedding)`` that ``is_anchor`` selects.

    A score is the inner product of the scaled vectors; higher scores come first, equal ones
    by smaller id.  Each anchor's ``positives`` best vectors of its label are paired with
    the ``negatives`` best of other labels whose score lies within ``WINDOW``.

    Rows with a null id, label, vector or component, or one that isn't finite, take no part.
    Shorter vectors count as if they ended in zeros.  A vector with an anchor's id is
    never its positive; other rows that repeat an id count one by one, and of anchors with one id
    the least row counts.  Without anchors there are no rows.  Scores beyond 64 bits wrap around.
    """
    spark = embeddings.sparkSession
    numbers = F.col("embedding").cast("array<double>")
    vectors = saved(embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                                      numbers.alias("embedding"), is_anchor.alias("is_anchor"))
                    .filter("vec_id is not null and label is not null and embedding is not null "
                            "and forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"), "vectors")
    anchors = vectors.filter("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("a")).select("vec_id", "a.*")
    n, width = anchors.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    blocks = -(-n // max(1, min(block_anchors, BLOCK_COMPONENTS // max(width or 1, 1))))
    anchors = saved(anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1)))), "anchors")
    # Few large tasks: each returns one list per anchor, however few vectors it saw.
    tasks = min(spark.sparkContext.defaultParallelism, -(-vectors.count() // TASK_VECTORS)) or 1
    vectors = vectors.coalesce(tasks) if vectors.rdd.getNumPartitions() >= tasks else vectors.repartition(tasks)
    path = storage.work_dir(spark, "negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for block in range(blocks):
        table = anchors.filter(F.col("block") == block).select("vec_id", "label", "embedding").toArrow().combine_chunks()
        if not table.num_rows:
            continue
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        matrix = whole_numbers(table["embedding"].combine_chunks())
        own = _best(vectors, ids, labels, matrix, positives).orderBy("slot", "rank").toArrow()
        slot, score, positive = (own[c].to_numpy() for c in ("slot", "score", "id"))
        # Whole numbers s with WINDOW[0] * score <= 100 * s <= WINDOW[1] * score, without overflow.
        whole, rest = score // 100, score % 100
        low, high = WINDOW[0] * whole - (-WINDOW[0] * rest // 100), WINDOW[1] * whole + WINDOW[1] * rest // 100
        pairs = spark.createDataFrame(pa.table({"slot": np.arange(len(slot)), "anchor_id": ids[slot], "positive_id": positive, "positive_score": score}))
        _best(vectors, ids, labels, matrix, negatives, (slot, low, high)).join(pairs, "slot").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")) \
            .write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
