"""Removal of lines that repeat, exactly or nearly, across documents.

Lines meet in a bucket if one of several random orders puts the same words first in both.
The 64-bit SimHashes of two normalised lines and the words that come first in many orders tell
whether they are worth comparing, the edit similarity of their characters confirms a link, and
of every connected group of lines only the first occurrence stays.

A bucket's members are first compared with its first and last member, which joins large groups
of copies at little cost.  Then all other pairs of a bucket that are not yet in one group are
looked at: a full bucket is dealt into blocks, and every two blocks meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_text.llm.groups import components
from cohort_text.llm.rows import ascii_words, collected, passing_tables, removed, saved, small, with_columns
from cohort_text.llm.shingles import mixed

# Shorter lines are never judged, as short phrases repeat in sound texts: a line needs so many
# words, or so many characters in scripts that put no spaces between words.
MIN_WORDS, MIN_CHARACTERS = 5, 40
# Linked lines differ by at most this share of the longer line's characters.
MAX_DIFFERENCE = 0.2
# Lines whose SimHashes differ in more bits are not compared; those of unrelated lines
# differ in about 32, those of lines with a third of the words changed in about 17.
MAX_BITS = 24
# Nor are lines of which more than so many of 42 marks differ.  A mark is four bits of the word that
# comes first in one order: about 20 differ in lines with half of their distinct words in common, 37
# in lines with a twentieth.
MAX_MARKS = 31
# Each bucket stands for the first words of a line in so many random orders.  Lines with half
# of their distinct words in common miss each other in all buckets once in 21.
BUCKET_WORDS = (2,) * 6 + (3,) * 10
# The filter of shared buckets has at most 2 to this power words of 64 bits, 64 MB; beyond some
# 100 million shared buckets it sorts out fewer of the others.
MAX_FILTER_BITS = 23
_FILTER_SHIFTS = (40, 46, 52)
# Lines of a full bucket that make up one block, on average.
BLOCK_LINES = 4096
# Words of up to so many bytes come last in every order.
_SHORT, _MAX_WEIGHT = 3, 63
# Bytes of text that are hashed at once.
_BLOCK = 1 << 20
_ONE, _TOP, _PAIR = np.uint64(1), np.uint64(63), np.uint64(1 << 32 | 1)
_FACTORS = np.random.default_rng(1).integers(0, 2**64, sum(BUCKET_WORDS), np.uint64) | _ONE
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
_BASE = 0x9E3779B97F4A7C15
# Columns of marks, and the lowest bit of each mark in them.
MARKS, _MARK_BITS = ("marks_a", "marks_b", "marks_c"), 0x1111111111111111


class _Powers:
    """Powers of an odd number and of its inverse, as many as were ever needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (np.cumprod(np.concatenate([[_ONE], np.full(n, factor, np.uint64)]))
                                  for factor in (_BASE, pow(_BASE, -1, 1 << 64)))
        return self.up[:n], self.down[:n]


def word_hashes(text: np.ndarray, powers: _Powers) -> tuple[np.ndarray, ...]:
    """Hash, first byte, length in bytes and length in characters of each word of UTF-8 bytes.

    A word's hash is a difference of running sums, so no word becomes an object of its own."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[text], [True]])))
    starts, ends = edges[::2], edges[1::2]
    hashes, characters, at = np.empty(len(starts), np.uint64), np.empty(len(starts), np.int64), 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK, "right")))
        block = text[starts[at]:ends[stop - 1]]
        up, down = powers(len(block))
        a, b = starts[at:stop] - starts[at], ends[at:stop] - starts[at]
        sums = np.concatenate([[np.uint64(0)], np.cumsum((block + _ONE) * up)])
        hashes[at:stop] = (sums[b] - sums[a]) * down[a]
        heads = np.concatenate([[0], np.cumsum(block & 0xC0 != 0x80)])
        characters[at:stop], at = heads[b] - heads[a], stop
    return mixed(hashes), starts, ends - starts, characters


def bucket_keys(hashes: np.ndarray, lengths: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One key per line and bucket, and each line's marks, 16 to a number; ``starts`` are the places
    of the lines' first words."""
    last = (lengths <= _SHORT).astype(np.uint64) << _TOP
    keys, marks, factors = [], np.zeros((len(MARKS), len(starts)), np.uint64), enumerate(_FACTORS)
    for i, words in enumerate(BUCKET_WORDS):
        key = np.full(len(starts), i, np.uint64)
        for _ in range(words):
            order, factor = next(factors)
            first = np.minimum.reduceat(hashes * factor >> _ONE | last, starts)
            key = mixed(key * np.uint64(31) + first)
            marks[order // 16] |= (first >> np.uint64(24) & np.uint64(15)) << np.uint64(order % 16 * 4)
        keys.append(key)
    return np.stack(keys, axis=1), marks


def simhashes(hashes: np.ndarray, lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SimHash of each line.  A word weighs as much as it has bytes, so that frequent short words
    don't make unrelated lines alike."""
    weights = lengths.clip(1, _MAX_WEIGHT).astype(np.uint64)
    half, out = np.add.reduceat(weights, starts) // np.uint64(2), np.zeros(len(starts), np.uint64)
    for bit in map(np.uint64, range(32)):
        # Two counters of 32 bits in one number: of this bit and of the one 32 places above.
        ones = np.add.reduceat((hashes >> bit & _PAIR) * weights, starts)
        for counter, place in ((ones & np.uint64(0xFFFFFFFF), bit), (ones >> np.uint64(32), bit + np.uint64(32))):
            out |= (counter > half).astype(np.uint64) << place
    return out


def _line_rows(compared: bool = True):
    """Per text, its judged lines as parallel arrays: number and key; and characters, SimHash, marks and
    buckets if they are to be ``compared``."""
    powers = _Powers()

    def compute(texts):
        raw = [(text or "").encode("utf-8", "surrogatepass").lower() for text in texts]
        data = np.frombuffer(b"\n".join(raw), np.uint8)
        hashes, at, lengths, characters = word_hashes(data, powers)
        breaks = np.flatnonzero(data == 10)
        line = np.searchsorted(breaks, at)
        starts = np.flatnonzero(np.diff(line, prepend=-1))
        n = np.diff(np.append(starts, len(line)))
        sizes = np.add.reduceat(characters, starts) + n - 1 if len(starts) else n
        judged = (n >= MIN_WORDS) | (sizes >= MIN_CHARACTERS)
        # Only words of judged lines go on.
        word = np.repeat(judged, n)
        hashes, lengths, line, n, sizes = hashes[word], lengths[word], line[starts][judged], n[judged], sizes[judged]
        starts = np.cumsum(n) - n
        firsts = np.searchsorted(breaks, np.cumsum([0] + [len(r) + 1 for r in raw[:-1]]))
        ends = np.append(np.searchsorted(line, firsts), len(line))
        numbers = line - firsts[np.repeat(np.arange(len(raw)), np.diff(ends))]
        keys = sims = np.empty(0, np.uint64)
        ends = pa.array(ends, pa.int32())
        marks = np.empty((len(MARKS), 0), np.uint64)
        buckets = np.empty((0, len(BUCKET_WORDS)), np.uint64)
        if len(starts):
            places = np.arange(len(hashes)) - np.repeat(starts, n)
            keys = mixed(np.add.reduceat(hashes * powers(int(n.max()))[0][places], starts) + n.astype(np.uint64))
            if compared:
                sims, (buckets, marks) = simhashes(hashes, lengths, starts), bucket_keys(hashes, lengths, starts)
        found = [pa.ListArray.from_arrays(ends, values) for values in (pa.array(numbers, pa.int32()), pa.array(keys.view(np.int64)))]
        if not compared:
            return found
        buckets = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * len(BUCKET_WORDS), pa.int32()), pa.array(buckets.view(np.int64).ravel()))
        return found + [pa.ListArray.from_arrays(ends, values) for values in (
            pa.array(sizes, pa.int32()), *(pa.array(x.view(np.int64)) for x in (sims, *marks)), buckets)]
    return compute


def _chosen_lines():
    """Normalised text of the lines with the given numbers."""
    def compute(texts, numbers):
        out = []
        for text, wanted in zip(texts, numbers, strict=True):
            lines = text.split("\n")
            out.append([b" ".join(ascii_words(lines[i])).decode("utf-8", "replace") for i in wanted])
        return (out,)
    return compute


def edit_distance(a: str, b: str, limit: float = float("inf")) -> int:
    """Levenshtein distance, one bit per character of ``a`` in whole-number arithmetic.  Once it is
    certain to exceed ``limit``, the search ends with some number above that."""
    if a == b:
        return 0
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    if len(a) < len(b):
        a, b = b, a
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    # The distances of beginnings of both never fall along the diagonal that leads to the two ends.
    full, place, distance = (1 << len(a)) - 1, 1 << len(a) - len(b), len(a) - len(b)
    up, down = full, 0
    for c in b:
        same = places.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        distance += not across & place
        if distance > limit:
            return distance
        place <<= 1
        right, left = down | ~(across | up) & full, up & across
        right, left = (right << 1 | 1) & full, left << 1 & full
        up, down = left | ~(across | right) & full, right & across
    return distance


def _pieces(line: str) -> np.ndarray:
    """Each three neighbouring characters of a line: their hash in the upper half, their place in the lower."""
    c = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    return (mixed((c[:-2] << np.uint64(42)) + (c[1:-1] << np.uint64(21)) + c[2:]) >> np.uint64(33) << np.uint64(32)) + np.arange(len(c) - 2, dtype=np.uint64)


def too_different(pieces: np.ndarray, others: np.ndarray, limit: int) -> bool:
    """Whether more than ``limit`` edits are certain to lie between two lines, of whose pieces the second
    are sorted.  An edit spoils three pieces; all others stand in both lines, moved by ``limit`` at most."""
    at = np.searchsorted(others, np.maximum(pieces, np.uint64(limit)) - np.uint64(limit))
    found = others[np.minimum(at, len(others) - 1)]
    same = (found >> np.uint64(32) == pieces >> np.uint64(32)) & (found <= pieces + np.uint64(limit))
    return len(pieces) - np.count_nonzero(same) > 3 * limit


def _similar():
    last = [None, None]

    def alike(a: str, b: str) -> bool:
        limit = MAX_DIFFERENCE * max(len(a), len(b))
        if min(len(a), len(b)) > 2:
            if b != last[0]:
                last[:] = b, np.sort(_pieces(b))
            if too_different(_pieces(a), last[1], int(limit)):
                return False
        return edit_distance(a, b, limit) <= limit
    return lambda left, right: ([alike(a, b) for a, b in zip(left, right, strict=True)],)


def _without():
    def compute(texts, numbers):
        out, gone = [], []
        for text, drop in zip(texts, numbers, strict=True):
            drop = set(drop or ())
            out.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in drop) if drop else text)
            gone.append(len(drop))
        return out, gone
    return compute


def _worth_comparing(x: Column, y: Column) -> Column:
    """Whether two lines' SimHashes, marks and lengths allow a link: the edit distance is at least the
    difference in length."""
    def unlike(marks: str) -> Column:
        bits = x[marks].bitwiseXOR(y[marks])
        return F.bit_count(reduce(Column.bitwiseOR, [F.shiftright(bits, i) for i in range(4)]).bitwiseAND(F.lit(_MARK_BITS)))

    return (F.bit_count(x["sim"].bitwiseXOR(y["sim"])) <= MAX_BITS) & (reduce(Column.__add__, map(unlike, MARKS)) <= MAX_MARKS) \
        & (F.abs(x["size"] - y["size"]) <= F.greatest(x["size"], y["size"]) * MAX_DIFFERENCE)


def _filter_of(keys: DataFrame) -> np.ndarray:
    """A Bloom filter of the column ``bucket``, with three bits in one word of 64 for each key."""
    words = 1 << min(max(keys.count() // 4, 1).bit_length(), MAX_FILTER_BITS)
    bits = "|".join(f"shiftleft(1L, cast(shiftrightunsigned(bucket, {shift}) & 63 as int))" for shift in _FILTER_SHIFTS)
    found = collected(keys.selectExpr(f"bucket & {words - 1} as word", f"{bits} as bits").groupBy("word").agg(F.bit_or("bits").alias("bits")))
    out = np.zeros(words, np.uint64)
    out[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _in_filter(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter; one that is in it always is."""
    bits = np.zeros_like(keys)
    for shift in _FILTER_SHIFTS:
        bits |= _ONE << (keys >> np.uint64(shift) & np.uint64(63))
    return words[keys & np.uint64(len(words) - 1)] & bits == bits


def _placed(distinct: DataFrame, shared: DataFrame) -> DataFrame:
    """``(key, sketch, bucket)`` for each bucket of a line that is in ``shared``, and a few more."""
    words = distinct.sparkSession.sparkContext.broadcast(_filter_of(shared))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch.column("buckets").flatten().to_numpy().view(np.uint64).reshape(-1, len(BUCKET_WORDS))
            line, at = np.nonzero(_in_filter(words.value, buckets))
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(line)) for c in ("key", "sketch")),
                                              pa.array(buckets[line, at].view(np.int64))], names=fields.names)

    fields = T.StructType([distinct.schema["key"], distinct.schema["sketch"], *T.StructType.fromDDL("bucket long").fields])
    return distinct.select("key", "sketch", "buckets").mapInArrow(run, fields)


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _shared_buckets(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(bucket, low, high, n)``, the smallest and the greatest line of each bucket that holds several; and
    ``(key, sketch, bucket)`` for those that hold more than these two."""
    # Most buckets hold one line.  Only keys are moved to find the others, and a filter keeps
    # most of the lines of the former from being moved at all.
    shared = saved(lines.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
                   .filter("n > 1"), "shared")
    members, line = _placed(lines, shared.select("bucket")), F.struct("key", "sketch")
    ends = saved(members.groupBy("bucket").agg(F.min(line).alias("low"), F.max(line).alias("high"), F.count(F.lit(1)).alias("n"))
                 .filter("n > 1"), "ends")
    more = saved(shared.filter("n > 2").select("bucket"), "more")
    crowded = saved(members.join(small(more), "bucket").select("key", "sketch", "bucket"), "crowded")
    removed(shared, more)
    return ends, crowded


def _pairs_with_ends(ends: DataFrame, crowded: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of line keys, each line with the smallest and the greatest one of each of its buckets."""
    # The ends of a bucket of two lines are its only pair.
    more = ends.filter("n > 2").drop("n")
    pairs = ends.select("low.*", F.col("high").alias("end")) \
        .union(crowded.join(small(more), "bucket").select("key", "sketch", F.explode(F.array("low", "high")).alias("end")))
    near = pairs.filter((F.col("key") != F.col("end.key")) & _worth_comparing(F.col("sketch"), F.col("end.sketch")))
    return saved(_ordered(near.select(F.col("key").alias("a"), F.col("end.key").alias("b"))), "pairs")


def _unlike(bits: np.ndarray) -> np.ndarray:
    """How many marks of four bits are not zero."""
    bits = bits | bits >> np.uint64(2)
    return np.bitwise_count((bits | bits >> _ONE) & np.uint64(_MARK_BITS))


def _near_pairs(tiles: list[np.ndarray], keys: np.ndarray, groups: np.ndarray, sizes: np.ndarray,
                sims: np.ndarray, *marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the lines that share a tile, are in different groups and are worth comparing.

    ``tiles`` are the sorted columns bucket, x, y and block.  A tile of two blocks pairs the lines of one
    with those of the other, a tile of one block its lines with each other."""
    n = len(keys)
    changed = np.logical_or.reduce([np.diff(c) != 0 for c in tiles[:3]])
    tile, block = (np.append(np.flatnonzero(c) + 1, n) for c in (changed, changed | (np.diff(tiles[3]) != 0)))
    rows = np.arange(n)
    ends = tile[np.searchsorted(tile, rows, "right")]
    # Each line's partners stand side by side, from its place in ``start`` to the end of the tile.
    start = np.where(tiles[1] == tiles[2], rows + 1, block[np.searchsorted(block, rows, "right")])
    left, right = [], []
    while len(rows := rows[start[rows] < ends[rows]]):
        other = start[rows]
        near = np.bitwise_count(sims[rows] ^ sims[other]) <= MAX_BITS
        a, b = rows[near], other[near]
        longer = np.maximum(sizes[a], sizes[b])
        near = (groups[a] != groups[b]) & (np.abs(sizes[a] - sizes[b]) <= longer * MAX_DIFFERENCE)
        a, b = a[near], b[near]
        near = sum(_unlike(m[a] ^ m[b]) for m in marks) <= MAX_MARKS
        left.append(keys[a[near]])
        right.append(keys[b[near]])
        start[rows] += 1
    return tuple(np.concatenate([np.empty(0, np.int64), *side]) for side in (left, right))


def _other_pairs(crowded: DataFrame, groups: DataFrame, seen: DataFrame) -> DataFrame:
    """All pairs ``(a, b)`` worth comparing of lines that share a bucket but no group, less those ``seen``."""
    known = crowded.join(small(groups), "key", "left").select("bucket", "key", F.coalesce("component", "key").alias("g"), "sketch.*")
    open_ = saved(known.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_LINES).alias("blocks"), F.min("g").alias("low"), F.max("g").alias("high"))
                  .filter("low < high").select("bucket", "blocks"), "open")
    dealt = known.join(small(open_), "bucket").withColumn("block", F.expr("pmod(xxhash64(key), blocks)")) \
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))) \
        .select("bucket", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "key", "g", "size", "sim", *MARKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            rows = [] if batch is None else [c.to_numpy() for c in batch.columns]
            if held:
                rows = [np.concatenate(both) for both in zip(held, rows, strict=True)] if rows else held
            if not rows or not len(rows[0]):
                continue
            # The last tile may go on in the next batch.
            whole = len(rows[0]) if batch is None else int(np.argmax(np.logical_and.reduce([c == c[-1] for c in rows[:3]])))
            held = [c[whole:] for c in rows]
            if whole:
                bucket, x, y, block, key, g, size, *sketches = (c[:whole] for c in rows)
                found = _near_pairs([bucket, x, y, block], key, g, size, *(c.view(np.uint64) for c in sketches))
                yield pa.RecordBatch.from_arrays([pa.array(side) for side in found], names=["a", "b"])

    tile = ("bucket", "x", "y")
    found = dealt.repartition(*tile).sortWithinPartitions(*tile, "block").mapInArrow(run, "a long, b long")
    pairs = saved(_ordered(found).join(seen, ["a", "b"], "left_anti"), "pairs")
    removed(open_)
    return pairs


def _links(pairs: DataFrame, texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """Those of the ``pairs`` whose lines are similar; their characters are read again from ``texts``."""
    keys = saved(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "keys")
    wanted = saved(distinct.select("key", "first.*").join(small(keys), "key").groupBy("doc_id", "row").agg(
        F.sort_array(F.collect_list(F.struct("number", "key"))).alias("w"))
        .select("doc_id", "row", F.col("w.number").alias("number"), F.col("w.key").alias("key")), "wanted")
    chosen = with_columns(texts.join(small(wanted), ["doc_id", "row"]).dropDuplicates(["doc_id", "row"]), "line array<string>",
                          _chosen_lines, inputs=("text", "number"), drop=("text", "number"))
    text = saved(chosen.select(F.explode(F.arrays_zip("key", "line")).alias("l")).select("l.*"), "line_texts")
    both = small(pairs).join(text.toDF("a", "text_a"), "a").join(text.toDF("b", "text_b"), "b")
    links = saved(with_columns(both, "similar boolean", _similar, inputs=("text_a", "text_b"), drop=("text_a", "text_b"))
                  .filter("similar").select("a", "b"), "links")
    removed(keys, wanted, text)
    return links


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, ...)`` without repeated lines, and ``n_removed``, their number.

    Lines end at ``\\n``.  Lines of fewer than ``MIN_WORDS`` words and ``MIN_CHARACTERS``
    characters always stay.  Of a group of equal or similar lines the one with the smallest
    ``doc_id``, text and line number stays.  Null and empty texts stay as they are, and so do rows
    without ``doc_id``.  Equal rows lose the same lines, so they stay equal; rows that repeat
    a ``doc_id`` with another text are texts of their own.
    """
    row = F.xxhash64(F.col("text").cast("string"))
    sketch = {"size": "int", "sim": "long", **dict.fromkeys(MARKS, "long")}
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), row.alias("row")) \
        .filter("doc_id is not null and text is not null")
    lines = with_columns(texts, f"number array<int>, key array<long>, {', '.join(f'{c} array<{kind}>' for c, kind in sketch.items())}, "
                         "buckets array<array<long>>", _line_rows, drop=("text",)) \
        .select("doc_id", "row", F.explode(F.arrays_zip("number", "key", *sketch, "buckets")).alias("l")).select("doc_id", "row", "l.*")
    place = F.struct("doc_id", "row", "number")
    with passing_tables():
        # Each table is removed after its last use: together they take several times the space of the texts.
        whole = saved(lines.groupBy("key").agg(
            F.min(place).alias("first"), F.struct(*[F.min(c).alias(c) for c in sketch]).alias("sketch"),
            F.min("buckets").alias("buckets"), F.count_if(F.lit(True)).alias("n")), "lines")
        distinct = saved(whole.select("key", "first", "n"), "distinct_lines")
        ends, crowded = _shared_buckets(whole)
        removed(whole)
        pairs = _pairs_with_ends(ends, crowded)
        removed(ends)
        links = _links(pairs, texts, distinct)
        groups = components(links).toDF("key", "component")
        others = _other_pairs(crowded, groups, pairs)
        removed(crowded, pairs)
        if not others.isEmpty():
            groups = components(links.union(_links(others, texts, distinct))).toDF("key", "component")
        removed(others)

        # Every line that is repeated or linked, with the first occurrence of its group.
        alone = distinct.select("key", "first", "n").join(small(groups), "key", "left").withColumn("g", F.coalesce("component", "key"))
        first = saved(alone.groupBy("g").agg(F.min("first").alias("keeper"), F.sum("n").alias("n")).filter("n > 1").drop("n"), "keepers")
        repeated = saved(alone.join(small(first), "g").select("key", "keeper"), "repeated")
        places = with_columns(texts, "number array<int>, key array<long>", partial(_line_rows, compared=False), drop=("text",)) \
            .select("doc_id", "row", F.explode(F.arrays_zip("number", "key")).alias("l")).select("doc_id", "row", "l.*")
        gone = saved(places.join(small(repeated), "key").filter(place != F.col("keeper"))
                     .groupBy("doc_id", "row").agg(F.collect_set("number").alias("__gone")).toDF("__id", "__row", "__gone"), "removed", lasting=True)
    found = docs.join(small(gone), (F.col("doc_id") == F.col("__id")) & (row == F.col("__row")), "left").drop("__id", "__row")
    return with_columns(found, "text string, n_removed int", _without, inputs=("text", "__gone"), drop=("__gone",))
