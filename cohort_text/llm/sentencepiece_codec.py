"""SentencePiece encoding and decoding of whole texts, however long.

The pieces of a byte-pair model are the one sequence in which the model leaves every two
neighbours unmerged.  Finding it is a path problem over the max-plus numbers 0 (allowed)
and minus infinity: a chunk of a long text becomes a transfer matrix from the pieces that
may cross its start to those that may cross its end.  The matrices are combined
associatively into the piece that does cross each boundary, and every chunk is then encoded
by itself.  No piece reaches over the start of a word, so most matrices are tiny.
"""

from __future__ import annotations

import os
import re

import numpy as np
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_text.llm.rows import saved, with_columns

# Longer texts are encoded in chunks of so many characters.
CHUNK_CHARS = 32_768
_BARRIER, _SPACE = "\ue000", "▁"
_REMEMBERED = 400_000


class Codec:
    """Encoder and decoder of one model file.

    Works on a text with one space put before it, as the model does.  A character U+2581
    in a text, which the model would take for a space, is encoded by its bytes.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(len(self.model))]
        plain = [not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)) for i in range(len(names))]
        self.pieces = {p.replace(_SPACE, " ") for p, ok in zip(names, plain, strict=True) if ok}
        if any(re.search("[^ ] ", p) for p in self.pieces) or any(_BARRIER in p for p in self.pieces):
            raise ValueError("the model has pieces that reach over the start of a word")
        self.bytes = [p.replace(_SPACE, " ").encode() if ok else bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else b""
                      for i, (p, ok) in enumerate(zip(names, plain, strict=True))]
        self.longest = max(map(len, self.pieces))
        self.skip = len(self.model.encode(_BARRIER))
        self.sign = [self.model.piece_to_id(f"<0x{b:02X}>") for b in _SPACE.encode()]
        self.joined: dict[tuple[str, str], bool] = {}

    def encode(self, spans: list[str]) -> list[list[int]]:
        """Piece ids of spans of texts that have their leading space; a span may start
        inside a word, which a barrier put before it tells the model."""
        parts, skips = [], []
        for span in spans:
            for part in span.split(_SPACE):
                word = part[:1] == " " and len(part) > 1
                parts.append(part[1:] if word else _BARRIER + part)
                skips.append(0 if word else self.skip)
        found = (ids[skip:] if skip else ids for ids, skip in zip(self.model.encode(parts, num_threads=1), skips, strict=True))
        out = []
        for span in spans:
            ids = next(found)
            for _ in range(span.count(_SPACE)):
                ids = ids + self.sign + next(found)
            out.append(ids)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded; ids of control pieces stand for nothing."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")

    def neighbours(self, left: str, right: str) -> bool:
        """Whether the model leaves two pieces side by side as they are."""
        key = left, right
        if key not in self.joined:
            if len(self.joined) > _REMEMBERED:
                self.joined.clear()
            one, two, both = self.encode([left, right, left + right])
            self.joined[key] = both == one + two
        return self.joined[key]

    def _walk(self, text: str, ends: dict[int, list[tuple[str, int]]], start: int, stop: int) -> dict:
        """Extends allowed paths by all pieces that start in ``start..stop``."""
        for at in range(start, stop):
            if before := ends.pop(at, None):
                for size in range(1, min(self.longest, len(text) - at) + 1):
                    piece = text[at:at + size]
                    if size == 1 or piece in self.pieces:
                        mask = 0
                        for left, paths in before:
                            if not left or self.neighbours(left, piece):
                                mask |= paths
                        if mask:
                            ends.setdefault(at + size, []).append((piece, mask))
        return ends

    def transfer(self, text: str, start: int, stop: int) -> list[int]:
        """Transfer matrix of ``text[start:stop]`` as flat quadruples: a piece that ends with
        ``left`` characters before and ``right`` after the start leads to one that has
        ``left`` before and ``right`` after the end.  The text goes on at both sides."""
        if start:
            entries = [(a, b) for a in range(1, min(self.longest, start) + 1) for b in range(self.longest - a + 1)
                       if a + b == 1 or text[start - a:start + b] in self.pieces]
        else:
            entries = [(0, 0)]
        ends: dict[int, list[tuple[str, int]]] = {}
        for k, (a, b) in enumerate(entries):
            ends.setdefault(start + b, []).append((text[start - a:start + b], 1 << k))
        cuts = [m.start() for m in re.finditer("(?<=[^ ]) ", text[:stop]) if m.start() > start + self.longest]
        if cuts:
            paths = 0
            for _, mask in self._walk(text, ends, start, cuts[0]).get(cuts[0], []):
                paths |= mask
            ends, start = {cuts[-1]: [("", paths)]}, cuts[-1]
        out = []
        for end, pieces in self._walk(text, ends, start, stop).items():
            for piece, mask in pieces:
                out += [x for k, (a, b) in enumerate(entries) if mask >> k & 1 for x in (a, b, len(piece) - (end - stop), end - stop)]
        return out


def crossings(transfers: list[list[int]]) -> list[int]:
    """How far the piece at each chunk boundary reaches into the next chunk, from the
    chunks' transfer matrices in order."""
    steps, reached = [], {(0, 0)}
    for flat in transfers:
        step = {}
        for a, b, c, d in np.reshape(flat, (-1, 4)).tolist():
            if (a, b) in reached:
                step[c, d] = a, b
        steps.append(step)
        reached = step.keys()
    state = next(s for s in reached if s[1] == 0)
    over = [0]
    for step in reversed(steps):
        state = step[state]
        over.append(state[1])
    return over[::-1]


def _codec(model_file: str):
    with open(SparkFiles.get(os.path.basename(model_file)), "rb") as f:
        return Codec(f.read())


def encode(docs: DataFrame, model_file: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``docs(text, ...)`` with ``piece_ids``, the pieces of each whole text.

    The ids are those that the SentencePiece library gives for the model file, which
    must hold a byte-pair model.  A null text has null ids and an empty one has none.
    """
    docs.sparkSession.sparkContext.addFile(model_file)

    def whole():
        codec = _codec(model_file)

        def compute(texts):
            found = iter(codec.encode([" " + t for t in texts if t]))
            return ([next(found) if t else None if t is None else [] for t in texts],)
        return compute

    def cut():
        margin = _codec(model_file).longest

        def compute(texts):
            return ([[{"before": min(i, margin), "size": min(chunk_chars, len(t) - i),
                       "span": t[max(0, i - margin):i + chunk_chars + margin]} for i in range(0, len(t), chunk_chars)]
                     for t in (" " + t for t in texts)],)
        return compute

    def transfers():
        codec = _codec(model_file)
        return lambda spans, before, size: ([codec.transfer(s, b, b + n) for s, b, n in zip(spans, before, size, strict=True)],)

    def spans():
        codec = _codec(model_file)

        def compute(texts, before, size, over, next_over):
            return (codec.encode([t[b + x:b + n + y] for t, b, n, x, y in zip(
                texts, before, size, over, next_over, strict=True)]),)
        return compute

    long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = with_columns(docs.filter(~long), "piece_ids array<int>", whole)
    giants = saved(docs.filter(long).withColumn("__row", F.monotonically_increasing_id()), "long_texts")
    if giants.isEmpty():
        return short
    chunks = with_columns(giants.select("__row", "text"), "c array<struct<before int, size int, span string>>", cut, drop=("text",))
    chunks = saved(chunks.select("__row", F.posexplode("c").alias("n", "c")).select("__row", "n", "c.*")
                   .repartition("__row", "n"), "chunks")
    matrices = with_columns(chunks, "t array<int>", transfers, inputs=("span", "before", "size"), drop=("span", "before", "size"))
    joined = matrices.groupBy("__row").agg(F.sort_array(F.collect_list(F.struct("n", "t"))).alias("t")).select("__row", "t.t")
    over = with_columns(joined, "o array<int>", lambda: lambda rows: ([crossings(r) for r in rows],), inputs=("t",), drop=("t",)) \
        .select("__row", F.expr("explode(transform(sequence(0, size(o) - 2), i -> struct(i as n, o[i] as o, o[i + 1] as p)))").alias("b")) \
        .select("__row", "b.*")
    ids = with_columns(chunks.join(over, ["__row", "n"]), "ids array<int>", spans, inputs=("span", "before", "size", "o", "p"),
                       drop=("span", "before", "size", "o", "p")) \
        .groupBy("__row").agg(F.flatten(F.sort_array(F.collect_list(F.struct("n", "ids"))).getField("ids")).alias("piece_ids"))
    return short.unionByName(giants.drop("piece_ids").join(ids, "__row").drop("__row"))


def decode(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs(piece_ids, ...)`` with ``decoded``, the text that the pieces stand for."""
    docs.sparkSession.sparkContext.addFile(model_file)

    def step():
        codec = _codec(model_file)
        return lambda rows: ([None if r is None else codec.decode(r) for r in rows],)
    return with_columns(docs, "decoded string", step, inputs=("piece_ids",))
