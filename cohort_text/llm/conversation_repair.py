"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

A sound conversation has an optional system turn and then pairs of a user's and an assistant's
turn.  Edits keep, re-assign, delete or insert turns; the cheapest edits win, and of equally
cheap ones those whose audit (the edits' initials in order) comes first in the alphabet.

One whole number holds both: its high digits are the cost, and each turn has a fixed place of
low digits for its letters, padded with zeros.  Places compare like the audits themselves,
as only insertions lengthen them and these come before the turn's own letter.  So the repair
is the path with the smallest sum through the states that follow each turn.
"""

from __future__ import annotations

import hashlib
from functools import cache
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohort_text.llm.rows import folded, saved

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
# What may follow: each state leads to another one by a role's initial.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ENDS = (START, ASSISTANT)
NAMES = {"u": "user", "a": "assistant"}
# Letters of an audit as digits, in the order of the alphabet; a place holds two insertions and the turn's letter.
_DIGIT, _DIGIT_BITS, _PLACE = {"D": 1, "I": 2, "K": 3, "R": 4}, 3, 3
# Turns whose letters stand in one number; what follows them is a last digit, its rank among the states.
_BLOCK, _RANK_BITS = 64, 2
_SPACE = " \t\n\x0b\f\r"


@cache
def _edits(state: int, initial: str, cut_off: bool, unusable: bool) -> list[tuple[int, int, int, str, tuple]]:
    """Ways past one turn: cost, letters as digits, next state, letters, and the roles of the
    turns that then stand there (True marks the turn itself, with a null role if it is kept).

    More than two insertions at one place lead back to a state that fewer reach."""
    out = []
    for n in range(_PLACE):
        for added in product("ua", repeat=n):
            at = state
            for role in added:
                at = NEXT.get((at, role))
            if at is None:
                continue
            ways = [("D", DELETE, at, ())]
            if not unusable:
                ways += [("R", REROLE, NEXT.get((at, role)), ((True, NAMES[role]),)) for role in "ua"]
                ways.append(("K", KEEP, NEXT.get((at, initial)), ((True, None),)))
            for letter, cost, after, turn in ways:
                if after is not None:
                    letters = "I" * n + letter
                    out.append((n * INSERT + cost + CUT_OFF * (cut_off and letter != "D"), _digits(letters), after, letters,
                                (*((False, NAMES[role]) for role in added), *turn)))
    return out


def _digits(letters: str) -> int:
    return sum(_DIGIT[x] << _DIGIT_BITS * (_PLACE - 1 - i) for i, x in enumerate(letters))


def _endings(state: int) -> tuple[int, str, tuple]:
    """The cheapest way to end a conversation in a state: cost, letters, added roles."""
    ways = [(INSERT * n, "I" * n, tuple((False, NAMES[r]) for r in added)) for n in range(_PLACE) for added in product("ua", repeat=n)
            if _after(state, added) in ENDS]
    return min(ways)


def _after(state: int | None, roles: tuple[str, ...]) -> int | None:
    for role in roles:
        state = NEXT.get((state, role))
    return state


def cheapest_repair(turns: list[tuple[str, bool, bool]]) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Cost, audit and repaired turns of ``(initial of the role, cut off, unusable)`` turns.

    A repaired turn is the place of the original one (null if inserted) and its new role
    (null if it is kept).
    """
    states = range(4)
    end = [_endings(s) for s in states]
    costs = [e[0] for e in end]
    tails = [e[1] for e in end]
    ranks = [sorted(set(tails)).index(t) for t in tails]
    choices = bytearray(4 * len(turns))
    for last in range(len(turns), 0, -_BLOCK):
        first = max(0, last - _BLOCK)
        width = _RANK_BITS + _DIGIT_BITS * _PLACE * (last - first)
        values = [(cost << width) + rank for cost, rank in zip(costs, ranks, strict=True)]
        for i in range(last - 1, first - 1, -1):
            shift, best = _RANK_BITS + _DIGIT_BITS * _PLACE * (last - 1 - i), []
            for state in states:
                sums = [(cost << width) + (digits << shift) + values[after] for cost, digits, after, *_ in _edits(state, *turns[i])]
                best.append(min(sums))
                choices[4 * i + state] = sums.index(best[-1])
            values = best
        costs, tails = [v >> width for v in values], [v & (1 << width) - 1 for v in values]
        ranks = [sorted(set(tails)).index(t) for t in tails]
    state, audit, repaired = START, [], []
    for i, turn in enumerate(turns):
        _, _, state, letters, roles = _edits(state, *turn)[choices[4 * i + state]]
        audit.append(letters)
        repaired += [(i if own else None, role) for own, role in roles]
    _, letters, roles = end[state]
    return costs[START], "".join([*audit, letters]), repaired + [(None, role) for _, role in roles]


@cache
def _shared(*turn):
    """One object for all equal turns: a conversation in memory is a list of references."""
    return turn


class _Repair:
    """Counts, edits and repaired turns of one conversation."""

    def __init__(self):
        self.turns, self.faults, self.illegal = [], {"blank": 0, "duplicate": 0, "truncated": 0}, 0
        self.first = self.last = None
        self.distinct = 0

    def add(self, initial: str, number: int | None, fault: str | None) -> None:
        if self.turns:
            self.illegal += self.turns[-1][0] + initial not in ("su", "ua", "au")
        if number is not None and number != self.last:
            self.first = number if self.first is None else self.first
            self.last, self.distinct = number, self.distinct + 1
        if fault:
            self.faults[fault] += 1
        self.turns.append(_shared(initial, fault == "truncated", fault in ("blank", "duplicate")))

    def result(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (gaps, *self.faults.values(), self.illegal, *cheapest_repair(self.turns))


class _Digest:
    """SHA-256 of lines that end in line feeds but for the last."""

    def __init__(self):
        self.hash, self.empty = hashlib.sha256(), True

    def add(self, line: str) -> None:
        self.hash.update(("" if self.empty else "\n").encode() + line.encode("utf-8", "surrogatepass"))
        self.empty = False

    def result(self) -> tuple[str]:
        return (self.hash.hexdigest(),)


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, place, turn, role, text, fault)`` per row of ``conversations``.

    Places run from 0 in the order of turns (null first); rows of one turn are ordered by role and
    text.  A null role or text counts as one space.  ``fault`` is ``blank`` (white space only),
    ``duplicate`` (role and text seen earlier), ``truncated`` (the last character isn't one of
    ``.!?``) or null.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = rows.withColumn("place", F.row_number().over(order) - 1)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    words = F.rtrim("text", F.lit(_SPACE))
    return rows.withColumn("fault", F.when(words == "", "blank").when(seen > 1, "duplicate")
                           .when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "truncated"))


def repairs(turns: DataFrame) -> DataFrame:
    """Per conversation of :func:`numbered_turns`: missing turn numbers (``gaps``), turns with
    each fault, neighbours that may not follow each other (``illegal``), ``cost`` and ``audit``
    of the cheapest repair, and the ``repaired`` turns."""
    return folded(turns.withColumn("initial", F.left("role", F.lit(1))), "conv_id", "place", ("initial", "turn", "fault"),
                  "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                  "repaired array<struct<place int, role string>>", _Repair)


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The repaired conversations as rows ``(conv_id, turn, role, text)``, turns counted from 0;
    inserted turns have an empty text."""
    new = found.select(F.col("conv_id").alias("id"), F.posexplode("repaired").alias("turn", "r")) \
        .select("id", "turn", F.col("r.place").alias("at"), F.col("r.role").alias("new_role"))
    return new.join(turns.select("conv_id", "place", "role", "text"), F.col("id").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("place")), "left") \
        .select(F.col("id").alias("conv_id"), "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation of ``conversations(conv_id, turn, role, text)``: the columns of
    :func:`repairs` without the turns, and ``repaired_sha256``, the digest of the repaired
    ``role:text`` lines, by which equal conversations are found.

    Null ids form one conversation.  A conversation of which nothing is left has an audit of
    deletions and the digest of an empty text.  An empty table gives no rows.  A digest needs
    its conversation in order, so one task reads each conversation's texts, but one after
    another; only a few bytes per turn are held.
    """
    turns = saved(numbered_turns(conversations), "turns")
    found = saved(repairs(turns), "repairs")
    lines = repaired_turns(turns, found).select("conv_id", "turn", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = folded(lines, "conv_id", "turn", ("line",), "repaired_sha256 string", _Digest).withColumnRenamed("conv_id", "id")
    return found.drop("repaired").join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id") \
        .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
