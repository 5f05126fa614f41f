"""Conversation repair, hard negatives and source mixing against plain versions.
All turns, vectors and texts are made up for the tests."""

import hashlib
import math
import random
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohort_text.llm import conversation_repair, hard_negatives, source_mix


def plain_repair(turns):
    """Cheapest (cost, audit, roles), by comparing audits as text; any number of insertions up to two per place."""
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @cache
    def best(i, state, added):
        ways = []
        if i == len(turns) and state in ("", "a"):
            ways.append((0, "", ""))
        steps = [(5, "I", i, role, added + 1) for role in "ua" if added < 2]
        if i < len(turns):
            initial, cut_off, unusable = turns[i]
            cost, letters, roles = best(i + 1, state, 0)
            ways.append((cost + 2, "D" + letters, roles))
            if not unusable:
                steps += [(5 * cut_off, "K", i + 1, initial, 0), *((1 + 5 * cut_off, "R", i + 1, role, 0) for role in "ua")]
        for price, letter, after, role, n in steps:
            if (state, role) in follows and (rest := best(after, follows[state, role], n)):
                ways.append((rest[0] + price, letter + rest[1], role + rest[2]))
        return min(ways) if ways else None
    return best(0, "", 0)


def test_repairs_equal_a_search_that_compares_audits():
    draw = random.Random(1)
    for n in [0, 1, 2, 3, 4, 5, 6, 7] * 40 + [63, 64, 65, 130, 200]:
        turns = [(draw.choice("suuuaaa?") if i else draw.choice("sua"), draw.random() < 0.2, draw.random() < 0.2) for i in range(n)]
        cost, audit, repaired = conversation_repair.cheapest_repair(turns)
        roles = "".join(role[0] if role else turns[at][0] for at, role in repaired)
        assert (cost, audit, roles) == plain_repair(tuple(turns))


def test_insertions_win_where_they_are_cheap(monkeypatch):
    monkeypatch.setattr(conversation_repair, "INSERT", 1)
    conversation_repair._edits.cache_clear()
    assert conversation_repair.cheapest_repair([("u", False, False), ("u", False, False), ("a", False, False)]) == \
        (1, "KIKK", [(0, None), (None, "assistant"), (1, None), (2, None)])
    conversation_repair._edits.cache_clear()


def test_conversations_with_odd_turns(spark):
    rows = [(1, None, "user", "Before all."), (1, 3, "user", "Same."), (1, 3, "user", "Same."), (1, 7, "assistant", "cut"), (1, 9, None, None),
            (2, 0, "system", "Be kind."), (2, 1, "user", "Hello?\n "), (2, 2, "assistant", "Hi!"), (3, None, "assistant", " \t"),
            (None, 1, "user", "No id."), (None, 2, "assistant", "None.")]
    made = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, place string")
    found = {r[0]: tuple(r[1:]) for r in conversation_repair.repair_conversations(made).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (4, 1, 1, 1, 3, 7, "KRDDD", digest("user:Before all.\nassistant:Same.")),
        2: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hello?\n \nassistant:Hi!")),
        3: (0, 1, 0, 0, 0, 2, "D", digest("")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:No id.\nassistant:None."))}
    assert conversation_repair.repair_conversations(made.limit(0)).count() == 0


def test_strassen_products():
    draw = np.random.default_rng(1)
    for m, k, n in [(1, 1, 1), (70, 64, 130), (129, 200, 65), (3, 500, 4), (0, 4, 5), (40, 0, 40)]:
        for size in (100, 2**28):
            a, b = draw.integers(-size, size, (m, k)), draw.integers(-size, size, (k, n))
            assert (hard_negatives.multiply(a, b) == a @ b).all()


def test_negatives_equal_all_pairs(spark):
    draw = random.Random(2)
    rows = [(i, draw.randrange(4), [draw.randrange(-2, 9) / 8 for _ in range(6 if i % 11 else 4)]) for i in range(300)]
    odd = [(400, None, [1.0]), (401, 1, None), (402, 1, [1.0, None]), (403, 1, [math.nan]), (404, 1, [math.inf]), (None, 1, [1.0]), (410, 2, []),
           (420, 77, [1.0])]
    made = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, slot string").repartition(5)
    found = {tuple(r) for r in hard_negatives.mine(made, F.col("vec_id") % 10 == 0, block_anchors=7).collect()}
    sound, expected = rows + odd[-2:], set()

    def score(a, b):
        return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a[2], b[2]))
    for a in sound:
        if a[0] % 10 == 0:
            best = sorted((-score(a, p), p[0]) for p in sound if p[0] != a[0] and p[1] == a[1])[:5]
            for top, positive in best:
                other = sorted((-score(a, n), n[0]) for n in sound if n[1] != a[1] and -30 * top <= 100 * score(a, n) <= -90 * top)[:10]
                expected |= {(a[0], positive, i + 1, n, -top, -s) for i, (s, n) in enumerate(other)}
    assert expected and found == expected
    assert hard_negatives.mine(made, F.col("vec_id") < 0).count() == 0 and hard_negatives.mine(made.limit(0), F.lit(True)).count() == 0


def test_repeated_vectors(spark):
    made = spark.createDataFrame([(0, 1, [1.0]), (0, 1, [1.0]), (1, 1, [0.5]), (1, 1, [0.5]), (2, 2, [0.25]), (2, 2, [0.25])],
                                 "vec_id long, label int, embedding array<float>")
    found = hard_negatives.mine(made, F.col("vec_id") == 0).groupBy("positive_id", "negative_id").count().collect()
    assert [tuple(r) for r in found] == [(1, 2, 4)]


def test_seats_go_to_the_highest_quotients(spark):
    draw = random.Random(3)
    groups = [[draw.choice([0, 1, 5, draw.randrange(1000), draw.random()]) for _ in range(draw.randrange(1, 12))] for _ in range(40)]
    seats = [draw.choice([0, 1, 7, 100, 5000]) for _ in groups]
    made = spark.createDataFrame([(g, k, float(w), seats[g]) for g, ws in enumerate(groups) for k, w in enumerate(ws)], "g int, k int, weight double, seats long")
    found = {(r.g, r.k): r.quota for r in source_mix.apportion(made, ["g"], "k").collect()}
    for g, weights in enumerate(groups):
        quotas = [0] * len(weights)
        for _ in range(seats[g] if any(weights) else 0):
            quotas[max(range(len(weights)), key=lambda k: (weights[k] / (2 * quotas[k] + 1), -k))] += 1
        assert quotas == [found[g, k] for k in range(len(weights))]


@pytest.fixture(scope="module")
def texts(spark):
    draw = random.Random(4)
    rows = [(i, " \n".join(["word"] * draw.randrange(1, 600)), draw.choice(["ab", "B", "é", None, "z", "small"][:5 if i % 50 else 6]), "x") for i in range(1500)]
    rows += [(2000, None, "B", "x"), (2001, "", "empty", "x"), (2002, " \t", None, "x"), (2003, "word " * 50000, "long", "x"), (None, "no id", "B", "x"), (5, "again", "B", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target string")


def test_mix_meets_its_targets(texts, monkeypatch):
    monkeypatch.setattr(source_mix, "SHARD_ROWS", 100)
    found = source_mix.mix(texts).collect()
    sizes = {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        assert 0 <= r.taken <= 2 * r.size
        assert r.taken == r.copies * r.size + sum(s.last - s.first for s in r.spans) and all(0 <= s.first < s.last <= r.size for s in r.spans)
    assert len(found) == texts.count() and all(r.source_size == sizes[r.source] for r in found)
    weights = {s: [3, 1, 2][i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, rest = {}, 1.5 * sum(sizes.values())
    while True:
        level = rest / sum(w for s, w in weights.items() if s not in targets)
        if not (over := [s for s in weights if s not in targets and weights[s] * level > 2 * sizes[s]]):
            break
        for s in over:
            targets[s] = 2 * sizes[s]
            rest -= 2 * sizes[s]
    for s, size in sizes.items():
        target = targets.get(s, weights[s] * level)
        assert all(abs(r.target - target) < 1e-6 for r in found if r.source == s)
        assert abs(sum(r.taken for r in found if r.source == s) - target) <= source_mix.BLOCK_WORDS * (1 + len(found) // 100)
    assert sorted(found, key=str) == sorted(source_mix.mix(texts.repartition(7)).collect(), key=str)
    assert source_mix.mix(texts, seed=1).select("taken").collect() != [(r.taken,) for r in found]
    assert source_mix.mix(texts.limit(0)).count() == 0
    assert [r.taken for r in source_mix.mix(texts.filter("doc_id in (2000, 2001)")).collect()] == [0, 0]
