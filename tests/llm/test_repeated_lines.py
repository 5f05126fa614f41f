"""Removal of repeated lines against a comparison of all lines.  All texts are made up for the tests."""

import glob
import random
import time

import numpy as np
import pytest

from cohort_text.llm import line_dedup
from cohort_text.llm.rows import _passing, saved

WORDS = "river stone cloud meadow lantern copper violet harbor timber saddle window garden pepper silver thunder walnut".split()


def line(draw, n):
    return " ".join(draw.choice(WORDS) + str(draw.randrange(300)) for _ in range(n))


def test_removal_equals_a_comparison_of_all_lines(spark):
    draw, lines = random.Random(1), []
    for _ in range(60):
        words = line(draw, draw.randrange(6, 40)).split()
        for _ in range(draw.randrange(1, 5)):
            copy = [w if draw.random() > 0.06 else line(draw, 1) for w in words]
            lines.append(draw.choice([" ", "  ", "\t"]).join(copy))
    draw.shuffle(lines)
    texts = ["\n".join(lines[i:i + 5]) for i in range(0, len(lines), 5)]
    flat = [(i, k, " ".join(x.lower().split())) for i, t in enumerate(texts) for k, x in enumerate(t.split("\n"))]
    group = list(range(len(flat)))
    for a, (*_, x) in enumerate(flat):
        for b, (*_, y) in enumerate(flat[:a]):
            if line_dedup.edit_distance(x, y) <= 0.2 * max(len(x), len(y)) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    expected = {i: [] for i in range(len(texts))}
    for n, (i, k, _) in enumerate(flat):
        if group[n] == n:
            expected[i].append(texts[i].split("\n")[k])
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(made).collect()}
    assert 60 <= sum(map(len, expected.values())) < len(flat)
    assert found == {i: "\n".join(x) for i, x in expected.items()}


def test_repeated_ids_lose_no_line_of_their_own(spark):
    draw = random.Random(2)
    shared, own, other = line(draw, 12), line(draw, 12), line(draw, 12)
    rows = [(1, shared), (2, f"{own}\n{shared}"), (2, f"{other}\nshort"), (2, None), (2, own[:3]), (3, f"{shared}\n{own}"), (3, f"{shared}\n{own}"), (None, shared)]
    made = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, number string, `row` string")
    found = sorted(((r.doc_id, r.text, r.n_removed) for r in line_dedup.drop_repeated_lines(made).collect()), key=str)
    assert found == sorted([(1, shared, 0), (2, own, 1), (2, f"{other}\nshort", 0), (2, None, 0), (2, own[:3], 0), (3, "", 2), (3, "", 2), (None, shared, 0)], key=str)


def test_long_lines_without_spaces_and_very_long_words(spark):
    sign = "".join(chr(0x4E00 + random.Random(3).randrange(3000) + i) for i in range(60))
    giant = "x" * 3_000_000
    texts = [sign, f"first\n{sign}", sign[:30], sign[:30], f"{giant}\n{giant} and more", f"a {giant}b\n{giant}"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(made).select("doc_id", "text").collect()}
    assert [found[i] for i in range(4)] == [sign, "first", sign[:30], sign[:30]]
    assert found[4].split("\n")[0] == giant and giant not in found[5].split("\n")[1:]


def test_lines_that_share_words_with_many_others(spark):
    """A thousand unlike lines begin alike; two of them are copies of each other."""
    draw = random.Random(4)
    texts = [f"notice of the committee number {line(draw, 12)}" for _ in range(1000)]
    texts += [texts[500] + " indeed", texts[700].replace("notice", "notes")]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.drop_repeated_lines(made).filter("n_removed > 0").collect()} == {1000, 1001}


@pytest.mark.parametrize("block_lines", [line_dedup.BLOCK_LINES, 40])
def test_similar_lines_meet_among_many_others_of_the_same_words(spark, monkeypatch, block_lines):
    """All lines hold the same words in orders of their own, so each shares its buckets with all others;
    five lines have a copy in which the remaining words are misspelt."""
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", block_lines)
    draw, texts = random.Random(5), []
    for i in range(300):
        words = [*WORDS, f"numeral{i}x"]
        draw.shuffle(words)
        texts.append(" ".join(words))
    texts += [texts[i].replace("numeral", "numerals") for i in range(100, 200, 20)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.drop_repeated_lines(made).filter("n_removed > 0").collect()} == set(range(300, 305))


def test_lines_ruled_out_by_their_pieces_are_never_similar():
    draw, ruled_out = random.Random(6), 0
    for _ in range(2000):
        a = line(draw, draw.randrange(1, 12))
        b = list(a if draw.random() < 0.7 else line(draw, 8))
        for _ in range(draw.randrange(len(a) // 3)):
            b[draw.randrange(len(b))] = draw.choice(["", "e", "xy", " "])
        b = "".join(b) + "end"
        limit = int(0.2 * max(len(a), len(b)))
        if line_dedup.too_different(line_dedup._pieces(a), np.sort(line_dedup._pieces(b)), limit):
            ruled_out += 1
            assert line_dedup.edit_distance(a, b) > limit
    assert ruled_out > 200


def test_tables_of_buckets_are_removed_after_their_last_use(spark, monkeypatch):
    """They take more space than the texts, so they must not lie beside later tables."""
    left = []

    def watched(df, name, lasting=False):
        if name == "removed":
            left.extend(path.rsplit("/", 1)[1].rsplit("-", 1)[0] for path in _passing.get())
        return saved(df, name, lasting)
    monkeypatch.setattr(line_dedup, "saved", watched)
    draw = random.Random(8)
    texts = [line(draw, 12) for _ in range(20)]
    made = spark.createDataFrame(list(enumerate(texts + texts[:5])), "doc_id long, text string")
    assert line_dedup.drop_repeated_lines(made).filter("n_removed > 0").count() == 5
    assert "distinct_lines" in left and not {"lines", "shared", "ends", "crowded", "pairs", "line_texts"} & set(left)


def test_lines_with_few_words_in_common_are_not_worth_comparing():
    """Half of the lines are copies with one word in eight changed.  Pairs of all lines are looked at."""
    draw = random.Random(9)
    lines = [line(draw, 24).split() for _ in range(300)]
    lines += [[w if draw.random() > 1 / 8 else line(draw, 1) for w in x] for x in lines]
    found = dict(zip(("number", "key", "size", "sim", *line_dedup.MARKS), line_dedup._line_rows()(["\n".join(map(" ".join, lines))]), strict=False))
    _, key, size, *sketches = (c.flatten().to_numpy() for c in found.values())
    same = np.zeros(len(key), np.int64)
    left, right = line_dedup._near_pairs([same] * 4, key, key, size, *(c.view(np.uint64) for c in sketches))
    pairs = {frozenset(p) for p in zip(left.tolist(), right.tolist(), strict=True)}
    copies = {frozenset(p) for p in zip(key[:300].tolist(), key[300:].tolist(), strict=True) if p[0] != p[1]}
    assert copies <= pairs and len(pairs) < 2 * len(copies)


def test_saved_tables_leave_no_shuffle_files(spark):
    def files():
        folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
        return {f for folder in folders for f in glob.glob(f"{folder}/*/shuffle_*.data")}
    before = files()
    saved(spark.range(1000).selectExpr("id % 100 as k").groupBy("k").count(), "counts")
    for _ in range(50):
        if not (left := files() - before):
            break
        time.sleep(0.1)
    assert not left
