"""Text operators against plain-Python versions, exact round trips and held-out accuracy.
All texts are made up for the tests."""

import os
import random

import plain
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohort_text.llm import (decontaminate, language_id, license_scan, line_dedup, minmax_dedup, quality_grades, quality_outliers,
                             sentencepiece_codec, toxicity, url_filter)

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
DOCS = "doc_id long, text string, lang string, source string, kept string, Score string"
VOCABULARY = "river stone cloud meadow lantern copper violet harbor timber saddle window garden pepper silver thunder walnut".split()


def sentence(seed, n=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY) + str(draw.randrange(40)) for _ in range(n))


def odd_texts():
    """Nulls, empty and blank texts, repeats, one very long text and texts with odd signs."""
    base = sentence(1, 100)
    near = base.replace(base.split()[50], "changed", 1)
    return [None, "", "  \n\t ", "one", "Two words", base, base, near, base.upper(), "a▁b  c \u0000 \U0001f600\n\n", sentence(2, 40000),
            "x" * 70000, "MIT License, mit--license and the General Public\nLicense v3", "a b c a b c a b c\n# $ |\na b c\na b c", sentence(3, 100)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts; names of further columns clash with those of results."""
    return spark.createDataFrame([(i, t, None if i % 3 else "en", None, "x", "y") for i, t in enumerate(odd_texts())], DOCS)


def rows(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select("doc_id", *columns).collect()}


def test_near_duplicates_equal_all_pairs(spark, docs):
    texts = odd_texts() + [" ".join(sentence(4, 120).split()[i:i + 100]) for i in range(0, 20, 2)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows(minmax_dedup.near_duplicates(made), "n_shingles", "component_id", "kept")
    assert found == {i: (n, c, i == c) for i, (n, c) in plain.near_duplicates(enumerate(texts)).items()}
    repeated = minmax_dedup.near_duplicates(made.union(made).union(spark.createDataFrame([(None, "one")], made.schema))).collect()
    assert len(repeated) == 2 * len(texts) + 1
    assert [r.kept for r in repeated if r.doc_id is None] == [True]


def test_copies_near_the_limit_of_similarity(spark):
    """Copies of one text with one to four changed words each: some pairs are links, most aren't."""
    base, draw, texts = sentence(5, 100).split(), random.Random(5), []
    for i in range(80):
        words = list(base)
        for at in draw.sample(range(100), 1 + i % 4):
            words[at] = f"changed{i}"
        texts.append(" ".join(words[:100 - i % 3]))
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pairs = minmax_dedup.sharing_rare_shingles(made.select(F.col("doc_id").alias("id"), F.col("doc_id").alias("g"), "text"), 0.85)
    found = {tuple(sorted(r)) for r in pairs.collect()}
    sets = [{tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    links = {(i, j) for i in range(80) for j in range(i + 1, 80) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])}
    assert links and links <= found and len(found) < 80 * 79 / 4


def test_the_corpus_keeps_one_of_two_copies_with_two_changed_words(spark):
    """The texts share 86 of 106 shingles."""
    words = [f"{w}{i}" for i, w in enumerate(sentence(6, 100).split())]
    changed = ["changed" if i in (30, 60) else w for i, w in enumerate(words)]
    made = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(changed)), (2, sentence(7, 100))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.one_of_each_group(spark, made, "").collect()} == {0, 2}
    assert minmax_dedup.band_count(0.85) == 32 and minmax_dedup.band_count(0.8) == 56


def test_statistics_and_outliers(docs):
    found = rows(quality_outliers.judge_quality(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert found == {i: plain.statistics(t) for i, t in enumerate(odd_texts())}


def test_outliers_of_a_language_are_rejected(spark):
    # One text full of signs, and one with a sign at three of five words.
    texts = [sentence(i, 60 + i % 50) for i in range(300)] + [sentence(999, 80).replace(" ", "#$%&*| "), sentence(998, 80).replace(" ", "# ", 48)]
    made = spark.createDataFrame([(i, t, "en", f"s{i % 9}") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    kept = rows(quality_outliers.judge_quality(made), "kept")
    assert not kept[300][0] and not kept[301][0] and all(kept[i][0] for i in range(300))


def test_license_places_and_suppression(spark, docs):
    found = rows(license_scan.scan_licenses(docs), "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert found == {i: plain.license_places(t) for i, t in enumerate(odd_texts())}
    made = spark.createDataFrame([(0, "Under the GNU Lesser General Public License, version 3."), (1, "SPDX-License-Identifier: Apache-2.0")], "doc_id long, text string")
    assert rows(license_scan.scan_licenses(made), "labels", "score") == {0: ("gpl,lgpl-3.0", 0.9), 1: ("apache-2.0", 1.0)}


def test_keywords_hide_no_license(spark, monkeypatch):
    """The scan finds the same whether or not keywords choose the rules."""
    texts = {"Creative Commons Attribution 4.0 International License": "cc-by-4.0", "Released under the GPL": "gpl", "AGPL": "agpl",
             "GNU Lesser General Public License": "lgpl", "see eclipse.org/legal/epl-2.0": "epl-2.0", "see mozilla.org/MPL/2.0": "mpl-2.0",
             "General Public License v3": "gpl-3.0", "Expat License": "mit", "Attribution-ShareAlike 4.0": "cc-by-sa-4.0",
             "Attribution-NoDerivatives 4.0": "cc-by-nd-4.0", "openfontlicense.org": "ofl-1.1", "released into the public\ndomain": "unlicense",
             "CC BY 3.0": "cc-by-3.0", "people.freebsd.org/~phk": "beerware", "no notice at all": ""}
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows(license_scan.scan_licenses(made), "labels", "detections")
    assert all(label in found[i][0].split(",") for i, label in enumerate(texts.values()))
    every = [(rank, label, [""], pattern) for rank, label, _, pattern in license_scan.rules()]
    monkeypatch.setattr(license_scan, "rules", lambda: every)
    monkeypatch.setattr(license_scan, "any_rule", lambda table: [""])
    assert rows(license_scan.scan_licenses(made), "labels", "detections") == found


def test_url_rules_and_vocabulary(spark):
    urls = [None, "", "no scheme", "HTTP://A.Example.NET/en/x?q", "http://example.net", "http://x.net/", "https://b.example.com/de/1#a", "ftp://n.org/fr/",
            "http://essex.org/a", "http://casino.org/", "http://a.org/free-stuff", "http://a.org/free-bets", "http://\n.org/a"]
    made = spark.createDataFrame(list(enumerate(urls)), "doc_id long, url string")
    found = rows(url_filter.judge_urls(made), "host", "path", "rule", "verdict")
    for i, url in enumerate(urls):
        *rest, verdict = plain.url_rule(url)
        assert found[i] == (*rest, verdict or ("block" if i in (9, 11) else "allow"))


def test_harmless_addresses_pass(spark):
    urls = {"http://a.org/free-download": "allow", "http://a.org/docs/anti-spam": "allow", "http://a.org/sports/win-winner": "allow", "http://a.org/sex-sexy": "allow",
            "http://a.org/poker-bonus": "block",
            "http://a.org/nude/webcams": "block", "http://a.org/" + "x" * 100_000 + "/casino": "block"}
    made = spark.createDataFrame(list(enumerate(urls)) * 2, "doc_id long, url string")
    found = url_filter.judge_urls(made)
    assert found.count() == 2 * len(urls) and rows(found, "verdict") == {i: (v,) for i, v in enumerate(urls.values())}
    assert url_filter.judge_urls(made.limit(0)).count() == 0


def test_small_groups_are_judged_by_their_language(spark):
    """Ten texts of a rare source and ten of a rare language; one of each is full of signs."""
    made = [(i, sentence(i, 60 + i % 50), "en", "big") for i in range(200)] + [(200 + i, sentence(300 + i, 70), "en", "rare") for i in range(9)] \
        + [(220 + i, sentence(400 + i, 70), "xx", None) for i in range(9)] \
        + [(i, sentence(i, 80).replace(" ", "#$%&*| "), *where) for i, where in ((900, ("en", "rare")), (901, ("xx", None)))]
    found = rows(quality_outliers.judge_quality(spark.createDataFrame(made, "doc_id long, text string, lang string, source string")), "kept", "distance")
    assert all(found[i][1] is not None for i in found)
    assert {i for i, (kept, _) in found.items() if not kept} == {900, 901}


def test_pieces_equal_the_library_and_decode(docs):
    found = rows(sentencepiece_codec.decode(sentencepiece_codec.encode(docs, MODEL, chunk_chars=5000), MODEL), "piece_ids", "decoded")
    library = sentencepiece_codec.sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for i, text in enumerate(odd_texts()):
        assert found[i][1] == text
        assert found[i][0] == (None if text is None else library.encode(text)) or "▁" in text


def test_transfer_matrices_of_texts_without_spaces():
    with open(MODEL, "rb") as f:
        codec = sentencepiece_codec.Codec(f.read())
    draw = random.Random(1)
    for _ in range(100):
        text = " " + "".join(draw.choice(["the", "ing", "=", "22", "a", "é", "tion", "  "]) for _ in range(60))
        cuts = range(0, len(text), 23)
        over = sentencepiece_codec.crossings([codec.transfer(text, i, min(i + 23, len(text))) for i in cuts])
        parts = codec.encode([text[i + a:min(i + 23, len(text)) + b] for i, a, b in zip(cuts, over, over[1:])])
        assert sum(parts, []) == codec.model.encode(text[1:])


def test_reordered_benchmark_items_are_found(spark):
    item = sentence(7, 40).split()
    texts = [sentence(8) + " " + " ".join(item) + ".", " ".join(item[20:]) + " and, " + " ".join(item[:20]).upper(), " ".join(item[:25]), None, ""]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(5, " ".join(item)), (6, None), (None, "a b"), (7, "")], "item_id long, text string")
    assert rows(decontaminate.contained_items(made, bench), "items") == {0: ([5],), 1: ([5],), 2: ([],), 3: ([],), 4: ([],)}
    assert rows(decontaminate.contained_items(made, bench.limit(0)), "items")[0] == ([],)


def test_edit_distance():
    def slow(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a):
            row, last = [i + 1], row
            for j, y in enumerate(b):
                row.append(min(last[j] + (x != y), last[j + 1] + 1, row[j] + 1))
        return row[-1]
    draw = random.Random(2)
    for _ in range(500):
        a, b = ("".join(draw.choices("abc", k=draw.randrange(12))) for _ in "xy")
        assert line_dedup.edit_distance(a, b) == slow(a, b)


def test_repeated_lines_go_but_for_the_first(spark, docs):
    line, other = sentence(11, 40), sentence(12, 40)
    texts = [f"{line}\nshort one\n{other}", f"short one\n{line.upper()}  ", line.replace("river", "rover", 1) + "\nkeep this line of five words", None, ""]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert rows(line_dedup.drop_repeated_lines(made), "text") == {
        0: (texts[0],), 1: ("short one",), 2: ("keep this line of five words",), 3: (None,), 4: ("",)}
    assert line_dedup.drop_repeated_lines(docs).count() == len(odd_texts())


def test_lines_with_a_few_changed_words_are_linked(spark):
    """Pairs of lines with edit similarity of 0.8 to 0.95; nearly all must lose the second line."""
    draw, texts, similar = random.Random(21), [], []
    for i in range(200):
        words = [f"{draw.choice(VOCABULARY)}{draw.randrange(400)}" for _ in range(draw.randrange(10, 40))]
        changed = list(words)
        for at in draw.sample(range(len(words)), max(1, len(words) // 7)):
            changed[at] = f"{draw.choice(VOCABULARY)}{draw.randrange(400)}"
        a, b = " ".join(words), " ".join(changed)
        texts += [a, b]
        if line_dedup.edit_distance(a, b) <= 0.2 * max(len(a), len(b)):
            similar.append(2 * i + 1)
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = rows(line_dedup.drop_repeated_lines(made), "n_removed")
    assert len(similar) > 150 and sum(removed[i][0] for i in similar) >= 0.99 * len(similar)
    assert not any(n for i, (n,) in removed.items() if i not in similar)


def test_languages(spark, docs):
    words = {"aa": "kala vesi talo puu maa", "bb": "brzo trg krv prst vrt", "cc": "ouest eaux lieu yeux jeu"}
    made = spark.createDataFrame([(i, " ".join(random.Random(i).choices(words[x].split(), k=12)), x) for i in range(200) for x in [("aa", "bb", "cc")[i % 3]]],
                                 "doc_id long, text string, lang string")
    model = language_id.train(made.filter("doc_id < 150"))
    found = rows(language_id.identify(made.filter("doc_id >= 150"), model), "lang", "lang_pred")
    assert sum(a == b for a, b in found.values()) >= 48
    assert rows(language_id.identify(docs, model), "lang_pred")[1] == ("und",)
    assert language_id.train(made.limit(0)) is None and language_id.identify(docs, None).filter("rejected").count() == len(odd_texts())


def test_toxicity_is_blind_to_groups(spark, docs):
    # Toxic texts mention one group more often than others do.
    made = spark.createDataFrame([(i, sentence(i, 30) + (" horrid" if i % 4 == 0 else "") + (" muslim" if i % 4 == 0 or i % 16 == 1 else " fine"),
                                   int(i % 4 == 0)) for i in range(400)], "doc_id long, text string, toxic int")
    weights = toxicity.train(made)
    blind = {a: weights.get(toxicity.word_features(a)[0], 0.0) for a in ("muslim", "horrid")}
    assert abs(blind["muslim"]) < 0.2 * blind["horrid"]
    scored = rows(toxicity.score_texts(made, weights), "predicted", "toxic")
    assert all(a == b for a, b in scored.values())
    assert toxicity.score_texts(docs, toxicity.train(made.limit(0))).filter("predicted = 0").count() == len(odd_texts())


def test_grades_are_ordered(spark, docs):
    # Four grades by the share of loud words.
    made = spark.createDataFrame([(i, " ".join(w.upper() + "!!" if k % 4 >= i % 4 + 1 else w for k, w in enumerate(sentence(i, 40).split())), i % 4)
                                  for i in range(200)], "doc_id long, text string, grade int")
    model = quality_grades.train(made)
    assert list(model.thresholds) == sorted(model.thresholds)
    mean = {r.grade: r.e for r in quality_grades.grade_texts(made, model, 2).groupBy("grade").agg(F.avg("expected_grade").alias("e")).collect()}
    assert mean[0] < mean[1] < mean[2] < mean[3]
    assert quality_grades.grade_texts(docs, None).filter("kept").count() == len(odd_texts())


def test_grades_that_only_words_tell_apart(spark):
    """Loud texts are poor, those with one bad word are middling; judged are texts not learnt from."""
    made = spark.createDataFrame([(i, [sentence(i, 40).upper(), sentence(i, 39) + " horrid", sentence(i, 40)][i % 3], i % 3) for i in range(600)],
                                 "doc_id long, text string, grade int")
    model = quality_grades.train(made.filter("doc_id < 450"))
    found = rows(quality_grades.grade_texts(made.filter("doc_id >= 450"), model), "grade", "expected_grade")
    for grade in range(3):
        assert sum(round(e) == g for g, e in found.values() if g == grade) >= 45


@pytest.mark.parametrize("operator", [minmax_dedup.near_duplicates, quality_outliers.judge_quality, license_scan.scan_licenses, line_dedup.drop_repeated_lines,
                                      lambda d: sentencepiece_codec.encode(d, MODEL)])
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).count() == 0
