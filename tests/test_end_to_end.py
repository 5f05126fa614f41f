"""A tiny corpus run through the whole profile, with hand-derived expected values."""

import datetime as dt
import json
import math

import pytest

from cohort_text.operators import scoring as S
from cohort_text.operators import tokens as T
from cohort_text.plans import jobs
from cohort_text.plans.corpus import Corpus

# Made-up posts and users for the test.
POSTS = [("1", "red red team"), ("1", "red win"), ("2", "red team"), ("3", "blue team"),
         ("4", "blue win red"), ("5", "blue team solo")]


def _feed():
    rows = []
    for i, (uid, text) in enumerate(POSTS):
        f = "cap/a.jsonl" if i < 3 else "cap/b.jsonl"
        line = json.dumps({"id_str": str(100 + i), "text": text, "user": {"id_str": uid, "lang": "en"},
                           "created_at": "Mon Feb 01 07:12:45 +0000 2016"})
        rows.append((f, i + 1, dt.datetime(2016, 2, 1, 8, i), line))
    rows.append(("cap/b.jsonl", 10, dt.datetime(2016, 2, 1, 9), '{"limit":{"track":3}}'))
    rows.append(("cap/b.jsonl", 11, dt.datetime(2016, 2, 1, 9), '{"text":"trunc'))  # deliberately cut off
    return rows


@pytest.fixture()
def corpus(spark, table_folder):
    folder = table_folder(
        feed_lines=(_feed(), "source_file string, line_no bigint, received_at timestamp, value string"),
        user_groups=([("1", 0), ("2", 0), ("3", 1), ("4", 1), ("4", 1), ("9", None)],
                     "user_id string, group_id int"),
        keyword_sets=([("r", "red"), ("b", "blu"), ("both", "red"), ("both", "blue"), ("s", "solo")],
                      "label string, keyword string"),
        capture_manifest=([(" cap/a.jsonl\r",), ("cap/b.jsonl ",), ("",), ("cap/missing.jsonl",)], "path string"),
    )
    return Corpus(spark, folder, min_users=2, group_k=2), folder


def test_counts(corpus, spark):
    c, folder = corpus
    assert jobs.record_count(spark, folder).first().n_lines == 8
    assert c.posts.count() == 6
    assert jobs.unique_users(spark, folder).first().n_users == 5
    assert [tuple(r) for r in jobs.posts_per_group(spark, folder).collect()] == [(0, 3), (1, 2), (7, 1)]
    assert jobs.manifest_scan(spark, folder).count() == 8
    assert [r.path for r in jobs.manifest_unmatched_paths(spark, folder).collect()] == ["cap/missing.jsonl"]


def test_vocabulary_and_reach(corpus):
    c, _ = corpus
    assert T.vocabulary_size(c.mentions).first().n_tokens == 5
    assert c.frequent.count() == 4
    top = [(r.token, r.n_users) for r in T.top_tokens(c.frequent, 20).collect()]
    assert top == [("team", 4), ("blue", 3), ("red", 3), ("win", 2)]
    tf = {r.token: r.n_occurrences for r in T.term_frequency(c.tokenized).collect()}
    assert tf == {"red": 5, "team": 4, "blue": 3, "win": 2, "solo": 1}


def test_group_rankings(corpus):
    c, _ = corpus
    got = {(r.group_id, r.rank): (r.token, round(r.score, 4)) for r in c.ranking.collect()}
    assert got[(0, 1)] == ("red", round(math.log2(2 / 3), 4))
    assert got[(0, 2)] == ("team", -1.0)
    assert got[(1, 1)] == ("blue", round(math.log2(2 / 3), 4))
    assert got[(1, 2)] == ("win", -1.0)
    assert got[(7, 1)] == ("blue", round(math.log2(1 / 3), 4))
    assert got[(7, 2)] == ("team", -2.0)


def test_attribution(corpus):
    c, _ = corpus
    sub = {r.label: (r.group_id, r.score) for r in c.attribution().collect()}
    assert sub["r"][0] == 0 and sub["b"][0] == 1 and sub["both"][0] == 0
    assert sub["s"] == (7, S.NO_MATCH_SCORE)
    exact = {r.label: r.group_id for r in c.attribution(exact=True).collect()}
    assert exact["b"] == 7 and exact["r"] == 0


def test_affiliation_operator_matches_job_path(corpus):
    c, _ = corpus
    direct = S.affiliation(c.posts, c.memberships, c.keywords, min_users=2, k=2)
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, c.attribution().collect()))


# Group reach, total reach and four-decimal score of one token per group, as printed by
# an earlier run of this profile on a captured sample: (group, token, group reach, total, score).
PUBLISHED_SCORES = [
    (0, "i", 11, 192, -4.1255),
    (1, "?", 28, 210, -2.9069),
    (2, "and", 11, 288, -4.7105),
    (3, "of", 62, 292, -2.2356),
    (4, "on", 10, 195, -4.2854),
    (5, "the", 86, 623, -2.8568),
    (6, "!", 92, 269, -1.5479),
    (7, "you", 81, 191, -1.2376),
]


def test_scores_reproduce_published_values(spark):
    rows = []
    for g, token, n, total, _ in PUBLISHED_SCORES:
        rows.append((g, token, n))
        # the rest of the token's users, spread over another group so totals add up
        rows.append((g + 100, token, total - n))
    reach = spark.createDataFrame(rows, "group_id int, token string, n_group_users bigint")
    got = {(r.group_id, r.token): (r.n_users, round(r.score, 4))
           for r in S.relative_popularity(reach, 100).collect()}
    for g, token, n, total, score in PUBLISHED_SCORES:
        assert got[(g, token)] == (total, score)


# Ranked rows containing a candidate keyword, as printed by that earlier run's top-10
# per group: (group, token, score).
PUBLISHED_KEYWORD_ROWS = [
    (0, "bernie", -4.1699),
    (1, "sanders", -2.8838),
    (2, "bernie", -4.7549), (2, "sanders", -4.9542), (2, "donald", -5.0618),
    (3, "bernie", -1.8480), (3, "sanders", -2.1887),
    (4, "sanders", -3.9542),
    (5, "cruz", -2.3861),
    (6, "@realdonaldtrump", -1.1520), (6, "cruz", -1.4532),
    (7, "donald", -0.6422), (7, "sanders", -1.0282), (7, "trump", -1.1296), (7, "bernie", -1.2106),
]
# The three candidate keyword sets of that run.
CANDIDATE_KEYWORDS = [("sanders", "bernie"), ("sanders", "sanders"), ("cruz", "ted"),
                      ("cruz", "cruz"), ("trump", "donald"), ("trump", "trump")]


def test_attribution_of_published_rankings(spark):
    rows = [(g, i + 1, t, s) for i, (g, t, s) in enumerate(PUBLISHED_KEYWORD_ROWS)]
    ranking = spark.createDataFrame(rows, "group_id int, rank int, token string, score double")
    keywords = spark.createDataFrame(CANDIDATE_KEYWORDS, "label string, keyword string")
    got = {r.label: (r.group_id, r.score)
           for r in S.attribution(S.keyword_matches(ranking, keywords), keywords).collect()}
    assert got == {"sanders": (3, -1.8480), "cruz": (6, -1.4532), "trump": (6, -1.1520)}
