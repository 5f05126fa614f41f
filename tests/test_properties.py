"""Properties of the reach and scoring jobs on generated feeds."""

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohort_text.operators import groups as G
from cohort_text.operators import ingest as I
from cohort_text.operators import scoring as S
from cohort_text.operators import tokens as T

WORDS = ["red", "blue", "team", "win", ":)", "#go", "@ann", "http://x.io/A", "&amp;", "&gt;", "3.14", "é"]
post = st.tuples(st.sampled_from(["1", "2", "3", "4", "5", "6"]),
                 st.lists(st.sampled_from(WORDS), min_size=0, max_size=6).map(" ".join))


def _lines(spark, posts, repeat_first=0):
    # Made-up feed lines for the test.
    rows = []
    for i, (uid, text) in enumerate(posts + posts[:repeat_first]):
        value = json.dumps({"id_str": str(i), "text": text, "user": {"id_str": uid}})
        rows.append(("f", i + 1, dt.datetime(2016, 2, 1), value))
    return spark.createDataFrame(rows, "source_file string, line_no bigint, received_at timestamp, value string")


def _members(spark):
    return spark.createDataFrame([("1", 0), ("2", 0), ("3", 1), ("4", 2)], "user_id string, group_id int")


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(post, min_size=1, max_size=12), st.integers(min_value=0, max_value=5))
def test_repeated_lines_leave_reach_unchanged(spark, posts, repeats):
    members = _members(spark)
    def reach(lines):
        tok = T.tokenize_posts(I.extract_posts(lines))
        return sorted(map(tuple, T.token_reach(T.token_mentions(tok, members)).collect()))
    assert reach(_lines(spark, posts)) == reach(_lines(spark, posts, repeats))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(post, min_size=1, max_size=12))
def test_group_sums(spark, posts):
    members = _members(spark)
    extracted = I.extract_posts(_lines(spark, posts))
    per_group = G.posts_per_group(extracted, members).collect()
    assert sum(r.n_posts for r in per_group) == len(posts)
    mentions = T.token_mentions(T.tokenize_posts(extracted), members)
    reach = dict(map(tuple, T.token_reach(mentions).collect()))
    by_group = {}
    for r in T.group_token_reach(mentions).collect():
        by_group[r.token] = by_group.get(r.token, 0) + r.n_group_users
    assert by_group == reach
    pop = S.relative_popularity(T.group_token_reach(mentions), 1)
    totals = {}
    for r in pop.collect():
        assert r.score <= 0
        totals[r.token] = totals.get(r.token, 0.0) + 2 ** r.score
    assert all(math.isclose(v, 1.0) for v in totals.values())
