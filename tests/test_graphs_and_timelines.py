"""Conversations, influence, sessions, names and totals against plain-Python versions.
All posts are made up for the tests."""

import datetime as dt
import itertools
import json
import math
import random

import numpy as np
import pytest

from cohort_text.operators import graphs
from cohort_text.plans import incremental, jobs

FEED = "source_file string, line_no bigint, received_at timestamp, value string"
START = dt.datetime(2016, 2, 1, tzinfo=dt.timezone.utc)
DAY_FORM = "%a %b %d %H:%M:%S +0000 %Y"


@pytest.fixture(scope="module")
def posts():
    """A feed of 600 posts by 40 authors who answer, retweet, rename themselves and repeat."""
    draw, out, names = random.Random(5), [], {f"u{i}": f"Name{i}" for i in range(40)}
    for i in range(600):
        user = f"u{min(draw.randrange(40), draw.randrange(40))}"
        if draw.random() < 0.05:
            names[user] = f"name{draw.randrange(40)}"
        at = START + dt.timedelta(seconds=draw.choice([0, 1799, 1800, 1801, 60, 7000]) + draw.randrange(12) * 1800 * draw.randrange(8))
        post = {"id_str": str(i), "text": f"hello @Name{draw.randrange(45)} and @name{draw.randrange(3)}", "created_at": at.strftime(DAY_FORM),
                "user": {"id_str": user, "screen_name": names[user], "lang": draw.choice(["en", "EN", None, 5])}}
        if draw.random() < 0.6:
            post["in_reply_to_status_id_str"] = draw.choice([str(draw.randrange(700)), str(draw.randrange(700)), str(i), None, 7])
            post["in_reply_to_user_id_str"] = draw.choice([f"u{draw.randrange(60)}", None])
        if draw.random() < 0.3 and out:
            original = draw.choice(out)
            post["retweeted_status"] = {"id_str": original["id_str"], "created_at": original["created_at"], "user": original["user"]}
        if draw.random() < 0.03:
            post["created_at"] = "yesterday"
        out.append(post)
    return out + out[100:130] + [{"id_str": "x", "text": "no user"}, {"limit": {"track": 1}}]


@pytest.fixture()
def folder(posts, table_folder):
    groups = [(f"u{i}", i % 5) for i in range(0, 40, 2)] + [("u2", 4), ("u4", None)]
    return table_folder(feed_lines=([("f", i, START, json.dumps(p)) for i, p in enumerate(posts)], FEED), user_groups=(groups, "user_id string, group_id int"))


def group_of(user):
    n = int(user[1:])
    return n % 5 if n % 2 == 0 and n != 2 else 7


def sound(posts):
    return [(i, p) for i, p in enumerate(posts) if "user" in p]


def created(post):
    try:
        return dt.datetime.strptime(post["created_at"], DAY_FORM)
    except ValueError:
        return None


def text_or_none(value):
    return value if isinstance(value, str) else None


def test_conversations(spark, folder, posts):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for _, p in sound(posts):
        target = text_or_none(p.get("in_reply_to_status_id_str"))
        if target and target != p["id_str"]:
            low, high = sorted((root(p["id_str"]), root(target)))
            parent[high] = low
    found = {}
    for _, p in sound(posts):
        if p["id_str"] in parent:
            found.setdefault(root(p["id_str"]), set()).add((p["id_str"], p["user"]["id_str"]))
    expected = {(c, len({i for i, _ in m}), len({u for _, u in m}), len({group_of(u) for _, u in m})) for c, m in found.items()}
    assert max(n for _, n, *_ in expected) > 5
    assert {tuple(r) for r in jobs.reply_conversations(spark, folder).collect()} == expected


def test_components_of_long_chains_and_stars(spark):
    edges = [(f"a{i:03}", f"a{i + 1:03}") for i in range(200)] + [("hub", f"h{i}") for i in range(300)] + [("self", "self")]
    random.Random(1).shuffle(edges)
    found = dict(tuple(r) for r in graphs.connected_components(spark.createDataFrame(edges, "a string, b string")).collect())
    assert found == {f"a{i:03}": "a000" for i in range(201)} | {x: "h0" for x in ["hub", *(f"h{i}" for i in range(300))]}


def test_influence_solves_its_equations(spark, folder, posts):
    links = set()
    for _, p in sound(posts):
        for target in (p.get("retweeted_status", {}).get("user", {}).get("id_str"), p.get("in_reply_to_user_id_str")):
            if isinstance(target, str) and target != p["user"]["id_str"]:
                links.add((p["user"]["id_str"], target))
    accounts = sorted({x for link in links for x in link})
    n, at = len(accounts), {x: i for i, x in enumerate(accounts)}
    passed = np.zeros((n, n))
    for a, b in links:
        passed[at[b], at[a]] = 1 / sum(x == a for x, _ in links)
    passed[:, passed.sum(axis=0) == 0] = 1 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    found = {r.user_id: r for r in jobs.account_influence(spark, folder).collect()}
    assert set(found) == set(accounts) and abs(sum(r.influence for r in found.values()) - 1) < 1e-9
    for x in accounts:
        assert abs(found[x].influence / exact[at[x]] - 1) < 1e-3
        assert found[x].n_linking == sum(b == x for _, b in links)


def test_no_step_of_influence_is_broadcast(spark, monkeypatch):
    plans, save = [], graphs._saved

    def seen(df, name):
        if name == "passed_on":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return save(df, name)
    monkeypatch.setattr(graphs, "_saved", seen)
    graphs.account_influence(spark.createDataFrame([("a", "b"), ("b", "c")], "user_id string, target_id string"))
    assert plans and all("SortMergeJoin" in p and "Broadcast" not in p for p in plans)


def test_no_links_no_influence(spark):
    assert graphs.account_influence(spark.createDataFrame([("a", "a")], "user_id string, target_id string")).count() == 0


def test_sessions(spark, folder, posts):
    expected = set()
    moments = sorted({(p["user"]["id_str"], created(p), p["id_str"]) for _, p in sound(posts) if created(p)})
    for user, mine in itertools.groupby(moments, key=lambda x: x[0]):
        sessions = []
        for _, at, post in mine:
            if not sessions or (at - sessions[-1][-1][0]).total_seconds() >= 1800:
                sessions.append([])
            sessions[-1].append((at, post))
        expected |= {(user, s[0][0], s[-1][0], len({p for _, p in s})) for s in sessions}
    assert len(expected) > 60
    assert {tuple(r) for r in jobs.posting_sessions(spark, folder).collect()} == expected


def test_names_belong_to_who_bore_them(spark, folder, posts):
    shown = []
    for _, p in sound(posts):
        for user in (p["user"], p.get("retweeted_status", {}).get("user")):
            if user and created(p):
                shown.append((user["screen_name"].lower(), created(p), user["id_str"]))
    expected = set()
    for i, p in sound(posts):
        for name in {w.lower() for w in p["text"].split() if w.startswith("@")} if created(p) else ():
            past = [(at, user) for n, at, user in shown if n == name[1:] and at <= created(p)]
            latest = max((at for at, _ in past), default=None)
            expected.add(("f", i, name, min((u for at, u in past if at == latest), default=None)))
    found = [tuple(r) for r in jobs.mentioned_accounts(spark, folder).collect()]
    assert len({a for *_, a in expected}) > 20 and len(found) == len(expected) and set(found) == expected


def test_totals_of_every_level(spark, folder, posts):
    rows = [(created(p) and created(p).date(), group_of(p["user"]["id_str"]), text_or_none(p["user"]["lang"]), p["user"]["id_str"]) for _, p in sound(posts)]
    expected = {}
    for keep in itertools.product([True, False], repeat=3):
        level = ",".join(n for n, k in zip(("day", "group_id", "lang"), keep) if k) or "all"
        for *values, user in rows:
            expected.setdefault((level, *(v if k else None for v, k in zip(values, keep))), []).append(user)
    found = jobs.activity_totals(spark, folder).collect()
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == {(*k, len(u), len(set(u))) for k, u in expected.items()}


def test_delays_of_merged_days(spark, folder, posts, tmp_path):
    expected = {}
    for _, p in sound(posts):
        if "retweeted_status" in p:
            before, at = created(p["retweeted_status"]), created(p)
            delay = (at - before).total_seconds() if before and at and at >= before else None
            expected.setdefault(group_of(p["user"]["id_str"]), []).append(delay)
    for _ in range(2):
        found = {r.group_id: r for r in jobs.retweet_delays(spark, folder, str(tmp_path / "store")).collect()}
        assert set(found) == set(expected)
        for group, delays in expected.items():
            known, r = sorted(d for d in delays if d is not None), found[group]
            assert (r.n_retweets, r.n_without_delay) == (len(known), len(delays) - len(known))
            for q, value in ((0.5, r.median_seconds), (0.9, r.p90_seconds)):
                assert sum(d < value for d in known) <= (q + 0.02) * len(known) and sum(d <= value for d in known) >= (q - 0.02) * len(known)


def test_delays_stored_on_different_days(spark, tmp_path):
    """Three days of 2,000 retweets each, added one after another and then again."""
    draw, rows = random.Random(6), []
    for i in range(6000):
        day, delay = START + dt.timedelta(days=i // 2000), int(draw.expovariate(1 / 3000))
        post = {"id_str": str(i), "text": "RT", "user": {"id_str": "u"}, "created_at": (START + dt.timedelta(seconds=delay)).strftime(DAY_FORM),
                "retweeted_status": {"created_at": START.strftime(DAY_FORM)}}
        rows.append(("f", i, day, json.dumps(post), delay))
    lines = spark.createDataFrame([r[:4] for r in rows], FEED)
    members = spark.createDataFrame([], "user_id string, group_id int")
    store = incremental.DelayStore(spark, str(tmp_path))
    for days in ([START.date()], None, None):
        store.apply(lines, members, days)
    (found,), delays = store.delays().collect(), sorted(r[4] for r in rows)
    assert store.summaries().count() == 3 and found.n_retweets == 6000
    for q, value in ((0.5, found.median_seconds), (0.9, found.p90_seconds)):
        assert abs(sum(d <= value for d in delays) / 6000 - q) < 0.02


def test_phrases_stand_out_from_frequent_words(spark, table_folder):
    draw, used = random.Random(7), {}
    words = ["the", "of", "and", *(f"w{i}" for i in range(30))]
    rows = []
    for i in range(1500):
        text = [draw.choice(words[:3]) if draw.random() < 0.5 else draw.choice(words) for _ in range(12)]
        if i % 5 == 0:
            text[4:4] = ["golden", "harbour"]
        user = f"u{i % 700}"
        rows.append(("f", i, START, json.dumps({"text": " ".join(text), "user": {"id_str": user}})))
        for pair in zip(text, text[1:]):
            used.setdefault(pair, set()).add(user)
    n = {pair: len(users) for pair, users in used.items()}
    total, expected = sum(n.values()), {}
    for (x, y), seen in n.items():
        a, b = sum(v for p, v in n.items() if p[0] == x), sum(v for p, v in n.items() if p[1] == y)
        cells = [(seen, a * b), (a - seen, a * (total - b)), (b - seen, (total - a) * b), (total - a - b + seen, (total - a) * (total - b))]
        score = 2 * sum(o * math.log(o * total / e) for o, e in cells if o)
        if seen >= 100 and seen * total > a * b and score >= 10.83:
            expected[x, y] = (seen, round(score, 6))
    found = jobs.token_phrases(spark, table_folder(feed_lines=(rows + rows[:50], FEED))).orderBy("score", ascending=False).collect()
    assert {(r.first_token, r.second_token): (r.n_users, round(r.score, 6)) for r in found} == expected
    assert (found[0].first_token, found[0].second_token) == ("golden", "harbour")
