"""Streaming jobs: results after a stop and restart equal the batch results."""

import collections
import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from conftest import data_dir
from cohort_text.plans import jobs
from cohort_text.streaming import feed

SF = "sf0.001"


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    """The sf0.001 feed split into three capture files in receipt order, plus the other
    tables, in a fresh folder; the last file is held back until the restart."""
    src = data_dir(SF)
    folder = str(tmp_path_factory.mktemp("stream_in"))
    held = str(tmp_path_factory.mktemp("held_back"))
    lines = pq.read_table(os.path.join(src, "feed_lines.parquet")).sort_by("received_at")
    n = lines.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    for i in range(3):
        target = folder if i < 2 else held
        pq.write_table(lines.slice(cuts[i], cuts[i + 1] - cuts[i]),
                       os.path.join(target, f"feed_lines-{i:03d}.parquet"))
    for name in ("user_groups", "keyword_sets", "capture_manifest"):
        pq.write_table(pq.read_table(os.path.join(src, name + ".parquet")),
                       os.path.join(folder, name + ".parquet"))
    return folder, held


def _restart(staged, run, work):
    folder, held = staged
    run(folder, work)
    for f in os.listdir(held):
        if not os.path.exists(os.path.join(folder, f)):
            os.link(os.path.join(held, f), os.path.join(folder, f))
    return run(folder, work)


def test_posts_per_group_survives_restart(spark, staged, tmp_path):
    got = _restart(staged, lambda f, w: feed.run_posts_per_group(spark, f, w), str(tmp_path))
    expected = jobs.posts_per_group(spark, data_dir(SF))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_token_reach_survives_restart(spark, staged, tmp_path):
    got = _restart(staged, lambda f, w: feed.run_token_reach(spark, f, w), str(tmp_path))
    expected = jobs.token_reach(spark, data_dir(SF))
    assert dict(map(tuple, got.collect())) == dict(map(tuple, expected.collect()))


def test_rejected_lines_written_once(spark, staged, tmp_path):
    got = _restart(staged, lambda f, w: feed.run_rejected_lines(spark, f, w), str(tmp_path))
    expected = jobs.rejected_lines(spark, data_dir(SF), str(tmp_path / "batch"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_ingest_posts_survives_restart(spark, staged, tmp_path):
    got = _restart(staged, lambda f, w: feed.run_ingest_posts(spark, f, w), str(tmp_path))
    expected = jobs.distinct_posts(spark, data_dir(SF))
    got_rows = {r.post_id: (r.user_id, r.text, r.first_received_at, r.n_lines) for r in got.collect()}
    exp_rows = {r.post_id: (r.user_id, r.text, r.first_received_at, r.n_lines) for r in expected.collect()}
    assert got_rows == exp_rows


def test_change_log_compaction_keeps_the_table(spark, tmp_path):
    # Made-up batches for the test: counts per key as an update-mode stream emits them.
    log = feed.KeyedChangeLog(str(tmp_path / "t"), ["k"])
    schema = "k string, n bigint"
    log.write(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    log.write(spark.createDataFrame([("a", 3)], schema), 1)
    log.compact(spark, schema)
    log.write(spark.createDataFrame([("b", 5), ("c", 1)], schema), 2)
    got = {r.k: r.n for r in log.current(spark, schema).collect()}
    assert got == {"a": 3, "b": 5, "c": 1}
    log.compact(spark, schema)
    log.write(spark.createDataFrame([("a", 4)], schema), 3)
    assert {r.k: r.n for r in log.current(spark, schema).collect()} == {"a": 4, "b": 5, "c": 1}


def _post(post_id: str, created: str, received: str) -> tuple:
    # A made-up post line for the test.
    value = json.dumps({"id_str": post_id, "text": "#now", "created_at": created, "user": {"id_str": "u" + post_id}})
    return "a.json", int(post_id), dt.datetime.fromisoformat(received + "+00:00"), value


def test_a_post_from_the_future_closes_no_window(spark, tmp_path):
    batches = [[_post("1", "Sun Mar 13 02:10:00 +0000 2016", "2016-03-13T02:11:00"),
                _post("2", "Mon Mar 13 02:10:00 +0000 2017", "2016-03-13T02:12:00")],
               [_post("3", "Sun Mar 13 02:30:00 +0000 2016", "2016-03-13T02:31:00"),
                _post("1", "Sun Mar 13 02:10:00 +0000 2016", "2016-03-13T02:32:00"),
                _post("4", "Sun Mar 13 02:30:00 +0000 2016", "2016-03-13T05:01:00")]]
    members = spark.createDataFrame([("u1", 2), ("u3", 2)], "user_id string, group_id int")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, feed.FEED_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "in" / f"feed_lines-{i}.parquet"))
        stream = feed.read_feed_stream(spark, str(tmp_path / "in"))
        groups = feed.stream_hourly_group_activity(spark, stream, members, str(tmp_path / "groups"))
        tags = feed.stream_hourly_hashtag_reach(spark, stream, str(tmp_path / "tags"))
    hours = F.unix_timestamp("window_start").alias("s")
    this, next_year = (int(dt.datetime(y, 3, 13, 2, tzinfo=dt.timezone.utc).timestamp()) for y in (2016, 2017))
    assert {tuple(r) for r in groups.select(hours, "group_id", "n_posts", "n_users").collect()} == {
        (this, 2, 2, 2), (next_year, 7, 1, 1)}
    assert {tuple(r) for r in tags.select(hours, "hashtag", "n_users", "n_posts").collect()} == {
        (this, "#now", 2, 2), (next_year, "#now", 1, 1)}
    assert [r.post_id for r in feed.late_lines(spark, str(tmp_path / "groups")).collect()] == ["4"]
