"""Prolific authors in joins, hours in other time zones, manifests, small feeds and sketches."""

import json

import pytest
from pyspark.sql import functions as F

from cohort_text.functions.time import utc_hour_start
from cohort_text.plans import jobs, learn

FEED = "source_file string, line_no bigint, received_at timestamp, value string"


def post(user, text):
    return json.dumps({"id_str": "1", "text": text, "user": {"id_str": user}})


@pytest.fixture()
def settings(spark):
    """Sets session options for one test."""
    before = {}

    def put(**options):
        for key, value in options.items():
            key = key.replace("__", ".")
            before.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)
    yield put
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("job", [jobs.assign_groups, jobs.split_by_membership, jobs.token_mentions])
def test_partition_of_a_prolific_author_is_split(spark, table_folder, settings, job):
    # Made-up posts: one author writes most of them.
    rows = [("f", i, None, post("hot" if i % 10 else str(i), f"word{i} again{i} once{i} more{i}")) for i in range(20000)]
    folder = table_folder(feed_lines=(rows, FEED), user_groups=([(str(i), i % 7) for i in range(0, 20000, 10)], "user_id string, group_id int"))
    settings(spark__sql__autoBroadcastJoinThreshold="-1", spark__sql__adaptive__autoBroadcastJoinThreshold="-1",
             spark__sql__adaptive__skewJoin__skewedPartitionThresholdInBytes="10k",
             spark__sql__adaptive__coalescePartitions__enabled="false",
             spark__sql__adaptive__skewJoin__skewedPartitionFactor="1.5", spark__sql__adaptive__advisoryPartitionSizeInBytes="10k")
    found = job(spark, folder)
    found.collect()
    assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()


def test_hours_are_those_of_utc(spark, settings):
    settings(spark__sql__session__timeZone="America/New_York")
    # Clocks in New York skip from 2:00 to 3:00 on this day.
    moment = spark.range(1).select(F.timestamp_seconds(F.lit(1457836200)).alias("t"))
    assert moment.select(F.unix_timestamp(utc_hour_start(F.col("t")))).first()[0] == 1457834400


def test_unlisted_files_are_not_read(spark, table_folder):
    rows = [(f, 1, None, post("u", "hi")) for f in ("a", "b", "c\u00a0")]
    folder = table_folder(feed_lines=(rows, FEED), capture_manifest=([(" a\r",), ("",), ("c",)], "path string"),
                          user_groups=([("u", 1)], "user_id string, group_id int"))
    assert [r.source_file for r in jobs.manifest_scan(spark, folder).collect()] == ["a"]
    assert {r.source_file for r in jobs.ingest_posts(spark, folder).collect()} <= {"a"}


def test_learning_from_very_small_feeds(spark, table_folder):
    rows = [("f", i, None, post(str(i), "good day")) for i in range(3)]
    folder = table_folder(feed_lines=(rows, FEED), user_groups=([("1", 4)], "user_id string, group_id int"))
    assert {(r.user_id, r.predicted_group) for r in learn.group_inference(spark, folder).collect()} == {("0", 4), ("1", 4), ("2", 4)}
    assert {r.mean_polarity for r in learn.sentiment_polarity(spark, folder).collect()} == {0.0}
