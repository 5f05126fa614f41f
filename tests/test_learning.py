"""Learning jobs: held-out accuracy, cluster coverage and sentiment direction."""

import json

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from cohort_text.plans import jobs, learn


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_group_inference_beats_majority(spark, sf):
    folder = data_dir(sf)
    report = learn.group_inference_report(spark, folder).first()
    assert report.n_heldout > 0
    assert report.heldout_accuracy >= 1.5 * report.majority_share
    pred = learn.group_inference(spark, folder)
    authors = jobs.unique_users(spark, folder).first().n_users
    assert pred.count() == authors == pred.select("user_id").distinct().count()
    groups = {r.group_id for r in jobs.load_memberships(spark, folder).select("group_id").distinct().collect()}
    assert {r.predicted_group for r in pred.select("predicted_group").distinct().collect()} <= groups


def test_user_clustering_covers_every_author(spark):
    folder = data_dir("sf0.001")
    clusters = learn.user_clustering(spark, folder, k=3)
    assert clusters.count() == jobs.unique_users(spark, folder).first().n_users
    assert clusters.agg(F.min("cluster"), F.max("cluster")).first() in [(0, 2), (0, 1), (0, 0)]


def test_sentiment_counts_every_post(spark):
    folder = data_dir("sf0.01")
    out = learn.sentiment_polarity(spark, folder).collect()
    assert sum(r.n_posts for r in out) == jobs.extract_posts(spark, folder).count()
    assert all(-1.0 <= r.mean_polarity <= 1.0 for r in out)


FEED = "source_file string, line_no bigint, received_at timestamp, value string"


def _made_up(texts):
    """Made-up posts, one per author; even authors are in group 0, odd ones in group 1."""
    rows = [("f", i, None, json.dumps({"id_str": str(i), "text": text, "user": {"id_str": str(i)}})) for i, text in enumerate(texts)]
    return {"feed_lines": (rows, FEED), "user_groups": ([(str(i), i % 2) for i in range(len(texts))], "user_id string, group_id int")}


def test_authors_of_one_vocabulary_share_a_cluster(spark, table_folder):
    words = ["garden tulip spade compost seed", "engine gearbox piston clutch tyre"]
    folder = table_folder(**_made_up([words[i % 2] for i in range(200)]))
    found = {(r.cluster, int(r.user_id) % 2) for r in learn.user_clustering(spark, folder, k=2).collect()}
    assert len(found) == 2 and len({c for c, _ in found}) == 2


def test_happy_posts_score_above_sad_ones(spark, table_folder):
    texts = [["lovely sunny day", "awful broken train"][i % 2] + ([" :)", " :("][i % 2] if i % 4 < 2 else "") for i in range(400)]
    found = {r.group_id: r.mean_polarity for r in learn.sentiment_polarity(spark, table_folder(**_made_up(texts))).collect()}
    assert found[0] > 0.3 and found[1] < -0.3
