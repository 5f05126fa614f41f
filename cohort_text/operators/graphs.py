"""Graphs of accounts and posts: connected components and influence.

Both searches repeat one join and one aggregation until nothing is left to do.  Every step is
written to shared storage, so that a lost executor costs one step and plans stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_text.plans.storage import work_dir, write_table


def _saved(df: DataFrame, name: str) -> DataFrame:
    return write_table(df, work_dir(df.sparkSession, name))


def _moved_to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges ``(a, b)``, a > b, after the larger (or the smaller) neighbours of every node, and in
    the second case the node itself, were linked to the smallest id around it instead."""
    if larger:
        near = edges.union(edges.select("b", "a")).toDF("u", "v")
    else:
        near = edges.toDF("u", "v")
    # Written before the join, so that the partitions of a node with many neighbours can be split.
    lowest = _saved(near.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("m")), "lowest")
    moved = near.join(lowest, "u")
    moved = moved.filter("v > u").select("v", "m") if larger else moved.select("v", "m").union(lowest.select("u", "m"))
    return moved.toDF("a", "b").filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _is_settled(edges: DataFrame) -> bool:
    """Whether every id has one smaller neighbour at most, and that one has none."""
    ends = edges.selectExpr("a as id", "1 as up", "0 as down").union(edges.selectExpr("b", "0", "1"))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.sum("down").alias("down")) \
        .filter("up > 1 or up = 1 and down > 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges(a, b)``; the component is the smallest id that
    edges reach, in either direction.

    Ids may be strings or numbers.  Edges from an id to itself are ignored, so an id without
    others has no row.  Each pass roughly squares how far an id sees, so few are needed.
    """
    edges = _saved(edges.toDF("a", "b").filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _is_settled(edges):
        edges = _saved(_moved_to_smallest(_saved(_moved_to_smallest(edges, True), "edges"), False), "edges")
    return edges.toDF("id", "component").union(edges.select("b", "b").distinct())


def reply_conversations(replies: DataFrame, posts: DataFrame, memberships: DataFrame, default_group: int) -> DataFrame:
    """``(conversation_id, n_posts, n_users, n_groups)`` from ``replies(post_id, reply_to_id)`` and
    ``posts(post_id, user_id)``.

    Posts joined by replies, over any number of steps, form a conversation, named by its least
    post id.  Replied posts that were not captured join conversations but aren't counted.
    """
    places = _saved(connected_components(replies.select("post_id", "reply_to_id")).toDF("post_id", "conversation_id"), "conversations")
    said = _saved(posts.select("post_id", "user_id").distinct().join(places, "post_id"), "conversation_posts")
    sizes = said.select("conversation_id", "post_id").distinct().groupBy("conversation_id").agg(F.count(F.lit(1)).alias("n_posts"))
    users = said.select("conversation_id", "user_id").distinct().join(memberships, "user_id", "left") \
        .groupBy("conversation_id", F.coalesce("group_id", F.lit(default_group)).alias("group_id")).agg(F.count(F.lit(1)).alias("n"))
    groups = users.groupBy("conversation_id").agg(F.sum("n").alias("n_users"), F.count(F.lit(1)).alias("n_groups"))
    return sizes.join(groups, "conversation_id").select("conversation_id", "n_posts", "n_users", "n_groups")


def account_influence(links: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """``(user_id, n_linking, influence)`` for every account in ``links(user_id, target_id)``.

    An account passes on ``damping`` of its influence, in equal parts to all it links to; the
    rest, and all of those that link to nobody, is shared out evenly.  Influence sums to 1.

    The even share only scales the result, so each account starts with 1 and what it receives is
    passed on until all that is still under way, to the end of time, is below ``tolerance``.
    As no account has less than 1, no result is off by a greater share than about that.
    """
    links = _saved(links.select("user_id", "target_id").filter("user_id <> target_id").distinct(), "links")
    degrees = links.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_links"))
    # Written, so that the links of a very active account can be split in the join of each step.
    shares = _saved(links.join(degrees, "user_id").select("user_id", "target_id", (damping / F.col("n_links")).alias("share")), "shares")
    accounts = _saved(links.select("user_id").union(links.select("target_id")).distinct(), "accounts")
    moving, steps = accounts.withColumn("amount", F.lit(1.0)), []
    while True:
        # Merged, as a broadcast would send every step's amounts through the driver.
        moving = _saved(shares.join(moving.hint("merge"), "user_id").groupBy("target_id").agg(F.sum(F.col("share") * F.col("amount")).alias("amount"))
                        .withColumnRenamed("target_id", "user_id"), "passed_on")
        steps.append(moving.inputFiles())
        if (moving.agg(F.sum("amount")).first()[0] or 0.0) / (1 - damping) <= tolerance:
            break
    files = [f for step in steps for f in step]
    received = links.sparkSession.read.schema(moving.schema).parquet(*files).groupBy("user_id").agg(F.sum("amount").alias("amount"))
    linking = links.groupBy("target_id").agg(F.count(F.lit(1)).alias("n_linking")).withColumnRenamed("target_id", "user_id")
    scored = _saved(accounts.join(received, "user_id", "left").join(linking, "user_id", "left").select(
        "user_id", F.coalesce("n_linking", F.lit(0)).alias("n_linking"), (1 + F.coalesce("amount", F.lit(0.0))).alias("amount")), "scored")
    total = scored.agg(F.sum("amount")).first()[0]
    return scored.select("user_id", "n_linking", (F.col("amount") / F.lit(total)).alias("influence"))
