"""User groups: the membership dimension and per-group post counts.

The raw membership table may repeat rows, list a user under two groups and carry null
groups.  :func:`load_memberships` keeps users with exactly one distinct non-null group;
users with two or more are *conflicting* and get no group, so they fall into the default
group like users that are not listed at all.

Membership is joined to posts with an ordinary equi-join on ``user_id``.  At scale the
membership table grows with the user base and is far too large to ship to every task by
hand; Spark broadcasts it only when its measured size is under the broadcast threshold
and otherwise shuffles both sides on ``user_id``, with adaptive execution splitting a hot
author's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_GROUP = 7


def _distinct_groups(user_groups: DataFrame) -> DataFrame:
    return (user_groups.filter(F.col("group_id").isNotNull())
            .groupBy("user_id")
            .agg(F.array_sort(F.collect_set("group_id")).alias("group_ids")))


def load_memberships(user_groups: DataFrame, user_col: str = "user_id",
                     group_col: str = "group_id") -> DataFrame:
    """One row (user_id, group_id) per user with exactly one distinct non-null group.

    ``user_groups`` is any table holding a user column and a group column (for example a
    CSV or JSON export); ids are compared as exact strings.  Collapsing is a single
    partial + final aggregation on user_id that keeps only the least and greatest group,
    so nothing per user grows with the data.
    """
    user_groups = user_groups.select(F.col(user_col).cast("string").alias("user_id"),
                                     F.col(group_col).cast("int").alias("group_id"))
    return (user_groups.filter(F.col("group_id").isNotNull())
            .groupBy("user_id")
            .agg(F.min("group_id").alias("group_id"), F.max("group_id").alias("_max"))
            .filter(F.col("group_id") == F.col("_max"))
            .select("user_id", "group_id"))


def membership_conflicts(user_groups: DataFrame) -> DataFrame:
    """Users listed under two or more distinct groups, with the sorted group list."""
    return _distinct_groups(user_groups).filter(F.size("group_ids") >= 2)


def assign_groups(df: DataFrame, memberships: DataFrame,
                  default_group: int = DEFAULT_GROUP) -> DataFrame:
    """Attach each row's ``group_id`` by ``user_id``; unknown users get the default.

    Row count is unchanged because memberships are unique on user_id.
    """
    m = memberships.select("user_id", F.col("group_id").alias("_group"))
    return (df.join(m, "user_id", "left")
            .select(*df.columns,
                    F.coalesce(F.col("_group"), F.lit(default_group)).alias("group_id")))


def split_by_membership(posts: DataFrame, memberships: DataFrame) -> DataFrame:
    """Posts flagged ``assigned`` when the author has a (non-conflicting) group."""
    m = memberships.select("user_id", F.lit(True).alias("_member"))
    return (posts.join(m, "user_id", "left")
            .select(*posts.columns,
                    F.coalesce(F.col("_member"), F.lit(False)).alias("assigned")))


def unique_users(posts: DataFrame) -> DataFrame:
    """Exact number of distinct authors."""
    return posts.agg(F.count_distinct("user_id").alias("n_users"))


def posts_per_group(posts: DataFrame, memberships: DataFrame,
                    default_group: int = DEFAULT_GROUP) -> DataFrame:
    """Post lines per group, ascending by group; empty groups give no row.

    Posts are counted per author first (partial aggregation absorbs a prolific author
    map-side), so only one row per author meets the membership join.
    """
    per_author = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    grouped = assign_groups(per_author, memberships, default_group)
    return (grouped.groupBy("group_id").agg(F.sum("_n").cast("bigint").alias("n_posts"))
            .orderBy("group_id"))


def membership_coverage(memberships: DataFrame, posts: DataFrame) -> DataFrame:
    """Per group in the membership table: members, members who post, and their posts.

    Posts are first reduced to one row per author (a partial aggregation before the
    shuffle), so the join with memberships moves one row per author, not per post.
    """
    per_author = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = memberships.join(per_author, "user_id", "left")
    return joined.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.count("_n").alias("n_active"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_posts"),
    )


def top_posters(posts: DataFrame, memberships: DataFrame, k: int = 20,
                default_group: int = DEFAULT_GROUP) -> DataFrame:
    """The k authors with the most post lines, ties by user_id, with rank 1..k.

    Counting is a partial + final aggregate per author; the top k is taken with a
    bounded sort (TakeOrderedAndProject) and only those k rows are joined to groups.
    """
    from pyspark.sql import Window
    per_user = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_posts"))
    top = assign_groups(per_user.orderBy(F.desc("n_posts"), "user_id").limit(k),
                        memberships, default_group)
    w = Window.orderBy(F.desc("n_posts"), "user_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "user_id", "group_id", "n_posts")
