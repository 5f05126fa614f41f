"""Feed-level operators: redelivered posts, deletions, retweets, hashtags, mentions,
linked hosts, languages and keyword volume.

All counts are exact and come from hash aggregates; "distinct users per X" is computed
by de-duplicating (X, user) pairs first, so a very active author is one row per X.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohort_text.functions.time import utc_date
from cohort_text.operators.groups import assign_groups
from cohort_text.operators.joins import broadcast_if_bounded
from cohort_text.operators.scoring import distinct_keywords

POST_KEY = ("source_file", "line_no")


def distinct_posts(classified: DataFrame) -> DataFrame:
    """One row per post id: author and text of its earliest received line (ties by
    source_file, line_no), the number of lines carrying it and the first receipt."""
    posts = classified.filter(F.col("is_post") & F.col("post_id").isNotNull())
    order = F.struct("received_at", "source_file", "line_no")
    return posts.groupBy("post_id").agg(
        F.min_by(F.struct("user_id", "text"), order).alias("_first"),
        F.count(F.lit(1)).alias("n_lines"),
        F.min("received_at").alias("first_received_at"),
    ).select("post_id", "_first.user_id", "_first.text", "n_lines", "first_received_at")


def purge_deleted(posts: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """Posts (repeats kept) whose ``post_id`` no delete notice names; posts without an
    id stay.

    An anti join on post_id: the distinct deleted ids are the small side and Spark
    broadcasts them while their measured size allows; otherwise both sides are shuffled
    and adaptive execution splits the partition of a post id that many redelivered
    lines share.
    """
    return posts.join(deleted_ids.select("post_id").distinct(), "post_id", "left_anti") \
        .select("source_file", "line_no", "post_id", "user_id", "text")


def retweeters(details: DataFrame, memberships: DataFrame) -> DataFrame:
    """One row per (original_id, user_id) among retweets: the retweeter's group, the
    retweet lines and the least author id they name.  Lines are reduced before the join
    with memberships."""
    pairs = details.filter(F.col("original_id").isNotNull()).groupBy("original_id", "user_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("original_author_id").alias("author_id"))
    return assign_groups(pairs, memberships)


def retweet_reach_per_group(retweeters: DataFrame) -> DataFrame:
    """Per original post and group: its author and the group's distinct retweeters."""
    reach = retweeters.groupBy("original_id", "group_id").agg(
        F.min("author_id").alias("author_id"), F.count(F.lit(1)).alias("n_retweeters"))
    # An original has at most one row per group here.
    author = F.min("author_id").over(Window.partitionBy("original_id"))
    return reach.select("original_id", author.alias("author_id"), "group_id", "n_retweeters")


def top_retweeted(retweeters: DataFrame, k: int = 20) -> DataFrame:
    """Original posts retweeted by the most distinct users, with lines and groups."""
    per_group = retweeters.groupBy("original_id", "group_id").agg(
        F.count(F.lit(1)).alias("_users"), F.sum("n_lines").alias("_lines"))
    per_original = per_group.groupBy("original_id").agg(
        F.sum("_users").alias("n_retweeters"), F.sum("_lines").alias("n_lines"),
        F.count(F.lit(1)).alias("n_groups"))
    top = per_original.orderBy(F.desc("n_retweeters"), "original_id").limit(k)
    w = Window.orderBy(F.desc("n_retweeters"), "original_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "original_id",
                      "n_retweeters", "n_lines", "n_groups")


def _post_token_rows(tokenized: DataFrame, keep, *columns: str) -> DataFrame:
    """One row per post line and distinct kept token, with further ``columns`` of the post."""
    return tokenized.select(
        *POST_KEY, "user_id", *columns,
        F.explode(F.filter(F.array_distinct("tokens"), keep)).alias("token"))


def users_and_posts(rows: DataFrame, *keys: str) -> DataFrame:
    """Distinct authors and rows per key: rows are first reduced to one per (key,
    author) with their count, then counted per key, which avoids the row expansion a
    distinct count next to a plain count would need."""
    per_author = rows.groupBy(*keys, "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_author.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_users"),
                                         F.sum("_n").cast("bigint").alias("n_posts"))


def prefixed_token_reach(tokenized: DataFrame, prefix: str, name: str) -> DataFrame:
    """Per token starting with ``prefix`` and longer than it: distinct users and posts."""
    def keep(t):
        return t.startswith(prefix) & (F.length(t) > 1)

    rows = _post_token_rows(tokenized, keep).withColumnRenamed("token", name)
    return users_and_posts(rows, name)


URL_START = r"^[hH][tT][tT][pP][sS]?://"
HOST = r"^[hH][tT][tT][pP][sS]?://([^/?#:]*)"


def url_host_reach(tokenized: DataFrame) -> DataFrame:
    """Per linked host (lowercased): distinct users and posts with a URL token to it."""
    rows = tokenized.select(
        *POST_KEY, "user_id",
        F.explode(F.array_distinct(F.transform(
            F.filter("tokens", lambda t: t.rlike(URL_START)),
            lambda t: F.lower(F.regexp_extract(t, HOST, 1))))).alias("host"))
    return users_and_posts(rows.filter(F.length("host") > 0), "host")


def token_reach_by_language(tokenized_with_lang: DataFrame) -> DataFrame:
    """Distinct users per (author language, token), null language included."""
    pairs = (tokenized_with_lang
             .select("lang", "user_id", F.explode(F.array_distinct("tokens")).alias("token"))
             .distinct())
    return pairs.groupBy("lang", "token").agg(F.count(F.lit(1)).alias("n_users"))


def top_tokens_per_language(reach_by_lang: DataFrame, k: int = 10) -> DataFrame:
    """Each language's k tokens with the greatest reach, ties by token."""
    w = Window.partitionBy("lang").orderBy(F.desc("n_users"), F.asc("token"))
    return (reach_by_lang.select("lang", "token", "n_users",
                                 F.row_number().over(w).cast("int").alias("rank"))
            .filter(F.col("rank") <= k).select("lang", "rank", "token", "n_users"))


def keyword_volume_by_day(tokenized: DataFrame, keywords: DataFrame,
                          memberships: DataFrame) -> DataFrame:
    """Per (creation day, label, group): post lines using one of the label's keywords
    as a token, and their distinct authors.  Lines are reduced to one row per author, day
    and label before groups are attached."""
    kw = broadcast_if_bounded(distinct_keywords(keywords).withColumnRenamed("keyword", "token"))
    rows = tokenized.select(*POST_KEY, "user_id", utc_date(F.col("created_at")).alias("day"),
                            F.explode(F.array_distinct("tokens")).alias("token"))
    hits = rows.join(kw, "token").select(*POST_KEY, "user_id", "day", "label").distinct()
    per_author = hits.groupBy("user_id", "day", "label").agg(F.count(F.lit(1)).alias("_n"))
    return assign_groups(per_author, memberships).groupBy("day", "label", "group_id").agg(
        F.sum("_n").alias("n_posts"), F.count(F.lit(1)).alias("n_users"))


def mentions_of_posts(tokenized: DataFrame) -> DataFrame:
    """One row per post line and distinct mention token, with the ``name`` after its ``@``."""
    rows = _post_token_rows(tokenized, lambda t: t.startswith("@") & (F.length(t) > 1), "at")
    return rows.select(*POST_KEY, "at", F.col("token").alias("mention"), F.lower(F.substring("token", 2, 1 << 20)).alias("name"))


def shown_names(posts: DataFrame) -> DataFrame:
    """``(name, at, account_id)``: names that posts show for their author and, in a retweet, for the
    original's author.  Case doesn't matter in names."""
    own = posts.select(F.lower("screen_name").alias("name"), "at", F.col("user_id").alias("account_id"))
    quoted = posts.select(F.lower("original_author_name").alias("name"), "at", F.col("original_author_id").alias("account_id"))
    return own.union(quoted).filter("name is not null and account_id is not null")


def activity_totals(posts: DataFrame, memberships: DataFrame) -> DataFrame:
    """``(level, day, group_id, lang, n_posts, n_users)`` from ``posts(user_id, day, lang)``: one row per
    combination of values at each of the eight levels of subtotals; users are counted exactly.

    Posts are first reduced to one row per author, day and language, and each level to one row per
    author, so an author who posts every day still counts once a month.
    """
    parts = ["day", "group_id", "lang"]
    per_author = assign_groups(posts.groupBy("user_id", "day", "lang").agg(F.count(F.lit(1)).alias("_n")), memberships)
    levels = [[p for i, p in enumerate(parts) if level >> i & 1] for level in range(8)]
    names = F.array(*[F.when(F.grouping(p) == 0, p) for p in parts])
    users = per_author.groupingSets([[*level, "user_id"] for level in levels], *parts, "user_id").agg(
        F.array_join(names, ",").alias("level"), F.sum("_n").alias("_n"))
    return users.groupBy("level", *parts).agg(F.sum("_n").alias("n_posts"), F.count(F.lit(1)).alias("n_users")) \
        .withColumn("level", F.when(F.col("level") == "", "all").otherwise(F.col("level"))).select("level", *parts, "n_posts", "n_users")
