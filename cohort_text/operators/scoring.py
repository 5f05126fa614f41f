"""Group scoring: which frequent tokens characterise each group, and which group each
keyword set points to.

The relative popularity of token t in group g is ``log2(n_group_users / n_users)``: the
base-2 log of the group's share of the token's users (always <= 0; group sizes are not
normalised).  Each group's top-k tokens by that score form its ranking, and a keyword
set is attributed to the group whose ranked tokens best match one of its keywords.

All of this is one lazy plan: a hash aggregate on (group, token), a semi join with the
frequent tokens, a per-group ranking window that Spark plans with a group limit, and a
join of the small ranking with the keyword table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohort_text.operators.groups import DEFAULT_GROUP
from cohort_text.operators.joins import broadcast_if_bounded, fits_broadcast

# Score reported for a keyword set that no ranked token matches.
NO_MATCH_SCORE = -100.0


def relative_popularity(group_reach: DataFrame, min_users: int = 100) -> DataFrame:
    """(group_id, token, n_group_users, n_users, score) for every frequent token.

    A token's total reach is the sum of its group reaches, taken with a window over the
    token: each token has at most one row per group, so the window never holds more
    than the number of groups and needs no join with a separately computed total.
    """
    total = F.sum("n_group_users").over(Window.partitionBy("token"))
    with_total = group_reach.select("group_id", "token", "n_group_users",
                                    total.cast("bigint").alias("n_users"))
    return with_total.filter(F.col("n_users") >= min_users).select(
        "group_id", "token", "n_group_users", "n_users",
        F.log2(F.col("n_group_users") / F.col("n_users")).alias("score"))


def top_tokens_per_group(popularity: DataFrame, k: int = 10) -> DataFrame:
    """Each group's k highest-scoring tokens (ties by token), ranked 1..k."""
    w = Window.partitionBy("group_id").orderBy(F.desc("score"), F.asc("token"))
    return (popularity.select("group_id", "token", "score",
                              F.row_number().over(w).cast("int").alias("rank"))
            .filter(F.col("rank") <= k)
            .select("group_id", "rank", "token", "score"))


def distinct_keywords(keywords: DataFrame) -> DataFrame:
    """Distinct (label, keyword) pairs without nulls."""
    return keywords.select("label", "keyword").dropna().distinct()


def keyword_matches(ranking: DataFrame, keywords: DataFrame, exact: bool = False,
                    default_group: int = DEFAULT_GROUP) -> DataFrame:
    """Pairs of (label, keyword) and ranked rows of groups other than the default whose
    token contains the keyword (or equals it when ``exact``).

    The ranking holds at most k rows per group, so the containment test is a
    broadcast nested-loop join: the keyword list is broadcast when its size is checked
    to be small, otherwise the ranking is.  Exact matching is an ordinary equi-join.
    """
    ranked = ranking.filter(F.col("group_id") != default_group)
    kw = distinct_keywords(keywords)
    if exact:
        joined = ranked.join(broadcast_if_bounded(kw), F.col("token") == F.col("keyword"))
    else:
        cond = F.col("token").contains(F.col("keyword"))
        if fits_broadcast(kw):
            joined = ranked.join(F.broadcast(kw), cond)
        else:
            joined = kw.join(F.broadcast(ranked), cond)
    return joined.select("label", "keyword", "group_id", "token", "score")


def attribution(matches: DataFrame, keywords: DataFrame,
                default_group: int = DEFAULT_GROUP) -> DataFrame:
    """Per distinct label: the best matching score and its group (ties to the lowest
    group); a label without any match gets the default group and score -100."""
    best = matches.groupBy("label").agg(
        F.max("score").alias("_score"),
        F.min_by("group_id", F.struct(-F.col("score"), F.col("group_id"))).alias("_group"))
    labels = keywords.select("label").dropna().distinct()
    return (labels.join(best, "label", "left")
            .select("label",
                    F.coalesce("_group", F.lit(default_group)).cast("int").alias("group_id"),
                    F.coalesce("_score", F.lit(NO_MATCH_SCORE)).cast("double").alias("score")))


def keyword_reach_per_group(mentions: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per (label, group): distinct users who used one of the label's keywords exactly."""
    kw = distinct_keywords(keywords).withColumnRenamed("keyword", "token")
    hits = mentions.join(broadcast_if_bounded(kw), "token")
    return (hits.select("label", "group_id", "user_id").distinct()
            .groupBy("label", "group_id").agg(F.count(F.lit(1)).alias("n_users")))


def hashtag_group_affinity(group_reach: DataFrame, min_users: int = 100,
                           k: int = 10) -> DataFrame:
    """Each group's k most characteristic frequent hashtags: relative popularity (as for
    all tokens) restricted to tokens that start with ``#`` and are longer than it."""
    tags = group_reach.filter(F.col("token").startswith("#") & (F.length("token") > 1))
    ranked = top_tokens_per_group(relative_popularity(tags, min_users), k)
    return ranked.withColumnRenamed("token", "hashtag")


def affiliation(posts: DataFrame, memberships: DataFrame, keywords: DataFrame,
                min_users: int = 100, k: int = 10, exact: bool = False,
                default_group: int = DEFAULT_GROUP) -> DataFrame:
    """From posts (user_id, text) to one row per keyword label: the group whose top-k
    ranked tokens best match the label's keywords, as one lazy plan (tokenise, mention
    table, group reach, relative popularity, per-group ranking, keyword matches,
    attribution)."""
    from cohort_text.operators import tokens as T
    mentions = T.token_mentions(T.tokenize_posts(posts), memberships)
    ranking = top_tokens_per_group(
        relative_popularity(T.group_token_reach(mentions), min_users), k)
    matches = keyword_matches(ranking, keywords, exact=exact, default_group=default_group)
    return attribution(matches, keywords, default_group)


def keyword_suggestions(user_tokens: DataFrame, frequent: DataFrame, keywords: DataFrame,
                        k: int = 10) -> DataFrame:
    """Per label, the k frequent tokens (other than its keywords) whose users most often use
    the label too: ``score = log2(n_label_users / n_users)``, ties by token.

    ``user_tokens`` has distinct (user_id, token) rows; ``frequent`` is (token, n_users).
    """
    kw = distinct_keywords(keywords).withColumnRenamed("keyword", "token")
    users = user_tokens.join(broadcast_if_bounded(kw), "token").select("label", "user_id").distinct()
    # Frequent tokens are picked after the count, when a token has one row per label: before it, all
    # users of a very common token would meet in one task.
    both = user_tokens.join(users, "user_id").groupBy("label", "token").agg(F.count(F.lit(1)).alias("n_label_users"))
    scored = both.join(frequent, "token").join(kw, ["label", "token"], "left_anti") \
        .withColumn("score", F.log2(F.col("n_label_users") / F.col("n_users")))
    best = Window.partitionBy("label").orderBy(F.desc("score"), "token")
    return scored.withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k) \
        .select("label", "rank", "token", "n_label_users", "n_users", "score")
