"""Token tables built from posts: tokenised posts, the mention fact table and reach counts.

*Reach* of a token is the number of distinct users who used it.  The central fact table,
``mentions(user_id, group_id, token)``, has one row per distinct (user, token) pair.

Shape of the work at scale:

* tokens are de-duplicated within each post (``array_distinct``) before they are
  exploded, so the shuffle carries distinct (user, token) pairs rather than occurrences;
* the (user, token) de-duplication is a partial + final hash aggregate keyed on both
  columns, so one very active author's rows are spread over many reducers;
* every count is an exact ``count`` over de-duplicated rows; no row is capped or sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohort_text.functions.text import decode_entities, tokenize
from cohort_text.functions.time import utc_date
from cohort_text.operators.groups import assign_groups
from cohort_text.plans.storage import work_dir, write_table


# The decode-and-tokenise expression over the ``text`` column, built once per Spark
# context: it is a large expression (a 252-entry map literal, the token pattern and
# several array lambdas) and building it costs hundreds of calls into the JVM.
_TOKENS_OF_TEXT: dict = {}


def _tokens_of_text(posts: DataFrame, preserve_case: bool):
    sc = posts.sparkSession.sparkContext
    key = (sc.applicationId, sc.startTime, preserve_case)
    if key not in _TOKENS_OF_TEXT:
        _TOKENS_OF_TEXT[key] = tokenize(decode_entities(F.col("text")), preserve_case)
    return _TOKENS_OF_TEXT[key]


def tokenize_posts(posts: DataFrame, preserve_case: bool = False) -> DataFrame:
    """Posts with their ordered ``tokens`` (entities decoded first); text is dropped."""
    cols = [c for c in posts.columns if c != "text"]
    return posts.select(*cols, _tokens_of_text(posts, preserve_case).alias("tokens"))


def token_positions(tokenized: DataFrame) -> DataFrame:
    """One row per token occurrence with its 0-based position in the post."""
    cols = [c for c in tokenized.columns if c != "tokens"]
    return tokenized.select(*cols, F.posexplode("tokens").alias("position", "token")) \
        .withColumn("position", F.col("position").cast("int"))


def user_tokens(tokenized: DataFrame) -> DataFrame:
    """Distinct (user_id, token) pairs: the user used the token in at least one post."""
    return (tokenized.select("user_id", F.explode(F.array_distinct("tokens")).alias("token"))
            .distinct())


def token_mentions(tokenized: DataFrame, memberships: DataFrame) -> DataFrame:
    """The mention fact table: (user_id, group_id, token), one row per user and token."""
    return assign_groups(user_tokens(tokenized), memberships) \
        .select("user_id", "group_id", "token")


def token_reach(mentions: DataFrame) -> DataFrame:
    """(token, n_users): distinct users per token, every group included."""
    return mentions.groupBy("token").agg(F.count(F.lit(1)).alias("n_users"))


def frequent_tokens(reach: DataFrame, min_users: int = 100) -> DataFrame:
    """Tokens whose reach is at least ``min_users`` (inclusive)."""
    return reach.filter(F.col("n_users") >= min_users)


def frequent_token_count(frequent: DataFrame) -> DataFrame:
    """Number of frequent tokens."""
    return frequent.agg(F.count(F.lit(1)).alias("n_tokens"))


def frequent_mentions(mentions: DataFrame, frequent: DataFrame) -> DataFrame:
    """Mentions of frequent tokens only (a semi join on token)."""
    return mentions.join(frequent.select("token"), "token", "left_semi") \
        .select("user_id", "group_id", "token")


def vocabulary_size(mentions_or_tokens: DataFrame) -> DataFrame:
    """Number of distinct tokens."""
    return mentions_or_tokens.agg(F.count_distinct("token").alias("n_tokens"))


def group_token_reach(mentions: DataFrame) -> DataFrame:
    """(group_id, token, n_group_users): distinct users per group and token."""
    return mentions.groupBy("group_id", "token").agg(
        F.count(F.lit(1)).alias("n_group_users"))


def group_vocabulary_size(mentions: DataFrame) -> DataFrame:
    """Per group: distinct tokens and distinct users with at least one token.

    Two reductions of the mention table (distinct tokens per group, distinct users per
    group) joined on the group; each group is one row on both sides, and the mention
    rows are never duplicated as a combined distinct count would do.
    """
    tokens = (mentions.select("group_id", "token").distinct()
              .groupBy("group_id").agg(F.count(F.lit(1)).alias("n_tokens")))
    users = (mentions.select("group_id", "user_id").distinct()
             .groupBy("group_id").agg(F.count(F.lit(1)).alias("n_users")))
    return tokens.join(users, "group_id").select("group_id", "n_tokens", "n_users")


def top_tokens(frequent: DataFrame, k: int = 20) -> DataFrame:
    """The k frequent tokens with the greatest reach, ties by token, ranked 1..k."""
    top = frequent.orderBy(F.desc("n_users"), "token").limit(k)
    w = Window.orderBy(F.desc("n_users"), "token")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "token", "n_users")


def term_frequency(tokenized: DataFrame) -> DataFrame:
    """Every occurrence of each token, repeats within and across posts included."""
    return (tokenized.select(F.explode("tokens").alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("n_occurrences")))


def user_token_sets(tokenized: DataFrame) -> DataFrame:
    """Each author's sorted set of distinct tokens; authors without tokens get [].

    Pairs are de-duplicated first (spread over reducers by (user, token)); only the
    final per-user list is built per user.  ``explode_outer`` keeps a row for a post
    without tokens, so its author still appears, with an empty list.
    """
    pairs = (tokenized.select("user_id",
                              F.explode_outer(F.array_distinct("tokens")).alias("token"))
             .distinct())
    return pairs.groupBy("user_id").agg(F.array_sort(F.collect_list("token")).alias("tokens"))


def token_postings(mentions: DataFrame) -> DataFrame:
    """Inverted index: each token with its sorted distinct users and their number."""
    return (mentions.groupBy("token")
            .agg(F.array_sort(F.collect_list("user_id")).alias("user_ids"))
            .select("token", "user_ids", F.size("user_ids").cast("bigint").alias("n_users")))


def trending_tokens(tokenized: DataFrame, frequent: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC creation day, the k frequent tokens with the greatest rise in users.

    ``score = 7 * (n_users + 1) / (n_users_before + 7)`` sets the day's distinct users of a
    token against the sum over the seven days before; ties by token.  Posts without a
    readable creation time are left out.
    """
    used = tokenized.select(utc_date(F.col("created_at")).alias("day"), "user_id",
                            F.explode(F.array_distinct("tokens")).alias("token")) \
        .filter("day is not null").distinct()
    # Joined after the count, when a token has one row a day: before it, all uses of a very common
    # token would meet in one task.
    daily = used.groupBy("day", "token").agg(F.count(F.lit(1)).alias("n_users")).join(frequent.select("token"), "token")
    # A token has one row a day in this window.
    week = Window.partitionBy("token").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    scored = daily.withColumn("n_users_before", F.coalesce(F.sum("n_users").over(week), F.lit(0))) \
        .withColumn("score", 7 * (F.col("n_users") + 1) / (F.col("n_users_before") + 7))
    best = Window.partitionBy("day").orderBy(F.desc("score"), "token")
    return scored.withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k) \
        .select("day", "rank", "token", "n_users", "n_users_before", "score")


def token_phrases(tokenized: DataFrame, min_users: int = 100, min_score: float = 10.83) -> DataFrame:
    """``(first_token, second_token, n_users, score)``: neighbouring tokens that more users put together
    than chance explains.

    ``score`` is the log-likelihood ratio of the pair's users against those of all pairs with the
    same first or second token; 10.83 is exceeded by chance once in a thousand.  Each user counts
    once per pair, however often they repeat it.
    """
    neighbours = F.expr("if(size(tokens) > 1, transform(sequence(0, size(tokens) - 2), i -> struct(tokens[i] as first_token, tokens[i + 1] as second_token)), null)")
    used = tokenized.select("user_id", F.explode(F.array_distinct(neighbours)).alias("p")).select("user_id", "p.*").distinct()
    pairs = write_table(used.groupBy("first_token", "second_token").agg(F.count(F.lit(1)).alias("n_users")), work_dir(tokenized.sparkSession, "token_pairs"))
    total = F.lit(float(pairs.agg(F.sum("n_users")).first()[0] or 0))
    firsts, seconds = (pairs.groupBy(c).agg(F.sum("n_users").cast("double").alias(n)) for c, n in (("first_token", "_a"), ("second_token", "_b")))
    found = pairs.filter(F.col("n_users") >= min_users).join(firsts, "first_token").join(seconds, "second_token")
    n, a, b = F.col("n_users").cast("double"), F.col("_a"), F.col("_b")

    def cell(seen, row, column):
        return F.when(seen > 0, seen * F.log(seen * total / (row * column))).otherwise(0.0)
    score = 2 * (cell(n, a, b) + cell(a - n, a, total - b) + cell(b - n, total - a, b) + cell(total - a - b + n, total - a, total - b))
    return found.filter(n * total > a * b).select("first_token", "second_token", "n_users", score.alias("score")).filter(F.col("score") >= min_score)
