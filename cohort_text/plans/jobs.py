"""Batch jobs of the group text profile, each a function of (spark, folder).

``folder`` holds the input tables as Parquet (see :mod:`cohort_text.sources.tables`).
Every job starts from the raw tables and returns a lazy DataFrame; jobs that must also
write tables (quarantine, clean dimensions, purged posts) do so under a work folder and
return what they wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohort_text.functions.text import decode_entities
from cohort_text.functions.time import utc_date
from cohort_text.operators import approx as A
from cohort_text.operators import graphs as GR
from cohort_text.operators import groups as G
from cohort_text.operators import ingest as I
from cohort_text.operators import manifest as M
from cohort_text.operators import scoring as S
from cohort_text.operators import social as SO
from cohort_text.operators import timelines as TL
from cohort_text.operators import tokens as T
from cohort_text.plans.corpus import GROUP_K, MIN_USERS, TOP_K, Corpus
from cohort_text.plans.storage import lasting_dir, work_dir, write_table
from cohort_text.sources import capture_files, tables

log = logging.getLogger(__name__)

POST_COLS = ("source_file", "line_no", "user_id", "text")
LINE_COLS = ("source_file", "line_no", "value")


# --- ingestion -------------------------------------------------------------------------

def manifest_scan(spark: SparkSession, folder: str, report_dir: str | None = None) -> DataFrame:
    """Captured lines of every file listed in the manifest.

    Listed paths that select no line are not an error: they are written as a report
    table (``report_dir``, by default under the checkpoint folder) and counted in the
    log.
    """
    c = Corpus(spark, folder, use_manifest=True)
    unmatched = write_table(M.unmatched_paths(c.manifest, c.raw_lines),
                            report_dir or work_dir(spark, "manifest_unmatched"))
    log.info("manifest lists %d paths without captured lines", unmatched.count())
    return c.lines.select(*LINE_COLS)


def read_capture_files(spark: SparkSession, folder: str, files_dir: str | None = None, report_dir: str | None = None) -> DataFrame:
    """Numbered raw lines of the capture files that the manifest lists, read from ``files_dir`` (by
    default ``folder`` itself).  Listed files that don't exist are written as a report table
    (``report_dir``, by default under the checkpoint folder) and counted in the log."""
    found, missing = capture_files.locate(tables.capture_manifest(spark, folder), files_dir or folder)
    absent = write_table(missing, report_dir or work_dir(spark, "missing_capture_files"))
    log.info("manifest lists %d files that don't exist", absent.count())
    return capture_files.numbered_lines(found, files_dir or folder)


def manifest_unmatched_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Listed manifest paths that select no captured line."""
    c = Corpus(spark, folder)
    return M.unmatched_paths(c.manifest, c.raw_lines)


def record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of captured lines, broken, blank, control and repeated ones included."""
    return I.record_count(Corpus(spark, folder).raw_lines)


def valid_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose whole value is exactly one JSON value, fields unchanged."""
    return I.valid_json_lines(Corpus(spark, folder).raw_lines.select(*LINE_COLS))


def post_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines holding an object with a top-level text or id_str key; notices, scalars
    and arrays are dropped."""
    return I.post_messages(Corpus(spark, folder).raw_lines.select(*LINE_COLS))


def extract_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post line: author id and text exactly as given, repeats kept."""
    return Corpus(spark, folder).posts


def rejected_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine every unusable line with its reason, written as a table."""
    c = Corpus(spark, folder)
    rejected = c.classified.filter(~F.col("is_post")).select(*LINE_COLS, "reason")
    return write_table(rejected, out_dir or work_dir(spark, "quarantine"))


def line_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per kind (post, limit, delete, other_control, invalid_json, not_object,
    missing_fields), to profile the feed."""
    return I.line_kind_counts(Corpus(spark, folder).raw_lines)


def lines_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture file: lines, posts, rejects, receive-time span and last line number, to
    audit captures."""
    return M.lines_per_file(Corpus(spark, folder).classified)


def limit_notice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of receipt: limit notices and the largest integer ``track`` stated."""
    notices = I.limit_notices(Corpus(spark, folder).classified)
    return notices.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_notices"), F.max("track").alias("max_track"))


def ingest_posts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean, typed posts of the files the manifest lists; unusable lines quarantined.

    Writes ``posts`` and ``quarantine`` under ``out_dir`` (replacing an earlier run) and
    returns the posts table as written.
    """
    c = Corpus(spark, folder, use_manifest=True)
    base = out_dir or lasting_dir(spark, "ingest", folder)
    # Both outputs come from one parse, which is written to shared storage first.
    rows = write_table(I.line_details(c.classified).select(
        "source_file", "line_no", "value", "reason", "is_post", "post_id", "user_id", "text",
        "created_at", "user_lang", "is_retweet", "received_at"), work_dir(spark, "typed_lines"))
    write_table(rows.filter(~F.col("is_post")).select(*LINE_COLS, "reason"), base + "/quarantine")
    return write_table(rows.filter("is_post").select(
        "source_file", "line_no", "post_id", "user_id", "text", "created_at",
        "user_lang", "is_retweet", "received_at"), base + "/posts")


def distinct_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post id: author and text of its earliest received line, how many lines
    carried it and when it was first received."""
    return SO.distinct_posts(Corpus(spark, folder).classified)


def purge_deleted_posts(spark: SparkSession, folder: str,
                        out_dir: str | None = None) -> DataFrame:
    """Posts minus every post named by a delete notice, written as a table; the number
    of removed post lines is logged and written next to it as ``removed_count``."""
    c = Corpus(spark, folder)
    base = out_dir or work_dir(spark, "purged_posts")
    seen = Observation()
    posts = c.classified.filter("is_post").select(
        "source_file", "line_no", "post_id", "user_id", "text").observe(seen, F.count(F.lit(1)).alias("n"))
    kept = write_table(SO.purge_deleted(posts, I.deleted_post_ids(c.lines)), base + "/posts")
    removed = seen.get["n"] - kept.count()
    log.info("purge removed %d post lines named by delete notices", removed)
    spark.createDataFrame([(removed,)], "n_removed bigint").write.mode("overwrite") \
        .parquet(base + "/removed_count")
    return kept


# --- groups ----------------------------------------------------------------------------

def load_memberships(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean one-group-per-user dimension, written as ``<out_dir>/memberships``; users
    with conflicting groups are written as ``<out_dir>/conflicts`` and counted in the
    log."""
    c = Corpus(spark, folder)
    base = out_dir or work_dir(spark, "memberships")
    conflicts = write_table(G.membership_conflicts(c.user_groups), base + "/conflicts")
    log.info("membership table lists %d users under two or more groups", conflicts.count())
    return write_table(c.memberships, base + "/memberships")


def membership_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Users listed under two or more groups, with their sorted groups."""
    return G.membership_conflicts(Corpus(spark, folder).user_groups)


def assign_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each post line with its author's group; authors without a (unique) membership get
    group 7."""
    return Corpus(spark, folder).grouped_posts.select("source_file", "line_no", "user_id",
                                                      "group_id")


def unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct post authors."""
    return G.unique_users(Corpus(spark, folder).posts)


def posts_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Post lines per author group, group 7 included, in ascending group order."""
    c = Corpus(spark, folder)
    return G.posts_per_group(c.posts, c.memberships)


def membership_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per membership group: members, members who post, and their post lines."""
    c = Corpus(spark, folder)
    return G.membership_coverage(c.memberships, c.posts)


def top_posters(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k authors with the most post lines, for bot and skew checks."""
    c = Corpus(spark, folder)
    return G.top_posters(c.posts, c.memberships, k)


def split_by_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Every post flagged by whether its author has a group."""
    c = Corpus(spark, folder)
    return G.split_by_membership(c.posts, c.memberships)


def _details(c: Corpus) -> DataFrame:
    return I.post_details(c.classified)


def posts_per_language(spark: SparkSession, folder: str) -> DataFrame:
    """Post lines and distinct authors per author language (null when not given)."""
    d = _details(Corpus(spark, folder)).select(F.col("user_lang").alias("lang"), "user_id")
    return SO.users_and_posts(d, "lang").select("lang", "n_posts", "n_users")


def retweet_share_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Per group: post lines, retweets among them and the retweet share.  Counted per
    author first, so the membership join sees one row per author."""
    c = Corpus(spark, folder)
    per_author = _details(c).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("is_retweet").alias("_rt"))
    agg = G.assign_groups(per_author, c.memberships).groupBy("group_id").agg(
        F.sum("_n").cast("bigint").alias("n_posts"),
        F.sum("_rt").cast("bigint").alias("n_retweets"))
    return agg.withColumn("share", F.col("n_retweets") / F.col("n_posts"))


def posts_per_group_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per (UTC creation day, group): post lines and distinct authors.  One row per
    (author, day) meets the membership join; each such row is one distinct author."""
    c = Corpus(spark, folder)
    per_author_day = _details(c).groupBy(
        "user_id", utc_date(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("_n"))
    grouped = G.assign_groups(per_author_day, c.memberships)
    return grouped.groupBy("day", "group_id").agg(
        F.sum("_n").cast("bigint").alias("n_posts"), F.count(F.lit(1)).alias("n_users"))


def top_retweeted_posts(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k original posts retweeted by the most distinct users, with retweet lines and
    groups reached."""
    c = Corpus(spark, folder)
    return SO.top_retweeted(SO.retweeters(_details(c), c.memberships), k)


def retweet_reach_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Per original post and group: the original's author and how many distinct users of
    the group retweeted it, to see which groups amplify which accounts."""
    c = Corpus(spark, folder)
    return SO.retweet_reach_per_group(SO.retweeters(_details(c), c.memberships))


# --- text ------------------------------------------------------------------------------

def decode_entities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Posts with HTML entities in their text resolved, as the tokenizer sees it."""
    posts = Corpus(spark, folder).posts
    return posts.withColumn("text", decode_entities(F.col("text")))


def tokenize_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's ordered social-media tokens, lowercased except tokens holding a URL."""
    return Corpus(spark, folder).tokenized


def tokenize_posts_cased(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's ordered tokens with their original case."""
    return T.tokenize_posts(Corpus(spark, folder).posts, preserve_case=True)


def tokenize_by_language(spark: SparkSession, folder: str, lang: str = "en",
                         limit: int | None = None) -> DataFrame:
    """Tokenised posts whose author language is exactly ``lang``; with ``limit``, only
    the first posts in capture order (a sample for inspection)."""
    d = _details(Corpus(spark, folder)).filter(F.col("user_lang") == lang)
    tokenized = T.tokenize_posts(d.select(*POST_COLS))
    if limit is not None:
        tokenized = tokenized.orderBy("source_file", "line_no").limit(limit)
    return tokenized


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token occurrence with its 0-based position in its post."""
    return T.token_positions(Corpus(spark, folder).tokenized).select(
        "source_file", "line_no", "position", "user_id", "token")


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each token over all posts, repeats included."""
    return T.term_frequency(Corpus(spark, folder).tokenized)


def user_token_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's sorted vocabulary (distinct tokens over all their posts)."""
    return T.user_token_sets(Corpus(spark, folder).tokenized)


def token_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """The mention fact table: one row per distinct (author, token), tagged with the
    author's group."""
    return Corpus(spark, folder).mentions


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct tokens in the corpus."""
    tokens = Corpus(spark, folder).tokenized.select(F.explode("tokens").alias("token"))
    return T.vocabulary_size(tokens)


def group_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Per group: distinct tokens used and distinct authors with any token."""
    return T.group_vocabulary_size(Corpus(spark, folder).mentions)


def token_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct authors per token (its reach), every group included."""
    return Corpus(spark, folder).reach


def frequent_tokens(spark: SparkSession, folder: str, min_users: int = MIN_USERS) -> DataFrame:
    """Tokens whose reach is at least ``min_users``."""
    return Corpus(spark, folder, min_users=min_users).frequent


def frequent_token_count(spark: SparkSession, folder: str,
                         min_users: int = MIN_USERS) -> DataFrame:
    """Number of frequent tokens (vocabulary size after the threshold)."""
    return T.frequent_token_count(Corpus(spark, folder, min_users=min_users).frequent)


def frequent_mentions(spark: SparkSession, folder: str, min_users: int = MIN_USERS) -> DataFrame:
    """Mention rows of frequent tokens only."""
    c = Corpus(spark, folder, min_users=min_users)
    return T.frequent_mentions(c.mentions, c.frequent)


def group_token_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct authors per (group, token)."""
    return Corpus(spark, folder).group_reach


def token_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Inverted index: each token with the sorted list of its authors."""
    return T.token_postings(Corpus(spark, folder).mentions)


def top_tokens(spark: SparkSession, folder: str, min_users: int = MIN_USERS,
               k: int = TOP_K) -> DataFrame:
    """The k frequent tokens with the greatest reach, ranked."""
    return T.top_tokens(Corpus(spark, folder, min_users=min_users).frequent, k)


def hashtag_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per hashtag: distinct authors and post lines carrying it."""
    return SO.prefixed_token_reach(Corpus(spark, folder).tokenized, "#", "hashtag")


def mention_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per mentioned account: distinct authors and post lines mentioning it."""
    return SO.prefixed_token_reach(Corpus(spark, folder).tokenized, "@", "mention")


def url_host_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per linked web host: distinct authors and post lines linking to it."""
    return SO.url_host_reach(Corpus(spark, folder).tokenized)


def token_reach_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct authors per (author language, token)."""
    d = _details(Corpus(spark, folder)).select(*POST_COLS, F.col("user_lang").alias("lang"))
    return SO.token_reach_by_language(T.tokenize_posts(d))


def top_tokens_per_language(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each language's k tokens with the greatest reach, ranked."""
    return SO.top_tokens_per_language(token_reach_by_language(spark, folder), k)


# --- scoring ---------------------------------------------------------------------------

def relative_popularity(spark: SparkSession, folder: str,
                        min_users: int = MIN_USERS) -> DataFrame:
    """Each frequent token in each group scored by the base-2 log of the group's share of
    its users."""
    return Corpus(spark, folder, min_users=min_users).popularity


def top_tokens_per_group(spark: SparkSession, folder: str, min_users: int = MIN_USERS,
                         k: int = GROUP_K) -> DataFrame:
    """Each group's k most characteristic frequent tokens, ranked by score."""
    return Corpus(spark, folder, min_users=min_users, group_k=k).ranking


def hashtag_group_affinity(spark: SparkSession, folder: str, min_users: int = 20,
                           k: int = GROUP_K) -> DataFrame:
    """Each group's most characteristic hashtags among those used by ``min_users`` or
    more users (hashtags are rarer than words, hence the lower default threshold)."""
    return S.hashtag_group_affinity(Corpus(spark, folder).group_reach, min_users, k)


def keyword_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked tokens of groups other than 7 paired with the keywords they contain."""
    return Corpus(spark, folder).matches()


def attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword label: the group whose ranked tokens best match it, with that score."""
    return Corpus(spark, folder).attribution()


def affiliation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines to one row per keyword label: the group most associated with it."""
    return Corpus(spark, folder).attribution(exact=False)


def affiliation_exact(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`affiliation`, with ranked tokens required to equal a keyword."""
    return Corpus(spark, folder).attribution(exact=True)


def keyword_reach_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Per (keyword label, group): distinct authors who used one of its keywords."""
    c = Corpus(spark, folder)
    return S.keyword_reach_per_group(c.mentions, c.keywords)


def keyword_volume_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per (creation day, keyword label, group): post lines using a keyword and their
    distinct authors."""
    c = Corpus(spark, folder)
    tokenized = T.tokenize_posts(_details(c).select(*POST_COLS, "created_at"))
    return SO.keyword_volume_by_day(tokenized, c.keywords, c.memberships)


def keyword_suggestions(spark: SparkSession, folder: str, min_users: int = MIN_USERS,
                        k: int = GROUP_K) -> DataFrame:
    """Per keyword label, the k frequent tokens whose users most often use the label too."""
    c = Corpus(spark, folder)
    used = write_table(T.user_tokens(c.tokenized), work_dir(spark, "user_tokens"))
    return S.keyword_suggestions(used, T.frequent_tokens(T.token_reach(used), min_users), c.keywords, k)


def trending_tokens_by_day(spark: SparkSession, folder: str, min_users: int = MIN_USERS,
                           k: int = GROUP_K) -> DataFrame:
    """Per creation day, the k frequent tokens that gained most users over the week before."""
    tokenized = write_table(T.tokenize_posts(_details(Corpus(spark, folder)).select(*POST_COLS, "created_at")),
                            work_dir(spark, "tokenized_posts"))
    frequent = T.frequent_tokens(T.token_reach(T.user_tokens(tokenized)), min_users)
    return T.trending_tokens(tokenized, frequent, k)


# --- conversations, influence and timelines --------------------------------------------

def reply_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations rebuilt from replies: posts, authors and author groups of each."""
    c = Corpus(spark, folder)
    posts = write_table(_details(c).filter("post_id is not null").select("post_id", "user_id", "reply_to_id").distinct(),
                        work_dir(spark, "replying_posts"))
    return GR.reply_conversations(posts.filter("reply_to_id is not null"), posts, c.memberships, G.DEFAULT_GROUP)


def account_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts scored by who retweets and answers them: links from influential accounts count for more."""
    posts = _details(Corpus(spark, folder))
    links = posts.select("user_id", F.explode(F.array("original_author_id", "reply_to_user_id")).alias("target_id"))
    return GR.account_influence(links.filter("target_id is not null"))


def posting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's posts in bursts, which end after 30 idle minutes."""
    return TL.posting_sessions(_details(Corpus(spark, folder)).select("user_id", "post_id", "created_at"))


def mentioned_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every mention of a post with the account that bore the name when the post was written."""
    posts = write_table(_details(Corpus(spark, folder)).filter("created_at is not null").select(
        *POST_COLS, F.col("created_at").alias("at"), "screen_name", "original_author_name", "original_author_id"), work_dir(spark, "dated_posts"))
    mentions = SO.mentions_of_posts(T.tokenize_posts(posts.select(*POST_COLS, "at")))
    return TL.as_of(mentions, SO.shown_names(posts), "name", "account_id").select("source_file", "line_no", "mention", "account_id")


def activity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and authors by day, group and language, with every subtotal."""
    c = Corpus(spark, folder)
    posts = _details(c).select("user_id", utc_date(F.col("created_at")).alias("day"), F.col("user_lang").alias("lang"))
    return SO.activity_totals(posts, c.memberships)


def token_phrases(spark: SparkSession, folder: str, min_users: int = MIN_USERS) -> DataFrame:
    """Fixed phrases: neighbouring words that more people put together than chance explains."""
    posts = _details(Corpus(spark, folder)).filter("not is_retweet").select(*POST_COLS)
    return T.token_phrases(T.tokenize_posts(posts), min_users)


# --- approximate -----------------------------------------------------------------------

def approx_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct authors (HyperLogLog++ sketch)."""
    return A.approx_unique_users(Corpus(spark, folder).posts)


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++ sketch)."""
    return A.approx_vocabulary_size(Corpus(spark, folder).tokenized)


def approx_token_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated reach of every token; rare tokens are counted exactly."""
    return A.approx_token_reach(Corpus(spark, folder).tokenized)


def approx_top_tokens(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k tokens with the greatest estimated reach."""
    return A.approx_top_tokens(Corpus(spark, folder).tokenized, k)


# --- incremental stores ----------------------------------------------------------------

def incremental_reach_update(spark: SparkSession, folder: str,
                             store_dir: str | None = None) -> DataFrame:
    """Token reach and first-seen day, maintained by merging daily batches into a stored
    mention table.  The earlier half of the dates is applied first and then every date,
    so the second merge also shows that already applied dates are skipped."""
    from cohort_text.plans.incremental import ReachStore, batch_days
    c = Corpus(spark, folder)
    store = ReachStore(spark, store_dir or lasting_dir(spark, "reach_store", folder))
    days = batch_days(c.raw_lines)
    store.apply(c.raw_lines, c.memberships, days[: len(days) // 2])
    store.apply(c.raw_lines, c.memberships)
    return store.reach().select("token", "n_users", "first_seen_day")


def upsert_user_profiles(spark: SparkSession, folder: str,
                         store_dir: str | None = None) -> DataFrame:
    """Each author's latest profile and post count, merged batch by batch into a stored
    user dimension (earlier half of the dates first, then all dates)."""
    from cohort_text.plans.incremental import ProfileStore, batch_days
    c = Corpus(spark, folder)
    store = ProfileStore(spark, store_dir or lasting_dir(spark, "profile_store", folder))
    days = batch_days(c.raw_lines)
    store.apply(c.raw_lines, days[: len(days) // 2])
    store.apply(c.raw_lines)
    return store.users().select("user_id", "screen_name", "name", "user_lang",
                                "last_seen_at", "n_posts")


def retweet_delays(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """How fast each group passes posts on: median and 90th percentile of the seconds between a post
    and its retweet, from stored daily summaries.  Only dates not stored yet are read."""
    from cohort_text.plans.incremental import DelayStore
    c = Corpus(spark, folder)
    store = DelayStore(spark, store_dir or lasting_dir(spark, "delay_store", folder))
    store.apply(c.raw_lines, c.memberships)
    return store.delays()
