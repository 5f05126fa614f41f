"""The whole group text profile as one run, from manifest to result tables.

:func:`profile_report` reads only the capture files the manifest lists, validates the
lines, extracts posts, checks the membership table for conflicting users, and computes
every part of the profile from shared intermediates.  The mention fact table, which
every token section derives from, is written once to the output folder and read back,
so the sections reuse it instead of re-parsing and re-tokenising the lines, and a lost
executor costs a re-read of that table rather than the whole lineage.  All sections are
written by one job, each as its own folder under ``<out_dir>/sections``; the function
returns them as one tagged table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_text.operators import groups as G
from cohort_text.operators import scoring as S
from cohort_text.operators import tokens as T
from cohort_text.plans.corpus import GROUP_K, MIN_USERS, TOP_K, Corpus
from cohort_text.plans.storage import work_dir, write_table

log = logging.getLogger(__name__)

SECTION_SCHEMA = ("section", "group_id", "label", "rank", "token", "n", "score")
_TYPES = {"section": "string", "group_id": "int", "label": "string", "rank": "int",
          "token": "string", "n": "bigint", "score": "double"}


def _tag(name: str, df: DataFrame) -> DataFrame:
    cols = []
    for c in SECTION_SCHEMA:
        if c == "section":
            cols.append(F.lit(name).alias("section"))
        elif c in df.columns:
            cols.append(F.col(c).cast(_TYPES[c]).alias(c))
        else:
            cols.append(F.lit(None).cast(_TYPES[c]).alias(c))
    return df.select(*cols)


def profile_report(spark: SparkSession, folder: str, out_dir: str | None = None,
                   min_users: int = MIN_USERS, k: int = TOP_K,
                   group_k: int = GROUP_K) -> DataFrame:
    """Counts, vocabulary, top tokens, group rankings and keyword attribution.

    Sections (``section`` column): lines, users, posts_per_group, vocabulary,
    frequent_vocabulary, top_tokens, group_ranking, attribution.  Columns a section
    does not use are NULL.
    """
    base = out_dir or work_dir(spark, "profile")
    c = Corpus(spark, folder, use_manifest=True, min_users=min_users, group_k=group_k)

    conflicts = write_table(G.membership_conflicts(c.user_groups), base + "/membership_conflicts")
    log.info("membership table lists %d conflicting users", conflicts.count())

    # Lines are parsed and tokenised once: posts and the mention fact table are written
    # and every section reads them back.
    posts = write_table(c.posts, base + "/posts")
    memberships = c.memberships
    mentions = write_table(T.token_mentions(T.tokenize_posts(posts), memberships),
                           base + "/mentions")
    reach = T.token_reach(mentions)
    frequent = T.frequent_tokens(reach, min_users)
    ranking = S.top_tokens_per_group(
        S.relative_popularity(T.group_token_reach(mentions), min_users), group_k)
    attribution = S.attribution(S.keyword_matches(ranking, c.keywords), c.keywords)

    sections = {
        "lines": c.lines.agg(F.count(F.lit(1)).alias("n")),
        "users": posts.agg(F.count_distinct("user_id").alias("n")),
        "posts_per_group": G.posts_per_group(posts, memberships)
                            .withColumnRenamed("n_posts", "n"),
        "vocabulary": mentions.agg(F.count_distinct("token").alias("n")),
        "frequent_vocabulary": frequent.agg(F.count(F.lit(1)).alias("n")),
        "top_tokens": T.top_tokens(frequent, k).withColumnRenamed("n_users", "n"),
        "group_ranking": ranking,
        "attribution": attribution,
    }
    # One job writes every section; partitioning by section gives each its own folder
    # (``<out_dir>/sections/section=<name>``), readable as a table on its own.
    tagged = [_tag(name, df) for name, df in sections.items()]
    union = tagged[0]
    for df in tagged[1:]:
        union = union.unionByName(df)
    union.write.mode("overwrite").partitionBy("section").parquet(base + "/sections")
    written = spark.read.parquet(base + "/sections")
    return written.select(*SECTION_SCHEMA)
