"""Questions about the order of events: bursts of activity, and what held at a given moment.

A very active author or a very common name may own a third of all events.  So events are
first taken together, or split, by fixed slices of time; only one row per slice meets
the others of its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohort_text.functions.time import utc_hour_start


def posting_sessions(posts: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """``(user_id, session_start, session_end, n_posts)`` from ``posts(user_id, post_id, created_at)``.

    A post created ``idle_seconds`` or more after its author's last one begins a new session.
    Posts within one slice of that length always belong together, so each author is reduced
    to one row per slice before sessions are told apart.  ``n_posts`` counts distinct post ids.
    """
    slice_no = F.floor(F.unix_timestamp("created_at") / idle_seconds)
    distinct = posts.filter("post_id is not null and created_at is not null") \
        .groupBy("user_id", slice_no.alias("slice"), "post_id").agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    slices = distinct.groupBy("user_id", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("user_id").orderBy("slice")
    idle = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    starts = slices.withColumn("start", F.when(F.coalesce(idle >= idle_seconds * 1_000_000, F.lit(True)), F.col("first")))
    placed = starts.withColumn("session_start", F.last("start", ignorenulls=True).over(order)).select("user_id", "slice", "session_start", "last")
    counted = distinct.select("user_id", "slice", "post_id").join(placed, ["user_id", "slice"]) \
        .groupBy("user_id", "session_start", "post_id").agg(F.max("last").alias("last"))
    return counted.groupBy("user_id", "session_start").agg(F.max("last").alias("session_end"), F.count(F.lit(1)).alias("n_posts"))


def as_of(questions: DataFrame, facts: DataFrame, key: str, value: str) -> DataFrame:
    """``questions(key, at, ...)`` with ``value``: that of the latest of the ``facts(key, at, value)``
    at or before ``at``, null if there is none.  Of several at one moment the least counts.

    Both sides meet by key and hour; each hour also gets the value that held when it began.
    """
    hour = utc_hour_start(F.col("at"))
    facts = facts.groupBy(key, "at").agg(F.min(value).alias(value)).withColumn("hour", hour)
    asked = questions.withColumn("hour", hour)
    last = facts.groupBy(key, "hour").agg(F.max_by(value, "at").alias(value)) \
        .unionByName(asked.select(key, "hour").distinct(), allowMissingColumns=True)
    hours = last.groupBy(key, "hour").agg(F.max(value).alias(value))
    before = Window.partitionBy(key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    held = hours.select(key, "hour", F.last(value, ignorenulls=True).over(before).alias(value)).filter(F.col(value).isNotNull())
    known = facts.select(key, "hour", "at", value).unionByName(held.withColumn("at", F.lit(None).cast("timestamp")))
    rows = asked.withColumn("_asked", F.lit(True)).unionByName(known, allowMissingColumns=True)
    order = Window.partitionBy(key, "hour").orderBy(F.asc_nulls_first("at"), F.asc_nulls_first("_asked"))
    return rows.withColumn(value, F.last(value, ignorenulls=True).over(order)).filter("_asked").select(*questions.columns, value)
