"""Incremental maintenance of persisted tables under daily batches of feed lines.

A *batch* is the set of feed lines received on one UTC date.  Two stores are kept:

* :class:`ReachStore` - the mention table (one row per distinct user and token, with
  the batch day that first added it) and the token reach derived from it;
* :class:`ProfileStore` - one row per author with the profile of their latest post.

Each store records which batch dates it has applied, so applying a date again changes
nothing.  Pending dates are merged in one Spark job: because a stored pair keeps the
earliest day that added it and a profile keeps the latest post, merging several days at
once gives exactly the state of applying them one after another in date order.  Each
merge writes new files and never rewrites a file it reads, so a failed run can simply
be repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cohort_text.functions.time import utc_date
from cohort_text.operators import groups as G
from cohort_text.operators import ingest as I
from cohort_text.operators import tokens as T


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty table when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


class _DatedStore:
    """Common bookkeeping: the applied-dates table and versioned snapshots."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.applied_path = os.path.join(root, "applied_days")

    def applied_days(self) -> DataFrame:
        """Batch dates applied so far, with the snapshot version each produced."""
        return _read_or_empty(self.spark, self.applied_path, "day date, version string")

    def pending(self, lines: DataFrame, days: list | None) -> DataFrame:
        """Lines of batch dates not applied yet (optionally only the given dates)."""
        dated = lines.withColumn("_day", utc_date(F.col("received_at")))
        if days is not None:
            dated = dated.filter(F.col("_day").isin(days))
        done = self.applied_days().select(F.col("day").alias("_day"))
        return dated.join(F.broadcast(done), "_day", "left_anti")

    def current_version(self) -> str | None:
        """Name of the newest snapshot, or None before the first merge."""
        rows = self.applied_days().agg(F.max("version")).first()
        return rows[0] if rows else None

    def next_version(self) -> str:
        """Name for the snapshot the next merge writes."""
        n = self.applied_days().select("version").distinct().count()
        return f"v{n + 1:06d}"

    def record(self, new_days: DataFrame, version: str) -> None:
        """Record batch dates as applied by the given snapshot."""
        new_days.select("day", F.lit(version).alias("version")) \
            .write.mode("append").parquet(self.applied_path)


class ReachStore(_DatedStore):
    """Persisted mention table and token reach, merged batch by batch."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.mentions_path = os.path.join(root, "mentions")
        self.reach_root = os.path.join(root, "reach")

    def mentions(self) -> DataFrame:
        """The stored mention table, partitioned by the day that added each pair."""
        return _read_or_empty(self.spark, self.mentions_path,
                              "user_id string, group_id int, token string, day date")

    def reach(self) -> DataFrame:
        """Token reach and first-seen day as of the newest snapshot."""
        version = self.current_version()
        if version is None:
            return self.spark.createDataFrame([], "token string, n_users bigint, first_seen_day date")
        return self.spark.read.parquet(os.path.join(self.reach_root, version))

    def apply(self, lines: DataFrame, memberships: DataFrame, days: list | None = None) -> None:
        """Merge every pending batch date of ``lines`` into the store."""
        pending = self.pending(lines, days)
        new_days = pending.select(F.col("_day").alias("day")).distinct().collect()
        if not new_days:
            return
        posts = I.classify(I.parse_lines(pending)).filter("is_post") \
            .select("user_id", "text", "_day")
        pairs = (T.tokenize_posts(posts)
                 .select("user_id", "_day", F.explode(F.array_distinct("tokens")).alias("token"))
                 .groupBy("user_id", "token").agg(F.min("_day").alias("day")))
        fresh = pairs.join(self.mentions().select("user_id", "token"), ["user_id", "token"],
                           "left_anti")
        fresh = G.assign_groups(fresh, memberships).select("user_id", "group_id", "token", "day")
        fresh.write.mode("append").partitionBy("day").parquet(self.mentions_path)

        # The pairs of the new dates are exactly the stored rows in their day partitions;
        # add them to the previous reach instead of recounting the whole store.
        added_days = [r.day for r in new_days]
        added = (self.spark.read.parquet(self.mentions_path)
                 .filter(F.col("day").isin(added_days))
                 .groupBy("token").agg(F.count(F.lit(1)).alias("n_users"),
                                       F.min("day").alias("first_seen_day")))
        reach = (self.reach().unionByName(added).groupBy("token")
                 .agg(F.sum("n_users").cast("bigint").alias("n_users"),
                      F.min("first_seen_day").alias("first_seen_day")))
        version = self.next_version()
        reach.write.mode("overwrite").parquet(os.path.join(self.reach_root, version))
        self.record(self.spark.createDataFrame([(r.day,) for r in new_days], "day date"), version)


class ProfileStore(_DatedStore):
    """Persisted user dimension holding each author's latest seen profile."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.users_root = os.path.join(root, "users")

    def users(self) -> DataFrame:
        """The user dimension as of the newest snapshot."""
        version = self.current_version()
        if version is None:
            return self.spark.createDataFrame(
                [], "user_id string, screen_name string, name string, user_lang string, "
                    "last_seen_at timestamp, _src string, _line bigint, n_posts bigint")
        return self.spark.read.parquet(os.path.join(self.users_root, version))

    def apply(self, lines: DataFrame, days: list | None = None) -> None:
        """Merge every pending batch date of ``lines`` into the user dimension."""
        pending = self.pending(lines, days)
        new_days = pending.select(F.col("_day").alias("day")).distinct().collect()
        if not new_days:
            return
        details = I.post_details(I.classify(I.parse_lines(pending)))
        order = F.struct("received_at", "source_file", "line_no")
        latest = details.groupBy("user_id").agg(
            F.max_by(F.struct("screen_name", "name", "user_lang", "received_at",
                              "source_file", "line_no"), order).alias("p"),
            F.count(F.lit(1)).alias("n_posts"))
        batch = latest.select("user_id", "p.screen_name", "p.name", "p.user_lang",
                              F.col("p.received_at").alias("last_seen_at"),
                              F.col("p.source_file").alias("_src"),
                              F.col("p.line_no").alias("_line"), "n_posts")
        merged = (self.users().unionByName(batch).groupBy("user_id").agg(
            F.max_by(F.struct("screen_name", "name", "user_lang", "last_seen_at", "_src", "_line"),
                     F.struct("last_seen_at", "_src", "_line")).alias("p"),
            F.sum("n_posts").cast("bigint").alias("n_posts"))
            .select("user_id", "p.*", "n_posts"))
        version = self.next_version()
        merged.write.mode("overwrite").parquet(os.path.join(self.users_root, version))
        self.record(self.spark.createDataFrame([(r.day,) for r in new_days], "day date"), version)


class DelayStore(_DatedStore):
    """How long retweets take, as one summary per group and batch date.

    A summary holds counts and a quantile sketch of the delays, so quantiles over any number of
    days come from the summaries alone.
    """

    # Size of a sketch: quantiles are off by less than a hundredth of the delays.
    SKETCH_SIZE = 400

    def summaries(self) -> DataFrame:
        """The stored summaries."""
        return _read_or_empty(self.spark, os.path.join(self.root, "summaries"),
                              "group_id int, n_retweets bigint, n_without_delay bigint, delays binary, day date")

    def apply(self, lines: DataFrame, memberships: DataFrame, days: list | None = None) -> None:
        """Add a summary for every pending batch date of ``lines``.

        Dates are partitions that a repeated run replaces, so one that failed before its dates
        were recorded leaves nothing twice."""
        pending = self.pending(lines, days)
        new_days = pending.select(F.col("_day").alias("day")).distinct().collect()
        if not new_days:
            return
        delay = F.unix_timestamp("created_at") - F.unix_timestamp("original_created_at")
        retweets = I.post_details(I.classify(I.parse_lines(pending))).filter("is_retweet") \
            .select("user_id", F.col("_day").alias("day"), F.when(delay >= 0, delay).alias("delay"))
        G.assign_groups(retweets, memberships).groupBy("group_id", "day").agg(
            F.count("delay").alias("n_retweets"), F.count_if(F.col("delay").isNull()).alias("n_without_delay"),
            F.kll_sketch_agg_bigint("delay", self.SKETCH_SIZE).alias("delays")) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(os.path.join(self.root, "summaries"))
        self.record(self.spark.createDataFrame([(r.day,) for r in new_days], "day date"), self.next_version())

    def delays(self) -> DataFrame:
        """``(group_id, n_retweets, n_without_delay, median_seconds, p90_seconds)`` over all stored days."""
        merged = self.summaries().groupBy("group_id").agg(
            F.sum("n_retweets").alias("n_retweets"), F.sum("n_without_delay").alias("n_without_delay"),
            F.kll_merge_agg_bigint("delays", self.SKETCH_SIZE).alias("delays"))
        quantiles = [F.when(F.col("n_retweets") > 0, F.kll_sketch_get_quantile_bigint("delays", F.lit(q))).cast("double").alias(name)
                     for q, name in ((0.5, "median_seconds"), (0.9, "p90_seconds"))]
        return merged.select("group_id", "n_retweets", "n_without_delay", *quantiles)


def batch_days(lines: DataFrame) -> list:
    """The UTC receipt dates present in ``lines``, in date order."""
    return [r.day for r in lines.select(utc_date(F.col("received_at")).alias("day"))
            .distinct().orderBy("day").collect()]
