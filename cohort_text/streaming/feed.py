"""Structured Streaming jobs over the captured feed.

The feed is read as a stream of Parquet capture files with a fixed schema (new files are
picked up as they land).  Every job keeps its progress in a checkpoint folder, so a job
that is stopped and started again resumes where it left off, and writes through a sink
that is idempotent per micro-batch, so a batch replayed after a failure is written once.

Sums (posts per group, lines per post) are reduced within each micro-batch and appended;
reading the table adds the batches up.  Other aggregates go into a :class:`KeyedChangeLog`:
every micro-batch appends the rows whose aggregate changed, and the current table is the
latest row per key.  Appends stay proportional to the batch, never to the whole table.

Hourly windows are keyed by ``window_start`` (creation time truncated to the UTC hour).
A line counts only when it was received at most 2 hours after its window closed; later
lines go to a late-line report.  That rule depends only on the line itself.  Counted lines
are stored by day of their window, and each micro-batch counts anew the windows that it
adds to.  There is no watermark, so a post dated in the future can't close earlier windows.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohort_text.functions.time import utc_hour_start
from cohort_text.operators import groups as G
from cohort_text.operators import ingest as I
from cohort_text.operators import tokens as T
from cohort_text.plans.storage import lasting_dir, work_dir, write_table
from cohort_text.sources import tables

FEED_SCHEMA = "source_file string, line_no bigint, received_at timestamp, value string"
# A line may arrive up to this long after its hourly window closes.
ALLOWED_LATENESS_HOURS = 2
_DAY_SECONDS = 86_400


def read_feed_stream(spark: SparkSession, folder: str, pattern: str = "feed_lines*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured lines as a stream: every Parquet file in ``folder`` matching ``pattern``."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("basePath", folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(folder, pattern))


class BatchTable:
    """A table to which each micro-batch adds one folder.

    ``write`` replaces the folder of one batch id, so a replayed batch overwrites its own
    earlier attempt.
    """

    def __init__(self, root: str):
        self.root = root

    def write(self, batch: DataFrame, batch_id: int, *partition_by: str) -> None:
        """Write the rows of one micro-batch, replacing an earlier attempt of it."""
        batch.write.mode("overwrite").partitionBy(*partition_by) \
            .parquet(os.path.join(self.root, f"batch={batch_id:012d}"))

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """All rows with the ``batch`` that wrote them; none before the first batch."""
        return _table(spark, self.root, f"{schema}, batch bigint")


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class KeyedChangeLog(BatchTable):
    """A table maintained by appending each micro-batch's changed rows.

    ``current`` keeps, per key, the row of the latest batch.  ``compact`` writes the
    current table as a snapshot covering every batch so far; later reads start from the
    newest snapshot and only the batches written after it, so reading does not grow with
    the age of the stream.
    """

    def __init__(self, root: str, keys: list[str]):
        super().__init__(root)
        self.keys = keys
        self.snapshots = root.rstrip("/") + "_snapshots"

    def _latest_snapshot(self, spark: SparkSession, schema: str) -> tuple[DataFrame, int]:
        snapshots = _table(spark, self.snapshots, f"{schema}, upto bigint")
        upto = snapshots.agg(F.coalesce(F.max("upto"), F.lit(-1))).first()[0]
        return snapshots.filter(F.col("upto") == upto).withColumnRenamed("upto", "batch"), upto

    def current(self, spark: SparkSession, schema: str) -> DataFrame:
        """The table as of the latest batch: the newest row per key."""
        snapshot, upto = self._latest_snapshot(spark, schema)
        log = self.read(spark, schema).filter(F.col("batch") > upto).unionByName(snapshot)
        values = [c for c in log.columns if c not in self.keys and c != "batch"]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
        return latest.select(*self.keys, *[F.col("_v." + c).alias(c) for c in values])

    def compact(self, spark: SparkSession, schema: str) -> None:
        """Write the current table as a snapshot of every batch written so far."""
        upto = self.read(spark, schema).agg(F.max("batch")).first()[0]
        if upto is None or upto <= self._latest_snapshot(spark, schema)[1]:
            return
        self.current(spark, schema).write.mode("overwrite").parquet(
            os.path.join(self.snapshots, f"upto={upto}"))


def _run(query_df: DataFrame, mode: str, sink, checkpoint: str,
         available_now: bool = True) -> StreamingQuery:
    writer = query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(sink) if callable(sink) else writer.format("parquet") \
        .option("path", sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _finish(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()


def _classified(stream: DataFrame) -> DataFrame:
    return I.classified_lines(stream)


# --- jobs --------------------------------------------------------------------------------

def stream_posts_per_group(spark: SparkSession, stream: DataFrame, memberships: DataFrame,
                           work: str) -> DataFrame:
    """Running post-line counts per group; returns the current table after the run."""
    posts = _classified(stream).filter("is_post").select("user_id")
    counts = BatchTable(os.path.join(work, "table"))
    _finish(_run(posts, "append",
                 lambda batch, i: counts.write(G.posts_per_group(batch, memberships), i),
                 os.path.join(work, "checkpoint")))
    return counts.read(spark, "group_id int, n_posts bigint").groupBy("group_id") \
        .agg(F.sum("n_posts").alias("n_posts"))


def stream_token_reach(spark: SparkSession, stream: DataFrame, work: str) -> DataFrame:
    """Running distinct-user reach per token; per-token user state is kept by the
    de-duplication of (user, token) pairs across batches."""
    posts = _classified(stream).filter("is_post").select("source_file", "line_no", "user_id",
                                                          "text")
    pairs = T.tokenize_posts(posts).select(
        "user_id", F.explode(F.array_distinct("tokens")).alias("token"))
    reach = pairs.dropDuplicates(["user_id", "token"]).groupBy("token") \
        .agg(F.count(F.lit(1)).alias("n_users"))
    log = KeyedChangeLog(os.path.join(work, "table"), ["token"])
    _finish(_run(reach, "update", log.write, os.path.join(work, "checkpoint")))
    return log.current(spark, "token string, n_users bigint")


def stream_rejected_lines(spark: SparkSession, stream: DataFrame, work: str) -> DataFrame:
    """Unusable lines appended to a quarantine table, each written exactly once."""
    rejected = _classified(stream).filter(~F.col("is_post")) \
        .select("source_file", "line_no", "value", "reason")
    path = os.path.join(work, "quarantine")
    _finish(_run(rejected, "append", path, os.path.join(work, "checkpoint")))
    return spark.read.schema("source_file string, line_no bigint, value string, reason string") \
        .parquet(path)


def _merged_posts(rows: DataFrame) -> DataFrame:
    """One row per post id: its earliest received line and the sum of ``n_lines``."""
    order = F.struct("received_at", "source_file", "line_no")
    kept = [c for c in rows.columns if c not in ("post_id", "n_lines", "batch")]
    return rows.groupBy("post_id").agg(F.min_by(F.struct(*kept), order).alias("_first"),
                                       F.sum("n_lines").alias("n_lines")) \
        .select("post_id", "_first.*", "n_lines")


def stream_ingest_posts(spark: SparkSession, stream: DataFrame, work: str) -> DataFrame:
    """Posts keyed by post id, upserted as the feed streams in; lines without a usable
    post or post id go to a quarantine stream.

    Each batch stores one row per post id it holds; the table merges them.
    """
    classified = _classified(stream)
    keyed = I.post_details(classified).filter(F.col("post_id").isNotNull()).select(
        "post_id", "received_at", "source_file", "line_no", "user_id", "text", "created_at",
        F.lit(1).cast("bigint").alias("n_lines"))
    quarantine = classified.filter(~F.col("is_post") | F.col("post_id").isNull()).select(
        "source_file", "line_no", "value",
        F.coalesce(F.col("reason"), F.lit("missing_post_id")).alias("reason"))
    posts = BatchTable(os.path.join(work, "posts"))
    _finish(
        _run(keyed, "append", lambda batch, i: posts.write(_merged_posts(batch), i),
             os.path.join(work, "checkpoint_posts")),
        _run(quarantine, "append", os.path.join(work, "quarantine"),
             os.path.join(work, "checkpoint_quarantine")))
    stored = posts.read(spark, "post_id string, received_at timestamp, source_file string, "
                               "line_no bigint, user_id string, text string, "
                               "created_at timestamp, n_lines bigint")
    return _merged_posts(stored).select("post_id", "user_id", "text", "created_at",
                                        F.col("received_at").alias("first_received_at"), "n_lines")


def _hourly(classified: DataFrame) -> DataFrame:
    """Posts with a string post id and a readable creation time, with window_start and
    whether the line arrived too late."""
    d = I.post_details(classified).filter(F.col("post_id").isNotNull()
                                          & F.col("created_at").isNotNull())
    ws = utc_hour_start(F.col("created_at"))
    deadline = ws + F.expr(f"INTERVAL {1 + ALLOWED_LATENESS_HOURS} HOURS")
    return d.select("*", ws.alias("window_start"),
                    (F.col("received_at") > deadline).alias("is_late"))


def _count_windows(spark: SparkSession, rows: DataFrame, schema: str, keys: dict[str, str],
                   work: str) -> DataFrame:
    """Distinct posts and authors of the streamed ``rows`` per window and ``keys`` (name to
    type); late rows are stored but not counted."""
    lines = BatchTable(os.path.join(work, "lines"))
    names = ["window_start", *keys]
    log = KeyedChangeLog(os.path.join(work, "table"), names)

    def add(batch: DataFrame, batch_id: int) -> None:
        day = F.floor(F.unix_timestamp("window_start") / _DAY_SECONDS).cast("int")
        lines.write(batch.withColumn("window_day", day), batch_id, "window_day")
        # Later batches exist only where this one is replayed; it must not count them.
        stored = lines.read(batch.sparkSession, f"{schema}, window_day int") \
            .filter((F.col("batch") <= batch_id) & ~F.col("is_late"))
        window = ["window_day", "window_start"]
        changed = stored.filter(F.col("batch") == batch_id).select(*window).distinct()
        log.write(stored.join(changed, window, "left_semi").groupBy(*names).agg(
            F.count_distinct("post_id").alias("n_posts"),
            F.count_distinct("user_id").alias("n_users")), batch_id)

    _finish(_run(rows, "append", add, os.path.join(work, "checkpoint")))
    columns = ", ".join(f"{name} {kind}" for name, kind in keys.items())
    return log.current(spark, f"window_start timestamp, {columns}, n_posts bigint, n_users bigint")


_GROUP_LINES = ("source_file string, line_no bigint, post_id string, user_id string, "
                "received_at timestamp, window_start timestamp, is_late boolean, group_id int")


def stream_hourly_group_activity(spark: SparkSession, stream: DataFrame,
                                 memberships: DataFrame, work: str) -> DataFrame:
    """Distinct posts and authors per (UTC creation hour, group); late lines are dropped
    and reported by :func:`late_lines`."""
    rows = G.assign_groups(_hourly(_classified(stream)), memberships).select(
        "source_file", "line_no", "post_id", "user_id", "received_at", "window_start",
        "is_late", "group_id")
    return _count_windows(spark, rows, _GROUP_LINES, {"group_id": "int"}, work) \
        .select("window_start", "group_id", "n_posts", "n_users")


def late_lines(spark: SparkSession, work: str) -> DataFrame:
    """Lines that :func:`stream_hourly_group_activity` dropped as received too late."""
    return BatchTable(os.path.join(work, "lines")).read(spark, _GROUP_LINES).filter("is_late") \
        .select("source_file", "line_no", "post_id", "window_start", "received_at")


def stream_hourly_hashtag_reach(spark: SparkSession, stream: DataFrame, work: str) -> DataFrame:
    """Distinct users and posts per (UTC creation hour, hashtag); late lines dropped."""
    hourly = _hourly(_classified(stream)).filter(~F.col("is_late"))
    tags = T.tokenize_posts(hourly.select("source_file", "line_no", "user_id", "text",
                                          "post_id", "window_start", "is_late")) \
        .select("window_start", "user_id", "post_id", "is_late",
                F.explode(F.filter(F.array_distinct("tokens"),
                                   lambda t: t.startswith("#") & (F.length(t) > 1)))
                .alias("hashtag"))
    schema = "window_start timestamp, user_id string, post_id string, is_late boolean, hashtag string"
    return _count_windows(spark, tags, schema, {"hashtag": "string"}, work) \
        .select("window_start", "hashtag", "n_users", "n_posts")


def stream_late_lines(spark: SparkSession, stream: DataFrame, work: str) -> DataFrame:
    """Per hourly window: lines dropped as received too late for the hourly jobs, and
    the greatest delay (hours after the window closed) among them."""
    late = _hourly(_classified(stream)).filter("is_late")
    hours_after_close = (F.unix_timestamp("received_at") - F.unix_timestamp("window_start")
                         - 3600) / 3600.0
    report = late.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_late_lines"),
        F.max(hours_after_close).alias("max_hours_after_close"))
    log = KeyedChangeLog(os.path.join(work, "late"), ["window_start"])
    _finish(_run(report, "update", log.write, os.path.join(work, "checkpoint")))
    return log.current(spark, "window_start timestamp, n_late_lines bigint, "
                              "max_hours_after_close double")


# --- entry points over a folder of input tables ------------------------------------------

def _work(spark: SparkSession, name: str, folder: str, work: str | None) -> str:
    """Where a stream keeps its progress and results; by default runs over one folder share it."""
    return work or lasting_dir(spark, name, folder)


def _members(spark: SparkSession, folder: str) -> DataFrame:
    """Memberships, written once so that micro-batches don't build them again."""
    return write_table(G.load_memberships(tables.user_groups(spark, folder)),
                       work_dir(spark, "memberships"))


def run_posts_per_group(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the folder's feed files into running post counts per group."""
    members = _members(spark, folder)
    return stream_posts_per_group(spark, read_feed_stream(spark, folder), members,
                                  _work(spark, "stream_posts_per_group", folder, work))


def run_token_reach(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the folder's feed files into running token reach."""
    return stream_token_reach(spark, read_feed_stream(spark, folder),
                              _work(spark, "stream_token_reach", folder, work))


def run_rejected_lines(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the folder's feed files into the quarantine table."""
    return stream_rejected_lines(spark, read_feed_stream(spark, folder),
                                 _work(spark, "stream_rejected_lines", folder, work))


def run_ingest_posts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the folder's feed files into the posts table keyed by post id."""
    return stream_ingest_posts(spark, read_feed_stream(spark, folder),
                               _work(spark, "stream_ingest_posts", folder, work))


def run_hourly_group_activity(spark: SparkSession, folder: str,
                              work: str | None = None) -> DataFrame:
    """Stream the folder's feed files into hourly posts and authors per group."""
    members = _members(spark, folder)
    return stream_hourly_group_activity(spark, read_feed_stream(spark, folder), members,
                                        _work(spark, "stream_hourly_group_activity", folder, work))


def run_hourly_hashtag_reach(spark: SparkSession, folder: str,
                             work: str | None = None) -> DataFrame:
    """Stream the folder's feed files into hourly hashtag reach."""
    return stream_hourly_hashtag_reach(spark, read_feed_stream(spark, folder),
                                       _work(spark, "stream_hourly_hashtag_reach", folder, work))


def run_late_lines(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the folder's feed files into the per-window late-line report."""
    return stream_late_lines(spark, read_feed_stream(spark, folder),
                             _work(spark, "stream_late_lines", folder, work))
