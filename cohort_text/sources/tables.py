"""Readers for the job's inputs.

The job reads four tables stored as Parquet under one folder:

* ``feed_lines(source_file, line_no, received_at, value)`` - raw captured lines
* ``user_groups(user_id, group_id)`` - raw user-to-group membership rows
* ``keyword_sets(label, keyword)`` - labelled keyword sets
* ``capture_manifest(path)`` - a hand-kept list of capture files to read

Readers return lazy DataFrames; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_LINES = "feed_lines"
USER_GROUPS = "user_groups"
KEYWORD_SETS = "keyword_sets"
CAPTURE_MANIFEST = "capture_manifest"


def table_path(folder: str, name: str) -> str:
    """Path of one input table inside the folder."""
    return os.path.join(folder, name + ".parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least the cluster's default parallelism.

    Parquet splits only at row-group boundaries, so a table written as one large row
    group is scanned by a single task and every per-line step after it (JSON parsing,
    tokenisation) would run on one core.  Only when the scan yields fewer partitions
    than the cluster has task slots are the rows redistributed round-robin; a table
    stored as many files or row groups is left as the scan splits it.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw captured lines, spread over the cluster's task slots (see :func:`spread`)."""
    return spread(read_table(spark, folder, FEED_LINES))


def user_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Membership rows with user ids as strings and groups as integers."""
    return read_table(spark, folder, USER_GROUPS).select(
        F.col("user_id").cast("string").alias("user_id"),
        F.col("group_id").cast("int").alias("group_id"))


def keyword_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled keyword rows."""
    return read_table(spark, folder, KEYWORD_SETS).select(
        F.col("label").cast("string"), F.col("keyword").cast("string"))


def capture_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest lines, one capture file path each."""
    return read_table(spark, folder, CAPTURE_MANIFEST).select(F.col("path").cast("string"))
