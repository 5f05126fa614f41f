"""Manifest handling: which capture files to read.

A manifest is a hand-kept list of capture file paths.  Lines are stripped of surrounding
spaces, tabs, carriage returns and newlines, and blank lines are skipped; a stripped path then selects the captured lines
of exactly that file (no globbing, case and characters matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+\z"


def clean_paths(manifest: DataFrame) -> DataFrame:
    """Distinct stripped, non-blank paths of a manifest table with a ``path`` column."""
    stripped = F.regexp_replace(F.col("path"), _EDGE_SPACE, "")
    return (manifest.select(stripped.alias("path"))
            .filter(F.col("path").isNotNull() & (F.length("path") > 0))
            .distinct())


def manifest_scan(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """The captured lines of every file the manifest lists, fields unchanged.

    A semi join against the (small) distinct path list: Spark broadcasts the list when
    its measured size is under the broadcast threshold and shuffles both sides otherwise.
    """
    paths = clean_paths(manifest).withColumnRenamed("path", "source_file")
    return lines.join(paths, "source_file", "left_semi")


def unmatched_paths(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Listed paths that select no captured line (reported, never an error)."""
    files = lines.select("source_file").distinct()
    return (clean_paths(manifest)
            .join(files, F.col("path") == F.col("source_file"), "left_anti"))


def lines_per_file(classified: DataFrame) -> DataFrame:
    """Per capture file: lines, posts, rejects, receive-time span and last line number."""
    return classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("is_post")).alias("n_posts"),
        F.count_if(~F.col("is_post")).alias("n_rejected"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.max("line_no").alias("max_line_no"),
    )
