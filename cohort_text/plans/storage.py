"""Where jobs write their tables, and how.

Jobs that persist tables write under the folder Spark is configured to use for
checkpoints (``spark.checkpoint.dir``), which on a cluster is shared storage every
executor can reach.  Only when the session names no such folder (local runs and tests)
is a fresh local folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_WORK_SUBDIR = "cohort_text"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir`` on shared storage); a
    local-mode session without one gets a new local folder, registered as its
    checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage; "
                               "jobs write intermediate tables and checkpoints there")
        root = tempfile.mkdtemp(prefix="cohort-text-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of one job under the checkpoint folder."""
    return os.path.join(checkpoint_root(spark), _WORK_SUBDIR,
                        f"{name}-{uuid.uuid4().hex[:12]}")


def lasting_dir(spark: SparkSession, name: str, folder: str) -> str:
    """The folder that every run of one job over one input folder shares, under the checkpoint
    folder: a later run replaces, extends or resumes what an earlier one left."""
    place = hashlib.sha256(os.path.normpath(folder).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), _WORK_SUBDIR, f"{name}-of-{place}")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing earlier output) and read it back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_table(spark: SparkSession, path: str) -> None:
    """Remove a table that this run wrote in a new folder of its own (see :func:`work_dir`)."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
