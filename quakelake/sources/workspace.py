"""Where jobs keep tables they publish, quarantine or stream into.

Written tables and streaming checkpoints must live on storage every executor
and the driver share.  The session's checkpoint directory
(``spark.checkpoint.dir``) names that place; a session without one uses its
warehouse folder, which every session has.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from quakelake.sources.tables import publish


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session, set if absent."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_work")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or warehouse)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job, below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "quakelake", f"{name}-{uuid.uuid4().hex}")


def materialise(df: DataFrame, name: str, sort_within: str | None = None) -> DataFrame:
    """Write ``df`` below the checkpoint root and return it read back.

    Used where a job passes over the same intermediate rows several times:
    reading a compact stored table is cheaper than re-running the plan, and a
    stored table survives the loss of an executor.

    ``sort_within`` sorts each written file by that column, so Parquet
    row-group statistics let later range filters on it skip row groups.
    """
    if sort_within:
        df = df.sortWithinPartitions(sort_within)
    return publish(df, fresh_dir(df.sparkSession, name))


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def numbered_folders(spark: SparkSession, parent: str, name: str) -> list[int]:
    """Numbers of the folders ``name=N`` below ``parent`` that were written completely."""
    files, where = _file_system(spark, os.path.join(parent, f"{name}=*", "_SUCCESS"))
    found = files.globStatus(where) or []
    return sorted(int(f.getPath().getParent().getName().partition("=")[2]) for f in found)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running job itself wrote."""
    files, where = _file_system(spark, path)
    files.delete(where, True)
