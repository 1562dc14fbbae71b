"""Batch outputs: tables that a run writes once, and consumer commits."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sensorflow.sources.offsets import COMMIT_SCHEMA, latest_commits, next_commits


def write_once(rows: DataFrame, table: str) -> DataFrame:
    """Write the rows to the folder ``table`` unless an earlier attempt has; return what it holds.

    Every attempt has its own subfolder, and only a finished one counts. So a job
    that stopped while writing, or that is run again, leaves no row out and none twice.
    """
    spark = rows.sparkSession
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/*/_SUCCESS")
    fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.globStatus(done):
        rows.write.parquet(f"{table}/attempt-{uuid.uuid4().hex[:12]}")
    finished = min(f.getPath().getParent().toString() for f in fs.globStatus(done))
    return spark.read.schema(rows.schema).parquet(finished)


def stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows of a table's folder; none if there is no such folder yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def committed(spark: SparkSession, path: str) -> DataFrame:
    """The commits in a folder; none if there is no such folder yet."""
    return stored(spark, path, COMMIT_SCHEMA)


def commit_after_read(read: DataFrame, group: str, path: str) -> None:
    """Record where ``group`` resumes after ``read``: append one commit per partition read.

    The commit is the last offset read plus one, in the layout of the offsets
    log, so ``resume_positions`` over the appended log starts after this read.
    A position that is the group's latest in the folder already is not added again.
    """
    latest = latest_commits(committed(read.sparkSession, path))
    known = ["group_id", "topic", "partition", "committed_offset"]
    next_commits(read, group).join(latest, known, "left_anti").write.mode("append").parquet(path)
