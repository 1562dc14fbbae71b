"""The no-grace lateness rule, computed exactly on batch tables.

Per topic partition, in offset order, stream time is the largest timestamp of
the valid readings so far, the current one included. A reading still counts in
one of its windows only if that window's end lies after the stream time: a late
reading may keep its later windows and lose its earlier ones. Invalid records
never move the clock, because they are dropped before it is computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.ordered import OFFSET_BUCKET_BITS, offset_bucket, running_max

CLOCK_SCOPE = ["topic", "partition"]


def with_stream_time(readings: DataFrame, bucket_bits: int = OFFSET_BUCKET_BITS) -> DataFrame:
    """Add ``stream_time`` to valid readings; copies of a record are dropped in the same pass.

    One shuffle on (topic, partition, offset range): each range of
    ``2**bucket_bits`` offsets is sorted in its own task, so a hot partition
    is spread over many tasks.
    """
    return running_max(
        readings,
        scope=CLOCK_SCOPE,
        order=["offset"],
        bucket=offset_bucket("offset", bucket_bits),
        value=F.col("timestamp"),
        out="stream_time",
        dedupe_on="offset",
    )


def mark_late(windowed: DataFrame) -> DataFrame:
    """Add ``kept``: the window is still open at the reading's stream time."""
    return windowed.withColumn("kept", F.col("window_end") > F.col("stream_time"))


def drop_late(windowed: DataFrame) -> DataFrame:
    """Keep the (reading, window) pairs that count."""
    return windowed.where(F.col("window_end") > F.col("stream_time"))


def late_reading_report(marked: DataFrame, key: str = "key") -> DataFrame:
    """Per key and window, readings that counted and readings dropped as late."""
    kept = F.col("kept").cast("long")
    return marked.groupBy(key, "window_start", "window_end").agg(
        F.sum(kept).alias("counted"), F.sum(1 - kept).alias("dropped")
    )


def stream_time_snapshot(readings: DataFrame) -> DataFrame:
    """The clock each partition carries at the end of the input.

    The largest timestamp and the largest offset among its valid readings; a
    plain aggregate, since the final running max needs no order.
    """
    return readings.groupBy(*CLOCK_SCOPE).agg(
        F.max("timestamp").alias("stream_time"), F.max("offset").alias("offset")
    )
