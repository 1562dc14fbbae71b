"""Which sensors fail or fall silent, and which consumers fall behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sensor_health(readings: DataFrame) -> DataFrame:
    """Per topic and key: records, rejected payloads, the last valid reading and the longest silence.

    ``readings`` holds each record once, with a null ``reading`` where its payload
    is not valid. Silences are measured between valid readings in time order: first
    within each hour, in one task, then between the hours of a sensor.
    """
    valid = F.col("reading").isNotNull()
    hourly = ["topic", "key", "_hour"]
    before = F.lag("timestamp").over(Window.partitionBy(*hourly, "_valid").orderBy("timestamp"))
    gap = lambda since, until: F.unix_micros(until) - F.unix_micros(since)
    hours = (
        readings.withColumns({"_hour": F.floor(F.unix_seconds("timestamp") / 3600), "_valid": valid})
        .repartition(*hourly)
        .withColumn("_before", before)
        .groupBy(*hourly)
        .agg(
            F.count("*").alias("_records"),
            F.count_if(~valid).alias("_rejected"),
            F.max(F.when(valid, F.struct("timestamp", "partition", "offset", "reading"))).alias("_latest"),
            F.min(F.when(valid, F.col("timestamp"))).alias("_first"),
            F.max(F.when(valid, gap("_before", "timestamp"))).alias("_gap"),
        )
    )
    earlier = Window.partitionBy("topic", "key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    return (
        hours.withColumn("_before", F.max("_latest.timestamp").over(earlier))
        .groupBy("topic", "key")
        .agg(
            F.sum("_records").alias("records"),
            F.sum("_rejected").alias("rejected"),
            F.max("_latest").alias("_last"),
            F.floor(F.max(F.greatest("_gap", gap("_before", "_first"))) / 1000).alias("longest_gap_ms"),
        )
        .select(
            "topic",
            "key",
            "records",
            "rejected",
            F.col("_last.timestamp").alias("last_seen"),
            F.col("_last.reading").alias("last_reading"),
            "longest_gap_ms",
        )
    )


def consumer_lag(positions: DataFrame, records: DataFrame) -> DataFrame:
    """How many records each group has still to read per partition, and since when.

    ``records`` holds each record's ``topic, partition, offset, timestamp`` once. They
    are first summed up between the start offsets that groups have on a partition,
    so a record is counted once however many groups read its topic.
    """
    partition = ["topic", "partition"]
    starts = positions.groupBy(*partition).agg(F.collect_set("start_offset").alias("_starts"))
    passed = F.array_max(F.filter("_starts", lambda s: s <= F.col("offset")))
    spans = (
        records.join(starts, partition)
        .groupBy(*partition, passed.alias("_from"))
        .agg(F.count("*").alias("_n"), F.min("timestamp").alias("_oldest"), F.max("offset").alias("_last"))
    )
    ahead = F.col("_from") >= F.col("start_offset")
    return (
        positions.join(spans, partition, "left")
        .groupBy("group_id", *partition, "start_offset")
        .agg(
            (F.max("_last") + 1).alias("end_offset"),
            F.coalesce(F.sum(F.when(ahead, F.col("_n"))), F.lit(0)).cast("long").alias("unread"),
            F.min(F.when(ahead, F.col("_oldest"))).alias("oldest_unread"),
        )
    )
