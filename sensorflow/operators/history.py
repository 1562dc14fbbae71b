"""One typed history of numeric readings that grows with every landing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.parsing import decode_utf8, double_payload, int_payload
from sensorflow.operators.ordered import time_bucket
from sensorflow.sources.sinks import stored

# Records equal in these columns are one reading, sent again or landed again.
SENT = ["topic", "partition", "timestamp", "sent_key", "sent_value"]
COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "reading"]
DAY_MICROS = 86_400_000_000


def typed_readings(landed: DataFrame, whole: Sequence[str]) -> DataFrame:
    """The valid readings of a binary landing, each as often as it was sent or landed.

    Payloads of the topics ``whole`` are integers, those of all others decimals. Keys and
    payloads are kept byte for byte as ``sent_key`` and ``sent_value``.
    """
    sent = landed.select(*SENT[:3], F.col("key").alias("sent_key"), F.col("value").alias("sent_value"), "offset")
    text = decode_utf8("sent_value")
    reading = F.when(F.col("topic").isin(list(whole)), int_payload(text).cast("double")).otherwise(double_payload(text))
    return sent.withColumn("reading", reading).where(F.col("reading").isNotNull())


def first_sent(readings: DataFrame) -> DataFrame:
    """Each reading once, from the smallest offset it was sent with, sorted by ``day`` within a task.

    Readings are shuffled by short runs of time, which pack well, and sorted once: the table's
    files need no further sort. A hash table would hold nearly every reading, as few are sent again.
    """
    run = ["topic", "partition", "_run"]
    again = Window.partitionBy("day", *run, *(c for c in SENT if c not in run)).orderBy("offset")
    placed = readings.withColumn("_run", time_bucket("timestamp")).repartition(*run).withColumn("_place", F.row_number().over(again))
    return placed.where(F.col("_place") == 1).drop("_place", "_run")


def add_to_history(readings: DataFrame, table: str) -> DataFrame:
    """Append the readings that the folder ``table`` lacks, each once; return the whole history.

    The table is cut into days (UTC), and only days that the readings span are searched.
    A run that stopped while writing is made good by the next one over the same landing.
    Landings must come in offset order and one at a time.
    """
    spark = readings.sparkSession
    readings = readings.withColumn("day", F.floor(F.unix_micros("timestamp") / DAY_MICROS).cast("int"))
    first, last = readings.agg(F.min("day"), F.max("day")).first()
    new = first_sent(readings).withColumn("key", decode_utf8("sent_key"))
    if first is not None:
        held = stored(spark, table, new.schema).where(F.col("day").between(first, last)).select(*SENT).alias("held")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"held.{c}")) for c in SENT]
        new.alias("new").join(held, same, "left_anti").write.partitionBy("day").mode("append").parquet(table)
    return stored(spark, table, new.schema).select(*COLUMNS)
