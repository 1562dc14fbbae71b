"""Streaming queries over a folder of landed tables, one function per query.

Each function reads a landed table as a record stream, runs its query to the
end of the available input (``trigger(availableNow=True)``) in a new folder under
the session's checkpoint root, and returns the output read back as a batch
DataFrame. ``max_files_per_trigger`` cuts the input into several micro-batches
when the table is stored as several files.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.functions.formatting import window_key_bytes
from sensorflow.plans.queries import CO2, ROUTES, TEMPERATURE, WIRE, route, table_path
from sensorflow.session import run_folder
from sensorflow.sources.records import RECORD_ID, RECORD_SCHEMA, WIRE_SCHEMA, decode_records, stream_records, subscribe

# Schemas of the outputs, so an output a stream never wrote to reads as empty.
PAIR_SCHEMA = "partition int, offset bigint, window_start timestamp, window_end timestamp"
ALERT_MESSAGE_SCHEMA = "topic string, key binary, value string"
AVERAGE_MESSAGE_SCHEMA = f"{ALERT_MESSAGE_SCHEMA}, n bigint"

SERVICE_COLUMNS = ["route", "topic", "partition", "offset", "key", "state", "average"]

# Opens the record stream of a topic.
Source = Callable[[str], DataFrame]


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed") from error


def _stream(spark: SparkSession, folder: str, table: str, topic: str | None, max_files: int | None) -> DataFrame:
    records = stream_records(spark, table_path(folder, table), max_files_per_trigger=max_files)
    return subscribe(records, topic) if topic else records


def start(records: DataFrame, step: Callable[[DataFrame, int], None], run: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a job on a record stream; the same ``run`` folder continues where it stopped."""
    return (
        records.writeStream.foreachBatch(step)
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


# --- sources -----------------------------------------------------------------


def event_stream(
    spark: SparkSession, folder: str, topic: str = "room-temperature", max_files_per_trigger: int | None = None
) -> DataFrame:
    """One topic as a keyed record stream with event time; every distinct record, as landed.

    Records are appended as they come and copies are dropped when reading back,
    so the stream keeps no state and a copy may come at any time.
    """
    run = run_folder(spark, "event_stream")
    q = (
        _stream(spark, folder, TEMPERATURE, topic, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("path", f"{run}/records")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _finish(q)
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{run}/records").dropDuplicates(RECORD_ID)


# --- CO2 alerts --------------------------------------------------------------


# --- rolling temperature -----------------------------------------------------


# --- both jobs -----------------------------------------------------------------


def _stop(query: StreamingQuery, patience: float = 60.0) -> None:
    """Stop a stream between two batches if it comes to that in time, so that no batch is broken off."""
    until = time.monotonic() + patience
    while query.isActive and query.status["isTriggerActive"] and time.monotonic() < until:
        time.sleep(0.02)
    query.stop()


def _wait(started: list[StreamingQuery], trigger: dict | None) -> None:
    """Wait until all jobs have read their input, or with a lasting trigger until one stops; raise if one failed."""
    ending = not trigger or bool({"availableNow", "once"} & trigger.keys())
    while any(q.isActive for q in started):
        ended = [q for q in started if not q.isActive]
        if any(q.exception() for q in ended) or ended and not ending:
            break
        time.sleep(0.2)
    for q in started:
        _stop(q)
    for q in started:
        _finish(q)


def landed_topic(spark: SparkSession, folder: str, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The record stream of a topic, whichever landed tables hold it; binary records are decoded."""
    wire = stream_records(spark, table_path(folder, WIRE), max_files_per_trigger=max_files_per_trigger, schema=WIRE_SCHEMA)
    records = decode_records(subscribe(wire, topic))
    for table in (CO2, TEMPERATURE):
        records = records.unionByName(_stream(spark, folder, table, topic, max_files_per_trigger))
    return records
