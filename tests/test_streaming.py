"""Streaming jobs: any micro-batch cuts and restarts give the batch result."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pytest
from cases import at, make_records

from sensorflow.plans import jobs
from sensorflow.streaming import queries as sq


def _land(df, folder, cuts):
    """Write the records as one file per cut (offset ranges), in arrival order."""
    rows = sorted(df.collect(), key=lambda r: (r.offset, r.partition))
    bounds = [0, *cuts, len(rows)]
    for lo, hi in zip(bounds, bounds[1:]):
        part = df.sparkSession.createDataFrame(rows[lo:hi], df.schema)
        part.coalesce(1).write.mode("append").parquet(folder)
    return folder


def _as_set(df):
    return sorted((r.key, r.window_start, r.n, round(r.average, 9)) for r in df.collect())


def test_event_stream_counts_a_late_copy_once(spark):
    run = tempfile.mkdtemp(prefix="sf-test-")
    df = make_records(spark, [(i, "s1", str(20 + i)) for i in range(6)], topic="room-temperature")
    rows = df.collect()
    for chunk in (rows[:3], rows[3:], rows[1:2]):  # the last file repeats a record already landed
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.mode("append").parquet(f"{run}/temperature_records.parquet")
    out = sq.event_stream(spark, run, max_files_per_trigger=1)
    assert sorted(r.offset for r in out.collect()) == [0, 1, 2, 3, 4, 5]
