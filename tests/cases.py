"""Builders of small hand-made record tables for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from sensorflow.sources.records import RECORD_SCHEMA

# Times in the hand cases are seconds after this instant.
BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return BASE + timedelta(seconds=seconds)


def make_records(spark, rows, topic="temperature", partition=0):
    """Records from (seconds, key, value) tuples; offsets count from 0 in list order."""
    data = [(topic, partition, i, at(t), k, v) for i, (t, k, v) in enumerate(rows)]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def ramp(n: int, key="s1"):
    """Reading i at 15*i seconds with value 20 + i."""
    return [(15 * i, key, str(20 + i)) for i in range(n)]
