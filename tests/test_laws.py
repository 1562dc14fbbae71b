"""Laws that hold over the landed tables, whatever their contents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorflow.plans import queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_window_counts_add_up_to_ten_per_reading(spark, folder):
    readings = queries.double_readings(spark, folder).count()
    total = queries.window_sum_count(spark, folder).agg(F.sum("n")).first()[0]
    assert total == 10 * readings


def test_counted_plus_dropped_is_every_covering_reading(spark, folder):
    report = queries.late_reading_report(spark, folder)
    totals = queries.window_sum_count(spark, folder)
    joined = report.join(totals, ["key", "window_start", "window_end"], "full_outer")
    assert joined.where(F.col("n").isNull() | F.col("counted").isNull()).count() == 0
    assert joined.where(F.col("counted") + F.col("dropped") != F.col("n")).count() == 0


def test_rejects_and_readings_partition_the_records(spark, folder):
    rejected = queries.rejected_readings(spark, folder)
    ints = queries.int_readings(spark, folder).count()
    doubles = queries.double_readings(spark, folder).count()
    co2 = queries._records(spark, folder, queries.CO2).distinct().count()
    temp = queries._records(spark, folder, queries.TEMPERATURE).distinct().count()
    assert rejected.where(F.col("topic") == "co2-ppm").count() + ints == co2
    assert rejected.where(F.col("topic") == "room-temperature").count() + doubles == temp


def test_stream_time_never_decreases_along_offsets(spark, folder):
    pairs = queries.drop_late(spark, folder).select("partition", "offset", "stream_time").distinct()
    w = Window.partitionBy("partition").orderBy("offset")
    back = pairs.withColumn("prev", F.lag("stream_time").over(w)).where(F.col("prev") > F.col("stream_time"))
    assert back.count() == 0


def test_transitions_alternate_and_never_repeat(spark, folder):
    rows = queries.state_transitions(spark, folder).collect()
    assert all(r.state != r.previous_state for r in rows)
    by_partition = {}
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        by_partition.setdefault(r.partition, []).append(r.state)
    for states in by_partition.values():
        assert all(a != b for a, b in zip(states, states[1:]))
