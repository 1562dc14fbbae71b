"""Hopping windows, the count gate, exact lateness and the update log: hand cases."""

from __future__ import annotations

import random

import pytest
from cases import at, make_records, ramp
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorflow.operators.lateness import with_stream_time
from sensorflow.operators.readings import default_key
from sensorflow.operators.updates import average_revisions, average_updates
from sensorflow.operators.windows import average_payload, duration_micros, hopping_windows, window_sum_count
from sensorflow.plans import jobs
from sensorflow.sources.records import RECORD_SCHEMA


def _starts(df):
    base = at(0).timestamp()
    return sorted(int(r.window_start.timestamp() - base) for r in df.collect())


def _final(spark, rows, topic="temperature"):
    df = jobs.rolling_temperature(make_records(spark, rows, topic=topic))
    return {(r.key, int(r.window_start.timestamp() - at(0).timestamp())): (r.n, r.average) for r in df.collect()}


def test_window_bounds(spark):
    for t, first in [(0, -270), (29.999, -270), (30, -240)]:
        readings = jobs.temperature_readings(make_records(spark, [(t, "s1", "20")]))
        starts = _starts(hopping_windows(readings))
        assert starts == list(range(first, first + 300, 30))


def test_twenty_readings_pass_the_gate(spark):
    records = make_records(spark, ramp(20))
    totals = jobs.window_totals_ignoring_lateness(records)
    assert totals.count() == 19
    final = _final(spark, ramp(20))
    assert final == {("s1", 0): (20, 29.5)}
    payload = average_payload(jobs.rolling_temperature(records)).first().payload
    assert payload == "29.5"


def test_nineteen_do_not(spark):
    rows = ramp(20)
    rows[7] = (rows[7][0], "s1", "abc")
    assert _final(spark, rows) == {}


def test_revised_average(spark):
    rows = ramp(20) + [(290, "s1", "40")]
    records = make_records(spark, rows)
    updates = average_updates(jobs.counted_pairs(records))
    got = sorted((r.n, r.average) for r in updates.where(F.col("window_start") == at(0)).collect())
    assert got == [(20, 29.5), (21, 30.0)]


def test_steady_state(spark):
    final = _final(spark, ramp(40))
    assert final == {("s1", 30 * j): (20, 29.5 + 2 * j) for j in range(11)}


def test_fallback_key(spark):
    rows = [(t, None if i % 2 == 0 else "temperature", v) for i, (t, _, v) in enumerate(ramp(20))]
    assert _final(spark, rows) == {("temperature", 0): (20, 29.5)}
    rows = [(t, None if i % 2 == 0 else "", v) for i, (t, _, v) in enumerate(ramp(20))]
    assert _final(spark, rows) == {}


def test_late_readings_keep_some_windows(spark):
    rows = [(10, "a", "20"), (100, "b", "20"), (20, "a", "20"), (300, "b", "20"), (25, "a", "20")]
    counted = jobs.counted_pairs(make_records(spark, rows))
    counts = {}
    for r in counted.where(F.col("key") == "a").collect():
        start = int(r.window_start.timestamp() - at(0).timestamp())
        counts[start] = counts.get(start, 0) + 1
    assert counts == {**{s: 1 for s in range(-270, -180, 30)}, **{s: 2 for s in range(-180, 30, 30)}}


def test_nan_is_a_reading(spark):
    rows = ramp(20)
    rows[3] = (rows[3][0], "s1", "NaN")
    records = make_records(spark, rows)
    assert average_payload(jobs.rolling_temperature(records)).first().payload == "NaN"


def test_invalid_records_do_not_move_the_clock(spark):
    rows = ramp(19) + [(1000, "s1", "abc"), (285, "s1", "39")]
    assert _final(spark, rows) == {("s1", 0): (20, 29.5)}
    rows = ramp(19) + [(1000, "s1", "21"), (285, "s1", "39")]
    assert ("s1", 0) not in _final(spark, rows)


def test_bucketed_clock_equals_plain_running_max(spark):
    rng = random.Random(3)
    rows, offset = [], 0
    for _ in range(400):
        part = rng.randrange(3)
        t = rng.uniform(0, 3000)
        value = rng.choice(["20.5", "x", "21"])
        rows.append(("temperature", part, offset, at(t), "k", value))
        if rng.random() < 0.1:
            rows.append(("temperature", part, offset, at(t), "k", value))  # a record landed twice
        offset += 1
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    readings = jobs.temperature_readings(df)
    got = with_stream_time(readings, bucket_bits=3).select("partition", "offset", "stream_time")
    w = Window.partitionBy("topic", "partition").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    want = readings.dropDuplicates().withColumn("stream_time", F.max("timestamp").over(w))
    assert sorted(got.collect()) == sorted(want.select("partition", "offset", "stream_time").collect())


def _update_log(records):
    return sorted(
        (r.key, r.window_start, r.n, r.partition, r.offset, round(r.average, 9))
        for r in average_updates(jobs.counted_pairs(records)).collect()
    )


def test_update_log_laws(spark):
    updates = _update_log(make_records(spark, ramp(60)))
    by_window = {}
    for key, start, n, *_ in updates:
        by_window.setdefault((key, start), []).append(n)
    for ns in by_window.values():
        assert sorted(ns) == list(range(20, 20 + len(ns)))


def test_update_log_equals_running_means(spark):
    rng = random.Random(5)
    rows = [(rng.uniform(0, 900), rng.choice(["busy", "busy", "busy", "calm"]), str(rng.randint(15, 25))) for _ in range(600)]
    rows.sort(key=lambda r: r[0])
    records = make_records(spark, rows)
    windows = {}
    for r in jobs.counted_pairs(records).collect():
        windows.setdefault((r.key, r.window_start), []).append((r.timestamp, r.partition, r.offset, r.reading))
    want = []
    for (key, start), readings in windows.items():
        total = 0.0
        for n, (_, partition, offset, reading) in enumerate(sorted(readings), 1):
            total += reading
            if n >= 20:
                want.append((key, start, n, partition, offset, round(total / n, 9)))
    assert _update_log(records) == sorted(want) != []


def test_update_log_is_the_same_however_readings_are_batched(spark):
    rng = random.Random(6)
    rows = [(rng.uniform(0, 4000), rng.choice("ab"), rng.choice(["20", "21.5", "22"])) for _ in range(900)]
    records = make_records(spark, sorted(rows) + [(3990, "a", "NaN"), (600, "b", "20")])
    text = lambda df: sorted(map(str, df.collect()))
    whole = text(average_revisions(jobs.counted_pairs(records)))
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    try:
        spark.conf.set(batch, "7")
        assert text(average_revisions(jobs.counted_pairs(records))) == whole
    finally:
        spark.conf.set(batch, before)
    final = jobs.rolling_temperature(records)
    last = average_revisions(jobs.counted_pairs(records)).where("is_last").select("key", "window_start", "n")
    assert any("nan" in row for row in whole)
    assert sorted(last.collect()) == sorted(final.select("key", "window_start", "n").collect()) != []


@pytest.mark.parametrize(("size", "hop"), [("5 minutes", "30 seconds"), ("70 seconds", "30 seconds"), ("1 minute", "1 minute")])
def test_totals_from_slices_equal_totals_of_pairs(spark, size, hop):
    rng = random.Random(9)
    rows = [(rng.uniform(-4000, 4000), rng.choice(["a", "b", None]), str(rng.randint(15, 25))) for _ in range(500)]
    records = make_records(spark, rows + [(30, "a", "NaN"), (1800, "b", "Infinity"), (0, "a", "20")])
    got = jobs.window_totals_ignoring_lateness(records.union(records), size, hop)
    want = window_sum_count(hopping_windows(default_key(jobs.temperature_readings(records)), size=size, hop=hop))
    text = lambda df: sorted((r.key, r.window_start, r.window_end, str(r.total), r.n) for r in df.collect())
    assert text(got) == text(want) != []


@pytest.mark.parametrize(("size", "hop", "count"), [("1 hour", "5 minutes", 12), ("1 day", "1 hour", 24)])
def test_long_windows(spark, size, hop, count):
    df = spark.sql("select timestamp_seconds(1772454123) as timestamp")
    step, length = (duration_micros(d) // 1_000_000 for d in (hop, size))
    starts = [1772454123 // step * step - i * step for i in reversed(range(count))]
    got = hopping_windows(df, size=size, hop=hop).selectExpr("unix_seconds(window_start) s", "unix_seconds(window_end) e")
    assert sorted(map(tuple, got.collect())) == [(s, s + length) for s in starts]
