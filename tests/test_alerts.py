"""CO2 alert rules: hand cases, scopes, and the bucketed scan against a plain window."""

from __future__ import annotations

import random

from cases import at, make_records
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorflow.operators import alerts as A
from sensorflow.operators.ordered import offset_bucket
from sensorflow.plans import jobs
from sensorflow.sources.records import RECORD_SCHEMA


def _alerts(spark, values, scope=A.PARTITION_SCOPE, keys=None):
    keys = keys or [None] * len(values)
    rows = [(i, k, v) for i, (k, v) in enumerate(zip(keys, values))]
    df = jobs.co2_alerts(make_records(spark, rows, topic="co2"), scope=scope)
    return sorted((r.offset, r.state) for r in df.collect())


def test_boundary_and_repeats(spark):
    got = _alerts(spark, ["650", "699", "700", "900", "699", "699", "700"])
    assert got == [(0, "no"), (2, "yes"), (4, "no"), (6, "yes")]


def test_high_first_reading(spark):
    assert _alerts(spark, ["700", "800"]) == [(0, "yes")]


def test_invalid_values_leave_state(spark):
    values = ["abc", None, "800", "650.0", " 650", "", "2147483648", "900", "-5"]
    assert _alerts(spark, values) == [(2, "yes"), (8, "no")]


def test_keys_ignored_by_partition_scope(spark):
    values, keys = ["650", "800", "660", "810"], ["a", "b", "a", "b"]
    assert _alerts(spark, values, keys=keys) == [(0, "no"), (1, "yes"), (2, "no"), (3, "yes")]
    assert _alerts(spark, values, scope=A.KEY_TIME_SCOPE, keys=keys) == [(0, "no"), (1, "yes")]


def test_null_key_is_its_own_scope_apart_from_empty_key(spark):
    values, keys = ["650", "800", "660", "810"], [None, "", None, ""]
    got = _alerts(spark, values, scope=A.KEY_TIME_SCOPE, keys=keys)
    assert got == [(0, "no"), (1, "yes")]


def test_nothing_valid(spark):
    assert _alerts(spark, ["abc", None]) == []


def test_transitions_and_initial_state(spark):
    records = make_records(spark, [(i, None, v) for i, v in enumerate(["650", "699", "700", "900", "699"])], "co2")
    states = jobs.co2_states(records)
    trans = sorted((r.offset, r.state, r.previous_state) for r in A.state_transitions(states).collect())
    assert trans == [(2, "yes", "no"), (4, "no", "yes")]
    first = A.initial_state(states).collect()
    assert [(r.offset, r.reading, r.state) for r in first] == [(0, 650, "no")]


def _brute_alerts(spark, df):
    w = Window.partitionBy("topic", "partition").orderBy("offset")
    states = jobs.co2_states(df).withColumn("prev", F.lag("state").over(w))
    return states.where(F.col("prev").isNull() | (F.col("prev") != F.col("state")))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.integers(600, 800).map(str), st.sampled_from(["x", "", " 700"])), max_size=60))
def test_tiny_buckets_equal_plain_window(spark, values):
    rng = random.Random(len(values))
    rows = []
    for i, v in enumerate(values):
        rows.append(("co2", i % 2, i, at(i), None, v))
        if rng.random() < 0.2:
            rows.append(("co2", i % 2, i, at(i), None, v))  # a record landed twice
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    scope = (["topic", "partition"], ["offset"], lambda: offset_bucket("offset", 2))
    got = sorted((r.partition, r.offset, r.state) for r in jobs.co2_alerts(df, scope=scope).collect())
    want = sorted(
        {(r.partition, r.offset, r.state) for r in _brute_alerts(spark, df.dropDuplicates()).collect()}
    )
    assert got == want
    by_part = {}
    for p, _, s in got:
        by_part.setdefault(p, []).append(s)
    for states in by_part.values():
        assert all(a != b for a, b in zip(states, states[1:]))


def test_sensor_states_carry_over_time_slices(spark):
    rng = random.Random(9)
    rows = [(rng.uniform(0, 600), rng.choice(["busy", "busy", None, "", "calm"]), str(rng.randint(650, 750))) for _ in range(300)]
    rows.sort(key=lambda r: r[0])
    want, last = set(), {}
    for offset, (_, key, value) in enumerate(rows):
        state = "yes" if int(value) >= 700 else "no"
        if last.get(key) != state:
            want.add((key, offset, state))
        last[key] = state
    alerts = jobs.co2_alerts(make_records(spark, rows, topic="co2"), scope=A.KEY_TIME_SCOPE).collect()
    assert len(alerts) == len(want) and {(r.key, r.offset, r.state) for r in alerts} == want


def test_time_ordered_buckets_equal_plain_window_with_timestamp_ties(spark):
    from sensorflow.operators.ordered import time_bucket

    rng = random.Random(21)
    rows = []
    for offset in range(200):
        part = rng.randrange(3)
        seconds = rng.randrange(0, 60)  # many readings share a second, across partitions
        rows.append(("co2", part, offset, at(seconds), None, str(rng.randint(650, 750))))
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    scope = (["topic"], ["timestamp", "partition", "offset"], lambda: time_bucket("timestamp", 22))
    got = sorted((r.partition, r.offset, r.state) for r in jobs.co2_alerts(df, scope=scope).collect())
    w = Window.partitionBy("topic").orderBy("timestamp", "partition", "offset")
    states = jobs.co2_states(df).withColumn("prev", F.lag("state").over(w))
    want = sorted(
        (r.partition, r.offset, r.state)
        for r in states.where(F.col("prev").isNull() | (F.col("prev") != F.col("state"))).collect()
    )
    assert got == want
