"""What open doors do to a room, against a direct search over all readings."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from cases import at

from sensorflow.operators.doors import airing_patterns, door_effects
from sensorflow.plans import queries

EVENTS = "partition int, offset bigint, timestamp timestamp, key string, state string"
READINGS = "partition int, offset bigint, timestamp timestamp, key string, reading double"


def searched(events, temperature, co2, before=timedelta(minutes=5), limit=timedelta(minutes=30)):
    """Both results as {event: values}; all inputs are lists of (timestamp, partition, offset, key, value)."""
    effects, patterns = {}, {}
    mean = lambda rows: sum(rows) / len(rows) if rows else None
    for key in {e[3] for e in events} - {None}:
        own = sorted(e for e in events if e[3] == key)
        temps, ppm = (sorted(r for r in rows if r[3] == key) for rows in (temperature, co2))
        for i, (opened, partition, offset, _, state) in enumerate(own):
            if state != "open" or i and own[i - 1][4] == "open":
                continue
            closed = next((e[0] for e in own[i:] if e[4] == "closed"), None)
            spans = [lambda t: opened - before <= t < opened, lambda t: opened <= t and (closed is None or t < closed)]
            means = [mean([r[4] for r in rows if inside(r[0])]) for rows in (temps, ppm) for inside in spans]
            effects[partition, offset] = (key, opened, closed, *means)
            start = [r[4] for r in temps if opened - limit <= r[0] <= opened][-1:]
            cooled = next((r[0] for r in temps if start and opened < r[0] <= opened + limit and r[4] < start[0]), None)
            falls = [b[0] for a, b in zip(ppm, ppm[1:]) if a[4] >= 700 > b[4]]
            cleared = next((t for t in falls if cooled and cooled < t <= opened + limit), None)
            patterns[partition, offset] = (key, opened, cooled, cleared)
    return effects, patterns


def same(got, want):
    assert {(r[0], r[1]) for r in got} == want.keys() and len(got) == len(want)
    for r in got:
        for a, b in zip(r[2:], want[r[0], r[1]], strict=True):
            assert a == (pytest.approx(b, rel=1e-9, nan_ok=True) if isinstance(b, float) else b), r


def test_tables_match_a_search(spark, data_dir):
    found = 0
    for name in ("sf0.001", "sf0.01", "odd"):
        folder = os.path.join(data_dir, name)
        if not os.path.isdir(folder):
            continue
        rows = lambda df, v: [(r.timestamp, r.partition, r.offset, r.key, r[v]) for r in df.collect()]
        temperature, co2 = (rows(df, "reading") for df in queries._lab_readings(spark, folder))
        events = rows(queries.door_events(spark, folder), "state")
        same(queries.door_effects(spark, folder).collect(), searched(events, temperature, co2)[0])
        patterns = searched(events, [r for r in temperature if r[4] == r[4]], co2)[1]
        same(queries.event_patterns(spark, folder).collect(), patterns)
        found += sum(p[2] is not None for p in patterns.values())
    assert found > 0


def test_equal_times_and_repeated_openings(spark):
    doors = [(0, "closed"), (60, "open"), (60, "open"), (90, "open"), (120, "closed"), (120, "open"), (120, "closed"), (7200, "open")]
    events = [(at(t), 0, i, "a", s) for i, (t, s) in enumerate(doors)] + [(at(5), 1, 0, None, "open"), (at(5), 1, 1, "b", "open")]
    temperature = [(at(t), 1, i, "a", 20.0 - t / 100) for i, t in enumerate([0, 59, 60, 60, 119, 120, 121, 7200, 9999])]
    co2 = [(at(t), 2, i, "a", float(v)) for i, (t, v) in enumerate([(60, 900), (119, 600), (130, 700), (1860, 699), (7300, 800), (9001, 1)])]
    frame = lambda rows, schema: spark.createDataFrame([(p, o, t, k, v) for t, p, o, k, v in rows], schema)
    effects, patterns = searched(events, temperature, co2)
    assert sum(p[3] is not None for p in patterns.values()) == 2
    warm, ppm = frame(temperature, READINGS), frame(co2, READINGS)
    both = warm.selectExpr("*", "'temperature' as kind").union(ppm.selectExpr("*", "'co2' as kind"))
    got = door_effects(frame(events, EVENTS), both).selectExpr(
        "partition", "offset", "key", "opened", "closed", "temperature_before", "temperature_open", "co2_before", "co2_open"
    )
    utc = lambda rows: {k: tuple(v.astimezone().replace(tzinfo=None) if hasattr(v, "astimezone") else v for v in r) for k, r in rows.items()}
    same(got.collect(), utc(effects))
    same(airing_patterns(frame(events, EVENTS), warm, ppm).collect(), utc(patterns))
