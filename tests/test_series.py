"""Percentiles from summaries, and shifts and even series on hand-made readings."""

from __future__ import annotations

import random

import pytest
from cases import at, make_records

from sensorflow.operators.lateness import with_stream_time
from sensorflow.operators.percentiles import rolling_percentiles
from sensorflow.operators.series import even_series, level_shifts
from sensorflow.plans.jobs import counted_pairs, temperature_readings


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_percentiles_of_full_slices_are_close(spark, seed):
    """Thousands of readings a window, some of them late, so that summaries leave most readings out."""
    rng = random.Random(seed)
    draw = [lambda: rng.gauss(20, 5), lambda: rng.choice([1, 2, 50]), lambda: rng.paretovariate(1)][seed - 1]
    rows = [(max(0, i / 20 - rng.choice([0, 0, 0, 200])), "a", rng.choice(["NaN", "-Infinity"]) if i % 97 == 0 else str(draw())) for i in range(9000)]
    records = make_records(spark, rows)
    windows = {}
    for r in counted_pairs(records).collect():
        windows.setdefault(r.window_start, []).append(r.reading)
    got = rolling_percentiles(with_stream_time(temperature_readings(records)), points=400).collect()
    assert {r.window_start: r.n for r in got} == {w: len(v) for w, v in windows.items() if len(v) >= 20}
    order = lambda x: (x != x, x if x == x else 0)
    for r in got:
        values = sorted(windows[r.window_start], key=order)
        for value, place in ((r.median, -(-r.n // 2)), (r.p95, -(-19 * r.n // 20))):
            below = sum(order(v) < order(value) for v in values)
            upto = sum(order(v) <= order(value) for v in values)
            assert below < upto and below + 1 - r.n / 100 <= place <= upto + r.n / 100


def finite(spark, rows):
    data = [(0, i, at(t), k, float(v)) for i, (t, k, v) in enumerate(rows)]
    return spark.createDataFrame(data, "partition int, offset bigint, timestamp timestamp, key string, reading double")


def test_shift_of_one_sensor(spark):
    rows = [(600 * i, "moved", 20 + i % 2 + 5 * (i >= 70)) for i in range(100)]
    rows += [(i, "flat", 3) for i in range(50)] + [(i, "few", i) for i in range(39)]
    rows += [(i, "even", i % 2) for i in range(60)]  # no split explains anything more than others of its parity
    got = {r.key: r for r in level_shifts(finite(spark, rows)).collect()}
    assert got.keys() == {"moved", "even"}
    r = got["moved"]
    assert (r.offset, r.readings_before, r.readings_after, r.mean_before, r.mean_after) == (70, 70, 30, 20.5, pytest.approx(25.5))
    assert got["even"].readings_before == 21


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_shift_of_sensors_with_readings_in_many_parts_of_time(spark, seed):
    """Against every split judged in turn; some readings share a time, and all records come twice."""
    rng = random.Random(seed)
    level = {"busy": 8000, "calm": 300, "still": 30}
    rows = [(rng.randrange(40_000), k, rng.choice([20, 20.5, 21]) + (t > n * 0.7) * seed / 4) for k, n in level.items() for t in range(n)]
    readings = finite(spark, rows)
    got = {r.key: r for r in level_shifts(readings.union(readings)).collect()}
    assert got.keys() == {"busy", "calm"}
    for key, r in got.items():
        placed = sorted((t, i, v) for i, (t, k, v) in enumerate(rows) if k == key)
        values, n = [v for *_, v in placed], len(placed)
        mean = sum(values) / n
        spread, shares, total = sum((v - mean) ** 2 for v in values), {}, 0
        for before in range(1, n):
            total += values[before - 1] - mean
            if 20 <= before <= n - 20:
                shares[before] = total * total * n / (before * (n - before)) / spread
        first = min(b for b, share in shares.items() if share > max(shares.values()) - 1e-9)
        assert (r.readings_before, r.readings_after, r.offset) == (first, n - first, placed[first][1])
        assert r.explained == pytest.approx(shares[first]) and r.mean_before == pytest.approx(sum(values[:first]) / first)


def test_even_series_by_hand(spark):
    rows = [(10, "a", 10), (40, "a", 40), (40, "a", 4), (100, "a", 40), (120, "a", 20), (421, "a", 0), (450, "a", 0), (480, "a", 30)]
    got = sorted((r.start.timestamp() - at(0).timestamp(), round(r.value, 9), round(r.mean, 9)) for r in even_series(finite(spark, rows)).collect())
    # From 10 to 40 s the value is the time; then 40 until 100 s, and 20 at 120 s. The next reading comes too late.
    assert got == [(30, 30, round((10 * 35 + 20 * 40) / 30, 9)), (60, 40, 40), (90, 40, round((10 * 40 + 20 * 30) / 30, 9)), (450, 0, 15)]
