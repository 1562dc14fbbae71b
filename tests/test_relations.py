"""Sensors that follow each other, against a plain comparison of all pairs of invented series."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from cases import at

from sensorflow.operators.relations import related_sensors

MINUTES, STRETCH, LONGEST = 200, 30, 10


def walk(seed):
    rng = random.Random(seed)
    return np.cumsum([rng.gauss(0, 0.2) for _ in range(MINUTES + 20)])


def invented_series():
    """Means per minute: a duct of three rooms, rooms of their own, a flat one, another building and a gateway."""
    duct, noise = walk(1), np.random.default_rng(3)
    shift = lambda d: 20 + duct[20 - d : 20 - d + MINUTES] + noise.normal(0, 0.01, MINUTES)
    named = {"bld00-fl01-rm001-temp": shift(0), "bld00-fl02-rm001-temp": shift(4), "bld00-fl03-rm001-temp": shift(9) * 3}
    named |= {f"bld00-fl04-rm{i:03}-temp": walk(10 + i)[:MINUTES] for i in range(6)}
    named |= {"bld00-fl05-rm001-temp": np.full(MINUTES, 21.0), "bld01-fl01-rm001-temp": shift(0), "atrium-gw-temp": shift(0)}
    named |= {"BLD00-fl01-rm001-temp ": shift(0)}
    series = {k: dict(enumerate(v.tolist())) for k, v in named.items()}
    for minute in (70, 71):
        del series["bld00-fl02-rm001-temp"][minute]
    return series


def expected(series):
    def off_line(key, start):
        values = [series[key].get(start + i) for i in range(STRETCH)]
        x = np.arange(STRETCH)
        return values - np.polyval(np.polyfit(x, values, 1), x)

    # The series start at midnight, so stretches do too.
    known = {k: {s for s in range(0, MINUTES, STRETCH) if all(s + i in v for i in range(STRETCH + LONGEST))} for k, v in series.items()}
    found = {}
    for a, b in itertools.permutations([k for k in series if k.lower().startswith("bld00")], 2):
        common = known[a] & known[b]
        for delay in range(LONGEST + 1):
            if delay == 0 and a > b:
                continue
            pairs = [(off_line(a, s), off_line(b, s + delay)) for s in common]
            likeness = [np.corrcoef(x, y)[0, 1] for x, y in pairs if min(x.std(), y.std()) >= 0.05]
            alike = [c for c in likeness if c >= 0.9]
            if len(alike) >= 3:
                row = (len(alike), np.mean(alike), -delay, a, b, len(common))
                found[frozenset((a, b))] = max(row, found.get(frozenset((a, b)), row))
    return {(a, b): (-60 * d, n, common, pytest.approx(c)) for n, c, d, a, b, common in found.values() if 2 * n >= common}


@pytest.mark.parametrize("block", [1000, 3])
def test_matches_a_comparison_of_all_pairs(spark, block):
    series = invented_series()
    rows = [(k, at(60 * m), v) for k, values in series.items() for m, v in values.items()]
    table = spark.createDataFrame(rows, "key string, start timestamp, mean double")
    got = {(r.leader, r.follower): (r.delay, r.alike, r.common, r.likeness) for r in related_sensors(table, "1 minute", block_sensors=block).collect()}
    assert got == expected(series)
    assert got["bld00-fl01-rm001-temp", "bld00-fl02-rm001-temp"][0] == 240
    assert got["bld00-fl02-rm001-temp", "bld00-fl03-rm001-temp"][0] == 300
    assert len(got) == 6


def test_no_readings(spark):
    table = spark.createDataFrame([], "key string, start timestamp, mean double")
    assert related_sensors(table, "1 minute").collect() == []


def test_delays_longer_than_a_stretch_are_refused(spark):
    table = spark.createDataFrame([], "key string, start timestamp, mean double")
    with pytest.raises(ValueError):
        related_sensors(table, "1 minute", longest="31 minutes")
