"""Door events, what a device reported before an alert, and episodes of bad air."""

from __future__ import annotations

import os

import pytest
from cases import at, make_records

from sensorflow.functions.parsing import door_payload
from sensorflow.operators.episodes import high_episodes
from sensorflow.plans import queries
from sensorflow.plans.jobs import co2_states

# Payloads made up for the test: valid ones, and text that only resembles them.
DOORS = {
    "open": "open", "closed": "closed", '{"state":"open"}': "open", ' {"a": {"state": 1}, "state" : "closed"}\n': "closed",
    '{"a":1,"a":2,"state":"open"}': "open", '{"state":"op\\u0065n"}': "open",
    " open": None, "OPEN": None, "": None, '"open"': None, '{"State":"open"}': None, '{"a":{"state":"open"}}': None,
    '{"state":["open"]}': None, '[{"state":"open"}]': None, "{'state':'open'}": None, '{"state":"open"': None,
    '{"state":"open"} x': None, '{"state":"open"}]': None, '{"state":"open"}}': None, '{"state":"open"},{}': None,
    '{"state":"open"},"b":1}j': None, '{"a":NaN,"state":"open"}': None, '\ufeff{"state":"open"}': None, "\ufeffopen": None,
}


def test_door_payloads(spark):
    rows = spark.createDataFrame([(v,) for v in [*DOORS, None]], "value string")
    got = {r.value: r.state for r in rows.select("value", door_payload("value").alias("state")).collect()}
    assert got == DOORS | {None: None}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_alert_context_matches_a_search(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    kinds = {"lab.temperature": "temperature", "lab.humidity": "humidity"}
    reports = {"temperature": [], "humidity": [], "door": []}
    for r in queries.topic_scan(spark, folder, list(kinds)).selectExpr("*", "try_cast(value as double) v").collect():
        if r.v is not None:
            reports[kinds[r.topic]].append((r.timestamp, r.partition, r.offset, r.key, r.v))
    for r in queries.door_events(spark, folder).collect():
        reports["door"].append((r.timestamp, r.partition, r.offset, r.key, r.state))
    got = queries.alert_context(spark, folder).collect()
    alerts = {(r.partition, r.offset, r.state) for r in queries.co2_alerts_raw(spark, folder).collect()}
    assert len(got) == len(alerts) > 0 and {(r.partition, r.offset, r.state) for r in got} == alerts
    found = 0
    for r in got:
        for kind, rows in reports.items():
            before = [x for x in rows if r.key is not None and x[3] == r.key and x[0] <= r.timestamp]
            last = max(before, key=lambda x: x[:3], default=(None,) * 5)
            assert (str(r[kind]), r[f"{kind}_time"]) == (str(last[4]), last[0])
            found += last[0] is not None
    assert found > 0


def test_episodes_of_one_sensor(spark):
    values = [(0, "a", "650"), (1, "a", "700"), (2, "a", "x"), (3, "a", "910"), (4, "b", "100"), (5, "a", "699"),
              (6, "a", "10"), (90, "a", "800"), (7, None, "900"), (7, "", "20")]
    rows = high_episodes(co2_states(make_records(spark, values, topic="co2"))).collect()
    got = {(r.key, r.offset): (r.started.timestamp(), r.ended and r.ended.timestamp(), r.readings, r.peak) for r in rows}
    t = at(0).timestamp()
    assert got == {("a", 1): (t + 1, t + 5, 2, 910), ("a", 7): (t + 90, None, 1, 800), (None, 8): (t + 7, None, 1, 900)}
