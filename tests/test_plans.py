"""Physical plans of the batch queries: nothing funnels the data into one task."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from sensorflow.plans import queries

BATCH_QUERIES = [
    "topic_scan", "resume_positions", "topic_scan_resume", "message_sink", "windowed_sink",
    "rejected_readings", "alert_state_snapshot", "co2_alerts", "co2_alerts_resumed", "co2_alerts_raw",
    "co2_alerts_per_sensor", "co2_alerts_time_ordered", "rolling_temperature", "rolling_temperature_raw",
    "default_key", "int_readings", "double_readings", "threshold_state", "window_sum_count",
    "gated_average", "qualified_windows", "average_payload", "window_report", "stream_time_snapshot",
    "hopping_windows", "drop_late", "average_updates", "initial_state", "state_transitions",
    "late_reading_report", "lab_alert_messages", "lab_average_messages", "humidity_windows",
    "door_events", "alert_context", "co2_episodes", "sensor_health", "consumer_lag",
    "sensor_percentiles", "sensor_changepoints", "even_series", "door_effects", "event_patterns",
    "average_corrections", "building_climate", "seasonal_outliers", "delivery_delay", "related_sensors",
]

# Operators that put all rows through one task (an unpartitioned window or a
# global sort shows up as a SinglePartition exchange) or pair every row with
# every other.
FORBIDDEN = ["SinglePartition", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.fixture(autouse=True)
def unwritten(monkeypatch):
    """Jobs return the plan that they would write, rather than a scan of what they wrote."""
    monkeypatch.setattr(queries, "write_once", lambda rows, table: rows)
    monkeypatch.setattr(queries, "commit_after_read", lambda *args: None)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("extended")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_single_task_or_cross_product(spark, data_dir, name):
    plan = _plan(getattr(queries, name)(spark, os.path.join(data_dir, "sf0.001")))
    physical = plan.split("== Physical Plan ==")[1]
    for op in FORBIDDEN:
        assert op not in physical, (name, op)


def test_topic_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(queries.topic_scan(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [In(topic" in plan or "PushedFilters: [IsNotNull(topic), In(topic" in plan


def test_rolling_temperature_shuffles_twice_on_its_keys(spark, data_dir):
    plan = _plan(queries.rolling_temperature(spark, os.path.join(data_dir, "sf0.001")))
    physical = plan.split("== Physical Plan ==")[1]
    exchanges = [line for line in physical.splitlines() if "Exchange hashpartitioning" in line]
    keys = " ".join(exchanges)
    assert "_bucket" in keys and "_stretch" in keys and "window_start" not in keys
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp,key:string,value:string>" in plan


def test_update_log_sorts_each_reading_once(spark, data_dir):
    physical = _plan(queries.average_updates(spark, os.path.join(data_dir, "sf0.001"))).split("== Physical Plan ==")[1]
    sorts = [line for line in physical.splitlines() if " Sort [" in line]
    assert sorts and not any("window_start" in line for line in sorts)


def _shuffles(spark, data_dir, name) -> list[str]:
    physical = _plan(getattr(queries, name)(spark, os.path.join(data_dir, "sf0.001"))).split("== Physical Plan ==")[1]
    return [line for line in physical.splitlines() if "Exchange" in line]


@pytest.mark.parametrize("name", ["average_payload", "qualified_windows", "window_sum_count", "gated_average", "window_report"])
def test_readings_are_shuffled_once_for_all_their_windows(spark, data_dir, name):
    shuffles = _shuffles(spark, data_dir, name)
    assert len(shuffles) == 2
    assert not any("window_start" in line or "_start" in line for line in shuffles)


@pytest.mark.parametrize(("name", "unused"), [("default_key", "timestamp"), ("double_readings", "value")])
def test_copies_are_dropped_after_one_shuffle_of_the_columns_wanted(spark, data_dir, name, unused):
    physical = _plan(getattr(queries, name)(spark, os.path.join(data_dir, "sf0.001"))).split("== Physical Plan ==")[1]
    assert physical.count("Exchange") == 1 and "HashAggregate" not in physical
    assert f"{unused}#" not in physical.split("Exchange")[0]


def test_percentiles_shuffle_readings_by_stretch_not_by_window(spark, data_dir):
    shuffles = _shuffles(spark, data_dir, "sensor_percentiles")
    assert any("_stretch" in line for line in shuffles)
    assert not any("_start" in line or "_latest" in line for line in shuffles)


def test_sensor_health_reads_and_sorts_its_records_once(spark, data_dir):
    physical = _plan(queries.sensor_health(spark, os.path.join(data_dir, "sf0.001"))).split("== Physical Plan ==")[1]
    assert physical.count("FileScan") == 2  # one for each feed
    assert "Join" not in physical


@pytest.mark.parametrize("name", ["even_series"])
def test_even_series_shuffles_readings_once_and_no_parts(spark, data_dir, name):
    shuffles = _shuffles(spark, data_dir, name)
    assert len([line for line in shuffles if "_span" in line]) == 1
    assert not any("_bucket" in line or "(key" in line and "start" in line for line in shuffles)


@pytest.mark.parametrize("name", ["window_sum_count", "gated_average", "window_report", "qualified_windows", "average_payload"])
def test_window_totals_sort_readings_once_and_hold_no_table_of_slices(spark, data_dir, name):
    physical = _plan(getattr(queries, name)(spark, os.path.join(data_dir, "sf0.001"))).split("== Physical Plan ==")[1]
    assert "HashAggregate" not in physical
    assert physical.count(" Sort [") == 2  # by record, to drop copies, and by slice of time


def test_seasonal_outliers_shuffles_and_sorts_readings_once(spark, data_dir):
    physical = _plan(queries.seasonal_outliers(spark, os.path.join(data_dir, "sf0.001"))).split("== Physical Plan ==")[1]
    assert physical.count("Exchange") == physical.count(" Sort [") == 1 and "Join" not in physical


def test_delivery_delay_shuffles_records_once(spark, data_dir):
    shuffles = _shuffles(spark, data_dir, "delivery_delay")
    assert len([line for line in shuffles if "offset" in line or "_run" in line]) == 1


def test_related_sensors_shuffles_readings_once_for_all_uses(spark, data_dir):
    adaptive = "spark.sql.adaptive.enabled"  # without it, the plan tells which shuffles are used again
    before = spark.conf.get(adaptive)
    try:
        spark.conf.set(adaptive, "false")
        shuffles = _shuffles(spark, data_dir, "related_sensors")
    finally:
        spark.conf.set(adaptive, before)
    assert len([line for line in shuffles if "_span" in line and "Reused" not in line]) == 1


def test_level_shifts_shuffle_readings_once_and_never_by_sensor_alone(spark, data_dir):
    adaptive = "spark.sql.adaptive.enabled"
    before = spark.conf.get(adaptive)
    try:
        spark.conf.set(adaptive, "false")
        physical = _plan(queries.sensor_changepoints(spark, os.path.join(data_dir, "sf0.001"))).split("== Physical Plan ==")[1]
    finally:
        spark.conf.set(adaptive, before)
    assert physical.count("FileScan") == 1 and "ReusedExchange" in physical
    joins = [line for line in physical.splitlines() if "Join" in line]
    assert joins and all("_part" in line for line in joins)


def test_history_sorts_readings_once_and_holds_no_table_of_them(spark, data_dir):
    landed = queries._wire(spark, os.path.join(data_dir, "sf0.001"))
    readings = queries.history.typed_readings(landed, []).selectExpr("*", "cast(unix_date(cast(timestamp as date)) as int) as day")
    physical = _plan(queries.history.first_sent(readings)).split("== Physical Plan ==")[1]
    assert physical.count("Exchange") == physical.count(" Sort [") == 1 and "Aggregate" not in physical
