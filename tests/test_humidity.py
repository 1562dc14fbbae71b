"""Humidity averages of a hand-made binary landing."""

from __future__ import annotations

from cases import at

from sensorflow.plans.queries import humidity_windows


def test_averages_by_device(spark, tmp_path):
    rows = [(b"d1", str(40 + i).encode(), "lab.humidity", 0, i, at(10 * i), 0) for i in range(30)]
    rows += [rows[3], (b"d1", b"99", "lab.temperature", 0, 99, at(5), 0), (b"d1", b"wet", "lab.humidity", 0, 30, at(9), 0)]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/wire_records.parquet")
    got = {r.s: (r.key, r.n, r.average) for r in humidity_windows(spark, str(tmp_path)).selectExpr("*", "unix_seconds(window_start) s").collect()}
    start = int(at(0).timestamp())
    assert got[start] == ("d1", 30, 54.5)
    assert got[start + 90] == ("d1", 21, 59.0)
    assert min(got) == start - 90 and max(got) == start + 90
