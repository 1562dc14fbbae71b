"""Record sources and consumer positions on hand-made commits."""

from __future__ import annotations

import glob
import os

from cases import at, make_records

from sensorflow.plans import queries
from sensorflow.sources import offsets
from sensorflow.sources.records import WIRE_SCHEMA, topic_scan


def test_topic_scan_decodes_and_filters(spark):
    rows = [
        (b"dev1", bytes.fromhex("61FF"), "lab.co2", 0, 5, at(0), 0),
        (None, b"", "lab.temperature", 0, 7, at(1), 0),
        (b"dev1", b"612", "lab.co2", 0, 5, at(0), 0),
        (b"door", b"open", "lab.door", 0, 1, at(2), 1),
    ]
    # Second lab.co2 row repeats (topic, partition, offset) only to exercise the
    # copy rule in this made-up input; real copies are identical rows.
    df = topic_scan(spark.createDataFrame(rows[:2] + rows[3:], WIRE_SCHEMA), ["lab.co2", "lab.temperature"])
    got = sorted((r.topic, r.offset, r.key, r.value) for r in df.collect())
    assert got == [("lab.co2", 5, "dev1", "a�"), ("lab.temperature", 7, None, "")]


def test_resume_positions(spark):
    commits = spark.createDataFrame(
        [
            ("g", "t", 0, 10, 1, at(5)),
            ("g", "t", 0, 12, 1, at(9)),
            ("g", "t", 0, 11, 1, at(9)),  # same time: the larger offset wins
            ("g", "t", 0, 3, 2, at(20)),  # a reset back to the log start
            ("h", "t", 1, 50, None, at(1)),
        ],
        "group_id string, topic string, partition int, committed_offset bigint, leader_epoch int, commit_time timestamp",
    )
    records = make_records(spark, [(0, None, "1")] * 4, topic="t", partition=1)
    pos = offsets.resume_positions(commits, [records])
    got = sorted((r.group_id, r.partition, r.start_offset, r.committed) for r in pos.collect())
    assert got == [("g", 0, 3, True), ("g", 1, 0, False), ("h", 0, None, False), ("h", 1, 50, True)]
    read = offsets.read_from_positions(records, pos.where("group_id = 'g'").drop("group_id"))
    assert read.count() == 4


def test_commit_after_read_moves_the_resume_position(spark):
    import tempfile

    from sensorflow.sources.sinks import commit_after_read

    run = tempfile.mkdtemp(prefix="sf-test-")
    records = make_records(spark, [(i, None, str(600 + i)) for i in range(5)], topic="t", partition=0)
    commits = spark.createDataFrame(
        [("g", "t", 0, 2, 1, at(1))],
        "group_id string, topic string, partition int, committed_offset bigint, leader_epoch int, commit_time timestamp",
    )
    commits.write.parquet(f"{run}/commits")
    pos = offsets.group_positions(spark.read.parquet(f"{run}/commits"), [records], "g")
    read = offsets.read_from_positions(records, pos)
    assert sorted(r.offset for r in read.collect()) == [2, 3, 4]
    commit_after_read(read, "g", f"{run}/commits")
    after = offsets.group_positions(spark.read.parquet(f"{run}/commits"), [records], "g").collect()
    assert [(r.partition, r.start_offset, r.committed) for r in after] == [(0, 5, True)]


def test_written_once_however_often_it_runs(spark, tmp_path):
    from sensorflow.sources.sinks import write_once

    rows = make_records(spark, [(i, None, str(i)) for i in range(5)])
    rows.limit(2).write.parquet(f"{tmp_path}/t/attempt-0")  # an attempt that stopped half-way leaves no success mark
    os.remove(f"{tmp_path}/t/attempt-0/_SUCCESS")
    for _ in range(2):
        assert sorted(write_once(rows, f"{tmp_path}/t").collect()) == sorted(rows.collect())
    assert len(os.listdir(f"{tmp_path}/t")) == 2


def test_jobs_write_what_they_return(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    outputs = {"co2_alerts": "messages", "co2_alerts_resumed": "messages", "rolling_temperature": "messages", "message_sink": "messages",
               "windowed_sink": "messages", "rejected_readings": "quarantine", "topic_scan_resume": "records"}
    for name, table in outputs.items():
        run = f"{tmp_path}/{name}"
        got = [getattr(queries, name)(spark, folder, run=run).count() for _ in range(2)]
        written = spark.read.parquet(f"{run}/{table}/*")
        if name == "rolling_temperature":  # every revision is published, the last ones are returned
            assert written.count() == queries.average_updates(spark, folder).count() > got[0]
            written = written.where("result.is_last")
        assert got == [written.count()] * 2 and got[0] > 0, name
        if name == "co2_alerts":
            assert {(r.topic, r.key) for r in written.collect()} == {("co2-alerts", None)}
            for file in glob.glob(f"{run}/{table}/*/part-*"):
                places = [(r.partition, r.offset) for r in spark.read.parquet(file).collect()]
                assert places == sorted(places)
    commits = spark.read.parquet(f"{tmp_path}/topic_scan_resume/commits")
    last = spark.read.parquet(f"{tmp_path}/topic_scan_resume/records/*").groupBy("topic", "partition").max("offset").collect()
    assert sorted((r.topic, r.partition, r.committed_offset) for r in commits.collect()) == sorted((t, p, o + 1) for t, p, o in last)


def test_a_group_goes_on_from_its_own_commits(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    read = [queries.topic_scan_resume(spark, folder, run=f"{tmp_path}/{i}", commits=f"{tmp_path}/log").count() for i in range(2)]
    assert read[0] > 0 and read[1] == 0
