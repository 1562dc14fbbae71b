"""The shared checkpoint folder comes from the session."""

from __future__ import annotations

from sensorflow.session import checkpoint_root, run_folder


def test_checkpoint_root_is_the_sessions_setting(spark):
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    root = checkpoint_root(spark)
    assert configured and root == configured.rstrip("/")
    assert checkpoint_root(spark) == root


def test_each_run_gets_a_new_folder_under_the_root(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b
    assert a.startswith(root + "/job-") and b.startswith(root + "/job-")
