"""Where jobs keep their outputs: one shared root, a new folder per run,
and settings restored after a scoped change."""

from __future__ import annotations

from tessera.session import run_dir, session_conf, shared_root


def test_runs_get_new_folders_under_the_shared_root(spark):
    root = shared_root(spark)
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    assert first.startswith(root.rstrip("/") + "/tessera/job/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_scoped_settings_are_restored(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with session_conf(spark, {key: "3"}):
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == before
