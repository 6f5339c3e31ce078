"""Shared folders, fresh output folders and lineage cuts."""

from __future__ import annotations

from rallylytics.plans.storage import write_table
from rallylytics.session import cut_lineage, fresh_path, shared_dir


def test_fresh_paths_never_repeat():
    paths = {fresh_path("/shared/out", "report") for _ in range(100)}
    assert len(paths) == 100 and all(p.startswith("/shared/out/report/run-") for p in paths)


def test_shared_dir_comes_from_the_session(spark):
    assert shared_dir(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_write_table_uses_a_new_folder_each_time(spark):
    frame = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    first = write_table(frame, "session_test")
    second = write_table(frame, "session_test")
    assert first.inputFiles()[0].rsplit("/", 1)[0] != second.inputFiles()[0].rsplit("/", 1)[0]
    assert sorted(map(tuple, first.collect())) == [(1, "a"), (2, "b")]


def test_cut_lineage_keeps_rows(spark):
    frame = spark.range(10).selectExpr("id", "id * id AS square")
    assert sorted(map(tuple, cut_lineage(frame).collect())) == sorted(map(tuple, frame.collect()))
