"""Streaming jobs: after the whole feed has landed, in two parts with a restart between,
the current tables equal the batch results."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from table_compare import assert_same_rows, rows_of
from rallylytics.operators.archive import archive_facts
from rallylytics.operators.current_log import current_log
from rallylytics.operators.facts import derive_facts
from rallylytics.plans import live
from rallylytics.sources import scout_text as st
from rallylytics.sources import tables
from rallylytics.streaming import jobs, live_stream
from rallylytics.streaming.streaming_sql import LIVE_SCOREBOARD_SQL, WINDOWED_TEAM_KPIS_SQL


def _slice_of(df, time_column, slices, newest_first=False):
    """Arrival slice of each row: fixed time boundaries (exact quantiles), computed once."""
    micros = F.unix_micros(F.col(time_column))
    bounds = df.select(micros.alias("t")).approxQuantile("t", [i / slices for i in range(1, slices)], 0.0)
    index = sum((F.when(micros > b, 1).otherwise(0) for b in bounds), F.lit(0))
    return (F.lit(slices - 1) - index) if newest_first else index


def _land(df, slice_col, landing, which):
    for i in which:
        df.where(slice_col == i).coalesce(1).write.parquet(f"{landing}/slice={i:05d}")


def _run_in_two_parts(df, time_column, slices, run, newest_first=False):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, state, checkpoint = (os.path.join(root, p) for p in ("landing", "state", "checkpoint"))
    slice_col = _slice_of(df, time_column, slices, newest_first)
    _land(df, slice_col, landing, range(slices // 2))
    run(landing, state, checkpoint)
    _land(df, slice_col, landing, range(slices // 2, slices))
    return run(landing, state, checkpoint)


@pytest.fixture(scope="module")
def feed(spark, odd_dir):
    return tables.play_log(spark, odd_dir)


def test_live_facts_stream_equals_batch_facts(spark, odd_dir, feed):
    aliases = tables.player_aliases(spark, odd_dir)
    streamed = _run_in_two_parts(
        feed, "received_at", 6,
        lambda landing, state, ckpt: jobs.keep_live_facts_current(spark, landing, aliases, state, ckpt),
    )
    batch = live.build_live_facts(spark, odd_dir)
    assert rows_of(streamed.toPandas(), batch.columns) == rows_of(batch.toPandas(), batch.columns)


def test_live_facts_stream_ignores_order_and_copies(spark, odd_dir, feed):
    """Landing newest first, with every message sent twice, changes nothing."""
    aliases = tables.player_aliases(spark, odd_dir)
    shuffled = feed.unionByName(feed)
    streamed = _run_in_two_parts(
        shuffled, "received_at", 4,
        lambda landing, state, ckpt: jobs.keep_live_facts_current(spark, landing, aliases, state, ckpt),
        newest_first=True,
    )
    batch = live.build_live_facts(spark, odd_dir)
    assert rows_of(streamed.toPandas(), batch.columns) == rows_of(batch.toPandas(), batch.columns)


def test_scoreboard_stream(spark, odd_dir, feed):
    streamed = _run_in_two_parts(
        feed, "received_at", 6,
        lambda landing, state, ckpt: jobs.keep_scoreboard_current(spark, landing, state, ckpt),
    )
    assert_same_rows(streamed, LIVE_SCOREBOARD_SQL, odd_dir)


def test_scoreboard_stream_ignores_order_and_copies(spark, odd_dir, feed):
    streamed = _run_in_two_parts(
        feed.unionByName(feed), "received_at", 4,
        lambda landing, state, ckpt: jobs.keep_scoreboard_current(spark, landing, state, ckpt),
        newest_first=True,
    )
    assert_same_rows(streamed, LIVE_SCOREBOARD_SQL, odd_dir)


def test_scoreboard_follows_a_point_corrected_into_another_record(spark, odd_dir, feed):
    # Made-up correction: the last point of a match turns out to have been no point.
    points = feed.where("point").dropDuplicates(["match_id", "line_no"])
    match = points.groupBy("match_id").count().orderBy(F.desc("count")).first()["match_id"]
    last, before = points.where(F.col("match_id") == match).orderBy(F.desc("line_no")).limit(2).collect()
    correction = (
        feed.where((F.col("match_id") == match) & (F.col("line_no") == last["line_no"])).limit(1)
        .withColumns({"point": F.lit(False), "revision": F.lit(9), "record_id": F.lit(-1).cast("bigint")})
    )
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, state, checkpoint = (os.path.join(root, p) for p in ("landing", "state", "checkpoint"))
    shown = []
    for i, part in enumerate([feed.where(F.col("match_id") == match), correction]):
        part.coalesce(1).write.parquet(f"{landing}/slice={i}")
        board = jobs.keep_scoreboard_current(spark, landing, state, checkpoint)
        shown += [row["last_line_no"] for row in board.collect()]
    assert shown == [last["line_no"], before["line_no"]]


def test_a_batch_that_stops_between_its_writes(spark, odd_dir, feed, monkeypatch):
    """Readers then see the whole previous table; the batch is replayed and gives the batch result.

    The made-up last part scouts half of every match on the next day: its matches keep their day.
    """
    late = F.col("line_no") % 2 == 0
    feed = feed.withColumn("scouted_at", F.when(late, F.col("scouted_at") + F.make_dt_interval(F.lit(1))).otherwise(F.col("scouted_at")))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, state, checkpoint = (os.path.join(root, p) for p in ("landing", "state", "checkpoint"))
    aliases = tables.player_aliases(spark, odd_dir)
    run = lambda: jobs.keep_live_facts_current(spark, landing, aliases, state, checkpoint)
    feed.where(~late).coalesce(1).write.parquet(f"{landing}/part=0")
    before = run()
    first_rows = rows_of(before.toPandas(), before.columns)
    feed.where(late).coalesce(1).write.parquet(f"{landing}/part=1")

    write = live_stream.append_batch

    def stop_before_the_last_write(df, path, batch_id, *args):
        if path.endswith("/touched"):
            raise RuntimeError("stopped")
        return write(df, path, batch_id, *args)

    with monkeypatch.context() as patched:
        patched.setattr(live_stream, "append_batch", stop_before_the_last_write)
        with pytest.raises(StreamingQueryException):
            run()
    view = live_stream.facts_view(aliases)
    between = live_stream.LiveLogUpserts(state, [view]).current(spark, view)
    assert rows_of(between.toPandas(), before.columns) == first_rows
    after, batch = run(), derive_facts(current_log(feed), aliases, "match_id")
    assert rows_of(after.toPandas(), after.columns) == rows_of(batch.toPandas(), after.columns)
    days = {f"day={r[0]}" for r in feed.where(~late).select(F.to_date("scouted_at")).distinct().collect()}
    assert {name for name in os.listdir(f"{state}/log") if name.startswith("day=")} == days


def test_whole_messages_are_stored_without_a_shuffle(spark, feed, monkeypatch, capsys):
    plans, append_by_day = [], live_stream.append_by_day

    def keep_plan(messages, root, batch_id):
        messages.explain()
        plans.append(capsys.readouterr().out)
        append_by_day(messages, root, batch_id)

    monkeypatch.setattr(live_stream, "append_by_day", keep_plan)
    view, resent = live_stream.scoreboard_view(), feed.unionByName(feed)
    handler = live_stream.LiveLogUpserts(tempfile.mkdtemp(prefix="run-", dir="/tmp"), [view])
    handler(resent, 0)
    assert len(plans) == 1 and "hashpartitioning" not in plans[0]
    expected = view.build(current_log(feed))
    assert rows_of(handler.current(spark, view).toPandas(), expected.columns) == rows_of(expected.toPandas(), expected.columns)


def test_team_kpi_stream(spark, odd_dir, feed):
    streamed = _run_in_two_parts(
        feed, "received_at", 6,
        lambda landing, state, ckpt: jobs.keep_team_kpis_current(spark, landing, state, ckpt),
    )
    assert_same_rows(streamed, WINDOWED_TEAM_KPIS_SQL, odd_dir)


def test_file_stream_equals_batch_ingest(spark, odd_dir):
    aliases = tables.player_aliases(spark, odd_dir)
    uploads = tables.scout_files(spark, odd_dir)
    streamed = _run_in_two_parts(
        uploads, "modified_at", 3,
        lambda landing, state, ckpt: jobs.ingest_new_files(spark, landing, aliases, state, ckpt),
    )
    batch = archive_facts(st.lines(uploads), aliases)
    assert rows_of(streamed.toPandas(), batch.columns) == rows_of(batch.toPandas(), batch.columns)


def test_file_stream_skips_names_seen_before(spark, odd_dir):
    aliases = tables.player_aliases(spark, odd_dir)
    uploads = tables.scout_files(spark, odd_dir)
    again = uploads.withColumn("modified_at", F.col("modified_at") + F.expr("INTERVAL 400 DAYS"))
    streamed = _run_in_two_parts(
        uploads.unionByName(again), "modified_at", 4,
        lambda landing, state, ckpt: jobs.ingest_new_files(spark, landing, aliases, state, ckpt),
    )
    batch = archive_facts(st.lines(uploads), aliases)
    assert streamed.count() == batch.count()
    assert streamed.select("source_file", "line_no").distinct().count() == batch.count()
