"""Stretches of play from the stream equal one plain pass over all messages."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from rallylytics.sources import tables
from rallylytics.streaming.play_stretches import append_finished_stretches, land_clock, play_stretches, with_pauses


def plain_stretches(feed):
    """``(match, start, end, messages, pause)`` in one pass over the messages by time."""
    rows = {r.record_id: r for r in feed.select("record_id", "match_id", "scouted_at", "received_at").collect()}
    kept = sorted((r.match_id, r.scouted_at) for r in rows.values() if r.received_at - r.scouted_at <= timedelta(days=4))
    found = []
    for match, time in kept:
        last = found[-1] if found and found[-1][0] == match else None
        if last and time - last[2] < timedelta(seconds=60):
            last[2], last[3] = time, last[3] + 1
        else:
            found.append([match, time, time, 1, (time - last[2]) // timedelta(seconds=1) if last else None])
    return sorted(map(tuple, found))


def rows(stretches):
    return sorted(tuple(r) for r in stretches.select("match_id", "started_at", "ended_at", "messages", "pause_seconds").collect())


def test_one_pass_over_a_table(spark, odd_dir):
    feed = tables.play_log(spark, odd_dir)
    expected = plain_stretches(feed)
    assert rows(with_pauses(play_stretches(feed))) == expected and len(expected) > 20


def test_stream_with_restarts_and_late_messages(spark, sf_small, tmp_path):
    """Made-up messages that arrive a day late fill the shortest pause; one that is five days late is left out."""
    feed = tables.play_log(spark, sf_small)
    before = plain_stretches(feed)
    pause = min((r for r in before if r[4] is not None), key=lambda r: r[4])
    ids = F.explode(F.sequence(F.lit(1), F.lit(pause[4] // 50)))
    late = feed.limit(1).withColumn("n", ids).withColumns({
        "record_id": -F.col("n").cast("bigint"),
        "scouted_at": F.lit(pause[1]) - F.make_dt_interval(secs=50 * F.col("n")),
    }).withColumn("received_at", F.col("scouted_at") + F.make_dt_interval(F.lit(1))).drop("n")
    too_late = late.limit(1).withColumns({
        "record_id": F.lit(-1000).cast("bigint"), "received_at": F.col("scouted_at") + F.make_dt_interval(F.lit(5))})
    feed = feed.unionByName(late).unionByName(too_late)
    middle = feed.agg(F.expr("percentile_approx(unix_micros(received_at), 0.5)")).first()[0]
    halves = F.unix_micros("received_at") <= middle

    def run():
        return append_finished_stretches(spark, f"{tmp_path}/feed", f"{tmp_path}/table", f"{tmp_path}/checkpoint")

    for number, part in enumerate((feed.where(halves), feed.where(~halves), feed.where(halves).limit(50))):
        part.coalesce(1).write.parquet(f"{tmp_path}/feed/part={number}")
        assert run().count() == 0  # the match can still change
    land_clock(feed, f"{tmp_path}/feed/part=3")
    expected = plain_stretches(feed)
    assert rows(run()) == expected and len(expected) == len(before) - 1


def test_no_messages(spark, sf_small):
    none = tables.play_log(spark, sf_small).where(F.col("scouted_at") < datetime(1990, 1, 1))
    assert rows(with_pauses(play_stretches(none))) == []
