"""Stretches of play of each live match and the pauses between them, from the feed as a stream.

Spark keeps the open stretches as session windows in its own state and appends each finished
one to a Parquet table exactly once. A late message joins, extends or merges the stretches it
belongs to, as long as their match can still be open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallylytics.streaming.live_stream import read_feed_stream

STRETCH_SCHEMA = "match_id string, started_at timestamp, ended_at timestamp, messages bigint"


def play_stretches(messages: DataFrame, gap_seconds: int = 60, max_delay_days: int = 4) -> DataFrame:
    """Runs of a match's messages with less than ``gap_seconds`` between neighbours, for streams and tables.

    Messages received more than ``max_delay_days`` after they were scouted are left out. In a
    stream this is also how long a stretch stays open and a message's id is remembered.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("scouted_at")
    once = (
        messages.select("record_id", "match_id", "scouted_at", "received_at")
        .withWatermark("scouted_at", f"{max_delay_days} days")
        .where(delay <= max_delay_days * 86_400_000_000)
        .dropDuplicates(["record_id", "scouted_at"])
    )
    return once.groupBy("match_id", F.session_window("scouted_at", f"{gap_seconds} seconds")).agg(
        F.min("scouted_at").alias("started_at"), F.max("scouted_at").alias("ended_at"),
        F.count(F.lit(1)).alias("messages"),
    ).drop("session_window")


def with_pauses(stretches: DataFrame) -> DataFrame:
    """The stretches of known matches with the whole seconds since the match's previous one."""
    previous_end = F.lag("ended_at").over(Window.partitionBy("match_id").orderBy("started_at"))
    pause = F.floor((F.unix_micros("started_at") - F.unix_micros(previous_end)) / 1_000_000)
    return stretches.where(F.col("match_id").isNotNull()).withColumn("pause_seconds", pause)


def append_finished_stretches(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Process the feed files landed so far; returns all finished stretches with their pauses.

    A stretch is finished when a message scouted four days later has come. ``land_clock`` finishes
    the last ones when no more play follows.
    """
    finished = play_stretches(read_feed_stream(spark, landing_dir, files_per_batch))
    query = (
        finished.writeStream.format("parquet").outputMode("append")
        .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return with_pauses(spark.read.schema(STRETCH_SCHEMA).parquet(table_dir))


def land_clock(feed: DataFrame, path: str, days: int = 5) -> None:
    """Write a feed file that says only that ``days`` have passed since the last message of ``feed``."""
    now = F.max("scouted_at") + F.make_dt_interval(F.lit(days))
    feed.agg(now.alias("scouted_at")).withColumn("received_at", F.col("scouted_at")).write.parquet(path)
