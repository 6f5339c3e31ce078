"""Properties of the live feed itself: message lateness, name spellings, grade wording."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylytics.functions.metrics import count_where
from rallylytics.functions.names import display_name
from rallylytics.operators.lookups import apply_aliases

LATE_AFTER_SECONDS = 3600


def late_records(play_log: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Messages, late messages and the worst delay (whole seconds, rounded down) per match.

    A message is a distinct ``record_id``; resent copies are identical, so the
    first aggregation keeps one row per message before the per-match counts.
    """
    delay_us = F.unix_micros("received_at") - F.unix_micros("scouted_at")
    messages = play_log.groupBy("match_id", "record_id").agg(F.max(delay_us).alias("_delay_us"))
    return messages.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("messages"),
        count_where(F.col("_delay_us") > late_after_seconds * 1_000_000).alias("late_messages"),
        F.floor(F.max("_delay_us") / 1_000_000).cast("bigint").alias("max_delay_seconds"),
    )


def normalized_player_names(play_log: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """Every distinct raw player name of the feed and the display name it maps to."""
    raw = play_log.where(F.col("player_name").isNotNull()).select(F.col("player_name").alias("raw_name")).distinct()
    return apply_aliases(raw.withColumn("player_name", display_name(F.col("raw_name"))), aliases)


def labelled_touches(log: DataFrame, grade_labels: DataFrame) -> DataFrame:
    """Every touch of the current log with the wording of its grade for its skill."""
    labels = grade_labels.select("skill", "evaluation_code", "evaluation").dropDuplicates(
        ["skill", "evaluation_code"]
    )
    touches = log.where(F.col("skill").isNotNull()).select(
        "match_id", "line_no", "skill", "evaluation_code"
    )
    return touches.join(labels, ["skill", "evaluation_code"], "left").select(
        "match_id", "line_no", "skill", "evaluation_code", "evaluation"
    )
