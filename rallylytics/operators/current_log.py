"""Merge the live scouting feed into the current play log.

The feed repeats whole messages when they are resent, and sends a correction of
a record as a new message with a higher ``revision``. The current log keeps, for
every record position ``(match_id, line_no)``, the row of the highest revision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_log(play_log: DataFrame) -> DataFrame:
    """One row per ``(match_id, line_no)``: the highest revision, later message id on a tie.

    Resent copies share a ``record_id`` and are identical, so they collapse into one.
    The log is hash-partitioned by ``match_id`` once; the ranking window and every
    later per-match window (lags, rallies) reuse that partitioning and its sort
    order, so building facts from the feed costs one shuffle. A match is bounded
    in size, so no partition can be dominated by one key. The ranking is a window
    rather than an aggregate over whole rows, so columns a job does not use are
    pruned at the scan.
    """
    latest_first = Window.partitionBy("match_id", "line_no").orderBy(
        F.col("revision").desc(), F.col("record_id").desc()
    )
    return (
        play_log.repartition("match_id")
        .withColumn("_rank", F.row_number().over(latest_first))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def matches_of(play_log: DataFrame, teams: Sequence[str] | None) -> DataFrame:
    """Only the messages of matches that ``teams`` play in (all matches for ``None``).

    Every message carries both team names of its match, so this keeps or drops
    whole matches; per-match windows over the rest are unchanged. The filter
    reaches the Parquet scan.
    """
    if teams is None:
        return play_log
    teams = list(teams)
    return play_log.where(F.col("home_team").isin(teams) | F.col("visiting_team").isin(teams))
