"""Streaming jobs as a user runs them: a landing folder in, a current table out.

Each function processes everything that has landed so far and stops; calling it
again with the same ``state_dir`` and ``checkpoint_dir`` resumes from the
checkpoint and processes only what landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rallylytics.operators.facts import FACT_COLUMNS
from rallylytics.streaming.file_stream import ArchiveFileAppends, read_upload_stream
from rallylytics.streaming.live_stream import (
    LiveLogUpserts,
    facts_view,
    read_feed_stream,
    run_until_caught_up,
    scoreboard_view,
    team_kpi_view,
    team_kpis,
)


def keep_live_facts_current(
    spark: SparkSession,
    landing_dir: str,
    aliases: DataFrame | None,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Upsert the live fact table from newly landed feed files; returns the current table."""
    view = facts_view(aliases)
    handler = LiveLogUpserts(state_dir, [view])
    run_until_caught_up(read_feed_stream(spark, landing_dir, files_per_batch), handler, checkpoint_dir)
    return handler.current(spark, view).select(*FACT_COLUMNS)


def keep_scoreboard_current(
    spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Maintain the latest score of every match from newly landed feed files."""
    view = scoreboard_view()
    handler = LiveLogUpserts(state_dir, [view])
    run_until_caught_up(read_feed_stream(spark, landing_dir, files_per_batch), handler, checkpoint_dir)
    return handler.current(spark, view).select(
        "match_id", "last_line_no", "set_number", "home_team_score", "visiting_team_score", "point_won_by"
    )


def keep_team_kpis_current(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    max_delay_hours: int = 2,
    window_minutes: int = 15,
) -> DataFrame:
    """Attacks and kills per team in tumbling windows of scouting time, very late records left out."""
    view = team_kpi_view(max_delay_hours, window_minutes)
    handler = LiveLogUpserts(state_dir, [view])
    run_until_caught_up(read_feed_stream(spark, landing_dir, files_per_batch), handler, checkpoint_dir)
    return team_kpis(handler.current(spark, view))


def ingest_new_files(
    spark: SparkSession,
    landing_dir: str,
    aliases: DataFrame | None,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Parse newly uploaded match files into the archive fact table; returns the current table."""
    handler = ArchiveFileAppends(state_dir, aliases)
    run_until_caught_up(read_upload_stream(spark, landing_dir, files_per_batch), handler, checkpoint_dir)
    return handler.current(spark)
