"""Jobs over the live scouting feed (``play_log``).

Each job is a function of ``(spark, tables_dir)`` returning a DataFrame; the
directory holds the project tables as ``<name>.parquet``. The default selection
of the dashboards is the club's own team with every opponent, rotation and
crunch value chosen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rallylytics.operators.current_log import current_log, matches_of
from rallylytics.operators.facts import derive_facts
from rallylytics.operators.reports import (
    attack_report,
    filter_report,
    for_display,
    reception_report,
    serve_points,
    serve_report,
)
from rallylytics.operators.selection import (
    opponent_facet,
    rotation_facet,
    select_facts,
    team_facet,
)
from rallylytics.operators.trend import loess, penalized_spline
from rallylytics.plans.storage import write_table
from rallylytics.sources import tables

# The team the dashboards open on.
DEFAULT_TEAM = "Northgate Volley"


def build_current_log(
    spark: SparkSession, tables_dir: str, teams: list[str] | None = None
) -> DataFrame:
    """The current live log; with ``teams``, only the matches those teams play in."""
    return current_log(matches_of(tables.play_log(spark, tables_dir), teams))


def build_live_facts(
    spark: SparkSession, tables_dir: str, teams: list[str] | None = None,
    crunch_rule: str = "literal", score_at: str = "end",
) -> DataFrame:
    """Fact rows of the current live log, with rally context and normalised names.

    With ``teams``, only matches those teams play in are read (a filter the scan applies).
    """
    return derive_facts(
        build_current_log(spark, tables_dir, teams), tables.player_aliases(spark, tables_dir), "match_id",
        crunch_rule=crunch_rule, score_at=score_at,
    )


def default_selection(spark: SparkSession, tables_dir: str, team: str = DEFAULT_TEAM) -> DataFrame:
    return select_facts(build_live_facts(spark, tables_dir, [team]), [team])


def current_play_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed (resends dropped, corrections applied) and store the current log."""
    return write_table(build_current_log(spark, tables_dir), "current_play_log")


def live_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the live fact table and store it."""
    return write_table(build_live_facts(spark, tables_dir), "live_facts", sort_by=("team", "match_id"))


def attack_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attack_report(default_selection(spark, tables_dir))


def reception_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reception_report(default_selection(spark, tables_dir))


def serve_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serve_report(default_selection(spark, tables_dir))


def serve_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serve_points(default_selection(spark, tables_dir))


def serve_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LOESS curve of break points won on serve against serves, per match and player."""
    return loess(serve_points_job(spark, tables_dir), "serve_attempts", "serve_break_points")


def serve_trend_smooth_large_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serve trend as a penalised regression spline, the smoother for many points."""
    return penalized_spline(serve_points_job(spark, tables_dir), "serve_attempts", "serve_break_points")


def attack_report_display_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attack report as the dashboard shows it: headings, and kill rates as percentages."""
    return for_display(attack_report_job(spark, tables_dir))


def report_column_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attack report narrowed to players matching ``an`` with a kill rate of 40-60%."""
    return filter_report(
        attack_report_job(spark, tables_dir), text={"player": "an"}, ranges={"kill_pct": (0.4, 0.6)}
    )


def attack_report_by_team_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attack_report(select_facts(build_live_facts(spark, tables_dir), None), by=("team",))


def reception_report_by_team_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reception_report(select_facts(build_live_facts(spark, tables_dir), None), by=("team",))


def serve_report_by_team_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serve_report(select_facts(build_live_facts(spark, tables_dir), None), by=("team",))


def selection_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of the default team in rotations 1-3 inside the crunch zone."""
    selected = select_facts(
        build_live_facts(spark, tables_dir, [DEFAULT_TEAM]),
        [DEFAULT_TEAM],
        rotations=[1, 2, 3],
        crunch=[True],
    )
    return selected.select(
        "match_id", "line_no", "opponent", "team_rotation", "crunch_zone", "skill", "player_name"
    )


def team_facet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_facet(build_live_facts(spark, tables_dir))


def opponent_facet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return opponent_facet(build_live_facts(spark, tables_dir, [DEFAULT_TEAM]), DEFAULT_TEAM)


def rotation_facet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rotation_facet(build_live_facts(spark, tables_dir, [DEFAULT_TEAM]), DEFAULT_TEAM)
