"""Readers for the project's Parquet tables.

Every table is read by name from a directory that holds ``<name>.parquet``
(a file or a folder of part files). Columns are selected explicitly so that the
scan's ReadSchema only carries what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCOUT_FILES = "scout_files"
PLAY_LOG = "play_log"
MATCH_SHEETS = "match_sheets"
PLAYER_ALIASES = "player_aliases"
GRADE_LABELS = "grade_labels"

# Columns of the live scouting feed, in table order.
PLAY_LOG_COLUMNS = (
    "record_id", "match_id", "line_no", "revision", "code", "point", "set_number",
    "team_id", "team", "player_number", "player_id", "player_name", "skill",
    "skill_type", "evaluation_code", "attack_code", "set_code", "set_type",
    "start_zone", "end_zone", "end_subzone", "skill_subtype", "num_players_numeric",
    "custom_code", "home_team_score", "visiting_team_score", "home_setter_position",
    "visiting_setter_position", "home_team", "visiting_team", "home_team_id",
    "visiting_team_id", "serving_team", "point_won_by", "start_coordinate",
    "mid_coordinate", "end_coordinate", "video_time", "home_lineup", "visiting_lineup",
    "scouted_at", "received_at",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def scout_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived match files: ``source_file, modified_at, value`` (whole file text)."""
    return read_table(spark, base_dir, SCOUT_FILES).select("source_file", "modified_at", "value")


def play_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded live scouting messages, one row per message (resends repeat rows)."""
    return read_table(spark, base_dir, PLAY_LOG).select(*PLAY_LOG_COLUMNS)


def match_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MATCH_SHEETS)


def player_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Misspelt display names (``alias``) and the name to use instead (``player_name``)."""
    return read_table(spark, base_dir, PLAYER_ALIASES).select("alias", "player_name")


def grade_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wording of each grade symbol per skill: ``skill, evaluation_code, evaluation``."""
    return read_table(spark, base_dir, GRADE_LABELS).select("skill", "evaluation_code", "evaluation")
