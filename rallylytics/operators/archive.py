"""Assemble the play table of archived match files and turn it into facts.

Every record of a file's play log becomes a play row: the code is classified
and, for touches, decoded; the acting team comes from the file's team rows by
side; the player's raw name from the file's roster by side and jersey; the rally
context (server, winner, score after the rally) from the rally's serve and point
records. Copies of a file under other names count as separate files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylytics.functions.codes import point_scores, side_of, touch_columns
from rallylytics.operators.facts import FACT_COLUMNS, derive_facts
from rallylytics.operators.rally import first_in_rally, with_rally_ids
from rallylytics.sources.scout_text import TOUCH_COLUMNS, play_records, roster_name, with_file_context

ARCHIVE_FACT_COLUMNS = (
    "source_file", "line_no", "match_id", "match_date", "match_year",
    *[c for c in FACT_COLUMNS if c not in ("match_id", "line_no")],
)


def archive_plays(lines_df: DataFrame) -> DataFrame:
    """One play row per ``[3SCOUT]`` record with teams, player, rally id and rally context.

    The file's context is attached to every line by a window over the file, and
    the rally windows are partitioned by ``source_file`` as well: the whole parse
    runs in the one partitioning the files were shuffled into.
    """
    context_columns = (
        "match_id", "match_date", "home_team_id", "home_team", "visiting_team_id", "visiting_team", "roster"
    )
    lines_df = with_file_context(lines_df)
    records = play_records(lines_df, carry=context_columns)
    decoded = touch_columns(F.col("code"))
    is_touch = F.col("kind") == "touch"
    home_score, visiting_score = point_scores(F.col("code"))
    plays = records.select(
        "*",
        side_of(F.col("code")).alias("side"),
        *[F.when(is_touch, decoded[c]).alias(c) for c in TOUCH_COLUMNS if c != "side"],
        (F.col("kind") == "point").alias("point"),
        home_score.alias("_point_home_score"),
        visiting_score.alias("_point_visiting_score"),
    )
    at_home = F.col("side") == "home"
    on_side = F.col("side") == "visiting"
    plays = plays.select(
        "*",
        F.when(at_home, F.col("home_team")).when(on_side, F.col("visiting_team")).alias("team"),
        F.when(at_home, F.col("home_team_id")).when(on_side, F.col("visiting_team_id")).alias("team_id"),
        F.when(is_touch, roster_name(F.col("roster"), F.col("side"), F.col("player_number"))).alias(
            "player_name"
        ),
    )
    plays = with_rally_ids(plays, "source_file", F.col("point"))
    is_point = F.col("point")
    return plays.select(
        "*",
        first_in_rally(F.col("team"), F.col("skill") == "Serve", "source_file").alias("serving_team"),
        first_in_rally(F.col("team"), is_point, "source_file").alias("point_won_by"),
        first_in_rally(F.col("_point_home_score"), is_point, "source_file").alias("home_team_score"),
        first_in_rally(F.col("_point_visiting_score"), is_point, "source_file").alias(
            "visiting_team_score"
        ),
    ).drop("roster", "_point_home_score", "_point_visiting_score")


def archive_facts(
    lines_df: DataFrame, aliases: DataFrame | None, crunch_rule: str = "literal", score_at: str = "end"
) -> DataFrame:
    """Fact rows of archived files, keyed by ``(source_file, line_no)``, with match date and year."""
    facts = derive_facts(
        archive_plays(lines_df), aliases, log_key="source_file", leading=("source_file", "match_date"),
        crunch_rule=crunch_rule, score_at=score_at,
    )
    return facts.withColumn("match_year", F.year("match_date")).select(*ARCHIVE_FACT_COLUMNS)
