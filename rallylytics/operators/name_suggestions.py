"""Suggest entries for the alias table: spellings within a team that differ by a typing slip.

Names at most two edits apart share a text that each becomes by deleting at most two
characters. Joining on those texts finds every such pair without comparing all names of
a team with each other; the edit distance then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylytics.functions.names import display_name
from rallylytics.session import cut_lineage
from rallylytics.sources import scout_text as st

MAX_EDITS = 2


def _roster_names(scout_files: DataFrame) -> DataFrame:
    """Team, name and id of every roster entry, from one scan of the files' header sections."""
    header = st.lines(scout_files).where(
        F.col("section").isin(st.MATCH, st.TEAMS, st.PLAYERS_HOME, st.PLAYERS_VISITING)
    )
    listed = F.max(F.col("section") == st.MATCH).over(Window.partitionBy("source_file"))
    lines = st.with_file_context(header).withColumn("has_match", listed).where("has_match")
    entries = st.rosters(lines, carry=("home_team", "visiting_team"))
    return entries.select(
        F.when(F.col("side") == "home", F.col("home_team")).otherwise(F.col("visiting_team")).alias("team"),
        "player_name",
        "player_id",
        F.lit("file").alias("origin"),
        F.col("source_file").alias("log"),
    )


def _feed_names(play_log: DataFrame) -> DataFrame:
    return play_log.select(
        "team", "player_name", "player_id", F.lit("live").alias("origin"), F.col("match_id").alias("log")
    )


def _without_one(text: Column) -> Column:
    """``text`` itself and every text that it becomes by deleting one character."""
    return F.transform(
        F.sequence(F.lit(0), F.length(text)),
        lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text))),
    )


def suggest_aliases(scout_files: DataFrame, play_log: DataFrame, aliases: DataFrame) -> DataFrame:
    """Pairs of spellings of one team at most two edits apart; the rarer one is the likely slip.

    ``alias_matches`` and ``player_matches`` count the files and live matches that have each
    spelling, ``shared_id`` tells whether a player id occurs with both, and ``known`` whether
    the alias table already maps one to the other.
    """
    names = (
        _roster_names(scout_files)
        .unionByName(_feed_names(play_log))
        .where(F.col("team").isNotNull() & F.col("player_name").isNotNull())
        .distinct()
        .withColumn("spelling", display_name(F.col("player_name")))
    )
    spellings = cut_lineage(
        names.groupBy("team", "spelling").agg(
            F.count_distinct("origin", "log").alias("matches"), F.collect_set("player_id").alias("ids")
        )
    )
    shortened = spellings.select(
        "team",
        "spelling",
        F.explode(F.array_distinct(F.flatten(F.transform(_without_one(F.col("spelling")), _without_one)))).alias("rest"),
    )
    pairs = (
        shortened.alias("a")
        .join(shortened.alias("b"), ["team", "rest"])
        .where(F.col("a.spelling") < F.col("b.spelling"))
        .select("team", F.col("a.spelling").alias("first"), F.col("b.spelling").alias("second"))
        .withColumn("edits", F.levenshtein("first", "second"))
        .where(F.col("edits") <= MAX_EDITS)
        .distinct()
    )

    def described(name: str) -> DataFrame:
        return spellings.select(
            "team",
            F.col("spelling").alias(name),
            F.col("matches").alias(f"{name}_matches"),
            F.col("ids").alias(f"{name}_ids"),
        )

    listed = aliases.select(
        F.least("alias", "player_name").alias("first"),
        F.greatest("alias", "player_name").alias("second"),
        F.lit(True).alias("listed"),
    ).distinct()
    found = (
        pairs.join(described("first"), ["team", "first"])
        .join(described("second"), ["team", "second"])
        .join(listed, ["first", "second"], "left")
    )
    first_is_alias = F.col("first_matches") <= F.col("second_matches")
    return found.select(
        "team",
        F.when(first_is_alias, F.col("first")).otherwise(F.col("second")).alias("alias"),
        F.when(first_is_alias, F.col("second")).otherwise(F.col("first")).alias("player_name"),
        "edits",
        F.least("first_matches", "second_matches").alias("alias_matches"),
        F.greatest("first_matches", "second_matches").alias("player_matches"),
        F.coalesce(F.arrays_overlap("first_ids", "second_ids"), F.lit(False)).alias("shared_id"),
        F.coalesce("listed", F.lit(False)).alias("known"),
    )
