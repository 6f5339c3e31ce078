"""How often a team wins a rally with a player on court and without them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylytics.functions.metrics import ratio
from rallylytics.functions.names import display_name
from rallylytics.operators.archive import archive_plays
from rallylytics.operators.lookups import apply_aliases
from rallylytics.sources import scout_text as st


def rallies_by_lineup(uploads: DataFrame) -> DataFrame:
    """Rallies and wins of each side of each file, per set of jerseys on court."""
    points = archive_plays(st.lines(st.by_file(uploads))).where(F.col("point") & F.col("team").isNotNull())
    sides = points.select("source_file", "point_won_by", F.explode(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(f"{side}_team").alias("team"),
                 F.sort_array(f"{side}_lineup").alias("lineup"))
        for side in ("home", "visiting")
    ])).alias("s")).select("source_file", "point_won_by", "s.*")
    known = sides.where(F.col("team").isNotNull() & F.col("lineup").isNotNull())
    return known.groupBy("source_file", "side", "team", "lineup").agg(
        F.count(F.lit(1)).alias("rallies"), F.count_if(F.col("point_won_by") == F.col("team")).alias("won"))


def rostered_names(uploads: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """Each name on a side's roster with all jerseys listed under it: namesakes are one player."""
    named = st.rosters(st.lines(uploads)).withColumn("player_name", display_name(F.col("player_name")))
    players = apply_aliases(named, aliases).where(F.col("player_name").isNotNull())
    return players.groupBy("source_file", "side", "player_name").agg(F.collect_set("player_number").alias("jerseys"))


def player_on_court_effect(uploads: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """Win rates of each team with each rostered player on court and off it, and their difference.

    Rallies are counted per line-up before players are joined, so a file sends some dozens of
    rows for each side, not one for every rally and player.
    """
    pairs = rallies_by_lineup(uploads).join(rostered_names(uploads, aliases), ["source_file", "side"])
    on = F.coalesce(F.arrays_overlap("lineup", "jerseys"), F.lit(False))
    counts = pairs.groupBy("team", "player_name").agg(*[
        F.sum(F.when(where, F.col(column)).otherwise(0)).alias(f"{column}_{name}")
        for name, where in (("on", on), ("off", ~on)) for column in ("rallies", "won")
    ])
    rates = counts.withColumns({f"{n}_pct": ratio(F.col(f"won_{n}"), F.col(f"rallies_{n}")) for n in ("on", "off")})
    return rates.withColumn("effect", F.col("on_pct") - F.col("off_pct"))
