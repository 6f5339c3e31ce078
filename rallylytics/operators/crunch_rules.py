"""How a team's late-set kill rate depends on what counts as late in the set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylytics.functions.metrics import count_where
from rallylytics.operators.facts import crunch_zone, score_before_rally

RULES = ("literal", "symmetric")


def crunch_rule_comparison(plays: DataFrame, log_key: str = "source_file") -> DataFrame:
    """Attacks, kills and kill rate per team, inside and outside the crunch zone, for each way to mark it.

    Each attack is marked by both rules, with the score after its rally (``end``, null when
    the rally has no point record) and with the score before it (``start``, 0-0 in a new set).
    """
    score = F.struct(F.col("home_team_score").alias("home"), F.col("visiting_team_score").alias("visiting"))
    attacks = (
        plays.withColumn("start", score_before_rally(log_key))
        .withColumn("end", score)
        .where((F.col("skill") == "Attack") & F.col("team").isNotNull())
    )
    at_home = F.col("team_id") == F.col("home_team_id")
    marks = {}
    for moment in ("start", "end"):
        home, visiting = F.col(f"{moment}.home"), F.col(f"{moment}.visiting")
        margin = F.when(at_home, home - visiting).when(~at_home, visiting - home)
        for rule in RULES:
            marks[rule, moment] = crunch_zone(margin, home, visiting, rule)
    marked = attacks.groupBy("team", *[mark.alias("_".join(key)) for key, mark in marks.items()]).agg(
        F.count(F.lit(1)).alias("attacks"), count_where(F.col("evaluation_code") == "#").alias("kills")
    )
    ways = [
        F.struct(
            F.lit(rule).alias("crunch_rule"),
            F.lit(moment).alias("score_at"),
            F.col(f"{rule}_{moment}").alias("crunch_zone"),
        )
        for rule, moment in marks
    ]
    return (
        marked.select("team", "attacks", "kills", F.inline(F.array(*ways)))
        .groupBy("team", "crunch_rule", "score_at", "crunch_zone")
        .agg(F.sum("attacks").alias("attacks"), F.sum("kills").alias("kills"))
        .withColumn("kill_pct", F.col("kills") / F.col("attacks"))
    )
