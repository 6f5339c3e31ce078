"""Rates of teams and players that allow for what they were up against."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylytics.functions.metrics import count_where, ratio
from rallylytics.operators.logit_effects import fit_effects

#: What an attack is compared by.
ATTACK_CONTEXT = ("attack_combo", "atk_set_call", "details", "block", "fbso", "opponent")


def _chance(z: Column) -> Column:
    return 1 / (1 + F.exp(-z))


def opponent_adjusted_rates(facts: DataFrame) -> DataFrame:
    """Side-out and break-point rate of each team against an average opponent.

    All teams are fitted at once: the receiving team's chance of winning a rally depends on its
    strength in reception and on the other team's on serve. Rallies are counted per pair of teams
    first. A team that never received, or never served, counts as average there.
    """
    pairs = (
        facts.where((F.col("skill") == "Point") & F.col("serving_team").isNotNull())
        .where(F.col("reception_team").isNotNull() & F.col("so").isNotNull())
        .groupBy("reception_team", "serving_team")
        .agg(F.count(F.lit(1)).alias("trials"), count_where(F.col("so")).alias("wins"))
    )
    constant, effects, _ = fit_effects(pairs, ("reception_team", "serving_team"))

    def strength(column: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("column") == column, F.col("effect"))), F.lit(0.0))

    return effects.groupBy(F.col("value").alias("team")).agg(
        _chance(F.lit(constant) + strength("reception_team")).alias("so_pct_adjusted"),
        (1 - _chance(F.lit(constant) + strength("serving_team"))).alias("bp_pct_adjusted"),
    )


def kills_above_expected(facts: DataFrame) -> DataFrame:
    """Kills of each attacker against what average attackers would score from the same attacks.

    The expected kills follow from the attack's combination, setter call, subtype, block,
    first-ball flag and opponent. Attacks of unnamed players shape the model but have no row.
    """
    attacks = (
        facts.where(F.col("skill") == "Attack")
        .groupBy("team", "player_name", *ATTACK_CONTEXT)
        .agg(F.count(F.lit(1)).alias("trials"), count_where(F.col("grade") == "#").alias("wins"))
    )
    _, _, expected = fit_effects(attacks, ATTACK_CONTEXT)
    return (
        expected.where(F.col("player_name").isNotNull())
        .groupBy("team", "player_name")
        .agg(
            F.sum("trials").alias("attacks"),
            F.sum("wins").alias("kills"),
            F.sum(F.col("trials") * F.col("chance")).alias("expected_kills"),
        )
        .withColumn("kill_ratio", ratio(F.col("kills"), F.col("expected_kills")))
    )
