"""Selecting fact rows the way every report does, and the lists a user picks from.

A selection is one or more teams plus lists of opponents, own rotations and
crunch-zone flags. An empty list selects nothing and a null value never matches.
``None`` stands for "every non-null value".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylytics.operators.reports import COUNTS, count_of


def _member(column: str, values: Sequence | None) -> Column:
    col = F.col(column)
    if values is None:
        return col.isNotNull()
    values = list(values)
    if not values:
        return F.lit(False)
    return col.isin(values)


def selection_predicate(
    teams: Sequence[str] | None,
    opponents: Sequence[str] | None = None,
    rotations: Sequence[int] | None = None,
    crunch: Sequence[bool] | None = None,
) -> Column:
    return (
        _member("team", teams)
        & _member("crunch_zone", crunch)
        & _member("opponent", opponents)
        & _member("team_rotation", rotations)
    )


def select_facts(
    facts: DataFrame,
    teams: Sequence[str] | None,
    opponents: Sequence[str] | None = None,
    rotations: Sequence[int] | None = None,
    crunch: Sequence[bool] | None = None,
) -> DataFrame:
    """Fact rows of the chosen teams against the chosen opponents, rotations and crunch flags."""
    return facts.filter(selection_predicate(teams, opponents, rotations, crunch))


def team_facet(facts: DataFrame) -> DataFrame:
    """Distinct non-null teams, sorted."""
    return facts.select("team").where(F.col("team").isNotNull()).distinct().orderBy("team")


def opponent_facet(facts: DataFrame, team: str) -> DataFrame:
    """Distinct non-null opponents of ``team``, sorted."""
    return (
        facts.where((F.col("team") == team) & F.col("opponent").isNotNull())
        .select("opponent")
        .distinct()
        .orderBy("opponent")
    )


def rotation_facet(facts: DataFrame, team: str, opponents: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-null own rotations of ``team`` against ``opponents``; the crunch flag is ignored."""
    return (
        facts.where((F.col("team") == team) & _member("opponent", opponents))
        .where(F.col("team_rotation").isNotNull())
        .select("team_rotation")
        .distinct()
        .orderBy("team_rotation")
    )


def selection_counts(facts: DataFrame) -> DataFrame:
    """All counts of the reports for each match, player and combination of values a user can select.

    Counts add up: a selection of these rows gives the same reports and serve points as the
    same selection of facts, from a table that grows with matches and players, not with touches.
    Unknown values have rows of their own, and so have players without any counted touch.
    """
    return facts.groupBy("match_id", "team", "opponent", "team_rotation", "crunch_zone", "player_name").agg(
        *[count_of(facts, name) for name in COUNTS]
    )


def selection_choices(facts: DataFrame) -> DataFrame:
    """Every combination of team, opponent and own rotation that occurs, unknown ones included.

    A dashboard fills its three lists from it: teams, a team's opponents, and the
    rotations played against the chosen opponents.
    """
    return facts.select("team", "opponent", "team_rotation").distinct()
