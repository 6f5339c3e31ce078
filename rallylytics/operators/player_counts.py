"""Distinct players of any period, from small sketches stored once for each match.

Distinct counts can't be added up: a player of two matches would count twice. Sketches can be
merged, so a count for any set of days reads a few hundred bytes a match, and no facts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketches with 2^12 registers: a standard error of 1.6 % for large counts, almost none for small ones.
SKETCH_SIZE = 12


def player_sketches(facts: DataFrame) -> DataFrame:
    """One sketch of the players who touched the ball per match, date and team; copies of a match change nothing."""
    known = facts.where(F.col("player_name").isNotNull())
    return known.groupBy("match_id", "match_date", "team").agg(
        F.hll_sketch_agg("player_name", SKETCH_SIZE).alias("players"))


def count_players(sketches: DataFrame, *by: str | Column, start: date | None = None, end: date | None = None) -> DataFrame:
    """Matches and distinct players per ``by``, for match dates from ``start`` up to but without ``end``.

    A match without a date belongs to no period that has a start or an end.
    """
    if start is not None:
        sketches = sketches.where(F.col("match_date") >= F.lit(start))
    if end is not None:
        sketches = sketches.where(F.col("match_date") < F.lit(end))
    return sketches.groupBy(*by).agg(
        F.count_distinct(F.struct("match_id", "match_date")).alias("matches"),
        F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players"))
