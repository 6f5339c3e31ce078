"""The home team's chance of winning the set before and after every rally.

One number describes play: how often the receiving team wins a rally, over all rallies. The
winner of a rally serves next, so the score and the server fix the chance of winning the set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POINTS, LAST_SET_POINTS = 25, 15


def chances_by_score(receiver_wins: float, points: int) -> list[tuple[int, int, bool, float]]:
    """``(home, visiting, home serves, home team's chance)`` for every open score up to ``points - 1``.

    From ``points - 1`` all on, only the lead counts. At a tie the server then wins the set with
    chance ``1 / (1 + 2 p)``: two rallies in a row decide it, or the score is tied again. A lead
    of one there has the score (``points``, ``points - 1``) or the reverse.
    """
    p, top = receiver_wins, points - 1
    chance = {(top, top, True): 1 / (1 + 2 * p), (top, top, False): 2 * p / (1 + 2 * p)}

    def after(home: int, visiting: int, serves: bool) -> float:
        if max(home, visiting) >= points and abs(home - visiting) >= 2:
            return float(home > visiting)
        return chance[home, visiting, serves]

    deuce = [(points, top), (top, points)]
    below = [(h, v) for h in range(top, -2, -1) for v in range(top, -2, -1) if (h, v) != (top, top)]
    for home, visiting in deuce + below:
        for serves in (True, False):
            wins = 1 - p if serves else p
            if home == points:  # the next rally ends the set or ties it
                chance[home, visiting, serves] = wins + (1 - wins) * chance[top, top, False]
            elif visiting == points:
                chance[home, visiting, serves] = wins * chance[top, top, True]
            else:
                chance[home, visiting, serves] = wins * after(home + 1, visiting, True) + (1 - wins) * after(
                    home, visiting + 1, False)
    return [(*state, value) for state, value in chance.items()]


def set_win_chances(facts: DataFrame) -> DataFrame:
    """``chance_before`` and ``chance_after`` of each rally with known server, winner and scores.

    The two tables of chances, for sets to 25 and to 15, have about 3,000 rows at any input size.
    """
    rallies = facts.where(
        (F.col("skill") == "Point") & F.col("serving_team").isNotNull() & F.col("so").isNotNull()
        & F.col("home_team_score").isNotNull() & F.col("visiting_team_score").isNotNull()
    )
    received, all_rallies = rallies.agg(F.count_if("so"), F.count(F.lit(1))).first()
    p = (received + 1) / (all_rallies + 2)
    table = facts.sparkSession.createDataFrame(
        [(points, *row) for points in (POINTS, LAST_SET_POINTS) for row in chances_by_score(p, points)],
        "_points int, _home int, _visiting int, _serves boolean, _chance double",
    )
    home_won = F.col("point_won_by") == F.col("home_team")
    home, visiting = F.col("home_team_score"), F.col("visiting_team_score")
    rallies = rallies.withColumns({
        "_set_points": F.when(F.col("set_number") == 5, LAST_SET_POINTS).otherwise(POINTS),
        "_after": F.struct(home.alias("home"), visiting.alias("visiting"), home_won.alias("serves")),
        "_before": F.struct(
            (home - home_won.cast("int")).alias("home"), (visiting - (~home_won).cast("int")).alias("visiting"),
            (F.col("serving_team") == F.col("home_team")).alias("serves")),
    })
    for moment in ("before", "after"):
        rallies = _with_chance(rallies, table, F.col(f"_{moment}"), f"chance_{moment}")
    return rallies.select(
        "match_id", "line_no", "set_number", "home_team_score", "visiting_team_score", "chance_before", "chance_after"
    )


def _with_chance(rallies: DataFrame, table: DataFrame, state: Column, name: str) -> DataFrame:
    home, visiting, points = state["home"], state["visiting"], F.col("_set_points")
    won = (F.greatest(home, visiting) >= points) & (F.abs(home - visiting) >= 2)
    beyond = F.greatest(F.least(home, visiting) - (points - 1), F.lit(0))
    same_state = (
        (points == F.col("_points")) & (home - beyond == F.col("_home")) & (visiting - beyond == F.col("_visiting"))
        & (state["serves"] == F.col("_serves"))
    )
    chance = F.when(won, (home > visiting).cast("double")).otherwise(F.col("_chance"))
    joined = rallies.join(table, same_state, "left")
    return joined.withColumn(name, F.when(chance < 1e-9, 0.0).otherwise(chance)).drop(*table.columns)
