"""Chances of winning a rally from what a team has done with the ball so far."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rallylytics.operators.rally import first_in_rally, with_rally_ids
from rallylytics.session import cut_lineage

#: Chances nearer to 0 than this are rounding noise.
NOISE = 1e-9


def rally_touches(log: DataFrame) -> DataFrame:
    """Touches of all rallies with a known winner: ``match_id, rally_id, line_no, team, touch, winner``.

    ``touch`` is the skill followed by its grade, such as ``Attack#``.
    """
    is_point = F.coalesce(F.col("point"), F.lit(False))
    rallies = with_rally_ids(log, "match_id", is_point).select(
        "match_id", "rally_id", "line_no", "team", "skill", is_point.alias("is_point"),
        F.concat("skill", F.coalesce("evaluation_code", F.lit(""))).alias("touch"),
        first_in_rally(F.col("point_won_by"), is_point, "match_id").alias("winner"),
    )
    return rallies.where("winner IS NOT NULL AND skill IS NOT NULL AND team IS NOT NULL").drop("skill", "is_point")


def _chances_at_first_touch(first: DataFrame) -> dict[str, float]:
    """The chance after each kind of first touch, from how possessions that began with it ended.

    A chance depends on the chances of the other team's first touches, so all are solved
    together. There are only as many unknowns as kinds of touch, whatever the length of the log.
    """
    rows = first.collect()
    kinds = sorted({r["state"][0] for r in rows})
    at = {kind: i for i, kind in enumerate(kinds)}
    passed, won = np.zeros((len(kinds), len(kinds))), np.zeros(len(kinds))
    total = np.zeros(len(kinds))
    for r in rows:
        i = at[r["state"][0]]
        total[i] += r["n"]
        if r["next"] is None:
            won[i] += r["n"] * r["won"]
        else:
            passed[i, at[r["next"]]] += r["n"]
    chances = np.linalg.solve(np.diag(total) + passed, won + passed.sum(1)) if kinds else []
    return dict(zip(kinds, map(float, chances)))


def possession_win_chances(log: DataFrame) -> DataFrame:
    """``state, touches, win_chance``: how likely a team is to win from each state of its possession.

    A state is the list of touches a team has made since it got the ball. The chance is that
    the possession wins the rally, or that the other team fails to with what it gets. Every
    touch of a state is followed to the end of its possession, so one pass over the log
    leaves a small system of the states with a single touch.
    """
    in_rally = Window.partitionBy("match_id", "rally_id").orderBy("line_no")
    touches = rally_touches(log).withColumn(
        "starts", F.coalesce(F.lag("team").over(in_rally) != F.col("team"), F.lit(True))
    )
    touches = touches.withColumn("possession", F.sum(F.col("starts").cast("int")).over(in_rally))
    so_far = Window.partitionBy("match_id", "rally_id", "possession").orderBy("line_no")
    next_start = F.first(F.when(F.col("starts"), F.col("touch")), ignorenulls=True).over(
        in_rally.rowsBetween(1, Window.unboundedFollowing)
    )
    ends = cut_lineage(
        touches.select(F.collect_list("touch").over(so_far).alias("state"), next_start.alias("next"), (F.col("team") == F.col("winner")).alias("won"))
        .groupBy("state", "next", F.when(F.col("next").isNull(), F.col("won").cast("int")).alias("won"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = _chances_at_first_touch(ends.where(F.size("state") == 1))
    first = ends.sparkSession.createDataFrame(list(known.items()), "next string, chance double")
    chance = F.coalesce(1 - F.col("chance"), F.col("won").cast("double"))
    found = ends.join(F.broadcast(first), "next", "left").groupBy("state").agg(
        F.sum("n").alias("touches"), (F.sum(F.col("n") * chance) / F.sum("n")).alias("win_chance")
    )
    return found.withColumn("win_chance", F.when(F.abs("win_chance") < NOISE, 0.0).otherwise(F.col("win_chance")))
