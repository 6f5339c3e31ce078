"""What each touch is worth: how much it changes the acting team's chance of winning the rally.

A kind of touch (skill and grade) is worth the share of such touches whose team went
on to win the rally. A touch gains the difference between its own worth and the team's
chance just before it, which is the worth of the touch before, seen from the acting side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylytics.functions.metrics import count_where
from rallylytics.functions.names import display_name
from rallylytics.operators.lookups import apply_aliases
from rallylytics.operators.rally import first_in_rally, with_rally_ids
from rallylytics.session import cut_lineage


def _touch_counts(log: DataFrame) -> DataFrame:
    """Touches and won touches per player, kind of touch and kind of the touch before.

    Kinds are few, so this table is small whatever the length of the log, and both the
    worths and the players' gains are computed from it.
    """
    is_point = F.coalesce(F.col("point"), F.lit(False))
    rallies = with_rally_ids(log, "match_id", is_point).withColumn(
        "winner", first_in_rally(F.col("point_won_by"), is_point, "match_id")
    )
    touches = rallies.where(
        F.col("winner").isNotNull() & F.col("skill").isNotNull() & F.col("team").isNotNull()
    )
    in_order = Window.partitionBy("match_id", "rally_id").orderBy("line_no")
    before = F.lag(F.struct("skill", "evaluation_code", "team")).over(in_order)
    return (
        touches.withColumn("before", before)
        .groupBy(
            "team", "player_name", "skill", "evaluation_code",
            F.col("before.skill").alias("skill_before"),
            F.col("before.evaluation_code").alias("grade_before"),
            (F.col("before.team") == F.col("team")).alias("same_team"),
        )
        .agg(
            F.count(F.lit(1)).alias("touches"),
            count_where(F.col("team") == F.col("winner")).alias("won"),
        )
    )


def _share_won() -> Column:
    return F.sum("won") / F.sum("touches")


def player_rally_value(log: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """Touches, total gain and mean gain per team and player over all rallies with a known winner.

    Touches of unnamed players have no row of their own but count in the worths.
    """
    counts = cut_lineage(_touch_counts(log))
    worth = counts.groupBy("skill", "evaluation_code").agg(_share_won().alias("worth"))
    worth_before = worth.select(
        F.col("skill").alias("_skill"), F.col("evaluation_code").alias("_grade"), F.col("worth").alias("_worth")
    )
    first_touches = counts.where(F.col("skill_before").isNull()).agg(_share_won().alias("at_start"))
    valued = (
        counts.where(F.col("player_name").isNotNull())
        .join(
            worth.withColumnsRenamed({"skill": "_own_skill", "evaluation_code": "_own_grade"}),
            (F.col("skill") == F.col("_own_skill")) & F.col("evaluation_code").eqNullSafe(F.col("_own_grade")),
        )
        .join(
            worth_before,
            (F.col("skill_before") == F.col("_skill")) & F.col("grade_before").eqNullSafe(F.col("_grade")),
            "left",
        )
        .join(F.broadcast(first_touches), how="cross")  # one row
    )
    chance_before = (
        F.when(F.col("skill_before").isNull(), F.col("at_start"))
        .when(F.col("same_team"), F.col("_worth"))
        .otherwise(1 - F.col("_worth"))
    )
    gains = valued.select(
        "team",
        display_name(F.col("player_name")).alias("player_name"),
        "touches",
        (F.col("touches") * (F.col("worth") - chance_before)).alias("gain"),
    )
    return (
        apply_aliases(gains, aliases)
        .groupBy("team", "player_name")
        .agg(F.sum("touches").alias("touches"), F.sum("gain").alias("total_gain"))
        .withColumn("mean_gain", F.col("total_gain") / F.col("touches"))
    )
