"""Orders of touches that recur in rallies."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylytics.operators.rally import with_rally_ids
from rallylytics.session import cut_lineage

SIDE_OUT, BREAK = "side-out", "break"


def rally_sequences(log: DataFrame) -> DataFrame:
    """One row per rally with known winner and server: its touches in order as ``items``, and ``outcome``.

    An item names the side (S serves, R receives), the skill and the grade, such as ``R Attack#``.
    """
    is_point = F.coalesce(F.col("point"), F.lit(False))
    of_point = lambda column: F.max(F.when(is_point, F.col(column)))
    touch = F.when(F.col("team").isNotNull() & F.col("skill").isNotNull(), F.struct(
        "line_no", "team", F.concat("skill", F.coalesce("evaluation_code", F.lit(""))).alias("name")))
    rallies = with_rally_ids(log, "match_id", is_point).groupBy("match_id", "rally_id").agg(
        of_point("point_won_by").alias("winner"), of_point("serving_team").alias("server"),
        F.array_sort(F.collect_list(touch)).alias("touches"),
    )
    side = lambda t: F.when(t["team"] == F.col("server"), "S ").otherwise("R ")
    return rallies.where("winner IS NOT NULL AND server IS NOT NULL").select(
        F.transform("touches", lambda t: F.concat(side(t), t["name"])).alias("items"),
        F.when(F.col("winner") == F.col("server"), BREAK).otherwise(SIDE_OUT).alias("outcome"),
    )


def rally_patterns(log: DataFrame, least_rallies: int = 20, least_share: float = 0.01) -> DataFrame:
    """``pattern, rallies, side_outs, so_pct`` of every order of two or more touches that recurs.

    A rally shows a pattern when the touches occur in this order, with others in between or
    not. Patterns are shown by ``least_rallies`` and by ``least_share`` of all rallies. The rally's outcome is
    mined as its last item at half the limit: of a pattern's two outcomes at least one
    is that frequent, and the other is what is left of the total.
    """
    rallies = cut_lineage(rally_sequences(log))
    total = rallies.count()
    least = max(least_rallies, ceil(least_share * total - 1e-9))
    miner = PrefixSpan(minSupport=(ceil(least / 2) - 0.5) / max(total, 1), maxPatternLength=2**31 - 1)
    items = F.transform(F.concat("items", F.array("outcome")), lambda item: F.array(item))
    found = miner.findFrequentSequentialPatterns(rallies.select(items.alias("sequence")))
    found = found.select(F.flatten("sequence").alias("items"), "freq").withColumn("last", F.element_at("items", -1))
    ended = F.col("last").isin(SIDE_OUT, BREAK)
    count_of = lambda condition: F.max(F.when(condition, F.col("freq")))
    counted = found.groupBy(F.when(ended, F.slice("items", F.lit(1), F.size("items") - 1)).otherwise(F.col("items")).alias("pattern")).agg(
        count_of(~ended).alias("rallies"), count_of(F.col("last") == SIDE_OUT).alias("_side_outs"), count_of(F.col("last") == BREAK).alias("_breaks")
    )
    side_outs = F.coalesce("_side_outs", F.col("rallies") - F.col("_breaks"))
    return counted.where((F.size("pattern") > 1) & (F.col("rallies") >= least)).select(
        "pattern", "rallies", side_outs.alias("side_outs"), (side_outs / F.col("rallies")).alias("so_pct")
    )
