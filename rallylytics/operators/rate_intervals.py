"""How far a team's rates can be trusted: limits from redrawing its matches."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylytics.functions.metrics import count_where, ratio
from rallylytics.session import cut_lineage

COUNTS = ["side_outs", "received", "break_points", "served"]
DRAWN = "team string, draw int, side_outs long, received long, break_points long, served long"
#: Matches that one task redraws; the matches of a team that plays more are dealt out by hash.
MATCHES_PER_PART = 1000


def rates_per_match(facts: DataFrame) -> DataFrame:
    """Rallies received and served, and those won, per team and match."""
    side = lambda team, won, serving: F.struct(F.col(team).alias("team"), F.lit(serving).alias("serving"), F.col(won).alias("won"))
    sides = facts.where(F.col("skill") == "Point").select(
        "match_id", F.inline(F.array(side("serving_team", "bp", True), side("reception_team", "so", False)))
    )
    return sides.where(F.col("team").isNotNull()).groupBy("team", "match_id").agg(
        count_where(~F.col("serving") & F.col("won")).alias("side_outs"), count_where(~F.col("serving")).alias("received"),
        count_where(F.col("serving") & F.col("won")).alias("break_points"), count_where(F.col("serving")).alias("served"),
    )


def _redraw(draws: int):
    def redraw(part: pd.DataFrame) -> pd.DataFrame:
        """Sums over the part's matches in each draw. How many picks fall on each part follows from the team alone."""
        part = part.sort_values("match_id")
        team, number, sizes = part["team"].iloc[0], int(part["part"].iloc[0]), np.array(part["sizes"].iloc[0], float)
        seed = crc32(team.encode())
        picks = np.random.default_rng(seed).multinomial(int(sizes.sum()), sizes / sizes.sum(), draws)[:, number]
        times = np.random.default_rng([seed, number]).multinomial(picks, np.full(len(part), 1 / len(part)))
        sums = times @ part[COUNTS].to_numpy(np.int64)
        return pd.DataFrame({"team": team, "draw": np.arange(draws, dtype=np.int32)} | dict(zip(COUNTS, sums.T)))

    return redraw


def team_rate_intervals(facts: DataFrame, draws: int = 4000, level: float = 0.95) -> DataFrame:
    """Side-out and break-point rate of each team, with the limits that ``level`` of the redrawn rates lie within.

    A draw picks as many of the team's matches as it has, each with the same chance each time,
    and takes the rates over all picks. Whole matches are drawn since the rallies of a match
    are not independent. Draws follow from the team's name, so limits repeat exactly.
    """
    matches = cut_lineage(rates_per_match(facts))
    rates = matches.groupBy("team").agg(F.count(F.lit(1)).alias("matches"), *[F.sum(c).alias(c) for c in COUNTS])
    parts = matches.join(rates.select("team", F.ceil(F.col("matches") / MATCHES_PER_PART).alias("parts")), "team").withColumn(
        "part", F.pmod(F.xxhash64("match_id"), F.col("parts")).cast("int"))
    counted = parts.groupBy("team", "parts", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("team", "parts").agg(
        F.map_from_entries(F.collect_list(F.struct("part", "n"))).alias("filled"))
    sizes = counted.select("team", F.transform(F.sequence(F.lit(0), F.col("parts").cast("int") - 1), lambda i: F.coalesce(
        F.col("filled")[i], F.lit(0))).alias("sizes"))
    drawn = parts.join(sizes, "team").groupBy("team", "part").applyInPandas(_redraw(draws), DRAWN)
    drawn = drawn.groupBy("team", "draw").agg(*[F.sum(c).alias(c) for c in COUNTS])
    so_pct, bp_pct = ratio(F.col("side_outs"), F.col("received")), ratio(F.col("break_points"), F.col("served"))
    tails = [(1 - level) / 2, (1 + level) / 2]
    limits = drawn.groupBy("team").agg(F.percentile(so_pct, tails).alias("so"), F.percentile(bp_pct, tails).alias("bp"))
    return rates.join(limits, "team").select(
        "team", "matches", so_pct.alias("so_pct"), F.col("so")[0].alias("so_low"), F.col("so")[1].alias("so_high"),
        bp_pct.alias("bp_pct"), F.col("bp")[0].alias("bp_low"), F.col("bp")[1].alias("bp_high"))
