"""Team and player statistics over fact rows (and a few over the current log).

Every function is one grouped aggregation of conditional counts, so Spark
combines partial counts map-side before the shuffle: a team or player that owns
a large share of the rows costs one partial row per task, not a hot reducer.
Rates divide after aggregation and are null when the denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylytics.functions.metrics import count_where, ratio
from rallylytics.functions.names import display_name
from rallylytics.operators.lookups import apply_aliases


def _skill(name: str) -> Column:
    return F.col("skill") == name


def _grade(*symbols: str, column: str = "grade") -> Column:
    return F.col(column).isin(*symbols)


def team_comparison(facts: DataFrame) -> DataFrame:
    """Break-point rate when serving and side-out rate when receiving, per team, over finished rallies."""
    points = facts.where(_skill("Point"))
    def role(team: str, serving: bool, won: str) -> Column:
        return F.struct(
            F.col(team).alias("team"), F.lit(serving).alias("serving"), F.col(won).alias("won")
        )

    roles = points.select(
        F.explode(F.array(role("serving_team", True, "bp"), role("reception_team", False, "so"))).alias("r")
    ).select("r.*")
    per_team = roles.where(F.col("team").isNotNull()).groupBy("team").agg(
        count_where(F.col("serving")).alias("serve_rallies"),
        count_where(F.col("serving") & F.col("won")).alias("break_points"),
        count_where(~F.col("serving")).alias("receive_rallies"),
        count_where(~F.col("serving") & F.col("won")).alias("side_outs"),
    )
    return per_team.select(
        "team",
        "serve_rallies",
        "break_points",
        ratio(F.col("break_points"), F.col("serve_rallies")).alias("bp_pct"),
        "receive_rallies",
        "side_outs",
        ratio(F.col("side_outs"), F.col("receive_rallies")).alias("so_pct"),
    )


def rotation_point_flow(facts: DataFrame) -> DataFrame:
    """Points won and lost per team and own rotation over finished rallies.

    Every point row is seen from both sides: the home team in the home setter's
    rotation and the visiting team in the visiting setter's rotation, so a
    rotation that keeps losing rallies stands out.
    """
    points = facts.where(_skill("Point"))

    def side(team: str, rotation: str) -> Column:
        return F.struct(
            F.col(team).alias("team"),
            F.col(rotation).alias("team_rotation"),
            (F.col(team) == F.col("point_won_by")).alias("won"),
        )

    sides = points.select(
        F.explode(
            F.array(
                side("home_team", "home_setter_position"),
                side("visiting_team", "visiting_setter_position"),
            )
        ).alias("s")
    ).select("s.*")
    counts = sides.groupBy("team", "team_rotation").agg(
        F.count(F.lit(1)).alias("rallies"),
        count_where(F.col("won")).alias("points_won"),
        count_where(~F.col("won")).alias("points_lost"),
    )
    return counts.withColumn("win_pct", ratio(F.col("points_won"), F.col("rallies")))


def rotation_point_flow_by_set(log: DataFrame) -> DataFrame:
    """Points won and lost per team and own rotation within each set of each match.

    Shows where a set slipped away. Points without a known winner are left out.
    """
    sides = [
        F.struct(F.col(f"{side}_team").alias("team"), F.col(f"{side}_setter_position").alias("team_rotation"))
        for side in ("home", "visiting")
    ]
    points = log.where(F.col("point") & F.col("point_won_by").isNotNull())
    won = F.col("team") == F.col("point_won_by")
    return (
        points.select("match_id", "set_number", "point_won_by", F.inline(F.array(*sides)))
        .groupBy("match_id", "set_number", "team", "team_rotation")
        .agg(count_where(won).alias("points_won"), count_where(~won).alias("points_lost"))
    )


def serve_zone_map(log: DataFrame) -> DataFrame:
    """Serves, aces and errors per team, start zone and end zone."""
    return (
        log.where(_skill("Serve"))
        .groupBy("team", "start_zone", "end_zone")
        .agg(
            F.count(F.lit(1)).alias("serves"),
            count_where(_grade("#", column="evaluation_code")).alias("aces"),
            count_where(_grade("=", column="evaluation_code")).alias("errors"),
        )
    )


def server_target_zones(log: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """Where each server aims: serves per team, server and end zone, with ace and error rates.

    Server names are normalised and misspellings replaced as in the fact table.
    """
    serves = log.where(_skill("Serve") & F.col("player_name").isNotNull()).select(
        "team", display_name(F.col("player_name")).alias("player_name"), "end_zone", "evaluation_code"
    )
    counts = (
        apply_aliases(serves, aliases)
        .groupBy("team", "player_name", "end_zone")
        .agg(
            F.count(F.lit(1)).alias("serves"),
            count_where(_grade("#", column="evaluation_code")).alias("aces"),
            count_where(_grade("=", column="evaluation_code")).alias("errors"),
        )
    )
    return counts.select(
        "*",
        ratio(F.col("aces"), F.col("serves")).alias("ace_pct"),
        ratio(F.col("errors"), F.col("serves")).alias("error_pct"),
    )


def set_distribution(log: DataFrame) -> DataFrame:
    """Sets to each target per team and own rotation, with the share of that rotation's sets."""
    own_rotation = F.when(
        F.col("team_id") == F.col("home_team_id"), F.col("home_setter_position")
    ).otherwise(F.col("visiting_setter_position"))
    counts = (
        log.where(_skill("Set"))
        .groupBy("team", own_rotation.alias("team_rotation"), "set_type")
        .agg(F.count(F.lit(1)).alias("sets"))
    )
    rotation = Window.partitionBy("team", "team_rotation")
    return counts.withColumn("share", ratio(F.col("sets"), F.sum("sets").over(rotation)))


def set_call_usage(log: DataFrame) -> DataFrame:
    """Setter calls per team and own rotation, with each call's share of that rotation's sets.

    Calls a file or feed never declared are counted like any other; sets with no
    call form their own group.
    """
    own_rotation = F.when(
        F.col("team_id") == F.col("home_team_id"), F.col("home_setter_position")
    ).otherwise(F.col("visiting_setter_position"))
    counts = (
        log.where(_skill("Set"))
        .groupBy("team", own_rotation.alias("team_rotation"), F.col("set_code").alias("set_call"))
        .agg(
            F.count(F.lit(1)).alias("sets"),
            count_where(_grade("#", column="evaluation_code")).alias("excellent_sets"),
        )
    )
    rotation = Window.partitionBy("team", "team_rotation")
    return counts.withColumn("share", ratio(F.col("sets"), F.sum("sets").over(rotation)))


def reception_by_rotation(facts: DataFrame) -> DataFrame:
    """Reception quality and side-out rate per team and own rotation."""
    counts = (
        facts.where(_skill("Reception"))
        .groupBy("team", "team_rotation")
        .agg(
            F.count(F.lit(1)).alias("receptions"),
            count_where(_grade("#", "+")).alias("positive"),
            count_where(_grade("=")).alias("errors"),
            count_where(F.col("so")).alias("side_outs"),
        )
    )
    return counts.withColumn("so_pct", ratio(F.col("side_outs"), F.col("receptions")))


def attack_by_combination(facts: DataFrame) -> DataFrame:
    """Attack outcome per team and attack combination (efficiency unrounded)."""
    counts = (
        facts.where(_skill("Attack"))
        .groupBy("team", "attack_combo")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            count_where(_grade("#")).alias("kills"),
            count_where(_grade("=", "/")).alias("errors"),
        )
    )
    return counts.withColumn(
        "attack_eff", ratio(F.col("kills") - F.col("errors"), F.col("attempts"))
    )


def rotation_matchups(facts: DataFrame) -> DataFrame:
    """Side-out rate for each receiving rotation against each serving rotation, per team."""
    counts = (
        facts.where(_skill("Reception"))
        .groupBy("team", "team_rotation", "opp_rotation")
        .agg(F.count(F.lit(1)).alias("receptions"), count_where(F.col("so")).alias("side_outs"))
    )
    return counts.withColumn("so_pct", ratio(F.col("side_outs"), F.col("receptions")))


def sideout_by_reception_grade(facts: DataFrame) -> DataFrame:
    """Side-out rate per team and reception grade."""
    counts = (
        facts.where(_skill("Reception"))
        .groupBy("team", "grade")
        .agg(F.count(F.lit(1)).alias("receptions"), count_where(F.col("so")).alias("side_outs"))
    )
    return counts.withColumn("so_pct", ratio(F.col("side_outs"), F.col("receptions")))


def _with_team_totals(rows: DataFrame, counts: list[Column]) -> DataFrame:
    """Per-player counts plus a ``Total`` row per team summing every row, unnamed players included."""
    rolled = rows.rollup("team", "player_name").agg(
        *counts, F.grouping("team").alias("_gt"), F.grouping("player_name").alias("_gp")
    )
    return (
        rolled.where((F.col("_gt") == 0) & ((F.col("_gp") == 1) | F.col("player_name").isNotNull()))
        .withColumn(
            "player_name", F.when(F.col("_gp") == 1, F.lit("Total")).otherwise(F.col("player_name"))
        )
        .drop("_gt", "_gp")
    )


def block_report(facts: DataFrame) -> DataFrame:
    """Blocks, stuff blocks, block errors and good touches per player, with team totals."""
    return _with_team_totals(
        facts.where(_skill("Block")),
        [
            F.count(F.lit(1)).alias("blocks"),
            count_where(_grade("#")).alias("stuffs"),
            count_where(_grade("=")).alias("block_errors"),
            count_where(_grade("+")).alias("good_touches"),
        ],
    )


def dig_report(facts: DataFrame) -> DataFrame:
    """Digs, good digs and dig errors per player, with team totals."""
    return _with_team_totals(
        facts.where(_skill("Dig")),
        [
            F.count(F.lit(1)).alias("digs"),
            count_where(_grade("#", "+")).alias("good_digs"),
            count_where(_grade("=")).alias("dig_errors"),
        ],
    )


def phase_win_rates(facts: DataFrame) -> DataFrame:
    """Break-point rate of the serving team by phase of the set (leader below 10, 10-19, 20+)."""
    leader = F.greatest(F.col("home_team_score"), F.col("visiting_team_score"))
    phase = F.when(leader < 10, "early").when(leader < 20, "middle").otherwise("late")
    counts = (
        facts.where(
            _skill("Point")
            & F.col("home_team_score").isNotNull()
            & F.col("visiting_team_score").isNotNull()
        )
        .groupBy("serving_team", phase.alias("phase"))
        .agg(F.count(F.lit(1)).alias("rallies"), count_where(F.col("bp")).alias("break_points"))
    )
    return counts.withColumn("bp_pct", ratio(F.col("break_points"), F.col("rallies")))


def fbso_by_set_call(facts: DataFrame) -> DataFrame:
    """First-ball attack success per team and the setter call before the attack."""
    counts = (
        facts.where(F.col("fbso") == "attack")
        .groupBy("team", "atk_set_call")
        .agg(F.count(F.lit(1)).alias("attempts"), count_where(_grade("#")).alias("kills"))
    )
    return counts.withColumn("kill_pct", ratio(F.col("kills"), F.col("attempts")))


def crunch_comparison(facts: DataFrame) -> DataFrame:
    """Kill rate of each team inside and outside the crunch zone."""
    counts = (
        facts.where(_skill("Attack"))
        .groupBy("team", "crunch_zone")
        .agg(F.count(F.lit(1)).alias("attacks"), count_where(_grade("#")).alias("kills"))
    )
    return counts.withColumn("kill_pct", ratio(F.col("kills"), F.col("attacks")))


def home_away_split(facts: DataFrame) -> DataFrame:
    """Attacks, kills, receptions and side-outs of each team at home and away."""
    venue = F.when(F.col("team_id") == F.col("home_team_id"), "home").otherwise("away")
    return facts.groupBy("team", venue.alias("venue")).agg(
        count_where(_skill("Attack")).alias("attacks"),
        count_where(_skill("Attack") & _grade("#")).alias("kills"),
        count_where(_skill("Reception")).alias("receptions"),
        count_where(_skill("Reception") & F.col("so")).alias("side_outs"),
    )


def _player_outcomes() -> list[Column]:
    serve, reception, attack = _skill("Serve"), _skill("Reception"), _skill("Attack")
    return [
        count_where(serve).alias("serves"),
        count_where(serve & _grade("#")).alias("aces"),
        count_where(serve & _grade("=")).alias("serve_errors"),
        count_where(reception).alias("receptions"),
        count_where(reception & _grade("=")).alias("reception_errors"),
        count_where(attack).alias("attacks"),
        count_where(attack & _grade("#")).alias("kills"),
        count_where(attack & _grade("=", "/")).alias("attack_errors"),
        count_where(_skill("Block") & _grade("#")).alias("block_points"),
        count_where(_skill("Dig")).alias("digs"),
    ]


def player_season_totals(facts: DataFrame) -> DataFrame:
    """Main skill outcomes per team and player over all matches; namesakes in a team merge."""
    return (
        facts.where(F.col("player_name").isNotNull())
        .groupBy("team", "player_name")
        .agg(*_player_outcomes())
    )


def match_box_scores(facts: DataFrame) -> DataFrame:
    """Per match, team and player: skill outcomes and points won (kills + aces + block points)."""
    return (
        facts.where(F.col("player_name").isNotNull())
        .groupBy("match_id", "team", "player_name")
        .agg(*_player_outcomes())
        .withColumn("points", F.col("kills") + F.col("aces") + F.col("block_points"))
    )


def player_form_rolling(facts: DataFrame, sheets: DataFrame, matches: int = 5) -> DataFrame:
    """Kill rate of each attacker over their last ``matches`` matches, by match date.

    Attacks are first reduced to one row per (team, player, match), so the join to
    the match sheets and the rolling window only see per-match rows.
    """
    per_match = (
        facts.where(_skill("Attack") & F.col("player_name").isNotNull())
        .groupBy("team", "player_name", "match_id")
        .agg(F.count(F.lit(1)).alias("attacks"), count_where(_grade("#")).alias("kills"))
    )
    dated = per_match.join(sheets.select("match_id", "match_date", "start_at"), "match_id")
    recent = (
        Window.partitionBy("team", "player_name")
        .orderBy("match_date", "start_at", "match_id")
        .rowsBetween(-(matches - 1), 0)
    )
    return dated.select(
        "team",
        "player_name",
        "match_id",
        "match_date",
        "attacks",
        "kills",
        ratio(F.sum("kills").over(recent), F.sum("attacks").over(recent)).alias("rolling_kill_pct"),
    )


def approx_players_per_team(facts: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct named players per team (HyperLogLog++, ``relative_error`` std. dev.)."""
    return (
        facts.where(F.col("player_name").isNotNull())
        .groupBy("team")
        .agg(F.approx_count_distinct("player_name", relative_error).alias("players"))
    )


def serve_count_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of serves per player per match, per team.

    ``percentile_approx`` keeps a bounded sketch per team, so a team with a large
    share of the rows never collects its values in one place; the rank error is
    at most ``n / accuracy``.
    """
    per_match = (
        facts.where(_skill("Serve") & F.col("player_name").isNotNull())
        .groupBy("team", "match_id", "player_name")
        .agg(F.count(F.lit(1)).alias("serves"))
    )
    quantiles = F.percentile_approx("serves", [0.5, 0.9], accuracy)
    return per_match.groupBy("team").agg(
        F.count(F.lit(1)).alias("n"), quantiles.alias("_q")
    ).select(
        "team",
        "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
    )
