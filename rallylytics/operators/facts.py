"""The fact table: ball touches and points with rally context.

Both the live feed and the archived match files end up here. The input is a
play table with one row per record, ordered by ``line_no`` within a log (a live
match or an archived file). The steps follow the analyst's wrangling rules:

* point rows get the skill ``Point``;
* ``atk_set_call`` (the setter call of the record before an attack) and ``fbso``
  (an attack two records after a reception) look at neighbouring records of the
  whole log, before any row is dropped;
* only rows with a team and a skill are kept;
* player names are normalised and known misspellings replaced;
* rotation, opponent, receiving team, break point / side-out, margin and the
  late-set "crunch zone" are derived from the acting team's point of view.

Conditions follow SQL null semantics: an unknown input gives an unknown output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylytics.functions.names import display_name
from rallylytics.operators.lookups import apply_aliases

FACT_COLUMNS = (
    "match_id", "line_no", "set_number", "team", "team_id", "player_name", "skill", "grade",
    "attack_combo", "set_call", "details", "block", "home_team_score", "visiting_team_score",
    "home_setter_position", "visiting_setter_position", "home_team", "visiting_team",
    "home_team_id", "visiting_team_id", "point_won_by", "serving_team", "atk_set_call",
    "team_rotation", "opp_rotation", "opponent", "reception_team", "fbso", "bp", "so",
    "score_diff", "crunch_zone",
)

# Raw play columns renamed in the fact table.
RENAMED = {
    "evaluation_code": "grade",
    "attack_code": "attack_combo",
    "set_code": "set_call",
    "skill_subtype": "details",
    "num_players_numeric": "block",
}


def _either(own: Column, if_own: Column, if_other: Column) -> Column:
    """``if_own`` when the acting team is at home, ``if_other`` when visiting, null when unknown."""
    return F.when(own, if_own).when(~own, if_other)


def crunch_zone(
    score_diff: Column, home_score: Column, visiting_score: Column, rule: str = "literal"
) -> Column:
    """Late-set pressure flag.

    ``literal`` (the analysts' rule): ``(score_diff <= 3 AND home > 21) OR visiting > 21``;
    AND binds before OR, so any visiting score above 21 counts, whatever the margin.
    ``symmetric``: within three points either way and either side above 21.
    """
    if rule == "literal":
        return ((score_diff <= 3) & (home_score > 21)) | (visiting_score > 21)
    if rule == "symmetric":
        return (F.abs(home_score - visiting_score) <= 3) & ((home_score > 21) | (visiting_score > 21))
    raise ValueError(f"unknown crunch rule: {rule}")


def score_before_rally(log_key: str) -> Column:
    """``home, visiting``: the score of the set's last point before a record, 0-0 when there is none."""
    earlier = Window.partitionBy(log_key, "set_number").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    score = F.struct(F.col("home_team_score").alias("home"), F.col("visiting_team_score").alias("visiting"))
    no_points = F.struct(F.lit(0).alias("home"), F.lit(0).alias("visiting"))
    return F.coalesce(F.last(F.when(F.col("point"), score), ignorenulls=True).over(earlier), no_points)


def derive_facts(
    plays: DataFrame,
    aliases: DataFrame | None,
    log_key: str = "match_id",
    leading: tuple[str, ...] = (),
    crunch_rule: str = "literal",
    score_at: str = "end",
) -> DataFrame:
    """Turn a play table into fact rows.

    ``log_key`` names the column that identifies one ordered log (``match_id`` for
    the live feed, ``source_file`` for archived files); windows are partitioned by
    it. ``leading`` columns are carried in front of the fact columns.
    ``crunch_rule`` chooses the late-set flag (see ``crunch_zone``). ``score_at`` says
    whether the scores, and what follows from them, are those after a row's rally (``end``) or
    before it (``start``).
    """
    if score_at not in ("start", "end"):
        raise ValueError(f"unknown moment of the score: {score_at}")
    if score_at == "start":
        before = score_before_rally(log_key)
        plays = plays.withColumn("_before", before).withColumns(
            {"home_team_score": F.col("_before.home"), "visiting_team_score": F.col("_before.visiting")})
    by_line = Window.partitionBy(log_key).orderBy("line_no")
    skill = F.when(F.col("point"), F.lit("Point")).otherwise(F.col("skill"))
    with_neighbours = (
        plays.withColumn("skill", skill)
        .withColumn(
            "atk_set_call",
            F.when(F.col("skill") == "Attack", F.lag("set_code", 1).over(by_line)),
        )
        .withColumn(
            "fbso",
            F.when(
                (F.col("skill") == "Attack") & (F.lag("skill", 2).over(by_line) == "Reception"),
                F.lit("attack"),
            ),
        )
    )
    actions = with_neighbours.filter(F.col("team").isNotNull() & F.col("skill").isNotNull())
    named = apply_aliases(actions.withColumn("player_name", display_name(F.col("player_name"))), aliases)

    own = F.col("team_id") == F.col("home_team_id")
    home_score, visiting_score = F.col("home_team_score"), F.col("visiting_team_score")
    home_pos, visiting_pos = F.col("home_setter_position"), F.col("visiting_setter_position")
    serving_at_home = F.col("home_team") == F.col("serving_team")
    derived = (
        named.withColumnsRenamed(RENAMED)
        .withColumn("team_rotation", _either(own, home_pos, visiting_pos))
        .withColumn("opp_rotation", _either(own, visiting_pos, home_pos))
        .withColumn("opponent", _either(own, F.col("visiting_team"), F.col("home_team")))
        .withColumn(
            "reception_team", _either(serving_at_home, F.col("visiting_team"), F.col("home_team"))
        )
        .withColumn("bp", F.col("serving_team") == F.col("point_won_by"))
        .withColumn("so", F.col("reception_team") == F.col("point_won_by"))
        .withColumn(
            "score_diff", _either(own, home_score - visiting_score, visiting_score - home_score)
        )
    )
    derived = derived.withColumn(
        "crunch_zone", crunch_zone(F.col("score_diff"), home_score, visiting_score, crunch_rule)
    )
    return derived.select(*leading, *FACT_COLUMNS)
