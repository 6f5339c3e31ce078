"""Analysis jobs over the live feed: match flow, team and player statistics, feed checks.

Each job is a function of ``(spark, tables_dir)`` returning a DataFrame. Jobs
that validate data also store their findings in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rallylytics.operators import feed, match_flow, team_stats
from rallylytics.operators.adjusted_rates import kills_above_expected, opponent_adjusted_rates
from rallylytics.operators.name_suggestions import suggest_aliases
from rallylytics.operators.possessions import possession_win_chances
from rallylytics.operators.rally_patterns import rally_patterns
from rallylytics.operators.rally_value import player_rally_value
from rallylytics.operators.rate_intervals import team_rate_intervals
from rallylytics.operators.set_chances import set_win_chances
from rallylytics.plans.live import build_current_log, build_live_facts
from rallylytics.plans.storage import write_table
from rallylytics.sources import tables


def rally_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_flow.rally_outcomes(build_current_log(spark, tables_dir))


def rally_lengths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_flow.rally_lengths(rally_outcomes_job(spark, tables_dir))


def set_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_flow.set_results(build_current_log(spark, tables_dir)).select(
        "match_id", "set_number", "home_points", "visiting_points", "rallies", "finished", "winner"
    )


def score_consistency_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point records that break the score sequence, stored as a quarantine table."""
    return write_table(match_flow.score_breaks(build_current_log(spark, tables_dir)), "score_breaks")


def match_sheet_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match sheets never logged or disagreeing on sets won, stored as a quarantine table."""
    findings = match_flow.sheet_findings(
        tables.match_sheets(spark, tables_dir),
        tables.play_log(spark, tables_dir),
        match_flow.set_results(build_current_log(spark, tables_dir)),
    )
    return write_table(findings, "match_sheet_findings")


def scoring_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_flow.scoring_runs(build_current_log(spark, tables_dir))


def service_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_flow.service_runs(build_live_facts(spark, tables_dir))


def lineup_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_flow.lineup_usage(build_current_log(spark, tables_dir))


def substitutions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_flow.substitutions(build_current_log(spark, tables_dir))


def first_ball_by_reception_grade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-ball attack outcome per team by the grade of the reception before it."""
    return match_flow.first_ball_by_reception_grade(build_current_log(spark, tables_dir))


def late_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.late_records(tables.play_log(spark, tables_dir))


def normalized_player_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.normalized_player_names(
        tables.play_log(spark, tables_dir), tables.player_aliases(spark, tables_dir)
    )


def labelled_touches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.labelled_touches(build_current_log(spark, tables_dir), tables.grade_labels(spark, tables_dir))


def serve_zone_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.serve_zone_map(build_current_log(spark, tables_dir))


def set_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.set_distribution(build_current_log(spark, tables_dir))


def server_target_zones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serves per team, server and end zone with ace and error rates."""
    return team_stats.server_target_zones(
        build_current_log(spark, tables_dir), tables.player_aliases(spark, tables_dir)
    )


def rotation_point_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points won and lost per team and own rotation."""
    return team_stats.rotation_point_flow(build_live_facts(spark, tables_dir))


def set_call_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Setter calls per team and own rotation with their share of the sets."""
    return team_stats.set_call_usage(build_current_log(spark, tables_dir))


def team_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.team_comparison(build_live_facts(spark, tables_dir))


def reception_by_rotation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.reception_by_rotation(build_live_facts(spark, tables_dir))


def attack_by_combination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.attack_by_combination(build_live_facts(spark, tables_dir))


def rotation_matchups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.rotation_matchups(build_live_facts(spark, tables_dir))


def block_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.block_report(build_live_facts(spark, tables_dir))


def dig_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.dig_report(build_live_facts(spark, tables_dir))


def sideout_by_reception_grade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.sideout_by_reception_grade(build_live_facts(spark, tables_dir))


def phase_win_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.phase_win_rates(build_live_facts(spark, tables_dir))


def fbso_by_set_call_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.fbso_by_set_call(build_live_facts(spark, tables_dir))


def crunch_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.crunch_comparison(build_live_facts(spark, tables_dir))


def home_away_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.home_away_split(build_live_facts(spark, tables_dir))


def player_season_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.player_season_totals(build_live_facts(spark, tables_dir))


def match_box_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.match_box_scores(build_live_facts(spark, tables_dir))


def player_form_rolling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.player_form_rolling(
        build_live_facts(spark, tables_dir), tables.match_sheets(spark, tables_dir)
    )


def approx_players_per_team_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.approx_players_per_team(build_live_facts(spark, tables_dir))


def serve_count_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.serve_count_quantiles(build_live_facts(spark, tables_dir))


def rotation_point_flow_by_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.rotation_point_flow_by_set(build_current_log(spark, tables_dir))


def player_rally_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each player's touches raise or lower their team's chance of winning the rally."""
    return player_rally_value(build_current_log(spark, tables_dir), tables.player_aliases(spark, tables_dir))


def player_alias_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-identical player names within a team, over archived rosters and the live feed."""
    return suggest_aliases(
        tables.scout_files(spark, tables_dir),
        tables.play_log(spark, tables_dir),
        tables.player_aliases(spark, tables_dir),
    )


def opponent_adjusted_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return opponent_adjusted_rates(build_live_facts(spark, tables_dir))


def kills_above_expected_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kills_above_expected(build_live_facts(spark, tables_dir))


def possession_win_chances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return possession_win_chances(build_current_log(spark, tables_dir))


def rally_patterns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rally_patterns(build_current_log(spark, tables_dir))


def team_rate_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_rate_intervals(build_live_facts(spark, tables_dir))


def set_win_chances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return set_win_chances(build_live_facts(spark, tables_dir))
