"""Analysis jobs against their checking SQL; approximate jobs within their stated tolerance."""

from __future__ import annotations

import math

import pytest

from table_compare import assert_same_rows, duckdb_frame
from rallylytics.plans import analytics as jobs
from rallylytics.plans import analytics_sql as sql

CASES = [
    (jobs.rally_outcomes_job, sql.RALLY_OUTCOMES_SQL),
    (jobs.rally_lengths_job, sql.RALLY_LENGTHS_SQL),
    (jobs.set_results_job, sql.SET_RESULTS_SQL),
    (jobs.score_consistency_check_job, sql.SCORE_CONSISTENCY_CHECK_SQL),
    (jobs.match_sheet_check_job, sql.MATCH_SHEET_CHECK_SQL),
    (jobs.scoring_runs_job, sql.SCORING_RUNS_SQL),
    (jobs.service_runs_job, sql.SERVICE_RUNS_SQL),
    (jobs.lineup_usage_job, sql.LINEUP_USAGE_SQL),
    (jobs.substitutions_job, sql.SUBSTITUTIONS_SQL),
    (jobs.late_records_job, sql.LATE_RECORDS_SQL),
    (jobs.normalized_player_names_job, sql.NORMALIZED_PLAYER_NAMES_SQL),
    (jobs.labelled_touches_job, sql.LABELLED_TOUCHES_SQL),
    (jobs.serve_zone_map_job, sql.SERVE_ZONE_MAP_SQL),
    (jobs.set_distribution_job, sql.SET_DISTRIBUTION_SQL),
    (jobs.team_comparison_job, sql.TEAM_COMPARISON_SQL),
    (jobs.reception_by_rotation_job, sql.RECEPTION_BY_ROTATION_SQL),
    (jobs.attack_by_combination_job, sql.ATTACK_BY_COMBINATION_SQL),
    (jobs.rotation_matchups_job, sql.ROTATION_MATCHUPS_SQL),
    (jobs.sideout_by_reception_grade_job, sql.SIDEOUT_BY_RECEPTION_GRADE_SQL),
    (jobs.block_report_job, sql.BLOCK_REPORT_SQL),
    (jobs.dig_report_job, sql.DIG_REPORT_SQL),
    (jobs.phase_win_rates_job, sql.PHASE_WIN_RATES_SQL),
    (jobs.fbso_by_set_call_job, sql.FBSO_BY_SET_CALL_SQL),
    (jobs.crunch_comparison_job, sql.CRUNCH_COMPARISON_SQL),
    (jobs.home_away_split_job, sql.HOME_AWAY_SPLIT_SQL),
    (jobs.player_season_totals_job, sql.PLAYER_SEASON_TOTALS_SQL),
    (jobs.match_box_scores_job, sql.MATCH_BOX_SCORES_SQL),
    (jobs.player_form_rolling_job, sql.PLAYER_FORM_ROLLING_SQL),
    (jobs.first_ball_by_reception_grade_job, sql.FIRST_BALL_BY_RECEPTION_GRADE_SQL),
    (jobs.set_call_usage_job, sql.SET_CALL_USAGE_SQL),
    (jobs.server_target_zones_job, sql.SERVER_TARGET_ZONES_SQL),
    (jobs.rotation_point_flow_job, sql.ROTATION_POINT_FLOW_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,query", CASES, ids=IDS)
def test_matches_checking_sql_odd(spark, odd_dir, job, query):
    assert_same_rows(job(spark, odd_dir), query, odd_dir)


@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_approx_players_within_five_percent(spark, where):
    from table_compare import data_root

    tables_dir = str(data_root() / where)
    got = {r["team"]: r["players"] for r in jobs.approx_players_per_team_job(spark, tables_dir).collect()}
    exact = duckdb_frame(sql.EXACT_PLAYERS_PER_TEAM_SQL, tables_dir)
    assert set(got) == set(exact["team"])
    for team, players in zip(exact["team"], exact["players"]):
        assert abs(got[team] - players) <= 0.05 * players


@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_serve_quantiles_within_rank_tolerance(spark, where):
    from table_compare import data_root

    tables_dir = str(data_root() / where)
    got = {r["team"]: r for r in jobs.serve_count_quantiles_job(spark, tables_dir).collect()}
    values = duckdb_frame(sql.SERVES_PER_PLAYER_MATCH_SQL, tables_dir)
    for team, group in values.groupby("team"):
        ordered = sorted(group["serves"])
        n = len(ordered)
        assert got[team]["n"] == n
        for q, column in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got[team][column]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
