"""Live-feed jobs against their checking SQL, on the small tables and on the odd copy."""

from __future__ import annotations

import pytest

from table_compare import assert_same_rows
from rallylytics.plans import live, live_sql

CASES = [
    (live.current_play_log_job, live_sql.CURRENT_PLAY_LOG_SQL),
    (live.live_facts_job, live_sql.LIVE_FACTS_SQL),
    (live.attack_report_job, live_sql.ATTACK_REPORT_SQL),
    (live.reception_report_job, live_sql.RECEPTION_REPORT_SQL),
    (live.serve_report_job, live_sql.SERVE_REPORT_SQL),
    (live.serve_points_job, live_sql.SERVE_POINTS_SQL),
    (live.selection_facts_job, live_sql.SELECTION_FACTS_SQL),
    (live.team_facet_job, live_sql.TEAM_FACET_SQL),
    (live.opponent_facet_job, live_sql.OPPONENT_FACET_SQL),
    (live.rotation_facet_job, live_sql.ROTATION_FACET_SQL),
    (live.report_column_filter_job, live_sql.REPORT_COLUMN_FILTER_SQL),
    (live.attack_report_by_team_job, live_sql.ATTACK_REPORT_BY_TEAM_SQL),
    (live.reception_report_by_team_job, live_sql.RECEPTION_REPORT_BY_TEAM_SQL),
    (live.serve_report_by_team_job, live_sql.SERVE_REPORT_BY_TEAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_checking_sql_small(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_checking_sql_odd(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
