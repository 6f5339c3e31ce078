"""Checking SQL (DuckDB dialect) for the final tables of the streaming jobs."""

_CURRENT_LOG = """
WITH current_log AS (
    SELECT * FROM play_log
    QUALIFY row_number() OVER (
        PARTITION BY match_id, line_no ORDER BY revision DESC, record_id DESC) = 1
)
"""

LIVE_SCOREBOARD_SQL = _CURRENT_LOG + """
SELECT match_id, line_no AS last_line_no, set_number, home_team_score, visiting_team_score,
    point_won_by
FROM current_log WHERE point
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY line_no DESC) = 1
"""

WINDOWED_TEAM_KPIS_SQL = _CURRENT_LOG + """
SELECT time_bucket(INTERVAL 15 MINUTE, scouted_at) AS window_start, team,
    count(*) AS attacks, count(*) FILTER (WHERE evaluation_code = '#') AS kills
FROM current_log
WHERE skill = 'Attack' AND epoch_us(received_at) - epoch_us(scouted_at) <= 7200000000
GROUP BY ALL
"""
