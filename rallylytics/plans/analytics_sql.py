"""Checking SQL (DuckDB dialect) for the analysis jobs, used to test them.

Each constant is a self-contained query over the raw tables registered as views.
"""

from rallylytics.plans.live_sql import LIVE_FACTS_CTE

_CURRENT_LOG = """
WITH current_log AS (
    SELECT * FROM play_log
    QUALIFY row_number() OVER (
        PARTITION BY match_id, line_no ORDER BY revision DESC, record_id DESC) = 1
)
"""

_RALLIES = _CURRENT_LOG + """,
numbered AS (
    SELECT *, 1 + coalesce(count(*) FILTER (WHERE point) OVER (
        PARTITION BY match_id ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rally_id
    FROM current_log
),
rally_outcomes AS (
    SELECT p.match_id, p.rally_id, p.set_number, p.serving_team, p.point_won_by,
        p.serving_team = p.point_won_by AS break_point,
        p.home_team_score, p.visiting_team_score,
        (SELECT count(*) FROM numbered t
         WHERE t.match_id = p.match_id AND t.rally_id = p.rally_id AND t.skill IS NOT NULL) AS touches
    FROM numbered p WHERE p.point
)
"""

RALLY_OUTCOMES_SQL = _RALLIES + "SELECT * FROM rally_outcomes"

RALLY_LENGTHS_SQL = _RALLIES + "SELECT touches, count(*) AS rallies FROM rally_outcomes GROUP BY touches"

_SET_RESULTS = _CURRENT_LOG + """,
last_points AS (
    SELECT match_id, set_number, home_team_score AS home_points,
        visiting_team_score AS visiting_points, home_team, visiting_team,
        count(*) OVER (PARTITION BY match_id, set_number) AS rallies
    FROM current_log WHERE point
    QUALIFY row_number() OVER (PARTITION BY match_id, set_number ORDER BY line_no DESC) = 1
),
set_results AS (
    SELECT match_id, set_number, home_points, visiting_points, rallies,
        greatest(home_points, visiting_points) >= CASE WHEN set_number = 5 THEN 15 ELSE 25 END
            AND abs(home_points - visiting_points) >= 2 AS finished,
        home_team, visiting_team
    FROM last_points
)
"""

SET_RESULTS_SQL = _SET_RESULTS + """
SELECT match_id, set_number, home_points, visiting_points, rallies, finished,
    CASE WHEN finished THEN CASE WHEN home_points > visiting_points THEN home_team
                                 ELSE visiting_team END END AS winner
FROM set_results
"""

SCORE_CONSISTENCY_CHECK_SQL = _CURRENT_LOG + """,
expected AS (
    SELECT match_id, line_no, point_won_by, home_team_score, visiting_team_score,
        lag(home_team_score, 1, 0) OVER w
            + CASE WHEN home_team = point_won_by THEN 1 ELSE 0 END AS expected_home,
        lag(visiting_team_score, 1, 0) OVER w
            + CASE WHEN visiting_team = point_won_by THEN 1 ELSE 0 END AS expected_visiting
    FROM current_log WHERE point
    WINDOW w AS (PARTITION BY match_id, set_number ORDER BY line_no)
)
SELECT match_id, line_no, expected_home, expected_visiting, home_team_score, visiting_team_score
FROM expected
WHERE home_team_score IS DISTINCT FROM expected_home
   OR visiting_team_score IS DISTINCT FROM expected_visiting
   OR point_won_by IS NULL
"""

MATCH_SHEET_CHECK_SQL = _SET_RESULTS + """,
won AS (
    SELECT match_id,
        count(*) FILTER (WHERE finished AND home_points > visiting_points) AS home_sets,
        count(*) FILTER (WHERE finished AND visiting_points > home_points) AS visiting_sets
    FROM set_results GROUP BY match_id
),
logged AS (SELECT DISTINCT match_id FROM play_log)
SELECT s.match_id,
    CASE WHEN l.match_id IS NULL THEN 'no_log' ELSE 'sets_mismatch' END AS problem,
    s.home_sets_won AS sheet_home_sets, s.visiting_sets_won AS sheet_visiting_sets,
    CASE WHEN l.match_id IS NOT NULL THEN coalesce(w.home_sets, 0) END AS log_home_sets,
    CASE WHEN l.match_id IS NOT NULL THEN coalesce(w.visiting_sets, 0) END AS log_visiting_sets
FROM match_sheets s
LEFT JOIN logged l ON s.match_id = l.match_id
LEFT JOIN won w ON s.match_id = w.match_id
WHERE l.match_id IS NULL
   OR (s.home_sets_won IS NOT NULL AND s.visiting_sets_won IS NOT NULL
       AND (s.home_sets_won <> coalesce(w.home_sets, 0)
            OR s.visiting_sets_won <> coalesce(w.visiting_sets, 0)))
"""

SCORING_RUNS_SQL = _CURRENT_LOG + """,
islands AS (
    SELECT match_id, set_number, point_won_by AS team,
        row_number() OVER (PARTITION BY match_id, set_number ORDER BY line_no)
        - row_number() OVER (PARTITION BY match_id, set_number, point_won_by ORDER BY line_no) AS island
    FROM current_log WHERE point
),
runs AS (
    SELECT match_id, set_number, team, island, count(*) AS length
    FROM islands GROUP BY ALL
)
SELECT match_id, set_number, team, max(length) AS longest_run FROM runs GROUP BY ALL
"""

SERVICE_RUNS_SQL = LIVE_FACTS_CTE + """,
serves AS (
    SELECT match_id, set_number, team, player_name,
        row_number() OVER (PARTITION BY match_id, set_number ORDER BY line_no)
        - row_number() OVER (PARTITION BY match_id, set_number, team, player_name ORDER BY line_no)
          AS island
    FROM live_facts WHERE skill = 'Serve' AND player_name IS NOT NULL
),
turns AS (
    SELECT match_id, set_number, team, player_name, island, count(*) AS length
    FROM serves GROUP BY ALL
)
SELECT team, player_name, count(*) AS turns, max(length) AS longest_turn FROM turns GROUP BY ALL
"""

LINEUP_USAGE_SQL = _CURRENT_LOG + """,
sides AS (
    SELECT match_id, home_team AS team, home_lineup AS lineup FROM current_log WHERE point
    UNION ALL
    SELECT match_id, visiting_team, visiting_lineup FROM current_log WHERE point
)
SELECT match_id, team, lineup, count(*) AS rallies FROM sides WHERE lineup IS NOT NULL GROUP BY ALL
"""

SUBSTITUTIONS_SQL = _CURRENT_LOG + r"""
SELECT match_id, line_no, set_number, team,
    CAST(regexp_extract(code, '^[*a]c(\d+):(\d+)', 1) AS INTEGER) AS player_out,
    CAST(regexp_extract(code, '^[*a]c(\d+):(\d+)', 2) AS INTEGER) AS player_in
FROM current_log WHERE regexp_matches(code, '^[*a]c\d+:\d+')
"""

LATE_RECORDS_SQL = """
WITH messages AS (
    SELECT DISTINCT match_id, record_id,
        epoch_us(received_at) - epoch_us(scouted_at) AS delay_us
    FROM play_log
)
SELECT match_id, count(*) AS messages,
    count(*) FILTER (WHERE delay_us > 3600000000) AS late_messages,
    CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM messages GROUP BY match_id
"""

NORMALIZED_PLAYER_NAMES_SQL = """
WITH raw AS (SELECT DISTINCT player_name AS raw_name FROM play_log WHERE player_name IS NOT NULL),
normal AS (
    SELECT raw_name,
        array_to_string(list_transform(
            string_split(regexp_replace(trim(raw_name), ' {2,}', ' ', 'g'), ' '),
            lambda w: array_to_string(list_transform(string_split(w, '-'),
                 lambda p: upper(p[1]) || lower(p[2:])), '-')), ' ') AS name
    FROM raw
)
SELECT raw_name, coalesce(a.player_name, n.name) AS player_name
FROM normal n LEFT JOIN player_aliases a ON n.name = a.alias
"""

LABELLED_TOUCHES_SQL = _CURRENT_LOG + """,
labels AS (SELECT DISTINCT skill, evaluation_code, evaluation FROM grade_labels)
SELECT c.match_id, c.line_no, c.skill, c.evaluation_code, l.evaluation
FROM current_log c
LEFT JOIN labels l ON c.skill = l.skill AND c.evaluation_code = l.evaluation_code
WHERE c.skill IS NOT NULL
"""

SERVE_ZONE_MAP_SQL = _CURRENT_LOG + """
SELECT team, start_zone, end_zone, count(*) AS serves,
    count(*) FILTER (WHERE evaluation_code = '#') AS aces,
    count(*) FILTER (WHERE evaluation_code = '=') AS errors
FROM current_log WHERE skill = 'Serve' GROUP BY ALL
"""

SET_DISTRIBUTION_SQL = _CURRENT_LOG + """,
counts AS (
    SELECT team,
        CASE WHEN team_id = home_team_id THEN home_setter_position
             ELSE visiting_setter_position END AS team_rotation,
        set_type, count(*) AS sets
    FROM current_log WHERE skill = 'Set' GROUP BY ALL
)
SELECT team, team_rotation, set_type, sets,
    sets / sum(sets) OVER (PARTITION BY team, team_rotation) AS share
FROM counts
"""

TEAM_COMPARISON_SQL = LIVE_FACTS_CTE + """,
roles AS (
    SELECT serving_team AS team, true AS serving, bp AS won FROM live_facts WHERE skill = 'Point'
    UNION ALL
    SELECT reception_team, false, so FROM live_facts WHERE skill = 'Point'
),
counts AS (
    SELECT team,
        count(*) FILTER (WHERE serving) AS serve_rallies,
        count(*) FILTER (WHERE serving AND won) AS break_points,
        count(*) FILTER (WHERE NOT serving) AS receive_rallies,
        count(*) FILTER (WHERE NOT serving AND won) AS side_outs
    FROM roles WHERE team IS NOT NULL GROUP BY team
)
SELECT team, serve_rallies, break_points, break_points / NULLIF(serve_rallies, 0) AS bp_pct,
    receive_rallies, side_outs, side_outs / NULLIF(receive_rallies, 0) AS so_pct
FROM counts
"""

RECEPTION_BY_ROTATION_SQL = LIVE_FACTS_CTE + """
SELECT team, team_rotation, count(*) AS receptions,
    count(*) FILTER (WHERE grade IN ('#', '+')) AS positive,
    count(*) FILTER (WHERE grade = '=') AS errors,
    count(*) FILTER (WHERE so) AS side_outs,
    count(*) FILTER (WHERE so) / count(*) AS so_pct
FROM live_facts WHERE skill = 'Reception' GROUP BY ALL
"""

ATTACK_BY_COMBINATION_SQL = LIVE_FACTS_CTE + """
SELECT team, attack_combo, count(*) AS attempts,
    count(*) FILTER (WHERE grade = '#') AS kills,
    count(*) FILTER (WHERE grade IN ('=', '/')) AS errors,
    (count(*) FILTER (WHERE grade = '#') - count(*) FILTER (WHERE grade IN ('=', '/'))) / count(*)
        AS attack_eff
FROM live_facts WHERE skill = 'Attack' GROUP BY ALL
"""

ROTATION_MATCHUPS_SQL = LIVE_FACTS_CTE + """
SELECT team, team_rotation, opp_rotation, count(*) AS receptions,
    count(*) FILTER (WHERE so) AS side_outs, count(*) FILTER (WHERE so) / count(*) AS so_pct
FROM live_facts WHERE skill = 'Reception' GROUP BY ALL
"""

SIDEOUT_BY_RECEPTION_GRADE_SQL = LIVE_FACTS_CTE + """
SELECT team, grade, count(*) AS receptions,
    count(*) FILTER (WHERE so) AS side_outs, count(*) FILTER (WHERE so) / count(*) AS so_pct
FROM live_facts WHERE skill = 'Reception' GROUP BY ALL
"""

BLOCK_REPORT_SQL = LIVE_FACTS_CTE + """,
blocks AS (SELECT * FROM live_facts WHERE skill = 'Block')
SELECT team, player_name, count(*) AS blocks,
    count(*) FILTER (WHERE grade = '#') AS stuffs,
    count(*) FILTER (WHERE grade = '=') AS block_errors,
    count(*) FILTER (WHERE grade = '+') AS good_touches
FROM blocks WHERE player_name IS NOT NULL GROUP BY ALL
UNION ALL
SELECT team, 'Total', count(*), count(*) FILTER (WHERE grade = '#'),
    count(*) FILTER (WHERE grade = '='), count(*) FILTER (WHERE grade = '+')
FROM blocks GROUP BY team
"""

DIG_REPORT_SQL = LIVE_FACTS_CTE + """,
digs AS (SELECT * FROM live_facts WHERE skill = 'Dig')
SELECT team, player_name, count(*) AS digs,
    count(*) FILTER (WHERE grade IN ('#', '+')) AS good_digs,
    count(*) FILTER (WHERE grade = '=') AS dig_errors
FROM digs WHERE player_name IS NOT NULL GROUP BY ALL
UNION ALL
SELECT team, 'Total', count(*), count(*) FILTER (WHERE grade IN ('#', '+')),
    count(*) FILTER (WHERE grade = '=')
FROM digs GROUP BY team
"""

PHASE_WIN_RATES_SQL = LIVE_FACTS_CTE + """,
points AS (
    SELECT serving_team, bp,
        CASE WHEN greatest(home_team_score, visiting_team_score) < 10 THEN 'early'
             WHEN greatest(home_team_score, visiting_team_score) < 20 THEN 'middle'
             ELSE 'late' END AS phase
    FROM live_facts
    WHERE skill = 'Point' AND home_team_score IS NOT NULL AND visiting_team_score IS NOT NULL
)
SELECT serving_team, phase, count(*) AS rallies, count(*) FILTER (WHERE bp) AS break_points,
    count(*) FILTER (WHERE bp) / count(*) AS bp_pct
FROM points GROUP BY ALL
"""

FBSO_BY_SET_CALL_SQL = LIVE_FACTS_CTE + """
SELECT team, atk_set_call, count(*) AS attempts, count(*) FILTER (WHERE grade = '#') AS kills,
    count(*) FILTER (WHERE grade = '#') / count(*) AS kill_pct
FROM live_facts WHERE fbso = 'attack' GROUP BY ALL
"""

CRUNCH_COMPARISON_SQL = LIVE_FACTS_CTE + """
SELECT team, crunch_zone, count(*) AS attacks, count(*) FILTER (WHERE grade = '#') AS kills,
    count(*) FILTER (WHERE grade = '#') / count(*) AS kill_pct
FROM live_facts WHERE skill = 'Attack' GROUP BY ALL
"""

HOME_AWAY_SPLIT_SQL = LIVE_FACTS_CTE + """
SELECT team, CASE WHEN team_id = home_team_id THEN 'home' ELSE 'away' END AS venue,
    count(*) FILTER (WHERE skill = 'Attack') AS attacks,
    count(*) FILTER (WHERE skill = 'Attack' AND grade = '#') AS kills,
    count(*) FILTER (WHERE skill = 'Reception') AS receptions,
    count(*) FILTER (WHERE skill = 'Reception' AND so) AS side_outs
FROM live_facts GROUP BY ALL
"""

_PLAYER_OUTCOMES = """
    count(*) FILTER (WHERE skill = 'Serve') AS serves,
    count(*) FILTER (WHERE skill = 'Serve' AND grade = '#') AS aces,
    count(*) FILTER (WHERE skill = 'Serve' AND grade = '=') AS serve_errors,
    count(*) FILTER (WHERE skill = 'Reception') AS receptions,
    count(*) FILTER (WHERE skill = 'Reception' AND grade = '=') AS reception_errors,
    count(*) FILTER (WHERE skill = 'Attack') AS attacks,
    count(*) FILTER (WHERE skill = 'Attack' AND grade = '#') AS kills,
    count(*) FILTER (WHERE skill = 'Attack' AND grade IN ('=', '/')) AS attack_errors,
    count(*) FILTER (WHERE skill = 'Block' AND grade = '#') AS block_points,
    count(*) FILTER (WHERE skill = 'Dig') AS digs
"""

PLAYER_SEASON_TOTALS_SQL = LIVE_FACTS_CTE + f"""
SELECT team, player_name, {_PLAYER_OUTCOMES}
FROM live_facts WHERE player_name IS NOT NULL GROUP BY team, player_name
"""

MATCH_BOX_SCORES_SQL = LIVE_FACTS_CTE + f""",
box AS (
    SELECT match_id, team, player_name, {_PLAYER_OUTCOMES}
    FROM live_facts WHERE player_name IS NOT NULL GROUP BY match_id, team, player_name
)
SELECT *, kills + aces + block_points AS points FROM box
"""

PLAYER_FORM_ROLLING_SQL = LIVE_FACTS_CTE + """,
per_match AS (
    SELECT team, player_name, match_id, count(*) AS attacks,
        count(*) FILTER (WHERE grade = '#') AS kills
    FROM live_facts WHERE skill = 'Attack' AND player_name IS NOT NULL GROUP BY ALL
)
SELECT p.team, p.player_name, p.match_id, s.match_date, p.attacks, p.kills,
    sum(p.kills) OVER w / sum(p.attacks) OVER w AS rolling_kill_pct
FROM per_match p JOIN match_sheets s ON p.match_id = s.match_id
WINDOW w AS (PARTITION BY p.team, p.player_name ORDER BY s.match_date, s.start_at, p.match_id
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

# Exact values behind the two approximate jobs; their tests allow the stated tolerance.
EXACT_PLAYERS_PER_TEAM_SQL = LIVE_FACTS_CTE + """
SELECT team, count(DISTINCT player_name) AS players
FROM live_facts WHERE player_name IS NOT NULL GROUP BY team
"""

SERVES_PER_PLAYER_MATCH_SQL = LIVE_FACTS_CTE + """
SELECT team, match_id, player_name, count(*) AS serves
FROM live_facts WHERE skill = 'Serve' AND player_name IS NOT NULL GROUP BY ALL
"""

FIRST_BALL_BY_RECEPTION_GRADE_SQL = _CURRENT_LOG + """,
marked AS (
    SELECT team, skill, evaluation_code,
        lag(skill, 2) OVER w AS skill_before, lag(evaluation_code, 2) OVER w AS reception_grade
    FROM current_log
    WINDOW w AS (PARTITION BY match_id ORDER BY line_no)
),
counts AS (
    SELECT team, reception_grade, count(*) AS attacks,
        count(*) FILTER (WHERE evaluation_code = '#') AS kills,
        count(*) FILTER (WHERE evaluation_code IN ('=', '/')) AS errors
    FROM marked WHERE skill = 'Attack' AND skill_before = 'Reception' GROUP BY ALL
)
SELECT *, kills / attacks AS kill_pct, (kills - errors) / attacks AS attack_eff FROM counts
"""

SET_CALL_USAGE_SQL = _CURRENT_LOG + """,
counts AS (
    SELECT team,
        CASE WHEN team_id = home_team_id THEN home_setter_position
             ELSE visiting_setter_position END AS team_rotation,
        set_code AS set_call, count(*) AS sets,
        count(*) FILTER (WHERE evaluation_code = '#') AS excellent_sets
    FROM current_log WHERE skill = 'Set' GROUP BY ALL
)
SELECT *, sets / sum(sets) OVER (PARTITION BY team, team_rotation) AS share FROM counts
"""

SERVER_TARGET_ZONES_SQL = _CURRENT_LOG + """,
serves AS (
    SELECT team, end_zone, evaluation_code,
        array_to_string(list_transform(
            string_split(regexp_replace(trim(player_name), ' {2,}', ' ', 'g'), ' '),
            lambda w: array_to_string(list_transform(string_split(w, '-'),
                 lambda p: upper(p[1]) || lower(p[2:])), '-')), ' ') AS name
    FROM current_log WHERE skill = 'Serve' AND player_name IS NOT NULL
),
counts AS (
    SELECT team, coalesce(a.player_name, s.name) AS player_name, end_zone, count(*) AS serves,
        count(*) FILTER (WHERE evaluation_code = '#') AS aces,
        count(*) FILTER (WHERE evaluation_code = '=') AS errors
    FROM serves s LEFT JOIN player_aliases a ON s.name = a.alias
    GROUP BY ALL
)
SELECT *, aces / serves AS ace_pct, errors / serves AS error_pct FROM counts
"""

ROTATION_POINT_FLOW_SQL = LIVE_FACTS_CTE + """,
sides AS (
    SELECT home_team AS team, home_setter_position AS team_rotation, home_team = point_won_by AS won
    FROM live_facts WHERE skill = 'Point'
    UNION ALL
    SELECT visiting_team, visiting_setter_position, visiting_team = point_won_by
    FROM live_facts WHERE skill = 'Point'
),
counts AS (
    SELECT team, team_rotation, count(*) AS rallies,
        count(*) FILTER (WHERE won) AS points_won, count(*) FILTER (WHERE NOT won) AS points_lost
    FROM sides GROUP BY ALL
)
SELECT *, points_won / rallies AS win_pct FROM counts
"""

ROTATION_POINT_FLOW_BY_SET_SQL = _CURRENT_LOG + """,
sides AS (
    SELECT match_id, set_number, home_team AS team, home_setter_position AS team_rotation, point_won_by
    FROM current_log WHERE point AND point_won_by IS NOT NULL
    UNION ALL
    SELECT match_id, set_number, visiting_team, visiting_setter_position, point_won_by
    FROM current_log WHERE point AND point_won_by IS NOT NULL
)
SELECT match_id, set_number, team, team_rotation,
    count(*) FILTER (WHERE team = point_won_by) AS points_won,
    count(*) FILTER (WHERE team <> point_won_by) AS points_lost
FROM sides GROUP BY ALL
"""

# Touch by touch, without the aggregation by kind of touch that the job uses.
PLAYER_RALLY_VALUE_SQL = _RALLIES + """,
touches AS (
    SELECT n.match_id, n.line_no, n.team, n.player_name, n.skill, coalesce(n.evaluation_code, '') AS grade,
        CAST(n.team = r.point_won_by AS INTEGER) AS won,
        lag(n.line_no) OVER w AS line_before, lag(n.team) OVER w AS team_before,
        lag(n.skill) OVER w AS skill_before, lag(coalesce(n.evaluation_code, '')) OVER w AS grade_before
    FROM numbered n JOIN rally_outcomes r ON n.match_id = r.match_id AND n.rally_id = r.rally_id
    WHERE r.point_won_by IS NOT NULL AND n.skill IS NOT NULL AND n.team IS NOT NULL
    WINDOW w AS (PARTITION BY n.match_id, n.rally_id ORDER BY n.line_no)
),
worths AS (SELECT skill, grade, avg(won) AS worth FROM touches GROUP BY ALL),
gains AS (
    SELECT t.team, t.player_name, o.worth - CASE
        WHEN t.line_before IS NULL THEN (SELECT avg(won) FROM touches WHERE line_before IS NULL)
        WHEN t.team_before = t.team THEN b.worth ELSE 1 - b.worth END AS gain
    FROM touches t
    JOIN worths o ON t.skill = o.skill AND t.grade = o.grade
    LEFT JOIN worths b ON t.skill_before = b.skill AND t.grade_before = b.grade
    WHERE t.player_name IS NOT NULL
),
named AS (
    SELECT team, gain, array_to_string(list_transform(
        string_split(regexp_replace(trim(player_name), ' {2,}', ' ', 'g'), ' '),
        lambda w: array_to_string(list_transform(string_split(w, '-'),
             lambda p: upper(p[1]) || lower(p[2:])), '-')), ' ') AS player_name
    FROM gains
)
SELECT n.team, coalesce(a.player_name, n.player_name) AS player_name, count(*) AS touches,
    sum(gain) AS total_gain, avg(gain) AS mean_gain
FROM named n LEFT JOIN player_aliases a ON n.player_name = a.alias
GROUP BY ALL
"""
