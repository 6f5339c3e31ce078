"""Checking SQL (DuckDB dialect) for the live-feed jobs, used to test them.

Each constant is a self-contained query over the raw tables (``play_log``,
``player_aliases``, ``grade_labels``, ``match_sheets``) registered as views. It
states what the job returns in plain SQL, independently of the Spark plan.
"""

def facts_ctes(source: str, log_key: str, output: str, leading: str = "") -> str:
    """Common table expressions turning the ordered log ``source`` into fact rows ``output``.

    ``log_key`` identifies one ordered log; ``leading`` lists extra columns put first.
    """
    return f"""
marked AS (
    SELECT *, CASE WHEN point THEN 'Point' ELSE skill END AS fact_skill FROM {source}
),
neighbours AS (
    SELECT *,
        CASE WHEN fact_skill = 'Attack' THEN lag(set_code, 1) OVER w END AS atk_set_call,
        CASE WHEN fact_skill = 'Attack' AND lag(fact_skill, 2) OVER w = 'Reception'
             THEN 'attack' END AS fbso
    FROM marked
    WINDOW w AS (PARTITION BY {log_key} ORDER BY line_no)
),
named AS (
    SELECT *,
        array_to_string(list_transform(
            string_split(regexp_replace(trim(player_name), ' {{2,}}', ' ', 'g'), ' '),
            lambda w: array_to_string(list_transform(string_split(w, '-'),
                 lambda p: upper(p[1]) || lower(p[2:])), '-')), ' ') AS norm_name
    FROM neighbours
    WHERE team IS NOT NULL AND fact_skill IS NOT NULL
),
sided AS (
    SELECT n.*,
        coalesce(a.player_name, n.norm_name) AS display_name,
        CASE WHEN home_team = serving_team THEN visiting_team
             WHEN NOT (home_team = serving_team) THEN home_team END AS reception_team_,
        CASE WHEN team_id = home_team_id THEN home_team_score - visiting_team_score
             WHEN NOT (team_id = home_team_id) THEN visiting_team_score - home_team_score
        END AS score_diff_
    FROM named n LEFT JOIN player_aliases a ON n.norm_name = a.alias
),
{output} AS (
    SELECT {leading} match_id, line_no, set_number, team, team_id, display_name AS player_name,
        fact_skill AS skill, evaluation_code AS grade, attack_code AS attack_combo,
        set_code AS set_call, skill_subtype AS details, num_players_numeric AS block,
        home_team_score, visiting_team_score, home_setter_position, visiting_setter_position,
        home_team, visiting_team, home_team_id, visiting_team_id, point_won_by, serving_team,
        atk_set_call,
        CASE WHEN team_id = home_team_id THEN home_setter_position
             WHEN NOT (team_id = home_team_id) THEN visiting_setter_position END AS team_rotation,
        CASE WHEN team_id = home_team_id THEN visiting_setter_position
             WHEN NOT (team_id = home_team_id) THEN home_setter_position END AS opp_rotation,
        CASE WHEN team_id = home_team_id THEN visiting_team
             WHEN NOT (team_id = home_team_id) THEN home_team END AS opponent,
        reception_team_ AS reception_team,
        fbso,
        serving_team = point_won_by AS bp,
        reception_team_ = point_won_by AS so,
        score_diff_ AS score_diff,
        (score_diff_ <= 3 AND home_team_score > 21) OR visiting_team_score > 21 AS crunch_zone
    FROM sided
)
"""


# The live fact table, as a chain of common table expressions ending in ``live_facts``.
LIVE_FACTS_CTE = """
WITH current_log AS (
    SELECT * FROM play_log
    QUALIFY row_number() OVER (
        PARTITION BY match_id, line_no ORDER BY revision DESC, record_id DESC) = 1
),""" + facts_ctes("current_log", "match_id", "live_facts")

CURRENT_PLAY_LOG_SQL = """
SELECT * FROM play_log
QUALIFY row_number() OVER (PARTITION BY match_id, line_no ORDER BY revision DESC, record_id DESC) = 1
"""

LIVE_FACTS_SQL = LIVE_FACTS_CTE + "SELECT * FROM live_facts"

# The dashboards' default selection: the club's team, every opponent, rotation and crunch value.
_DEFAULT_SELECTION = """,
selected AS (
    SELECT * FROM live_facts
    WHERE team = 'Northgate Volley' AND opponent IS NOT NULL
      AND team_rotation IS NOT NULL AND crunch_zone IS NOT NULL
)
"""

_ALL_TEAMS_SELECTION = """,
selected AS (
    SELECT * FROM live_facts
    WHERE team IS NOT NULL AND opponent IS NOT NULL
      AND team_rotation IS NOT NULL AND crunch_zone IS NOT NULL
)
"""

_ATTACK_COUNTS = """
    count(*) FILTER (WHERE skill = 'Attack') AS attack_attempts,
    count(*) FILTER (WHERE skill = 'Attack' AND grade = '#') AS kills,
    count(*) FILTER (WHERE skill = 'Attack' AND grade IN ('=', '/')) AS errors,
    count(*) FILTER (WHERE fbso = 'attack') AS fbso_attempts,
    count(*) FILTER (WHERE fbso = 'attack' AND grade = '#') AS fbso_kills
"""

_ATTACK_RATIOS = """
    round_even(kills / attack_attempts, 3) AS kill_pct,
    round_even(fbso_kills / NULLIF(fbso_attempts, 0), 3) AS fbso_kill_pct,
    round_even((kills - errors) / attack_attempts, 3) AS attack_eff
"""

ATTACK_REPORT_SQL = LIVE_FACTS_CTE + _DEFAULT_SELECTION + f""",
per_player AS (
    SELECT player_name AS player, {_ATTACK_COUNTS}
    FROM selected WHERE player_name IS NOT NULL GROUP BY player_name
),
with_total AS (
    SELECT * FROM per_player
    UNION ALL
    SELECT 'Total', sum(attack_attempts)::BIGINT, sum(kills)::BIGINT, sum(errors)::BIGINT,
           sum(fbso_attempts)::BIGINT, sum(fbso_kills)::BIGINT
    FROM per_player
)
SELECT player, attack_attempts, fbso_attempts, {_ATTACK_RATIOS}
FROM with_total WHERE attack_attempts <> 0
"""

ATTACK_REPORT_BY_TEAM_SQL = LIVE_FACTS_CTE + _ALL_TEAMS_SELECTION + f""",
per_player AS (
    SELECT team, player_name AS player, {_ATTACK_COUNTS}
    FROM selected WHERE player_name IS NOT NULL GROUP BY team, player_name
),
with_total AS (
    SELECT * FROM per_player
    UNION ALL
    SELECT team, 'Total', sum(attack_attempts)::BIGINT, sum(kills)::BIGINT, sum(errors)::BIGINT,
           sum(fbso_attempts)::BIGINT, sum(fbso_kills)::BIGINT
    FROM per_player GROUP BY team
)
SELECT team, player, attack_attempts, fbso_attempts, {_ATTACK_RATIOS}
FROM with_total WHERE attack_attempts <> 0
"""

_RECEPTION_COUNTS = """
    count(*) FILTER (WHERE skill = 'Reception') AS reception_attempts,
    count(*) FILTER (WHERE skill = 'Reception' AND grade = '=') AS reception_errors,
    count(*) FILTER (WHERE skill = 'Reception' AND grade IN ('#', '+')) AS reception_positive,
    count(*) FILTER (WHERE skill = 'Reception' AND grade = '!') AS reception_ok,
    count(*) FILTER (WHERE skill = 'Reception' AND grade = '-') AS reception_negative,
    count(*) FILTER (WHERE skill = 'Reception' AND grade = '=') AS reception_aced,
    count(*) FILTER (WHERE skill = 'Reception' AND grade = '/') AS reception_overpass,
    count(*) FILTER (WHERE skill = 'Reception' AND so) AS side_outs
"""

_RECEPTION_SUMS = """
    sum(reception_attempts)::BIGINT, sum(reception_errors)::BIGINT,
    sum(reception_positive)::BIGINT, sum(reception_ok)::BIGINT, sum(reception_negative)::BIGINT,
    sum(reception_aced)::BIGINT, sum(reception_overpass)::BIGINT, sum(side_outs)::BIGINT
"""

_RECEPTION_OUT = """
    reception_attempts, reception_errors, reception_positive, reception_ok,
    reception_negative, reception_aced, reception_overpass,
    side_outs / reception_attempts AS mod_so_pct
"""

RECEPTION_REPORT_SQL = LIVE_FACTS_CTE + _DEFAULT_SELECTION + f""",
per_player AS (
    SELECT player_name AS player, {_RECEPTION_COUNTS} FROM selected GROUP BY player_name
),
with_total AS (
    SELECT * FROM per_player
    UNION ALL
    SELECT 'Total', {_RECEPTION_SUMS} FROM per_player
)
SELECT player, {_RECEPTION_OUT}
FROM with_total WHERE player IS NOT NULL AND reception_attempts <> 0
"""

RECEPTION_REPORT_BY_TEAM_SQL = LIVE_FACTS_CTE + _ALL_TEAMS_SELECTION + f""",
per_player AS (
    SELECT team, player_name AS player, {_RECEPTION_COUNTS}
    FROM selected GROUP BY team, player_name
),
with_total AS (
    SELECT * FROM per_player
    UNION ALL
    SELECT team, 'Total', {_RECEPTION_SUMS} FROM per_player GROUP BY team
)
SELECT team, player, {_RECEPTION_OUT}
FROM with_total WHERE player IS NOT NULL AND reception_attempts <> 0
"""

_SERVE_COUNTS = """
    count(*) FILTER (WHERE skill = 'Serve') AS serve_attempts,
    count(*) FILTER (WHERE skill = 'Serve' AND grade = '=') AS serve_errors,
    count(*) FILTER (WHERE skill = 'Serve' AND grade = '#') AS serve_aces,
    count(*) FILTER (WHERE skill = 'Serve' AND bp) AS ps
"""

_SERVE_SUMS = """
    sum(serve_attempts)::BIGINT, sum(serve_errors)::BIGINT, sum(serve_aces)::BIGINT, sum(ps)::BIGINT
"""

SERVE_REPORT_SQL = LIVE_FACTS_CTE + _DEFAULT_SELECTION + f""",
per_player AS (
    SELECT player_name AS player, {_SERVE_COUNTS} FROM selected GROUP BY player_name
),
with_total AS (
    SELECT * FROM per_player
    UNION ALL
    SELECT 'Total', {_SERVE_SUMS} FROM per_player
)
SELECT player, serve_attempts, serve_errors, serve_aces, ps, ps / serve_attempts AS ps_pct
FROM with_total WHERE player IS NOT NULL AND serve_attempts <> 0
"""

SERVE_REPORT_BY_TEAM_SQL = LIVE_FACTS_CTE + _ALL_TEAMS_SELECTION + f""",
per_player AS (
    SELECT team, player_name AS player, {_SERVE_COUNTS} FROM selected GROUP BY team, player_name
),
with_total AS (
    SELECT * FROM per_player
    UNION ALL
    SELECT team, 'Total', {_SERVE_SUMS} FROM per_player GROUP BY team
)
SELECT team, player, serve_attempts, serve_errors, serve_aces, ps, ps / serve_attempts AS ps_pct
FROM with_total WHERE player IS NOT NULL AND serve_attempts <> 0
"""

SERVE_POINTS_SQL = LIVE_FACTS_CTE + _DEFAULT_SELECTION + """
SELECT match_id, player_name,
    count(*) FILTER (WHERE skill = 'Serve' AND bp) AS serve_break_points,
    count(*) FILTER (WHERE skill = 'Serve') AS serve_attempts
FROM selected GROUP BY match_id, player_name
"""

SELECTION_FACTS_SQL = LIVE_FACTS_CTE + """
SELECT match_id, line_no, opponent, team_rotation, crunch_zone, skill, player_name
FROM live_facts
WHERE team = 'Northgate Volley' AND opponent IS NOT NULL
  AND team_rotation IN (1, 2, 3) AND crunch_zone
"""

TEAM_FACET_SQL = LIVE_FACTS_CTE + """
SELECT DISTINCT team FROM live_facts WHERE team IS NOT NULL ORDER BY team
"""

OPPONENT_FACET_SQL = LIVE_FACTS_CTE + """
SELECT DISTINCT opponent FROM live_facts
WHERE team = 'Northgate Volley' AND opponent IS NOT NULL ORDER BY opponent
"""

ROTATION_FACET_SQL = LIVE_FACTS_CTE + """
SELECT DISTINCT team_rotation FROM live_facts
WHERE team = 'Northgate Volley' AND opponent IS NOT NULL AND team_rotation IS NOT NULL
ORDER BY team_rotation
"""

REPORT_COLUMN_FILTER_SQL = (
    "SELECT * FROM ("
    + ATTACK_REPORT_SQL
    + ") report WHERE lower(player) LIKE '%an%' AND kill_pct BETWEEN 0.4 AND 0.6"
)
