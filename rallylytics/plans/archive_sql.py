"""Checking SQL (DuckDB dialect) for the archive jobs, used to test the parser.

The queries parse the raw ``scout_files`` text with SQL string functions, written
independently of the Spark code, over the tables registered as views.
"""

# Lines of every non-empty file: numbered, tagged with their section, fields trimmed.
ARCHIVE_LINES_CTE = r"""
WITH texts AS (
    SELECT source_file, modified_at,
        regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r?\n\z', '') AS text
    FROM scout_files
),
exploded AS (
    SELECT source_file, unnest(list_transform(string_split_regex(text, '\r?\n'),
        lambda l, i: {'line_no': i, 'line': l})) AS s
    FROM texts WHERE text <> ''
),
tagged AS (
    SELECT source_file, s.line_no AS line_no, s.line AS line,
        CASE WHEN regexp_full_match(trim(s.line), '\[3[A-Za-z0-9-]+\]') THEN trim(s.line) END AS hdr,
        CASE WHEN regexp_full_match(trim(s.line), '\[3[A-Za-z0-9-]+\]') THEN s.line_no END AS hdr_line
    FROM exploded
),
lines AS (
    SELECT source_file, CAST(line_no AS INTEGER) AS line_no, line,
        last_value(hdr IGNORE NULLS) OVER w AS section,
        line_no - last_value(hdr_line IGNORE NULLS) OVER w AS section_row,
        list_transform(string_split(line, ';'), lambda f: trim(f)) AS f
    FROM tagged
    WINDOW w AS (PARTITION BY source_file ORDER BY line_no ROWS UNBOUNDED PRECEDING)
),
data_rows AS (
    SELECT * FROM lines WHERE section_row > 0 AND trim(line) <> ''
)
"""

SECTION_LINES_SQL = ARCHIVE_LINES_CTE + "SELECT source_file, line_no, section, line FROM lines"

_MATCHES = ARCHIVE_LINES_CTE + r""",
files_with_match AS (SELECT DISTINCT source_file FROM lines WHERE section = '[3MATCH]'),
match_rows AS (
    SELECT source_file, arg_min(f, line_no) AS m FROM data_rows
    WHERE section = '[3MATCH]' GROUP BY source_file
),
team_rows AS (
    SELECT source_file, f,
        row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS k
    FROM data_rows WHERE section = '[3TEAMS]'
),
matches AS (
    SELECT w.source_file,
        NULLIF(m.m[8], '') AS match_id,
        try_strptime(m.m[1], '%m/%d/%Y')::DATE AS match_date,
        m.m[3] AS season,
        NULLIF(h.f[1], '') AS home_team_id, NULLIF(h.f[2], '') AS home_team,
        TRY_CAST(NULLIF(h.f[3], '') AS INTEGER) AS home_sets_won,
        NULLIF(v.f[1], '') AS visiting_team_id, NULLIF(v.f[2], '') AS visiting_team,
        TRY_CAST(NULLIF(v.f[3], '') AS INTEGER) AS visiting_sets_won
    FROM files_with_match w
    LEFT JOIN match_rows m ON w.source_file = m.source_file
    LEFT JOIN team_rows h ON w.source_file = h.source_file AND h.k = 1
    LEFT JOIN team_rows v ON w.source_file = v.source_file AND v.k = 2
)
"""

PARSE_MATCHES_SQL = _MATCHES + "SELECT * FROM matches"

_ROSTERS = ARCHIVE_LINES_CTE + r""",
rosters AS (
    SELECT source_file,
        CASE WHEN section = '[3PLAYERS-H]' THEN 'home' ELSE 'visiting' END AS side,
        TRY_CAST(NULLIF(f[2], '') AS INTEGER) AS player_number,
        NULLIF(f[9], '') AS player_id,
        f[11] AS first_name, f[10] AS last_name,
        f[11] || ' ' || f[10] AS player_name,
        coalesce(f[13] = 'L', false) AS is_libero,
        list_transform(f[4:8], lambda p: NULLIF(p, '')) AS starting_positions,
        line_no
    FROM data_rows WHERE section IN ('[3PLAYERS-H]', '[3PLAYERS-V]')
)
"""

PARSE_ROSTERS_SQL = _ROSTERS + """
SELECT source_file, side, player_number, player_id, first_name, last_name, player_name,
    is_libero, starting_positions
FROM rosters
"""

PARSE_SET_SCORES_SQL = ARCHIVE_LINES_CTE + r"""
SELECT source_file, CAST(section_row AS INTEGER) AS set_number,
    list_transform(f[2:4], lambda p: NULLIF(p, '')) AS partial_scores,
    TRY_CAST(NULLIF(string_split(f[5], '-')[1], '') AS INTEGER) AS home_score,
    TRY_CAST(NULLIF(string_split(f[5], '-')[2], '') AS INTEGER) AS visiting_score
FROM data_rows WHERE section = '[3SET]' AND coalesce(f[5], '') <> ''
"""

_CODES = ARCHIVE_LINES_CTE + r""",
codes AS (
    SELECT source_file,
        CASE WHEN section = '[3ATTACKCOMBINATION]' THEN 'attack' ELSE 'setter' END AS kind,
        f[1] AS code,
        CASE WHEN section = '[3ATTACKCOMBINATION]' THEN f[5] ELSE f[3] END AS description,
        CASE WHEN section = '[3ATTACKCOMBINATION]' THEN TRY_CAST(NULLIF(f[2], '') AS INTEGER) END AS zone,
        CASE WHEN section = '[3ATTACKCOMBINATION]' THEN f[4] END AS tempo,
        CASE WHEN section = '[3ATTACKCOMBINATION]' THEN f[9] END AS target,
        line_no
    FROM data_rows WHERE section IN ('[3ATTACKCOMBINATION]', '[3SETTERCALL]')
)
"""

PARSE_CODE_DICTIONARIES_SQL = _CODES + """
SELECT source_file, kind, code, description, zone, tempo, target FROM codes
"""

_RECORDS = r""",
records AS (
    SELECT source_file, line_no, f[1] AS code,
        CASE WHEN regexp_matches(f[1], '^\*\*\dset') THEN 'set_end'
             WHEN regexp_matches(f[1], '>LUp$') THEN 'lineup'
             WHEN regexp_matches(f[1], '^[*a]\d\d[SREABDF]') THEN 'touch'
             WHEN regexp_matches(f[1], '^[*a]p\d+:\d+') THEN 'point'
             WHEN regexp_matches(f[1], '^[*a]P\d+') THEN 'setter'
             WHEN regexp_matches(f[1], '^[*a]z\d') THEN 'rotation'
             WHEN regexp_matches(f[1], '^[*a]c\d+:\d+') THEN 'substitution'
             ELSE 'other' END AS kind,
        TRY_CAST(NULLIF(f[9], '') AS INTEGER) AS set_number,
        NULLIF(TRY_CAST(NULLIF(f[10], '') AS INTEGER), 0) AS home_setter_position,
        NULLIF(TRY_CAST(NULLIF(f[11], '') AS INTEGER), 0) AS visiting_setter_position,
        TRY_CAST(NULLIF(f[13], '') AS INTEGER) AS video_time,
        TRY_CAST(NULLIF(NULLIF(f[5], '-1-1'), '') AS INTEGER) AS start_coordinate,
        TRY_CAST(NULLIF(NULLIF(f[6], '-1-1'), '') AS INTEGER) AS mid_coordinate,
        TRY_CAST(NULLIF(NULLIF(f[7], '-1-1'), '') AS INTEGER) AS end_coordinate,
        CASE WHEN len(f) >= 20 THEN
            list_transform(f[15:20], lambda p: TRY_CAST(NULLIF(p, '') AS INTEGER)) END AS home_lineup,
        CASE WHEN len(f) >= 26 THEN
            list_transform(f[21:26], lambda p: TRY_CAST(NULLIF(p, '') AS INTEGER)) END AS visiting_lineup
    FROM data_rows WHERE section = '[3SCOUT]'
)
"""

PARSE_PLAY_RECORDS_SQL = ARCHIVE_LINES_CTE + _RECORDS + "SELECT * FROM records"

# One character (or two) of a touch code; '~' only or missing gives null.
_CH = "CASE WHEN substr(code, {s}, {n}) <> '' AND NOT regexp_full_match(substr(code, {s}, {n}), '~+') THEN substr(code, {s}, {n}) END"

_TOUCHES = r""",
touches AS (
    SELECT source_file, line_no,
        CASE substr(code, 1, 1) WHEN '*' THEN 'home' WHEN 'a' THEN 'visiting' END AS side,
        TRY_CAST(""" + _CH.format(s=2, n=2) + r""" AS INTEGER) AS player_number,
        CASE substr(code, 4, 1) WHEN 'S' THEN 'Serve' WHEN 'R' THEN 'Reception' WHEN 'E' THEN 'Set'
             WHEN 'A' THEN 'Attack' WHEN 'B' THEN 'Block' WHEN 'D' THEN 'Dig'
             WHEN 'F' THEN 'Freeball' END AS skill,
        """ + _CH.format(s=5, n=1) + r""" AS skill_type,
        """ + _CH.format(s=6, n=1) + r""" AS evaluation_code,
        CASE WHEN substr(code, 4, 1) = 'A' THEN """ + _CH.format(s=7, n=2) + r""" END AS attack_code,
        CASE WHEN substr(code, 4, 1) = 'E' THEN """ + _CH.format(s=7, n=2) + r""" END AS set_code,
        """ + _CH.format(s=9, n=1) + r""" AS set_type,
        TRY_CAST(""" + _CH.format(s=10, n=1) + r""" AS INTEGER) AS start_zone,
        TRY_CAST(""" + _CH.format(s=11, n=1) + r""" AS INTEGER) AS end_zone,
        """ + _CH.format(s=12, n=1) + r""" AS end_subzone,
        """ + _CH.format(s=13, n=1) + r""" AS skill_subtype,
        TRY_CAST(""" + _CH.format(s=14, n=1) + r""" AS INTEGER) AS num_players_numeric,
        CASE WHEN substr(code, 16) <> '' AND NOT regexp_full_match(substr(code, 16), '~+')
             THEN substr(code, 16) END AS custom_code
    FROM records WHERE kind = 'touch'
)
"""

DECODE_TOUCH_CODES_SQL = ARCHIVE_LINES_CTE + _RECORDS + _TOUCHES + "SELECT * FROM touches"

_RALLY_IDS = r""",
rally_ids AS (
    SELECT *, CAST(1 + coalesce(count(*) FILTER (WHERE kind = 'point') OVER (
        PARTITION BY source_file ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS rally_id
    FROM records
)
"""

FILE_RALLY_IDS_SQL = ARCHIVE_LINES_CTE + _RECORDS + _RALLY_IDS + """
SELECT source_file, line_no, rally_id FROM rally_ids
"""

CODE_DESCRIPTIONS_SQL = _CODES + _RECORDS + _TOUCHES + r""",
coded AS (
    SELECT source_file, line_no, skill,
        CASE WHEN skill = 'Attack' THEN attack_code ELSE set_code END AS code,
        CASE WHEN skill = 'Attack' THEN 'attack' ELSE 'setter' END AS kind
    FROM touches
    WHERE (skill = 'Attack' AND attack_code IS NOT NULL) OR (skill = 'Set' AND set_code IS NOT NULL)
),
dictionary AS (
    SELECT source_file, kind, code, arg_min(description, line_no) AS description
    FROM codes GROUP BY ALL
)
SELECT c.source_file, c.line_no, c.skill, c.code, d.description
FROM coded c LEFT JOIN dictionary d
  ON c.source_file = d.source_file AND c.kind = d.kind AND c.code = d.code
"""

_SPELLING = """
    array_to_string(list_transform(
        string_split(regexp_replace(trim(player_name), ' {2,}', ' ', 'g'), ' '),
        lambda w: array_to_string(list_transform(string_split(w, '-'),
             lambda p: upper(p[1]) || lower(p[2:])), '-')), ' ')
"""

PLAYER_ID_SPELLINGS_SQL = _ROSTERS + f""",
spelt AS (SELECT source_file, player_id, {_SPELLING} AS spelling FROM rosters)
SELECT player_id, list_sort(list_distinct(list(spelling))) AS names,
    count(DISTINCT source_file) AS files
FROM spelt WHERE player_id IS NOT NULL
GROUP BY player_id HAVING len(list_distinct(list(spelling))) >= 2
"""

ARCHIVE_SEASON_SUMMARY_SQL = _MATCHES + """,
sides AS (
    SELECT year(match_date) AS match_year, home_team AS team,
        home_sets_won AS won, visiting_sets_won AS lost
    FROM matches WHERE match_date IS NOT NULL
    UNION ALL
    SELECT year(match_date), visiting_team, visiting_sets_won, home_sets_won
    FROM matches WHERE match_date IS NOT NULL
)
SELECT CAST(match_year AS INTEGER) AS match_year, team, count(*) AS matches,
    CAST(sum(coalesce(won, 0)) AS BIGINT) AS sets_won,
    CAST(sum(coalesce(lost, 0)) AS BIGINT) AS sets_lost
FROM sides GROUP BY ALL
"""

DUPLICATE_FILES_SQL = _MATCHES + """,
copies AS (
    SELECT source_file, count(*) OVER (PARTITION BY value) AS copies,
        row_number() OVER (PARTITION BY value ORDER BY modified_at, source_file) = 1 AS kept
    FROM scout_files WHERE value <> ''
)
SELECT c.source_file, m.match_id AS match_number, c.copies, c.kept
FROM copies c LEFT JOIN matches m ON c.source_file = m.source_file
WHERE c.copies > 1
"""

VALIDATE_SCOUT_FILES_SQL = _ROSTERS.replace(
    "WHERE text <> ''", "WHERE text <> '' AND NOT regexp_full_match(text, '\\s*')"
) + _RECORDS + _TOUCHES + _RALLY_IDS + r""",
setter_calls AS (
    SELECT DISTINCT source_file, f[1] AS code FROM data_rows WHERE section = '[3SETTERCALL]'
),
findings AS (
    SELECT source_file, CAST(NULL AS INTEGER) AS line_no, 'empty' AS problem
    FROM scout_files WHERE regexp_full_match(value, '\s*')
    UNION ALL
    SELECT source_file, NULL, 'no_scout_section' FROM scout_files
    WHERE NOT regexp_full_match(value, '\s*')
      AND source_file NOT IN (SELECT source_file FROM lines WHERE section = '[3SCOUT]')
    UNION ALL
    SELECT source_file, line_no, 'unknown_record' FROM records WHERE kind = 'other'
    UNION ALL
    SELECT t.source_file, t.line_no, 'unknown_jersey' FROM touches t
    WHERE NOT EXISTS (SELECT 1 FROM rosters r WHERE r.source_file = t.source_file
                      AND r.side = t.side AND r.player_number = t.player_number)
    UNION ALL
    SELECT r.source_file, r.line_no, 'undeclared_setter_call' FROM records r
    WHERE r.kind = 'touch' AND substr(r.code, 4, 1) = 'E' AND substr(r.code, 7, 2) <> '~~'
      AND NOT EXISTS (SELECT 1 FROM setter_calls c WHERE c.source_file = r.source_file
                      AND c.code = substr(r.code, 7, 2))
    UNION ALL
    SELECT source_file, min(line_no), 'unfinished_rally' FROM (
        SELECT *, max(CASE WHEN kind = 'point' THEN rally_id END)
                  OVER (PARTITION BY source_file) AS last_closed
        FROM rally_ids
    ) WHERE kind = 'touch' AND rally_id > coalesce(last_closed, 0)
    GROUP BY source_file
    UNION ALL
    SELECT source_file, NULL, 'duplicate_content' FROM (
        SELECT source_file, row_number() OVER (
            PARTITION BY value ORDER BY modified_at, source_file) AS k
        FROM scout_files
    ) WHERE k > 1
)
SELECT * FROM findings
"""

# Archive play table (teams, raw player names, rally context), then the fact table.
_ARCHIVE_PLAYS = r""",
team_rows AS (
    SELECT source_file, f, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS k
    FROM data_rows WHERE section = '[3TEAMS]'
),
file_context AS (
    SELECT i.source_file,
        NULLIF(m.m[8], '') AS match_id,
        try_strptime(m.m[1], '%m/%d/%Y')::DATE AS match_date,
        NULLIF(h.f[1], '') AS home_team_id, NULLIF(h.f[2], '') AS home_team,
        NULLIF(v.f[1], '') AS visiting_team_id, NULLIF(v.f[2], '') AS visiting_team
    FROM (SELECT DISTINCT source_file FROM lines) i
    LEFT JOIN (SELECT source_file, arg_min(f, line_no) AS m FROM data_rows
               WHERE section = '[3MATCH]' GROUP BY source_file) m ON i.source_file = m.source_file
    LEFT JOIN team_rows h ON i.source_file = h.source_file AND h.k = 1
    LEFT JOIN team_rows v ON i.source_file = v.source_file AND v.k = 2
),
roster_names AS (
    SELECT source_file,
        CASE WHEN section = '[3PLAYERS-H]' THEN 'home' ELSE 'visiting' END AS side,
        TRY_CAST(NULLIF(f[2], '') AS INTEGER) AS player_number,
        first(f[11] || ' ' || f[10] ORDER BY line_no) AS raw_name
    FROM data_rows WHERE section IN ('[3PLAYERS-H]', '[3PLAYERS-V]')
    GROUP BY ALL
),
plays AS (
    SELECT r.source_file, r.line_no, r.rally_id, r.set_number,
        r.home_setter_position, r.visiting_setter_position,
        c.match_id, c.match_date, c.home_team_id, c.home_team, c.visiting_team_id, c.visiting_team,
        CASE substr(r.code, 1, 1) WHEN '*' THEN c.home_team WHEN 'a' THEN c.visiting_team END AS team,
        CASE substr(r.code, 1, 1) WHEN '*' THEN c.home_team_id WHEN 'a' THEN c.visiting_team_id END AS team_id,
        r.kind = 'point' AS point,
        t.skill, t.evaluation_code, t.attack_code, t.set_code, t.skill_subtype, t.num_players_numeric,
        CASE WHEN r.kind = 'touch' THEN n.raw_name END AS player_name,
        CASE WHEN r.kind = 'point'
             THEN TRY_CAST(regexp_extract(r.code, '^[*a]p(\d+):(\d+)', 1) AS INTEGER) END AS point_home,
        CASE WHEN r.kind = 'point'
             THEN TRY_CAST(regexp_extract(r.code, '^[*a]p(\d+):(\d+)', 2) AS INTEGER) END AS point_visiting
    FROM rally_ids r
    LEFT JOIN touches t ON r.source_file = t.source_file AND r.line_no = t.line_no
    LEFT JOIN file_context c ON r.source_file = c.source_file
    LEFT JOIN roster_names n
      ON r.source_file = n.source_file AND t.side = n.side AND t.player_number = n.player_number
),
archive_plays AS (
    SELECT *,
        arg_min(CASE WHEN skill = 'Serve' THEN team END,
                CASE WHEN skill = 'Serve' THEN line_no END) OVER rally AS serving_team,
        max(CASE WHEN point THEN team END) OVER rally AS point_won_by,
        max(point_home) OVER rally AS home_team_score,
        max(point_visiting) OVER rally AS visiting_team_score
    FROM plays
    WINDOW rally AS (PARTITION BY source_file, rally_id)
),
"""


def _archive_facts_cte() -> str:
    from rallylytics.plans.live_sql import facts_ctes

    return (
        ARCHIVE_LINES_CTE + _RECORDS + _TOUCHES + _RALLY_IDS + _ARCHIVE_PLAYS
        + facts_ctes("archive_plays", "source_file", "archive_fact_rows", "source_file, match_date,")
        + """,
archive_facts AS (
    SELECT source_file, line_no, match_id, match_date, CAST(year(match_date) AS INTEGER) AS match_year,
        * EXCLUDE (source_file, line_no, match_id, match_date)
    FROM archive_fact_rows
)
"""
    )


ARCHIVE_FACTS_CTE = _archive_facts_cte()

INGEST_SCOUT_FILES_SQL = ARCHIVE_FACTS_CTE + "SELECT * FROM archive_facts"


def _over_archive(live_query: str) -> str:
    from rallylytics.plans.live_sql import LIVE_FACTS_CTE

    return ARCHIVE_FACTS_CTE + live_query[len(LIVE_FACTS_CTE):].replace("FROM live_facts", "FROM archive_facts")


def _archive_reports() -> tuple[str, str, str]:
    from rallylytics.plans import live_sql

    return (
        _over_archive(live_sql.ATTACK_REPORT_SQL),
        _over_archive(live_sql.RECEPTION_REPORT_SQL),
        _over_archive(live_sql.SERVE_REPORT_SQL),
    )


ARCHIVE_ATTACK_REPORT_SQL, ARCHIVE_RECEPTION_REPORT_SQL, ARCHIVE_SERVE_REPORT_SQL = _archive_reports()

ARCHIVE_SELECTION_LISTS_SQL = ARCHIVE_FACTS_CTE + """
SELECT DISTINCT team, opponent, team_rotation FROM archive_facts
"""

ARCHIVE_SERVE_POINTS_SQL = ARCHIVE_FACTS_CTE + """
SELECT team, match_id, player_name,
    count(*) FILTER (WHERE skill = 'Serve') AS x, count(*) FILTER (WHERE skill = 'Serve' AND bp) AS y
FROM archive_facts
WHERE team IS NOT NULL AND opponent IS NOT NULL AND team_rotation IS NOT NULL AND crunch_zone IS NOT NULL
GROUP BY ALL
"""

CRUNCH_RULE_COMPARISON_SQL = ARCHIVE_FACTS_CTE + """,
points AS (
    SELECT source_file, set_number, line_no, home_team_score AS home, visiting_team_score AS visiting
    FROM archive_plays WHERE point
),
attacks AS (
    SELECT a.source_file, a.line_no, a.team, a.grade, a.team_id = a.home_team_id AS at_home,
        a.home_team_score AS end_home, a.visiting_team_score AS end_visiting,
        coalesce(p.home, 0) AS start_home, coalesce(p.visiting, 0) AS start_visiting
    FROM archive_facts a ASOF LEFT JOIN points p
      ON a.source_file = p.source_file AND a.set_number = p.set_number AND a.line_no > p.line_no
    WHERE a.skill = 'Attack'
),
scored AS (
    SELECT team, grade, at_home, 'end' AS score_at, end_home AS home, end_visiting AS visiting FROM attacks
    UNION ALL
    SELECT team, grade, at_home, 'start', start_home, start_visiting FROM attacks
),
flagged AS (
    SELECT team, grade, score_at, 'literal' AS crunch_rule,
        (CASE WHEN at_home THEN home - visiting ELSE visiting - home END <= 3 AND home > 21)
            OR visiting > 21 AS crunch_zone
    FROM scored
    UNION ALL
    SELECT team, grade, score_at, 'symmetric', abs(home - visiting) <= 3 AND greatest(home, visiting) > 21
    FROM scored
)
SELECT team, crunch_rule, score_at, crunch_zone, count(*) AS attacks,
    count(*) FILTER (WHERE grade = '#') AS kills, count(*) FILTER (WHERE grade = '#') / count(*) AS kill_pct
FROM flagged GROUP BY ALL
"""

# Every team's spellings, with the files and live matches that have them and the player ids.
TEAM_SPELLINGS_SQL = _ROSTERS + _MATCHES[len(ARCHIVE_LINES_CTE):] + f""",
names AS (
    SELECT CASE WHEN r.side = 'home' THEN m.home_team ELSE m.visiting_team END AS team,
        r.player_name, r.player_id, 'file ' || r.source_file AS log
    FROM rosters r JOIN matches m ON r.source_file = m.source_file
    UNION ALL
    SELECT team, player_name, player_id, 'live ' || match_id FROM play_log
),
spelt AS (
    SELECT team, {_SPELLING} AS spelling, log, player_id FROM names
    WHERE team IS NOT NULL AND player_name IS NOT NULL
)
SELECT team, spelling, count(DISTINCT log) AS matches, list(DISTINCT player_id) AS ids
FROM spelt GROUP BY ALL
"""
