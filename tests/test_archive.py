"""Archive jobs against SQL that parses the same file text independently."""

from __future__ import annotations

import pytest

from table_compare import assert_same_rows
from rallylytics.plans import archive as jobs
from rallylytics.plans import archive_sql as sql
from rallylytics.sources import scout_text

CASES = [
    (jobs.section_lines_job, sql.SECTION_LINES_SQL),
    (jobs.parse_matches_job, sql.PARSE_MATCHES_SQL),
    (jobs.parse_rosters_job, sql.PARSE_ROSTERS_SQL),
    (jobs.parse_set_scores_job, sql.PARSE_SET_SCORES_SQL),
    (jobs.parse_code_dictionaries_job, sql.PARSE_CODE_DICTIONARIES_SQL),
    (jobs.parse_play_records_job, sql.PARSE_PLAY_RECORDS_SQL),
    (jobs.decode_touch_codes_job, sql.DECODE_TOUCH_CODES_SQL),
    (jobs.file_rally_ids_job, sql.FILE_RALLY_IDS_SQL),
    (jobs.code_descriptions_job, sql.CODE_DESCRIPTIONS_SQL),
    (jobs.player_id_spellings_job, sql.PLAYER_ID_SPELLINGS_SQL),
    (jobs.archive_season_summary_job, sql.ARCHIVE_SEASON_SUMMARY_SQL),
    (jobs.duplicate_files_job, sql.DUPLICATE_FILES_SQL),
    (jobs.ingest_scout_files_job, sql.INGEST_SCOUT_FILES_SQL),
    (jobs.archive_attack_report_job, sql.ARCHIVE_ATTACK_REPORT_SQL),
    (jobs.archive_reception_report_job, sql.ARCHIVE_RECEPTION_REPORT_SQL),
    (jobs.archive_serve_report_job, sql.ARCHIVE_SERVE_REPORT_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,query", CASES, ids=IDS)
def test_matches_checking_sql_odd(spark, odd_dir, job, query):
    assert_same_rows(job(spark, odd_dir), query, odd_dir)


@pytest.mark.parametrize("job,query", CASES, ids=IDS)
def test_matches_checking_sql_medium(spark, sf_medium, job, query):
    assert_same_rows(job(spark, sf_medium), query, sf_medium)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [jobs.section_lines_job, jobs.parse_rosters_job, jobs.parse_set_scores_job, jobs.parse_code_dictionaries_job,
     jobs.parse_play_records_job, jobs.decode_touch_codes_job],
)
def test_parsing_lines_moves_no_data(spark, sf_small, job):
    assert "Exchange" not in _plan(job(spark, sf_small))


@pytest.mark.parametrize("job", [jobs.parse_matches_job, jobs.code_descriptions_job, jobs.archive_attack_report_job])
def test_archive_text_is_scanned_once(spark, sf_small, job):
    assert _plan(job(spark, sf_small)).count("scout_files.parquet") == 1


def test_lines_keep_their_numbers_and_sections(spark):
    # Made-up text: a line before the first header, mixed line ends, an empty last line.
    text = "\ufeffnote\r\n [3MATCH] \r\na;b\n\n[3SCOUT]\nx [3SET]\n\n"
    files = spark.createDataFrame([("f", text)], "source_file string, value string")
    got = [tuple(r)[1:] for r in scout_text.lines(files).orderBy("line_no").collect()]
    assert got == [
        (1, None, None, "note"),
        (2, "[3MATCH]", 0, " [3MATCH] "),
        (3, "[3MATCH]", 1, "a;b"),
        (4, "[3MATCH]", 2, ""),
        (5, "[3SCOUT]", 0, "[3SCOUT]"),
        (6, "[3SCOUT]", 1, "x [3SET]"),
        (7, "[3SCOUT]", 2, ""),
    ]
