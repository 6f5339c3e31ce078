"""Parse archived match files (scouting text) into typed tables.

A match file is UTF-8 text in sections that start with a header line ``[3NAME]``;
fields are ``;``-separated. Each file arrives as one row ``(source_file, value)``,
so all lines of a file are produced inside one task: a file is at most a few
hundred kilobytes, which bounds every per-file step.

Text rules: a leading byte-order mark is dropped, CRLF or LF ends a line, a final
line end does not add an empty line, lines are numbered from 1, fields are trimmed
of spaces, and a field read as a number is null when it is empty or not a number.
Malformed fields become nulls; they never fail the job.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylytics.functions.codes import record_kind, touch_columns

# The place before a header line, and the header that a section starts with.
BEFORE_HEADER = r"(?dm)^(?= *\[3[A-Za-z0-9-]+\] *\r?$)"
HEADER_AT_START = r"\A *(\[3[A-Za-z0-9-]+\]) *\r?(?:\n|\z)"

MATCH = "[3MATCH]"
TEAMS = "[3TEAMS]"
SET = "[3SET]"
PLAYERS_HOME = "[3PLAYERS-H]"
PLAYERS_VISITING = "[3PLAYERS-V]"
ATTACK_COMBINATIONS = "[3ATTACKCOMBINATION]"
SETTER_CALLS = "[3SETTERCALL]"
SCOUT = "[3SCOUT]"

# Files whose lines one task parses and sorts: about 6 MB of its memory for each file of a five-set match.
FILES_PER_TASK = 64


def by_file(scout_files: DataFrame, files: int | None = None) -> DataFrame:
    """The uploads hash-partitioned by file name, before a parse that looks at whole files.

    Windows over a file's lines then run in this partitioning, so its text moves
    once and its lines never do. Parsed lines take many times the room of the compressed
    text, so the number of partitions follows the number of files, not the size of the
    shuffled text: a task sorts the lines of about ``FILES_PER_TASK`` files in an archive
    of any size. ``files`` is the number of files if the caller knows it, else they are counted.
    """
    files = scout_files.count() if files is None else files
    at_once = min(files, scout_files.sparkSession.sparkContext.defaultParallelism)
    return scout_files.repartition(max(1, at_once, math.ceil(files / FILES_PER_TASK)), "source_file")


def sections(scout_files: DataFrame) -> DataFrame:
    """One row per section of each file: ``source_file, section, first_line, body``.

    ``body`` is the section's text from its header line on. Text before the first
    header has a null ``section``. ``first_line`` is the number of the body's first
    line in the file. Files without any text give no row.
    """
    value = F.col("value")
    text = F.when(value.startswith("\ufeff"), value.substr(F.lit(2), F.length(value))).otherwise(value)
    start = F.struct(
        F.lit(1).alias("next_line"),
        F.array().cast("array<struct<section:string,first_line:int,body:string>>").alias("found"),
    )

    def add(done: Column, body: Column) -> Column:
        section = F.struct(
            blank_as_null(F.regexp_extract(body, HEADER_AT_START, 1)).alias("section"),
            done["next_line"].alias("first_line"),
            body.alias("body"),
        )
        line_ends = F.length(body) - F.length(F.replace(body, F.lit("\n"), F.lit("")))
        return F.struct(
            (done["next_line"] + line_ends).alias("next_line"),
            F.concat(done["found"], F.array(section)).alias("found"),
        )

    found = F.aggregate(F.split(text, BEFORE_HEADER, -1), start, add, lambda done: done["found"])
    return scout_files.where(text != "").select("source_file", F.inline(found))


def lines(scout_files: DataFrame) -> DataFrame:
    """One row per line: ``source_file, line_no, section, section_row, line``.

    ``section`` is the trimmed text of the nearest header line at or before the
    line (null before the first header); ``section_row`` counts lines after that
    header (0 on the header itself). Nothing is shuffled, and a filter on
    ``section`` applies before the text is split: a job that reads rosters never
    splits a play log.
    """
    body = F.col("body")
    without_end = (
        F.when(body.endswith("\r\n"), body.substr(F.lit(1), F.length(body) - 2))
        .when(body.endswith("\n"), body.substr(F.lit(1), F.length(body) - 1))
        .otherwise(body)
    )
    return (
        sections(scout_files)
        .select(
            "source_file", "section", "first_line",
            F.posexplode(F.split(without_end, "\r?\n", -1)).alias("_pos", "line"),
        )
        .select(
            "source_file",
            (F.col("first_line") + F.col("_pos")).alias("line_no"),
            "section",
            F.when(F.col("section").isNotNull(), F.col("_pos")).alias("section_row"),
            "line",
        )
    )


def fields(line: Column) -> Column:
    """The ``;``-separated fields of a line, each trimmed of spaces."""
    return F.transform(F.split(line, ";", -1), lambda f: F.trim(f))


def field(parts: Column, number: int) -> Column:
    """Field ``number`` (from 1) as text; null when the line is shorter."""
    return F.try_element_at(parts, F.lit(number))


def int_field(parts: Column, number: int) -> Column:
    """Field ``number`` read as a number; null when missing, empty or not a number."""
    return F.nullif(field(parts, number), F.lit("")).try_cast("int")


def blank_as_null(value: Column) -> Column:
    return F.nullif(value, F.lit(""))


def section_rows(lines_df: DataFrame, *sections: str) -> DataFrame:
    """Non-empty data rows of the given sections (header lines excluded), with parsed fields."""
    rows = lines_df.where(
        F.col("section").isin(*sections)
        & (F.col("section_row") > 0)
        & (F.trim(F.col("line")) != "")
    )
    return rows if "fields" in rows.columns else rows.withColumn("fields", fields(F.col("line")))


def matches(lines_df: DataFrame) -> DataFrame:
    """One row per file with a ``[3MATCH]`` section: identity, date, season and both teams.

    One aggregation over the ``[3MATCH]`` and ``[3TEAMS]`` lines of each file.
    """
    rows = lines_df.where(F.col("section").isin(MATCH, TEAMS)).withColumn(
        "fields", fields(F.col("line"))
    )
    data_row = (F.col("section_row") > 0) & (F.trim(F.col("line")) != "")
    is_match = data_row & (F.col("section") == MATCH)
    is_team = data_row & (F.col("section") == TEAMS)
    per_file = (
        rows.groupBy("source_file")
        .agg(
            F.max(F.col("section") == MATCH).alias("has_match"),
            F.min_by(F.when(is_match, F.col("fields")), F.when(is_match, F.col("line_no"))).alias("m"),
            F.sort_array(F.collect_list(F.when(is_team, F.struct("line_no", "fields")))).alias("t"),
        )
        .where(F.col("has_match"))
    )
    home = F.try_element_at(F.col("t"), F.lit(1))["fields"]
    visiting = F.try_element_at(F.col("t"), F.lit(2))["fields"]
    return per_file.select(
        "source_file",
        blank_as_null(field(F.col("m"), 8)).alias("match_id"),
        F.try_to_date(field(F.col("m"), 1), "MM/dd/yyyy").alias("match_date"),
        field(F.col("m"), 3).alias("season"),
        blank_as_null(field(home, 1)).alias("home_team_id"),
        blank_as_null(field(home, 2)).alias("home_team"),
        int_field(home, 3).alias("home_sets_won"),
        blank_as_null(field(visiting, 1)).alias("visiting_team_id"),
        blank_as_null(field(visiting, 2)).alias("visiting_team"),
        int_field(visiting, 3).alias("visiting_sets_won"),
    )


def rosters(lines_df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per rostered player of each file and side; the name is first name, space, last name.

    ``carry`` names further columns of ``lines_df`` to keep.
    """
    rows = section_rows(lines_df, PLAYERS_HOME, PLAYERS_VISITING)
    parts = F.col("fields")
    first, last = field(parts, 11), field(parts, 10)
    return rows.select(
        "source_file",
        F.when(F.col("section") == PLAYERS_HOME, "home").otherwise("visiting").alias("side"),
        int_field(parts, 2).alias("player_number"),
        blank_as_null(field(parts, 9)).alias("player_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.concat(first, F.lit(" "), last).alias("player_name"),
        F.coalesce(field(parts, 13) == "L", F.lit(False)).alias("is_libero"),
        F.transform(F.slice(parts, 4, 5), blank_as_null).alias("starting_positions"),
        "line_no",
        *carry,
    )


def set_scores(lines_df: DataFrame) -> DataFrame:
    """Partial and final score of each played set; a set is played when its final score is present."""
    rows = section_rows(lines_df, SET)
    parts = F.col("fields")
    final = F.split(field(parts, 5), "-", -1)
    return rows.where(F.coalesce(field(parts, 5), F.lit("")) != "").select(
        "source_file",
        F.col("section_row").alias("set_number"),
        F.transform(F.slice(parts, 2, 3), blank_as_null).alias("partial_scores"),
        blank_as_null(F.try_element_at(final, F.lit(1))).try_cast("int").alias("home_score"),
        blank_as_null(F.try_element_at(final, F.lit(2))).try_cast("int").alias("visiting_score"),
    )


def code_dictionaries(lines_df: DataFrame) -> DataFrame:
    """Attack combinations (kind ``attack``) and setter calls (kind ``setter``) declared per file."""
    rows = section_rows(lines_df, ATTACK_COMBINATIONS, SETTER_CALLS)
    parts = F.col("fields")
    attack = F.col("section") == ATTACK_COMBINATIONS
    return rows.select(
        "source_file",
        F.when(attack, "attack").otherwise("setter").alias("kind"),
        field(parts, 1).alias("code"),
        F.when(attack, field(parts, 5)).otherwise(field(parts, 3)).alias("description"),
        F.when(attack, int_field(parts, 2)).alias("zone"),
        F.when(attack, field(parts, 4)).alias("tempo"),
        F.when(attack, field(parts, 9)).alias("target"),
        "line_no",
    )


def _int_run(parts: Column, start: int, count: int) -> Column:
    """Fields ``start``..``start+count-1`` as ints; null when the line does not reach them."""
    return F.when(
        F.size(parts) >= start + count - 1,
        F.transform(F.slice(parts, start, count), lambda f: blank_as_null(f).try_cast("int")),
    )


def _coordinate(parts: Column, number: int) -> Column:
    value = field(parts, number)
    return F.when(value != "-1-1", blank_as_null(value)).try_cast("int")


def _zero_as_null(value: Column) -> Column:
    return F.when(value != 0, value)


def play_records(lines_df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-empty ``[3SCOUT]`` line: the code, its kind and the typed fields.

    ``carry`` names further columns of ``lines_df`` to keep on each record.
    """
    rows = section_rows(lines_df, SCOUT)
    parts = F.col("fields")
    code = field(parts, 1)
    return rows.select(
        "source_file",
        "line_no",
        code.alias("code"),
        record_kind(code).alias("kind"),
        int_field(parts, 9).alias("set_number"),
        _zero_as_null(int_field(parts, 10)).alias("home_setter_position"),
        _zero_as_null(int_field(parts, 11)).alias("visiting_setter_position"),
        int_field(parts, 13).alias("video_time"),
        _coordinate(parts, 5).alias("start_coordinate"),
        _coordinate(parts, 6).alias("mid_coordinate"),
        _coordinate(parts, 7).alias("end_coordinate"),
        _int_run(parts, 15, 6).alias("home_lineup"),
        _int_run(parts, 21, 6).alias("visiting_lineup"),
        *carry,
    )


TOUCH_COLUMNS = (
    "side", "player_number", "skill", "skill_type", "evaluation_code", "attack_code",
    "set_code", "set_type", "start_zone", "end_zone", "end_subzone", "skill_subtype",
    "num_players_numeric", "custom_code",
)


def decode_touches(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Records of kind ``touch`` with their code expanded into typed columns.

    ``carry`` names further columns of ``records`` to keep.
    """
    decoded = touch_columns(F.col("code"))
    return records.where(F.col("kind") == "touch").select(
        "source_file", "line_no", *[decoded[c].alias(c) for c in TOUCH_COLUMNS], *carry
    )


def _context_columns(section: Column, parts: Column, window: Window | None = None) -> dict[str, Column]:
    """Aggregates that describe a file: its match row, team rows, roster entries and code lists.

    With ``window`` they are computed as window aggregates over it.
    """

    def agg(column: Column) -> Column:
        return column.over(window) if window is not None else column

    data_row = (F.col("section_row") > 0) & (F.trim(F.col("line")) != "")
    is_match = data_row & (section == MATCH)
    is_team = data_row & (section == TEAMS)
    is_player = data_row & section.isin(PLAYERS_HOME, PLAYERS_VISITING)
    roster_entry = F.struct(
        F.col("line_no"),
        F.when(section == PLAYERS_HOME, "home").otherwise("visiting").alias("side"),
        int_field(parts, 2).alias("player_number"),
        F.concat(field(parts, 11), F.lit(" "), field(parts, 10)).alias("player_name"),
    )
    is_setter_call = data_row & (section == SETTER_CALLS)
    is_attack_code = data_row & (section == ATTACK_COMBINATIONS)
    listed_code = F.struct(
        F.col("line_no"),
        F.when(is_attack_code, "attack").otherwise("setter").alias("kind"),
        field(parts, 1).alias("code"),
        F.when(is_attack_code, field(parts, 5)).otherwise(field(parts, 3)).alias("description"),
    )
    return {
        "_m": agg(F.min_by(F.when(is_match, parts), F.when(is_match, F.col("line_no")))),
        "setter_calls": agg(F.collect_set(F.when(is_setter_call, field(parts, 1)))),
        "listed_codes": F.sort_array(
            agg(F.collect_list(F.when(is_attack_code | is_setter_call, listed_code)))
        ),
        "_t": F.sort_array(
            agg(F.collect_list(F.when(is_team, F.struct(F.col("line_no"), parts.alias("fields")))))
        ),
        "roster": F.sort_array(agg(F.collect_list(F.when(is_player, roster_entry)))),
    }


def _context_fields() -> list[Column]:
    home = F.try_element_at(F.col("_t"), F.lit(1))["fields"]
    visiting = F.try_element_at(F.col("_t"), F.lit(2))["fields"]
    return [
        blank_as_null(field(F.col("_m"), 8)).alias("match_id"),
        F.try_to_date(field(F.col("_m"), 1), "MM/dd/yyyy").alias("match_date"),
        blank_as_null(field(home, 1)).alias("home_team_id"),
        blank_as_null(field(home, 2)).alias("home_team"),
        blank_as_null(field(visiting, 1)).alias("visiting_team_id"),
        blank_as_null(field(visiting, 2)).alias("visiting_team"),
    ]


def with_file_context(lines_df: DataFrame) -> DataFrame:
    """Every line with its file's match identity, teams, roster and code lists attached.

    The context is a window aggregate over each file's lines: no second scan of
    the text and no join, and no shuffle either when the files came from ``by_file``.
    """
    whole_file = Window.partitionBy("source_file")
    rows = lines_df.withColumn("fields", fields(F.col("line")))
    aggregates = _context_columns(F.col("section"), F.col("fields"), whole_file)
    rows = rows.select("*", *[c.alias(n) for n, c in aggregates.items()])
    return rows.select("*", *_context_fields()).drop("_m", "_t")


def first_match_row(text: Column) -> Column:
    """The first non-empty line after the ``[3MATCH]`` header, read from the raw text.

    A narrow expression on the file text: no split into lines, no shuffle.
    """
    row = F.regexp_extract(text, r"(?m)^ *\[3MATCH\] *\r?\n(?:[ \t]*\r?\n)*([^\r\n]*)", 1)
    return F.when(text.rlike(r"(?m)^ *\[3MATCH\] *\r?$"), row)


def match_number(text: Column) -> Column:
    """Field 8 of the first ``[3MATCH]`` row (null without one)."""
    return blank_as_null(F.trim(F.try_element_at(F.split(first_match_row(text), ";", -1), F.lit(8))))


def roster_name(roster: Column, side: Column, player_number: Column) -> Column:
    """Raw name of the first roster entry with this side and jersey; null when not rostered."""
    found = F.filter(roster, lambda e: (e["side"] == side) & (e["player_number"] == player_number))
    return F.try_element_at(found, F.lit(1))["player_name"]


def code_description(listed_codes: Column, kind: Column, code: Column) -> Column:
    """Description of a code in the file's own lists, from its first entry; null when not listed."""
    found = F.filter(listed_codes, lambda e: (e["kind"] == kind) & (e["code"] == code))
    return F.try_element_at(found, F.lit(1))["description"]
