"""Data checks: duplicate uploads, malformed archive files, inconsistent live scores.

Findings are rows, one per problem, ready to be written to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylytics.functions.codes import record_kind, touch_columns
from rallylytics.session import cut_lineage
from rallylytics.sources import scout_text as st


def file_digests(scout_files: DataFrame, **facts: Column) -> DataFrame:
    """``source_file, modified_at``, a digest and length of the text, and ``facts`` about each file.

    The text is read once for all of them. The narrow result is checkpointed in
    the shared folder, so later steps never come back to the text.
    """
    return cut_lineage(
        scout_files.select(
            "source_file",
            "modified_at",
            F.sha2(F.col("value"), 256).alias("_digest"),
            F.length("value").alias("_length"),
            *[column.alias(name) for name, column in facts.items()],
        )
    )


def content_copies(files: DataFrame) -> DataFrame:
    """Add ``copies`` and ``kept`` to the rows of ``file_digests``, by identical content.

    Content is identified by its SHA-256 digest and length. Copies are counted by an
    aggregation, combined map-side, so content uploaded very many times costs
    one partial row per task; the counts are joined back by content key, where
    adaptive execution splits a hot key. ``kept`` marks one file per content:
    the earliest upload, ties to the smallest name.
    """
    groups = files.groupBy("_digest", "_length").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("modified_at", "source_file")).alias("_first"),
    )
    return files.join(groups, ["_digest", "_length"]).withColumn(
        "kept", F.col("_first.source_file") == F.col("source_file")
    )


def duplicate_files(scout_files: DataFrame) -> DataFrame:
    """Non-empty files whose content was uploaded more than once, with match number and copy to keep."""
    files = file_digests(
        scout_files.where(F.col("value") != ""),
        match_number=st.match_number(F.regexp_replace("value", "^\ufeff", "")),
    )
    return content_copies(files).where(F.col("copies") > 1).select(
        "source_file", "match_number", F.col("copies").cast("bigint"), "kept"
    )


def validate_scout_files(scout_files: DataFrame) -> DataFrame:
    """One finding per problem of an archive file or record.

    Problems: ``empty``, ``no_scout_section``, ``unknown_record``, ``unknown_jersey``,
    ``undeclared_setter_call``, ``unfinished_rally`` and ``duplicate_content`` (empty
    files are copies of each other too).

    The text is read twice: once for what concerns whole files, and once for the
    parse, where every line carries its file's context (roster, declared setter
    calls) from a window over the file, each line gets the list of its problems,
    and one explode turns the lists into findings.
    """
    has_play_log = F.col("value").rlike("(?m)^\ufeff? *\\[3SCOUT\\] *\r?$")
    files = file_digests(
        scout_files,
        problem=F.when(F.col("value").rlike(r"^\s*$"), "empty").when(~has_play_log, "no_scout_section"),
    )
    null_line = F.lit(None).cast("int").alias("line_no")
    of_files = files.where(F.col("problem").isNotNull()).select("source_file", null_line, "problem")
    duplicate = content_copies(files).where(~F.col("kept")).select(
        "source_file", null_line, F.lit("duplicate_content").alias("problem")
    )

    lines_df = st.with_file_context(st.lines(st.by_file(scout_files)))
    in_scout = (F.col("section") == st.SCOUT) & (F.col("section_row") > 0) & (F.trim("line") != "")
    code = st.field(F.col("fields"), 1)
    decoded = touch_columns(code)
    whole_file = Window.partitionBy("source_file")
    marked = lines_df.select(
        "*",
        F.when(in_scout, record_kind(code)).alias("_kind"),
        code.alias("_code"),
        decoded["side"].alias("_side"),
        decoded["player_number"].alias("_jersey"),
    )
    is_touch = F.coalesce(F.col("_kind") == "touch", F.lit(False))
    marked = marked.withColumn(
        "_last_point", F.max(F.when(F.col("_kind") == "point", F.col("line_no"))).over(whole_file)
    )
    after_last_point = is_touch & (F.col("line_no") > F.coalesce(F.col("_last_point"), F.lit(0)))
    marked = marked.withColumn(
        "_first_unfinished", F.min(F.when(after_last_point, F.col("line_no"))).over(whole_file)
    )
    rostered = F.exists(
        F.col("roster"),
        lambda e: (e["side"] == F.col("_side")) & (e["player_number"] == F.col("_jersey")),
    )
    call = F.substring(F.col("_code"), 7, 2)
    undeclared = (
        is_touch
        & (F.substring(F.col("_code"), 4, 1) == "E")
        & (call != "~~")
        & ~F.array_contains(F.col("setter_calls"), call)
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("_kind") == "other", F.lit("unknown_record")),
            F.when(is_touch & ~F.coalesce(rostered, F.lit(False)), F.lit("unknown_jersey")),
            F.when(undeclared, F.lit("undeclared_setter_call")),
            F.when(F.col("line_no") == F.col("_first_unfinished"), F.lit("unfinished_rally")),
        )
    )
    found = marked.select("source_file", "line_no", F.explode(problems).alias("problem"))
    return of_files.unionByName(found).unionByName(duplicate)
