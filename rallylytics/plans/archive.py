"""Jobs over the archive of uploaded match files (``scout_files``).

Each job is a function of ``(spark, tables_dir)`` returning a DataFrame. The
load job (``ingest_scout_files_job``) parses every file into the fact table and
stores it partitioned by match year; the other jobs expose the intermediate
tables of that parse, archive reports, and data checks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylytics.operators.archive import archive_facts
from rallylytics.operators.court_effect import player_on_court_effect
from rallylytics.operators.identity import id_spellings, identity_clusters
from rallylytics.operators.quality import duplicate_files, validate_scout_files
from rallylytics.operators.rally import with_rally_ids
from rallylytics.operators.reports import attack_report, reception_report, serve_report
from rallylytics.operators.selection import select_facts
from rallylytics.plans.live import DEFAULT_TEAM
from rallylytics.plans.storage import write_table
from rallylytics.sources import scout_text as st
from rallylytics.sources import tables


def archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.lines(tables.scout_files(spark, tables_dir))


def section_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every archived file, numbered and tagged with its section."""
    return archive_lines(spark, tables_dir).select("source_file", "line_no", "section", "line")


def parse_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.matches(archive_lines(spark, tables_dir))


def parse_rosters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.rosters(archive_lines(spark, tables_dir)).drop("line_no")


def parse_set_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.set_scores(archive_lines(spark, tables_dir))


def parse_code_dictionaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.code_dictionaries(archive_lines(spark, tables_dir)).drop("line_no")


def parse_play_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.play_records(archive_lines(spark, tables_dir))


def decode_touch_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.decode_touches(st.play_records(archive_lines(spark, tables_dir)))


def file_rally_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = st.play_records(archive_lines(spark, tables_dir))
    return with_rally_ids(records, "source_file", F.col("kind") == "point").select(
        "source_file", "line_no", "rally_id"
    )


def code_descriptions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attack combinations and setter calls of attacks and sets, described from the file's own lists."""
    uploads = st.by_file(tables.scout_files(spark, tables_dir))
    records = st.play_records(st.with_file_context(st.lines(uploads)), carry=("listed_codes",))
    coded = st.decode_touches(records, carry=("listed_codes",)).select(
        "source_file",
        "line_no",
        "skill",
        F.when(F.col("skill") == "Attack", F.col("attack_code"))
        .when(F.col("skill") == "Set", F.col("set_code"))
        .alias("code"),
        "listed_codes",
    )
    kind = F.when(F.col("skill") == "Attack", "attack").otherwise("setter")
    return coded.where(F.col("code").isNotNull()).select(
        "source_file",
        "line_no",
        "skill",
        "code",
        st.code_description(F.col("listed_codes"), kind, F.col("code")).alias("description"),
    )


def player_id_spellings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return id_spellings(st.rosters(archive_lines(spark, tables_dir)))


def player_identity_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity_clusters(st.rosters(archive_lines(spark, tables_dir)))


def build_archive_facts(
    spark: SparkSession, tables_dir: str, teams: list[str] | None = None,
    crunch_rule: str = "literal", score_at: str = "end",
) -> DataFrame:
    """Archive facts; with ``teams``, only files that can involve those teams are parsed.

    A file's teams are names written in its text, so a file whose text does not
    contain a team's name cannot have that team; skipping such files before the
    parse keeps every fact of the teams' matches and saves most of the work.
    """
    uploads = tables.scout_files(spark, tables_dir)
    files = uploads.count()  # before the filter, so that counting reads no text
    if teams:
        mentions = [F.col("value").contains(team) for team in teams]
        uploads = uploads.where(reduce(lambda a, b: a | b, mentions))
    aliases = tables.player_aliases(spark, tables_dir)
    return archive_facts(st.lines(st.by_file(uploads, files)), aliases, crunch_rule, score_at)


def ingest_scout_files_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Parse every archived file into facts and store them (in ``path``) partitioned by match year."""
    return write_table(
        build_archive_facts(spark, tables_dir), "archive_facts", ("match_year",), ("team", "source_file"), path
    )


def read_archive_facts(spark: SparkSession, path: str, years: list[int] | None = None) -> DataFrame:
    """Stored archive facts; with ``years``, only those match-year folders are read."""
    facts = spark.read.parquet(path)
    return facts.where(F.col("match_year").isin(years)) if years else facts


def archive_attack_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default team's attack report computed from the archived files."""
    return attack_report(
        select_facts(build_archive_facts(spark, tables_dir, [DEFAULT_TEAM]), [DEFAULT_TEAM])
    )


def archive_reception_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default team's reception report computed from the archived files."""
    return reception_report(
        select_facts(build_archive_facts(spark, tables_dir, [DEFAULT_TEAM]), [DEFAULT_TEAM])
    )


def archive_serve_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default team's serve report computed from the archived files."""
    return serve_report(
        select_facts(build_archive_facts(spark, tables_dir, [DEFAULT_TEAM]), [DEFAULT_TEAM])
    )


def archive_season_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches, sets won and sets lost per team and calendar year of the archive."""
    matches = st.matches(archive_lines(spark, tables_dir)).where(F.col("match_date").isNotNull())
    sides = matches.select(
        F.year("match_date").alias("match_year"),
        F.explode(
            F.array(
                F.struct(
                    F.col("home_team").alias("team"),
                    F.col("home_sets_won").alias("won"),
                    F.col("visiting_sets_won").alias("lost"),
                ),
                F.struct(
                    F.col("visiting_team").alias("team"),
                    F.col("visiting_sets_won").alias("won"),
                    F.col("home_sets_won").alias("lost"),
                ),
            )
        ).alias("s"),
    )
    return sides.groupBy("match_year", F.col("s.team").alias("team")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.coalesce(F.col("s.won"), F.lit(0))).cast("bigint").alias("sets_won"),
        F.sum(F.coalesce(F.col("s.lost"), F.lit(0))).cast("bigint").alias("sets_lost"),
    )


def player_on_court_effect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_on_court_effect(tables.scout_files(spark, tables_dir), tables.player_aliases(spark, tables_dir))


def duplicate_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_files(tables.scout_files(spark, tables_dir))


def validate_scout_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every archived file and record; store the findings in a quarantine table."""
    return write_table(validate_scout_files(tables.scout_files(spark, tables_dir)), "scout_file_findings")
