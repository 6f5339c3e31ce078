"""What the coaches' dashboard shows of the archive, for every team at once.

The facts are parsed and stored once; the three tables are computed from that store,
so a dashboard refresh never parses a match file again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylytics.operators.archive import archive_plays
from rallylytics.operators.crunch_rules import crunch_rule_comparison
from rallylytics.operators.player_counts import count_players, player_sketches
from rallylytics.operators.reports import (
    as_measures,
    attack_report,
    reception_report,
    serve_points,
    serve_report,
)
from rallylytics.operators.selection import select_facts, selection_choices, selection_counts
from rallylytics.operators.trend import loess
from rallylytics.plans.archive import build_archive_facts, ingest_scout_files_job
from rallylytics.plans.storage import write_table
from rallylytics.session import cut_lineage
from rallylytics.sources import scout_text as st
from rallylytics.sources import tables

REPORTS = {"attack": attack_report, "reception": reception_report, "serve": serve_report}

# Fitted values nearer to 0 than this are rounding noise.
NOISE = 1e-9


def dashboard_tables(facts: DataFrame) -> DataFrame:
    """The attack, reception and serve tables of every team from stored facts, one row per shown value.

    Each report is also stored as a table of its own.
    """
    selected = select_facts(facts, None)
    shown = [
        as_measures(write_table(report(selected, by=("team",)), f"{name}_report"), name)
        for name, report in REPORTS.items()
    ]
    return reduce(DataFrame.unionByName, shown)


def archive_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard_tables(ingest_scout_files_job(spark, tables_dir))


def dashboard_selection_counts_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store (in ``path``) the counts that answer every selection of the dashboard, most selective column first."""
    counts = selection_counts(build_archive_facts(spark, tables_dir))
    return write_table(counts, "selection_counts", sort_by=("team", "opponent", "match_id"), path=path)


def players_by_month_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Matches and players of each team per calendar month, from sketches stored (in ``path``) for each match."""
    sketches = player_sketches(build_archive_facts(spark, tables_dir))
    stored = write_table(sketches, "player_sketches", sort_by=("match_date",), path=path)
    return count_players(stored, "team", F.trunc("match_date", "month").alias("month"))


def archive_selection_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection_choices(build_archive_facts(spark, tables_dir))


def archive_serve_plot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points (serves and break points per match and player) and trend curve of every team."""
    points = cut_lineage(serve_points(select_facts(build_archive_facts(spark, tables_dir), None), by=("team",)))
    curve = loess(points, "serve_attempts", "serve_break_points", by=("team",))
    nothing = F.lit(None)
    return points.select(
        "team",
        F.lit("point").alias("layer"),
        "match_id",
        "player_name",
        nothing.cast("int").alias("grid_index"),
        F.col("serve_attempts").cast("double").alias("x"),
        F.col("serve_break_points").cast("double").alias("y"),
    ).unionByName(
        curve.select(
            "team",
            F.lit("curve").alias("layer"),
            nothing.cast("string").alias("match_id"),
            nothing.cast("string").alias("player_name"),
            "grid_index",
            "x",
            F.when(F.abs("fitted") < NOISE, 0.0).otherwise(F.col("fitted")).alias("y"),
        )
    )


def crunch_rule_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    uploads = st.by_file(tables.scout_files(spark, tables_dir))
    return crunch_rule_comparison(archive_plays(st.lines(uploads)))
