"""Results do not depend on the partition count or on the order the inputs arrive in."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_compare import rows_of
from rallylytics.__main__ import available_jobs
from rallylytics.operators.archive import archive_facts
from rallylytics.plans import live
from rallylytics.sources import scout_text as st
from rallylytics.sources import tables


def _with_partitions(spark, n, build):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        frame = build().toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    return frame


def test_archive_facts_ignore_partitioning_and_file_order(spark, odd_dir):
    aliases = tables.player_aliases(spark, odd_dir)
    uploads = tables.scout_files(spark, odd_dir)
    one = _with_partitions(spark, 1, lambda: archive_facts(st.lines(uploads), aliases))
    many = _with_partitions(
        spark, 11, lambda: archive_facts(st.lines(uploads.orderBy(F.col("source_file").desc())), aliases)
    )
    assert rows_of(one, one.columns) == rows_of(many, one.columns)


def test_live_report_ignores_partitioning(spark, odd_dir):
    one = _with_partitions(spark, 1, lambda: live.attack_report_by_team_job(spark, odd_dir))
    many = _with_partitions(spark, 13, lambda: live.attack_report_by_team_job(spark, odd_dir))
    assert rows_of(one, one.columns) == rows_of(many, one.columns)


def test_command_line_lists_every_job():
    jobs = available_jobs()
    assert {"attack_report", "ingest_scout_files", "rally_outcomes", "serve_trend"} <= set(jobs)
