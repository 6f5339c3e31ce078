"""Laws of the building blocks: merge of the feed, name rules, report finishing."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from table_compare import rows_of
from rallylytics.functions.names import display_name
from rallylytics.operators.current_log import current_log
from rallylytics.operators.lookups import apply_aliases
from rallylytics.operators.reports import filter_report, for_display
from rallylytics.sources import tables


def test_current_log_ignores_copies_and_order(spark, odd_dir):
    feed = tables.play_log(spark, odd_dir)
    base = current_log(feed)
    noisy = feed.unionByName(feed.sample(fraction=0.3, seed=5)).repartition(7, F.rand(3))
    assert rows_of(current_log(noisy).toPandas(), base.columns) == rows_of(base.toPandas(), base.columns)


def test_current_log_keeps_one_row_per_position(spark, odd_dir):
    merged = current_log(tables.play_log(spark, odd_dir))
    assert merged.count() == merged.select("match_id", "line_no").distinct().count()


def test_higher_revision_wins_whatever_arrives_first(spark):
    # Made-up messages: a correction (revision 2) that arrived before the original.
    rows = [
        (1, "M", 5, 1, "*03AT#", datetime(2025, 1, 1, 10, 5)),
        (2, "M", 5, 2, "*03AT-", datetime(2025, 1, 1, 10, 1)),
        (1, "M", 5, 1, "*03AT#", datetime(2025, 1, 1, 10, 5)),
        (3, "M", 6, 1, "*p01:00", datetime(2025, 1, 1, 10, 6)),
    ]
    feed = spark.createDataFrame(rows, "record_id long, match_id string, line_no int, revision int, code string, received_at timestamp")
    got = {(r["line_no"], r["code"]) for r in current_log(feed).collect()}
    assert got == {(5, "*03AT-"), (6, "*p01:00")}


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("  anna   MARIA  de vries ", "Anna Maria De Vries"),
        ("ANNE-MARIE o'neil", "Anne-Marie O'neil"),
        ("ÅSA ÇELIKÖR", "Åsa Çelikör"),
        ("jo-ann  zalardi-ÑUÑEZ", "Jo-Ann Zalardi-Ñuñez"),
        (None, None),
    ],
)
def test_display_name(spark, raw, expected):
    # Made-up names covering case, spacing, hyphens, apostrophes and accents.
    frame = spark.createDataFrame([(raw,)], "name string")
    assert frame.select(display_name(F.col("name")).alias("n")).first()["n"] == expected


def test_aliases_replace_exact_names_only(spark):
    names = spark.createDataFrame([("Vera Bene",), ("Vera Benez",), ("Vera Bene Jr",)], "player_name string")
    aliases = spark.createDataFrame([("Vera Bene", "Vera Benez")], "alias string, player_name string")
    got = sorted(r["player_name"] for r in apply_aliases(names, aliases).collect())
    assert got == ["Vera Bene Jr", "Vera Benez", "Vera Benez"]


def test_filter_report_and_display(spark):
    report = spark.createDataFrame(
        [("Hanna Ek", 10, 4, 0.5, None, 0.3), ("Ola Berg", 5, 1, 0.4, 1.0, 0.2), ("Total", 15, 5, 0.467, 1.0, 0.267)],
        "player string, attack_attempts long, fbso_attempts long, kill_pct double, fbso_kill_pct double, attack_eff double",
    )
    kept = [r["player"] for r in filter_report(report, {"player": "AN"}, {"kill_pct": (0.4, 0.6)}).collect()]
    assert kept == ["Hanna Ek"]
    shown = for_display(report).first()
    assert shown["Player"] == "Hanna Ek" and shown["Kill %"] == "50.00%" and shown["FBSO Kill %"] is None
    assert shown["Attack Eff"] == 0.3


def test_order_report_keeps_total_last(spark):
    from rallylytics.operators.reports import order_report

    report = spark.createDataFrame(
        [("Total", 9), ("Bea", 5), ("Al", 1), ("Cy", 3)], "player string, attack_attempts long"
    )
    by_name = [r["player"] for r in order_report(report).collect()]
    by_count = [r["player"] for r in order_report(report, "attack_attempts", descending=True).collect()]
    assert by_name == ["Al", "Bea", "Cy", "Total"]
    assert by_count == ["Bea", "Cy", "Al", "Total"]


def test_stored_archive_facts_read_by_year(spark, odd_dir):
    from rallylytics.plans import archive

    stored = archive.ingest_scout_files_job(spark, odd_dir)
    years = sorted({r["match_year"] for r in stored.select("match_year").distinct().collect()})
    path = stored.inputFiles()[0].split("/match_year=")[0]
    one_year = archive.read_archive_facts(spark, path, years[:1])
    assert one_year.count() == stored.where(F.col("match_year") == years[0]).count()
    assert "PartitionFilters: [isnotnull(match_year" in one_year._jdf.queryExecution().executedPlan().toString()
