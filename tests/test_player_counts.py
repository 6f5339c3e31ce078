"""Players counted from merged sketches are close to exact counts over the facts, for any period."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from rallylytics.operators.player_counts import count_players, player_sketches
from rallylytics.plans import archive, dashboard


def test_random_periods(spark, odd_dir):
    facts = archive.build_archive_facts(spark, odd_dir).select("match_id", "match_date", "team", "player_name").cache()
    sketches = player_sketches(facts).cache()
    draw = random.Random(5)
    for _ in range(6):
        start = date(2023, 9, 1) + timedelta(draw.randrange(500))
        end = start + timedelta(draw.randrange(100, 900))
        within = facts.where(F.col("match_date").between(start, end - timedelta(1)) & F.col("player_name").isNotNull())
        exact = {r.team: (r.m, r.p) for r in within.groupBy("team").agg(
            F.count_distinct(F.struct("match_id", "match_date")).alias("m"), F.count_distinct("player_name").alias("p")).collect()}
        found = {r.team: (r.matches, r.players) for r in count_players(sketches, "team", start=start, end=end).collect()}
        assert found == {team: (m, pytest.approx(p, rel=0.05)) for team, (m, p) in exact.items()}


def test_many_players_shared_by_matches(spark):
    """Made-up facts: 40 matches of 1,000 players each, every player in two of them; one match has no date."""
    rows = spark.range(40_000).select(
        (F.col("id") % 40).cast("string").alias("match_id"), F.lit("A").alias("team"),
        F.when(F.col("id") % 40 > 0, F.lit(date(2024, 1, 1))).alias("match_date"),
        (F.col("id") % 20_000).cast("string").alias("player_name"))
    sketches = player_sketches(rows.unionByName(rows.limit(10).withColumn("player_name", F.lit(None).cast("string"))))
    everyone = count_players(sketches).first()
    assert everyone.matches == 40 and everyone.players == pytest.approx(20_000, rel=0.05)
    assert count_players(sketches, "team", start=date(2024, 1, 1)).first().matches == 39
    assert count_players(sketches, "team", end=date(2024, 1, 1)).count() == 0


def test_monthly_job(spark, odd_dir):
    facts = archive.build_archive_facts(spark, odd_dir).where("player_name is not null")
    exact = facts.groupBy("team", F.trunc("match_date", "month").alias("month")).agg(F.count_distinct("player_name").alias("p"))
    found = {(r.team, r.month): r.players for r in dashboard.players_by_month_job(spark, odd_dir).collect()}
    assert found == {(r.team, r.month): pytest.approx(r.p, rel=0.05) for r in exact.collect()} and len(found) > 10
