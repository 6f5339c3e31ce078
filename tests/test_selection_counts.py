"""Reports from stored counts equal reports from facts, for any selection and from the command line."""

from __future__ import annotations

import random

from table_compare import rows_of

from rallylytics.__main__ import REPORTS, main
from rallylytics.operators.selection import select_facts, selection_counts
from rallylytics.plans import archive, dashboard


def same(one, other):
    assert one.columns == other.columns
    assert rows_of(one.toPandas(), one.columns) == rows_of(other.toPandas(), one.columns)


def test_counts_answer_random_selections(spark, sf_small):
    facts = archive.build_archive_facts(spark, sf_small).cache()
    counts = selection_counts(facts).cache()
    teams = sorted(r[0] for r in facts.select("team").distinct().collect())
    rng = random.Random(2)
    for report in REPORTS.values():
        for _ in range(3):
            choice = [rng.sample(teams, 2), rng.choice([None, rng.sample(teams, 4)]), rng.choice([None, [1, 4, 6]]), rng.choice([None, [True], [False]])]
            same(report(select_facts(counts, *choice)), report(select_facts(facts, *choice)))
        same(report(select_facts(counts, None), by=("team",)), report(select_facts(facts, None), by=("team",)))
    assert counts.count() < facts.count() / 2


def test_reports_from_the_command_line(spark, sf_small, tmp_path, capsys):
    stored = f"{tmp_path}/counts"
    assert main(["dashboard_selection_counts", sf_small, stored]) == 0
    counts = spark.read.parquet(stored)
    team = counts.groupBy("team").count().orderBy("count", ascending=False).first()["team"]
    assert main(["report", "attack", stored, f"{tmp_path}/one", "--team", team, "--rotation", "1", "2", "--crunch", "no"]) == 0
    same(spark.read.parquet(f"{tmp_path}/one"), REPORTS["attack"](select_facts(counts, [team], None, [1, 2], [False])))
    options = ["--source", "archive", "--crunch", "yes", "--crunch-rule", "symmetric", "--score-at", "start"]
    assert main(["report", "serve", sf_small, f"{tmp_path}/all", *options]) == 0
    facts = archive.build_archive_facts(spark, sf_small, crunch_rule="symmetric", score_at="start")
    same(spark.read.parquet(f"{tmp_path}/all"), REPORTS["serve"](select_facts(facts, None, crunch=[True]), by=("team",)))
    assert main(["--list"]) == 0 and "dashboard_selection_counts" in capsys.readouterr().out


def test_counts_are_stored_once(spark, sf_small, tmp_path):
    counts = dashboard.dashboard_selection_counts_job(spark, sf_small, f"{tmp_path}/counts")
    keys = ["match_id", "team", "opponent", "team_rotation", "crunch_zone", "player_name"]
    assert counts.columns[:6] == keys and counts.select(*keys).distinct().count() == counts.count()
