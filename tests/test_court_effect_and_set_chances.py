"""Win rates with a player on court, and chances of winning a set, against plain versions."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_invented_match import match_text

from rallylytics.functions.names import display_name
from rallylytics.operators.court_effect import player_on_court_effect
from rallylytics.operators.lookups import apply_aliases
from rallylytics.operators.set_chances import chances_by_score
from rallylytics.plans import analytics, archive, live
from rallylytics.sources import tables


def test_on_court_effect_equals_counting_every_rally(spark, odd_dir):
    facts = archive.build_archive_facts(spark, odd_dir).where("skill = 'Point'").toPandas()
    records = archive.parse_play_records_job(spark, odd_dir).where("kind = 'point'").collect()
    lineups = {(r.source_file, r.line_no): (r.home_lineup, r.visiting_lineup) for r in records}
    roster = archive.parse_rosters_job(spark, odd_dir).withColumn("player_name", display_name(F.col("player_name")))
    jerseys = defaultdict(lambda: defaultdict(set))
    for r in apply_aliases(roster, tables.player_aliases(spark, odd_dir)).where("player_name is not null").collect():
        jerseys[r.source_file, r.side][r.player_name].add(r.player_number)
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for f in facts.itertuples():
        for side, team, lineup in zip(("home", "visiting"), (f.home_team, f.visiting_team), lineups[f.source_file, f.line_no]):
            if team is None or lineup is None:
                continue
            for name, numbers in jerseys[f.source_file, side].items():
                place = 0 if numbers & (set(lineup) - {None}) else 2
                expected[team, name][place] += 1
                expected[team, name][place + 1] += f.point_won_by == team
    found = {(r.team, r.player_name): r for r in archive.player_on_court_effect_job(spark, odd_dir).collect()}
    counts = {k: [r.rallies_on, r.won_on, r.rallies_off, r.won_off] for k, r in found.items()}
    assert counts == expected and len(expected) > 50
    for r in found.values():
        assert r.on_pct == (r.won_on / r.rallies_on if r.rallies_on else None)
        assert r.effect == (r.on_pct - r.off_pct if r.rallies_on and r.rallies_off else None)


def test_players_who_never_leave_or_enter_the_court(spark):
    """In the made-up match every rally finds three of Harbor's roster on court."""
    uploads = spark.createDataFrame([("m.dvw", datetime(2024, 3, 15), match_text())], "source_file string, modified_at timestamp, value string")
    harbor = player_on_court_effect(uploads, None).where("team = 'Harbor'").collect()
    assert {r.rallies_on + r.rallies_off for r in harbor} == {8}
    assert all(r.effect is None for r in harbor if 0 in (r.rallies_on, r.rallies_off))


@pytest.mark.parametrize("p", [0.2, 0.65])
@pytest.mark.parametrize("points", [15, 25])
def test_chances_equal_playing_on_rally_by_rally(p, points):
    """From each score, the distribution over scores and servers is carried on for 400 rallies."""
    chances = {(h, v, s): c for h, v, s, c in chances_by_score(p, points)}
    assert len(chances) == 2 * ((points + 1) ** 2 + 2)
    for start in [(0, 0, True), (points - 2, points - 1, False), (points, points - 1, False), (points - 1, points - 1, True), (-1, 3, True)]:
        open_scores, won = {start: 1.0}, 0.0
        for _ in range(400):
            following = defaultdict(float)
            for (home, visiting, serves), share in open_scores.items():
                wins = 1 - p if serves else p
                for home_wins, part in ((True, share * wins), (False, share * (1 - wins))):
                    h, v = home + home_wins, visiting + (not home_wins)
                    if max(h, v) >= points and abs(h - v) >= 2:
                        won += part * (h > v)
                    else:
                        following[h, v, home_wins] += part
            open_scores = following
        assert chances[start] == pytest.approx(won, abs=1e-9)


def test_set_chances_of_live_rallies(spark, odd_dir):
    facts = live.build_live_facts(spark, odd_dir).where("skill = 'Point'").toPandas()
    facts = facts.dropna(subset=["serving_team", "so", "home_team_score", "visiting_team_score"])
    p = (facts.so.astype(bool).sum() + 1) / (len(facts) + 2)
    tables_of = {n: {(h, v, s): c for h, v, s, c in chances_by_score(p, n)} for n in (15, 25)}

    def chance(points, home, visiting, serves):
        if max(home, visiting) >= points and abs(home - visiting) >= 2:
            return float(home > visiting)
        beyond = max(0, min(home, visiting) - points + 1)
        return tables_of[points][home - beyond, visiting - beyond, serves]

    found = {(r.match_id, r.line_no): r for r in analytics.set_win_chances_job(spark, odd_dir).collect()}
    assert len(found) == len(facts) > 500
    for f in facts.itertuples():
        row, home_won = found[f.match_id, f.line_no], f.point_won_by == f.home_team
        points, home, visiting = 15 if f.set_number == 5 else 25, int(f.home_team_score), int(f.visiting_team_score)
        before = chance(points, home - home_won, visiting - (not home_won), f.serving_team == f.home_team)
        assert (row.chance_before, row.chance_after) == pytest.approx((before, chance(points, home, visiting, home_won)))
    assert np.isin([0.0, 1.0], [r.chance_after for r in found.values()]).all()
