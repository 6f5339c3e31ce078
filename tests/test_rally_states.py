"""Win chances by possession, recurring patterns and limits of rates, against plain versions over all rallies."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from table_compare import rows_of

from rallylytics.operators.possessions import possession_win_chances
from rallylytics.operators.rally_patterns import rally_patterns
from rallylytics.operators.rate_intervals import MATCHES_PER_PART, rates_per_match, team_rate_intervals
from rallylytics.plans import live


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def log(spark, request):
    return live.build_current_log(spark, request.getfixturevalue(request.param)).cache()


def plain_rallies(log):
    """``winner, server, [(team, touch)]`` of every rally with a known winner."""
    rows = log.select("match_id", "line_no", "point", "point_won_by", "serving_team", "team", "skill", "evaluation_code").collect()
    rallies, touches, match = [], [], None
    for r in sorted(rows, key=lambda r: (r.match_id, r.line_no)):
        if r.match_id != match:
            touches, match = [], r.match_id
        if r.skill is not None and r.team is not None:
            touches.append((r.team, r.skill + (r.evaluation_code or "")))
        if r.point:
            rallies.append((r.point_won_by, r.serving_team, touches))
            touches = []
    return [r for r in rallies if r[0] is not None]


def test_possession_chances_solve_their_definition(log):
    following, states = defaultdict(list), Counter()
    for winner, _, touches in plain_rallies(log):
        state, own = (), []
        for i, (team, touch) in enumerate(touches):
            state = (*state, touch) if i and touches[i - 1][0] == team else (touch,)
            own.append((team, state))
        for i, (team, state) in enumerate(own):
            states[state] += 1
            following[state].append((*own[i + 1], team) if i + 1 < len(own) else float(team == winner))
    found = {tuple(r.state): r for r in possession_win_chances(log).collect()}
    assert {s: r.touches for s, r in found.items()} == states
    for state, nexts in following.items():
        values = [n if isinstance(n, float) else found[n[1]].win_chance if n[0] == n[2] else 1 - found[n[1]].win_chance for n in nexts]
        assert found[state].win_chance == pytest.approx(np.mean(values), abs=1e-9)


def test_patterns_equal_a_plain_count(log):
    sequences = [([f"{'S' if team == server else 'R'} {touch}" for team, touch in touches], winner != server)
                 for winner, server, touches in plain_rallies(log) if server is not None]
    least = max(20, -(-len(sequences) // 100))

    def grow(prefix, places):
        """``places``: rallies that show the prefix, and where it ends at the earliest."""
        after = defaultdict(dict)
        for rally, end in places.items():
            for i in range(end + 1, len(sequences[rally][0])):
                after[sequences[rally][0][i]].setdefault(rally, i)
        for item, own in after.items():
            if len(own) >= least:
                if prefix:
                    yield (*prefix, item), len(own), sum(sequences[r][1] for r in own)
                yield from grow((*prefix, item), own)

    expected = sorted(grow((), dict.fromkeys(range(len(sequences)), -1)))
    found = rally_patterns(log).collect()
    assert sorted((tuple(r.pattern), r.rallies, r.side_outs) for r in found) == expected and len(expected) > 20
    assert all(r.so_pct == r.side_outs / r.rallies for r in found)


def made_up_points(spark, matches):
    """Points of invented matches: A receives ten rallies a match and wins as many as said; it never serves."""
    rows = [(f"m{m}", "Point", "B", "A", i >= won, i < won) for m, won in enumerate(matches) for i in range(10)]
    return spark.createDataFrame(rows, "match_id string, skill string, serving_team string, reception_team string, bp boolean, so boolean")


def test_limits_of_rates(spark):
    won = [3, 5, 7, 9] * 5
    found = {r.team: r for r in team_rate_intervals(made_up_points(spark, won)).collect()}
    drawn = np.random.default_rng(0).choice(won, (100_000, len(won))).mean(1) / 10
    drawn = drawn.round(9)
    a, b = found["A"], found["B"]
    assert (a.matches, a.so_pct, a.bp_pct, a.bp_low, a.bp_high) == (20, pytest.approx(0.6), None, None, None)
    assert (drawn < a.so_low).mean() <= 0.04 and (drawn <= a.so_low).mean() >= 0.01
    assert (drawn > a.so_high).mean() <= 0.04 and (drawn >= a.so_high).mean() >= 0.01
    assert b.so_pct is None and b.bp_low < b.bp_pct < b.bp_high
    one = team_rate_intervals(made_up_points(spark, [7])).where("team = 'A'").first()
    assert one.so_low == one.so_high == one.so_pct == 0.7


def test_limits_repeat_and_hold_for_many_matches(spark):
    points = made_up_points(spark, [2, 8] * (MATCHES_PER_PART + 50))
    once, again = team_rate_intervals(points), team_rate_intervals(points.repartition(5))
    assert rows_of(once.toPandas(), once.columns) == rows_of(again.toPandas(), once.columns)
    a = once.where("team = 'A'").first()
    width = 2 * 1.96 * 0.3 / np.sqrt(a.matches)
    assert a.so_low < 0.5 < a.so_high and a.so_high - a.so_low == pytest.approx(width, rel=0.1)
    assert rates_per_match(points).count() == 2 * a.matches
