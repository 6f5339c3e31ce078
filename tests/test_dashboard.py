"""The dashboard's tables, lists and plots over the archive, and the studies of single touches."""

from __future__ import annotations

import pytest
from table_compare import assert_same_rows, duckdb_frame, rows_of
from test_trend import loess_direct

from rallylytics.__main__ import main
from rallylytics.functions.metrics import as_percent
from rallylytics.operators.name_suggestions import suggest_aliases
from rallylytics.operators.rally_value import player_rally_value
from rallylytics.plans import analytics, analytics_sql, archive_sql, dashboard, live_sql
from rallylytics.plans.archive import read_archive_facts

CASES = [
    (dashboard.archive_selection_lists_job, archive_sql.ARCHIVE_SELECTION_LISTS_SQL),
    (dashboard.crunch_rule_comparison_job, archive_sql.CRUNCH_RULE_COMPARISON_SQL),
    (analytics.rotation_point_flow_by_set_job, analytics_sql.ROTATION_POINT_FLOW_BY_SET_SQL),
    (analytics.player_rally_value_job, analytics_sql.PLAYER_RALLY_VALUE_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("size", ["odd_dir", "sf_medium"])
def test_matches_checking_sql(spark, request, size, job, query):
    folder = request.getfixturevalue(size)
    assert_same_rows(job(spark, folder), query, folder)


def test_dashboard_shows_the_values_of_the_reports(spark, odd_dir):
    shown = dashboard.archive_dashboard_job(spark, odd_dir).toPandas()
    for name, query, headings in (
        ("attack", live_sql.ATTACK_REPORT_BY_TEAM_SQL,
         ["Attack Attempt", "FBSO Attempt", "Kill %", "FBSO Kill %", "Attack Eff"]),
        ("reception", live_sql.RECEPTION_REPORT_BY_TEAM_SQL,
         ["Reception Att", "Reception Err", "Reception #+", "Reception !", "Reception -", "Reception =",
          "Reception /", "mod SO%"]),
        ("serve", live_sql.SERVE_REPORT_BY_TEAM_SQL,
         ["Serve Attempt", "Serve Error", "Serve Ace", "ps", "PS%"]),
    ):
        report = duckdb_frame(archive_sql._over_archive(query), odd_dir)
        report.columns = ["team", "player", *headings]
        expected = report.melt(["team", "player"], var_name="heading", value_name="value")
        expected["value"] = expected["value"].astype(float)
        got = shown[shown["report"] == name]
        columns = ["team", "player", "heading", "value"]
        assert rows_of(got, columns) == rows_of(expected, columns)
        assert (got["percent"].notna() == (got["heading"].str.endswith("%") & got["value"].notna())).all()


def test_reports_start_from_facts_stored_by_the_command_line(spark, odd_dir, tmp_path):
    store = tmp_path / "facts"
    assert main(["ingest_scout_files", odd_dir, str(store)]) == 0
    assert list(store.glob("match_year=*"))
    stored = dashboard.dashboard_tables(read_archive_facts(spark, str(store))).toPandas()
    parsed = dashboard.archive_dashboard_job(spark, odd_dir).toPandas()
    assert rows_of(stored, parsed.columns) == rows_of(parsed, parsed.columns)


def test_percentages_round_exact_halves_up(spark):
    rates = spark.createDataFrame([(1 / 160,), (0.417,), (1.0,), (0.0,), (None,)], "rate double")
    assert [r[0] for r in rates.select(as_percent(rates.rate)).collect()] == ["0.63%", "41.70%", "100.00%", "0.00%", None]


def test_serve_plot_has_every_teams_points_and_curve(spark, odd_dir):
    plot = dashboard.archive_serve_plot_job(spark, odd_dir).toPandas()
    points = duckdb_frame(archive_sql.ARCHIVE_SERVE_POINTS_SQL, odd_dir)
    columns = ["team", "match_id", "player_name", "x", "y"]
    points[["x", "y"]] = points[["x", "y"]].astype(float)
    assert rows_of(plot[plot["layer"] == "point"], columns) == rows_of(points, columns)
    curves = plot[plot["layer"] == "curve"]
    assert set(curves["team"]) == set(points["team"])
    for team, own in points.groupby("team"):
        curve = curves[curves["team"] == team].sort_values("grid_index")
        expected = loess_direct(own["x"], own["y"])
        assert list(curve["grid_index"]) == list(range(80))
        for x, y, (_, x0, _, fitted) in zip(curve["x"], curve["y"], expected):
            assert x == pytest.approx(x0)
            assert (y != y) if fitted is None else y == pytest.approx(fitted, abs=1e-6)


def test_touch_values_worked_by_hand(spark):
    # Made-up rallies. A serves and B receives; A wins the first rally, B the second.
    rows = [
        ("m", 1, "A", "ann lee", "Serve", "-", False, None),
        ("m", 2, "B", "bo ray", "Reception", "+", False, None),
        ("m", 3, "A", None, None, None, True, "A"),
        ("m", 4, "A", "Ann  Lee", "Serve", "-", False, None),
        ("m", 5, "B", "Cy Fox", "Attack", "#", False, None),
        ("m", 6, "B", None, None, None, True, "B"),
        ("m", 7, "A", "Ann Lee", "Serve", "=", False, None),
    ]
    log = spark.createDataFrame(
        rows,
        "match_id string, line_no int, team string, player_name string, skill string,"
        " evaluation_code string, point boolean, point_won_by string",
    )
    got = {r["player_name"]: tuple(r)[2:] for r in player_rally_value(log, None).collect()}
    # A serve like these wins half of the rallies, the reception none, the attack all.
    assert got == {"Ann Lee": (2, 0.0, 0.0), "Bo Ray": (1, -0.5, -0.5), "Cy Fox": (1, 0.5, 0.5)}


def test_alias_suggestions_equal_comparing_all_names(spark, odd_dir):
    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            above, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
        return row[-1]

    found = analytics.player_alias_suggestions_job(spark, odd_dir).toPandas()
    names = duckdb_frame(archive_sql.TEAM_SPELLINGS_SQL, odd_dir)
    aliases = duckdb_frame("SELECT alias, player_name FROM player_aliases", odd_dir)
    mapped = {frozenset(pair) for pair in aliases.itertuples(index=False, name=None)}
    expected = []
    for team, own in names.groupby("team"):
        rows = sorted((n, s, {i for i in ids if i is not None}) for _, s, n, ids in own.itertuples(index=False))
        for i, (n, name, ids) in enumerate(rows):
            for m, other, other_ids in rows[i + 1:]:
                edits = distance(name, other)
                if edits <= 2:
                    shared, known = bool(ids & other_ids), frozenset((name, other)) in mapped
                    expected.append((team, name, other, edits, n, m, shared, known))
    assert expected and sorted(found.itertuples(index=False, name=None)) == sorted(expected)


def test_alias_suggestions_count_edits_in_characters(spark):
    # Made-up names, one with an accent and one of a single letter.
    files = spark.createDataFrame([], "source_file string, modified_at timestamp, value string")
    feed = spark.createDataFrame(
        [("T", "josé maré", "1", "m1"), ("T", "Jose Mare", "1", "m1"), ("T", "Jose Mare", "2", "m2"),
         ("T", "X", None, "m1"), ("T", "", None, "m1"), ("U", "Jose Mari", None, "m1"), ("T", None, "1", "m3")],
        "team string, player_name string, player_id string, match_id string",
    )
    aliases = spark.createDataFrame([("José Maré", "Jose Mare")], "alias string, player_name string")
    got = sorted(tuple(r) for r in suggest_aliases(files, feed, aliases).collect())
    assert got == [("T", "", "X", 1, 1, 1, False, False), ("T", "José Maré", "Jose Mare", 2, 1, 2, True, True)]
