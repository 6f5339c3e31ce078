"""Per-player attack, reception and serve reports with a ``Total`` row.

Each report counts per player first and then rolls these counts up over ``(*by,
player_name)``, which adds the team total. A team that owns a large share of the rows
only sends partial counts. Totals are sums of counts; ratios are
computed after the rollup, so a total ratio is a ratio of sums. The rows may be facts
or counts stored before (``selection_counts``); both give the same reports.

The reports differ in when unnamed players leave: the attack report drops them
before the total, the reception and serve reports after it (their ``Total`` can
exceed the visible rows).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylytics.functions.metrics import as_percent, count_where, ratio, round_half_even

TOTAL = "Total"


# What is counted, and which facts count.
COUNTS = {
    "attack_attempts": "skill = 'Attack'",
    "kills": "skill = 'Attack' AND grade = '#'",
    "attack_errors": "skill = 'Attack' AND grade IN ('=', '/')",
    "fbso_attempts": "fbso = 'attack'",
    "fbso_kills": "fbso = 'attack' AND grade = '#'",
    "reception_attempts": "skill = 'Reception'",
    "reception_errors": "skill = 'Reception' AND grade = '='",
    "reception_positive": "skill = 'Reception' AND grade IN ('#', '+')",
    "reception_ok": "skill = 'Reception' AND grade = '!'",
    "reception_negative": "skill = 'Reception' AND grade = '-'",
    "reception_overpass": "skill = 'Reception' AND grade = '/'",
    "side_outs": "skill = 'Reception' AND so",
    "serve_attempts": "skill = 'Serve'",
    "serve_errors": "skill = 'Serve' AND grade = '='",
    "serve_aces": "skill = 'Serve' AND grade = '#'",
    "ps": "skill = 'Serve' AND bp",
}


def count_of(rows: DataFrame, name: str) -> Column:
    """The count ``name`` of a group: of facts, or summed up where ``rows`` already holds counts."""
    return (F.sum(name) if name in rows.columns else count_where(F.expr(COUNTS[name]))).alias(name)


# Column headings shown to users, keyed by the report's column names.
DISPLAY_NAMES = {
    "player": "Player",
    "attack_attempts": "Attack Attempt",
    "fbso_attempts": "FBSO Attempt",
    "kill_pct": "Kill %",
    "fbso_kill_pct": "FBSO Kill %",
    "attack_eff": "Attack Eff",
    "reception_attempts": "Reception Att",
    "reception_errors": "Reception Err",
    "reception_positive": "Reception #+",
    "reception_ok": "Reception !",
    "reception_negative": "Reception -",
    "reception_aced": "Reception =",
    "reception_overpass": "Reception /",
    "mod_so_pct": "mod SO%",
    "serve_attempts": "Serve Attempt",
    "serve_errors": "Serve Error",
    "serve_aces": "Serve Ace",
    "ps": "ps",
    "ps_pct": "PS%",
    "serve_break_points": "Serve Break Point",
}

# Rates shown as percentages in the display form (attack efficiency stays a number).
PERCENT_COLUMNS = ("kill_pct", "fbso_kill_pct", "mod_so_pct", "ps_pct")


def _with_totals(selected: DataFrame, by: Sequence[str], counts: Sequence[str], names_before_total: bool) -> DataFrame:
    """Counts per ``(*by, player_name)`` plus one total per ``by`` group, marked ``Total``.

    Players are counted first, so only their counts are copied for the totals.
    """
    rows = selected.where(F.col("player_name").isNotNull()) if names_before_total else selected
    players = rows.groupBy(*by, "player_name").agg(*[count_of(rows, name) for name in counts])
    groupings = [F.grouping(b).alias(f"_group_{b}") for b in by]
    rolled = players.rollup(*by, "player_name").agg(
        *[F.sum(name).alias(name) for name in counts], F.grouping("player_name").alias("_is_total"), *groupings
    )
    for b in by:
        rolled = rolled.where(F.col(f"_group_{b}") == 0).drop(f"_group_{b}")
    return rolled.withColumn(
        "player", F.when(F.col("_is_total") == 1, F.lit(TOTAL)).otherwise(F.col("player_name"))
    )


def _finish(report: DataFrame, by: Sequence[str], columns: Sequence[str], attempts: str) -> DataFrame:
    return (
        report.where(F.col("player").isNotNull() & (F.col(attempts) != 0))
        .orderBy(*by, "_is_total", "player")
        .select(*by, *columns)
    )


def attack_report(selected: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attempts, first-ball attempts, kill rate, first-ball kill rate and efficiency per player.

    Ratios are rounded to 3 decimals, halves to even; a player with no first-ball
    attempt has a null first-ball kill rate.
    """
    counts = ["attack_attempts", "kills", "attack_errors", "fbso_attempts", "fbso_kills"]
    report = _with_totals(selected, by, counts, names_before_total=True)
    report = (
        report.withColumn("kill_pct", round_half_even(ratio(F.col("kills"), F.col("attack_attempts"))))
        .withColumn(
            "fbso_kill_pct", round_half_even(ratio(F.col("fbso_kills"), F.col("fbso_attempts")))
        )
        .withColumn(
            "attack_eff",
            round_half_even(ratio(F.col("kills") - F.col("attack_errors"), F.col("attack_attempts"))),
        )
    )
    columns = ["player", "attack_attempts", "fbso_attempts", "kill_pct", "fbso_kill_pct", "attack_eff"]
    return _finish(report, by, columns, "attack_attempts")


def reception_report(selected: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Reception grade counts and side-out rate after reception per player."""
    counts = [
        "reception_attempts", "reception_errors", "reception_positive", "reception_ok", "reception_negative",
        "reception_overpass", "side_outs",
    ]
    report = _with_totals(selected, by, counts, names_before_total=False)
    report = report.withColumn("reception_aced", F.col("reception_errors"))
    report = report.withColumn("mod_so_pct", ratio(F.col("side_outs"), F.col("reception_attempts")))
    columns = [
        "player", "reception_attempts", "reception_errors", "reception_positive", "reception_ok",
        "reception_negative", "reception_aced", "reception_overpass", "mod_so_pct",
    ]
    return _finish(report, by, columns, "reception_attempts")


def serve_report(selected: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Serve attempts, errors, aces, break points won on serve and break-point rate per player."""
    counts = ["serve_attempts", "serve_errors", "serve_aces", "ps"]
    report = _with_totals(selected, by, counts, names_before_total=False)
    report = report.withColumn("ps_pct", ratio(F.col("ps"), F.col("serve_attempts")))
    columns = ["player", "serve_attempts", "serve_errors", "serve_aces", "ps", "ps_pct"]
    return _finish(report, by, columns, "serve_attempts")


def serve_points(selected: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Serves and break points on serve per match and player: the points of the serve trend.

    Every selected ``(match_id, player_name)`` group appears, the unnamed group and
    players who never served included (they sit at 0, 0).
    """
    return selected.groupBy(*by, "match_id", "player_name").agg(
        count_of(selected, "ps").alias("serve_break_points"),
        count_of(selected, "serve_attempts"),
    )


def filter_report(
    report: DataFrame,
    text: Mapping[str, str] | None = None,
    ranges: Mapping[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Filter a finished report by column: case-insensitive text search and inclusive ranges.

    Totals are left as they are; rows with a null in a ranged column fail.
    """
    for column, needle in (text or {}).items():
        report = report.where(F.lower(F.col(column)).contains(needle.lower()))
    for column, (low, high) in (ranges or {}).items():
        report = report.where(F.col(column).between(low, high))
    return report


def order_report(report: DataFrame, column: str | None = None, descending: bool = False) -> DataFrame:
    """Players ordered by ``column`` (by name when not given), the ``Total`` row last."""
    is_total = (F.col("player") == TOTAL).cast("int")
    key = F.col(column or "player")
    key = key.desc_nulls_last() if descending else key.asc_nulls_last()
    return report.orderBy(is_total, key, F.col("player"))


def for_display(report: DataFrame) -> DataFrame:
    """Show rates as percentages and rename columns to their headings."""
    for column in PERCENT_COLUMNS:
        if column in report.columns:
            report = report.withColumn(column, as_percent(F.col(column)))
    return report.withColumnsRenamed({c: DISPLAY_NAMES[c] for c in report.columns if c in DISPLAY_NAMES})


def as_measures(report: DataFrame, name: str) -> DataFrame:
    """A by-team report with one row per shown value: its heading, the number, and its percentage if it is a rate."""
    measures = [
        F.struct(
            F.lit(DISPLAY_NAMES[column]).alias("heading"),
            F.col(column).cast("double").alias("value"),
            (as_percent(F.col(column)) if column in PERCENT_COLUMNS else F.lit(None).cast("string")).alias("percent"),
        )
        for column in report.columns
        if column not in ("team", "player")
    ]
    return report.select(F.lit(name).alias("report"), "team", "player", F.inline(F.array(*measures)))
