"""The penalised model against its own definition: at the solution, the stated sum has no slope."""

from __future__ import annotations

import numpy as np
import pandas as pd

from rallylytics.operators.adjusted_rates import ATTACK_CONTEXT
from rallylytics.operators.logit_effects import fit_effects
from rallylytics.plans import analytics, live


def slope_of_the_sum(rows: pd.DataFrame, columns, constant: float, effects: pd.DataFrame) -> np.ndarray:
    """Derivatives by the constant and by every value's number, from one row for each outcome."""
    number = {(e.column, e.value if isinstance(e.value, str) else None): e.effect for e in effects.itertuples()}
    known = {c: [str(v) if v is not None else None for v in rows[c]] for c in columns}
    z = constant + sum(np.array([number[c, v] for v in known[c]]) for c in columns)
    error = 1 / (1 + np.exp(-z)) - rows["won"].to_numpy(float)
    slopes = [error.sum() + constant]
    for (column, value), effect in number.items():
        slopes.append(error[[v == value for v in known[column]]].sum() + effect)
    return np.array(slopes)


def test_the_fit_minimises_the_stated_sum(spark):
    # Made-up outcomes: values of very different weight, one that always wins, and nulls.
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"a": rng.choice(["x", "y", None], 3000, p=[0.9, 0.05, 0.05]), "b": rng.integers(0, 40, 3000)}).astype(object)
    rows["won"] = (rng.random(3000) < np.where(rows["a"] == "x", 0.7, 0.2)) | (rows["b"] == 7)
    rows = rows.where(rows.notna(), None)
    counts = spark.createDataFrame([(r.a, int(r.b), 1, int(r.won)) for r in rows.itertuples()], "a string, b int, trials long, wins long")
    constant, effects, chances = fit_effects(counts, ("a", "b"))
    assert abs(slope_of_the_sum(rows, ("a", "b"), constant, effects.toPandas())).max() < 1e-6
    assert abs(chances.toPandas()["chance"].sum() - rows["won"].sum() + constant) < 1e-6


def test_opponent_adjusted_rates(spark, sf_small):
    facts = live.build_live_facts(spark, sf_small).toPandas()
    rallies = facts[(facts.skill == "Point") & facts.serving_team.notna() & facts.reception_team.notna() & facts.so.notna()]
    rates = analytics.opponent_adjusted_rates_job(spark, sf_small).toPandas().set_index("team")
    assert set(rates.index) == set(rallies.serving_team) == set(rallies.reception_team)
    logit = lambda p: np.log(p / (1 - p))
    receive, serve = logit(rates.so_pct_adjusted), -logit(rates.bp_pct_adjusted)
    # The slope by the constant is the sum of the slopes by all reception numbers, less their penalties.
    constant = receive.sum() / (len(rates) + 1)
    z = rallies.reception_team.map(receive) + rallies.serving_team.map(serve) - constant
    error = 1 / (1 + np.exp(-z)) - rallies.so.astype(float)
    assert abs(error.sum() + constant) < 1e-5
    assert (abs(error.groupby(rallies.reception_team).sum() + receive - constant) < 1e-5).all()
    assert (abs(error.groupby(rallies.serving_team).sum() + serve - constant) < 1e-5).all()


def test_expected_kills_add_up(spark, sf_small):
    facts = live.build_live_facts(spark, sf_small).toPandas()
    attacks = facts[facts.skill == "Attack"]
    named = attacks[attacks.player_name.notna()]
    found = analytics.kills_above_expected_job(spark, sf_small).toPandas()
    assert found.attacks.sum() == len(named) and found.kills.sum() == (named.grade == "#").sum()
    assert len(ATTACK_CONTEXT) == 6 and (found.expected_kills < found.attacks).all() and (found.expected_kills > 0).all()
    assert abs(found.expected_kills.sum() - found.kills.sum()) < 0.05 * found.kills.sum()
