"""A logistic model with one number for each value of a few columns, fitted over any number of outcomes.

An outcome is a success with chance 1 / (1 + exp(-z)), where z is a constant plus the numbers
of the outcome's values. The fit minimises the sum of -ln(chance of what happened) plus half
the sum of the squares of all numbers, which has exactly one solution however rare a value is.

Outcomes are counted per combination of values first. Each Newton step is one pass over these
counts; the driver gets one sum for each pair of values that occur together, never an outcome.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rallylytics.session import cut_lineage

SMALLEST_STEP = 1e-9


def _numbered_values(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column, value, at``: every distinct value of each column, null included, numbered from 1."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]))
    distinct = counts.select(values.alias("v")).select("v.*").distinct()
    return cut_lineage(distinct.withColumn("at", F.row_number().over(Window.orderBy("column", "value"))))


def _with_numbers(counts: DataFrame, columns: Sequence[str], values: DataFrame) -> DataFrame:
    for i, column in enumerate(columns):
        own = values.where(F.col("column") == column).select(F.col("value").alias(f"_value_{i}"), F.col("at").alias(f"_at_{i}"))
        counts = counts.join(own, F.col(column).cast("string").eqNullSafe(F.col(f"_value_{i}"))).drop(f"_value_{i}")
    return cut_lineage(counts)


def _places(batch: pd.DataFrame) -> np.ndarray:
    """The places of a row's numbers: 0 for the constant, then one for each column."""
    own = [batch[c].to_numpy() for c in batch.columns if c.startswith("_at_")]
    return np.column_stack([np.zeros(len(batch), np.int64), *own])


def _sums(counts: DataFrame, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, float]:
    """Curvature (row, column, value), slope and height of the sum to minimise, without its penalty."""
    size = len(numbers)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at, trials, wins = _places(batch), batch["trials"].to_numpy(float), batch["wins"].to_numpy(float)
            z = numbers[at].sum(1)
            chance = 1 / (1 + np.exp(-z))
            width = at.shape[1]
            keys = [at[:, a] * size + at[:, b] for a in range(width) for b in range(a, width)]
            terms = [trials * chance * (1 - chance)] * len(keys)
            keys += [size * size + at[:, a] for a in range(width)] + [np.full(len(z), size * size + size)]
            terms += [trials * chance - wins] * width + [np.logaddexp(0, -z) * wins + np.logaddexp(0, z) * (trials - wins)]
            key, place = np.unique(np.concatenate(keys), return_inverse=True)
            yield pd.DataFrame({"key": key, "term": np.bincount(place, np.concatenate(terms))})

    found = counts.mapInPandas(add_up, "key long, term double").groupBy("key").agg(F.sum("term").alias("term")).toPandas()
    key, term = found["key"].to_numpy(np.int64), found["term"].to_numpy(float)
    pairs = key < size * size
    slope = np.zeros(size + 1)
    slope[key[~pairs] - size * size] = term[~pairs]
    return key[pairs] // size, key[pairs] % size, term[pairs], slope[:-1], float(slope[-1])


def _solve(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, target: np.ndarray) -> np.ndarray:
    """x with (A + 1) x = target, by conjugate gradients; A is given by its upper half."""
    size, off = len(target), rows != columns
    rows, columns = np.concatenate([rows, columns[off]]), np.concatenate([columns, rows[off]])
    values = np.concatenate([values, values[off]])
    scale = 1 + np.bincount(rows[rows == columns], values[rows == columns], size)
    x, left = np.zeros(size), target.copy()
    direction = left / scale
    strength = left @ direction
    for _ in range(10 * size):
        if abs(left).max() <= 1e-13 * abs(target).max():
            break
        moved = direction + np.bincount(rows, values * direction[columns], size)
        step = strength / (direction @ moved)
        x, left = x + step * direction, left - step * moved
        strength, before = left @ (left / scale), strength
        direction = left / scale + strength / before * direction
    return x


def fit_effects(counts: DataFrame, columns: Sequence[str]) -> tuple[float, DataFrame, DataFrame]:
    """Fit the model to ``counts`` (``columns``, ``trials``, ``wins``; other columns are kept).

    Returns the constant, the numbers as ``column, value, effect``, and ``counts`` with ``chance``.
    """
    values = _numbered_values(counts, columns)
    counts = _with_numbers(counts, columns, values)
    best, step, lowest = np.zeros(1 + values.count()), None, np.inf
    while True:
        numbers = best if step is None else best + step
        *curvature, slope, height = _sums(counts, numbers)
        height += numbers @ numbers / 2
        if height > lowest * (1 + 1e-11):  # too far: half the way
            step = step / 2
            continue
        best, lowest = numbers, height
        step = _solve(*curvature, -slope - numbers)
        if abs(step).max() < SMALLEST_STEP:
            break

    def attach(name: str, of: Callable[[pd.DataFrame], np.ndarray]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        return lambda batches: (batch.assign(**{name: of(batch)}) for batch in batches)

    effects = values.mapInPandas(attach("effect", lambda b: best[b["at"]]), f"{_schema(values)}, effect double").drop("at")
    chances = counts.mapInPandas(attach("chance", lambda b: 1 / (1 + np.exp(-best[_places(b)].sum(1)))), f"{_schema(counts)}, chance double")
    return float(best[0]), effects, chances.drop(*[f"_at_{i}" for i in range(len(columns))])


def _schema(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)
