"""Smooth trend curves through (x, y) points, computed as Spark aggregations.

Both smoothers first reduce the points to one row per distinct x with its count
and sums of y. In the serve trend x is a count of serves in one match, so the
number of distinct x stays small however many matches there are; all later work
is linear in that number and in the fixed grid size.

* ``loess``: local quadratic regression (Cleveland 1979) with tricube weights,
  no robustness iterations, evaluated on an evenly spaced grid.
* ``penalized_spline``: a cubic B-spline regression with a second-order
  difference penalty (Eilers and Marx 1996), smoothing chosen by generalised
  cross-validation; the smoother used when there are many points.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylytics.session import cut_lineage

# Distances closer than this are equal: grid points are rounded numbers.
SAME_DISTANCE = 1e-9


def _by_x(points: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct x (of each ``by`` group) with the point count and the sums of y and y squared.

    The result is small and feeds several branches of the fit, so it is
    checkpointed to the shared folder: the points upstream are computed once.
    """
    return cut_lineage(
        points.groupBy(*by, F.col(x).cast("double").alias("x")).agg(
            F.count(F.lit(1)).cast("double").alias("n"),
            F.sum(F.col(y).cast("double")).alias("sy"),
            F.sum(F.col(y).cast("double") * F.col(y).cast("double")).alias("syy"),
        )
    )


def _grid(distinct_x: DataFrame, size: int, span: float, by: Sequence[str] = ()) -> DataFrame:
    """The grid points of each ``by`` group with its point count and ``q`` (neighbours per fit)."""
    stats = distinct_x.groupBy(*by).agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"), F.sum("n").alias("total")
    ).where(F.col("total") > 0)
    return stats.withColumn("q", F.floor(F.col("total") * F.lit(span))).select(
        "*",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(size - 1)),
                lambda i: F.col("lo") + i * (F.col("hi") - F.col("lo")) / F.lit(size - 1),
            )
        ).alias("grid_index", "x0"),
    )


def _det3(a: list[list[Column]]) -> Column:
    return (
        a[0][0] * (a[1][1] * a[2][2] - a[1][2] * a[2][1])
        - a[0][1] * (a[1][0] * a[2][2] - a[1][2] * a[2][0])
        + a[0][2] * (a[1][0] * a[2][1] - a[1][1] * a[2][0])
    )


def loess(
    points: DataFrame, x: str, y: str, span: float = 0.75, grid_size: int = 80, by: Sequence[str] = ()
) -> DataFrame:
    """``grid_index, x, bandwidth, fitted`` of a local quadratic fit at ``grid_size`` points.

    With ``by``, every group of those columns gets a curve of its own.

    For each grid point ``x0`` the bandwidth ``h`` is the ``q``-th smallest
    distance ``|x - x0|`` over all points (repeats counted), ``q = floor(span*N)``.
    Points get tricube weights ``(1 - (d/h)^3)^3`` for ``d < h``; the weighted
    least-squares quadratic in ``u = (x - x0)/h`` is solved by Cramer's rule and
    its intercept is the fitted value. The value is null when fewer than three
    distinct x carry weight or ``h`` is 0.
    """
    distinct_x = _by_x(points, x, y, by)
    grid = _grid(distinct_x, grid_size, span, by).select(*by, "grid_index", "x0", "q")
    # A curve has a fixed number of grid points, so pairing them with its distinct x
    # is linear in distinct x; a single grid is broadcast.
    paired = distinct_x.join(grid, list(by)) if by else distinct_x.join(F.broadcast(grid), how="cross")
    pairs = paired.withColumn("d", F.abs(F.col("x") - F.col("x0")))
    at_grid_point = [*by, "grid_index"]
    nearest_first = Window.partitionBy(*at_grid_point).orderBy("d")
    covered = pairs.withColumn("covered", F.sum("n").over(nearest_first))
    bandwidth = covered.groupBy(*at_grid_point).agg(
        F.min(F.when((F.col("q") >= 1) & (F.col("covered") >= F.col("q")), F.col("d"))).alias("h")
    )
    weighted = pairs.join(bandwidth, at_grid_point).withColumn(
        "w",
        F.when(
            (F.col("h") > 0) & (F.col("d") < F.col("h") - SAME_DISTANCE),
            F.pow(1 - F.pow(F.try_divide(F.col("d"), F.col("h")), 3), 3),
        ).otherwise(F.lit(0.0)),
    ).withColumn("u", F.try_divide(F.col("x") - F.col("x0"), F.col("h")))
    u = F.coalesce(F.col("u"), F.lit(0.0))
    moments = [F.sum(F.col("n") * F.col("w") * F.pow(u, k)).alias(f"s{k}") for k in range(5)]
    targets = [F.sum(F.col("sy") * F.col("w") * F.pow(u, k)).alias(f"t{k}") for k in range(3)]
    sums = weighted.groupBy(*at_grid_point, "x0", "h").agg(
        *moments, *targets, F.sum(F.when(F.col("w") > 0, 1).otherwise(0)).alias("support")
    )
    s = [[F.col(f"s{i + j}") for j in range(3)] for i in range(3)]
    t = [F.col(f"t{i}") for i in range(3)]
    system = _det3(s)
    intercept = _det3([[t[i], s[i][1], s[i][2]] for i in range(3)])
    solvable = (F.col("support") >= 3) & (F.col("h") > 0) & (system != 0)
    return sums.select(
        *by,
        F.col("grid_index").cast("int").alias("grid_index"),
        F.col("x0").alias("x"),
        F.col("h").alias("bandwidth"),
        F.when(solvable, F.try_divide(intercept, system)).alias("fitted"),
    ).orderBy(*at_grid_point)


def cubic_bspline(t: Column) -> Column:
    """The cardinal cubic B-spline on [0, 4] at ``t`` (0 outside)."""
    return (
        F.when((t >= 0) & (t < 1), F.pow(t, 3) / 6)
        .when((t >= 1) & (t < 2), (-3 * F.pow(t, 3) + 12 * F.pow(t, 2) - 12 * t + 4) / 6)
        .when((t >= 2) & (t < 3), (3 * F.pow(t, 3) - 24 * F.pow(t, 2) + 60 * t - 44) / 6)
        .when((t >= 3) & (t <= 4), F.pow(4 - t, 3) / 6)
        .otherwise(F.lit(0.0))
    )


def _basis(x: Column, lo: Column, step: Column, k: int) -> list[Column]:
    """``k`` cubic B-splines with equally spaced knots; the first starts three steps below ``lo``."""
    return [cubic_bspline((x - lo) / step - F.lit(j - 3)) for j in range(k)]


def penalized_spline(
    points: DataFrame, x: str, y: str, basis_size: int = 10, grid_size: int = 80
) -> DataFrame:
    """``grid_index, x, fitted`` of a penalised cubic regression spline.

    Spark reduces the points to the normal equations ``B'B``, ``B'y`` and ``y'y``
    of the ``basis_size`` B-spline basis: a fixed-size summary, whatever the
    number of points. The driver solves ``(B'B + lam*D'D) beta = B'y`` for a grid
    of penalties and keeps the one with the lowest GCV score; the curve is then
    evaluated on the grid in Spark.
    """
    spark = points.sparkSession
    distinct_x = _by_x(points, x, y)
    bounds = distinct_x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.sum("n").alias("total"))
    spaced = bounds.select(
        "lo",
        "hi",
        "total",
        F.when(F.col("hi") > F.col("lo"), (F.col("hi") - F.col("lo")) / (basis_size - 3))
        .otherwise(F.lit(1.0))
        .alias("step"),
    )
    rows = distinct_x.join(F.broadcast(spaced), how="cross")
    basis = _basis(F.col("x"), F.col("lo"), F.col("step"), basis_size)
    rows = rows.select(
        "n", "sy", "syy", "lo", "hi", "step", *[b.alias(f"b{j}") for j, b in enumerate(basis)]
    )
    products = [
        F.sum(F.col("n") * F.col(f"b{i}") * F.col(f"b{j}")).alias(f"g{i}_{j}")
        for i in range(basis_size)
        for j in range(i, basis_size)
    ]
    moments = [F.sum(F.col("sy") * F.col(f"b{i}")).alias(f"r{i}") for i in range(basis_size)]
    summary = rows.agg(
        *products, *moments, F.sum("syy").alias("yy"), F.sum("n").alias("total"),
        F.first("lo").alias("lo"), F.first("step").alias("step"), F.first("hi").alias("hi"),
    ).first()
    if summary is None or not summary["total"]:
        schema = "grid_index int, x double, fitted double"
        return spark.createDataFrame([], schema)
    gram = np.zeros((basis_size, basis_size))
    for i in range(basis_size):
        for j in range(i, basis_size):
            gram[i, j] = gram[j, i] = summary[f"g{i}_{j}"] or 0.0
    rhs = np.array([summary[f"r{i}"] or 0.0 for i in range(basis_size)])
    beta = _gcv_solution(gram, rhs, float(summary["yy"] or 0.0), float(summary["total"]))
    lo, hi, step = float(summary["lo"]), float(summary["hi"]), float(summary["step"])
    grid = spark.range(grid_size).select(
        F.col("id").cast("int").alias("grid_index"),
        (F.lit(lo) + F.col("id") * F.lit((hi - lo) / (grid_size - 1))).alias("x"),
    )
    terms = _basis(F.col("x"), F.lit(lo), F.lit(step), basis_size)
    curve = sum((F.lit(float(b)) * term for b, term in zip(beta, terms)), F.lit(0.0))
    return grid.select("grid_index", "x", curve.alias("fitted"))


def _gcv_solution(gram: np.ndarray, rhs: np.ndarray, yy: float, total: float) -> np.ndarray:
    """Penalised least-squares coefficients with the penalty that minimises GCV."""
    k = gram.shape[0]
    diff = np.diff(np.eye(k), n=2, axis=0)
    penalty = diff.T @ diff
    best, best_score = None, np.inf
    for lam in np.logspace(-6, 6, 61):
        system = gram + lam * penalty
        try:
            beta = np.linalg.solve(system, rhs)
            edf = float(np.trace(np.linalg.solve(system, gram)))
        except np.linalg.LinAlgError:
            continue
        rss = max(yy - 2 * beta @ rhs + beta @ gram @ beta, 0.0)
        if total - edf <= 1e-9:
            continue
        score = total * rss / (total - edf) ** 2
        if score < best_score:
            best, best_score = beta, score
    if best is None:
        best = np.linalg.lstsq(gram + 1e-6 * penalty, rhs, rcond=None)[0]
    return best
