"""Trend smoothers against direct NumPy computations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from table_compare import duckdb_frame
from rallylytics.operators.trend import loess, penalized_spline
from rallylytics.plans import live, live_sql


def loess_direct(xs, ys, span=0.75, size=80):
    xs, ys = np.asarray(xs, float), np.asarray(ys, float)
    n = len(xs)
    q = math.floor(span * n)
    lo, hi = xs.min(), xs.max()
    out = []
    for i in range(size):
        x0 = lo + i * (hi - lo) / (size - 1)
        d = np.abs(xs - x0)
        h = np.sort(d)[q - 1] if q >= 1 else None
        fitted = None
        if h is not None and h > 0:
            w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
            if len(set(xs[w > 0])) >= 3:
                design = np.stack([np.ones(n), xs - x0, (xs - x0) ** 2], axis=1)
                sw = np.sqrt(w)
                coef = np.linalg.lstsq(design * sw[:, None], ys * sw, rcond=None)[0]
                fitted = coef[0]
        out.append((i, x0, h, fitted))
    return out


def _points(spark, rows):
    return spark.createDataFrame(rows, "x long, y long")


def test_loess_matches_numpy_on_uneven_points(spark):
    rows = [(0, 0)] * 8 + [(1, 0), (2, 0), (3, 0), (4, 1), (6, 3), (7, 2), (8, 2), (8, 2), (8, 2),
                           (9, 1), (9, 3), (9, 5), (10, 3), (10, 4), (10, 5), (10, 6), (11, 3),
                           (12, 5), (13, 4), (14, 5), (16, 9), (20, 9), (23, 14)]
    got = loess(_points(spark, rows), "x", "y").collect()
    expected = loess_direct([r[0] for r in rows], [r[1] for r in rows])
    assert len(got) == 80
    for row, (i, x0, h, fitted) in zip(got, expected):
        assert row["grid_index"] == i
        assert row["x"] == pytest.approx(x0)
        assert row["bandwidth"] == pytest.approx(h)
        if fitted is None:
            assert row["fitted"] is None
        else:
            assert row["fitted"] == pytest.approx(fitted, abs=1e-6)


def test_loess_reproduces_an_exact_quadratic(spark):
    rows = [(x, 2 * x * x - 3 * x + 1) for x in range(0, 30)]
    for row in loess(_points(spark, rows), "x", "y").collect():
        assert row["fitted"] == pytest.approx(2 * row["x"] ** 2 - 3 * row["x"] + 1, abs=1e-6)


def test_loess_with_too_few_points_gives_nulls(spark):
    got = loess(_points(spark, [(1, 1), (2, 2)]), "x", "y").collect()
    assert len(got) == 80 and all(r["fitted"] is None for r in got)


def test_serve_trend_job_matches_numpy(spark, odd_dir):
    points = duckdb_frame(live_sql.SERVE_POINTS_SQL, odd_dir)
    expected = loess_direct(points["serve_attempts"], points["serve_break_points"])
    got = live.serve_trend_job(spark, odd_dir).collect()
    for row, (i, x0, h, fitted) in zip(got, expected):
        assert row["grid_index"] == i and row["x"] == pytest.approx(x0)
        assert (row["fitted"] is None) == (fitted is None)
        if fitted is not None:
            assert row["fitted"] == pytest.approx(fitted, abs=1e-6)


def test_penalized_spline_recovers_a_line(spark):
    rows = [(x, 3 * x + 2) for x in range(0, 40)] * 3
    got = penalized_spline(_points(spark, rows), "x", "y").collect()
    assert len(got) == 80
    for row in got:
        assert row["fitted"] == pytest.approx(3 * row["x"] + 2, abs=1e-3)


def test_penalized_spline_tracks_a_noisy_curve(spark):
    rng = np.random.default_rng(7)
    xs = rng.uniform(0, 20, 1500).round()
    ys = np.sin(xs / 4) * 5 + rng.normal(0, 0.5, xs.size)
    frame = spark.createDataFrame([(float(a), float(b)) for a, b in zip(xs, ys)], "x double, y double")
    got = penalized_spline(frame, "x", "y").collect()
    errors = [abs(r["fitted"] - np.sin(r["x"] / 4) * 5) for r in got]
    assert max(errors) < 0.6


def test_smoothers_on_empty_input(spark):
    empty = spark.createDataFrame([], "x long, y long")
    assert loess(empty, "x", "y").count() == 0
    assert penalized_spline(empty, "x", "y").count() == 0


def test_smoothers_with_one_distinct_x(spark):
    frame = _points(spark, [(5, 1), (5, 3), (5, 2), (5, 2)])
    fitted = loess(frame, "x", "y").collect()
    assert len(fitted) == 80 and all(r["fitted"] is None for r in fitted)
    spline = penalized_spline(frame, "x", "y").collect()
    assert len(spline) == 80
    assert all(r["x"] == 5.0 and r["fitted"] == pytest.approx(2.0, abs=1e-3) for r in spline)
