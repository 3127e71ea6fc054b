"""Models and evaluation checked against NumPy, brute force and known values."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np

from tessera.operators.distributions import beta_cdf, clopper_pearson, t_two_sided_p
from tessera.operators.models import (
    backward_selection,
    fit_least_squares,
    fit_logistic,
    gram_moments,
    gram_moments_wide,
)


def _design(seed=0, n=400):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(5, 2, n)
    x2 = rng.integers(0, 10, n).astype(float)
    x3 = 2 * x1 - x2 + 1  # exactly collinear with the intercept, x1 and x2
    noise = rng.normal(0, 1, n)
    x4 = rng.normal(0, 1, n)
    y = 0.5 + 1.5 * x1 - 0.7 * x2 + noise
    return np.column_stack([x1, x2, x3, x4]), y


def test_distribution_helpers_known_values():
    assert abs(t_two_sided_p(2.0, 10) - 0.0733880) < 1e-6
    assert abs(beta_cdf(0.3, 2, 5) - 0.579825) < 1e-6
    lo, hi = clopper_pearson(5, 10)
    assert abs(lo - 0.1870860) < 1e-6 and abs(hi - 0.8129140) < 1e-6


def test_least_squares_matches_numpy_and_flags_collinear_term(spark):
    x, y = _design()
    names = ["x1", "x2", "x3", "x4"]
    rows = [tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)] + [(None, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, x3 double, x4 double, y double")
    fit = fit_least_squares(gram_moments(df, names, "y"))
    design = np.column_stack([np.ones(len(y)), x[:, [0, 1, 3]]])
    beta, rss, *_ = np.linalg.lstsq(design, y, rcond=None)
    got = dict(zip(fit.terms, fit.estimate))
    assert got["x3"] is None and fit.std_error[fit.terms.index("x3")] is None
    assert np.allclose([got["(Intercept)"], got["x1"], got["x2"], got["x4"]], beta, rtol=1e-7)
    sigma2 = rss[0] / (len(y) - 4)
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(design.T @ design)))
    got_se = [fit.std_error[fit.terms.index(t)] for t in ["(Intercept)", "x1", "x2", "x4"]]
    assert np.allclose(got_se, se, rtol=1e-6)
    assert fit.n == len(y)
    wide = gram_moments_wide(df, names, "y")
    narrow = gram_moments(df, names, "y")
    assert wide.n == narrow.n and np.allclose(wide.cross, narrow.cross) and np.allclose(wide.sums, narrow.sums)


def test_backward_selection_matches_brute_force_refits(spark):
    x, y = _design(1)
    x = x[:, [0, 1, 3]]
    names = ["x1", "x2", "x4"]
    df = spark.createDataFrame([tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)],
                               "x1 double, x2 double, x4 double, y double")
    steps = backward_selection(gram_moments(df, names, "y"))
    n = len(y)

    def aic(cols):
        d = np.column_stack([np.ones(n)] + [x[:, names.index(c)] for c in cols])
        r = y - d @ np.linalg.lstsq(d, y, rcond=None)[0]
        return n * math.log((r @ r) / n) + 2 * d.shape[1]

    current, score = list(names), aic(names)
    assert abs(steps[0][3] - score) < 1e-6
    for step in steps[1:]:
        best = min(current, key=lambda c: aic([o for o in current if o != c]))
        assert step[1] == best
        current.remove(best)
        score = aic(current)
        assert abs(step[3] - score) < 1e-6
    assert all(min(aic([o for o in current if o != c]) for c in current) >= score for _ in [0]) or not current


def test_logistic_fit_matches_newton_iterations(spark):
    rng = np.random.default_rng(2)
    n = 600
    x = np.column_stack([rng.normal(0, 1, n), rng.normal(2, 1, n)])
    p = 1 / (1 + np.exp(-(-0.5 + 1.2 * x[:, 0] - 0.4 * x[:, 1])))
    y = (rng.random(n) < p).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    fit = fit_logistic(df, ["a", "b"], "y")
    d = np.column_stack([np.ones(n), x])
    beta = np.zeros(3)
    for _ in range(50):
        mu = 1 / (1 + np.exp(-d @ beta))
        w = mu * (1 - mu)
        beta = beta + np.linalg.solve(d.T @ (d * w[:, None]), d.T @ (y - mu))
    cov = np.linalg.inv(d.T @ (d * w[:, None]))
    assert np.allclose(fit.estimate, beta, rtol=1e-5, atol=1e-7)
    assert np.allclose(fit.std_error, np.sqrt(np.diag(cov)), rtol=1e-4)
    assert fit.n == n
