"""Least-squares and logistic models with full coefficient tables.

Least squares needs only the sums of products of the features and the label
(the Gram matrix). One aggregate gathers them over any number of rows, with
partial sums per task; the driver then works on a matrix whose size is the
square of the feature count. From that matrix the fit, its standard errors,
R², the F statistic, and every candidate model of a backward selection are
computed without another pass over the data. Scoring a fitted model is a
Column expression, so it stays inside generated code.

Terms that are exact linear combinations of earlier ones (collinear
indicators, constant columns) are detected on the centred Gram matrix in
term order and reported with NULL statistics, as R's ``lm`` does.

Logistic regression uses Spark's ``GeneralizedLinearRegression`` (binomial
family, iteratively reweighted least squares), after collinear features are
removed the same way.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.distributions import normal_two_sided_p, t_two_sided_p

INTERCEPT = "(Intercept)"

# A term whose centred sum of squares left after the earlier terms is below
# this share of its own is treated as collinear with them.
ALIAS_TOLERANCE = 1e-7


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


@dataclass
class Moments:
    """Row count, sums and cross-product sums of ``features`` and the label over complete rows."""

    features: list[str]
    n: int
    sums: np.ndarray  # features then label
    cross: np.ndarray  # (k + 1) x (k + 1), features then label

    def centred(self) -> np.ndarray:
        """Centred cross-product matrix (features then label)."""
        return self.cross - np.outer(self.sums, self.sums) / self.n

    def means(self) -> np.ndarray:
        return self.sums / self.n


def complete_rows(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Rows with the label and every feature present."""
    cond = _c(label).isNotNull()
    for f in features:
        cond = cond & _c(f).isNotNull()
    return df.where(cond)


def gram_moments(df: DataFrame, features: Sequence[str], label: str) -> Moments:
    """Sums and cross-products of features and label over complete rows, in one aggregate."""
    cols = [*features, label]
    x = [_c(c).cast("double") for c in cols]
    rows = complete_rows(df, features, label)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(x[i]).alias(f"s{i}") for i in range(len(cols))]
    aggs += [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(len(cols)) for j in range(i, len(cols))]
    r = rows.agg(*aggs).first()
    m = len(cols)
    sums = np.array([r[f"s{i}"] or 0.0 for i in range(m)], dtype=float)
    cross = np.zeros((m, m))
    for i in range(m):
        for j in range(i, m):
            cross[i, j] = cross[j, i] = r[f"p{i}_{j}"] or 0.0
    return Moments(list(features), int(r["n"]), sums, cross)


# Up to this many features the Gram matrix is one SQL aggregate; wider sets
# sum per-partition NumPy products instead (the aggregate would need one
# expression per feature pair).
SQL_GRAM_FEATURES = 24


def gram_moments_wide(df: DataFrame, features: Sequence[str], label: str) -> Moments:
    """Sums and cross-products over complete rows for many features.

    Each Arrow batch contributes ``[1, x, y]^T [1, x, y]`` computed with NumPy
    inside its task; the batch matrices are flattened and summed element-wise
    by Spark, so only one matrix reaches the driver.
    """
    cols = [*features, label]
    m = len(cols) + 1
    rows = complete_rows(df, features, label).select(*[_c(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])

    def batch_products(batches):
        import pandas as pd

        for b in batches:
            x = np.column_stack([np.ones(len(b)), b.to_numpy(dtype=float)])
            yield pd.DataFrame({"g": [(x.T @ x).ravel()]})

    parts = rows.mapInPandas(batch_products, "g array<double>")
    summed = parts.select(F.posexplode("g").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v")).collect()
    flat = np.zeros(m * m)
    for r in summed:
        flat[r["i"]] = r["v"]
    g = flat.reshape(m, m)
    n = int(round(g[0, 0]))
    return Moments(list(features), n, g[0, 1:].copy(), g[1:, 1:].copy())


def moments_for(df: DataFrame, features: Sequence[str], label: str) -> Moments:
    """:func:`gram_moments` for a few features, :func:`gram_moments_wide` for many."""
    if len(features) <= SQL_GRAM_FEATURES:
        return gram_moments(df, features, label)
    return gram_moments_wide(df, features, label)


def sweep(a: np.ndarray, k: int) -> None:
    """Sweep the symmetric matrix ``a`` on pivot ``k`` in place (a second sweep on ``k`` undoes it).

    After sweeping the feature pivots of a centred cross-product matrix, the
    label's diagonal entry is the residual sum of squares, the label column
    holds the coefficients, the swept block holds minus the inverse, and an
    unswept feature's diagonal entry is what is left of its sum of squares
    after the swept features.
    """
    d = a[k, k]
    col = a[:, k].copy()
    a -= np.outer(col, col) / d
    a[:, k] = col / d
    a[k, :] = col / d
    a[k, k] = -1.0 / d


def _is_free(a: np.ndarray, original: np.ndarray, j: int) -> bool:
    return original[j, j] > 0 and a[j, j] > ALIAS_TOLERANCE * original[j, j]


def kept_terms(centred: np.ndarray, candidates: Sequence[int]) -> list[int]:
    """Indices of ``candidates`` (in order) that are not linear combinations of earlier kept ones."""
    a = centred.copy()
    kept: list[int] = []
    for j in candidates:
        if _is_free(a, centred, j):
            sweep(a, j)
            kept.append(j)
    return kept


@dataclass
class LinearFit:
    """A least-squares fit: per-term statistics and whole-model measures."""

    terms: list[str]
    estimate: list[float | None]
    std_error: list[float | None]
    t_value: list[float | None]
    p_value: list[float | None]
    n: int
    rss: float
    tss: float
    rank: int

    @property
    def r_squared(self) -> float | None:
        return None if self.tss <= 0 else 1.0 - self.rss / self.tss

    @property
    def adj_r_squared(self) -> float | None:
        r2, df = self.r_squared, self.n - self.rank
        return None if r2 is None or df <= 0 else 1.0 - (1.0 - r2) * (self.n - 1) / df

    @property
    def f_statistic(self) -> float | None:
        df1, df2 = self.rank - 1, self.n - self.rank
        if df1 <= 0 or df2 <= 0 or self.rss <= 0:
            return None
        return ((self.tss - self.rss) / df1) / (self.rss / df2)

    def coefficients(self) -> dict[str, float]:
        """Estimates of the non-collinear terms, intercept included."""
        return {t: e for t, e in zip(self.terms, self.estimate) if e is not None}

    def score(self) -> Column:
        """The fitted value as a Column expression over the feature columns."""
        coef = self.coefficients()
        out = F.lit(coef.get(INTERCEPT, 0.0))
        for t, b in coef.items():
            if t != INTERCEPT:
                out = out + F.lit(b) * _c(t).cast("double")
        return out


def _rss(centred: np.ndarray, kept: list[int], y: int) -> tuple[float, np.ndarray]:
    syy = centred[y, y]
    if not kept:
        return syy, np.zeros(0)
    s = centred[np.ix_(kept, kept)]
    v = centred[kept, y]
    beta = np.linalg.solve(s, v)
    return max(syy - v @ beta, 0.0), beta


def fit_least_squares(moments: Moments, features: Sequence[str] | None = None) -> LinearFit:
    """Ordinary least squares of the label on an intercept and ``features`` (default: all of them)."""
    names = moments.features
    use = list(features) if features is not None else list(names)
    idx = [names.index(f) for f in use]
    y = len(names)
    centred = moments.centred()
    kept = kept_terms(centred, idx)
    n = moments.n
    rss, beta = _rss(centred, kept, y)
    rank = len(kept) + 1
    df = n - rank
    sigma2 = rss / df if df > 0 else float("nan")
    means = moments.means()
    if kept:
        inv = np.linalg.inv(centred[np.ix_(kept, kept)])
        xbar = means[kept]
        intercept = means[y] - xbar @ beta
        var_int = sigma2 * (1.0 / n + xbar @ inv @ xbar)
        var_beta = sigma2 * np.diag(inv)
    else:
        intercept = means[y]
        var_int = sigma2 / n
        var_beta = np.zeros(0)
    est = {INTERCEPT: (intercept, var_int)}
    for pos, j in enumerate(kept):
        est[names[j]] = (beta[pos], var_beta[pos])
    terms = [INTERCEPT, *use]
    out = LinearFit(terms, [], [], [], [], n, float(rss), float(centred[y, y]), rank)
    for t in terms:
        if t not in est:
            out.estimate.append(None)
            out.std_error.append(None)
            out.t_value.append(None)
            out.p_value.append(None)
            continue
        b, v = float(est[t][0]), float(est[t][1])
        se = math.sqrt(v) if v > 0 and not math.isnan(v) else None
        tv = b / se if se else None
        out.estimate.append(float(b))
        out.std_error.append(se)
        out.t_value.append(tv)
        out.p_value.append(t_two_sided_p(tv, df) if tv is not None else None)
    return out


def coefficient_table(spark: SparkSession, fit: LinearFit) -> DataFrame:
    """One row per term with estimate, standard error, t, p and the whole-model measures."""
    rows = [
        (t, e, s, tv, p, fit.n, fit.r_squared, fit.adj_r_squared, fit.f_statistic)
        for t, e, s, tv, p in zip(fit.terms, fit.estimate, fit.std_error, fit.t_value, fit.p_value)
    ]
    return spark.createDataFrame(
        rows,
        "term string, estimate double, std_error double, t_value double, p_value double, n bigint, "
        "r_squared double, adj_r_squared double, f_statistic double",
    )


def aic(moments: Moments, features: Sequence[str]) -> tuple[float, int]:
    """``n ln(RSS / n) + 2k`` of the least-squares model on ``features`` (k coefficients, intercept included)."""
    names = moments.features
    centred = moments.centred()
    kept = kept_terms(centred, [names.index(f) for f in features])
    rss, _ = _rss(centred, kept, len(names))
    k = len(kept) + 1
    n = moments.n
    return (n * math.log(rss / n) if rss > 0 else float("-inf")) + 2 * k, k


def backward_selection(moments: Moments, features: Sequence[str] | None = None) -> list[tuple]:
    """Drop one feature at a time while AIC falls; ``(step, removed, features_left, aic)`` per step.

    The centred Gram matrix is swept on the model's features once. Removing
    swept feature j raises the residual sum of squares by
    ``beta_j^2 / inv_jj``, read off the swept matrix, so every candidate is
    scored in constant time; the chosen removal is one more sweep. Collinear
    features do not change the fit, so removing one never lowers AIC; a
    collinear feature that becomes free after a removal joins the model.
    The data is not read again.
    """
    names = moments.features
    current = list(features if features is not None else names)
    centred = moments.centred()
    y = len(names)
    n = moments.n
    a = centred.copy()
    kept: list[int] = []
    for f in current:
        j = names.index(f)
        if _is_free(a, centred, j):
            sweep(a, j)
            kept.append(j)

    def aic_of(rss: float, k: int) -> float:
        return (n * math.log(rss / n) if rss > 0 else float("-inf")) + 2 * k

    score = aic_of(max(a[y, y], 0.0), len(kept) + 1)
    steps = [(0, None, len(current), float(score))]
    step = 0
    while kept:
        trials = []
        for j in kept:
            trial_rss = max(a[y, y] + a[j, y] ** 2 / -a[j, j], 0.0)
            trials.append((aic_of(trial_rss, len(kept)), current.index(names[j]), j))
        best_aic, _, best = min(trials)
        if best_aic >= score:
            break
        sweep(a, best)
        kept.remove(best)
        current.remove(names[best])
        for f in current:
            j = names.index(f)
            if j not in kept and _is_free(a, centred, j):
                sweep(a, j)
                kept.append(j)
        score = aic_of(max(a[y, y], 0.0), len(kept) + 1)
        step += 1
        steps.append((step, names[best], len(current), float(score)))
    return steps


@dataclass
class LogisticFit:
    terms: list[str]
    estimate: list[float | None]
    std_error: list[float | None]
    z_value: list[float | None]
    p_value: list[float | None]
    n: int
    deviance: float


def fit_logistic(df: DataFrame, features: Sequence[str], label: str, max_iter: int = 50) -> LogisticFit:
    """Maximum-likelihood logistic regression with an intercept, on complete rows.

    Collinear features (found on the Gram matrix) are left out of the fit and
    reported with NULL statistics.
    """
    rows = complete_rows(df, features, label)
    moments = gram_moments(rows, features, label)
    centred = moments.centred()
    kept = [features[j] for j in kept_terms(centred, list(range(len(features))))]
    data = VectorAssembler(inputCols=kept, outputCol="__features").transform(
        rows.select(*[_c(c).cast("double").alias(c) for c in kept], _c(label).cast("double").alias("__label"))
    )
    glr = GeneralizedLinearRegression(
        family="binomial", link="logit", featuresCol="__features", labelCol="__label", maxIter=max_iter, tol=1e-10
    )
    model = glr.fit(data)
    summary = model.summary
    se = list(summary.coefficientStandardErrors)
    z = list(summary.tValues)
    p = list(summary.pValues)
    stats = {INTERCEPT: (model.intercept, se[-1], z[-1], p[-1])}
    for i, f in enumerate(kept):
        stats[f] = (float(model.coefficients[i]), se[i], z[i], p[i])
    terms = [INTERCEPT, *features]
    fit = LogisticFit(terms, [], [], [], [], int(summary.numInstances), float(summary.deviance))
    for t in terms:
        e, s, zv, pv = stats.get(t, (None, None, None, None))
        fit.estimate.append(e)
        fit.std_error.append(s)
        fit.z_value.append(zv)
        fit.p_value.append(normal_two_sided_p(zv) if zv is not None else pv)
    return fit


def logistic_table(spark: SparkSession, fit: LogisticFit) -> DataFrame:
    rows = [
        (t, e, s, z, p, fit.n, fit.deviance)
        for t, e, s, z, p in zip(fit.terms, fit.estimate, fit.std_error, fit.z_value, fit.p_value)
    ]
    return spark.createDataFrame(
        rows, "term string, estimate double, std_error double, z_value double, p_value double, n bigint, deviance double"
    )
