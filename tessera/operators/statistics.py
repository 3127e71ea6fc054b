"""Statistics behind common charts, computed as aggregates.

Correlations and trends are sums of products gathered in one aggregate. Order
statistics are exact (see :mod:`tessera.operators.quantiles`), or come from
``percentile_approx`` when an error bound is acceptable. Charts are returned as the
tables they would draw.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.distributions import chi_square_upper
from tessera.operators.quantiles import exact_quantiles, order_statistics
from tessera.operators.task_sums import summed_arrays


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _pearson_terms(x: Column, y: Column, tag: str) -> list[Column]:
    x = x.cast("double")
    y = y.cast("double")
    return [
        F.regr_count(y, x).alias(f"{tag}__n"),
        F.regr_sxy(y, x).alias(f"{tag}__sxy"),
        F.regr_sxx(y, x).alias(f"{tag}__sxx"),
        F.regr_syy(y, x).alias(f"{tag}__syy"),
    ]


def _pearson(tag: str) -> Column:
    n = F.col(f"`{tag}__n`")
    sxx = F.col(f"`{tag}__sxx`")
    syy = F.col(f"`{tag}__syy`")
    denom = F.sqrt(sxx * syy)
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), F.col(f"`{tag}__sxy`") / denom)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` (diagonal included), over pairwise-complete rows.

    r is NULL with fewer than two complete rows or a constant side. One
    aggregate computes all pairs; the symmetric half is mirrored.
    """
    cols = list(cols)
    aggs = []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs += _pearson_terms(_c(cols[i]), _c(cols[j]), f"p{i}_{j}")
    wide = df.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            r = _pearson(f"p{lo}_{hi}")
            rows.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), r.alias("r")))
    return wide.select(F.inline(F.array(*rows)))


def strong_correlations(corr: DataFrame, cols: Sequence[str], hi: float = 0.5, lo: float = -0.4) -> DataFrame:
    """Pairs below the diagonal (``column_a`` later in ``cols``) with r >= hi or r <= lo."""
    order = {c: i for i, c in enumerate(cols)}
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    return corr.where(
        (pos[F.col("column_a")] > pos[F.col("column_b")]) & ((F.col("r") >= hi) | (F.col("r") <= lo))
    )


def drop_collinear(corr_rows: list, priority: Sequence[str], threshold: float = 0.8) -> list[tuple]:
    """Walk ``priority``; drop a column when |r| >= threshold with an earlier kept one.

    ``corr_rows`` are collected rows of :func:`correlation_matrix` (its size is
    the square of the column count). Returns ``(column, priority, kept,
    dropped_for)`` tuples.
    """
    r = {(row["column_a"], row["column_b"]): row["r"] for row in corr_rows}
    kept: list[str] = []
    out = []
    for i, c in enumerate(priority):
        cause = None
        for k in kept:
            v = r.get((c, k))
            if v is not None and abs(v) >= threshold:
                cause = k
                break
        if cause is None:
            kept.append(c)
        out.append((c, i + 1, cause is None, cause))
    return out


def trendline(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares slope and intercept of y on x (per ``by`` group) with fitted values per row.

    Only rows with both values take part; the slope is NULL when x is constant.
    """
    both = df.where(_c(x).isNotNull() & _c(y).isNotNull())
    fit = both.groupBy(*[_c(b) for b in by]).agg(
        F.regr_slope(_c(y).cast("double"), _c(x).cast("double")).alias("slope"),
        F.regr_intercept(_c(y).cast("double"), _c(x).cast("double")).alias("intercept"),
    )
    if by:
        joined = both.join(fit, list(by), "left")
    else:
        s = fit.first()
        joined = both.withColumns(
            {"slope": F.lit(s["slope"]).cast("double"), "intercept": F.lit(s["intercept"]).cast("double")}
        )
    return joined.withColumn("fitted", F.col("intercept") + F.col("slope") * _c(x).cast("double"))


def nice_width(span: float, bins: int) -> float:
    """Smallest 1, 2 or 5 times a power of ten that is at least ``span / bins`` (1 when span is 0)."""
    if span <= 0:
        return 1.0
    target = span / bins
    p = 10.0 ** math.floor(math.log10(target))
    for m in (1, 2, 5, 10):
        if m * p >= target * (1 - 1e-12):
            return m * p
    return 10 * p


def histogram_sturges(df: DataFrame, col: str, count_name: str = "n") -> DataFrame:
    """Counts in rounded Sturges bins, closed on the right (the first bin also on the left).

    Empty bins are kept; the bin list is built from three scalars (n, min,
    max) and has about log2(n) + 1 entries.
    """
    spark = df.sparkSession
    x = _c(col).cast("double")
    stats = df.where(x.isNotNull()).agg(F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    if not stats["n"]:
        return spark.createDataFrame([], f"lower double, upper double, {count_name} bigint")
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    k = math.ceil(math.log2(n) + 1)
    w = nice_width(hi - lo, k)
    start = math.floor(lo / w) * w
    stop = math.ceil(hi / w) * w
    nbins = max(1, int(round((stop - start) / w)))
    edges = [(i, start + i * w, start + (i + 1) * w) for i in range(nbins)]
    bins = spark.createDataFrame(edges, "bin int, lower double, upper double")
    idx = F.when(x <= F.lit(start + w), F.lit(0)).otherwise(F.ceil((x - F.lit(start)) / F.lit(w)) - 1)
    counts = df.where(x.isNotNull()).groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    return (
        bins.join(counts, "bin", "left")
        .select("lower", "upper", F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name))
    )


def histogram_integers(df: DataFrame, col: str, count_name: str = "n") -> DataFrame:
    """Counts per integer value from the minimum to the maximum, zeros included."""
    spark = df.sparkSession
    x = _c(col)
    counts = df.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias(count_name))
    bounds = counts.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], f"{col} int, {count_name} bigint")
    values = spark.range(int(bounds["lo"]), int(bounds["hi"]) + 1).select(F.col("id").cast("int").alias(col))
    return values.join(counts.withColumnRenamed("v", col), col, "left").select(
        col, F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)
    )


def box_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Tukey box-plot statistics of each column.

    Hinges are medians of the lower and upper halves (each including the
    middle value for odd n); whiskers are the most extreme values within 1.5
    hinge spreads; ``outliers`` counts values beyond them. The hinges come
    from exact order statistics; one more aggregate gives the
    whisker extremes together with the outlier counts.
    """
    cols = list(cols)
    df = df.select(*[_c(c) for c in cols]).persist()
    try:
        return _box_stats(df, cols)
    finally:
        df.unpersist()


def _hinge_ranks(n: int) -> dict[str, tuple[int, int]]:
    """The two middle ranks of the lower half, the whole and the upper half of ``n`` values."""
    m = (n + 1) // 2
    return {
        "lh": ((m + 1) // 2, (m + 2) // 2),
        "med": ((n + 1) // 2, (n + 2) // 2),
        "uh": (n - m + (m + 1) // 2, n - m + (m + 2) // 2),
    }


def _box_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("name"), _c(c).cast("double").alias("value")) for c in cols]))
    )
    found = order_statistics(stacked, "name", "value", lambda n: {r for pair in _hinge_ranks(n).values() for r in pair})
    hinges: dict[str, float | None] = {}
    for i, c in enumerate(cols):
        n, own = found.get(c, (0, {}))
        for q, (r1, r2) in _hinge_ranks(n).items():
            hinges[f"{i}__{q}"] = (own[r1] + own[r2]) / 2 if n else None
    # Values beyond a whisker are exactly those beyond its fence (the whisker is
    # the most extreme value inside the fence), so one aggregate gives both.
    aggs2 = []
    for i, c in enumerate(cols):
        x = _c(c).cast("double")
        lh, uh = hinges[f"{i}__lh"], hinges[f"{i}__uh"]
        if lh is None:
            aggs2 += [F.lit(None).cast("double").alias(f"{i}__lw"), F.lit(None).cast("double").alias(f"{i}__uw"),
                      F.lit(0).cast("bigint").alias(f"{i}__out")]
            continue
        spread = uh - lh
        lo_fence, hi_fence = lh - 1.5 * spread, uh + 1.5 * spread
        aggs2 += [
            F.min(F.when(x >= F.lit(lo_fence), x)).alias(f"{i}__lw"),
            F.max(F.when(x <= F.lit(hi_fence), x)).alias(f"{i}__uw"),
            F.count_if((x < F.lit(lo_fence)) | (x > F.lit(hi_fence))).alias(f"{i}__out"),
        ]
    whisk = outs = df.agg(*aggs2).first()
    rows = [
        (c, whisk[f"{i}__lw"], hinges[f"{i}__lh"], hinges[f"{i}__med"], hinges[f"{i}__uh"], whisk[f"{i}__uw"],
         outs[f"{i}__out"])
        for i, c in enumerate(cols)
    ]
    out = df.sparkSession.createDataFrame(
        rows,
        "column_name string, lower_whisker double, lower_hinge double, median double, upper_hinge double, "
        "upper_whisker double, outliers bigint",
    )
    return out


def density_by_group(df: DataFrame, col: str, by: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid.

    Bandwidth ``0.9 * min(sd, IQR / 1.34) * n^-0.2`` (falling back to sd, then
    1, when the minimum is 0). Values are first collapsed to distinct values
    with counts. Each task then adds up one vector of ``points`` numbers per group,
    so groups should be few.
    """
    x = _c(col).cast("double")
    present = df.where(x.isNotNull() & ~F.isnan(x)).select(_c(by).alias("g"), x.alias("v"))
    quartiles = exact_quantiles(present, "g", "v", (0.25, 0.75))
    stats = present.groupBy("g").agg(
        F.count("v").alias("n"), F.stddev_samp("v").alias("sd"), F.min("v").alias("low"), F.max("v").alias("high")
    )
    groups = []
    for r in stats.collect():
        sd = r["sd"] or 0.0
        q1, q3 = quartiles[r["g"]]
        width = 0.9 * (min(sd, (q3 - q1) / 1.34) or sd or 1.0) * r["n"] ** -0.2
        grid = np.linspace(r["low"] - 3 * width, r["high"] + 3 * width, points)
        groups.append((r["g"], r["n"], width, grid))
    kind = dict(present.dtypes)["g"]
    schema = f"`{by}` {kind}, point int, x double, density double, bandwidth double"
    if not groups:
        return df.sparkSession.createDataFrame([], schema)
    places = df.sparkSession.createDataFrame([(i, g[0]) for i, g in enumerate(groups)], f"i int, place_g {kind}")
    counted = present.groupBy("g", "v").agg(F.count("v").alias("w"))
    counted = counted.join(F.broadcast(places), F.col("g").eqNullSafe(F.col("place_g"))).select("i", "v", "w")

    def kernels(rows: np.ndarray) -> np.ndarray:
        total = np.zeros((len(groups), points))
        for i in np.unique(rows[:, 0]).astype(int):
            _, v, w = rows[rows[:, 0] == i].T
            _, _, width, grid = groups[i]
            total[i] = w @ np.exp(-(((grid - v[:, None]) / width) ** 2) / 2)
        return total

    sums = summed_arrays(counted, len(groups) * points, kernels).reshape(len(groups), points)
    rows = [
        (g, k, float(grid[k]), float(own[k] / (n * width * math.sqrt(2 * math.pi))), width)
        for (g, n, width, grid), own in zip(groups, sums, strict=True)
        for k in range(points)
    ]
    return df.sparkSession.createDataFrame(rows, schema)


def pair_panels(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Scatter-matrix table: per ordered column pair, moments, r and a binned trend of b over a.

    For every pair (a, b), over the rows that have both: their count, means, sample standard
    deviations and covariance (the ellipse), Pearson r, and for each of
    ``bins`` equal-width bins of a, the row count and mean of b. All sums are products of
    three matrices: the values (0 where missing), their squares, and which values are present.
    Values are taken from the middle of their column's range, so that squares keep their digits.
    """
    cols = list(cols)
    k = len(cols)
    ranges = df.agg(
        *[F.min(_c(c).cast("double")).alias(f"low{i}") for i, c in enumerate(cols)],
        *[F.max(_c(c).cast("double")).alias(f"high{i}") for i, c in enumerate(cols)],
    ).first()
    low = np.array([ranges[f"low{i}"] if ranges[f"low{i}"] is not None else 0.0 for i in range(k)])
    high = np.array([ranges[f"high{i}"] if ranges[f"high{i}"] is not None else 0.0 for i in range(k)])
    middle = (low + high) / 2
    width = np.where(high > low, (high - low) / bins, 1.0)

    def products(rows: np.ndarray) -> np.ndarray:
        present = ~np.isnan(rows)
        x, p = np.where(present, rows - middle, 0.0), present.astype(float)
        moments = np.stack([p.T @ p, x.T @ p, (x * x).T @ p, x.T @ x])
        trend = np.zeros((k, bins, 2, k))
        for i in range(k):
            own = present[:, i]
            part = np.minimum(np.floor((rows[own, i] - low[i]) / width[i]), bins - 1).astype(int)
            picked = (part[:, None] == np.arange(bins)).astype(float)
            trend[i] = np.stack([picked.T @ p[own], picked.T @ x[own]], axis=1)
        return np.concatenate([moments.ravel(), trend.ravel()])

    sums = summed_arrays(df.select(*[_c(c) for c in cols]), 4 * k * k + 2 * k * k * bins, products)
    n, sx, sxx, sxy = sums[: 4 * k * k].reshape(4, k, k)
    trend = sums[4 * k * k :].reshape(k, bins, 2, k)
    out = []
    for i, j in permutations(range(k), 2):
        count = n[i, j]
        mean_a = mean_b = sd_a = sd_b = covariance = r = None
        if count:
            mean_a, mean_b = float(sx[i, j] / count + middle[i]), float(sx[j, i] / count + middle[j])
        if count > 1:
            var_a, var_b = (max(sxx[x, y] - sx[x, y] ** 2 / count, 0.0) / (count - 1) for x, y in ((i, j), (j, i)))
            covariance = float((sxy[i, j] - sx[i, j] * sx[j, i] / count) / (count - 1))
            sd_a, sd_b = math.sqrt(var_a), math.sqrt(var_b)
            r = covariance / (sd_a * sd_b) if sd_a > 0 and sd_b > 0 else None
        for part in range(bins):
            if not trend[i, part, 0, i]:
                continue
            here = int(trend[i, part, 0, j])
            mean = float(trend[i, part, 1, j] / here + middle[j]) if here else None
            edges = float(low[i] + part * width[i]), float(low[i] + (part + 1) * width[i])
            out.append((cols[i], cols[j], int(count), mean_a, mean_b, sd_a, sd_b, covariance, r, part, *edges, here, mean))
    return df.sparkSession.createDataFrame(
        out,
        "column_a string, column_b string, n bigint, mean_a double, mean_b double, sd_a double, sd_b double, "
        "covariance double, r double, bin int, bin_lower double, bin_upper double, bin_n bigint, bin_mean_b double",
    )


def independence_tests(df: DataFrame, features: Sequence[str], outcome: str) -> DataFrame:
    """Pearson's test of each categorical feature against a boolean outcome, over the rows where the feature is present.

    Returns ``feature``, ``rows``, ``levels``, ``chi_square`` (without continuity correction), ``p_value``
    and ``cramers_v``; the last three are NULL with fewer than two levels or one outcome only. All
    features are counted by level in one shuffle of the levels, not of the rows.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), _c(f).alias("level")) for f in features])
    levels = (
        df.select(_c(outcome).cast("int").alias("y"), F.inline(pairs))
        .where("level is not null")
        .groupBy("feature", "level")
        .agg(F.count("level").alias("n"), F.sum("y").alias("s"))
    )
    # with the overall rate p, the statistic is the sum of (s - n p)^2 / (n p (1 - p)) over the levels
    sums = levels.groupBy("feature").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.count("level").alias("levels"),
        F.sum(F.col("s") * F.col("s") / F.col("n")).alias("squares"),
    )
    known = {r["feature"]: r for r in sums.collect()}
    out = []
    for f in features:
        if f not in known:
            out.append((f, 0, 0, None, None, None))
            continue
        r = known[f]
        n, p = r["n"], r["s"] / r["n"]
        if r["levels"] < 2 or not 0 < p < 1:
            out.append((f, n, r["levels"], None, None, None))
            continue
        statistic = max(0.0, (r["squares"] - n * p * p) / (p * (1 - p)))
        chance = chi_square_upper(statistic, r["levels"] - 1)
        out.append((f, n, r["levels"], statistic, chance if chance >= 1e-6 else 0.0, math.sqrt(statistic / n)))
    return df.sparkSession.createDataFrame(
        out, "feature string, rows bigint, levels bigint, chi_square double, p_value double, cramers_v double"
    )


def approx_quantiles(col: str, probs: Sequence[float], accuracy: int = 10_000) -> Column:
    """``percentile_approx`` of ``col`` at ``probs``: rank error at most ``n / accuracy``.

    The sketch is a mergeable summary, so per-group quantiles combine
    map-side like any other aggregate.
    """
    return F.percentile_approx(_c(col).cast("double"), [float(p) for p in probs], accuracy)


def geo_clusters(df: DataFrame, lat: str, lon: str, cell: float) -> DataFrame:
    """Household count and centroid per ``cell``-degree grid cell; rows without a position are left out."""
    have = df.where(_c(lat).isNotNull() & _c(lon).isNotNull())
    return have.groupBy(
        F.floor(_c(lat) / F.lit(cell)).cast("bigint").alias("cell_lat"),
        F.floor(_c(lon) / F.lit(cell)).cast("bigint").alias("cell_lon"),
    ).agg(
        F.count(F.lit(1)).alias("households"),
        F.avg(_c(lat)).alias("centroid_lat"),
        F.avg(_c(lon)).alias("centroid_lon"),
    )


def geo_points(df: DataFrame, region: str, lat: str, lon: str) -> DataFrame:
    """Each point with its region's extent (min and max of lat and lon over the given rows)."""
    extent = df.groupBy(_c(region)).agg(
        F.min(_c(lat)).alias("min_lat"), F.max(_c(lat)).alias("max_lat"),
        F.min(_c(lon)).alias("min_lon"), F.max(_c(lon)).alias("max_lon"),
    )
    return df.join(extent, region, "left")


__all__ = [
    "approx_quantiles",
    "box_stats",
    "correlation_matrix",
    "density_by_group",
    "drop_collinear",
    "geo_clusters",
    "geo_points",
    "histogram_integers",
    "histogram_sturges",
    "independence_tests",
    "nice_width",
    "pair_panels",
    "strong_correlations",
    "trendline",
]
