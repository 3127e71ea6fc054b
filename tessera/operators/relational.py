"""Joins, deduplication and set-like operators.

Joins are equi-joins that Spark plans itself (broadcast, shuffle hash or
sort-merge, re-planned by AQE). A side is broadcast explicitly only when its
size is bounded by construction (a handful of keys) or checked first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.expressions import strip_text
from tessera.operators.ordering import BROADCAST_ROWS, order_spec


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def join_left(left: DataFrame, right: DataFrame, on: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Left equi-join keeping the left key columns once.

    Duplicate right keys multiply rows. With ``null_safe`` a missing key
    matches a missing key (pandas ``merge`` semantics).
    """
    r = right.select(*[_c(c).alias(f"__r_{c}") if c in on else _c(c) for c in right.columns])
    cond = None
    for k in on:
        e = _c(k).eqNullSafe(_c(f"__r_{k}")) if null_safe else _c(k) == _c(f"__r_{k}")
        cond = e if cond is None else cond & e
    return left.join(r, cond, "left").drop(*[f"__r_{k}" for k in on])


def join_inner(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner equi-join; NULL keys never match."""
    return left.join(right, list(on), "inner")


def join_trimmed(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Left join on differently named keys after stripping white space from both; keeps both keys."""
    l2 = left.withColumn(left_on, strip_text(_c(left_on)))
    r2 = right.withColumn(right_on, strip_text(_c(right_on)))
    return l2.join(r2, l2[left_on] == r2[right_on], "left")


def join_chain(base: DataFrame, others: Sequence[DataFrame], on: str) -> DataFrame:
    """Fold of left joins onto ``base``; clashing non-key names get ``_x`` (left) and ``_y`` (right)."""
    out = base
    for other in others:
        clash = (set(out.columns) & set(other.columns)) - {on}
        left = out.select(*[_c(c).alias(f"{c}_x") if c in clash else _c(c) for c in out.columns])
        right = other.select(*[_c(c).alias(f"{c}_y") if c in clash else _c(c) for c in other.columns])
        out = left.join(right, on, "left")
    return out


def dedupe(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]], keep: str = "first") -> DataFrame:
    """One row per key: the first in ``order`` (``keep='first'``), or no row for repeated keys (``'none'``).

    ``first`` uses ``min_by`` over a struct sort key (descending parts must be
    numeric, they are negated), so
    Spark combines it map-side; a key with millions of copies never lands in
    one task as a whole.
    """
    if keep == "none":
        counted = df.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(*[_c(k) for k in keys])))
        return counted.where(F.col("__n") == 1).drop("__n")
    if keep != "first":
        raise ValueError("keep must be 'first' or 'none'")
    sort_cols = []
    for c, asc in order:
        sort_cols.append(_c(c) if asc else -_c(c))
    others = [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*[_c(c) for c in others]), F.struct(*sort_cols))
    return df.groupBy(*[_c(k) for k in keys]).agg(best.alias("__best")).select(
        *[_c(k) for k in keys], *[F.col(f"__best.`{c}`").alias(c) for c in others]
    ).select(*[_c(c) for c in df.columns])


def keep_top_groups(
    df: DataFrame, key: str, metric: Column, k: int, also: Sequence[str] = ()
) -> DataFrame:
    """Rows of the ``k`` groups with the largest ``metric`` (ties by key), plus named extra keys.

    Only ``k + len(also)`` keys are broadcast back, a bound fixed by the caller.
    """
    grouped = df.groupBy(_c(key)).agg(metric.alias("__m"))
    top = grouped.orderBy(F.col("__m").desc_nulls_last(), _c(key).asc_nulls_last()).limit(k).select(_c(key))
    if also:
        extra = df.sparkSession.createDataFrame([(a,) for a in also], top.schema)
        top = top.unionByName(extra).distinct()
    return df.join(F.broadcast(top), key, "left_semi")


def pairwise_distance(df: DataFrame, key: str, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Euclidean distance for every ordered pair of different rows (within ``by`` groups).

    The output holds every pair by definition, so it is meant for bounded
    inputs such as a shortlist of countries. Within ``by`` groups the pairs
    come from an equi-join on the group; without groups the second side is
    broadcast only after its row count is checked against the broadcast
    bound, and joined by a nested loop otherwise.
    """
    a = df.select(*[_c(b) for b in by], _c(key).alias("a_key"), *[_c(c).alias(f"a_{i}") for i, c in enumerate(cols)])
    b = df.select(*[_c(b).alias(f"b_{b}") for b in by], _c(key).alias("b_key"),
                  *[_c(c).alias(f"b_{i}") for i, c in enumerate(cols)])
    cond = F.col("a_key") != F.col("b_key")
    for g in by:
        cond = cond & _c(g).eqNullSafe(F.col(f"b_{g}"))
    sq = None
    for i in range(len(cols)):
        d = F.pow(F.col(f"a_{i}") - F.col(f"b_{i}"), 2)
        sq = d if sq is None else sq + d
    if by:
        joined = a.join(b, cond)
    else:
        joined = a.join(F.broadcast(b) if df.count() <= BROADCAST_ROWS else b, cond)
    return joined.select(*[_c(g) for g in by], F.col("a_key"), F.col("b_key"), F.sqrt(sq).alias("distance"))


def intersect_shortlists(lists: Sequence[DataFrame], key: str) -> DataFrame:
    """Keys present in every shortlist, with each list's other columns (left-semi chain)."""
    out = lists[0]
    for other in lists[1:]:
        out = out.join(other, key, "inner")
    return out


def ordered_first(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]]) -> DataFrame:
    """Alias of :func:`dedupe` with ``keep='first'`` for readability in analyses."""
    return dedupe(df, keys, order, "first")


def project_positions(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Keep columns by 0-based position; a negative position counts from the end, as in Python."""
    cols = df.columns
    return df.select(*[_c(cols[i]) for i in positions])


def missing_rows(df: DataFrame, col: str, key: str) -> DataFrame:
    """Keys of the rows whose ``col`` is missing (NULL, or NaN in a floating-point column)."""
    c = _c(col)
    dtype = dict(df.dtypes)[col]
    missing = (c.isNull() | F.isnan(c)) if dtype in ("double", "float") else c.isNull()
    return df.where(missing).select(_c(key))


__all__ = [
    "dedupe",
    "intersect_shortlists",
    "join_chain",
    "join_inner",
    "join_left",
    "join_trimmed",
    "keep_top_groups",
    "missing_rows",
    "order_spec",
    "ordered_first",
    "pairwise_distance",
    "project_positions",
]
