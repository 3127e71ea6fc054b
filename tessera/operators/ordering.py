"""Sorts, positions, limits and ranks.

Global order is expensive on a cluster, so each operator here uses the
cheapest plan that is still exact:

* the first or last ``n`` rows use ``orderBy().limit()``, which Spark runs as
  ``TakeOrderedAndProject``: every task keeps its own top ``n`` and only those
  rows are merged;
* numbering every row (:func:`number_rows`) range-partitions and sorts once,
  stores the sorted rows, counts each partition and adds the broadcast prefix
  sums of those counts - no single-partition window;
* ranks over a whole table (:func:`competition_rank`) are computed over the
  distinct values of the ranking column, not over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.tables import cut_lineage

# Offsets and value tables at or below this many rows are broadcast; the size
# is checked before the hint is given.
BROADCAST_ROWS = 1_000_000

# Positions at or below this bound are served by a top-k (each task keeps that
# many rows and one task merges them); deeper positions number the whole table.
TOP_K_POSITIONS = 10_000


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def order_spec(order: Sequence[tuple[str, bool]]) -> list[Column]:
    """``[(column, ascending)]`` -> sort expressions with NULLs last either way."""
    return [_c(c).asc_nulls_last() if asc else _c(c).desc_nulls_last() for c, asc in order]


def reverse_spec(order: Sequence[tuple[str, bool]]) -> list[Column]:
    """The exact reverse of :func:`order_spec` (NULLs first, directions flipped)."""
    return [_c(c).desc_nulls_first() if asc else _c(c).asc_nulls_first() for c, asc in order]


def sort_rows(df: DataFrame, order: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort by ``order``; missing values go last in both directions."""
    return df.orderBy(*order_spec(order))


def top_k(df: DataFrame, order: Sequence[tuple[str, bool]], k: int) -> DataFrame:
    """At most ``k`` best rows by ``order`` (a unique tie-break key makes it repeatable)."""
    return df.orderBy(*order_spec(order)).limit(k)


def _numbered_small(df: DataFrame, spec: list[Column], name: str, start: int = 1) -> DataFrame:
    """Number an already limited (small) result in ``spec`` order."""
    w = Window.orderBy(*spec)
    return df.withColumn(name, (F.row_number().over(w) + F.lit(start - 1)).cast("bigint"))


def head_tail(
    df: DataFrame, order: Sequence[tuple[str, bool]], n: int = 10, end: str = "head", position: str = "position"
) -> DataFrame:
    """First (``end='head'``) or last (``'tail'``) ``n`` rows with their 1-based place in the full order."""
    if end == "head":
        top = df.orderBy(*order_spec(order)).limit(n)
        return _numbered_small(top, order_spec(order), position)
    if end != "tail":
        raise ValueError("end must be 'head' or 'tail'")
    total = df.count()
    bottom = df.orderBy(*reverse_spec(order)).limit(n)
    w = Window.orderBy(*reverse_spec(order))
    return bottom.withColumn(position, (F.lit(total + 1) - F.row_number().over(w)).cast("bigint"))


def slice_rows(
    df: DataFrame, order: Sequence[tuple[str, bool]], start: int, n: int, position: str = "position"
) -> DataFrame:
    """Rows at 1-based positions ``start .. start + n - 1`` of the sorted table.

    A page near the top is a top-k; a deep page numbers every row with
    :func:`number_rows` and keeps the page, so no task merges ``start + n``
    rows from every partition.
    """
    if start + n - 1 <= TOP_K_POSITIONS:
        page = df.orderBy(*order_spec(order)).offset(start - 1).limit(n)
        return _numbered_small(page, order_spec(order), position, start)
    numbered = number_rows(df, order, position)
    return numbered.where(F.col(position).between(start, start + n - 1))


def number_rows(
    df: DataFrame, order: Sequence[tuple[str, bool]], position: str = "position", store: str | None = None
) -> DataFrame:
    """Every row with its exact 1-based position in ``order``, computed without a global window.

    The table is sorted once (range partitions), then stored - at ``store`` if
    given, else through ``checkpoint()`` into the session's checkpoint folder -
    so the partition counts and the row ids come from the same physical
    order. Offsets are prefix sums of the per-partition counts; there is one
    offset row per partition, so broadcasting them is bounded.
    """
    spark = df.sparkSession
    tagged = df.orderBy(*order_spec(order)).withColumn("__rid", F.monotonically_increasing_id())
    if store:
        tagged.write.mode("errorifexists").parquet(store)
        tagged = spark.read.parquet(store)
    else:
        tagged = cut_lineage(tagged)
    part = (F.col("__rid") / F.lit(1 << 33)).cast("long")
    counts = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("__part", F.coalesce(F.col("__offset"), F.lit(0)).alias("__offset"))
    joined = tagged.withColumn("__part", part).join(F.broadcast(offsets), "__part")
    within = F.col("__rid") - F.col("__part") * F.lit(1 << 33)
    return joined.withColumn(position, (F.col("__offset") + within + F.lit(1)).cast("bigint")).drop(
        "__rid", "__part", "__offset"
    )


def take_positions(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    positions: Sequence[int],
    position: str = "position",
    request_index: str = "request_index",
    store: str | None = None,
) -> DataFrame:
    """Rows at arbitrary 1-based positions of the sorted table, tagged with their place in the request.

    A position listed twice gives two rows; positions past the end give none.
    Small positions are served by a top-k of the largest one; large ones
    number the whole table with :func:`number_rows`.
    """
    spark = df.sparkSession
    wanted = spark.createDataFrame(
        [(int(p), i + 1) for i, p in enumerate(positions)], f"{position} bigint, {request_index} int"
    )
    if not positions:
        return df.limit(0).withColumn(position, F.lit(None).cast("bigint")).withColumn(
            request_index, F.lit(None).cast("int")
        )
    top = max(int(p) for p in positions)
    if top <= TOP_K_POSITIONS:
        numbered = _numbered_small(df.orderBy(*order_spec(order)).limit(top), order_spec(order), position)
    else:
        numbered = number_rows(df, order, position, store)
    return numbered.join(F.broadcast(wanted), position).orderBy(request_index)


def top_k_with_ties(df: DataFrame, col: str, k: int, rank_name: str = "rank", descending: bool = True) -> DataFrame:
    """Rows whose competition rank on ``col`` is at most ``k``; every tie at the boundary is kept.

    The rank of a row is 1 plus the number of rows with a strictly better
    value, computed from the distinct values of ``col``.
    """
    ranked = competition_rank(df, col, rank_name, descending)
    return ranked.where(F.col(rank_name) <= k)


def competition_rank(df: DataFrame, col: str, rank_name: str = "rank", descending: bool = True) -> DataFrame:
    """Add ``1 + number of rows with a strictly better col`` (SQL ``RANK``) without a global window over rows.

    Values are first counted (one row per distinct value, combined map-side);
    the running count over that much smaller table gives each value's rank,
    which is joined back - broadcast when the distinct-value table is small
    enough, by a shuffle join otherwise.
    """
    counts = df.groupBy(_c(col).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    spec = F.col("__v").desc_nulls_last() if descending else F.col("__v").asc_nulls_last()
    w = Window.orderBy(spec).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        "__v", (F.coalesce(F.sum("__n").over(w), F.lit(0)) + F.lit(1)).cast("int").alias(rank_name)
    )
    n_values = counts.count()
    ranks = F.broadcast(ranks) if n_values <= BROADCAST_ROWS else ranks
    return df.join(ranks, _c(col).eqNullSafe(F.col("__v")), "left").drop("__v")


def top_groups(df: DataFrame, keys: Sequence[str], agg: Column, k: int, tie_keys: bool = True) -> DataFrame:
    """The ``k`` groups with the largest aggregate (``agg`` must be aliased ``value``), ties by key."""
    grouped = df.groupBy(*[_c(c) for c in keys]).agg(agg)
    order = [F.col("value").desc_nulls_last()] + ([_c(c).asc_nulls_last() for c in keys] if tie_keys else [])
    return _numbered_small(grouped.orderBy(*order).limit(k), order, "rank")


def cumulative_sums(
    df: DataFrame, order: Sequence[tuple[str, bool]], cols: Sequence[str], prefix: str = "cum_"
) -> DataFrame:
    """Running sums of ``cols`` over the whole table in ``order`` (rows up to and including each row).

    A window ordered over the whole table would run in one task. Instead the
    rows are cut into value ranges of the first order column at approximate
    quantiles (``spark.sql.shuffle.partitions`` ranges, fixed by the data,
    so every pass sees the same ranges); each range is summed on its own
    and adds the totals of the ranges before it. Those offsets are one
    number per range and column, so only that many values reach the driver.
    Rows with equal first order values share a range; aggregate to distinct
    order values first when one value could hold many rows.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    first, ascending = order[0]
    x = _c(first)
    probs = [i / parts for i in range(1, parts)]
    cuts = df.agg(F.percentile_approx(x, probs, 10_000).alias("q")).first()["q"] if probs else None
    bounds = sorted(set(cuts or []))
    position = F.size(F.filter(F.lit(bounds), lambda b: x > b)) if bounds else F.lit(0)
    if not ascending:
        position = F.lit(len(bounds)) - position
    position = F.when(x.isNull(), F.lit(len(bounds) + 1)).otherwise(position)
    ranged = df.withColumn("__range", position)
    totals = ranged.groupBy("__range").agg(*[F.sum(_c(c)).alias(c) for c in cols]).collect()
    running = {c: 0 for c in cols}
    offsets = []
    for row in sorted(totals, key=lambda r: r["__range"]):
        offsets.append((row["__range"], *running.values()))
        for c in cols:
            running[c] += row[c] or 0
    within = Window.partitionBy("__range").orderBy(*order_spec(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    kinds = dict(ranged.agg(*[F.sum(_c(c)).alias(c) for c in cols]).dtypes)
    schema = ", ".join(["__range int", *(f"`__before_{c}` {kinds[c]}" for c in cols)])
    out = ranged.withColumns({f"{prefix}{c}": F.sum(_c(c)).over(within) for c in cols})
    # one row per range
    out = out.join(F.broadcast(spark.createDataFrame(offsets, schema)), "__range")
    return out.select(
        *df.columns, *((F.col(f"{prefix}{c}") + F.col(f"__before_{c}")).alias(f"{prefix}{c}") for c in cols)
    )
