"""Exact order statistics of any number of distinct values.

Spark's ``percentile`` merges a counter for every distinct value in one task.
Here the rows are counted in value ranges instead, and only the range that holds
the wanted rank is looked into further. Each pass narrows a range about 4,000
times, and a range of few rows is listed by value, so three passes are the rule.
No task and no driver holds more than those counts.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 4096

#: A range of at most this many rows is listed by value.
FEW_ROWS = 10_000


def order_statistics(
    rows: DataFrame, group: str, value: str, ranks: Callable[[int], Iterable[int]]
) -> dict[object, tuple[int, dict[int, float]]]:
    """For each group its number of values, and the values at the ranks (from 1) that ``ranks`` wants for that number.

    NULL and NaN are left out; infinite values count as the largest numbers. The
    driver holds a few numbers for each group, so groups should be few.
    """
    x = F.col(value).cast("double")
    largest = sys.float_info.max
    values = rows.where(x.isNotNull() & ~F.isnan(x)).select(
        F.col(group).alias("g"), F.greatest(F.least(x, F.lit(largest)), F.lit(-largest)).alias("v")
    )
    totals = values.groupBy("g").agg(F.count("v").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()
    found: dict[object, tuple[int, dict[int, float]]] = {r["g"]: (r["n"], {}) for r in totals}
    # each range: group, lowest and highest value, rows before it, rows in it, and the ranks wanted from it
    ranges = [(r["g"], r["low"], r["high"], 0, r["n"], set(ranks(r["n"]))) for r in totals]
    while True:
        for g, low, high, _, _, wanted in ranges:
            if low == high:
                found[g][1].update(dict.fromkeys(wanted, low))
        ranges = [r for r in ranges if r[1] < r[2] and r[5]]
        if not ranges:
            return found
        spans = rows.sparkSession.createDataFrame(
            # halves keep the difference of two large numbers finite
            [(i, g, low, high, n <= FEW_ROWS, 1.0 if high - low <= largest else 0.5)
             for i, (g, low, high, _, n, _) in enumerate(ranges)],
            f"i int, span_g {dict(values.dtypes)['g']}, low double, high double, few boolean, unit double",
        )
        v, low, high = (F.col(c) * F.col("unit") for c in ("v", "low", "high"))
        share = (v - low) / (high - low)
        inside = values.join(
            F.broadcast(spans), F.col("g").eqNullSafe(F.col("span_g")) & F.col("v").between(F.col("low"), F.col("high"))
        ).select("i", "v", F.floor(share * (RANGES - 1)).alias("part"), F.when(F.col("few"), F.col("v")).alias("own"))
        counted = inside.groupBy("i", "part", "own").agg(
            F.count("v").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")
        )
        parts: dict[int, list] = {}
        for r in sorted(counted.collect(), key=lambda r: (r["i"], r["low"])):
            parts.setdefault(r["i"], []).append(r)
        narrower = []
        for i, own in parts.items():
            g, _, _, before, _, wanted = ranges[i]
            at = before
            for r in own:
                here = {k for k in wanted if at < k <= at + r["n"]}
                if here:
                    narrower.append((g, r["low"], r["high"], at, r["n"], here))
                at += r["n"]
        ranges = narrower


def exact_quantiles(rows: DataFrame, group: str, value: str, shares: Sequence[float]) -> dict[object, list[float | None]]:
    """The exact quantiles of each group, interpolated between the two nearest values."""

    def places(n: int) -> list[float]:
        return [1 + p * (n - 1) for p in shares]

    found = order_statistics(
        rows, group, value, lambda n: {k for h in places(n) for k in (math.floor(h), math.ceil(h))}
    )
    return {
        g: [own[math.floor(h)] + (own[math.ceil(h)] - own[math.floor(h)]) * (h - math.floor(h)) for h in places(n)]
        for g, (n, own) in found.items()
    }
