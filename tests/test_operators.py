"""Operators on small tables built here, checked against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tessera.functions import classify_patterns, extract_number, parse_currency, parse_percent, recode, strip_text
from tessera.operators import ordering
from tessera.operators.ordering import cumulative_sums, number_rows, slice_rows, take_positions, top_k_with_ties
from tessera.operators.relational import dedupe, missing_rows, project_positions
from tessera.operators.statistics import box_stats, correlation_matrix, density_by_group, histogram_sturges


def test_text_cleaning_and_parsing(spark):
    df = spark.createDataFrame(
        [("\tFrozen Food ", "$1200", "56 %", "2 purchases"), (" x ", "$1,200,000", "N.A.", "1.2.3"),
         (None, None, None, None)],
        "c string, v string, p string, m string",
    )
    out = df.select(
        strip_text("c").alias("s"),
        recode("c", {"FROZEN FOOD": "FROZEN FOODS"}).alias("r"),
        parse_currency("v").alias("money"),
        parse_percent("p").alias("pct"),
        extract_number("m").alias("mags"),
        classify_patterns("c", [("%frozen%", "hit")], "miss").alias("k"),
    ).collect()
    assert [r["s"] for r in out] == ["Frozen Food", "x", None]
    assert [r["r"] for r in out] == ["FROZEN FOODS", None, None]
    assert [r["money"] for r in out] == [1200.0, None, None]
    assert [r["pct"] for r in out] == [56, None, None]
    assert [r["mags"] for r in out] == [2.0, 0.0, 0.0]
    assert [r["k"] for r in out] == ["hit", "miss", "miss"]


def test_dedupe_keeps_first_in_order(spark):
    df = spark.createDataFrame([(1, 3, "a"), (1, 1, "b"), (2, 5, "c"), (2, 5, "c"), (3, None, "d")],
                               "k int, o int, v string")
    first = {r["k"]: r["v"] for r in dedupe(df, ["k"], [("o", True)]).collect()}
    assert first == {1: "b", 2: "c", 3: "d"}
    none = {r["k"] for r in dedupe(df, ["k"], [("o", True)], keep="none").collect()}
    assert none == {3}


def test_top_k_with_ties_keeps_boundary_ties(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([9, 9, 7, 7, 7, 5, 1])], "id int, v int")
    got = sorted((r["id"], r["rank"]) for r in top_k_with_ties(df, "v", 3).collect())
    assert got == [(0, 1), (1, 1), (2, 3), (3, 3), (4, 3)]


def test_cumulative_sums_match_pandas(spark):
    rng = random.Random(7)
    rows = [(float(i), rng.randint(0, 5), rng.randint(0, 3)) for i in rng.sample(range(10_000), 2_000)]
    df = spark.createDataFrame(rows, "t double, a int, b int")
    got = cumulative_sums(df, [("t", False)], ["a", "b"]).toPandas().sort_values("t", ascending=False)
    want = pd.DataFrame(rows, columns=["t", "a", "b"]).sort_values("t", ascending=False)
    assert list(got["cum_a"]) == list(want["a"].cumsum())
    assert list(got["cum_b"]) == list(want["b"].cumsum())


def test_number_rows_and_positions_match_sorting(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 1, 2, 3, 4])) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, v int").repartition(7)
    order = [("v", False), ("id", True)]
    numbered = {r["id"]: r["position"] for r in number_rows(df, order).collect()}
    ranked = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert numbered == {r[0]: i + 1 for i, r in enumerate(ranked)}
    taken = take_positions(df, order, [26, 1, 1, 600]).collect()
    assert [(r["position"], r["request_index"], r["id"]) for r in taken] == [
        (26, 1, ranked[25][0]), (1, 2, ranked[0][0]), (1, 3, ranked[0][0])
    ]


def test_box_stats_tukey_hinges(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,)], "x double")
    r = box_stats(df, ["x"]).first()
    assert (r["lower_hinge"], r["median"], r["upper_hinge"]) == (2.0, 3.0, 4.0)
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (1.0, 4.0, 1)
    r = box_stats(spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double"), ["x"]).first()
    assert (r["lower_hinge"], r["upper_hinge"]) == (1.5, 3.5)


def test_histogram_sturges_counts_every_value_once(spark):
    rng = random.Random(1)
    values = [rng.randint(18, 95) for _ in range(777)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "age int")
    bins = histogram_sturges(df, "age", "n").orderBy("lower").collect()
    assert sum(b["n"] for b in bins) == 777
    widths = {round(b["upper"] - b["lower"], 9) for b in bins}
    assert widths == {10.0}
    for b in bins:
        first = b["lower"] == bins[0]["lower"]
        want = sum(1 for v in values if v is not None and (v > b["lower"] or (first and v >= b["lower"])) and v <= b["upper"])
        assert b["n"] == want


def test_density_matches_numpy(spark):
    rng = np.random.default_rng(4)
    vals = rng.normal(150, 30, 300)
    df = spark.createDataFrame([(bool(i % 2), float(v)) for i, v in enumerate(vals)], "g boolean, w double")
    got = density_by_group(df, "w", "g", 64).where("g").orderBy("point").toPandas()
    x = vals[1::2]
    n = len(x)
    sd = x.std(ddof=1)
    q1, q3 = np.percentile(x, [25, 75])
    h = 0.9 * min(sd, (q3 - q1) / 1.34) * n ** -0.2
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 64)
    dens = np.exp(-(((grid[:, None] - x[None, :]) / h) ** 2) / 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
    assert np.allclose(got["x"], grid) and np.allclose(got["density"], dens)


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 6.2, 5.0)], "a double, b double, c double")
    r = {(x["column_a"], x["column_b"]): x["r"] for x in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r[("a", "c")] is None and r[("c", "c")] is None
    assert abs(r[("a", "b")] - np.corrcoef([1, 2, 3], [2, 4.1, 6.2])[0, 1]) < 1e-12
    assert r[("a", "b")] == r[("b", "a")]


def test_cumulative_sums_do_not_use_a_single_partition_window(spark):
    df = spark.createDataFrame([(float(i), 1) for i in range(100)], "t double, a int")
    plan = cumulative_sums(df, [("t", False)], ["a"])._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_grouped_counts_keep_null_group(spark):
    df = spark.createDataFrame([(None,), ("a",), (None,)], "v string")
    got = {r["v"]: r["count"] for r in df.groupBy("v").count().collect()}
    assert got == {None: 2, "a": 1}
    assert df.select(F.count("v")).first()[0] == 1


def test_positions_and_missing_rows(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (2, None, float("nan")), (3, "c", None)], "k int, s string, x double")
    assert project_positions(df, [0, -1]).columns == ["k", "x"]
    assert sorted(r["k"] for r in missing_rows(df, "s", "k").collect()) == [2]
    assert sorted(r["k"] for r in missing_rows(df, "x", "k").collect()) == [2, 3]


def test_deep_pages_and_positions_use_numbering(spark, monkeypatch):
    rows = [(i, (i * 37) % 101) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, v int").repartition(5)
    order = [("v", True), ("id", True)]
    ranked = sorted(rows, key=lambda r: (r[1], r[0]))
    shallow = [r["id"] for r in slice_rows(df, order, 101, 50).orderBy("position").collect()]
    monkeypatch.setattr(ordering, "TOP_K_POSITIONS", 20)
    deep = [r["id"] for r in slice_rows(df, order, 101, 50).orderBy("position").collect()]
    taken = [(r["position"], r["id"]) for r in take_positions(df, order, [150, 3]).collect()]
    assert shallow == deep == [r[0] for r in ranked[100:150]]
    assert taken == [(150, ranked[149][0]), (3, ranked[2][0])]
