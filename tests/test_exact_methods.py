"""Selection, sketches, array sums and resamples, against NumPy, pandas and counts by hand."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import quantiles
from tessera.operators.distributions import chi_square_upper
from tessera.operators.profiling import profile_cardinality_approx
from tessera.operators.statistics import independence_tests, pair_panels
from tessera.sources.tables import infer_types, load_untyped_csv, replace_csv, run_dir, stage_csv, work_dir


@pytest.mark.parametrize("few", [0, 10_000])
def test_quantiles_equal_numpy(spark, monkeypatch, few):
    monkeypatch.setattr(quantiles, "FEW_ROWS", few)
    rng = np.random.default_rng(1)
    groups = {
        "skewed": np.exp(rng.normal(0, 20, 5001)),
        "ties": rng.integers(0, 5, 3000).astype(float),
        "signs": np.array([-1.7e308, 1.7e308, 0.0, 5e-324, -5e-324, 1.0]),
        "one": np.array([3.5]),
        None: np.array([1.0, 2.0]),
    }
    rows = [(g, float(v)) for g, own in groups.items() for v in own] + [("one", None), ("one", math.nan), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    shares = (0.0, 0.1, 0.25, 0.5, 0.999, 1.0)
    found = quantiles.exact_quantiles(df, "g", "v", shares)
    assert set(found) == set(groups)
    for g, own in groups.items():
        if g != "signs":  # the span of these overflows in NumPy
            assert found[g] == pytest.approx(np.quantile(own, shares).tolist(), rel=1e-12)
    assert found["signs"][0] == -1.7e308 and found["signs"][-1] == 1.7e308
    assert quantiles.exact_quantiles(df.limit(0), "g", "v", shares) == {}


def test_sketches_count_distinct_values(spark):
    df = spark.range(60_000).select(
        "id", (F.col("id") % 20_000).cast("string").alias("many"), (F.col("id") % 99).alias("few"), F.lit(None).cast("int").alias("none")
    )
    found = {r["column_name"]: r["approx_distinct"] for r in profile_cardinality_approx(df).collect()}
    assert found["few"] == 99 and found["none"] == 0
    assert abs(found["id"] - 60_000) < 0.03 * 60_000 and abs(found["many"] - 20_000) < 0.03 * 20_000


def test_pair_panels_equal_pandas(spark):
    rng = np.random.default_rng(2)
    frame = pd.DataFrame({"a": rng.normal(1e6, 1, 500), "b": rng.integers(0, 9, 500).astype(float), "c": 4.0})
    frame.loc[rng.random(500) < 0.2, "a"] = np.nan
    frame.loc[rng.random(500) < 0.3, "b"] = np.nan
    rows = [tuple(None if math.isnan(v) else v for v in r) for r in frame.itertuples(index=False)]
    found = pair_panels(spark.createDataFrame(rows, "a double, b double, c double").repartition(5), ["a", "b", "c"]).toPandas()
    for (a, b), own in found.groupby(["column_a", "column_b"]):
        both = frame[[a, b]].dropna()
        first = own.iloc[0]
        assert first["n"] == len(both)
        assert [first["mean_a"], first["mean_b"]] == pytest.approx(both.mean().tolist())
        assert [first["sd_a"], first["sd_b"]] == pytest.approx(both.std().tolist(), abs=1e-9)
        assert first["covariance"] == pytest.approx(both.cov().iloc[0, 1], abs=1e-9)
        r = both.corr().iloc[0, 1]
        assert math.isnan(r) and pd.isna(first["r"]) or first["r"] == pytest.approx(r)
        present = frame[frame[a].notna()]
        width = (present[a].max() - present[a].min()) / 10 or 1.0
        part = np.minimum(np.floor((present[a] - present[a].min()) / width), 9).astype(int)
        grouped = present[b].groupby(part)
        assert dict(zip(own["bin"], own["bin_n"])) == grouped.count().to_dict()
        assert own.set_index("bin")["bin_mean_b"].dropna().to_dict() == pytest.approx(grouped.mean().dropna().to_dict())
    assert pair_panels(spark.createDataFrame([], "a double, b double"), ["a", "b"]).count() == 0


def test_chi_square_tail():
    # with two degrees of freedom the tail is exp(-x / 2); with one it is that of a squared normal value
    for x in (0.0, 0.3, 2.0, 9.0, 60.0):
        assert chi_square_upper(x, 2) == pytest.approx(math.exp(-x / 2))
        assert chi_square_upper(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)))
    # the tail grows by a known term with every two degrees more
    for x, df in ((5.0, 4), (30.0, 20), (990.0, 1000), (1100.0, 1000), (100_500.0, 100_000)):
        step = math.exp((df / 2) * math.log(x / 2) - x / 2 - math.lgamma(df / 2 + 1))
        assert chi_square_upper(x, df + 2) - chi_square_upper(x, df) == pytest.approx(step, rel=1e-6)


def test_independence_of_features(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["p", "q", None]), "same", None, rng.random() < 0.4) for _ in range(900)]
    rows += [("p", "same", None, True)] * 100
    df = spark.createDataFrame(rows, "a string, b string, c string, y boolean")
    found = {r["feature"]: r for r in independence_tests(df, ["a", "b", "c"], "y").collect()}
    table = Counter((r[0], r[3]) for r in rows if r[0])
    n = sum(table.values())
    expected = 0.0
    for level in "pq":
        for y in (True, False):
            share = sum(table[level, o] for o in (True, False)) * sum(table[v, y] for v in "pq") / n
            expected += (table[level, y] - share) ** 2 / share
    assert found["a"]["rows"] == n and found["a"]["levels"] == 2
    assert found["a"]["chi_square"] == pytest.approx(expected)
    assert found["a"]["cramers_v"] == pytest.approx(math.sqrt(expected / n))
    assert (found["b"]["levels"], found["b"]["chi_square"], found["c"]["rows"], found["c"]["p_value"]) == (1, None, 0, None)


def test_types_are_found_from_values(spark):
    columns = {
        "whole": ["1", "-20", "NA"], "number": ["1", "2.5", "NaN"], "large": ["1.5E10", "-2.0E-7", ""], "percent": ["5 %", "1", "2"],
        "comma": ["1,5", "2", "3"], "padded": [" 1", "2", "3"], "none": ["NA", "", None], "long": ["99999999999999999999", "1", "2"],
        "half.named": ["1.", "2", "3"],
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{c}` string" for c in columns))
    typed = infer_types(df)
    assert [k for _, k in typed.dtypes] == ["bigint", "double", "double", "string", "string", "string", "string", "string", "string"]
    assert [r["number"] for r in typed.collect()] == [1.0, 2.5, None]
    assert {k for _, k in infer_types(df.limit(0)).dtypes} == {"string"}


def test_tables_staged_as_csv_come_back_without_a_schema(spark):
    rows = [(1, 2.0, " a ", None), (2, 3e7, 'b "c"\nd', "x"), (None, None, "NA", "é")]
    df = spark.createDataFrame(rows, "k int, v double, t string, u string")
    path = run_dir(spark, "untyped")
    stage_csv(df, path)
    found = load_untyped_csv(spark, path)
    assert [k for _, k in found.dtypes] == ["bigint", "double", "string", "string"]
    want = [(k, v, None if t == "NA" else t, u) for k, v, t, u in rows]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_an_export_replaces_its_own_earlier_version_only(spark):
    first = spark.createDataFrame([(1, 0.25), (2, None)], "tmpID bigint, score double").coalesce(1)
    path = replace_csv(first, "test", "scores.csv")
    assert replace_csv(first.where("tmpID = 2"), "test", "scores.csv") == path
    folder = path.removeprefix("file:")
    assert os.listdir(os.path.dirname(folder)) == ["scores.csv"]
    text = "".join(open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.endswith(".csv"))
    assert text == "tmpID,score\n2,NA\n"
    other = work_dir(spark, "exports", "test", "other.csv").removeprefix("file:")
    os.makedirs(other)
    with pytest.raises(FileExistsError):
        replace_csv(first, "test", "other.csv")
    assert os.listdir(other) == []


def test_a_failed_export_leaves_the_last_one(spark):
    good = spark.createDataFrame([(1,)], "k int")
    path = replace_csv(good, "test", "kept.csv")
    with pytest.raises(Exception):
        replace_csv(good.select(F.raise_error(F.lit("made to fail"))), "test", "kept.csv")
    assert spark.read.option("header", True).csv(path).count() == 1
