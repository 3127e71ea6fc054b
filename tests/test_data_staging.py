"""CSV staging, narrow deduplication, level treatments and class metrics on small rows built here."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F
from tessera.operators.profiling import profile_cardinality_approx
from tessera.plans.readmission import distinct_by_key, encounter_numeric_summary
from tessera.plans.readmission_risk import FEATURES, probability_calibration
from tessera.sources.tables import load_csv, run_dir, stage_csv


def test_csv_gives_every_text_back(spark):
    # made up to hold everything that a CSV dialect can trip over
    texts = [
        "plain", " padded ", "\ttab\t", 'a "quoted" word', '"', '""', "comma, semicolon; pipe|", "back\\slash", "\\", 'end\\"',
        "line\nbreak", "carriage\r\nreturn", "old\rbreak", "None", "null", " ? ", "na", " ", "naïve 文字 🙂", "#note", "'", "\n", "x,",
    ]
    rows = [(i, t, i / 7) for i, t in enumerate(texts)]
    missing = [(100, None, None), (101, "", 1e300), (102, "NA", -0.1), (103, "?", 5e-324), (None, "twice", 1.0), (None, "twice", 1.0)]
    df = spark.createDataFrame(rows + missing, "k int, `t,x` string, v double")
    path = run_dir(spark, "csv")
    stage_csv(df, path, rows_per_file=5)
    found = load_csv(spark, path, df.schema)
    want = [(k, None if t in ("", "NA", "?") else t, v) for k, t, v in rows + missing]
    assert found.schema.simpleString() == df.schema.simpleString()
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_narrow_rows_stay_apart_if_other_columns_differ(spark):
    df = spark.createDataFrame(
        [(1, 5, "a", None), (1, 5, "a", None), (1, 5, None, "a"), (2, 5, "b", "c"), (2, 5, "b", "c")],
        "tmpID long, n int, s string, t string",
    )
    assert sorted(map(tuple, distinct_by_key(df, ["n"]).collect())) == [(1, 5), (1, 5), (2, 5)]


def test_texts_are_not_shuffled_for_numeric_summaries(spark, odd_dir):
    encounters = spark.read.parquet(f"{odd_dir}/encounters.parquet")
    plan = encounter_numeric_summary(encounters)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("desc" in line for line in shuffles)


def test_few_distinct_values_are_counted_exactly(spark):
    df = spark.range(20_000).select(
        *[F.concat(F.lit(f"{i}-"), F.col("id") % 99).alias(f"c{i}") for i in range(6)],
        F.when(F.col("id") % 2 == 0, F.lit("one")).alias("one"), F.lit(None).cast("string").alias("none"), "id",
    )
    counts = {r["column_name"]: r["approx_distinct"] for r in profile_cardinality_approx(df).collect()}
    assert [counts[f"c{i}"] for i in range(6)] == [99] * 6
    assert counts["one"] == 1 and counts["none"] == 0 and abs(counts["id"] - 20_000) < 1000


def test_calibrated_probabilities_match_the_observed_rates(spark):
    rng = random.Random(5)
    rows = []
    for i in range(8000):
        x = [rng.gauss(0, 1) for _ in FEATURES]
        y = int(rng.random() < 1 / (1 + math.exp(-1.5 * x[0] + x[1])))
        rows.append((i, "train" if i % 2 else "test", *x, y, bool(y)))
    columns = ", ".join(f"{c} double" for c in FEATURES)
    df = spark.createDataFrame(rows, f"tmpID int, dataset string, {columns}, y int, readmitted_y boolean")
    found = probability_calibration(df).collect()
    assert sum(r["encounters"] for r in found) == 4000
    for r in found:
        assert r["bin"] / 10 <= r["mean_probability"] <= (r["bin"] + 1) / 10
        assert abs(r["observed_rate"] - r["mean_probability"]) < 0.1
