"""Statistics whose counts, partitions or missing values once led to wrong results or failures."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F
from tessera.operators.ordering import cumulative_sums
from tessera.operators.statistics import box_stats
from tessera.plans.households import young_family_age_profile
from tessera.streaming.sinks import latest_per_key


def test_running_sums_with_thousands_of_shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    df = spark.range(20_000).select("id", F.lit(1).alias("one")).coalesce(1).cache()
    df.count()
    spark.conf.set("spark.sql.shuffle.partitions", "3000")
    try:
        summed = cumulative_sums(df, [("id", True)], ["one"])
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert summed.where("cum_one <> id + 1").count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_hinges_are_exact_order_statistics(spark):
    values = sorted([0.0] * 16 + [float(i % 7) for i in range(43)])
    row = box_stats(spark.createDataFrame([(v,) for v in values], "x double"), ["x"]).first().asDict()
    half = (len(values) + 1) // 2
    hinges = statistics.median(values[:half]), statistics.median(values[-half:])
    assert set(hinges) <= set(row.values())


def test_mean_spend_counts_only_rows_with_a_spend(spark):
    rows = [(30.0, "code", s, 1.0) for s in (10.0, None)] + [(31.0, "code", 40.0, 1.0)]
    df = spark.createDataFrame(
        rows, "Age double, PresenceOfChildrenCode string, y_householdSpend double, home_value double"
    )
    from tessera.plans import households

    df = df.withColumn("PresenceOfChildrenCode", F.lit(list(households.CHILD_CODES)[0]))
    assert {r["weighted_mean_spend"] for r in young_family_age_profile(df).collect()} == {25.0}


def test_unreadable_updates_are_no_empty_result(spark, tmp_path):
    assert latest_per_key(spark, str(tmp_path / "none"), ["k"], "k int, v int").count() == 0
    (tmp_path / "batch_id=0").mkdir()
    (tmp_path / "batch_id=0" / "part.parquet").write_text("not a table")  # corrupted on purpose
    with pytest.raises(Exception):
        latest_per_key(spark, str(tmp_path), ["k"], "k int, v int").count()
