"""Physical plans: the flagship reads the catalogue once, and relational jobs run no Python."""

from __future__ import annotations

import pytest

from tessera.operators.ordering import head_tail
from tessera.plans import grocery


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_store_brand_share_is_one_pruned_scan_without_join(spark, small_dir):
    plan = _plan(grocery.store_brand_share_job(spark, small_dir))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
    assert "ReadSchema: struct<ID:bigint,CATEGORY:string,BRAND:string>" in plan


def test_tail_positions_match_sorting(spark):
    rows = [(i, (i * 7) % 13 if i % 5 else None) for i in range(60)]
    df = spark.createDataFrame(rows, "id int, v int").repartition(4)
    order = [("v", False), ("id", True)]
    ranked = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    got = sorted((r["position"], r["id"]) for r in head_tail(df, order, 7, "tail").collect())
    assert got == [(i + 1, ranked[i][0]) for i in range(53, 60)]
