"""Streaming jobs: rounds and listings arrive in several files over time.

Each test writes the arrival files itself, runs the stream, adds more files
(late rounds and repeated deliveries among them), runs again - a restart
from the saved progress - and checks that the published result equals the
batch answer over everything delivered.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from tessera.plans import grocery
from tessera.plans.game import GAME_STANDINGS_STREAM_SQL
from tessera.streaming.game_standings import game_standings_stream
from tessera.streaming.store_brand import store_brand_share_stream

from .oracle import assert_matches_sql


def _arrivals(source_table: str, order_col: str, parts: int, folder: str) -> list[str]:
    table = pq.read_table(source_table)
    table = table.take(pc.sort_indices(table, sort_keys=[(order_col, "ascending")]))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"arrival_{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _single_table_dir(folder: str, name: str, files: list[str]) -> str:
    """A folder laid out like a table set, holding ``name`` as the union of ``files``."""
    import pyarrow as pa

    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.concat_tables([pq.read_table(f) for f in files]), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_game_standings_stream_counts_late_and_repeated_rounds_once(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = os.path.join(work, "staged")
    os.makedirs(staged)
    files = _arrivals(os.path.join(odd_dir, "game_rounds.parquet"), "received_at", 3, staged)
    source = os.path.join(work, "source")
    os.makedirs(source)
    schema = spark.read.parquet(files[0]).schema
    os.link(files[0], os.path.join(source, "a0.parquet"))
    os.link(files[1], os.path.join(source, "a1.parquet"))
    first = game_standings_stream(spark, source, schema).count()
    os.link(files[2], os.path.join(source, "a2.parquet"))
    # Repeated delivery of the first file's rounds, arriving last.
    os.link(files[0], os.path.join(source, "a3.parquet"))
    result = game_standings_stream(spark, source, schema)
    expected_dir = _single_table_dir(os.path.join(work, "expected"), "game_rounds", files)
    assert_matches_sql(result, expected_dir, GAME_STANDINGS_STREAM_SQL)
    assert result.count() >= first
    again = game_standings_stream(spark, source, schema)
    assert_matches_sql(again, expected_dir, GAME_STANDINGS_STREAM_SQL)


def test_store_brand_stream_matches_batch_share(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = os.path.join(work, "staged")
    os.makedirs(staged)
    files = _arrivals(os.path.join(odd_dir, "grocery_products.parquet"), "SCRAPED_AT", 2, staged)
    source = os.path.join(work, "source")
    os.makedirs(source)
    schema = spark.read.parquet(files[0]).schema
    os.link(files[0], os.path.join(source, "a0.parquet"))
    store_brand_share_stream(spark, source, schema).collect()
    os.link(files[1], os.path.join(source, "a1.parquet"))
    result = store_brand_share_stream(spark, source, schema)
    expected_dir = _single_table_dir(os.path.join(work, "expected"), "grocery_products", files)
    assert_matches_sql(result, expected_dir, grocery.STORE_BRAND_SHARE_STREAM_SQL)
