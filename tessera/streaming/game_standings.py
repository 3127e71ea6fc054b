"""Match results maintained while logged rounds arrive, late and repeated ones included.

Repeated deliveries are dropped by streaming deduplication on
``(match_id, round_no)``. Late rounds must still count however late they are,
so the deduplication keeps its keys without a watermark; its state is one
key per distinct valid round, partitioned by the key hash across the cluster
(use the RocksDB state store provider for very large logs). Match totals are
a streaming aggregate keyed by match, published per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.game import ROUND_KEY, is_valid_move, leader, normalise_move, payoff_table
from tessera.streaming.sinks import latest_per_key, run_until_caught_up, stream_paths


def match_totals(rounds: DataFrame) -> DataFrame:
    """Streaming aggregate of valid distinct rounds into per-match totals."""
    valid = rounds.where(is_valid_move("choice_a") & is_valid_move("choice_b")).select(
        "match_id",
        "round_no",
        normalise_move("choice_a").alias("choice_a"),
        normalise_move("choice_b").alias("choice_b"),
    )
    once = valid.dropDuplicates(ROUND_KEY)
    scored = once.join(F.broadcast(payoff_table(rounds.sparkSession)), ["choice_a", "choice_b"])
    return scored.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.sum("points_a").cast("bigint").alias("total_a"),
        F.sum("points_b").cast("bigint").alias("total_b"),
    )


def game_standings_stream(spark: SparkSession, source: str, schema) -> DataFrame:
    """Advance the stream over all files now in ``source`` and return every match's result."""
    checkpoint, sink = stream_paths(spark, "game_standings", source)
    stream = spark.readStream.schema(schema).parquet(source)
    run_until_caught_up(match_totals(stream), checkpoint, sink)
    current = latest_per_key(
        spark, sink, ["match_id"], "match_id bigint, rounds bigint, total_a bigint, total_b bigint"
    )
    return current.select(
        "match_id",
        F.col("rounds").cast("bigint").alias("rounds"),
        "total_a",
        "total_b",
        leader(F.col("total_a"), F.col("total_b")).alias("final_result"),
    )


def game_standings_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The decision log of ``base_dir`` read as a stream of rounds."""
    table = f"{base_dir.rstrip('/')}/game_rounds.parquet"
    schema = spark.read.parquet(table).schema
    return game_standings_stream(spark, table[:-1] + "[t]", schema)
