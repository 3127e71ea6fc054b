"""Idempotent, restart-safe publication of streaming aggregate updates."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import lasting_dir


def stream_paths(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """Checkpoint and sink folders for stream ``name`` over ``source``.

    Keyed by a hash of the source path, so each source keeps its own progress
    and a rerun over the same source resumes instead of starting again.
    """
    tag = hashlib.sha1(source.encode()).hexdigest()[:16]
    base = lasting_dir(spark, "streams", name, tag)
    return f"{base}/checkpoint", f"{base}/updates"


def batch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function adding a batch's updated rows to ``sink/batch_id=N``.

    A batch replayed after a failure or restart recomputes the same rows
    from the same offsets and state, so an extra copy in its folder changes
    nothing for :func:`latest_per_key`; nothing written earlier is deleted.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{sink}/batch_id={batch_id}")

    return write


def run_until_caught_up(updates: DataFrame, checkpoint: str, sink: str) -> None:
    """Run an update-mode aggregate stream over everything available now, then stop."""
    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(sink))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_per_key(spark: SparkSession, sink: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Current state: for each key the row from the highest batch that updated it."""
    try:
        updates = spark.read.parquet(sink)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # no batch has been written yet
    values = [c for c in updates.columns if c not in (*keys, "batch_id")]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
