"""Running Python on whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

ROWS_AT_ONCE = 512


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``rows`` rows, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_columns(
    df: DataFrame, schema: str, start: Callable[[], Callable[..., tuple]], rows: int = ROWS_AT_ONCE
) -> DataFrame:
    """Replace the rows of ``df`` by the columns that Python computes from them.

    ``start`` runs once per task and returns the function for the batches. That
    function gets one Python list per column of ``df`` and returns one list or
    Arrow array per column of ``schema`` (a DDL string). It sees at most ``rows``
    rows at a time.
    """
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in slices(batches, rows):
            found = work(*(c.to_pylist() for c in batch.columns))
            arrays = [
                x.cast(f.type) if isinstance(x, pa.Array) else pa.array(x, type=f.type)
                for x, f in zip(found, arrow, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(run, schema)


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """The rows whose key is among the ``rows`` smallest by hash: the same ones however ``df`` is partitioned."""
    order = F.xxhash64(key)
    last = df.select(order.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return df.where(order <= last) if last is not None else df.limit(0)
