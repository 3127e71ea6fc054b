"""Sums of NumPy arrays over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows given to the function at a time; bounds its intermediate arrays.
ROWS_AT_ONCE = 4096


def summed_arrays(df: DataFrame, size: int, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``compute(rows)`` over the rows of ``df``, as a flat array of ``size`` numbers.

    ``compute`` gets a matrix with one line per row and one column per column of
    ``df``; a NULL is NaN. Each task adds up one array, and Spark adds those of all
    tasks, so only the sum reaches the driver.
    """
    numbers = df.select(*[F.col(f"`{c}`").cast("double") for c in df.columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            for start in range(0, len(rows), ROWS_AT_ONCE):
                total += compute(rows[start : start + ROWS_AT_ONCE]).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["total"])

    parts = numbers.mapInArrow(run, "total array<double>").select(F.posexplode("total").alias("i", "x"))
    found = np.zeros(size)
    for r in parts.groupBy("i").agg(F.sum("x").alias("x")).collect():
        found[r["i"]] = r["x"]
    return found
