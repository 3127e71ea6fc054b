"""Column profiles: schema, missing values, summaries, cardinality.

Each profile is computed in a single aggregate over the table whatever its
width: one ``agg`` builds every per-column statistic and the one-row result
is unpivoted into one row per column. The driver only ever sees results
sized by the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.expressions import MISSING_TOKENS, strip_text


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def _long_form(wide: DataFrame, names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """One-row wide aggregate with columns ``i__field`` -> one row per name."""
    rows = [
        F.struct(
            F.lit(n).alias("column_name"),
            *[F.col(f"`{i}__{f}`").alias(f) for f in fields],
        )
        for i, n in enumerate(names)
    ]
    return wide.select(F.inline(F.array(*rows)))


def profile_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Column names, positions, Spark SQL types, row count and non-NULL count per column.

    NaN counts as a present value here.
    """
    fields = df.schema.fields
    wide = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(_c(f.name)).alias(f"{i}__nn") for i, f in enumerate(fields)],
    )
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("rows").alias("row_count"),
            F.col(f"`{i}__nn`").alias("non_null_count"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(F.inline(F.array(*rows)))


def profile_missing(df: DataFrame, tokens: Sequence[str] = ()) -> DataFrame:
    """Missing counts per column.

    ``missing_count``: NULL values, plus NaN in floating-point columns.
    ``blank_count``: text that is empty or only white space (0 for non-text).
    ``token_count``: non-NULL text that is blank or one of ``tokens``.
    ``missing_fraction``: ``missing_count`` over the row count.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        c = _c(f.name)
        missing = c.isNull() | F.isnan(c) if _is_float(f.dataType) else c.isNull()
        aggs.append(F.count_if(missing).alias(f"{i}__missing_count"))
        if isinstance(f.dataType, T.StringType):
            s = strip_text(c)
            aggs.append(F.count_if(s == "").alias(f"{i}__blank_count"))
            tok = (s == "") | s.isin(list(tokens)) if tokens else s == ""
            aggs.append(F.count_if(tok).alias(f"{i}__token_count"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{i}__blank_count"))
            aggs.append(F.lit(0).cast("bigint").alias(f"{i}__token_count"))
    wide = df.agg(*aggs)
    out = _long_form(wide.withColumns({f"{i}__rows": F.col("rows") for i in range(len(fields))}),
                     [f.name for f in fields], ["missing_count", "blank_count", "token_count", "rows"])
    return out.withColumn(
        "missing_fraction", F.try_divide(F.col("missing_count").cast("double"), F.col("rows"))
    )


def profile_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Minimum, interpolated quartiles, mean, maximum and NULL count of numeric columns.

    ``percentile`` is exact (it interpolates at ``1 + p (n - 1)``); Spark
    computes it with a partial aggregate of value counts, so repeated values
    collapse before the shuffle.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = _c(c).cast("double")
        aggs += [
            F.min(x).alias(f"{i}__min"),
            F.percentile(x, F.lit(0.25)).alias(f"{i}__q1"),
            F.percentile(x, F.lit(0.5)).alias(f"{i}__median"),
            F.percentile(x, F.lit(0.75)).alias(f"{i}__q3"),
            F.avg(x).alias(f"{i}__mean"),
            F.max(x).alias(f"{i}__max"),
            F.count_if(x.isNull()).alias(f"{i}__missing"),
        ]
    return _long_form(df.agg(*aggs), cols, ["min", "q1", "median", "q3", "mean", "max", "missing"])


def profile_cardinality(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct values per column, a NULL counting as one more value.

    Exact distinct counts over many columns would plan one ``Expand`` copy of
    every row per column; instead the columns are unpivoted into
    ``(column, value)`` pairs that are deduplicated by one shuffle and counted.
    """
    cols = list(cols or df.columns)
    pairs = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), _c(c).cast("string").alias("value"))
                    for c in cols
                ]
            )
        ).alias("p")
    ).select("p.*")
    distinct_pairs = pairs.distinct()
    return distinct_pairs.groupBy("column_name").agg(
        (F.count("value") + F.max(F.col("value").isNull().cast("int"))).alias("distinct_values")
    )


def profile_cardinality_approx(
    df: DataFrame, cols: Sequence[str] | None = None, log_buckets: int = 14, exact_below: int = 100
) -> DataFrame:
    """Distinct non-NULL values per column: estimates of HyperLogLog sketches, but exact counts under ``exact_below`` values.

    A sketch has ``2 ** log_buckets`` small registers; each task fills its own and they merge
    without seeing a value again. The relative error is about 0.8% at 14. Columns whose
    estimate lies below twice ``exact_below`` are counted in a second pass, which shuffles only
    their few values.
    """
    cols = list(cols or df.columns)
    sketches = [F.hll_sketch_agg(_c(c).cast("string"), F.lit(log_buckets)) for c in cols]
    found = df.agg(*[F.coalesce(F.hll_sketch_estimate(x), F.lit(0)).alias(str(i)) for i, x in enumerate(sketches)]).first()
    counts = dict(zip(cols, found, strict=True))
    few = [c for c in cols if counts[c] < 2 * exact_below]
    if few:
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), _c(c).cast("string").alias("value")) for c in few])
        exact = df.select(F.inline(values)).distinct().groupBy("column_name").agg(F.count("value").alias("n"))
        counts |= {r["column_name"]: r["n"] for r in exact.collect()}
    return df.sparkSession.createDataFrame(list(counts.items()), "column_name string, approx_distinct long")


def sparse_columns(df: DataFrame, max_missing: float, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing fraction of each column and whether it exceeds ``max_missing``."""
    cols = list(cols or df.columns)
    wide = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(_c(c).isNull()).alias(f"{i}__nulls") for i, c in enumerate(cols)],
    )
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.try_divide(F.col(f"`{i}__nulls`").cast("double"), F.col("rows")).alias("missing_fraction"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*rows))).withColumn(
        "sparse", F.col("missing_fraction") > F.lit(float(max_missing))
    )


def drop_sparse_columns(df: DataFrame, max_missing: float, measure_on: DataFrame | None = None) -> DataFrame:
    """Drop every column whose missing fraction (over ``measure_on``) exceeds ``max_missing``."""
    report = sparse_columns(measure_on if measure_on is not None else df, max_missing).collect()
    return df.drop(*[r["column_name"] for r in report if r["sparse"]])


def constant_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Columns holding one value on every row and never NULL, with that value."""
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        s = _c(c).cast("string")
        aggs += [F.min(s).alias(f"{i}__lo"), F.max(s).alias(f"{i}__hi"), F.count(s).alias(f"{i}__nn")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"`{i}__lo`").alias("value"),
            ((F.col(f"`{i}__lo`") == F.col(f"`{i}__hi`")) & (F.col(f"`{i}__nn`") == F.col("rows"))).alias(
                "constant"
            ),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*rows))).where("constant").drop("constant")


def drop_constant_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop columns that hold a single value on every row."""
    return df.drop(*[r["column_name"] for r in constant_columns(df, cols).collect()])


def missing_tokens_profile(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """NULLs and missing-value tokens per column, and their combined fraction."""
    prof = profile_missing(df, tokens)
    return prof.select(
        "column_name",
        F.col("missing_count").alias("null_count"),
        "token_count",
        F.try_divide(
            (F.col("missing_count") + F.col("token_count")).cast("double"), F.col("rows")
        ).alias("missing_fraction"),
    )
