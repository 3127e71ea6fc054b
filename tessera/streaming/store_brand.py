"""Store-brand share per department, maintained as catalogue listings stream in.

State per department is two counters (store-brand rows and rows with an
ID), so state size is bounded by the number of departments whatever the
catalogue's size. Each micro-batch publishes only departments it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.grocery import STORE_BRAND, brand_class, canonical_category
from tessera.streaming.sinks import latest_per_key, run_until_caught_up, stream_paths


def department_counters(listings: DataFrame) -> DataFrame:
    """Streaming aggregate: per canonical department, store-brand rows and identified rows."""
    return (
        listings.select(
            canonical_category().alias("category"),
            (brand_class() == F.lit(STORE_BRAND)).cast("long").alias("is_store"),
            F.col("ID").isNotNull().cast("long").alias("has_id"),
        )
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("is_store").alias("store_brand_count"), F.sum("has_id").alias("total_count"))
    )


def store_brand_share_stream(spark: SparkSession, source: str, schema) -> DataFrame:
    """Advance the stream over all files now in ``source`` and return the current shares."""
    checkpoint, sink = stream_paths(spark, "store_brand_share", source)
    stream = spark.readStream.schema(schema).parquet(source)
    run_until_caught_up(department_counters(stream), checkpoint, sink)
    current = latest_per_key(
        spark, sink, ["category"], "category string, store_brand_count bigint, total_count bigint"
    )
    pct = F.try_divide(F.col("store_brand_count") * F.lit(100.0), F.col("total_count"))
    return (
        current.where(F.col("store_brand_count") > 0)
        .select(
            "category",
            F.col("store_brand_count").cast("bigint").alias("store_brand_count"),
            F.col("total_count").cast("bigint").alias("total_count"),
            F.concat(pct.cast("decimal(38,2)").cast("string"), F.lit("%")).alias("store_brand_percentage"),
            pct.alias("__pct"),
        )
        .orderBy(F.desc_nulls_last("__pct"), "category")
        .drop("__pct")
    )


def store_brand_share_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue file of ``base_dir`` read as a stream of listings."""
    table = f"{base_dir.rstrip('/')}/grocery_products.parquet"
    schema = spark.read.parquet(table).schema
    # A glob keeps the file source from treating the single file as a folder.
    return store_brand_share_stream(spark, table[:-1] + "[t]", schema)
