"""From raw documents to token ids: each stage works on what the one before it kept.

Every stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is
written and read again before the next stage. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, decontamination, personal_data, quality, simhash
from tessera.sources.tables import read_table, run_dir, write_table


def keep_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, radius=2, words=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark questions."""
    return decontamination.drop_leaks(docs, read_table(spark, base_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.mask_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The token ids of each document, and a digest of the bytes they decode to, to hold against its text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode_bytes(byte_bpe.encode_bytes(docs, path), path)
    return decoded.select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet in the shared work folder."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, base_dir), f"{folder}/{i}")
    return docs
