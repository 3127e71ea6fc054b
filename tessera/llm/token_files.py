"""Token ids as compact binary files: frequency-ranked ids in a byte-aligned code.

Ids are replaced by their rank in the corpus, most frequent first, so that most
take one byte. Each rank is stored in 1 to 4 little-endian bytes; the lengths
stand in a separate stream of control bytes, four lengths to a byte. A reader
looks up the four lengths of every control byte in a table and then gathers all
ranks of a block at once.

The files are Parquet, so any store that Spark reaches can hold them and a task
that is run again leaves no half-written file. ``<path>/ids`` lists the id of
each rank. In ``<path>/blocks`` a row is a block of documents:

``part, block``     position of the block; blocks in this order hold ascending keys
``tokens_before``   tokens of the part's earlier blocks
``n_tokens``        tokens of the block
``keys, sizes``     key and number of tokens of each document
``control, data``   the two streams; a document begins at a whole control byte
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from tessera.llm.batches import map_columns, slices
from tessera.llm.pretokens import ChunkEncoder, byte_level_tokens, encode_joined
from tessera.sources.tables import read_table, run_dir

BLOCK_TOKENS = 1 << 20

#: The four code lengths that a control byte stands for, lowest bits first.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """The control bytes and data bytes of 32-bit ranks, filled up with zeros to whole control bytes."""
    filled = np.zeros((-(-len(ranks) // 4), 4), "<u4")
    filled.reshape(-1)[: len(ranks)] = ranks
    extra = (filled > 0xFF).astype(np.uint8) + (filled > 0xFFFF) + (filled > 0xFFFFFF)
    control = extra[:, 0] | extra[:, 1] << 2 | extra[:, 2] << 4 | extra[:, 3] << 6
    data = filled.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra.reshape(-1, 1)]
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes) -> np.ndarray:
    """All ranks of the two streams, with the zeros that fill them up."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    stored = np.frombuffer(data, np.uint8)
    ranks = stored[starts].astype("<u4")
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        ranks[longer] |= stored[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


@lru_cache(maxsize=1)
def _encoder(name: str) -> ChunkEncoder:
    """The tokenizer for this Python process; workers live on from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    sizes = np.array([len(token) for token in byte_level_tokens(tokenizer)])
    return ChunkEncoder(lambda chunks: encode_joined(tokenizer, sizes, chunks))


def id_bytes_for(tokenizer_path: str, end_id: int) -> int:
    """2 if every id of the vocabulary and ``end_id`` fit in 16 bits, else 4."""
    largest = max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
    return 2 if largest < 1 << 16 else 4


def encode_texts(
    df: DataFrame, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text", id_bytes: int = 4
) -> DataFrame:
    """``key`` and ``codes`` (ids of ``id_bytes`` bytes in a row, little-endian) for every row, each with ``end_id`` last.

    A null text is an empty one. The tokenizer must split a text as
    :mod:`tessera.llm.pretokens` describes, and its ids must fit (see :func:`id_bytes_for`).
    """
    df.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    end = end_id.to_bytes(id_bytes, "little")

    def start():
        encoder = _encoder(name)

        def work(keys, texts):
            ids, sizes = encoder.encode(texts)
            stored, at, codes = ids.astype(f"<u{id_bytes}", copy=False).tobytes(), 0, []
            for size in (id_bytes * sizes).tolist():
                codes.append(stored[at : at + size] + end)
                at += size
            return keys, codes

        return work

    return map_columns(df.select(F.col(key).cast("long"), text), f"`{key}` long, codes binary", start)


def rank_ids(coded: DataFrame, id_bytes: int = 4) -> np.ndarray:
    """All ids that occur in ``coded``, most frequent first; at most one for each token of the vocabulary."""

    def start():
        def work(codes):
            counts = np.bincount(np.frombuffer(b"".join(codes), f"<u{id_bytes}"))
            ids = np.flatnonzero(counts)
            return pa.array(ids), pa.array(counts[ids])

        return work

    counts = map_columns(coded.select("codes"), "id long, n long", start).groupBy("id").agg(F.sum("n").alias("n"))
    rows = counts.toArrow()
    ids, n = rows["id"].to_numpy(), rows["n"].to_numpy()
    return ids[np.lexsort((ids, -n))].astype(np.uint32)


def write_token_files(coded: DataFrame, path: str, key: str = "doc_id", id_bytes: int = 4) -> None:
    """Write the documents of ``coded`` (``key`` and ``codes``) to a new ``path``, in ascending order of ``key``.

    ``id_bytes`` is the size of the ids in ``codes``; the files are the same for any size.

    Documents with the same key, and those without one (which come first), are
    ordered by a hash of their ids, so the files do not depend on how the input
    was partitioned.
    """
    spark = coded.sparkSession
    by_rank = rank_ids(coded, id_bytes)
    spark.createDataFrame(
        pa.table({"rank": np.arange(len(by_rank)), "id": by_rank.astype(np.int64)})
    ).coalesce(1).write.parquet(f"{path}/ids")
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))
    shared = spark.sparkContext.broadcast(ranks)
    kinds = to_arrow_schema(T.StructType.fromDDL(BLOCKS))

    (
        coded.select(F.col(key).alias("key"), F.xxhash64("codes").alias("tie"), "codes")
        .repartitionByRange("key", "tie")
        .sortWithinPartitions("key", "tie")
        .select(F.spark_partition_id().alias("part"), "key", "codes")
        # packed after the sort, since finding the ranges runs everything before it once more
        .mapInArrow(lambda batches: _pack_blocks(batches, shared.value, kinds, id_bytes), BLOCKS)
        .write.option("compression", "zstd")
        .parquet(f"{path}/blocks")
    )


BLOCKS = (
    "part int, block int, tokens_before long, n_tokens long, "
    "keys array<long>, sizes array<long>, control binary, data binary"
)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], ranks: np.ndarray, kinds: pa.Schema, id_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack the sorted documents of a partition in blocks of about BLOCK_TOKENS tokens.

    ``ranks`` has the rank of each id, and ``id_bytes`` is the size of the ids in the documents.
    """
    keys: list[int | None] = []
    codes: list[bytes] = []
    part = before = tokens = block = 0

    def packed() -> pa.RecordBatch:
        sizes = np.array([len(c) // id_bytes for c in codes], np.int64)
        room = -(-sizes // 4) * 4  # each document begins at a whole control byte
        shift = np.cumsum(room - sizes) - (room - sizes)
        filled = np.zeros(room.sum(), np.uint32)
        filled[np.arange(tokens) + np.repeat(shift, sizes)] = ranks[np.frombuffer(b"".join(codes), f"<u{id_bytes}")]
        row = (part, block, before, tokens, keys, sizes, *pack(filled))
        return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, kinds)], schema=kinds)

    for batch in slices(batches, 64):
        part = batch.column("part")[0].as_py()
        keys += batch.column("key").to_pylist()
        more = batch.column("codes").to_pylist()
        codes += more
        tokens += sum(map(len, more)) // id_bytes
        if tokens >= BLOCK_TOKENS:
            yield packed()
            keys, codes, before, tokens, block = [], [], before + tokens, 0, block + 1
    if keys:
        yield packed()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``codes`` of every stored document."""
    by_rank = spark.read.parquet(f"{path}/ids").orderBy("rank").toArrow()["id"].to_numpy().astype("<u4")
    shared = spark.sparkContext.broadcast(by_rank)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # one row per file, so one small table
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        blocks.groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    )
    def start():
        def work(starts, keys, sizes, controls, datas):
            out = [], [], [], []
            for at, own_keys, own_sizes, control, data in zip(starts, keys, sizes, controls, datas, strict=True):
                ids = shared.value[unpack(control, data)]
                place = 0
                for k, n in zip(own_keys, own_sizes, strict=True):
                    for column, x in zip(out, (k, at, n, ids[place : place + n].tobytes()), strict=True):
                        column.append(x)
                    at += n
                    place += -(-n // 4) * 4
            return out

        return work

    start_at = F.col("part_start") + F.col("tokens_before")
    stored = blocks.join(F.broadcast(parts), "part").select(start_at, "keys", "sizes", "control", "data")
    return map_columns(stored, "key long, start long, n_tokens long, codes binary", start, rows=1)


def token_file_index_job(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files, and list where each document starts, its length and its checksum.

    A training job uses the list to seek documents and to verify what it reads.
    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that
    TOKENIZER_DIR names; id 2 ends each document.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = run_dir(spark, "token_files")
    id_bytes = id_bytes_for(tokenizer_path, end_id=2)  # half the size is half the shuffle
    encode_texts(read_table(spark, base_dir, "documents"), tokenizer_path, end_id=2, id_bytes=id_bytes).write.option(
        "compression", "zstd"
    ).parquet(f"{path}/encoded")
    write_token_files(spark.read.parquet(f"{path}/encoded"), f"{path}/files", id_bytes=id_bytes)
    stored = read_token_files(spark, f"{path}/files")
    return stored.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("codes").alias("ids_crc32"))
