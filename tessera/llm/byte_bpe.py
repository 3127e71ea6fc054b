"""Byte-level BPE encoding and decoding through a sentencepiece model.

A byte-level vocabulary lists byte strings by merge rank. Each byte is mapped to
one character, each token becomes a piece scored by its negative rank, and the
pieces are serialised as a sentencepiece BPE model without any normalisation.
The model then merges in the order of the ranks. Texts are split by the
vocabulary's pattern first, and each part is encoded alone.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from tessera.llm.batches import map_columns, slices
from tessera.llm.pretokens import SPLIT_PATTERN, ChunkEncoder
from tessera.sources.tables import read_table

#: One character for each byte; none is white space or has a meaning to sentencepiece.
BYTE_CHARACTERS = "".join(chr(0x100 + b) for b in range(256))

#: Words that each Python process remembers.
MOST_CHUNKS = 200_000

#: Tokens decoded in one go; bounds the memory that long texts take.
TOKENS_AT_ONCE = 1 << 20


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, by rank; each line holds a token in base64 and its rank."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks are not numbered from 0 without gaps")
    return [ranked[i] for i in range(len(ranked))]


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose pieces are the tokens by rank, with the unknown piece after them."""
    model = proto.ModelProto()
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(tokens) + 1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=_as_characters(token), score=-rank)
    model.pieces.add(piece="<unk>", score=-len(tokens), type=proto.ModelProto.SentencePiece.UNKNOWN)
    return model.SerializeToString()


def _as_characters(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", BYTE_CHARACTERS)[0]


class ByteBpe:
    """Encodes and decodes with the vocabulary of one rank file."""

    def __init__(self, path: str):
        tokens = read_ranks(path)
        self.path = path
        self.stored = np.frombuffer(b"".join(tokens), np.uint8)  # all tokens by rank
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.encoder = ChunkEncoder(self._encode_chunks, MOST_CHUNKS)

    @cached_property
    def pieces(self) -> sentencepiece.SentencePieceProcessor:
        """The model, built when a process first encodes; one that only decodes does without it."""
        return sentencepiece.SentencePieceProcessor(model_proto=serialise_model(read_ranks(self.path)))

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        parts = [self.split(chunk) for chunk in chunks]
        coded = self.pieces.encode([_as_characters(p.encode()) for ps in parts for p in ps], num_threads=1)
        coded = iter(coded)
        return [array("I", [i for _ in ps for i in next(coded)]).tobytes() for ps in parts]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and the number of tokens of each text."""
        return self.encoder.encode(texts)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """All bytes that the ids stand for, in a row."""
        sizes, starts = self.sizes[ids], self.starts[ids]
        # within a token each byte follows the one before it; a token's first byte is a jump
        steps = np.ones(int(sizes.sum()), np.int64)
        steps[np.cumsum(sizes) - sizes] = starts - np.concatenate([[0], (starts + sizes - 1)[:-1]])
        return self.stored[np.cumsum(steps)]


@lru_cache(maxsize=1)
def _vocabulary(name: str) -> ByteBpe:
    """The vocabulary for this Python process; workers live on from task to task."""
    return ByteBpe(SparkFiles.get(name))


def _share(spark: SparkSession, path: str) -> str:
    """Send the rank file to every executor, and return its name there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_bytes(df: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (array of token ids) for every row of ``df``.

    Null and empty texts get an empty array. Rows are never merged, so repeated
    keys and rows stay, and other columns of ``df`` play no part.
    """
    name = _share(df.sparkSession, ranks_path)

    def start():
        vocabulary = _vocabulary(name)

        def work(keys, texts):
            ids, sizes = vocabulary.encode(texts)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            return keys, pa.ListArray.from_arrays(ends, ids.astype(np.int32))

        return work

    kind = df.schema[key].dataType.simpleString()
    return map_columns(df.select(key, text), f"`{key}` {kind}, ids array<int>", start)


def decode_bytes(df: DataFrame, ranks_path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key``, ``ids`` and ``decoded`` (the bytes that the ids stand for) for every row of ``df``."""
    name = _share(df.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in slices(batches):
            coded = batch.column(1)
            flat = coded.flatten().to_numpy()
            parts = [vocabulary.decode(flat[i : i + TOKENS_AT_ONCE]) for i in range(0, len(flat), TOKENS_AT_ONCE)]
            ends = np.cumsum(coded.value_lengths().fill_null(0).to_numpy())
            offsets = np.concatenate([[0], np.cumsum(vocabulary.sizes[flat])])[np.concatenate([[0], ends])]
            data = [pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(b"".join(parts))]
            decoded = pa.Array.from_buffers(pa.binary(), len(coded), [None, *data])
            yield pa.RecordBatch.from_arrays([batch.column(0), coded, decoded], names=[key, ids, "decoded"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, F.col(ids).cast("array<int>")).mapInArrow(run, f"`{key}` {kind}, `{ids}` array<int>, decoded binary")


def byte_bpe_round_trip_job(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the bytes they decode to.

    A reader compares the digests with those of another tokenizer and of the
    texts themselves. The rank file defaults to ``byte_bpe_50k.tiktoken`` in the
    folder that TOKENIZER_DIR names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = read_table(spark, base_dir, "documents")
    coded = decode_bytes(encode_bytes(documents, path), path)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
