"""Aligning the tokens of two tokenizers on the same texts.

Both tokenizers cut a text into tokens, and some cuts fall on the same byte. Between
two neighbouring shared cuts stands a group: the fewest tokens of either side that
cover the same bytes. Tokens of one group are linked. How often two ids are linked over a
corpus tells which token of one vocabulary stands for which of the other, for example
to carry embeddings or distilled probabilities from one model to another.

The shared cuts are found by divide and conquer. A shared cut near the middle is
looked up by bisection, and both halves are divided in turn; a part without one is
a group. Neither tokenizer joins a character and the white space after it, so a text
is divided there first. Words repeat, and most are aligned once only.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto
from tokenizers import Tokenizer

from tessera.llm.batches import map_columns
from tessera.llm.pretokens import byte_level_tokens, encode_joined
from tessera.sources.tables import read_table, run_dir, write_table

#: Linked pairs that each executor may hold in memory; more are joined by a shuffle.
MOST_PAIRS = 2_000_000

#: Chunks that each Python process remembers; later ones are aligned anew.
MOST_CHUNKS = 300_000


def shared_groups(ends_a: list[int], ends_b: list[int]) -> list[tuple[int, int, int, int]]:
    """Cut two rows of token ends, which end at the same byte, at all places that both share.

    Returns the groups in order, each as ``(first_a, end_a, first_b, end_b)``.
    """
    groups = []
    parts = [(0, len(ends_a), 0, len(ends_b))]
    while parts:
        a, b, c, d = parts.pop()
        middle = (a + b - 1) // 2
        for step in range(1, b - a + 1) if d - c > 1 else ():
            # the middle one first, then those beside it in turn
            k = middle + (step // 2 if step % 2 else -(step // 2))
            if not a <= k < b - 1:
                continue
            j = bisect_left(ends_b, ends_a[k], c, d - 1)
            if j < d - 1 and ends_b[j] == ends_a[k]:
                parts += [(k + 1, b, j + 1, d), (a, k + 1, c, j + 1)]
                break
        else:
            groups.append((a, b, c, d))
    return groups


class Aligned(NamedTuple):
    """A chunk of text: its groups as text, its links (both ids in one number), and its tokens of each side."""

    groups: str
    links: bytes
    n_a: int
    n_b: int


_SPLIT = regex.compile(r"(?<=\P{White_Space})(?=[ \n])")
_UNUSUAL = re.compile(r"\s[ \n]")


def chunk_names(text: str) -> list[str]:
    """Cut ``text`` before each space or line end that follows no white space.

    In texts without runs of white space, a chunk is named without its leading space.
    Other chunks are named by a space and the whole chunk.
    """
    if _UNUSUAL.search(text):
        return [" " + chunk for chunk in _SPLIT.split(text)]
    return text.replace("\n", " \n").split(" ")[text[0] == " " :]


def chunk_text(name: str) -> str:
    return name[1:] if name[:1] == " " else name if name[:1] == "\n" else " " + name


class Aligner:
    """Aligns a byte-level BPE tokenizer (A) with a sentencepiece model (B).

    No piece of the model may hold white space after another character, except
    carriage returns. Each text is read with a space before it.
    """

    def __init__(self, tokenizer_path: str, pieces_path: str):
        self.a = Tokenizer.from_file(tokenizer_path)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.bytes_a = byte_level_tokens(self.a)
        self.sizes_a = np.array([len(t) for t in self.bytes_a])
        model = proto.ModelProto()
        with open(pieces_path, "rb") as stored:
            model.ParseFromString(stored.read())
        model.normalizer_spec.add_dummy_prefix = False  # texts come with their space
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.bytes_b = [
            bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else p.piece.replace("▁", " ").encode()
            for p in model.pieces
        ]
        if any(re.search(r"[^\s▁][ \n▁]", p.piece) for p in model.pieces):
            raise ValueError(f"{pieces_path}: a piece goes on after white space")
        self.known: dict[str, Aligned | None] = {}

    def _align_chunk(self, chunk: bytes, ids_a: list[int], ids_b: list[int]) -> Aligned | None:
        tokens_a, tokens_b = [self.bytes_a[i] for i in ids_a], [self.bytes_b[i] for i in ids_b]
        if b"".join(tokens_a) != chunk or b"".join(tokens_b) != chunk:
            return None
        ends = []
        for tokens in (tokens_a, tokens_b):
            at, own = 0, []
            for token in tokens:
                at += len(token)
                own.append(at)
            ends.append(own)
        text, links = [], array("q")
        for a, b, c, d in shared_groups(*ends):
            text.append(f"{','.join(map(str, ids_a[a:b]))}|{','.join(map(str, ids_b[c:d]))};")
            links.extend([x << 32 | y for x in ids_a[a:b] for y in ids_b[c:d]])
        return Aligned("".join(text), links.tobytes(), len(ids_a), len(ids_b))

    def align_chunks(self, chunks: list[str]) -> list[Aligned | None]:
        """The alignment of each chunk alone; None where the tokens are not the chunk's bytes."""
        coded_a = encode_joined(self.a, self.sizes_a, chunks)
        coded_b = self.b.encode(chunks, num_threads=1)
        return [
            self._align_chunk(chunk.encode(), array("I", a).tolist(), b) if chunk else Aligned("", b"", 0, 0)
            for chunk, a, b in zip(chunks, coded_a, coded_b, strict=True)
        ]

    def align(self, texts: list[str | None]) -> list[Aligned]:
        """The alignment of each text; without tokens if it is null or empty, or if the tokens are not its bytes."""
        named = [chunk_names(" " + text) if text else [] for text in texts]
        known = self.known
        missing = list(set().union(*named).difference(known))
        new = dict(zip(missing, self.align_chunks([chunk_text(name) for name in missing]), strict=True))
        if len(known) + len(new) <= MOST_CHUNKS:
            known.update(new)
            new = {}
        found = []
        for names in named:
            chunks = [new[name] if name in new else known[name] for name in names] if new else [known[n] for n in names]
            if not chunks or None in chunks:
                found.append(Aligned("", b"", 0, 0))
                continue
            groups, links, n_a, n_b = zip(*chunks, strict=True)
            found.append(Aligned("".join(groups)[:-1], b"".join(links), sum(n_a), sum(n_b)))
        return found


@lru_cache(maxsize=1)
def _aligner(tokenizer: str, pieces: str) -> Aligner:
    """The aligner for this Python process; workers live on from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(SparkFiles.get(tokenizer), SparkFiles.get(pieces))


def align_tokenizers(
    df: DataFrame, tokenizer_path: str, pieces_path: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The tokens of both tokenizers on every text of ``df``, in groups.

    Returns ``key``; ``n_a`` and ``n_b``, the tokens of each side; ``groups``, all
    groups in order as ``a1,a2|b1;a3|b2,b3`` (ids); ``pairs``, the distinct linked
    pairs of ids (A's id times 2**32 plus B's); and ``times``, how often each is linked.
    Null and empty texts have no tokens, nor have texts that the tokens do not give
    back exactly. Rows are never merged, and other columns of ``df`` play no part.
    """
    names = []
    for path in (tokenizer_path, pieces_path):
        df.sparkSession.sparkContext.addFile(path)
        names.append(os.path.basename(path))

    def start():
        aligner = _aligner(*names)

        def work(keys, texts):
            found = aligner.align(texts)
            counted = [np.unique(np.frombuffer(x.links, np.int64), return_counts=True) for x in found]
            ends = np.cumsum([0] + [len(p) for p, _ in counted]).astype(np.int32)
            pairs, times = (
                pa.ListArray.from_arrays(ends, np.concatenate([c[i] for c in counted]).astype(kind))
                for i, kind in ((0, np.int64), (1, np.int32))
            )
            return keys, [x.n_a for x in found], [x.n_b for x in found], [x.groups for x in found], pairs, times

        return work

    kind = df.schema[key].dataType.simpleString()
    columns = f"`{key}` {kind}, n_a long, n_b long, groups string, pairs array<long>, times array<int>"
    return map_columns(df.select(key, text), columns, start)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, the number of rows of ``aligned`` that hold it, and whether A's id is in no other pair more often."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("pair").alias("n_rows"))
    most = F.max("n_rows").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "n_rows", (F.col("n_rows") == most).alias("best"))


def add_link_counts(aligned: DataFrame, counts: DataFrame, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """``aligned`` without its pairs, but with ``n_links``, ``n_best`` and ``count_sum``.

    These are the links of a row, those whose pair is a best one, and the sum of their counts.
    Up to ``most_pairs`` counts are sent to every executor; more are joined by a shuffle, in which
    Spark splits the pairs that many rows share.
    """
    others = [c for c in aligned.columns if c not in ("pairs", "times")]
    rows = aligned.withColumn("row", F.monotonically_increasing_id())
    links = rows.select("row", *others, F.inline_outer(F.arrays_zip(F.col("pairs").alias("pair"), "times")))
    counts = F.broadcast(counts) if counts.count() <= most_pairs else counts
    return (
        links.join(counts, "pair", "left")
        .groupBy("row", *others)
        .agg(
            F.coalesce(F.sum("times"), F.lit(0)).alias("n_links"),
            F.coalesce(F.sum(F.when(F.col("best"), F.col("times"))), F.lit(0)).alias("n_best"),
            F.coalesce(F.sum(F.col("times") * F.col("n_rows")), F.lit(0)).alias("count_sum"),
        )
        .drop("row")
    )


def tokenizer_links_job(
    spark: SparkSession, base_dir: str, tokenizer_path: str | None = None, pieces_path: str | None = None
) -> DataFrame:
    """How well two vocabularies match on every document, and how usual its links are in the corpus.

    Documents with few best links are those on which a model with the other
    vocabulary is taught badly. The files default to ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces_path = pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    path = run_dir(spark, "alignment")
    aligned = align_tokenizers(read_table(spark, base_dir, "documents"), tokenizer_path, pieces_path)
    narrow = aligned.select(
        "doc_id", "n_a", "n_b",
        (F.size(F.split("groups", "\\|")) - 1).cast("long").alias("n_groups"),
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
        "pairs", "times",
    )
    stored = write_table(narrow, f"{path}/aligned")
    found = add_link_counts(stored, write_table(link_counts(stored), f"{path}/counts"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
