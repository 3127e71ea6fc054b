"""Fill-in-the-middle training texts, and back.

A model learns to write the middle of a text when it sees what stands before and
after it first. Each text is cut at two places into prefix, middle and suffix. A
sentinel is put before each part, and whole blocks of the text then change places
inside one byte buffer. A block rotation is three reversals: both blocks, then
their union. The inverse rotation gives the text back exactly.

========  ============================================
``psm``   ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
``spm``   ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
``plain`` the text as it is
========  ============================================
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_columns
from tessera.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


def rotate(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start:middle`` and ``middle:end`` in place."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def byte_offsets(data: bytes, characters: int, cuts: list[int]) -> list[int]:
    """Where the code points at ``cuts`` begin in UTF-8 ``data`` of ``characters`` code points."""
    if len(data) == characters:
        return cuts
    starts = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    return [int(starts[c]) if c < characters else len(data) for c in cuts]


def rearrange(text: str, first: int, second: int, suffix_first: bool) -> str:
    """``text`` with its middle (code points ``first`` to ``second``) moved to the end, and sentinels."""
    buffer = bytearray(text.encode())
    first, second = byte_offsets(buffer, len(text), [first, second])
    for place, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[place:place] = sentinel
    middle_at, suffix_at = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    rotate(buffer, 0 if suffix_first else middle_at, suffix_at, len(buffer))
    return buffer.decode()


def restore(output: str, form: str) -> str:
    """The text that :func:`rearrange` was given; a ``plain`` output is the text itself."""
    if form == "plain":
        return output
    buffer = bytearray(output.encode())
    # the last block of the text stands first in the part that was rotated
    start, middle = (0, buffer.find(PREFIX)) if form == "spm" else (buffer.find(SUFFIX), buffer.find(MIDDLE))
    rotate(buffer, start, middle, len(buffer))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.find(sentinel)
        del buffer[at : at + len(sentinel)]
    return buffer.decode()


def chances(key: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the key and the seed alone, so a repeated task draws the same ones."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return np.frombuffer(digest[:16], ">u4").tolist()


def fill_in_middle(
    df: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, percent: int = 90, percent_spm: int = 20
) -> DataFrame:
    """Every text of ``df``, about ``percent`` of them in a form that moves the middle to the end.

    Returns ``key``, ``n`` (code points of the text), ``form``, ``prefix_chars``
    and ``middle_chars`` (NULL if plain) and ``output``. Of the rearranged texts,
    ``percent_spm`` percent have the suffix first. A null text is an empty one. Empty
    texts, and texts that hold a sentinel themselves, stay plain. Rows are never
    merged: repeated rows give equal results, and rows with the same key are cut
    by the same chances. Other columns of ``df`` play no part.
    """

    def start():
        sentinels = [s.decode() for s in (PREFIX, SUFFIX, MIDDLE)]

        def one(k, value):
            value = value or ""
            n = len(value)
            h = chances(k, seed)
            if not value or h[2] % 100 >= percent or any(s in value for s in sentinels):
                return n, "plain", None, None, value
            first, second = sorted((h[0] % (n + 1), h[1] % (n + 1)))
            suffix_first = h[3] % 100 < percent_spm
            return (
                n, "spm" if suffix_first else "psm", first, second - first,
                rearrange(value, first, second, suffix_first),
            )

        def work(keys, texts):
            rows = [one(k, value) for k, value in zip(keys, texts, strict=True)]
            return keys, *(zip(*rows, strict=True) if rows else [[]] * 5)

        return lambda keys, texts: tuple(map(list, work(keys, texts)))

    kind = df.schema[key].dataType.simpleString()
    columns = f"`{key}` {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return map_columns(df.select(key, text), columns, start)


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The original text of each row of :func:`fill_in_middle`."""

    @F.pandas_udf("string")
    def restored(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([restore(o, f) for o, f in zip(outputs, forms, strict=True)], dtype=object)

    return restored(output, form)


def fill_in_middle_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form, cuts and digests of every rearranged document, and of the text rebuilt from it.

    A training job keeps the digests to verify that nothing was lost.
    """
    moved = fill_in_middle(read_table(spark, base_dir, "documents"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(), 256).alias("restored_sha256"),
    )
