"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has a bit set where more than half of the hashes of a document's
shingles have it set. Fingerprints within a small bit distance belong together.

Candidates come from masks that cover the radius r: every bit position gets a
non-zero code of r + 1 binary digits, and each of the 2^(r+1) - 1 masks keeps the positions
whose code has an odd overlap with the mask's own number. At most r positions
span at most r dimensions, so some mask keeps none of them, and any two
fingerprints within the radius agree under it. None is missed.

Candidates are linked without forming pairs: each lists what it reaches by
flipping half the radius, and two fingerprints meet in such a value exactly when
they are within the radius.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_columns
from tessera.llm.components import connected_components
from tessera.sources.tables import cut_lineage, read_table

BITS = 64


def fingerprint(text: str | None, words: int = 3, block: int = 1 << 16) -> int:
    """The SimHash fingerprint of a text, as a signed 64-bit number.

    Words are parted by ASCII white space, and A-Z are lower-cased. A shorter text
    is one shingle; a null text or one without words has the fingerprint zero.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    last = max(1, len(found) - words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, last, block):
        part = found[start : start + block + words - 1]
        if len(part) <= words:
            shingles = [b" ".join(part)]
        else:
            shingles = map(b" ".join, zip(*(part[i:] for i in range(words))))
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two values within ``radius`` bits agree under one of them."""
    numbers = range(1, 2 ** (radius + 1))
    codes = [1 + i % len(numbers) for i in range(BITS)]
    return [_signed(sum(1 << i for i, c in enumerate(codes) if (c & v).bit_count() % 2)) for v in numbers]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: int) -> list[int]:
    return [_signed(sum(1 << i for i in chosen)) for n in range(bits + 1) for chosen in combinations(range(BITS), n)]


def near_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``radius`` bits of each other, directly or through others.

    ``fingerprints`` has a distinct ``fingerprint`` and its ``node`` per row. The
    radius may be 0 to 3, as a fingerprint lists 64 values for 2 and 2,081 for 3.
    """
    if not 0 <= radius <= 3:
        raise ValueError("the radius must be 0 to 3")
    masked = fingerprints.select(
        "fingerprint",
        "node",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in covering_masks(radius)))).alias(
            "mask", "bucket"
        ),
    )
    shared = masked.groupBy("mask", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    candidates = masked.join(shared, ["mask", "bucket"]).select("fingerprint", "node").distinct()
    near, far = radius // 2, radius - radius // 2
    reached = candidates.select(
        "node",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseXOR(F.lit(m)) for m in _flips(far)))).alias("i", "value"),
    )
    # at most as many fingerprints meet in a value as can be flipped from it
    met = reached.groupBy("value").agg(
        F.min(F.when(F.col("i") < len(_flips(near)), F.col("node"))).alias("a"), F.collect_list("node").alias("nodes")
    )
    return (
        met.where(F.col("a").isNotNull() & (F.size("nodes") > 1))
        .select("a", F.explode("nodes").alias("b"))
        .where("a <> b")
        .distinct()
    )


def _grouped(df: DataFrame, radius: int, words: int, key: str, text: str) -> DataFrame:
    """``key``, ``text_hash``, ``fingerprint`` and ``first`` for every row: the row of its group with the smallest key.

    ``first`` has a ``key`` and a ``text_hash``. Groups are formed of fingerprints, so texts that
    share a key are told apart.
    """

    def start():
        return lambda keys, marks, texts: (keys, marks, [fingerprint(t, words) for t in texts])

    marked = map_columns(
        df.select(F.col(key).cast("long"), F.xxhash64(text), text), "key long, text_hash long, fingerprint long", start
    )
    marked = cut_lineage(marked)
    order = F.struct(F.col("key").isNull().alias("none"), "key", "text_hash")
    nodes = cut_lineage(marked.groupBy("fingerprint").agg(F.min(order).alias("first")))
    components = connected_components(near_links(nodes.select("fingerprint", F.col("fingerprint").alias("node")), radius))
    joined = nodes.join(components, nodes["fingerprint"] == components["node"], "left")
    # fingerprints without a neighbour are groups of their own; few have one
    firsts = joined.where("component is not null").groupBy("component").agg(F.min("first").alias("group_first"))
    found = joined.join(firsts, "component", "left").select("fingerprint", F.coalesce("group_first", "first").alias("first"))
    return marked.join(found, "fingerprint")


def near_duplicates(df: DataFrame, radius: int, words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (a signed number) and ``component_id`` for every row of ``df``.

    The component is the smallest key that can be reached over fingerprints at most
    ``radius`` bits apart. Texts without words share the fingerprint zero and are
    linked like any others. Keys are whole numbers; rows without one keep a null key, take part
    by their fingerprint, and get a null component if no row they reach has a key.
    """
    found = _grouped(df, radius, words, key, text)
    return found.select(F.col("key").alias(key), "fingerprint", F.col("first.key").alias("component_id"))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, so that one of each group can be kept."""
    found = near_duplicates(read_table(spark, base_dir, "documents"), radius=2)
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(df: DataFrame, radius: int, words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The row with the smallest key of each group of near duplicates, with all its columns.

    Rows with the same key and text count as one; of different texts with the smallest key, one stays. Rows
    without a key are kept only if their group has no row with one.
    """
    found = _grouped(df, radius, words, key, text).select(F.col("first.key").alias("_key"), F.col("first.text_hash").alias("_text"))
    kept = cut_lineage(found.groupBy("_key", "_text").agg(F.count("*").alias("_n")))
    hashed = df.withColumn("_text_hash", F.xxhash64(text))
    same = F.col(key).cast("long").eqNullSafe(F.col("_key")) & (F.col("_text_hash") == F.col("_text"))
    rows = hashed.join(kept, same, "left_semi")
    if rows.groupBy(key, "_text_hash").count().where("count > 1").isEmpty():
        return rows.drop("_text_hash")
    return rows.dropDuplicates([key, "_text_hash"]).drop("_text_hash")
