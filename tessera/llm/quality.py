"""Quality rules: plain text statistics and the perplexity of a character model.

A document fails if it is very short or repeats itself a lot. Of the others, a
modified Kneser-Ney model of their language, counted over all texts, gives
the perplexity per letter: all characters must be predicted, but only letters count
as text, so signs between words do not water it down. Every language has its own band
of usual values, wider for shorter texts. Above it lies text that hardly looks like the
language, such as menus and strings of signs; below it text of few, common words.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_columns
from tessera.llm.char_models import add_rest, any_characters, count_grams, fit_char_models
from tessera.sources.tables import cut_lineage, read_table

ORDER = 4
WINDOW = 5
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

#: Half the width of a band for long texts, in robust standard deviations of the language's texts.
BAND = 3.5

#: Least standard deviation of a language, in nats per letter: near copies of one text say nothing about others.
LEAST_SPREAD = 0.02

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: ASCII bytes that are no letters, and all bytes but the first of longer characters.
NO_LETTERS = bytes(b for b in range(0xC0) if not chr(b).isalpha() or b >= 0x80)


def count_letters(text: str | None) -> int:
    """Letters of a text; every character beyond ASCII counts as one."""
    return len((text or "").encode().translate(None, NO_LETTERS))


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """The values named in STATISTICS.

    Words are parted by ASCII white space. Repeated lines are those with a word that
    equal an earlier line; repeated words stand in a window of five words that
    the text holds twice or more.
    """
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()
    spaces = sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window which occurs twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    bits = len(numbers).bit_length()
    if WINDOW * bits < 64:
        keys = sum(ids[i : i + n] << (bits * i) for i in range(WINDOW))
    else:
        # number the pairs, then the fours, then the fives: each number stands for one sequence of words
        pairs = _number(ids[:-1], ids[1:])
        keys = _number(_number(pairs[:-2], pairs[2:])[:-1], ids[4:])
    ordered = np.sort(keys)
    if (ordered[1:] != ordered[:-1]).all():
        return 0
    _, windows, counts = np.unique(keys, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[windows] > 1)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + WINDOW, -1)
    return int((np.cumsum(covered) > 0).sum())


def _number(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.unique(a * (int(b.max()) + 1) + b, return_inverse=True)[1]


def failed_rules() -> Column:
    """Whether the statistics alone reject a document."""
    return (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )


def judge_quality(df: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``key``, ``row_hash``, the STATISTICS, ``base_failed``, ``perplexity`` and ``kept`` for every row of ``df``.

    A null text is an empty one and fails. A row without a language is held against the one whose
    model fits best. Without any language the statistics decide alone, and the
    perplexity is null. ``row_hash`` tells rows with the same key but other texts apart.
    """
    marks = F.xxhash64(key, text).alias("row_hash"), F.xxhash64(text).alias("text_hash")
    rows = df.select(key, *marks, text, F.col(lang).cast("string").alias("lang"))
    models = fit_char_models(count_grams(rows, ORDER, any_characters, text), ORDER, any_characters, modified=True)
    shared = df.sparkSession.sparkContext.broadcast(models)

    def start():
        def work(keys, marks, text_marks, texts, langs, rest):
            stats = zip(*map(text_statistics, texts), strict=True)
            if (models := shared.value) is None:
                return keys, marks, text_marks, *stats, langs, [0] * len(texts), [None] * len(texts)
            entropy, sizes = models.score(texts, rest)
            own = [models.groups.index(g) if g in models.groups else e.argmin() for g, e in zip(langs, entropy)]
            per_letter = entropy[np.arange(len(own)), own] * sizes / np.maximum(1, list(map(count_letters, texts)))
            return keys, marks, text_marks, *stats, [models.groups[g] for g in own], sizes, per_letter

        return work

    kind = df.schema[key].dataType.simpleString()
    numbers = ", ".join(f"{name} long" for name in STATISTICS)
    schema = f"`{key}` {kind}, row_hash long, text_hash long, {numbers}, used_lang string, size long, entropy double"
    scored = map_columns(add_rest(rows, models, text), schema, start).withColumn("base_failed", failed_rules())
    scored = cut_lineage(scored)

    # copies count once, or many copies of one text would set the band for all others
    distinct = scored.where("not base_failed").groupBy("used_lang", "text_hash")
    usual = (
        distinct.agg(F.min("entropy").alias("entropy"), F.min("size").alias("size"))
        .groupBy("used_lang")
        .agg(
            F.percentile_approx("entropy", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10000).alias("q"),
            F.percentile_approx("size", 0.5).alias("usual_size"),
        )
        .select(
            F.col("used_lang").alias("of_lang"),
            F.col("q")[1].alias("middle"),
            F.greatest((F.col("q")[2] - F.col("q")[0]) / 1.349, F.lit(LEAST_SPREAD)).alias("spread"),
            "usual_size",
        )
    )
    width = BAND * F.col("spread") * F.sqrt(1 + F.col("usual_size") / F.greatest("size", F.lit(1)))
    usual_text = F.abs(F.col("entropy") - F.col("middle")) <= width
    # one row per language, and one for texts without any
    return scored.join(F.broadcast(usual), F.col("used_lang").eqNullSafe(F.col("of_lang")), "left").select(
        key,
        "row_hash",
        *STATISTICS,
        "base_failed",
        F.exp("entropy").alias("perplexity"),
        (~F.col("base_failed") & F.coalesce(usual_text, F.lit(True))).alias("kept"),
    )


def quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    return judge_quality(read_table(spark, base_dir, "documents")).drop("row_hash")


def drop_low_quality(df: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``df`` that the quality rules keep, with all their columns."""
    rejected = judge_quality(df, key, text, lang).where("not kept").select("row_hash").distinct()
    return df.join(rejected, F.xxhash64(key, text) == rejected["row_hash"], "left_anti")
