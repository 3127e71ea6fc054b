"""Benchmark questions in a corpus, also with other numbers, names and units.

Texts are turned into templates: a number, a name (a capitalised word within a
sentence) or a unit becomes a placeholder of its type. Windows of five template
words are joined by their hash. Windows that are written alike always count. Others
count where a document and a question agree along one alignment and the words
behind the placeholders mostly fit together as well: each name or unit of the
question stands for one in the document, as when the same question is asked
again with other values. Equal numbers can be different quantities, so each may
get a value of its own.

Everything runs as DataFrame functions. The questions' windows are broadcast in
blocks of at most ``BLOCK`` rows, each of about 100 bytes, so a benchmark of any size fits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import cut_lineage, read_table

WINDOW = 5
BLOCK = 500_000

#: A question counts as found if this share of its windows stands in a document, and at least so many or all of them.
LEAST_SHARE = 0.4
LEAST_WINDOWS = 6

#: So many windows in a row (30 words) are enough, however long the question is.
LONG_RUN = 26

#: Share of the places of names and units that must fit together along an alignment.
LEAST_FITTING = 0.8

NAME, NUMBER, UNIT = "\u0002", "\u0001", "\u0003"
UNITS = (
    "mm cm m km g kg mg l ml s ms h min inch inches foot feet yard yards mile miles meter meters metre metres gram "
    "grams kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon gallons second seconds minute "
    "minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros percent degrees"
).split()


def plain_words(text: Column) -> Column:
    """The words of a text, parted by white space, in lower case and without signs."""
    return F.split(F.regexp_replace(F.lower(text), r"[\p{P}\p{S}]+", ""), r"\s+")


def as_template(text: Column) -> Column:
    """A text with placeholders for its names and numbers; units are replaced word by word."""
    named = F.regexp_replace(text, r"(?<=[\p{Ll},;] )\p{Lu}\p{Ll}+", NAME)
    return F.regexp_replace(named, r"\p{N}+(?:[.,:/]\p{N}+)*", NUMBER)


def _slots() -> list[Column]:
    return [F.xxhash64(F.lit(x)) for x in (NAME, NUMBER, UNIT)]


def template_windows(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``place``, ``window``, ``written``, ``first``, ``last`` and ``slot`` for each word of each text.

    ``window`` is the hash of the template window that starts at the word, ``written`` that
    of the same words as written, ``first`` and ``last`` are hashes of its outer words as
    written. At the end of a text, where no whole window starts, ``last`` is null.
    ``slot`` is 2 for a number, 1 for a name or unit, and 0 for other words.
    """
    last = WINDOW - 1
    unit = F.xxhash64(F.lit(UNIT))
    return (
        df.select(key, plain_words(as_template(F.col(text))).alias("template"), plain_words(F.col(text)).alias("plain"))
        .select(
            key,
            F.transform("template", lambda w: F.when(w.isin(UNITS), unit).otherwise(F.xxhash64(w))).alias("template"),
            F.transform("plain", lambda w: F.xxhash64(w)).alias("plain"),
        )
        .select(
            key,
            F.posexplode(
                F.transform(
                    "template",
                    lambda x, i: F.struct(
                        F.xxhash64(x, *(F.get("template", i + k) for k in range(1, WINDOW))).alias("window"),
                        F.xxhash64(*(F.get("plain", i + k) for k in range(WINDOW))).alias("written"),
                        F.get("plain", i).alias("first"),
                        F.get("plain", i + last).alias("last"),
                        F.when(x == F.xxhash64(F.lit(NUMBER)), 2).when(x.isin(*_slots()), 1).otherwise(0).alias("slot"),
                    ),
                )
            ).alias("place", "at"),
        )
        .select(key, "place", "at.*")
    )


def questions(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """``question`` (a hash of id and text), ``item`` and ``text`` of every different question."""
    mark = F.xxhash64(F.col(item).isNull(), item, text).alias("question")
    return benchmark.where(F.col(text).isNotNull()).select(mark, F.col(item).alias("item"), text).dropDuplicates(["question"])


def question_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """The questions' telling windows, with the columns of :func:`template_windows`, ``number`` and ``n_windows``.

    A window tells something if at least three of its words are no placeholders.
    A question is an id with its text, so ids may repeat. ``number`` counts these windows within a question. Outer words are ``asked_first`` and ``asked_last``, and ``slot_first`` and ``slot_last`` tell their kinds.
    """
    in_order = Window.partitionBy("question").orderBy("place")
    whole = in_order.rowsBetween(0, WINDOW - 1)
    found = (
        template_windows(questions(benchmark, item, text), "question", text)
        .withColumn("slots", F.sum((F.col("slot") > 0).cast("int")).over(whole))
        .withColumn("slot_last", F.lead("slot", WINDOW - 1).over(in_order))
        .where(F.col("last").isNotNull() & (F.col("slots") <= WINDOW - 3))
        .select(
            "question",
            "place",
            F.row_number().over(in_order).alias("number"),
            "window",
            F.col("written").alias("asked_written"),
            F.col("first").alias("asked_first"),
            F.col("last").alias("asked_last"),
            F.col("slot").alias("slot_first"),
            "slot_last",
        )
    )
    sizes = found.groupBy("question").agg(F.count("*").alias("n_windows"))
    return cut_lineage(found.join(sizes, "question"))


def find_leaks(
    df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id"
) -> DataFrame:
    """``key``, ``item``, ``share`` (of the question's windows) and ``changed`` for every question found in a row of ``df``.

    ``changed`` tells whether words behind placeholders differ. Null and empty
    texts hold no question, and questions of fewer than five words, or of
    hardly any words but numbers and names, cannot be found. Rows with the same
    key count as one document.
    """
    windows = question_windows(benchmark, item)
    blocks = max(1, -(-windows.count() // BLOCK))
    places = template_windows(df.where(F.col(text).isNotNull()), key, text).select(
        F.col(key).alias("key"), F.col("place").alias("at"), "window", "written", "first", "last"
    )
    parts = [windows.where(F.pmod("window", F.lit(blocks)) == block) for block in range(blocks)]
    matches = cut_lineage(reduce(DataFrame.union, (places.join(F.broadcast(part), "window") for part in parts)))

    # along one alignment, each name or unit of the question should stand for one of the document, and the other way round
    aligned = matches.withColumn("shift", F.col("at") - F.col("place"))
    alignment = ["key", "question", "shift"]
    names = "spot", "slot", "asked", "own"
    ends = F.array(
        *(
            F.struct(*(c.alias(name) for c, name in zip(end, names, strict=True)))
            for end in (
                (F.col("place"), F.col("slot_first"), F.col("asked_first"), F.col("first")),
                (F.col("place") + WINDOW - 1, F.col("slot_last"), F.col("asked_last"), F.col("last")),
            )
        )
    )

    def most_first(side: str):
        return Window.partitionBy(*alignment, side).orderBy(F.desc("n"), "asked", "own")

    fitting = (
        aligned.where("written <> asked_written")
        .select(*alignment, F.inline(ends))
        .where("slot = 1")
        .groupBy(*alignment, "asked", "own")
        .agg(F.countDistinct("spot").alias("n"))
        .withColumns({f"best_{side}": F.row_number().over(most_first(side)) == 1 for side in ("asked", "own")})
        .groupBy(*alignment)
        .agg((F.least(*(F.sum(F.when(F.col(f"best_{s}"), F.col("n"))) for s in ("asked", "own"))) / F.sum("n")).alias("fitting"))
    )
    literal = F.col("written") == F.col("asked_written")
    counted = (
        aligned.join(fitting, alignment, "left")
        .where(literal | (F.coalesce("fitting", F.lit(1.0)) >= LEAST_FITTING))
        .groupBy(*[*alignment, "place", "number", "n_windows"])
        .agg(F.max(~literal).alias("changed"))
    )
    in_order = Window.partitionBy(*alignment).orderBy("number")
    needed = F.least("n_windows", F.greatest(LEAST_SHARE * F.col("n_windows"), F.lit(LEAST_WINDOWS)))
    return (
        counted.withColumn("run", F.col("number") - F.row_number().over(in_order))
        .withColumn("length", F.count("*").over(Window.partitionBy(*alignment, "run")))
        .groupBy("key", "question")
        .agg(F.countDistinct("place").alias("n"), F.first("n_windows").alias("n_windows"), F.max("changed").alias("changed"), F.max("length").alias("longest"))
        .where((F.col("n") >= needed) | (F.col("longest") >= LONG_RUN))
        .join(questions(benchmark, item, text).select("question", "item"), "question")
        .groupBy("key", "item")
        .agg(F.max(F.col("n") / F.col("n_windows")).alias("share"), F.min("changed").alias("changed"))
        .select(F.col("key").alias(key), F.col("item").alias(item), "share", "changed")
    )


def benchmark_leaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold which benchmark questions, literally or with other values."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def drop_leaks(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` that hold no benchmark question, with all their columns; rows without a key are told apart by their text."""
    marked = df.withColumn("_row_hash", F.xxhash64(key, text))
    leaks = find_leaks(marked, benchmark, "_row_hash", text).select("_row_hash").distinct()
    return marked.join(leaks, "_row_hash", "left_anti").select(*df.columns)
