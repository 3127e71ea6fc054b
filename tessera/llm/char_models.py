"""Character n-gram language models with Kneser-Ney smoothing, one per language.

Spark counts the n-grams of all texts. From the counts of the longest n-grams
follow all shorter ones, since Kneser-Ney smoothing counts those by the number
of different characters before them. The model keeps, for each length, the
n-grams' 64-bit hashes in a sorted array and beside it their interpolated
log-probabilities in every language, so a whole batch of texts is scored by
binary searches.

The number of character n-grams levels off, as spelling is limited, but many
languages or scripts can have more than fit in memory. Each n-gram has a score in
every language. At most ``MOST_SCORES`` scores of the longest n-grams are sent to the
executors, those of the n-grams that are most frequent in any language.
If there are more, Spark works out the same probabilities from tables of all
counts, and texts get the share of their other n-grams by a join. So the limit
bounds memory and changes no result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import map_columns
from tessera.sources.tables import cut_lineage

MOST_SCORES = 5_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)

#: Turns the code points of texts into those that a model sees.
Normaliser = Callable[[np.ndarray], np.ndarray]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    table = np.full(0x110000, ord(" "), np.uint32)
    for point in range(0x110000):
        if (c := chr(point)).isalpha():
            table[point] = ord(low) if len(low := c.lower()) == 1 else point
    return table


def only_letters(points: np.ndarray) -> np.ndarray:
    """Lower-case letters, with one space for each run of anything else."""
    points = _letters()[points]
    space = points == ord(" ")
    return points[~(space & np.concatenate([[True], space[:-1]]))] if len(points) else points


def any_characters(points: np.ndarray) -> np.ndarray:
    """Letters, digits and signs as they are, with every digit as 0 and white space as a space."""
    table = _characters()
    return table[points]


@lru_cache(maxsize=1)
def _characters() -> np.ndarray:
    table = np.arange(0x110000, dtype=np.uint32)
    for point in range(0x110000):
        if (c := chr(point)).isspace():
            table[point] = ord(" ")
        elif c.isdigit():
            table[point] = ord("0")
    return table


def code_points(text: str | None, order: int, normalise: Normaliser) -> np.ndarray:
    """The characters of a text after ``order - 1`` spaces, which stand for its beginning."""
    points = normalise(np.frombuffer((text or "").encode("utf-32-le"), np.uint32))
    return np.concatenate([np.full(order - 1, ord(" "), np.uint32), points])


def hashes(points: np.ndarray, length: int, order: int) -> np.ndarray:
    """A 64-bit hash of the last ``length`` characters at each position from ``order - 1`` on."""
    n = max(0, len(points) - order + 1)
    mixed = np.full(n, length, np.uint64)
    for k in range(length, 0, -1):
        start = order - k
        mixed = (mixed ^ points[start : start + n]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed


def count_grams(df: DataFrame, order: int, normalise: Normaliser, text: str = "text", group: str = "lang") -> DataFrame:
    """``group``, ``gram`` (a string of ``order`` characters) and its count ``n`` over all texts.

    Each task adds up what a slice of rows holds before anything is shuffled.
    Rows without a group are left out; null texts hold no n-grams.
    """

    def start():
        def work(texts, groups):
            by_group: dict[str, list[np.ndarray]] = {}
            for t, g in zip(texts, groups, strict=True):
                by_group.setdefault(g, []).append(code_points(t, order, normalise))
            found: tuple[list, list, list] = ([], [], [])
            for g, points in by_group.items():
                # the spaces before each text keep grams from reaching across two texts
                together = np.concatenate(points)
                _, first, n = np.unique(hashes(together, order, order), return_index=True, return_counts=True)
                if len(first):
                    grams = np.lib.stride_tricks.sliding_window_view(together, order)[first]
                    joined = grams.astype("<u4").tobytes().decode("utf-32-le")
                    found[0].extend([g] * len(first))
                    found[1].extend(joined[i : i + order] for i in range(0, len(joined), order))
                    found[2].extend(n.tolist())
            return found

        return work

    rows = df.where(F.col(group).isNotNull()).select(text, group)
    counted = map_columns(rows, f"`{group}` string, gram string, n long", start, rows=1024)
    return counted.groupBy(group, "gram").agg(F.sum("n").alias("n"))


def _look_up(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in a sorted array, and whether it does."""
    at = np.searchsorted(known, keys)
    return at, known.take(at, mode="clip") == keys


@dataclass
class StoredCounts:
    """Tables of all n-grams, for models that do not fit in memory.

    ``grams[k]`` has ``group``, ``gram`` (k + 1 characters) and ``left``, its count less the
    discount. ``contexts[k]`` has ``group``, ``context`` (k characters), ``total`` and ``freed``,
    the sums of the counts and of the discounts after it.
    """

    groups: list[str]
    grams: list[DataFrame]
    contexts: list[DataFrame]
    characters: int
    unseen: float

    def log_probabilities(self, wanted: DataFrame) -> DataFrame:
        """``gram`` and ``scores`` (a log-probability per group) for each distinct ``gram`` of ``wanted``."""
        order = len(self.grams)
        groups = F.explode(F.array(*map(F.lit, self.groups))).alias("group")
        known = F.broadcast(self.grams[0].select(F.col("gram").alias("known")).distinct())
        rows = wanted.select("gram").distinct().join(known, F.substring("gram", order, 1) == F.col("known"), "left")
        rows = rows.select("gram", "known", groups).withColumn("p", F.lit(1 / self.characters))
        for k in range(order):
            grams = self.grams[k].select("group", F.col("gram").alias("part"), "left")
            contexts = self.contexts[k].withColumnRenamed("context", "before")
            if k < 2:  # single characters are few, and some are very frequent
                grams, contexts = F.broadcast(grams) if k == 0 else grams, F.broadcast(contexts)
            rows = (
                rows.withColumn("part", F.substring("gram", order - k, k + 1))
                .withColumn("before", F.substring("gram", order - k, k))
                .join(grams, ["group", "part"], "left")
                .join(contexts, ["group", "before"], "left")
            )
            p = F.coalesce((F.coalesce("left", F.lit(0.0)) + F.col("freed") * F.col("p")) / F.col("total"), "p")
            if k == 0:
                p = F.when(F.col("known").isNull(), F.exp(F.lit(self.unseen))).otherwise(p)
            rows = rows.select("gram", "known", "group", p.alias("p"))
        by_group = F.array_sort(F.collect_list(F.struct("group", F.log("p").alias("score"))))
        return rows.groupBy("gram").agg(by_group["score"].alias("scores"))


@dataclass
class CharModels:
    """Models of all ``groups``, for n-grams of 1 to ``order`` characters.

    ``grams[k]`` are sorted hashes of n-grams of k + 1 characters and ``scores[k]``
    their log-probabilities, a column per group. ``contexts[k]`` and ``backoffs[k]``
    are the same for the k characters before, with what an unseen n-gram costs
    on top of its shorter form.

    If ``stored`` is set, the arrays hold only the most frequent of the longest n-grams,
    and :func:`add_rest` gives what the others in a text add up to.
    """

    groups: list[str]
    order: int
    normalise: Normaliser
    grams: list[np.ndarray]
    scores: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    unseen: float
    stored: StoredCounts | None = None
    whole: bool = True

    def __getstate__(self) -> dict:
        # tasks need the arrays only, and tables cannot be sent to them
        return self.__dict__ | {"stored": None}

    def score(self, texts: list[str | None], rest: list[list[float] | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean cross-entropy per character (a row per text, a column per group), and characters per text.

        ``rest`` is the column of that name from :func:`add_rest`.
        """
        points = [code_points(t, self.order, self.normalise) for t in texts]
        sizes = np.array([len(p) - self.order + 1 for p in points])
        totals = np.zeros((len(texts), len(self.groups)))
        # texts are joined up to some thousand characters, so that the arrays stay in the processor's cache
        first = 0
        for last in range(1, len(texts) + 1):
            if last == len(texts) or sizes[first:last].sum() + sizes[last] > 1 << 15:
                joined = self._positions(np.concatenate(points[first:last]))
                lengths = sizes[first:last] + self.order - 1
                starts = np.cumsum(lengths) - lengths
                sums = np.concatenate([np.zeros((1, joined.shape[1])), np.cumsum(joined, axis=0, dtype=np.float64)])
                totals[first:last] = sums[starts + sizes[first:last]] - sums[starts]
                first = last
        for i, more in enumerate(rest):
            if more is not None:
                totals[i] += more
        return -totals / np.maximum(sizes, 1)[:, None], sizes

    def _positions(self, points: np.ndarray) -> np.ndarray:
        """Log-probability of the character at each position from ``order - 1`` on, for each group."""
        top = self.order - 1
        keys = hashes(points, self.order, self.order)
        at, hit = _look_up(self.grams[top], keys)
        found = self.scores[top].take(at, axis=0, mode="clip")
        left = np.flatnonzero(~hit)
        found[left] = 0
        if not self.whole:
            return found
        for k in range(top, 0, -1):
            if not len(left):
                return found
            # the characters before cost their share, and then the n-gram without its first one counts
            at, hit = _look_up(self.contexts[k], hashes(points[:-1], k, top)[left])
            found[left[hit]] += self.backoffs[k][at[hit]]
            at, hit = _look_up(self.grams[k - 1], hashes(points, k, self.order)[left])
            found[left[hit]] += self.scores[k - 1][at[hit]]
            left = left[~hit]
        found[left] += self.unseen
        return found


def fit_char_models(
    counts: DataFrame, order: int, normalise: Normaliser, group: str = "lang", modified: bool = False
) -> CharModels | None:
    """Models from the counts of :func:`count_grams`; none if there are no counts.

    With ``modified``, n-grams seen once, twice and more often have discounts of
    their own; otherwise there is one discount for each length.
    """
    counts = cut_lineage(counts)
    size = counts.agg(F.count_distinct("gram").alias("grams"), F.count_distinct(group).alias("groups")).first()
    if size.grams * size.groups > MOST_SCORES:
        return _fit_in_tables(counts.select(F.col(group).alias("group"), "gram", "n"), order, normalise, modified)
    rows = counts.select(group, "gram", "n").toArrow()
    if not rows.num_rows:
        return None
    groups = sorted(set(rows[group].to_pylist()))
    column = np.searchsorted(groups, rows[group].to_numpy())
    points = np.frombuffer("".join(rows["gram"].to_pylist()).encode("utf-32-le"), np.uint32).reshape(-1, order)
    n = rows["n"].to_numpy().astype(np.float64)

    levels = []
    for k in range(order - 1, -1, -1):
        keys, row = np.unique(_row_hashes(points), return_inverse=True)
        table = np.zeros((len(keys), len(groups)))
        np.add.at(table, (row, column), n)
        grams = np.zeros((len(keys), k + 1), np.uint32)
        grams[row] = points
        levels.append((keys, table, grams))
        # a shorter n-gram counts once for each character seen before it
        if k:
            row, column = np.nonzero(table)
            points, n = grams[row][:, 1:], np.ones(len(row))

    model = CharModels(groups, order, normalise, [], [], [np.zeros(0, np.uint64)], [np.zeros((0, len(groups)))], 0.0)
    characters = len(levels[-1][0]) + 1
    lower = np.full((1, len(groups)), 1 / characters)
    for k, (keys, table, grams) in enumerate(reversed(levels)):
        cuts = _discounts(np.stack([(table == c).sum(axis=0) for c in (1, 2, 3, 4)]), modified)
        less = np.zeros_like(table)
        for c in (1, 2, 3):
            less += np.where((table >= 3) if c == 3 else (table == c), cuts[c - 1], 0)
        contexts, row = np.unique(_row_hashes(grams[:, :-1]), return_inverse=True)
        total, freed = np.zeros((2, len(contexts), len(groups)))
        np.add.at(total, row, table)
        np.add.at(freed, row, less)
        weight = np.where(total > 0, freed / np.maximum(total, 1), 1.0)
        shorter = np.searchsorted(model.grams[k - 1], _row_hashes(grams[:, 1:])) if k else np.zeros(len(keys), int)
        lower = (table - less) / np.maximum(total, 1)[row] + weight[row] * lower[shorter]
        model.grams.append(keys)
        model.scores.append(np.log(lower).astype(np.float32))
        if k:
            model.contexts.append(contexts)
            model.backoffs.append(np.log(weight).astype(np.float32))
        else:
            model.unseen = float(np.log(weight[0].mean() / characters))
    return model


def _fit_in_tables(counts: DataFrame, order: int, normalise: Normaliser, modified: bool) -> CharModels:
    """The same models as of :func:`fit_char_models`, with all counts in tables and the most frequent n-grams in memory."""
    groups = sorted(r.group for r in counts.select("group").distinct().collect())
    grams, contexts, level = [], [], counts
    for k in range(order - 1, -1, -1):
        seen = level.groupBy("group").agg(*(F.count_if(F.col("n") == c).alias(f"n{c}") for c in (1, 2, 3, 4))).collect()
        cuts = _discounts(np.array([r[1:] for r in sorted(seen)], np.float64).T, modified).T.tolist()
        by_group = F.create_map(*(F.lit(x) for g, c in zip(groups, cuts, strict=True) for x in (g, F.array(*map(F.lit, c)))))
        less = F.get(by_group[F.col("group")], F.least("n", F.lit(3)).cast("int") - 1)
        level = cut_lineage(level.withColumn("less", less))
        grams.insert(0, level.select("group", "gram", (F.col("n") - F.col("less")).alias("left")))
        before = level.groupBy("group", F.substring("gram", 1, k).alias("context"))
        contexts.insert(0, cut_lineage(before.agg(F.sum("n").alias("total"), F.sum("less").alias("freed"))))
        # a shorter n-gram counts once for each character seen before it
        level = level.groupBy("group", F.substring("gram", 2, k).alias("gram")).agg(F.count("*").alias("n"))

    characters = grams[0].select("gram").distinct().count() + 1
    weight = np.mean([r.freed / r.total for r in contexts[0].collect()])
    stored = StoredCounts(groups, grams, contexts, characters, float(np.log(weight / characters)))
    most = counts.groupBy("gram").agg(F.max("n").alias("most")).orderBy(F.desc("most"), "gram").limit(MOST_SCORES // len(groups))
    rows = stored.log_probabilities(most).toArrow()
    points = np.frombuffer("".join(rows["gram"].to_pylist()).encode("utf-32-le"), np.uint32).reshape(-1, order)
    scores = rows["scores"].combine_chunks().flatten().to_numpy().reshape(-1, len(groups)).astype(np.float32)
    keys, first = np.unique(_row_hashes(points), return_index=True)
    none = [np.zeros(0, np.uint64)] * (order - 1), [np.zeros((0, len(groups)), np.float32)] * (order - 1)
    return CharModels(groups, order, normalise, [*none[0], keys], [*none[1], scores[first]], [], [], stored.unseen, stored, False)


def add_rest(df: DataFrame, models: CharModels | None, text: str = "text") -> DataFrame:
    """``df`` with the column ``rest``: the summed log-probabilities, per group, of n-grams that ``models`` has not in memory.

    It is null where nothing is missing.
    """
    if models is None or models.stored is None:
        return df.withColumn("rest", F.lit(None).cast("array<double>"))
    shared = df.sparkSession.sparkContext.broadcast(models)
    order, known = models.order, models.stored

    def start():
        def work(marks, texts):
            found: tuple[list, list, list] = ([], [], [])
            for mark, t in zip(marks, texts, strict=True):
                points = code_points(t, order, shared.value.normalise)
                keys, first, n = np.unique(hashes(points, order, order), return_index=True, return_counts=True)
                missing = ~_look_up(shared.value.grams[-1], keys)[1]
                for i, times in zip(first[missing].tolist(), n[missing].tolist(), strict=True):
                    found[0].append(mark)
                    found[1].append(points[i : i + order].tobytes().decode("utf-32-le"))
                    found[2].append(times)
            return found

        return work

    mark = F.xxhash64(text)
    missing = map_columns(df.select(mark.alias("mark"), text), "mark long, gram string, n long", start)
    # copies of a text share their sums
    missing = cut_lineage(missing.groupBy("mark", "gram").agg(F.max("n").alias("n")))
    sums = F.array(*(F.sum(F.col("n") * F.col("scores")[g]) for g in range(len(known.groups))))
    rest = missing.join(known.log_probabilities(missing), "gram").groupBy("mark").agg(sums.alias("rest"))
    return df.join(rest, mark == rest["mark"], "left").drop(rest["mark"])


def _row_hashes(grams: np.ndarray) -> np.ndarray:
    """The hash of each row of characters, as :func:`hashes` gives it for running text."""
    length = grams.shape[1]
    mixed = np.full(len(grams), length, np.uint64)
    for k in range(length):
        mixed = (mixed ^ grams[:, k]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _discounts(seen: np.ndarray, modified: bool) -> np.ndarray:
    """What is taken from counts of 1, 2 and 3 or more, a row for each and a column per group.

    ``seen`` tells how many n-grams have the counts 1 to 4, in the same form.
    """
    n1, n2, n3, n4 = np.maximum(seen, 1.0)
    share = n1 / (n1 + 2 * n2)
    if not modified:
        return np.stack([share] * 3)
    cuts = [1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3]
    return np.stack([np.clip(cut, 0.1, c - 0.1) for c, cut in enumerate(cuts, 1)])
