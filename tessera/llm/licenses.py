"""License notices in texts, also with typing errors and small changes.

A notice of which at most k characters are changed, split into k + 1 pieces,
still holds one piece unchanged. One automaton finds the pieces of all notices
in a text; around each hit a bounded-error match then checks the whole notice
and reports where it stands and how many edits it has. The words that name the
license are held to more: they are as written or, if long enough, nearly so,
and never the name of another license.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_columns
from tessera.sources.tables import read_table

#: Phrases that name a license wherever their words stand in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Short notices, in lower case and without punctuation, that are found with errors as well.
NOTICES = {
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "released under the bsd license": "bsd",
    "licensed under the bsd license": "bsd",
    "released under the gpl license": "gpl",
    "licensed under the gpl license": "gpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu general public license version 2": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version 2": "mpl-2",
    "redistribution and use in source and binary forms with or without modification": "bsd",
}

#: Words that name a license or its version; a notice stands for its license only with its own ones.
NAMES = frozenset(
    "mit apache bsd gpl gnu lesser mozilla noncommercial sharealike nc sa nd 2 3 agpl lgpl mpl epl cpl upl isc ncsa zlib".split()
)

#: Shorter names must be as written, others may have one edit.
LEAST_EDITED_NAME = 3

#: One edit is allowed for each so many characters of a notice.
CHARACTERS_PER_EDIT = 10

# words are runs of digits, letters and all characters beyond ASCII; A-Z are lower-cased first
_TO_WORDS = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256)
)


def license_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


@lru_cache(maxsize=1)
def _search() -> tuple[ahocorasick.Automaton, dict]:
    """The automaton of all pieces, and the bounded-error pattern of each notice."""
    pieces: dict[str, list[tuple[str, int]]] = {}
    patterns = {}
    for notice in NOTICES:
        edits = len(notice) // CHARACTERS_PER_EDIT
        cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
        for a, b in zip(cuts, cuts[1:]):
            pieces.setdefault(notice[a:b], []).append((notice, b))
        patterns[notice] = edits, regex.compile(rf"(?b)(?:{notice}){{e<={edits}}}")
    automaton = ahocorasick.Automaton()
    for piece, owners in pieces.items():
        automaton.add_word(piece, owners)
    automaton.make_automaton()
    return automaton, patterns


@lru_cache(maxsize=len(NOTICES))
def _names(notice: str) -> list[regex.Pattern]:
    """Patterns for the naming words of a notice, also when written together with the word before or after."""
    words = notice.split()
    found = []
    for before, word, after in zip(["", *words], words, [*words[1:], ""]):
        if word in NAMES:
            edits = "{e<=1}" if len(word) >= LEAST_EDITED_NAME else ""
            others = "|".join(sorted(NAMES - {word}))
            found.append(regex.compile(rf"\b(?!(?:{others})\b)(?:{before})?(?:{word}){edits}(?:{after})?\b"))
    return found


def _is_named(notice: str, text: str, start: int, end: int) -> bool:
    """Whether the words from ``start`` to ``end``, taken whole, hold the naming words of the notice."""
    start, end = text.rfind(" ", 0, start + 1) + 1, text.find(" ", max(start, end - 1))
    part = text[start : end if end >= 0 else len(text)]
    return all(name.search(part) for name in _names(notice))


def find_notices(words: list[bytes]) -> list[tuple[str, int, int, int]]:
    """``(label, first word, word after the last, edits)`` of every notice among the words, in order.

    Phrases count with no edits. Of notices that overlap, the one with the
    fewest edits for its length stays.
    """
    text = b" ".join(words)
    framed = b" " + text + b" "
    begins = [0, *accumulate(len(w) + 1 for w in words)]

    def word_at(place: int) -> int:
        return bisect_right(begins, place) - 1

    found = []
    for phrase, label in PHRASES.items():
        sought = f" {phrase} ".encode()
        at = framed.find(sought)
        while at >= 0:
            first = word_at(at)
            found.append((label, first, first + phrase.count(" ") + 1, 0))
            at = framed.find(sought, at + 1)

    automaton, patterns = _search()
    plain = text.decode("latin-1")  # one character for each byte
    near, done = [], {}
    for end, owners in automaton.iter(plain):
        for notice, piece_end in owners:
            edits, pattern = patterns[notice]
            start = max(0, end + 1 - piece_end - edits)
            if start < done.get(notice, 0):
                continue
            stop = end + 1 + len(notice) - piece_end + edits
            if (m := pattern.search(plain, start, stop)) and _is_named(notice, plain, *m.span()):
                near.append((sum(m.fuzzy_counts) / len(notice), m.start(), m.end(), sum(m.fuzzy_counts), NOTICES[notice]))
                done[notice] = m.end()
    taken: list[tuple[int, int]] = []  # in order, none overlaps another
    for _, start, end, edits, label in sorted(near):
        at = bisect_right(taken, (start, start))
        if (at == 0 or taken[at - 1][1] <= start) and (at == len(taken) or end <= taken[at][0]):
            taken.insert(at, (start, end))
            first = word_at(start + (text[start : start + 1] == b" "))
            found.append((label, first, word_at(end - 1 - (text[end - 1 : end] == b" ")) + 1, edits))
    return sorted(found, key=lambda f: (f[1], f[2], f[0]))


def scan_licenses(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words`` and ``notices`` (label, first, end, edits; places count words) for every row of ``df``.

    A null text has no words. Whole texts are searched, rows are never merged, and other columns play no part.
    """

    def start():
        def work(keys, texts):
            words = [license_words(t) for t in texts]
            names = ("label", "first", "end", "edits", "phrase")
            found = [
                [dict(zip(names, (*n, n[3] == 0 and b" ".join(w[n[1] : n[2]]).decode() in PHRASES))) for n in find_notices(w)]
                for w in words
            ]
            return keys, [len(w) for w in words], found

        return work

    kind = df.schema[key].dataType.simpleString()
    notices = "array<struct<label: string, first: long, end: long, edits: long, phrase: boolean>>"
    return map_columns(df.select(key, text), f"`{key}` {kind}, n_words long, notices {notices}", start)


def _labels(notices: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")


def license_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licenses that each document names: phrases with their places, and notices with errors.

    The score is 1 for a literal notice, 1 / (1 + edits) for the best other one, and 0 for none.
    """
    phrases = F.filter("notices", lambda n: n["phrase"])
    starts = F.transform(phrases, lambda n: n["first"])
    likeness = F.transform("notices", lambda n: 1 / (1 + n["edits"]))
    return scan_licenses(read_table(spark, base_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _labels(phrases).alias("base_labels"),
        _labels(F.col("notices")).alias("labels"),
        F.coalesce(F.greatest(F.array_max(likeness), F.lit(0.0)), F.lit(0.0)).alias("score"),
    )
