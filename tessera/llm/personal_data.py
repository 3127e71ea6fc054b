"""Personal data in texts: fixed patterns, and a semi-Markov model for what they miss.

Patterns find emails, IP addresses, card numbers and international phone
numbers. Between their matches a semi-Markov conditional random field looks at
runs of words that hold digits or an at sign. It scores whole candidate spans by
features such as digit count, grouping, check digit and the word before, and
picks boundaries and kinds together by dynamic programming over spans of at most
``MOST_WORDS`` words. Its weights are fitted to pattern matches in a bounded
sample of documents, with single features left out at random, so that a span needs no one
feature. National phone numbers have no pattern to learn from, so the model learns
them from the international ones: without their country code they stay phone
numbers, and with their digits grouped in another way they are mere numbers.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import hashed_sample, map_columns
from tessera.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
MOST_WORDS = 5

#: How much better than no span a span must score, as a difference of log-probabilities.
MARGIN = 1.0

Span = tuple[int, str, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# a run of digits is never left early, so these read each run once
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of every pattern match that passes its check, in order.

    Matches of one kind are the leftmost ones that do not overlap; a match that
    fails its check is dropped, and nothing shorter is tried in its place.
    """
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = done + len(text[done:at].rstrip(_LOCAL))
        if domain and start < at:
            found.append((start, "email", domain.end()))
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)
    for m in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and (len(part) < 4 or int(part) <= 255) for part in m[0].split(".")):
            found.append((m.start(), "ip", m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append((m.start(), "card", m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                found.append((m.start(), "phone", m.end()))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


_MARK = re.compile("[0-9@]")
_WORD_END = re.compile(r"[^ \t\r\n]*+")
_FIRST = re.compile(r"[0-9A-Za-z+(]")
_LAST = re.compile(r"[0-9A-Za-z)]")
_COUNTRY_CODE = re.compile(r"\+[0-9]+[ .-]*")
_CUES = {
    "phone": ("phone", "tel", "telephone", "call", "fax", "mobile", "cell"),
    "email": ("email", "mail", "e-mail", "contact"),
    "card": ("card", "visa", "mastercard", "credit"),
    "ip": ("ip", "host", "server", "address"),
}


def marked_runs(text: str, start: int, end: int) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words with a digit or at sign in ``text[start:end]``, as word bounds."""
    runs: list[list[tuple[int, int]]] = []
    at = start
    while (mark := _MARK.search(text, at, end)) is not None:
        left = max(text.rfind(c, at, mark.start()) for c in " \n\r\t") + 1 or at
        right = _WORD_END.match(text, mark.end(), end).end()
        if runs and left - runs[-1][-1][1] == 1 and text[left - 1] == " ":
            runs[-1].append((left, right))
        else:
            runs.append([(left, right)])
        at = right
    return runs


def span_features(text: str, start: int, end: int) -> list[str]:
    """Features of a whole candidate span; none if it is no candidate."""
    span = text[start:end]
    digits = _digits(span)
    if "@" not in span and (not 7 <= len(digits) <= 19 or re.search("[A-Za-z]", span)):
        return []
    groups = re.findall("[0-9]+", span)
    length = "few" if len(digits) < 10 else "many" if len(digits) > 13 else "some"
    seen = ["span", f"groups {min(len(groups), 3)}", f"{length} digits"]
    if "@" not in span and len(groups) > 1:
        seen.append(f"last groups {len(groups[-2])}, {len(groups[-1])}")
    if span[0] == "+":
        seen.append("plus")
    if "(" in span:
        seen.append("bracket")
    if "-" in span:
        seen.append("hyphen")
    if "@" in span:
        seen.append("at sign, domain" if re.fullmatch(r"[^@]+@[^@]+\.[A-Za-z]+", span) else "at sign")
    if re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", span):
        seen.append("four parts" if max(map(int, span.split("."))) <= 255 else "four large parts")
    if len(digits) >= 14:
        seen.append("check digit" if passes_luhn(digits) else "wrong check digit")
    before = re.findall("[a-z-]+", text[max(0, start - 16) : start].lower())
    seen += [f"after {kind} cue" for kind, words in _CUES.items() if before and before[-1] in words]
    return seen


def _possible_kinds(features: list[str]) -> tuple[str, ...]:
    """Kinds whose necessary form a candidate with these features has."""
    if "at sign" in features or "at sign, domain" in features:
        return ("email",)
    return ("ip", "card", "phone") if "four parts" in features else ("card", "phone")


@dataclass
class SpanModel:
    """A semi-Markov conditional random field over the words of a run.

    A word outside spans scores 0. A span scores the weights of its features for
    its kind, so a labelling's probability is the exponential of its total,
    divided by that of all labellings.
    """

    weights: dict[tuple[str, str], float] = field(default_factory=dict)

    def _candidates(self, text: str, run: list[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int, list[str]]]:
        found = {}
        for i in range(len(run)):
            for j in range(i + 1, min(i + MOST_WORDS, len(run)) + 1):
                words = text[run[i][0] : run[j - 1][1]]
                first, last = _FIRST.search(words), _LAST.search(words[::-1])
                if first is None or last is None:
                    continue
                start, end = run[i][0] + first.start(), run[j - 1][1] - last.start()
                if features := span_features(text, start, end) if end > start else []:
                    found[i, j] = (start, end, features)
        return found

    def _score(self, features: list[str], kind: str) -> float:
        return sum(self.weights.get((f, kind), 0.0) for f in features)

    def decode(self, text: str, run: list[tuple[int, int]]) -> list[Span]:
        """The spans of the most probable labelling of a run."""
        candidates = self._candidates(text, run)
        if not candidates:
            return []
        ending: dict[int, list[int]] = {}
        for i, j in candidates:
            ending.setdefault(j, []).append(i)
        best: list[tuple[float, tuple[int, int, str] | None]] = [(0.0, None)]
        for j in range(1, len(run) + 1):
            choice = (best[j - 1][0], None)
            for i in ending.get(j, ()):
                for kind in _possible_kinds(candidates[i, j][2]):
                    score = best[i][0] + self._score(candidates[i, j][2], kind) - MARGIN
                    if score > choice[0]:
                        choice = (score, (i, j, kind))
            best.append(choice)
        spans, j = [], len(run)
        while j:
            if (chosen := best[j][1]) is None:
                j -= 1
            else:
                start, end, _ = candidates[chosen[0], j]
                spans.append((start, chosen[2], end))
                j = chosen[0]
        return spans[::-1]

    def fit(self, runs: list[tuple[str, list[list]]], epochs: int = 30, rate: float = 0.3, seed: int = 7) -> SpanModel:
        """Gradient steps on the log-likelihood of labelled runs: ``(text, spans as [start, kind, end])``."""
        random = np.random.default_rng(seed)
        prepared = []
        for text, spans in runs:
            known = {(start, end): kind for start, kind, end in spans}
            for run in marked_runs(text, 0, len(text)):
                if candidates := self._candidates(text, run):
                    gold = {ij: known[c[0], c[1]] for ij, c in candidates.items() if (c[0], c[1]) in known}
                    prepared.append((len(run), candidates, gold))
        for epoch in range(epochs):
            step = rate / (1 + epoch / 10)
            for n, candidates, gold in prepared:
                kept = {ij: [f for f in c[2] if f == "span" or random.random() > 0.3] for ij, c in candidates.items()}
                scores = {(i, j, k): self._score(fs, k) for (i, j), fs in kept.items() for k in _possible_kinds(candidates[i, j][2])}
                ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
                for j in range(1, n + 1):
                    ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[a] + s for (a, b, _), s in scores.items() if b == j)])
                for i in range(n - 1, -1, -1):
                    behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[b] + s for (a, b, _), s in scores.items() if a == i)])
                for (i, j, kind), s in scores.items():
                    error = (gold.get((i, j)) == kind) - np.exp(ahead[i] + s + behind[j] - ahead[n])
                    for f in kept[i, j]:
                        self.weights[f, kind] = self.weights.get((f, kind), 0.0) * (1 - 1e-4) + step * error
        return self


def national_numbers(text: str, spans: list[Span], random: np.random.Generator) -> list[tuple[str, list[Span]]]:
    """Copies of a labelled text for each phone number in it, with a national number in its place.

    In one copy the number only lacks its country code, and in one it also has other
    separators. In two more its digits are grouped at random, and it is no phone number.
    """
    copies = []
    for start, kind, end in spans:
        number = _COUNTRY_CODE.sub("", text[start:end], count=1)
        groups = re.findall("[0-9]+", number)
        digits = "".join(groups)
        if kind != "phone" or len(digits) < 7 or len(groups) < 2:
            continue
        versions = [(number, True), (random.choice([" ", "-", "."]).join(groups), True)]
        for _ in range(2):
            cuts = [0, *sorted(random.choice(np.arange(1, len(digits)), 2, replace=False).tolist()), len(digits)]
            parts = [digits[a:b] for a, b in zip(cuts, cuts[1:])]
            if [*map(len, parts[-2:])] != [*map(len, groups[-2:])]:
                versions.append((random.choice([" ", "-", "."]).join(parts), False))
        for version, is_phone in versions:
            grown = len(version) - (end - start)
            others = [(a, k, b) if b <= start else (a + grown, k, b + grown) for a, k, b in spans if b <= start or a >= end]
            own = [(start, "phone", start + len(version))] if is_phone else []
            copies.append((text[:start] + version + text[end:], sorted(others + own)))
    return copies


def fit_span_model(df: DataFrame, key: str = "doc_id", text: str = "text", documents: int = 2000) -> SpanModel:
    """Fit a :class:`SpanModel` to the pattern matches of ``documents`` documents, chosen by a hash of their key.

    Only the runs and their surroundings come to the driver, at most 2,000.
    """
    def start():
        def work(texts):
            found = []
            for t in texts:
                spans = pattern_spans(t or "")
                for run in marked_runs(t or "", 0, len(t or "")):
                    a, b = max(0, run[0][0] - 16), run[-1][1]
                    if b - a <= 200:
                        own = [f"{s - a}:{kind}:{e - a}" for s, kind, e in spans if run[0][0] <= s and e <= b]
                        found.append((t[a:b], own))
            return [x for x, _ in found], [x for _, x in found]

        return work

    sample = map_columns(hashed_sample(df, key, documents).select(text), "text string, spans array<string>", start)
    rows = sample.distinct().orderBy(F.xxhash64("text"), "text").limit(2000).collect()
    labelled = [(r.text, [(int(s), k, int(e)) for s, k, e in (x.split(":") for x in r.spans)]) for r in rows]
    random = np.random.default_rng(7)
    return SpanModel().fit(labelled + [copy for row in labelled for copy in national_numbers(*row, random)])


def all_spans(text: str | None, model: SpanModel) -> list[tuple[int, str, int, bool]]:
    """Pattern matches, and what the model finds between them, as ``(start, kind, end, by_pattern)`` in order."""
    if not text or not _MARK.search(text):
        return []
    known = pattern_spans(text)
    spans = [(*s, True) for s in known]
    at = 0
    for begin, _, end in [*known, (len(text), "", len(text))]:
        if begin > at:
            spans += [(*s, False) for run in marked_runs(text, at, begin) for s in model.decode(text, run)]
        at = max(at, end)
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def find_personal_data(
    df: DataFrame, model: SpanModel | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key`` and ``spans`` (start, kind, end, by_pattern) for every row of ``df``.

    Offsets count code points, the end is exclusive, and spans stand in order of
    their start. A null text has no spans. The whole text is searched, rows are
    never merged, and other columns play no part.
    """
    model = model or fit_span_model(df, key, text)

    def start():
        return lambda keys, texts: (
            keys,
            [
                [dict(zip(("start", "kind", "end", "by_pattern"), s, strict=True)) for s in all_spans(t, model)]
                for t in texts
            ],
        )

    kind = df.schema[key].dataType.simpleString()
    spans = "array<struct<start: long, kind: string, end: long, by_pattern: boolean>>"
    return map_columns(df.select(key, text), f"`{key}` {kind}, spans {spans}", start)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def personal_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds personal data: counts and a digest of the pattern matches, and all spans."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    by_pattern = F.filter("spans", lambda s: s["by_pattern"])
    kinds = F.transform(by_pattern, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def mask_personal_data(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with every span of personal data replaced by its kind in angle brackets.

    All columns and rows stay as they are otherwise; a null text stays null.
    """
    model = fit_span_model(df, key, text)
    names = df.columns
    at = names.index(text)

    def start():
        def mask(t: str | None) -> str | None:
            parts, done = [], 0
            for begin, kind, end, _ in all_spans(t, model):
                if begin >= done:
                    parts += [t[done:begin], f"<{kind}>"]
                    done = end
            return "".join([*parts, t[done:]]) if parts else t

        return lambda *columns: (*columns[:at], [mask(t) for t in columns[at]], *columns[at + 1 :])

    return map_columns(df, ", ".join(f"`{n}` {k}" for n, k in df.dtypes), start)
