"""Scalar Column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never ship rows to Python. Parsing uses ``try_cast`` so a
malformed value becomes NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of text: ASCII blanks and controls
# (tab, line feed, vertical tab, form feed, carriage return) and every Unicode
# space separator (no-break space, en and em spaces, thin spaces, ideographic
# space and the line and paragraph separators).
WHITE_SPACE = (
    " \t\n\u000b\f\r"
    "\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text that stands for a missing value in the raw hospital extracts.
MISSING_TOKENS = ("?", "NA")


def _col(c: Column | str) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove surrounding white space (blanks, tabs, any Unicode space).

    ``trim`` only removes the blank character, so a leading tab would survive
    it; ``btrim`` with the explicit character set removes them all without a
    regular expression.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c: Column | str) -> Column:
    """NULL for empty or white-space-only text, the value otherwise."""
    c = _col(c)
    return F.when(strip_text(c) != "", c)


def missing_text_to_null(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL for empty or white-space-only text and for the missing tokens (``?``, ``NA``)."""
    c = _col(c)
    s = strip_text(c)
    return F.when((s != "") & ~s.isin(list(tokens)), c)


def missing_texts_to_null(texts: Column | str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """:func:`missing_text_to_null` for every text of an array.

    Most texts begin with a visible ASCII character and with no token. They are present as they are,
    so only the others are stripped.
    """
    def clean(c: Column) -> Column:
        plain = (c >= "!") & (c < "\u007f")
        for token in tokens:
            plain = plain & ~c.startswith(token)
        return F.when(plain, c).otherwise(missing_text_to_null(c, tokens))

    return F.transform(_col(texts), clean)


def recode(c: Column | str, mapping: Mapping[str, str], ignore_case: bool = True) -> Column:
    """Map spellings to canonical names through a literal map; anything else is NULL.

    The input is stripped of surrounding white space and, by default, upper
    cased before the lookup, so the map's keys should be upper case. Large
    maps belong in a broadcast join instead of a literal.
    """
    key = strip_text(c)
    if ignore_case:
        key = F.upper(key)
    pairs: list[Column] = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k.upper() if ignore_case else k), F.lit(v)])
    return F.try_element_at(F.create_map(*pairs), key)


def classify_patterns(
    c: Column | str, rules: Sequence[tuple[str, str]], default: str
) -> Column:
    """First matching case-insensitive ``LIKE`` pattern wins; NULL text takes ``default``."""
    c = _col(c)
    out = None
    for pattern, label in rules:
        cond = c.ilike(pattern)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def label_when(cond: Column, yes, no, keep_null: bool = False) -> Column:
    """Two-way label. SQL style sends NULL to ``no``; ``keep_null`` keeps it NULL instead."""
    if keep_null:
        return F.when(cond, F.lit(yes)).when(~cond, F.lit(no))
    return F.when(cond, F.lit(yes)).otherwise(F.lit(no))


def parse_percent(c: Column | str) -> Column:
    """``'56 %'`` -> 56 as int; anything that is not an integer gives NULL."""
    digits = strip_text(F.regexp_replace(_col(c), "%", ""))
    return digits.try_cast("int")


def parse_currency(c: Column | str) -> Column:
    """Remove ``$`` and read a number; thousands commas or other text give NULL."""
    return strip_text(F.regexp_replace(_col(c), r"\$", "")).try_cast("double")


def extract_number(c: Column | str, default: float | None = 0.0) -> Column:
    """Delete everything but digits and dots and read a number; unparsable gives ``default``."""
    num = F.regexp_replace(_col(c), r"[^0-9.]", "").try_cast("double")
    return num if default is None else F.coalesce(num, F.lit(float(default)))


def round_half_up(c: Column | str, digits: int = 2) -> Column:
    """Round half away from zero (SQL ``ROUND`` on decimals)."""
    return F.round(_col(c), digits)


def round_half_even(c: Column | str, digits: int = 0) -> Column:
    """Round half to even (R's ``round``)."""
    return F.bround(_col(c), digits)


def format_percent(c: Column | str, digits: int = 2) -> Column:
    """Render a number as text with ``digits`` decimals (half up) and a percent sign."""
    return F.concat(_col(c).cast(f"decimal(38,{digits})").cast("string"), F.lit("%"))


def bin_intervals(c: Column | str, edges: Sequence[float]) -> Column:
    """Number of ``edges`` at or below the value (0 below the first edge); NULL stays NULL."""
    c = _col(c)
    total = None
    for e in edges:
        term = (c >= F.lit(e)).cast("int")
        total = term if total is None else total + term
    return total


def sigmoid(c: Column | str) -> Column:
    """Logistic function ``1 / (1 + exp(-x))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(c)))
