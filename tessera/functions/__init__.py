"""Column expressions used by the operators and analyses."""

from tessera.functions.expressions import (
    bin_intervals,
    blank_to_null,
    classify_patterns,
    extract_number,
    format_percent,
    label_when,
    missing_text_to_null,
    missing_texts_to_null,
    parse_currency,
    parse_percent,
    recode,
    round_half_even,
    round_half_up,
    sigmoid,
    strip_text,
)

__all__ = [
    "bin_intervals",
    "blank_to_null",
    "classify_patterns",
    "extract_number",
    "format_percent",
    "label_when",
    "missing_text_to_null",
    "missing_texts_to_null",
    "parse_currency",
    "parse_percent",
    "recode",
    "round_half_even",
    "round_half_up",
    "sigmoid",
    "strip_text",
]
