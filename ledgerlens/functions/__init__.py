"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from ledgerlens.functions.numbers import ratio, round_half_even, interpolate, money
from ledgerlens.functions.text import (
    normalize_text,
    text_tokens,
    word_ngrams,
    strip_unicode_space,
    clean_description,
    shorten,
)
from ledgerlens.functions.calendar import (
    month_start,
    month_label,
    weekday_name,
    weekday_index,
    parse_statement_date,
)
from ledgerlens.functions.amounts import parse_amount

__all__ = [
    "ratio",
    "round_half_even",
    "interpolate",
    "money",
    "normalize_text",
    "text_tokens",
    "word_ngrams",
    "strip_unicode_space",
    "clean_description",
    "shorten",
    "month_start",
    "month_label",
    "weekday_name",
    "weekday_index",
    "parse_statement_date",
    "parse_amount",
]
