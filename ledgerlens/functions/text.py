"""Text expressions: description cleaning, classifier normalisation and n-grams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens import config

# White space of every kind: ASCII, tabs, line breaks, non-breaking and other Unicode space separators.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
_ZERO_WIDTH_SPACE = "\ufeff"


def strip_unicode_space(c: Column) -> Column:
    """Remove white space of every kind, the zero-width no-break space included, from both ends of a string."""
    return F.btrim(c, F.lit(WHITE_SPACE + _ZERO_WIDTH_SPACE))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` a single time however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def clean_description(c: Column, placeholders=config.PLACEHOLDER_DESCRIPTIONS) -> Column:
    """Trimmed description, or null when it is missing, empty or one of ``placeholders`` (ignoring case)."""
    trimmed = strip_unicode_space(c)
    placeholders = [F.lit(p.lower()) for p in placeholders]
    return F.when(
        trimmed.isNull() | (trimmed == "") | F.lower(trimmed).isin(placeholders),
        F.lit(None).cast("string"),
    ).otherwise(trimmed)


def normalize_text(c: Column) -> Column:
    """Lower-case, turn every run of characters outside a-z into one space, trim.

    Non-ASCII letters count as separators, so ``Café Noir`` becomes ``caf noir``.
    """
    return F.trim(F.regexp_replace(F.lower(c), "[^a-z]+", " "))


def text_tokens(normalized: Column) -> Column:
    """Tokens of a normalised text: runs of two or more letters (single letters drop out)."""
    return F.regexp_extract_all(F.coalesce(normalized, F.lit("")), F.lit("[a-z]{2,}"), 0)


def word_ngrams(tokens: Column, max_n: int = config.NGRAM_MAX) -> Column:
    """All word 1- to ``max_n``-grams of a token array, joined by single spaces.

    Built with higher-order functions so it stays a single JVM expression; an
    empty token array gives an empty array.
    """
    def grams_of(n: int) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.greatest(F.size(tokens) - 1, F.lit(0))), lambda i: i + F.lit(n) <= F.size(tokens))
        return F.transform(starts, lambda i: F.array_join(F.slice(tokens, i + 1, n), " "))

    grams = [grams_of(n) for n in range(1, max_n + 1)]
    return F.flatten(F.array(*grams))


def shorten(c: Column, width: int = config.LISTING_WIDTH) -> Column:
    """The text itself up to ``width`` code points, else its first ``width`` followed by '..'."""
    return F.when(F.char_length(c) <= F.lit(width), c).otherwise(
        F.concat(F.substring(c, 1, width), F.lit(".."))
    )
