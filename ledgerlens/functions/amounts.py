"""Lenient parser for statement amount texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import MONEY
from ledgerlens.functions.text import WHITE_SPACE, computed_once

# Currency signs, thousands commas and white space of any kind are removed.
_NOISE = "₹$€£," + WHITE_SPACE
_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_ZERO = r"^[+-]?(0+(\.0*)?|\.0+)([eE][+-]?\d+)?$"


def parse_amount(raw: Column) -> Column:
    """Signed two-place decimal from an amount text, or null when it is not a number.

    ``₹1,23,456.50`` gives 123456.50, ``($ 100)`` gives -100.00, ``1e3`` gives
    1000.00 and ``1.234,56`` gives 1.23 (a decimal comma is read as a thousands
    comma). ``NaN``, ``100 CR``, ``Rs. 250``, ``(-5)``, empty and null give null.
    Values are rounded half away from zero to 2 places.
    """
    signed = F.regexp_replace(F.translate(raw, _NOISE, ""), r"^\((.*)\)$", "-$1")

    def number(text: Column) -> Column:
        # A zero mantissa is zero whatever its exponent (a decimal cast rejects 0E99).
        return F.when(text.rlike(_ZERO), F.lit(0).cast(MONEY)).when(text.rlike(_NUMBER), text.try_cast(MONEY))

    return computed_once(signed, number)
