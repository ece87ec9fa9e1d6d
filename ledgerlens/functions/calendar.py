"""Calendar expressions and the day-first statement date parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import WHITE_SPACE, computed_once

# English three-letter month names, January first.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

_CLOCK = r"(?: \d{1,2}:\d{2}(?::\d{2})?)?"
# The accepted date forms, day before month: y-M-d, d-M-y, d/M/y, d-MMM-y and
# d MMM y, each with an optional " H:mm[:ss]", and y-M-dTH:mm:ss.
DATE_FORMS = (
    r"^(?:\d{4}-\d{1,2}-\d{1,2}" + _CLOCK
    + r"|\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{2}:\d{2}"
    + r"|\d{1,2}-\d{1,2}-\d{4}" + _CLOCK
    + r"|\d{1,2}/\d{1,2}/\d{4}" + _CLOCK
    + r"|\d{1,2}-[A-Za-z]{3}-\d{4}" + _CLOCK
    + r"|\d{1,2} [A-Za-z]{3} \d{4}" + _CLOCK
    + r")$"
)


def month_start(ts: Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def month_label(ts: Column) -> Column:
    """English month and year, such as ``Jan 2024``."""
    return F.date_format(ts, "MMM yyyy")


def weekday_name(ts: Column) -> Column:
    """Full English weekday name, such as ``Monday``."""
    return F.date_format(ts, "EEEE")


def weekday_index(ts: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(F.to_date(ts)) + F.lit(1)).cast("int")


def parse_statement_date(raw: Column) -> Column:
    """Parse a statement date text, day before month, into ``timestamp_ntz``.

    Accepted after trimming: y-M-d, d-M-y, d/M/y, d-MMM-y and d MMM y, each
    optionally followed by `` H:mm`` or `` H:mm:ss``, and y-M-dTH:mm:ss. Years
    have four digits; days and months one or two; month names are English
    three-letter names in any case. Impossible dates and times, any other text,
    empty and null give null. No time zone is involved.

    One pattern check validates the form and one search yields the fields; a
    four-digit first field means year first.
    """
    text = F.btrim(raw, F.lit(WHITE_SPACE))
    # Numbers and month names; the T of y-M-dTH:mm:ss is neither.
    fields = F.when(text.rlike(DATE_FORMS), F.regexp_extract_all(text, F.lit(r"\d+|[A-Za-z]{3}"), F.lit(0)))
    return computed_once(fields, _timestamp)


def _timestamp(fields: Column) -> Column:
    def part(i: int) -> Column:
        return F.try_element_at(fields, F.lit(i))

    year_first = F.length(part(1)) == 4
    year = F.when(year_first, part(1)).otherwise(part(3)).cast("int")
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    named = F.length(part(2)) == 3
    month = F.when(named, F.array_position(months, F.lower(part(2))).cast("int")).otherwise(part(2).cast("int"))
    day = F.when(year_first, part(3)).otherwise(part(1)).cast("int")
    hour = F.coalesce(part(4).cast("int"), F.lit(0))
    minute = F.coalesce(part(5).cast("int"), F.lit(0))
    second = F.coalesce(part(6).cast("int"), F.lit(0))
    valid = (hour < 24) & (minute < 60) & (second < 60) & (month >= 1)
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(16,6)")))
