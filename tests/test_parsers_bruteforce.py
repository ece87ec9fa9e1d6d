"""Column parsers against plain-Python versions of the same rules, on many generated texts."""

import calendar
import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from ledgerlens.functions import normalize_text, parse_amount, parse_statement_date

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def py_amount(text):
    if text is None:
        return None
    s = re.sub(r"[₹$€£,\s   　]", "", text)
    s = re.sub(r"^\((.*)\)$", r"-\1", s)
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", s):
        return None
    try:
        value = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal("1e16") else None


def py_date(text):
    if text is None:
        return None
    t = text.strip(" \t ")
    clock = r"(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?"
    forms = [
        (r"(\d{4})-(\d{1,2})-(\d{1,2})" + clock, "ymd"),
        (r"(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{2}):(\d{2})", "ymd"),
        (r"(\d{1,2})-(\d{1,2})-(\d{4})" + clock, "dmy"),
        (r"(\d{1,2})/(\d{1,2})/(\d{4})" + clock, "dmy"),
        (r"(\d{1,2})-([A-Za-z]{3})-(\d{4})" + clock, "dMy"),
        (r"(\d{1,2}) ([A-Za-z]{3}) (\d{4})" + clock, "dMy"),
    ]
    for pattern, order in forms:
        m = re.fullmatch(pattern, t)
        if not m:
            continue
        g = m.groups()
        if order == "ymd":
            y, mo, d = int(g[0]), int(g[1]), int(g[2])
        else:
            d, y = int(g[0]), int(g[2])
            mo = int(g[1]) if order == "dmy" else (MONTHS.index(g[1].lower()) + 1 if g[1].lower() in MONTHS else 0)
        hh, mi, ss = (int(x) if x else 0 for x in (g[3:6] + (None, None, None))[:3])
        if not (1 <= mo <= 12) or hh > 23 or mi > 59 or ss > 59:
            return None
        if not (1 <= d <= calendar.monthrange(y, mo)[1]) or y < 1:
            return None
        return dt.datetime(y, mo, d, hh, mi, ss)
    return None


def _amount_texts(rng, n):
    pieces = ["1", "2", "0", "9", "5", ".", ",", "-", "+", "(", ")", "₹", "$", "€", " ", "e", "E", "Rs", "CR", " "]
    out = [None, ""]
    for _ in range(n):
        out.append("".join(rng.choice(pieces) for _ in range(rng.randrange(1, 9))))
    return out


def _date_texts(rng, n):
    out = [None, "", "TOTAL"]
    for _ in range(n):
        y, m, d = rng.randrange(1999, 2031), rng.randrange(0, 14), rng.randrange(0, 33)
        name = rng.choice(MONTHS + ["foo"])
        name = rng.choice([name, name.upper(), name.title()])
        clock = rng.choice(["", f" {rng.randrange(0, 26)}:{rng.randrange(0, 62):02d}",
                            f" {rng.randrange(0, 25)}:{rng.randrange(0, 61):02d}:{rng.randrange(0, 61):02d}"])
        form = rng.choice([f"{y}-{m}-{d}", f"{d:02d}-{m:02d}-{y}", f"{d}/{m}/{y}", f"{d:02d}-{name}-{y}", f"{d} {name} {y}",
                           f"{y}-{m:02d}-{d:02d}T{rng.randrange(0, 25)}:{rng.randrange(0, 61):02d}:{rng.randrange(0, 61):02d}"])
        text = form + (clock if "T" not in form else "")
        out.append(rng.choice([text, " " + text + "\t", text]))
    return out


def test_amounts_match_python(spark):
    texts = _amount_texts(random.Random(3), 3000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.a for r in df.select(parse_amount(F.col("t")).alias("a")).collect()]
    for text, value in zip(texts, got):
        assert value == py_amount(text), text


def test_dates_match_python(spark):
    texts = _date_texts(random.Random(5), 3000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_statement_date(F.col("t")).alias("d")).collect()]
    for text, value in zip(texts, got):
        assert value == py_date(text), text


def test_normalizing_is_idempotent(spark):
    rng = random.Random(9)
    alphabet = "abcXYZ é-/_0123 \tÑ.&"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 20))) for _ in range(2000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(normalize_text(F.col("t")).alias("n")).select("n", normalize_text(F.col("n")).alias("m")).collect()
    for r in rows:
        assert r.n == r.m and re.fullmatch(r"([a-z]+( [a-z]+)*)?", r.n)
