"""Statement ingest: resolve each file's columns from its header, then clean its lines.

Statement files come with about ten header layouts. Each file's header is
resolved on its own (one row per file), and every line is read against its own
file's resolution, so files with different column orders never mix. Lines are
checked in a fixed order and rejected for the first rule they fail:

1. ``blank``: every kept cell is null, missing or white space;
2. ``bad_date``: the date text is not one of the accepted day-first forms;
3. ``bad_amount``: the amount (or credit less debit) is not a number;
4. ``bad_description``: the description is empty or a placeholder.

Everything is column expressions over (file, line) rows plus one lookup join
of lines to their file's resolution; nothing depends on other files or on
line order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.functions import clean_description, parse_amount, parse_statement_date, strip_unicode_space
from ledgerlens.operators.joins import spread

# Header keywords per role; a header takes the first role whose keyword it contains.
ROLE_KEYWORDS = (
    ("date", ("date",)),
    ("description", ("desc", "narration", "particulars", "remarks", "details")),
    ("amount", ("amount", "debit", "credit", "withdrawal", "deposit")),
)
ROLES = tuple(r for r, _ in ROLE_KEYWORDS)
REJECT_RULES = ("blank", "bad_date", "bad_amount", "bad_description")


def _role_of(h: Column) -> Column:
    expr = None
    for role, words in ROLE_KEYWORDS:
        cond = None
        for w in words:
            c = F.contains(h, F.lit(w))
            cond = c if cond is None else cond | c
        expr = F.when(cond, F.lit(role)) if expr is None else expr.when(cond, F.lit(role))
    return expr


def _position(array: Column, value: str) -> Column:
    """1-based position of ``value`` in ``array``, null when absent."""
    pos = F.array_position(array, F.lit(value))
    return F.when(pos > 0, pos.cast("int"))


def file_extension(name: Column) -> Column:
    """Lower-cased last extension of a file name, with its dot ('' when none)."""
    return F.lower(F.regexp_extract(name, r"(\.[^./\\]*)$", 1))


def resolve_columns(files: DataFrame, header_col: str = "header", mapping: dict[str, str] | None = None) -> DataFrame:
    """Add the 1-based positions of the date, description and amount (or debit and credit) columns.

    Headers are trimmed and lower-cased. Per role, a header the caller names in
    ``mapping`` (role to header, compared trimmed and ignoring case) wins when
    the file has it; else a header named exactly after the role; else the last
    matching header. Without any header containing 'amount', headers exactly
    'debit' and 'credit' together stand in for the amount. ``balance_pos`` and
    ``type_pos`` locate headers named exactly Balance and Type after trimming.
    ``missing_roles`` lists unresolved roles.
    """
    mapping = {role: name.strip().lower() for role, name in (mapping or {}).items()}
    unknown = set(mapping) - set(ROLES)
    if unknown:
        raise ValueError(f"unknown roles in mapping: {sorted(unknown)}")
    header = F.col(header_col)
    lowered = F.transform(header, lambda x: F.lower(strip_unicode_space(x)))
    trimmed = F.transform(header, lambda x: strip_unicode_space(x))
    roles = F.transform(lowered, lambda x: _role_of(x))
    n = F.size(header)
    idx = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))

    def resolved(role: str) -> Column:
        matches = F.filter(idx, lambda i: (i <= n) & (F.element_at(roles, i) == F.lit(role)))
        last = F.try_element_at(matches, F.lit(-1))
        chosen = [_position(lowered, mapping[role])] if role in mapping else []
        return F.coalesce(*chosen, _position(lowered, role), last).cast("int")

    has_amount_word = F.exists(lowered, lambda x: F.contains(x, F.lit("amount")))
    pair = (~has_amount_word) & F.array_contains(lowered, "debit") & F.array_contains(lowered, "credit")
    if "amount" in mapping:
        pair = pair & ~F.array_contains(lowered, mapping["amount"])
    positions = F.struct(
        resolved("date").alias("date_pos"),
        resolved("description").alias("description_pos"),
        F.when(~pair, resolved("amount")).alias("amount_pos"),
        F.when(pair, _position(lowered, "debit")).alias("debit_pos"),
        F.when(pair, _position(lowered, "credit")).alias("credit_pos"),
        _position(trimmed, "Balance").alias("balance_pos"),
        _position(trimmed, "Type").alias("type_pos"),
    )
    # Unpacked from an array of one, so that filters on the outcome don't resolve each header again.
    out = files.select("*", F.inline(F.array(positions)))
    missing = F.array_compact(
        F.array(
            F.when(F.col("date_pos").isNull(), F.lit("date")),
            F.when(F.col("description_pos").isNull(), F.lit("description")),
            F.when(F.col("amount_pos").isNull() & F.col("debit_pos").isNull(), F.lit("amount")),
        )
    )
    return out.withColumn("missing_roles", missing)


def file_status(name: Column, missing_roles: Column) -> Column:
    """bad_extension, missing_role or ok."""
    ext_ok = file_extension(name).isin(*config.STATEMENT_EXTENSIONS)
    return F.when(~ext_ok, "bad_extension").when(F.size(missing_roles) > 0, "missing_role").otherwise("ok")


def _cell(pos: str) -> Column:
    return F.when(F.col(pos).isNotNull(), F.try_element_at(F.col("cells"), F.col(pos)))


def _blank(c: Column) -> Column:
    return c.isNull() | (strip_unicode_space(c) == "")


def _blank_as_null(c: Column) -> Column:
    return F.when(~_blank(c), c)


def parsed_lines(lines: DataFrame, resolved_files: DataFrame) -> DataFrame:
    """Every line of every file with its parsed fields and the first rule it fails.

    ``resolved_files`` is one row per file (from :func:`resolve_columns`); it is
    joined to the lines; adaptive execution broadcasts it when it turns out small.
    """
    file_cols = [
        "file_id", "date_pos", "description_pos", "amount_pos", "debit_pos", "credit_pos", "balance_pos", "type_pos",
    ]
    extra = [c for c in resolved_files.columns if c not in file_cols and c in ("account_id", "status", "file_name")]
    joined = spread(lines).join(resolved_files.select(*file_cols, *extra), "file_id")
    date_cell, desc_cell = _cell("date_pos"), _cell("description_pos")
    amount_cell, debit_cell, credit_cell = _cell("amount_pos"), _cell("debit_pos"), _cell("credit_pos")
    balance_cell, type_cell = _cell("balance_pos"), _cell("type_pos")
    kept = [
        (F.col("date_pos"), date_cell),
        (F.col("description_pos"), desc_cell),
        (F.col("amount_pos"), amount_cell),
        (F.col("debit_pos"), debit_cell),
        (F.col("credit_pos"), credit_cell),
        (F.col("balance_pos"), balance_cell),
        (F.col("type_pos"), type_cell),
    ]
    blank = F.lit(True)
    for pos, cell in kept:
        blank = blank & (pos.isNull() | _blank(cell))
    debit_amt = F.when(_blank(debit_cell), F.lit(0).cast("decimal(18,2)")).otherwise(parse_amount(debit_cell))
    credit_amt = F.when(_blank(credit_cell), F.lit(0).cast("decimal(18,2)")).otherwise(parse_amount(credit_cell))
    pair_amount = F.when(~(_blank(debit_cell) & _blank(credit_cell)), (credit_amt - debit_amt).try_cast("decimal(18,2)"))
    by_pair = F.col("amount_pos").isNull() & F.col("debit_pos").isNotNull()
    amount = F.when(by_pair, pair_amount).otherwise(parse_amount(amount_cell))
    raw_amount = F.when(
        by_pair, F.concat(F.coalesce(debit_cell, F.lit("")), F.lit("|"), F.coalesce(credit_cell, F.lit("")))
    ).otherwise(amount_cell)
    fields = F.struct(
        blank.alias("is_blank"),
        date_cell.alias("raw_date"),
        parse_statement_date(date_cell).alias("txn_ts"),
        raw_amount.alias("raw_amount"),
        amount.alias("amount"),
        clean_description(desc_cell).alias("description"),
        _blank_as_null(balance_cell).alias("balance"),
        _blank_as_null(type_cell).alias("txn_type"),
    )
    # Unpacked from an array of one: Spark would copy plain columns into every later filter and parse each line again there.
    parsed = joined.select(*[c for c in joined.columns if c != "cells"], F.array(fields).alias("fields"))
    parsed = parsed.select(*[c for c in parsed.columns if c != "fields"], F.inline_outer("fields"))
    reason = (
        F.when(F.col("is_blank"), "blank")
        .when(F.col("txn_ts").isNull(), "bad_date")
        .when(F.col("amount").isNull(), "bad_amount")
        .when(F.col("description").isNull(), "bad_description")
    )
    return parsed.withColumn("reject_reason", reason)


@dataclass
class IngestResult:
    """The outputs of one ingest: clean ledger, quarantined lines, rejected files and per-file audit."""

    ledger: DataFrame
    rejected_lines: DataFrame
    rejected_files: DataFrame
    audit: DataFrame
    parsed: DataFrame | None = None

    def write(self, root: str, mode: str = "overwrite") -> None:
        """Write the four tables under ``root``; the clean ledger last.

        The parsed lines feed three of the tables, so they are kept (memory,
        spilling to disk) for the duration of the write and parsed only once.
        """
        from concurrent.futures import ThreadPoolExecutor

        if self.parsed is not None:
            self.parsed.persist()
        try:
            side = {"rejected_files": self.rejected_files, "rejected_lines": self.rejected_lines, "audit": self.audit}
            # The side tables are independent jobs; the clean ledger is written once they succeed.
            with ThreadPoolExecutor(max_workers=len(side)) as pool:
                for done in [pool.submit(df.write.mode(mode).parquet, f"{root}/{name}") for name, df in side.items()]:
                    done.result()
            self.ledger.write.mode(mode).parquet(f"{root}/ledger")
        finally:
            if self.parsed is not None:
                self.parsed.unpersist()


LEDGER_COLUMNS = ("file_id", "line_no", "account_id", "txn_ts", "description", "amount", "balance", "txn_type")


def ingest(files: DataFrame, lines: DataFrame, mapping: dict[str, str] | None = None) -> IngestResult:
    """Turn statement files (one row per file, with ``header``) and their lines (``cells``) into a ledger.

    A file is used when its extension is .csv, .xlsx or .xls (any case) and its
    header resolves every role; other files are rejected whole with a reason.
    ``mapping`` names, per role, a header that wins over the keyword rules.
    """
    # File lists are small and often stored as one piece, which a single task would resolve.
    cores = files.sparkSession.sparkContext.defaultParallelism
    resolved = resolve_columns(files.repartition(cores, "file_id"), mapping=mapping).withColumn("status", file_status(F.col("file_name"), F.col("missing_roles")))
    every_line = parsed_lines(lines, resolved)
    parsed = every_line.where(F.col("status") == "ok")
    ledger = parsed.where(F.col("reject_reason").isNull()).select(*LEDGER_COLUMNS)
    rejected_lines = parsed.where(F.col("reject_reason").isNotNull()).select(
        "file_id", "line_no", F.col("reject_reason").alias("reason"), "raw_date", "raw_amount"
    )
    rejected_files = resolved.where(F.col("status") != "ok").select(
        "file_id",
        "file_name",
        F.when(F.col("status") == "bad_extension", F.lit("bad_extension"))
        .otherwise(F.concat(F.lit("missing_role:"), F.array_join("missing_roles", ",")))
        .alias("reason"),
    )
    return IngestResult(ledger, rejected_lines, rejected_files, audit(resolved, every_line), every_line)


def audit(resolved: DataFrame, every_line: DataFrame) -> DataFrame:
    """Per file: status, lines read, lines dropped per rule and lines kept (rules count for ok files only).

    One aggregation over the parsed lines of every file, joined to the file list
    so files without lines still appear.
    """
    reason = F.col("reject_reason")
    ok = F.col("status") == "ok"
    per_file = every_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines_read"),
        *[F.count_if(ok & (reason == r)).alias(r) for r in REJECT_RULES],
        F.count_if(ok & reason.isNull()).alias("kept"),
    )
    counts = ["lines_read", *REJECT_RULES, "kept"]
    out = resolved.select("file_id", "file_name", "status").join(per_file, "file_id", "left")
    return out.select("file_id", "file_name", "status", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
