"""Removal of boilerplate lines by a log-template tree.

Lines are sorted into a tree of fixed depth: first by their number of tokens, then by
their leading tokens, with every number read as 0. A line whose first token keeps it alone
goes to the branch's wildcard child, where the first token may vary. Within a leaf, a token
that few documents share at its place is a variable field, and what stays constant is the
line's template. Templates that recur across documents are boilerplate. Built-in
functions only. Tables that grow with the corpus are joined by merging (``hint("merge")``), so
the plan is the same for a small corpus and a large one.

Copies count once, however many there are: every document weighs one over the number of
documents that share its wording, and a template recurs as often as its documents weigh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import mark_possible, stored

DEPTH = 3
RUN = 3
HASHES = 32
PER_BAND = 4
PIECES = 8


def copy_weights(texts: DataFrame) -> DataFrame:
    """``key`` and ``weight``, one over the size of its group of copies, for every ``key`` and ``text``.

    Each text keeps the smallest of its three-word runs under each of ``HASHES`` orders. Texts
    that agree on some ``PER_BAND`` of these, of ``HASHES`` fixed choices, are copies: an edited
    word changes few runs, while pages filled in from one template differ in many. The size is
    the largest number of texts that agree with this one, so no pairs are formed.
    """
    words = texts.select("key", F.split(F.trim("text"), "\\s+").alias("words"))
    run = F.transform("words", lambda x, i: F.xxhash64(x, *(F.get("words", i + k) for k in range(1, RUN))))
    # XOR with another constant gives another order of the same hashes.
    orders = [(i * 0x9E3779B97F4A7C15 + (1 << 63)) % (1 << 64) - (1 << 63) for i in range(HASHES)]
    least = words.select("key", F.explode(run).alias("run")).groupBy("key").agg(*(F.min(F.col("run").bitwiseXOR(F.lit(c))).alias(f"h{i}") for i, c in enumerate(orders)))
    # Any two bands have at most one hash in common.
    step = HASHES // PER_BAND
    bands = [[j * step + (g + a * j) % step for j in range(PER_BAND)] for a in range(PER_BAND) for g in range(step)]
    banded = stored(
        least.select("key", F.explode(F.array(*(F.xxhash64(F.lit(b), *(f"h{i}" for i in band)) for b, band in enumerate(bands)))).alias("band")), "bands"
    )
    crowds = stored(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "crowds")
    crowded = mark_possible(banded, "band", crowds.select("band"), "crowded").where("crowded").select("key", "band")
    sizes = crowded.hint("merge").join(crowds, "band").groupBy("key").agg(F.max("n").alias("n"))
    return texts.select("key").distinct().join(sizes, "key", "left").select("key", (1 / F.coalesce("n", F.lit(1))).alias("weight"))


def lines_with_shared_pieces(lines: DataFrame) -> DataFrame:
    """``line`` of those among ``lines`` (``key``, ``line``, ``x``) that have a piece in common with another document.

    A piece is an eighth of a line's tokens, at the same place in lines of as many tokens.
    """
    size = F.size("tokens")
    edges = [F.floor(size * i / PIECES).cast("int") for i in range(PIECES + 1)]
    piece = [F.when(b > a, F.xxhash64(F.lit(i), size, F.slice("tokens", a + 1, b - a))) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
    pieces = lines.select("key", "line", F.split("x", " ").alias("tokens")).select("key", "line", F.explode(F.array(*piece)).alias("piece")).where("piece IS NOT NULL")
    pieces = stored(pieces, "pieces")
    shared = pieces.groupBy("piece").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last").select("piece")
    return mark_possible(pieces, "piece", stored(shared, "shared_pieces"), "shared").where("shared").select("line").distinct()


def drop_template_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 3, constant: float = 0.6) -> DataFrame:
    """One row per row of ``docs``: id, ``n_lines``, ``n_dropped`` and the ``text`` that is left.

    A line goes from every document when its template recurs in at least ``least`` documents
    that are not copies of each other, and at least the share ``constant`` of its tokens is
    fixed, among them an eighth of the line in one piece. Copies, edited ones too, count as one document (see ``copy_weights``): removing
    them is the task of a near-duplicate join, and one of them must keep its text.

    Blank lines stay. A null text stays null and has no lines. Rows that repeat an id are
    judged by their own texts. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn("key", F.xxhash64("id", "text"))
    # Numbers are variable from the start.
    line = F.regexp_replace(F.trim(F.col("x"), F.lit(" \t\r")), "[0-9]+", "0")
    tokens = F.length("x") - F.length(F.replace("x", F.lit(" ")))
    lead = F.substring_index("x", " ", DEPTH)
    lines = stored(
        rows.where("text <> ''").select("key", F.posexplode(F.split("text", "\n")).alias("line_no", "x"))
        .withColumn("x", line).where("x <> ''").withColumns({
            "line": F.xxhash64("x"), "leaf": F.xxhash64(tokens, lead), "wild": F.xxhash64(tokens, F.lit("*"), F.expr(f"substring(substring_index(x, ' ', {DEPTH}), locate(' ', x))")),
        }),
        "parsed",
    )
    # Most lines are alone in their leaves: no others are looked at further.
    met = (
        lines.select("key", F.explode(F.array("leaf", "wild")).alias("leaf")).groupBy("leaf")
        .agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last").select("leaf")
    )
    met = stored(met, "shared_leaves")
    lines = mark_possible(mark_possible(lines, "leaf", met, "in_leaf"), "wild", met, "in_wild").where("in_leaf OR in_wild")
    seen = stored(lines.select("key", "line_no", "line", "leaf", "wild", "x"), "shared_lines")
    # Prose that merely begins alike has nothing else in common.
    alike = stored(lines_with_shared_pieces(seen), "alike")
    seen = stored(mark_possible(seen, "line", alike, "alike").where("alike").drop("alike"), "alike_lines")
    texts = mark_possible(rows.where("text <> ''").select("key", "text"), "key", seen.select("key"), "wanted").where("wanted").select("key", "text")
    weights = stored(copy_weights(texts), "weights")
    enough = F.col("n") >= least - 1e-6  # thirds and the like do not add up exactly

    known = stored(seen.select("key", "line", "leaf", "wild").distinct().hint("merge").join(weights, "key"), "known")

    def busy(leaf: str, of: DataFrame) -> DataFrame:
        return of.select(leaf, "key", "weight").distinct().groupBy(leaf).agg(F.sum("weight").alias("n")).where(enough).select(leaf)

    full = stored(busy("leaf", known), "busy")
    alone = known.join(full, "leaf", "left_anti")
    wild = alone.join(busy("wild", alone), "wild", "left_semi").withColumn("leaf", F.col("wild"))
    columns = ["key", "line", "leaf", "weight"]
    placed = stored(known.join(full, "leaf", "left_semi").select(columns).unionByName(wild.select(columns)), "placed")

    kinds = placed.groupBy("leaf", "line").agg(F.sum("weight").alias("documents"))
    texts = seen.groupBy("line").agg(F.first("x").alias("x"))
    tokens = stored(
        kinds.join(texts, "line").select("leaf", "line", "documents", F.posexplode(F.split("x", " ")).alias("place", "token")).withColumn("token", F.xxhash64("token")), "tokens"
    )
    fixed = tokens.groupBy("leaf", "place", "token").agg(F.sum("documents").alias("n")).where(enough).select("leaf", "place", "token", F.lit(1).alias("fixed"))
    templates = (
        tokens.join(fixed, ["leaf", "place", "token"], "left").groupBy("leaf", "line")
        .agg(F.sum(F.when(F.col("fixed") == 1, F.xxhash64("place", "token").cast("decimal(38,0)"))).alias("template"), F.avg(F.coalesce("fixed", F.lit(0))).alias("share"))
        .where(F.col("share") >= constant).select("leaf", "line", "template")
    )
    templates = stored(templates, "templates")
    recurring = (
        placed.join(templates, ["leaf", "line"]).select("leaf", "template", "key", "weight").distinct()
        .groupBy("leaf", "template").agg(F.sum("weight").alias("n")).where(enough)
    )
    dropped = templates.join(recurring, ["leaf", "template"], "left_semi").select("line")
    cuts = stored(seen.select("key", "line_no", "line").hint("merge").join(dropped, "line", "left_semi").groupBy("key").agg(F.collect_set("line_no").alias("cut")), "cuts")

    # Only documents that may lose lines are shuffled to meet their cuts.
    marked = mark_possible(rows, "key", cuts.select("key"), "touched")
    met = marked.where("touched").hint("merge").join(cuts, "key", "left").select("id", "text", "cut")
    every = F.split("text", "\n")
    return marked.where("NOT touched").select("id", "text", F.lit(None).cast("array<int>").alias("cut")).unionByName(met).select(
        F.col("id").alias(id_col),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(every)).cast("long").alias("n_lines"),
        F.coalesce(F.size("cut"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("cut").isNull(), F.col("text")).otherwise(F.array_join(F.filter(every, lambda x, i: ~F.array_contains("cut", i)), "\n")).alias("text"),
    )
