"""Toxicity scores from two class-conditional Kneser-Ney language models.

Both models give the chance of each byte after the four before it, in lower-cased text
with punctuation folded to single spaces. They are counted from all labelled documents of
their class and back off to shorter contexts, last to counts that both classes share, so
a rare expression says little for either side. A document's evidence is the difference of
its two log-likelihoods per byte. A logistic curve, fitted on labelled documents that the
counts have not seen, turns evidence and length into a score.

Counts and chances of every order are tables, however many expressions there are. An
expression that the labelled documents lack gets its chance from its shorter contexts.
Texts are scored where they lie if the whole model fits into ``IN_MEMORY`` entries.
Otherwise they are dealt into blocks, and each block gets what it asks for: the ratios of its
distinct expressions. Both ways give the same scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.tables import KeyFilter, stored
from ledgerlens.llm.words import slices, text_bytes

ORDER = 5
DISCOUNT = 0.75
START = 1
#: Distinct expressions that a task counts up before it hands them on; merging them takes about 100 bytes each.
COUNT_ROWS = 1 << 19
#: Entries of a model that may be sent to every task, 12 bytes each.
IN_MEMORY = 1 << 22
#: Text bytes that one task scores together when the model is larger.
BLOCK_BYTES = 1 << 25
CLASSES = ("ordinary", "toxic")

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[b for b in range(128) if not chr(b).isalnum()]] = 32


def expressions(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``ORDER`` folded bytes as one integer, and the position of its text.

    Each text stands between spaces, after ``START`` marks, so its first letters and short
    texts are in runs too. A text without letters or digits has none.
    """
    data, bounds = text_bytes(texts)
    sizes = np.diff(bounds)
    added = np.where(sizes > 0, ORDER, 0)
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes + added)
    padded = np.full(len(owner), 32, dtype=np.uint8)
    padded[np.arange(len(data)) + np.repeat(np.cumsum(added) - 1, sizes)] = _FOLD[data]
    first = (bounds[:-1] + np.cumsum(added) - added)[sizes > 0]
    for i in range(ORDER - 2):
        padded[first + i] = START
    data = padded
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32) | (owner[1:] != owner[:-1])
    data, owner = data[keep], owner[keep]
    n = max(0, len(data) - ORDER + 1)
    keys = np.zeros(n, dtype=np.uint64)
    for i in range(ORDER):
        keys = (keys << np.uint64(8)) | data[i : i + n]
    inside = owner[:n] == owner[len(owner) - n :]
    return keys[inside], owner[:n][inside]


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    joined, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = [np.bincount(place, weights=np.concatenate([c[i] for c in counts]), minlength=len(joined)).astype(np.int64) for i in (0, 1)]
    return joined, np.stack(sums)


def _count(texts: DataFrame) -> DataFrame:
    """``expression``, and how often it occurs in the texts of either class, from ``text`` and ``toxic``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, waiting = [], [], 0
        for batch in batches:
            for part in slices(batch):
                found, owner = expressions(part.column("text"))
                toxic = part.column("toxic").to_numpy()[owner]
                found, place = np.unique(found, return_inverse=True)
                by_class = np.stack([np.bincount(place[toxic == c], minlength=len(found)) for c in (0, 1)]).astype(np.int32)
                keys.append(found)
                counts.append(by_class)
                waiting += len(found)
                if waiting > 2 * COUNT_ROWS:
                    found, by_class = _merged(keys, counts)
                    keys, counts, waiting = [], [], 0
                    if len(found) > COUNT_ROWS:
                        yield from batches_of(found, by_class)
                    else:
                        keys, counts, waiting = [found], [by_class], len(found)
        if keys:
            yield from batches_of(*_merged(keys, counts))

    def batches_of(found: np.ndarray, by_class: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(found), COUNT_ROWS):
            to = at + COUNT_ROWS
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[at:to].view(np.int64)), *(pa.array(c[at:to].astype(np.int64)) for c in by_class)],
                names=["expression", *CLASSES],
            )

    return texts.select("text", "toxic").mapInArrow(count, "expression long, ordinary long, toxic long").groupBy("expression").agg(
        *(F.sum(c).alias(c) for c in CLASSES)
    )


def kneser_ney(counted: DataFrame) -> DataFrame:
    """The log-ratios, toxic over ordinary, of every counted expression and context, from counts by class.

    A row with ``seen`` gives the ratio of an expression's chance: of its last byte after the
    others. A row without it gives the factor by which chances after that ``expression``, as a
    context, come from those after a shorter one. ``length`` is the number of bytes of whole
    expressions. Shorter ones count in how many longer ones they occur. Single bytes back off to
    the same counts taken over both classes.
    """
    orders = {ORDER: counted.withColumn("both", F.lit(1))}
    for order in range(ORDER - 1, 0, -1):
        suffix = F.col("expression").bitwiseAND(F.lit((1 << 8 * order) - 1)).alias("expression")
        kinds = (F.count(F.when(F.col(c) > 0, 1)).alias(c) for c in CLASSES)
        orders[order] = stored(orders[order + 1].groupBy(suffix).agg(*kinds, F.count("*").alias("both")), f"order-{order}")
    every = orders[1].agg(F.sum("both")).first()[0] or 0
    model = shorter = None
    for order in range(1, ORDER + 1):
        contexts = orders[order].groupBy(F.shiftright("expression", 8).alias("context")).agg(
            *(F.sum(c).alias(f"total_{c}") for c in CLASSES), *(F.count(F.when(F.col(c) > 0, 1)).alias(f"kinds_{c}") for c in CLASSES)
        )
        back = {c: F.when(F.col(f"total_{c}") > 0, DISCOUNT * F.col(f"kinds_{c}") / F.col(f"total_{c}")).otherwise(1.0) for c in CLASSES}
        contexts = contexts.select("context", *(F.col(f"total_{c}") for c in CLASSES), *(back[c].alias(f"back_{c}") for c in CLASSES))
        rows = orders[order].withColumn("context", F.shiftright("expression", 8)).join(contexts, "context")
        if shorter is None:
            rows = rows.withColumns({f"p_{c}": (F.col("both") + 1) / F.lit(every + 256.0) for c in CLASSES})
        else:
            suffix = F.col("expression").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1))
            rows = rows.withColumn("suffix", suffix).join(shorter.withColumnRenamed("expression", "suffix"), "suffix")
        own = [F.when(F.col(f"total_{c}") > 0, F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.col(f"total_{c}")).otherwise(0.0) for c in CLASSES]
        shorter = stored(rows.select("expression", *((o + F.col(f"back_{c}") * F.col(f"p_{c}")).alias(f"p_{c}") for o, c in zip(own, CLASSES, strict=True))), f"chances-{order}")
        for rows, key, name, seen in ((shorter, "expression", "p", True), (contexts, "context", "back", False)):
            ratio = F.log(F.col(f"{name}_toxic") / F.col(f"{name}_ordinary")).cast("float").alias("ratio")
            part = rows.select(F.lit(order).alias("length"), F.lit(seen).alias("seen"), F.col(key).alias("expression"), ratio)
            model = part if model is None else model.unionByName(part)
    return model


def suffix_of(expressions: np.ndarray, order: int) -> np.ndarray:
    return expressions & np.uint64((1 << 8 * order) - 1)


def found_in(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys a sorted table holds, and their values; 0 for the others."""
    names, values = table
    if not len(names):
        return np.zeros(len(keys), dtype=bool), np.zeros(len(keys))
    place = np.minimum(np.searchsorted(names, keys), len(names) - 1)
    held = names[place] == keys
    return held, np.where(held, values[place], 0)


def ratios_from(tables: dict[tuple[int, bool], tuple[np.ndarray, np.ndarray]], wanted: np.ndarray) -> np.ndarray:
    """The log-ratio of every wanted expression, from shorter contexts where it was not counted."""
    out = np.zeros(len(wanted))
    left = np.arange(len(wanted))
    for order in range(ORDER, 0, -1):
        part = suffix_of(wanted[left], order)
        held, ratio = found_in(tables[order, True], part)
        out[left] += ratio
        left = left[~held]
        out[left] += found_in(tables[order, False], part[~held] >> np.uint64(8))[1]
    return out


def joined_ratios(model: DataFrame, wanted: DataFrame) -> DataFrame:
    """``expression`` and ``ratio`` of every wanted expression: ``ratios_from`` as joins."""
    rows, ratio = wanted, F.lit(0.0)
    for order in range(1, ORDER + 1):
        part = F.col("expression").bitwiseAND(F.lit((1 << 8 * order) - 1))
        tables = [
            model.where((F.col("length") == order) & (F.col("seen") == seen)).select(F.col("expression").alias(f"{name}_key"), F.col("ratio").alias(f"{name}{order}"))
            for name, seen in (("own", True), ("back", False))
        ]
        rows = rows.join(tables[0], part == F.col("own_key"), "left").join(tables[1], F.shiftright(part, 8) == F.col("back_key"), "left").drop("own_key", "back_key")
        ratio = F.coalesce(F.col(f"own{order}").cast("double"), F.coalesce(F.col(f"back{order}").cast("double"), F.lit(0.0)) + ratio)
    return rows.select("expression", ratio.alias("ratio"))


def _weighed(texts: pa.Array, ratios: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's mean ratio and its number of expressions."""
    found, owner = expressions(texts)
    distinct, place = np.unique(found, return_inverse=True)
    sizes = np.bincount(owner, minlength=len(texts))
    return np.bincount(owner, weights=ratios(distinct)[place], minlength=len(texts)) / np.maximum(sizes, 1), sizes.astype(float)


@dataclass
class ToxicityModel:
    """Log-ratios of expressions and contexts, and the logistic weights; no weights: nothing was learnt."""

    ratios: DataFrame | None
    weights: np.ndarray | None = None
    base: float = 0.0

    def score(self, evidence: Column, length: Column) -> Column:
        if self.weights is None:
            return F.lit(float(self.base))
        long = F.log(F.greatest(length, F.lit(1.0)))
        a, b, c, d = (F.lit(float(w)) for w in self.weights)
        power = F.least(F.greatest(a + b * evidence + c * evidence * long + d * long, F.lit(-40.0)), F.lit(40.0))
        return F.when(length > 0, 1 / (1 + F.exp(-power))).otherwise(float(self.base))


def _features(evidence: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    long = np.log(np.maximum(sizes, 1))
    return np.stack([np.ones(len(sizes)), evidence, evidence * long, long], axis=1)


def fit_toxicity(docs: DataFrame, labels: DataFrame, fold: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from the rows of ``docs`` that ``labels`` marks 0 or 1.

    ``fold`` is a column over the id: rows where it is true fit the logistic curve, rows
    where it is false are counted, and rows where it is null are not used. Null and other
    labels are not used either. With one class missing, every text scores the share of
    toxic labels, or 0 without any label.
    """
    marks = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic"), fold.alias("held"))
        .where("toxic IN (0, 1) AND held IS NOT NULL").groupBy("id", "held").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("text <> ''")
    labelled = KeyFilter(marks.select(F.xxhash64("id"))).column(F.xxhash64("id"))
    train = texts.where(labelled).join(marks.where("NOT held"), "id").select("text", "toxic")

    counted = stored(_count(train), "expressions")
    total = counted.agg(F.sum("ordinary"), F.sum("toxic")).first()
    share = marks.agg(F.avg("toxic")).first()[0] or 0.0
    if not total[0] or not total[1]:
        return ToxicityModel(None, None, share)
    model = ToxicityModel(stored(kneser_ney(counted), "ratios"), None, share)

    # The curve is fitted on a histogram of evidence and length: all held rows, bounded size.
    weighed = weigh_documents(texts.where(labelled).join(marks.where("held"), "id"), model, "toxic")
    bins = weighed.groupBy(
        "toxic", F.round(F.col("evidence") * 500).alias("e"), F.round(F.log("length") * 8).alias("n")
    ).count().toPandas()
    if bins.toxic.nunique() == 2:
        x = _features(bins.e.to_numpy(float) / 500, np.exp(bins.n.to_numpy(float) / 8))
        y, times, weights = bins.toxic.to_numpy(float), bins["count"].to_numpy(float), np.zeros(x.shape[1])
        for _ in range(40):  # Newton's method with a slight pull to zero
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -40, 40)))
            slope = x.T @ (times * (p - y)) + 1e-2 * weights
            bend = (x * (times * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(weights))
            weights = weights - np.linalg.solve(bend, slope)
        model.weights = weights
    return model


def weigh_documents(docs: DataFrame, model: ToxicityModel, *keep: str, text_col: str = "text", in_memory: int = IN_MEMORY) -> DataFrame:
    """The columns in ``keep`` with the ``evidence``, ``length`` and ``score`` of every whole text.

    ``evidence`` is the mean log-likelihood ratio, toxic over ordinary, and ``length`` the
    number of expressions. A null text, and one without letters or digits, has neither and
    scores the share of toxic labels. Every row counts by itself, whatever ids repeat.
    """
    row = F.struct(*(F.col(c) for c in keep)).alias("row")
    rows = docs.select(row, F.col(text_col).cast("string").alias("text"))
    if model.ratios is None:
        weighed = rows.select("row", F.lit(0.0).alias("evidence"), F.lit(0.0).alias("length"))
    elif model.ratios.count() <= in_memory:
        weighed = _weigh_in_place(rows, model.ratios)
    else:
        weighed = _weigh_in_blocks(rows, model.ratios)
    return weighed.select("row.*", "evidence", "length", model.score(F.col("evidence"), F.col("length")).alias("score"))


def _weighed_schema(rows: DataFrame) -> StructType:
    return StructType([rows.schema["row"]]).add("evidence", "double").add("length", "double")


def _weigh_in_place(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Score texts in the tasks that read them, with the whole model at hand."""
    held = model.toArrow()
    columns = {c: held.column(c).to_numpy() for c in held.column_names}
    tables = {}
    for order in range(1, ORDER + 1):
        for seen in (True, False):
            at = np.flatnonzero((columns["length"] == order) & (columns["seen"] == seen))
            names = columns["expression"][at].view(np.uint64)
            tables[order, seen] = names[np.argsort(names)], columns["ratio"][at][np.argsort(names)]
    known = rows.sparkSession.sparkContext.broadcast(tables)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                evidence, length = _weighed(part.column("text"), partial(ratios_from, known.value))
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(evidence), pa.array(length)], names=["row", "evidence", "length"])

    return rows.mapInArrow(weigh, _weighed_schema(rows))


def _weigh_in_blocks(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Deal texts into blocks, and send every block the ratios of its distinct expressions."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = rows.withColumn("block", F.pmod(F.xxhash64("row", "text"), F.lit(size // BLOCK_BYTES + 1)))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, owner = expressions(part.column("text"))
                pairs = pa.table({"block": part.column("block").to_numpy()[owner], "expression": found.view(np.int64)})
                yield from pairs.group_by(["block", "expression"]).aggregate([]).to_batches()

    asked = stored(rows.select("block", "text").mapInArrow(ask, "block long, expression long").distinct(), "asked")
    answers = asked.join(joined_ratios(model, asked.select("expression").distinct()), "expression")

    def weigh(texts: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers.column("expression").to_numpy())
        names = answers.column("expression").to_numpy()[order].view(np.uint64)
        ratios = answers.column("ratio").to_numpy()[order]
        done = [_weighed(part.column("text"), lambda wanted: found_in((names, ratios), wanted)[1]) for part in slices(texts)]
        return pa.table({"row": texts.column("row"), "evidence": np.concatenate([e for e, _ in done]), "length": np.concatenate([n for _, n in done])})

    # Expressions fit into 40 bits, so their order as signed numbers is the same.
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(weigh, _weighed_schema(rows))
