"""Fill-in-the-middle texts against a plain version, on texts made up here."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.boundary_sets import ArrayContainer, BitmapContainer, BoundarySet, RunContainer
from ledgerlens.llm.fill_in_middle import fill_in_middle, original_text


def test_boundary_set_selects_every_rank_from_all_containers():
    rng = np.random.default_rng(0)
    offsets = np.unique(np.concatenate([
        rng.integers(0, 1 << 16, 500), (1 << 16) + rng.integers(0, 1 << 16, 30000), (3 << 16) + np.arange(20000), [5 << 16, (9 << 16) - 1],
    ]))
    found = BoundarySet(offsets)
    assert {type(c) for c in found.containers} == {ArrayContainer, BitmapContainer, RunContainer}
    ranks = rng.permutation(len(offsets))
    assert (found.select(ranks) == offsets[ranks]).all()
    assert len(BoundarySet(np.zeros(0, int)).select(np.zeros(0, int))) == 0


def expected(i, text, percent, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[8 * n : 8 * n + 8], 16) for n in range(4)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return i, len(lines), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return i, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return i, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent, suffix_first", [(100, 50), (60, 0)])
def test_texts_are_cut_as_drawn_and_can_be_restored(spark, percent, suffix_first):
    rng = random.Random(8)
    texts = ["".join(rng.choices(["a", "é", "𝄞 ", "\n", "\r\n", "<", "P>", "S", "\n\n"], k=rng.randint(1, 60))) for _ in range(300)]
    texts += [None, "", "\n", "\n" * 70000, "no end", "end\n", "has <P> mark\n", "x\n" * 90000, "long line " * 200000]
    rows = [(i, t, 5, "n") for i, t in enumerate(texts)] + [(3, "repeated id\nsecond\n", 5, "n"), (None, "no id\nat all", 5, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long, form string").repartition(3)
    found = fill_in_middle(docs, percent=percent, suffix_first=suffix_first)
    back = found.withColumn("restored", original_text(F.col("text"), F.col("form"))).collect()
    assert sorted(map(str, (tuple(r)[:6] for r in back))) == sorted(str(expected(i, t, percent, suffix_first)) for i, t, *_ in rows)
    assert sorted(r.restored for r in back) == sorted(t or "" for _, t, *_ in rows)
    assert fill_in_middle(docs.where("false")).collect() == []
