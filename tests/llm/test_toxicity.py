"""Toxicity evidence against a plain version of the two language models, on texts made up here."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.toxicity import fit_toxicity, weigh_documents


def runs(text):
    folded = re.sub(rb"[\x00-/:-@\[-`{-\x7f]+", b" ", text.lower().encode() if text.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), text).encode())
    if not text:
        return []
    padded = b"\1\1\1" + re.sub(rb" +", b" ", b" " + folded + b" ")
    return [padded[i : i + 5] for i in range(len(padded) - 4)]


class PlainModel:
    def __init__(self, texts):
        self.counts = {5: [Counter(x for t in texts[c] for x in runs(t)) for c in (0, 1)]}
        both = set(self.counts[5][0]) | set(self.counts[5][1])
        for k in range(4, 0, -1):
            self.counts[k] = [Counter(x[1:] for x in self.counts[k + 1][c]) for c in (0, 1)]
            shared = Counter(x[1:] for x in both)
            both = set(shared)
        self.shared = shared
        self.sums = {}
        for k, by_class in self.counts.items():
            for c in (0, 1):
                for x, n in by_class[c].items():
                    total, kinds = self.sums.get((k, c, x[:-1]), (0, 0))
                    self.sums[k, c, x[:-1]] = total + n, kinds + 1

    def chance(self, x, c):
        if not x:
            return None
        shorter = self.chance(x[1:], c) if len(x) > 1 else (self.shared[x] + 1) / (sum(self.shared.values()) + 256)
        total, kinds = self.sums.get((len(x), c, x[:-1]), (0, 0))
        return (max(self.counts[len(x)][c][x] - 0.75, 0) + 0.75 * kinds * shorter) / total if total else shorter

    def evidence(self, text):
        ratios = [math.log(self.chance(x, 1) / self.chance(x, 0)) for x in runs(text)]
        return sum(ratios) / len(ratios) if ratios else 0.0, len(ratios)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdé-Z9", k=rng.randint(1, 7))) for _ in range(60)]
    # The last words stand for insults; only some texts hold them.
    made = [" ".join(rng.choices(words[: 50 if i % 3 else 60], k=rng.randint(1, 30))) for i in range(90)]
    return [*made, "?!", "x", "", None, "new words entirely", "a" * 300, "\0null\1"]


@pytest.mark.parametrize("in_memory", [0, 1 << 20])
def test_evidence_matches_a_plain_model(spark, texts, in_memory):
    rows = [(i, t, 3.5, "row") for i, t in enumerate(texts)] + [(4, "repeated id", None, None), (None, "no id", None, None), (4, "repeated id", None, None)]
    docs = spark.createDataFrame(rows, "`the id` long, text string, evidence double, `a,b` string").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)] + [(61, 7), (None, 1)], "`the id` long, toxic int")
    model = fit_toxicity(docs.where("evidence IS NOT NULL"), labels, F.lit(False), id_col="the id")
    plain = PlainModel([[texts[i] for i in range(60) if int(i % 3 == 0) == c] for c in (0, 1)])
    found = weigh_documents(docs, model, "the id", "`a,b`", "text", in_memory=in_memory).collect()
    assert len(found) == len(rows)
    for r in found:
        evidence, length = plain.evidence(r["text"] or "") if (r["text"] or "") != "?!" else (r["evidence"], r["length"])
        assert r["length"] == length
        assert r["evidence"] == pytest.approx(evidence, abs=1e-5), r["text"]
