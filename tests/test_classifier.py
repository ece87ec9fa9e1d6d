"""The classifier against a brute-force Python fit, plus the laws of the split and the logistic fit."""

import collections
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.functions import normalize_text, text_tokens, word_ngrams
from ledgerlens.plans import classifier as cl
from tests.compare import tables_dir


def _norm(t):
    return re.sub("[^a-z]+", " ", t.lower()).strip()


def _grams(text):
    tok = re.findall("[a-z]{2,}", text)
    out = []
    for n in (1, 2, 3):
        out += [" ".join(tok[i : i + n]) for i in range(len(tok) - n + 1)]
    return collections.Counter(out)


@pytest.fixture(scope="module")
def phrases(spark):
    return spark.read.parquet(f"{tables_dir('sf0.01')}/labelled_phrases.parquet").cache()


def test_normalize_and_ngrams(spark):
    rows = [("UPI/4471/Corner-Bakery",), ("SHOP24X7 A1 MART",), ("Café Noir",), ("12345",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    out = df.select(normalize_text(F.col("t")).alias("n")).select("n", word_ngrams(text_tokens(F.col("n"))).alias("g")).collect()
    assert [r.n for r in out] == ["upi corner bakery", "shop x a mart", "caf noir", "", None]
    assert out[1].g == ["shop", "mart", "shop mart"]
    assert out[0].g == ["upi", "corner", "bakery", "upi corner", "corner bakery", "upi corner bakery"]
    assert out[3].g == [] and out[4].g == []


def test_two_text_idf_and_weights(spark):
    phr = spark.createDataFrame([(1, "bus fare", "Transport"), (2, "bus pass", "Transport")], "phrase_id long, text string, category string")
    corpus = cl.labelled_corpus(phr)
    counts = cl.word_ngram_counts(corpus)
    vocab = {r.term: r.idf for r in cl.fit_vocabulary(counts, 2).collect()}
    assert vocab["bus"] == pytest.approx(1.0)
    for t in ("fare", "pass", "bus fare", "bus pass"):
        assert vocab[t] == pytest.approx(1.405465, abs=1e-6)
    w = {r.term: r.weight for r in cl.tfidf_features(counts, cl.fit_vocabulary(counts, 2)).where("phrase_id = 1").collect()}
    assert w["bus"] == pytest.approx(0.449436, abs=1e-6)
    assert w["fare"] == pytest.approx(0.631667, abs=1e-6) and w["bus fare"] == pytest.approx(0.631667, abs=1e-6)


def _brute_force_naive_bayes(texts, labels):
    docs = [_grams(_norm(t)) for t in texts]
    n = len(docs)
    total, df = collections.Counter(), collections.Counter()
    for d in docs:
        total.update(d)
        df.update(d.keys())
    vocab = sorted(total, key=lambda t: (-total[t], t))[:8000]
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in vocab}

    def vec(d):
        raw = {t: (1 + math.log(c)) * idf[t] for t, c in d.items() if t in idf}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        return {t: v / norm for t, v in raw.items()} if norm > 0 else {}

    xs = [vec(d) for d in docs]
    sums = {c: collections.Counter() for c in config.CATEGORIES}
    for x, c in zip(xs, labels):
        for t, v in x.items():
            sums[c][t] += v
    v_size = len(vocab)
    weights = {
        c: {t: math.log((sums[c][t] + 0.1) / (sum(sums[c].values()) + 0.1 * v_size)) for t in vocab}
        for c in config.CATEGORIES
    }
    counts = collections.Counter(labels)
    bias = {c: math.log(counts[c] / n) for c in config.CATEGORIES}

    def predict(text):
        x = vec(_grams(_norm(text)))
        scores = {c: bias[c] + sum(weights[c][t] * v for t, v in x.items()) for c in config.CATEGORIES}
        top = max(scores.values())
        best = sorted(c for c in config.CATEGORIES if scores[c] == top)[0]
        z = sum(math.exp(s - top) for s in scores.values())
        return best, math.exp(scores[best] - top) / z

    return weights, bias, predict


def test_naive_bayes_matches_brute_force(spark, phrases):
    pdf = phrases.toPandas()
    weights, bias, predict = _brute_force_naive_bayes(list(pdf.text), list(pdf.category))
    model = cl.train_naive_bayes(phrases)
    got = {(r.category, r.term): r.weight for r in model.weights.collect()}
    assert len(got) == 14 * (len(next(iter(weights.values()))) + 1)
    for c in config.CATEGORIES:
        assert got[(c, None)] == pytest.approx(bias[c], abs=1e-12)
        for t, w in weights[c].items():
            assert got[(c, t)] == pytest.approx(w, abs=1e-12)
    # Scoring: made-up descriptions, including text with no known term and odd characters.
    samples = ["UPI/771/Corner Bakery Café", "zzzz qqqq", "", "ATM CASH WITHDRAWAL 0042", "electricity bill payment online"]
    texts = spark.createDataFrame([(s,) for s in samples], "d string")
    scored = {r.d: r for r in cl.classify_texts(texts, "d", model).collect()}
    for s in samples:
        cat, p = predict(s)
        assert scored[s].predicted_category == cat
        assert scored[s].top_probability == pytest.approx(p, abs=1e-12)


def test_stratified_split_quotas(spark, phrases):
    split = cl.stratified_split(phrases).toPandas()
    again = cl.stratified_split(phrases.repartition(7)).toPandas()
    assert split.sort_values("phrase_id").is_test.tolist() == again.sort_values("phrase_id").is_test.tolist()
    per = split.groupby("category").agg(n=("is_test", "size"), t=("is_test", "sum"))
    assert ((per.t == np.floor(per.n * 0.2)) | (per.t == np.ceil(per.n * 0.2))).all()
    assert per.t.sum() == math.ceil(0.2 * len(split))


def test_logistic_fit_is_stationary(spark, phrases):
    model = cl.train_logistic(phrases)
    corpus = cl.labelled_corpus(phrases)
    counts = cl.word_ngram_counts(corpus)
    feats = cl.tfidf_features(counts, model.vocabulary).toPandas()
    terms = [r.term for r in model.vocabulary.orderBy("rank").collect()]
    index = {t: i for i, t in enumerate(terms)}
    labels = corpus.toPandas().set_index("phrase_id")
    ids = list(labels.index)
    row = {p: i for i, p in enumerate(ids)}
    x = np.zeros((len(ids), len(terms)))
    for r in feats.itertuples():
        x[row[r.phrase_id], index[r.term]] = r.weight
    y = np.zeros((len(ids), 14))
    for p, li in labels.label_index.items():
        y[row[p], li] = 1
    w = np.zeros((14, len(terms)))
    b = np.zeros(14)
    for r in model.weights.collect():
        c = config.CATEGORIES.index(r.category)
        if r.term is None:
            b[c] = r.weight
        else:
            w[c, index[r.term]] = r.weight
    z = x @ w.T + b
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    grad_w = (p - y).T @ x + w
    grad_b = (p - y).sum(axis=0)
    assert np.abs(grad_w).max() < 1e-3 and np.abs(grad_b).max() < 1e-3
    assert np.abs(w.sum(axis=0)).max() < 1e-3
    assert (p.argmax(axis=1) == y.argmax(axis=1)).mean() > 0.8


def test_confusion_counts_cover_the_held_out_set(spark, phrases):
    train, test, _ = cl.holdout_split(phrases)
    counts = cl.confusion_counts(cl.train_naive_bayes(train), test).toPandas()
    assert counts.n.sum() == test.count()
    assert set(counts.label) <= set(config.CATEGORIES)


def test_default_classifier_laws(spark):
    import re as _re

    from ledgerlens import jobs
    from tests.compare import tables_dir

    folder = tables_dir("sf0.01")
    n_phrases = spark.read.parquet(f"{folder}/labelled_phrases.parquet").count()
    acc = jobs.holdout_accuracy(spark, folder).first()
    assert acc.n_test == math.ceil(0.2 * n_phrases) and 0 <= acc.n_correct <= acc.n_test
    assert acc.low == (acc.accuracy < 0.70)
    per_category = jobs.train_transaction_classifier(spark, folder).collect()
    assert sum(r.n_train + r.n_test for r in per_category) == n_phrases
    assert len({r.holdout_accuracy for r in per_category}) == 1
    ledger = jobs.classify_ledger(spark, folder).toPandas()
    feed = spark.read.parquet(f"{folder}/ledger_entries.parquet").select("entry_id", "description").toPandas()
    merged = ledger.merge(feed.drop_duplicates("entry_id"), on="entry_id")
    merged["text"] = merged.description.fillna("").map(lambda t: _re.sub("[^a-z]+", " ", t.lower()).strip())
    assert merged.groupby("text").predicted_category.nunique().max() == 1
    assert merged.groupby("text").confidence.nunique().max() == 1
    income = ledger.amount.astype(float) > 0
    assert (ledger.category[income] == "Salary & Income").all()
    assert (ledger.category[~income] == ledger.predicted_category[~income]).all()
    assert ledger.entry_id.is_unique and ledger.predicted_category.notna().all()
