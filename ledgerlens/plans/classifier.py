"""TF-IDF transaction classifier: fit as tables, score distinct texts with joins.

Texts are normalised (lower-case letter words), split into word 1- to 3-grams
of tokens of two or more letters, weighted by sublinear TF times IDF and
scaled to unit length. Two models share one scoring path, a softmax over
``bias(c) + sum_t weight(c, t) * x(t)``:

* multinomial naive Bayes, fitted relationally (sums per category and term);
* multinomial logistic regression with an L2 penalty, fitted with MLlib.

The categories are those that the training examples carry, whatever their names. Equal
texts are weighed together, so the examples can be as many as a ledger has entries.

A model is three small tables: the vocabulary ``(term, idf)`` (at most
``VOCABULARY_SIZE`` rows), the weights ``(category, term, weight)`` and one
bias per category (``term`` null). Their size is bounded by the vocabulary
cap, so scoring broadcasts them. Scoring reads each distinct text once.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.functions import normalize_text, round_half_even, text_tokens, word_ngrams

log = logging.getLogger(__name__)

CATEGORIES = config.CATEGORIES
# Bias key of the wide model table (no real term is empty).
BIAS_KEY = ""
ROWS_PER_TASK = 20_000


def label_index(category: Column) -> Column:
    """Position of a category in the canonical order (0 Food & Dining ... 13 Other), null if unknown."""
    lookup = F.create_map(*[x for i, c in enumerate(CATEGORIES) for x in (F.lit(c), F.lit(i))])
    return F.try_element_at(lookup, category).cast("int")


def labelled_corpus(phrases: DataFrame) -> DataFrame:
    """Normalised (text, label) pairs, one per labelled phrase; repeats and double labels stay."""
    return phrases.select(
        "phrase_id",
        normalize_text(F.col("text")).alias("text"),
        F.col("category").alias("label"),
        label_index(F.col("category")).alias("label_index"),
    )


def stratified_split(
    phrases: DataFrame, fraction: float = config.HOLDOUT_FRACTION, seed: int = config.SPLIT_SEED
) -> DataFrame:
    """Mark about ``fraction`` of each category's phrases as held out, reproducibly.

    Each category holds out floor or ceil of fraction * n, and the total is
    ceil(fraction * N): every category first gets the floor, and the remaining
    places go to the categories with the largest remainders (ties by a seeded
    hash). Within a category, phrases are taken in the order of a seeded hash
    of their id, so the split depends only on the seed and the ids, never on
    partitioning or row order.
    """
    denom = round(1 / fraction)
    if not math.isclose(denom * fraction, 1.0):
        raise ValueError("fraction must be 1/k for a whole k")
    sizes = phrases.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    by_remainder = Window.partitionBy().orderBy(
        F.col("rem").desc(), F.xxhash64(F.lit(seed), F.col("category")), F.col("category")
    )
    # One row per category: a tiny table, so the global windows below are cheap.
    quotas = (
        sizes.withColumn("base", F.expr(f"n div {denom}"))
        .withColumn("rem", F.col("n") % denom)
        .withColumn("target", F.expr(f"(sum(n) OVER () + {denom - 1}) div {denom}"))
        .withColumn("extra", F.col("target") - F.sum("base").over(everything))
        .withColumn("order", F.row_number().over(by_remainder))
        .select("category", (F.col("base") + F.when((F.col("rem") > 0) & (F.col("order") <= F.col("extra")), 1).otherwise(0)).alias("quota"))
    )
    in_category = Window.partitionBy("category").orderBy(F.xxhash64(F.lit(seed), F.col("phrase_id")), F.col("phrase_id"))
    ranked = phrases.select("phrase_id", "category").withColumn("_pos", F.row_number().over(in_category))
    return ranked.join(quotas, "category").select(
        "phrase_id", "category", (F.col("_pos") <= F.col("quota")).alias("is_test")
    )


def counted_terms(grams: Column) -> Column:
    """Array of (term, count) for the distinct entries of an n-gram array column.

    ``grams`` should be a column (not an expression) so the array is built
    once per row rather than once per distinct term.
    """
    return F.transform(
        F.array_distinct(grams),
        lambda t: F.struct(t.alias("term"), F.size(F.filter(grams, lambda g: g == t)).cast("long").alias("count")),
    )


def word_ngram_counts(docs: DataFrame, id_col: str = "phrase_id", text_col: str = "text") -> DataFrame:
    """One row per document and distinct term with its count (documents without tokens have none)."""
    with_grams = docs.select(id_col, word_ngrams(text_tokens(F.col(text_col))).alias("_grams"))
    return with_grams.select(id_col, F.inline(counted_terms(F.col("_grams"))))


def fit_vocabulary(counts: DataFrame, n_docs: int, size: int = config.VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` most frequent terms (ties by term) with df, idf and rank.

    idf = ln((1 + n) / (1 + df)) + 1 over ``n_docs`` documents. The top-k is a
    bounded sort (``TakeOrderedAndProject``); ranks are numbered on at most
    ``size`` rows. A column ``times`` tells how many documents a row stands for.
    """
    times = F.col("times") if "times" in counts.columns else F.lit(1)
    stats = counts.groupBy("term").agg(F.sum(F.col("count") * times).alias("total_count"), F.sum(times).alias("df"))
    top = stats.orderBy(F.col("total_count").desc(), F.col("term")).limit(size)
    idf = F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    ranked = Window.orderBy(F.col("total_count").desc(), F.col("term"))
    return top.select(
        "term",
        F.col("total_count").cast("bigint"),
        F.col("df").cast("bigint"),
        idf.alias("idf"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def tfidf_features(counts: DataFrame, vocabulary: DataFrame, id_col: str = "phrase_id") -> DataFrame:
    """Unit-length sublinear TF-IDF weight per document and vocabulary term."""
    raw = (F.lit(1.0) + F.log(F.col("count").cast("double"))) * F.col("idf")
    # The vocabulary holds at most VOCABULARY_SIZE terms, so it is broadcast.
    weighted = counts.join(F.broadcast(vocabulary.select("term", "idf")), "term").select(id_col, "term", raw.alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(id_col)))
    return weighted.select(id_col, "term", (F.col("raw") / norm).alias("weight"))


@dataclass
class TextModel:
    """A fitted classifier: vocabulary ``(term, idf)`` and weights ``(category, term, weight)``.

    Bias rows have ``term`` null.
    """

    vocabulary: DataFrame
    weights: DataFrame
    categories: tuple[str, ...] = CATEGORIES

    def settled(self) -> "TextModel":
        """The same model with both tables checkpointed, so scoring never re-runs the fit."""
        from ledgerlens.session import checkpoint_dir

        checkpoint_dir(self.vocabulary.sparkSession)
        return TextModel(self.vocabulary.checkpoint(), self.weights.checkpoint(), self.categories)

    def wide(self) -> DataFrame:
        """One row per term (bias under the empty key) with its idf and its weights in category order."""
        keyed = self.weights.withColumn("term", F.coalesce(F.col("term"), F.lit(BIAS_KEY)))
        pivot = keyed.groupBy("term").pivot("category", list(self.categories)).agg(F.first("weight"))
        # A category without phrases has no bias row and must never win.
        absent = F.when(F.col("term") == BIAS_KEY, F.lit(-1e9)).otherwise(F.lit(0.0))
        w = F.array(*[F.coalesce(_quoted(c), absent) for c in self.categories])
        return pivot.select("term", w.alias("w")).join(
            F.broadcast(self.vocabulary.select("term", "idf")), "term", "left"
        )

    def save(self, path: str) -> None:
        self.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
        self.weights.write.mode("overwrite").parquet(f"{path}/weights")

    @classmethod
    def load(cls, spark, path: str) -> "TextModel":
        weights = spark.read.parquet(f"{path}/weights")
        return cls(spark.read.parquet(f"{path}/vocabulary"), weights, category_order(weights.where("term IS NULL"), "category"))


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def category_order(examples: DataFrame, column: str) -> tuple[str, ...]:
    """The categories in ``column``: the standard ones first, in their order, then others by name."""
    found = {r[0] for r in examples.select(column).where(F.col(column).isNotNull()).distinct().collect()}
    return tuple(c for c in CATEGORIES if c in found) + tuple(sorted(found - set(CATEGORIES)))


@dataclass
class TrainingSet:
    """Distinct normalised texts with their labels and how often each pair occurs, and their features."""

    corpus: DataFrame
    n_docs: int
    categories: tuple[str, ...]
    vocabulary: DataFrame
    features: DataFrame


def _training_set(phrases: DataFrame) -> TrainingSet:
    """Vocabulary and features of examples with ``text`` and ``category``; those without a category are left out."""
    from ledgerlens.session import checkpoint_dir

    checkpoint_dir(phrases.sparkSession)
    labelled = phrases.select(normalize_text(F.coalesce("text", F.lit(""))).alias("text"), F.col("category").alias("label")).where("label IS NOT NULL")
    corpus = labelled.groupBy("text", "label").agg(F.count(F.lit(1)).alias("times")).checkpoint()
    n_docs = corpus.agg(F.sum("times")).first()[0] or 0
    texts = corpus.groupBy("text").agg(F.sum("times").alias("times"))
    counts = word_ngram_counts(texts, "text")
    vocab = fit_vocabulary(counts.join(texts, "text"), n_docs).checkpoint()
    return TrainingSet(corpus, n_docs, category_order(corpus, "label"), vocab, tfidf_features(counts, vocab, "text"))


def _bias_rows(train: TrainingSet) -> DataFrame:
    per = train.corpus.groupBy("label").agg(F.sum("times").alias("n_c"))
    return per.select(
        F.col("label").alias("category"),
        F.lit(None).cast("string").alias("term"),
        F.log(F.col("n_c") / F.lit(float(train.n_docs))).alias("weight"),
    )


def train_naive_bayes(phrases: DataFrame, alpha: float = config.NAIVE_BAYES_ALPHA) -> TextModel:
    """Multinomial naive Bayes on TF-IDF weights with additive smoothing ``alpha``.

    weight(c, t) = ln((S(c,t) + alpha) / (sum_t S(c,t) + alpha * V)) for every
    category and vocabulary term, S summing the weights of c's phrases;
    bias(c) = ln(n_c / n). Sums per term come from one pivot (no category by
    term cross product); per-category totals are a window over at most
    ``VOCABULARY_SIZE`` rows.
    """
    train = _training_set(phrases)
    vocab = train.vocabulary
    if not train.categories:
        return TextModel(vocab, phrases.sparkSession.createDataFrame([], "category string, term string, weight double"), ())
    labelled = train.features.join(train.corpus, "text").withColumn("weight", F.col("weight") * F.col("times"))
    sums = labelled.groupBy("term").pivot("label", list(train.categories)).agg(F.sum("weight"))
    grid = vocab.select("term").join(sums, "term", "left")
    everything = Window.partitionBy()
    v = F.count(F.lit(1)).over(everything)
    cols = []
    for c in train.categories:
        s = F.coalesce(_quoted(c), F.lit(0.0))
        total = F.sum(s).over(everything)
        cols.append(F.log((s + F.lit(alpha)) / (total + F.lit(alpha) * v)).alias(c))
    per_term = grid.select("term", *cols)
    stacked = per_term.select(
        "term",
        F.inline(F.array(*[F.struct(F.lit(c).alias("category"), _quoted(c).alias("weight")) for c in train.categories])),
    ).select("category", "term", "weight")
    return TextModel(vocab, stacked.unionByName(_bias_rows(train)), train.categories).settled()


def _sparse_vector_udf(size: int):
    from pyspark.ml.linalg import SparseVector, VectorUDT

    @F.udf(VectorUDT())
    def to_vector(entries):
        pairs = sorted((int(e["index"]), float(e["weight"])) for e in (entries or []))
        return SparseVector(size, [p[0] for p in pairs], [p[1] for p in pairs])

    return to_vector


def train_logistic(phrases: DataFrame, max_iter: int = config.LOGISTIC_MAX_ITER, tol: float = 1e-9) -> TextModel:
    """Multinomial logistic regression: sum of log-losses plus half the squared weights.

    MLlib minimises the mean loss plus regParam/2 * |W|^2, so regParam = 1/n
    gives the same optimum; intercepts are not penalised and features are not
    standardised. The fit runs distributed on the phrase feature vectors.
    """
    from pyspark.ml.classification import LogisticRegression

    train = _training_set(phrases)
    vocab = train.vocabulary
    size = vocab.count()
    # At most VOCABULARY_SIZE rows: broadcast.
    indexed = train.features.join(F.broadcast(vocab.select("term", (F.col("rank") - 1).alias("index"))), "term")
    packed = indexed.groupBy("text").agg(F.collect_list(F.struct("index", "weight")).alias("entries"))
    to_vector = _sparse_vector_udf(size)
    index = F.array_position(F.array(*map(F.lit, train.categories)), F.col("label")) - 1
    data = train.corpus.join(packed, "text", "left").select(
        index.cast("double").alias("label"), F.col("times").cast("double").alias("times"), to_vector(F.col("entries")).alias("features")
    )
    # Every iteration is a job over these rows: no more tasks than they need.
    data = data.coalesce(1 + train.n_docs // ROWS_PER_TASK)
    lr = LogisticRegression(
        family="multinomial",
        weightCol="times",
        regParam=1.0 / train.n_docs,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    fitted = lr.fit(data)
    spark = phrases.sparkSession
    n_classes = fitted.coefficientMatrix.numRows
    coef = fitted.coefficientMatrix.toArray()
    # The coefficient matrix is n_classes x V, bounded by the vocabulary cap: it
    # is the fitted model, not data, so it is turned back into a table here.
    terms = [r["term"] for r in vocab.orderBy("rank").select("term").collect()]
    rows = [
        (train.categories[c], terms[t], float(coef[c, t])) for c in range(n_classes) for t in range(len(terms))
    ]
    rows += [(train.categories[c], None, float(fitted.interceptVector[c])) for c in range(n_classes)]
    weights = spark.createDataFrame(rows, "category string, term string, weight double")
    return TextModel(vocab, weights, train.categories).settled()


def score_texts(texts: DataFrame, model: TextModel, text_col: str = "text") -> DataFrame:
    """Score distinct normalised texts: probabilities, top category, top probability.

    Each text's terms become rows (plus one bias row), joined to the broadcast
    model; one aggregation per text sums ``raw * w`` and ``raw^2``, so the unit
    scaling is applied after the sum. A text without any vocabulary term scores
    from the biases alone. The most probable category wins, exact ties going to
    the alphabetically first name.
    """
    categories = model.categories
    if not categories:
        return texts.select(
            F.col(text_col).alias("text"), F.array().cast("array<double>").alias("probabilities"), F.lit(None).cast("string").alias("category"), F.lit(None).cast("double").alias("top_probability")
        )
    wide = model.wide()
    bias_row = F.array(F.struct(F.lit(BIAS_KEY).alias("term"), F.lit(None).cast("long").alias("count")))
    spread = texts.select(F.col(text_col).alias("text")).repartition("text")
    with_grams = spread.select("text", word_ngrams(text_tokens(F.col("text"))).alias("_grams"))
    rows = with_grams.select("text", F.inline(F.concat(bias_row, counted_terms(F.col("_grams")))))
    # The vocabulary is capped, so the model always fits a broadcast.
    joined = rows.join(F.broadcast(wide), "term")
    is_bias = F.col("term") == BIAS_KEY
    raw = F.when(~is_bias, (F.lit(1.0) + F.log(F.col("count").cast("double"))) * F.col("idf"))
    aggs = [F.sum(raw * raw).alias("n2")]
    for i in range(len(categories)):
        aggs.append(F.sum(raw * F.col("w")[i]).alias(f"s{i}"))
        aggs.append(F.max(F.when(is_bias, F.col("w")[i])).alias(f"b{i}"))
    summed = joined.groupBy("text").agg(*aggs)
    scale = F.when(F.col("n2") > 0, F.sqrt(F.col("n2")))
    scores = F.array(
        *[F.col(f"b{i}") + F.coalesce(F.col(f"s{i}") / scale, F.lit(0.0)) for i in range(len(categories))]
    )
    scored = summed.select("text", scores.alias("scores"))
    top = F.array_max(F.col("scores"))
    exps = F.transform(F.col("scores"), lambda s: F.exp(s - top))
    total = F.aggregate(exps, F.lit(0.0), lambda a, b: a + b)
    with_probs = scored.select("text", "scores", F.transform(exps, lambda e: e / total).alias("probabilities"))
    tie_rank = F.array(*[F.lit(-sorted(categories).index(c)) for c in categories])
    names = F.array(*[F.lit(c) for c in categories])
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(len(categories) - 1)),
        lambda i: F.struct(
            F.col("scores")[i].alias("s"),
            tie_rank[i].alias("k"),
            names[i].alias("c"),
            F.col("probabilities")[i].alias("p"),
        ),
    )
    best = with_probs.select("text", "probabilities", F.array_max(candidates).alias("_best"))
    return best.select(
        "text",
        "probabilities",
        F.col("_best.c").alias("category"),
        F.col("_best.p").alias("top_probability"),
    )


def confidence(top_probability: Column) -> Column:
    """Top probability in percent, rounded half to even to 1 place."""
    return round_half_even(top_probability * F.lit(100.0), 1)


def holdout_split(phrases: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(training phrases, held-out phrases, split flags)."""
    split = stratified_split(phrases)
    flagged = phrases.join(split.select("phrase_id", "is_test"), "phrase_id")
    return flagged.where(~F.col("is_test")).drop("is_test"), flagged.where(F.col("is_test")).drop("is_test"), split


def evaluate(model: TextModel, held_out: DataFrame) -> DataFrame:
    """One row: held-out count, correct count, accuracy and the low-accuracy flag."""
    corpus = labelled_corpus(held_out)
    texts = corpus.select("text").distinct()
    scored = score_texts(texts, model)
    joined = corpus.join(scored.select("text", F.col("category").alias("predicted")), "text", "left")
    n_test = F.count(F.lit(1))
    n_correct = F.count_if(F.col("predicted") == F.col("label"))
    return joined.agg(n_test.cast("bigint").alias("n_test"), n_correct.cast("bigint").alias("n_correct")).select(
        "n_test",
        "n_correct",
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double")).alias("accuracy"),
        (F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double")) < F.lit(config.LOW_ACCURACY)).alias("low"),
    )


@dataclass
class FittedClassifier:
    """The default classifier, fitted on the training split, with its evaluation."""

    model: TextModel
    split: DataFrame
    evaluation: DataFrame
    accuracy: float | None = None
    low: bool | None = None


def fit_default_classifier(phrases: DataFrame, check: bool = True) -> FittedClassifier:
    """Hold out about 20% per category, fit logistic regression on the rest and evaluate it.

    With ``check`` the hold-out accuracy is computed at once and a warning is
    logged when it is below 70%; otherwise the evaluation stays lazy.
    """
    train, test, split = holdout_split(phrases)
    model = train_logistic(train)
    evaluation = evaluate(model, test)
    if not check:
        return FittedClassifier(model, split, evaluation)
    row = evaluation.first()
    accuracy = row["accuracy"] if row is not None else None
    if accuracy is not None and accuracy < config.LOW_ACCURACY:
        log.warning("hold-out accuracy %.3f is below %.2f", accuracy, config.LOW_ACCURACY)
    return FittedClassifier(model, split, evaluation, accuracy, row["low"] if row is not None else None)


def classify_texts(frame: DataFrame, text_source: str, model: TextModel) -> DataFrame:
    """Add ``predicted_category``, ``top_probability`` and ``confidence`` to ``frame``.

    The description is normalised (null as empty text), each distinct
    normalised text is scored once, and the result joins back on the text.
    """
    with_text = frame.withColumn("_text", normalize_text(F.coalesce(F.col(text_source), F.lit(""))))
    distinct = with_text.select(F.col("_text").alias("text")).distinct()
    scored = score_texts(distinct, model).select(
        F.col("text").alias("_text"), F.col("category").alias("predicted_category"), "top_probability"
    )
    return with_text.join(scored, "_text", "left").drop("_text").withColumn(
        "confidence", confidence(F.col("top_probability"))
    )


def income_override(frame: DataFrame) -> DataFrame:
    """``category`` is Salary & Income for money in, else the predicted category."""
    return frame.withColumn(
        "category",
        F.when(F.col("amount") > 0, F.lit(config.INCOME_CATEGORY)).otherwise(F.col("predicted_category")),
    )


def classify_entries(ledger: DataFrame, phrases: DataFrame) -> DataFrame:
    """Categories of ledger entries by naive Bayes on the given phrases, whatever categories these name."""
    classified = income_override(classify_texts(ledger, "description", train_naive_bayes(phrases)))
    return classified.select("entry_id", "predicted_category", "category")


def confusion_counts(model: TextModel, held_out: DataFrame) -> DataFrame:
    """Held-out phrases counted by true label and predicted category."""
    corpus = labelled_corpus(held_out)
    scored = score_texts(corpus.select("text").distinct(), model)
    joined = corpus.join(scored.select("text", F.col("category").alias("predicted")), "text", "left")
    return joined.groupBy("label", "predicted").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def label_counts(entries: DataFrame, **models: TextModel) -> DataFrame:
    """``entries`` (``description`` and ``category``) per category: ``n``, and how many each model gives that category.

    Equal descriptions are counted together and scored once.
    """
    texts = entries.select(normalize_text(F.coalesce("description", F.lit(""))).alias("text"), "category").groupBy("text", "category").agg(F.count(F.lit(1)).alias("n"))
    sums = [F.sum("n").alias("n")]
    for name, model in models.items():
        scored = score_texts(texts.select("text").distinct(), model).select("text", F.col("category").alias(f"by_{name}"))
        texts = texts.join(scored, "text", "left")
        sums.append(F.coalesce(F.sum(F.when(F.col(f"by_{name}") == F.col("category"), F.col("n"))), F.lit(0)).alias(name))
    return texts.groupBy("category").agg(*sums)


def compare_models(phrases: DataFrame, tagged: DataFrame) -> DataFrame:
    """Both classifiers, fitted on the same training phrases, judged on the held-out ones and on ``tagged`` entries.

    Warns of each model whose hold-out accuracy is below 70%.
    """
    train, test, _ = holdout_split(phrases)
    models = {"logistic": train_logistic(train), "bayes": train_naive_bayes(train)}
    total = {name: F.sum(name).alias(name) for name in models}
    agreed = label_counts(tagged, **models).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), *total.values()).first()
    rows = []
    for name, model in models.items():
        held = evaluate(model, test).first()
        if held["low"]:
            log.warning("hold-out accuracy %.3f of the %s model is below %.2f", held["accuracy"], name, config.LOW_ACCURACY)
        rows.append((name, held["n_test"], held["accuracy"], held["low"], agreed["n"], agreed[name] / agreed["n"] if agreed["n"] else None))
    return phrases.sparkSession.createDataFrame(
        rows, "model string, n_test long, accuracy double, accuracy_low boolean, n_tagged long, tag_agreement double"
    )


def retrain_on_tags(entries: DataFrame, phrases: DataFrame, split_at: str, path: str | None = None) -> DataFrame:
    """Learn from tagged entries posted before ``split_at``, and count per category how many later ones are recognised.

    ``entries`` have ``posted_at``, ``description`` and ``category``. ``n_correct`` is for the new model, kept
    below ``path`` if given, ``n_correct_phrases`` for the model of the ``phrases``.
    """
    earlier = F.col("posted_at") < F.lit(split_at).cast("timestamp_ntz")
    tagged = entries.where("category IS NOT NULL")
    model = train_naive_bayes(tagged.where(earlier).select(F.col("description").alias("text"), "category"))
    if path is not None:
        model.save(path)
    counts = tagged.groupBy("category").agg(F.count_if(earlier).alias("n_train"), F.count_if(~earlier).alias("n_test"))
    judged = label_counts(tagged.where(~earlier), n_correct=model, n_correct_phrases=train_naive_bayes(phrases)).drop("n")
    return counts.join(judged, "category", "left").fillna(0)
