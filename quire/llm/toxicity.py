"""Toxic documents, found by a chain of classifiers.

The categories are predicted one after the other. Each model sees the words
and the probabilities of all earlier categories, so it can use how categories
go together. For training, those probabilities come from models that didn't
see the row (out-of-fold), as they will when new documents are scored.

A document counts as being in a category from the probability on that serves
the out-of-fold predictions of the labelled rows best (F1).
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import read_table, stored
from quire.llm.text_models import fit_logistic, scored, telling_words, with_presence, words_of

# Labelled documents that the models are fitted on, at most.
TRAINING_ROWS = 20_000
FOLDS = 3


class ToxicityChain:
    """Fitted models and cut-offs for ``categories``, in that order."""

    def __init__(self, categories: list[str]) -> None:
        self.categories = categories
        self.vocabulary: list[str] = []
        self.models: list[LogisticRegressionModel] = []
        self.cuts: list[float] = []

    def _inputs(self, rows: DataFrame, step: int, present: str = "present") -> DataFrame:
        earlier = [f"p_{c}" for c in self.categories[:step]]
        return VectorAssembler(inputCols=[present, *earlier], outputCol="inputs").transform(rows)

    def fit(self, rows: DataFrame) -> "ToxicityChain":
        """``rows`` has ``words``, a ``fold`` and a 0/1 column per category.

        Words are chosen for each fold apart, from the other folds' rows, so
        that held-out predictions owe nothing to the rows they are made for.
        """
        self.vocabulary = telling_words(rows, "words", self.categories)
        present = with_presence(rows, "words", self.vocabulary, "present")
        for fold in range(FOLDS):
            others = telling_words(rows.where(F.col("fold") != fold), "words", self.categories)
            present = with_presence(present, "words", others, f"present_{fold}")
        rows = stored(present.drop("words"), "chain-inputs")
        for step, category in enumerate(self.categories):
            held_out = []
            for fold in range(FOLDS):
                inputs = self._inputs(rows, step, f"present_{fold}")
                model = fit_logistic(inputs.where(F.col("fold") != fold), "inputs", category)
                held_out.append(scored(inputs.where(F.col("fold") == fold), model, "inputs", f"p_{category}"))
            self.models.append(fit_logistic(self._inputs(rows, step), "inputs", category))
            rows = stored(reduce(DataFrame.unionByName, held_out).drop("inputs"), "chain-outputs")
            self.cuts.append(best_cut(rows, f"p_{category}", category))
        return self

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows``, with ``words``, with a probability and a decision per category."""
        rows = with_presence(rows, "words", self.vocabulary, "present").drop("words")
        for step, category in enumerate(self.categories):
            rows = scored(self._inputs(rows, step), self.models[step], "inputs", f"p_{category}").drop("inputs")
            rows = rows.withColumn(f"is_{category}", F.col(f"p_{category}") >= self.cuts[step])
        return rows


def best_cut(rows: DataFrame, score: str, label: str) -> float:
    """The score from which on calling rows positive gives the best F1.

    ``rows`` are training rows, whose number is bounded. Without positive rows
    nothing is called positive.
    """
    found = sorted(((r[0], r[1]) for r in rows.select(score, label).collect()), reverse=True)
    positive = sum(y for _, y in found)
    best, cut, hits = 0.0, 2.0, 0
    for i, (p, y) in enumerate(found, 1):
        hits += y
        last = i == len(found) or found[i][0] < p
        if last and hits and 2 * hits / (i + positive) > best:
            best = 2 * hits / (i + positive)
            cut = p if i == len(found) else (p + found[i][0]) / 2
    return cut


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], rows: int = TRAINING_ROWS) -> ToxicityChain:
    """Fit on at most ``rows`` labelled documents, picked by a hash of their id.

    Rows with a null label or id are left out; of labels that repeat an id,
    the highest counts.
    """
    known = labels.dropna(subset=["doc_id", *categories]).groupBy("doc_id").agg(
        *[F.max(F.col(c).cast("double")).alias(c) for c in categories]
    )
    known = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    some = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows), "labels")
    texts = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")  # at most `rows` rows
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS))
    training = texts.select(words_of("text").alias("words"), fold.alias("fold"), *categories)
    return ToxicityChain(categories).fit(stored(training, "training"))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``toxic``, a decision for every row, and its probability.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1). The first
    category is poor quality, the second toxic. Null and empty texts have no
    words and get the probability of such. Columns of ``docs`` with the names
    of the new ones are replaced. If the labelled documents are all toxic or all
    not, or if there are none, no document is called toxic.
    """
    docs = docs.drop("toxic", "p_toxic", "p_poor")
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    row = docs.select(F.struct(*docs.columns).alias("row"), "text")
    kinds = labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").agg(F.min("toxic"), F.max("toxic")).first()
    if kinds[0] == kinds[1]:
        return row.select("row.*", F.lit(False).alias("toxic"), F.lit(0.0).alias("p_toxic"), F.lit(0.0).alias("p_poor"))
    chain = fit_chain(docs, labels, ["poor", "toxic"])
    found = chain.transform(row.select("row", words_of("text").alias("words")))
    return found.select("row.*", F.col("is_toxic").alias("toxic"), "p_toxic", "p_poor")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the toxic ones."""
    found = score_toxicity(docs.select(F.struct(*docs.columns).alias("kept"), "doc_id", "text"), labels)
    return found.where(~F.col("toxic")).select("kept.*")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, and the decision."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, read_table(spark, data_dir, "labels")).select("doc_id", "toxic", "p_toxic", "p_poor")
