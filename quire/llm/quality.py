"""Document quality, by two classifiers that teach each other.

One classifier sees the words, the other only what is known about a page:
its source, language, length and layout. In each round, both score all documents
without a label, and each hands the ones it is surest about to the other as
further training rows. The scores of both are then calibrated on labelled rows
that neither was trained on, and combined.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import read_table, stored, with_likely
from quire.llm.text_models import fit_logistic, scored, telling_words, with_presence, words_of

# Labelled documents that the models are fitted with, at most.
TRAINING_ROWS = 10_000
ROUNDS = 2
# Share of the unlabelled documents that a classifier hands over per round.
SUREST = 0.1


def page_facts(text: str) -> dict[str, Column]:
    """Length and layout of a text, without its words."""
    t = F.coalesce(F.col(text), F.lit(""))
    size = F.length(t) + 1
    return {
        "log_length": F.log(size),
        "line_length": F.log(size / (F.regexp_count(t, F.lit("\n")) + 1)),
        "spaces": F.regexp_count(t, F.lit(r"\s")) / size,
        "letters": F.regexp_count(t, F.lit(r"\p{L}")) / size,
        "capitals": F.regexp_count(t, F.lit(r"\p{Lu}")) / size,
        "digits": F.regexp_count(t, F.lit("[0-9]")) / size,
    }


_FACTS = ["log_length", "line_length", "spaces", "letters", "capitals", "digits", "source", "lang"]


def _page_model() -> Pipeline:
    hashed = FeatureHasher(inputCols=_FACTS, outputCol="facts", numFeatures=256)
    return Pipeline(stages=[hashed, RandomForestClassifier(featuresCol="facts", labelCol="label", weightCol="weight", numTrees=20, maxDepth=6, seed=1)])


def _page_scores(rows: DataFrame, model) -> DataFrame:
    found = model.transform(rows).withColumn("by_page", vector_to_array("probability")[1])
    return found.drop("facts", "rawPrediction", "probability", "prediction")


def _logit(p: str) -> Column:
    inside = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), F.col(p)))
    return F.log(inside / (1 - inside))


def _surest(pool: DataFrame, score: str, share_good: float, n_labelled: int) -> DataFrame:
    """The best and worst documents of ``pool`` by ``score``, as good and bad
    ones, in the proportion that labelled rows have. Together they weigh no
    more than the labelled rows."""
    low, high = pool.approxQuantile(score, [SUREST * (1 - share_good), 1 - SUREST * share_good], 0.001) or (0.0, 1.0)
    label = F.when(F.col(score) >= high, 1.0).when(F.col(score) <= low, 0.0)
    found = stored(pool.select("doc_id", label.alias("label")).where("label is not null"), "surest")
    return found.withColumn("weight", F.lit(min(1.0, n_labelled / max(1, found.count()))))


def _described(docs: DataFrame) -> DataFrame:
    """``docs`` with page facts and distinct ``words`` in place of their text."""
    return docs.withColumns(page_facts("text")).withColumn("words", F.array_distinct(words_of("text"))).drop("text")


def _chosen(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``labels`` name, with what it says of them."""
    return with_likely(docs, "doc_id", labels).where("likely").drop("likely").join(labels, "doc_id")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, p_good, good)`` for each row of ``docs``.

    ``docs`` has the columns of documents, ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1). Null texts count as empty, null sources and languages
    as values of their own. If labels are missing or all the same, every
    document counts as good.
    """
    docs = docs.select("doc_id", "text", F.coalesce("source", F.lit("?")).alias("source"), F.coalesce("lang", F.lit("?")).alias("lang"))
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    order = [F.xxhash64("doc_id", F.lit("quality")), F.col("doc_id")]
    some = stored(known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(*order).limit(TRAINING_ROWS), "labels")
    rows = stored(_described(_chosen(docs, some.withColumn("weight", F.lit(1.0)))), "training")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    training, held = rows.where(~held_out), rows.where(held_out)
    kinds = [x.agg(F.min("label"), F.max("label"), F.avg("label"), F.count("*")).first() for x in (training, held)]
    if any(k[0] == k[1] for k in kinds):
        return docs.select("doc_id", F.lit(1.0).alias("p_good"), F.lit(True).alias("good"))

    # Texts are long to read, and every round scores all of them.
    described = stored(_described(docs), "described")
    for_text = for_page = training
    for round_ in range(ROUNDS + 1):
        vocabulary = telling_words(for_text, "words", ["label"])
        text_model = fit_logistic(with_presence(for_text, "words", vocabulary, "present"), "present", "label", weight="weight")
        page_model = _page_model().fit(for_page)
        if round_ == ROUNDS:
            break
        by_text = scored(with_presence(described, "words", vocabulary, "present"), text_model, "present", "by_text").drop("present", "words")
        both = _page_scores(by_text, page_model).groupBy("doc_id").agg(F.avg("by_text").alias("by_text"), F.avg("by_page").alias("by_page"))
        pool = stored(both.join(known, "doc_id", "left_anti"), "pool")
        if pool.isEmpty():
            break
        for_page = training.unionByName(stored(_chosen(described, _surest(pool, "by_text", *kinds[0][2:])), "training"))
        for_text = training.unionByName(stored(_chosen(described, _surest(pool, "by_page", *kinds[0][2:])), "training"))

    def views(rows: DataFrame) -> DataFrame:
        found = scored(with_presence(rows, "words", vocabulary, "present"), text_model, "present", "by_text").drop("present", "words")
        return _page_scores(found, page_model).withColumn("views", array_to_vector(F.array(_logit("by_text"), _logit("by_page"))))

    combined = LogisticRegression(featuresCol="views", labelCol="label", regParam=1e-3).fit(views(held))
    found = views(described)
    found = scored(found.select("doc_id", "views"), combined, "views", "p_good")
    return found.select("doc_id", "p_good", (F.col("p_good") >= 0.5).alias("good"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a document is of good quality, for all of them."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
