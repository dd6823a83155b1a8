"""Linear models on text, shared by the classifiers.

The features are the words whose presence goes with a label far more often
than chance allows; they are counted over all training rows in one aggregate.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that a model looks at, at most. A word counts if its rows have the label
# so much more or less often than all rows do that chance gives this with a
# probability below exp(-EVIDENCE).
VOCABULARY = 500
EVIDENCE = 20.0


def words_of(text: str) -> Column:
    """Runs of letters in lower case; none for a null text."""
    return F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(r"\p{L}+"), F.lit(0))


def telling_words(rows: DataFrame, words: str, labels: list[str]) -> list[str]:
    """At most ``VOCABULARY`` words that go with any of the 0/1 ``labels``."""
    means = rows.agg(*[F.avg(c).alias(c) for c in labels]).first()
    seen = rows.select(F.explode(F.array_distinct(words)).alias("word"), *labels)
    counts = seen.groupBy("word").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in labels])
    evidence = [F.lit(0.0), F.lit(0.0)]
    for c in labels:
        if 0 < (means[c] or 0) < 1:
            rate = F.col(c) / F.col("n")
            odds = [(rate, means[c]), (1 - rate, 1 - means[c])]
            evidence.append(F.col("n") * sum(F.when(r > 0, r * F.log(r / m)).otherwise(0.0) for r, m in odds))
    found = counts.select("word", F.greatest(*evidence).alias("evidence")).where(F.col("evidence") >= EVIDENCE)
    top = found.orderBy(F.desc("evidence"), "word").limit(VOCABULARY)
    return [r.word for r in top.collect()]


def with_presence(rows: DataFrame, words: str, vocabulary: list[str], out: str) -> DataFrame:
    """``rows`` with a 0/1 vector ``out`` of the words in ``vocabulary``."""
    model = CountVectorizerModel.from_vocabulary(vocabulary or [" "], inputCol=words, outputCol=out)
    return model.setBinary(True).transform(rows)


def fit_logistic(rows: DataFrame, features: str, label: str, penalty: float = 1e-2, weight: str | None = None) -> LogisticRegressionModel | float:
    """Logistic regression with an L1 penalty, which drops words that only
    came along, such as the other words of a text that was copied often.

    Rows that all have one label give no model but that label as the
    probability of every row; without rows it is 0.
    """
    share = rows.agg(F.avg(label)).first()[0] or 0.0
    if not 0 < share < 1:
        return float(share)
    model = LogisticRegression(featuresCol=features, labelCol=label, regParam=penalty, elasticNetParam=1.0, maxIter=30, tol=1e-4)
    return (model.setWeightCol(weight) if weight else model).fit(rows)


def scored(rows: DataFrame, model: LogisticRegressionModel | float, features: str, out: str) -> DataFrame:
    """``rows`` with the probability of class 1 in ``out``."""
    if isinstance(model, float):
        return rows.withColumn(out, F.lit(model))
    raw = f"{out}_vector"
    model = model.copy().setFeaturesCol(features).setProbabilityCol(raw).setRawPredictionCol("").setPredictionCol("")
    return model.transform(rows).withColumn(out, vector_to_array(raw)[1]).drop(raw)
