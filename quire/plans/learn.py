"""Learning over plays: genre prediction, clustering and vocabulary overlap.

Each play becomes a sparse term-count vector. Words are hashed into a fixed
number of features, so a play contributes at most that many (index, count)
pairs however long it is; the pairs are counted with Spark aggregations and
only then packed into one vector per play. MLlib fits the models.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, Normalizer
from pyspark.ml.linalg import VectorUDT
from pyspark.mllib.linalg.distributed import CoordinateMatrix, MatrixEntry
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.functions.tasks import nearest_in_block, sparse_builder
from quire.operators.ranking import top_n_per_group
from quire.plans.plays import word_counts_by_play
from quire.plans.words import CORPUS_WORDS_SQL
from quire.session import checkpoint_root, stored, work_dir
from quire.sources.tables import plays as plays_table

log = logging.getLogger("quire.learn")

FEATURES = 1 << 18
# Rows and columns of a block when all plays are compared.
SIDE = 1024


_sparse = F.udf(sparse_builder(FEATURES), VectorUDT())


def play_vectors(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """``play_id, features``: hashed term counts of each play's words."""
    counts = word_counts_by_play(spark, data_dir, glob)
    hashed = counts.withColumn("idx", F.pmod(F.xxhash64("word"), F.lit(FEATURES)).cast("int"))
    per_index = hashed.groupBy("play_id", "idx").agg(F.sum("occurrences").cast("double").alias("n"))
    packed = per_index.groupBy("play_id").agg(F.collect_list("idx").alias("i"), F.collect_list("n").alias("v"))
    return packed.select("play_id", _sparse("i", "v").alias("features"))


GENRES = ("comedy", "tragedy", "history", "romance")


def _labelled(spark: SparkSession, data_dir: str, vectors: DataFrame) -> DataFrame:
    genres = plays_table(spark, data_dir, ["play_id", "genre"])
    joined = vectors.join(genres, "play_id", "left")
    index = F.when(F.col("genre") == GENRES[0], 0.0)
    for i, g in enumerate(GENRES[1:], start=1):
        index = index.when(F.col("genre") == g, float(i))
    return joined.withColumn("label", index)


def fit_genres(train: DataFrame, reg: float = 0.01):
    """TF-IDF weighting (words in at least two plays), unit length, then
    multinomial logistic regression; chosen over naive Bayes, which
    overweights the many rare invented words, by 5-fold accuracy."""
    stages = [
        IDF(inputCol="features", outputCol="tfidf", minDocFreq=2),
        Normalizer(inputCol="tfidf", outputCol="unit", p=2.0),
        LogisticRegression(featuresCol="unit", labelCol="label", maxIter=100, regParam=reg),
    ]
    return Pipeline(stages=stages).fit(train)


def _to_genre(prediction: str = "prediction"):
    out = F.lit(None).cast("string")
    for i, g in reversed(list(enumerate(GENRES))):
        out = F.when(F.col(prediction) == float(i), F.lit(g)).otherwise(out)
    return out


def held_out_accuracy(labelled: DataFrame) -> tuple[float | None, int]:
    """Accuracy on labelled plays whose play_id is a multiple of 5, for a
    model trained on the other labelled plays; None with no held-out play."""
    known = labelled.where(F.col("label").isNotNull())
    train = known.where(F.col("play_id") % 5 != 0)
    test = known.where(F.col("play_id") % 5 == 0)
    if train.limit(1).count() == 0:
        return None, 0
    scored = fit_genres(train).transform(test)
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("prediction") == F.col("label")).cast("int")).alias("ok")).first()
    if not row["n"]:
        return None, 0
    return row["ok"] / row["n"], row["n"]


def genre_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                     glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Predict a genre for every unclassified play that has corpus words.

    A TF-IDF logistic-regression model is trained on the classified plays and
    saved under ``model_dir/model`` (a fresh folder under the checkpoint root
    by default). Its accuracy when the plays whose id is a multiple of 5 are
    held out is logged and written to ``model_dir/held_out_accuracy``.
    """
    checkpoint_root(spark)
    labelled = _labelled(spark, data_dir, play_vectors(spark, data_dir, glob)).checkpoint()
    accuracy, held = held_out_accuracy(labelled)
    log.info("genre classifier held-out accuracy %s on %d plays", accuracy, held)
    model = fit_genres(labelled.where(F.col("label").isNotNull()))
    folder = model_dir or work_dir(spark, "genre_model")
    model.write().overwrite().save(f"{folder}/model")
    spark.createDataFrame([(held, accuracy)], "held_out_plays int, accuracy double").coalesce(1).write.mode(
        "overwrite"
    ).json(f"{folder}/held_out_accuracy")
    unknown = labelled.where(F.col("genre").isNull())
    return model.transform(unknown).select("play_id", _to_genre().alias("predicted_genre"))


def play_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7,
                  glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Cluster plays by word frequencies: ``play_id, cluster``.

    Vectors are scaled to unit length (so play size does not dominate) and
    k-means iterates until the centres move less than the tolerance, that
    is until assignments settle.
    """
    checkpoint_root(spark)
    vectors = play_vectors(spark, data_dir, glob)

    unit = Normalizer(inputCol="features", outputCol="unit", p=2.0).transform(vectors).checkpoint()
    n = unit.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="unit", maxIter=100, tol=1e-6).fit(unit)
    return model.transform(unit).select("play_id", F.col("prediction").cast("int").alias("cluster"))


def similar_plays(spark: SparkSession, data_dir: str, k: int = 5, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """For each play, the K plays with the highest vocabulary Jaccard index.

    Shared-word counts for every pair of plays come from the sparse product
    of the play-by-word incidence matrix with its transpose (MLlib
    ``BlockMatrix``), which multiplies blocks instead of emitting every pair
    of plays that share each word. Only each play's K best partners of a block
    leave it. Plays that share nothing have Jaccard 0 and fill the ranking,
    lowest id first, when a play has fewer than K overlapping plays.
    """
    checkpoint_root(spark)
    vocab = stored(word_counts_by_play(spark, data_dir, glob).where(F.col("word") != "").select("play_id", "word"), "play-words")
    sizes = vocab.groupBy("play_id").agg(F.count(F.lit(1)).alias("size"))
    play_index = sizes.select(
        "play_id", "size", (F.dense_rank().over(Window.orderBy("play_id")) - 1).alias("pi")
    ).checkpoint()
    # A word of a single play is shared by no pair.
    several = vocab.groupBy("word").agg(F.count(F.lit(1)).alias("plays")).where("plays > 1")
    words = several.select("word").rdd.map(lambda r: r[0]).zipWithIndex().toDF("word string, wi long")
    entries = (
        vocab.join(play_index.select("play_id", "pi"), "play_id")
        .join(words, "word")
        .select("pi", "wi")
        .rdd.map(lambda r: MatrixEntry(r[0], r[1], 1.0))
    )
    known = play_index.orderBy("play_id").toPandas()  # two numbers for each play
    scored = spark.createDataFrame([], "play_id long, other_play_id long, jaccard double")
    columns = several.count()
    if columns:
        # Both factors of the product are made from these blocks.
        incidence = CoordinateMatrix(entries, len(known), columns).toBlockMatrix(SIDE, SIDE).persist(StorageLevel.MEMORY_AND_DISK)
        shared = incidence.multiply(incidence.transpose())
        nearest = nearest_in_block(known["play_id"].to_numpy(), known["size"].to_numpy(), k, SIDE)
        scored = stored(spark.createDataFrame(shared.blocks.flatMap(nearest), scored.schema), "nearest-plays")
    # Zero-overlap partners: the 2K+1 lowest play ids are enough to fill any
    # play's ranking, so this side has a fixed size bound.
    lowest = play_index.orderBy("play_id").limit(2 * k + 1).select(F.col("play_id").alias("other_play_id"))
    zeros = (
        play_index.select("play_id")
        .join(F.broadcast(lowest), F.col("play_id") != F.col("other_play_id"))
        .join(scored.select("play_id", "other_play_id"), ["play_id", "other_play_id"], "left_anti")
        .withColumn("jaccard", F.lit(0.0))
    )
    ranked = top_n_per_group(
        scored.unionByName(zeros), ["play_id"], k, [F.col("jaccard").desc(), F.col("other_play_id").asc()]
    )
    return ranked.select("play_id", "rank", "other_play_id", F.col("jaccard").cast("double"))


# DuckDB SQL computing every pair's Jaccard index directly (fine for a test
# over a few hundred plays).
SIMILAR_PLAYS_SQL = "WITH " + CORPUS_WORDS_SQL + """,
fp AS (SELECT DISTINCT file_id, play_id FROM corpus_files WHERE play_id IS NOT NULL),
v AS (SELECT DISTINCT fp.play_id, w.word FROM words w JOIN fp USING (file_id) WHERE w.word <> ''),
s AS (SELECT play_id, count(*) AS size FROM v GROUP BY 1),
sh AS (SELECT a.play_id, b.play_id AS other_play_id, count(*) AS shared FROM v a JOIN v b USING (word)
       WHERE a.play_id <> b.play_id GROUP BY 1, 2),
allp AS (SELECT a.play_id, b.play_id AS other_play_id FROM s a, s b WHERE a.play_id <> b.play_id),
j AS (SELECT allp.play_id, allp.other_play_id,
        coalesce(sh.shared, 0) / (sa.size + sb.size - coalesce(sh.shared, 0)) AS jaccard
      FROM allp LEFT JOIN sh USING (play_id, other_play_id)
      JOIN s sa ON sa.play_id = allp.play_id JOIN s sb ON sb.play_id = allp.other_play_id),
r AS (SELECT *, row_number() OVER (PARTITION BY play_id ORDER BY jaccard DESC, other_play_id) AS rank FROM j)
SELECT play_id, rank::INTEGER AS rank, other_play_id, jaccard::DOUBLE AS jaccard FROM r WHERE rank <= 5"""
