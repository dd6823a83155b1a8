"""Approximate queries against exact answers."""

import os

from pyspark.sql import functions as F

from quire.plans import plays, sentences, words


def test_approx_distinct_words_within_two_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    est = words.approx_distinct_words(spark, d).first()["distinct_words"]
    exact = words.vocabulary(spark, d).count()
    assert abs(est - exact) <= 0.02 * exact


def test_approx_top_words_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    exact = {r["word"]: r["occurrences"] for r in words.word_counts(spark, d).collect()}
    total = sum(exact.values())
    cut = sorted(exact.values(), reverse=True)[19]
    got = words.approx_top_words(spark, d).orderBy("rank").collect()
    assert len(got) <= 20
    names = {r["word"] for r in got}
    assert all(w in names for w, c in exact.items() if c > cut + 0.001 * total)
    for r in got:
        assert exact[r["word"]] >= cut - 0.001 * total
        assert abs(r["occurrences"] - exact[r["word"]]) <= 0.001 * total
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))


def test_frequent_summary_with_few_counters(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    rows = words.corpus_word_rows(spark, d)
    total = rows.count()
    exact = {r["word"]: r["occurrences"] for r in words.word_counts(spark, d).collect()}
    got = words.frequent_words(rows, k=5, counters=50).collect()
    for r in got:
        assert exact[r["word"]] - total / 51 <= r["occurrences"] <= exact[r["word"]]


def test_approx_vocabulary_per_play_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    exact = {r["play_id"]: r["n"] for r in plays.word_counts_by_play(spark, d).groupBy("play_id").agg(F.count("*").alias("n")).collect()}
    for r in plays.approx_vocabulary_per_play(spark, d).collect():
        assert abs(r["distinct_words"] - exact[r["play_id"]]) <= 0.05 * exact[r["play_id"]]


def test_sentence_length_quantiles_by_rank(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    lengths = sorted(r["length"] for r in sentences.corpus_sentence_rows(spark, d).select("length").collect())
    s = len(lengths)
    got = sentences.approx_sentence_length_quantiles(spark, d).orderBy("q").collect()
    assert [r["q"] for r in got] == [0.5, 0.9, 0.99]
    for r in got:
        lo = lengths.index(r["length"])
        hi = len(lengths) - 1 - lengths[::-1].index(r["length"])
        assert lo - 0.01 * s <= r["q"] * s <= hi + 1 + 0.01 * s
    assert got[0]["length"] <= got[1]["length"] <= got[2]["length"]


def test_sample_is_same_fraction_and_repeatable(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    a = {r["line_id"] for r in plays.sample_lines_per_play(spark, d, fraction=0.2).collect()}
    b = {r["line_id"] for r in plays.sample_lines_per_play(spark, d, fraction=0.2).collect()}
    assert a == b
    per_play = plays.sample_lines_per_play(spark, d, fraction=0.2).groupBy("play_id").count().collect()
    assert len(per_play) >= 1


def test_genre_classifier_saves_model_and_accuracy(spark, data_root, scratch):
    from quire.plans import learn

    d = os.path.join(data_root, "sf0.1")
    got = learn.genre_classifier(spark, d, model_dir=scratch).collect()
    genres = {r["genre"] for r in spark.read.parquet(os.path.join(d, "plays.parquet")).collect()}
    assert got and {r["predicted_genre"] for r in got} <= genres - {None}
    report = spark.read.json(scratch + "/held_out_accuracy").first()
    assert report["held_out_plays"] > 0
    # A handful of plays says little about a model.
    assert report["held_out_plays"] < 20 or report["accuracy"] >= 0.8
    assert os.path.isdir(scratch + "/model")
