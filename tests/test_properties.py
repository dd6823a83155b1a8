"""Properties that tie the queries together, and plan shapes."""

import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from quire.operators.sentences import file_sentences
from quire.operators.sequence import running_aggregate
from quire.plans import plays, sentences, summary, words


def test_counts_sum_to_word_rows(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    total = words.word_counts(spark, d).agg(F.sum("occurrences")).first()[0]
    assert total == words.corpus_words(spark, d).count()
    vocab = {r["word"] for r in words.vocabulary(spark, d).collect()}
    assert vocab == {r["word"] for r in words.word_counts(spark, d).collect()}


def test_top_n_is_prefix_of_top_n_plus_one(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    five = [tuple(r) for r in words.most_common_words(spark, d, 5).orderBy("rank").collect()]
    six = [tuple(r) for r in words.most_common_words(spark, d, 6).orderBy("rank").collect()]
    assert six[:5] == five


def test_sentences_do_not_depend_on_blocks_or_partitions(spark, data_root):
    d = os.path.join(data_root, "odd")
    from quire.sources.tables import corpus_lines

    lines = corpus_lines(spark, d)
    base = sorted(tuple(r) for r in file_sentences(lines).select("file_id", "sentence").collect())
    small = sorted(tuple(r) for r in file_sentences(lines.repartition(3), block_lines=7).select("file_id", "sentence").collect())
    assert base == small


def test_running_aggregate_matches_plain_window(spark):
    rng = random.Random(5)
    # Made-up rows: three files, one much larger, with gaps in line numbers.
    rows = []
    for f, n in ((1, 400), (2, 30), (3, 1)):
        line_no = 0
        for i in range(n):
            line_no += rng.choice([1, 1, 2, 17])
            rows.append((f, line_no, f * 10000 + i, rng.randint(0, 3), rng.choice([None, line_no])))
    df = spark.createDataFrame(rows, "file_id long, line_no long, line_id long, v long, mark long")
    got = running_aggregate(
        df, ["file_id"], ["line_no", "line_id"], F.floor(F.col("line_no") / 13),
        {"s": ("sum", F.col("v")), "m": ("max", F.col("mark"))}, include_current=False,
    )
    w = Window.partitionBy("file_id").orderBy("line_no", "line_id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("*", F.coalesce(F.sum("v").over(w), F.lit(0)).alias("s"), F.max("mark").over(w).alias("m"))
    key = ["file_id", "line_no", "line_id", "s", "m"]
    assert sorted(tuple(r) for r in got.select(*key).collect()) == sorted(tuple(r) for r in want.select(*key).collect())


def test_play_counts_add_up(spark, data_root):
    d = os.path.join(data_root, "odd")
    per_play = plays.word_counts_by_play(spark, d).agg(F.sum("occurrences")).first()[0]
    summed = summary.play_summary(spark, d).agg(F.sum("words")).first()[0]
    nonempty = plays.word_counts_by_play(spark, d).where("word != ''").agg(F.sum("occurrences")).first()[0]
    assert summed == nonempty <= per_play


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    for df in (words.most_common_words(spark, d), sentences.longest_sentences(spark, d), plays.top_words_per_play(spark, d)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_n_uses_bounded_sort(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    plan = words.most_common_words(spark, d)._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_group_top_n_limits_before_shuffle(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    plan = plays.top_words_per_play(spark, d)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    plan = words.most_common_words(spark, d)._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<path:string,text:string>" in plan


def test_large_n_ranking_matches_window(spark, data_root):
    from quire.operators.ranking import by_count, ranked_by_sort, top_n

    d = os.path.join(data_root, "sf0.01")
    counts = plays.word_counts_by_play(spark, d)
    got = ranked_by_sort(counts.repartition(5), ["play_id"], by_count(), 2000)
    w = Window.partitionBy("play_id").orderBy(*by_count())
    want = counts.withColumn("rank", F.row_number().over(w)).where("rank <= 2000")
    cols = ["play_id", "word", "occurrences", "rank"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())
    top = top_n(words.word_counts(spark, d), 5000, by_count(), spread=True)
    assert [r["rank"] for r in top.orderBy("rank").collect()] == list(range(1, min(5000, words.word_counts(spark, d).count()) + 1))
    assert top.select("rank", "word", "occurrences").orderBy("rank").limit(5).collect() == words.most_common_words(spark, d, 5).orderBy("rank").collect()


def test_large_n_ranking_keeps_null_groups(spark):
    from quire.operators.ranking import ranked_by_sort

    rows = [(g, w, c) for g in (None, "a") for w, c in (("x", 3), ("y", 2), ("z", 1))]
    df = spark.createDataFrame(rows, "genre string, word string, occurrences long")
    got = ranked_by_sort(df, ["genre"], [F.col("occurrences").desc(), F.col("word").asc()], 5000)
    assert sorted((r["genre"] or "", r["rank"], r["word"]) for r in got.collect()) == [
        ("", 1, "x"), ("", 2, "y"), ("", 3, "z"), ("a", 1, "x"), ("a", 2, "y"), ("a", 3, "z")]


def test_speeches_move_no_text_and_cross_blocks(spark):
    from quire.operators.sentences import speeches

    texts = ["before", "<SPEECH 1> a b", None, "c", "</SPEECH 1>", "d", "<SPEECH 2>", "e f", "g", "<SPEECH 3> h"]
    rows = [(1, i, i, "p", t) for i, t in enumerate(texts)] + [(2, i, i, "q", "no marker") for i in range(50)]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, line_id long, path string, text string")
    for block in (1, 2, 3, 100):
        got = sorted(tuple(r) for r in speeches(lines, block).collect())
        assert got == [(1, 1, "p", 1, 3), (1, 6, "p", 2, 3), (1, 9, "p", 0, 1)]
    plan = speeches(lines)._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in plan


def test_sentences_read_and_shuffle_text_once(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    df = sentences.longest_sentences(spark, d)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("+- == Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final
