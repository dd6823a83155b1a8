"""Statistics per play, per genre and per character file.

A corpus row belongs to the play of its file in the listing; rows of
unlisted or play-less files are left out. Everything is counted per file
first, so the listing never meets the text. Per-group rankings use
``row_number() <= n``, which Spark limits per group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.operators.ranking import by_count, by_length, top_n_per_group
from quire.operators.sentences import file_sentences
from quire.operators.words import explode_words
from quire.plans.sentences import CORPUS_SENTENCES_SQL
from quire.plans.words import UTF16_LENGTH_SQL
from quire.sources.tables import corpus_lines, file_plays, listing
from quire.sources.tables import plays as plays_table


def word_counts_by_play(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Exact ``occurrences`` per ``play_id, word`` (empty word included).

    Words are counted per file first; only those counts meet the listing.
    """
    words = explode_words(corpus_lines(spark, data_dir, glob, ["file_id", "text"]), keep=["file_id"])
    per_file = words.groupBy("file_id", "word").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.join(file_plays(spark, data_dir), "file_id", "inner")
        .groupBy("play_id", "word")
        .agg(F.sum("n").cast("long").alias("occurrences"))
    )


def top_words_per_play(spark: SparkSession, data_dir: str, n: int = 5, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """The N most common words of each play: ``play_id, rank, word, occurrences``."""
    ranked = top_n_per_group(word_counts_by_play(spark, data_dir, glob), ["play_id"], n, by_count())
    return ranked.select("play_id", "rank", "word", "occurrences")


def genre_word_counts(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """``genre, word, occurrences`` from the per-play counts (null genre is one group).

    Plays are attached to counts, not to lines, so the plays table never
    meets the text.
    """
    genres = plays_table(spark, data_dir, ["play_id", "genre"])
    per_play = word_counts_by_play(spark, data_dir, glob).join(genres, "play_id", "left")
    return per_play.groupBy("genre", "word").agg(F.sum("occurrences").cast("long").alias("occurrences"))


def top_words_per_genre(spark: SparkSession, data_dir: str, n: int = 5, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """The N most common words of each genre (null genre is one group)."""
    ranked = top_n_per_group(genre_word_counts(spark, data_dir, glob), ["genre"], n, by_count())
    return ranked.select("genre", "rank", "word", "occurrences")


def longest_words_per_play(spark: SparkSession, data_dir: str, n: int = 5, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """The N longest distinct words of each play: ``play_id, rank, word, length``."""
    vocab = word_counts_by_play(spark, data_dir, glob).select("play_id", "word").withColumn(
        "length", T.utf16_length("word")
    )
    ranked = top_n_per_group(vocab, ["play_id"], n, by_length("word"))
    return ranked.select("play_id", "rank", "word", "length")


def longest_words_per_genre(spark: SparkSession, data_dir: str, n: int = 5, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """The N longest distinct words of each genre: ``genre, rank, word, length``."""
    vocab = genre_word_counts(spark, data_dir, glob).select("genre", "word").withColumn(
        "length", T.utf16_length("word")
    )
    ranked = top_n_per_group(vocab, ["genre"], n, by_length("word"))
    return ranked.select("genre", "rank", "word", "length")


def longest_sentences_per_play(spark: SparkSession, data_dir: str, n: int = 5, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """The N longest sentences of each play, repeats allowed.

    A play's N longest are among the N longest of each of its files, so each
    file's sentences are ranked first and only those N per file are joined to
    the listing.
    """
    sentences = file_sentences(corpus_lines(spark, data_dir, glob)).select("file_id", "sentence", "length")
    per_file = top_n_per_group(sentences, ["file_id"], n, by_length("sentence")).drop("rank")
    played = per_file.join(_file_play(spark, data_dir), "file_id", "inner")
    ranked = top_n_per_group(played, ["play_id"], n, by_length("sentence"))
    return ranked.select("play_id", "rank", "sentence", "length")


def sentence_stats_per_play(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Per play: number of sentences, mean and longest UTF-16 length."""
    sentences = file_sentences(corpus_lines(spark, data_dir, glob)).select("file_id", "length")
    per_file = sentences.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("length").alias("total"), F.max("length").alias("longest")
    )
    played = per_file.join(_file_play(spark, data_dir), "file_id", "inner")
    return played.groupBy("play_id").agg(
        F.sum("n").cast("long").alias("sentences"),
        (F.sum("total") / F.sum("n")).cast("double").alias("mean_length"),
        F.max("longest").cast("long").alias("max_length"),
    )


def per_file_to_plays(per_file: DataFrame, spark: SparkSession, data_dir: str, sums) -> DataFrame:
    """Add up per-file totals per play. Totals are aggregated per file first
    (one small row per file), so only those rows meet the file listing."""
    joined = per_file.join(_file_play(spark, data_dir), "file_id", "inner")
    return joined.groupBy("play_id").agg(*[F.sum(c).cast("long").alias(c) for c in sums])


def _file_play(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing(spark, data_dir).where(F.col("play_id").isNotNull()).select("file_id", "play_id")


def structure_counters_per_play(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Act, scene and speech marker totals per play with corpus rows."""
    names = ("acts", "scenes", "speeches")
    per_file = corpus_lines(spark, data_dir, glob, ["file_id", "text"]).groupBy("file_id").agg(
        *[F.sum(T.marker_count("text", lit)).alias(name) for name, lit in zip(names, ("<ACT", "<SCENE", "<SPEECH"))]
    )
    return per_file_to_plays(per_file, spark, data_dir, names)


def _nonempty_words(text: str = "text"):
    """Number of non-empty words of a row, without exploding it."""
    return F.coalesce(F.regexp_count(F.lower(T.strip_tags(text)), F.lit(r"\p{L}+")), F.lit(0)).cast("long")


def file_stats(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Per corpus file: ``file_id, lines, words, speeches``.

    ``lines`` counts non-null texts, ``words`` non-empty words and
    ``speeches`` occurrences of ``<SPEECH``.
    """
    lines = corpus_lines(spark, data_dir, glob, ["file_id", "text"])
    return lines.groupBy("file_id").agg(
        F.count("text").cast("long").alias("lines"),
        F.sum(_nonempty_words()).cast("long").alias("words"),
        F.sum(T.marker_count("text", "<SPEECH")).cast("long").alias("speeches"),
    )


def character_stats(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Per character file: lines, words, speeches and share of its play's words."""
    listed = listing(spark, data_dir).select("file_id", "play_id", "character")
    stats = file_stats(spark, data_dir, glob).join(listed, "file_id", "left")
    play_words = F.sum("words").over(Window.partitionBy("play_id"))
    share = F.when(F.col("play_id").isNotNull() & (play_words != 0), F.col("words") / play_words)
    return stats.select(
        "file_id", "play_id", "character", "lines", "words", "speeches", share.cast("double").alias("share")
    )


def top_speakers_per_play(spark: SparkSession, data_dir: str, n: int = 5, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """The N characters of each play with the most speeches."""
    listed = listing(spark, data_dir).where(
        F.col("play_id").isNotNull() & F.col("character").isNotNull()
    ).select("file_id", "play_id", "character")
    per_char = (
        file_stats(spark, data_dir, glob)
        .join(listed, "file_id", "inner")
        .groupBy("play_id", "character")
        .agg(F.sum("speeches").cast("long").alias("speeches"))
    )
    ranked = top_n_per_group(per_char, ["play_id"], n, [F.col("speeches").desc(), F.col("character").asc()])
    return ranked.select("play_id", "rank", "character", "speeches")


def top_words_per_character(spark: SparkSession, data_dir: str, n: int = 5, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """The N most common words of each character file (empty word included)."""
    words = explode_words(corpus_lines(spark, data_dir, glob, ["file_id", "text"]), keep=["file_id"])
    counts = words.groupBy("file_id", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = top_n_per_group(counts, ["file_id"], n, by_count())
    return ranked.select("file_id", "rank", "word", "occurrences")


def vocabulary_size_per_play(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Distinct non-empty words against word occurrences, per play."""
    counts = word_counts_by_play(spark, data_dir, glob).where(F.col("word") != "").withColumnRenamed("occurrences", "n")
    return counts.groupBy("play_id").agg(
        F.count(F.lit(1)).cast("long").alias("distinct_words"), F.sum("n").cast("long").alias("tokens")
    ).withColumn("ratio", (F.col("distinct_words") / F.col("tokens")).cast("double"))


def words_unique_to_one_play(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Non-empty words used by exactly one play, with that play and count."""
    counts = word_counts_by_play(spark, data_dir, glob).where(F.col("word") != "").withColumnRenamed("occurrences", "n")
    per_word = counts.groupBy("word").agg(
        F.count(F.lit(1)).alias("plays"), F.min("play_id").alias("play_id"), F.sum("n").cast("long").alias("occurrences")
    )
    return per_word.where(F.col("plays") == 1).select("word", "play_id", "occurrences")


def distinctive_words_per_play(spark: SparkSession, data_dir: str, n: int = 5, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """The N words of each play with the highest tf-idf over plays.

    score = occurrences / words of the play * ln(plays / plays using the
    word). The number of plays is a scalar subquery, computed once.
    """
    counts = word_counts_by_play(spark, data_dir, glob).where(F.col("word") != "")
    plays_total = counts.select(F.count_distinct("play_id")).scalar()
    play_words = counts.groupBy("play_id").agg(F.sum("occurrences").alias("play_words"))
    scored = (
        counts.join(play_words, "play_id")
        .withColumn("df", F.count(F.lit(1)).over(Window.partitionBy("word")))
        .withColumn(
            "score",
            (F.col("occurrences") / F.col("play_words") * F.ln(plays_total / F.col("df"))).cast("double"),
        )
    )
    ranked = top_n_per_group(scored, ["play_id"], n, [F.col("score").desc(), F.col("word").asc()])
    return ranked.select("play_id", "rank", "word", "score")


def empty_word_lines(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Per play: how many empty words leading punctuation yields, against
    the non-empty words, counted per row without exploding."""
    per_file = corpus_lines(spark, data_dir, glob, ["file_id", "text"]).groupBy("file_id").agg(
        F.sum(T.empty_word_count("text")).alias("empty_words"),
        F.sum(_nonempty_words()).alias("words"),
    )
    return per_file_to_plays(per_file, spark, data_dir, ("empty_words", "words"))


def approx_vocabulary_per_play(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Estimated distinct words per play (HyperLogLog, below 1% error).

    Each file gets a sketch, and a play's sketches are merged. The sketch
    skips empty strings, so words go in behind a letter.
    """
    words = explode_words(corpus_lines(spark, data_dir, glob, ["file_id", "text"]), keep=["file_id"])
    per_file = words.groupBy("file_id").agg(F.hll_sketch_agg(F.concat(F.lit("w"), "word"), F.lit(15)).alias("sketch"))
    merged = per_file.join(file_plays(spark, data_dir), "file_id").groupBy("play_id").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("play_id", F.hll_sketch_estimate("sketch").cast("double").alias("distinct_words"))


def sample_lines_per_play(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 7, glob: str = T.DEFAULT_GLOB
) -> DataFrame:
    """A Bernoulli sample of dialogue lines, the same fraction in every play.

    Each row is kept independently with probability ``fraction`` (a seeded
    ``rand``), so every play, large or small, is sampled at the same rate
    without counting or grouping it first.
    """
    lines = corpus_lines(spark, data_dir, glob, ["file_id", "line_id", "line_no", "text"])
    some = lines.where(F.col("text").isNotNull() & (F.rand(seed) < F.lit(fraction)))
    return some.join(file_plays(spark, data_dir), "file_id").select("play_id", "file_id", "line_id", "line_no", "text")


# DuckDB SQL over the word and sentence CTEs: a file's play comes from the
# de-duplicated listing; rows of unlisted or play-less files drop out.
_PLAY_SQL = CORPUS_SENTENCES_SQL + r""",
fp AS (SELECT DISTINCT file_id, play_id FROM corpus_files WHERE play_id IS NOT NULL),
pw AS (SELECT fp.play_id, w.word FROM words w JOIN fp USING (file_id)),
pc AS (SELECT play_id, word, count(*) AS occurrences FROM pw GROUP BY 1, 2),
gw AS (SELECT p.genre, w.word FROM words w JOIN fp USING (file_id) LEFT JOIN plays p USING (play_id))
"""
_L = UTF16_LENGTH_SQL

WORD_COUNTS_BY_PLAY_SQL = f"WITH {_PLAY_SQL} SELECT play_id, word, occurrences::BIGINT AS occurrences FROM pc"

TOP_WORDS_PER_PLAY_SQL = f"""WITH {_PLAY_SQL},
r AS (SELECT play_id, row_number() OVER (PARTITION BY play_id ORDER BY occurrences DESC, word) AS rank, word, occurrences FROM pc)
SELECT play_id, rank::INTEGER AS rank, word, occurrences::BIGINT AS occurrences FROM r WHERE rank <= 5"""

TOP_WORDS_PER_GENRE_SQL = f"""WITH {_PLAY_SQL},
c AS (SELECT genre, word, count(*) AS occurrences FROM gw GROUP BY 1, 2),
r AS (SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY occurrences DESC, word) AS rank, word, occurrences FROM c)
SELECT genre, rank::INTEGER AS rank, word, occurrences::BIGINT AS occurrences FROM r WHERE rank <= 5"""

LONGEST_WORDS_PER_PLAY_SQL = f"""WITH {_PLAY_SQL},
v AS (SELECT DISTINCT play_id, word, {_L.format(s="word")} AS length FROM pw),
r AS (SELECT play_id, row_number() OVER (PARTITION BY play_id ORDER BY length DESC, word DESC) AS rank, word, length FROM v)
SELECT play_id, rank::INTEGER AS rank, word, length::BIGINT AS length FROM r WHERE rank <= 5"""

LONGEST_WORDS_PER_GENRE_SQL = f"""WITH {_PLAY_SQL},
v AS (SELECT DISTINCT genre, word, {_L.format(s="word")} AS length FROM gw),
r AS (SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY length DESC, word DESC) AS rank, word, length FROM v)
SELECT genre, rank::INTEGER AS rank, word, length::BIGINT AS length FROM r WHERE rank <= 5"""

LONGEST_SENTENCES_PER_PLAY_SQL = f"""WITH {_PLAY_SQL},
s AS (SELECT fp.play_id, sentence, {_L.format(s="sentence")} AS length FROM sentences JOIN fp USING (file_id)),
r AS (SELECT play_id, row_number() OVER (PARTITION BY play_id ORDER BY length DESC, sentence DESC) AS rank, sentence, length FROM s)
SELECT play_id, rank::INTEGER AS rank, sentence, length::BIGINT AS length FROM r WHERE rank <= 5"""

SENTENCE_STATS_PER_PLAY_SQL = f"""WITH {_PLAY_SQL},
s AS (SELECT fp.play_id, {_L.format(s="sentence")} AS length FROM sentences JOIN fp USING (file_id))
SELECT play_id, count(*)::BIGINT AS sentences, avg(length)::DOUBLE AS mean_length, max(length)::BIGINT AS max_length
FROM s GROUP BY play_id"""

_COUNT = "coalesce((length(text) - length(replace(text, '{lit}', ''))) // {n}, 0)"

STRUCTURE_COUNTERS_PER_PLAY_SQL = f"""WITH {_PLAY_SQL}
SELECT fp.play_id, sum({_COUNT.format(lit='<ACT', n=4)})::BIGINT AS acts, sum({_COUNT.format(lit='<SCENE', n=6)})::BIGINT AS scenes,
  sum({_COUNT.format(lit='<SPEECH', n=7)})::BIGINT AS speeches
FROM corpus JOIN fp USING (file_id) GROUP BY 1"""

_FILE_STATS_SQL = _PLAY_SQL + f""",
listing AS (SELECT DISTINCT file_id, play_id, character FROM corpus_files),
nw AS (SELECT file_id, count(*) AS words FROM words WHERE word <> '' GROUP BY file_id),
fs AS (
  SELECT c.file_id, count(c.text) AS lines, sum({_COUNT.format(lit='<SPEECH', n=7)}) AS speeches
  FROM corpus c GROUP BY c.file_id
),
files AS (
  SELECT fs.file_id, l.play_id, l.character, fs.lines::BIGINT AS lines, coalesce(nw.words, 0)::BIGINT AS words,
         fs.speeches::BIGINT AS speeches
  FROM fs LEFT JOIN nw USING (file_id) LEFT JOIN listing l USING (file_id)
)
"""

CHARACTER_STATS_SQL = f"""WITH {_FILE_STATS_SQL}
SELECT file_id, play_id, character, lines, words, speeches,
  CASE WHEN play_id IS NOT NULL AND sum(words) OVER (PARTITION BY play_id) <> 0
       THEN words / sum(words) OVER (PARTITION BY play_id) END::DOUBLE AS share
FROM files"""

TOP_SPEAKERS_PER_PLAY_SQL = f"""WITH {_FILE_STATS_SQL},
c AS (SELECT play_id, character, sum(speeches) AS speeches FROM files
      WHERE play_id IS NOT NULL AND character IS NOT NULL GROUP BY 1, 2),
r AS (SELECT play_id, row_number() OVER (PARTITION BY play_id ORDER BY speeches DESC, character) AS rank, character, speeches FROM c)
SELECT play_id, rank::INTEGER AS rank, character, speeches::BIGINT AS speeches FROM r WHERE rank <= 5"""

TOP_WORDS_PER_CHARACTER_SQL = f"""WITH {_PLAY_SQL},
c AS (SELECT file_id, word, count(*) AS occurrences FROM words GROUP BY 1, 2),
r AS (SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY occurrences DESC, word) AS rank, word, occurrences FROM c)
SELECT file_id, rank::INTEGER AS rank, word, occurrences::BIGINT AS occurrences FROM r WHERE rank <= 5"""

VOCABULARY_SIZE_PER_PLAY_SQL = f"""WITH {_PLAY_SQL}
SELECT play_id, count(*)::BIGINT AS distinct_words, sum(occurrences)::BIGINT AS tokens,
  (count(*) / sum(occurrences))::DOUBLE AS ratio
FROM pc WHERE word <> '' GROUP BY play_id"""

WORDS_UNIQUE_TO_ONE_PLAY_SQL = f"""WITH {_PLAY_SQL}
SELECT word, min(play_id) AS play_id, sum(occurrences)::BIGINT AS occurrences
FROM pc WHERE word <> '' GROUP BY word HAVING count(*) = 1"""

DISTINCTIVE_WORDS_PER_PLAY_SQL = f"""WITH {_PLAY_SQL},
c AS (SELECT * FROM pc WHERE word <> ''),
t AS (SELECT play_id, sum(occurrences) AS tp FROM c GROUP BY 1),
d AS (SELECT word, count(*) AS dfw FROM c GROUP BY 1),
n AS (SELECT count(DISTINCT play_id) AS p FROM c),
s AS (SELECT c.play_id, c.word, (c.occurrences / t.tp * ln(n.p / d.dfw))::DOUBLE AS score
      FROM c JOIN t USING (play_id) JOIN d USING (word), n),
r AS (SELECT play_id, row_number() OVER (PARTITION BY play_id ORDER BY score DESC, word) AS rank, word, score FROM s)
SELECT play_id, rank::INTEGER AS rank, word, score FROM r WHERE rank <= 5"""

EMPTY_WORD_LINES_SQL = f"""WITH {_PLAY_SQL},
lp AS (SELECT DISTINCT fp.play_id FROM corpus JOIN fp USING (file_id))
SELECT lp.play_id, coalesce(sum(CASE WHEN word = '' THEN 1 ELSE 0 END), 0)::BIGINT AS empty_words,
  coalesce(sum(CASE WHEN word <> '' THEN 1 ELSE 0 END), 0)::BIGINT AS words
FROM lp LEFT JOIN pw USING (play_id) GROUP BY lp.play_id"""
