"""Summary tables for the catalog: per play, per genre and for the corpus.

Per-file facts (lines, words, markers, sentences) are aggregated from the
lines first; the listing and the plays table then add one row per file or
play, so every join here is between already-aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.operators.sentences import file_sentences
from quire.operators.words import explode_words
from quire.plans.sentences import CORPUS_SENTENCES_SQL
from quire.plans.words import CORPUS_WORDS_SQL, UTF16_LENGTH_SQL
from quire.plans.plays import genre_word_counts
from quire.sources.tables import corpus_lines, listing, plays, read_table

_MARKERS = (("acts", "<ACT"), ("scenes", "<SCENE"), ("speeches", "<SPEECH"))


def _nonempty_words(text: str = "text"):
    return F.coalesce(F.regexp_count(F.lower(T.strip_tags(text)), F.lit(r"\p{L}+")), F.lit(0))


def _file_facts(spark: SparkSession, data_dir: str, glob: str) -> DataFrame:
    lines = corpus_lines(spark, data_dir, glob)
    facts = lines.groupBy("file_id").agg(
        F.count("text").alias("lines"),
        F.sum(_nonempty_words()).alias("words"),
        *[F.sum(T.marker_count("text", lit)).alias(name) for name, lit in _MARKERS],
    )
    sentences = file_sentences(lines).groupBy("file_id").agg(F.count(F.lit(1)).alias("sentences"))
    return facts.join(sentences, "file_id", "left")


def play_summary(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """One row per play: files, characters, lines, words, sentences, markers."""
    listed = listing(spark, data_dir).where(F.col("play_id").isNotNull()).select("file_id", "play_id", "character")
    per_play = (
        _file_facts(spark, data_dir, glob)
        .join(listed, "file_id", "inner")
        .groupBy("play_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_distinct("character").alias("characters"),
            *[F.sum(c).alias(c) for c in ("lines", "words", "sentences", "acts", "scenes", "speeches")],
        )
    )
    counts = ["files", "characters", "lines", "words", "sentences", "acts", "scenes", "speeches"]
    return plays(spark, data_dir, ["play_id", "title", "genre"]).join(per_play, "play_id", "left").select(
        "play_id", "title", "genre", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )


def genre_summary(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Per genre (null genre is one group): plays, files, words, distinct
    non-empty words and speeches."""
    genres = plays(spark, data_dir, ["play_id", "genre"])
    play_counts = genres.groupBy("genre").agg(F.count(F.lit(1)).alias("plays"))
    # Totals are summed per file first; only one row per file meets the
    # listing and the plays table.
    per_file = corpus_lines(spark, data_dir, glob, ["file_id", "text"]).groupBy("file_id").agg(
        F.sum(_nonempty_words()).alias("words"),
        F.sum(T.marker_count("text", "<SPEECH")).alias("speeches"),
    )
    listed = listing(spark, data_dir).where(F.col("play_id").isNotNull()).select("file_id", "play_id")
    totals = (
        per_file.join(listed, "file_id").join(genres, "play_id", "left")
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("words").alias("words"), F.sum("speeches").alias("speeches"))
    )
    distinct_words = (
        genre_word_counts(spark, data_dir, glob)
        .where(F.col("word") != "")
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("distinct_words"))
    )
    totals = totals.withColumnRenamed("genre", "_g1")
    distinct_words = distinct_words.withColumnRenamed("genre", "_g2")
    joined = play_counts.join(totals, play_counts["genre"].eqNullSafe(totals["_g1"]), "left")
    joined = joined.join(distinct_words, joined["genre"].eqNullSafe(distinct_words["_g2"]), "left")
    counts = ["plays", "files", "words", "distinct_words", "speeches"]
    return joined.select("genre", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def corpus_summary(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """One row of corpus-wide totals.

    Each total is a scalar subquery over the corpus, planned and run by
    Spark; no intermediate result is collected.
    """
    lines = corpus_lines(spark, data_dir, glob)
    cleaned = F.lower(T.strip_tags("text"))
    line_totals = lines.agg(
        F.count_distinct("file_id").alias("files"),
        F.count("text").alias("lines"),
        F.count(F.when(F.col("text").isNull(), F.lit(1))).alias("null_lines"),
        F.sum(F.coalesce(F.regexp_count(cleaned, F.lit(T.WORDS)), F.lit(0))).alias("words"),
        F.sum(T.empty_word_count("text")).alias("empty_words"),
    )
    distinct_words = explode_words(lines).select(F.count_distinct("word"))
    sentences = file_sentences(lines).agg(
        F.struct(F.count(F.lit(1)).alias("n"), F.max("length").alias("longest")).alias("s")
    ).scalar()
    listed = read_table(spark, data_dir, "corpus_files", ["file_id"]).select(F.count_distinct("file_id"))
    row = line_totals.select(
        F.col("files").cast("long"),
        F.col("lines").cast("long"),
        F.col("null_lines").cast("long"),
        F.coalesce(F.col("words"), F.lit(0)).cast("long").alias("words"),
        F.coalesce(F.col("empty_words"), F.lit(0)).cast("long").alias("empty_words"),
        distinct_words.scalar().cast("long").alias("distinct_words"),
        sentences["n"].cast("long").alias("sentences"),
        sentences["longest"].cast("long").alias("max_sentence_length"),
        listed.scalar().cast("long").alias("listed_files"),
    )
    return row


_COUNT = "coalesce((length(text) - length(replace(text, '{lit}', ''))) // {n}, 0)"

PLAY_SUMMARY_SQL = f"""WITH {CORPUS_SENTENCES_SQL},
listing AS (SELECT DISTINCT file_id, play_id, character FROM corpus_files WHERE play_id IS NOT NULL),
nw AS (SELECT file_id, count(*) FILTER (WHERE word <> '') AS words FROM words GROUP BY 1),
ns AS (SELECT file_id, count(*) AS sentences FROM sentences GROUP BY 1),
fs AS (SELECT file_id, count(text) AS lines, sum({_COUNT.format(lit='<ACT', n=4)}) AS acts,
         sum({_COUNT.format(lit='<SCENE', n=6)}) AS scenes, sum({_COUNT.format(lit='<SPEECH', n=7)}) AS speeches
       FROM corpus GROUP BY 1),
pp AS (
  SELECT l.play_id, count(*) AS files, count(DISTINCT l.character) AS characters, sum(fs.lines) AS lines,
         sum(coalesce(nw.words, 0)) AS words, sum(coalesce(ns.sentences, 0)) AS sentences,
         sum(fs.acts) AS acts, sum(fs.scenes) AS scenes, sum(fs.speeches) AS speeches
  FROM fs JOIN listing l USING (file_id) LEFT JOIN nw USING (file_id) LEFT JOIN ns USING (file_id)
  GROUP BY 1
)
SELECT p.play_id, p.title, p.genre,
  coalesce(pp.files, 0)::BIGINT AS files, coalesce(pp.characters, 0)::BIGINT AS characters,
  coalesce(pp.lines, 0)::BIGINT AS lines, coalesce(pp.words, 0)::BIGINT AS words,
  coalesce(pp.sentences, 0)::BIGINT AS sentences, coalesce(pp.acts, 0)::BIGINT AS acts,
  coalesce(pp.scenes, 0)::BIGINT AS scenes, coalesce(pp.speeches, 0)::BIGINT AS speeches
FROM plays p LEFT JOIN pp USING (play_id)"""

GENRE_SUMMARY_SQL = f"""WITH {CORPUS_WORDS_SQL},
fp AS (SELECT DISTINCT file_id, play_id FROM corpus_files WHERE play_id IS NOT NULL),
g AS (SELECT genre, count(*) AS plays FROM plays GROUP BY 1),
lg AS (SELECT c.*, p.genre FROM corpus c JOIN fp USING (file_id) LEFT JOIN plays p USING (play_id)),
t AS (SELECT genre, count(DISTINCT file_id) AS files, sum({_COUNT.format(lit='<SPEECH', n=7)}) AS speeches FROM lg GROUP BY 1),
wg AS (SELECT p.genre, w.word FROM words w JOIN fp USING (file_id) LEFT JOIN plays p USING (play_id) WHERE w.word <> ''),
w AS (SELECT genre, count(*) AS words, count(DISTINCT word) AS distinct_words FROM wg GROUP BY 1)
SELECT g.genre, g.plays::BIGINT AS plays, coalesce(t.files, 0)::BIGINT AS files, coalesce(w.words, 0)::BIGINT AS words,
  coalesce(w.distinct_words, 0)::BIGINT AS distinct_words, coalesce(t.speeches, 0)::BIGINT AS speeches
FROM g LEFT JOIN t ON g.genre IS NOT DISTINCT FROM t.genre LEFT JOIN w ON g.genre IS NOT DISTINCT FROM w.genre"""

CORPUS_SUMMARY_SQL = f"""WITH {CORPUS_SENTENCES_SQL}
SELECT
  (SELECT count(DISTINCT file_id) FROM corpus)::BIGINT AS files,
  (SELECT count(text) FROM corpus)::BIGINT AS lines,
  (SELECT count(*) FILTER (WHERE text IS NULL) FROM corpus)::BIGINT AS null_lines,
  (SELECT count(*) FROM words)::BIGINT AS words,
  (SELECT count(*) FILTER (WHERE word = '') FROM words)::BIGINT AS empty_words,
  (SELECT count(DISTINCT word) FROM words)::BIGINT AS distinct_words,
  (SELECT count(*) FROM sentences)::BIGINT AS sentences,
  (SELECT max({UTF16_LENGTH_SQL.format(s="sentence")}) FROM sentences)::BIGINT AS max_sentence_length,
  (SELECT count(DISTINCT file_id) FROM corpus_files)::BIGINT AS listed_files"""
