"""Sentence statistics of the corpus.

Sentences are cut from each file's whole content (lines joined with LF),
so a sentence may run across lines but never across files. See
:mod:`quire.operators.sentences` for the rules and the distributed layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.operators.ranking import by_length, top_n
from quire.operators.sentences import file_sentences, number_sentences
from quire.plans.words import CORPUS_WORDS_SQL, UTF16_LENGTH_SQL
from quire.sources.tables import corpus_lines


def corpus_sentence_rows(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Every sentence with its file and first line, repeats kept."""
    return file_sentences(corpus_lines(spark, data_dir, glob))


def corpus_sentences(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """``file_id, seq, sentence, length`` for every sentence of the corpus."""
    numbered = number_sentences(corpus_sentence_rows(spark, data_dir, glob))
    return numbered.select("file_id", "seq", "sentence", "length")


def sentence_spans(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Every sentence with the lines that hold its first and last character:
    ``file_id, seq, sentence, first_line_id, last_line_id``."""
    numbered = number_sentences(corpus_sentence_rows(spark, data_dir, glob))
    return numbered.select("file_id", "seq", "sentence", "first_line_id", "last_line_id")


def longest_sentences(spark: SparkSession, data_dir: str, n: int = 5, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """The N longest sentences, repeats allowed: ``rank, sentence, length``."""
    ranked = top_n(corpus_sentence_rows(spark, data_dir, glob).select("sentence", "length"), n, by_length("sentence"))
    return ranked.select("rank", "sentence", "length")


def sentence_length_histogram(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Number of sentences per UTF-16 length: ``length, sentences``."""
    return (
        corpus_sentence_rows(spark, data_dir, glob)
        .groupBy("length")
        .agg(F.count(F.lit(1)).cast("long").alias("sentences"))
    )


def repeated_sentences(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Sentences occurring at least twice: ``sentence, occurrences, files, length``.

    Counted per (sentence, file) first, then per sentence, so a sentence
    repeated throughout one large file is summed map-side.
    """
    rows = corpus_sentence_rows(spark, data_dir, glob)
    per_file = rows.groupBy("sentence", "file_id").agg(F.count(F.lit(1)).alias("n"), F.first("length").alias("length"))
    per_sentence = per_file.groupBy("sentence").agg(
        F.sum("n").cast("long").alias("occurrences"),
        F.count(F.lit(1)).cast("long").alias("files"),
        F.first("length").cast("long").alias("length"),
    )
    return per_sentence.where(F.col("occurrences") >= 2)


def approx_sentence_length_quantiles(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Median, 90th and 99th percentile of sentence length: ``q, length``.

    ``percentile_approx`` keeps a bounded quantile summary per task; with
    accuracy 10000 the rank error is at most 1/10000 of the sentences.
    """
    qs = [0.5, 0.9, 0.99]
    lengths = corpus_sentence_rows(spark, data_dir, glob).agg(
        F.percentile_approx("length", qs, 10000).alias("v")
    )
    return lengths.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("length")))
    ).select(F.col("q").cast("double"), F.col("length").cast("long"))


# DuckDB SQL that builds each file's whole content and applies the sentence
# rules in their natural order: split at full stops, append a space, split at
# tags, normalise white space, drop the '?'s-then-'!'s run before a tag, cut
# after each '!' and '?', trim, drop empties.
CORPUS_SENTENCES_SQL = CORPUS_WORDS_SQL + r""",
content AS (
  SELECT file_id, string_agg(text || chr(10), '' ORDER BY line_no, line_id) AS c
  FROM corpus WHERE text IS NOT NULL GROUP BY file_id
),
per_file AS (
  SELECT file_id, list_filter(flatten(list_transform(string_split(c, '.'), lambda r:
      flatten(list_transform(string_split_regex(r || ' ', '<[^>\r\n\x{85}\x{2028}\x{2029}]*>'), lambda s:
        list_transform(
          regexp_extract_all(
            regexp_replace(regexp_replace(regexp_replace(s, '[\r\n]', ' ', 'g'), '[ \t\n\x0B\f\r]{2,}', ' ', 'g'), '\?*!*$', ''),
            '[^!?]*[!?]|[^!?]+'),
          lambda p: regexp_replace(p, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')))))), lambda x: x <> '') AS ss
  FROM content
),
sentences AS (
  SELECT file_id, unnest(generate_series(1, len(ss))) AS seq, unnest(ss) AS sentence FROM per_file
)
"""

CORPUS_SENTENCES_ORACLE_SQL = f"""WITH {CORPUS_SENTENCES_SQL}
SELECT file_id, seq::BIGINT AS seq, sentence, {UTF16_LENGTH_SQL.format(s="sentence")}::BIGINT AS length FROM sentences"""

LONGEST_SENTENCES_SQL = f"""WITH {CORPUS_SENTENCES_SQL},
l AS (SELECT sentence, {UTF16_LENGTH_SQL.format(s="sentence")}::BIGINT AS length FROM sentences)
SELECT (row_number() OVER (ORDER BY length DESC, sentence DESC))::INTEGER AS rank, sentence, length
FROM l ORDER BY length DESC, sentence DESC LIMIT 5"""

SENTENCE_LENGTH_HISTOGRAM_SQL = f"""WITH {CORPUS_SENTENCES_SQL}
SELECT {UTF16_LENGTH_SQL.format(s="sentence")}::BIGINT AS length, count(*)::BIGINT AS sentences FROM sentences GROUP BY 1"""

REPEATED_SENTENCES_SQL = f"""WITH {CORPUS_SENTENCES_SQL}
SELECT sentence, count(*)::BIGINT AS occurrences, count(DISTINCT file_id)::BIGINT AS files,
       {UTF16_LENGTH_SQL.format(s="sentence")}::BIGINT AS length
FROM sentences GROUP BY sentence HAVING count(*) >= 2"""
