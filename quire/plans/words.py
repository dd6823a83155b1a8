"""Word statistics of the corpus: frequencies, vocabulary, rankings.

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame; nothing is collected. The corpus is the set of script
lines whose path matches the glob (default: per-character dialogue files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.functions.tasks import frequent_summary
from quire.operators.ranking import by_count, by_length, top_n
from quire.operators.words import explode_words, vocabulary as vocab_of, word_counts as counts_of
from quire.sources.tables import corpus_lines


def corpus_word_rows(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB, keep=(), position=False) -> DataFrame:
    """One row per word occurrence of the corpus, empty words included."""
    cols = list(dict.fromkeys(["text", *keep]))
    return explode_words(corpus_lines(spark, data_dir, glob, cols), keep=keep, position=position)


def word_counts(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Exact number of occurrences of every word: ``word, occurrences``."""
    return counts_of(corpus_word_rows(spark, data_dir, glob))


def most_common_words(spark: SparkSession, data_dir: str, n: int = 5, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """The N most frequent words: ``rank, word, occurrences``.

    Equal counts rank by word ascending, so the result is deterministic.
    """
    ranked = top_n(word_counts(spark, data_dir, glob), n, by_count())
    return ranked.select("rank", "word", "occurrences")


def vocabulary(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Distinct words with their UTF-16 length: ``word, length``."""
    return vocab_of(corpus_word_rows(spark, data_dir, glob))


def longest_words(spark: SparkSession, data_dir: str, n: int = 5, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """The N longest distinct words: ``rank, word, length``.

    Equal lengths come in descending UTF-16 code-unit order of the word.
    """
    ranked = top_n(vocabulary(spark, data_dir, glob), n, by_length("word"))
    return ranked.select("rank", "word", "length")


def corpus_words(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Every word occurrence with its line: ``line_id, position, word``."""
    return corpus_word_rows(spark, data_dir, glob, keep=["line_id"], position=True).select(
        "line_id", "position", "word"
    )


def word_frequency_table(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Every word with its occurrences and the number of files using it.

    Counted in two steps so that no word's rows gather in one task: first
    per (word, file) with partial aggregation, then per word.
    """
    rows = corpus_word_rows(spark, data_dir, glob, keep=["file_id"])
    per_file = rows.groupBy("word", "file_id").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("word").agg(
        F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).cast("long").alias("files")
    )


def hapax_words(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Non-empty words occurring exactly once, with their line: ``word, line_id``."""
    rows = corpus_word_rows(spark, data_dir, glob, keep=["line_id"]).where(F.col("word") != "")
    once = rows.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("line_id"))
    return once.where(F.col("n") == 1).select("word", "line_id")


def word_length_histogram(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Per UTF-16 word length: occurrences and distinct words (no empty word)."""
    rows = corpus_word_rows(spark, data_dir, glob).where(F.col("word") != "")
    per_word = rows.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_word.withColumn("length", T.utf16_length("word"))
        .groupBy("length")
        .agg(F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).cast("long").alias("distinct_words"))
    )


def approx_distinct_words(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, about 0.4% error)."""
    rows = corpus_word_rows(spark, data_dir, glob)
    return rows.agg(F.approx_count_distinct("word", rsd=0.004).cast("double").alias("distinct_words"))


# Counters kept per task by the frequent-words summary. The count of any word
# is underestimated by at most (total words) / (COUNTERS + 1).
COUNTERS = 2000


def frequent_words(words: DataFrame, k: int = 20, counters: int = COUNTERS) -> DataFrame:
    """Approximate top-``k`` words from bounded per-task summaries.

    Each task keeps at most a few thousand counters (Misra-Gries) and emits
    at most ``counters`` rows; the summaries are summed per word, which
    underestimates each count by at most total/(counters+1).
    """
    summaries = words.select("word").mapInPandas(frequent_summary(counters), "word string, count long")
    merged = summaries.groupBy("word").agg(F.sum("count").cast("double").alias("occurrences"))
    return top_n(merged, k, [F.col("occurrences").desc(), F.col("word").asc()])


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 20, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """The ``k`` most frequent words with approximate counts: ``rank, word, occurrences``."""
    ranked = frequent_words(corpus_word_rows(spark, data_dir, glob), k)
    return ranked.select("rank", "word", "occurrences")


# DuckDB SQL (RE2 regexes) that states the word rules directly: split each
# line at line breaks, delete tags, trim, lower-case, take letter runs, and
# prepend an empty word when the piece starts with a non-letter. The corpus is
# the dialogue files' lines (glob ``**/*_characters/*``).
CORPUS_WORDS_SQL = r"""
corpus AS (
  SELECT line_id, file_id, path, line_no, text FROM script_lines
  WHERE regexp_full_match(path, '(?s:.*)/[^/]*_characters/[^/]*')
),
pieces AS (
  SELECT line_id, file_id,
         unnest(string_split_regex(text, '\r\n|\r|\n')) AS piece,
         unnest(generate_series(1, len(string_split_regex(text, '\r\n|\r|\n')))) AS i
  FROM corpus WHERE text IS NOT NULL
),
cleaned AS (
  SELECT line_id, file_id, i,
         lower(regexp_replace(regexp_replace(piece, '<[^>\x{85}\x{2028}\x{2029}]*>', '', 'g'),
                              '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS c
  FROM pieces
),
wordlists AS (
  SELECT line_id, file_id, i,
         CASE WHEN regexp_matches(c, '^[^\p{L}]') AND regexp_matches(c, '\p{L}')
              THEN list_prepend('', regexp_extract_all(c, '\p{L}+'))
              ELSE regexp_extract_all(c, '\p{L}+') END AS ws
  FROM cleaned
),
words AS (SELECT line_id, file_id, unnest(ws) AS word FROM wordlists)
"""

# UTF-16 length of a string column ``s`` in DuckDB: code points plus one
# more for each character above U+FFFF.
UTF16_LENGTH_SQL = r"(length({s}) + length(regexp_replace({s}, '[^\x{{10000}}-\x{{10FFFF}}]', '', 'g')))"

WORD_COUNTS_SQL = f"""WITH {CORPUS_WORDS_SQL}
SELECT word, count(*)::BIGINT AS occurrences FROM words GROUP BY word"""

MOST_COMMON_WORDS_SQL = f"""WITH {CORPUS_WORDS_SQL}
SELECT (row_number() OVER (ORDER BY count(*) DESC, word ASC))::INTEGER AS rank, word, count(*)::BIGINT AS occurrences
FROM words GROUP BY word ORDER BY occurrences DESC, word ASC LIMIT 5"""

VOCABULARY_SQL = f"""WITH {CORPUS_WORDS_SQL}
SELECT DISTINCT word, {UTF16_LENGTH_SQL.format(s="word")}::BIGINT AS length FROM words"""

LONGEST_WORDS_SQL = f"""WITH {CORPUS_WORDS_SQL},
v AS (SELECT DISTINCT word, {UTF16_LENGTH_SQL.format(s="word")}::BIGINT AS length FROM words)
SELECT (row_number() OVER (ORDER BY length DESC, word DESC))::INTEGER AS rank, word, length
FROM v ORDER BY length DESC, word DESC LIMIT 5"""

CORPUS_WORDS_POSITIONS_SQL = f"""WITH {CORPUS_WORDS_SQL},
per_line AS (SELECT line_id, flatten(list(ws ORDER BY i)) AS ws FROM wordlists GROUP BY line_id)
SELECT line_id, unnest(generate_series(1, len(ws)))::INTEGER AS position, unnest(ws) AS word
FROM per_line WHERE len(ws) > 0"""

WORD_FREQUENCY_TABLE_SQL = f"""WITH {CORPUS_WORDS_SQL}
SELECT word, count(*)::BIGINT AS occurrences, count(DISTINCT file_id)::BIGINT AS files FROM words GROUP BY word"""

HAPAX_WORDS_SQL = f"""WITH {CORPUS_WORDS_SQL}
SELECT word, min(line_id) AS line_id FROM words WHERE word <> '' GROUP BY word HAVING count(*) = 1"""

WORD_LENGTH_HISTOGRAM_SQL = f"""WITH {CORPUS_WORDS_SQL},
w AS (SELECT word, count(*) AS n FROM words WHERE word <> '' GROUP BY word)
SELECT {UTF16_LENGTH_SQL.format(s="word")}::BIGINT AS length, sum(n)::BIGINT AS occurrences, count(*)::BIGINT AS distinct_words
FROM w GROUP BY 1"""
