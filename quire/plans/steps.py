"""Each step of the word and sentence rules, and each sink, as a query.

The statistics compose these steps; running one on its own shows what it
does to the corpus and lets it be checked in isolation. The sink queries
write a result the way the jobs publish it and read it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.operators.ranking import by_count, by_length, top_n
from quire.operators.sentences import file_records
from quire.plans import jobs, words
from quire.plans.files import SCAN_RECORDS_SQL
from quire.plans.words import CORPUS_WORDS_SQL, LONGEST_WORDS_SQL, MOST_COMMON_WORDS_SQL, WORD_COUNTS_SQL, WORD_FREQUENCY_TABLE_SQL
from quire.session import work_dir
from quire.sinks import reports
from quire.sinks.tables import write_table
from quire.sources.tables import corpus_lines

DELIMITED_READ = {"sep": "|", "header": "true", "nullValue": "\u0000"}


def strip_tags(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Corpus lines with every tag deleted: ``line_id, text``."""
    lines = corpus_lines(spark, data_dir, glob, ["line_id", "text"]).where(F.col("text").isNotNull())
    return lines.select("line_id", T.strip_tags("text").alias("text"))


def normalize_text(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Each line-break piece without tags, trimmed and lower-cased:
    ``line_id, piece, text`` (piece numbered from 1)."""
    lines = corpus_lines(spark, data_dir, glob, ["line_id", "text"]).where(F.col("text").isNotNull())
    pieces = lines.select("line_id", F.posexplode(F.split("text", T.EOL, -1)).alias("piece", "text"))
    return pieces.select(
        "line_id", (F.col("piece") + 1).cast("int").alias("piece"),
        F.lower(T.trim_edges(T.strip_tags("text"))).alias("text"),
    )


def drop_empty(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """The normalised pieces that are not empty."""
    return normalize_text(spark, data_dir, glob).where(F.col("text") != "")


def tokenize(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Each corpus line's words in order, empty words included: ``line_id, words``."""
    lines = corpus_lines(spark, data_dir, glob, ["line_id", "text"]).where(F.col("text").isNotNull())
    return lines.select("line_id", T.words("text").alias("words"))


def _sections(spark: SparkSession, data_dir: str, glob: str) -> DataFrame:
    records = file_records(corpus_lines(spark, data_dir, glob))
    return records.select("path", F.explode(F.split(F.concat("text", F.lit(" ")), T.TAG, -1)).alias("text"))


def split_sections(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Full-stop records, each with a space appended, cut at every tag: ``path, text`` (a bag)."""
    return _sections(spark, data_dir, glob)


def normalize_whitespace(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Sections with line breaks as spaces and white-space runs as one space."""
    spaced = F.regexp_replace("text", F.lit(T.WHITE_RUN + "|" + T.BREAK), F.lit(" "))
    return _sections(spark, data_dir, glob).select("path", spaced.alias("text"))


def top_by_count(spark: SparkSession, data_dir: str, n: int = 100, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """The ``n`` most frequent words: ``rank, word, occurrences``."""
    return top_n(words.word_counts(spark, data_dir, glob), n, by_count()).select("rank", "word", "occurrences")


def top_by_length(spark: SparkSession, data_dir: str, n: int = 100, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """The ``n`` longest distinct words: ``rank, word, length``."""
    return top_n(words.vocabulary(spark, data_dir, glob), n, by_length("word")).select("rank", "word", "length")


def sink_delimited(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Word counts written as a pipe-delimited report and read back."""
    folder = folder or work_dir(spark, "sink_delimited")
    reports.write_delimited(words.word_counts(spark, data_dir), folder, shards=None)
    return spark.read.options(**DELIMITED_READ).schema("word string, occurrences long").csv(folder)


def sink_run_layout(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The most common words published under ``<out><job>/<run id>/`` and
    read back: ``path, word, occurrences``, ``path`` relative to ``out``."""
    out = reports.with_slash(out or work_dir(spark, "sink_run_layout"))
    paths = jobs.run_job(spark, data_dir, "MostCommonWordsJob", out, out + "tmp/")
    back = spark.read.options(**DELIMITED_READ).schema("word string, occurrences long").csv(paths)
    return back.select(F.lit(paths[0][len(out):]).alias("path"), "word", "occurrences")


def sink_parquet(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The word-frequency table written as Parquet and read back."""
    path = path or work_dir(spark, "sink_parquet")
    write_table(words.word_frequency_table(spark, data_dir), path)
    return spark.read.parquet(path)


def catalog_table(spark: SparkSession, data_dir: str, path: str | None = None, name: str = "word_frequency") -> DataFrame:
    """The word-frequency table published as a catalog table and queried with SQL."""
    jobs.publish_word_frequency_table(spark, data_dir, path or work_dir(spark, "catalog_table"), name)
    return spark.sql(f"SELECT word, occurrences, files FROM {name}")


# DuckDB SQL for the steps, over the same corpus CTEs as the statistics.
STRIP_TAGS_SQL = f"""WITH {CORPUS_WORDS_SQL}
SELECT line_id, regexp_replace(text, '<[^>\\r\\n\\x{{85}}\\x{{2028}}\\x{{2029}}]*>', '', 'g') AS text
FROM corpus WHERE text IS NOT NULL"""

NORMALIZE_TEXT_SQL = f"WITH {CORPUS_WORDS_SQL} SELECT line_id, i::INTEGER AS piece, c AS text FROM cleaned"

DROP_EMPTY_SQL = f"WITH {CORPUS_WORDS_SQL} SELECT line_id, i::INTEGER AS piece, c AS text FROM cleaned WHERE c <> ''"

TOKENIZE_SQL = f"""WITH {CORPUS_WORDS_SQL}
SELECT line_id, flatten(list(ws ORDER BY i)) AS words FROM wordlists GROUP BY line_id"""

_RECORDS = SCAN_RECORDS_SQL.replace("SELECT path, unnest(string_split(c, '.')) AS text FROM content",
                                    ", records AS (SELECT path, unnest(string_split(c, '.')) AS r FROM content)")
_SECTIONS = _RECORDS + """,
sections AS (SELECT path, unnest(string_split_regex(r || ' ', '<[^>\\r\\n\\x{85}\\x{2028}\\x{2029}]*>')) AS s FROM records)"""

SPLIT_SECTIONS_SQL = _SECTIONS + "\nSELECT path, s AS text FROM sections"

NORMALIZE_WHITESPACE_SQL = _SECTIONS + """
SELECT path, regexp_replace(regexp_replace(s, '[\\r\\n]', ' ', 'g'), '[ \\t\\n\\x0B\\f\\r]{2,}', ' ', 'g') AS text FROM sections"""

TOP_BY_COUNT_SQL = MOST_COMMON_WORDS_SQL.replace("LIMIT 5", "LIMIT 100")
TOP_BY_LENGTH_SQL = LONGEST_WORDS_SQL.replace("LIMIT 5", "LIMIT 100")
SINK_DELIMITED_SQL = WORD_COUNTS_SQL
SINK_PARQUET_SQL = WORD_FREQUENCY_TABLE_SQL
CATALOG_TABLE_SQL = WORD_FREQUENCY_TABLE_SQL
