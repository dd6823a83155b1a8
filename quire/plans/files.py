"""File-level views and checks of the corpus: selection, scans, validation.

These run before the statistics: which files a glob selects, what a reader
would see in them, and which listed files are broken. Checks that compare the
listing with the lines aggregate the lines per file first, so the join is
between two one-row-per-file tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.functions.glob import path_matches
from quire.operators.sentences import file_lines, file_records
from quire.sources.tables import corpus_lines, listing, read_table, script_lines


def select_corpus_files(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Distinct listed files whose whole path matches the glob."""
    return listing(spark, data_dir).where(path_matches("path", glob)).select(
        "file_id", "path", "play_id", "character"
    )


def scan_lines(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """The selected files split at CR LF, CR or LF: ``path, text`` (a bag)."""
    return file_lines(corpus_lines(spark, data_dir, glob, ["path", "text"]))


def scan_records(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """The selected files cut at every full stop: ``path, text`` (a bag)."""
    return file_records(corpus_lines(spark, data_dir, glob)).select("path", "text")


def _utf8_ok(encoding: str = "encoding"):
    """Null encoding reads as UTF-8; otherwise it must say utf-8."""
    return F.col(encoding).isNull() | (F.lower(T.trim_edges(encoding)) == "utf-8")


def _line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = script_lines(spark, data_dir, ["file_id", "text"])
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count(F.when(F.col("text").isNull(), F.lit(1))).alias("null_lines"),
    )


def validate_corpus_files(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """One row per listed file with the list of what is wrong with it.

    ``issues`` holds, in this order: ``not_selected``, ``bad_encoding``,
    ``empty_listing``, ``no_lines``, ``undecodable_lines``.
    """
    listed = read_table(spark, data_dir, "corpus_files", ["file_id", "path", "size_bytes", "encoding"])
    files = listed.groupBy("file_id").agg(
        F.first("path").alias("path"),
        F.first("size_bytes").alias("size_bytes"),
        F.first("encoding", ignorenulls=False).alias("encoding"),
        (F.count(F.lit(1)) > 1).alias("duplicate_listing"),
    )
    facts = files.join(_line_facts(spark, data_dir), "file_id", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    checks = [
        ("not_selected", ~path_matches("path", glob)),
        ("bad_encoding", ~_utf8_ok()),
        ("empty_listing", F.col("size_bytes") == 0),
        ("no_lines", lines == 0),
        ("undecodable_lines", F.coalesce(F.col("null_lines"), F.lit(0)) > 0),
    ]
    issues = F.filter(
        F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]), lambda x: x.isNotNull()
    )
    return facts.select("file_id", "path", "duplicate_listing", lines.alias("lines"), issues.alias("issues"))


def accepted_files(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Selected files declared as UTF-8 (or undeclared): ``file_id``."""
    return listing(spark, data_dir).where(path_matches("path", glob) & _utf8_ok()).select("file_id")


def rejected_files(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Selected files declared in another encoding: ``file_id, path, encoding``."""
    return listing(spark, data_dir).where(path_matches("path", glob) & ~_utf8_ok()).select(
        "file_id", "path", "encoding"
    )


def ingest_corpus_files(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Lines of accepted files, unchanged: ``file_id, path, line_no, text``.

    Null-text lines are left out (they go to a quarantine table in
    :func:`quire.sinks.tables.ingest_to_tables`).
    """
    lines = script_lines(spark, data_dir, ["file_id", "path", "line_no", "text"]).where(F.col("text").isNotNull())
    return lines.join(accepted_files(spark, data_dir, glob), "file_id", "left_semi")


def undecodable_lines(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Null-text lines of accepted files: ``line_id, file_id, path, line_no``."""
    lines = script_lines(spark, data_dir, ["line_id", "file_id", "path", "line_no", "text"]).where(F.col("text").isNull())
    return lines.join(accepted_files(spark, data_dir, glob), "file_id", "left_semi").drop("text")


def line_file_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_id, path) pairs of the lines that are unlisted or disagree with
    the listing: ``file_id, path, listed_path, lines``."""
    pairs = script_lines(spark, data_dir, ["file_id", "path"]).groupBy("file_id", "path").agg(
        F.count(F.lit(1)).cast("long").alias("lines")
    )
    listed = listing(spark, data_dir).select("file_id", F.col("path").alias("listed_path"))
    joined = pairs.join(listed, "file_id", "left")
    bad = F.col("listed_path").isNull() | (F.col("path") != F.col("listed_path"))
    return joined.where(bad).select("file_id", "path", "listed_path", "lines")


def file_size_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed files whose declared size differs from the bytes of their lines.

    Each line counts its UTF-8 bytes plus one for the line feed; a null
    line counts one.
    """
    lines = script_lines(spark, data_dir, ["file_id", "text"])
    actual = lines.groupBy("file_id").agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("actual")
    )
    listed = listing(spark, data_dir).select("file_id", "path", F.col("size_bytes").alias("listed"))
    joined = listed.join(actual, "file_id", "left").withColumn("actual", F.coalesce("actual", F.lit(0)).cast("long"))
    return joined.where(F.col("listed") != F.col("actual")).select("file_id", "path", "listed", "actual")


# DuckDB SQL. Globs are written as RE2 whole-match patterns; each file's
# content is rebuilt from its lines where a query reads whole files.
_DIALOGUE = r"'(?s:.*)/[^/]*_characters/[^/]*'"

SELECT_CORPUS_FILES_SQL = f"""SELECT DISTINCT file_id, path, play_id, character FROM corpus_files
WHERE regexp_full_match(path, {_DIALOGUE})"""

_CONTENT_SQL = f"""corpus AS (SELECT * FROM script_lines WHERE regexp_full_match(path, {_DIALOGUE})),
content AS (
  SELECT file_id, min(path) AS path, string_agg(text || chr(10), '' ORDER BY line_no, line_id) AS c
  FROM corpus WHERE text IS NOT NULL GROUP BY file_id
)"""

SCAN_LINES_SQL = f"""WITH {_CONTENT_SQL},
parts AS (SELECT path, string_split_regex(c, '\\r\\n|\\r|\\n') AS ls FROM content)
SELECT path, unnest(ls[1:len(ls) - 1]) AS text FROM parts"""

SCAN_RECORDS_SQL = f"""WITH {_CONTENT_SQL}
SELECT path, unnest(string_split(c, '.')) AS text FROM content"""

VALIDATE_CORPUS_FILES_SQL = f"""WITH f AS (
  SELECT file_id, any_value(path) AS path, any_value(size_bytes) AS size_bytes, any_value(encoding) AS encoding,
         count(*) > 1 AS duplicate_listing
  FROM corpus_files GROUP BY file_id
),
l AS (SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE text IS NULL) AS nulls FROM script_lines GROUP BY file_id)
SELECT f.file_id, f.path, f.duplicate_listing, coalesce(l.lines, 0)::BIGINT AS lines,
  list_filter([
    CASE WHEN NOT regexp_full_match(f.path, {_DIALOGUE}) THEN 'not_selected' END,
    CASE WHEN f.encoding IS NOT NULL AND lower(trim(f.encoding)) <> 'utf-8' THEN 'bad_encoding' END,
    CASE WHEN f.size_bytes = 0 THEN 'empty_listing' END,
    CASE WHEN coalesce(l.lines, 0) = 0 THEN 'no_lines' END,
    CASE WHEN coalesce(l.nulls, 0) > 0 THEN 'undecodable_lines' END], lambda x: x IS NOT NULL) AS issues
FROM f LEFT JOIN l USING (file_id)"""

INGEST_CORPUS_FILES_SQL = f"""WITH ok AS (
  SELECT DISTINCT file_id FROM corpus_files
  WHERE regexp_full_match(path, {_DIALOGUE}) AND (encoding IS NULL OR lower(trim(encoding)) = 'utf-8')
)
SELECT s.file_id, s.path, s.line_no, s.text FROM script_lines s JOIN ok USING (file_id) WHERE s.text IS NOT NULL"""

LINE_FILE_CONSISTENCY_SQL = """WITH l AS (SELECT DISTINCT file_id, path AS listed_path FROM corpus_files),
p AS (SELECT file_id, path, count(*)::BIGINT AS lines FROM script_lines GROUP BY 1, 2)
SELECT p.file_id, p.path, l.listed_path, p.lines FROM p LEFT JOIN l USING (file_id)
WHERE l.listed_path IS NULL OR p.path <> l.listed_path"""

FILE_SIZE_MISMATCH_SQL = """WITH f AS (SELECT DISTINCT file_id, path, size_bytes FROM corpus_files),
a AS (SELECT file_id, sum(coalesce(strlen(text), 0) + 1) AS actual FROM script_lines GROUP BY 1)
SELECT f.file_id, f.path, f.size_bytes AS listed, coalesce(a.actual, 0)::BIGINT AS actual
FROM f LEFT JOIN a USING (file_id) WHERE f.size_bytes <> coalesce(a.actual, 0)"""
