"""Markup statistics: structure markers, tags and speeches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.operators.markers import marker_counts as per_line_markers, marker_totals, tags, unpaired_tags
from quire.operators.ranking import top_n
from quire.operators.sentences import speeches
from quire.plans.words import CORPUS_WORDS_SQL
from quire.sources.tables import corpus_lines, script_lines


def structure_counters(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Corpus totals of act, scene and speech markers: ``counter, total``."""
    return marker_totals(corpus_lines(spark, data_dir, glob, ["text"]))


def marker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per script line (no file selection): ``line_id, acts, scenes, speeches``."""
    return per_line_markers(script_lines(spark, data_dir, ["line_id", "text"]), keep=["line_id"])


def tag_inventory(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Tags in use and how often: ``name, closing, occurrences``.

    Tags are taken leftmost first within each line-break piece; the name is
    the run of ASCII letters after ``<`` or ``</``, empty when there is none.
    """
    found = tags(corpus_lines(spark, data_dir, glob, ["text"]))
    return found.groupBy("name", "closing").agg(F.count(F.lit(1)).cast("long").alias("occurrences"))


def tag_pairing_check(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Every tag without a partner in its file, with its line:
    ``file_id, line_id, line_no, position, name, closing``."""
    return unpaired_tags(corpus_lines(spark, data_dir, glob, ["file_id", "line_id", "line_no", "text"]))


def marker_balance_check(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Files whose ``<SPEECH`` openings and ``</SPEECH`` closings differ."""
    lines = corpus_lines(spark, data_dir, glob, ["file_id", "path", "text"])
    per_file = lines.groupBy("file_id").agg(
        F.min("path").alias("path"),
        F.sum(T.marker_count("text", "<SPEECH")).cast("long").alias("opens"),
        F.sum(T.marker_count("text", "</SPEECH")).cast("long").alias("closes"),
    )
    return per_file.where(F.col("opens") != F.col("closes"))


def speech_word_counts(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Every speech: ``file_id, open_line_no, lines, words``.

    Only each row's number of words is shuffled, in blocks of lines, so a
    large file is spread over many tasks.
    """
    return _speeches(spark, data_dir, glob).select("file_id", "open_line_no", "lines", "words")


def _speeches(spark: SparkSession, data_dir: str, glob: str) -> DataFrame:
    return speeches(corpus_lines(spark, data_dir, glob))


def longest_speeches(spark: SparkSession, data_dir: str, n: int = 5, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """The N speeches with the most words: ``rank, file_id, path, open_line_no, words``."""
    order = [F.col("words").desc(), F.col("file_id").asc(), F.col("open_line_no").asc()]
    ranked = top_n(_speeches(spark, data_dir, glob), n, order)
    return ranked.select("rank", "file_id", "path", "open_line_no", "words")


# DuckDB SQL. A literal's non-overlapping occurrences are counted by deleting
# them all and measuring how much shorter the text got.
def _count_sql(literal: str) -> str:
    return f"coalesce((length(text) - length(replace(text, '{literal}', ''))) // {len(literal)}, 0)"


STRUCTURE_COUNTERS_SQL = f"""WITH {CORPUS_WORDS_SQL},
t AS (SELECT sum({_count_sql('<ACT')}) a, sum({_count_sql('<SCENE')}) s, sum({_count_sql('<SPEECH')}) p, count(*) n FROM corpus)
SELECT 'ACTS' AS counter, a::BIGINT AS total FROM t WHERE n > 0
UNION ALL SELECT 'SCENES', s::BIGINT FROM t WHERE n > 0
UNION ALL SELECT 'SPEECHES', p::BIGINT FROM t WHERE n > 0"""

MARKER_COUNTS_SQL = f"""SELECT line_id, {_count_sql('<ACT')}::BIGINT AS acts, {_count_sql('<SCENE')}::BIGINT AS scenes,
  {_count_sql('<SPEECH')}::BIGINT AS speeches FROM script_lines"""

TAG_INVENTORY_SQL = f"""WITH {CORPUS_WORDS_SQL},
tags AS (SELECT unnest(regexp_extract_all(text, '<[^>\\r\\n\\x{{85}}\\x{{2028}}\\x{{2029}}]*>')) AS tag FROM corpus)
SELECT regexp_extract(tag, '^</?([A-Za-z]*)', 1) AS name, starts_with(tag, '</') AS closing, count(*)::BIGINT AS occurrences
FROM tags GROUP BY 1, 2"""

TAG_PAIRING_CHECK_SQL = f"""WITH {CORPUS_WORDS_SQL},
found AS (SELECT file_id, line_id, line_no, regexp_extract_all(text, '<[^>\\r\\n\\x{{85}}\\x{{2028}}\\x{{2029}}]*>') AS ts FROM corpus),
tags AS (SELECT file_id, line_id, line_no, unnest(ts) AS tag, unnest(generate_series(1, len(ts)))::INTEGER AS position FROM found),
named AS (SELECT * EXCLUDE tag, regexp_extract(tag, '^</?([A-Za-z]*)', 1) AS name, starts_with(tag, '</') AS closing FROM tags),
d AS (SELECT *, sum(CASE WHEN closing THEN -1 ELSE 1 END) OVER w AS depth FROM named
      WINDOW w AS (PARTITION BY file_id, name ORDER BY line_no, line_id, position ROWS UNBOUNDED PRECEDING)),
m AS (SELECT *, min(depth) OVER (PARTITION BY file_id, name ORDER BY line_no, line_id, position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS low,
        min(depth) OVER (PARTITION BY file_id, name ORDER BY line_no, line_id, position ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later FROM d)
SELECT file_id, line_id, line_no, position, name, closing FROM m
WHERE CASE WHEN closing THEN depth < least(0, coalesce(low, 0)) ELSE coalesce(later >= depth, true) END"""

MARKER_BALANCE_CHECK_SQL = f"""WITH {CORPUS_WORDS_SQL},
f AS (SELECT file_id, min(path) AS path, sum({_count_sql('<SPEECH')})::BIGINT AS opens,
        sum({_count_sql('</SPEECH')})::BIGINT AS closes FROM corpus GROUP BY file_id)
SELECT * FROM f WHERE opens <> closes"""

SPEECHES_SQL = CORPUS_WORDS_SQL + r""",
marked AS (
  SELECT file_id, line_no, line_id, path, text,
    last_value(CASE WHEN contains(text, '<SPEECH') OR contains(text, '</SPEECH')
                    THEN {'ln': line_no, 'li': line_id, 'op': contains(text, '<SPEECH')} END IGNORE NULLS)
      OVER (PARTITION BY file_id ORDER BY line_no, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM corpus
),
speeches AS (
  SELECT file_id, b.ln AS open_line_no,
    count(CASE WHEN text IS NOT NULL AND NOT (b.ln = line_no AND b.li = line_id) THEN 1 END)::BIGINT AS lines,
    coalesce(sum(len(regexp_extract_all(lower(regexp_replace(text, '<[^>\r\n\x{85}\x{2028}\x{2029}]*>', '', 'g')), '\p{L}+'))), 0)::BIGINT AS words,
    max(CASE WHEN b.ln = line_no AND b.li = line_id THEN path END) AS path
  FROM marked WHERE b.op GROUP BY 1, 2
)
"""

SPEECH_WORD_COUNTS_SQL = f"""WITH {SPEECHES_SQL} SELECT file_id, open_line_no, lines, words FROM speeches"""

LONGEST_SPEECHES_SQL = f"""WITH {SPEECHES_SQL}
SELECT (row_number() OVER (ORDER BY words DESC, file_id, open_line_no))::INTEGER AS rank, file_id, path, open_line_no, words
FROM speeches ORDER BY words DESC, file_id, open_line_no LIMIT 5"""
