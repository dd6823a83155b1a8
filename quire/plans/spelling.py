"""Likely misspellings: rare words one letter away from a much commoner one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.plans.words import CORPUS_WORDS_SQL, word_counts
from quire.session import stored


def _keys(words: DataFrame, whole: str, shortened: str) -> DataFrame:
    """``word, occurrences, key``: the word after the mark ``whole``, the word
    without each of its letters after the mark ``shortened``, and the word with
    ``?`` for each of its letters. No word holds these marks."""
    places = words.select("*", F.explode(F.sequence(F.lit(1), F.char_length("word"))).alias("i"))
    before, after = F.substring("word", F.lit(1), F.col("i") - 1), F.substring("word", F.col("i") + 1, F.char_length("word"))
    key = F.explode(F.array(F.concat(F.lit(shortened), before, after), F.concat(before, F.lit("?"), after)))
    return places.select("word", "occurrences", key.alias("key")).unionByName(
        words.select("word", "occurrences", F.concat(F.lit(whole), "word").alias("key"))
    )


def likely_words(counts: DataFrame, min_letters: int = 4, factor: float = 10) -> DataFrame:
    """``word, occurrences, likely_word, likely_occurrences`` of each word in
    ``counts`` with at least ``min_letters`` letters and a neighbour that occurs at
    least ``factor`` times as often.

    Neighbours differ by one letter put in, left out or replaced. They share a
    key: one word without a letter is the other, or both are equal around the same
    letter. Of the words with one key only the commonest can be anybody's likely
    word, so each key brings one row to the join, never pairs of its words.
    """
    if factor <= 1:
        raise ValueError(f"factor must be above 1, got {factor}")
    counts = counts.where(F.col("word") != "")
    best = F.min(F.struct((-F.col("occurrences")).alias("less"), F.col("word").alias("likely_word")))
    common = _keys(counts.where(F.col("occurrences") >= factor), "-", "+").groupBy("key").agg(best.alias("best"))
    rare = _keys(counts.where(F.char_length("word") >= min_letters), "+", "-")
    found = rare.join(common, "key").groupBy("word", "occurrences").agg(F.min("best").alias("best"))
    likely = found.select("word", "occurrences", "best.likely_word", (-F.col("best.less")).alias("likely_occurrences"))
    return likely.where(F.col("likely_occurrences") >= factor * F.col("occurrences"))


def spelling_variants(
    spark: SparkSession, data_dir: str, min_letters: int = 4, factor: float = 10, glob: str = T.DEFAULT_GLOB
) -> DataFrame:
    """Words of the corpus that are probably another word, misspelt or in an
    older spelling: ``word, occurrences, likely_word, likely_occurrences``."""
    return likely_words(stored(word_counts(spark, data_dir, glob), "word-counts"), min_letters, factor)


SPELLING_VARIANTS_SQL = f"""WITH {CORPUS_WORDS_SQL},
c AS (SELECT word, count(*)::BIGINT AS n FROM words WHERE word <> '' GROUP BY word),
gaps AS (SELECT word, n, i, substr(word, 1, i - 1) AS a, substr(word, i + 1) AS b FROM (SELECT *, unnest(range(1, length(word) + 1)) AS i FROM c)),
neighbours AS (
  SELECT x.word, x.n, y.word AS likely, y.n AS m FROM gaps x JOIN gaps y ON x.i = y.i AND x.a = y.a AND x.b = y.b AND x.word <> y.word
  UNION SELECT x.word, x.n, y.word, y.n FROM gaps x JOIN c y ON y.word = x.a || x.b
  UNION SELECT y.word, y.n, x.word, x.n FROM gaps x JOIN c y ON y.word = x.a || x.b
)
SELECT word, n AS occurrences, likely AS likely_word, m AS likely_occurrences FROM neighbours
WHERE length(word) >= 4 AND m >= 10 * n QUALIFY row_number() OVER (PARTITION BY word ORDER BY m DESC, likely) = 1"""
