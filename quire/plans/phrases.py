"""Phrases: words that stand together more often than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.operators.ranking import top_n
from quire.plans.sentences import CORPUS_SENTENCES_SQL, corpus_sentence_rows
from quire.session import stored

# What keeps two words apart: anything but letters and white space.
_APART = r"[^\p{L}\x00-\x20]+"
_SPACE = r"[\x00-\x20]+"


def word_pairs(sentences: DataFrame, sentence: str = "sentence") -> DataFrame:
    """One row per two successive words with only white space between them:
    ``first_word, second_word``, in lower case."""
    chains = sentences.select(F.explode(F.split(F.lower(sentence), _APART, -1)).alias("chain"))
    words = chains.select(F.filter(F.split("chain", _SPACE, -1), lambda w: w != "").alias("words")).where(F.size("words") > 1)
    pairs = F.zip_with(
        F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1),
        lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")),
    )
    return words.select(F.inline(pairs))


def _surprise(found: Column, row: Column, column: Column, total: Column) -> Column:
    """One cell's part of the log-likelihood ratio; nothing for an empty cell."""
    return F.when(found > 0, found * F.ln(found * total / (row * column))).otherwise(0.0)


def likelihood_ratios(pairs: DataFrame) -> DataFrame:
    """``first_word, second_word, occurrences, score`` of all pairs that occur
    more often than if words were drawn independently.

    The score is the log-likelihood ratio of the pair's two-by-two table: first
    word or not, second word or not. The text is read once, to count pairs. How
    often a word comes first or second is summed from those counts, so a very
    common word only brings as many rows as it has different neighbours.
    """
    counts = stored(pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("occurrences")), "word-pairs")
    first = counts.groupBy("first_word").agg(F.sum("occurrences").cast("double").alias("of_first"))
    second = counts.groupBy("second_word").agg(F.sum("occurrences").cast("double").alias("of_second"))
    total = counts.agg(F.sum("occurrences").cast("double").alias("total"))  # one row
    both, a, b, n = (F.col(c) for c in ("occurrences", "of_first", "of_second", "total"))
    score = 2 * (
        _surprise(both, a, b, n) + _surprise(a - both, a, n - b, n)
        + _surprise(b - both, n - a, b, n) + _surprise(n - a - b + both, n - a, n - b, n)
    )
    known = counts.join(first, "first_word").join(second, "second_word").crossJoin(F.broadcast(total))
    return known.where(both * n > a * b).select("first_word", "second_word", "occurrences", F.round(score, 4).alias("score"))


def word_collocations(spark: SparkSession, data_dir: str, n: int = 5, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """The N strongest two-word phrases of the corpus:
    ``rank, first_word, second_word, occurrences, score``."""
    pairs = word_pairs(corpus_sentence_rows(spark, data_dir, glob))
    order = [F.desc("score"), F.asc("first_word"), F.asc("second_word")]
    ranked = top_n(likelihood_ratios(pairs), n, order)
    return ranked.select("rank", "first_word", "second_word", "occurrences", "score")


WORD_COLLOCATIONS_SQL = rf"""WITH {CORPUS_SENTENCES_SQL},
chains AS (SELECT unnest(string_split_regex(lower(sentence), '[^\p{{L}}\x00-\x20]+')) AS chain FROM sentences),
ws AS (SELECT list_filter(string_split_regex(chain, '[\x00-\x20]+'), lambda w: w <> '') AS w FROM chains),
pairs AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM ws WHERE len(w) > 1),
c AS (SELECT p[1] AS a, p[2] AS b, count(*)::DOUBLE AS o11 FROM pairs GROUP BY ALL),
m AS (SELECT a, b, o11, sum(o11) OVER (PARTITION BY a) AS r, sum(o11) OVER (PARTITION BY b) AS k, sum(o11) OVER () AS t FROM c),
cells AS (SELECT a, b, o11, r, k, t, unnest([[o11, r * k / t], [r - o11, r * (t - k) / t], [k - o11, (t - r) * k / t],
                                           [t - r - k + o11, (t - r) * (t - k) / t]]) AS cell FROM m WHERE o11 > r * k / t),
s AS (SELECT a, b, o11::BIGINT AS n, round(2 * sum(CASE WHEN cell[1] > 0 THEN cell[1] * ln(cell[1] / cell[2]) ELSE 0 END), 4) AS score
      FROM cells GROUP BY a, b, o11)
SELECT (row_number() OVER (ORDER BY score DESC, a, b))::INTEGER AS rank, a AS first_word, b AS second_word, n AS occurrences, score
FROM s ORDER BY score DESC, a, b LIMIT 5"""
