"""Word-level transforms: one row per word occurrence, and the aggregates.

Words come from one regex pass per line (see :mod:`quire.functions.text`)
and one ``explode``; nothing leaves the JVM. Counting by word uses Spark's
partial aggregation, so a very common word is summed inside each map task
before the shuffle and never concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import text as T


def explode_words(
    df: DataFrame,
    text: str = "text",
    keep: Sequence[str] = (),
    position: bool = False,
    keep_empty: bool = True,
) -> DataFrame:
    """One row per word of ``text``, with the ``keep`` columns.

    With ``position=True`` a 1-based ``position`` column gives the word's
    order within its row. ``keep_empty=False`` drops the empty words (the
    per-piece leading empty word).
    """
    if position:
        out = df.select(*keep, F.posexplode(T.words(text)).alias("position", "word"))
        out = out.withColumn("position", (F.col("position") + 1).cast("int"))
    else:
        out = df.select(*keep, F.explode(T.words(text)).alias("word"))
    if not keep_empty:
        out = out.where(F.col("word") != "")
    return out


def word_counts(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact occurrences per word (and per ``by`` group)."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("occurrences"))


def vocabulary(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct words (per ``by`` group) with their UTF-16 length."""
    return words.select(*by, "word").distinct().withColumn("length", T.utf16_length("word"))
