"""Words whose use on the stream rises above that of the day before.

The counts of every closed hour are kept by day and batch, so that later hours can
be compared with them; a batch that runs again replaces its own counts. Only the
days that a batch's hours look back to are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.functions import text as T
from quire.operators.ranking import top_n_per_group
from quire.streaming import tables
from quire.streaming.jobs import AVAILABLE_NOW, start_windowed_batches

COUNTS = "window_start timestamp, word string, occurrences long, day date, batch long"
TRENDS = "window_start timestamp, rank int, word string, occurrences long, past_occurrences long, score double"
PAST_HOURS = 24


def rising_words(counts: DataFrame, hours: int = PAST_HOURS) -> DataFrame:
    """``window_start, word, occurrences, past_occurrences, score`` of the words that
    an hour uses more than the ``hours`` before it would suggest.

    ``counts`` has ``window_start, word, occurrences``, one row each. The score is
    the log-likelihood ratio of the word's share in the hour and in its past. Hours
    whose past has no words give no rows.
    """
    hour = F.floor(F.unix_timestamp("window_start") / 3600)
    counts = counts.withColumn("hour", hour)
    totals = counts.groupBy("hour").agg(F.sum("occurrences").alias("n"))  # one row per hour

    def before(by: Window) -> Window:
        return by.orderBy("hour").rangeBetween(-hours, -1)

    totals = totals.withColumn("m", F.sum("n").over(before(Window.partitionBy()))).where(F.col("m") > 0)
    past = F.coalesce(F.sum("occurrences").over(before(Window.partitionBy("word"))), F.lit(0))
    known = counts.withColumn("past_occurrences", past).join(totals, "hour")
    o, p, n, m = (F.col(c).cast("double") for c in ("occurrences", "past_occurrences", "n", "m"))
    expected, expected_past = n * (o + p) / (n + m), m * (o + p) / (n + m)
    score = 2 * (o * F.ln(o / expected) + F.when(p > 0, p * F.ln(p / expected_past)).otherwise(0.0))
    # In whole numbers, as a word with just the expected share isn't rising.
    rising = F.col("occurrences") * F.col("m") > F.col("past_occurrences") * F.col("n")
    return known.where(rising).select("window_start", "word", "occurrences", "past_occurrences", F.round(score, 4).alias("score"))


def start_trending_words(stream: DataFrame, out: str, checkpoint: str, n: int = 5, glob: str = T.DEFAULT_GLOB,
                         trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Write the N words of each closed hour that rise most, once it closes."""

    def sink(closed: DataFrame, batch: int) -> None:
        spark = closed.sparkSession
        placed = closed.where(F.col("word") != "").select(
            "window_start", "word", "occurrences", T.utc_date("window_start").alias("day"), F.lit(batch).cast("long").alias("batch")
        )
        # Replaces only the partitions of this batch.
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(f"{out}/counts")
        counts = spark.read.schema(COUNTS).parquet(f"{out}/counts").where(F.col("batch") <= batch)
        own = counts.where(F.col("batch") == batch)
        first, first_day, last_day = own.agg(F.min("window_start"), F.min("day"), F.max("day")).first()
        if first is None:
            return
        near = counts.where(F.col("day").between(F.date_sub(F.lit(first_day), -(-PAST_HOURS // 24)), F.lit(last_day)))
        rising = rising_words(near).where(F.col("window_start") >= F.lit(first))
        ranked = top_n_per_group(rising, ["window_start"], n, [F.desc("score"), F.asc("word")])
        tables.write_batch(ranked.select("window_start", "rank", "word", "occurrences", "past_occurrences", "score"), f"{out}/trends", batch)

    return start_windowed_batches(stream, sink, checkpoint, glob, trigger)


def read_trending_words(spark: SparkSession, out: str) -> DataFrame:
    """``window_start, rank, word, occurrences, past_occurrences, score``."""
    return tables.all_batches(spark, f"{out}/trends", TRENDS)
