"""Audit of the script-text stream as stored: replays and producer retries.

A replay repeats a ``seq_no`` with identical values; a producer retry is a
new ``seq_no`` carrying the same path, event time and text as a record with a
smaller ``seq_no``. Exactly-once counting must drop replays and keep retries,
so both are measured per shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.sources.tables import read_table


def stream_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard: ``rows, records, replays, retries``.

    Retries are found by grouping distinct records on (path, event_time,
    text) with null text equal to null text; such groups hold one record and
    its retries, so the window over them stays small.
    """
    rows = read_table(spark, data_dir, "line_stream", ["seq_no", "shard", "path", "event_time", "text"])
    per_shard = rows.groupBy("shard").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.count_distinct("seq_no").cast("long").alias("records")
    )
    records = rows.dropDuplicates(["seq_no"])
    same = Window.partitionBy("path", "event_time", "text")
    retried = records.withColumn("_first", F.min("seq_no").over(same)).where(F.col("seq_no") > F.col("_first"))
    retries = retried.groupBy("shard").agg(F.count(F.lit(1)).cast("long").alias("retries"))
    return per_shard.join(retries, "shard", "left").select(
        "shard", "rows", "records", (F.col("rows") - F.col("records")).alias("replays"),
        F.coalesce("retries", F.lit(0)).cast("long").alias("retries"),
    )


STREAM_DUPLICATE_AUDIT_SQL = """WITH r AS (SELECT DISTINCT ON (seq_no) seq_no, shard, path, event_time, text FROM line_stream),
f AS (SELECT *, min(seq_no) OVER (PARTITION BY path, event_time, text) AS first_seq FROM r),
t AS (SELECT shard, count(*) AS retries FROM f WHERE seq_no > first_seq GROUP BY shard),
s AS (SELECT shard, count(*) AS rows, count(DISTINCT seq_no) AS records FROM line_stream GROUP BY shard)
SELECT s.shard, s.rows::BIGINT AS rows, s.records::BIGINT AS records, (s.rows - s.records)::BIGINT AS replays,
  coalesce(t.retries, 0)::BIGINT AS retries
FROM s LEFT JOIN t USING (shard)"""
