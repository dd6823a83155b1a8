"""Running word totals of the stream, folded into one snapshot per day.

Each micro-batch adds its word counts per day of arrival. Once a later day has
begun, a day's counts are added to the snapshot before it, which gives that
day's snapshot, and are dropped. So what a reader has to go through stays one
snapshot and one day's batches, however long the stream runs.

Every step is one version of a :class:`~quire.sinks.versions.VersionedStore`.
The version also names the last batch it holds, so that a batch which runs again
after a stop is left out.

A record counts once, however often it is replayed. Which ``seq_no`` values have
been seen is kept as one bit each, in blocks of 32,768 successive values, instead
of a row of stream state each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.functions import text as T
from quire.functions.glob import path_matches
from quire.sinks.versions import VersionedStore
from quire.streaming.jobs import AVAILABLE_NOW

COUNTS = "day date, word string, occurrences long"
SEEN = "bucket long, bits binary"
# Batches whose seen values are kept apart before they are merged.
APART = 20


def _is_set(bits: Column, position: Column) -> Column:
    """Whether a bitmap has the bit at ``position``, from 0."""
    byte = F.conv(F.hex(F.substring(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.floor(byte / F.pow(F.lit(2), position % 8)) % 2 == 1


def _position(seq_no: str) -> Column:
    return F.call_function("bitmap_bit_position", F.col(seq_no))


def _bucket(seq_no: str) -> Column:
    return F.call_function("bitmap_bucket_number", F.col(seq_no))


def unseen(records: DataFrame, seen: DataFrame) -> DataFrame:
    """``records``, once per ``seq_no``, without those that ``seen`` marks."""
    match = (_bucket("seq_no") == F.col("bucket")) & _is_set(F.col("bits"), _position("seq_no"))
    return records.dropDuplicates(["seq_no"]).join(seen, match, "left_anti")


def marked(records: DataFrame) -> DataFrame:
    """``bucket, bits`` that mark the ``seq_no`` of ``records``."""
    bits = F.call_function("bitmap_construct_agg", _position("seq_no")).alias("bits")
    return records.groupBy(_bucket("seq_no").alias("bucket")).agg(bits)


def _merged(seen: DataFrame) -> DataFrame:
    return seen.groupBy("bucket").agg(F.call_function("bitmap_or_agg", F.col("bits")).alias("bits"))


def daily_counts(records: DataFrame) -> DataFrame:
    """``day, word, occurrences``, by the UTC day of arrival. A row without a
    word stands for each day, so that days without words are known too."""
    words = F.concat(T.words(F.coalesce("text", F.lit(""))), F.array(F.lit(None).cast("string")))
    words = records.select(T.utc_date("arrival_time").alias("day"), F.explode(words).alias("word"))
    return words.groupBy("day", "word").agg(F.count("word").alias("occurrences"))


def _add_batch(store: VersionedStore, batch: DataFrame, batch_id: int) -> None:
    store.spark = batch.sparkSession
    version, now = store.current()
    if batch_id <= now.get("batch", -1):
        return
    batch.persist()
    try:
        seen = store.read(now.get("seen", []), SEEN)
        new = store.write(daily_counts(unseen(batch, seen)), "batches")
        seen_now = [*now.get("seen", []), store.write(marked(batch), "seen")]
    finally:
        batch.unpersist()
    if len(seen_now) > APART:
        seen_now = [store.write(_merged(store.read(seen_now, SEEN)), "seen")]
    now = {"batch": batch_id, "seen": seen_now, "batches": [*now.get("batches", []), new], "days": now.get("days", {})}
    store.show(_folded(store, now, closed_only=True), version)


def _date(day: str) -> dt.date:
    return dt.date.fromisoformat(day)


def _totals(counts: DataFrame) -> DataFrame:
    return counts.where("word is not null").groupBy("word").agg(F.sum("occurrences").alias("occurrences"))


def _folded(store: VersionedStore, now: dict, closed_only: bool) -> dict:
    """``now`` with its batches' counts moved into snapshots: of all days, or of
    those before the newest one.

    A record may arrive for a day that has a snapshot. That one and all later
    ones then get its words as well.
    """
    pending = store.read(now["batches"], COUNTS)
    new = sorted(r.day.isoformat() for r in pending.select("day").distinct().collect())
    days = dict(now["days"])
    newest = max([*new, *days], default=None)
    due = [d for d in new if not closed_only or d < newest]
    if not due:
        return now
    for day in sorted({*due, *[d for d in days if d > due[0]]}):
        before = max([d for d in now["days"] if d <= day], default=None)
        old = store.read([now["days"][before]] if before else [], COUNTS)
        added = pending.where(F.col("day") <= _date(min(day, due[-1])))
        days[day] = store.write(_totals(old.unionByName(added)).select(F.lit(_date(day)).alias("day"), "word", "occurrences"), "days")
    left = [d for d in new if d not in due]
    rest = [store.write(pending.where(F.col("day") > _date(due[-1])), "batches")] if left else []
    return {**now, "days": days, "batches": rest}


def start_daily_snapshots(stream: DataFrame, out: str, checkpoint: str, glob: str = T.DEFAULT_GLOB, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Keep daily snapshots of the running word totals in the folder ``out``."""
    store = VersionedStore(stream.sparkSession, out)
    records = stream.where(path_matches("path", glob)).select("seq_no", "arrival_time", "text")
    writer = records.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
    return writer.foreachBatch(lambda batch, batch_id: _add_batch(store, batch, batch_id)).start()


def close_days(spark: SparkSession, out: str) -> None:
    """Fold the newest day too. For a stream that has ended or is stopped; if it
    goes on later, that day's snapshot is brought up to date."""
    store = VersionedStore(spark, out)
    version, now = store.current()
    if now.get("batches"):
        store.show(_folded(store, now, closed_only=False), version)


def read_daily_snapshots(spark: SparkSession, out: str) -> DataFrame:
    """``day, word, occurrences``: for each day with a snapshot, every word seen
    until its end with its total."""
    store = VersionedStore(spark, out)
    _, now = store.current()
    return store.read(list(now.get("days", {}).values()), COUNTS)


def read_running_totals(spark: SparkSession, out: str) -> DataFrame:
    """``word, occurrences`` over all records so far: the newest snapshot and
    the batches since."""
    store = VersionedStore(spark, out)
    _, now = store.current()
    days = now.get("days", {})
    newest = [days[max(days)]] if days else []
    return _totals(store.read([*newest, *now.get("batches", [])], COUNTS))
