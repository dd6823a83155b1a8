"""Small helpers the operators share: table reading, stored intermediate
results, word patterns and streams of sorted groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import stored

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.translate(text, _UPPER, _UPPER.lower())


def with_likely(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """``df`` with ``likely``: false if ``key`` is surely not in ``ids``.

    The ids set bits in a table of fixed size, which every task gets. So most
    rows of ``df`` need not be shuffled to learn that they have no partner.
    """
    words = 1 << 18
    hashed = F.xxhash64(key)
    word, bit = F.pmod(hashed, F.lit(words)), F.expr(f"shiftleft(1L, cast(pmod(shiftright(xxhash64({key}), 20), 64) as int))")
    table = stored(ids.where(F.col(key).isNotNull()).groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")), "bits")
    found = df.join(F.broadcast(table), word == F.col("word"), "left")
    return found.withColumn("likely", F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))).drop("word", "bits")


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table per run of equal ``keys`` in a stream of sorted batches.

    Only the group at hand is held in memory, with the batch it ends in.
    """
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        columns = [table.column(k).to_pylist() for k in keys]
        start = 0
        for i, key in enumerate(zip(*columns)):
            if key != last:
                if i > start:
                    held.append(table.slice(start, i - start))
                if held:
                    yield pa.concat_tables(held)
                held, start, last = [], i, key
        held.append(table.slice(start))
    if held:
        yield pa.concat_tables(held)
