"""Top-N operators with explicit, total orders and a 1-based ``rank``.

Global top-N is ``orderBy(...).limit(n)``, which Spark runs as a bounded
per-partition heap (``TakeOrderedAndProject``) rather than a full sort. The
rank is then numbered over at most ``n`` rows.

Top-N per group is ``row_number() <= n`` over a window partitioned by the
group. Spark inserts a partial group limit before the shuffle, so each map
task forwards at most ``n`` rows per group and a large group does not pile up
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import text as T

# From this N on, Spark no longer limits a group's rows before the shuffle.
MANY = 1000


def check_n(n: int) -> int:
    """Validate a result size: negative N is an error, as in the jobs."""
    n = int(n)
    if n < 0:
        raise ValueError(f"N must not be negative, got {n}")
    return n


def top_n(df: DataFrame, n: int, order: Sequence[Column], spread: bool = False) -> DataFrame:
    """The first ``n`` rows by ``order``, with ``rank`` from 1.

    The ``n`` rows are numbered in one task. With ``spread``, for an ``n`` of
    many millions, they are numbered in many (see :func:`ranked_by_sort`).
    """
    n = check_n(n)
    if spread:
        return ranked_by_sort(df, [], order, n)
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: Sequence[str], n: int, order: Sequence[Column], spread: bool = False) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, with ``rank`` from 1.

    Each group is ranked in one task, which gets at most ``n`` rows from every
    other task while ``n`` is below :data:`MANY`. With ``spread``, for a larger ``n``,
    a group is ranked in many tasks (see :func:`ranked_by_sort`).
    """
    n = check_n(n)
    if spread:
        return ranked_by_sort(df, group, order, n)
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= F.lit(n))


def ranked_by_sort(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """Number rows by ``order`` within ``group`` without one task per group.

    For a large N the ranked rows of a group may be too many for one task.
    Rows are range-partitioned and sorted by (group, order), so each task
    holds a run of consecutive ranks; the sorted rows are written once under
    the checkpoint folder so that the partition each row landed in is fixed.
    A row's rank is its position inside its task plus the number of rows of
    its group in earlier tasks, taken from a table with one row per (task,
    group). ``order`` must be a total order.
    """
    from quire.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    placed = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    per_task = placed.groupBy("_task", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    earlier = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select(
        F.col("_task").alias("_o_task"), *[F.col(g).alias(f"_o_{g}") for g in group], "_first", "_before"
    )
    # Group keys may be null (one group of its own), so they match null-safely.
    cond = F.col("_task") == F.col("_o_task")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    joined = placed.join(offsets, cond).drop("_o_task", *[f"_o_{g}" for g in group])
    rank = F.col("_before") + (F.col("_row") - F.col("_first")) + 1
    return (
        joined.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= F.lit(n))
        .drop("_task", "_row", "_first", "_before")
    )


def by_count(count: str = "occurrences", key: str = "word") -> list[Column]:
    """Most frequent first; equal counts by key ascending (code point order)."""
    return [F.col(count).desc(), F.col(key).asc()]


def by_length(key: str, length: str = "length") -> list[Column]:
    """Longest first; equal lengths in descending UTF-16 code-unit order."""
    return [F.col(length).desc(), T.utf16_key(key).desc()]
