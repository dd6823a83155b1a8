"""Reports: pipe-delimited files published under run or window names.

A report is written by Spark to a staging folder under the tmp prefix, then
each part file is renamed through the Hadoop FileSystem API to its final
name, so a reader never sees a half-written report:

* runs: ``<out><job>/<run id>/<job>_<shard>-of-<n>.<ext>`` (earlier runs stay),
* windows: ``<out><job>/<job>_<start>-<end>_<shard>-of-<n>.<ext>`` with the
  window bounds as UTC ``yyyyMMddHHmmss``.

Ranked results are small (N rows), so they are written as one shard.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def with_slash(prefix: str) -> str:
    return prefix if prefix.endswith("/") else prefix + "/"


def run_id_now() -> int:
    """Run identifier: epoch milliseconds, fixed once on the driver."""
    return int(time.time() * 1000)


class _Fs:
    def __init__(self, spark: SparkSession, path: str):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self.path(path).getFileSystem(self.conf)

    def path(self, p: str):
        return self.jvm.org.apache.hadoop.fs.Path(p)

    def parts(self, folder: str, suffix: str) -> list[str]:
        found = [
            s.getPath().toString()
            for s in self.fs.listStatus(self.path(folder))
            if s.getPath().getName().startswith("part-") and s.getPath().getName().endswith(suffix)
        ]
        return sorted(found)

    def move(self, src: str, dst: str) -> None:
        target = self.path(dst)
        self.fs.mkdirs(target.getParent())
        if self.fs.exists(target):
            self.fs.delete(target, False)
        if not self.fs.rename(self.path(src), target):
            raise OSError(f"could not move {src} to {dst}")

    def remove_tree(self, folder: str) -> None:
        self.fs.delete(self.path(folder), True)


def write_delimited(df: DataFrame, folder: str, shards: int | None = 1) -> None:
    """Write rows as pipe-delimited CSV with a header of the column names.

    Fields holding the separator, quotes or line breaks are quoted (an empty
    string as ``""``), so every row reads back unambiguously. ``shards``
    limits the number of files (one for a ranked report); ``None`` keeps
    one file per partition, for large tables.
    """
    out = df.coalesce(shards) if shards else df
    (
        out.write.mode("overwrite")
        .option("sep", "|")
        .option("header", True)
        .csv(folder)
    )


def publish_run(
    df: DataFrame,
    out_prefix: str,
    job: str,
    tmp_prefix: str,
    run_id: int | None = None,
    ext: str | None = "csv",
    order: Sequence[str] = ("rank",),
    columns: Sequence[str] | None = None,
) -> list[str]:
    """Publish a ranked result as ``<out><job>/<run id>/<job>_<i>-of-<n>.<ext>``.

    Rows are written in ``order`` with only ``columns``; the staging folder
    (made here, under the tmp prefix) is removed afterwards.
    """
    spark = df.sparkSession
    run_id = run_id_now() if run_id is None else run_id
    staging = f"{with_slash(tmp_prefix)}{job}-{run_id}-{uuid.uuid4().hex[:8]}"
    cols = list(columns) if columns else [c for c in df.columns if c not in order]
    write_delimited(df.orderBy(*order).select(*cols), staging)
    fs = _Fs(spark, staging)
    parts = fs.parts(staging, ".csv")
    suffix = f".{ext.lower()}" if ext else ""
    final = []
    for i, part in enumerate(parts):
        dst = f"{with_slash(out_prefix)}{job}/{run_id}/{job}_{i}-of-{len(parts)}{suffix}"
        fs.move(part, dst)
        final.append(dst)
    fs.remove_tree(staging)
    return final


def window_label(c: str, session_zone: str = "UTC"):
    return F.date_format(F.to_utc_timestamp(F.col(c), session_zone), "yyyyMMddHHmmss")


def publish_windows(
    lines: DataFrame,
    out_prefix: str,
    job: str,
    tmp_prefix: str,
    ext: str | None = "csv",
) -> DataFrame:
    """Write one file per window from ``window_start, window_end, line_no,
    line`` rows and name it by the window's bounds.

    Each window's lines go to one task (a window's report is small), are
    sorted by ``line_no`` and written as plain text; the files are then moved
    to ``<out><job>/<job>_<start>-<end>_0-of-1.<ext>``. Returns one row per
    file: ``window_start, path``.
    """
    spark = lines.sparkSession
    staging = f"{with_slash(tmp_prefix)}{job}-windows-{uuid.uuid4().hex[:8]}"
    zone = spark.conf.get("spark.sql.session.timeZone")
    labelled = lines.withColumn(
        "_name", F.concat(window_label("window_start", zone), F.lit("-"), window_label("window_end", zone))
    )
    (
        labelled.repartition("_name")
        .sortWithinPartitions("_name", "line_no")
        .select("_name", "line")
        .write.mode("overwrite")
        .partitionBy("_name")
        .text(staging)
    )
    names = labelled.select("_name", "window_start").distinct().collect()
    fs = _Fs(spark, staging)
    suffix = f".{ext.lower()}" if ext else ""
    rows = []
    for r in names:
        parts = fs.parts(f"{staging}/_name={r['_name']}", ".txt")
        for i, part in enumerate(parts):
            dst = f"{with_slash(out_prefix)}{job}/{job}_{r['_name']}_{i}-of-{len(parts)}{suffix}"
            fs.move(part, dst)
            rows.append((r["window_start"], dst))
    fs.remove_tree(staging)
    return spark.createDataFrame(rows, "window_start timestamp, path string")


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write ``line`` rows, in ``line_no`` order, as one plain-text file."""
    lines.orderBy("line_no").select("line").coalesce(1).write.mode("overwrite").text(folder)
