"""Stored tables: Parquet outputs, catalog registration and quarantines.

Every writer replaces its previous output as a whole (overwrite), so a rerun
never adds to an earlier run. The incremental word-count store instead keeps
numbered versions and a ledger of merged files, so that batches are merged
exactly once across reruns and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.plans import files as file_plans
from quire.sources.tables import corpus_lines, read_table
from quire.operators.words import explode_words


def write_table(df: DataFrame, path: str, name: str | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there, and
    register it as a catalog table ``name`` (queryable with SQL)."""
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if name:
        writer.saveAsTable(name)
    else:
        writer.save()


def ingest_to_tables(spark: SparkSession, data_dir: str, out: str, glob: str = T.DEFAULT_GLOB) -> None:
    """Load accepted dialogue files into ``out/lines``; rejected files go to
    ``out/rejected_files`` and null-text lines to ``out/undecodable_lines``."""
    write_table(file_plans.ingest_corpus_files(spark, data_dir, glob), f"{out}/lines")
    write_table(file_plans.rejected_files(spark, data_dir, glob), f"{out}/rejected_files")
    write_table(file_plans.undecodable_lines(spark, data_dir, glob), f"{out}/undecodable_lines")


def quarantine_invalid_files(spark: SparkSession, data_dir: str, out: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Write the listed files that have issues to ``out`` and return them."""
    bad = file_plans.validate_corpus_files(spark, data_dir, glob).where(F.size("issues") > 0)
    write_table(bad, out)
    return spark.read.parquet(out)


class InconsistentLines(RuntimeError):
    """Script lines disagree with the file listing."""


def check_line_files(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Stop before per-file statistics when lines and listing disagree.

    With ``quarantine`` the offending (file, path) pairs are written there
    and returned; without it the run fails with :class:`InconsistentLines`.
    """
    bad = file_plans.line_file_consistency(spark, data_dir)
    if quarantine:
        write_table(bad, quarantine)
        return spark.read.parquet(quarantine)
    found = bad.limit(5).collect()
    if found:
        raise InconsistentLines(f"script lines disagree with the listing, e.g. {found}")
    return bad


# Incremental word counts ----------------------------------------------------

COUNTS_SCHEMA = "word string, occurrences long, last_day date"
LEDGER_SCHEMA = "file_id long, day date"


def _versions(spark: SparkSession, store: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(store)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for s in fs.listStatus(root):
        name = s.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_COMMITTED")):
            found.append(int(name[2:]))
    return sorted(found)


def _commit(spark: SparkSession, folder: str) -> None:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(folder, "_COMMITTED")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()


def read_store(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """The committed word counts and ledger of merged files (latest version)."""
    versions = _versions(spark, store)
    if not versions:
        return spark.createDataFrame([], COUNTS_SCHEMA), spark.createDataFrame([], LEDGER_SCHEMA)
    v = f"{store}/v={versions[-1]}"
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{v}/counts"), spark.read.schema(LEDGER_SCHEMA).parquet(f"{v}/ledger")


def pending_days(spark: SparkSession, data_dir: str, store: str) -> list:
    """UTC days of listed files not yet merged, oldest first."""
    _, ledger = read_store(spark, store)
    listed = read_table(spark, data_dir, "corpus_files", ["file_id", "modified_at"]).dropDuplicates(["file_id"])
    todo = listed.join(ledger, "file_id", "left_anti")
    days = todo.select(T.utc_date("modified_at").alias("day")).distinct().orderBy("day").collect()
    return [r["day"] for r in days]


def merge_days(spark: SparkSession, data_dir: str, store: str, days: list, glob: str = T.DEFAULT_GLOB) -> int:
    """Merge the files of ``days`` that are not in the ledger into the store.

    The day batches are merged together in one pass: per word, the batch
    occurrences are added and ``last_day`` becomes the latest day the word
    occurred in. The counts and the ledger (now including the merged files)
    are written as a new version, which only becomes visible once committed;
    a run stopped before its commit leaves the previous version in force.
    Returns the new version number.
    """
    counts, ledger = read_store(spark, store)
    listed = read_table(spark, data_dir, "corpus_files", ["file_id", "modified_at"]).dropDuplicates(["file_id"])
    batch = (
        listed.withColumn("day", T.utc_date("modified_at"))
        .where(F.col("day").isin(days))
        .join(ledger, "file_id", "left_anti")
        .select("file_id", "day")
    )
    lines = corpus_lines(spark, data_dir, glob, ["file_id", "text"]).join(batch, "file_id", "inner")
    added = explode_words(lines, keep=["day"]).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.max("day").alias("day")
    )
    merged = (
        counts.join(added, "word", "full_outer")
        .select(
            "word",
            (F.coalesce("occurrences", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("long").alias("occurrences"),
            F.greatest("last_day", "day").alias("last_day"),
        )
    )
    versions = _versions(spark, store)
    version = (versions[-1] + 1) if versions else 1
    folder = f"{store}/v={version}"
    merged.write.mode("overwrite").parquet(f"{folder}/counts")
    ledger.unionByName(batch).write.mode("overwrite").parquet(f"{folder}/ledger")
    _commit(spark, folder)
    return version


def update_word_counts(spark: SparkSession, data_dir: str, store: str, days_per_run: int | None = None,
                       glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """Bring the stored word counts up to date with the listing.

    Pending days are merged oldest first, ``days_per_run`` at a time (all at
    once by default); files already in the ledger are skipped, so running
    again, or after a stop at any point, gives the same table.
    """
    days = pending_days(spark, data_dir, store)
    step = days_per_run or max(len(days), 1)
    for i in range(0, len(days), step):
        merge_days(spark, data_dir, store, days[i : i + step], glob)
    return read_store(spark, store)[0]
