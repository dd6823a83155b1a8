"""The corpus's result tables, published to the catalog as one version.

A run first stores the lines it accepts, with the file listing and the plays, as a
corpus of its own. All tables are built from that, even if the source changes
meanwhile. They are registered in a database of their own, which readers only learn
of once the newest version of a :class:`~quire.sinks.versions.VersionedStore` names
it. So a reader sees the tables of one run, and a run that fails changes nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.plans import files, markers, plays, sentences, summary, words
from quire.session import work_dir
from quire.sinks.versions import VersionedStore
from quire.sources.tables import listing, read_table, script_lines

# Each table with the function that builds it and the column that sums it up.
TABLES = {
    "word_frequency_table": (words.word_frequency_table, "occurrences"),
    "corpus_sentences": (sentences.corpus_sentences, "length"),
    "character_stats": (plays.character_stats, "words"),
    "play_summary": (summary.play_summary, "words"),
    "structure_counters": (markers.structure_counters, "total"),
}


def accepted_lines(spark: SparkSession, data_dir: str, glob: str = T.DEFAULT_GLOB) -> DataFrame:
    """The readable lines of accepted files, under the paths of the listing:
    ``file_id, path, line_id, line_no, text``."""
    accepted = listing(spark, data_dir).select("file_id", "path").join(files.accepted_files(spark, data_dir, glob), "file_id", "left_semi")
    lines = script_lines(spark, data_dir, ["file_id", "line_id", "line_no", "text"]).where(F.col("text").isNotNull())
    return lines.join(accepted, "file_id").select("file_id", "path", "line_id", "line_no", "text")


def publish_catalog(spark: SparkSession, data_dir: str, root: str, name: str = "corpus", glob: str = T.DEFAULT_GLOB) -> str:
    """Build all tables and publish them together; returns their database.

    The database also has ``rejected_files`` and ``undecodable_lines``, which the
    other tables leave out. Databases of earlier runs stay for readers that still
    use them.
    """
    store = VersionedStore(spark, root)
    version, _ = store.current()
    run = uuid.uuid4().hex
    corpus = f"{store.root}/corpus/{run}"
    inputs = {
        "script_lines": accepted_lines(spark, data_dir, glob),
        "corpus_files": read_table(spark, data_dir, "corpus_files"),
        "plays": read_table(spark, data_dir, "plays"),
    }
    for table, df in inputs.items():
        df.write.parquet(f"{corpus}/{table}.parquet")
    results = {table: build(spark, corpus, glob=glob) for table, (build, _) in TABLES.items()}
    results["rejected_files"] = files.rejected_files(spark, data_dir, glob)
    results["undecodable_lines"] = files.undecodable_lines(spark, data_dir, glob)
    folders = {table: store.write(df, table) for table, df in results.items()}
    database = f"{name}_{run}"
    spark.sql(f"CREATE DATABASE {database}")
    for table, folder in folders.items():
        spark.catalog.createTable(f"{database}.{table}", f"{store.root}/{folder}", "parquet", results[table].schema)
    store.show({"database": database, "tables": folders}, after=version)
    return database


def current_database(spark: SparkSession, root: str) -> str | None:
    """The database with the tables published last below ``root``; None before."""
    return VersionedStore(spark, root).current()[1].get("database")


def publish_corpus_catalog(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the result tables and return one row for each:
    ``table_name, rows, total``.

    Without ``root`` they are stored in a fresh folder under the checkpoint root.
    """
    root = root or work_dir(spark, "corpus-catalog")
    publish_catalog(spark, data_dir, root)
    database = current_database(spark, root)
    return reduce(DataFrame.unionByName, [
        spark.table(f"{database}.{table}").agg(
            F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(column), F.lit(0)).cast("long").alias("total")
        )
        for table, (_, column) in TABLES.items()
    ])


_RESULTS_SQL = {
    "word_frequency_table": words.WORD_FREQUENCY_TABLE_SQL,
    "corpus_sentences": sentences.CORPUS_SENTENCES_ORACLE_SQL,
    "character_stats": plays.CHARACTER_STATS_SQL,
    "play_summary": summary.PLAY_SUMMARY_SQL,
    "structure_counters": markers.STRUCTURE_COUNTERS_SQL,
}
PUBLISH_CORPUS_CATALOG_SQL = r"""WITH accepted AS (
  SELECT DISTINCT file_id, path FROM corpus_files
  WHERE regexp_full_match(path, '(?s:.*)/[^/]*_characters/[^/]*') AND (encoding IS NULL OR lower(trim(encoding)) = 'utf-8')
),
script_lines AS (
  SELECT l.line_id, l.file_id, a.path, l.line_no, l.text FROM main.script_lines l JOIN accepted a USING (file_id) WHERE l.text IS NOT NULL
)
""" + "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*)::BIGINT AS rows, coalesce(sum({TABLES[table][1]}), 0)::BIGINT AS total FROM ({sql})"
    for table, sql in _RESULTS_SQL.items()
)
