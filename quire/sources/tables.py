"""The corpus as tables: file listing, script lines, plays, stream, requests.

All readers take the folder that holds the Parquet tables as an argument and
select only the columns a job needs, so the scan reads no other column.

The corpus of a job is the set of ``script_lines`` rows whose path matches
the job's glob (default: per-character dialogue files). A file is a
``file_id``; its play and character come from the listing, which may list a
file more than once with identical rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.glob import path_matches
from quire.functions.text import DEFAULT_GLOB


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, optionally only some columns."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def script_lines(spark: SparkSession, data_dir: str, columns: Sequence[str] = ("file_id", "line_no", "line_id", "path", "text")) -> DataFrame:
    return read_table(spark, data_dir, "script_lines", columns)


def corpus_lines(
    spark: SparkSession,
    data_dir: str,
    glob: str = DEFAULT_GLOB,
    columns: Sequence[str] = ("file_id", "line_no", "line_id", "path", "text"),
) -> DataFrame:
    """Script lines of the files whose whole path matches ``glob``."""
    cols = list(dict.fromkeys([*columns, "path"]))
    df = read_table(spark, data_dir, "script_lines", cols).where(path_matches("path", glob))
    return df.select(*columns)


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed file (repeated listings are identical copies)."""
    return read_table(spark, data_dir, "corpus_files").dropDuplicates(["file_id"])


def file_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id -> play_id`` for listed files that belong to a play."""
    return (
        read_table(spark, data_dir, "corpus_files", ["file_id", "play_id"])
        .where(F.col("play_id").isNotNull())
        .dropDuplicates(["file_id"])
    )


def plays(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "plays", columns)
