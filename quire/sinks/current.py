"""Reports of many runs, and which one is current in each output folder.

A run's report is written once, straight to its place below its output folder.
It counts as published when the newest version of a
:class:`~quire.sinks.versions.VersionedStore` lists its run, so publishing moves
and copies nothing, on object stores too, and a report that was only partly
written is never found. Earlier reports stay where they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import stored
from quire.sinks.versions import VersionedStore

# ``folder`` is null for a run whose report has no rows.
RUNS = "out_dir string, request_id long, requested_at timestamp, version long, folder string"
REPORT = "rank int, item string, value long"
# A report's fields may hold the separator, quotes and backslashes.
FORMAT = {"sep": "|", "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Lists of runs that are kept apart before they are written as one.
APART = 20


def published_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every published run: ``out_dir, request_id, requested_at, version, folder``."""
    store = VersionedStore(spark, root)
    return store.read(store.current()[1].get("runs", []), RUNS)


def unpublished(requests: DataFrame, root: str) -> DataFrame:
    """The ``requests`` that have no published run below ``root``."""
    return requests.join(published_runs(requests.sparkSession, root).select("request_id"), "request_id", "left_anti")


def publish_reports(runs: DataFrame, rows: DataFrame, root: str) -> int:
    """Publish the reports of ``runs`` together; returns the version.

    ``runs`` has ``request_id, requested_at, out_dir``, ``rows`` has
    ``request_id, rank, item, value``. Runs that are published already are left
    out. All reports of one output folder are written by one Spark job, below
    ``<root>/<out_dir>reports/``, in one folder per run.
    """
    spark = runs.sparkSession
    store = VersionedStore(spark, root)
    version, content = store.current()
    new = stored(unpublished(runs, root).select("request_id", "requested_at", "out_dir"), "new-runs")
    rows = stored(rows.join(new.select("request_id", "out_dir"), "request_id"), "new-reports")
    folders = []
    for (out_dir,) in new.select("out_dir").distinct().toLocalIterator():
        folder = f"{out_dir}reports/{uuid.uuid4().hex}"
        # By range, so that a very long report is written by several tasks.
        own = rows.where(F.col("out_dir") == out_dir).repartitionByRange("request_id", "rank")
        (
            own.sortWithinPartitions("request_id", "rank").select("request_id", "rank", "item", "value")
            .write.partitionBy("request_id").options(**FORMAT).csv(f"{root}/{folder}")
        )
        folders.append((out_dir, folder))
    if not folders:
        return version
    filled = rows.select("request_id", F.lit(True).alias("filled")).distinct()
    place = F.concat("written", F.lit("/request_id="), F.col("request_id").cast("string"))
    listed = new.join(spark.createDataFrame(folders, "out_dir string, written string"), "out_dir").join(filled, "request_id", "left").select(
        "out_dir", "request_id", "requested_at", F.lit(version + 1).cast("long").alias("version"), F.when(F.col("filled"), place).alias("folder")
    )
    before = content.get("runs", [])
    if len(before) >= APART:
        listed, before = store.read(before, RUNS).unionByName(listed), []
    return store.show({"runs": [*before, store.write(listed, "runs")]}, after=version)


def current_reports(spark: SparkSession, root: str) -> DataFrame:
    """The report published last in each output folder:
    ``out_dir, rank, request_id, item, value``; no rows if it is empty."""
    latest = F.max_by(F.struct("request_id", "folder"), F.struct("version", "requested_at", "request_id"))
    runs = published_runs(spark, root).groupBy("out_dir").agg(latest.alias("run")).select("out_dir", "run.*")
    runs = runs.where(F.col("folder").isNotNull()).collect()  # one row per output folder
    if not runs:
        return spark.createDataFrame([], "out_dir string, rank int, request_id long, item string, value long")
    reports = spark.read.schema(REPORT).options(**FORMAT).csv([f"{root}/{run['folder']}" for run in runs])
    request = F.regexp_extract("_metadata.file_path", r"/request_id=(-?\d+)/[^/]*$", 1).cast("long")
    owners = spark.createDataFrame([(run["out_dir"], run["request_id"]) for run in runs], "out_dir string, request_id long")
    # An item is never null; the reader takes an empty one for null.
    item = F.coalesce("item", F.lit("")).alias("item")
    return reports.withColumn("request_id", request).join(owners, "request_id").select("out_dir", "rank", "request_id", item, "value")
