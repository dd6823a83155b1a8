"""The four corpus jobs end to end, and the jobs that keep stored tables.

``run_job`` computes one job on the corpus a glob selects and publishes its
report the way the jobs' users expect: pipe-delimited with a header, staged
under the tmp prefix, then moved to ``<out><job>/<run id>/``. The counters
job renders ``LABEL: total`` lines and writes them where the caller asks.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.functions.tasks import log_rows
from quire.plans import file_jobs, markers, requests, sentences, summary, words
from quire.plans.words import CORPUS_WORDS_SQL
from quire.session import checkpoint_root, stored, work_dir
from quire.sinks import current, reports
from quire.sinks.tables import update_word_counts, write_table
from quire.sources.tables import read_table

log = logging.getLogger("quire.jobs")

RANKED_JOBS = {
    "MostCommonWordsJob": (words.most_common_words, ["word", "occurrences"]),
    "LongestWordsJob": (words.longest_words, ["word", "length"]),
    "LongestSentencesJob": (sentences.longest_sentences, ["sentence", "length"]),
}
RANKED_JOBS_ON_FILES = {
    "MostCommonWordsJob": file_jobs.most_common_words,
    "LongestWordsJob": file_jobs.longest_words,
    "LongestSentencesJob": file_jobs.longest_sentences,
}
COUNTERS_JOB = "CalculateExtraCounters"


def counter_lines(counters: DataFrame) -> DataFrame:
    """``line_no, line`` rows ``LABEL: total`` in ACTS, SCENES, SPEECHES order."""
    order = F.when(F.col("counter") == "ACTS", 1).when(F.col("counter") == "SCENES", 2).otherwise(3)
    return counters.select(
        order.alias("line_no"), F.concat(F.col("counter"), F.lit(": "), F.col("total").cast("string")).alias("line")
    )


def run_job(
    spark: SparkSession,
    data_dir: str,
    job: str,
    out_prefix: str,
    tmp_prefix: str,
    n: int = 5,
    glob: str = T.DEFAULT_GLOB,
    run_id: int | None = None,
    from_files: bool = False,
) -> list[str]:
    """Run one job and publish its report; returns the written paths.

    ``data_dir`` holds the corpus tables or, with ``from_files``, the folder
    tree of text files itself.
    """
    # The result is computed once and kept under the checkpoint folder: it is
    # both logged and written.
    checkpoint_root(spark)
    if job == COUNTERS_JOB:
        lines = counter_lines((file_jobs if from_files else markers).structure_counters(spark, data_dir, glob)).checkpoint()
        lines.orderBy("line_no").foreachPartition(log_rows(["line"], ""))
        run_id = reports.run_id_now() if run_id is None else run_id
        folder = f"{reports.with_slash(out_prefix)}{job}/{run_id}"
        reports.write_lines(lines, folder)
        return [folder]
    if job not in RANKED_JOBS:
        raise ValueError(f"unknown job {job!r}")
    build, columns = RANKED_JOBS[job]
    build = RANKED_JOBS_ON_FILES[job] if from_files else build
    ranked = build(spark, data_dir, n, glob).checkpoint()
    ranked.orderBy("rank").foreachPartition(log_rows(columns, "|"))
    return reports.publish_run(ranked, out_prefix, job, tmp_prefix, run_id=run_id, columns=columns)


def publish_word_frequency_table(spark: SparkSession, data_dir: str, path: str, name: str = "word_frequency") -> DataFrame:
    """Store the full word-frequency table as Parquet and as catalog table
    ``name``, replacing the previous version as a whole."""
    write_table(words.word_frequency_table(spark, data_dir), path, name)
    return spark.table(name)


def publish_play_summary(spark: SparkSession, data_dir: str, path: str, name: str = "play_summary") -> DataFrame:
    """Store the per-play summary as Parquet and as catalog table ``name``."""
    write_table(summary.play_summary(spark, data_dir), path, name)
    return spark.table(name)


def incremental_word_counts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Word counts kept current by merging the listing's day batches once.

    Without ``store`` a fresh store is made under the checkpoint root.
    """
    return update_word_counts(spark, data_dir, store or work_dir(spark, "incremental_word_counts"))


def publish_requests(spark: SparkSession, data_dir: str, root: str, run_id: int | None = None) -> DataFrame:
    """Run every request and write each ``ok`` request's report under
    ``<root>/<out_dir><run id>/``, staged under its tmp prefix; returns one
    row per request with whether it ran and its status.

    All reports are computed by one distributed job and written partitioned
    by request; the per-request files are then moved to their folders.
    """
    run_id = reports.run_id_now() if run_id is None else run_id
    resolved = requests.resolve_job_requests(spark, data_dir)
    checkpoint_root(spark)
    results = requests.run_requests(spark, data_dir, resolved).join(
        resolved.select("request_id", "job_name", "tmp_prefix"), "request_id"
    ).checkpoint()
    root = reports.with_slash(root)
    ok = resolved.where(F.col("status") == "ok").select("request_id", "job_name", "out_dir", "tmp_prefix").collect()
    for tmp, job in sorted({(r["tmp_prefix"], r["job_name"]) for r in ok}):
        staging = f"{root}{tmp}requests-{job}-{run_id}"
        own = results.where((F.col("tmp_prefix") == tmp) & (F.col("job_name") == job))
        own = own.repartition("request_id").sortWithinPartitions("request_id", "rank")
        if job == COUNTERS_JOB:
            header, ext = "", ".txt"
            lines = own.select("request_id", F.concat("item", F.lit(": "), F.col("value").cast("string")).alias("line"))
            lines.write.partitionBy("request_id").text(staging)
        else:
            item, value = RANKED_JOBS[job][1]
            header, ext = f"{item}|{value}\n", ".csv"
            rows = own.select("request_id", F.col("item").alias(item), F.col("value").alias(value))
            rows.write.partitionBy("request_id").option("sep", "|").option("header", True).csv(staging)
        fs = reports._Fs(spark, staging)
        for r in (r for r in ok if (r["tmp_prefix"], r["job_name"]) == (tmp, job)):
            folder = f"{staging}/request_id={r['request_id']}"
            target = f"{root}{r['out_dir']}{run_id}/request-{r['request_id']}"
            if not fs.fs.exists(fs.path(folder)):
                # An empty corpus still gets its report: the header alone.
                out = fs.fs.create(fs.path(f"{target}/{job}_0-of-1.csv"), True)
                out.writeBytes(header)
                out.close()
                continue
            parts = fs.parts(folder, ext)
            for i, part in enumerate(parts):
                fs.move(part, f"{target}/{job}_{i}-of-{len(parts)}.csv")
        fs.remove_tree(staging)
    return resolved.select(
        "request_id", "job_name", "status", (F.col("status") == "ok").alias("ran"), F.lit(run_id).alias("run_id")
    )


def publish_current_reports(spark: SparkSession, data_dir: str, root: str) -> int:
    """Run the ``ok`` requests that have no published report below ``root`` yet and
    publish theirs together; returns the version that readers then see."""
    asked = read_table(spark, data_dir, "job_requests")
    resolved = requests.resolve_requests(asked).where(F.col("status") == "ok")
    new = stored(current.unpublished(resolved.join(asked.select("request_id", "requested_at"), "request_id"), root), "requests")
    return current.publish_reports(new, requests.run_requests(spark, data_dir, new), root)


def current_reports(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish every requested run's report and return the current one of each
    output folder: ``out_dir, rank, request_id, item, value``.

    Without ``root`` the output folders lie in a fresh folder under the
    checkpoint root.
    """
    root = root or work_dir(spark, "current-reports")
    publish_current_reports(spark, data_dir, root)
    return current.current_reports(spark, root)


# DuckDB SQL for the final state of the incremental store: every listed
# file's corpus words, and the latest UTC day of a file using each word.
INCREMENTAL_WORD_COUNTS_SQL = "WITH " + CORPUS_WORDS_SQL + """,
f AS (SELECT file_id, CAST(timezone('UTC', any_value(modified_at)) AS DATE) AS day FROM corpus_files GROUP BY file_id)
SELECT word, count(*)::BIGINT AS occurrences, max(day) AS last_day FROM words JOIN f USING (file_id) GROUP BY word"""
