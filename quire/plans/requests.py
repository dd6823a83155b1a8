"""Job requests: validate raw run parameters, run every valid request, and
render the jobs' report lines.

A request names one of the four jobs, a result size N typed as text, a corpus
glob and output/staging prefixes. Resolution reproduces how the jobs read
their parameters: N must be an optionally signed run of decimal digits that
fits a 32-bit integer, and anything else falls back to 5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from quire.functions import text as T
from quire.functions.tasks import parse_n_series
from quire.functions.glob import glob_regex_column
from quire.operators.markers import COLUMNS, marker_sums
from quire.operators.ranking import MANY, by_count, by_length, top_n_per_group
from quire.operators.sentences import file_sentences
from quire.operators.words import explode_words, word_counts
from quire.plans.markers import structure_counters
from quire.plans.sentences import longest_sentences
from quire.plans.words import longest_words, most_common_words
from quire.session import checkpoint_root, stored
from quire.sources.tables import read_table, script_lines

# The job names a request may use, exactly as written.
JOBS = ("MostCommonWordsJob", "LongestWordsJob", "LongestSentencesJob", "CalculateExtraCounters")
DEFAULT_OUT = "out/"
DEFAULT_TMP = "tmp/"

_parse_n_udf = F.pandas_udf(parse_n_series, IntegerType())


def _with_slash(c):
    return F.when(c.endswith("/"), c).otherwise(F.concat(c, F.lit("/")))


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Resolve raw requests: ``request_id, job_name, status, n,
    search_pattern, out_dir, tmp_prefix``."""
    n = _parse_n_udf(F.col("max_output_lines"))
    known = F.coalesce(F.col("job_name").isin(*JOBS), F.lit(False))
    status = F.when(~known, F.lit("unknown_job")).when(n < 0, F.lit("negative_n")).otherwise(F.lit("ok"))
    resolved = requests.select(
        "request_id", "job_name", status.alias("status"), n.alias("_n"), "search_pattern", "out_prefix", "tmp_prefix"
    )
    ok = F.col("status") == "ok"
    return resolved.select(
        "request_id",
        "job_name",
        "status",
        F.when(ok, F.col("_n")).cast("int").alias("n"),
        F.coalesce("search_pattern", F.lit(T.DEFAULT_GLOB)).alias("search_pattern"),
        F.when(
            ok, F.concat(_with_slash(F.coalesce("out_prefix", F.lit(DEFAULT_OUT))), F.col("job_name"), F.lit("/"))
        ).alias("out_dir"),
        _with_slash(F.coalesce("tmp_prefix", F.lit(DEFAULT_TMP))).alias("tmp_prefix"),
    )


def resolve_job_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with its status and resolved parameters."""
    return resolve_requests(read_table(spark, data_dir, "job_requests"))


def _file_groups(lines: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``path, group`` and ``group, job_name, search_pattern``: files that the same
    jobs and globs ask for form one group.

    Every distinct path is tried against every distinct glob.
    """
    globs = requests.select("search_pattern").distinct()
    globs = globs.withColumn("regex", glob_regex_column(F.col("search_pattern")))
    found = lines.select("path").distinct().join(globs, F.regexp_like("path", F.col("regex"))).drop("regex")
    found = found.join(requests.select("job_name", "search_pattern").distinct(), "search_pattern")
    asked = F.sort_array(F.collect_set(F.struct("job_name", "search_pattern"))).alias("asked")
    files = stored(found.groupBy("path").agg(asked), "requested-files")
    groups = stored(files.select("asked").distinct().withColumn("group", F.monotonically_increasing_id()), "file-groups")
    return stored(files.join(groups, "asked").select("path", "group"), "grouped-files"), groups.select("group", F.inline("asked"))


def run_requests(spark: SparkSession, data_dir: str, resolved: DataFrame) -> DataFrame:
    """Results of every ``ok`` request: ``request_id, rank, item, value``.

    Words, sentences and markers are worked out once per group of files that the
    same requests ask for, however many globs select it. Each glob's result is put
    together from those of its groups and ranked up to the largest N asked for;
    then every request keeps its own first N rows.
    """
    checkpoint_root(spark)
    ok = resolved.where(F.col("status") == "ok").select("request_id", "job_name", "n", "search_pattern")
    limits = {r["job_name"]: r["n"] for r in ok.groupBy("job_name").agg(F.max("n").alias("n")).collect()}
    lines = script_lines(spark, data_dir)
    files, asked = _file_groups(lines, ok)

    def lines_of(*jobs: str) -> DataFrame:
        groups = asked.where(F.col("job_name").isin(*jobs)).select("group").distinct()
        return lines.join(files.join(F.broadcast(groups), "group"), "path")

    def per_glob(job: str, rows: DataFrame) -> DataFrame:
        return rows.join(asked.where(F.col("job_name") == job).select("group", "search_pattern"), "group").drop("group")

    def first_of_groups(job: str, rows: DataFrame, order: list) -> DataFrame:
        # No other rows can be among the first N of a glob.
        n = limits.get(job, 0)
        return rows if n >= MANY else top_n_per_group(rows, ["group"], n, order).drop("rank")

    def ranked(job: str, rows: DataFrame, item: str, value: str, order: list) -> DataFrame:
        n = limits.get(job, 0)
        top = top_n_per_group(rows, ["search_pattern"], n, order, spread=n >= MANY)
        return top.select(F.lit(job).alias("job_name"), "search_pattern", "rank", F.col(item).alias("item"), F.col(value).alias("value"))

    common, longest, sentence, counters = JOBS
    counts = stored(word_counts(explode_words(lines_of(common, longest), keep=["group"]), by=["group"]), "group-words")
    by_word = per_glob(common, counts).groupBy("search_pattern", "word").agg(F.sum("occurrences").alias("occurrences"))
    words = first_of_groups(longest, counts.select("group", "word", T.utf16_length("word").alias("length")), by_length("word"))
    sentences = file_sentences(lines_of(sentence).drop("group")).select("path", "sentence", "length").join(files, "path").drop("path")
    sentences = first_of_groups(sentence, sentences, by_length("sentence"))
    sums = per_glob(counters, marker_sums(lines_of(counters), by=["group"])).groupBy("search_pattern").agg(
        *[F.sum(name).alias(name) for name, _ in COLUMNS]
    )
    totals = F.array(*[
        F.struct(F.lit(i).alias("rank"), F.lit(label).alias("item"), F.col(name).alias("value"))
        for i, ((label, _), (name, _)) in enumerate(zip(T.MARKERS, COLUMNS), 1)
    ])
    found = (
        ranked(common, by_word, "word", "occurrences", by_count())
        .unionByName(ranked(longest, per_glob(longest, words).distinct(), "word", "length", by_length("word")))
        .unionByName(ranked(sentence, per_glob(sentence, sentences), "sentence", "length", by_length("sentence")))
        .unionByName(sums.select(F.lit(counters).alias("job_name"), "search_pattern", F.inline(totals)))
    )
    own = ok.join(found, ["job_name", "search_pattern"]).where((F.col("job_name") == counters) | (F.col("rank") <= F.col("n")))
    return own.select("request_id", F.col("rank").cast("int"), "item", F.col("value").cast("long"))


def run_job_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every valid request on the corpus its own glob selects."""
    return run_requests(spark, data_dir, resolve_job_requests(spark, data_dir))


def report_lines(
    words: DataFrame, longest: DataFrame, sentences: DataFrame, counters: DataFrame
) -> DataFrame:
    """Plain report lines of the four jobs: ``job, line_no, line``.

    Ranked jobs give a header, then ``text|number`` per row in rank order,
    unquoted; counters give ``LABEL: total`` without a header.
    """
    def ranked(job: str, header: str, df: DataFrame, item: str, value: str) -> DataFrame:
        head = df.sparkSession.range(1).select(
            F.lit(job).alias("job"), F.lit(1).alias("line_no"), F.lit(header).alias("line")
        )
        body = df.select(
            F.lit(job).alias("job"),
            (F.col("rank") + 1).cast("int").alias("line_no"),
            F.concat(F.col(item), F.lit("|"), F.col(value).cast("string")).alias("line"),
        )
        return head.unionByName(body)

    order = F.when(F.col("counter") == "ACTS", 1).when(F.col("counter") == "SCENES", 2).otherwise(3)
    counter_lines = counters.select(
        F.lit("CalculateExtraCounters").alias("job"),
        order.cast("int").alias("line_no"),
        F.concat(F.col("counter"), F.lit(": "), F.col("total").cast("string")).alias("line"),
    )
    return (
        ranked("MostCommonWordsJob", "word|occurrences", words, "word", "occurrences")
        .unionByName(ranked("LongestWordsJob", "word|length", longest, "word", "length"))
        .unionByName(ranked("LongestSentencesJob", "sentence|length", sentences, "sentence", "length"))
        .unionByName(counter_lines)
    )


def job_report_lines(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Report lines of the four jobs on the default corpus with N = ``n``."""
    return report_lines(
        most_common_words(spark, data_dir, n),
        longest_words(spark, data_dir, n),
        longest_sentences(spark, data_dir, n),
        structure_counters(spark, data_dir),
    )
