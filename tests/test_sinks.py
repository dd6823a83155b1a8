"""Published reports, stored tables and the incremental store."""

import glob as globmod
import os
import re

from pyspark.sql import functions as F

from quire.plans import jobs, words
from quire.sinks import reports
from quire.sinks.tables import merge_days, pending_days, read_store, update_word_counts, write_table


def test_publish_run_layout_and_round_trip(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    out, tmp = os.path.join(scratch, "out"), os.path.join(scratch, "tmp")
    first = jobs.run_job(spark, d, "MostCommonWordsJob", out, tmp, n=5, run_id=1700000000000)
    second = jobs.run_job(spark, d, "MostCommonWordsJob", out + "/", tmp, n=5, run_id=1700000000001)
    assert first == [f"{out}/MostCommonWordsJob/1700000000000/MostCommonWordsJob_0-of-1.csv"]
    assert os.path.exists(first[0]) and os.path.exists(second[0])
    with open(first[0]) as fh:
        text = fh.read().splitlines()
    assert text[0] == "word|occurrences"
    expected = [f"{r['word']}|{r['occurrences']}" for r in words.most_common_words(spark, d).orderBy("rank").collect()]
    assert text[1:] == expected
    assert not globmod.glob(os.path.join(tmp, "*"))


def test_sentence_report_quotes_pipes(spark, scratch):
    df = spark.createDataFrame([(1, "a|b", 3), (2, "plain", 5)], "rank int, sentence string, length long")
    path = reports.publish_run(df, scratch + "/out", "LongestSentencesJob", scratch + "/tmp", run_id=7, columns=["sentence", "length"])[0]
    back = spark.read.option("sep", "|").option("header", True).csv(path).collect()
    assert [(r["sentence"], r["length"]) for r in back] == [("a|b", "3"), ("plain", "5")]


def test_publish_windows_names_files_by_bounds(spark, scratch):
    rows = [("2026-03-02 14:00:00", "2026-03-02 15:00:00", 0, "word|occurrences"),
            ("2026-03-02 14:00:00", "2026-03-02 15:00:00", 1, "the|3")]
    df = spark.createDataFrame(rows, "ws string, we string, line_no int, line string").select(
        F.to_timestamp("ws").alias("window_start"), F.to_timestamp("we").alias("window_end"), "line_no", "line"
    )
    files = reports.publish_windows(df, scratch + "/out/", "MostCommonWordsJob", scratch + "/tmp/").collect()
    assert len(files) == 1
    assert files[0]["path"].endswith("MostCommonWordsJob/MostCommonWordsJob_20260302140000-20260302150000_0-of-1.csv")
    with open(files[0]["path"]) as fh:
        assert fh.read().splitlines() == ["word|occurrences", "the|3"]


def test_counters_report_lines(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.01")
    folder = jobs.run_job(spark, d, "CalculateExtraCounters", scratch + "/out", scratch + "/tmp", run_id=5)[0]
    lines = spark.read.text(folder).collect()
    assert [re.match(r"(\w+): \d+$", r["value"]).group(1) for r in lines] == ["ACTS", "SCENES", "SPEECHES"]


def test_catalog_table_replaces_previous_version(spark, scratch):
    path = scratch + "/freq"
    write_table(spark.createDataFrame([("a", 1)], "word string, occurrences long"), path, "freq_test")
    write_table(spark.createDataFrame([("b", 2)], "word string, occurrences long"), path, "freq_test")
    assert [tuple(r) for r in spark.sql("SELECT * FROM freq_test").collect()] == [("b", 2)]


def test_incremental_counts_rerun_and_restart(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    once = update_word_counts(spark, d, scratch + "/a")
    want = sorted(tuple(r) for r in once.collect())
    # Day by day, with a repeated merge of the same days in the middle.
    store = scratch + "/b"
    days = pending_days(spark, d, store)
    merge_days(spark, d, store, days[:3])
    merge_days(spark, d, store, days[:3])
    update_word_counts(spark, d, store, days_per_run=5)
    update_word_counts(spark, d, store)
    counts, ledger = read_store(spark, store)
    assert sorted(tuple(r) for r in counts.collect()) == want
    assert ledger.count() == ledger.select("file_id").distinct().count()
    total = words.word_counts(spark, d)
    listed = spark.read.parquet(os.path.join(d, "corpus_files.parquet")).select("file_id").distinct().count()
    assert ledger.count() == listed
    assert {r["word"] for r in counts.collect()} <= {r["word"] for r in total.collect()}


def test_ingest_tables_replace_previous_output(spark, data_root, scratch):
    from quire.plans import files
    from quire.sinks.tables import ingest_to_tables

    d = os.path.join(data_root, "odd")
    ingest_to_tables(spark, d, scratch)
    ingest_to_tables(spark, d, scratch)
    lines = spark.read.parquet(scratch + "/lines")
    assert lines.count() == files.ingest_corpus_files(spark, d).count()
    assert lines.columns == ["file_id", "path", "line_no", "text"]
    rejected = spark.read.parquet(scratch + "/rejected_files")
    assert set(rejected.columns) == {"file_id", "path", "encoding"}
    nulls = spark.read.parquet(scratch + "/undecodable_lines")
    assert "line_id" in nulls.columns and nulls.count() == files.undecodable_lines(spark, d).count()


def test_quarantines(spark, data_root, scratch):
    import pytest
    from quire.sinks.tables import InconsistentLines, check_line_files, quarantine_invalid_files

    d = os.path.join(data_root, "odd")
    bad = quarantine_invalid_files(spark, d, scratch + "/bad_files")
    assert bad.where(F.size("issues") == 0).count() == 0 and bad.count() > 0
    kept = check_line_files(spark, d, scratch + "/bad_lines")
    assert kept.count() > 0
    with pytest.raises(InconsistentLines):
        check_line_files(spark, d)


def test_play_summary_catalog(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.01")
    table = jobs.publish_play_summary(spark, d, scratch + "/summary", "play_summary_test")
    assert spark.sql("SELECT count(*) AS n FROM play_summary_test").first()["n"] == table.count()


def test_publish_requests_layout(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.01")
    status = jobs.publish_requests(spark, d, scratch, run_id=42).collect()
    ran = [r for r in status if r["ran"]]
    assert ran and all(r["status"] == "ok" for r in ran)
    assert all(not r["ran"] for r in status if r["status"] != "ok")
    from quire.plans import requests

    resolved = {r["request_id"]: r for r in requests.resolve_job_requests(spark, d).collect()}
    for r in ran:
        req = resolved[r["request_id"]]
        folder = os.path.join(scratch, req["out_dir"], "42", f"request-{r['request_id']}")
        files = os.listdir(folder)
        report = [f for f in files if f.endswith(".csv")]
        assert report == [f"{req['job_name']}_0-of-1.csv"]
        with open(os.path.join(folder, report[0])) as fh:
            first = fh.readline().strip()
        headers = {job: "|".join(columns) for job, (_, columns) in jobs.RANKED_JOBS.items()}
        if req["job_name"] in headers:
            assert first == headers[req["job_name"]]
        else:
            assert not first or first.startswith("ACTS: ")
