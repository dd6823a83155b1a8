"""Job requests: parameter resolution and running each request."""

import os

import pytest

from quire.plans import markers, requests, sentences, words


def test_resolve(spark):
    raw = spark.createDataFrame(
        [(1, "MostCommonWordsJob", "-3", None, "out", None),
         (2, " LongestWordsJob", "5", None, None, "tmp"),
         (3, "LongestSentencesJob", None, "comedy/*_characters/*", "reports/", "scratch/stage")],
        "request_id long, job_name string, max_output_lines string, search_pattern string, out_prefix string, tmp_prefix string",
    )
    got = {r["request_id"]: r for r in requests.resolve_requests(raw).collect()}
    assert (got[1]["status"], got[1]["n"], got[1]["out_dir"]) == ("negative_n", None, None)
    assert got[2]["status"] == "unknown_job" and got[2]["tmp_prefix"] == "tmp/"
    assert (got[3]["status"], got[3]["n"], got[3]["out_dir"], got[3]["tmp_prefix"]) == (
        "ok", 5, "reports/LongestSentencesJob/", "scratch/stage/")
    assert got[1]["search_pattern"] == "**/*_characters/*"


def test_run_requests_equals_direct_jobs(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    resolved = requests.resolve_job_requests(spark, d)
    results = requests.run_job_requests(spark, d)
    by_request = {}
    for r in results.collect():
        by_request.setdefault(r["request_id"], []).append((r["rank"], r["item"], r["value"]))
    for req in resolved.where("status = 'ok'").collect():
        job, n, glob = req["job_name"], req["n"], req["search_pattern"]
        if job == "MostCommonWordsJob":
            want = [(r["rank"], r["word"], r["occurrences"]) for r in words.most_common_words(spark, d, n, glob).collect()]
        elif job == "LongestWordsJob":
            want = [(r["rank"], r["word"], r["length"]) for r in words.longest_words(spark, d, n, glob).collect()]
        elif job == "LongestSentencesJob":
            want = [(r["rank"], r["sentence"], r["length"]) for r in sentences.longest_sentences(spark, d, n, glob).collect()]
        else:
            order = {"ACTS": 1, "SCENES": 2, "SPEECHES": 3}
            want = [(order[r["counter"]], r["counter"], r["total"]) for r in markers.structure_counters(spark, d, glob).collect()]
        assert sorted(by_request.get(req["request_id"], [])) == sorted(want), req["request_id"]
    bad = {r["request_id"] for r in resolved.where("status != 'ok'").collect()}
    assert not bad & set(by_request)


def test_report_lines(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    lines = requests.job_report_lines(spark, d).collect()
    jobs = {}
    for r in lines:
        jobs.setdefault(r["job"], {})[r["line_no"]] = r["line"]
    assert jobs["MostCommonWordsJob"][1] == "word|occurrences"
    top = words.most_common_words(spark, d).orderBy("rank").collect()
    assert [jobs["MostCommonWordsJob"][i + 2] for i in range(len(top))] == [f"{r['word']}|{r['occurrences']}" for r in top]
    assert [jobs["CalculateExtraCounters"][i].split(":")[0] for i in (1, 2, 3)] == ["ACTS", "SCENES", "SPEECHES"]


def test_short_reports_sort_no_whole_corpus(spark, scratch, monkeypatch):
    lines = [("a/x_characters/P", "low lower. Low!"), ("a/x_characters/P", "longest."), ("b/x_characters/Q", "low <ACT 1>tide.")]
    rows = [(i, i // 2, path, i, text) for i, (path, text) in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, file_id long, path string, line_no long, text string").write.parquet(f"{scratch}/script_lines.parquet")
    asked = [(i, job, "ok", 1, glob) for i, (job, glob) in enumerate((j, g) for j in requests.JOBS for g in ("a/**", "**/*_characters/*"))]
    resolved = spark.createDataFrame(asked, "request_id long, job_name string, status string, n int, search_pattern string")

    def sort_all(*args):
        raise AssertionError("all rows were sorted for one")

    monkeypatch.setattr("quire.operators.ranking.ranked_by_sort", sort_all)
    got = {(r["request_id"], r["rank"]): (r["item"], r["value"]) for r in requests.run_requests(spark, scratch, resolved).collect()}
    assert (got[0, 1], got[1, 1], got[2, 1], got[3, 1]) == (("low", 2), ("low", 3), ("longest", 7), ("longest", 7))
    assert got[4, 1] == got[5, 1] and (got[6, 1], got[7, 1]) == (("ACTS", 0), ("ACTS", 1)) and len(got) == 12
