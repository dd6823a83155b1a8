"""Current reports: complete ones only, each run published once."""

import glob
import os

import pytest

from compare import spark_bag
from quire.plans import jobs, requests
from quire.sinks.current import current_reports, publish_reports, published_runs
from quire.sinks.versions import VersionedStore

ROWS = "request_id long, rank int, item string, value long"


def runs(spark, *rows):
    return spark.createDataFrame(rows, "request_id long, at string, out_dir string").selectExpr("request_id", "timestamp(at) AS requested_at", "out_dir")


def test_last_run_of_each_folder_is_current(spark, scratch):
    asked = runs(spark, (1, "2026-03-02 10:00:00", "a/J/"), (2, "2026-03-02 11:00:00", "a/J/"), (3, "2026-03-02 09:00:00", "b/J/"))
    rows = spark.createDataFrame([(1, 1, "old", 1), (2, 1, 'a|"b"\\', 2), (2, 2, "", 1), (3, 1, "x", 5)], ROWS)
    publish_reports(asked, rows, scratch)
    want = {("a/J/", 1, 2, 'a|"b"\\', 2), ("a/J/", 2, 2, "", 1), ("b/J/", 1, 3, "x", 5)}
    assert {tuple(r) for r in current_reports(spark, scratch).collect()} == want
    # The earlier run's report can still be read.
    (old,) = published_runs(spark, scratch).where("request_id = 1").collect()
    assert glob.glob(f"{scratch}/{old['folder']}/*.csv")
    # A later run without rows leaves an empty current report.
    publish_reports(runs(spark, (4, "2026-03-02 12:00:00", "a/J/")), spark.createDataFrame([], ROWS), scratch)
    assert {tuple(r) for r in current_reports(spark, scratch).collect()} == {("b/J/", 1, 3, "x", 5)}


def test_stopped_publication_is_not_seen_and_restart_publishes_once(spark, scratch, monkeypatch):
    asked = runs(spark, (1, "2026-03-02 10:00:00", "a/J/"))
    rows = spark.createDataFrame([(1, 1, "w", 1)], ROWS)
    with monkeypatch.context() as patch:
        patch.setattr(VersionedStore, "show", lambda *a, **k: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            publish_reports(asked, rows, scratch)
    assert current_reports(spark, scratch).count() == 0
    assert publish_reports(asked, rows, scratch) == publish_reports(asked, rows, scratch) == 1
    assert published_runs(spark, scratch).count() == 1


def test_requests_current_reports(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    resolved = {r["request_id"]: r for r in requests.resolve_job_requests(spark, d).collect()}
    last = {}
    for r in spark.read.parquet(d + "/job_requests.parquet").orderBy("requested_at", "request_id").collect():
        if resolved[r["request_id"]]["status"] == "ok":
            last[resolved[r["request_id"]]["out_dir"]] = r["request_id"]
    folder_of = {request: out_dir for out_dir, request in last.items()}
    want = {(folder_of[r["request_id"]], r["rank"], r["request_id"], r["item"], r["value"])
            for r in requests.run_job_requests(spark, d).collect() if r["request_id"] in folder_of}
    got = spark_bag(jobs.current_reports(spark, d))
    assert set(got) == want and max(got.values()) == 1
