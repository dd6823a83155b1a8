"""Result tables published together."""

import os

import pytest

from quire.plans import catalog


def test_failed_run_leaves_the_published_tables(spark, data_root, scratch, monkeypatch):
    d = os.path.join(data_root, "odd")
    first = catalog.publish_catalog(spark, d, scratch)
    with monkeypatch.context() as patch:
        def broken(*_, **__):
            raise OSError("stopped")

        patch.setitem(catalog.TABLES, "play_summary", (broken, "words"))
        with pytest.raises(OSError):
            catalog.publish_catalog(spark, d, scratch)
    assert catalog.current_database(spark, scratch) == first
    before = {t: spark.table(f"{first}.{t}").count() for t in catalog.TABLES}
    second = catalog.publish_catalog(spark, d, scratch)
    assert catalog.current_database(spark, scratch) == second != first
    assert {t: spark.sql(f"SELECT * FROM {second}.{t}").count() for t in catalog.TABLES} == before
    # Readers of the earlier version can finish.
    assert spark.table(f"{first}.play_summary").count() == before["play_summary"]


def test_catalog_of_an_empty_corpus(spark, data_root, scratch):
    for table in ("script_lines", "corpus_files", "plays"):
        spark.read.parquet(os.path.join(data_root, "odd", f"{table}.parquet")).limit(0).write.parquet(f"{scratch}/{table}.parquet")
    got = catalog.publish_corpus_catalog(spark, scratch).collect()
    assert {tuple(r) for r in got if r["table_name"] != "structure_counters"} == {
        (t, 0, 0) for t in catalog.TABLES if t != "structure_counters"}
