"""Daily snapshots of the stream, on records that the tests make up."""

import datetime as dt
import random
import re
from collections import Counter

import pytest

from quire.sinks.versions import VersionedStore
from quire.streaming import snapshots

PATH = "comedy/Play_characters/A.txt"


def expected(records):
    """Totals until the end of each day on which a dialogue record arrived."""
    once = {s: (t.date(), Counter(re.findall("[a-z]+", text or ""))) for s, t, text, p in records if "_characters/" in p}
    return {
        (day, word, n)
        for day in {d for d, _ in once.values()}
        for word, n in sum((c for d, c in once.values() if d <= day), Counter()).items()
    }


def test_bitmaps_tell_every_value_apart(spark):
    values = [-40_000, -1, 0, 1, 2, 8, 9, 32_767, 32_768, 32_769, 10**15]
    near = {v + d for v in values for d in (-2, -1, 0, 1, 2)}
    records = spark.createDataFrame([(v,) for v in near] * 2, "seq_no long")
    seen = snapshots.marked(records.where(records.seq_no.isin(values)))
    assert {r.seq_no for r in snapshots.unseen(records, seen).collect()} == near - set(values)
    assert snapshots.unseen(records, seen.limit(0)).count() == len(near)


def test_versions_show_all_or_nothing(spark, scratch):
    store, rows = VersionedStore(spark, scratch), spark.range(3)
    assert store.current() == (0, {})
    first = store.write(rows, "a")
    assert store.current() == (0, {})
    store.show({"a": first}, 0)
    second = store.write(rows, "a")
    other = VersionedStore(spark, scratch)
    with pytest.raises(Exception, match="exist"):
        other.show({"a": "mine"}, 0)
    assert other.current() == (1, {"a": first})
    store.show({"a": second}, 1)
    assert store.read([first], "id long").count() == 3
    store.show({"a": second}, 2)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        store.read([first], "id long").count()
