"""Hard negatives against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import hard_negatives
from quire.llm.hard_negatives import mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def brute(rows, anchors, positives=5, negatives=10):
    found = set()
    rows = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), c) for i, v, c in rows]
    for a, va, ca in rows:
        if a % anchors:
            continue
        others = sorted((-int(v @ va), i, c) for i, v, c in rows if i != a)
        for s, p, _ in [o for o in others if o[2] == ca][:positives]:
            near = [o for o in others if o[2] != ca and 30 * -s <= 100 * -o[0] <= 90 * -s][:negatives]
            found |= {(a, p, k + 1, n, -s, -t) for k, (t, n, _) in enumerate(near)}
    return found


@pytest.mark.parametrize("clustered", [False, True])
def test_every_negative_is_found(spark, monkeypatch, clustered):
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "WINDOW", 16)
    monkeypatch.setattr(hard_negatives, "TOGETHER", 7)
    random = np.random.default_rng(11)
    centers = random.normal(size=(8, 6)) * 2
    vectors = centers[random.integers(0, 8, 700)] + random.normal(size=(700, 6)) * 0.3 if clustered else random.normal(size=(700, 6))
    vectors[100:180] = vectors[100]
    rows = [(i, [float(x) for x in v], int(random.integers(0, 4))) for i, v in enumerate(vectors)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    got = [tuple(r) for r in mine_negatives(docs, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) > 1000 and set(got) == brute(rows, 10)


def test_odd_rows_take_no_part(spark):
    rows = [(i, [1.0, i / 50], i % 2) for i in range(40)]
    odd = [(None, [1.0, 1.0], 1), (100, None, 1), (101, [1.0, None], 0), (102, [float("nan"), 1.0], 0), (103, [float("inf"), 0.0], 1),
           (104, [1.0, 1.0], None), (105, [1.0, 1.0, 1.0], 1), (106, [1e30, 0.0], 1), (107, [], 1), (0, [1.0, 0.0], 0)]
    docs = spark.createDataFrame([(*r, 0) for r in rows + odd + [(50, [0.0, 0.0], 0)]], SCHEMA)
    got = {tuple(r) for r in mine_negatives(docs, F.col("vec_id") % 10 == 0).collect()}
    assert got == brute(rows + [(50, [0.0, 0.0], 0)], 10)
    assert mine_negatives(docs.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_large_scores_are_exact(spark):
    rows = [(i, [float(3e5 + i), float(2e5 - i)], i % 2) for i in range(60)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    got = {tuple(r) for r in mine_negatives(docs, F.col("vec_id") == 0, low=-1000, high=1000).collect()}
    assert {(r[0], r[1]) for r in got} == {(0, p) for p in (58, 56, 54, 52, 50)} and len(got) == 50
