"""Rising words against a plain computation."""

import math

from quire.streaming.trends import rising_words

HOUR = {0: {"the": 50, "ghost": 1}, 1: {"the": 40}, 24: {"the": 45, "ghost": 9}, 25: {"ghost": 2, "new": 1}, 60: {"the": 3}}


def test_rising_words_look_back_one_day(spark):
    rows = [(h * 3600, w, c) for h, words in HOUR.items() for w, c in words.items()]
    counts = spark.createDataFrame(rows, "at long, word string, occurrences long").selectExpr(
        "timestamp_seconds(at) AS window_start", "word", "occurrences")
    want = set()
    for h, words in HOUR.items():
        past = [HOUR[k] for k in HOUR if h - 24 <= k < h]
        n, m = sum(words.values()), sum(sum(p.values()) for p in past)
        for w, o in words.items():
            p = sum(q.get(w, 0) for q in past)
            if m and o * m > p * n:
                score = o * math.log(o * (n + m) / (n * (o + p))) + (p * math.log(p * (n + m) / (m * (o + p))) if p else 0)
                want.add((h * 3600, w, o, p, round(2 * score, 4)))
    got = rising_words(counts).selectExpr("unix_timestamp(window_start)", "word", "occurrences", "past_occurrences", "score")
    assert {tuple(r) for r in got.collect()} == want
    assert {(h // 3600, w) for h, w, *_ in want} == {(1, "the"), (24, "ghost"), (25, "ghost"), (25, "new")}
