"""Periodic runs against every period tried on every stretch."""

import hashlib
import random

from quire.llm.word_runs import find_runs, run_digests


def runs_of(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            stretch = words[start : i + period]
            if len(stretch) >= max(6, 4 * period) and not any(stretch[k:] == stretch[:-k] for k in range(1, period)):
                found.append((start, len(stretch), period))
            i = max(i, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    again = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in again)


def repetitive(dice):
    words = []
    for _ in range(dice.randint(0, 6)):
        root = dice.choices("ab" if dice.random() < 0.5 else "abcdefgh", k=dice.choice([1, 2, 3, 4, 5, 8, 9, 15, 16, 17, 31, 40]))
        if dice.random() < 0.3:
            root = ["a"] * len(root) + root[:2]
        words += (root * 7)[: dice.randint(1, 7 * len(root))]
    return words


def test_runs_match_brute_force(spark):
    dice = random.Random(13)
    texts = [repetitive(dice) for _ in range(400)]
    rows = [(i, dice.choice([" ", "\n", " \t"]).join(t), None) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()}
    assert sum(len(r.runs) for r in found.values()) > 500
    for i, words in enumerate(texts):
        runs = runs_of(words)
        assert [tuple(r) for r in found[i].runs] == runs, words
        assert found[i].collapsed == collapsed(words, runs)


def test_digests_and_odd_texts(spark):
    texts = [None, "", " \n", "one", "a b " * 4, "x " * 5, "x " * 6, ("é b c " * 20000), "la la la la la la ti ti ti ti ti ti"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(4, "a b " * 4)], "doc_id long, text string")
    rows = run_digests(docs).orderBy("doc_id").collect()
    assert [r.n_runs for r in rows] == [0, 0, 0, 0, 1, 1, 0, 1, 1, 2]
    assert rows[0].start is None and rows[0].exponent_milli is None
    assert (rows[4].start, rows[4].length, rows[4].period, rows[4].exponent_milli) == (0, 8, 2, 4000)
    assert (rows[8].length, rows[8].period) == (40000, 2)
    assert (rows[9].start, rows[9].length) == (0, 6)
    assert rows[9].runs_sha256 == hashlib.sha256(b"0,6,1\n6,6,1\n").hexdigest()
    assert rows[9].collapsed_sha256 == hashlib.sha256(b"la ti").hexdigest()
    assert rows[0].runs_sha256 == rows[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert run_digests(docs.limit(0)).collect() == []
