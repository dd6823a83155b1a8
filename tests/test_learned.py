"""Themes, clusters and central characters, on texts with a known answer."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from quire.plans import learn, scripts

# Made-up words of three themes, and some that every file uses.
THEMES = ["sword banner siege captain march".split(), "rose kiss moon sigh letter".split(), "crown throne heir oath seal".split()]
COMMON = "the and of to".split()


@pytest.fixture(scope="module")
def themed(spark, tmp_path_factory):
    """Tables of 12 plays with four files each; a play keeps to one theme."""
    dice, folder = random.Random(41), str(tmp_path_factory.mktemp("themed"))
    files, lines = [], []
    for file in range(48):
        play = file // 4
        path = f"misc/P{play}_characters/C{file}.txt"
        files.append((file, path, play))
        for line in range(20):
            lines.append((file * 100 + line, file, path, line, " ".join(dice.choices(THEMES[play % 3] + COMMON, k=8))))
    lines.append((9999, 0, "misc/P0_characters/C0.txt", 99, None))
    spark.createDataFrame(files, "file_id long, path string, play_id long").write.parquet(f"{folder}/corpus_files.parquet")
    spark.createDataFrame(lines, "line_id long, file_id long, path string, line_no long, text string").write.parquet(f"{folder}/script_lines.parquet")
    return folder


def test_clusters_keep_like_plays_together(spark, themed):
    found = {r["play_id"]: r["cluster"] for r in learn.play_clusters(spark, themed, k=3).collect()}
    assert len(found) == 12 and len(set(found.values())) == 3
    assert all(found[p] == found[p % 3] for p in found)


def test_central_characters_solve_the_equations(spark, data_root):
    d = os.path.join(data_root, "odd")
    scores = {(r["play_id"], r["speaker"]): r for r in scripts.central_characters(spark, d).collect()}
    weights, casts = defaultdict(Counter), defaultdict(list)
    for r in scripts.dialogue_exchanges(spark, d).collect():
        weights[r["play_id"]][r["speaker"], r["replied_to"]] = r["replies"]
    for r in scripts.speaker_turns(spark, d).select("play_id", "speaker").distinct().collect():
        casts[r["play_id"]].append(r["speaker"])
    assert sum(map(len, casts.values())) == len(scores) > 10
    for play, cast in casts.items():
        w = np.array([[weights[play][a, b] for b in cast] for a in cast], float)
        out = w.sum(axis=1, keepdims=True)
        step = np.where(out > 0, w / np.maximum(out, 1), 1 / len(cast))
        solution = np.linalg.solve(np.eye(len(cast)) - 0.85 * step.T, np.full(len(cast), 0.15 / len(cast)))
        for name, score, received in zip(cast, solution, w.sum(axis=0)):
            assert scores[play, name]["score"] == pytest.approx(score, rel=1e-3)
            assert scores[play, name]["replies_received"] == received


def test_similar_plays_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(learn, "SIDE", 2)
    texts = ["a b c d", "a b c", "a b x", "d y", "z", "a b c d"]
    files = [(i, f"m/P{i}_characters/C", 10 * i) for i in range(len(texts))]
    lines = [(i, i, files[i][1], 1, text) for i, text in enumerate(texts)]
    spark.createDataFrame(files, "file_id long, path string, play_id long").write.parquet(f"{tmp_path}/corpus_files.parquet")
    spark.createDataFrame(lines, "line_id long, file_id long, path string, line_no long, text string").write.parquet(f"{tmp_path}/script_lines.parquet")
    sets = {10 * i: set(text.split()) for i, text in enumerate(texts)}
    want = set()
    for a in sets:
        others = sorted((-len(sets[a] & sets[b]) / len(sets[a] | sets[b]), b) for b in sets if b != a)
        want |= {(a, rank, b, -score) for rank, (score, b) in enumerate(others[:3], 1)}
    assert {tuple(r) for r in learn.similar_plays(spark, str(tmp_path), k=3).collect()} == want
