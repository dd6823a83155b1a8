"""The n-gram join and the embedding join against brute force. All texts and
vectors are made up for the tests."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from quire.llm import embedding_join, ngram_join, shingles
from quire.llm.graph import components

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def texts():
    dice = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    rows = [None, "", "  \n\t ", "One two", "ONE two", "x " * 4, "x", "é\u00a0è X", "\x1cé"]
    for _ in range(12):
        base = dice.choices(words, k=dice.choice([4, 5, 6, 30, 80, 400]))
        for _ in range(dice.choice([1, 2, 6])):
            copy = [dice.choice(words) if dice.random() < dice.choice([0, 0.01, 0.05]) else w for w in base]
            rows.append(dice.choice([" ", "\n"]).join(copy))
    passage = " ".join(dice.choices(words, k=60))
    rows += [passage + " " + " ".join(dice.choices(words, k=60)) for _ in range(5)]
    return rows


def brute_components(rows):
    sets = {}
    for i, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def check_join(spark):
    rows = list(enumerate(texts()))
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame([(i, t, None, "s", 0) for i, t in rows], DOCUMENTS)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_components(docs).collect()}
    assert found == brute_components(rows)
    return docs, found


def test_ngram_components_match_brute_force(spark):
    docs, found = check_join(spark)
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, c) in found.items() if i == c)


def test_long_lists_and_split_families_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "LONG_LIST", 3)
    monkeypatch.setattr(ngram_join, "PART_SIZE", 2500)
    monkeypatch.setattr(ngram_join, "COLUMNS_AT_ONCE", 64)
    check_join(spark)


def test_join_of_nothing_and_of_repeated_rows(spark):
    assert ngram_join.ngram_components(spark.createDataFrame([], DOCUMENTS)).collect() == []
    rows = [(7, "a b c d e f", "", "", 0), (7, "a b c d e f", "", "", 0), (9, "a b c d e f", "", "", 0), (None, "q", "", "", 0)]
    found = ngram_join.ngram_components(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (7, 7), (7, 7), (9, 7)]


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)] + [(3, 3), (None, 4)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(20, 60)]}


def test_embedding_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "PART", 20)
    dice = np.random.default_rng(3)
    base = dice.normal(size=(40, 32))
    vectors = [*base, *(base[0] + 0.01 * dice.normal(size=(50, 32))), *(base[5:9] * 3 + 0.02 * dice.normal(size=(4, 32)))]
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 32, 0), (902, [float("nan")] * 32, 0), (903, [None, *[1.0] * 31], 0), (904, [1.0], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in embedding_join.link_embeddings(df).collect()}
    v = np.array([r[1] for r in rows], np.float32).astype(float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    linked = v @ v.T >= 0.95
    for i in range(len(v)):
        assert (found[i].n_links, found[i].component_id) == (linked[i].sum() - 1, np.flatnonzero(linked[i]).min())
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 905))


def test_pairs_at_the_least_cosine_meet_at_every_table_size():
    dice = np.random.default_rng(4)
    a, b = dice.normal(size=(2, 1000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.95 * a + (1 - 0.95**2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
    for n in (1000, 35_000, 349_000, 350_000, 1_000_000, 10_000_000):
        turns = embedding_join.directions(64, embedding_join.codes_for(n, 64, 0.95))
        x, y = embedding_join.filters_of(a, turns), embedding_join.filters_of(b, turns)
        assert ((x >= 0).sum(axis=1) >= embedding_join.FEWEST).all()
        assert embedding_join.share_filter(x, y).mean() >= 0.995


def test_vectors_are_in_every_cap_that_holds_them():
    dice = np.random.default_rng(6)
    for size, codes in ((16, 12), (5, 3), (1, 4)):
        v = dice.normal(size=(200, size))
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        turns = embedding_join.directions(size, codes)
        found, first = embedding_join.filters_of(v, turns), 0
        for rotation, books, least in turns:
            pairs = [(i, j) for i in range(codes) for j in range(codes)] if size > 1 else [(i,) for i in range(codes)]
            every = np.array([np.concatenate([b[c] for b, c in zip(books, pair)]) for pair in pairs])
            score = v @ rotation @ every.T
            for i in range(len(v)):
                own = set(found[i][(found[i] >= first) & (found[i] < first + len(pairs))] - first)
                assert set(np.flatnonzero(score[i] >= least + 1e-5)) <= own
                assert own <= set(np.flatnonzero(score[i] >= least - 1e-5)) | set(np.argsort(-score[i])[: embedding_join.FEWEST])
                assert len(own) >= min(embedding_join.FEWEST, len(pairs))
            first += len(pairs)


def test_embeddings_link_within_their_length(spark):
    dice = np.random.default_rng(5)
    rows = []
    for size, n in ((64, 30), (65, 1), (3, 4), (1, 2)):
        for x in np.abs(dice.normal(size=(n, size))):
            rows += [(len(rows) + k, [float(y) for y in x * (k + 1)]) for k in range(2)]
    found = {r.vec_id: r for r in embedding_join.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    for i, v in rows:
        alike = [j for j, w in rows if len(v) == len(w) and np.dot(v, w) >= 0.95 * np.linalg.norm(v) * np.linalg.norm(w)]
        assert found[i].n_links == len(alike) - 1 > 0


def test_shingles_take_little_memory(monkeypatch):
    monkeypatch.setattr(shingles, "_powers", {})
    texts = pa.array(["some words that come again and again " * 50] * 2000)
    tracemalloc.start()
    assert sum(len(s) for s in shingles.shingle_sets(texts, 5)) == 2000 * 7
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 << 20
