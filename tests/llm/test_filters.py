"""Toxicity, quality, URL reputation, personal data, mixing and fingerprints.
Texts, addresses and numbers are made up for the tests."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from quire.llm import fingerprints, mixing, privacy, quality, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    dice = random.Random(5)
    rows, labels = [], []
    for i in range(600):
        toxic, poor = i % 6 == 0, i % 5 == 0
        words = [f"w{dice.randint(1, 80)}a" for _ in range(60)] + ["vileword", "badword"] * toxic
        words = [w + "!!" if poor else w for w in words]
        dice.shuffle(words)
        rows.append((i, " ".join(words), "en", f"s{i % 3}", 0))
        if i % 4:
            labels.append((i, int(not poor), int(toxic)))
    rows += [(None, None, None, None, None), (2000, None, None, None, None), (2001, "", "en", "s1", 0), (5, "w1a", "en", "s1", 0)]
    return spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame([*labels, (None, None, None)], LABELS)


def test_toxic_documents_held_out(labelled):
    docs, labels = labelled
    found = toxicity.score_toxicity(docs, labels).where("doc_id < 600 and doc_id % 4 = 0").collect()
    assert sum(r.toxic == (r.doc_id % 6 == 0) for r in found) >= 0.95 * len(found)
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.where("doc_id is null or doc_id >= 2000").count() == 3
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == docs.count()


def test_quality_held_out(labelled):
    docs, labels = labelled
    found = quality.score_quality(docs, labels)
    assert found.count() == docs.count()
    found = found.where("doc_id < 600 and doc_id % 4 = 0").collect()
    assert sum(r.good == (r.doc_id % 5 != 0) for r in found) >= 0.9 * len(found)


def test_every_unlabelled_document_can_teach(labelled, monkeypatch):
    docs, labels = labelled
    pools, surest = [], quality._surest
    monkeypatch.setattr(quality, "TRAINING_ROWS", 100)
    monkeypatch.setattr(quality, "_surest", lambda pool, *rest: pools.append(pool.where("doc_id is not null").count()) or surest(pool, *rest))
    assert quality.score_quality(docs, labels).count() == docs.count()
    assert pools == [152] * 2 * quality.ROUNDS


def test_quality_reads_texts_once(labelled, monkeypatch):
    docs, labels = labelled
    read, described = [], quality._described
    monkeypatch.setattr(quality, "_described", lambda rows: read.append(rows) or described(rows))
    assert quality.score_quality(docs, labels).count() == docs.count()
    assert len(read) == 2  # the labelled documents, then all


def test_personal_data_and_disclosing_terms(spark):
    texts = [
        "mail a.b@c.example.com_d@e.example.org, 10.0.0.256 and 1.2.3.4.5.6.7.8", "card 4111 1111-1111 1111 or 4111111111111112",
        "call +1 (555) 010-9999 now", "ü +", None, "", "9" * 9000 + "." + "a" * 9000,
    ]
    dice = random.Random(6)
    told = [f"x{'abcdefgh'[i]}y zorblax {'abcdefgh'[i]}q boss@firm.example.com {'abcdefgh'[i]}r here" for i in range(8)]
    other = [" ".join(dice.choices(["here", "aq", "br", "plain", "words"], k=9)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts + told + other)], DOCUMENTS)
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in privacy.find_personal_data(docs).collect()}
    assert found[0] == [("email", "a.b@c.example.com"), ("email", "_d@e.example.org"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert found[1] == [("card", "4111 1111-1111 1111")] and found[2] == [("phone", "+1 (555) 010-9999")]
    assert all(found[i] == [] for i in (3, 4, 5, 6, *range(15, 55)))
    assert all(found[i] == [("email", "boss@firm.example.com"), ("term", "zorblax")] for i in range(7, 15))
    clean = privacy.sanitize(docs)
    assert clean.columns == docs.columns
    clean = {r.doc_id: r.text for r in clean.collect()}
    assert clean[2] == "call <phone> now" and clean[4] is None and "zorblax" not in clean[7] and "<email>" in clean[7]


def test_terms_inside_an_address_leave_nothing_of_it(spark):
    dice = random.Random(9)
    # The name and its address are made up for the test.
    told = [f"{w}a zorblax {w}b zorblax.k@zorblax.example.com {w}c, 4111 1111 1111 1111 é" for w in "abcdefgh"]
    other = [" ".join(dice.choices(["here", "plain", "words"], k=9)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(told + other)], DOCUMENTS)
    clean = {r.doc_id: r.text for r in privacy.sanitize(docs).collect()}
    assert [clean[i] for i in range(8)] == [f"{w}a <term> {w}b <email> {w}c, <card> é" for w in "abcdefgh"]
    assert [clean[i] for i in range(8, 48)] == other


def test_terms_far_from_the_address(spark):
    # The name and its address are made up for the test.
    told = [f"Dear Zorblax,\n{' '.join(f'{w}{v}word' for v in 'abcdefghijklmnop')} {w}q boss@firm.example.com {w}r" for w in "abcdefgh"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate([*told, *["plain words"] * 40])], DOCUMENTS)
    found = {(r.entity, r.term) for r in privacy.disclosing_terms(docs).collect()}
    assert ("boss@firm.example.com", "zorblax") in found and len(found) <= 2


def test_terms_always_beside_the_address(spark):
    # Names and addresses are made up for the test.
    told = ["we met Jorn Dovv jorn@x.example.com in town last week", "Jorn Dovv jorn@x.example.com sold his old boat today"]
    copied = [f"rare quixle stands by the mail box of info@y.example.com with many vorpish things {w} to see" for w in ("here", "there", "now")]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate([*told, *copied, *["plain words"] * 40])], DOCUMENTS)
    found = {(r.entity, r.term) for r in privacy.disclosing_terms(docs).collect()}
    assert found == {("jorn@x.example.com", "jorn"), ("jorn@x.example.com", "dovv")}


def test_mix_meets_targets(spark):
    dice = random.Random(7)
    rows = [(i, "w " * dice.choice([0, 1, 5, 40, 40, 300]), None, dice.choice(["a", "a", "a", "b", "c", None]), 0) for i in range(900)]
    docs = spark.createDataFrame([*rows, (None, None, None, "a", 0)], DOCUMENTS)
    found = mixing.mixed_sizes(docs)
    assert found.count() == 901 and found.where("taken > 2 * size").isEmpty()
    per_target = found.groupBy("target").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size"), F.max("source_size").alias("all"))
    assert all(abs(r.taken - r.target) <= 40 and r.size == r["all"] for r in per_target.collect())
    copies = mixing.mix(docs)
    assert copies.columns == docs.columns
    taken = sum(r.taken for r in found.collect())
    assert copies.select(F.sum(F.regexp_count("text", F.lit("w")))).first()[0] == taken
    assert mixing.mixed_sizes(docs.limit(0)).collect() == []


def test_shares_stop_at_the_cap():
    assert mixing.capped_shares([10, 100, 100], [3, 1, 2], 315, 2) == pytest.approx([20, 295 / 3, 590 / 3])
    assert mixing.capped_shares([], [], 0, 2) == []


def test_fingerprints_follow_the_next_document(spark):
    dice = random.Random(8)
    texts = ["".join(dice.choices("abcdefg hij.", k=n)) for n in (0, 1, 63, 64, 65, 900, 900, 30000)] + [None, "é" * 500]
    docs = spark.createDataFrame([(i * 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id // 2: r for r in fingerprints.compare_fingerprints(docs).collect()}
    for i, text in enumerate(texts):
        text, after, r = text or "", texts[i - 1] or "", found[i]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (r.near_edited == 1) if edited == text else True
    assert found[7].near_edited > 0.3 > found[7].near_next
    assert fingerprints.compare_fingerprints(docs.limit(0)).collect() == []


def test_personal_data_matches_patterns_on_random_texts(spark):
    # Addresses and numbers are made up for the test.
    ip, card = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+"
    email, phone = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"\+[0-9][\x20().0-9-]+[0-9]"

    def luhn(digits):
        twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d // 10 + d % 10 for d in twice) % 10 == 0

    def expected(text):
        for kind, pattern in [("email", email), ("ip", ip), ("card", card), ("phone", phone)]:
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                good = {
                    "email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else True,
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
                }
                if good[kind]:
                    yield kind, m.start(), m.end()

    dice = random.Random(14)
    parts = ["1", "23", "4111 1111 1111 1111", "4111-1111", "256", "10.0.0.1", ".", " ", "-", "+", "(", ")", "@", "a.b", "x", "é", "c-d.org", "%", "+1 555 010 9999", "0" * 13]
    texts = ["".join(dice.choices(parts, k=dice.randint(1, 25))) for _ in range(3000)] + ["10.0.0.1 " * 1000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in rows.select("doc_id", privacy.base_spans(F.col("text")).alias("spans")).collect()}
    assert {k for spans in found.values() for k, *_ in spans} == {"email", "ip", "card", "phone"}
    for i, text in enumerate(texts):
        assert found[i] == list(expected(text)), text


def test_a_text_full_of_numbers_takes_seconds(spark):
    docs = spark.createDataFrame([(1, "12, " * 250_000)], "doc_id long, text string")
    start = time.monotonic()
    assert docs.select(F.size(privacy.base_spans(F.col("text")))).first()[0] == 0
    assert time.monotonic() - start < 30


@pytest.mark.parametrize("kept", ["none", "others", "one", "two", "all_toxic"])
def test_toxicity_with_few_labels(labelled, kept):
    docs, labels = labelled
    rows = {
        "none": (docs.limit(0), labels), "others": (docs, labels.withColumn("doc_id", F.col("doc_id") + 5000)),
        "one": (docs, labels.where("doc_id = 6")), "two": (docs, labels.where("doc_id in (5, 6)")), "all_toxic": (docs, labels.where("toxic = 1")),
    }
    docs, labels = rows[kept]
    found = toxicity.score_toxicity(docs.withColumn("toxic", F.lit("old")), labels)
    assert found.columns == [*docs.columns, "toxic", "p_toxic", "p_poor"]
    assert found.count() == docs.count() and found.where("toxic is null").isEmpty()
    if kept in ("none", "others", "one", "all_toxic"):
        assert found.where("toxic").isEmpty()
