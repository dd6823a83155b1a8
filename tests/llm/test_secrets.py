"""Secret scans against Python's own patterns. All secrets are made up."""

import random
import re

import pytest

from quire.llm.automata import compile_rules
from quire.llm.secrets import BASE, RULES, Scanner, document_secrets, find_secrets, redact_secrets

PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}
PARTS = [
    "password", "PassWd", "secret", "token", "api_key", "APIKEY", '"', "'", " ", ":", "=", "==", "AKIA", "ABCDEFGH12345678",
    "0123456789abcdef", "deadbeef" * 4, "x", "-", "é", "_", ".", "\n", "ſecret", "toKen", "𝔞",
]


def expected(text):
    found = []
    for kind, (pattern, least) in PATTERNS.items():
        found += [(m.start(), BASE.index(kind), m.end()) for m in re.finditer(pattern, text, re.A) if len(m[1]) >= least]
    return [(BASE[kind], start, end) for start, kind, end in sorted(found)]


def test_base_kinds_match_patterns_on_random_texts(spark):
    dice = random.Random(12)
    texts = ["".join(dice.choices(PARTS, k=dice.randint(0, 40))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans if s.kind in BASE] for r in find_secrets(docs).collect()}
    assert sum(map(len, found.values())) > 1000
    for i, text in enumerate(texts):
        assert found[i] == expected(text), text


@pytest.mark.parametrize("pattern", ["ab|a", "(a|b)*ab", "a{3,}b?", "[b-d-]x", r"\.\x41+", "(a(b|c)?)+d"])
def test_automaton_matches_like_the_pattern(pattern):
    steps, matching, _ = compile_rules([pattern])
    dice = random.Random(13)
    for _ in range(2000):
        text = "".join(dice.choices("abcdxA.", k=dice.randint(1, 6)))
        state = 0
        for byte in text.encode():
            state = steps[state + byte] if state >= 0 else -1
        assert (state >= matching) == bool(re.fullmatch(pattern, text)), text


def test_issued_keys_and_redaction(spark):
    texts = [
        f"clone with ghp_{'a1B' * 12} now", f"ü xoxb-{'12ab-' * 5}", f"AIza{'Sy-_4' * 7}!", f"eyJhbGc.eyJzdWI.{'x_-9' * 5}",
        "-----BEGIN RSA PRIVATE KEY-----", "token = ghp_short", None, "", "plain words with a secret: no",
        f"token='ghp_{'Z' * 36}' ok", "9" * 200000,
    ]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    kinds = {r.doc_id: [s.kind for s in r.spans] for r in find_secrets(docs).collect()}
    assert [kinds[i] for i in range(11)] == [["github"], ["slack"], ["google"], ["jwt"], ["private_key"], ["assign"], [], [], [], ["assign", "github"], ["hex"]]
    clean = redact_secrets(docs)
    assert clean.columns == docs.columns
    clean = {r.doc_id: r.text for r in clean.collect()}
    assert [clean[i] for i in (0, 1, 6, 7, 8, 9, 10)] == ["clone with <secret> now", "ü <secret>", None, "", texts[8], "<secret>' ok", "<secret>"]
    assert find_secrets(docs.limit(0)).collect() == []


def test_matches_do_not_slow_a_text_down():
    assert len(Scanner(RULES).scan(b"token=abcdefgh " * 50000)) == 50000


def test_documents_table(spark, data_root):
    found = document_secrets(spark, f"{data_root}/odd")
    rows = found.collect()
    assert found.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    assert all(r.n_assign + r.n_access + r.n_hex <= len([s for s in r.spans.split(",") if s]) for r in rows)
