"""Secrets in texts, found by one automaton that holds all rules.

A text is read once from its end to its start by an automaton of all rules
turned around; it tells every byte where a match of some rule begins. From
there the rule's own automaton reads on to the longest match's end. Matches of
one rule don't overlap; the leftmost wins. So each byte is read once for all
rules, and only bytes inside matches are read again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.automata import compile_rules
from quire.llm.common import read_table


class Rule(NamedTuple):
    """A secret is ``lead`` and then ``value``, which has ``least`` characters
    or more. A shorter value is passed over, with all that it matched."""

    kind: str
    lead: str
    value: str
    least: int


def _any_case(words: str) -> str:
    return "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in words)


ASSIGN = Rule(
    "assign", f"({_any_case('password|passwd|secret|token|api_?key')})[\"']?\\x20*[:=]\\x20*[\"']?", "[A-Za-z0-9+/_.=-]+", 8
)
# Any stretch of these characters is one match, so short ones can be left to
# the automaton instead of being passed over one by one.
HEX = Rule("hex", "", "[0-9a-f]{32,}", 32)
# Forms in which public services issue their keys, and private key headers.
RULES = (
    ASSIGN,
    Rule("access", "", "AKIA[A-Z0-9]+", 16),
    HEX,
    Rule("github", "gh[opsur]_", "[A-Za-z0-9]+", 36),
    Rule("slack", "xox[abeoprs]-", "[A-Za-z0-9-]+", 20),
    Rule("google", "AIza", "[A-Za-z0-9_-]+", 35),
    Rule("jwt", "eyJ[A-Za-z0-9_-]+\\.eyJ[A-Za-z0-9_-]+\\.", "[A-Za-z0-9_-]+", 16),
    Rule("private_key", "", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
)
BASE = ("assign", "access", "hex")


class Scanner:
    """The rules' automata: one for all turned around, and one or two a rule."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = rules
        self.starts = compile_rules([r.lead + r.value for r in rules], backwards=True, anywhere=True)
        self.whole = [compile_rules([r.lead + r.value]) for r in rules]
        self.lead = [compile_rules([r.lead]) if r.lead else None for r in rules]

    @staticmethod
    def _longest(automaton: tuple, data: bytes, at: int, end: int) -> int:
        """Where the longest match from ``at`` on ends."""
        steps, matching, _ = automaton
        state, last = 0, at
        for i in range(at, end):
            state = steps[state + data[i]]
            if state < 0:
                break
            if state >= matching:
                last = i + 1
        return last

    def scan(self, data: bytes) -> list[tuple[int, int, int, int]]:
        """Start, rule, end and value's start of each match, in bytes."""
        steps, matching, matches = self.starts
        state, at = 0, len(data)
        begins: list[list[int]] = [[] for _ in self.rules]
        for byte in reversed(data):
            state = steps[state + byte]
            at -= 1
            if state >= matching:
                for rule in matches[state]:
                    begins[rule].append(at)
        found = []
        for i, rule in enumerate(self.rules):
            end = 0
            for at in reversed(begins[i]):
                if at >= end:
                    end = self._longest(self.whole[i], data, at, len(data))
                    value = self._longest(self.lead[i], data, at, end - 1) if rule.lead else at
                    if end - value >= rule.least:
                        found.append((at, i, end, value))
        return sorted(found)


SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with ``spans``: the secrets in each text, by start and rule.

    A span has its rule's ``kind``, and ``start`` and ``end`` in characters, the
    end exclusive. A null or empty text has none. A column named ``spans`` is
    replaced. Each row is read on its own: repeated rows give repeated results.
    """
    docs = docs.drop("spans")
    kinds = [r.kind for r in rules]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    scanner = Scanner(rules)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for text in batch["text"].cast(pa.binary()):
                data = text.as_py() or b""
                found = scanner.scan(data)
                if found and not data.isascii():
                    # Bytes 80 to BF continue a character.
                    before = np.r_[0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)]
                    found = [(int(before[a]), rule, int(before[b]), v) for a, rule, b, v in found]
                spans.append([{"kind": kinds[rule], "start": a, "end": b} for a, rule, b, _ in found])
            yield pa.record_batch([*batch.columns, pa.array(spans, kind)], [*batch.schema.names, "spans"])

    return docs.mapInArrow(search, docs.withColumn("spans", F.lit(None).cast(SPANS)).schema)


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with ``<secret>`` in place of every secret; overlapping ones
    are replaced together. Null texts stay null."""

    scanner = Scanner(rules)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text in batch["text"].cast(pa.binary()):
                data = text.as_py()
                pieces, at = [], 0
                for start, _, end, _ in scanner.scan(data or b""):
                    if start >= at:
                        pieces += [data[at:start], b"<secret>"]
                    at = max(at, end)
                texts.append(b"".join([*pieces, data[at:]]) if pieces else data)
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, "text", pa.array(texts, pa.binary()).cast(pa.string()))

    return docs.mapInArrow(clean, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of the documents table: counts of the base kinds, a digest of
    their places, and all places as ``kind:start:end``."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(places(of(*BASE)), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
