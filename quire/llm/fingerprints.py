"""Fingerprints of documents that show how much two texts have in common.

A feature is a window of 64 bytes. Windows whose entropy is rare in the corpus
are the most telling, so in each stretch of 64 windows the one of the rarest
entropy gets a vote, and windows with many votes are kept. Their hashes go to
a chain of Bloom filters, each with a bounded number of features. The likeness
of two fingerprints is the overlap of their filters' bits, less what chance
gives, over what is possible.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import read_table

WINDOW = 64
# Steps of entropy that are told apart, over 0 to 6 bits.
LEVELS = 1024
VOTES = 16
FILTER_BYTES = 256
HASHES = 5
FEATURES_PER_FILTER = 160
# Bytes worked on at once, small enough for a core's cache.
BLOCK = 1 << 16

_counts = np.arange(WINDOW + 2)
# n log2 n, in whole numbers so that running sums are exact.
_TERMS = np.round(_counts * np.log2(np.maximum(_counts, 1)) * 2**20).astype(np.int64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy level of the window that begins at each byte."""
    n = len(data)
    found = []
    for start in range(0, n - WINDOW + 1, BLOCK):
        part = data[start : start + BLOCK + WINDOW - 1]
        before, after = np.zeros(len(part), np.uint8), np.zeros(len(part), np.uint8)
        for d in range(1, WINDOW):
            same = (part[d:] == part[:-d]).view(np.uint8)
            before[d:] += same
            after[:-d] += same
        steps = np.diff(_TERMS)
        added, gone = np.cumsum(steps[before]), np.cumsum(steps[after])
        whole = added[WINDOW - 1 :].copy()
        whole[1:] -= gone[: len(whole) - 1]
        bits = np.log2(WINDOW) - whole / (WINDOW * 2**20)
        found.append(np.clip(bits * (LEVELS / 6.0), 0, LEVELS - 1).astype(np.int16))
    return np.concatenate(found)


def _padded(text: bytes) -> np.ndarray:
    """The bytes; a text shorter than a window is filled up with zeros."""
    return np.frombuffer(text.ljust(WINDOW, b"\0") if text else b"", np.uint8)


def with_levels(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's bytes and its windows' entropy levels; short texts are
    worked on together."""
    held: list[np.ndarray] = []

    def done() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        whole = np.concatenate([np.zeros(0, np.uint8), *held])
        levels, at = entropy_levels(whole) if len(whole) else np.zeros(0, np.int16), 0
        for data in held:
            yield data, levels[at : at + max(0, len(data) - WINDOW + 1)]
            at += len(data)

    for text in texts:
        held.append(_padded(text))
        if sum(map(len, held)) >= BLOCK:
            yield from done()
            held = []
    yield from done()


def features(data: np.ndarray, levels: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Hashes of the selected windows; ``rank`` is lowest for rare levels."""
    if not len(data):
        return np.zeros(0, np.uint64)
    # Rank and place in one number, which for most texts fits 32 bits.
    bits, kind = (21, np.int32) if len(data) < 1 << 21 else (40, np.int64)
    order = rank.astype(kind)[levels] << bits | np.arange(len(data) - WINDOW + 1, dtype=kind)
    least, width = order, 1
    while 2 * width <= min(WINDOW, len(order)):
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    # The winner only moves forward from one stretch to the next.
    winner = least & (1 << bits) - 1
    begins = np.flatnonzero(np.r_[True, winner[1:] != winner[:-1]])
    winner, votes = winner[begins], np.diff(np.r_[begins, len(winner)])
    chosen = winner[votes >= min(VOTES, votes.max())]
    words = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen].copy().view(np.uint64)
    value = np.full(len(chosen), 0x9E3779B97F4A7C15, np.uint64)
    for k in range(words.shape[1]):
        value = (value ^ words[:, k]) * np.uint64(0xBF58476D1CE4E5B9)
        value ^= value >> np.uint64(29)
    return value


def fingerprints(texts: Iterable[bytes], rank: np.ndarray) -> list[np.ndarray]:
    """Each text's Bloom filters, one a row; none for an empty text."""
    return [_filters(features(data, levels, rank)) for data, levels in with_levels(texts)]


def _filters(found: np.ndarray) -> np.ndarray:
    _, first = np.unique(found, return_index=True)
    found = found[np.sort(first)]
    bits = 8 * FILTER_BYTES
    filters = np.zeros((-(-len(found) // FEATURES_PER_FILTER), bits), bool)
    row = np.arange(len(found)) // FEATURES_PER_FILTER
    for k in range(HASHES):
        filters[row, (found >> np.uint64(11 * k + 5)) % np.uint64(bits)] = True
    return np.packbits(filters, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 to 1, how much of the smaller fingerprint is in the other.

    Each of its filters counts with its best match. Two empty ones are alike.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if (len(a), a.tobytes()) > (len(b), b.tobytes()):
        a, b = b, a
    size = 8 * FILTER_BYTES
    nb = np.bitwise_count(b).sum(axis=1, dtype=np.int64)
    scores = []
    for own in a:
        na = int(np.bitwise_count(own).sum())
        shared = np.bitwise_count(own & b).sum(axis=1, dtype=np.int64)
        chance, most = na * nb / size, np.minimum(na, nb)
        scores.append(np.max(np.clip((shared - chance) / np.maximum(most - chance, 1e-9), 0, 1)))
    return float(np.mean(scores))


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Levels of entropy by how many windows of all texts have them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for _, levels in with_levels((text.as_py() or "").encode() for text in batch.column(0)):
                total += np.bincount(levels, minlength=LEVELS)
        yield pa.record_batch([pa.array(np.arange(LEVELS)), pa.array(total)], ["level", "n"])

    seen = docs.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n"))
    total = np.zeros(LEVELS, np.int64)
    for row in seen.collect():  # a row per level
        total[row.level] = row.n
    # A level that no text has can still come up in an edited text.
    return np.argsort(np.argsort(total, kind="stable"), kind="stable")


def in_descending_order(docs: DataFrame) -> DataFrame:
    """``docs`` dealt into ranges of ``doc_id``, each sorted from high to low.

    The document that follows a range's last one comes along as a copy, with
    ``own`` false; after the lowest document comes the highest. Each range
    then knows every document's next one, and texts are shuffled once.
    """
    spark = docs.sparkSession
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    keyed = docs.select(ids.alias("place"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = keyed.approxQuantile("place", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    cuts = sorted({int(c) for c in cuts})
    part = F.size(F.filter(F.lit(cuts).cast("array<bigint>"), lambda c: c <= F.col("place"))) if cuts else F.lit(0)
    keyed = keyed.withColumn("part", part)
    highest = {r.part: r.place for r in keyed.groupBy("part").agg(F.max("place").alias("place")).collect()}
    filled = sorted(highest)
    # The highest document of each range follows the lowest of the next range.
    after = {highest[p]: filled[(i + 1) % len(filled)] for i, p in enumerate(filled)}
    own = F.struct("part", F.lit(True).alias("own"))
    if after:
        target = F.element_at(F.create_map(*[F.lit(x) for pair in after.items() for x in pair]), F.col("place"))
        copy = F.struct(target.cast("int").alias("part"), F.lit(False).alias("own"))
        goes = F.when(target.isNull(), F.array(own)).otherwise(F.array(own, copy))
    else:
        goes = F.array(own)
    dealt = keyed.withColumn("goes", F.explode(goes)).select("doc_id", "text", "place", "goes.*")
    return dealt.repartitionById(len(cuts) + 1, F.col("part")).sortWithinPartitions(F.desc("own"), F.desc("place"), "text")


def compare_fingerprints(docs: DataFrame) -> DataFrame:
    """Per document, fingerprints of its text and of an edited text.

    In the edited text, the last half is replaced by as much of the next
    document's beginning, in descending order of ``doc_id``, null last; the
    first follows the last. A null text is empty. The columns ``near_edited``
    and ``near_next`` tell how like the text is to the edited text and to the
    next document.
    """
    rank = docs.sparkSession.sparkContext.broadcast(entropy_ranks(docs))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        last, ended = [], False
        for batch in batches:
            own = batch.column(2).to_pylist()
            if ended:
                break  # rows that repeat the id of the copy
            # The copy of the next range's first document ends this range.
            n = own.index(False) + 1 if False in own else len(own)
            ended = n < len(own) or not all(own)
            texts = batch.column(1).to_pylist()[:n]
            rows = last + list(zip(batch.column(0).to_pylist(), texts, fingerprints(map(str.encode, texts), rank.value)))
            edited = []
            for (_, text, _), (_, after, _) in zip(rows, rows[1:]):
                half = len(text) // 2
                edited.append((text[: len(text) - half] + after[:half]).encode())
            found = []
            for (doc_id, text, here), (_, _, after), new, changed in zip(rows, rows[1:], edited, fingerprints(edited, rank.value)):
                shown = [base64.b64encode(x.tobytes()).decode() for x in (here, changed)]
                found.append((doc_id, len(text), hashlib.sha256(new).hexdigest(), *shown, likeness(here, changed), likeness(here, after)))
            last = rows[-1:]
            if found:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return in_descending_order(docs).select("doc_id", "text", "own").mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the documents table, each beside an edited text's."""
    return compare_fingerprints(read_table(spark, data_dir, "documents"))
