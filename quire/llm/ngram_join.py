"""Near-duplicate documents: all pairs whose word n-grams overlap enough.

Two documents link when the Jaccard similarity of their sets of n-word
shingles reaches a threshold. The overlaps are the entries of the product of
the sparse document-by-n-gram matrix with its own transpose. It is computed
in blocks, and no pair is formed that sizes alone rule out:

1. Documents with the same set form one class and take part once.
2. In any fixed order of the n-grams, two sets that are similar enough share
   one of their first ``n - ceil(t n) + 1``. Only those entries of the matrix
   are multiplied. The order puts frequent n-grams last; frequencies are
   counted over all documents in a table of fixed size, where a collision can
   only change the order, never the result.
3. Per n-gram the products are summed to overlap counts per pair. A pair goes
   if its count plus all that lies past both prefixes is below the overlap
   that its sizes ask for.
4. What is left forms families. Each family's whole sets meet in one task (a
   large family in one task for every two of its parts), which multiplies the
   full matrix, keeps the pairs that reach the threshold, and returns one link
   per document and group instead of all pairs.

An n-gram that more than ``LONG_LIST`` classes have among their first ones
makes no pairs: its classes are one family, and step 4 compares them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import read_table, sorted_groups, stored, with_likely
from quire.llm.graph import components
from quire.llm.shingles import shingle_sets

# Counters of n-gram frequency, as a power of two, and how many go in a row.
FREQUENCY_BITS = 20
CHUNK_BITS = 14
# Classes per n-gram up to which its pairs are formed one by one.
LONG_LIST = 200
# Pairs summed in memory before they are passed on.
PAIRS_AT_ONCE = 1 << 18
# Shingles of one part of a family, each document counting 1000 more.
PART_SIZE = 4_000_000
# N-grams multiplied at once.
COLUMNS_AT_ONCE = 2048


def _signature(grams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _least(part: Fraction, n: np.ndarray | int) -> np.ndarray | int:
    """``ceil(part * n)`` in whole numbers."""
    return -(-part.numerator * n // part.denominator)


def _frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents have an n-gram, by the leading bits of its hash."""
    shift = np.uint64(64 - FREQUENCY_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            for grams in shingle_sets(batch.column(0), width):
                np.add.at(total, (grams >> shift).astype(np.int64), 1)
        rows = total.reshape(-1, 1 << CHUNK_BITS)
        yield pa.record_batch([pa.array(range(len(rows))), pa.array([r.tobytes() for r in rows])], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.record_batch(
            [pa.array(list(total), pa.int64()), pa.array([r.tobytes() for r in total.values()], pa.binary())],
            ["chunk", "counts"],
        )

    parts = docs.select("text").mapInArrow(count, "chunk long, counts binary")
    chunks = parts.repartition(8, "chunk").mapInArrow(add, "chunk long, counts binary").collect()
    total = np.zeros(1 << FREQUENCY_BITS, np.int64)
    for row in chunks:
        total.reshape(-1, 1 << CHUNK_BITS)[row.chunk] = np.frombuffer(row.counts, np.int64)
    return np.minimum(total, 2**31 - 1).astype(np.int32)


def _prefixes(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Per document its set's size and signature, and the first n-grams."""
    frequency = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, width))
    shift = np.uint64(64 - FREQUENCY_BITS)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, signatures, kept = [], [], []
            for grams in shingle_sets(batch.column(1), width):
                n = len(grams)
                often = frequency.value[(grams >> shift).astype(np.int64)]
                kept.append(grams[np.argsort(often, kind="stable")][: n - _least(threshold, n) + 1])
                sizes.append(n)
                signatures.append(_signature(grams))
            ends = np.cumsum([0, *map(len, kept)], dtype=np.int32)
            values = np.concatenate([np.zeros(0, np.uint64), *kept]).view(np.int64)
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(signatures, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                ],
                ["doc_id", "n_shingles", "class", "grams"],
            )

    schema = "doc_id long, n_shingles long, class long, grams array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(first, schema)


def _overlaps(threshold: Fraction):
    """From sorted rows (gram, class, n_shingles) to counts per pair.

    A row ``(a, b, shared, 0)`` says that so many of the n-grams seen are in
    both; a row with ``whole`` 1 that both belong to one long list.
    """
    names = ["a", "b", "na", "nb", "shared", "whole"]

    def summed(rows: list[np.ndarray]) -> pa.RecordBatch:
        a, b, na, nb = np.concatenate(rows, axis=1) if rows else np.zeros((4, 0), np.int64)
        order = np.lexsort((b, a))
        a, b, na, nb = a[order], b[order], na[order], nb[order]
        new = np.ones(len(a), bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        at = np.flatnonzero(new)
        count = np.diff(np.r_[at, len(a)])
        return pa.record_batch([a[at], b[at], na[at], nb[at], count, np.zeros(len(at), np.int64)], names)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        rest = np.zeros((3, 0), np.int64)

        def lists(rows: np.ndarray, last: bool) -> tuple[list[np.ndarray], np.ndarray]:
            """The whole lists in ``rows`` with two classes or more."""
            at = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1], True]) if rows.size else np.zeros(1, int)
            whole = at if last else at[:-1]
            some = np.flatnonzero(np.diff(whole) > 1)
            return [rows[:, whole[i] : whole[i + 1]] for i in some], rows[:, whole[-1] :]

        def all_batches():
            for batch in batches:
                yield np.array([c.to_numpy() for c in batch.columns], np.int64).reshape(3, -1), False
            yield np.zeros((3, 0), np.int64), True

        for rows, last in all_batches():
            found, rest = lists(np.concatenate([rest, rows], axis=1), last)
            for gram_list in found:
                _, node, n = gram_list
                if len(node) > LONG_LIST:
                    one = np.ones(len(node) - 1, np.int64)
                    yield pa.record_batch([node[0] * one, node[1:], n[0] * one, n[1:], one, one], names)
                    continue
                x, y = np.triu_indices(len(node), 1)
                near = _least(threshold, np.maximum(n[x], n[y])) <= np.minimum(n[x], n[y])
                x, y = x[near], y[near]
                held.append(np.array([node[x], node[y], n[x], n[y]]))
                waiting += len(x)
                if waiting > PAIRS_AT_ONCE:
                    yield summed(held)
                    held, waiting = [], 0
        yield summed(held)

    return multiply


def _products(threshold: Fraction, width: int):
    """From the texts of two parts of a family to links between documents.

    Rows come sorted by family and pair of parts. Overlaps are summed over
    blocks of n-grams; then each document gets a link to the first of its
    group of linked documents.
    """

    def links(sets: list[np.ndarray]) -> np.ndarray:
        n = np.array([len(s) for s in sets])
        grams = np.concatenate(sets)
        row = np.repeat(np.arange(len(sets)), n)
        order = np.argsort(grams, kind="stable")
        grams, row = grams[order], row[order]
        column = np.cumsum(np.r_[0, grams[1:] != grams[:-1]])
        shared = np.bincount(column)[column] > 1
        row, column = row[shared], column[shared]
        column = np.cumsum(np.r_[0, column[1:] != column[:-1]]) if len(column) else column
        overlap = np.zeros((len(sets), len(sets)), np.float32)
        at = np.searchsorted(column, np.arange(0, column[-1] + 1 if len(column) else 0, COLUMNS_AT_ONCE))
        for i, j in zip(at, [*at[1:], len(column)]):
            block = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
            block[row[i:j], column[i:j] % COLUMNS_AT_ONCE] = 1
            overlap += block @ block.T
        union = n[:, None] + n[None] - overlap
        linked = threshold.denominator * overlap.astype(np.float64) >= threshold.numerator * union
        np.fill_diagonal(linked, True)
        label = np.arange(len(sets))
        while True:
            least = np.array([label[linked[i]].min() for i in range(len(sets))])
            least = least[least]
            if (least == label).all():
                return label
            label = least

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for family in sorted_groups(batches, ["family", "left", "right"]):
            wanted = np.array(family["class"])
            sets = {}
            at = 0
            for chunk in family["text"].chunks:
                for grams in shingle_sets(chunk, width):
                    if _signature(grams) == wanted[at]:
                        sets[int(wanted[at])] = grams
                    at += 1
            if len(sets) < 2:
                continue
            node = np.array(list(sets))
            label = links(list(sets.values()))
            other = label != np.arange(len(node))
            yield pa.record_batch([node[other], node[label[other]]], ["a", "b"])

    return multiply


def ngram_components(docs: DataFrame, width: int = 5, threshold: Fraction = Fraction(3, 4)) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``component_id`` is the smallest ``doc_id`` reachable by links, the
    document's own included. Null and empty texts, and texts of white space
    alone, have no shingles and link with nothing. Rows that repeat a
    ``doc_id`` each give a row. Rows without a ``doc_id`` can link others but
    don't name a component.
    """
    rows = stored(_prefixes(docs, width, threshold), "prefixes")
    classes = rows.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("grams").alias("grams")
    ).where("first_id is not null")
    entries = classes.select(F.explode("grams").alias("gram"), "class", "n")
    counts = (
        entries.repartition("gram")
        .sortWithinPartitions("gram", "class")
        .mapInArrow(_overlaps(threshold), "a long, b long, na long, nb long, shared long, whole long")
    )
    pairs = counts.groupBy("a", "b").agg(
        F.first("na").alias("na"), F.first("nb").alias("nb"), F.sum("shared").alias("shared"), F.max("whole").alias("whole")
    )
    # ceil(t n) - 1 n-grams lie past a prefix; sizes ask for t / (1 + t) of their sum.
    t, part = threshold, threshold / (1 + threshold)
    past = f"({t.numerator} * greatest(na, nb) + {t.denominator - 1}) div {t.denominator} - 1"
    enough = f"(shared + {past}) * {part.denominator} >= {part.numerator} * (na + nb)"
    family = components(pairs.where(f"whole = 1 or {enough}"))

    members = stored(
        family.join(rows.groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n")), family["node"] == F.col("class"))
        .select("component", "class", "doc_id", "n"),
        "members",
    )
    parts = members.groupBy("component").agg(F.ceil(F.sum(F.col("n") + 1000) / PART_SIZE).cast("int").alias("parts"))
    parted = members.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("class"), "parts").cast("int"))
    meetings = parted.select(
        F.col("component").alias("family"), "class", "doc_id", "part",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"),
    ).select("family", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"), "class", "doc_id")
    meetings = stored(meetings, "meetings")
    texts = with_likely(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", meetings).where("likely")
    texts = texts.join(meetings, "doc_id")
    links = (
        texts.select("family", "left", "right", "class", "text")
        .repartition("family", "left", "right")
        .sortWithinPartitions("family", "left", "right")
        .mapInArrow(_products(threshold, width), "a long, b long")
    )
    group = components(links).withColumnRenamed("node", "class")
    groups = stored(rows.select("doc_id", "n_shingles", "class").join(group, "class", "left"), "groups")
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component", "class"))
    groups = groups.withColumn("component", own)
    least = groups.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return groups.join(stored(least, "least"), "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, width: int = 5, threshold: Fraction = Fraction(3, 4)) -> DataFrame:
    """``docs`` without the documents that have a near-duplicate of lower id."""
    found = ngram_components(docs, width, threshold).where("doc_id <> component_id").select("doc_id").distinct()
    found = stored(found, "duplicates")
    row = with_likely(docs.select(F.struct(*docs.columns).alias("row"), "doc_id"), "doc_id", found)
    kept = row.where("likely").join(found, "doc_id", "left_anti").select("row.*")
    return kept.unionByName(row.where("not likely").select("row.*"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return ngram_components(read_table(spark, data_dir, "documents"))
