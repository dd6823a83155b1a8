"""Near-duplicate embeddings, found through shared directions.

A filter is a random direction with a cap around it, and takes all vectors in
its cap. The cap is as wide as puts a vector in ``FILTERS`` caps on average, in
each of several turns of the space. A vector is in its ``FEWEST`` closest filters
in any case, so none is left without. Directions are product codes: after a
random rotation, each half of the dimensions has a small codebook, and every
combination of codes is a direction. So a vector finds its filters among
millions without trying each. Vectors that share a filter are compared exactly.

How likely two vectors share a filter depends on their angle and on how many
directions there are, not on the data. So the number of directions, which
grows with the table, is held where pairs at the least cosine still meet.

Exact copies are one vector with a count. A pair that shares several filters
counts in the first one only. A filter with many vectors is split, and each two
of its parts meet in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import read_table, sorted_groups, stored
from quire.llm.graph import components

# Rotations, filters of a vector in each on average and at least, and vectors in
# a filter on average.
TURNS = 6
FILTERS = 2
FEWEST = 2
VECTORS_PER_FILTER = 32
# Share of pairs at the least cosine that may miss each other, and the random
# pairs that it is measured on.
MISSED = 0.001
PAIRS = 2000
# Vectors of one filter that are compared in one task.
PART = 2000


def directions(size: int, codes: int) -> list[tuple[np.ndarray, list[np.ndarray], float]]:
    """A rotation, the codebooks of its blocks and the least score of a vector
    inside a cap, for each turn."""
    random = np.random.default_rng(20)
    sample = random.normal(size=(PAIRS, size))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    turns = []
    for _ in range(TURNS):
        rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
        books = [random.normal(size=(codes, len(part))) for part in np.array_split(np.arange(size), min(size, 2))]
        books = [(b / np.linalg.norm(b, axis=1, keepdims=True)).astype(np.float32) for b in books]
        scores = [_closest(_scores(part, rotation, books), FILTERS)[1].min(axis=1) for part in np.array_split(sample, 4)]
        turns.append((rotation, books, float(np.median(np.concatenate(scores)))))
    return turns


def _scores(vectors: np.ndarray, rotation: np.ndarray, books: list[np.ndarray]) -> list[np.ndarray]:
    """Each vector's score with each code, by block. A direction's score is the
    sum of its codes' scores."""
    blocks = np.split((vectors @ rotation).astype(np.float32), np.cumsum([b.shape[1] for b in books])[:-1], axis=1)
    return [block @ book.T for block, book in zip(blocks, books)]


def _best(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The columns of each row's ``n`` highest scores, and the scores."""
    at = np.argpartition(-scores, min(n, scores.shape[1]) - 1, axis=1)[:, :n]
    return at, np.take_along_axis(scores, at, 1)


def _closest(scores: list[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` directions with each vector's highest scores, and the scores."""
    code, total = _best(scores[0], n)
    for block in scores[1:]:
        own, score = _best(block, n)
        sums = (total[:, :, None] + score[:, None]).reshape(len(block), -1)
        codes = (code[:, :, None] * block.shape[1] + own[:, None]).reshape(len(block), -1)
        at, total = _best(sums, n)
        code = np.take_along_axis(codes, at, 1)
    return code, total


def _within(scores: list[np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Every vector and direction with a score of ``least`` or more.

    A code can only be part of such a direction if the best code of the other
    block would do, so few codes are combined.
    """
    if len(scores) == 1:
        return np.nonzero(scores[0] >= least)
    left, right = scores
    row, code = np.nonzero(left >= least - right.max(axis=1, keepdims=True))
    useful = int((right >= least - left.max(axis=1, keepdims=True)).sum(axis=1).max())
    if not useful:
        return row[:0], code[:0]
    other, score = _best(right, useful)
    hit, at = np.nonzero(left[row, code][:, None] + score[row] >= least)
    return row[hit], code[hit] * right.shape[1] + other[row[hit], at]


def filters_of(vectors: np.ndarray, turns: list[tuple[np.ndarray, list[np.ndarray], float]], first: int = 0) -> np.ndarray:
    """The numbers of each vector's filters from ``first`` on, in order. Rows with
    fewer than others end in -1."""
    rows, codes = [], []
    for rotation, books, least in turns:
        scores = _scores(vectors, rotation, books)
        closest = _closest(scores, FEWEST)[0]
        row, code = _within(scores, least)
        rows += [np.repeat(np.arange(len(vectors)), closest.shape[1]), row]
        codes += [closest.ravel() + first, code + first]
        first += math.prod(len(b) for b in books)
    row, code = np.divmod(np.unique(np.concatenate(rows) * first + np.concatenate(codes)), first)
    held = np.bincount(row, minlength=len(vectors))
    found = np.full((len(vectors), held.max(initial=0)), -1, np.int64)
    found[row, np.arange(len(row)) - np.repeat(np.cumsum(held) - held, held)] = code
    return found


def share_filter(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the rows of two results of :func:`filters_of` have one in common."""
    return ((a[:, :, None] == b[:, None]) & (a >= 0)[:, :, None]).any(axis=(1, 2))


def codes_for(n: int, size: int, least: float) -> int:
    """Codes per block for ``n`` vectors: as many as fill the filters evenly,
    or fewer if pairs at a cosine of ``least`` would miss each other."""
    random = np.random.default_rng(21)
    a, b = random.normal(size=(2, PAIRS, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-9)
    b = least * a + math.sqrt(max(0.0, 1 - least * least)) * b
    codes = math.ceil(max(1, n * FILTERS / VECTORS_PER_FILTER) ** (1 / min(size, 2)))
    while codes > 1:
        turns = directions(size, codes)
        if share_filter(filters_of(a, turns), filters_of(b, turns)).mean() >= 1 - MISSED:
            break
        codes = codes * 2 // 3
    return codes


def _spaces(sizes: dict[int, int], least: float) -> dict[int, tuple[int, int]]:
    """Codes and first filter number for each length that two vectors have."""
    spaces, first = {}, 0
    for size, n in sizes.items():
        if n > 1:
            spaces[size] = codes_for(n, size, least), first
            first += TURNS * spaces[size][0] ** min(size, 2)
    return spaces


def _assign(spaces: dict[int, tuple[int, int]]):
    """Filters of vectors that come sorted by length."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns = None, []
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            cuts = [0, *np.flatnonzero(np.diff(sizes)) + 1, len(sizes)]
            for i, end in [(i, min(i + 1000, b)) for a, b in zip(cuts, cuts[1:]) for i in range(a, b, 1000)]:
                part, size = batch.slice(i, end - i), int(sizes[i])
                vectors = part["vector"].flatten().to_numpy().reshape(-1, size)
                found = np.zeros((len(vectors), 0), np.int64)
                if size in spaces:
                    codes, first = spaces[size]
                    if size != held:
                        held, turns = size, directions(size, codes)
                    found = filters_of(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), turns, first)
                ends = np.cumsum([0, *(found >= 0).sum(axis=1)], dtype=np.int32)
                filters = pa.ListArray.from_arrays(pa.array(ends), pa.array(found[found >= 0]))
                yield pa.record_batch([part["node"], part["vector"], part["copies"], filters], ["node", "vector", "copies", "filters"])

    return assign


def _compare(least: float):
    """Links in each filter: how many a vector has, and its group's first."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["filter", "left", "right"]):
            if group.num_rows < 2:
                continue
            here, left, right = (group.column(k)[0].as_py() for k in ("filter", "left", "right"))
            vectors = group["vector"].combine_chunks().flatten().to_numpy().reshape(group.num_rows, -1)
            vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            linked = vectors @ vectors.T >= least
            np.fill_diagonal(linked, False)
            if left != right:
                part = group["part"].to_numpy()
                linked &= part[:, None] != part[None]
            if not linked.any():
                continue
            lists = group["filters"].combine_chunks()
            codes, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            earlier = codes < here
            known, column = np.unique(codes[earlier], return_inverse=True)
            shared = np.zeros((len(lists), len(known)), np.float32)
            shared[row[earlier], column] = 1
            linked &= shared @ shared.T == 0
            some = np.flatnonzero(linked.any(axis=1))
            if not len(some):
                continue
            linked = linked[np.ix_(some, some)]
            count = linked @ group["copies"].to_numpy()[some]
            np.fill_diagonal(linked, True)
            label = np.arange(len(some))
            while True:
                lower = np.array([label[x].min() for x in linked])
                if (lower == label).all():
                    break
                label = lower
            node = group["node"].to_numpy()[some]
            yield pa.record_batch([node, pa.array(count, pa.int64()), node[label]], ["node", "links", "first"])

    return compare


def _usable(vector: Column) -> Column:
    """Not null, not zero, and without null or non-finite parts."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_embeddings(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors``.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors link from a cosine
    of ``least`` on, if they are of one length. Vectors that are null, zero or
    hold null or non-finite parts link with nothing. Rows that repeat id and
    vector count as one vector.
    """
    named = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    named = named.withColumn("node", F.when(_usable(F.col("vector")) & F.col("vec_id").isNotNull(), F.xxhash64("vector")))
    usable = named.where("node is not null")
    copies = usable.select("node", "vec_id").distinct().groupBy("node").agg(F.count("*").alias("copies"))
    distinct = stored(usable.groupBy("node").agg(F.first("vector").alias("vector")).join(copies, "node"), "vectors")
    sizes = {r.size: r.n for r in distinct.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).collect()}
    distinct = distinct.sortWithinPartitions(F.size("vector"))
    schema = "node long, vector array<double>, copies long, filters array<long>"
    placed = stored(distinct.mapInArrow(_assign(_spaces(sizes, least)), schema), "filters")

    entries = placed.withColumn("filter", F.explode("filters"))
    taken = placed.select(F.explode("filters").alias("filter")).groupBy("filter").agg(F.count("*").alias("n"))
    large = stored(taken.where(F.col("n") > PART).select("filter", F.ceil(F.col("n") / PART).cast("int").alias("parts")), "large")
    parts = F.coalesce("parts", F.lit(1))
    entries = entries.join(large, "filter", "left").withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int"))
    entries = entries.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    ends = [F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right")]
    entries = entries.select("filter", *ends, "part", "node", "vector", "copies", "filters")
    key = ["filter", "left", "right"]
    found = entries.repartition(*key).sortWithinPartitions(*key).mapInArrow(_compare(least), "node long, links long, first long")
    found = stored(found, "embedding-links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found, "node", "first")
    of_node = placed.select("node", "copies").join(links, "node", "left").join(groups, "node", "left")
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    of_node = stored(of_node.select("node", n_links.alias("n_links"), F.coalesce("component", "node").alias("label")), "nodes")
    named = stored(named.select("vec_id", "node").join(of_node, "node", "left"), "linked")
    lowest = named.where("n_links > 0").groupBy("label").agg(F.min("vec_id").alias("lowest"))
    component = F.coalesce("lowest", "vec_id")
    return named.join(stored(lowest, "lowest"), "label", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))
