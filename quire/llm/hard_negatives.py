"""Hard negatives: rows of another label that score close to an anchor's own.

Scores are integer inner products. Each row stores its angles to a few
reference directions. By the triangle inequality, the angle between an anchor
and a row is at least the difference of their angles to a reference and at most
the sum, so its cosine lies in an interval, and times both norms, so does the
score. The intervals are widened by more than any rounding error.

Rows are dealt to blocks, and a block is cut into windows of one label and like
angles. An anchor meets a window's rows only if the window's interval overlaps
the scores that can still be among the anchor's best. How many windows that
leaves depends on the vectors: few if they are clustered, nearly all if they
are random.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.common import sorted_groups, stored

REFERENCES = 16
# Rows of a block and of a window, and anchors that meet a block together.
BLOCK, WINDOW, TOGETHER = 16384, 128, 128
# More than the rounding error of an angle, and of a score relative to norms.
ANGLE_ERROR, SCORE_ERROR = 1e-6, 1e-9
# Squared norms below this keep every score, and its multiples by 100, exact.
LARGEST = 2.0**55
# Stands for a row that was not scored.
SKIPPED = -(2**62)

ROW = "vec_id long, label long, parts array<double>, norm double, angles array<double>"


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def _exact(parts: np.ndarray, largest: float) -> np.ndarray:
    """Floats multiply faster than integers, and exactly up to 53 bits."""
    return parts if largest < 2.0**53 else parts.astype(np.int64)


def _measure(references: np.ndarray):
    """Rows with their angles to the reference directions."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts, norm = _matrix(pa.Table.from_batches([batch]), "parts"), batch["norm"].to_numpy()
            cosine = parts @ references.T / np.maximum(norm, 1e-300)[:, None]
            angles = pa.array(list(np.arccos(np.clip(cosine, -1, 1))), pa.list_(pa.float64()))
            yield pa.record_batch([*batch.columns, angles], [*batch.schema.names, "angles"])

    return measure


class Windows:
    """The rows of one block, in windows of one label and like angles."""

    def __init__(self, rows: pa.Table) -> None:
        angles, norm, label = _matrix(rows, "angles"), rows["norm"].to_numpy(), rows["label"].to_numpy()
        near = angles.argmin(axis=1)
        order = np.lexsort((angles.min(axis=1), near, label))
        angles, norm, label = angles[order], norm[order], label[order]
        first = np.r_[True, label[1:] != label[:-1]]
        place = np.arange(len(label))
        place -= np.maximum.accumulate(np.where(first, place, 0))
        self.starts = np.flatnonzero(place % WINDOW == 0)
        self.ends = np.r_[self.starts[1:], len(label)]
        self.label, self.rows = label[self.starts], self.ends - self.starts
        self.least, self.most = (f.reduceat(angles, self.starts) for f in (np.minimum, np.maximum))
        self.short, self.long = (f.reduceat(norm, self.starts) for f in (np.minimum, np.maximum))
        self.ids, self.parts = rows["vec_id"].to_numpy()[order], _matrix(rows, "parts")[order]
        self.norm = float(self.long.max())

    def bounds(self, angles: np.ndarray, norm: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the most that each anchor can score in each window."""
        angles, norm = angles[:, None], norm[:, None]
        nearest = np.maximum(angles - self.most, self.least - angles).max(axis=2) - ANGLE_ERROR
        farthest = np.minimum(angles + self.most, 2 * math.pi - angles - self.least).min(axis=2) + ANGLE_ERROR
        low, high = np.cos(np.minimum(farthest, math.pi)), np.cos(np.maximum(nearest, 0))
        error = SCORE_ERROR * norm * self.long + 1e-3
        low = norm * np.where(low > 0, self.short, self.long) * low - error
        return low, norm * np.where(high > 0, self.long, self.short) * high + error

    def best(self, anchors: pa.Table, same: bool, low: list[list[int]], high: list[list[int]], k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each anchor and each of its ranges of scores, the ``k`` best
        rows of the same label, or of others: anchor, range, ids and scores."""
        least, most = self.bounds(_matrix(anchors, "angles"), anchors["norm"].to_numpy())
        allowed = (self.label == anchors["label"].to_numpy()[:, None]) == same
        needed, floors = np.zeros_like(allowed), []
        for i in range(len(allowed)):
            floors.append([])
            for a, b in zip(low[i], high[i]):
                # A full window inside the range is sure to hold k rows this good.
                sure = allowed[i] & (self.rows > k) & (least[i] >= a) & (most[i] <= b)
                a = max(a, math.ceil(least[i][sure].max())) if sure.any() else a
                floors[i].append(a)
                needed[i] |= allowed[i] & (most[i] >= a) & (least[i] <= b)
        largest = self.norm * float(anchors["norm"].to_numpy().max())
        parts, own = _exact(self.parts, largest), _exact(_matrix(anchors, "parts"), largest)
        scores = np.full((len(own), len(parts)), SKIPPED, parts.dtype)
        for w in np.flatnonzero(needed.any(axis=0)):
            who = np.flatnonzero(needed[:, w])
            scores[who, self.starts[w] : self.ends[w]] = own[who] @ parts[self.starts[w] : self.ends[w]].T
        for i, anchor in enumerate(anchors["vec_id"].to_numpy()):
            for j, (a, b) in enumerate(zip(floors[i], high[i])):
                hit = np.flatnonzero((scores[i] >= a) & (scores[i] <= b) & (self.ids != anchor))
                if len(hit) > k:
                    hit = hit[scores[i, hit] >= np.partition(scores[i, hit], -k)[-k]]
                hit = hit[np.lexsort((self.ids[hit], -scores[i, hit]))[:k]]
                if len(hit):
                    yield i, j, self.ids[hit], scores[i, hit].astype(np.int64)


def _search(same: bool, k: int, low: int, high: int):
    """The best rows of each block for each anchor sent there."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, held = None, None
        for group in sorted_groups(batches, ["block", "part"]):
            block = group["block"][0].as_py()
            if group["part"][0].as_py() < 0:
                windows, held = Windows(group), block
                continue
            if block != held:
                continue
            for start in range(0, group.num_rows, TOGETHER):
                anchors = group.slice(start, TOGETHER)
                if same:
                    wanted = [[0]] * anchors.num_rows
                    lows, highs = ([[x]] * anchors.num_rows for x in (-(2**60), 2**60))
                else:
                    wanted = anchors["wanted"].to_pylist()
                    lows = [[-(-low * s // 100) for s in w] for w in wanted]
                    highs = [[high * s // 100 for s in w] for w in wanted]
                found = list(windows.best(anchors, same, lows, highs, k))
                if not found:
                    continue
                ids, sizes = anchors["vec_id"].to_numpy(), [len(x[2]) for x in found]
                columns = [
                    np.repeat([ids[i] for i, *_ in found], sizes), np.repeat([wanted[i][j] for i, j, *_ in found], sizes),
                    np.concatenate([x[2] for x in found]), np.concatenate([x[3] for x in found]),
                ]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "wanted", "other_id", "score"])

    return search


def _best_in_all(rows: DataFrame, anchors: DataFrame, blocks: int, same: bool, k: int, low: int = 0, high: int = 0) -> DataFrame:
    """``(anchor_id, wanted, other_id, score, rank)``, ranked over all blocks.

    Every block gets its own rows first, then all anchors, a part at a time.
    """
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    rows = rows.select("*", F.lit(None).cast("array<long>").alias("wanted"), block.alias("block"), F.lit(-1).alias("part"))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks // 16))).cast("int")
    anchors = anchors.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    met = rows.unionByName(anchors).repartition(blocks, "block").sortWithinPartitions("block", "part")
    found = met.mapInArrow(_search(same, k, low, high), "anchor_id long, wanted long, other_id long, score long")
    ranks = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    left aside. Each part of a vector becomes ``floor(scale * part)``. An
    anchor's positives are its best rows of the same label. For each positive,
    its negatives are the best rows of other labels that score ``low`` to
    ``high`` percent of it. Equal scores rank by ``vec_id``.

    Rows take no part if their id, label, vector or a part of it is null, if a
    part is not finite, or if the vector is too long for exact scores. Of rows
    that repeat an id, one counts. Vectors of the most common length take part.
    """
    part = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(scale * x).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate("parts", F.lit(0.0), lambda total, x: total + x * x))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), part.alias("parts")
    )
    one = usable.groupBy("vec_id").agg(F.min(F.struct("label", "parts")).alias("row")).select("vec_id", "row.*")
    one = stored(one.withColumn("norm", norm).where(F.col("norm") ** 2 < LARGEST), "vectors")
    sizes = one.groupBy(F.size("parts").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    size, n = (sizes.size, sizes.n) if sizes else (0, 0)
    one = one.where(F.size("parts") == size)
    chosen = one.where("norm > 0").orderBy(F.xxhash64("vec_id")).limit(REFERENCES).select("parts", "norm").collect()
    references = np.array([np.array(r.parts) / r.norm for r in chosen] or [np.zeros(size)])
    rows = stored(one.mapInArrow(_measure(references), ROW), "measured") if n else one.withColumn("angles", F.array(F.lit(0.0)))
    blocks = math.ceil(max(1, n) / BLOCK)

    anchors = rows.where(is_anchor)
    none = anchors.withColumn("wanted", F.lit(None).cast("array<long>"))
    best = stored(_best_in_all(rows, none, blocks, True, positives), "positives")
    wanted = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("wanted"))
    found = _best_in_all(rows, anchors.join(wanted, "vec_id"), blocks, False, negatives, low, high)
    best = best.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("wanted"))
    return best.join(found, ["anchor_id", "wanted"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("negative_id"),
        F.col("wanted").alias("positive_score"), F.col("score").alias("negative_score"),
    )
