"""Periodic runs of words, found through string synchronising sets.

A run is a stretch of words that repeats with its smallest period and that no
neighbouring word extends. Runs of at least four periods are found here.

Short periods show by comparing every word with the one a period later. For
longer ones, a synchronising set picks positions by the words that follow them
alone: those where the hash of the next ``scale`` words is the lowest around.
Equal surroundings give equal choices, so in a run with a period between one
and two scales, a chosen position has its equal one period later. The distance
between neighbours with equal surroundings thus proposes a period, and the
stretch in which it holds is measured from there. Inside a run with a period
far below the scale every hash repeats, so nothing is chosen there; these runs
are known from the smaller scales. As scales double, each period is seen once.

Stretches of words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run has at least this many periods.
PERIODS = 4
# The first scale; shorter periods are compared directly.
FIRST_SCALE = 4
# Words that are searched together.
TOGETHER = 1 << 18
_NONE = np.uint64(2**64 - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread hashes of 64-bit numbers, different for different ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of stretches made of two halves."""
    return _mixed(left * np.uint64(0x9E3779B97F4A7C15) + _mixed(right + np.uint64(0x632BE59BD9B4E019)))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` successive values."""
    n = len(values) - width + 1
    rows = np.concatenate([values, np.full(-len(values) % width, _NONE)]).reshape(-1, width)
    to_end = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(to_end[:n], from_start[width - 1 : width - 1 + n])


def _stretches(true: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of true values starts and ends."""
    edges = np.flatnonzero(np.diff(np.r_[False, true, False]))
    return edges[::2], edges[1::2]


def _short_periods(words: np.ndarray) -> list[np.ndarray]:
    """Runs with a period below ``FIRST_SCALE``: start, end and period."""
    found = []
    for period in range(1, min(FIRST_SCALE, len(words))):
        start, end = _stretches(words[period:] == words[:-period])
        end = end + period
        long = end - start >= PERIODS * period
        start, end = start[long], end[long]
        # Periods 2 and 3 have no smaller divisor than 1.
        smallest = np.full(len(start), period == 1)
        for k in range(1, period):
            smallest |= words[start] != words[start + k]
        found.append(np.stack([start, end, np.full(len(start), period)], axis=1)[smallest])
    return found


def _reach(hashes: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """For how many words the text agrees from ``a`` and ``b`` (``a < b``) on,
    forwards with ``step`` 1, or backwards before them with -1."""
    total = np.zeros(len(a), np.int64)
    for k in range(len(hashes) - 1, -1, -1):
        width = 1 << k
        # At most one step of each width is left, but for the widest.
        while True:
            left, right = (x + total if step > 0 else x - total - width for x in (a, b))
            inside = (left >= 0) & (right < len(hashes[k]))
            agree = np.zeros(len(a), bool)
            agree[inside] = hashes[k][left[inside]] == hashes[k][right[inside]]
            total[agree] += width
            if k < len(hashes) - 1 or not agree.any():
                break
    return total


def word_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Start, end and smallest period of each run of ``PERIODS`` periods or
    more, by start and period. No run is longer than ``longest``, if given."""
    found = _short_periods(words)
    longest = min(longest or len(words), len(words))
    hashes = [_mixed(words.astype(np.uint64))]
    scale = FIRST_SCALE
    while scale * PERIODS <= longest:
        while len(hashes) < scale.bit_length() + 1:
            half = 1 << (len(hashes) - 1)
            hashes.append(_joined(hashes[-1][:-half], hashes[-1][half:]))
        order = hashes[scale.bit_length() - 1].copy()
        around = hashes[scale.bit_length()]
        # Stretches of a scale with a period of a quarter of it or less.
        known = np.concatenate(found)
        known = known[(known[:, 2] * PERIODS <= scale) & (known[:, 1] - known[:, 0] >= scale)]
        inside = np.zeros(len(order) + 1, np.int64)
        np.add.at(inside, known[:, 0], 1)
        np.add.at(inside, known[:, 1] - scale + 1, -1)
        order[np.cumsum(inside[:-1]) > 0] = _NONE

        lowest = _lowest(order, scale + 1)
        n = len(lowest)
        chosen = np.flatnonzero((lowest != _NONE) & ((order[:n] == lowest) | (order[scale : scale + n] == lowest)))
        chosen = chosen[np.argsort(around[chosen], kind="stable")]
        here, there = chosen[:-1], chosen[1:]
        apart = there - here
        near = (around[here] == around[there]) & (apart >= scale) & (apart < 2 * scale)
        here, apart = here[near], apart[near]
        # Of one run, the first and the last pair: its pairs overlap by a period.
        sort = np.lexsort((here, apart))
        here, apart = here[sort], apart[sort]
        fresh = np.ones(len(here) + 1, bool)
        fresh[1:-1] = (apart[1:] != apart[:-1]) | (here[1:] > here[:-1] + 2 * scale)
        first, last, period = here[fresh[:-1]], here[fresh[1:]], apart[fresh[:-1]]
        start = first - _reach(hashes, first, first + period, -1)
        end = last + period + _reach(hashes, last, last + period, 1)
        long = end - start >= PERIODS * period
        found.append(np.stack([start, end, period], axis=1)[long])
        scale *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(texts: list[bytes], least: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """Each text's runs, and the text with a single period left of each."""
    words = [text.split() for text in texts]
    sizes = np.array([len(w) for w in words])
    flat = pa.array([w for ws in words for w in ws], pa.binary()).dictionary_encode()
    # A number of its own after each text keeps runs inside it.
    ends = np.cumsum(sizes + 1) - 1
    numbers = np.zeros(ends[-1] + 1, np.int64)
    own = np.ones(len(numbers), bool)
    own[ends] = False
    numbers[own] = flat.indices.to_numpy()
    numbers[ends] = len(flat.dictionary) + np.arange(len(texts))
    runs = word_runs(numbers, int(sizes.max()))
    runs = runs[runs[:, 1] - runs[:, 0] >= least]
    again = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(again, runs[:, 0] + runs[:, 2], 1)
    np.add.at(again, runs[:, 1], -1)
    kept = np.cumsum(again) == 0
    of_text = np.searchsorted(runs[:, 0], np.r_[0, ends])
    for i, ws in enumerate(words):
        first = ends[i] - sizes[i]
        mine = runs[of_text[i] : of_text[i + 1]] - [first, first, 0]
        yield mine, b" ".join([w for w, k in zip(ws, kept[first : ends[i]]) if k] if len(mine) else ws)


def find_runs(docs: DataFrame, least: int = 6) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for each row of ``docs``.

    ``runs`` has the ``start``, ``length`` and ``period`` of each run of at
    least ``least`` words and four periods, by start and period, in words from
    0. Words are split by ASCII white space. ``collapsed`` is the text, joined
    by single spaces, with only the first period of each run. A null or empty
    text has no runs and an empty ``collapsed``. Repeated rows give repeated
    results; other columns are left aside.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            start = 0
            while start < batch.num_rows:
                held, size, end = [], 0, start
                while end < batch.num_rows and size < TOGETHER:
                    held.append(texts[end].as_py() or b"")
                    # A word takes two bytes at least, and six on average.
                    size, end = size + len(held[-1]) // 6 + 1, end + 1
                found = list(_runs_of_texts(held, least))
                runs = [[{"start": a, "length": b - a, "period": p} for a, b, p in r.tolist()] for r, _ in found]
                collapsed = pa.array([c for _, c in found], pa.binary()).cast(pa.string())
                yield pa.record_batch([batch["doc_id"][start:end], pa.array(runs, kind), collapsed], ["doc_id", "runs", "collapsed"])
                start = end

    schema = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: the number of runs, the longest one, and
    SHA-256 digests of all runs and of the collapsed text.

    The longest run is the one with the most words, then the first start, then
    the shortest period; without runs its columns are null.
    """
    found = find_runs(docs)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("best", best)
    length, start, period = (F.col("best")[name] for name in found.schema["best"].dataType.names)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-start).alias("start"),
        length.alias("length"),
        (-period).alias("period"),
        F.floor(1000 * length / -period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
