"""Sources mixed to target weights by entropy balancing.

Each document gets a rate, the number of times that the mix takes it. Among
all rates that give every source its target of words, entropy balancing picks
those closest to 1 in relative entropy. Each document's term is weighed by its
words plus the source's mean, so the solution is

    rate = min(cap, exp(tilt * words / (words + mean)))

with one tilt per source. The tilts solve a convex dual problem. Each Newton
step is one aggregate over (source, size) counts; the driver only sees a row
per source. Rates are then rounded to whole copies, and what rounding one size
leaves over passes on to the next smaller size, so the words that a source
gives miss its target by about the size of a small document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.common import WORD, read_table, stored

# Groups that the documents of one size are dealt to when some get a copy more.
GROUPS = 16
NEWTON_STEPS = 40


def capped_shares(sizes: Sequence[int], weights: Sequence[float], total: float, cap: float) -> list[float]:
    """``total`` split by weight, none above ``cap`` times its size.

    What a source can't take is shared among the others by weight.
    """
    shares = [0.0] * len(sizes)
    free = set(range(len(sizes)))
    left = min(total, cap * sum(sizes))
    while free:
        weight = sum(weights[i] for i in free)
        over = [i for i in free if left * weights[i] > cap * sizes[i] * weight]
        for i in over or free:
            shares[i] = cap * sizes[i] if over else left * weights[i] / weight
        if not over:
            break
        left -= sum(shares[i] for i in over)
        free -= set(over)
    return shares


def _sized(docs: DataFrame) -> DataFrame:
    """``docs`` with each document's words, random number and group.

    ``mix_source`` is the source behind a letter, so that null has a name.
    """
    order = F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")), F.lit("mix"))
    return docs.withColumns(
        {
            "mix_source": F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("~")),
            "size": F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long"),
            "order": order,
            "group": F.pmod(F.xxhash64(order), F.lit(GROUPS)),
        }
    )


def _rate(cap: float) -> Column:
    tilt = F.col("tilt") * F.col("size") / (F.col("size") + F.col("mean"))
    return F.least(F.lit(cap), F.exp(F.least(tilt, F.lit(50.0))))


def _tilts(cells: DataFrame, sources: list[dict], cap: float) -> DataFrame:
    """A row per source with its tilt, found by safeguarded Newton steps."""
    spark = cells.sparkSession
    schema = "mix_source string, mean double, tilt double"
    for s in sources:
        s.update(tilt=0.0, low=-1e4, high=1e4, done=s["words"] == 0)
        if s["target"] >= cap * s["words"] * (1 - 1e-9):
            s.update(tilt=1e4, done=True)  # every document at the cap
    part = F.col("size") / (F.col("size") + F.col("mean"))
    words = F.col("n") * F.col("size") * _rate(cap)
    for _ in range(NEWTON_STEPS):
        left = {s["name"]: s for s in sources if not s["done"]}
        if not left:
            break
        now = spark.createDataFrame([(s["name"], s["mean"], s["tilt"]) for s in left.values()], schema)
        sums = cells.join(F.broadcast(now), "mix_source").groupBy("mix_source").agg(
            F.sum(words).alias("words"), F.sum(F.when(_rate(cap) < cap, words * part).otherwise(0.0)).alias("slope")
        )
        for row in sums.collect():
            s = left[row.mix_source]
            miss = row.words - s["target"]
            s["done"] = abs(miss) <= 1e-6 * s["target"]
            s["high" if miss > 0 else "low"] = s["tilt"]
            step = s["tilt"] - miss / row.slope if row.slope > 0 else math.inf
            if not s["done"]:
                s["tilt"] = step if s["low"] < step < s["high"] else (s["low"] + s["high"]) / 2
    return spark.createDataFrame([(s["name"], s["mean"], s["tilt"]) for s in sources], schema)


def _whole_copies(cap: float):
    """For one source's sizes, the copies that all documents of a size make."""

    def round_(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("size", ascending=False)
        copies, over = [], 0.0
        for size, n, rate in zip(cells["size"], cells["n"], cells["rate"]):
            want = n * rate + (over / size if size else 0.0)
            copies.append(int(min(max(round(want), 0), math.floor(cap) * n)))
            over = (want - copies[-1]) * size
        return cells.assign(copies=copies)[["mix_source", "size", "copies"]]

    return round_


def mix_plan(docs: DataFrame, weights: Iterable[float] = (3, 1, 2), total: float = 1.5, cap: float = 2.0) -> DataFrame:
    """Per source, size and group how often its documents are taken.

    Sources take ``weights`` in turn, in the order of their names, null last.
    Together they share ``total`` times all words; none gives more than
    ``cap`` times its own. A document is taken ``every`` times, and once more
    if its random number is at most ``upto``.
    """
    slim = stored(_sized(docs).select("mix_source", "size", "group", "order"), "sizes")
    counts = stored(slim.groupBy("mix_source", "size", "group").agg(F.count("*").alias("n")), "counts")
    cells = stored(counts.groupBy("mix_source", "size").agg(F.sum("n").alias("n")), "cells")
    rows = cells.groupBy("mix_source").agg(F.sum(F.col("n") * F.col("size")).alias("words"), F.sum("n").alias("n")).collect()
    rows.sort(key=lambda r: r.mix_source.encode())
    weights = list(weights)
    sizes = [r.words for r in rows]
    shares = capped_shares(sizes, [weights[i % len(weights)] for i in range(len(rows))], total * sum(sizes), cap)
    sources = [
        {"name": r.mix_source, "words": r.words, "mean": max(1.0, r.words / r.n), "target": float(share)}
        for r, share in zip(rows, shares)
    ]
    rated = cells.join(F.broadcast(_tilts(cells, sources, cap)), "mix_source").withColumn("rate", _rate(cap))
    # One row per distinct size: their number grows with the root of a source's words.
    copies = rated.select("mix_source", "size", "n", "rate").groupBy("mix_source").applyInPandas(
        _whole_copies(cap), "mix_source string, size long, copies long"
    )

    of_size = Window.partitionBy("mix_source", "size")
    so_far = F.sum("n").over(of_size.orderBy("group").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    shared = counts.join(stored(copies, "copies"), ["mix_source", "size"])
    shared = shared.withColumns({"all": F.sum("n").over(of_size), "so_far": so_far})
    shared = shared.selectExpr(
        "mix_source", "size", "group", "copies div all as every",
        "(copies % all) * so_far div all - (copies % all) * (so_far - n) div all as place",
    )
    shared = stored(shared, "shared")
    place = F.row_number().over(Window.partitionBy("mix_source", "size", "group").orderBy("order"))
    key = ["mix_source", "size", "group"]
    last = slim.withColumn("place", place.cast("long")).join(shared, [*key, "place"]).select(*key, F.col("order").alias("upto"))
    goals = docs.sparkSession.createDataFrame(
        [(s["name"], s["words"], s["target"]) for s in sources], "mix_source string, source_size long, target double"
    )
    return stored(shared.drop("place").join(last, key, "left").join(F.broadcast(goals), "mix_source"), "mix-plan")


def _taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    once_more = F.coalesce((F.col("order") <= F.col("upto")).cast("long"), F.lit(0))
    return sized.join(plan, ["mix_source", "size", "group"]).withColumn("copies", F.col("every") + once_more)


def mixed_sizes(docs: DataFrame, **options) -> DataFrame:
    """Per document its words, and how many words the mix takes of it.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. A null text has no
    words. Rows that repeat a document are taken alike. Reruns agree.
    """
    docs = docs.select("doc_id", "text", "source")
    taken = _taken(_sized(docs).drop("text", "source"), mix_plan(docs, **options))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", "source")
    taken = _taken(_sized(rows).drop("doc_id", "text", "source"), mix_plan(docs, **options))
    # An array with an element per copy lays the copies out.
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table mixed to weights 3, 1, 2 and 150% of its words."""
    return mixed_sizes(read_table(spark, data_dir, "documents"))
