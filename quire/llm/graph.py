"""Connected components of a graph of any size, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.common import stored


def _edges(df: DataFrame, a: str, b: str) -> DataFrame:
    """Each undirected link once, without loops and nulls."""
    return (
        df.where(F.col(a) != F.col(b))
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct()
    )


def _rank(node: str, step: int) -> Column:
    return F.struct(F.xxhash64(node, F.lit(step)).alias("rank"), F.col(node).alias("node"))


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has a link.

    ``component`` is the smallest node reachable. In each step every node
    joins the neighbour with the lowest random rank and the graph is rewritten
    between those; long chains and large stars alike shrink by a constant
    factor a step. Neighbours are found by an aggregate that combines before
    its shuffle, so a node with very many links does no harm. Links with a
    null end are ignored; without links the result is empty.
    """
    here = stored(_edges(links, a, b), "links")
    hops: list[DataFrame] = []
    while not here.isEmpty():
        step = len(hops)
        both = here.union(here.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min(_rank("b", step)).alias("best"))
        top = stored(best.select("a", F.least("best", _rank("a", step))["node"].alias("top")), "tops")
        hops.append(top)
        ends = here.join(top.withColumnRenamed("top", "x"), "a").drop("a")
        ends = ends.join(top.select(F.col("a").alias("b"), F.col("top").alias("y")), "b")
        here = stored(_edges(ends, "x", "y"), "links")
    if not hops:
        return here.select(F.col("a").alias("node"), F.col("b").alias("component"))
    label = hops[0].select(F.col("a").alias("node"), "top")
    for hop in hops[1:]:
        hop = hop.select(F.col("a").alias("top"), F.col("top").alias("next"))
        label = label.join(hop, "top", "left").select("node", F.coalesce("next", "top").alias("top"))
    label = stored(label, "labels")
    least = label.groupBy("top").agg(F.min("node").alias("component"))
    return label.join(stored(least, "components"), "top").select("node", "component")
