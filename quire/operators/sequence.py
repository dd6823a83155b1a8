"""Running aggregates in file order that do not put a whole file in one task.

Sentences, records and speeches cross line boundaries, so some per-line values
must be accumulated in file order (line_no, then line_id). A plain window
partitioned by file sends a whole file to one task, and one file may hold a
large share of all lines. Here each file is cut into blocks of consecutive
line numbers:

1. a window partitioned by (file, block) gives the running value inside the
   block, and the block's total in the same pass;
2. the per-block totals (one row per block) get a running value over the
   blocks of the file, which is small;
3. the two are joined back on (file, block) and combined.

Step 1 shuffles once on (file, block); the block table is small enough for
Spark to broadcast by its own size check, so step 3 joins without moving the
rows again. The block totals are a second reading of the input, so a costly
input should be checkpointed first (as the sentence numbering does).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_LINES = 1 << 16

_AGG = {"sum": F.sum, "max": F.max}


def running_aggregate(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    block: Column,
    values: Mapping[str, tuple[str, Column]],
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates over ``order`` within each ``by`` group.

    ``block`` must be non-decreasing in ``order`` within a group (for
    example ``line_no div B``). ``values`` maps an output name to
    ``("sum" | "max", column)``. With ``include_current=False`` the value
    covers only the rows before the current one. Sums of no rows are 0;
    maxima of no rows are null.
    """
    blk = "_run_block"
    part = [*by, blk]
    d = df.withColumn(blk, block)
    for name, (_, c) in values.items():
        d = d.withColumn(f"_run_v_{name}", c)

    upto = 0 if include_current else -1
    within = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    whole = Window.partitionBy(*part)
    for name, (fn, _) in values.items():
        v = F.col(f"_run_v_{name}")
        d = d.withColumn(f"_run_in_{name}", _AGG[fn](v).over(within))
        d = d.withColumn(f"_run_tot_{name}", _AGG[fn](v).over(whole))

    totals = d.groupBy(*part).agg(
        *[F.first(f"_run_tot_{name}").alias(f"_run_tot_{name}") for name in values]
    )
    before = Window.partitionBy(*by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *part,
        *[
            _AGG[fn](F.col(f"_run_tot_{name}")).over(before).alias(f"_run_carry_{name}")
            for name, (fn, _) in values.items()
        ],
    )
    joined = d.join(carry, on=part, how="left")
    out = []
    for name, (fn, _) in values.items():
        inside = F.col(f"_run_in_{name}")
        prior = F.col(f"_run_carry_{name}")
        if fn == "sum":
            out.append((F.coalesce(inside, F.lit(0)) + F.coalesce(prior, F.lit(0))).alias(name))
        else:
            out.append(F.greatest(inside, prior).alias(name))
    keep = [c for c in df.columns]
    return joined.select(*keep, *out)
