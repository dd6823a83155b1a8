"""Speeches of acting scripts in running order, with who speaks.

A script is one sequence of lines in which a turn depends on what stands before
it: its number, its scene, the previous speaker, and where its last words end.
No play passes through one task for that. Lines are summed per turn inside
blocks of lines, and each block is reduced to one row: how many turns and
scenes it holds, its last turn, and the words before its first tag. What a
turn needs from other blocks follows from these rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.operators.sequence import DEFAULT_BLOCK_LINES

OPENING = r"\A[\x00-\x20]*<SPEAKER ([^>]*)"
CLOSING = r"\A[\x00-\x20]*</SPEAKER"


def speaker_turns(scripts: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """``play_id, turn, speaker, scene, words, previous_speaker``.

    ``scripts`` has ``play_id, line_no, entry_id, text``. A turn begins at a row
    that starts with ``<SPEAKER`` and a space, and lasts to the next such row or
    one that starts with ``</SPEAKER``. ``scene`` counts the scene markers up to
    its first row. The previous speaker is that of the turn before in the same
    scene, else null. A row without text neither begins nor ends a turn.
    """
    text, order = F.col("text"), ["line_no", "entry_id"]
    opens, closes = F.coalesce(text.rlike(OPENING), F.lit(False)), F.coalesce(text.rlike(CLOSING), F.lit(False))
    speaker = T.trim_edges(F.regexp_extract(text, OPENING, 1))
    words = F.coalesce(F.regexp_count(F.lower(T.strip_tags(text)), F.lit(r"\p{L}+")), F.lit(0)).cast("long")
    rows = scripts.select(
        "play_id", *order, F.floor(F.col("line_no") / block_lines).alias("block"), opens.cast("long").alias("opens"),
        F.when(opens | closes, F.struct(*order, opens.alias("opens"), F.when(opens, speaker).alias("speaker"))).alias("tag"),
        T.marker_count(text, "<SCENE").alias("scenes"), words.alias("words"),
    )
    # Each row's latest tag in its block, with the turns and scenes up to there.
    so_far = Window.partitionBy("play_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(
        "play_id", "block", "words", F.max("tag").over(so_far).alias("latest"), F.col("tag").isNotNull().alias("first"),
        F.sum("opens").over(so_far).alias("turn"), F.sum("scenes").over(so_far).alias("scene"),
    )
    spans = rows.groupBy("play_id", "block", "latest").agg(
        F.sum("words").alias("words"), F.max("turn").alias("turn"), F.max("scene").alias("all_scenes"),
        F.max(F.when(F.col("first"), F.col("scene"))).alias("scene"),
    )
    by_block = Window.partitionBy("play_id", "block")
    turns = spans.where("latest.opens").withColumn(
        "previous", F.lag(F.struct("scene", "latest.speaker")).over(by_block.orderBy("latest"))
    )
    return (
        turns.join(_carried(spans), ["play_id", "block"])
        .withColumn("scene", F.col("scenes_before") + F.col("scene"))
        .withColumn("previous", F.coalesce(
            F.when(F.col("previous").isNotNull(), F.struct((F.col("scenes_before") + F.col("previous.scene")).alias("scene"), "previous.speaker")),
            F.col("speaker_before"),
        ))
        .select(
            "play_id",
            (F.col("turns_before") + F.col("turn")).alias("turn"),
            F.col("latest.speaker").alias("speaker"),
            "scene",
            (F.col("words") + F.when(F.col("latest") == F.col("last"), F.col("words_after")).otherwise(0)).alias("words"),
            F.when(F.col("previous.scene") == F.col("scene"), F.col("previous.speaker")).alias("previous_speaker"),
        )
    )


def _carried(spans: DataFrame) -> DataFrame:
    """One row per block: what comes before it, and the words with which later
    blocks continue its last turn."""
    turn = F.when(F.col("latest.opens"), F.struct("latest", "scene"))
    blocks = spans.groupBy("play_id", "block").agg(
        F.max("turn").alias("turns"), F.max("all_scenes").alias("scenes"), F.max("latest").alias("last"), F.max(turn).alias("last_turn"),
        F.coalesce(F.sum(F.when(F.col("latest").isNull(), F.col("words"))), F.lit(0)).alias("head"),
    )
    in_order = Window.partitionBy("play_id").orderBy("block")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("scenes_before", F.coalesce(F.sum("scenes").over(before), F.lit(0)))
    last = F.when(F.col("last_turn").isNotNull(), F.struct(
        (F.col("scenes_before") + F.col("last_turn.scene")).alias("scene"), F.col("last_turn.latest.speaker").alias("speaker")))
    # The words before a block's first tag go on with the last tag before it.
    blocks = blocks.withColumn("owner", F.last(F.when(F.col("last").isNotNull(), F.col("block")), ignorenulls=True).over(before))
    blocks = blocks.withColumn("speaker_before", F.last(last, ignorenulls=True).over(before))
    blocks = blocks.withColumn("turns_before", F.coalesce(F.sum("turns").over(before), F.lit(0)))
    heads = blocks.groupBy("play_id", F.col("owner").alias("block")).agg(F.sum("head").alias("words_after"))
    return blocks.join(heads, ["play_id", "block"], "left").select(
        "play_id", "block", "last", "turns_before", "scenes_before", "speaker_before", F.coalesce("words_after", F.lit(0)).alias("words_after")
    )
