"""One dialogue file per character, cut from acting scripts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.functions.tasks import file_writer
from quire.operators.sequence import DEFAULT_BLOCK_LINES, running_aggregate
from quire.operators.turns import CLOSING, OPENING
from quire.session import stored

_SPOKEN = rf"(?s){OPENING}>(.*)"


def spoken_rows(scripts: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """The rows of ``scripts`` that belong to a turn: ``play_id, line_no, entry_id,
    text, opening, act, scene``.

    ``opening`` holds ``line_no, entry_id, opens, speaker`` of the turn's first
    row. ``act`` and ``scene`` count the markers up to the row. In the first row
    ``text`` is what follows the speaker's tag, null if that is blank.
    """
    text, order = F.col("text"), ["line_no", "entry_id"]
    opens, closes = F.coalesce(text.rlike(OPENING), F.lit(False)), F.coalesce(text.rlike(CLOSING), F.lit(False))
    speaker = F.when(opens, T.trim_edges(F.regexp_extract(text, OPENING, 1)))
    rows = running_aggregate(
        scripts.select("play_id", *order, "text"), ["play_id"], order, F.floor(F.col("line_no") / block_lines),
        {
            "opening": ("max", F.when(opens | closes, F.struct(*order, opens.alias("opens"), speaker.alias("speaker")))),
            "act": ("sum", T.marker_count(text, "<ACT")),
            "scene": ("sum", T.marker_count(text, "<SCENE")),
        },
    )
    after = F.regexp_extract(text, _SPOKEN, 2)
    said = F.when(~opens, text).when(after.rlike(r"[^\x00-\x20]"), after)
    return rows.where("opening.opens").withColumn("text", said)


def character_lines(scripts: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """The lines of each character's file: ``play_id, speaker, line_no, text``.

    ``scripts`` has ``play_id, line_no, entry_id, text``. The character's turns
    follow each other, each between ``<SPEECH n>`` and ``</SPEECH n>``. A turn in
    another act or scene than the character's last one says so in its first line.
    Lines are numbered block by block, so no play or character needs one task.
    """
    rows = stored(spoken_rows(scripts, block_lines), "spoken-rows")
    is_first = (F.col("line_no") == F.col("opening.line_no")) & (F.col("entry_id") == F.col("opening.entry_id"))
    turns = rows.groupBy("play_id", "opening").agg(
        F.max(F.when(is_first, F.col("act"))).alias("act"), F.max(F.when(is_first, F.col("scene"))).alias("scene"),
        F.max(F.struct("line_no", "entry_id")).alias("end"),
    ).select("play_id", "opening.speaker", "opening.line_no", "opening.entry_id", "act", "scene", "end")
    place, owner = ["line_no", "entry_id"], ["play_id", "speaker"]
    block = F.floor(F.col("line_no") / block_lines)
    # Acts and scenes never go back, so the highest before is the latest before.
    turns = running_aggregate(turns, owner, place, block, {
        "turns_before": ("sum", F.lit(1)), "act_before": ("max", F.col("act")), "scene_before": ("max", F.col("scene")),
    }, include_current=False)

    def marker(name: str):
        now, before = F.col(name), F.coalesce(f"{name}_before", F.lit(0))
        return F.when(now != before, F.concat(F.lit(f"<{name.upper()} "), now.cast("string"), F.lit(">"))).otherwise("")

    speech = F.concat(F.lit("SPEECH "), (F.col("turns_before") + 1).cast("string"), F.lit(">"))
    heads = turns.select(*owner, *place, F.lit(0).alias("part"), F.concat(marker("act"), marker("scene"), F.lit("<"), speech).alias("text"))
    ends = turns.select(*owner, "end.line_no", "end.entry_id", F.lit(2).alias("part"), F.concat(F.lit("</"), speech).alias("text"))
    said = rows.where(F.col("text").isNotNull()).select("play_id", "opening.speaker", *place, F.lit(1).alias("part"), "text")
    lines = running_aggregate(heads.unionByName(said).unionByName(ends), owner, [*place, "part"], block, {"number": ("sum", F.lit(1))})
    return lines.select(*owner, F.col("number").cast("long").alias("line_no"), "text")


def write_character_files(lines: DataFrame, root: str) -> None:
    """Write each character's lines as one UTF-8 text file,
    ``<root>/plays/<play_id>_characters/<name>.txt``.

    ``<name>`` holds the start of the character's name and a hash of all of it, so
    that names of any length and with any signs get files of their own. Files of
    the same characters from an earlier run are replaced, each once it is complete.
    Tasks write them under their own names, so the driver moves none.
    """
    readable = F.regexp_replace(F.substring("speaker", 1, 40), "[^A-Za-z0-9]+", "-")
    path = F.concat(F.lit("plays/"), F.col("play_id").cast("string"), F.lit("_characters/"), readable, F.lit("-"), F.md5("speaker"), F.lit(".txt"))
    named = lines.select(path.alias("path"), "line_no", "text").repartition("path").sortWithinPartitions("path", "line_no")
    named.select("path", "text").mapInArrow(file_writer(root), "files long").agg(F.sum("files")).collect()
