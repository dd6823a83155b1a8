"""Who speaks in the plays' acting scripts, and who answers whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.tasks import centrality
from quire.operators.dialogue_files import character_lines, write_character_files
from quire.operators.turns import speaker_turns as turns_of
from quire.session import stored, work_dir
from quire.sources.tables import read_table


def speaker_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The speeches of each play in running order:
    ``play_id, turn, speaker, scene, words, previous_speaker``."""
    return turns_of(read_table(spark, data_dir, "play_scripts", ["play_id", "line_no", "entry_id", "text"]))


def exchanges(turns: DataFrame) -> DataFrame:
    """How often, and with how many words, ``speaker`` answers ``replied_to``.

    A turn answers the one before it in its scene, unless the same character
    speaks both.
    """
    replies = turns.where(F.col("previous_speaker") != F.col("speaker"))
    return replies.groupBy("play_id", "speaker", F.col("previous_speaker").alias("replied_to")).agg(
        F.count(F.lit(1)).cast("long").alias("replies"), F.sum("words").cast("long").alias("words")
    )


def dialogue_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who answers whom in each play: ``play_id, speaker, replied_to, replies, words``."""
    return exchanges(speaker_turns(spark, data_dir))


def central(turns: DataFrame, stay: float = 0.85) -> DataFrame:
    """How central each character is to a play's conversation:
    ``play_id, speaker, replies_received, score``.

    Attention walks from character to character. From one who answers others it
    goes to those, as often as they are answered; from one who answers nobody,
    and otherwise with probability ``1 - stay``, to any character of the play.
    A score is the share of time it spends there, so being answered by central
    characters counts for more. A task gets one row per pair of characters of a
    play, however long the play is.
    """
    turns = stored(turns, "turns")
    cast = turns.select("play_id", "speaker", F.lit(None).cast("string").alias("replied_to"), F.lit(0).cast("long").alias("replies")).distinct()
    pairs = cast.unionByName(exchanges(turns).drop("words"))
    return pairs.groupBy("play_id").applyInPandas(centrality(stay, 1e-4), "play_id long, speaker string, replies_received long, score double")


def central_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The characters of all plays by how central they are."""
    return central(speaker_turns(spark, data_dir))


# The same rules over a whole play at once.
def split_scripts_by_character(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write one dialogue file per character below ``root``, for the jobs that read
    such files, and return their lines: ``play_id, speaker, line_no, text``.

    Without ``root`` the files go to a fresh folder under the checkpoint root.
    """
    scripts = read_table(spark, data_dir, "play_scripts", ["play_id", "line_no", "entry_id", "text"])
    lines = stored(character_lines(scripts), "character-lines")
    write_character_files(lines, root or work_dir(spark, "character-files"))
    return lines


SPEAKER_TURNS_CTE = r"""
marked AS (
  SELECT play_id, line_no, entry_id, text,
    coalesce(regexp_matches(text, '^[\x00-\x20]*<SPEAKER '), false) AS opens,
    coalesce(regexp_matches(text, '^[\x00-\x20]*</SPEAKER'), false) AS closes,
    coalesce(len(regexp_extract_all(lower(regexp_replace(text, '<[^>\r\n\x{85}\x{2028}\x{2029}]*>', '', 'g')), '\p{L}+')), 0) AS words,
    coalesce((length(text) - length(replace(text, '<SCENE', ''))) // 6, 0) AS scenes
  FROM play_scripts
),
numbered AS (
  SELECT *, sum((opens OR closes)::INTEGER) OVER w AS span, sum(scenes) OVER w AS scene FROM marked
  WINDOW w AS (PARTITION BY play_id ORDER BY line_no, entry_id ROWS UNBOUNDED PRECEDING)
),
spoken AS (
  SELECT play_id, span, sum(words) AS words, max(CASE WHEN opens THEN scene END) AS scene,
    max(CASE WHEN opens THEN regexp_replace(regexp_extract(text, '^[\x00-\x20]*<SPEAKER ([^>]*)', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END) AS speaker
  FROM numbered GROUP BY play_id, span HAVING bool_or(opens)
),
turns AS (
  SELECT play_id, row_number() OVER w AS turn, speaker, scene::BIGINT AS scene, words::BIGINT AS words,
    CASE WHEN lag(scene) OVER w = scene THEN lag(speaker) OVER w END AS previous_speaker
  FROM spoken WINDOW w AS (PARTITION BY play_id ORDER BY span)
)
"""

SPEAKER_TURNS_SQL = f"WITH {SPEAKER_TURNS_CTE} SELECT * FROM turns"

DIALOGUE_EXCHANGES_SQL = f"""WITH {SPEAKER_TURNS_CTE}
SELECT play_id, speaker, previous_speaker AS replied_to, count(*)::BIGINT AS replies, sum(words)::BIGINT AS words
FROM turns WHERE previous_speaker <> speaker GROUP BY ALL"""

SPLIT_SCRIPTS_SQL = r"""WITH marked AS (
  SELECT play_id, line_no, entry_id, text, coalesce(regexp_matches(text, '^[\x00-\x20]*<SPEAKER '), false) AS opens,
    coalesce(regexp_matches(text, '^[\x00-\x20]*</SPEAKER'), false) AS closes,
    coalesce(len(string_split(text, '<ACT')) - 1, 0) AS acts, coalesce(len(string_split(text, '<SCENE')) - 1, 0) AS scenes
  FROM play_scripts
),
numbered AS (
  SELECT *, sum((opens OR closes)::INTEGER) OVER w AS span, sum(acts) OVER w AS act, sum(scenes) OVER w AS scene FROM marked
  WINDOW w AS (PARTITION BY play_id ORDER BY line_no, entry_id ROWS UNBOUNDED PRECEDING)
),
turns AS (
  SELECT play_id, span, act, scene,
    regexp_replace(regexp_extract(text, '^[\x00-\x20]*<SPEAKER ([^>]*)', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS speaker
  FROM numbered WHERE opens
),
own AS (
  SELECT *, row_number() OVER w AS n, coalesce(lag(act) OVER w, 0) AS act_before, coalesce(lag(scene) OVER w, 0) AS scene_before
  FROM turns WINDOW w AS (PARTITION BY play_id, speaker ORDER BY span)
),
lines AS (
  SELECT play_id, speaker, span, 0 AS part, 0 AS line_no, 0 AS entry_id,
    CASE WHEN act <> act_before THEN '<ACT ' || act || '>' ELSE '' END
    || CASE WHEN scene <> scene_before THEN '<SCENE ' || scene || '>' ELSE '' END || '<SPEECH ' || n || '>' AS text FROM own
  UNION ALL SELECT play_id, speaker, span, 2, 0, 0, '</SPEECH ' || n || '>' FROM own
  UNION ALL SELECT play_id, speaker, span, 1, line_no, entry_id,
    CASE WHEN opens THEN CASE WHEN contains(text, '>') THEN substr(text, instr(text, '>') + 1) END ELSE r.text END
  FROM numbered r JOIN own USING (play_id, span)
  WHERE r.text IS NOT NULL AND (NOT opens OR (contains(text, '>') AND regexp_matches(substr(text, instr(text, '>') + 1), '[^\x00-\x20]')))
)
SELECT play_id, speaker, row_number() OVER (PARTITION BY play_id, speaker ORDER BY span, part, line_no, entry_id) AS line_no, text FROM lines"""
