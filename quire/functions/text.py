"""Column expressions for the text semantics of the corpus jobs.

Every function here returns a JVM-side ``Column`` built from Spark's regex and
string functions, so it stays inside whole-stage code generation. Patterns use
Java regex syntax; pass them through the column API (``F.lit``), never through
SQL string literals, which would consume the backslashes.

Words
    A line is split at CR LF, CR or LF into pieces. In each piece every tag
    (``<``, then anything but ``>`` and line breaks, then ``>``) is deleted,
    characters up to U+0020 are trimmed from both ends, the piece is
    lower-cased and every maximal run of Unicode letters is a word. A piece
    that then starts with a non-letter and still holds a letter yields one
    empty word first: this mirrors a leading empty token of a split on
    non-letters, and is counted like any other word.

Sentences
    See :mod:`quire.operators.sentences`; the separator pattern is here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line break as a plain-text reader sees it.
EOL = r"\r\n|\r|\n"

# A tag within one line: '<', then no '>' and no line terminator, then '>'.
TAG = r"<[^>\r\n\x{85}\x{2028}\x{2029}]*>"

# What a trim of characters up to U+0020 removes at both ends.
EDGE = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# One word of a cleaned line. Group 1 is a run of letters. The first
# alternative matches, at the start of a line-break piece, the trimmed leading
# non-letter of a piece that still holds a letter; it captures nothing, so the
# extracted word is the empty string.
LEAD = (
    r"(?:^|(?<=[\r\n]))[\x00-\x09\x0B\x0C\x0E-\x20]*[^\p{L}\x00-\x20]"
    r"(?=[^\r\n\p{L}]*\p{L})"
)
WORDS = LEAD + r"|(\p{L}+)"

# Cut points of sentences inside one line (the line's text plus its LF):
# a full stop ends a record; a tag (which cannot hold a full stop, because
# records are cut first) ends a section and takes the '?'s-then-'!'s run just
# before it; otherwise a sentence ends right after each '!' and '?'.
SENTENCE_CUT = (
    r"\.|\?*!*<[^>\r\n\x{85}\x{2028}\x{2029}.]*>|(?<=[!?])"
)

# Line breaks become spaces; runs of two or more white-space characters
# become one space.
BREAK = r"[\r\n]"
WHITE_RUN = r"[ \t\n\x0B\f\r]{2,}"

# Structure markers: label and the literal, case-sensitive prefix counted.
MARKERS = (("ACTS", "<ACT"), ("SCENES", "<SCENE"), ("SPEECHES", "<SPEECH"))

# The default corpus: per-character dialogue files.
DEFAULT_GLOB = "**/*_characters/*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_tags(c: Column | str) -> Column:
    """Delete every tag, leftmost first, leaving no space behind."""
    return F.regexp_replace(_col(c), F.lit(TAG), F.lit(""))


def trim_edges(c: Column | str) -> Column:
    """Remove characters up to U+0020 from both ends (unlike ``F.trim``)."""
    return F.regexp_replace(_col(c), F.lit(EDGE), F.lit(""))


def words(c: Column | str) -> Column:
    """Array of the words of a text, empty words included, in text order.

    Null text gives null, which ``explode`` turns into no rows.
    """
    cleaned = F.lower(strip_tags(c))
    return F.regexp_extract_all(cleaned, F.lit(WORDS), F.lit(1))


def empty_word_count(c: Column | str) -> Column:
    """Number of empty words a text yields (one per qualifying piece)."""
    cleaned = F.lower(strip_tags(c))
    return F.coalesce(F.regexp_count(cleaned, F.lit(LEAD)), F.lit(0)).cast("long")


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units: a character above U+FFFF counts 2."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("long")


def utf16_key(c: Column | str) -> Column:
    """Sort key that orders strings by UTF-16 code units, as Java compares."""
    return F.encode(_col(c), "UTF-16BE")


def normalize_white(c: Column | str) -> Column:
    """Line breaks to spaces, white-space runs to one space, then trim.

    Line breaks are white space themselves, so replacing every run of two or
    more white-space characters, and every lone CR or LF, by one space in a
    single pass gives the same text as the two steps in turn.
    """
    return trim_edges(F.regexp_replace(_col(c), F.lit(WHITE_RUN + "|" + BREAK), F.lit(" ")))


def sentence_pieces(c: Column | str) -> Column:
    """Pieces of one line (text plus LF) between sentence cut points."""
    return F.split(F.concat(_col(c), F.lit("\n")), SENTENCE_CUT, -1)


def marker_count(c: Column | str, literal: str) -> Column:
    """Non-overlapping, case-sensitive occurrences of a literal; null is 0."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in literal)
    return F.coalesce(F.regexp_count(_col(c), F.lit(pattern)), F.lit(0)).cast("long")


def line_pieces(c: Column | str) -> Column:
    """Lines of a text followed by LF, as a reader splitting at any break.

    The final break ends the last line; nothing follows it.
    """
    body = F.concat(_col(c), F.lit("\n"))
    return F.regexp_extract_all(body, F.lit(r"([^\r\n]*)(?:\r\n|\r|\n)"), F.lit(1))


def utc_hour(c: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp, whatever the session zone."""
    seconds = F.unix_timestamp(_col(c))
    return F.timestamp_seconds(F.floor(seconds / 3600) * 3600)


def utc_date(c: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_timestamp(_col(c)) / 86400).cast("int"))


def utc_label(c: Column | str, session_zone: str) -> Column:
    """A timestamp written as UTC ``yyyyMMddHHmmss``."""
    return F.date_format(F.to_utc_timestamp(_col(c), session_zone), "yyyyMMddHHmmss")
