"""Corpus globs as whole-path regular expressions.

``**`` matches any characters including ``/``; ``*`` any characters except
``/``; every other character is literal and case-sensitive. The whole path
must match. Hadoop's own glob lets ``**`` span a single folder, so selection
is done on the path column instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def glob_to_regex(glob: str) -> str:
    """Translate a corpus glob to an anchored Java regular expression."""
    out = []
    i = 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            if glob[i : i + 2] == "**":
                out.append(".*")
                i += 2
                continue
            out.append("[^/]*")
        elif ch.isalnum() or ch == "_":
            out.append(ch)
        else:
            out.append("\\" + ch)
        i += 1
    return r"(?s)\A" + "".join(out) + r"\z"


def path_matches(path: Column | str, glob: str) -> Column:
    """True where the whole path matches the glob."""
    c = F.col(path) if isinstance(path, str) else path
    return c.rlike(glob_to_regex(glob))


def glob_regex_column(glob: Column) -> Column:
    """Per-row translation of a glob column into a regex column.

    Used when each row carries its own glob (job requests). Literal
    characters are quoted with ``\\Q...\\E`` runs; ``**`` and ``*`` become
    their regex forms. ``**`` is first parked on U+0000, which a path glob
    cannot contain, so that the single-star rule does not rewrite it.
    """
    quoted = F.replace(glob, F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    parked = F.replace(quoted, F.lit("**"), F.lit("\u0000"))
    single = F.replace(parked, F.lit("*"), F.lit(r"\E[^/]*\Q"))
    double = F.replace(single, F.lit("\u0000"), F.lit(r"\E.*\Q"))
    return F.concat(F.lit(r"(?s)\A\Q"), double, F.lit(r"\E\z"))
