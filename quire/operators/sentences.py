"""Records, sentences and speeches: units that run across line boundaries.

A file's content is its non-null line texts in file order (line_no, then
line_id), each followed by LF. Splitting that content never needs the whole
file in one place: every line is cut at the split points that fall inside it,
so a unit is either a piece strictly inside one line, or the last piece of
one line, any lines without a split point, and the first piece of a later
line. Lines are partitioned by (file, block of line numbers); within a block
a window numbers the units, interior pieces are complete as they are, and
edge pieces are grouped in place. Only units crossing a block boundary are
numbered across blocks and merged in a second, small step, so a large file
is spread over many tasks and its text is shuffled once.

Sentences follow the sentence job's rules: records end at every full stop;
each record gets a trailing space and is cut at tags; in each section line
breaks become spaces, white-space runs become one space and the run of '?'s
then '!'s just before a tag is dropped; sections are cut after each '!' and
'?'; pieces are trimmed and empty ones dropped. All cut points fall inside a
line, so one regex split per line finds them (``SENTENCE_CUT``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.operators.sequence import DEFAULT_BLOCK_LINES

ORDER = ("line_no", "line_id")


def _block(block_lines: int) -> Column:
    return F.floor(F.col("line_no") / F.lit(block_lines))


def _visible(piece: Column) -> Column:
    """Whether a piece has a character that trimming leaves."""
    return piece.rlike(r"[^\x00-\x20]")


def spanning_segments(
    lines: DataFrame,
    split: Callable[[Column], Column],
    keep_piece: Callable[[Column], Column] | None = None,
    block_lines: int = DEFAULT_BLOCK_LINES,
    by: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Cut each file's content with ``split`` and rejoin units across lines.

    ``lines`` has ``by`` (default ``file_id``), ``line_no, line_id, path,
    text``; null texts are skipped. ``split(text)`` returns the pieces of one
    line's text plus its LF, in order; consecutive pieces are separated by a
    split point. ``keep_piece(piece)``, if given, leaves out pieces that
    cannot change a unit's text (for example blank ones). Result: ``by, line_no,
    line_id, k, path, text, pieces`` with one row per unit, keyed by its first
    piece; ``pieces`` is the number of kept pieces joined into the unit.
    ``first_line_id`` and ``last_line_id`` are the lines of its first and last
    visible character (one above U+0020), null if it has none.

    Lines are hash-partitioned by (file, block of line numbers) and one
    window gives each line its count of earlier split points in the block
    (``_off``) and the block's total. Units inside one line are complete and
    need no window. Edge pieces are grouped by (file, block, local unit id),
    which the window's partitioning already satisfies, so they are not
    shuffled again. Only units that touch a block boundary or a file's ends
    stay open; those few are numbered globally from the block totals and
    merged in a small final grouping.
    """
    by = list(by)
    src = lines.where(F.col("text").isNotNull()).select(
        *by, "line_no", "line_id", "path", split(F.col("text")).alias("pieces")
    )
    src = src.withColumn("m", F.size("pieces")).withColumn("_blk", _block(block_lines))
    ordered = Window.partitionBy(*by, "_blk").orderBy(*ORDER)
    cuts = F.col("m") - 1
    src = src.withColumn(
        "_off", F.coalesce(F.sum(cuts).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn(
        "_tot", F.sum(cuts).over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    )
    pieces = src.select(
        *by, "_blk", "_tot", "line_no", "line_id", "path", "m", "_off",
        F.posexplode("pieces").alias("k", "piece"),
    ).withColumn("seg", F.col("_off") + F.col("k")).withColumn("k", F.col("k").cast("int"))
    keep = keep_piece(F.col("piece")) if keep_piece is not None else F.lit(True)
    edge = (F.col("k") == 0) | (F.col("k") == F.col("m") - 1)

    # Interior pieces are complete. They are read from the same windowed rows
    # as the edge pieces (the test on the block offset is always true), so
    # every branch below shares one shuffle of the text.
    inner = pieces.where(~edge & keep & (F.col("_off") >= 0)).select(
        *by, "line_no", "line_id", "k", "path", F.col("piece").alias("text"), F.lit(1).alias("pieces"),
        F.when(_visible(F.col("piece")), F.col("line_id")).alias("first_line_id"),
        F.when(_visible(F.col("piece")), F.col("line_id")).alias("last_line_id"),
    )
    # The path of a unit is that of its first kept piece; it is aggregated
    # apart from the pieces so that a query that does not use it can drop it
    # in every branch alike.
    part = F.struct("line_no", "line_id", "k", "piece")
    position = F.struct("line_no", "line_id", "k")
    groups = (
        pieces.where(edge)
        .groupBy(*by, "_blk", "seg")
        .agg(
            F.first("_tot").alias("_tot"),
            F.max(F.col("k") > 0).alias("has_start"),
            F.max(F.col("k") < F.col("m") - 1).alias("has_end"),
            F.sort_array(F.collect_list(F.when(keep, part))).alias("parts"),
            F.min_by(F.when(keep, F.col("path")), F.when(keep, position)).alias("path"),
        )
    )
    complete = F.col("has_start") & F.col("has_end")

    def rows(df: DataFrame) -> DataFrame:
        first = F.col("parts")[0]
        lines = F.transform(F.filter("parts", lambda p: _visible(p["piece"])), lambda p: p["line_id"])
        return df.where(F.size("parts") > 0).select(
            *by,
            first["line_no"].alias("line_no"),
            first["line_id"].alias("line_id"),
            first["k"].alias("k"),
            "path",
            F.array_join(F.transform("parts", lambda p: p["piece"]), "").alias("text"),
            F.size("parts").alias("pieces"),
            F.get(lines, F.lit(0)).alias("first_line_id"),
            F.get(lines, F.size(lines) - 1).alias("last_line_id"),
        )

    done = rows(groups.where(complete))
    open_ = groups.where(~complete)
    # Every block has exactly one open unit with local id 0 (the one its first
    # line continues), so summing the block totals of those units over the
    # earlier blocks of the file numbers the open units globally. The open
    # units are few (at most two per block), so this window is small.
    earlier = Window.partitionBy(*by).orderBy("_blk").rangeBetween(Window.unboundedPreceding, -1)
    carry = F.coalesce(F.sum(F.when(F.col("seg") == 0, F.col("_tot"))).over(earlier), F.lit(0))
    numbered = open_.withColumn("gseg", carry + F.col("seg"))
    merged = numbered.groupBy(*by, "gseg").agg(
        F.sort_array(F.collect_list(F.struct("_blk", "parts"))).alias("chunks"),
        F.min_by("path", F.when(F.size("parts") > 0, F.col("_blk"))).alias("path"),
    ).select(*by, "path", F.flatten(F.transform("chunks", lambda c: c["parts"])).alias("parts"))
    return inner.unionByName(done).unionByName(rows(merged))


def _not_blank(piece: Column) -> Column:
    """Whether a piece has more than white space; control characters count,
    as they keep the white space around them apart."""
    return piece.rlike(r"[^ \t\n\x0B\f\r]")


def file_sentences(
    lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES, by: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Every sentence of every file: ``file_id, line_no, line_id, k, path,
    first_line_id, last_line_id, sentence, length`` (length in UTF-16 code
    units), repeats kept.

    Blank pieces are dropped before rejoining: a unit's first piece always
    ends with the LF of its line, so blank pieces between two non-blank ones
    could only add white space that collapses to the same single space.
    """
    segs = spanning_segments(lines, T.sentence_pieces, keep_piece=_not_blank, block_lines=block_lines, by=by)
    out = segs.select(
        *by, "line_no", "line_id", "k", "path", "first_line_id", "last_line_id", T.normalize_white("text").alias("sentence")
    ).where(F.col("sentence") != "")
    return out.withColumn("length", T.utf16_length("sentence"))


def number_sentences(sentences: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Add ``seq``, the 1-based order of each sentence within its file.

    A sentence's number is its place in its block of lines plus the sentences of
    earlier blocks. Those are counted from the same cut and shuffled text, which
    Spark reuses, so no sentence is written before it has its number.
    """
    rows = sentences.withColumn("_blk", _block(block_lines))
    blocks = rows.groupBy("file_id", "_blk").agg(F.count(F.lit(1)).alias("_held"))
    earlier = Window.partitionBy("file_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_id", "_blk", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("file_id", "_blk").orderBy(*ORDER, "k"))
    numbered = rows.withColumn("_place", place).join(blocks, ["file_id", "_blk"])
    return numbered.select(*sentences.columns, (F.col("_before") + F.col("_place")).cast("long").alias("seq"))


def file_records(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Records of each file's content ending at a full stop (dropped).

    Line breaks, tags and case stay. A final full stop that ends the content
    leaves no empty record: the content always ends with LF, so the last
    piece is never empty. Result: ``file_id, path, line_no, line_id, k, text``.
    """

    def split_dots(text: Column) -> Column:
        return F.split(F.concat(text, F.lit("\n")), r"\.", -1)

    return spanning_segments(lines, split_dots, block_lines=block_lines)


def file_lines(lines: DataFrame) -> DataFrame:
    """Lines of each file's content as a reader splitting at CR LF, CR or LF.

    Every row's text is followed by LF, so no line crosses rows and no
    shuffle is needed. Result: ``path, text``.
    """
    return lines.where(F.col("text").isNotNull()).select(
        "path", F.explode(T.line_pieces("text")).alias("text")
    )


def speeches(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Every speech of every file: ``file_id, open_line_no, path, lines, words``.

    A speech opens at a row containing ``<SPEECH`` and runs up to the next
    row containing ``<SPEECH`` or ``</SPEECH``. ``lines`` counts its non-null
    rows after the opening one, ``words`` its non-empty words.

    Words are counted before anything is shuffled, so only numbers move. Rows
    are summed per block and latest marker; then the few sums at a block's
    ends are joined up with those of the blocks before and after.
    """
    text = F.col("text")
    is_marker = text.contains("<SPEECH") | text.contains("</SPEECH")
    marker = F.struct("line_no", "line_id", text.contains("<SPEECH").alias("opens"), "path")
    words = F.regexp_count(F.lower(T.strip_tags("text")), F.lit(r"\p{L}+")).cast("long")
    rows = lines.where(text.isNotNull()).select(
        "file_id", *ORDER, _block(block_lines).alias("block"), F.when(is_marker, marker).alias("marker"), words.alias("words")
    )
    block = Window.partitionBy("file_id", "block")
    sums = (
        rows.withColumn("latest", F.max("marker").over(block.orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("last", F.max("marker").over(block))
        .groupBy("file_id", "block", "latest", "last")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("words").alias("words"))
    )
    is_open = F.coalesce(F.col("latest") == F.col("last"), F.lit(True))
    so_far = Window.partitionBy("file_id").orderBy("block", F.asc_nulls_first("latest")).rowsBetween(Window.unboundedPreceding, 0)
    joined = (
        sums.where(is_open)
        .withColumn("latest", F.last("latest", ignorenulls=True).over(so_far))
        .groupBy("file_id", "latest")
        .agg(F.sum("rows").alias("rows"), F.sum("words").alias("words"))
    )
    found = sums.where(~is_open).select("file_id", "latest", "rows", "words").unionByName(joined)
    return found.where("latest.opens").select(
        "file_id",
        F.col("latest.line_no").alias("open_line_no"),
        F.col("latest.path").alias("path"),
        (F.col("rows") - 1).alias("lines"),
        "words",
    )


def record_sentences(records: DataFrame, key: str = "seq_no", text: str = "text") -> DataFrame:
    """Sentences of self-contained records (text plus LF each): ``key,
    sentence, length``. No sentence spans two records, so no grouping is
    needed."""
    pieces = records.where(F.col(text).isNotNull()).select(
        key, F.explode(T.sentence_pieces(text)).alias("piece")
    )
    out = pieces.where(_not_blank(F.col("piece"))).select(key, T.normalize_white("piece").alias("sentence"))
    return out.where(F.col("sentence") != "").withColumn("length", T.utf16_length("sentence"))
