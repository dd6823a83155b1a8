"""Corner cases of the text and parameter rules. All texts are made up for the
tests."""

import gzip
import os

from quire.functions import text as T
from quire.operators.sentences import file_sentences
from quire.plans.files import _utf8_ok


def test_trim_stops_at_unicode_line_ends(spark):
    texts = [" ab \u0085", "ab  ", " \tab\n", "a\nb "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(T.trim_edges("t")).collect()] == ["ab \u0085", "ab  ", "ab", "a\nb"]


def test_control_characters_keep_their_line(spark):
    lines = [(1, i, i, "p", t) for i, t in enumerate(["foo", "\x01", "bar", " ", "end"])]
    df = spark.createDataFrame(lines, "file_id long, line_no long, line_id long, path string, text string")
    assert [r.sentence for r in file_sentences(df).collect()] == ["foo \x01 bar end"]


def test_encoding_names_ignore_white_space(spark):
    df = spark.createDataFrame([("utf-8\t",), (" UTF-8",), (None,), ("latin-1",)], "encoding string")
    assert [r[0] for r in df.select(_utf8_ok()).collect()] == [True, True, True, False]
