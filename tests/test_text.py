"""Word, sentence, marker and glob rules on hand-written cases."""

import pytest
from pyspark.sql import functions as F

from compare import lines_df
from quire.functions import text as T
from quire.functions.glob import glob_to_regex, path_matches
from quire.operators.ranking import by_length, top_n
from quire.operators.sentences import file_lines, file_records, file_sentences, number_sentences, record_sentences
from quire.operators.words import explode_words

WORD_CASES = [
    ("The cat, the HAT.", ["the", "cat", "the", "hat"]),
    ("touch'd", ["touch", "d"]),
    ("'Tis so", ["", "tis", "so"]),
    ("\t Good day", ["good", "day"]),
    ("<SPEECH 1>", []),
    ("123 ...", []),
    ("fore<b>cast", ["forecast"]),
    ("Été 2x über_all", ["été", "x", "über", "all"]),
    ("a < b and c > d", ["a", "d"]),
    ("<open\nclose>", ["", "open", "close"]),
    ("éa", ["e", "a"]),
    ("", []),
    ("x\r\n'a\r'b\n\n  ,c", ["x", "", "a", "", "b", "", "c"]),
]


@pytest.mark.parametrize("text,expected", WORD_CASES)
def test_words(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(T.words("t").alias("w")).first()["w"]
    assert got == expected


def test_null_text_has_no_words(spark):
    df = spark.createDataFrame([(None,)], "text string")
    assert explode_words(df).count() == 0


SENTENCE_CASES = [
    ("One. Two! Three? Four", ["One", "Two!", "Three?", "Four"]),
    ("Go!", ["Go!"]),
    ("a\r\n  b", ["a b"]),
    ("a\tb", ["a\tb"]),
    ("left<X>right", ["left", "right"]),
    ("Hi!! there", ["Hi!", "!", "there"]),
    ("What?! No", ["What?", "!", "No"]),
    ("Stop!<X>", ["Stop"]),
    ("Stop!\n<X>", ["Stop!"]),
    ("What?!<X>", ["What"]),
    ("Pi is 3.14", ["Pi is 3", "14"]),
    ("<Exit.> Bye", ["<Exit", "> Bye"]),
    ("Ay. Ay.", ["Ay", "Ay"]),
    ("...", []),
    ("<A>!<B>", []),
    ("What!?<X>", ["What!"]),
]


@pytest.mark.parametrize("text,expected", SENTENCE_CASES)
def test_sentences_single_line(spark, text, expected):
    got = number_sentences(file_sentences(lines_df(spark, [text]))).orderBy("seq").collect()
    assert [r["sentence"] for r in got] == expected


# One small play file for all four jobs (dialogue lines start with a tab).
PLAY = [
    "<SPEECH 1><ACT 1><SCENE 1>",
    "\tThe tide is high, and the harbour",
    "\tsleeps. Who rings the bell?",
    "</SPEECH 1>",
    "<SPEECH 2><SCENE 2>",
    "\t'Tis the watchman! The bell is crack'd.",
    "</SPEECH 2>",
]


@pytest.mark.parametrize("block", [1, 2, 3, 1 << 16])
def test_sentences_across_lines_and_blocks(spark, block):
    got = number_sentences(file_sentences(lines_df(spark, PLAY), block_lines=block), block_lines=block)
    rows = [(r["seq"], r["sentence"], r["length"]) for r in got.orderBy("seq").collect()]
    assert rows == [
        (1, "The tide is high, and the harbour sleeps", 40),
        (2, "Who rings the bell?", 19),
        (3, "'Tis the watchman!", 18),
        (4, "The bell is crack'd", 19),
    ]


@pytest.mark.parametrize("block", [1, 2, 1 << 16])
def test_sentence_spans_leave_out_what_is_around(spark, block):
    texts = ["<A>", " One", None, "", "<b>\x01", "two", " \x02", ". Three! Four", "<c>?!", "five", "\x03.\t", "six"]
    got = number_sentences(file_sentences(lines_df(spark, texts), block_lines=block), block_lines=block).orderBy("seq")
    rows = [(r["sentence"], r["first_line_id"] % 100, r["last_line_id"] % 100) for r in got.collect()]
    assert rows == [("One", 2, 2), ("two", 6, 6), ("Three!", 8, 8), ("Four", 8, 8), ("?", 9, 9), ("!", 9, 9), ("five", 10, 10), ("six", 12, 12)]


def test_a_span_covers_all_lines_of_a_sentence(spark):
    # Every line holds one word of a sentence, with its own number in it.
    texts = [f"w{i}" + (". " if i % 7 == 0 else "") for i in range(1, 50)]
    got = number_sentences(file_sentences(lines_df(spark, texts), block_lines=5), block_lines=5).collect()
    assert len(got) == 7
    for r in got:
        words = r["sentence"].split()
        assert [r["first_line_id"] % 100, r["last_line_id"] % 100] == [int(words[0][1:]), int(words[-1][1:])]


def test_sentences_skip_null_lines_and_gaps(spark):
    texts = ["open", None, "still open", "done.", "next"]
    rows = [(1, [1, 5, 9, 100000, 200001][i], i, "p", t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "file_id long, line_no long, line_id long, path string, text string")
    got = [r["sentence"] for r in number_sentences(file_sentences(df, block_lines=4), block_lines=4).orderBy("seq").collect()]
    assert got == ["open still open done", "next"]


def test_longest_words_tie_order(spark):
    # Published ranking of the longest words: equal lengths in reverse text order.
    words = ["anthropophaginian", "superserviceable", "indistinguishable", "honorificabilitudinitatibus",
             "undistinguishable", "a"]
    vocab = spark.createDataFrame([(w,) for w in words], "word string").withColumn("length", T.utf16_length("word"))
    got = [(r["word"], r["length"]) for r in top_n(vocab, 5, by_length("word")).orderBy("rank").collect()]
    assert got == [("honorificabilitudinitatibus", 27), ("undistinguishable", 17), ("indistinguishable", 17),
                   ("anthropophaginian", 17), ("superserviceable", 16)]


def test_utf16_length_and_order(spark):
    df = spark.createDataFrame([("\U0001F600a",), ("￿b",)], "w string")
    got = df.select(T.utf16_length("w").alias("n")).collect()
    assert [r["n"] for r in got] == [3, 2]
    ordered = [r["w"] for r in df.orderBy(T.utf16_key("w")).collect()]
    assert ordered == ["\U0001F600a", "￿b"]


def test_top_n_rejects_negative_and_allows_zero(spark):
    df = spark.createDataFrame([("a", 1)], "word string, occurrences long")
    assert top_n(df, 0, [F.desc("occurrences")]).count() == 0
    with pytest.raises(ValueError):
        top_n(df, -1, [F.desc("occurrences")])


GLOB_CASES = [
    ("x/Title_characters/_NOTES.txt", True),
    ("x/Title_characters/A.txt.gz", True),
    ("a/b/Q R_characters/Y.txt", True),
    ("x/Title.txt", False),
    ("x/Title_characters/cuts/A.txt", False),
    ("x/Title_Characters/A.txt", False),
    ("Title_characters/A.txt", False),
]


@pytest.mark.parametrize("path,selected", GLOB_CASES)
def test_default_glob(spark, path, selected):
    df = spark.createDataFrame([(path,)], "path string")
    assert df.where(path_matches("path", T.DEFAULT_GLOB)).count() == int(selected)


def test_glob_quotes_regex_characters():
    assert glob_to_regex("a+b/(c)*.txt") == r"(?s)\Aa\+b\/\(c\)[^/]*\.txt\z"


def test_scan_lines_breaks(spark):
    df = lines_df(spark, ["one\r", "", "two\r\nthree\rfour", None])
    got = [r["text"] for r in file_lines(df).collect()]
    assert sorted(got) == sorted(["one", "", "two", "three", "four"])


def test_records_cross_lines_and_keep_breaks(spark):
    df = lines_df(spark, ["a.b", "c", "<Exit.>d."])
    got = [r["text"] for r in file_records(df, block_lines=1).orderBy("line_no", "k").collect()]
    assert got == ["a", "b\nc\n<Exit", ">d", "\n"]


def test_record_sentences_do_not_span_records(spark):
    df = spark.createDataFrame([(1, "no end"), (2, "still. Go!")], "seq_no long, text string")
    got = sorted(r["sentence"] for r in record_sentences(df).collect())
    assert got == ["Go!", "no end", "still"]
