"""Dialogue files cut from acting scripts."""

from hashlib import md5
from pathlib import Path

from quire.operators.dialogue_files import character_lines, write_character_files

SCRIPT = [
    "<ACT 1>", "<SCENE 1>", "<SPEAKER Ann> Good day.", "\tWho goes?", None, "</SPEAKER>", "<Enter Lord>",
    "<SPEAKER Bob>", "A friend.", "<SPEAKER  Ann >\r", "Come in.", "</SPEAKER>", "<SCENE 2>", "<SPEAKER Ann>", "Alone.", "<SPEAKER a/b",
]


def lines_of(spark, block_lines):
    rows = [(play, 10 * i, 100 * play + i, text) for play in (1, 2) for i, text in enumerate(SCRIPT)]
    return character_lines(spark.createDataFrame(rows, "play_id long, line_no long, entry_id long, text string"), block_lines)


def test_characters_get_their_turns_whatever_the_blocks(spark):
    ann = ["<ACT 1><SCENE 1><SPEECH 1>", " Good day.", "\tWho goes?", "</SPEECH 1>", "<SPEECH 2>", "Come in.", "</SPEECH 2>",
           "<SCENE 2><SPEECH 3>", "Alone.", "</SPEECH 3>"]
    want = {("Ann", i): text for i, text in enumerate(ann, 1)}
    want |= {("Bob", 1): "<ACT 1><SCENE 1><SPEECH 1>", ("Bob", 2): "A friend.", ("Bob", 3): "</SPEECH 1>"}
    want |= {("a/b", 1): "<ACT 1><SCENE 2><SPEECH 1>", ("a/b", 2): "</SPEECH 1>"}
    for block_lines in (10, 30, 1000):
        got = lines_of(spark, block_lines).collect()
        assert len(got) == 2 * len(want)
        assert all(want[r["speaker"], r["line_no"]] == r["text"] for r in got)


def test_files_have_names_of_their_own(spark, scratch):
    write_character_files(lines_of(spark, 1000), scratch)
    found = sorted(str(p.relative_to(scratch)) for p in Path(scratch).rglob("*") if p.is_file() and p.suffix != ".crc")
    names = [f"{name}-{md5(who.encode()).hexdigest()}.txt" for name, who in (("Ann", "Ann"), ("Bob", "Bob"), ("a-b", "a/b"))]
    assert found == sorted(f"plays/{play}_characters/{name}" for play in (1, 2) for name in names)
    assert Path(scratch, f"plays/1_characters/{names[1]}").read_text() == "<ACT 1><SCENE 1><SPEECH 1>\nA friend.\n</SPEECH 1>\n"
