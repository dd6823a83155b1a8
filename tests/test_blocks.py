"""Operators that cut files and plays into blocks, against plain Python over
the whole sequence. Small blocks make most results cross block borders."""

import random
import re

import pytest
from quire.operators.turns import speaker_turns
from quire.plans.phrases import likelihood_ratios, word_pairs


@pytest.mark.parametrize("block_lines", [1, 4, 1000])
def test_turns_match_a_walk_through_the_script(spark, block_lines):
    dice = random.Random(22)
    parts = ["<SPEAKER ANN>", " <SPEAKER  BO >hi there", "<SPEAKER CY", "</SPEAKER>", "<SCENE 1>", "\tto be", "or <Aside>not", "", None, "<SPEAKER ANN><SCENE 2>"]
    rows, expected = [], set()
    for play in range(3):
        speaker, turn, scene, turns = None, 0, 0, []
        for line in range(120):
            text = dice.choice(parts)
            rows.append((play, 2 * line, 1000 * play + line, text))
            text, words = text or "", re.findall("[a-z]+", re.sub("<[^>]*>", "", text or "").lower())
            scene += text.count("<SCENE")
            head = re.match(r"\s*<SPEAKER ([^>]*)", text)
            if head:
                before = turns[-1] if turns else None
                turns.append([play, len(turns) + 1, head[1].strip(), scene, 0, before[2] if before and before[3] == scene else None])
                speaker = turns[-1]
            elif text.startswith("</SPEAKER"):
                speaker = None
            if speaker:
                speaker[4] += len(words)
        expected |= {tuple(t) for t in turns}
    scripts = spark.createDataFrame(rows, "play_id long, line_no long, entry_id long, text string")
    found = [tuple(r) for r in speaker_turns(scripts, block_lines).collect()]
    assert len(found) == len(expected) > 80 and set(found) == expected
    assert speaker_turns(scripts.limit(0), block_lines).collect() == []


def test_word_pairs_need_white_space_alone(spark):
    # In lower case, the letter İ is an i with a mark that is no letter.
    texts = ["To be,  or\tnot to BE o'er İx y", "one", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "sentence string")
    assert [tuple(r) for r in word_pairs(rows).collect()] == [("to", "be"), ("or", "not"), ("not", "to"), ("to", "be"), ("be", "o"), ("er", "i"), ("x", "y")]


def test_likelihood_ratio_of_a_known_table(spark):
    # 10 of 12 pairs begin with a, 9 end with b, and 9 do both:
    # 2 * (9 ln(9/7.5) + 1 ln(1/2.5) + 0 + 2 ln(2/0.5)) = 6.9944
    pairs = [("a", "b")] * 9 + [("a", "c")] + [("d", "c")] * 2
    found = {(r.first_word, r.second_word): r.score for r in likelihood_ratios(spark.createDataFrame(pairs, "first_word string, second_word string")).collect()}
    assert found == {("a", "b"): 6.9944, ("d", "c"): 6.9944}
