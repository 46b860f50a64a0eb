"""Line-first cleaning: made-up pages, and its measures against slow counting."""

import re

from hypothesis import given
from hypothesis import strategies as st

from reckon.llm import line_rules

PROSE = """The river rose after three days of rain and carried off the wooden bridge.
Nobody in the lower village had crossed it since spring, so the loss went unnoticed for a week.
When the miller came back with his cart, he found only two posts and a rope.
He waited until evening, shouted across the water, and slept under a willow.
By morning some boys had built a raft that held him but not his flour."""


def test_bad_lines_go_and_good_prose_stays(spark):
    menu, notice = "Home | News | Sport | Contact", "All rights reserved."
    rows = [(1, f"{menu}\n{PROSE}\n{notice}\nclick here", "x"), (2, "\n".join([menu] * 20 + [PROSE.split("\n")[0] * 4]), "x"),
            (3, None, None), (4, "", "x"), (5, "Too short to judge.", "x"), (6, PROSE, "x"), (6, PROSE, "x")]
    found = line_rules.clean_lines(spark.createDataFrame(rows, "doc_id int, text string, cleaning string")).collect()
    by_id = {r.doc_id: r.cleaning for r in found}
    assert len(found) == len(rows)
    assert by_id[1].cleaned == PROSE and by_id[1].kept
    assert (by_id[1].n_navigation, by_id[1].n_boilerplate, by_id[1].n_punctuation) == (1, 1, 1)
    assert not by_id[2].kept
    assert [by_id[i].kept for i in (3, 4, 5, 6)] == [False, False, False, True]
    assert by_id[3].n_words == 0 and by_id[6].kept_share == 1


def test_symbols_fail_a_line_but_a_price_does_not():
    assert line_rules.line_fault("Word### after%%% word*** is$$$ marked&&& here###.") == "punctuation"
    assert line_rules.line_fault("The ticket to the island costs about $20 in the summer.") is None
    assert line_rules.line_fault("The cookie policy.") == "boilerplate"


def test_empty_table(spark):
    assert line_rules.clean_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@given(st.text(alphabet="ab \n\x0b #|.", max_size=60))
def test_measures_equal_slow_counting(text):
    words = re.split(r"[\x20\x09-\x0D]+", text)
    words = [w for w in words if w]
    repeated = {j for i in range(len(words) - 2) for k in range(len(words) - 2)
                if i != k and words[i:i + 3] == words[k:k + 3] for j in range(i, i + 3)}
    lines = text.split("\n")
    doubled = sum(any(c not in " \t\n\x0b\x0c\r" for c in line) and line in lines[:i] for i, line in enumerate(lines))
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, *_ = line_rules._judge(text, 0.7)
    assert (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) == (
        len(words), len("".join(words)), text.count("#") + text.count("|"), doubled, len(repeated))
