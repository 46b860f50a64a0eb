"""Cleans texts line by line before judging them as a whole.

Web pages mix prose with menus, buttons and notices.  Rules on whole documents
either drop good prose for its surroundings or keep both.  Here every line is
judged first and what fails is removed; a document is rejected only if too
little of it is left, or if its wording repeats itself.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
# A sentence ends with one of these marks, perhaps inside closing quotes or brackets.
SENTENCE_END = re.compile(r"""[.!?…。！？؟।:;]["'”’»)\]]*\s*$""")
# Menu items stand between such separators.
SEPARATOR = re.compile(r"\s[|»›•·/>]\s")
# Notices that sites put on every page, in the languages of the corpus, and how notices begin. Lower case.
NOTICES = ["all rights reserved", "alle rechte vorbehalten", "tous droits réservés", "todos los derechos reservados", "cookies",
           "cookie policy", "javascript", "terms of use", "terms of service", "privacy policy", "lorem ipsum"]
NOTICE_STARTS = ("licensed under ", "released under ", "this work is licensed under ", "copyright ", "©")
MOST_SYMBOLS = 0.05
RESULT = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, cleaned string,
    kept_share double, n_punctuation long, n_navigation long, n_boilerplate long, base_failed boolean, kept boolean"""


def line_fault(line: str) -> str | None:
    """The rule that a line fails, or None.

    ``boilerplate``: a notice.  ``navigation``: three or more items between
    separators.  ``punctuation``: no end of a sentence, or more than one
    character in twenty is a symbol.
    """
    lower = line.lower()
    if any(map(lower.__contains__, NOTICES)) or lower.lstrip().startswith(NOTICE_STARTS):
        return "boilerplate"
    if len(SEPARATOR.findall(line)) >= 2:
        return "navigation"
    if not SENTENCE_END.search(line) or len(SYMBOL.findall(line)) > MOST_SYMBOLS * len(line):
        return "punctuation"
    return None


def repeated_words(words: list[str]) -> int:
    """Words that lie in a window of three words found more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def _judge(text: str | None, least_kept: float) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    seen, kept, faults = set(), [], Counter()
    repeated_lines = size = kept_size = 0
    for line in text.split("\n"):
        if not WORD.search(line):
            kept.append(line)
            continue
        repeated_lines += line in seen
        fault = "boilerplate" if line in seen else line_fault(line)
        seen.add(line)
        size += len(line)
        if fault is None:
            kept.append(line)
            kept_size += len(line)
        else:
            faults[fault] += 1
    repeats = repeated_words(words)
    share = kept_size / size if size else 0.0
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    return (len(words), sum(map(len, words)), len(SYMBOL.findall(text)), repeated_lines, repeats, "\n".join(kept), share,
            faults["punctuation"], faults["navigation"], faults["boilerplate"], failed, not failed and share >= least_kept)


def clean_lines(docs: DataFrame, name: str = "cleaning", least_kept: float = 0.7) -> DataFrame:
    """``docs`` with the struct column ``name``: the cleaned text, why lines went, and the verdict ``kept``.

    Lines that fail ``line_fault`` or repeat an earlier line are removed.
    ``kept`` is false if less than ``least_kept`` of the characters in lines
    with words is left, if the text has fewer than 50 words, or if over half of
    its words lie in repeated windows of three.  A NULL or empty text has no
    words and is not kept; a column called ``name`` is replaced.
    """
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_judge(t, least_kept) for t in texts], columns=[f.split()[0] for f in RESULT.split(",")])
    return docs.withColumn(name, F.pandas_udf(run, RESULT)("text"))
