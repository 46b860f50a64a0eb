"""Judging URLs by pattern rules, of which each URL meets only a few.

A pattern is matched against the host and path. ``||`` at its start stands for
the beginning of the host or of any of its parent domains, ``^`` for a
character that is neither letter nor digit, or an end, and ``*`` for anything.
Every rule is filed under the rarest of the words that a matching URL must
contain; a URL looks up its own words and runs only the expressions found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile("[a-z0-9]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for URLs that ``pattern`` matches; ``name`` is what reports show."""

    verdict: str
    pattern: str
    name: str

    def expression(self) -> re.Pattern:
        body = self.pattern.removeprefix("||")
        parts = {"*": ".*", "^": "(?:[^a-zA-Z0-9]|^|$)"}
        text = "".join(parts.get(c) or re.escape(c) for c in body)
        return re.compile((r"\A(?:[^/]*\.)?" if body != self.pattern else "") + text, re.DOTALL)

    def words(self) -> list[str]:
        """Lower-case words that stand alone in every URL the pattern matches."""
        body = self.pattern.removeprefix("||")
        anchored = body != self.pattern
        return [m[0] for m in WORD.finditer(body.lower())
                if (body[m.start() - 1] != "*" if m.start() else anchored) and body[m.end():m.end() + 1] not in ("", "*")]


def site_rules(listed: list[tuple[str, str]]) -> list[Rule]:
    """Rules for hosts with all their subdomains, from verdicts and ``host/path`` beginnings."""
    return [Rule(verdict, "||" + site, site) for verdict, site in listed]


def read_rules(listed: str) -> list[Rule]:
    """Rules from a text with a pattern per line: those after ``@@`` allow, others block, ``#`` starts a comment."""
    lines = [line.strip() for line in listed.splitlines()]
    return [Rule("allow" if line.startswith("@@") else "block", line.removeprefix("@@"), line)
            for line in lines if line and not line.startswith("#")]


def word_rules(verdict: str, words: list[str]) -> list[Rule]:
    """Rules for single words anywhere in the host or path."""
    return [Rule(verdict, f"^{w}^", w) for w in words]


def host_of(url: Column) -> Column:
    """From the first ``://`` to the path, query or fragment, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, tiers: list[list[Rule]], default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``tier``, ``rule`` and ``verdict`` for every row of ``pages``.

    The first of ``tiers`` with a match decides, in it the longest pattern
    (ties: the one listed first). URLs that no rule matches, and those that
    are NULL or have no ``://``, get ``default`` and a NULL ``tier`` and ``rule``.
    """
    rules = [(tier, rule) for tier, listed in enumerate(tiers) for rule in listed]
    words = sorted({w for _, rule in rules for w in rule.words()})
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    # Only words of the rules are counted, so this holds a row per such word at most.
    seen = (urls.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")),
                                                                      F.lit("([a-z0-9]+)")))).alias("word"))
            .where(F.col("word").isin(words)).groupBy("word").count().collect())
    count = dict(map(tuple, seen))
    filed: dict[str | None, list[int]] = {}
    for i, (_, rule) in enumerate(rules):
        filed.setdefault(min(rule.words(), key=lambda w: (count.get(w, 0), w), default=None), []).append(i)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expressions = [rule.expression() for _, rule in rules]
        order = sorted(range(len(rules)), key=lambda i: (rules[i][0], -len(rules[i][1].pattern), i))
        rank = {i: n for n, i in enumerate(order)}
        for batch in batches:
            found = []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True):
                url = host + path
                candidates = {i for w in {None, *WORD.findall(url.lower())} for i in filed.get(w, ())}
                found.append(next((i for i in sorted(candidates, key=rank.get) if expressions[i].search(url)), None))
            columns = [pa.array([None if i is None else f(*rules[i]) for i in found], kind) for f, kind in (
                (lambda tier, _: tier, pa.int32()), (lambda _, rule: rule.name, pa.string()))]
            verdicts = pa.array([default if i is None else rules[i][1].verdict for i in found], pa.string())
            yield pa.record_batch([*batch.columns, *columns, verdicts], [*batch.schema.names, "tier", "rule", "verdict"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return urls.mapInArrow(run, f"page_id {kind}, host string, path string, tier int, rule string, verdict string")
