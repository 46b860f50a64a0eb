"""The filter audit against applying the filters one after the other in plain Python."""

import re
from itertools import permutations

import pytest

from reckon.llm import filter_audit

DOCS = "doc_id long, text string, lang string, source string"
LABELS = "doc_id long, quality int, toxic int"
LONG = " ".join(f"word{i}" for i in range(220))
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def fails(docs: list[tuple]) -> list[set]:
    out = []
    for doc_id, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = doc_id is not None and any(
            other is not None and other < doc_id and (t or "") == text for other, t, *_ in docs)
        checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                  "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}
        out.append({k for k, failed in checks.items() if failed})
    return out


def one_by_one(docs: list[tuple], labels: list[tuple]) -> dict:
    """Every order applied step by step to lists of documents."""
    good = {d for d, quality, _ in labels if quality == 1} - {None}
    toxic = {d for d, _, mark in labels if mark == 1} - {None}
    rows = {}
    for part in {d[2] or "" for d in docs}:
        mine = [(d[0], f) for d, f in zip(docs, fails(docs)) if (d[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = list(mine)
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if letter in x[1]]
                left = [x for x in left if letter not in x[1]]
                total[letter] += len(gone)
                failing = sum(letter in f for _, f in mine)
                rows[part, order, step] = [len(left), len(gone), failing - len(gone), sum(f == {letter} for _, f in mine),
                                           sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return rows


def audited(spark, docs, labels, folder, files, batches):
    for i in range(files):
        spark.createDataFrame(docs[i::files], DOCS).coalesce(1).write.mode("append").parquet(f"{folder}/docs")
    counts = filter_audit.count_failures(spark, f"{folder}/docs", spark.createDataFrame(labels, LABELS),
                                         f"{folder}/state", batches)
    return {(r.part, r.filter_order, r.step): [r[c] for c in COUNTS] for r in filter_audit.audit_orders(counts).collect()}


def test_smaller_ids_in_later_batches_retract_earlier_holders(spark, scratch):
    docs = [(9, LONG, "en", "a"), (10, LONG, "de", "a"), (5, LONG, "en", "b"), (5, "short", None, "b"), (2, LONG, "de", "b"),
            (7, "short", "en", "c"), (7, "short", "en", "c"), (1, "short", "", "c"), (None, LONG, "en", "c"), (None, "short", "en", None),
            (3, None, "en", "d"), (4, "", "en", "d"), (11, "A B C " * 90, "en", "d"), (12, "a | b # c " * 60, "de", "e"), (13, LONG + " $", "en", "e")]
    labels = [(9, 1, 0), (2, 1, 1), (11, 0, 1), (13, 1, None), (9, None, 1), (None, 1, 1)]
    got = audited(spark, docs, labels, scratch, files=5, batches=5)
    assert got == one_by_one(docs, labels)


def test_empty_table_has_no_parts(spark, scratch):
    assert audited(spark, [], [], scratch, files=1, batches=8) == {}


@pytest.mark.parametrize("files", [1, 3])
def test_later_files_are_added_to_the_counts(spark, scratch, files):
    docs = [(i, LONG if i % 3 else f"{i} short", "en", "a") for i in range(20, 0, -1)]
    audited(spark, docs[:10], [], scratch, files, batches=2)
    assert audited(spark, docs[10:], [], scratch, files, batches=2) == one_by_one(docs, [])
