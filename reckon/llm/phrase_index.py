"""A positional inverted index of a corpus, searched for passages of test items.

The index consists of segments, each with the posting lists of some whole
documents, so no word's list is ever gathered in one place. A passage is
looked up from its rarest word: that word's positions, shifted by its place in
the passage, are intersected with those of the next rarest, and so on.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bytes of text in a segment, of test items searched for in one pass, and places looked at together.
SEGMENT, ITEMS, PLACES = 1 << 21, 1 << 26, 1 << 20
# Digits, letters and everything beyond ASCII make words; A-Z count as a-z.
WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Words of UTF-8 text, in lower case as far as ASCII goes."""
    return text.translate(WORD_BYTES).split()


def build_index(docs: DataFrame) -> DataFrame:
    """Segments of the index over every ``text`` of ``docs``; a NULL text has no words.

    ``doc_ids`` and ``n_words`` list a segment's documents, numbered from
    ``first_row``; ``terms`` its distinct words, ``n_postings`` the length of
    each one's list, and ``postings`` the lists one after another, as word
    positions within the segment.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["first_row", "doc_ids", "n_words", "terms", "n_postings", "postings"]

    def segment(first_row: int, doc_ids: pa.Array, words: list[bytes], sizes: list[int]) -> pa.RecordBatch:
        known: dict[bytes, int] = defaultdict(count().__next__)
        terms = np.fromiter(map(known.__getitem__, words), np.int32, len(words))
        columns = [b" ".join(known), np.bincount(terms, minlength=len(known)).astype("<i4").tobytes(),
                   np.argsort(terms, kind="stable").astype("<i4").tobytes()]
        lists = [pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids), pa.array([sizes], pa.list_(pa.int32()))]
        return pa.record_batch([pa.array([first_row]), *lists, *(pa.array([c], pa.binary()) for c in columns)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            start, words, sizes, size = 0, [], [], 0
            for i, text in enumerate(batch.column("text").cast(pa.binary())):
                data = text.as_py() or b""
                found = words_of(data)
                words += found
                sizes.append(len(found))
                size += len(data)
                if size >= SEGMENT or i == batch.num_rows - 1:
                    yield segment(row, batch.column("doc_id").slice(start, len(sizes)), words, sizes)
                    row += len(sizes)
                    start, words, sizes, size = i + 1, [], [], 0

    return docs.select("doc_id", "text").mapInArrow(
        run, f"first_row bigint, doc_ids array<{kind}>, n_words array<int>, terms binary, n_postings binary, postings binary")


def passages(items: list[tuple[str, bytes]], window: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Word numbers of all runs of ``window`` words and the item of each, by length; shorter items are one run."""
    known: dict[bytes, int] = defaultdict(count().__next__)
    found: dict[int, list] = {}
    for item, (_, text) in enumerate(items):
        numbers = [known[w] for w in words_of(text)]
        n = min(window, len(numbers))
        for i in range(len(numbers) - n + 1 if n else 0):
            found.setdefault(n, []).append((item, numbers[i:i + n]))
    runs = {n: (np.array([r for _, r in rows], np.int64), np.array([i for i, _ in rows])) for n, rows in found.items()}
    return dict(known), runs


class Segment:
    """One segment of the index in memory, for a fixed list of searched words."""

    def __init__(self, row: dict, searched: dict[bytes, int]) -> None:
        terms = row["terms"].split()
        number = np.fromiter(map(searched.get, terms, repeat(-1)), np.int64, len(terms))
        self.sizes = np.frombuffer(row["n_postings"], "<i4").astype(np.int64)
        self.postings = np.frombuffer(row["postings"], "<i4")
        self.starts = np.cumsum(self.sizes) - self.sizes
        # Which list holds each position: how membership in any list is looked up.
        self.list_at = np.empty(len(self.postings), np.int32)
        self.list_at[self.postings] = np.repeat(np.arange(len(terms), dtype=np.int32), self.sizes)
        self.list_of = np.full(len(searched) + 1, -1, np.int64)
        self.list_of[number[number >= 0]] = np.flatnonzero(number >= 0)
        self.doc_ends = np.cumsum(np.array(row["n_words"], np.int64))

    def find(self, runs: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of ``runs`` and the positions where each occurs, every word at most ``slop`` off its place."""
        lists = self.list_of[runs]
        present = np.flatnonzero((lists >= 0).all(axis=1))
        lists = lists[present]
        order = np.argsort(self.sizes[lists], axis=1, kind="stable")
        rarest = lists[np.arange(len(lists)), order[:, 0]] if len(lists) else np.zeros(0, np.int64)
        which, where = [], []
        cuts = np.cumsum(self.sizes[rarest]) // PLACES
        for part in np.split(np.arange(len(lists)), np.flatnonzero(np.diff(cuts)) + 1):
            n = self.sizes[rarest[part]]
            run = np.repeat(part, n)
            at = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n) + self.starts[rarest[run]]
            start = self.postings[at].astype(np.int64) - order[run, 0]
            inside = (start >= 0) & (start + runs.shape[1] <= len(self.list_at))
            run, start = run[inside], start[inside]
            for nth in range(1, runs.shape[1]):
                place, wanted = start + order[run, nth], lists[run, order[run, nth]]
                kept = np.zeros(len(run), bool)
                for off in range(-slop, slop + 1):
                    kept |= self.list_at[np.clip(place + off, 0, len(self.list_at) - 1)] == wanted
                run, start = run[kept], start[kept]
            doc = np.searchsorted(self.doc_ends, start, "right")
            whole = start + runs.shape[1] <= self.doc_ends[doc] if len(doc) else np.zeros(0, bool)
            which.append(present[run[whole]])
            where.append(start[whole])
        return np.concatenate(which), np.concatenate(where)


def search(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
    """Stretches of documents covered by runs of ``window`` words of the ``items`` (``item_id``, ``text``).

    Columns: ``row`` of the document in the index, ``item_id`` as text, and
    ``start`` and ``end`` in words of the document. ``slop`` lets each word
    stand that many places off, for matches by proximity. Items are searched
    for in passes of bounded size, each over the whole index.
    """
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // ITEMS
    found = None
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).collect()
        names = [r.item_id for r in part]
        searched, runs = passages([(r.item_id, (r.text or "").encode()) for r in part], window)
        hits = index.mapInArrow(_searcher(names, searched, runs, slop), "row bigint, item_id string, start bigint, end bigint")
        found = hits if found is None else found.unionByName(hits)
    return found


def _searcher(names: list[str], searched: dict[bytes, int], runs: dict, slop: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).select(["first_row", "n_words", "terms", "n_postings", "postings"]).to_pylist()[0]
                segment = Segment(row, searched)
                for length, (passage, item_of) in runs.items():
                    which, start = segment.find(passage, slop)
                    item = item_of[which]
                    order = np.lexsort((start, item))
                    item, start = item[order], start[order]
                    doc = np.searchsorted(segment.doc_ends, start, "right")
                    # Runs that overlap or touch make one stretch.
                    new = np.ones(len(start), bool)
                    new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + length)
                    first = np.flatnonzero(new)
                    last = np.append(first[1:], len(start))[:len(first)] - 1
                    before = np.append(0, segment.doc_ends)[doc[first]]
                    yield pa.record_batch([pa.array(doc[first] + row["first_row"]),
                                           pa.array([names[k] for k in item[first]], pa.string()),
                                           pa.array(start[first] - before), pa.array(start[last] + length - before)],
                                          ["row", "item_id", "start", "end"])

    return run


def hits_per_document(index: DataFrame, stretches: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` words inside any stretch, and the sorted ``items`` found, for every document."""
    so_far = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(so_far), F.lit(0))))
    hits = (stretches.withColumn("fresh", fresh).groupBy("row")
            .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items")))
    docs = (index.select("first_row", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("nth", "doc"))
            .select((F.col("first_row") + F.col("nth")).alias("row"), F.col("doc.doc_ids").alias("doc_id"),
                    F.col("doc.n_words").cast("long").alias("n_words")))
    return docs.join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
