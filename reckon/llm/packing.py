"""Packing documents into fixed-length training sequences by bin completion.

Documents of one length are interchangeable, so the packing is planned on the
histogram of lengths, which has at most ``capacity`` entries however large
the corpus is. The plan fills one kind of sequence after another around the
largest length left; ranks within each length then place every document.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reckon.llm.staging import stage
from reckon.llm.tokens import text_encoder

# A kind of sequence: (length, how many of it) from the largest down.
Filling = tuple[tuple[int, int], ...]
# Search effort: partial plans looked at before the best one so far is taken,
# steps spent on the fillings of one of them, and fillings followed from each.
PLANS, STEPS, BRANCHES = 4000, 400, 3


def fewest_bins(counts: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``counts[length]`` items can beat."""
    lengths = np.arange(capacity + 1)
    items, tokens = np.cumsum(counts), np.cumsum(counts * lengths)
    best = -(-int(tokens[-1]) // capacity)
    half = capacity // 2
    for k in range(half + 1):  # items over capacity - k take no item of k or more beside them
        alone, large = items[-1] - items[capacity - k], items[capacity - k] - items[half]
        room = large * capacity - (tokens[capacity - k] - tokens[half])
        small = tokens[half] - (tokens[k - 1] if k else 0)
        best = max(best, int(alone + large + max(0, -(-(small - room) // capacity))))
    return best


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[Filling, int]]:
    """Best-fit decreasing over the histogram: each item goes where it leaves the least room."""
    open_bins: dict[int, list[tuple[Filling, int]]] = {}
    for length in map(int, np.flatnonzero(counts)[::-1]):
        left = int(counts[length])
        while left:
            room = min((r for r in open_bins if r >= length), default=capacity)
            groups = open_bins.get(room)
            filling, bins = groups.pop() if groups else ((), left)
            if groups == []:
                del open_bins[room]
            each = min(room // length, left)
            filled = min(bins, left // each)
            if bins > filled and filling:
                open_bins.setdefault(room, []).append((filling, bins - filled))
            open_bins.setdefault(room - each * length, []).append(((*filling, (length, each)), filled))
            left -= each * filled
    return [g for groups in open_bins.values() for g in groups]


def completions(counts: np.ndarray, room: int) -> list[tuple[int, Filling]]:
    """The best undominated ways to fill ``room``, each after the room it leaves.

    A filling is dominated if an unused item still fits, or fits in place of a
    smaller one.
    """
    sizes = [int(x) for x in np.flatnonzero(counts[:room + 1])[::-1]]
    rising = sizes[::-1]
    found: list[tuple[int, Filling]] = []
    steps = STEPS

    def undominated(left: int, chosen: Filling) -> bool:
        used = dict(chosen)
        spare = (x for x in rising if used.get(x, 0) < counts[x])
        if next(spare, left + 1) <= left:
            return False
        for x, _ in chosen:
            i = bisect_left(rising, x + 1)
            if i < len(rising) and rising[i] - x <= left and used.get(rising[i], 0) < counts[rising[i]]:
                return False
        return True

    def fill(i: int, left: int, chosen: Filling) -> None:
        nonlocal steps
        steps -= 1
        i = max(i, len(sizes) - bisect_left(rising, left + 1))
        if undominated(left, chosen):
            found.append((left, chosen))
        for j in range(i, len(sizes)):
            x = sizes[j]
            for n in range(min(int(counts[x]), left // x), 0, -1):
                if steps <= 0 or sum(f[0] == 0 for f in found) >= BRANCHES:
                    return
                fill(j + 1, left - n * x, (*chosen, (x, n)))

    fill(0, room, ())
    if not found:  # every filling within the steps was dominated: take the largest items that fit
        chosen, left = [], room
        for x in sizes:
            if n := min(int(counts[x]), left // x):
                chosen.append((x, n))
                left -= n * x
        found.append((left, tuple(chosen)))
    return sorted(found)[:BRANCHES]


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[Filling, int]]:
    """Fillings and how often each is used, for ``counts[length]`` items of each length.

    Branch and bound: best-fit decreasing gives the first plan to beat. A
    branch completes the largest length left in one of its undominated ways,
    as often as the counts allow, and ends when the room it has wasted rules
    out a better plan. The search stops at a proven optimum or after ``PLANS``
    branches, with the best plan found.
    """
    best = best_fit(counts, capacity)
    fewest, fewest_possible = sum(n for _, n in best), fewest_bins(counts, capacity)
    tokens = int((counts * np.arange(len(counts))).sum())
    branches: list[tuple[np.ndarray, int, int, tuple | None]] = [(counts.astype(np.int64), 0, 0, None)]
    for _ in range(PLANS):
        if not branches or fewest <= fewest_possible:
            break
        left, bins, wasted, steps = branches.pop()
        if wasted > (fewest - 1) * capacity - tokens:
            continue
        present = np.flatnonzero(left)
        if not len(present):
            if bins < fewest:
                fewest, best = bins, []
                while steps:
                    filling, n, steps = steps
                    best.append((filling, n))
            continue
        largest = int(present[-1])
        left[largest] -= 1
        for room, filling in reversed(completions(left, capacity - largest)):
            used = dict(filling)
            used[largest] = used.get(largest, 0) + 1
            times = min(int(left[x] + (x == largest)) // n for x, n in used.items())
            rest = left.copy()
            rest[largest] += 1
            for x, n in used.items():
                rest[x] -= n * times
            branches.append((rest, bins + times, wasted + room * times,
                             (tuple(sorted(used.items(), reverse=True)), times, steps)))
    return best


def cut_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every ``text``, each document ending with ``end_id``.

    Longer documents are cut into full pieces after a first one that holds the
    remainder. Columns: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, and with ``part`` and ``nth`` a number of each piece among
    those of its length. A NULL text is empty; repeated rows all count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer_file), TaskContext.get().partitionId()
        end, seen = np.array([end_id], "<u4").tobytes(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows: list[tuple] = []
            for row, ids in enumerate(encoder.encode(t.as_py() for t in batch.column("text"))):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((row, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b]), part, seen[b - a]))
                    seen[b - a] += 1
            if rows:
                row, *rest = map(np.array, zip(*rows, strict=True))
                yield pa.record_batch([batch.column("doc_id").take(pa.array(row)), *map(pa.array, map(np.int64, rest))],
                                      ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece bigint, start bigint, length bigint, ids_crc32 bigint, part bigint, nth bigint")


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece of ``cut_pieces`` its ``sequence_id`` and ``offset`` there."""
    pieces = stage(pieces, "pieces")
    here = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = here.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[length] = n

    # Slots: a run of equally long pieces, by their place among all pieces in order of length.
    base = np.concatenate([[0], np.cumsum(counts)])
    given = base.copy()
    slots, first = [], 0
    for filling, times in plan_sequences(counts, capacity):
        offset = 0
        for length, each in filling:
            slots.append((given[length], first, each, offset))
            given[length] += each * times
            offset += each * length
        first += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = base[length] + rank
            start, first, each, offset = table[np.searchsorted(table[:, 0], at, "right") - 1].T
            columns = {c: batch.column(c) for c in batch.schema.names if c != "rank"}
            columns |= {"sequence_id": pa.array(first + (at - start) // each),
                        "offset": pa.array(offset + (at - start) % each * length)}
            yield pa.record_batch(list(columns.values()), list(columns))

    ranked = (pieces.join(ranks, ["length", "part"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank")))
    kind = pieces.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"doc_id {kind}, piece bigint, start bigint, length bigint, ids_crc32 bigint, "
                                    "sequence_id bigint, offset bigint")
