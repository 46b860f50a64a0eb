"""Near-duplicate documents by SimHash, found with pigeonring filtering.

A fingerprint is cut into ``max_bits + 2`` segments on a ring. If two
fingerprints differ in at most ``max_bits`` bits, some chain of consecutive
segments keeps its running number of differing bits within a share of that
budget in proportion to its length. Such pairs agree fully on at least two
segments, which are the join key; the chain rule then prunes what met there,
and the full Hamming distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.llm.components import connected_components
from reckon.llm.staging import stage

# Fingerprints sharing a join key that are compared pair by pair; larger groups are split first.
GROUP = 512
# Shingles whose bits are counted at once.
BLOCK = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of UTF-8 text as a signed integer; zero if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(42))), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[i:i + BLOCK], axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` for every row of ``docs``; a NULL text has no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            fp = pa.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], pa.int64())
            yield pa.record_batch([batch.column("doc_id"), fp], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fp bigint")


def ring(shared: int, max_bits: int) -> list[int]:
    """Bit masks of the segments that cut all bits outside ``shared``, from the highest down."""
    free = [1 << b for b in range(63, -1, -1) if not shared >> b & 1]
    cuts = [len(free) * i // (max_bits + 2) for i in range(max_bits + 3)]
    return [sum(free[a:b]) for a, b in pairwise(cuts)]


def within_ring(differing: np.ndarray, masks: list[int], max_bits: int) -> np.ndarray:
    """Whether some chain of all segments but one stays within its budgets, for XORed fingerprints.

    A chain of all segments would count every bit, as the full check does.
    """
    m = len(masks)
    per_segment = [np.bitwise_count(differing & np.uint64(k)).astype(np.int16) for k in masks]
    passed = np.zeros(differing.shape, bool)
    for first in range(m):
        alive, total = np.ones(differing.shape, bool), np.zeros(differing.shape, np.int16)
        for length in range(1, m):
            total = total + per_segment[(first + length - 1) % m]
            alive &= total * m <= length * max_bits
        passed |= alive
    return passed


def least_reached(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` members the first one that the links ``i``, ``j`` lead to."""
    least = np.arange(n)
    while True:
        before = least.copy()
        np.minimum.at(least, i, before[j])
        np.minimum.at(least, j, before[i])
        least = least[least]
        if (least == before).all():
            return least


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fp`` within ``max_bits`` (at most 3) of each other.

    Fingerprints are joined to the same component exactly if a chain of such
    neighbours joins them. Those that agree on two segments of the ring meet
    in a group. In a group of more than ``GROUP`` the remaining bits form a
    ring of their own, whose segments split it further, so no group grows with
    the corpus. Each group gives at most one link per member.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError(f"max_bits is {max_bits}, but must lie between 0 and 3")
    spark, whole = distinct.sparkSession, ring(0, max_bits)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for group in batch.column("fps"):
                fps = np.sort(np.array(group.as_py(), np.int64))
                i, j = np.triu_indices(len(fps), 1)
                differing = (fps[i] ^ fps[j]).view(np.uint64)
                kept = np.flatnonzero(within_ring(differing, whole, max_bits))
                kept = kept[np.bitwise_count(differing[kept]) <= max_bits]
                least = least_reached(len(fps), i[kept], j[kept])
                linked = np.flatnonzero(least != np.arange(len(fps)))
                a.append(fps[least[linked]])
                b.append(fps[linked])
            if a:
                yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    found = []
    level, masks = distinct.select("fp", F.lit(0).cast("long").alias("shared")), {0}
    while masks:
        # One row per two segments of each ring: at most 216 for two bits, 10,000 for three.
        finer = {(m, m | a | b) for m in masks for a, b in combinations(ring(m, max_bits), 2)}
        rings = spark.createDataFrame([(_signed(m), _signed(t)) for m, t in finer], "shared long, then long")
        met = (level.join(F.broadcast(rings), "shared").select("fp", F.col("then").alias("shared")).distinct()
               .withColumn("key", F.col("fp").bitwiseAND(F.col("shared"))))
        size = met.groupBy("shared", "key").agg(F.count("*").alias("n")).where(F.col("n") > 1)
        # Written before grouping, so that the join may split a key that most fingerprints share.
        met = stage(met.join(size, ["shared", "key"]), "met")
        # With eight bits or fewer left, a group has at most 256 members.
        masks = {t for _, t in finer if t.bit_count() < 56}
        large = (F.col("n") > GROUP) & F.col("shared").isin([_signed(t) for t in masks])
        found.append(met.where(~large).groupBy("shared", "key").agg(F.collect_list("fp").alias("fps"))
                     .select("fps").mapInArrow(compare, "a bigint, b bigint"))
        level = met.where(large).select("fp", "shared")
        if level.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the least ``doc_id`` of the near-duplicate group.

    Every row of ``docs`` gives one row. Texts without words (also NULL)
    share fingerprint zero and so form one group. Rows without an id take
    part, but do not name a group unless it has no id at all.
    """
    marked = stage(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stage(marked.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "distinct")
    roots = connected_components(links(distinct.select("fp"), max_bits))
    rooted = (distinct.join(roots, distinct.fp == roots.node, "left")
              .select("fp", "least_id", F.coalesce("root", "fp").alias("root")))
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return (marked.join(rooted.join(named, "root").select("fp", "component_id"), "fp")
            .select("doc_id", "fp", "component_id"))


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` without the members of each group in ``groups`` that did not give it its name.

    Rows that repeat an id are one document and leave one row. A document
    without an id cannot be told from others like it, and stays.
    """
    repeats = groups.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.min("component_id").alias("component_id"))
    marks = stage(repeats.where((F.col("doc_id") != F.col("component_id")) | (F.col("rows") > 1)), "repeats")
    single = docs.join(marks, "doc_id", "left_anti")
    twice = (docs.join(marks.where(F.col("doc_id") == F.col("component_id")), "doc_id", "left_semi")
             .dropDuplicates(["doc_id"]))
    return single.unionByName(twice).select(*docs.columns)
