"""Document fingerprints from closed syncmers, as DataFrame expressions only.

A run of ``LONG`` words is an anchor if, among the hashes of the runs of
``SHORT`` words inside it, the least lies at either edge. Whether a run is
chosen depends on nothing around it, so an edit moves no anchor elsewhere in
the text and copied passages keep theirs, at shifted positions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONG, SHORT = 5, 2
INNER = LONG - SHORT + 1
# Anchors that a printed fingerprint keeps: those with the least hashes.
KEPT = 64
# Neighbouring documents are found within blocks of ids; so many documents make one, up to so many blocks.
BLOCK_DOCS, BLOCKS = 2000, 100_000


def with_anchors(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the anchors of column ``text``: an array of word position ``at`` and hash ``anchor``.

    A text too short to have one (also an empty or NULL text) is one anchor itself.
    """
    words = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))
    inner = F.zip_with(F.slice("_words", 1, F.greatest(F.size("_words") - SHORT + 1, F.lit(0))),
                       F.slice("_words", SHORT, F.size("_words")), lambda a, b: F.xxhash64(a, b))

    def anchor(first: Column, i: Column) -> Column:
        rest = [F.get("_inner", i + n) for n in range(1, INNER)]
        at_edge = (first <= F.least(*rest)) | (rest[-1] <= F.least(first, *rest[:-1]))
        return F.when(rest[-1].isNotNull() & at_edge, F.struct(i.alias("at"), F.xxhash64(first, *rest).alias("anchor")))

    whole = F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("anchor")))
    return (docs.withColumn("_words", words).withColumn("_inner", inner)
            .withColumn(name, F.array_compact(F.transform("_inner", anchor)))
            .withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(whole)).drop("_words", "_inner"))


def fingerprint(anchors: str) -> Column:
    """The least distinct anchor hashes in order, a short digest to print: equal for equal texts, whatever their length."""
    return F.slice(F.array_sort(F.array_distinct(F.transform(anchors, lambda a: a["anchor"]))), 1, KEPT)


def links(anchors: str) -> Column:
    """One hash for every anchor together with the next one and the distance to it; the last anchor stands alone."""
    def link(anchor: Column, i: Column) -> Column:
        after = F.get(anchors, i + 1)
        return F.xxhash64(anchor["anchor"], after["anchor"], after["at"] - anchor["at"])

    return F.transform(anchors, link)


def likeness(a: str, b: str) -> Column:
    """Share of common links, 0 to 1, among all different links of two texts.

    Neighbouring anchors that both texts have at the same distance are common
    at the same shift, so a copied passage counts wherever it stands, and the
    same anchors in another order do not.
    """
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(F.array_distinct(a)) + F.size(F.array_distinct(b)) - common)


def block_of(docs: DataFrame) -> Column:
    """Number of the block that a ``doc_id`` of ``docs`` belongs to; blocks hold about equally many documents."""
    blocks = min(BLOCKS, docs.count() // BLOCK_DOCS)
    if blocks < 2:
        return F.lit(0)
    shares = [k / blocks for k in range(1, blocks)]
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 10 * blocks)).first()[0]))
    listed = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")
    # Binary search for the number of cuts up to the id.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(listed, at + step - 1) <= F.col("doc_id"), at + step)
                       .otherwise(at))


def with_next(docs: DataFrame, columns: list[str], derive: Callable[[DataFrame], DataFrame] = lambda d: d) -> DataFrame:
    """``docs`` with ``next_<column>`` from the document with the next lower ``doc_id``, the last one's from the first.

    Ids are cut into blocks, and each block gets a copy of the document that
    follows it, so no step orders the whole corpus in one place. Documents
    without an id have no place in the order; their ``next_`` columns are NULL.
    ``derive`` adds columns once the documents of a block have met, so that
    those need not be moved.
    """
    without_id, docs = docs.where(F.col("doc_id").isNull()), docs.where(F.col("doc_id").isNotNull())
    block = block_of(docs)
    tops = docs.select("doc_id", block.alias("block")).groupBy("block").agg(F.max("doc_id").alias("top"))
    order = Window.orderBy("block")  # at most BLOCKS rows
    above = tops.select("top", F.coalesce(F.lead("block").over(order), F.first("block").over(order)).alias("block"))
    follows = docs.join(F.broadcast(above), docs.doc_id == above.top).drop("top")
    placed = derive(docs.withColumn("block", block).withColumn("copy", F.lit(0))
                    .unionByName(follows.withColumn("copy", F.lit(1))).repartition("block"))
    down = Window.partitionBy("block").orderBy("copy", F.desc("doc_id"))
    return (placed.withColumns({f"next_{c}": F.lead(c).over(down) for c in columns})
            .where(F.col("copy") == 0).drop("block", "copy")
            .unionByName(derive(without_id), allowMissingColumns=True))
