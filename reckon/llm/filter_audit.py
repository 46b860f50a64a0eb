"""How document filters interact: what each one removes in every order of applying them.

A stream reads all files in micro-batches.  Four filters look at one document;
the fifth drops copies of a text that a smaller id holds, and smaller ids may
still arrive.  State keyed by text therefore remembers who holds each first, and a
smaller id retracts the earlier holder from the counters and counts it again as
a copy.  What remains is one number per part and set of failed filters, from
which every order of filters follows without another look at the documents.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Filters by letter: few words, repetitive wording, many capitals, symbols, copy of an earlier document.
FILTERS = "ABCDE"
COPY = "E"
CELL = ["part", "fails", "good", "toxic"]
COUNTS = "part string, fails string, good boolean, toxic boolean, n long"
# Texts whose state is kept together. A call for each text alone would cost more than all the rest.
TEXTS_PER_BUCKET = 4000
# Rows between the two steps: either a holder of a text, or a count without one.
KEYED = f"key string, doc_id long, {COUNTS}"


def failed_filters(text: Column) -> Column:
    """Letters of the filters that a text fails by itself, without looking at others."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))

    def letters(w: Column) -> Column:
        return F.concat(F.when(F.size(w) < 200, "A").otherwise(""),
                        F.when(100 * F.size(F.array_distinct(w)) < 50 * F.size(w), "B").otherwise(""))
    # One-element transform: the words are split once and used three times.
    return F.concat(F.transform(F.array(words), letters)[0],
                    F.when(100 * capitals > 3 * F.length(text), "C").otherwise(""),
                    F.when(text.rlike("[#$%&*|]"), "D").otherwise(""))


def _meet(held: tuple | None, doc_id: int, cells: dict, changes: Counter) -> tuple:
    """Who holds a text first after ``held`` meets the documents ``cells`` with id ``doc_id``.

    Both were counted as first holders; those that are not get retracted in
    ``changes`` and counted as copies.  Rows that share the least id all stay.
    """
    new = (doc_id, dict(cells))
    if held is None:
        return new
    if held[0] == doc_id:
        return doc_id, dict(Counter(held[1]) + Counter(cells))
    first, later = sorted((held, new), key=lambda x: x[0])
    for (part, fails, good, toxic), n in later[1].items():
        changes[part, fails, good, toxic] -= n
        changes[part, fails + COPY, good, toxic] += n
    return first


def _rows(key: str, doc_id: int | None, cells: dict) -> list[tuple]:
    return [(key, doc_id, *cell, n) for cell, n in cells.items() if n]


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of a batch's documents and the first holder of each of its texts.

    However often a batch repeats a text, only its first holders go on to the state.
    """
    columns = [c.split()[0] for c in KEYED.split(", ")]
    for batch in batches:
        counts, first = Counter(), {}
        for key, doc_id, *cell in zip(batch["key"], batch["doc_id"].astype(object), *[batch[c] for c in CELL], strict=True):
            counts[tuple(cell)] += 1
            if not pd.isna(doc_id):
                first[key] = _meet(first.get(key), int(doc_id), {tuple(cell): 1}, counts)
        rows = [r for cell, n in counts.items() for r in _rows(f"count {cell}", None, {cell: n})]
        rows += [r for key, (doc_id, cells) in first.items() for r in _rows(key, doc_id, cells)]
        yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})


def _follow(key: tuple, groups: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters when documents of one bucket of texts arrive.

    The state keeps the first holder of each text: its id, and its counts as lists.
    """
    changes: Counter = Counter()
    first = json.loads(state.get[0]) if state.exists else {}
    for group in groups:
        for text, doc_id, *cell, n in zip(*[group[c].tolist() for c in ("key", "doc_id", *CELL, "n")], strict=True):
            if pd.isna(doc_id):
                changes[tuple(cell)] += n
            elif text not in first:
                first[text] = [doc_id, [[*cell, n]]]
            else:
                held_id, cells = first[text]
                held = _meet((held_id, {tuple(c): m for *c, m in cells}), doc_id, {tuple(cell): n}, changes)
                first[text] = [held[0], [[*c, m] for c, m in held[1].items()]]
    if first:
        state.update((json.dumps(first),))
    rows = [(*cell, n) for cell, n in changes.items() if n]
    if rows:
        yield pd.DataFrame(rows, columns=[*CELL, "n"])


def _buckets(docs: DataFrame, folder: str) -> int:
    """Into how many buckets the texts are dealt; the first run decides, since its state goes on in later ones."""
    spark = docs.sparkSession
    schema = "buckets long"
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)
    known = spark.read.schema(schema).parquet(folder).agg(F.max("buckets")).first()[0]
    if known is None:
        known = 1 + docs.count() // TEXTS_PER_BUCKET
        spark.createDataFrame([(known,)], schema).write.mode("append").parquet(folder)
    return known


def count_failures(spark: SparkSession, table: str, labels: DataFrame, state_dir: str, batches: int = 8) -> DataFrame:
    """Documents per ``part`` (language), failed filters and label; columns as in ``COUNTS``.

    ``table`` is the path of the stored documents (``doc_id``, ``text``,
    ``lang``), a folder or a file; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``.  The files are read in about ``batches`` micro-batches.
    ``state_dir`` must be a shared folder: a run that was stopped goes on from
    there, and files that arrived since the last one are added to its counts.

    A NULL text counts as an empty one, a NULL language as part ``''``.  A
    document without an id neither is a copy nor makes others copies, and rows
    that repeat both id and text are not copies of each other.  A document is
    good or toxic if any of its labels says so.
    """
    docs = spark.read.parquet(table)
    per_batch = max(1, -(-len(docs.inputFiles()) // batches))
    # A path that ends in a pattern may name a file as well as a folder; this one matches just itself.
    stream = (spark.readStream.schema(docs.select("doc_id", "text", "lang").schema)
              .option("maxFilesPerTrigger", per_batch).parquet(f"{table[:-1]}[{table[-1]}]"))
    text = F.coalesce("text", F.lit(""))
    judged = stream.select(F.substring(F.sha2(text, 256), 1, 32).alias("key"), F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"),
                           failed_filters(text).alias("fails"))
    marks = (labels.where((F.col("quality") == 1) | (F.col("toxic") == 1)).groupBy(F.col("doc_id").cast("long"))
             .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    marked = judged.join(marks, "doc_id", "left").select(
        "key", "doc_id", "part", "fails", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    bucket = F.pmod(F.xxhash64("key"), F.lit(_buckets(docs, f"{state_dir}/buckets")))
    changes = marked.mapInPandas(_combine, KEYED).withColumn("bucket", bucket).groupBy("bucket").applyInPandasWithState(
        _follow, COUNTS, "first string", "append", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, number: int) -> None:
        # A batch that is repeated after a failure replaces its own changes.
        batch.groupBy(*CELL).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{state_dir}/changes/batch={number}")

    (changes.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint").foreachBatch(write)
     .trigger(availableNow=True).start().awaitTermination())
    written = spark.read.schema(COUNTS).option("recursiveFileLookup", "true").parquet(f"{state_dir}/changes")
    return written.groupBy(*CELL).agg(F.sum("n").alias("n")).where(F.col("n") != 0)


def audit_orders(counts: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, per part.

    Columns: ``part``, ``filter_order``, ``step`` and document counts:
    ``kept`` after the step, ``removed`` in it, ``redundant`` (its filter fails
    them, but they are gone already), ``unique_fails`` (no other filter fails
    them), ``good_lost`` and ``toxic_lost`` of those removed, and ``shapley``,
    what the step's filter removes summed over all orders.
    """
    cells = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "good", "toxic", "n")).alias("cells"))
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = (cells.select("part", "cells", F.explode(orders).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
             .withColumn("now", F.expr("substring(filter_order, step, 1)"))
             .withColumn("earlier", F.expr("substring(filter_order, 1, step - 1)")))

    def count(which: str) -> Column:
        return F.expr(f"aggregate(filter(cells, c -> {which}), 0L, (total, c) -> total + c.n)")

    # A document is gone after some filters if taking their letters from its own changes them.
    gone, fails = "translate(c.fails, earlier, '') != c.fails", "contains(c.fails, now)"
    counted = steps.select(
        "part", "filter_order", "step", "now",
        count(f"not ({gone}) and not ({fails})").alias("kept"), count(f"{fails} and not ({gone})").alias("removed"),
        count(f"{fails} and {gone}").alias("redundant"), count("c.fails = now").alias("unique_fails"),
        count(f"{fails} and not ({gone}) and c.good").alias("good_lost"),
        count(f"{fails} and not ({gone}) and c.toxic").alias("toxic_lost"))
    shares = counted.groupBy("part", "now").agg(F.sum("removed").alias("shapley"))
    return counted.join(shares, ["part", "now"]).drop("now")
