"""Text quality as perplexity under an interpolated modified Kneser-Ney model.

The model runs over characters as they are written, so it meets no unknown
words. An n-gram is its last character and the context before it. The counts
and probabilities of all orders are Spark tables, which grow with the corpus.

Texts are written once and never shuffled. Each stored file asks the tables
for the probabilities of its different n-grams; the answers come back by file,
so neither a task nor Spark's driver ever holds the model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from reckon.llm.staging import stage

# Three characters of context fill a 64-bit number.
ORDER, BITS = 4, 21
# Marks around a text, beyond all code points, and what can follow a context: a code point or the end.
START, END = 0x110000, 0x110001
SYMBOLS = 0x110001
# Characters counted or scored at once.
BLOCK = 1 << 21
# Texts read at once.
ROWS = 512
# Unseen trusted documents from which a language has a threshold of its own.
FEW = 20


def ngrams(texts: Iterator[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Context, last character and number of the text for the n-gram at every character and at every end.

    They come in blocks, so that texts of any length take bounded memory.
    """
    before = np.full(ORDER - 1, START, np.int64)
    held: list[np.ndarray] = []
    owners: list[tuple[int, int]] = []
    size = 0

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        nonlocal before, held, owners, size
        symbols = np.concatenate([before, *held])
        n = len(symbols) - ORDER + 1
        context = np.zeros(n, np.int64)
        for k in range(ORDER - 1):
            context = context << BITS | symbols[k:k + n]
        last, owner = symbols[ORDER - 1:], np.repeat(*np.array(owners, np.int64).T)
        before, held, owners, size = symbols[n:], [], [], 0
        real = last != START
        return context[real], last[real], owner[real]

    for i, text in enumerate(texts):
        text = text or ""
        for at in range(0, len(text) + 1, BLOCK):
            points = np.frombuffer(text[at:at + BLOCK].encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
            parts = [np.full(ORDER - 1, START, np.int64)] * (at == 0) + [points] + [np.array([END])] * (at + BLOCK > len(text))
            held += parts
            owners.append((i, sum(map(len, parts))))
            size += owners[-1][1]
            if size >= BLOCK:
                yield block()
    if held:
        yield block()


def _keys(context: np.ndarray, last: np.ndarray) -> pa.Array:
    """One 64-bit number per n-gram, by which a file tells its n-grams apart."""
    mixed = (context.view(np.uint64) ^ last.view(np.uint64) << np.uint64(43)) * np.uint64(0x9E3779B97F4A7C15)
    return pa.array((mixed ^ mixed >> np.uint64(32)) + last.view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


def _open(path: str) -> pq.ParquetFile:
    system, inner = fs.FileSystem.from_uri(path)
    return pq.ParquetFile(system.open_input_file(inner))


def _texts(file: pq.ParquetFile) -> Iterator[str | None]:
    for batch in file.iter_batches(ROWS, columns=["text"]):
        for text in batch.column(0):
            yield text.as_py()


def count_ngrams(files: DataFrame) -> DataFrame:
    """``file``, ``context``, ``last`` and ``n`` for the different n-grams of each file.

    ``files`` has the ``file``, its ``path`` and the row numbers ``learn`` of the
    texts to learn from; ``n`` counts in these alone and may be zero.
    """
    def merged(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables).group_by(["context", "last"]).aggregate([("n", "sum")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            file = _open(row["path"])
            learn = np.zeros(file.metadata.num_rows, bool)
            learn[row["learn"]] = True
            found = None
            for context, last, owner in ngrams(_texts(file)):
                coded = _keys(context, last).dictionary_encode()
                which = coded.indices.to_numpy()
                place = np.empty(len(coded.dictionary), np.int64)
                place[which] = np.arange(len(which))
                n = np.bincount(which[learn[owner]], minlength=len(place))
                new = pa.table({"context": context[place], "last": last[place], "n": n})
                found = merged([found, new]).rename_columns(["context", "last", "n"]) if found else new
            if found:
                yield from found.add_column(0, "file", pa.repeat(row["file"], len(found))).to_batches(1 << 16)

    return files.select("file", "path", "learn").mapInArrow(run, "file bigint, context bigint, last bigint, n bigint")


def _shorter(order: int) -> Column:
    """The context without its first character, for n-grams of ``order``."""
    return F.col("context").bitwiseAND(F.lit((1 << BITS * (order - 2)) - 1)).alias("context")


def _probabilities(counts: DataFrame, order: int, shorter: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Seen n-grams with their interpolated ``p``, and contexts with the weight ``rest`` of the shorter model."""
    met = counts.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
    n1, n2, n3, n4 = (max(1, x) for x in met)
    y = n1 / (n1 + 2 * n2)
    discounts = [min(max(k - (k + 1) * y * b / a, 0.1), k - 0.1) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    discounted = counts.withColumn("off", F.element_at(F.array(*map(F.lit, discounts)), F.least("n", F.lit(3)).cast("int")))
    contexts = stage(discounted.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("rest")),
                     "contexts")
    joined = discounted.join(contexts, "context")
    below = F.lit(1 / SYMBOLS)
    if shorter is not None:
        joined = joined.withColumn("nearer", _shorter(order)).join(
            shorter.select(F.col("context").alias("nearer"), "last", F.col("p").alias("below")), ["nearer", "last"])
        below = F.col("below")
    seen = joined.select("context", "last", ((F.col("n") - F.col("off")) / F.col("total") + F.col("rest") * below).alias("p"))
    return stage(seen, "probabilities"), contexts.select("context", "rest")


def train(counts: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """For each order from 1, the seen n-grams with their ``p`` and the contexts with their ``rest``.

    ``counts`` has ``context``, ``last`` and ``n``. The highest order uses these
    counts, each shorter one the number of different characters seen before
    its n-grams.
    """
    tables = [stage(counts.where(F.col("n") > 0).groupBy("context", "last").agg(F.sum("n").alias("n")), "ngrams")]
    for order in range(ORDER, 1, -1):
        tables.append(stage(tables[-1].select(_shorter(order), "last").groupBy("context", "last").agg(F.count("*").alias("n")),
                            "ngrams"))
    model: list[tuple[DataFrame, DataFrame]] = []
    for order, table in enumerate(reversed(tables), 1):
        model.append(_probabilities(table, order, model[-1][0] if model else None))
    return model


def look_up(asked: DataFrame, model: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``asked``, different pairs of ``context`` and ``last``, with the probability ``p`` of the last after the context.

    What was never seen takes its probability after the shorter context, by the weight that its own leaves.
    """
    order, (seen, contexts) = len(model), model[-1]
    joined = asked.join(seen, ["context", "last"], "left").join(contexts, "context", "left")
    below = F.lit(1 / SYMBOLS)
    if order > 1:
        shorter = look_up(asked.select(_shorter(order), "last").distinct(), model[:-1])
        joined = joined.withColumn("nearer", _shorter(order)).join(
            shorter.select(F.col("context").alias("nearer"), "last", F.col("p").alias("below")), ["nearer", "last"])
        below = F.col("below")
    return joined.select("context", "last", F.coalesce("p", F.coalesce("rest", F.lit(1.0)) * below).alias("p"))


def with_perplexity(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` with the ``perplexity`` of each ``text`` per character instead of the text; NULL for an empty or NULL text.

    The model learns from the texts whose ``doc_id`` is in ``trusted``, which
    repeats none. Without any, all characters are equally likely.
    """
    stored = stage(docs, "texts", compression="zstd")
    place = stored.select("doc_id", F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("row"))
    taught = trusted.select("doc_id", F.lit(True).alias("taught"))
    files = (place.join(taught, "doc_id", "left").groupBy("path")
             .agg(F.collect_list(F.when(F.col("taught"), F.col("row"))).alias("learn"))
             .withColumn("file", F.xxhash64("path")))
    # A task per file: their rows here are few, but each stands for a file of texts.
    tasks = max(1, len(stored.inputFiles()))
    files = stage(files.repartition(tasks, "file"), "text-files")
    grams = stage(count_ngrams(files.repartition(tasks, "file")), "file-ngrams")
    costs = look_up(stage(grams.select("context", "last").distinct(), "ngrams"), train(grams))
    answers = grams.select("file", "context", "last").join(costs, ["context", "last"]).select(
        "file", F.lit(None).cast("string").alias("path"), "context", "last", (-F.log("p")).cast("float").alias("cost"))
    none = [F.lit(None).cast(answers.schema[c].dataType).alias(c) for c in ("context", "last", "cost")]
    fields = [f for f in docs.schema.fields if f.name != "text"]

    def run(table: pa.Table) -> pa.Table:
        file = _open(pc.drop_null(table["path"])[0].as_py())
        table = table.filter(pc.is_valid(table["cost"]))
        known = _keys(table["context"].to_numpy(), table["last"].to_numpy())
        cost = table["cost"].to_numpy().astype(np.float64)
        total, length = np.zeros((2, file.metadata.num_rows))
        for context, last, owner in ngrams(_texts(file)):
            coded = _keys(context, last).dictionary_encode()
            each = cost[pc.index_in(coded.dictionary, value_set=known).to_numpy()][coded.indices.to_numpy()]
            first = int(owner[0])
            sums, n = np.bincount(owner - first, weights=each), np.bincount(owner - first)
            total[first:first + len(sums)] += sums
            length[first:first + len(n)] += n
        # An empty text has nothing but its end.
        found = pa.array(np.exp(total / length), mask=length == 1)
        return file.read([f.name for f in fields]).append_column("perplexity", found)

    return (answers.unionByName(files.select("file", "path", *none)).repartition(tasks, "file").groupBy("file")
            .applyInArrow(run, StructType([*fields, StructField("perplexity", DoubleType())])))


def judge_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.995) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, its ``threshold`` and ``keep`` for every row of ``docs``.

    ``trusted`` lists the ``doc_id`` of documents known to be good. The model
    learns from three quarters of their texts; the rest, which it has not
    seen, set the thresholds. A language's threshold is the ``quantile`` of
    their perplexity in it, or its median times what that quantile is to the
    median over all languages if that is more, since a few documents say
    little about a tail. Where fewer than ``FEW`` of them are in a language, not
    even their median is sure, and the threshold is the overall quantile at least.
    Texts above the threshold go; empty and NULL texts have no perplexity and
    go too.
    """
    trusted = trusted.select("doc_id").distinct()
    unseen = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    scored = stage(with_perplexity(docs.select("doc_id", "lang", "text"), trusted.where(~unseen))
                   .withColumn("language", F.coalesce("lang", F.lit(""))), "perplexity")
    good = scored.join(trusted.where(unseen), "doc_id", "left_semi")
    at = lambda value, share: F.percentile_approx(value, F.lit(share), F.lit(10_000))
    own = good.groupBy("language").agg(at("perplexity", quantile).alias("own"), at("perplexity", 0.5).alias("median"),
                                         F.count("*").alias("met"))
    own = F.broadcast(own)  # one row per language
    overall = good.join(own, "language").agg(at("perplexity", quantile).alias("overall"),
                                             at(F.col("perplexity") / F.col("median"), quantile).alias("tail"))
    judged = scored.join(own, "language", "left").join(F.broadcast(overall), F.lit(True), "left")  # one row
    few = F.coalesce(F.col("met"), F.lit(0)) < FEW
    threshold = F.greatest("own", F.col("median") * F.col("tail"), F.when(few, F.col("overall")))
    return judged.select("doc_id", "lang", "perplexity", threshold.alias("threshold"),
                         F.coalesce(F.col("perplexity") <= threshold, F.col("perplexity").isNotNull()).alias("keep"))
