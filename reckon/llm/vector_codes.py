"""Compresses vectors to a few bytes each, in whole numbers and therefore exactly.

Vectors are scaled to whole numbers and cut into equal parts, and every part is
named by the nearest entry of its codebook.  Distances come from matrix products
in floating point, which is where processors are fast.  To keep those exact, numbers are
broken into limbs so small that no sum of products reaches 2^53, and the
products of limbs are put together again in 64-bit integers.  The result does
not depend on the order of additions, so every run and every partitioning gives
the same codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Largest component after scaling. Squared distances of vectors of up to 256 such components fit into a long.
LARGEST = 2**26


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Whole numbers as float64 limbs of ``bits`` bits, the lowest first; only the last one has a sign."""
    limbs = []
    while x.size and np.abs(x).max() >= 1 << bits:
        limbs.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*limbs, x.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of int64 matrices, exact wherever the result fits into int64.

    A product of two limbs has 2 * bits bits and a row adds up as many of them
    as it is long, which stays below 2^53.
    """
    bits = (53 - max(a.shape[1], 1).bit_length()) // 2
    out = np.zeros((len(a), len(b)), dtype=np.int64)
    high = _limbs(b, bits)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(high):
            out += (x @ y.T).astype(np.int64) << bits * (i + j)
    return out


def nearest(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of ``book`` for each row of ``x``, the first of equals, and the squared distance."""
    distance = (book * book).sum(axis=1)[None, :] - 2 * exact_products(x, book)
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(x)), best] + (x * x).sum(axis=1)


def _whole_numbers(column: pa.Array, scale: int, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths != width).any():
        raise ValueError(f"vectors of {width} and of {lengths[lengths != width][0]} components cannot share codebooks")
    x = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if x.size and np.abs(x).max() > LARGEST:
        raise ValueError(f"a component beyond {LARGEST / scale:g} is too large for exact distances")
    return x.astype(np.int64).reshape(len(column), width)


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is there and has only finite components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.where(F.col(vector).isNotNull() & ~F.exists(vector, lambda x: bad(x.cast("double"))))


def _cut(x: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as (part, vector, component)."""
    return x.reshape(len(x), parts, -1).transpose(1, 0, 2)


def learn_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 1024,
                    parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (part, entry, component) after ``rounds`` of assigning all vectors and averaging.

    They start from the ``entries`` vectors with the least keys, or all if
    there are fewer; a row without a key comes last and repeated keys go by
    their vectors.  Averages are rounded down; an entry that nothing is
    assigned to stays as it is.  Only sums per entry leave a task.
    """
    vectors = usable(vectors, vector).select(key, vector)
    first = vectors.orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).select(vector).toArrow().column(0)
    if not len(first):
        return np.zeros((parts, 0, 0), dtype=np.int64)
    width = len(first[0])
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    books = _cut(_whole_numbers(first, scale, width), parts)
    size = width // parts
    fields = ["part int", "entry int", "n long", *[f"s{i} long" for i in range(size)]]

    def sums(books: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts, books.shape[1], size + 1), dtype=np.int64)
            for batch in batches:
                for p, x in enumerate(_cut(_whole_numbers(batch.column(0), scale, width), parts)):
                    entry, _ = nearest(x, books[p])
                    np.add.at(total[p], entry, np.column_stack([np.ones(len(x), dtype=np.int64), x]))
            part, entry = np.nonzero(total[:, :, 0])
            columns = [part.astype(np.int32), entry.astype(np.int32), *total[part, entry].T]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns],
                                             names=[f.split()[0] for f in fields])
        return run

    for _ in range(rounds):
        found = (vectors.select(vector).mapInArrow(sums(books), ", ".join(fields)).groupBy("part", "entry")
                 .agg(F.sum("n"), *[F.sum(f"s{i}") for i in range(size)]).collect())
        books = books.copy()
        for part, entry, n, *total in found:
            books[part, entry] = [s // n for s in total]
    return books


def encode(vectors: DataFrame, books: np.ndarray, vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """``vectors`` with ``code`` (two hex digits per part) and ``error`` (squared distance) in place of the vector.

    Rows without a usable vector are left out; columns that are named
    ``code`` or ``error`` already are replaced.
    """
    parts, entries, size = books.shape
    if entries > 256:
        raise ValueError("a code has one byte per part, so a codebook has at most 256 entries")
    vectors = usable(vectors, vector)
    kept = [f for f in vectors.schema.fields if f.name not in (vector, "code", "error")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(x, books[p]) for p, x in
                     enumerate(_cut(_whole_numbers(batch.column(len(kept)), scale, parts * size), parts))]
            text = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            codes = [text[i:i + 2 * parts] for i in range(0, len(text), 2 * parts)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(codes, pa.string()), pa.array(sum(error for _, error in found), pa.int64())],
                names=[*[f.name for f in kept], "code", "error"])

    schema = StructType([*kept, StructField("code", StringType()), StructField("error", LongType())])
    return vectors.select(*[f.name for f in kept], vector).mapInArrow(run, schema)


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
