"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent letters and short letter
sequences in order. A text gets the language whose profile its own most
frequent ones are least out of place in.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# N-grams in a profile. Up to three code points of 21 bits make one integer.
PROFILE = 300
SPACE = 32
# N-grams of single texts that a task holds before it adds them up.
WAITING = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 1- to 3-grams within the words of ``text``, and how often each occurs; none without letters."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[points]
    if not letter.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    points = np.concatenate([[SPACE], np.where(letter, points, SPACE)[kept], [SPACE]]).astype(np.uint64)
    pairs = points[:-1] << np.uint64(21) | points[1:]
    triples = pairs[:-1] << np.uint64(21) | points[2:]
    inside = points != SPACE
    return np.unique(np.concatenate([points[inside], pairs[inside[:-1] | inside[1:]], triples[inside[1:-1]]]),
                     return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The profile: n-grams by falling count, ties by code point."""
    return grams[np.argsort(-counts, kind="stable")[:PROFILE]]


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """Profile of every ``lang`` from all ``text`` of ``docs``; rows with a NULL in either teach nothing."""
    def added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(at, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list] = {}
        waiting = 0
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist(), strict=True):
                counted = ngrams(text.as_py())
                found.setdefault(lang, []).append(counted)
                waiting += len(counted[0])
                if waiting > WAITING:
                    found, waiting = {k: [added(parts)] for k, parts in found.items()}, 0
        for lang, parts in found.items():
            grams, counts = added(parts)
            yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)),
                                   pa.array(counts)], ["lang", "gram", "n"])

    known = docs.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = known.mapInArrow(run, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= PROFILE).select("lang", "place", "gram")
    profiles: dict[str, list[int]] = {}
    for lang, _, gram in sorted(map(tuple, top.collect())):  # PROFILE rows per language
        profiles.setdefault(lang, []).append(gram)
    return {lang: np.array(grams, np.int64).view(np.uint64) for lang, grams in profiles.items()}


def predict(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``: 1 if every n-gram is in place, 0 if the profile has none of them.

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text if there are no profiles. Equal distances go to the first language
    in alphabetical order.
    """
    names = sorted(profiles)
    order = {lang: np.argsort(profiles[lang]) for lang in names}

    def judge(text: str | None) -> tuple[str, float]:
        profile = most_frequent(*ngrams(text))
        if not len(profile) or not names:
            return UNKNOWN, 0.0
        places, distances = np.arange(len(profile)), []
        for lang in names:
            listed = profiles[lang][order[lang]]
            at = np.minimum(np.searchsorted(listed, profile), len(listed) - 1)
            out_of_place = np.where(listed[at] == profile, np.abs(order[lang][at] - places), PROFILE)
            distances.append(float(out_of_place.sum()) / (PROFILE * len(profile)))
        best = int(np.argmin(distances))
        return names[best], 1.0 - distances[best]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(t.as_py()) for t in batch.column("text")]
            yield pa.record_batch([*batch.columns, pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())],
                                  [*batch.schema.names, "lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return kept.mapInArrow(run, schema)
