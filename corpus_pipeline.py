"""Prepares a corpus for training: STAGES in order, each on what the one before kept.

Every stage takes (spark, docs, data_dir) and returns a DataFrame. ``run``
writes each result to shared storage and hands the written table on.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm import language, packing, phrase_index, secrets, simhash
from reckon.llm.jobs import byte_tokenizer
from reckon.llm.staging import stage
from reckon.sources.tables import read_table

# Columns of documents that the stages use; any others are only carried along.
USED = ("doc_id", "text", "lang", "source", "n_chars")
# Consecutive words of a benchmark item that make a document go, and what counts as a word.
WINDOW = 10
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Prose in a known language scores from about 0.45 up; this leaves room for very short texts.
LEAST_LANGUAGE_SCORE = 0.2


def carries_columns(step: Callable) -> Callable:
    """Keep further columns out of the way of those that an operator makes for itself."""
    @wraps(step)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        aside = {c: f"carried_{i}" for i, c in enumerate(docs.columns) if c not in USED}
        kept = step(spark, docs.withColumnsRenamed(aside), data_dir)
        return kept.withColumnsRenamed({new: c for c, new in aside.items()}).select(*docs.columns)
    return run


@carries_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without letters, or in no language that the corpus names, go.

    A corpus that names no language at all can't be judged and stays as it is.
    """
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs
    judged = language.predict(docs, profiles)
    return judged.where(F.col("score") >= LEAST_LANGUAGE_SCORE).select(*docs.columns)


@carries_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays, the one with the least id."""
    return simhash.keep_one_per_group(docs, simhash.near_duplicates(docs, shingle_words=3, max_bits=2))


@carries_columns
def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat ten consecutive words of a benchmark item go.

    Shorter items are left out: a word or two of one stand in many clean documents.
    """
    items = read_table(spark, data_dir, "benchmark").where(F.regexp_count("text", F.lit(WORD)) >= WINDOW)
    # Id and text together, so that documents without an id are told apart too.
    key = F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"))
    index = stage(phrase_index.build_index(docs.select(key.alias("doc_id"), "text")), "phrase-index")
    found = phrase_index.search(index, items, window=WINDOW)
    hit = phrase_index.hits_per_document(index, found).where(F.col("n_hit") > 0).select(F.col("doc_id").alias("hit"))
    return docs.join(hit, key == hit.hit, "left_anti")


@carries_columns
def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Live credentials are masked in the text; the documents stay."""
    masked = secrets.mask_live_secrets(docs, stage(secrets.secret_spans(docs), "secrets"))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences of 2048 tokens."""
    return packing.pack(packing.cut_pieces(docs, byte_tokenizer(), capacity=2048), capacity=2048)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
