"""Runnable jobs of the corpus operators; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm import (filter_audit, kneser_ney, language, line_rules, packing, phrase_index, secrets, simhash, syncmers,
                        token_store, url_rules, vector_codes, warc)
from reckon.llm.staging import new_folder, stage
from reckon.sources.tables import read_table


def byte_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with how many are live rather than copied examples.

    The table's only level of provenance, its source, is both repository and owner.
    """
    docs = read_table(spark, data_dir, "documents")
    spans = stage(secrets.secret_spans(docs), "secrets")
    return secrets.secrets_per_document(docs, spans).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("formatted_spans", 256).alias("base_sha256"),
        "spans", "n_opaque", "n_live")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def store_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Place, length and checksum of every document in token files written from all of them."""
    written = token_store.write_tokens(read_table(spark, data_dir, "documents"), new_folder(spark, "tokens"),
                                       tokenizer_file or byte_tokenizer())
    return token_store.read_documents(written)


def pack_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Sequence and place there of every piece of every document, for sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    packed = packing.pack(packing.cut_pieces(docs, tokenizer_file or byte_tokenizer(), capacity=2048), capacity=2048)
    return packed.withColumn("piece", F.col("piece").cast("int"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records, read the archives back and report each record."""
    folder = new_folder(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), folder, least_bytes=1000)
    number = lambda field: F.expr(f"try_cast(regexp_extract({field}, '<urn:page:(.*)>', 1) AS bigint)")
    return warc.read_warc(spark, folder).where("last").select(
        number("record_id").alias("page_id"), "payload_bytes", F.col("sha1").alias("payload_digest"), "record_type",
        number("refers_to").alias("refers_to"), "intact")


# What the page filter decides by site; elsewhere the patterns of a file decide.
SITES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
         ("block", "net/fr/")]
PAGE_RULES = "page_rules.txt"


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL: by site, else by the patterns for pages without useful text."""
    patterns = url_rules.read_rules(files(__package__).joinpath(PAGE_RULES).read_text("utf-8"))
    judged = url_rules.judge_urls(read_table(spark, data_dir, "pages"), [url_rules.site_rules(SITES), patterns])
    return judged.select("page_id", "host", "path", F.when(F.col("tier") == 0, F.col("rule")).alias("rule"), "verdict",
                         F.when(F.col("tier") == 1, F.col("rule")).alias("pattern"))


def fingerprint_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every text and of an edited copy whose second half comes from the next document.

    A document without an id has no next one: what depends on it is NULL.
    """
    def marked(docs: DataFrame, text: str, name: str) -> DataFrame:
        return (syncmers.with_anchors(docs, text, "anchors").withColumn(f"{name}print", syncmers.fingerprint("anchors"))
                .withColumn(f"{name}links", syncmers.links("anchors")).drop("anchors"))

    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", 1, n - half), F.substring("next_text", 1, half))
    followed = syncmers.with_next(docs, ["text", "links"], lambda d: marked(d, "text", ""))
    both = marked(followed.withColumn("edited", edited), "edited", "edited_")
    shown = lambda c: F.array_join(F.transform(c, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
    known = lambda c: F.when(F.col("edited").isNotNull(), c)
    return both.select("doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       shown("print").alias("fingerprint"), known(shown("edited_print")).alias("edited_fingerprint"),
                       known(syncmers.likeness("links", "edited_links")).alias("near_edited"),
                       known(syncmers.likeness("links", "next_links")).alias("near_next"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is held out."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"))
    profiles = language.learn_profiles(docs.where(~F.col("held_out")))
    return (language.predict(docs.select("doc_id", "text", "held_out"), profiles)
            .select("doc_id", "held_out", "lang_pred", "score"))


def find_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats ten or more consecutive words of benchmark items, and of which."""
    index = stage(phrase_index.build_index(read_table(spark, data_dir, "documents")), "phrase-index")
    found = phrase_index.search(index, read_table(spark, data_dir, "benchmark"), window=10)
    return phrase_index.hits_per_document(index, found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document and whether it reads like the trusted ones of its language.

    Trusted are the documents labelled as good and not toxic.
    """
    trusted = read_table(spark, data_dir, "labels").where((F.col("quality") == 1) & (F.col("toxic") == 0))
    return kneser_ney.judge_quality(read_table(spark, data_dir, "documents"), trusted)


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove in each of their 120 orders, per language."""
    counts = filter_audit.count_failures(spark, f"{data_dir.rstrip('/')}/documents.parquet",
                                         read_table(spark, data_dir, "labels"), new_folder(spark, "filter-audit"))
    return filter_audit.audit_orders(counts)


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every text, and whether enough of it is left after removing bad lines."""
    found = line_rules.clean_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[f"cleaning.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "kept_share",
        "n_punctuation", "n_navigation", "n_boilerplate")])


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte code of every vector and its error, with the error of all vectors of its label."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.learn_codebooks(vectors)
    codes = stage(vector_codes.encode(vectors, books), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))
