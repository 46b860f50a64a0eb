"""Files of a delivery in the folders they came in: what is there, and opening one inside a task."""

from __future__ import annotations

import re
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.operators.headers import excluded_reason

READABLE = r"(?i)\.(xlsx|csv)$"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^(file:)?/+", "file:///", path), safe=":/@"))


def open_file(path: str) -> pa.NativeFile:
    """A file for reading at any place; only what is asked for is fetched."""
    system, inner = file_system(path)
    return system.open_input_file(inner)


def list_folder(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """``path`` and ``length`` of all files at any depth below ``root``; contents are not read.

    Large files come in partitions of their own, so work on them is spread.
    Spark gives no rows for empty files; those are added from its file index.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    listed = reader.load(root).select("path", "length")
    known = [(re.sub("^file:/+", "file:/", unquote(f)), 0) for f in listed.inputFiles()]
    indexed = spark.createDataFrame(known, "path string, length long")
    return listed.unionByName(indexed.join(listed, "path", "left_anti"))


def relative_to(files: DataFrame, root: str) -> DataFrame:
    """``files`` with paths that start below ``root``."""
    inside = "/" + re.sub(r"^[a-z0-9+.-]+:/*", "", root).strip("/") + "/"
    return files.withColumn("path", F.substring_index(F.concat(F.lit("/"), F.regexp_replace("path", "^[a-z0-9+.-]+:/*", "")), inside, -1))


def _matches(pattern: str):
    lower = pattern.lower()
    return F.lower("folder").contains(lower) | F.lower("name").contains(lower)


def _named(files: DataFrame) -> DataFrame:
    return files.select("path", F.regexp_extract("path", "^(.*)/", 1).alias("folder"),
                        F.substring_index("path", "/", -1).alias("name"), F.col("length").alias("bytes"))


def catalog_folders(files: DataFrame, patterns: list[str] = ()) -> DataFrame:
    """Files whose folder or name contains one of ``patterns`` (all without patterns), and why some must not be read.

    ``files`` has ``path`` and ``length``, from ``list_folder`` or a stored
    list.  Lock files, earlier outputs of the duplicate detector and types
    other than workbooks and CSV are excluded; contents do not matter.
    """
    named = _named(files)
    if patterns:
        wanted = F.lit(False)
        for p in patterns:
            wanted = wanted | _matches(p)
        named = named.where(wanted)
    reason = F.coalesce(excluded_reason(F.col("name")), F.when(~F.col("name").rlike(READABLE), F.lit("type")))
    return named.select("*", reason.isNotNull().alias("excluded"), reason.alias("reason"))


def unmatched_patterns(files: DataFrame, patterns: list[str]) -> list[str]:
    """Patterns that no file matches, most likely misspelt."""
    if not patterns:
        return []
    found = _named(files).agg(*[F.bool_or(_matches(p)) for p in patterns]).first()
    return [p for p, hit in zip(patterns, found, strict=True) if not hit]
