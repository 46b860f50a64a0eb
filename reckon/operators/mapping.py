"""Value lookups: loading a two-column map and applying it.

The map is cleaned into a strict one-to-one table before any join, so a
repeated or conflicting pair can never multiply sales rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.functions.text import clean, strip
from reckon.operators.frames import sum0
from reckon.operators.joins import lookup_join

# Spellings that mean "the source value is blank" ("空白" is "blank").
BLANK_MARKERS = ["(空白)", "（空白）", "<空白>", "空白"]


def load_mapping(raw: DataFrame, src: str = "orig", dst: str = "mapped") -> DataFrame:
    """Clean a lookup into (orig, mapped, n_targets, status).

    Both columns are stripped; blank markers and blank sources become ''
    (the blank value); pairs with a blank target are dropped; identical
    pairs count once; a source with several targets keeps a NULL target
    and status 'conflict'.
    """
    o = strip(F.col(src))
    pairs = raw.select(
        F.when(o.isNull() | (o == "") | o.isin(BLANK_MARKERS), F.lit("")).otherwise(o).alias("orig"),
        clean(F.col(dst)).alias("mapped"),
    ).where(F.col("mapped").isNotNull())
    return (
        pairs.groupBy("orig")
        .agg(F.count_distinct("mapped").cast("int").alias("n_targets"),
             F.min("mapped").alias("first_target"))
        .select(
            "orig",
            F.when(F.col("n_targets") == 1, F.col("first_target")).alias("mapped"),
            "n_targets",
            F.when(F.col("n_targets") == 1, F.lit("ok")).otherwise(F.lit("conflict")).alias("status"),
        )
    )


def usable_map(mapping: DataFrame) -> DataFrame:
    """Only the unambiguous entries of a cleaned map, as (map_key, map_target)."""
    return mapping.where(F.col("status") == "ok").select(
        F.col("orig").alias("map_key"), F.col("mapped").alias("map_target"))


def map_key(col: str) -> F.Column:
    """The lookup key of a raw value: stripped text, '' when NULL or empty."""
    return F.coalesce(strip(F.col(col)), F.lit(""))


def with_mapping(df: DataFrame, col: str, mapping: DataFrame,
                 out: str | None = None, flag: str | None = None) -> DataFrame:
    """Add the mapped value of ``col``; unmapped rows keep their raw value.

    ``out`` names the result column (default: replace ``col``); ``flag``, when
    given, names a boolean column telling whether a target was found.
    """
    out = out or col
    m = usable_map(mapping)
    joined = lookup_join(df.withColumn("_map_key", map_key(col)), m,
                         F.col("_map_key") == F.col("map_key"), "left")
    joined = joined.withColumn(out, F.coalesce(F.col("map_target"), F.col(col)))
    if flag:
        joined = joined.withColumn(flag, F.col("map_target").isNotNull())
    return joined.drop("_map_key", "map_key", "map_target")


def apply_channel_map(detail: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per raw channel value: its mapped value, whether mapped, rows and net.

    Aggregates by raw channel before touching the map, so the lookup joins a
    handful of rows whatever the size of the detail.
    """
    per_value = detail.groupBy("channel").agg(
        F.count(F.lit(1)).alias("rows"), sum0("net").alias("net"))
    mapped = with_mapping(per_value, "channel", mapping, out="mapped_channel", flag="mapped")
    return mapped.select("channel", "mapped_channel", "mapped", "rows", "net")


def mapping_coverage(detail: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rows and net reached by each map target, plus every unmapped value.

    level 'target': one row per target reached and '(unmapped)' for all
    unmapped rows, with the number of distinct stripped source values.
    level 'value': one row per unmapped stripped value.
    """
    per_value = detail.groupBy(map_key("channel").alias("value")).agg(
        F.count(F.lit(1)).alias("rows"), sum0("net").alias("net"))
    m = usable_map(mapping)
    joined = lookup_join(per_value, m, F.col("value") == F.col("map_key"), "left")
    targets = joined.groupBy(F.coalesce("map_target", F.lit("(unmapped)")).alias("name")).agg(
        F.count_distinct("value").alias("sources"), F.sum("rows").alias("rows"),
        F.sum("net").alias("net"))
    values = joined.where(F.col("map_target").isNull()).select(
        F.col("value").alias("name"), F.lit(1).cast("bigint").alias("sources"), "rows", "net")
    return (targets.select(F.lit("target").alias("level"), "name", "sources", "rows", "net")
            .unionByName(values.select(F.lit("value").alias("level"), "name", "sources", "rows", "net")))
