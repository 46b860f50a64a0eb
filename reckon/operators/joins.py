"""Joins of large tables with lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def lookup_join(big: DataFrame, small: DataFrame, on: str | list[str] | Column, how: str = "left") -> DataFrame:
    """Join a large table to a lookup whose size is only known when it is read.

    No hint is given: Spark broadcasts the lookup if its measured size is below
    ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides
    and splits skewed keys.
    """
    return big.join(small, on, how)
