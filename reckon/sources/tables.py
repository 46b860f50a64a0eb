"""Reading the stored Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table ``<data_dir>/<name>.parquet``.

    Parquet scans keep predicate pushdown and column pruning, so callers
    select only the columns they need.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
