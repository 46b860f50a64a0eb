"""Intermediate tables in the folder that every executor can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reckon.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one run's files below ``spark.checkpoint.dir``; nothing exists there yet."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet, with the writer's ``options``, and read it back.

    The written table cuts the lineage: later steps neither repeat the work
    nor lose it with an executor.
    """
    path = new_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
