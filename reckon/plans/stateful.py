"""Jobs that keep state between runs in the shared checkpoint folder.

Both take ``(spark, data_dir)``; their state lives under
``<spark.checkpoint.dir>/<job>/<input id>``, so running a job again over the
same input resumes from where the last run stopped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from reckon.session import checkpoint_root
from reckon.sources.reload import reload_detail_files as _reload
from reckon.sources.tables import read_table
from reckon.streaming.control_totals import stream_control_totals as _stream


def state_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable state folder of a job for one input folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/{job}/{tag}"


def reload_detail_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail ingest that replaces only new or changed workbooks' output."""
    return _reload(spark, read_table(spark, data_dir, "sheet_rows"), state_dir(spark, "reload_detail_files", data_dir))


def stream_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control totals kept by a stream over the detail table."""
    return _stream(spark, f"{data_dir.rstrip('/')}/pos_detail.parquet", state_dir(spark, "stream_control_totals", data_dir))
