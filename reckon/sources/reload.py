"""Incremental detail ingest: only new or changed workbooks are ingested again.

Each workbook's output is kept under the fingerprint of its content, in the
folder ``source_file=…/version=…``. A log lists the versions whose output is
complete. The result is made of the versions that the input has now, so a
restored workbook gets its own earlier output back, and what a stopped run
left unfinished is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reckon.sources.sheets import DETAIL_PREFIX, ingest_detail, workbooks_named

OUTPUT_COLUMNS = ["source_file", "sheet", "row_no", "period", "date_raw", "store_name", "store_code", "city", "company",
                  "channel", "product_code", "category", "product_name", "system_name", "spec", "qty", "gross", "net",
                  "discount"]
VERSION = "source_file string, version string"
# Most steps that a run is cut into, and workbooks that are worth a step of their own. Each step
# ends with a note of the workbooks finished in it, so a stop costs one step.
STEPS = 16
FILES_PER_STEP = 64


def versions(raw: DataFrame) -> DataFrame:
    """``source_file`` and ``version``, a fingerprint of all its raw rows, per detail workbook."""
    books = workbooks_named(raw, DETAIL_PREFIX)
    # Hashes skip NULL, which would let a value move into an empty cell unnoticed.
    cells = F.transform("cells", lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit("")))
    # Two independent 31-bit row hashes, summed in long buffers: the sums
    # cannot overflow below 2^32 rows per file and keep the aggregate a hash
    # aggregate with map-side combining.
    h1 = F.pmod(F.xxhash64("sheet", "row_no", cells), F.lit(2147483647))
    h2 = F.pmod(F.hash("sheet", "row_no", cells).cast("long"), F.lit(2147483629))
    return books.groupBy("source_file").agg(F.concat_ws("-", F.lit("v"), F.count("*"), F.sum(h1), F.sum(h2)).alias("version"))


def _log(spark: SparkSession, folder: str) -> DataFrame:
    """All rows logged in ``folder``; creates it when missing."""
    spark.createDataFrame([], VERSION).write.mode("append").parquet(folder)
    return spark.read.schema(VERSION).parquet(folder)


def reload_detail_files(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Bring ``out_dir`` in line with ``raw`` and return the detail rows of all its workbooks.

    ``raw`` is read twice, however many workbooks changed: once to recognise
    them, and once to deal their rows to the steps of this run.
    ``<out_dir>/report`` then lists each workbook as added, replaced, kept or
    removed since the last complete run.  A version that the input no longer
    has is left in place, unread, in case it returns.
    """
    table, finished, last = (f"{out_dir}/{x}" for x in ("table", "finished", "last"))
    work = f"{out_dir}/work/{uuid.uuid4().hex}"

    def written(df: DataFrame, name: str, *by: str) -> DataFrame:
        df.write.partitionBy(*by).parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    current = written(versions(raw), "current")
    todo = current.join(_log(spark, finished), ["source_file", "version"], "left_anti")
    steps = min(-(-todo.count() // FILES_PER_STEP), STEPS)
    if steps:
        todo = written(todo.withColumn("step", F.pmod(F.xxhash64("source_file"), F.lit(steps))), "todo")
        changed = written(raw.join(todo.drop("version"), "source_file"), "changed", "step")
    for step in range(steps):
        part = todo.where(F.col("step") == step).drop("step")
        fresh = ingest_detail(changed.where(F.col("step") == step).drop("step")).join(part, "source_file")
        (fresh.repartition("source_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_file", "version").parquet(table))
        part.coalesce(1).write.mode("append").parquet(finished)

    before = _log(spark, last).withColumnRenamed("version", "old")
    action = (F.when(F.col("old").isNull(), "added").when(F.col("version").isNull(), "removed")
              .when(F.col("old") == F.col("version"), "kept").otherwise("replaced"))
    (current.join(before, "source_file", "full").select("source_file", action.alias("action"))
     .write.mode("overwrite").parquet(f"{out_dir}/report"))
    current.write.mode("overwrite").parquet(last)

    rows = ingest_detail(raw.where(F.lit(False))).schema
    schema = StructType([*(f for f in rows if f.name != "source_file"), StructField("source_file", StringType()),
                         StructField("version", StringType())])
    return (spark.read.schema(schema).parquet(table).join(current, ["source_file", "version"], "left_semi")
            .select(*OUTPUT_COLUMNS))
