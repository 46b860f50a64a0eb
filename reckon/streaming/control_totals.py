"""Running control totals of sales detail arriving as a stream.

Each micro-batch updates per-bucket state (rows and NULL-as-zero sums); the
complete state is written under ``<state_dir>/exact/totals/batch=<id>``.  A batch
that is replayed after a failure rewrites the same folder, and the Structured
Streaming checkpoint guarantees every input file is counted exactly once, so
a restart neither double counts nor misses rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.functions.text import is_blank
from reckon.operators.frames import sum0

MEASURES = ["qty", "gross", "net", "discount"]


def bucketed(rows: DataFrame) -> DataFrame:
    """Each detail row twice: once under its month bucket, once under 'total'."""
    bucket = (F.when(F.col("period").isNotNull(), F.col("period"))
              .when(~is_blank("date_raw"), F.lit("unparsed")).otherwise(F.lit("blank")))
    return rows.select(F.explode(F.array(bucket, F.lit("total"))).alias("bucket"), *MEASURES)


def running_totals(rows: DataFrame) -> DataFrame:
    """Rows and exact sums per bucket, the same however the rows arrive."""
    return bucketed(rows).groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"),
                                                *[sum0(m).alias(m) for m in MEASURES])


def stream_control_totals(spark: SparkSession, table: str, state_dir: str, files_per_batch: int = 256) -> DataFrame:
    """Run the stream over the Parquet files now in ``table``, a folder or a single file; return the final totals.

    ``state_dir`` must be a shared folder; calling again with the same folder
    resumes from the checkpoint and only reads files it has not seen.
    """
    # A path that ends in a pattern may name a file as well as a folder; this one matches just itself.
    src = (spark.readStream.schema(spark.read.parquet(table).schema)
           .option("maxFilesPerTrigger", files_per_batch).parquet(f"{table[:-1]}[{table[-1]}]"))
    # Named for the kind of sums kept: a stream can't resume from state of another kind.
    kept = f"{state_dir}/exact"
    out = f"{kept}/totals"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    query = (running_totals(src).writeStream.outputMode("complete")
             .option("checkpointLocation", f"{kept}/checkpoint")
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    written = spark.read.parquet(out)
    last = written.agg(F.max("batch").alias("batch"))
    return written.join(last, "batch", "left_semi").select("bucket", "rows", *MEASURES)
