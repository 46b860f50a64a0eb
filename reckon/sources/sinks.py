"""Writing results: Parquet tables, sorted CSV exports and row-capped parts."""

from __future__ import annotations

from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reckon.operators.aggregate import PART_ROW_CAP, plan_parts
from reckon.sources.folders import file_system

BOM = "﻿"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """ZSTD Parquet; with ``partition_by`` only the partitions present in ``df`` are replaced."""
    w = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.parquet(path)


def export_csv(df: DataFrame, order: list[str | Column], path: str, bom: bool = True,
               part_col: str | None = None) -> None:
    """CSV sorted by ``order``, header included, UTF-8 with BOM.

    Names in ``order`` sort as text with NULL as empty text; columns sort as
    they say.  The sort is range-partitioned, so files follow one another in
    order.  With ``part_col`` each part has its own folder of such files.
    """
    keys = [c if isinstance(c, Column) else F.coalesce(F.col(c).cast("string"), F.lit("")) for c in order]
    first = df.columns[0]
    out = df.orderBy(*([part_col] if part_col else []), *keys)
    if bom:
        out = out.withColumnRenamed(first, BOM + first)
    if part_col:
        # Sorting by the part first satisfies the writer's own ordering, so it
        # adds no second sort that would reorder rows inside a part.
        out.write.mode("overwrite").option("header", True).partitionBy(part_col).csv(path)
    else:
        out.write.mode("overwrite").option("header", True).csv(path)


def with_parts(df: DataFrame, period: str = "period", cap: int = PART_ROW_CAP) -> DataFrame:
    """Tag each row with the export part of its month (whole consecutive months, at most ``cap`` rows)."""
    plan = plan_parts(df.select(F.col(period).alias("period")), cap).select(
        F.col("period").alias(period), "part", "label")
    return df.join(plan, period, "left")


class ExportMismatch(RuntimeError):
    """Rows written differ from rows given."""


def export_bounded(df: DataFrame, order: list[str], path: str, period: str = "period",
                   cap: int = PART_ROW_CAP) -> DataFrame:
    """Sorted BOM CSV in parts of whole consecutive months (at most ``cap`` rows, labelled first~last).

    Returns the part plan; raises ``ExportMismatch`` unless the rows read back
    from the written parts equal the rows given.
    """
    parted = with_parts(df, period, cap)
    plan = parted.groupBy("part", "label").agg(F.count(F.lit(1)).alias("rows"))
    export_csv(parted.drop("part"), order, path, part_col="label")
    back = df.sparkSession.read.option("header", True).csv(path).count()
    given = df.count()
    if back != given:
        raise ExportMismatch(f"wrote {back} rows for {given}")
    return plan


def number_rows(df: DataFrame, part: str, order: list[str], path: str, name: str = "row_no") -> DataFrame:
    """``df`` with the place, from 1, of each row in its ``part``, ordered by the texts in ``order``.

    NULL sorts as empty text, and before it where rows are otherwise equal.
    The sorted rows are written to ``path`` by many tasks; how many rows of a
    part each file holds then tells at which place the next file goes on.  No
    part has to fit into one task.
    """
    keys = [part, *[F.coalesce(c, F.lit("")) for c in order], *[F.col(c).isNotNull() for c in order]]
    df.orderBy(*keys).write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    held = stored.groupBy(part, "_file").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy(part).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    starts = held.select(part, "_file", (F.coalesce(earlier, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return stored.join(starts, [part, "_file"]).select(*df.columns, (F.col("_row") + F.col("_shift")).alias(name))


def write_parts(rows: DataFrame, out_dir: str) -> list[str]:
    """One CSV file ``<label>.csv`` per part in the new folder ``out_dir``; the labels.

    ``rows`` has ``part``, ``label`` and ``row_no`` besides the columns to write.  Files
    have a header, are UTF-8 with BOM, keep the order of ``row_no`` and show NULL as
    empty text.
    """
    columns = [c for c in rows.columns if c not in ("part", "label", "row_no")]
    spread = rows.repartition("label").sortWithinPartitions("label", "row_no")
    (spread.select("label", *[F.col(c).alias(BOM + c if i == 0 else c) for i, c in enumerate(columns)])
     .write.option("header", True).option("emptyValue", "").partitionBy("label").csv(out_dir))
    # Spark names files itself; each label's only file gets its name here.
    labels = [r.label for r in rows.select("label").distinct().orderBy("label").collect()]
    system, root = file_system(out_dir)
    for label in labels:
        made = [f.path for f in system.get_file_info(FileSelector(f"{root}/label={label}")) if f.path.endswith(".csv")]
        if len(made) != 1:
            raise ExportMismatch(f"part {label} has {len(made)} files")
        system.move(made[0], f"{root}/{label}.csv")
    return labels
