"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Amounts are added up as decimals: their sums are exact and do not depend on
# how the rows are partitioned.
MONEY = "decimal(28,6)"
# Rows of a known total that one task groups, on average: a few hundred MB when all of them form groups of their own.
ROWS_PER_TASK = 500_000
# Up to so many partitions (spark.shuffle.sort.bypassMergeThreshold), Spark writes the rows of a shuffle straight to disk.
# With more, each writing task first collects its rows in memory.
MOST_UNSORTED = 200


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0.0))


def net0() -> Column:
    """Net amount with NULL as 0, the convention of every total."""
    return zero_if_null("net")


def sum0(c: str | Column) -> Column:
    """Exact sum as a double, with NULL as 0 (and 0, not NULL, for an empty group).

    Rows are added up as two whole numbers, units and millionths: as exact and
    independent of partitioning as a decimal sum, but at the speed of integers.
    Only the two sums of a group become a decimal.
    """
    x = zero_if_null(c).cast("double")
    units = F.sum(F.floor(x)).cast("decimal(20,0)")
    millionths = F.sum(F.rint((x - F.floor(x)) * 1_000_000).cast("bigint")).cast("decimal(20,0)")
    return F.coalesce(((units * 1_000_000 + millionths) / 1_000_000).cast("double"), F.lit(0.0))


def stack_columns(df: DataFrame, columns: Iterable[str], keep: Iterable[str],
                  name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``columns`` into (keep..., name, value) with one generator.

    A single ``explode`` over an array of structs keeps one scan of ``df``;
    values keep their type, so the columns must share one.
    """
    keep = list(keep)
    arr = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias(value)) for c in columns])
    return df.select(*keep, F.explode(arr).alias("_kv")).select(*keep, f"_kv.{name}", f"_kv.{value}")


def count_values(df: DataFrame, by: str, columns: Iterable[str]) -> DataFrame:
    """Rows per (``by``, column, value) of each of ``columns``, with values as text.

    Every column is read and reduced by itself, so rows are not repeated once
    per column; all columns share one shuffle.  ``df`` should be a stored table,
    because it is read once per column.
    """
    each = [df.select(by, F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]
    return reduce(DataFrame.unionAll, each).groupBy(by, "column", "value").agg(F.count(F.lit(1)).alias("n"))


def gather_equal(df: DataFrame, columns: Iterable[str], rows: int | None = None) -> DataFrame:
    """``df`` with all rows that are equal on ``columns`` in one task, ready to be grouped by them or by more columns.

    For groupings that leave most rows apart.  Combining those before the
    shuffle saves little, yet each task would hold the groups of its whole
    input split.  The rows keep all partitions that the session gives a shuffle:
    merged by their compressed size, a task could again hold too many groups.
    ``rows``, the most rows that ``df`` can have, is for rows that are made from
    fewer stored ones: a large table then gets more partitions than the session
    gives, yet never so many that the tasks making the rows hold them in memory.
    Floating-point columns take no part in the distribution, because equal
    numbers can have different bits.
    """
    kinds = dict(df.dtypes)
    exact = [c for c in columns if kinds[c] not in ("float", "double")]
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if rows is not None:
        partitions = min(max(partitions, ceil(rows / ROWS_PER_TASK)), MOST_UNSORTED)
    return df.repartition(partitions, *exact) if exact else df


def distinct_counts(names: dict[str, str]) -> list[Column]:
    """Aggregates over distinct (column, value) rows: non-NULL values of each column, under its given name."""
    return [F.count_if((F.col("column") == c) & F.col("value").isNotNull()).alias(name) for c, name in names.items()]


def attach_totals(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row global aggregate to every row of ``df``.

    ``one_row`` comes from an ungrouped ``agg`` and so has exactly one row;
    joining it by broadcast on a constant key is a hash join with a proven
    size bound of one row.
    """
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one")
            .drop("_one"))


def share(part: str | Column, whole: str | Column) -> Column:
    """part ÷ whole as a double; NULL when whole is 0 or NULL."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(p.cast("double"), w.cast("double"))
