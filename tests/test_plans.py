"""Physical-plan checks: single scans where one pass suffices, pruned columns,
broadcast of the small lookup, and no Python evaluation in the hot path."""

import importlib
import inspect

import pytest
from pyspark.sql import functions as F

from reckon.operators import aggregate as agg
from reckon.plans import sales

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
# The only job whose plan may run Python: Unicode NFKC on distinct category labels.
PYTHON_ALLOWED = {"match_category_allowlist", "category_review_report"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans_of(plan: str, table: str) -> int:
    return plan.count(f"{table}.parquet")


def test_unpivot_reads_the_wide_table_once(spark, sf001):
    assert scans_of(plan_of(sales.unpivot_periods(spark, sf001)), "wide_sheet") == 1


def test_control_totals_read_the_detail_once(spark, sf001):
    assert scans_of(plan_of(sales.control_totals(spark, sf001)), "pos_detail") == 1


def test_monthly_aggregate_prunes_columns_and_broadcasts_the_map(spark, sf001):
    plan = plan_of(sales.build_monthly_aggregate(spark, sf001))
    scan = [line for line in plan.splitlines() if "pos_detail.parquet" in line and "ReadSchema" in line]
    assert scan and all("spec" not in line and "date_raw" not in line and "store_name" not in line for line in scan)
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("job", ["key_cardinality", "grain_by_period", "category_inventory"])
def test_distinct_counts_do_not_repeat_rows(spark, sf001, job):
    plan = plan_of(getattr(sales, job)(spark, sf001))
    assert "Expand" not in plan and "Generate" not in plan


@pytest.mark.parametrize("job", ["dedup_exact_rows", "dedup_removed", "find_resent_workbooks", "rebuild_wide_table",
                                 "duplicates_by_period", "key_cardinality", "grain_diagnosis"])
def test_rows_are_brought_together_before_they_are_grouped(spark, sf001, job):
    # A shuffle that a grouping asks for itself comes after groups of whole input splits were held in memory.
    shuffles = [line for line in plan_of(getattr(sales, job)(spark, sf001)).splitlines()
                if "Exchange hashpartitioning" in line and "product_code#" in line]
    assert shuffles and all("REPARTITION_BY_NUM" in line for line in shuffles)


def test_months_are_laid_out_after_one_shuffle(spark, sf001):
    assert plan_of(sales.rebuild_wide_table(spark, sf001)).count("Exchange ") == 1


def test_a_large_wide_table_is_laid_out_by_more_tasks(spark, scratch):
    # 120,000 made-up products over 42 months; the session gives a shuffle 8 partitions.
    months = [F.lit(1.0 if p == "2022-01" else None).cast("double").alias(agg.wide_column(m, p))
              for m in agg.MEASURES for p in agg.month_list()]
    keys = [F.col("id").cast("string").alias(k) for k in agg.KEY]
    spark.range(120_000).select(*keys, *months).write.parquet(f"{scratch}/wide_sheet.parquet")
    tasks = sales.rebuild_wide_table(spark, scratch).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 11 and sum(t["count"] for t in tasks) == 120_000


def test_months_are_not_collected_in_memory_before_the_shuffle(spark, sf001):
    given = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 300)
    try:
        plan = plan_of(sales.rebuild_wide_table(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", given)
    # With more than 200 partitions, a task keeps the rows of all its months until they are sorted by partition.
    assert ", 200), REPARTITION_BY_NUM" in plan


def test_duplicate_measures_can_share_a_shuffle(spark, sf001):
    assert "IsNotNull(period)" not in plan_of(sales.duplicates_by_period(spark, sf001))


def test_compared_groupings_are_counted_step_by_step(spark, sf001):
    assert "Expand" not in plan_of(sales.compare_groupings(spark, sf001))


def _jobs():
    out = []
    for m in ("sales", "tickets", "ingest"):
        mod = importlib.import_module(f"reckon.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                out.append((name, fn))
    return out


@pytest.mark.parametrize("name,fn", _jobs(), ids=[n for n, _ in _jobs()])
def test_no_python_in_job_plans(spark, sf001, name, fn):
    if name in PYTHON_ALLOWED:
        pytest.skip("uses a vectorised Python step by design")
    plan = plan_of(fn(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
