"""Every job with a DuckDB query gives the same rows as that query, on the
regular tables and on the small copy full of NULLs, repeats and odd keys."""

import importlib

import pytest

from reckon.plans import duckdb_sql, duckdb_sql_names
from tests.frames import diff_tables, duckdb_result

MODULES = [importlib.import_module(f"reckon.plans.{m}") for m in ("sales", "tickets", "ingest", "delivery")]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", duckdb_sql_names())
def test_matches_duckdb_statement(spark, data_root, folder, name):
    d = str(data_root / folder)
    got = job(name)(spark, d).toPandas()
    want = duckdb_result(duckdb_sql(name), d)
    assert diff_tables(got, want) == []
