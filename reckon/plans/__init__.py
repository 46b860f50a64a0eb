"""Runnable jobs: each reads the stored tables under a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``.  Where a job's result can be stated in
SQL, a DuckDB query of the same name (``<job>.sql`` in this folder) computes
it independently over the same tables; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def duckdb_sql(name: str) -> str | None:
    """The DuckDB query computing the job ``name``, or None if it has none."""
    f = resources.files(__package__).joinpath(f"{name}.sql")
    return f.read_text(encoding="utf-8") if f.is_file() else None


def duckdb_sql_names() -> list[str]:
    """Names of all jobs that have a DuckDB query."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
